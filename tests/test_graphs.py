"""Graph tables, connected components and PageRank match reference solutions."""

import random
from collections import Counter

import numpy as np
import pytest

from lexmill.operators import centrality
from lexmill.operators.graphs import connected_components, write_graph
from lexmill.plans import phrases, phrases_sql
from tests.support import bag, run_sql, table

EDGES_SCHEMA = "src string, dst string, n long"


def exact_page_rank(edges, damping=0.85):
    names = sorted({name for src, dst, _ in edges for name in (src, dst)})
    index = {name: i for i, name in enumerate(names)}
    weights = np.zeros((len(names), len(names)))
    for src, dst, n in edges:
        weights[index[src], index[dst]] += n
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(names), (1 - damping) / len(names))
    return dict(
        zip(
            names,
            np.linalg.solve(np.eye(len(names)) - damping * transitions.T, teleport),
        )
    )


def test_write_graph_stores_edges_and_vertices_per_group(spark, tmp_path):
    rows = [(1, "a", "b", 5), (1, "b", "b", 5), (2, "b", "c", 5)]
    graph = write_graph(
        table(spark, f"book long, {EDGES_SCHEMA}", rows), str(tmp_path), ["book"]
    )
    expected = Counter([(1, "a", 0, 1), (1, "b", 2, 1), (2, "b", 0, 1), (2, "c", 1, 0)])
    assert (
        bag(graph.vertices)
        == bag(spark.read.parquet(f"{tmp_path}/vertices"))
        == expected
    )
    assert bag(spark.read.parquet(f"{tmp_path}/edges")) == Counter(rows)


def test_connected_components_handles_long_paths_hubs_and_self_loops(spark):
    rng = random.Random(5)
    names = [f"w{i:03d}" for i in rng.sample(range(400), 400)]
    path = names[:300]
    star = names[300:360]
    cyclic = names[360:399]
    loop = names[399:]
    edges = [rng.choice([(a, b), (b, a)]) for a, b in zip(path, path[1:])]
    edges += [(max(star), name) for name in star]
    edges += [*zip(cyclic, cyclic[1:]), *zip(cyclic, cyclic[::-1]), (loop[0], loop[0])]

    actual = connected_components(table(spark, "src string, dst string", edges))
    components = (path, star, cyclic, loop)
    assert bag(actual) == Counter(
        (name, min(c), len(c)) for c in components for name in c
    )


def test_page_rank_is_within_tolerance_at_every_vertex(spark, monkeypatch):
    monkeypatch.setattr(centrality, "SHARD_EDGES", 7)
    rng = random.Random(6)
    words = [f"w{i}" for i in range(80)]
    edges = [
        (rng.choice(words[:60]), rng.choice(words), rng.randint(1, 9))
        for _ in range(200)
    ]
    edges += [("hub", word, 1) for word in words]
    edges += [(f"fan{i}", "hub", 3) for i in range(50)]
    edges += [
        ("w1", "ping", 9),
        ("ping", "pong", 1),
        ("pong", "ping", 1),
        ("loop", "loop", 2),
    ]

    ranks = dict(
        centrality.page_rank(
            table(spark, EDGES_SCHEMA, edges), tolerance=0.001
        ).collect()
    )
    assert ranks == pytest.approx(exact_page_rank(edges), rel=0.001)
    assert sum(ranks.values()) == pytest.approx(1)


def test_word_centrality(spark, awkward_folder):
    bigrams = run_sql(phrases_sql.BIGRAM_COUNTS, awkward_folder).to_pylist()
    edges = [
        (row["word1"], row["word2"], row["n"]) for row in bigrams if row["stop_free"]
    ]
    ranks = dict(phrases.word_centrality(spark, awkward_folder).collect())
    assert ranks == pytest.approx(exact_page_rank(edges), rel=0.01)


def test_empty_graph_returns_no_rows(spark):
    edges = table(spark, EDGES_SCHEMA, [])
    assert (
        connected_components(edges).isEmpty() and centrality.page_rank(edges).isEmpty()
    )
