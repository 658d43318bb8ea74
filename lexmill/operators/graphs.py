"""Word graphs as edge and vertex tables, and their connected components.

An edge table has the columns ``src`` and ``dst``; a vertex is identified by its ``name``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.operators.distribution import join_summary
from lexmill.sources.workspace import Store, checkpointed, scratch, write_table


@dataclass(frozen=True)
class Graph:
    """A directed graph, represented by its edge and vertex tables."""

    edges: DataFrame
    vertices: DataFrame


def bigram_edges(counts: DataFrame, threshold: int = 0) -> DataFrame:
    """Convert bigrams with a count above ``threshold`` to edges from ``word1`` to ``word2``."""
    return counts.filter(F.col("n") > threshold).withColumnsRenamed(
        {"word1": "src", "word2": "dst"}
    )


def vertices(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per graph and vertex, with ``name``, ``in_degree`` and ``out_degree``."""
    endpoints = edges.select(
        *by, F.posexplode(F.array("src", "dst")).alias("_end", "name")
    )
    return endpoints.groupBy(*by, "name").agg(
        F.count_if(F.col("_end") == 1).alias("in_degree"),
        F.count_if(F.col("_end") == 0).alias("out_degree"),
    )


def write_graph(edges: DataFrame, folder: str, by: Sequence[str] = ()) -> Graph:
    """Write the ``edges`` and ``vertices`` tables to a folder; ``by`` identifies each graph."""
    saved_edges = write_table(edges, f"{folder}/edges")
    return Graph(
        saved_edges, write_table(vertices(saved_edges, by), f"{folder}/vertices")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the output of ``cluster_members`` with each component's ``size`` added."""
    with scratch(edges.sparkSession, "links") as store:
        members = checkpointed(cluster_members(edges, store))
    sizes = members.groupBy("cluster").agg(F.count("*").alias("size"))
    return join_summary(members, sizes, ["cluster"])


def cluster_members(edges: DataFrame, store: Store) -> DataFrame:
    """Label each vertex with ``cluster``, the smallest vertex in its connected component.

    Edges are treated as undirected and rewired until each component is a star around its smallest
    vertex (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The number of
    iterations is logarithmic in the longest path, and the number of edges never grows. Each
    iteration is materialized with ``store``.
    """
    endpoints = [
        F.greatest("src", "dst").alias("high"),
        F.least("src", "dst").alias("low"),
    ]
    canonical_edges = store(edges.select(*endpoints))
    current_edges = canonical_edges.filter(F.col("high") != F.col("low"))
    while not _is_star_forest(current_edges):
        current_edges = store(_small_star(_large_star(current_edges)).distinct())
    vertex_names = canonical_edges.select(
        F.explode(F.array("high", "low")).alias("high")
    )
    return (
        current_edges.unionByName(vertex_names.withColumn("low", F.col("high")))
        .groupBy(F.col("high").alias("name"))
        .agg(F.min("low").alias("cluster"))
    )


def _least_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum of the vertex and its neighbours."""
    joined = join_summary(edges, _least_neighbours(edges, "low"), ["low"])
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the smallest of them."""
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    joined = join_summary(edges, _least_neighbours(edges, "high"), ["high"])
    return joined.select(high.alias("high"), F.col("least").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    degrees = vertices(
        edges.select(F.col("high").alias("src"), F.col("low").alias("dst"))
    )
    leaves = degrees.filter(F.col("out_degree") > 0)
    return leaves.filter(F.col("in_degree") + F.col("out_degree") > 1).isEmpty()
