"""Weighted PageRank with a guaranteed per-vertex error bound.

Teleportation and the mass of dangling vertices are distributed uniformly. The ranks are then
proportional to the solution of x = 1 + Ax, where A is the damped transition matrix. For an
estimate x, the residual is r = 1 + Ax - x. Each step adds r to x, giving the new residual Ar.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.operators.distribution import join_summary, partitions_for
from lexmill.sources.workspace import checkpointed, scratch

SHARD_EDGES = 10_000
STEPS_PER_CYCLE = 5
MAX_CYCLES = 400
RESIDUALS = [f"r{step}" for step in range(STEPS_PER_CYCLE + 1)]


def page_rank(
    edges: DataFrame, weight: str = "n", damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return each vertex's ``name`` and PageRank ``centrality``, within a relative ``tolerance``.

    Edges run from ``src`` to ``dst``, with transition probabilities proportional to their positive
    weights. They are partitioned once and cached; each step shuffles only per-vertex values.
    """
    with scratch(edges.sparkSession, "page-rank") as store:
        edges = store(edges.select("src", "dst", F.col(weight).alias("weight")))
        return checkpointed(
            _ranks(edges, store(_build_vertex_table(edges)), damping, tolerance)
        )


def _ranks(
    edges: DataFrame, vertices: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    links = _build_transition_links(edges, vertices, damping).persist()
    try:
        links.count()
        state = vertices.select(
            "id", "shards", F.lit(0.0).alias("x"), F.lit(1.0).alias("r0")
        )
        for _ in range(MAX_CYCLES):
            for step in range(STEPS_PER_CYCLE):
                state = _propagate_residual(links, state, step)
            state, error_bound = _update_estimate(checkpointed(state))
            if error_bound <= tolerance:
                named_state = state.join(vertices.select("id", "name"), "id")
                ranks = join_summary(named_state, state.agg(F.sum("x").alias("total")))
                return ranks.select(
                    "name", (F.col("x") / F.col("total")).alias("centrality")
                )
    finally:
        links.unpersist()
    raise RuntimeError(
        f"PageRank did not converge in {MAX_CYCLES * STEPS_PER_CYCLE} steps"
    )


def _build_vertex_table(edges: DataFrame) -> DataFrame:
    """Return each vertex's numeric ``id``, outgoing weight ``outflow`` and number of ``shards``."""
    sources = edges.select(F.col("src").alias("name"), "weight")
    endpoints = sources.unionByName(
        edges.select(F.col("dst").alias("name")), allowMissingColumns=True
    )
    vertices = endpoints.groupBy("name").agg(
        F.sum("weight").alias("outflow"),
        (F.floor(F.count("weight") / SHARD_EDGES) + 1).alias("shards"),
    )
    return vertices.withColumn("id", F.monotonically_increasing_id())


def _build_transition_links(
    edges: DataFrame, vertices: DataFrame, damping: float
) -> DataFrame:
    """Return the entries of A as ``share``, plus one self-loop per vertex with a null ``share``."""
    with_sources = join_summary(
        edges, vertices.withColumnRenamed("name", "src"), ["src"]
    )
    targets = vertices.select(F.col("name").alias("dst"), F.col("id").alias("target"))
    transitions = join_summary(with_sources, targets, ["dst"]).select(
        "id",
        F.pmod(F.xxhash64("target"), F.col("shards")).alias("shard"),
        "target",
        (damping * F.col("weight") / F.col("outflow")).alias("share"),
    )
    self_loops = vertices.select(
        "id", F.lit(0).alias("shard"), F.col("id").alias("target")
    )
    links = transitions.unionByName(self_loops, allowMissingColumns=True)
    return links.repartition(
        partitions_for(edges.sparkSession, edges.count()), "id", "shard"
    )


def _propagate_residual(links: DataFrame, state: DataFrame, step: int) -> DataFrame:
    """Add the next residual column. Self-loops carry each vertex's existing columns forward."""
    replicated = state.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    is_self_loop = F.isnull("share")
    state_cols = [
        F.max(F.when(is_self_loop, F.col(c))).alias(c)
        for c in state.columns
        if c != "id"
    ]
    residual = F.zeroifnull(F.sum(F.col("share") * F.col(RESIDUALS[step])))
    messages = links.join(replicated.hint("shuffle_hash"), ["id", "shard"])
    return messages.groupBy(F.col("target").alias("id")).agg(
        *state_cols, residual.alias(RESIDUALS[step + 1])
    )


def _update_estimate(state: DataFrame) -> tuple[DataFrame, float]:
    """Return the estimate after one cycle and a bound on the relative error of its ranks.

    Extrapolating from the cycle's iterates usually improves on the last one and halves the step
    count. It is used only if its L1 residual is smaller, which preserves the convergence guarantee.
    """
    candidates = [np.eye(len(RESIDUALS))[-1], _extrapolation_weights(state)]
    aggs = [
        F.array(F.sum(F.abs(r)), F.min(r), F.max(r))
        for r in map(_weighted_residual, candidates)
    ]
    residual_stats = np.nan_to_num(np.array(state.agg(*aggs).first(), dtype=float))
    best = residual_stats[:, 0].argmin()
    x = F.col("x") + _weighted_residual(1 - np.cumsum(candidates[best]))
    next_state = state.select(
        "id", "shards", x.alias("x"), _weighted_residual(candidates[best]).alias("r0")
    )
    # If all residuals are in [low, high], x is between 1 - high and 1 - low times the solution.
    _, low, high = residual_stats[best]
    return next_state, (high - low) / (1 - high) if high < 1 else np.inf


def _extrapolation_weights(state: DataFrame) -> np.ndarray:
    """Return reduced rank extrapolation weights, which sum to 1 and minimize the residual norm."""
    last_residual = F.col(RESIDUALS[-1])
    basis = [F.col(name) - last_residual for name in RESIDUALS[:-1]] + [last_residual]
    dot_products = [F.sum(a * b) for a, b in combinations_with_replacement(basis, 2)]
    gram = np.zeros((len(basis), len(basis)))
    gram[np.triu_indices(len(basis))] = [
        total or 0.0 for total in state.agg(*dot_products).first()
    ]
    gram += np.triu(gram, 1).T
    coefficients = np.linalg.lstsq(gram[:-1, :-1], -gram[:-1, -1], rcond=None)[0]
    return np.append(coefficients, 1 - coefficients.sum())


def _weighted_residual(weights: np.ndarray) -> Column:
    return sum(float(weight) * F.col(name) for weight, name in zip(weights, RESIDUALS))
