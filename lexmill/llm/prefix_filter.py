"""Prefix filtering to split candidate groups into subgroups that may contain similar pairs.

Pages that share a template can have similar sketches without meeting the similarity threshold. The
prefix filter (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008)
separates them with no false negatives: when all sets use the same order, rarest element first, two
similar sets must share an element in their prefixes. Template elements sort last, so they alone
never keep two sets in the same group.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.llm.columns import floor_divide
from lexmill.operators.distribution import join_summary
from lexmill.operators.graphs import cluster_members
from lexmill.sources.workspace import Store


def split_groups(sets: DataFrame, threshold: Fraction, store: Store) -> DataFrame:
    """Regroup rows of ``id``, ``group`` and ``elements``, labelling each new group by its min id.

    Two sets in a group stay together if their Jaccard similarity meets the threshold. Sets with no
    possible match are dropped. Cost is linear in the number of elements; pairs are not enumerated.
    """
    exploded = store(
        sets.select("id", "group", F.explode_outer("elements").alias("element"))
    )
    keys = ["group", "element"]
    shared_counts = (
        exploded.groupBy(*keys).agg(F.count("*").alias("holders")).filter("holders > 1")
    )
    sort_key = F.when(F.isnotnull("holders"), F.struct("holders", "element"))
    sorted_sets = (
        join_summary(exploded, shared_counts, keys)
        .groupBy("id", "group")
        .agg(
            F.count("*").alias("size"),
            F.sort_array(F.collect_list(sort_key)).alias("shared"),
        )
    )

    def prefix_length(overlap: Fraction) -> Column:
        """Count the shared elements that precede the longest suffix too short for the overlap."""
        min_overlap = -floor_divide(
            -F.col("size") * overlap.numerator, overlap.denominator
        )
        return F.greatest(F.size("shared") - min_overlap + 1, F.lit(0)).cast("int")

    # The overlap is a larger fraction of the smaller set in a pair, so its prefix is shorter.
    prefix_elements = F.posexplode(
        F.slice("shared.element", 1, prefix_length(threshold))
    )
    in_short = (F.col("place") < prefix_length(2 * threshold / (1 + threshold))).alias(
        "in_short"
    )
    with_positions = sorted_sets.select("*", prefix_elements.alias("place", "element"))
    prefixes = store(with_positions.select("id", *keys, in_short))
    hubs = prefixes.groupBy(*keys).agg(
        F.min(F.when(F.col("in_short"), F.col("id"))).alias("hub")
    )
    links = join_summary(prefixes, hubs.dropna(), keys).filter(
        F.col("id") != F.col("hub")
    )
    edges = links.select("id", "hub").toDF("src", "dst").distinct()
    return cluster_members(edges, store).toDF("id", "group")
