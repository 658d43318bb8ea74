"""Word co-occurrence: pair counts, phi correlations and cosine similarities.

``tokens`` has one row per occurrence of a ``word``. ``unit_cols`` identifies the unit of text, such
as a few lines, within which words co-occur, and ``by`` identifies the works, which are analysed
separately. Results include each pair in both directions and exclude self-pairs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.numeric import round_score, phi
from lexmill.operators.distribution import join_summary, full_parallelism
from lexmill.operators.ordering import number_rows
from lexmill.operators.pairing import (
    find_frequent_pairs,
    pair_sort_key,
    count_shared_groups,
    generate_tiled_pairs,
)
from lexmill.operators.reshape import complete
from lexmill.operators.tokens import count_by
from lexmill.sources.workspace import checkpointed


def pairwise_count(
    tokens: DataFrame, unit_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the units ``n`` shared by each pair of co-occurring words, ``item1`` and ``item2``."""
    return _count_shared_units(tokens, "word", unit_cols, by)


def pairwise_count_for_words(
    tokens: DataFrame, unit_cols: Sequence[str], target_words: Sequence[str]
) -> DataFrame:
    """Return the rows of ``pairwise_count`` whose ``item1`` is one of a few target words."""
    units = tokens.groupBy(*unit_cols).agg(F.collect_set("word").alias("items"))
    matched_target = F.explode(F.array_intersect("items", F.lit(list(target_words))))
    pairs = units.withColumn("item1", matched_target).withColumn(
        "item2", F.explode("items")
    )
    return count_by(pairs.filter(F.col("item1") != F.col("item2")), ["item1", "item2"])


def pairwise_correlation(
    tokens: DataFrame,
    unit_cols: Sequence[str],
    by: Sequence[str] = (),
    min_count: int = 20,
) -> DataFrame:
    """Compute the phi ``correlation`` of all frequent word pairs in a work, co-occurring or not.

    A word is frequent if it occurs at least ``min_count`` times, and only units with a frequent
    word count as observations. The result is quadratic in a work's frequent words;
    ``strong_correlations`` and ``pairwise_correlation_for_words`` compute subsets far more cheaply.
    """
    units = _collect_unit_words(tokens, [*by, *unit_cols])
    common = checkpointed(_count_frequent_words(units, by, min_count))
    members = checkpointed(_build_unit_membership(units, common, unit_cols, by))
    is_ordered = pair_sort_key("item1") < pair_sort_key("item2")
    pair_counts = _count_shared_units(members, "item", unit_cols, by).filter(is_ordered)
    left_items = join_summary(
        _add_side_suffix(common, 1, by), _count_units(members, unit_cols, by), by
    )
    all_pairs = complete(
        pair_counts, left_items, _add_side_suffix(common, 2, by), "n", by
    )
    scored = all_pairs.filter(is_ordered).withColumn(
        "correlation", _phi(F.zeroifnull("n"))
    )
    return _symmetrize_pairs(scored, by, "correlation")


def strong_correlations(
    tokens: DataFrame,
    unit_cols: Sequence[str],
    above: float,
    min_count: int = 20,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of ``pairwise_correlation`` above a non-negative threshold.

    For two words that occur in a <= b units and share c, phi is at most c / a and sqrt(a / b). Few
    pairs per word pass both bounds, so the number of candidates is linear in the vocabulary size.
    """
    if above < 0:
        raise ValueError(
            "for a negative threshold, use avoiding_pairs or pairwise_correlation"
        )
    units = _collect_unit_words(tokens, [*by, *unit_cols])
    common = number_rows(
        _count_frequent_words(units, by, min_count), [*by, "units", "item"], "id"
    )
    sorted_items = F.sort_array(F.collect_list(F.struct("id", "units")))
    groups = checkpointed(
        _build_unit_membership(units, common, unit_cols, by)
        .repartition(full_parallelism(tokens.sparkSession), *by, *unit_cols)
        .groupBy(*by, *unit_cols)
        .agg(
            sorted_items["id"].alias("ids"), sorted_items["units"].alias("frequencies")
        )
    )
    pairs = find_frequent_pairs(groups, above, above**2)
    pairs = join_summary(pairs, _add_side_suffix(common, 1, by), ["id1"])
    pairs = join_summary(pairs, _add_side_suffix(common.drop(*by), 2), ["id2"])
    with_totals = join_summary(
        pairs, groups.groupBy(*by).agg(F.count("*").alias("all_units")), by
    )
    scored = with_totals.withColumn("correlation", _phi(F.col("n")))
    return _symmetrize_pairs(
        scored.filter(round_score(F.col("correlation")) > above), by, "correlation"
    )


def pairwise_correlation_for_words(
    tokens: DataFrame,
    unit_cols: Sequence[str],
    target_words: Sequence[str],
    min_count: int = 20,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of ``pairwise_correlation`` whose ``item1`` is one of a few target words.

    Each word is aggregated with one counter per target word, so pairs are only formed at the end.
    """
    target_words = list(dict.fromkeys(target_words))
    units = _collect_unit_words(tokens, [*by, *unit_cols])
    conditions = [F.array_contains("words", word) for word in target_words]
    common = checkpointed(_count_frequent_words(units, by, min_count, conditions))
    target_counts = [
        F.max(F.when(F.col("item") == word, F.col("units"))) for word in target_words
    ]
    pairs = (
        join_summary(
            common, common.groupBy(*by).agg(F.array(*target_counts).alias("units1")), by
        )
        .withColumn("item1", F.lit(target_words))
        .select(
            *by, "item", "units", F.inline(F.arrays_zip("item1", "units1", "shared"))
        )
        .withColumnsRenamed({"item": "item2", "units": "units2"})
        .filter(F.isnotnull("units1") & (F.col("item1") != F.col("item2")))
    )
    with_totals = join_summary(
        pairs,
        _count_units(
            _build_unit_membership(units, common, unit_cols, by), unit_cols, by
        ),
        by,
    )
    return with_totals.select(
        *by, "item1", "item2", _phi(F.col("shared")).alias("correlation")
    )


def cosine_similarity(
    weights: DataFrame, item: str, feature: str, weight: str
) -> DataFrame:
    """Compute the cosine ``similarity`` of each item pair sharing a feature of non-zero weight.

    Intended for a small set of items, such as companies: tasks pre-aggregate the products per
    item pair before the shuffle.
    """
    cells = weights.select(
        feature, F.col(item).alias("item"), F.col(weight).alias("weight")
    )
    cells = checkpointed(cells).filter(F.col("weight") != 0)
    norms = cells.groupBy("item").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("_norm")
    )
    normalized = join_summary(cells, norms, ["item"]).select(
        feature, "item", (F.col("weight") / F.col("_norm")).alias("weight")
    )
    grouped_pairs = generate_tiled_pairs(normalized, [feature]).groupBy(
        "item1", "item2"
    )
    similarities = grouped_pairs.agg(
        F.sum(F.col("weight1") * F.col("weight2")).alias("similarity")
    )
    return _symmetrize_pairs(similarities, (), "similarity")


def _count_shared_units(
    rows: DataFrame, item: str, unit_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    units = rows.groupBy(*by, *unit_cols).agg(F.collect_set(item).alias("items"))
    return count_shared_groups(checkpointed(units.drop(*unit_cols)), by)


def _add_side_suffix(items: DataFrame, side: int, by: Sequence[str] = ()) -> DataFrame:
    return items.withColumnsRenamed(
        {name: f"{name}{side}" for name in items.drop(*by).columns}
    )


def _collect_unit_words(tokens: DataFrame, keys: Sequence[str]) -> DataFrame:
    return checkpointed(
        tokens.groupBy(*keys).agg(F.collect_list("word").alias("words"))
    )


def _count_frequent_words(
    units: DataFrame,
    by: Sequence[str],
    min_count: int,
    conditions: Sequence[Column] = (),
) -> DataFrame:
    """Count each frequent ``item``'s ``units`` and, as ``shared``, those meeting each condition."""
    annotated = units.withColumns(
        {"_once": F.array_distinct("words"), "_traits": F.array(*conditions)}
    )
    # Prepend a unit's distinct words to its full list to count units and occurrences in one pass.
    exploded = annotated.select(
        *by,
        "_traits",
        F.array_size("_once").alias("_distinct"),
        F.posexplode(F.concat("_once", "words")).alias("_place", "item"),
    )
    is_distinct = F.col("_place") < F.col("_distinct")
    shared_counts = [
        F.count_if(is_distinct & F.get("_traits", index))
        for index in range(len(conditions))
    ]
    word_counts = exploded.groupBy(*by, "item").agg(
        F.count_if(~is_distinct).alias("_occurrences"),
        F.count_if(is_distinct).alias("units"),
        *([F.array(*shared_counts).alias("shared")] if conditions else []),
    )
    return word_counts.filter(F.col("_occurrences") >= min_count).drop("_occurrences")


def _build_unit_membership(
    units: DataFrame, common: DataFrame, unit_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return one row per unit and frequent ``item`` in it, with the columns of ``common``."""
    items = units.select(
        *by, *unit_cols, F.explode(F.array_distinct("words")).alias("item")
    )
    return join_summary(items, common, [*by, "item"]).dropna(subset="units")


def _count_units(
    members: DataFrame, unit_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    return (
        members.select(*by, *unit_cols)
        .distinct()
        .groupBy(*by)
        .agg(F.count("*").alias("all_units"))
    )


def _phi(shared_units: Column) -> Column:
    return phi(shared_units, F.col("units1"), F.col("units2"), F.col("all_units"))


def _symmetrize_pairs(pairs: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    def swap_if_mirrored(item_col: str, other_col: str) -> Column:
        return (
            F.when(F.col("_mirrored"), F.col(other_col))
            .otherwise(F.col(item_col))
            .alias(item_col)
        )

    duplicated = pairs.withColumn("_mirrored", F.explode(F.lit([False, True])))
    return duplicated.select(
        *by,
        swap_if_mirrored("item1", "item2"),
        swap_if_mirrored("item2", "item1"),
        value_col,
    )
