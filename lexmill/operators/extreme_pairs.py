"""The word pairs that meet most often, and those that avoid each other, without listing all pairs.

Both searches are exact. They rest on what two words' frequencies alone say about a pair, which
rules out nearly all of a vocabulary before any pair is formed. The arguments are those of
``pairs``, but a result lists a pair once, with ``item1`` before ``item2`` in code point order.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexmill.functions.numeric import round_score, phi
from lexmill.operators.distribution import (
    join_summary,
    broadcast_if_small,
    full_parallelism,
)
from lexmill.operators.ordering import number_rows, add_running_totals
from lexmill.operators.pairing import TILE_ITEMS
from lexmill.operators.tokens import count_by
from lexmill.sources.workspace import Store, scratch, staged

# Each tier of the search for the commonest pairs admits words that are this many times rarer.
TIER_RATIO = 4


def commonest_pairs(tokens: DataFrame, unit: Sequence[str], k: int) -> DataFrame:
    """The pairs that fewer than ``k`` pairs beat in shared units ``n``, with their ``rank``.

    A pair shares no more units than its rarer word has. Words are therefore admitted in tiers of
    falling frequency, and the k-th greatest count so far is a bound that only rises. The search
    ends at the words that are rarer than the bound, however many they are. Ties are all kept.
    """
    if k < 1:
        raise ValueError("ask for at least one pair")
    with scratch(tokens.sparkSession, "commonest-pairs") as store:
        cells = store(count_by(tokens, [*unit, "word"]))
        counted = cells.groupBy("word").agg(F.count("*").alias("units"))
        vocabulary = store(counted.withColumn("id", F.monotonically_increasing_id()))
        leaders = _search_tiers(cells, vocabulary, unit, k, store)
        # Fewer than k pairs lie above the bound, so there are at most k different counts.
        levels = leaders.groupBy("n").count()
        beaten_by = F.sum("count").over(Window.orderBy(F.desc("n"))) - F.col("count")
        ranks = levels.select("n", (beaten_by + 1).cast("int").alias("rank"))
        named = _join_vocabulary(leaders, vocabulary).join(F.broadcast(ranks), "n")
        return staged(named.select("item1", "item2", "n", "rank"), "commonest-pairs")


def _search_tiers(
    cells: DataFrame, vocabulary: DataFrame, unit: Sequence[str], k: int, store: Store
) -> DataFrame:
    # The first tier has several times the words that k pairs need, to give a useful bound at once.
    floor, ceiling = _kth_greatest(vocabulary, "units", 4 * math.isqrt(k) + 4), math.inf
    leaders, bound = None, 1
    while bound < ceiling:
        admitted = broadcast_if_small(vocabulary.filter(F.col("units") >= floor))
        groups = _collect_unit_words(cells.join(admitted, "word"), unit)
        found = count_meetings(groups, lambda units: F.when(units < ceiling, floor))
        found = found if leaders is None else found.unionByName(leaders)
        leaders = store(found.filter(F.col("n") >= bound))
        bound = _kth_greatest(leaders, "n", k)
        floor, ceiling = max(floor // TIER_RATIO, bound), floor
    return leaders.filter(F.col("n") >= bound)


def avoiding_pairs(
    tokens: DataFrame,
    unit: Sequence[str],
    below: float,
    min_count: int = 20,
    by: Sequence[str] = (),
) -> DataFrame:
    """The pairs of ``pairwise_correlation`` below a negative threshold, with the units ``shared``.

    Phi is least for words that never meet, and then it is minus the root of the product of their
    odds of being in a unit. A word's possible partners are thus the words above some frequency: a
    band at the head of the sorted vocabulary. For units of L common words on average and the
    threshold -t, no band is wider than L (1 + t) / t words, whatever the size of the corpus.
    """
    if below >= 0:
        raise ValueError(
            "a threshold of 0 or more needs all pairs: use pairwise_correlation"
        )

    def least_partner(units: Column) -> Column:
        weighted_absence = below**2 * (F.col("all_units") - units)
        return F.floor(
            F.col("all_units") * weighted_absence / (units + weighted_absence)
        )

    with scratch(tokens.sparkSession, "avoiding-pairs") as store:
        cells = store(count_by(tokens, [*by, *unit, "word"]))
        counted = cells.groupBy(*by, "word").agg(
            F.count("*").alias("units"), F.sum("n").alias("n")
        )
        common = counted.filter(F.col("n") >= min_count).drop("n")
        vocabulary = store(number_rows(common, [F.desc("units"), "word"], "id", by))
        members = join_summary(cells, vocabulary, [*by, "word"]).dropna(subset="id")
        groups = store(_collect_unit_words(members, [*by, *unit]))
        sizes = store(groups.groupBy(*by).agg(F.count("*").alias("all_units")))

        met = count_meetings(join_summary(groups, sizes, by), least_partner, by)
        unmet = frequency_bands(join_summary(vocabulary, sizes, by), least_partner, by)
        pairs = count_by(
            met.unionByName(unmet.withColumn("n", F.lit(0))), unmet.columns, "n"
        )
        counts = map(F.col, ("n", "units1", "units2", "all_units"))
        scored = join_summary(
            _join_vocabulary(pairs, vocabulary, by), sizes, by
        ).select(
            *by,
            "item1",
            "item2",
            F.col("n").alias("shared"),
            phi(*counts).alias("correlation")
        )
        return staged(
            scored.filter(round_score(F.col("correlation")) < below), "avoiding-pairs"
        )


def frequency_bands(
    vocabulary: DataFrame,
    least_partner: Callable[[Column], Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Each word, as ``id2``, with every earlier ``id1`` that has its ``least_partner`` units.

    Ids count from 1 by falling ``units``, so a word's partners are the first few ids. How many is
    read from a running count over the frequencies, and no pair outside the band is ever formed.
    """
    needs = vocabulary.select(
        *by, "id", (-least_partner(F.col("units"))).alias("_level")
    )
    offers = vocabulary.select(
        *by, (-F.col("units")).alias("_level"), F.lit(1).alias("_offer")
    )
    levels = needs.unionByName(offers, allowMissingColumns=True).groupBy(*by, "_level")
    counted = levels.agg(F.count("_offer").alias("_words"))
    reaches = add_running_totals(counted, by, "_level", {"_reach": F.col("_words")})
    width = F.least("_reach", F.col("id") - 1)
    banded = join_summary(needs, reaches, [*by, "_level"]).filter(width > 0)
    partners = F.explode(F.sequence(F.lit(1), width))
    return banded.select(*by, partners.alias("id1"), F.col("id").alias("id2"))


def count_meetings(
    groups: DataFrame, least_partner: Callable[[Column], Column], by: Sequence[str] = ()
) -> DataFrame:
    """In how many groups ``n`` each word ``id2`` meets each commoner ``id1`` that it asks for.

    A group lists its words' ``ids`` and ``frequencies``, commonest first. From a word's frequency,
    ``least_partner`` gives the least that a partner must have, or null if it asks for none. Each
    task adds up its meetings before the shuffle. The words of a long group are dealt out in tiles.
    """
    size = F.size("ids")
    dealt = _partition_into_tiles(groups.filter(size > TILE_ITEMS), least_partner)
    tiled = (
        groups.filter(size <= TILE_ITEMS)
        .withColumn("_first", F.lit(0))
        .unionByName(dealt)
    )
    own = F.sequence(F.col("_first"), F.least(F.col("_first") + TILE_ITEMS, size) - 1)
    asking = (
        tiled.withColumn("_own", F.explode(own))
        .withColumn("_least", least_partner(F.get("frequencies", "_own")))
        .filter((F.col("_own") > 0) & (F.get("frequencies", 0) >= F.col("_least")))
    )
    meetings = (
        asking.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_own") - 1)))
        .filter(F.get("frequencies", "_other") >= F.col("_least"))
        .select(
            *by, F.get("ids", "_other").alias("id1"), F.get("ids", "_own").alias("id2")
        )
    )
    return count_by(meetings, [*by, "id1", "id2"])


def _partition_into_tiles(
    groups: DataFrame, least_partner: Callable[[Column], Column]
) -> DataFrame:
    """Spread long groups as tiles: from ``_first`` on some words, and before it their partners."""

    def tile(array: str) -> Column:
        return F.slice(array, F.col("_start") + 1, TILE_ITEMS)

    least = F.array_min(F.transform(tile("frequencies"), least_partner))
    partners = F.size(F.filter("frequencies", lambda units: units >= F.col("_least")))
    cut = {
        own: F.concat(F.slice(own, 1, "_first"), tile(own))
        for own in ("ids", "frequencies")
    }
    starts = F.sequence(F.lit(0), F.size("ids") - 1, F.lit(TILE_ITEMS))
    return (
        groups.withColumn("_start", F.explode(starts))
        # As a generator's output, this is computed once for a tile and not for each partner.
        .withColumn("_least", F.explode(F.array(least)))
        .withColumn("_first", F.least("_start", partners))
        .withColumns(cut)
        .drop("_start", "_least")
        .repartition(full_parallelism(groups.sparkSession), *groups.columns)
    )


def _collect_unit_words(members: DataFrame, unit: Sequence[str]) -> DataFrame:
    """Each unit's ``ids`` and ``frequencies``, commonest first."""
    held = F.sort_array(F.collect_list(F.struct(-F.col("units"), "id", "units")))
    groups = members.repartition(full_parallelism(members.sparkSession), *unit).groupBy(
        *unit
    )
    return groups.agg(held["id"].alias("ids"), held["units"].alias("frequencies"))


def _kth_greatest(rows: DataFrame, column: str, k: int) -> int:
    """The k-th greatest of some positive counts, or 1 if there are fewer."""
    leading = rows.orderBy(F.desc(column)).limit(k)
    count, least = leading.agg(F.count("*"), F.min(column)).first()
    return least if count == k else 1


def _join_vocabulary(
    pairs: DataFrame, vocabulary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    for side in "12":
        names = {name: name + side for name in ("id", "word", "units")}
        pairs = join_summary(
            pairs, vocabulary.withColumnsRenamed(names), [*by, names["id"]]
        )
    words = ("word1", "word2")
    return pairs.withColumns({"item1": F.least(*words), "item2": F.greatest(*words)})
