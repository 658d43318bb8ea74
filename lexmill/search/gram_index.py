"""Character trigram index for regular expression search over raw lines.

Lines are numbered within their input partition, so their text is never shuffled. The lines of one
task form a ``volume``, and every 64 form a ``page`` with one bit per line. There are three tables:

- ``postings``: compressed posting lists of the lines that contain each ``gram``;
- ``grams``: the number of lines containing each gram, used to choose selective lookups;
- ``lines``: the line text, sharded by volume.

A gram starts at every character, so substrings shorter than a gram use a prefix lookup. A pattern's
substring predicate is evaluated with bitwise operations on page masks, and the regex itself runs
only on the remaining candidate lines.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from lexmill.functions.conditions import MAX_PREDICATES, any_of
from lexmill.functions.text import matches
from lexmill.operators.distribution import broadcast_if_small
from lexmill.operators.structure import BOOK_KEY, OFFSET_COLUMN
from lexmill.search.gram_lists import PAGE_LINES, build_posting_lists, build_page_masks
from lexmill.search.patterns import (
    GRAM_SIZE,
    MATCH_ALL,
    AllOf,
    Demand,
    AnySubstring,
    restrict_to_code_point_boundaries,
    select_cheapest_predicate,
    demand_of,
    iter_leaves,
)
from lexmill.search.shards import ShardedTable, estimate_shard_count
from lexmill.sources.workspace import staged

VOLUME = ("volume",)
# A task starts a new volume after every 2^22 lines.
VOLUME_BITS = 22


@dataclass(frozen=True)
class GramIndex:
    """A persisted trigram index. Create one with ``build`` and load it with ``open``.

    Search methods take a list of patterns and assign each a 1-based ``pattern_id``. For any
    pattern, the results are identical to those of a full scan.
    """

    lines: ShardedTable
    postings: ShardedTable
    grams: ShardedTable

    @classmethod
    def build(
        cls,
        lines: DataFrame,
        folder: str,
        by: Sequence[str] = BOOK_KEY,
        position: str = OFFSET_COLUMN,
        shards: int | None = None,
    ) -> "GramIndex":
        """Index the ``text`` column. Null text never matches; ``by`` columns must not be null."""
        non_null_lines = lines.filter(F.isnotnull("text")).select(*by, position, "text")
        return cls.from_content(
            non_null_lines, folder, VOLUME, shards or estimate_shard_count(lines)
        )

    @classmethod
    def from_content(
        cls, texts: DataFrame, folder: str, key: Sequence[str], shards: int
    ) -> "GramIndex":
        """Renumber the lines, write them sharded by ``key``, then derive the other two tables.

        The derived tables use the persisted line ids, so they stay consistent across task retries.
        """
        row_id = F.col("_serial")
        id_columns = {
            # Hashing the folder keeps volume ids distinct when searching several indexes together.
            # A hash collision only produces extra candidates.
            "volume": F.xxhash64(F.lit(folder), F.shiftright(row_id, VOLUME_BITS)),
            "page": (row_id % 2**VOLUME_BITS / PAGE_LINES).cast("int"),
            "bit": (row_id % PAGE_LINES).cast("int"),
        }
        numbered_lines = texts.withColumn(
            "_serial", F.monotonically_increasing_id()
        ).withColumns(id_columns)
        path = f"{folder}/lines"
        sort_cols = ["page", "bit"]
        lines_table = ShardedTable.write(
            numbered_lines.drop("_serial"), path, key, shards, sort_cols, in_place=True
        )
        posting_lists = build_posting_lists(lines_table.rows)
        postings = ShardedTable.write(
            posting_lists, f"{folder}/postings", ["gram"], shards, key
        )
        gram_counts = postings.rows.groupBy("gram").agg(F.sum("n").alias("n"))
        grams = ShardedTable.write(gram_counts, f"{folder}/grams", ["gram"], shards)
        return cls(lines_table, postings, grams)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "GramIndex":
        """Load an index written by ``build``. Raise ``InputError`` if missing or incomplete."""
        table_names = ("lines", "postings", "grams")
        return cls(
            *[ShardedTable.open(spark, f"{folder}/{name}") for name in table_names]
        )

    @property
    def content(self) -> ShardedTable:
        """The source table from which the other tables are derived."""
        return self.lines

    def candidates(self, patterns: Sequence[str]) -> DataFrame:
        """Return the lines that the index cannot rule out for each ``pattern_id``.

        For a pattern with no required substring, such as ``.{80}``, every line is a candidate.
        """
        predicates = dict(enumerate(map(demand_of, patterns), start=1))
        full_scan_ids = [
            pattern_id
            for pattern_id, predicate in predicates.items()
            if predicate == MATCH_ALL
        ]
        index_predicates = {
            pattern_id: predicate
            for pattern_id, predicate in predicates.items()
            if predicate != MATCH_ALL
        }
        full_scan_df = self.lines.rows.drop("shard").filter(F.lit(bool(full_scan_ids)))
        candidates_df = full_scan_df.withColumn(
            "pattern_id", F.explode(F.lit(full_scan_ids).cast("array<int>"))
        )
        if index_predicates:
            pages = staged(self._pages(index_predicates), "pattern-candidates")
            pruned_df = self.lines.around(pages, ["page"])
            joined_df = pruned_df.join(broadcast_if_small(pages), [*VOLUME, "page"])
            candidates_df = candidates_df.unionByName(
                joined_df.filter(F.getbit("mask", "bit") == 1).drop("mask")
            )
        return candidates_df.drop(*VOLUME, "page", "bit")

    def matching_lines(self, patterns: Sequence[str]) -> DataFrame:
        """Return one row per line and matching ``pattern_id``."""
        conditions = [matches("text", pattern) for pattern in patterns]
        return self.candidates(patterns).filter(
            _select_by_pattern(conditions, F.lit(False))
        )

    def all_matches(self, patterns: Sequence[str]) -> DataFrame:
        """Return one row per non-overlapping match, scanning left to right, without the line text.

        ``match_start`` is a 1-based code point offset, and ``matched`` is the substring as stored.
        """
        lines = self.candidates(patterns)
        key = ["pattern_id", *lines.drop("pattern_id", "text").columns]
        no_match = F.array().cast("array<struct<gap: string, matched: string>>")
        segments = _select_by_pattern(
            [_extract_gaps_and_matches("text", pattern) for pattern in patterns],
            no_match,
        )
        matches_df = (
            lines.select(*key, F.posexplode(segments).alias("_number", "_piece"))
            .select(
                *key, "_number", F.length("_piece.gap").alias("_gap"), "_piece.matched"
            )
            .dropna(subset="matched")
        )
        cumulative_window = Window.partitionBy(*key).orderBy("_number")
        end = F.sum(F.col("_gap") + F.length("matched")).over(cumulative_window)
        start = (end - F.length("matched") + 1).cast("int")
        return matches_df.select(*key, start.alias("match_start"), "matched")

    def _pages(self, predicates: Mapping[int, Demand]) -> DataFrame:
        """Return the candidate line ``mask`` per ``pattern_id`` and page, omitting empty masks."""
        prefix_stats = self._look_up(_collect_substrings(predicates))
        line_counts = {prefix: stats.n for prefix, stats in prefix_stats.items()}
        plans = {
            pattern_id: select_cheapest_predicate(predicate, line_counts)[0]
            for pattern_id, predicate in predicates.items()
        }
        prefixes = _collect_substrings(plans) & prefix_stats.keys()
        shards = {shard for prefix in prefixes for shard in prefix_stats[prefix].shards}
        masks = [
            F.struct(
                F.lit(pattern_id).alias("pattern_id"),
                _build_line_mask(plan).alias("mask"),
            )
            for pattern_id, plan in plans.items()
        ]
        page_key = [*VOLUME, "page"]
        if len(prefixes) <= MAX_PREDICATES:
            gram_filter = any_of(
                [F.col("gram").startswith(prefix) for prefix in sorted(prefixes)]
            )
        else:
            gram_filter = _gram_starts_with(prefixes)
        return (
            build_page_masks(self.postings.in_shards(shards).filter(gram_filter))
            .groupBy(*page_key)
            .agg(F.array(*masks).alias("_masks"))
            .select(*page_key, F.inline("_masks"))
            .filter(F.col("mask") != 0)
        )

    def _look_up(self, prefixes: set[str]) -> dict[str, Row]:
        """Map each prefix found to an upper bound ``n`` on its line count and its ``shards``."""
        gram_prefixes = F.array(
            *[F.left("gram", F.lit(size)) for size in range(1, GRAM_SIZE + 1)]
        )
        stats_df = (
            self.grams.rows.withColumn("stem", F.explode(gram_prefixes))
            .filter(F.col("stem").isin(*prefixes))
            .groupBy("stem")
            .agg(F.sum("n").alias("n"), F.collect_set("shard").alias("shards"))
        )
        return {row.stem: row for row in stats_df.collect()}


def _collect_substrings(predicates: Mapping[int, Demand]) -> set[str]:
    leaves = iter_leaves(AllOf(tuple(predicates.values())))
    return {substring for leaf in leaves for substring in leaf.choices}


def _gram_starts_with(prefixes: Iterable[str]) -> Column:
    """Check whether ``gram`` starts with any given prefix, using one ``isin`` per prefix length."""
    by_length = groupby(sorted(prefixes, key=lambda prefix: (len(prefix), prefix)), len)
    return any_of(
        [F.left("gram", F.lit(length)).isin(*group) for length, group in by_length]
    )


def _build_line_mask(demand: Demand) -> Column:
    """Aggregate a page's postings into a bitmask of the lines that satisfy the predicate."""
    if isinstance(demand, AnySubstring):
        return F.bit_or(
            F.when(_gram_starts_with(demand.choices), F.col("mask")).otherwise(0)
        )
    masks = map(_build_line_mask, demand.parts)
    if isinstance(demand, AllOf):
        return reduce(lambda left, right: left.bitwiseAND(right), masks)
    return reduce(lambda left, right: left.bitwiseOR(right), masks)


def _select_by_pattern(values: Sequence[Column], default: Column) -> Column:
    """Select each row's value by ``pattern_id``. Patterns stay literals, so they compile once."""
    case_expr = F.when(F.isnull("pattern_id"), default)
    for pattern_id, value in enumerate(values, start=1):
        case_expr = case_expr.when(F.col("pattern_id") == pattern_id, value)
    return case_expr


def _extract_gaps_and_matches(text: str, pattern: str) -> Column:
    """Pair each match with the unmatched text before it. Trailing text has a null match."""
    pattern = restrict_to_code_point_boundaries(pattern)
    matched = F.regexp_extract_all(text, F.lit(pattern), 0)
    # split() omits the gap before a zero-length match at the start of the text.
    gaps = F.array_prepend(F.split(text, pattern), "")
    gap_count = F.size(matched) + 1
    return F.arrays_zip(
        F.slice(gaps, -gap_count, gap_count).alias("gap"), matched.alias("matched")
    )
