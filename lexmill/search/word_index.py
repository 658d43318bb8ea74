"""A positional inverted index for keyword-in-context and phrase search.

The words of a work form one sequence with a 1-based ``word_pos``, so phrases match across line
breaks and lines without words, but never across works. The index has three tables:

- ``postings``: each word's positions, with line and chapter, sharded by word;
- ``vocabulary``: each word's frequency, used to pick the most selective query terms;
- ``passages``: the words in reading order, sharded by work and ``stretch`` (a long position range).
"""

from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from lexmill.functions.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from lexmill.functions.text import words
from lexmill.operators.distribution import broadcast_if_small, ship_library
from lexmill.operators.ordering import add_running_totals
from lexmill.operators.structure import (
    ANY_HEADING_PATTERN,
    BOOK_KEY,
    OFFSET_COLUMN,
    is_heading,
)
from lexmill.operators.tokens import count_by
from lexmill.search.shards import ShardedTable, estimate_shard_count
from lexmill.sources.word_lists import word_list
from lexmill.sources.workspace import staged, staged_briefly

# Lines are split at passage boundaries, every 2^5 words, so that the context of a position can be
# fetched with an equi-join. Each stretch of 2^15 words is stored in a single shard.
PASSAGE_BITS = 5
STRETCH_BITS = 15
CONTEXT_WORDS = 5
# Skip the postings of a word more than this many times as frequent as the phrase's rarest word:
# verifying the candidates against their passages is cheaper.
PROBE_RATIO = 32
# Number of Arrow batches of passages that a task groups into posting lists at a time.
GATHERED_BATCHES = 16

POSITION_COLUMNS = ("word_pos", "linenumber", "chapter")
PROBE_SCHEMA = pa.schema(
    {
        "phrase": pa.string(),
        "word": pa.string(),
        "step": pa.int32(),
        "probes": pa.int32(),
    }
)


@dataclass(frozen=True)
class WordIndex:
    """A persisted positional index. Create one with ``build`` and load it with ``open``."""

    passages: ShardedTable
    postings: ShardedTable
    vocabulary: ShardedTable

    @classmethod
    def build(
        cls,
        lines: DataFrame,
        folder: str,
        by: Sequence[str] = BOOK_KEY,
        position: str = OFFSET_COLUMN,
        heading_pattern: str = ANY_HEADING_PATTERN,
        shards: int | None = None,
    ) -> "WordIndex":
        """Index every word in ``lines``, including stop words, in a single scan of the text.

        The ``by`` columns identify the work and must not be null. Blank and null lines count
        towards line numbers.
        """
        heading_flag = is_heading(heading_pattern).cast("int").alias("opens")
        tokenized = lines.select(
            *by, position, heading_flag, words("text").alias("words")
        )
        word_count = F.zeroifnull(F.array_size("words")).alias("size")
        packed_df = tokenized.select("*", word_count).withColumns(_pack_words())
        with staged_briefly(packed_df, "line-words") as staged_df:
            fragments = _split_into_passages(staged_df, by, position)
            return cls.from_content(
                fragments,
                folder,
                [*by, "stretch"],
                shards or estimate_shard_count(staged_df),
            )

    @classmethod
    def from_content(
        cls, fragments: DataFrame, folder: str, key: Sequence[str], shards: int
    ) -> "WordIndex":
        """Write passage rows sharded by work and stretch, then derive postings and vocabulary."""
        by = key[:-1]
        packed_df = fragments.withColumns(_pack_words())
        path = f"{folder}/passages"
        passages = ShardedTable.write(
            packed_df, path, key, shards, ["first"], unpacked=_unpack_words()
        )

        def explode_postings(posting_lists: DataFrame) -> DataFrame:
            return posting_lists.select(
                "word", F.inline(F.arrays_zip(*by, *POSITION_COLUMNS)), "shard"
            )

        posting_lists = _collect_position_lists(passages.rows, by)
        path = f"{folder}/postings"
        sort_cols = [*by, "word_pos"]
        postings = ShardedTable.write(
            posting_lists, path, ["word"], shards, sort_cols, expand=explode_postings
        )
        counts = count_by(postings.rows, ["word"])
        vocabulary = ShardedTable.write(
            counts, f"{folder}/vocabulary", ["word"], shards
        )
        return cls(passages, postings, vocabulary)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "WordIndex":
        """Open an index created by ``build``. Raise ``InputError`` if missing or incomplete."""
        table_names = ("passages", "postings", "vocabulary")
        return cls(
            *[ShardedTable.open(spark, f"{folder}/{name}") for name in table_names]
        )

    @property
    def content(self) -> ShardedTable:
        """The base table from which the other tables are derived."""
        return self.passages

    @property
    def by(self) -> Sequence[str]:
        """The key columns that identify a work."""
        return self.passages.key[:-1]

    def places(self, terms: Collection[str]) -> DataFrame:
        """Return the postings for ``terms``: ``word``, work key, ``word_pos``, line and chapter."""
        return self.postings.with_values(terms)

    def concordance(
        self, phrases: Collection[str], context: int = CONTEXT_WORDS
    ) -> DataFrame:
        """Return all phrase matches, including overlapping ones, with left and right context.

        Each ``phrase`` is tokenized like any other text; one without words has no matches.
        ``word_pos``, ``linenumber`` and ``chapter`` refer to the first word of the match.
        ``left_context`` and ``right_context`` hold up to ``context`` space-separated words.

        Candidates are generated from the postings of each phrase's rarer words. Only their
        passages are fetched, both to verify the match and to extract the context.
        """
        if context < 0:
            raise ValueError("the context cannot be negative")
        queries = word_list(self.postings.rows.sparkSession, dict.fromkeys(phrases))
        queries = queries.select(
            F.col("word").alias("phrase"), words("word").alias("wanted")
        )
        length = F.size("wanted")
        spans = self._candidates(dict(queries.collect())).join(
            F.broadcast(queries), "phrase"
        )
        spans = spans.withColumns(
            {
                "low": F.greatest(F.col("word_pos") - context, F.lit(1)),
                "high": F.col("word_pos") + length - 1 + context,
            }
        )
        offset = (F.col("word_pos") - F.col("low")).cast("int")
        hits = self._read(spans).filter(
            F.slice("words", offset + 1, length) == F.col("wanted")
        )
        left = F.slice("words", 1, offset)
        right = F.slice("words", offset + length + 1, context)
        return hits.select(
            "phrase",
            *self.by,
            *POSITION_COLUMNS,
            F.array_join(left, " ").alias("left_context"),
            F.array_join(right, " ").alias("right_context"),
        )

    def near(self, word: str, other_word: str, distance: int) -> DataFrame:
        """Pair each occurrence of ``word`` with each ``other_word`` within ``distance`` words.

        ``other_pos`` is the position of ``other_word``. Only the two words' postings are read,
        and they are joined on position buckets of ``distance`` words.
        """
        if distance < 1:
            raise ValueError("the distance must be at least one word")
        bucket = F.floor(F.col("word_pos") / distance)
        nearby_buckets = F.explode(F.sequence(bucket - 1, bucket + 1))
        left_df = self.places([word]).drop("word").withColumn("_window", nearby_buckets)
        right_df = self.places([other_word]).select(
            *self.by, bucket.alias("_window"), F.col("word_pos").alias("other_pos")
        )
        in_range = F.abs(F.col("other_pos") - F.col("word_pos")).between(1, distance)
        return (
            left_df.join(right_df, [*self.by, "_window"])
            .filter(in_range)
            .drop("_window")
        )

    def _candidates(self, phrases: Mapping[str, Sequence[str]]) -> DataFrame:
        """Find each start ``word_pos`` where a phrase's probed words all match at their offsets."""
        query_terms = {word for terms in phrases.values() for word in terms}
        counts = Counter()
        for word, n in self.vocabulary.with_values(query_terms).collect():
            counts[word] += n
        probes = []
        for phrase, terms in phrases.items():
            offsets = _select_probe_offsets([counts[word] for word in terms])
            probes += [
                (phrase, terms[offset], offset, len(offsets)) for offset in offsets
            ]
        probe_table = pa.Table.from_pylist(
            [dict(zip(PROBE_SCHEMA.names, row)) for row in probes], PROBE_SCHEMA
        )
        postings = self.places(set(probe_table["word"].to_pylist()))
        start = (F.col("word_pos") - F.col("step")).alias("word_pos")
        return (
            postings.join(
                F.broadcast(postings.sparkSession.createDataFrame(probe_table)), "word"
            )
            .groupBy("phrase", "probes", *self.by, start)
            .count()
            .filter((F.col("count") == F.col("probes")) & (F.col("word_pos") > 0))
            .drop("probes", "count")
        )

    def _read(self, spans: DataFrame) -> DataFrame:
        """Add the ``words`` from ``low`` to ``high``, and the line and chapter of ``word_pos``."""
        lookups = staged(
            _explode_passages(spans, F.col("low"), F.col("high")), "phrase-candidates"
        )
        first = F.col("first")
        last = F.col("first") + F.size("words") - 1
        low = F.greatest("low", first)
        high = F.least("high", last)
        fragment = F.struct("first", _slice_words(first, low, high).alias("words"))
        preceding_start = F.when(first <= F.col("word_pos"), first)
        return (
            self.passages.around(lookups)
            .join(broadcast_if_small(lookups), [*self.passages.key, "passage"])
            .filter(low <= high)
            .groupBy(*spans.columns)
            .agg(
                F.flatten(F.sort_array(F.collect_list(fragment))["words"]).alias(
                    "words"
                ),
                *[
                    F.max_by(name, preceding_start).alias(name)
                    for name in ("linenumber", "chapter")
                ],
            )
        )


def _select_probe_offsets(counts: Sequence[int]) -> list[int]:
    """Return the offsets of the phrase words to look up, or none if any word never occurs."""
    return [
        offset for offset, n in enumerate(counts) if 0 < n <= PROBE_RATIO * min(counts)
    ]


def _collect_position_lists(fragments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Group the work keys and positions of each ``word`` into arrays to reduce shuffle size."""
    columns = [*by, *POSITION_COLUMNS]
    batches_per_chunk = GATHERED_BATCHES
    fragments = fragments.withColumnRenamed("first", "word_pos").select(
        "words", *columns
    )

    def build_posting_lists(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        while chunk := list(islice(batches, batches_per_chunk)):
            batch = pa.concat_batches(chunk)
            lengths = batch["words"].value_lengths().to_numpy()
            encoded = batch["words"].flatten().dictionary_encode()
            order = np.argsort(encoded.indices.to_numpy(), kind="stable")
            row_indices, offsets = lengths_to_segment_ids(lengths)[
                order
            ], lengths_to_offsets(np.bincount(encoded.indices))
            values = {
                name: batch[name].take(row_indices)
                for name in columns
                if name != "word_pos"
            }
            values["word_pos"] = concat_ranges(batch["word_pos"].to_numpy(), lengths)[
                order
            ]
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values[name]) for name in columns
            ]
            yield pa.record_batch(
                [encoded.dictionary, *list_arrays], ["word", *columns]
            )

    ship_library(fragments.sparkSession)
    schema = StructType().add("word", "string")
    for name in columns:
        schema.add(name, ArrayType(fragments.schema[name].dataType))
    return fragments.mapInArrow(build_posting_lists, schema)


def _pack_words() -> dict[str, Column]:
    """Pack ``words`` into one string, which has half the shuffle size of an array."""
    return {"words": F.array_join("words", " ")}


def _unpack_words() -> dict[str, Column]:
    return {"words": F.split("words", " ")}


def _split_into_passages(
    lines: DataFrame, by: Sequence[str], position: str
) -> DataFrame:
    """Split each line's ``words`` by passage, with each fragment's start position in ``first``."""
    word_count = F.col("size")
    increments = {"linenumber": F.lit(1), "chapter": F.col("opens"), "last": word_count}
    numbered = add_running_totals(lines, by, position, increments).filter(
        word_count > 0
    )
    start = F.col("last") - word_count + 1
    end = F.col("last")
    low = F.greatest(start, F.shiftleft("passage", PASSAGE_BITS))
    high = F.least(end, F.shiftleft(F.col("passage") + 1, PASSAGE_BITS) - 1)
    fragment_cols = [low.alias("first"), _slice_words(start, low, high).alias("words")]
    location_cols = [*by, "stretch", "passage", "linenumber", "chapter"]
    return _explode_passages(numbered.withColumns(_unpack_words()), start, end).select(
        *location_cols, *fragment_cols
    )


def _explode_passages(df: DataFrame, low: Column, high: Column) -> DataFrame:
    """Explode to one row per ``passage`` overlapping the word range, and add its ``stretch``."""
    passage_ids = F.sequence(
        F.shiftright(low, PASSAGE_BITS), F.shiftright(high, PASSAGE_BITS)
    )
    stretch_id = F.shiftright("passage", STRETCH_BITS - PASSAGE_BITS)
    return df.withColumn("passage", F.explode(passage_ids)).withColumn(
        "stretch", stretch_id
    )


def _slice_words(first: Column, low: Column, high: Column) -> Column:
    return F.slice("words", (low - first + 1).cast("int"), (high - low + 1).cast("int"))
