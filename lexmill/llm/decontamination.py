"""Detect benchmark contamination in training documents with word-level Wu-Manber search.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so matching
ignores case, punctuation and line breaks. The patterns are sliding windows of ``window``
consecutive words from each benchmark item, or the entire item if it is shorter.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast, SparkConf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.arrays import concat_ranges
from lexmill.llm.columns import as_text, join_lookup, with_struct_fields
from lexmill.llm.tasks import struct_array, text_udf
from lexmill.llm.words import PUNCTUATION_TABLE, Words
from lexmill.llm.wu_manber import WuManber
from lexmill.sources.workspace import staged

WINDOW_WORDS = 10
MIN_BLOCK_BYTES = 8 * 2**20
MAX_BLOCK_BYTES = 256 * 2**20
# Peak memory a Python process needs to build or query an index, as a multiple of the block size.
MEMORY_PER_BYTE = 64

PASSAGE_TYPE = pa.struct(
    {name: pa.int64() for name in ("first_word", "end_word", "start", "end")}
)
CONTAMINATION_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "passages": pa.list_(PASSAGE_TYPE),
    }
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = WINDOW_WORDS,
    block_bytes: int | None = None,
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark of ``item_id`` and ``text``.

    ``n_hit`` counts how many of the document's ``n_words`` fall within a matched window.
    ``item_ids`` lists the matched items as sorted strings. ``passages`` holds runs of matched words
    as zero-based word ranges ``[first_word, end_word)`` and code point ranges ``[start, end)``.

    The benchmark is broadcast in blocks of about ``block_bytes`` (default: ``block_size``), with
    one scan of the documents per block. A single block needs no shuffle; matches from additional
    blocks are merged with a join.

    Null and empty texts have no words in either input. Duplicate item ids are listed once, and
    items with a null id match words but are not listed. An empty benchmark matches nothing. Texts
    are never truncated. Every row gets a result, including duplicates, and existing columns with
    the output names are overwritten. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    sc = documents.sparkSession.sparkContext
    content = as_text(text)
    digest = F.sha2(content, 256)
    blocks = _iter_benchmark_blocks(benchmark, block_bytes or block_size(sc.getConf()))
    index = sc.broadcast(BenchmarkIndex(next(blocks), window))
    prior_hits = []
    for block in blocks:
        texts = documents.select(digest.alias("digest"), content.alias("text"))
        hits = with_struct_fields(texts, _search_index(index, F.col("text"))).filter(
            F.col("n_hit") > 0
        )
        prior_hits.append(
            staged(hits.select("digest", "item_ids", "passages").distinct(), "hits")
        )
        index.destroy()
        index = sc.broadcast(BenchmarkIndex(block, window))
    if not prior_hits:
        return with_struct_fields(documents, _search_index(index, content))

    agg_exprs = [
        F.flatten(F.collect_list(name)).alias(name) for name in ("item_ids", "passages")
    ]
    merged = (
        reduce(DataFrame.union, prior_hits).groupBy("digest").agg(F.struct(*agg_exprs))
    )
    joined, hits_col = join_lookup(documents, digest, merged)
    return with_struct_fields(
        joined, _search_index(index, content, F.col(hits_col))
    ).drop(hits_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Return the original rows for which ``find_contamination`` finds no match."""
    wrapped = documents.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    annotated = find_contamination(wrapped, benchmark, window=window)
    return annotated.filter(F.col("n_hit") == 0).select("row.*")


def block_size(conf: SparkConf) -> int:
    """Return the block size in bytes that fits the non-heap memory of both the driver and a task.

    Increasing ``spark.driver.memoryOverhead`` and the executors' ``memoryOverhead`` or
    ``pyspark.memory`` therefore reduces the number of document scans.
    """

    def get_memory_bytes(name: str) -> int:
        return conf._jconf.getSizeAsMb(f"spark.{name}", "0") * 2**20

    cores = int(conf.get("spark.executor.cores", "1"))
    task_slots = max(cores // int(conf.get("spark.task.cpus", "1")), 1)
    executor_memory = get_memory_bytes("executor.pyspark.memory") or get_memory_bytes(
        "executor.memoryOverhead"
    )
    memory_budget = min(
        executor_memory // task_slots, get_memory_bytes("driver.memoryOverhead")
    )
    return min(max(memory_budget // MEMORY_PER_BYTE, MIN_BLOCK_BYTES), MAX_BLOCK_BYTES)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, str]]]:
    block, size = [], 0
    items = benchmark.select(F.col("item_id").cast("string"), as_text("text"))
    for item_id, text in items.toLocalIterator():
        if size >= block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text.encode()) + len(str(item_id))
    yield block


def _search_index(index: Broadcast, *columns: Column) -> Column:
    return text_udf(lambda *arrays: index.value.search(*arrays), CONTAMINATION_TYPE)(
        *columns
    )


class _WindowIndex(NamedTuple):
    """Inverted index for one window width. Window i occurs in ``items[edges[i]:edges[i + 1]]``."""

    matcher: WuManber
    edges: np.ndarray
    items: np.ndarray


class BenchmarkIndex:
    """Search index over benchmark items, given as (id, text) pairs.

    Each window width has its own matcher; otherwise a one-word item would cap every shift at one.
    """

    def __init__(self, items: Sequence[tuple[str | None, str]], window: int):
        self._ids = [item_id for item_id, _ in items]
        words = Words.split(
            pa.array([text for _, text in items], pa.string()), PUNCTUATION_TABLE
        )
        encoded = words.strings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy()
        self._windows = []
        widths = np.minimum(words.counts, window)
        for width in np.unique(widths[widths > 0]).tolist():
            item_indices = np.flatnonzero(widths == width)
            counts = words.counts[item_indices] - width + 1
            windows = sliding_window_view(word_ids, width)[
                concat_ranges(words.edges[item_indices], counts)
            ]
            patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
            pattern_ids, postings = np.unique(
                [pattern_ids.ravel(), np.repeat(item_indices, counts)], axis=1
            )
            offsets = np.searchsorted(pattern_ids, np.arange(len(patterns) + 1))
            self._windows.append(_WindowIndex(WuManber(patterns), offsets, postings))

    def search(
        self, texts: pa.Array, prior_hits: pa.Array | None = None
    ) -> pa.StructArray:
        """Find matches in ``texts`` and merge them with ``prior_hits`` from earlier blocks."""
        words = Words.split(texts, PUNCTUATION_TABLE)
        word_ids = (
            pc.index_in(words.strings(), self._vocabulary).fill_null(-1).to_numpy()
        )
        hit_mask = np.zeros(len(word_ids), bool)
        item_ids = [set() for _ in range(len(texts))]
        for matcher, offsets, postings in self._windows:
            positions, patterns = matcher.search(word_ids)
            rows = np.searchsorted(words.edges, positions, "right") - 1
            within_text = positions + matcher.width <= words.edges[rows + 1]
            for step in range(matcher.width):
                hit_mask[positions[within_text] + step] = True
            for row, pattern in np.unique(
                [rows[within_text], patterns[within_text]], axis=1
            ).T:
                item_ids[row].update(
                    self._ids[i]
                    for i in postings[offsets[pattern] : offsets[pattern + 1]]
                )
        for row, row_hits in enumerate(
            [] if prior_hits is None else prior_hits.to_pylist()
        ):
            if row_hits:
                item_ids[row].update(row_hits["item_ids"])
                for passage in row_hits["passages"]:
                    hit_mask[words.edges[row] :][
                        passage["first_word"] : passage["end_word"]
                    ] = True

        n_hit = np.diff(np.searchsorted(np.flatnonzero(hit_mask), words.edges))
        passages = [
            _find_passages(words, row, hit_mask) if n else []
            for row, n in enumerate(n_hit)
        ]
        sorted_ids = [sorted(ids - {None}) for ids in item_ids]
        return struct_array(
            CONTAMINATION_TYPE, words.counts, n_hit, sorted_ids, passages
        )


def _find_passages(
    words: Words, row: int, hit_mask: np.ndarray
) -> list[tuple[int, int, int, int]]:
    word_slice = slice(words.edges[row], words.edges[row + 1])
    boundaries = np.flatnonzero(
        np.diff(hit_mask[word_slice], prepend=False, append=False)
    )
    first, end = boundaries[::2], boundaries[1::2]
    text_start = words.origins[row]
    continuations = np.flatnonzero(
        words.data[text_start : words.origins[row + 1]] >> 6 == 0b10
    )
    byte_offsets = (
        np.array([words.starts[word_slice][first], words.ends[word_slice][end - 1]])
        - text_start
    )
    code_points = byte_offsets - np.searchsorted(continuations, byte_offsets)
    return list(zip(first.tolist(), end.tolist(), *code_points.tolist()))
