"""Per-task indexing and search over complete strata of a length-stratified inverted index.

A stratum contains documents with the same length normaliser ``m``; large strata are split by
``part``. A run is a posting list of the stratum ``members`` that contain a term with the same
frequency. A membership row, stored under the empty term, lists the members' ``keys``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lexmill.functions.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)
from lexmill.llm.words import PUNCTUATION_TABLE, Words

MEMBERSHIP_TERM = ""


def invert(
    schema: pa.Schema, rows: pa.RecordBatch, edges: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each stratum's membership row and runs, given ``m``, ``part``, ``key`` and ``text``."""
    for stratum in (rows[start:end] for start, end in pairwise(edges)):
        words = Words.split(stratum["text"], PUNCTUATION_TABLE)
        encoded = words.strings().dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64) * len(
            stratum
        ) + lengths_to_segment_ids(words.counts)
        codes, tf = np.unique(codes, return_counts=True)
        term_ids, doc_ids = np.divmod(codes, len(stratum))
        run_keys = term_ids * tf.max() - tf
        order = np.argsort(run_keys, kind="stable")
        run_offsets = find_run_offsets(run_keys[order])
        first_postings = order[run_offsets[:-1]]

        vocab = pa.concat_arrays(
            [encoded.dictionary, pa.array([MEMBERSHIP_TERM], pa.large_string())]
        )
        key_offsets = np.append(0, np.full(len(run_offsets), len(stratum)))
        columns = {
            "term": vocab.take(np.append(len(vocab) - 1, term_ids[first_postings])),
            "m": pa.repeat(stratum["m"][0], len(run_offsets)),
            "part": pa.repeat(stratum["part"][0], len(run_offsets)),
            "tf": np.append(0, tf[first_postings]),
            "members": pa.ListArray.from_arrays(
                np.append(0, run_offsets), doc_ids[order]
            ),
            "keys": pa.ListArray.from_arrays(key_offsets, stratum["key"]),
        }
        yield pa.record_batch(columns).cast(schema)


class Shard:
    """An in-memory index of strata, from membership rows and runs with ``term_id`` and ``impact``.

    The impact is the score a run's term contributes to each of its documents. A cell groups one
    term's runs in one stratum, by descending impact. ``visits`` counts the strata scored so far.
    """

    def __init__(self, rows: pa.RecordBatch):
        m, part = (rows[name].to_numpy() for name in ("m", "part"))
        stratum_ids = part * (m.max() + 1) + m
        is_membership = np.asarray(rows["term_id"].is_null())
        stratum_order = np.argsort(stratum_ids[is_membership])
        member_keys = rows["keys"].filter(is_membership).take(stratum_order)
        self.keys, self.visits = member_keys.flatten(), 0
        self._sizes = member_keys.value_lengths().to_numpy()
        self._origins = lengths_to_offsets(self._sizes)
        self._key_ranks = pc.rank(self.keys).to_numpy()
        self._scores = np.zeros(len(self.keys), np.int64)

        strata = np.searchsorted(stratum_ids[is_membership][stratum_order], stratum_ids)
        runs = rows.drop_columns("keys").append_column("stratum", pa.array(strata))
        sort_keys = [
            ("term_id", "ascending"),
            ("stratum", "ascending"),
            ("impact", "descending"),
        ]
        runs = runs.filter(~is_membership).sort_by(sort_keys)
        terms, strata, self._impacts = (runs[name].to_numpy() for name, _ in sort_keys)
        self._run_sizes = runs["members"].value_lengths().to_numpy()
        self._run_edges = lengths_to_offsets(self._run_sizes)
        local_doc_ids = runs["members"].flatten().to_numpy()
        self._documents = local_doc_ids + self._origins[strata].repeat(self._run_sizes)
        self._cell_edges = find_run_offsets(terms, strata)
        first_runs = self._cell_edges[:-1]
        self._cell_terms = terms[first_runs]
        self._cell_strata = strata[first_runs]
        self._cell_bounds = self._impacts[first_runs]

    def best(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` documents for distinct terms, as indices into ``keys`` and scores.

        A stratum's score upper bound is the sum of each term's maximum impact in it. Strata are
        scored in descending order of bound, in batches that double in size. The search terminates
        early once the next bound is below the k-th score.
        """
        start, end = (
            np.searchsorted(self._cell_terms, terms, side) for side in ("left", "right")
        )
        cells = concat_ranges(start, end - start)
        bounds = np.zeros(len(self._sizes), np.int64)
        np.add.at(bounds, self._cell_strata[cells], self._cell_bounds[cells])
        order = np.argsort(-bounds)
        stratum_ranks = np.argsort(order)[self._cell_strata[cells]]

        doc_ids, scores = np.empty((2, 0), np.int64)
        visited, min_score = 0, 1
        while visited < (n_candidates := np.count_nonzero(bounds >= min_score)):
            batch_end = min(2 * visited + 1, n_candidates)
            batch_cells = cells[
                (stratum_ranks >= visited) & (stratum_ranks < batch_end)
            ]
            hits, hit_scores = self._visit(
                order[visited:batch_end], batch_cells, min_score
            )
            doc_ids = np.append(doc_ids, hits)
            scores = np.append(scores, hit_scores)
            top_k = np.lexsort((self._key_ranks[doc_ids], -scores))[:k]
            doc_ids, scores = doc_ids[top_k], scores[top_k]
            visited = batch_end
            min_score = scores[-1] if len(scores) == k else 1
        self.visits += visited
        return doc_ids, scores

    def _visit(
        self, strata: np.ndarray, cells: np.ndarray, min_score: int
    ) -> tuple[np.ndarray, np.ndarray]:
        first_runs = self._cell_edges[cells]
        runs = concat_ranges(first_runs, self._cell_edges[cells + 1] - first_runs)
        sizes = self._run_sizes[runs]
        doc_ids = concat_ranges(self._origins[strata], self._sizes[strata])
        self._scores[doc_ids] = 0
        postings = self._documents[concat_ranges(self._run_edges[runs], sizes)]
        np.add.at(self._scores, postings, self._impacts[runs].repeat(sizes))
        hits = doc_ids[self._scores[doc_ids] >= min_score]
        return hits, self._scores[hits]


def search_shard(k: int, queries: pa.RecordBatch, rows: pa.RecordBatch) -> list:
    """Return query, score and key columns for a shard's top ``k`` hits per query's ``term_ids``."""
    shard = Shard(rows)
    results = [shard.best(terms.values.to_numpy(), k) for terms in queries["term_ids"]]
    doc_ids, scores = map(np.concatenate, zip(*results))
    query_ids = queries["query"].to_numpy().repeat([len(hits) for hits, _ in results])
    return [query_ids, scores, shard.keys.take(doc_ids)]
