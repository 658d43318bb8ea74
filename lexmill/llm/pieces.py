"""Encoding and decoding with a SentencePiece BPE model.

Each Arrow batch is normalised, split into words, and dictionary-encoded. Only the distinct words go
through the BPE merges in ``pair_agenda``; their ids are then gathered for every occurrence. There
is no shuffle. The sentencepiece library loads the model, normalises text and validates each batch.
"""

import re
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lexmill.functions.arrays import lengths_to_offsets, chunk_slices, concat_ranges
from lexmill.llm.columns import as_text, with_struct_fields
from lexmill.llm.pair_agenda import BpeMerger
from lexmill.llm.piece_file import PieceFile
from lexmill.llm.tasks import CHUNK_ELEMENTS, list_udf, struct_array, text_udf
from lexmill.llm.tokenizer import read_vocabulary
from lexmill.llm.words import string_bytes

DEFAULT_FILE = "piece_bpe_32k.model"
# Normalisation replaces each space with this marker.
SPACE = "▁"
# Placeholder for user-defined symbols during BPE. It cannot occur in text and is never merged.
FROZEN_MARKER = "\ud800"
# Larger batches have a lower proportion of distinct words, so deduplication saves more work.
ENCODE_BYTES = 8 * 2**20
CHECKED_WORDS = 1024

TOKEN_IDS_TYPE = pa.list_(pa.int32())
ROUND_TRIP_TYPE = pa.struct({"token_ids": TOKEN_IDS_TYPE, "decoded": pa.string()})


class LibraryMismatchError(ValueError):
    """The result differs from sentencepiece's, which can happen if pieces are marked as unused."""


class PieceModel:
    """A SentencePiece model that can be serialised and sent to executors.

    User-defined symbols, such as chat template tags, are matched leftmost-longest and never split.
    Loading a non-BPE model raises a ``ValueError`` immediately.

    With ``check``, the ids of every distinct word in a batch and every decoded text are validated
    against the sentencepiece library. Any difference raises a ``LibraryMismatchError``.
    """

    def __init__(self, model: bytes, check: bool = True):
        self._model, self._check = model, check
        self._library = sp = SentencePieceProcessor(model_proto=model, num_threads=1)
        metadata = PieceFile.read(model)
        if not metadata.merges:
            raise ValueError("expected a SentencePiece model of the merge (BPE) type")
        self.size = sp.get_piece_size()
        pieces = sp.id_to_piece(list(range(self.size)))
        special = (sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused)
        normal_ids = {
            piece: n for n, piece in enumerate(pieces) if not any(f(n) for f in special)
        }
        self._agenda = BpeMerger(normal_ids, sp.get_score(list(range(self.size))))
        self._user_ids = {pieces[n]: n for n in metadata.user_ids}
        longest_first = sorted(self._user_ids, key=len, reverse=True)
        self._user_symbol = re.compile("|".join(map(re.escape, longest_first)))
        self._added_spaces = sp.normalize("a").index("a")
        self._spans_words = any(
            re.search(f"[^{SPACE}]{SPACE}", piece) for piece in normal_ids
        )

        byte_ids = {
            int(piece[1:-1], 16): n for n, piece in enumerate(pieces) if sp.is_byte(n)
        }
        self._byte_ids = np.array([n for _, n in sorted(byte_ids.items())], np.int32)
        self._byte_values = np.zeros(self.size, np.uint8)
        self._byte_values[self._byte_ids] = sorted(byte_ids)

        # The decode table has two forms of each piece: mid-text, and start-of-text without the
        # prefix space that encoding adds. The last entry replaces invalid UTF-8 bytes.
        initial = [sp.decode([n]).encode() for n in range(self.size)]
        for value, n in byte_ids.items():
            initial[n] = bytes([value])
        interior = list(initial)
        for piece, n in normal_ids.items():
            interior[n] = piece.replace(SPACE, " ").encode()
        self._is_spelled = np.array(list(map(bool, interior)))
        self._spellings = pa.array(
            [*interior, *initial, "�".encode()], pa.large_binary()
        )

    def __reduce__(self):
        return _get_cached_model, (self._model, self._check)

    @staticmethod
    def load(path: str | None = None, check: bool = True) -> "PieceModel":
        """Load a ``.model`` file, defaulting to the 32k vocabulary in TOKENIZER_DIR."""
        return _get_cached_model(read_vocabulary(path, DEFAULT_FILE), check)

    def encode(
        self, df: DataFrame, text: str = "text", name: str = "token_ids"
    ) -> DataFrame:
        """Add or replace column ``name`` with each full text's token ids, without BOS or EOS.

        Null and empty texts yield no ids, and input text never produces a control id. Each text is
        encoded by a single task regardless of length, in O(n log n) time even if it is one word.
        Duplicate rows are preserved, and empty input gives empty output.
        """
        encode_udf = text_udf(self.encode_batch, TOKEN_IDS_TYPE, ENCODE_BYTES)
        return df.withColumn(name, encode_udf(as_text(text)))

    def decode(
        self, df: DataFrame, ids: str = "token_ids", name: str = "text"
    ) -> DataFrame:
        """Add or replace column ``name`` with the text decoded from each row's token ids.

        A null or empty list decodes to an empty string. Control ids produce no text, null and
        out-of-vocabulary ids map to the unknown piece, and invalid UTF-8 bytes become U+FFFD.
        """
        token_ids = F.coalesce(F.col(ids).try_cast("array<int>"), F.array())
        return df.withColumn(name, list_udf(self.decode_batch, pa.string())(token_ids))

    def round_trip(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Encode and decode in a single worker, adding ``token_ids`` and ``decoded`` columns.

        Where ``decoded`` differs from the input, the model's normalisation was lossy.
        """

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = self.encode_batch(texts)
            chunks = chunk_slices(ids.value_lengths().to_numpy(), CHUNK_ELEMENTS)
            decoded = pa.concat_arrays(
                [self.decode_batch(ids[chunk]) for chunk in chunks]
            )
            return struct_array(ROUND_TRIP_TYPE, ids, decoded)

        round_trip_udf = text_udf(round_trip_batch, ROUND_TRIP_TYPE, ENCODE_BYTES)
        return with_struct_fields(df, round_trip_udf(as_text(text)))

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of non-null texts as lists of token ids."""
        normalised = pa.array(
            map(self._library.normalize, texts.to_pylist()), pa.large_string()
        )
        words, text_offsets = self._cut_words(normalised)
        encoded = words.dictionary_encode()
        distinct_word_ids = self._encode_words(encoded.dictionary)
        if self._check:
            self._check_words(encoded.dictionary, distinct_word_ids)
        word_ids = distinct_word_ids.take(encoded.indices)
        return pa.ListArray.from_arrays(
            word_ids.offsets.take(text_offsets), word_ids.values
        )

    def decode_batch(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode a batch of non-null token id lists into texts."""
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self.size), ids, self._library.unk_id())

        indices = ids.copy()
        non_empty = np.append(np.flatnonzero(self._is_spelled[ids]), len(ids))
        first_tokens = non_empty[np.searchsorted(non_empty, offsets[:-1])]
        indices[first_tokens[first_tokens < offsets[1:]]] += self.size
        indices[self._stray_bytes(ids, offsets)] = len(self._spellings) - 1
        data, byte_offsets = string_bytes(self._spellings.take(indices))
        texts = _strings_from_buffers(data, byte_offsets[offsets]).cast(pa.string())
        if self._check:
            expected = [
                self._library.decode(ids[a:b].tolist()) for a, b in pairwise(offsets)
            ]
            if texts.to_pylist() != expected:
                raise LibraryMismatchError(
                    "the library decodes these ids to other texts"
                )
        return texts

    def _cut_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split before each run of spaces, returning the words and each text's word offset.

        Texts are left whole if any piece can span a word boundary.
        """
        data, offsets = string_bytes(texts)
        marker = SPACE.encode()
        is_boundary = np.zeros(offsets[-1] + 1, bool)
        if not self._spans_words:
            spaces = np.flatnonzero(data[: offsets[-1]] == marker[0])
            spaces = spaces[
                (data[spaces + 1] == marker[1]) & (data[spaces + 2] == marker[2])
            ]
            is_boundary[spaces] = True
            is_boundary[spaces + len(marker)] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return _strings_from_buffers(data, boundaries), np.searchsorted(
            boundaries, offsets
        )

    def _merge_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbols after BPE and their count per word, keeping user symbols intact."""
        if self._user_ids:
            strings, pattern = words.to_pylist(), self._user_symbol
            frozen = [
                self._user_ids[match]
                for word in strings
                for match in pattern.findall(word)
            ]
            strings = [pattern.sub(FROZEN_MARKER, word) for word in strings]
            text = "".join(strings)
            lengths = np.fromiter(map(len, strings), np.int64)
        else:
            (data, offsets), frozen = string_bytes(words), []
            text = str(data[: offsets[-1]], "utf-8")
            lengths = pc.utf8_length(words).to_numpy()
        code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        symbols, counts = self._agenda.merge(code_points, lengths)
        symbols[symbols == self.size + ord(FROZEN_MARKER)] = frozen
        return symbols, counts

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        symbols, counts = self._merge_words(words)

        # Out-of-vocabulary characters use byte fallback, or else collapse to one UNK id per run.
        is_oov = symbols >= self.size
        sizes = np.ones(len(symbols), np.int64)
        if len(self._byte_ids):
            code_points = (symbols[is_oov] - self.size).astype("<u4")
            sizes[is_oov] += np.searchsorted(
                [0x80, 0x800, 0x10000], code_points, "right"
            )
            fallback = self._byte_ids[
                np.frombuffer(str(code_points, "utf-32-le").encode(), "u1")
            ]
        else:
            sizes[1:][is_oov[1:] & is_oov[:-1]] = 0
            sizes[lengths_to_offsets(counts)[:-1]] = 1
            fallback = self._library.unk_id()
        ids = symbols.repeat(sizes)
        offsets = lengths_to_offsets(sizes)
        ids[concat_ranges(offsets[:-1][is_oov], sizes[is_oov])] = fallback
        return pa.ListArray.from_arrays(offsets[lengths_to_offsets(counts)], ids)

    def _check_words(self, words: pa.Array, ids: pa.ListArray) -> None:
        """Validate ids against sentencepiece, using texts that normalise to exactly these words."""
        texts = pc.replace_substring(words, SPACE, " ")
        texts = pc.utf8_slice_codeunits(texts, self._added_spaces)
        # Skip the bare prefix space: it is the only word that no text normalises to.
        non_empty = pc.not_equal(texts, "")
        texts = texts.filter(non_empty)
        ids = ids.filter(non_empty)
        for start in range(0, len(texts), CHECKED_WORDS):
            chunk = slice(start, start + CHECKED_WORDS)
            expected = chain.from_iterable(
                self._library.encode(texts[chunk].to_pylist())
            )
            if not np.array_equal(
                np.fromiter(expected, np.int32), ids[chunk].flatten()
            ):
                raise LibraryMismatchError(
                    "the library encodes these words to other ids"
                )

    def _stray_bytes(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the byte tokens that do not form valid UTF-8 within their text."""
        raw = np.insert(self._byte_values[ids], offsets, 0)
        # This round trip replaces each invalid byte with "?" and leaves all others unchanged.
        cleaned = str(raw, "utf-8", "surrogateescape").encode(errors="replace")
        return np.delete(
            np.frombuffer(cleaned, np.uint8) != raw, offsets + np.arange(len(offsets))
        )


@lru_cache(maxsize=2)
def _get_cached_model(model: bytes, check: bool) -> PieceModel:
    return PieceModel(model, check)


def _strings_from_buffers(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
