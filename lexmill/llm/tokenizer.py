"""A tokenizer for a published byte-level BPE vocabulary that can be serialized to executors."""

import base64
import os
from collections.abc import Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import regex
import tiktoken

DEFAULT_FILE = "byte_bpe_50k.tiktoken"

# The vocabulary's pre-tokenization pattern. BPE merges never cross pre-token boundaries.
PRE_TOKEN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches the character before a safe boundary. The two adjacent characters alone guarantee that a
# pre-token ends there, so the two sides can be encoded independently with the same result.
BEFORE_SAFE_BOUNDARY = regex.compile(r"\S(?=\s)|[\p{L}\p{N}](?=\p{P})")

# The lookahead in PRE_TOKEN uses stack space for each character of a whitespace run and fails at
# a million. Runs of at least this length are therefore split out and encoded without it.
LONG_SPACE = 10_000
LONG_SPACE_RUN = regex.compile(rf"((?<!\s)\s{{{LONG_SPACE},}}(?!\S))")


class Tokenizer:
    """Encodes text as ordinary tokens; input text never produces special tokens.

    ``vocabulary`` is the content of a rank file. IDs from ``size`` up are free for special tokens.
    Merge tables are built lazily, so a process that only forwards the tokenizer never holds them.
    """

    def __init__(self, vocabulary: bytes):
        self._vocabulary = vocabulary
        self.size = max(rank for _, rank in self._ranks()) + 1

    def _ranks(self) -> Iterator[tuple[bytes, int]]:
        entries = map(bytes.split, self._vocabulary.splitlines())
        return ((base64.b64decode(token), int(rank)) for token, rank in entries)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        ranks = dict(self._ranks())
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _text(self) -> tiktoken.Encoding:
        return self._encoding(PRE_TOKEN)

    @cached_property
    def _space(self) -> tiktoken.Encoding:
        return self._encoding(r"\s+")

    def __reduce__(self):
        return _get_cached_tokenizer, (self._vocabulary,)

    @staticmethod
    def load(path: str | None = None) -> "Tokenizer":
        """Load a ``.tiktoken`` file, defaulting to the 50k vocabulary in TOKENIZER_DIR."""
        return _get_cached_tokenizer(read_vocabulary(path, DEFAULT_FILE))

    def encode(self, text: str) -> list[int]:
        """Encode text into token IDs."""
        if len(text) < 50 * LONG_SPACE:
            return self._text.encode_ordinary(text)
        ids = []
        for index, part in enumerate(LONG_SPACE_RUN.split(text)):
            ids += (self._space if index % 2 else self._text).encode_ordinary(part)
        return ids

    def decode(self, ids: list[int]) -> str:
        """Decode ordinary token IDs into text."""
        return self._text.decode(ids)


@lru_cache(maxsize=2)
def _get_cached_tokenizer(vocabulary: bytes) -> Tokenizer:
    return Tokenizer(vocabulary)


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, or ``default_name`` in TOKENIZER_DIR if no path is given."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of {default_name}, or set TOKENIZER_DIR to its folder"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


def split_at_safe_boundaries(text: str, min_length: int) -> list[str]:
    """Split text into chunks, each ending at the first safe boundary at or after ``min_length``."""
    parts, start = [], 0
    while boundary := BEFORE_SAFE_BOUNDARY.search(text, start + min_length - 1):
        parts.append(text[start : boundary.end()])
        start = boundary.end()
    return [*parts, text[start:]]
