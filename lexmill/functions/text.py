"""Column expressions for tokenization, n-grams, and matching or cleaning individual words."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of letters, combining marks, numbers and underscores. It may include an
# apostrophe or period between letters (it's, e.g) and a period or comma between numbers (3.14).
# Possessive quantifiers prevent recursion, so a very long word cannot cause a stack overflow.
WORD = r"(?:\p{L}++(?:['’.](?=\p{L}))?+|\p{N}++(?:[.,](?=\p{N}))?+|[\p{M}_])++"
PUNCTUATION = r"[\p{P}\p{S}]"
# Fast path for the most common words. Trying it first gives the same results in 25% less time.
PLAIN_WORD = r"(?>[a-z]+)(?![^ ,])"


def token_pattern(punctuation: bool = False) -> str:
    """Return a regex that captures each token of lowercased text in group 1."""
    patterns = [PLAIN_WORD, WORD, PUNCTUATION] if punctuation else [PLAIN_WORD, WORD]
    return f"({'|'.join(patterns)}) ?"


def words(text: Column | str, punctuation: bool = False) -> Column:
    """Tokenize text into an array of lowercase words.

    If ``punctuation`` is true, each punctuation mark or symbol outside a word is also a token.
    """
    return F.regexp_extract_all(F.lower(text), F.lit(token_pattern(punctuation)), 1)


def ngram_columns(size: int) -> list[str]:
    """Return the column names for an n-gram: ``word1``, ``word2`` and so on."""
    if size < 1:
        raise ValueError(f"an n-gram needs at least one word, not {size}")
    return [f"word{position}" for position in range(1, size + 1)]


def ngrams(tokens: Column | str, size: int) -> Column:
    """Return all n-grams of length ``size`` as an array of structs."""
    num_ngrams = F.greatest(F.array_size(tokens) - (size - 1), F.lit(0))
    names = enumerate(ngram_columns(size), start=1)
    return F.arrays_zip(
        *[F.slice(tokens, start, num_ngrams).alias(name) for start, name in names]
    )


def may_contain_any(text: Column | str, targets: Iterable[str]) -> Column:
    """Check for any target word by substring match, with false positives but no false negatives.

    Use as a cheap prefilter to avoid tokenizing texts that cannot match a lookup.
    """
    return reduce(
        or_, [F.lower(text).contains(target) for target in targets], F.lit(False)
    )


def matches(text: Column | str, pattern: str, ignore_case: bool = False) -> Column:
    """Check whether a regex matches anywhere in the text; false for null text."""
    flags = "(?i)" if ignore_case else ""
    return F.coalesce(F.regexp_like(text, F.lit(flags + pattern)), F.lit(False))


def has_digit(word: Column | str) -> Column:
    """Check whether a word contains a Unicode decimal digit."""
    return matches(word, r"\p{Nd}")


def first_letters(word: Column | str) -> Column:
    """Extract the first run of a-z and apostrophes, or null; ``_any_`` becomes ``any``."""
    return F.regexp_substr(word, F.lit("[a-z']+"))


def first_integer(text: Column | str) -> Column:
    """Extract the first run of digits as an int; null if there is none or it overflows."""
    return F.regexp_substr(text, F.lit("[0-9]+")).try_cast("int")


def remove_first(text: Column | str, pattern: str) -> Column:
    """Remove only the first match of a regex from the text."""
    return F.array_join(F.split(text, pattern, 2), "")
