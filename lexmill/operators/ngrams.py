"""N-gram tokenization, counting and filtering.

N-grams are always generated before stop words are filtered out; removing stop words first would
create n-grams from words that were not adjacent in the text.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.text import may_contain_any, ngram_columns, ngrams, words
from lexmill.operators.ordering import choose_block_levels, block_index
from lexmill.operators.structure import BOOK_KEY, OFFSET_COLUMN
from lexmill.operators.tokens import count_by, exclude_words


def tokenize_ngrams(rows: DataFrame, size: int = 2, text: str = "text") -> DataFrame:
    """Explode the text column into one row per n-gram, with columns ``word1`` to ``wordN``."""
    passthrough_cols = [column for column in rows.columns if column != text]
    tokens = rows.select(*passthrough_cols, words(text).alias("_words"))
    return tokens.select(*passthrough_cols, F.inline(ngrams("_words", size)))


def count_ngrams(
    rows: DataFrame,
    size: int = 2,
    stop_words: DataFrame | None = None,
    by: Sequence[str] = (),
    text: str = "text",
) -> DataFrame:
    """Count the n-grams in a text column, excluding any that contain one of the ``stop_words``."""
    word_cols = ngram_columns(size)
    ngram_df = tokenize_ngrams(rows.select(*by, text), size, text)
    if stop_words is not None:
        ngram_df = exclude_words(ngram_df, stop_words, word_cols)
    return count_by(ngram_df, [*by, *word_cols])


def filter_bigrams(rows: DataFrame, word_col: str, targets: Sequence[str]) -> DataFrame:
    """Return the bigrams whose ``word_col`` (``word1`` or ``word2``) is in ``targets``."""
    candidates = rows.filter(may_contain_any("text", targets))
    return tokenize_ngrams(candidates).filter(F.col(word_col).isin(*targets))


def tokenize_ngrams_across_lines(
    lines: DataFrame,
    size: int = 2,
    by: Sequence[str] = BOOK_KEY,
    position: str = OFFSET_COLUMN,
) -> DataFrame:
    """Return the n-grams of each group's full text; ``spanning`` flags those crossing a line break.

    Only each line's boundary tokens are shuffled. Concatenating them within a block of lines yields
    the n-grams that cross its line breaks; the same step is then repeated for block boundaries.
    """
    segments = lines.select(
        *by, F.col(position).alias("_index"), words("text").alias("_words")
    )
    results = [
        segments.select(
            *by, F.inline(ngrams("_words", size)), F.lit(False).alias("spanning")
        )
    ]
    for block in [block_index("_index")] * choose_block_levels(lines) + [F.lit(0)]:
        boundary = F.struct(
            "_index", _boundary_tokens(F.col("_words"), size - 1).alias("ends")
        )
        segments = (
            segments.select(*by, block.alias("_index"), boundary.alias("_piece"))
            .groupBy(*by, "_index")
            .agg(
                F.flatten(F.sort_array(F.collect_list("_piece"))["ends"]).alias(
                    "_words"
                )
            )
        )
        ngram_df = segments.select(
            *by, F.inline(ngrams("_words", size)), F.lit(True).alias("spanning")
        )
        results.append(ngram_df.dropna(subset=ngram_columns(size)))
    return reduce(DataFrame.unionByName, results)


def _boundary_tokens(tokens: Column, overlap: int) -> Column:
    """Return the first and last ``overlap`` tokens, separated by a null so no n-gram spans both."""
    separator = F.array(F.lit(None).cast("string"))
    boundary = F.concat(
        F.slice(tokens, 1, overlap),
        separator,
        F.slice(tokens, -max(overlap, 1), overlap),
    )
    return F.when(F.array_size(tokens) > overlap, boundary).otherwise(
        F.coalesce(tokens, F.array())
    )
