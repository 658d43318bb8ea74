"""Spark SQL UDFs for processing any text column.

They are defined in SQL, so Spark inlines them into the calling query. They cause no shuffle,
allow predicate pushdown, and need no Python worker. Call a table function with ``LATERAL``, as
in ``SELECT book_id, word FROM book_lines, LATERAL word_rows(text)``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from lexmill.functions.text import token_pattern


def sql_literal(text: str) -> str:
    """Hex-encode a string as a SQL constant that is unaffected by parser escape settings."""
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


@dataclass(frozen=True)
class SqlFunction:
    """A SQL scalar function, or a table function if ``returns`` is a table type."""

    name: str
    parameters: str
    returns: str
    purpose: str
    body: str

    def definition(self) -> str:
        """Return the DDL statement that creates this function for the current session."""
        return (
            f"CREATE OR REPLACE TEMPORARY FUNCTION {self.name}({self.parameters}) "
            f"RETURNS {self.returns} COMMENT '{self.purpose}' RETURN {self.body}"
        )


def _words(text: str, punctuation: bool = False) -> str:
    return f"regexp_extract_all(lower({text}), {sql_literal(token_pattern(punctuation))}, 1)"


def _ngrams_sql(tokens: str, ngram_expr: str) -> str:
    """Build SQL for an array of ``ngram_expr`` at each n-gram's 0-based start index, ``place``."""
    count = f"if(n > 0, greatest(array_size({tokens}) - n + 1, 0), 0)"
    return f"transform(slice({tokens}, 1, {count}), (word, place) -> {ngram_expr})"


_POSITIONAL_NGRAMS_SQL = _ngrams_sql(
    "tokens", "struct(place + 1 AS pos, slice(tokens, place + 1, n) AS words)"
)

# A table function's body must be a single generator over built-in functions. Otherwise Spark
# rewrites the lateral call as a join on the arguments, which would shuffle the text.
FUNCTIONS = (
    SqlFunction(
        "words",
        "text STRING",
        "ARRAY<STRING>",
        "The lower-cased words of a text.",
        _words("text"),
    ),
    SqlFunction(
        "words_and_marks",
        "text STRING",
        "ARRAY<STRING>",
        "The words of a text, and the punctuation marks and symbols between them.",
        _words("text", punctuation=True),
    ),
    SqlFunction(
        "ngrams",
        "tokens ARRAY<STRING>, n INT",
        "ARRAY<ARRAY<STRING>>",
        "Every run of n adjacent elements of an array; none if n is below 1.",
        _ngrams_sql("tokens", "slice(tokens, place + 1, n)"),
    ),
    SqlFunction(
        "has_digit",
        "word STRING",
        "BOOLEAN",
        "Whether a word holds a decimal digit of any script.",
        "coalesce(regexp_like(word, " + sql_literal(r"\p{Nd}") + "), false)",
    ),
    SqlFunction(
        "tf_idf",
        "n DOUBLE, document_words DOUBLE, holders DOUBLE, documents DOUBLE",
        "DOUBLE",
        "The share of a word in its document, times ln(documents / those that hold it).",
        "try_divide(n, document_words) * ln(try_divide(documents, holders))",
    ),
    SqlFunction(
        "pmi",
        "shared DOUBLE, a DOUBLE, b DOUBLE, total DOUBLE",
        "DOUBLE",
        "In bits, how much more often than chance two traits of a and b cases coincide.",
        "log2(try_divide(shared * total, a * b))",
    ),
    SqlFunction(
        "phi",
        "shared DOUBLE, a DOUBLE, b DOUBLE, total DOUBLE",
        "DOUBLE",
        "The correlation of two yes-or-no traits of a and b cases.",
        "try_divide(total * shared - a * b, sqrt((a * (total - a)) * (b * (total - b))))",
    ),
    SqlFunction(
        "balance",
        "positive DOUBLE, negative DOUBLE",
        "DOUBLE",
        "How far two counts lean to the positive side, from -1 to 1.",
        "try_divide(positive - negative, positive + negative)",
    ),
    SqlFunction(
        "word_rows",
        "text STRING",
        "TABLE(pos INT, word STRING)",
        "One row for each word of a text, with its place from 1.",
        f"SELECT pos + 1, col FROM posexplode({_words('text')})",
    ),
    SqlFunction(
        "ngram_rows",
        "text STRING, n INT",
        "TABLE(pos INT, words ARRAY<STRING>)",
        "One row for each run of n adjacent words of a text, with its place from 1.",
        f"SELECT inline(transform(array({_words('text')}), tokens -> {_POSITIONAL_NGRAMS_SQL})[0])",
    ),
)


def register_functions(spark: SparkSession) -> None:
    """Register all ``FUNCTIONS`` in the Spark session. This is idempotent."""
    for function in FUNCTIONS:
        spark.sql(function.definition())
