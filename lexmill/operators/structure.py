"""Derive line numbers, chapters and sections for text stored as one row per line.

Input rows need not be sorted. ``by`` names the columns that identify a line's work, and
``position`` an integer column that defines the reading order and is unique within the work.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.numeric import bucket
from lexmill.functions.text import matches
from lexmill.operators.ordering import block_index, count_as_of, add_running_totals

# Chapter headings, matched case-insensitively: "chapter" followed by a numeral, or by anything.
NUMBERED_HEADING_PATTERN = r"^chapter [\p{Nd}ivxlc]"
ANY_HEADING_PATTERN = r"^chapter "

SECTION_LINES = 10
CHUNK_LINES = 80

BOOK_KEY = ("book_id",)
OFFSET_COLUMN = "byte_offset"
LINE_KEY = (*BOOK_KEY, OFFSET_COLUMN)


def is_heading(heading: str = NUMBERED_HEADING_PATTERN) -> Column:
    """Return whether a line's text is a chapter heading."""
    return matches("text", heading, ignore_case=True)


def number_lines(
    lines: DataFrame,
    heading: str | None = None,
    by: Sequence[str] = BOOK_KEY,
    position: str = OFFSET_COLUMN,
) -> DataFrame:
    """Add a 1-based ``linenumber``, counting blank lines.

    With a heading pattern, also add ``chapter``: the running heading count, 0 in the front matter.
    """
    increments = {"linenumber": F.lit(1)}
    if heading is not None:
        increments["chapter"] = is_heading(heading).cast("int")
    return add_running_totals(lines, by, position, increments)


def assign_chapters(
    lines: DataFrame,
    heading: str = ANY_HEADING_PATTERN,
    by: Sequence[str] = BOOK_KEY,
    position: str = OFFSET_COLUMN,
) -> DataFrame:
    """Add ``chapter`` and drop the front matter. A heading belongs to the chapter it starts."""
    numbered = add_running_totals(
        lines, by, position, {"chapter": is_heading(heading).cast("int")}
    )
    return numbered.filter(F.col("chapter") > 0)


def assign_chunks(
    lines: DataFrame,
    size: int = CHUNK_LINES,
    by: Sequence[str] = BOOK_KEY,
    position: str = OFFSET_COLUMN,
) -> DataFrame:
    """Add ``chunk``: the line number floor-divided by ``size``, so chunk 0 is one line short."""
    numbered = number_lines(lines, by=by, position=position)
    return numbered.withColumn("chunk", bucket(F.col("linenumber"), size))


def assign_sections(
    lines: DataFrame,
    size: int = SECTION_LINES,
    by: Sequence[str] = BOOK_KEY,
    position: str = OFFSET_COLUMN,
) -> DataFrame:
    """Add ``section``, a short chunk, and drop section 0, which holds the title page."""
    sections = assign_chunks(lines, size, by, position).withColumnRenamed(
        "chunk", "section"
    )
    return sections.filter(F.col("section") > 0)


def lookup_chunks(
    rows: DataFrame,
    lines: DataFrame,
    size: int = CHUNK_LINES,
    by: Sequence[str] = BOOK_KEY,
    position: str = OFFSET_COLUMN,
) -> DataFrame:
    """Add ``chunk``, as in ``assign_chunks``, to rows derived from ``lines``, such as tokens.

    Filtering first and looking up only the remaining rows keeps the text out of every shuffle.
    """
    numbered = count_as_of(rows, lines, F.lit(True), by, position, "chunk")
    return numbered.withColumn("chunk", bucket(F.col("chunk"), size))


def collapse_passages(
    tokens: DataFrame,
    by: Sequence[str],
    position: str = OFFSET_COLUMN,
    token_position: str = "pos",
) -> DataFrame:
    """Concatenate each group's words into bounded ``text`` passages, with the count in ``words``.

    A passage covers the lines in one block of 65,536 positions, and ``start`` is the position of
    its first line that contains a word. Concatenating a group's passages with spaces, ordered by
    ``start``, gives its full text.
    """
    passages = tokens.groupBy(*by, block_index(position).alias("_block")).agg(
        F.min(position).alias("start"),
        F.count("*").alias("words"),
        _concat_ordered("word", position, token_position).alias("text"),
    )
    return passages.drop("_block")


def collapse_text(
    tokens: DataFrame,
    by: Sequence[str],
    position: str = OFFSET_COLUMN,
    token_position: str = "pos",
) -> DataFrame:
    """Concatenate each group's words in reading order into ``text``, with the count in ``words``.

    The final task for a long text only concatenates the output of ``collapse_passages``. Use that
    function directly when a group may be too large for one row.
    """
    passages = collapse_passages(tokens, by, position, token_position).groupBy(*by)
    return passages.agg(
        F.sum("words").alias("words"), _concat_ordered("text", "start").alias("text")
    )


def _concat_ordered(value: str, *order_by: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_by, value)))[value], " "
    )
