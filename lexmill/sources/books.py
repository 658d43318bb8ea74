"""Load works as lines from a catalogued line table, text files or whole documents."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.operators.distribution import broadcast_if_small, split_by_key_uniqueness
from lexmill.operators.ordering import number_runs, add_running_totals
from lexmill.sources.tables import table_path
from lexmill.sources.workspace import checkpointed, write_table

# The book id is the last number in the file name, as in 1342.txt or book-1342.txt.
ID_IN_FILE_NAME = r"([0-9]+)[^/0-9]*$"
# Spark's default file open cost of 4 MB is several times a book's size, leaving tasks nearly empty.
OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
OPEN_COST_BYTES = 2**17
# Files up to this size are read as one row, except compressed files, which may hold far more data.
WHOLE_FILE_BYTES = 2**20
COMPRESSED_NAME = r"(?i)\.(bz2|deflate|gz|gzip|lz4|lzo|snappy|zst|zstd)$"

Works = str | Column | Collection[int]


def with_catalog(df: DataFrame, catalog: DataFrame, *fields: str) -> DataFrame:
    """Left join catalogue fields on ``book_id``; they are null for uncatalogued books."""
    return df.join(
        broadcast_if_small(catalog.select("book_id", *fields)), "book_id", "left"
    )


def fetch_works(
    df: DataFrame, catalog: DataFrame, works: Works, fields: Sequence[str] = ()
) -> DataFrame:
    """Filter to the selected books and add the given catalogue fields.

    ``works`` is a predicate on the catalogue, or a list of ids, which need not be catalogued.
    """
    if isinstance(works, str | Column):
        selected_books = catalog.filter(works).select("book_id", *fields)
        return df.join(broadcast_if_small(selected_books), "book_id")
    filtered_df = df.filter(F.col("book_id").isin(list(works)))
    return with_catalog(filtered_df, catalog, *fields) if fields else filtered_df


def read_book_files(
    spark: SparkSession, folder: str, id_pattern: str = ID_IN_FILE_NAME
) -> DataFrame:
    """Recursively read a folder's UTF-8 files as ``book_id``, ``linenumber`` and ``text``.

    The first capture group of ``id_pattern`` extracts the id from the file path; multi-file books
    are read in path order. Line terminators and a leading byte-order mark are dropped. Large files
    are read in splits as usual, with lines numbered across splits. Books in a single small file
    are numbered map-side, so they cause no shuffle however many there are.
    """
    path = F.col("_metadata.file_path")
    book_id = F.coalesce(
        F.regexp_extract(F.url_decode(path), id_pattern, 1).try_cast("bigint"),
        F.raise_error(F.concat(F.lit("no book id in the path "), path)),
    )
    split = F.struct(path, F.col("_metadata.file_block_start"))
    columns = [
        book_id.alias("book_id"),
        split.alias("_split"),
        F.col("value").alias("text"),
    ]
    is_small = (F.col("_metadata.file_size") <= WHOLE_FILE_BYTES) & ~path.rlike(
        COMPRESSED_NAME
    )
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True).filter(
        is_small
    )
    lines = spark.read.text(folder, recursiveFileLookup=True).filter(~is_small)
    row_id = F.monotonically_increasing_id().alias("_serial")
    with _lower_file_open_cost(spark):
        # A file with only a byte-order mark has no lines, and so needs no id.
        files = checkpointed(files.filter(F.col("value") != "\ufeff").select(*columns))
        lines = checkpointed(lines.select(*columns, row_id))

    book_ids = files.select("book_id").union(lines.select("book_id"))
    single_file_books, book_parts = split_by_key_uniqueness(
        files, ["book_id"], among=book_ids
    )
    single_file_lines = _split_file_lines(single_file_books).withColumn(
        "linenumber", F.col("_serial") + 1
    )
    remaining_lines = lines.unionByName(checkpointed(_split_file_lines(book_parts)))
    numbered_lines = number_runs(
        remaining_lines, ["book_id"], "_split", "_serial", "linenumber"
    )
    output_cols = ["book_id", "linenumber", "text"]
    return single_file_lines.select(*output_cols).union(
        numbered_lines.select(*output_cols)
    )


def _split_file_lines(files: DataFrame) -> DataFrame:
    """Split each file's ``text`` as Spark's line reader does, adding a 0-based ``_serial``."""
    # Latin-1 maps each byte to one character, so invalid UTF-8 bytes round-trip unchanged.
    raw_text = F.decode(F.col("text").cast("binary"), "ISO-8859-1")
    line_array = F.regexp_extract_all(
        raw_text, F.lit(r"(?:\A\xEF\xBB\xBF)?+(?!\z)([^\r\n]*+)\r?\n?")
    )
    lines = files.select(
        "book_id", "_split", F.posexplode(line_array).alias("_serial", "text")
    )
    return lines.withColumn("text", F.encode("text", "ISO-8859-1").cast("string"))


@contextmanager
def _lower_file_open_cost(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the file open cost for scans, unless the session sets it explicitly."""
    if spark.conf.get(OPEN_COST_SETTING, None) is not None:
        yield
        return
    spark.conf.set(OPEN_COST_SETTING, OPEN_COST_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(OPEN_COST_SETTING)


def write_book_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Write numbered lines to the folder's ``book_lines`` table and return the written rows.

    Jobs use ``byte_offset`` only to order a book's lines, so it is set to the line number.
    """
    output_df = lines.withColumn("byte_offset", F.col("linenumber"))
    return write_table(output_df, table_path(folder, "book_lines"))


def split_lines(
    documents: DataFrame, document_col: str, collection_col: str
) -> DataFrame:
    """Split each ``text`` at LF and CRLF into one row per line.

    ``doc_line`` is the line number within the document, and ``collection_line`` the line number
    within the collection, ordered by document id. Document ids must be unique integers.
    """
    split_df = documents.select(
        document_col, collection_col, F.split("text", r"\r?\n").alias("_lines")
    )
    line_count = F.zeroifnull(F.array_size("_lines"))
    totals_df = add_running_totals(
        split_df, [collection_col], document_col, {"_lines_so_far": line_count}
    )
    line_offset = (F.col("_lines_so_far") - line_count).alias("_before")
    lines = totals_df.select("*", line_offset).select(
        "*", F.posexplode("_lines").alias("_place", "text")
    )
    doc_line = F.col("_place").cast("bigint") + 1
    line_numbers = [
        doc_line.alias("doc_line"),
        (F.col("_before") + doc_line).alias("collection_line"),
    ]
    return lines.select(document_col, collection_col, *line_numbers, "text")
