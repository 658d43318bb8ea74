"""Schemas and readers for the input tables, stored in one directory as ``NAME.parquet``."""

import re
from collections import defaultdict
from collections.abc import Iterable
from functools import cache, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from lexmill.sources.filesystem import Location

SCHEMAS = {
    "book_lines": "book_id bigint, byte_offset bigint, text string",
    "book_catalog": (
        "book_id bigint, title string, author string, shelf string, lang string, rights string"
    ),
    "stop_words": "word string, stop_list string",
    "sentiment_lexicon": "word string, lexicon string, sentiment string, score int",
    "speeches": "speech_name string, text string",
    "newswire": (
        "story_id bigint, published_at timestamp, heading string, "
        "meta struct<byline: string, origin: string, lang: string>, "
        "places array<string>, text string"
    ),
    "news_cells": "doc_id bigint, term_id bigint, n int",
    "news_terms": "term_id bigint, term string",
    "companies": "symbol string, company string",
    "company_articles": (
        "article_id string, feed_key string, fetched_at timestamp, published_at timestamp, "
        "heading string, text string"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}

# Per-type defaults for columns missing from a file, chosen to be unlikely in real data.
MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffff absent'",
    "int": "-2147483601",
    "bigint": "-9223372036854775701L",
    "timestamp": "TIMESTAMP '9999-12-30 01:02:03.456789Z'",
}

# By default a file stream ignores files that are a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"
FILES_PER_BATCH = 10_000


class InputError(ValueError):
    """An input table is missing or does not have the expected columns."""


def table_path(folder: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table's declared columns, raising ``InputError`` for missing or mistyped ones.

    A table directory may contain files, ``column=value`` partitions, or plain subdirectories. Files
    are listed once. A column missing from only some files also raises instead of reading as null.
    """
    location = Location(spark, table_path(folder, name))
    options = _reader_options(location, name)
    schema = (
        _with_sentinel_defaults(_schema(name))
        if location.is_folder()
        else _schema(name)
    )
    df = spark.read.schema(schema).options(**options).parquet(location.path)
    # Leave the file list in the JVM, which already holds it; we only need its length and one path.
    files = df._jdf.inputFiles()
    if len(files):
        _check_file(spark, files[0], name)
    if len(files) > 1 and (sentinel_file := _find_file_with_sentinel(df)):
        _check_file(spark, sentinel_file, name)
    # The cast strips the sentinel defaults from the column metadata without changing any values.
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a table as a file stream, with the same validation and layouts as ``read_table``."""
    check_tables(spark, folder, [name])
    path = table_path(folder, name)
    options = _reader_options(Location(spark, path), name)
    schema = _schema(name)
    if not Location(spark, path).is_folder():
        # The streaming file source accepts a directory or a glob, but not a single file.
        path = table_path(_escape_globs(str(folder)), "{" + name + "}")
    options |= {"maxFilesPerTrigger": files_per_batch, "maxFileAge": MAX_FILE_AGE}
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(path)
        .select(*schema.names)
    )


def check_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> None:
    """Raise one ``InputError`` that lists every missing table, missing column and type mismatch."""
    errors = []
    for name in names:
        try:
            read_table(spark, folder, name)
        except InputError as error:
            errors.append(str(error))
    if errors:
        raise InputError("; ".join(errors))


@cache
def _schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def _escape_globs(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _reader_options(location: Location, name: str) -> dict[str, object]:
    """Return the reader options needed to discover all of a table's files."""
    if not location.exists():
        raise InputError(f"{name} is missing from {location.path.rpartition('/')[0]}")
    n_partitions = location.count("[!_.]*=*")
    if n_partitions and n_partitions < location.count("[!_.]*"):
        raise InputError(f"{name} has files outside its partitions")
    return {"recursiveFileLookup": not n_partitions}


def _check_file(spark: SparkSession, uri: str, name: str) -> None:
    actual_types = dict(spark.read.parquet(_escape_globs(unquote(uri))).dtypes)
    errors = []
    for field in _schema(name):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types and f"/{field.name}=" not in uri:
            errors.append(f"{name} has no column {field.name}")
        elif actual_types.get(field.name, expected_type) != expected_type:
            errors.append(
                f"{name}.{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise InputError(f"{'; '.join(errors)} in {uri}")


def _mark(dtype: DataType) -> str:
    if isinstance(dtype, StructType):
        fields = [f"'{field.name}', {_mark(field.dataType)}" for field in dtype]
        return f"named_struct({', '.join(fields)})"
    if isinstance(dtype, ArrayType):
        return f"array({_mark(dtype.elementType)})"
    return MISSING_COLUMN_SENTINELS[dtype.simpleString()]


def _with_sentinel_defaults(schema: StructType) -> StructType:
    """Add defaults so that a column missing from a file is read as a sentinel instead of null."""
    metadata = [{"EXISTS_DEFAULT": _mark(field.dataType)} for field in schema]
    return StructType(
        [StructField(f.name, f.dataType, True, m) for f, m in zip(schema, metadata)]
    )


def _find_file_with_sentinel(df: DataFrame) -> str | None:
    """Return the path of one file that yields a sentinel value, or ``None``.

    Sentinels fall outside normal value ranges, so filters on primitive columns can skip valid files
    using footer statistics. Nested columns have no such statistics and are filtered separately.
    """
    filters = defaultdict(list)
    for field in df.schema:
        is_nested = isinstance(field.dataType, ArrayType | StructType)
        filters[is_nested].append(f"{field.name} = {_mark(field.dataType)}")
    dfs = [
        df.filter(" OR ".join(exprs)).select("_metadata.file_path")
        for exprs in filters.values()
    ]
    return reduce(DataFrame.union, dfs).agg(F.min("file_path")).first()[0]
