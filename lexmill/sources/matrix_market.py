"""Read and write sparse matrices in the Matrix Market coordinate format (R, SciPy, MATLAB).

A file contains a banner, optional comments, a size line (row, column and entry counts), and one
entry per line. A large matrix is stored as a directory of standalone files, each declaring the full
matrix dimensions. Reads and writes use Spark's text source, so they support any Spark-compatible
file system, follow Spark's commit protocol, and can read a large file in multiple splits.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexmill.operators.distribution import join_summary, broadcast_if_small
from lexmill.operators.ordering import number_rows
from lexmill.sources.filesystem import Location
from lexmill.sources.tables import InputError
from lexmill.sources.workspace import scratch, staged

BANNER = "%%MatrixMarket matrix coordinate"
BANNER_PATTERN = (
    r"(?i)^%%MatrixMarket\s+matrix\s+coordinate\s+"
    r"(integer|real|pattern)\s+(general|symmetric|skew-symmetric)\s*$"
)
ENTRIES_PER_FILE = 5_000_000
INDEX_COLUMNS = ("row_index", "col_index")


@dataclass(frozen=True)
class SparseMatrix:
    """A matrix whose ``entries`` have 1-based ``row_index`` and ``col_index`` and a value ``n``."""

    entries: DataFrame
    n_rows: int
    n_cols: int

    def write(self, folder: str, file_entries: int = ENTRIES_PER_FILE) -> None:
        """Write the matrix sorted by row and column, with up to ``file_entries`` entries per file.

        File i is written to partition ``part=i``. An empty matrix still produces one file.
        """
        ordered = number_rows(self.entries, INDEX_COLUMNS, "_place")
        total = ordered.count()
        position = F.col("_place") - 1
        field = "integer" if dict(ordered.dtypes)["n"].endswith("int") else "real"
        entry_count = F.least(F.lit(file_entries), total - F.col("id"))
        size_line = F.concat_ws(
            " ", F.lit(self.n_rows), F.lit(self.n_cols), entry_count
        )
        headers = ordered.sparkSession.range(0, max(total, 1), file_entries).select(
            F.floor(F.col("id") / file_entries).alias("part"),
            F.lit(-1).alias("_place"),
            F.concat(F.lit(f"{BANNER} {field} general\n"), size_line).alias("value"),
        )
        entry_line = F.concat_ws(" ", *INDEX_COLUMNS, "n")
        lines = ordered.select(F.floor(position / file_entries), position, entry_line)
        output = (
            headers.union(lines)
            .repartition("part")
            .sortWithinPartitions("part", "_place")
        )
        writer = output.drop("_place").write.option("maxRecordsPerFile", 0)
        writer.partitionBy("part").text(folder, compression="none")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "SparseMatrix":
        """Read a single file, or all files under a directory, as one matrix.

        Files may be compressed, contain comments and blank lines anywhere, and list entries in any
        order. Symmetric files are expanded to both triangles, and pattern entries get the value 1.
        ``n`` is a double if any file is real-valued. Duplicate entries are preserved. Raises
        ``InputError`` naming a file with an unsupported format, malformed line or size mismatch.
        """
        source = Location(spark, path)
        if not source.exists() or source.count("_temporary"):
            raise InputError(f"{path} is missing, or is still being written")
        lines = staged(_split_lines(spark, path), "matrix-lines")
        file_metadata = staged(_describe_files(lines), "matrix-files")
        entries = lines.join(broadcast_if_small(file_metadata), "file").filter(
            F.isnull("comment") & (F.col("place") > F.col("size_place"))
        )
        n_rows, n_cols, is_real = _validate_files(file_metadata, path)
        _raise_if_invalid(
            entries,
            ~F.coalesce(_is_valid_entry(), F.lit(False)),
            _invalid_entry_message(),
        )

        row, column = _number(0), _number(1)
        parsed_value = F.get("fields", 2).cast("double" if is_real else "bigint")
        n = F.when(F.col("field") == "pattern", 1).otherwise(parsed_value)
        mirrored_n = F.when(F.col("symmetry") == "symmetric", n).otherwise(-n)
        to_mirror = entries.filter((F.col("symmetry") != "general") & (row != column))
        expanded = entries.select(row, column, n).union(
            to_mirror.select(column, row, mirrored_n)
        )
        return cls(expanded.toDF(*INDEX_COLUMNS, "n"), n_rows, n_cols)


def export_counts(
    counts: DataFrame,
    doc_cols: Sequence[str],
    folder: str,
    term_col: str = "word",
    file_entries: int = ENTRIES_PER_FILE,
) -> None:
    """Export counts with one row per document and term as a labelled matrix.

    Writes ``matrix`` plus the JSON Lines tables ``rows`` and ``columns``, which map each index to
    its document or ``term``. Documents are indexed in ascending order, terms by code point.
    ``manifest.json`` is written last, with a row count and checksum for each of the three outputs.
    """
    spark = counts.sparkSession
    with scratch(spark, "export") as stage:
        cells = stage(counts.select(*doc_cols, F.col(term_col).alias("term"), "n"))
        rows = stage(
            number_rows(cells.select(*doc_cols).distinct(), doc_cols, "row_index")
        )
        columns = stage(
            number_rows(cells.select("term").distinct(), ["term"], "col_index")
        )
        indexed = join_summary(join_summary(cells, rows, doc_cols), columns, ["term"])
        entries = stage(indexed.select(*INDEX_COLUMNS, F.col("n").cast("bigint")))

        tables = {"rows": rows, "columns": columns, "matrix": entries}
        manifest = {name: _build_manifest_entry(df) for name, df in tables.items()}
        matrix = SparseMatrix(
            entries, manifest["rows"]["count"], manifest["columns"]["count"]
        )
        matrix.write(f"{folder}/matrix", file_entries)
        rows.write.json(f"{folder}/rows")
        columns.write.json(f"{folder}/columns")
    (Location(spark, folder) / "manifest.json").write_json(manifest)


def import_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported cells with their labels, indexes and the dimensions ``n_rows`` and ``n_cols``.

    Raises ``InputError`` if the export is incomplete or a file is missing or has been modified.
    """
    manifest_file = Location(spark, folder) / "manifest.json"
    if not manifest_file.exists():
        raise InputError(f"{folder} is no finished export: it has no manifest.json")
    manifest = manifest_file.read_json()
    matrix = SparseMatrix.read(spark, f"{folder}/matrix")
    rows, columns = (
        spark.read.json(
            f"{folder}/{name}", StructType.fromDDL(manifest[name]["columns"])
        )
        for name in ("rows", "columns")
    )
    for name, df in {
        "rows": rows,
        "columns": columns,
        "matrix": matrix.entries,
    }.items():
        if _build_manifest_entry(df) != manifest[name]:
            raise InputError(
                f"{folder}/{name} is not what manifest.json says was exported"
            )
    if (matrix.n_rows, matrix.n_cols) != (
        manifest["rows"]["count"],
        manifest["columns"]["count"],
    ):
        raise InputError(
            f"{folder}/matrix states other dimensions than its labels have"
        )

    cells = join_summary(
        join_summary(matrix.entries, rows, ["row_index"]), columns, ["col_index"]
    )
    return cells.select(
        *INDEX_COLUMNS,
        *rows.drop("row_index").columns,
        "term",
        "n",
        F.lit(matrix.n_rows).cast("bigint").alias("n_rows"),
        F.lit(matrix.n_cols).cast("bigint").alias("n_cols"),
    )


def _build_manifest_entry(df: DataFrame) -> dict:
    count, checksum = df.agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first()
    schema_ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)
    return {"columns": schema_ddl, "count": count, "checksum": checksum}


def _split_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse non-blank lines into ``file``, ``place`` (position), and ``comment`` or ``fields``."""
    line = F.regexp_replace("value", r"^\s+", "")
    pos = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("serial")
    )
    lines = spark.read.text(path, recursiveFileLookup=True).filter(line != "")
    return lines.select(
        F.col("_metadata.file_path").alias("file"),
        pos.alias("place"),
        F.when(line.startswith("%"), line).alias("comment"),
        F.when(
            ~line.startswith("%"), F.regexp_extract_all(line, F.lit(r"\S+"), 0)
        ).alias("fields"),
    )


def _describe_files(lines: DataFrame) -> DataFrame:
    """Parse each file's banner and size line, and count its actual entries as ``found``."""
    data_position = F.when(F.isnull("comment"), F.col("place"))
    file_metadata = lines.groupBy("file").agg(
        F.min_by("comment", "place").alias("banner"),
        F.min(data_position).alias("size_place"),
        F.min_by("fields", data_position).alias("fields"),
        (F.count("fields") - 1).alias("found"),
    )
    banner_cols = {
        name: F.lower(F.regexp_extract("banner", BANNER_PATTERN, group))
        for group, name in enumerate(("field", "symmetry"), start=1)
    }
    size_cols = {
        name: F.when((F.size("fields") == 3) & (_number(index) >= 0), _number(index))
        for index, name in enumerate(("n_rows", "n_cols", "stated"))
    }
    return file_metadata.withColumns(banner_cols | size_cols).drop("banner", "fields")


def _validate_files(metadata: DataFrame, path: str) -> Row:
    """Validate file metadata, then return the dimensions and whether any file is real-valued."""
    error_message = (
        F.when(
            F.coalesce("field", F.lit("")) == "",
            f"does not begin with a known '{BANNER}'",
        )
        .when(
            F.isnull(F.col("n_rows") + F.col("n_cols") + F.col("stated")),
            "has no size line",
        )
        .when(
            F.col("stated") != F.col("found"),
            F.format_string("states %d entries but has %d", "stated", "found"),
        )
        .when(
            (F.col("symmetry") != "general") & (F.col("n_rows") != F.col("n_cols")),
            "is called symmetric but is not square",
        )
    )
    _raise_if_invalid(metadata, F.isnotnull(error_message), error_message)
    shapes = (
        metadata.groupBy("n_rows", "n_cols")
        .agg(F.bool_or(F.col("field") == "real"))
        .take(2)
    )
    if len(shapes) != 1:
        raise InputError(f"{path} holds no matrix, or matrices of different dimensions")
    return shapes[0]


def _is_valid_entry() -> Column:
    value = F.get("fields", 2)
    n_fields = F.size("fields")
    is_parseable = (
        F.when(F.col("field") == "pattern", n_fields == 2)
        .when(
            F.col("field") == "real",
            (n_fields == 3) & F.isnotnull(value.try_cast("double")),
        )
        .otherwise((n_fields == 3) & F.isnotnull(_number(2)))
    )
    in_bounds = _number(0).between(1, F.col("n_rows")) & _number(1).between(
        1, F.col("n_cols")
    )
    return is_parseable & in_bounds


def _invalid_entry_message() -> Column:
    message = "has the entry '%s', which is unreadable or outside its %d by %d cells"
    return F.format_string(message, F.array_join("fields", " "), "n_rows", "n_cols")


def _raise_if_invalid(df: DataFrame, is_invalid: Column, error_message: Column) -> None:
    for file, reason in df.filter(is_invalid).select("file", error_message).take(1):
        raise InputError(f"{file} {reason}")


def _number(index: int) -> Column:
    return F.get("fields", index).try_cast("bigint")
