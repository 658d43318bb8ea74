"""Shared test helpers: Spark session setup, DuckDB queries on input data, and table comparison."""

from collections import Counter
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lexmill.session import build_session
from lexmill.sources.tables import SCHEMAS, table_path


def local_session(checkpoint_dir):
    settings = {
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
    }
    spark = build_session("tests", "local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def failing_call(owner, method, after=0):
    """Patch a method to raise OSError after ``after`` calls, simulating a lost connection."""
    original = getattr(owner, method)
    call_counter = count()

    def failing_wrapper(*args):
        if next(call_counter) >= after:
            raise OSError("simulated failure")
        return original(*args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, failing_wrapper)
        yield


def arrow_table(schema_ddl, rows):
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, schema_ddl, rows):
    """Create a DataFrame from a DDL schema string and row tuples."""
    return spark.createDataFrame(arrow_table(schema_ddl, rows))


def box_plot_stats(values):
    """Return the count, lower whisker, quartiles, upper whisker and outlier count of the values."""
    q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    inliers = [x for x in values if q1 - 1.5 * (q3 - q1) <= x <= q3 + 1.5 * (q3 - q1)]
    return (
        len(values),
        min(inliers),
        q1,
        median,
        q3,
        max(inliers),
        len(values) - len(inliers),
    )


def run_sql(sql, input_dir):
    """Run a DuckDB query against the tables in ``input_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(table_path(input_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def bag(df, *columns):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def scan_metric(df, metric_name):
    """Execute the query and return the named metric summed over its file scans."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        query = df.select("*")
        query.collect()
    leaves = query._jdf.queryExecution().executedPlan().collectLeaves()
    leaf_metrics = [leaves.apply(i).metrics() for i in range(leaves.size())]
    return sum(
        m.apply(metric_name).value() for m in leaf_metrics if m.contains("numFiles")
    )


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        assert actual[name].equals(expected[name]), name
    for name in float_cols:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name].drop_null(),
            expected[name].drop_null(),
            1e-9,
            1e-12,
            False,
            name,
        )
