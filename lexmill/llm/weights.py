"""Store a trained model's fixed-size arrays as a Parquet table with one row per array."""

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Row, SparkSession

ARRAY_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "kind": pa.string(),
        "shape": pa.list_(pa.int64()),
        "data": pa.binary(),
    }
)


def arrays_to_table(arrays: Mapping[str, np.ndarray]) -> pa.Table:
    """Serialize named arrays to an Arrow table with ``ARRAY_SCHEMA``."""
    rows = [
        {
            "name": name,
            "kind": array.dtype.str,
            "shape": array.shape,
            "data": array.tobytes(),
        }
        for name, array in arrays.items()
    ]
    return pa.Table.from_pylist(rows, ARRAY_SCHEMA)


def arrays_from_rows(rows: Iterable[Row]) -> dict[str, np.ndarray]:
    """Losslessly deserialize named arrays from rows with ``ARRAY_SCHEMA``."""
    return {
        row.name: np.frombuffer(row.data, row.kind).reshape(row.shape) for row in rows
    }


def write_arrays(
    spark: SparkSession, arrays: Mapping[str, np.ndarray], path: str
) -> None:
    """Write named arrays to Parquet. The path must not already exist."""
    spark.createDataFrame(arrays_to_table(arrays)).write.parquet(path)


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays exactly as they were saved by ``write_arrays``."""
    return arrays_from_rows(spark.read.parquet(path).collect())
