"""Check that incremental runs on a folder use the same inputs and settings as its first run."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.sources.filesystem import Location
from lexmill.sources.tables import InputError


def bind(folder: Location, label: str, *values: object) -> None:
    """Record a hash of ``values`` as a marker file. Raise ``InputError`` if an existing one differs.

    DataFrames are fingerprinted by their rows, ignoring order, and other values by their ``repr``.
    """
    hash_inputs = [
        _fingerprint(value) if isinstance(value, DataFrame) else value
        for value in values
    ]
    prefix = f"_{label}-"
    marker = prefix + hashlib.sha256(repr(hash_inputs).encode()).hexdigest()
    existing_markers = [name for name in folder.names() if name.startswith(prefix)]
    if not existing_markers:
        (folder / marker).touch()
    elif existing_markers != [marker]:
        raise InputError(
            f"{folder.path} was begun with other {label}; choose a new folder"
        )


def _fingerprint(df: DataFrame) -> tuple:
    return tuple(
        df.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(20, 0)"))).first()
    )
