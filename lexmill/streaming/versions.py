"""Convert a stream of duplicate, out-of-order record versions into a signed changelog."""

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def signed_changes(
    versions: DataFrame, key_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Emit each batch's new current versions with ``sign`` 1 and retract superseded ones with -1.

    Signed sums over the output equal the sums over the current versions. The output has all columns
    except ``key_cols`` and the timestamp ``time_col``, which must not be null. The remaining
    columns must support a round-trip cast to string.

    Spark's state store holds each key's current version, so a batch accesses only its own keys and
    scans no stored data. A version that is not newer than the current one is ignored, and there is
    no cutoff for late data. Versions are deduplicated before the shuffle to avoid hot-key skew.
    """
    key_cols, value_schema = list(key_cols), versions.drop(*key_cols, time_col).schema
    # Cast to string so that values, including nulls, pass through pandas unchanged.
    string_cols = [
        F.make_valid_utf8(F.col(name).cast("string")).alias(name)
        for name in value_schema.names
    ]
    encoded_df = versions.select(
        *key_cols, F.unix_micros(time_col).alias(time_col), *string_cols
    )
    state_schema = encoded_df.drop(*key_cols).schema
    output_schema = encoded_df.select(
        *value_schema.names, F.lit(1).alias("sign")
    ).schema

    def deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            batch.sort_values(time_col).drop_duplicates(key_cols, keep="last")
            for batch in batches
        )

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        incoming = (
            row[len(key_cols) :]
            for batch in batches
            for row in batch.to_numpy(object).tolist()
        )
        latest = [
            None if pd.isna(value) else value
            for value in max(incoming, key=lambda row: row[0])
        ]
        current = state.getOption
        if current is None or latest[0] > current[0]:
            state.update(tuple(latest))
            retractions = [] if current is None else [(*current[1:], -1)]
            yield pd.DataFrame(
                [(*latest[1:], 1), *retractions], columns=output_schema.names
            )

    grouped = encoded_df.mapInPandas(deduplicate_batches, encoded_df.schema).groupBy(
        *key_cols
    )
    no_timeout = GroupStateTimeout.NoTimeout
    changes = grouped.applyInPandasWithState(
        update_state, output_schema, state_schema, "update", no_timeout
    )
    return changes.withColumns(
        {field.name: F.col(field.name).cast(field.dataType) for field in value_schema}
    )
