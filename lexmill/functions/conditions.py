"""Compound predicates that support pushdown to Parquet page statistics."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this many predicates, planning and evaluation cost more than page skipping saves.
MAX_PREDICATES = 256


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR as a balanced expression tree.

    A large ``isin`` only skips data outside its overall range. Here each predicate is checked
    against the statistics separately.
    """
    if len(conditions) > 1:
        return any_of(conditions[::2]) | any_of(conditions[1::2])
    return conditions[0] if conditions else F.lit(False)
