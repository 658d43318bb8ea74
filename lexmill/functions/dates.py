"""UTC date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexmill.functions.numeric import bucket

SECONDS_PER_DAY = 86_400


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        bucket(F.unix_seconds(timestamp), SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(utc_day(timestamp), "week")
