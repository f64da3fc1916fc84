"""Convert epoch seconds to UTC dates and months, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Dates are 32-bit day counts. A one-year margin keeps month and window arithmetic from overflowing.
_MAX_EPOCH_DAY = 2**31 - 366


def utc_date(column: str = "created_utc") -> Column:
    """Return the UTC date as `date`, or null outside the date range of about 5.8 million years."""
    epoch_day = F.floor(F.col(column) / SECONDS_PER_DAY)
    return F.date_from_unix_date(
        F.when(F.abs(epoch_day) <= _MAX_EPOCH_DAY, epoch_day).cast("int")
    ).alias("date")


def utc_month(column: str = "created_utc") -> Column:
    """Return the first day of the UTC month as `month`."""
    return F.trunc(utc_date(column), "month").alias("month")
