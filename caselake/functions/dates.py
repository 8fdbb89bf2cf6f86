"""Date and time arithmetic on local timestamps (`timestamp_ntz`).

`date_format`, `date_trunc` and `timestampdiff` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These expressions do not depend on that time zone.
"""

from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from caselake.functions.columns import ColumnLike, as_column

RUN_TIMESTAMP_FORMAT = "yyyyMMdd_HHmmss"
_EPOCH = datetime(1970, 1, 1)


def now(spark: SparkSession) -> datetime:
    """Return the current local time in the session time zone. Capture it once per run."""
    return spark.sql("SELECT localtimestamp()").first()[0]


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a `timestamp_ntz` literal."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def local_to_instant(time_zone: str, timestamp: ColumnLike) -> Column:
    """Convert a local timestamp in `time_zone` to an instant."""
    utc_timestamp = F.convert_timezone(F.lit(time_zone), F.lit("UTC"), timestamp)
    return F.timestamp_seconds(
        seconds_between(timestamp_ntz_literal(_EPOCH), utc_timestamp)
    )


def instant_to_local(time_zone: str, instant: ColumnLike) -> Column:
    """Convert an instant to a local timestamp in `time_zone`."""
    utc_timestamp = F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), timestamp_ntz_literal(_EPOCH)
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_timestamp)


def truncate_to_day(timestamp: ColumnLike) -> Column:
    return as_column(timestamp).cast("date")


def truncate_to_week(timestamp: ColumnLike) -> Column:
    """Return the first day of the week (Monday)."""
    return F.trunc(truncate_to_day(timestamp), "week")


def truncate_to_month(timestamp: ColumnLike) -> Column:
    """Return the first day of the month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def truncate_to_quarter(timestamp: ColumnLike) -> Column:
    """Return the first day of the calendar quarter."""
    return F.trunc(truncate_to_day(timestamp), "quarter")


def days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of calendar days from `start` to `end`, ignoring the time of day."""
    return F.datediff(truncate_to_day(end), truncate_to_day(start))


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the wall-clock seconds from `start` to `end`, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def truncate_to_second(timestamp: ColumnLike) -> Column:
    """Drop the fractional seconds from a timestamp."""
    fraction = F.date_part(F.lit("second"), as_column(timestamp)) % 1
    return as_column(timestamp) - F.make_dt_interval(secs=fraction)


def run_stamp(timestamp: ColumnLike) -> Column:
    """Format a timestamp as `RUN_TIMESTAMP_FORMAT` to identify a run in logs and the raw zone."""
    return F.translate(truncate_to_second(timestamp).cast("string"), " -:", "_")
