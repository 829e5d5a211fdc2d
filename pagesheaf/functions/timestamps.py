"""Arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, make_dt_interval

MICROS_PER_SECOND = 1_000_000


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime truncated to seconds, as used for article timestamps."""
    return datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None)


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp_ntz`` literal. Timezone-aware values are converted to UTC first."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(dt.isoformat()).cast("timestamp_ntz")


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    seconds = (timestamp - timestamp_literal(datetime(1970, 1, 1))).cast(
        "decimal(19,6)"
    )
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(timestamp)
    )
