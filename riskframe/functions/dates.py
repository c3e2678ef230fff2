"""Date and ``TIMESTAMP_NTZ`` expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, trunc


def month_start(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(col(column).cast("date"), "month")


def week_start(column: str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(col(column).cast("date"), "week")


def epoch_seconds(column: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to whole seconds since the Unix epoch."""
    return expr(
        f"timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', `{column}`)"
    )


def now_in_utc() -> Column:
    """Return the current UTC time as a ``TIMESTAMP_NTZ``, regardless of the session time zone."""
    return expr(
        "timestampadd(MICROSECOND, unix_micros(now()), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )
