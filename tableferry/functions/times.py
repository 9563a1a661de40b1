"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, hour, trunc, unix_date, window


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how timestamps are stored."""
    return datetime.now(UTC).replace(tzinfo=None)


def slot_start(time_col: Column | str, width: str) -> Column:
    """Return the start of the tumbling window (e.g. ``"1 hour"``) containing a non-null timestamp.

    ``date_trunc`` would convert ``timestamp_ntz`` values through the session time zone and shift
    those that fall in a daylight-saving gap.
    """
    return window(time_col, width).getField("start")


def epoch_hour(time_col: str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return unix_date(col(time_col).cast("date")) * 24 + hour(time_col)


def month_start(time_col: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(time_col.cast("date"), "month")


def milliseconds(duration_ms: Column) -> Column:
    """Convert a number of milliseconds to an interval."""
    return expr("INTERVAL '0.001' SECOND") * duration_ms
