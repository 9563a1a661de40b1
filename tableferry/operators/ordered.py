"""Time-ordered per-key computations that avoid sorting an entire key in one task.

A window partitioned only by key sends all of a key's rows to one task. These operators first work
within short time slots, then pass only a few rows per slot through the per-key window. A task's
input is therefore bounded by the time range of the data rather than by its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from tableferry.functions.times import slot_start
from tableferry.operators.joins import skew_join


def with_lag_values(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    num_lags: int,
    slot_duration: str = "1 hour",
) -> DataFrame:
    """Add ``previous``: the key's ``num_lags`` preceding values, newest first, padded with nulls.

    Timestamps must be non-null and unique within a key. Lags are computed within a slot where
    possible. Only the first and last ``num_lags`` rows of each slot enter the cross-slot window.
    """

    def build_lag_array(window: WindowSpec) -> Column:
        return array(
            *(lag(value_col, offset).over(window) for offset in range(1, num_lags + 1))
        )

    slot_window = Window.partitionBy(*keys, "slot").orderBy(time_col)
    slotted_df = df.withColumn("slot", slot_start(time_col, slot_duration)).withColumns(
        {
            "previous": when(
                row_number().over(slot_window) > num_lags, build_lag_array(slot_window)
            ),
            "ends_slot": lead(time_col, num_lags).over(slot_window).isNull(),
        }
    )
    interior_slot = when(col("previous").isNotNull() & ~col("ends_slot"), col("slot"))
    cross_slot_window = Window.partitionBy(*keys, interior_slot).orderBy(time_col)
    lagged_df = slotted_df.withColumn(
        "previous", coalesce("previous", build_lag_array(cross_slot_window))
    )
    return lagged_df.drop("slot", "ends_slot")


def with_sessions(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap_minutes: int,
    count_slots: bool = False,
) -> DataFrame:
    """Sessionize rows that each span a time interval, adding ``session_start``.

    A row begins a new session for its key if it starts more than ``gap_minutes`` after all earlier
    rows have ended. Rows that start in the same gap-sized slot always share a session, so sessions
    are computed over slots and joined back to the rows. ``count_slots`` also adds
    ``session_slots``, the number of slots in which the session's rows start.
    """
    # A struct key is never null, so Spark adds no null filters and both sides can share one scan.
    join_key = struct(*keys, "slot").alias("place")
    slotted_df = df.withColumn("slot", slot_start(start_col, f"{gap_minutes} minutes"))
    session_columns = [col("session_start")]
    if count_slots:
        session_window = Window.partitionBy(*keys, "session_start")
        session_columns.append(count("*").over(session_window).alias("session_slots"))
    sessions = _sessionize_slots(df, keys, start_col, end_col, gap_minutes).select(
        join_key, *session_columns
    )
    return skew_join(slotted_df.select("*", join_key), sessions, ["place"]).drop(
        "place", "slot"
    )


def session_starts(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str, gap_minutes: int
) -> DataFrame:
    """Return each session's keys and ``session_start``, without the join in ``with_sessions``."""
    return (
        _sessionize_slots(df, keys, start_col, end_col, gap_minutes)
        .drop("slot")
        .distinct()
    )


def _sessionize_slots(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str, gap_minutes: int
) -> DataFrame:
    gap = f"{gap_minutes} minutes"
    key_window = Window.partitionBy(*keys).orderBy("slot")
    max_prior_end = F.max("last").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = max_prior_end.isNull() | (
        col("first") > max_prior_end + expr(f"INTERVAL {gap}")
    )
    return (
        df.withColumn("slot", slot_start(start_col, gap))
        .groupBy(*keys, "slot")
        .agg(F.min(start_col).alias("first"), F.max(end_col).alias("last"))
        .withColumn("opening", when(is_new_session, col("first")))
        .select(*keys, "slot", F.max("opening").over(key_window).alias("session_start"))
    )
