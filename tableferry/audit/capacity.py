"""Capacity planning: forecast transfer durations and row volumes."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    exp,
    explode,
    floor,
    greatest,
    lit,
    log,
    median,
    percentile,
    regr_slope,
    sequence,
    when,
)

from tableferry.audit.columns import JOB_TABLE, route_columns
from tableferry.workspace import materialize

# Days at least this far (in natural-log units) from their (job, table) level are outliers and are
# excluded from the final calendar fit.
_OUTLIER_DISTANCE = 1.2
# Percentile weights must be integers. This is the latest day's weight; the minimum weight is 1.
_WEIGHT_SCALE = 2**20


def fit_route_durations(audit_df: DataFrame) -> DataFrame:
    """Regress duration on row count for each route to estimate fixed overhead and per-row cost.

    The least-squares fit is a single-pass aggregate, so tasks shuffle only their moments.
    """
    rows = col("rows_transferred")
    duration = col("duration_ms")
    slope = coalesce(
        when(F.min(rows) < F.max(rows), regr_slope(duration, rows)), lit(0.0)
    )
    return (
        audit_df.filter(col("success") & (duration > 0))
        .groupBy(*route_columns())
        .agg(
            count("*").alias("sample_count"),
            (avg(duration) - slope * avg(rows)).alias("overhead_ms"),
            slope.alias("ms_per_row"),
        )
        .withColumn(
            "million_rows_ms", col("overhead_ms") + col("ms_per_row") * 1_000_000
        )
    )


def forecast_volumes(
    audit_df: DataFrame,
    start: date,
    days: int = 7,
    min_history: int = 7,
    half_life_days: float = 28,
) -> DataFrame:
    """Forecast rows per transfer for each (job, table) pair for ``days`` days from ``start``.

    Only successes before ``start`` are used. The model is ``log rows = level + weekday + growth``.
    Most pairs have too little history to estimate weekly seasonality or trend, so both are pooled
    across all pairs. A pair's level is the weighted median of its deseasonalized, detrended daily
    values, which is robust to dips and spikes. A day's weight halves every ``half_life_days``.
    """
    daily_df = materialize(_daily_volumes(audit_df, start))
    pair_window = Window.partitionBy(*JOB_TABLE)

    def calendar_effect(date_col: str, coefs: list[float]) -> Column:
        return sum(
            coef * term
            for coef, term in zip(coefs, _calendar_features(date_col, start))
        )

    # Detect outliers against an initial fit, so that a deep weekly dip is not flagged as one.
    residual = col("log_rows") - calendar_effect(
        "day", _fit_calendar_coefficients(daily_df, start)
    )
    scored_df = daily_df.withColumn(
        "distance", F.abs(residual - median(residual).over(pair_window))
    )
    coefs = _fit_calendar_coefficients(
        scored_df.filter(col("distance") < _OUTLIER_DISTANCE), start
    )

    age_days = datediff(F.max("day").over(pair_window), "day")
    weight = greatest(
        floor(_WEIGHT_SCALE * F.pow(0.5, age_days / half_life_days)), lit(1)
    )
    level = percentile(
        col("log_rows") - calendar_effect("day", coefs), 0.5, col("weight")
    )
    forecast_dates = sequence(lit(start), lit(start + timedelta(days - 1)))
    log_predicted = col("level") + calendar_effect("forecast_date", coefs)
    predicted = coalesce(exp(log_predicted), lit(0.0))
    return (
        daily_df.withColumn("weight", weight)
        .groupBy(*JOB_TABLE)
        .agg(F.sum("transfers").alias("history_count"), level.alias("level"))
        .filter(col("history_count") >= min_history)
        .withColumn("forecast_date", explode(forecast_dates))
        .select(
            *JOB_TABLE,
            "forecast_date",
            "history_count",
            predicted.alias("predicted_rows"),
        )
    )


def _daily_volumes(audit_df: DataFrame, start: date) -> DataFrame:
    """Aggregate to one row per job, table and day, which bounds the size of even the busiest pair.

    An exact median keeps a count per distinct value. Rounding the logarithms to two decimals
    limits their cardinality to a few thousand.
    """
    log_rows = F.round(
        log(when(col("rows_transferred") > 0, col("rows_transferred"))), 2
    )
    ended_at = col("transfer_timestamp")
    return (
        audit_df.filter(col("success") & (ended_at < lit(start).cast("timestamp_ntz")))
        .groupBy(*JOB_TABLE, ended_at.cast("date").alias("day"))
        .agg(count("*").alias("transfers"), median(log_rows).alias("log_rows"))
    )


def _calendar_features(date_col: str, start: date) -> list[Column]:
    """Return a trend feature (months since ``start``) and one-hot weekday features."""
    weekdays = ((F.weekday(date_col) == weekday).cast("double") for weekday in range(7))
    return [datediff(date_col, lit(start)) / 30, *weekdays]


def _fit_calendar_coefficients(daily_df: DataFrame, start: date) -> list[float]:
    """Fit a ridge regression on the calendar features, mean-centered per (job, table) pair.

    Spark aggregates the normal equations, so only a few dozen values are collected to the driver.
    """
    pair_window = Window.partitionBy(*JOB_TABLE)
    terms = [*_calendar_features("day", start), col("log_rows")]
    names = [f"term_{i}" for i in range(len(terms))]
    observed_df = daily_df.filter(col("log_rows").isNotNull())
    centered_df = observed_df.select(
        *(term - avg(term).over(pair_window) for term in terms)
    ).toDF(*names)
    sums_df = centered_df.selectExpr(
        *(f"sum({left} * {right})" for left in names[:-1] for right in names)
    )
    equations = np.nan_to_num(np.array(sums_df.first(), dtype=float)).reshape(
        -1, len(names)
    )
    coefs = np.linalg.solve(
        equations[:, :-1] + np.eye(len(equations)), equations[:, -1]
    )
    # Round for reproducibility: the last digits depend on floating-point summation order.
    return coefs.round(6).tolist()
