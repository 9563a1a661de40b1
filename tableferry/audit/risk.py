"""Predict transfer failure probability from earlier audit records.

The features cover three causes of failure: unreliable jobs (the job's failure rate on earlier
days), persistent faults (the latest outcomes for the job and table) and outages (the source
cluster's failure rate in its latest active minutes). A logistic regression combines them.
"""

from __future__ import annotations

import math
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, exp, greatest, lit

from tableferry.audit.columns import JOB_TABLE, normalize_cluster, failed
from tableferry.functions.times import slot_start
from tableferry.operators.joins import skew_join
from tableferry.operators.ordered import with_lag_values
from tableferry.workspace import materialize

# Smoothing: at this many transfers, a job's failure rate has the same weight as the overall rate.
_JOB_PRIOR_TRANSFERS = 15
_LOOKBACK = 3
_NEWTON_STEPS = 50


def predict_failure_risk(log: DataFrame, start: date) -> DataFrame:
    """Train on transfers before ``start`` and predict ``failure_probability`` for the rest.

    A transfer is identified by job, table and timestamp; it ``failed`` if any of its records did.
    To avoid leakage, features use strictly earlier records in both training and scoring.
    """
    is_training = col("transfer_timestamp") < lit(start).cast("timestamp_ntz")
    failure_count, record_count = (
        log.filter(is_training).agg(count_if(failed()), count("*")).first()
    )
    base_rate = (failure_count + 1) / (record_count + 2)
    transfers = materialize(_with_features(log, base_rate))
    features = _regression_features(base_rate)
    prior = np.array([_log_odds(base_rate), 1.0] + [0.0] * (len(features) - 2))
    weights = _fit_logistic_regression(transfers.filter(is_training), features, prior)
    logit = sum(weight * feature for weight, feature in zip(weights, features))
    probability = (1 / (1 + exp(-logit))).alias("failure_probability")
    return transfers.filter(~is_training).select(
        *JOB_TABLE, "transfer_timestamp", "failed", probability
    )


def _with_features(log: DataFrame, base_rate: float) -> DataFrame:
    end_time = col("transfer_timestamp")
    records = log.select(
        *JOB_TABLE,
        end_time,
        normalize_cluster("source_cluster"),
        failed().alias("failed"),
        end_time.cast("date").alias("day"),
        slot_start(end_time, "1 minute").alias("minute"),
    )
    transfers = records.groupBy(*JOB_TABLE, end_time, "day", "minute").agg(
        F.max("failed").alias("failed"), F.min("source_cluster").alias("source_cluster")
    )
    failures = col("failures")
    successes = col("records") - col("failures")
    odds = (failures + _JOB_PRIOR_TRANSFERS * base_rate) / (
        successes + _JOB_PRIOR_TRANSFERS * (1 - base_rate)
    )
    job_features = _aggregate_prior_outcomes(
        records, "job_id", "day", Window.unboundedPreceding
    ).select("job_id", "day", F.round(F.log(odds), 1).alias("job_log_odds"))
    cluster_features = _aggregate_prior_outcomes(
        records, "source_cluster", "minute", -_LOOKBACK
    ).select(
        "source_cluster",
        "minute",
        F.round(failures / (col("records") + 1), 1).alias("cluster_share"),
    )
    transfers = with_lag_values(
        transfers, JOB_TABLE, "transfer_timestamp", "failed", _LOOKBACK
    )
    transfers = skew_join(transfers, job_features, ["job_id", "day"])
    transfers = skew_join(transfers, cluster_features, ["source_cluster", "minute"])
    return transfers.drop("source_cluster", "minute", "day")


def _aggregate_prior_outcomes(
    records: DataFrame, key: str, period: str, frame_start: int
) -> DataFrame:
    """For each key and period, count records and failures in prior periods from ``frame_start``."""
    prior_window = Window.partitionBy(key).orderBy(period).rowsBetween(frame_start, -1)
    counts = {"records": count("*"), "failures": count_if("failed")}
    return records.groupBy(key, period).agg(
        *(
            coalesce(F.sum(n).over(prior_window), lit(0)).alias(name)
            for name, n in counts.items()
        )
    )


def _regression_features(base_rate: float) -> list[Column]:
    """Return the feature columns, starting with the intercept and the job's centered log-odds."""
    lag_1, lag_2, lag_3 = (
        coalesce(col("previous")[i].cast("double"), lit(0.0)) for i in range(_LOOKBACK)
    )
    cluster_failure_rate = col("cluster_share")
    return [
        lit(1.0),
        col("job_log_odds") - _log_odds(base_rate),
        lag_1,
        lag_2,
        lag_3,
        lag_1 * lag_2,
        lag_1 * lag_2 * lag_3,
        cluster_failure_rate,
        greatest(cluster_failure_rate - 0.5, lit(0.0)) * 10,
    ]


def _fit_logistic_regression(
    transfers: DataFrame, features: list[Column], prior: np.ndarray
) -> list[float]:
    """Fit weights, L2-regularized towards ``prior`` so a short log falls back to the job's rate.

    The features have low cardinality: under a thousand job log-odds values, 8 outcome patterns and
    11 cluster failure rates. Spark therefore aggregates any number of transfers into a bounded
    table of counts in one pass, and Newton's method runs on the driver without rescanning the data.
    """
    feature_cols = (feature.alias(f"term_{i}") for i, feature in enumerate(features))
    counts_df = transfers.groupBy(*feature_cols).agg(count_if("failed"), count("*"))
    counts = np.array(sorted(counts_df.collect()), dtype=float).reshape(
        -1, len(features) + 2
    )
    inputs = counts[:, :-2]
    failures = counts[:, -2]
    trials = counts[:, -1]
    weights = prior.copy()
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(inputs @ weights / 2)) / 2
        gradient = inputs.T @ (failures - trials * probs) - (weights - prior)
        neg_hessian = (inputs.T * (trials * probs * (1 - probs))) @ inputs + np.eye(
            len(features)
        )
        step = np.linalg.solve(neg_hessian, gradient)
        weights += step / max(1.0, np.abs(step).max())
    return weights.tolist()


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
