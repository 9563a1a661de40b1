"""Tests that models outperform naive baselines on held-out data without data leakage."""

import statistics
from collections import defaultdict
from datetime import date
from operator import itemgetter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tableferry.audit import capacity, incidents, risk
from tableferry.jobs import audit_reports
from tableferry.jobs.audit_reports import PREDICTION_START
from tableferry.jobs.warehouse import load
from tests.audit_records import audit_log, failure_record, record
from tests.support import assert_same_rows, sql_rows

DAY = 24 * 60
IS_PAST = f"transfer_timestamp < DATE '{PREDICTION_START}'"
TRANSFERS_SQL = """
    SELECT job_id, table_name, transfer_timestamp, NOT bool_and(success) AS failed
    FROM transfer_audit_log WHERE {} GROUP BY 1, 2, 3
"""


def area_under_roc(scores, labels):
    positive_ranks = pd.Series(scores).rank()[labels]
    n_pos = labels.sum()
    return (positive_ranks.sum() - n_pos * (n_pos + 1) / 2) / (n_pos * (~labels).sum())


def test_route_duration_model_matches_least_squares_fit(spark, data_dir):
    samples = sql_rows(
        data_dir,
        """SELECT coalesce(nullif(source_cluster, ''), 'unknown'),
                  coalesce(nullif(target_cluster, ''), 'unknown'),
                  list([rows_transferred, duration_ms])
           FROM transfer_audit_log WHERE success AND duration_ms > 0 GROUP BY 1, 2""",
    )
    model_rows = audit_reports.route_duration_model(spark, data_dir).collect()
    fits_by_route = {row[:2]: row[2:] for row in model_rows}
    assert len(fits_by_route) == len(samples)
    for source, target, points in samples:
        slope, intercept = statistics.linear_regression(*zip(*points))
        expected = (len(points), intercept, slope, intercept + slope * 1e6)
        assert fits_by_route[source, target] == pytest.approx(expected, rel=1e-9)


def test_route_with_constant_volume_has_zero_slope(spark):
    audit_df = audit_log(spark, [record(duration_ms=ms) for ms in (0, 10, 30)])
    assert_same_rows(
        capacity.fit_route_durations(audit_df), [("north", "south", 2, 20, 0, 20)]
    )


def test_risk_model_scores_every_holdout_transfer(spark, data_dir):
    predictions = audit_reports.transfer_failure_risk(spark, data_dir).collect()
    holdout_rows = sql_rows(data_dir, TRANSFERS_SQL.format(f"NOT {IS_PAST}"))
    assert_same_rows([row[:4] for row in predictions], holdout_rows)
    assert all(0 <= row.failure_probability <= 1 for row in predictions)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_risk_model_outperforms_historical_job_failure_rate(spark, tables_at, scale):
    history = defaultdict(list)
    for job, _, _, failed in sql_rows(tables_at(scale), TRANSFERS_SQL.format(IS_PAST)):
        history[job].append(failed)
        history[None].append(failed)
    failure_rates = {job: np.mean(outcomes) for job, outcomes in history.items()}
    predictions = audit_reports.transfer_failure_risk(spark, tables_at(scale)).collect()
    failed = np.array([row.failed for row in predictions])
    model_scores = np.array([row.failure_probability for row in predictions])
    baseline_scores = np.array(
        [failure_rates.get(row.job_id, failure_rates[None]) for row in predictions]
    )
    assert area_under_roc(model_scores, failed) > area_under_roc(
        baseline_scores, failed
    )
    assert np.mean((model_scores - failed) ** 2) < np.mean(
        (baseline_scores - failed) ** 2
    )


def test_risk_model_has_no_leakage_from_current_or_future_labels(spark, small_dir):
    audit_df = load(spark, small_dir, "transfer_audit_log")
    predictions = (
        risk.predict_failure_risk(audit_df, PREDICTION_START).drop("failed").collect()
    )
    cutoff = statistics.median_low(row.transfer_timestamp for row in predictions)
    flipped_df = audit_df.withColumn(
        "success", expr(f"success = (transfer_timestamp < '{cutoff}')")
    )
    rescored_df = risk.predict_failure_risk(
        flipped_df.repartition(3), PREDICTION_START
    ).drop("failed")
    assert_same_rows(
        rescored_df.where(f"transfer_timestamp <= '{cutoff}'"),
        [row for row in predictions if row.transfer_timestamp <= cutoff],
    )


def test_every_recurring_transfer_has_daily_forecasts(spark, data_dir):
    forecast = audit_reports.transfer_volume_forecast(spark, data_dir).collect()
    expected = sql_rows(
        data_dir,
        f"""SELECT job_id, table_name, DATE '{PREDICTION_START}' + unnest([0, 1, 2, 3, 4, 5, 6]),
                   count(*)
            FROM transfer_audit_log WHERE success AND {IS_PAST}
            GROUP BY 1, 2 HAVING count(*) >= 7""",
    )
    assert_same_rows([row[:4] for row in forecast], expected)
    assert all(0 <= row.predicted_rows < float("inf") for row in forecast)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_historical_median_per_transfer(spark, tables_at, scale):
    forecast = audit_reports.transfer_volume_forecast(spark, tables_at(scale)).collect()
    predicted = {row[:3]: row.predicted_rows for row in forecast}
    actuals = sql_rows(
        tables_at(scale),
        f"""SELECT job_id, table_name, CAST(transfer_timestamp AS DATE), rows_transferred,
                   median(rows_transferred) FILTER ({IS_PAST}) OVER pair
            FROM transfer_audit_log WHERE success
            WINDOW pair AS (PARTITION BY job_id, table_name)""",
    )
    relative_errors = [
        (
            abs(predicted[tuple(key)] - actual) / actual,
            abs(historical_median - actual) / actual,
        )
        for *key, actual, historical_median in actuals
        if actual > 0 and tuple(key) in predicted
    ]
    model_error, baseline_error = np.median(relative_errors, axis=0)
    assert len(relative_errors) >= 100 and model_error < baseline_error


def test_forecast_learns_weekly_seasonality_and_ignores_outliers_and_future_data(spark):
    def get_volume(day):
        return 300 if day % 7 >= 5 else 1000

    records = [
        record(day * DAY, job_id=job, rows_transferred=get_volume(day))
        for job in "abcde"
        for day in range(56)
    ]
    records += [
        record(day * DAY + 1, job_id="a", rows_transferred=10**9)
        for day in (50, 56, 57)
    ]
    records += [
        record(day * DAY, job_id="idle", rows_transferred=0) for day in range(7)
    ]
    start = date(2024, 2, 26)
    forecast = capacity.forecast_volumes(audit_log(spark, records), start).collect()
    assert len(forecast) == 6 * 7
    for row in forecast:
        expected = (
            0 if row.job_id == "idle" else get_volume((row.forecast_date - start).days)
        )
        assert row.predicted_rows == pytest.approx(expected, rel=0.05)


def test_every_failed_transfer_is_assigned_to_one_incident(spark, data_dir):
    assignments_df = audit_reports.failure_incident_clusters(spark, data_dir)
    failures = sql_rows(data_dir, TRANSFERS_SQL.format("NOT success"))
    rows = assignments_df.collect()
    incident_times = defaultdict(list)
    assert_same_rows([row[:3] for row in rows], [row[:3] for row in failures])
    for row in rows:
        incident_times[row.incident_id].append(row.transfer_timestamp)
    summary_df = incidents.summarize_incidents(assignments_df)
    assert_same_rows(
        summary_df.select(
            "incident_id", "incident_start", "incident_end", "failure_count"
        ),
        [
            (incident, min(times), max(times), len(times))
            for incident, times in incident_times.items()
        ],
    )


def test_detects_synthetic_incidents_among_unrelated_failures(spark):
    def make_outage(start, host, logged_clusters):
        message = f"Host 7.{host} timed out after {{}} ms"
        return [
            failure_record(
                start + 40 * n,
                message.format(n),
                job_id=f"j{n}",
                source_cluster=cluster,
            )
            for n, cluster in enumerate(logged_clusters)
        ]

    def make_table_failures(message, table, days):
        return [failure_record(day * DAY, message, table_name=table) for day in days]

    outages = [
        make_outage(10 * DAY, "north", ["north"] * 5 + [None]),
        make_outage(10 * DAY + 1, "east", ["east"] * 6),
        make_outage(30 * DAY, "north", ["north"] * 6),
    ]
    non_outages = [
        make_table_failures("Schema differs", "t1", [3, 10, 17, 24]),
        make_table_failures("Schema differs", "t2", [5, 12]),
        make_table_failures("Schema differs", "t2", [26]),
        make_table_failures("No table 't2'", "t2", [27]),
        *(
            make_table_failures(f"Worker {n} lost", f"flaky{n}", [n / 8])
            for n in range(320)
        ),
    ]
    successes = [
        record(60 * n, source_cluster=cluster)
        for n in range(960)
        for cluster in ("north", "east")
    ]
    successes += [record(19 * DAY, table_name="t2")]
    audit_df = audit_log(
        spark,
        successes + [row for incident in outages + non_outages for row in incident],
    )
    detected = defaultdict(list)
    for row in incidents.assign_incidents(audit_df).collect():
        detected[row.incident_id, row.is_outage].append(row[:3])
    get_transfer_key = itemgetter("job_id", "table_name", "transfer_timestamp")
    assert_same_rows(
        [(is_outage, sorted(members)) for (_, is_outage), members in detected.items()],
        [
            (incident in outages, list(map(get_transfer_key, incident)))
            for incident in outages + non_outages
        ],
    )
