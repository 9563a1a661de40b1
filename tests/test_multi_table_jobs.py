"""Tests for built-in jobs whose results include timings and messages that SQL cannot reproduce."""

import duckdb
import pytest

from tableferry import AuditLog, Table
from tableferry.jobs import copies, multi_table
from tableferry.jobs.warehouse import (
    IN_HOME_REGION,
    RECENT_HOME_PAYMENTS,
    SOURCE_TABLES,
)
from tests.support import assert_same_rows, run_sql, sql_rows, sql_value, table_names

MONTH_END_SQL = """
    SELECT spec_id, source_table, lower(target_db || '.' || target_table), column_list, row_filter,
           coalesce(partition_cols, []), lower(write_mode)
    FROM transfer_specs WHERE job_id = 'month-end' ORDER BY spec_id
"""


def count(data_dir, table, condition="true"):
    return sql_value(data_dir, f"SELECT count(*) FROM {table} WHERE {condition}")


def expected_selection(data_dir, source, columns, condition, partition_by):
    """Return the column names and row count a transfer spec selects, or None if it is invalid."""
    projection = "*" if not columns or "*" in columns else ", ".join(columns)
    where = "" if condition is None else f"WHERE {condition}"
    try:
        column_names, rows = run_sql(
            data_dir, f"SELECT {projection} FROM {source} {where}"
        )
    except duckdb.Error:
        return None
    is_valid = source in SOURCE_TABLES and set(partition_by) <= set(column_names)
    return (set(column_names), len(rows)) if is_valid else None


def expected_target_state(existing, selection, partition_by, mode):
    """Return the target's columns, partitioning and row count after a write, or None if rejected."""
    columns, row_count = selection
    if existing is None:
        return columns, partition_by, row_count
    if not columns <= existing[0] or mode in ("error", "errorifexists"):
        return None
    if mode == "append":
        return (
            (columns, partition_by, existing[2] + row_count)
            if existing[:2] == (columns, partition_by)
            else None
        )
    return existing if mode == "ignore" else (columns, partition_by, row_count)


def test_configured_job_is_idempotent(spark, data_dir, database):
    from_clause = f"FROM customer_transactions WHERE {RECENT_HOME_PAYMENTS.where}"
    ((payment_count, day_count),) = sql_rows(
        data_dir, f"SELECT count(*), count(DISTINCT transaction_date) {from_clause}"
    )
    profile_count = count(data_dir, "customer_profiles", IN_HOME_REGION)
    product_count = count(data_dir, "product_catalog")
    for _ in range(2):
        results_df = multi_table.configured_transfer_job(spark, data_dir, database)
        assert results_df.filter("duration_ms >= 0").drop("duration_ms").collect() == [
            (
                "customer_transactions",
                True,
                payment_count,
                payment_count,
                day_count,
                None,
            ),
            ("customer_profiles", True, profile_count, profile_count, 0, None),
            ("product_catalog", True, product_count, product_count, 0, None),
        ]
    assert AuditLog(Table(spark, database, "transfer_audit_log")).read().count() == 6


@pytest.mark.parametrize("scale", ["sf0.01", "empty"])
def test_spec_driven_job_results_match_transfer_specs(spark, tables_at, scale):
    data_dir = tables_at(scale)
    target_states = {}
    expected = []
    specs = sql_rows(data_dir, MONTH_END_SQL)
    for spec_id, source, target, columns, where, partition_by, mode in specs:
        selection = expected_selection(data_dir, source, columns, where, partition_by)
        new_state = selection and expected_target_state(
            target_states.get(target), selection, partition_by, mode
        )
        if new_state:
            target_states[target] = new_state
        target_row_count = target_states[target][2] if target in target_states else None
        expected.append(
            (
                spec_id,
                source,
                bool(new_state),
                selection[1] if new_state else 0,
                target_row_count,
            )
        )
    results = multi_table.spec_driven_transfer_job(spark, data_dir).collect()
    assert [row[:5] for row in results] == expected
    assert all(row.success == (row.error_message is None) for row in results)


def test_dry_run_matches_actual_run(spark, small_dir):
    dry_run_rows = multi_table.transfer_job_dry_run(spark, small_dir).collect()
    actual_df = multi_table.spec_driven_transfer_job(spark, small_dir)
    expected = [
        (row.spec_id, row.action != "fail", row.selected_rows or 0)
        for row in dry_run_rows
    ]
    assert (
        expected == actual_df.select("spec_id", "success", "rows_transferred").collect()
    )
    assert {"create", "append", "fail"} <= {row.action for row in dry_run_rows}


@pytest.mark.parametrize("scale", ["sf0.001", "empty"])
def test_job_metrics_aggregate_table_timings_and_row_counts(spark, tables_at, scale):
    data_dir = tables_at(scale)
    specs = sql_rows(data_dir, MONTH_END_SQL.replace("month-end", "regional-sync"))
    counts = [expected_selection(data_dir, spec[1], *spec[3:6])[1] for spec in specs]
    *table_metrics, job_metrics = metrics = multi_table.metered_transfer_job(
        spark, data_dir
    ).collect()
    assert [row[:5] for row in table_metrics] == [
        (*spec[:2], 1, n, n) for spec, n in zip(specs, counts)
    ]
    assert job_metrics[:5] == (None, None, len(counts), sum(counts), sum(counts))
    for row in metrics:
        assert (
            job_metrics.started_at
            <= row.started_at
            <= row.ended_at
            <= job_metrics.ended_at
        )
        seconds = (row.ended_at - row.started_at).total_seconds()
        assert row.duration_ms == pytest.approx(1000 * seconds, abs=1)
        assert row.rows_per_second * row.duration_ms == pytest.approx(
            1000 * row.rows_transferred
        )


def test_summary_counts_transfers_from_same_source_separately(
    spark, small_dir, database
):
    summary_df = multi_table.transfer_job_summary(spark, small_dir, database)
    payment_count = count(
        small_dir, "customer_transactions", "region IN ('REGION_A', 'REGION_B')"
    )
    total = payment_count + count(small_dir, "product_catalog")
    assert summary_df.drop("total_duration_ms").collect() == [
        ("summary-run", 3, 1, total, "customer_profiles", 1)
    ]
    expected_tables = {"payments_a", "payments_b", "products", "transfer_audit_log"}
    assert table_names(spark, database) == expected_tables


def test_audit_trail_appends_three_records_and_preserves_history(
    spark, data_dir, database
):
    appended_df = multi_table.transfer_job_audit_trail(spark, data_dir, database)
    payment_count = count(data_dir, "customer_transactions", IN_HOME_REGION)
    columns = [
        "table_name",
        "rows_transferred",
        "success",
        "filter_applied",
        "columns_selected",
    ]
    assert_same_rows(
        appended_df.select(columns),
        [
            (
                "customer_transactions",
                payment_count,
                True,
                IN_HOME_REGION,
                "transaction_id,amount",
            ),
            ("customer_profiles", 0, False, None, "customer_id,fax_number"),
            ("product_catalog", count(data_dir, "product_catalog"), True, None, "*"),
        ],
    )
    existing_rows = sql_rows(data_dir, "SELECT * FROM transfer_audit_log")
    assert_same_rows(
        Table(spark, database, "transfer_audit_log").read(),
        existing_rows + appended_df.collect(),
    )


def test_quarantined_ledger_entries_preserve_raw_values(spark, tables_at, database):
    data_dir = tables_at("awkward")
    copies.typed_ledger_transfer(spark, data_dir, database)
    quarantine_df = Table(spark, database, "typed_ledger_quarantine").read()
    assert_same_rows(
        quarantine_df.filter("txn_id IS NULL").select(
            "amount_original", "txn_date_original"
        ),
        sql_rows(
            data_dir, "SELECT amount, txn_date FROM ledger_entries WHERE txn_id IS NULL"
        ),
    )
