"""Checksums match if and only if both sides contain the same rows, including duplicates."""

from collections import Counter, defaultdict

from tableferry.jobs.reconciliation import reconcile_partition_checksums
from tableferry.jobs.warehouse import IN_HOME_REGION, PAYMENT_COLUMNS
from tableferry.operators.reconcile import compute_partition_checksums
from tests.support import assert_same_rows, sql_rows

SCHEMA = "variant int, a string, b string, tags array<string>, marks map<string,int>"
VARIANTS = [
    [("x", "1", None, None), ("y", "2", None, None)],
    [("x", "2", None, None), ("y", "1", None, None)],
    [("x", "1", None, None)],
    [("x", "1", None, None)] * 2,
    [("y", "2", None, None)] * 2,
    [("x1", "", None, None)],
    [("x", None, None, None)],
    [(None, "x", None, None)],
    [("x", "", None, None)],
    *(
        [(None, None, tags, None)]
        for tags in (None, [], [None], ["a", None], [None, "a"])
    ),
    *([(None, None, None, marks)] for marks in ([], [("a", None)], [("a", 1)])),
]


def test_checksums_detect_content_changes_and_ignore_row_and_column_order(frame):
    df = frame(
        [(n, *row) for n, variant in enumerate(VARIANTS) for row in variant], SCHEMA
    )
    checksums = compute_partition_checksums(df, ["variant"]).collect()
    assert len({row.checksum for row in checksums}) == len(VARIANTS)
    reordered_df = df.repartition(5).select(*reversed(df.columns))
    assert_same_rows(compute_partition_checksums(reordered_df, ["variant"]), checksums)


def test_date_partition_checksums_agree_with_row_comparison(spark, data_dir):
    def group_rows_by_date(from_clause):
        rows_by_date = defaultdict(Counter)
        for row in sql_rows(
            data_dir, f"SELECT {', '.join(PAYMENT_COLUMNS)} {from_clause}"
        ):
            rows_by_date[row[PAYMENT_COLUMNS.index("transaction_date")]][row] += 1
        return dict(rows_by_date)

    src_rows = group_rows_by_date(f"FROM customer_transactions WHERE {IN_HOME_REGION}")
    tgt_rows = group_rows_by_date("FROM replica_transactions")
    result = reconcile_partition_checksums(spark, data_dir).collect()
    assert all(matched == (source == target) for _, source, target, matched in result)
    assert_same_rows(
        [
            (day, bool(source), bool(target), matched)
            for day, source, target, matched in result
        ],
        [
            (d, d in src_rows, d in tgt_rows, src_rows.get(d) == tgt_rows.get(d))
            for d in src_rows | tgt_rows
        ],
    )
