"""Small synthetic test warehouses that cover the edge cases of each column type.

Values are sampled from short lists, so ties, duplicates and key collisions are common. Most tables
are also skewed: a third of their rows are copies of a single row.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

IDS = [None, -(2**63), -1, 0, 2**53 + 1, 2**63 - 1, *range(1, 25)]
REGIONS = [
    None,
    "",
    "region_b",
    "REGION_B ",
    "A/B=%+",
    *(f"REGION_{x}" for x in "ABBBBBCCDDE"),
]
AMOUNTS = [
    None,
    *map(Decimal, ["0.00", "-0.01", "12.30", "9999999999.99", "-9999999999.99"]),
]
DAYS = [None, date(1970, 1, 1), date(2023, 12, 31), date(2099, 12, 31)] + [
    date(2024, month, day) for month, day in [(1, 1), (2, 1), (2, 29), (3, 1), (3, 31)]
]
# The first 2024 value falls in the DST gap of the test session's time zone.
TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 2, 15),
    datetime(2024, 3, 18, 0, 0, 0, 1),
    datetime(2024, 3, 18, 0, 0, 0, 120_000),
]
TEXTS = [
    *[None, "", " ", "NULL", "null", "\\N", '"', '""', "\\", '\\"', "a,b", "#x", "\t"],
    *[
        "\0",
        "\n",
        "\r",
        "a\r\nb\n",
        " padded ",
        "\N{BOM}mark",
        "\uffee",
        "😀",
        "ß",
        "é" * 20_000,
    ],
]
EMAILS = [
    None,
    "",
    "  ",
    " ÅSA@Example.TEST ",
    "åsa@example.test",
    "no-at",
    "a@b@c.test",
    "a@",
]

DATABASES = ["core", "Core", "mart", "MART", "a.b", "a"]
TABLES = [
    "customer_profiles",
    "Customer_Profiles",
    "b.c",
    "c",
    *(f"t{n}" for n in range(22)),
]
COLUMNS = ["id", "ID", "user_id", "User_ID", "monkey", "email", "EMAIL", "name", "é"]
ENTRIES = [
    None,
    "*",
    "x AS email",
    "a AS b AS name",
    "b as email",
    " id",
    "email\n",
    *COLUMNS,
]
TYPES = [
    "int",
    "INT",
    "bigint",
    "float",
    "double",
    "string",
    "DECIMAL(10, 2)",
    "decimal(12,3)",
]
MODES = [None, "", "overwrite", "APPEND", "append ", "Ignore", "error", "ErrorIfExists"]
JOBS = ["regional-sync", "regional-sync ", "Regional-Sync", "it's"]
FILTERS = [None, "", "  ", "x > 1", "X > 1"]
MESSAGES = [
    None,
    "",
    " \r\nlate",
    "No 'a1' or 'b' in 12.5 s",
    "it's 7",
    " Lost 3\n at 4",
    "٣ ''",
]


def write_awkward(folder: Path, like: str, seed: int = 0) -> None:
    """Write edge-case tables to ``folder``, using the schemas from the ``like`` directory."""
    rng = random.Random(seed)
    for name, rows in _generate_tables(rng).items():
        _write(folder, like, name, rows)


def write_empty(folder: Path, like: str) -> None:
    """Write empty tables to ``folder``, using the schemas from the ``like`` directory."""
    for name in _generate_tables(random.Random(0)):
        _write(folder, like, name, [])


def _write(folder: Path, like: str, name: str, rows: list[dict]) -> None:
    schema = pq.read_schema(f"{like}/{name}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")


def _generate_tables(rng: random.Random) -> dict[str, list[dict]]:
    def generate_rows(count: int, **choices: list) -> list[dict]:
        rows = [
            {col: rng.choice(values) for col, values in choices.items()}
            for _ in range(count)
        ]
        rows += rows[:9] + [rows[0]] * (count // 2)
        return rng.sample(rows, len(rows))

    transactions = generate_rows(
        300,
        transaction_id=IDS + list(range(25, 120)),
        customer_id=IDS,
        amount=AMOUNTS,
        transaction_date=DAYS,
        region=REGIONS,
        status=[None, "", "SETTLED", "SETTLED", "settled"],
        updated_at=TIMES,
        product_key=IDS,
        memo=TEXTS,
    )
    profiles = generate_rows(
        70,
        customer_id=IDS,
        name=TEXTS,
        email=EMAILS,
        region=REGIONS,
        created_date=DAYS,
        status=[None, "ACTIVE", "ACTIVE", "active"],
        updated_at=TIMES,
    )
    products = generate_rows(
        60,
        product_key=IDS,
        sku_id=[None, "", "007"],
        unit_cost=[None, Decimal("1E-10"), Decimal("123456789012345678.0123456789")],
        weight_kg=[None, float("nan"), float("inf"), 5e-324, 0.1],
        discontinued=[None, True, False],
        tags=[None, [], [None], ["", "a", "a", None]],
        size_mm=[None, {}, {"width": 1, "depth": -(2**31)}],
        thumbnail=[None, b"", b"\0\xff"],
        description=TEXTS,
    )
    ledger_entries = generate_rows(
        200,
        txn_id=IDS,
        customer_id=IDS,
        amount=[
            None,
            "",
            "1",
            " +1.5 ",
            "-0.00",
            "1.",
            ".5",
            "1e2",
            "1.234",
            "1\n",
            "٣",
            "9" * 11,
        ],
        txn_date=[
            *[
                None,
                "",
                "n/a",
                "null",
                "2024-02-29",
                " 2024-02-29 ",
                "2023-02-29",
                "2024-2-3",
            ],
            *[
                "2024/02/03",
                "2024-02-03 10:00",
                "2024-02-03\n",
                "0000-01-01",
                "0001-01-01",
            ],
            *["1582-10-10", "9999-12-31", "50%+x=y"],
        ],
        region=[None, "B", "B", "B", "b", "B "],
    )
    audit_rows = generate_rows(
        900,
        job_id=JOBS,
        table_name=[
            "customer_transactions",
            "customer_profiles",
            "CUSTOMER_PROFILES",
            "t1",
        ],
        transfer_timestamp=[
            start + timedelta(minutes=5 * step)
            for start in (datetime(2024, 2, 29, 21), datetime(2024, 3, 9, 22))
            for step in rng.sample(range(80), 20)
        ],
        source_cluster=[None, "", "unknown", "alder"],
        target_cluster=[None, "", "birch"],
        rows_transferred=[0, 1, 3, 9, 10, 2**50],
        duration_ms=[-5, 0, 1, 300_000, 600_000, 600_001, 1_200_000],
        success=[True, False],
        error_message=MESSAGES,
        executed_by=[None, "", "svc"],
        filter_applied=FILTERS,
        columns_selected=[
            None,
            "",
            "id",
            "*",
            "id, * ",
            " Name ,EMAIL,email",
            "\tphone,phone2",
        ],
    )
    # Records that differ only by null vs. empty string are not duplicates.
    audit_rows += [
        row | {"source_cluster": ""}
        for row in audit_rows[:200]
        if not row["source_cluster"]
    ]
    replicated = [row for row in transactions if row["region"] == "REGION_B"]
    modified = [row | {"amount": rng.choice(AMOUNTS)} for row in transactions[:40]]
    return {
        "customer_transactions": transactions + [{}, {}],
        "customer_profiles": profiles + [{}],
        "product_catalog": products + [{}],
        "ledger_entries": ledger_entries + [{}],
        "replica_transactions": [
            row for row in replicated if row["transaction_date"] in DAYS[:6]
        ]
        + [row for row in modified if row["transaction_date"] in DAYS[4:8]]
        + [{"transaction_date": date(2001, 1, 1)}],
        "replica_profiles": rng.sample(profiles, 25) + [{}],
        "customer": [{"c_custkey": 1, "c_nationkey": -(2**31)}, {"c_custkey": 2}],
        "transfer_audit_log": audit_rows,
        "transfer_specs": [_generate_spec_entry(rng, spec_id) for spec_id in range(90)],
        "catalog_columns": _generate_catalog(rng),
    }


def _generate_spec_entry(rng: random.Random, spec_id: int) -> dict:
    from_profiles = spec_id % 3 == 0
    return {
        "spec_id": spec_id,
        "job_id": rng.choice(JOBS),
        "source_db": "CORE" if from_profiles else rng.choice(DATABASES),
        "source_table": rng.choice(TABLES[:2] if from_profiles else TABLES),
        "target_db": rng.choice(DATABASES),
        "target_table": rng.choice(TABLES),
        "column_list": rng.choices(ENTRIES, k=rng.randrange(4)),
        "row_filter": rng.choice(FILTERS),
        "partition_cols": rng.choice([None, [], [None], ["ID"], ["name", "email"]]),
        "write_mode": rng.choice(MODES),
        "batch_size": 100,
        "parallelism": rng.choice([-1, 1, 2, 20]),
        "enable_audit": rng.random() < 0.8,
    }


def _generate_catalog(rng: random.Random) -> list[dict]:
    tables = sorted(
        {(db.lower(), table.lower()) for db in DATABASES for table in TABLES}
    )
    return [
        {
            "db_name": database,
            "table_name": table,
            "column_name": name,
            "ordinal": ordinal,
            "data_type": rng.choice(TYPES),
            "is_partition": False,
        }
        for database, table in tables
        for ordinal, name in enumerate(
            rng.sample(COLUMNS, rng.choice([0, 4, 7, 9])), start=1
        )
    ]
