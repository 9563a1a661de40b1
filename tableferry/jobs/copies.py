"""Jobs that copy one source table, or several related tables, into new targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from tableferry.adhoc import copy_from_arguments
from tableferry.functions.hashing import in_sample
from tableferry.functions.values import sum_amounts, strict_date, strict_decimal
from tableferry.jobs.warehouse import (
    IN_HOME_REGION,
    RECENT_HOME_BOOKINGS,
    RECENT_HOME_PAYMENTS,
    get_or_seed_table,
    load,
    target_table,
    transfer_and_read,
)
from tableferry.operators.subsets import convert_or_quarantine, semi_join
from tableferry.operators.upkeep import totals_by_name
from tableferry.plans.spec import Selection, Transfer
from tableferry.sinks import formats
from tableferry.sinks.fanout import OutputTable, fan_out
from tableferry.sinks.writes import write_table
from tableferry.workspace import new_folder


def adhoc_table_transfer(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Copy home-region contact details as ``tableferry copy`` would, and return the target rows."""
    target = target_table(spark, database, "customer_contacts")
    arguments = [
        f"--source-folder={data_dir}",
        "--source-table=customer_profiles",
        f"--target-table={target}",
        "--columns=customer_id,name,email,region",
        f"--filter={IN_HOME_REGION}",
    ]
    copy_from_arguments(spark, arguments)
    return target.read()


def adhoc_partitioned_append(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Run two ad hoc appends partitioned by region and status, and return totals per partition.

    Append mode does not deduplicate, so January, which is in both date ranges, is written twice.
    """
    target = target_table(spark, database, "payments_by_status")
    arguments = [
        f"--source-folder={data_dir}",
        "--source-table=customer_transactions",
        f"--target-table={target}",
        "--partition-by=region,status",
        "--write-mode=Append",
    ]
    for date_filter in (
        "transaction_date < '2024-02-01'",
        "transaction_date >= '2024-01-01'",
    ):
        copy_from_arguments(spark, [*arguments, f"--filter={date_filter}"])
    return _aggregate_payments(target.read(), "region", "status")


def regional_transactions_transfer(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Overwrite the entire replica with this year's home-region payments, partitioned by date."""
    partition_cols = ["transaction_date"]
    target = target_table(spark, database, "recent_payments")
    get_or_seed_table(target, data_dir, "replica_transactions", partition_cols)
    transfer = Transfer(
        RECENT_HOME_PAYMENTS, target.name, partition_by=partition_cols, audited=False
    )
    target_df = transfer_and_read(spark, data_dir, target.database, transfer)
    return target_df.select(*RECENT_HOME_PAYMENTS.columns)


def active_profiles_transfer(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Copy new, active home-region customers. Region and status are used only for filtering."""
    selection = Selection(
        "customer_profiles",
        ["customer_id AS id", "name", "email", "created_date"],
        f"{IN_HOME_REGION} AND status = 'ACTIVE' AND created_date >= '2024-01-01'",
    )
    transfer = Transfer(selection, "active_profiles", audited=False)
    return transfer_and_read(spark, data_dir, database, transfer)


def product_catalog_transfer(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Copy all products, preserving types and values, including arrays, structs and binary."""
    transfer = Transfer(Selection("product_catalog"), "product_catalog", audited=False)
    return transfer_and_read(spark, data_dir, database, transfer)


def ledger_transfer(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Run an audited copy of recent home-region bookings, partitioned by the raw date string."""
    transfer = Transfer(RECENT_HOME_BOOKINGS, "ledger", partition_by=["txn_date"])
    return transfer_and_read(spark, data_dir, database, transfer)


def masked_profiles_transfer(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Copy all profiles, omitting names and replacing each email with its hash and domain.

    Emails are trimmed and lowercased before hashing, so the hash still works as a join key.
    """
    clean_email = "nullif(lower(trim(email)), '')"
    columns = [
        "customer_id",
        f"sha2({clean_email}, 256) AS email_hash",
        f"if(contains(email, '@'), substring_index({clean_email}, '@', -1), NULL) AS email_domain",
        "region",
        "year(created_date) AS created_year",
    ]
    transfer = Transfer(
        Selection("customer_profiles", columns), "masked_profiles", audited=False
    )
    return transfer_and_read(spark, data_dir, database, transfer)


def typed_ledger_transfer(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Parse ledger amounts and dates into typed columns, and quarantine invalid rows.

    Returns the union of both tables. Quarantined rows include their ``reject_reason``.
    """
    bookings = load(spark, data_dir, "ledger_entries")
    target = target_table(spark, database, "typed_ledger")
    quarantine = target.sibling("typed_ledger_quarantine")
    conversions = {
        "amount": strict_decimal(col("amount"), precision=12, scale=2),
        "txn_date": strict_date(col("txn_date")),
    }
    required_cols = {
        "missing_id": "txn_id",
        "bad_amount": "amount",
        "bad_date": "txn_date",
    }
    convert_or_quarantine(bookings, conversions, required_cols, target, quarantine)
    rejected_df = quarantine.read().select(*bookings.columns, "reject_reason")
    return target.read().unionByName(rejected_df, allowMissingColumns=True)


def calendar_partitioned_write(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Copy all payments partitioned by year, month and day, and return totals per partition."""
    date_parts = ["year", "month", "day"]
    payments = load(spark, data_dir, "customer_transactions")
    target = target_table(spark, database, "payments_by_day")
    df = payments.selectExpr(
        "*", *(f"{part}(transaction_date) AS {part}" for part in date_parts)
    )
    write_table(df, target, partition_by=date_parts)
    return _aggregate_payments(target.read(), *date_parts)


def regional_fanout_transfer(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Route payments to per-region tables or a fallback table, and return totals per table."""
    fallback = target_table(spark, database, "transactions_unrouted")
    targets = {
        f"REGION_{letter}": fallback.sibling(f"transactions_{letter.lower()}")
        for letter in "ABCDE"
    }
    routes = [
        (col("region") == region, OutputTable(table))
        for region, table in targets.items()
    ]
    fan_out(
        load(spark, data_dir, "customer_transactions"), routes, OutputTable(fallback)
    )
    return totals_by_name(
        {table.name: table.read() for table in (*targets.values(), fallback)},
        "target_table",
        "row_count",
        count_distinct("customer_id").alias("customer_count"),
        sum_amounts("amount").alias("total_amount"),
    )


def related_rows_transfer(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    region: str = "REGION_D",
) -> DataFrame:
    """Copy a region's customers, all their payments, and the products those payments reference.

    Each table is semi-joined to the previously written one to keep the subset consistent.
    """
    table_keys = {
        "customer_profiles": "customer_id",
        "customer_transactions": "transaction_id",
        "product_catalog": "product_key",
    }
    profiles, payments, products = sources = [
        load(spark, data_dir, name) for name in table_keys
    ]
    profile_table = target_table(spark, database, "subset_profiles")
    payment_table = profile_table.sibling("subset_transactions")
    product_table = profile_table.sibling("subset_products")
    write_table(profiles.filter(col("region") == region), profile_table)
    write_table(semi_join(payments, profile_table.read(), "customer_id"), payment_table)
    write_table(semi_join(products, payment_table.read(), "product_key"), product_table)

    source_dfs = {name: df.select() for name, df in zip(table_keys, sources)}
    target_dfs = {
        name: table.read().select(col(key).alias("key"))
        for (name, key), table in zip(
            table_keys.items(), (profile_table, payment_table, product_table)
        )
    }
    distinct_keys = count_distinct("key").alias("target_keys")
    return totals_by_name(source_dfs, "table_name", "source_rows").join(
        totals_by_name(target_dfs, "table_name", "target_rows", distinct_keys),
        "table_name",
    )


def sampled_customer_transfer(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    fraction: float = 0.1,
    seed: int = 2024,
) -> DataFrame:
    """Copy all rows for a deterministic customer sample to a test warehouse, and count them.

    Sampling is based on the customer ID, so both scans filter out other customers before any join.
    """
    is_sampled = in_sample(col("customer_id"), fraction, seed)
    profile_table = target_table(spark, database, "sampled_profiles")
    payment_table = profile_table.sibling("sampled_transactions")
    write_table(
        load(spark, data_dir, "customer_profiles").filter(is_sampled), profile_table
    )
    payments = load(spark, data_dir, "customer_transactions").filter(is_sampled)
    write_table(semi_join(payments, profile_table.read(), "customer_id"), payment_table)
    tagged_df = profile_table.read().select(
        "customer_id", lit(True).alias("is_profile")
    )
    tagged_df = tagged_df.union(payment_table.read().select("customer_id", lit(False)))
    return tagged_df.groupBy("customer_id").agg(
        count_if("is_profile").alias("profile_rows"),
        count_if(~col("is_profile")).alias("transaction_rows"),
    )


def orc_table_transfer(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Copy the settled payments into a table stored as ORC."""
    selection = Selection("customer_transactions", where="status = 'SETTLED'")
    transfer = Transfer(selection, "settled_payments", file_format="orc", audited=False)
    return transfer_and_read(spark, data_dir, database, transfer)


def csv_table_transfer(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export all payments, including free-text memos, to CSV and read them back."""
    columns = ["transaction_id", "amount", "transaction_date", "updated_at", "memo"]
    payments = load(spark, data_dir, Selection("customer_transactions", columns))
    folder = folder or new_folder(spark, "csv")
    formats.write_csv(payments, folder)
    return formats.read_csv(spark, folder, payments.schema)


def json_table_transfer(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export all products, including arrays and structs, to JSON Lines and read them back."""
    columns = [
        "product_key",
        "sku_id",
        "unit_cost",
        "weight_kg",
        "tags",
        "size_mm",
        "description",
    ]
    products = load(spark, data_dir, Selection("product_catalog", columns))
    folder = folder or new_folder(spark, "json")
    formats.write_json(products, folder)
    return formats.read_json(spark, folder, products.schema)


def _aggregate_payments(payments: DataFrame, *keys: str) -> DataFrame:
    return payments.groupBy(*keys).agg(
        count("*").alias("row_count"), sum_amounts("amount").alias("total_amount")
    )
