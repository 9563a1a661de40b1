"""Validation and lineage reports across all stored transfer specs. No transfers are executed."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.jobs.warehouse import load
from tableferry.plans import lineage, preflight


def spec_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the errors in each spec that would cause a failure or unintended behavior."""
    return preflight.spec_problems(*_load_specs_and_catalog(spark, data_dir))


def schema_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which specs would fail column name validation, and on which columns."""
    return preflight.gate_verdicts(*_load_specs_and_catalog(spark, data_dir))


def schema_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schema drift between sources and targets that column name validation would miss."""
    return preflight.type_drift(*_load_specs_and_catalog(spark, data_dir))


def uncopied_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List source columns that no spec copies, such as those added after the spec was written."""
    return preflight.uncopied_columns(*_load_specs_and_catalog(spark, data_dir))


def read_plan_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each spec's column list includes a partition column for parallel reads."""
    return preflight.read_plans(*_load_specs_and_catalog(spark, data_dir))


def target_write_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find targets where one spec would overwrite rows written by another."""
    return preflight.find_write_conflicts(load(spark, data_dir, "transfer_specs"))


def table_lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's direct and transitive downstream tables, for impact analysis."""
    return lineage.downstream_tables(load(spark, data_dir, "transfer_specs"))


def transfer_dependency_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort specs topologically into waves, so each runs after those that populate its source."""
    return lineage.dependency_waves(load(spark, data_dir, "transfer_specs"))


def sensitive_column_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all tables that may receive customer email addresses, to support erasure requests."""
    specs = load(spark, data_dir, "transfer_specs")
    return lineage.trace_column_lineage(specs, "core.customer_profiles", "email")


def _load_specs_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "transfer_specs"), load(
        spark, data_dir, "catalog_columns"
    )
