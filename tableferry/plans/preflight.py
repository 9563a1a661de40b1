"""Preflight validation of all stored configurations against a catalog snapshot.

``specs`` is the table described in ``plans.stored``. ``catalog`` has one row per table column:
``db_name`` and ``table_name`` in lowercase, ``column_name`` and ``data_type``. Both grow with the
warehouse and are skewed toward a few heavily used source tables, so they are joined with shuffle
joins, which broadcast neither side and can split skewed partitions.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    array_position,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    trim,
    when,
)

from tableferry.operators.joins import shuffled_join
from tableferry.plans.slices import KEY_NAME_PATTERNS
from tableferry.plans.spec import WRITE_MODE_NAMES
from tableferry.plans.stored import (
    entry_key,
    listed_columns,
    output_names,
    is_overwrite_mode,
    selects_all,
    table_key,
    table_name,
)

# SQL integer types, narrowest first.
INTEGER_TYPES = ["tinyint", "smallint", "int", "bigint"]

# SQL types that support range-partitioned reads, in addition to decimals.
RANGE_TYPES = [*INTEGER_TYPES, "float", "double", "date", "timestamp"]


def read_plans(specs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each entry's inferred split column, its type, and the resulting read mode.

    Inference uses the configured column list and doesn't expand ``*``. An actual read sees the
    full schema and may still find a key, so ``single`` only flags an entry for review.
    """

    def first_match(pattern: str) -> Column:
        return get(
            F.filter(
                "column_list", lambda expr: _matches_pattern(lower(expr), pattern)
            ),
            0,
        )

    split_column = when(
        col("parallelism") > 1, coalesce(*map(first_match, KEY_NAME_PATTERNS))
    )
    splits_df = specs.select(
        "spec_id",
        "parallelism",
        _aliased_entry_key("source").alias("table"),
        split_column.alias("split_column"),
    ).withColumn("folded", lower("split_column"))
    key_conditions = (
        _matches_pattern(col("folded"), pattern) for pattern in KEY_NAME_PATTERNS
    )
    key_columns_df = _catalog_columns(catalog).filter(
        reduce(operator.or_, key_conditions)
    )
    key_types_df = key_columns_df.groupBy("table", "folded").agg(
        F.min("data_type").alias("split_type")
    )
    is_range_type = lower("split_type").isin(RANGE_TYPES) | lower(
        "split_type"
    ).startswith("decimal")
    return shuffled_join(splits_df, key_types_df, ["table", "folded"], "left").select(
        "spec_id",
        "split_column",
        "split_type",
        when(is_range_type, "range").otherwise("single").alias("read_mode"),
        when(is_range_type, col("parallelism")).otherwise(1).alias("max_slices"),
    )


def gate_verdicts(specs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Predict each entry's column name validation result and list columns missing from its target.

    ``case_only`` is true if every missing column exists in the target with different casing.
    """
    column_names = collect_set("column_name").alias("names")
    tables_df = _catalog_columns(catalog).groupBy("table").agg(column_names)
    entries_df = specs.select(
        "spec_id",
        "column_list",
        _aliased_entry_key("source"),
        _aliased_entry_key("target"),
    )
    for side in ("source", "target"):
        entries_df = shuffled_join(
            entries_df, tables_df.toDF(side, f"{side}_names"), [side], "left"
        )
    incoming_columns = when(selects_all(), col("source_names")).otherwise(
        output_names()
    )
    missing_columns = array_sort(array_except(incoming_columns, "target_names"))
    status = (
        when(col("source_names").isNull(), "no_source")
        .when(col("target_names").isNull(), "new_target")
        .when(size("missing") > 0, "rejected")
        .otherwise("passed")
    )
    is_rejected = status == "rejected"
    missing_ignoring_case = array_except(
        transform("missing", lower), transform("target_names", lower)
    )
    return entries_df.withColumn("missing", missing_columns).select(
        "spec_id",
        status.alias("verdict"),
        when(is_rejected, array_join("missing", ",")).alias("missing_columns"),
        (is_rejected & (size(missing_ignoring_case) == 0)).alias("case_only"),
    )


def type_drift(specs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the column-level schema drift between each configured source and its target.

    ``drift`` is ``source_only``, ``target_only``, ``widened`` if the target type can represent
    every value of the source type, or ``incompatible``.
    """
    pairs_df = specs.select(
        _aliased_entry_key("source"),
        _aliased_entry_key("target"),
        table_name("source").alias("source_name"),
        table_name("target").alias("target_name"),
    ).distinct()
    pairs_df = _with_exists_flag(
        _with_exists_flag(pairs_df, catalog, "source"), catalog, "target"
    )
    unpivoted_df = pairs_df.filter("has_source AND has_target").unpivot(
        ["source_name", "target_name"], ["source", "target"], "side", "table"
    )
    normalized_type = replace(lower("data_type"), lit(" "))
    source_type = col("source_type")
    target_type = col("target_type")
    drift = (
        when(target_type.isNull(), "source_only")
        .when(source_type.isNull(), "target_only")
        .when(_is_widening_cast(source_type, target_type), "widened")
        .otherwise("incompatible")
    )
    return (
        shuffled_join(unpivoted_df, _catalog_columns(catalog), ["table"])
        .groupBy("source_name", "target_name", "column_name")
        .agg(
            F.max(when(col("side") == "source", normalized_type)).alias("source_type"),
            F.max(when(col("side") == "target", normalized_type)).alias("target_type"),
        )
        .filter(~source_type.eqNullSafe(target_type))
        .withColumn("drift", drift)
    )


def spec_problems(specs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per entry and detected ``problem``. Name matching is case-insensitive."""
    entries_df = _with_exists_flag(
        specs.withColumn("source", _aliased_entry_key("source")), catalog, "source"
    )
    partition_cols = transform(array_compact("partition_cols"), lower)
    unselected_cols = array_except(partition_cols, transform(output_names(), lower))
    checks = {
        "unknown_mode": ~lower("write_mode").isin(list(WRITE_MODE_NAMES)),
        "blank_filter": trim("row_filter") == "",
        "self_copy": _aliased_entry_key("source") == _aliased_entry_key("target"),
        "unknown_source": ~col("has_source"),
        "partition_not_selected": col("has_source")
        & ~selects_all()
        & (size(unselected_cols) > 0),
    }
    problems = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    identifiers = F.filter(
        listed_columns(), lambda expr: expr.rlike(r"\A[A-Za-z0-9_]+\z")
    )
    problem_if_missing = when(selects_all(), "partition_not_selected").otherwise(
        "unknown_column"
    )
    required_df = entries_df.filter("has_source").select(
        "spec_id",
        problem_if_missing.alias("problem"),
        "job_id",
        col("source").alias("table"),
        explode(
            when(selects_all(), partition_cols).otherwise(transform(identifiers, lower))
        ).alias("folded"),
    )
    missing_df = shuffled_join(
        required_df, _catalog_columns(catalog), ["table", "folded"], "left_anti"
    )
    return entries_df.select(
        "spec_id", explode(problems).alias("problem"), "job_id"
    ).union(missing_df.select("spec_id", "problem", "job_id").distinct())


def find_write_conflicts(specs: DataFrame) -> DataFrame:
    """Return targets written by multiple entries, at least one of which uses overwrite mode."""
    return (
        specs.groupBy(table_name("target").alias("target_name"))
        .agg(
            count("*").alias("spec_count"),
            count_if(is_overwrite_mode()).alias("overwrite_count"),
            count_distinct("job_id").alias("job_count"),
            count_distinct(table_name("source")).alias("source_count"),
            F.min(when(is_overwrite_mode(), col("spec_id"))).alias(
                "first_overwrite_spec"
            ),
        )
        .filter("spec_count > 1 AND overwrite_count > 0")
    )


def uncopied_columns(specs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the source columns that no entry selects or references in an expression.

    Transfers with an explicit column list silently skip columns added to the source later.
    """
    entries_df = specs.withColumn("table", entry_key("source"))
    sources_df = (
        entries_df.groupBy("table", table_name("source").alias("source_name"))
        .agg(
            count("*").alias("spec_count"), bool_or(selects_all()).alias("copied_whole")
        )
        .filter("NOT copied_whole")
    )
    expression = lower(regexp_replace("entry", r" AS [^ ]*\z", ""))
    identifiers = array_append(
        regexp_extract_all(expression, lit("[a-z0-9_]+"), 0), expression
    )
    referenced_df = (
        entries_df.select("table", explode("column_list").alias("entry"))
        .select("table", explode(identifiers).alias("folded"))
        .distinct()
    )
    source_columns_df = shuffled_join(_catalog_columns(catalog), sources_df, ["table"])
    unused_df = shuffled_join(
        source_columns_df, referenced_df, ["table", "folded"], "left_anti"
    )
    return unused_df.select("source_name", "column_name", "data_type", "spec_count")


def _matches_pattern(name: Column, pattern: str) -> Column:
    """Match a name against a glob pattern of the form ``text``, ``*text`` or ``*text*``."""
    text = pattern.strip("*")
    if pattern.endswith("*"):
        return name.contains(text)
    return name.endswith(text) if pattern.startswith("*") else name == text


def _aliased_entry_key(side: str) -> Column:
    return entry_key(side).alias(side)


def _catalog_columns(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        table_key(col("db_name"), col("table_name")).alias("table"),
        "column_name",
        lower("column_name").alias("folded"),
        "data_type",
    )


def _with_exists_flag(
    entries_df: DataFrame, catalog: DataFrame, side: str
) -> DataFrame:
    """Add a ``has_<side>`` flag: whether the table key in column ``side`` is in the catalog."""
    flag_col = f"has_{side}"
    tables_df = (
        _catalog_columns(catalog)
        .select("table")
        .distinct()
        .toDF(side)
        .withColumn(flag_col, lit(True))
    )
    return shuffled_join(entries_df, tables_df, [side], "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def _is_widening_cast(source_type: Column, target_type: Column) -> Column:
    def integer_rank(sql_type: Column) -> Column:
        return nullif(array_position(lit(INTEGER_TYPES), sql_type), lit(0))

    def parse_decimal_digits(sql_type: Column) -> tuple[Column, Column]:
        precision, scale = (
            regexp_extract(sql_type, r"\Adecimal\((\d+),(\d+)\)\z", group).try_cast(
                "bigint"
            )
            for group in (1, 2)
        )
        return precision - scale, scale

    (source_int_digits, source_scale), (target_int_digits, target_scale) = (
        parse_decimal_digits(source_type),
        parse_decimal_digits(target_type),
    )
    return (
        (integer_rank(target_type) > integer_rank(source_type))
        | ((source_type == "float") & (target_type == "double"))
        | ((target_int_digits >= source_int_digits) & (target_scale >= source_scale))
    )
