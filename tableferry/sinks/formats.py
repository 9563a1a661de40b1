"""File format helpers, including options for lossless CSV and JSON round trips.

By default, Spark truncates timestamps to milliseconds, trims whitespace when writing CSV, and does
not distinguish nulls from empty strings when reading CSV.
"""

import operator
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import exists, lit, map_entries, raise_error, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    MapType,
    StructType,
    TimestampType,
)

from tableferry.errors import TransferError
from tableferry.functions.names import column
from tableferry.functions.values import EXACT_TIME_FORMATS

# RFC 4180: quotes are escaped by doubling, and line breaks are preserved inside quoted values.
_CSV_OPTIONS = EXACT_TIME_FORMATS | {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_JSON_OPTIONS = EXACT_TIME_FORMATS | {"ignoreNullFields": "false"}

# ORC uses the Julian calendar until 1582 and cannot store dates skipped by the Gregorian cutover.
_ORC_CALENDAR_GAP = ("1582-10-05", "1582-10-14")


def table_options(file_format: str) -> dict[str, str]:
    """Return the storage options for a new catalog table.

    A table uses the same options for reads and writes, so CSV needs an explicit null sentinel.
    """
    format_options = {
        "csv": _CSV_OPTIONS | {"nullValue": _new_null_sentinel()},
        "json": _JSON_OPTIONS,
    }
    return {"compression": "snappy"} | format_options.get(file_format.lower(), {})


def with_format_checks(df: DataFrame, file_format: str) -> DataFrame:
    """Add a runtime check that fails on values the file format would silently alter."""
    if file_format.lower() != "orc":
        return df
    has_gap_date = _any(
        _contains_calendar_gap_date(column(field.name), field.dataType)
        for field in df.schema
    )
    error_expr = raise_error(
        lit(f"ORC can't hold the days {' to '.join(_ORC_CALENDAR_GAP)}")
    )
    return df.filter(when(has_gap_date, error_expr.isNull()).otherwise(True))


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV to a new directory, with nulls as empty fields and empty strings as ``""``."""
    if len(df.columns) == 1:
        raise TransferError(
            "one column can't go to CSV: a null would be a blank line and get lost"
        )
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv``, failing on any malformed record.

    The parser substitutes ``nullValue`` for each unquoted empty field, and Spark then converts
    every matching value to null. A unique sentinel ensures that only those fields become null.
    """
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(path, nullValue=_new_null_sentinel(), mode="FAILFAST")


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines to a new directory, including null fields."""
    df.write.options(**_JSON_OPTIONS).json(path)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_json``, failing on any malformed record."""
    return (
        spark.read.schema(schema).options(**_JSON_OPTIONS).json(path, mode="FAILFAST")
    )


def _contains_calendar_gap_date(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (DateType, TimestampType)):
        return value.cast("date").between(*_ORC_CALENDAR_GAP)
    if isinstance(data_type, StructType):
        return _any(
            _contains_calendar_gap_date(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return exists(
            value,
            lambda element: _contains_calendar_gap_date(element, data_type.elementType),
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _contains_calendar_gap_date(map_entries(value), ArrayType(entry_type))
    return lit(False)


def _any(conditions) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def _new_null_sentinel() -> str:
    return f"null-{uuid.uuid4().hex}"
