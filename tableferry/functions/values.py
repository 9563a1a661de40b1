"""Cast, format and sum values without losing precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_format,
    from_json,
    lit,
    raise_error,
    rpad,
    split_part,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tableferry.functions.names import column

# Options for Spark's CSV and JSON writers, which truncate timestamps to milliseconds by default.
EXACT_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_NESTED_TYPES = (ArrayType, MapType, StructType)


def serialize_nested(field: StructField) -> Column:
    """Serialize an array, map or struct column to JSON; return other columns unchanged."""
    if isinstance(field.dataType, _NESTED_TYPES):
        return to_json(column(field.name), EXACT_TIME_FORMATS)
    return column(field.name)


def strict_cast(field: StructField, target_type: DataType) -> Column:
    """Cast a column to ``target_type``, parsing arrays, maps and structs from JSON strings.

    An invalid value fails the query, even if the session would otherwise cast it to null.
    """
    value = column(field.name)
    if isinstance(target_type, _NESTED_TYPES) and isinstance(
        field.dataType, StringType
    ):
        result = from_json(value, target_type, {"mode": "FAILFAST"})
    else:
        result = value.try_cast(target_type)
    cast_error = raise_error(
        lit(f"a value of {field.name} is no {target_type.simpleString()}")
    )
    return when(value.isNotNull(), coalesce(result, cast_error))


def as_text(value: Column, data_type: DataType) -> Column:
    """Format a value as a string, with six fractional digits for timestamps and hex for binary."""
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    text = value.cast("string")
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        fraction = split_part(text, lit("."), lit(2))
        return concat(substring_index(text, ".", 1), lit("."), rpad(fraction, 6, "0"))
    return text


def as_lossless_text(value: Column, data_type: DataType) -> Column:
    """Format a value as a string that round-trips, even in an ambiguous daylight-saving hour."""
    if isinstance(data_type, TimestampType):
        return date_format(value, EXACT_TIME_FORMATS["timestampFormat"])
    return value.cast("string")


def sum_amounts(amount: Column | str, scale: int = 2) -> Column:
    """Return the exact sum of amounts as ``decimal(38, scale)``.

    Spark widens a sum's precision by only ten digits, which trillions of rows can overflow.
    """
    amount = col(amount) if isinstance(amount, str) else amount
    return F.sum(amount.cast(DecimalType(38, scale)))


def rows_per_second(row_count: Column, duration_ms: Column) -> Column:
    """Return throughput in rows per second, or 0 if the duration is null or not positive."""
    return when(duration_ms > 0, row_count / (duration_ms / 1000)).otherwise(0.0)


def strict_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse a plain decimal string; return null if malformed or beyond the precision or scale."""
    fraction_pattern = rf"(\.[0-9]{{1,{scale}}})?" if scale else ""
    decimal_pattern = rf"\A *[+-]?[0-9]{{1,{precision - scale}}}{fraction_pattern} *\z"
    return when(
        text.rlike(decimal_pattern), text.try_cast(DecimalType(precision, scale))
    )


def strict_date(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd date in the years 1 to 9999; return null for anything else."""
    date_pattern = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
    return when(text.rlike(date_pattern), text.try_cast("date"))
