"""Quoting and escaping for SQL identifiers and literals."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str | None) -> str:
    """Escape a value as a Spark SQL string literal, for statements that can't be parameterized."""
    if value is None:
        return "NULL"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return col(quote(name))
