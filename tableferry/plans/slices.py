"""Strategies for partitioning a read into slices that separate connections can fetch."""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from decimal import Decimal
from fnmatch import fnmatchcase
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, when
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tableferry.errors import ConfigError
from tableferry.functions.names import quote

Bound = int | float | Decimal | date | datetime

ALL_ROWS_PREDICATE = "1 = 1"

# Lowercase name patterns for likely key columns, in priority order.
KEY_NAME_PATTERNS = ("id", "*_id", "*key*")

_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


def resolve_split_field(schema: StructType, name: str) -> StructField:
    """Return the split column's field, raising if it is missing or isn't numeric or temporal."""
    field = next(
        (field for field in schema if field.name.lower() == name.lower()), None
    )
    if field is None:
        raise ConfigError(f"split column {name!r} isn't among the selected columns")
    if not isinstance(field.dataType, (NumericType, *_TIME_TYPES)):
        type_name = field.dataType.simpleString()
        raise ConfigError(
            f"split column {name!r} is {type_name}, not a number, date or timestamp"
        )
    return field


def split_candidates(
    schema: StructType, split_column: str | None = None
) -> list[StructField]:
    """Return candidate split columns: the requested one first, then likely keys, then the rest.

    Floating-point columns are used only on request, as NaN matches no range in some databases.
    """

    def sort_key(field: StructField) -> list[bool]:
        return [
            not fnmatchcase(field.name.lower(), pattern)
            for pattern in KEY_NAME_PATTERNS
        ]

    requested = (
        [] if split_column is None else [resolve_split_field(schema, split_column)]
    )
    exact_types = (IntegralType, DecimalType, *_TIME_TYPES)
    fallbacks = [
        field
        for field in schema
        if isinstance(field.dataType, exact_types) and field not in requested
    ]
    return requested + sorted(fallbacks, key=sort_key)


@dataclass(frozen=True)
class RangeSlices:
    """Contiguous ranges of one column that cover every row exactly once.

    Each value in ``cuts`` is a slice's inclusive lower bound. The first slice is unbounded below
    and includes nulls, and the last is unbounded above, so ``cuts`` only affects how rows are
    distributed and never filters any out.
    """

    column: str
    cuts: Sequence[Bound] = ()

    def __post_init__(self) -> None:
        if any(low >= high for low, high in pairwise(self.cuts)):
            raise ConfigError("cuts must rise strictly")

    @classmethod
    def even(
        cls, column: str, lower: Bound | None, upper: Bound | None, num_slices: int
    ) -> RangeSlices:
        """Build up to ``num_slices`` equal-width ranges of integers, days or microseconds.

        The remainder is split between the first and last slices, as in Spark's JDBC reader.
        Without finite bounds, such as for an empty selection, the result is a single slice.
        """
        if not (is_finite(lower) and is_finite(upper)):
            return cls(column)
        if lower > upper:
            raise ConfigError(f"lower bound {lower} is above upper bound {upper}")
        if isinstance(lower, date):
            unit = (
                timedelta(microseconds=1)
                if isinstance(lower, datetime)
                else timedelta(days=1)
            )
        else:
            unit, lower, upper = 1, math.floor(lower), math.ceil(upper)
        span = (upper - lower) // unit
        num_slices = min(num_slices, span)
        if num_slices < 2:
            return cls(column)
        stride, remainder = divmod(span, num_slices)
        offsets = (
            stride * index + (remainder + 1) // 2 for index in range(1, num_slices)
        )
        return cls(column, tuple(lower + unit * offset for offset in offsets))

    @classmethod
    def ending_at(cls, column: str, boundaries: Sequence[int]) -> RangeSlices:
        """Build ranges of an integer key from inclusive upper bounds.

        A repeated boundary indicates a hot key that can fill a slice, so it gets its own.
        """
        hot_keys = {low for low, high in pairwise(boundaries) if low == high}
        return cls(
            column, tuple(sorted({value + 1 for value in boundaries} | hot_keys))
        )

    def conditions(self) -> list[str]:
        """Return one SQL predicate per slice."""
        column = self.column
        boundaries = list(map(_to_sql_literal, self.cuts))
        if not boundaries:
            return [ALL_ROWS_PREDICATE]
        return [
            f"{column} < {boundaries[0]} OR {column} IS NULL",
            *(
                f"{column} >= {low} AND {column} < {high}"
                for low, high in pairwise(boundaries)
            ),
            f"{column} >= {boundaries[-1]}",
        ]

    def number_sql(self) -> str:
        """Return standard SQL that finds a row's slice number by binary search over ``cuts``."""

        def build_case_expr(first: int, last: int) -> str:
            if first == last:
                return str(first)
            middle = (first + last) // 2
            condition = f"{self.column} >= {_to_sql_literal(self.cuts[middle])}"
            upper_sql = build_case_expr(middle + 1, last)
            lower_sql = build_case_expr(first, middle)
            return f"CASE WHEN {condition} THEN {upper_sql} ELSE {lower_sql} END"

        return build_case_expr(0, len(self.cuts))

    def check(self, schema: StructType) -> None:
        """Validate that the schema contains the split column with a supported type."""
        resolve_split_field(schema, self.column)

    def label(self, df: DataFrame) -> DataFrame:
        """Prepend a ``slice_no`` column with each row's slice number."""
        quoted_slices = replace(
            self, column=quote(resolve_split_field(df.schema, self.column).name)
        )
        return df.selectExpr(f"{quoted_slices.number_sql()} AS slice_no", "*")


@dataclass(frozen=True)
class PredicateSlices:
    """One slice per user-supplied SQL predicate on the selected columns.

    Predicates are used as is: a row that matches two is duplicated, and a row that matches none
    is dropped. Use ``operators.skew.slice_coverage`` to check for overlaps and gaps.
    """

    predicates: Sequence[str]

    def __post_init__(self) -> None:
        if not self.predicates:
            raise ConfigError("a sliced read needs at least one condition")

    @classmethod
    def by_values(cls, column: str, values: Sequence[str]) -> PredicateSlices:
        """Build one slice per given value of a string column, plus one for other values and nulls.

        Values must be distinct under the source's collation, which may ignore case or trailing
        spaces.
        """
        literals = [
            "'" + value.replace("'", "''") + "'" for value in dict.fromkeys(values)
        ]
        catch_all = (
            f"{column} NOT IN ({', '.join(literals)}) OR {column} IS NULL"
            if values
            else ALL_ROWS_PREDICATE
        )
        return cls([*(f"{column} = {literal}" for literal in literals), catch_all])

    def conditions(self) -> list[str]:
        """Return one SQL predicate per slice."""
        return list(self.predicates)

    def check(self, schema: StructType) -> None:
        """Do nothing, as only the source can validate predicates in its own SQL dialect."""

    def matches(self) -> list[Column]:
        """Return one column per predicate: its index if the row matches, otherwise null."""
        return [
            when(expr(predicate), index)
            for index, predicate in enumerate(self.predicates)
        ]

    def label(self, df: DataFrame) -> DataFrame:
        """Return each row once per matching predicate, with a leading ``slice_no`` column."""
        matched_df = df.filter(
            " OR ".join(f"({predicate}\n)" for predicate in self.predicates)
        )
        exploded_df = matched_df.select(
            explode(array(*self.matches())).alias("slice_no"), "*"
        )
        return exploded_df.filter("slice_no IS NOT NULL")


Slices = RangeSlices | PredicateSlices


@dataclass(frozen=True)
class Bounds:
    """Configuration for equal-width ranges, validated only when the transfer runs."""

    column: str
    lower: Bound | str
    upper: Bound | str
    count: int

    def ranges(self) -> RangeSlices:
        """Build the ranges, parsing string bounds as numbers or ISO dates or timestamps."""
        return RangeSlices.even(
            self.column, _parse_bound(self.lower), _parse_bound(self.upper), self.count
        )

    def conditions(self) -> list[str]:
        """Return one SQL predicate per slice."""
        return self.ranges().conditions()


def is_finite(bound: Bound | None) -> bool:
    return isinstance(bound, date) or (bound is not None and math.isfinite(bound))


def _parse_bound(bound: Bound | str) -> Bound:
    if not isinstance(bound, str):
        return bound
    for parse in (Decimal, date.fromisoformat, datetime.fromisoformat):
        with suppress(ValueError, ArithmeticError):
            return parse(bound)
    raise ConfigError(f"the bound {bound!r} is no number, date or time")


def _to_sql_literal(bound: Bound) -> str:
    """Format a bound as a SQL literal.

    Dates and timestamps become strings, which every database can compare with its native types
    without a time zone conversion.
    """
    return f"'{bound}'" if isinstance(bound, date) else str(bound)
