"""Tests that slices cover each row exactly once for any bounds and that balancing limits skew."""

import sqlite3
from collections import Counter
from contextlib import closing
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from tableferry import ConfigError, PredicateSlices, RangeSlices
from tableferry.plans.balance import balanced_conditions
from tableferry.plans.slices import split_candidates
from tests.support import assert_same_rows

ids = st.one_of(st.integers(-5, 5), st.integers(-(2**63), 2**63 - 1))
keys = st.none() | ids
hypothesis_settings = settings(database=None, deadline=None, derandomize=True)


class SqliteSource:
    """In-memory SQLite source with columns ``(a, b)`` for evaluating slice predicates."""

    def __init__(self, rows, keys=("a", "b")):
        self.keys = keys
        self.connection = sqlite3.connect(":memory:")
        self.connection.execute("CREATE TABLE t (a BIGINT, b BIGINT)")
        self.connection.executemany("INSERT INTO t VALUES (?, ?)", rows)
        self.probes = 0

    def close(self):
        self.connection.close()

    def probe(self, bucket_sql, predicate):
        self.probes += 1
        bounds = ", ".join(f"MIN({key}), MAX({key})" for key in self.keys)
        query = f"SELECT {bucket_sql} AS n, COUNT(*), {bounds} FROM t WHERE {predicate} GROUP BY n"
        return self.connection.execute(query).fetchall()

    def members(self, predicate):
        cursor = self.connection.execute(f"SELECT rowid FROM t WHERE {predicate}")
        return [row_id for (row_id,) in cursor]

    def deliveries(self, predicates):
        return Counter(
            row_id for predicate in predicates for row_id in self.members(predicate)
        )


def balanced_sizes(rows, keys=("a", "b")):
    with closing(SqliteSource(rows, keys)) as source:
        predicates = balanced_conditions(source.probe, keys, 20)
        return [
            len(source.members(predicate)) for predicate in predicates
        ], source.probes


@hypothesis_settings
@given(st.lists(st.tuples(keys, keys)), ids, ids, st.integers(1, 30))
def test_even_ranges_cover_each_row_once_with_matching_index(
    rows, bound_a, bound_b, num_slices
):
    slices = RangeSlices.even(
        "a", min(bound_a, bound_b), max(bound_a, bound_b), num_slices
    )
    assert len(slices.conditions()) <= num_slices
    with closing(SqliteSource(rows)) as source:
        assert source.deliveries(slices.conditions()) == source.deliveries(["1"])
        for index, predicate in enumerate(slices.conditions()):
            assert source.members(predicate) == source.members(
                f"{slices.number_sql()} = {index}"
            )


@hypothesis_settings
@given(
    st.lists(st.tuples(keys, keys)), st.lists(st.tuples(keys, keys)), st.integers(1, 12)
)
def test_balanced_slices_cover_rows_inserted_after_planning(rows, new_rows, num_slices):
    with closing(SqliteSource(rows)) as before, closing(
        SqliteSource(rows + new_rows)
    ) as after:
        predicates = balanced_conditions(before.probe, ["a", "b"], num_slices)
        assert 1 <= len(predicates) <= num_slices
        assert after.deliveries(predicates) == after.deliveries(["1"])


@pytest.mark.parametrize(
    "first_key",
    [
        pytest.param(lambda n: n, id="dense"),
        pytest.param(lambda n: n**3, id="bunched"),
        pytest.param(lambda n: 4242 if n % 3 == 0 else n, id="one hot value"),
        pytest.param(lambda n: None if n % 3 == 0 else n, id="many nulls"),
        pytest.param(lambda n: n or 2**62, id="one stray id"),
        pytest.param(lambda n: 7, id="constant"),
    ],
)
def test_balanced_slices_stay_below_twice_target_size(first_key):
    sizes, probe_count = balanced_sizes([(first_key(n), n) for n in range(10_000)])
    assert sum(sizes) == 10_000
    assert max(sizes) < 2 * 10_000 / 20
    assert probe_count <= 3


def test_balancing_returns_single_slice_for_identical_rows():
    sizes, probe_count = balanced_sizes([(1, 1)] * 500)
    assert (sizes, probe_count) == ([500], 1)


def test_multiple_hot_keys_are_split_on_last_column_in_one_probe():
    keys = ["a", *(f"(a * {factor})" for factor in range(6)), "b"]
    sizes, probe_count = balanced_sizes(
        [(n % 4 * 1000, n) for n in range(10_000)], keys
    )
    assert max(sizes) < 2 * 10_000 / 20 and probe_count == 3


@pytest.mark.parametrize(
    ("lower", "upper", "count", "cuts"),
    [
        (0, 100, 4, (25, 50, 75)),
        (0, 103, 4, (27, 52, 77)),
        (5, 8, 20, (6, 7)),
        (5, 5, 20, ()),
        (None, None, 20, ()),
        (0.0, float("nan"), 20, ()),
        (Decimal("0.5"), Decimal("3.5"), 2, (2,)),
        (date(2024, 2, 27), date(2024, 3, 2), 2, (date(2024, 2, 29),)),
        (datetime(2024, 1, 1), datetime(2024, 1, 2), 2, (datetime(2024, 1, 1, 12),)),
    ],
)
def test_even_ranges_have_expected_boundaries(lower, upper, count, cuts):
    assert RangeSlices.even("a", lower, upper, count).cuts == cuts


def test_repeated_boundary_gets_dedicated_slice():
    assert (
        "a >= 7 AND a < 8" in RangeSlices.ending_at("a", [3, 7, 7, 7, 9]).conditions()
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: RangeSlices.even("a", 2, 1, 4),
        lambda: RangeSlices("a", [1, 1]),
        lambda: PredicateSlices([]),
    ],
)
def test_invalid_slices_raise_config_error(build):
    with pytest.raises(ConfigError):
        build()


@pytest.mark.parametrize("name", ["label", "absent"])
def test_range_slices_reject_missing_or_unsupported_split_column(frame, name):
    with pytest.raises(ConfigError, match=name):
        RangeSlices(name, [1]).label(frame([(1, "x")], "id int, label string"))


def test_split_candidates_rank_by_name_and_exclude_strings_and_floats(spark):
    schema = StructType.fromDDL(
        "day date, hot_key int, sku_id string, Shop_ID int, user_id int, mass_id double, ID bigint"
    )
    expected = ["ID", "Shop_ID", "user_id", "hot_key", "day"]
    assert [field.name for field in split_candidates(schema)] == expected
    assert [field.name for field in split_candidates(schema, "DAY")] == [
        "day",
        *expected[:-1],
    ]


def test_timestamp_boundaries_ignore_session_time_zone(frame):
    times = [datetime(2024, 3, 10, 2, minute) for minute in (29, 30)]
    labelled_df = RangeSlices("at", times[1:]).label(
        frame(zip([None, *times]), "at timestamp_ntz")
    )
    assert_same_rows(labelled_df, [(0, None), (0, times[0]), (1, times[1])])


def test_value_slices_cover_unlisted_values_and_nulls(frame):
    df = frame(zip(["a", "it's", "", "other", None]), "zone string")
    labelled_df = PredicateSlices.by_values("zone", ["it's", "a", "a"]).label(df)
    assert_same_rows(
        labelled_df, [(0, "it's"), (1, "a"), (2, ""), (2, "other"), (2, None)]
    )


def test_predicate_slices_allow_overlaps_and_gaps(frame):
    df = frame(zip([1, 2, 3, None]), "id int")
    labelled_df = PredicateSlices(["id < 3 -- low", "id = 2"]).label(df)
    assert_same_rows(labelled_df, [(0, 1), (0, 2), (1, 2)])
