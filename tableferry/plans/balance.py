"""Split a read into slices with similar row counts, using histograms computed by the source.

Equal-width ranges leave one connection with most of the work when keys are clustered, an outlier
ID widens the bounds, or a hot key dominates the table. Instead, the source counts rows in many
narrow ranges, which are merged into evenly sized slices. A range holding several slices' worth of
rows is split again until no column can divide it further. The counts only affect balance: the
predicates cover every row exactly once, even if the counts are wrong or the source changes later.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

from tableferry.plans.slices import ALL_ROWS_PREDICATE, Bound, RangeSlices, is_finite

_RANGES_PER_SLICE = 8

# Takes a SQL expression for a row's range number and a filter predicate. Returns one row per range
# with matching rows: the range number, the row count, then the min and max of each key in order.
Probe = Callable[[str, str], Sequence[Sequence]]


class _RangeStats(NamedTuple):
    """The row count and per-key min and max values for one range."""

    slice_no: int
    row_count: int
    extremes: Mapping[str, tuple[Bound | None, Bound | None]]


class _CandidateSlice(NamedTuple):
    """A predicate with its allocated slice count (``shares``) and largest range (``densest``)."""

    condition: str
    shares: int
    densest: _RangeStats
    keys: Sequence[str]

    def narrow_ranges(self) -> RangeSlices | None:
        """Subdivide the densest range on its first non-constant key, if a split is needed."""
        for key in self.keys if self.shares > 1 else ():
            lower, upper = self.densest.extremes[key]
            if is_finite(lower) and is_finite(upper) and lower < upper:
                ranges = RangeSlices.even(
                    key, lower, upper, self.shares * _RANGES_PER_SLICE
                )
                return ranges if ranges.cuts else RangeSlices(key, [upper])
        return None


def balanced_conditions(
    probe: Probe, keys: Sequence[str], num_slices: int
) -> list[str]:
    """Return up to ``num_slices`` SQL predicates, splitting on ``keys`` in order of preference.

    Runs two queries, plus one for each level at which any range needs further splitting.
    """
    if not (
        keys and (table_stats := _probe_ranges(probe, keys, "0", ALL_ROWS_PREDICATE))
    ):
        return [ALL_ROWS_PREDICATE]
    candidates = [
        _CandidateSlice(
            ALL_ROWS_PREDICATE,
            min(num_slices, table_stats[0].row_count),
            table_stats[0],
            keys,
        )
    ]
    while pending_splits := {
        candidate.condition: ranges
        for candidate in candidates
        if (ranges := candidate.narrow_ranges())
    }:
        histograms = _probe_ranges_batched(probe, keys, pending_splits)
        candidates = [
            child
            for candidate in candidates
            for child in _split_slice(candidate, histograms.get(candidate.condition))
        ]
    return [candidate.condition for candidate in candidates]


def _probe_ranges(
    probe: Probe, keys: Sequence[str], range_no_sql: str, condition: str
) -> list[_RangeStats]:
    return [
        _RangeStats(
            int(range_no),
            int(row_count),
            dict(zip(keys, zip(bounds[::2], bounds[1::2]))),
        )
        for range_no, row_count, *bounds in sorted(
            probe(range_no_sql, condition), key=lambda row: row[0]
        )
    ]


def _probe_ranges_batched(
    probe: Probe, keys: Sequence[str], pending_splits: Mapping[str, RangeSlices]
) -> dict[str, list[_RangeStats]]:
    """Fetch each predicate's histogram in one query, offsetting range numbers to keep them unique."""
    stride = 1 + max(len(ranges.cuts) for ranges in pending_splits.values())
    when_clauses = " ".join(
        f"WHEN {condition} THEN {index * stride} + {ranges.number_sql()}"
        for index, (condition, ranges) in enumerate(pending_splits.items())
    )
    histograms = [[] for _ in pending_splits]
    for stats in _probe_ranges(
        probe,
        keys,
        f"CASE {when_clauses} END",
        " OR ".join(f"({condition})" for condition in pending_splits),
    ):
        index, slice_no = divmod(stats.slice_no, stride)
        histograms[index].append(stats._replace(slice_no=slice_no))
    return dict(zip(pending_splits, histograms))


def _split_slice(
    candidate: _CandidateSlice, histogram: list[_RangeStats] | None
) -> Iterator[_CandidateSlice]:
    """Merge a candidate's ranges into balanced slices, dropping a key that failed to split it."""
    if not histogram:
        yield candidate._replace(keys=())
        return
    ranges = candidate.narrow_ranges()
    groups = _group_adjacent_ranges(histogram, candidate.shares)
    other_keys = [key for key in candidate.keys if key != ranges.column]
    boundaries = [ranges.cuts[group[-1].slice_no] for _, group in groups[:-1]]
    for condition, (num_slices, group) in zip(
        RangeSlices(ranges.column, boundaries).conditions(), groups
    ):
        densest = max(group, key=lambda stats: stats.row_count)
        reusable_keys = (
            [ranges.column] if densest.row_count < candidate.densest.row_count else []
        )
        yield _CandidateSlice(
            _sql_and(candidate.condition, condition),
            num_slices,
            densest,
            other_keys + reusable_keys,
        )


def _group_adjacent_ranges(
    histogram: list[_RangeStats], num_slices: int
) -> list[tuple[int, list[_RangeStats]]]:
    """Group adjacent ranges by cumulative row count, returning (slice count, ranges) pairs."""
    total_rows = sum(stats.row_count for stats in histogram)
    groups = []
    group = []
    cumulative_rows = 0
    allocated_slices = 0
    for stats in histogram:
        group.append(stats)
        cumulative_rows += stats.row_count
        if (
            cumulative_slices := cumulative_rows * num_slices // total_rows
        ) > allocated_slices:
            groups.append((cumulative_slices - allocated_slices, group))
            group, allocated_slices = [], cumulative_slices
    return groups


def _sql_and(left: str, right: str) -> str:
    if ALL_ROWS_PREDICATE in (left, right):
        return right if left == ALL_ROWS_PREDICATE else left
    return f"({left}) AND ({right})"
