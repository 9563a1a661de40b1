"""Find high-scoring segments of a sequence and estimate their statistical significance."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """A half-open range of positions, with the cumulative score before and after it."""

    first: int
    stop: int
    before: float
    after: float

    @property
    def score(self) -> float:
        return self.after - self.before


def maximal_segments(
    positive_scores: Iterable[tuple[int, float]], penalty: float
) -> list[Segment]:
    """Find all maximal-scoring segments in linear time (Ruzzo and Tompa, 1999).

    ``positive_scores`` contains ``(position, score)`` pairs for scores above zero, in ascending
    position order. Every other position scores ``-penalty``, so each gap is processed in one step.
    """
    segments: list[Segment] = []
    # For each segment, the index of the nearest earlier one with a lower starting cumulative score.
    # The backward search uses these as skip pointers.
    predecessors: list[int] = []
    total, stop = 0.0, 0
    for position, score in positive_scores:
        before = total - penalty * (position - stop)
        total, stop = before + score, position + 1
        segment = Segment(position, stop, before, total)
        prev_idx = len(segments) - 1
        while True:
            while prev_idx >= 0 and segments[prev_idx].before >= segment.before:
                prev_idx = predecessors[prev_idx]
            if prev_idx < 0 or segments[prev_idx].after >= total:
                break
            segment = segments[prev_idx]._replace(stop=stop, after=total)
            merge_idx = prev_idx
            prev_idx = predecessors[prev_idx]
            del segments[merge_idx:], predecessors[merge_idx:]
        segments.append(segment)
        predecessors.append(prev_idx)
    return segments


@dataclass(frozen=True)
class ExtremeValueModel:
    """Null distribution of segment scores, following Karlin and Altschul (1990).

    Segments above the ``floor`` threshold occur at ``rate`` per position, and their excess is
    exponentially distributed with mean ``scale``. The maximum score in a sequence then follows a
    Gumbel distribution.
    """

    floor: float
    rate: float
    scale: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, num_positions: int, floor: float
    ) -> ExtremeValueModel:
        """Fit to background segment scores, plus a pseudo-observation with the theoretical excess."""
        count = len(scores) + 1
        return cls(
            floor, count / (num_positions + 1), (np.sum(scores - floor) + 1) / count
        )

    def surprise(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the negative log p-value of each segment score, given its sequence length."""
        log_expected = np.log(self.rate * lengths) - (scores - self.floor) / self.scale
        # Clip to avoid underflow. Far in the tail, the p-value equals the expected count.
        clipped = np.maximum(log_expected, -30)
        return clipped - log_expected - np.log(-np.expm1(-np.exp(clipped)))
