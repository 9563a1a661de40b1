"""A Kneser-Ney model as a weighted automaton with failure arcs.

The construction follows Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing
Statistical Language Models" (2003). States represent histories and arcs represent observed n-grams.
A state with no arc for a word backs off to its history's suffix and applies its backoff weight.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd

_ROOT = 0
_LANE_TOKENS = 256


@dataclass(frozen=True)
class NGrams:
    """The n-grams of a single order, with their corpus-wide statistics.

    ``history`` and ``suffix`` are indices into the (n-1)-grams, and ``start`` is the index of the
    n-gram containing only boundary tokens. For an n-gram used as a history, ``fanout`` is the
    number of distinct words that follow it and ``mass`` is the sum of their counts.
    """

    word: np.ndarray
    history: np.ndarray
    suffix: np.ndarray
    start: int
    count: np.ndarray
    mass: np.ndarray | None
    fanout: np.ndarray | None
    discount: float


def additive_smoothing(counts: np.ndarray, total: int, vocab_size: int) -> np.ndarray:
    """Return add-0.5 smoothed probabilities over the vocabulary plus the unknown token."""
    return (counts + 0.5) / (total + 0.5 * (vocab_size + 1))


class BackoffAutomaton:
    """An n-gram backoff automaton with log10 weights. The root state has an arc for every word."""

    def __init__(
        self, orders: Iterable[NGrams], unigram_total: int, vocab_size: int
    ) -> None:
        """Build the automaton from n-grams of orders 1 to n, where n >= 2."""
        orders = iter(orders)
        lower_order = next(orders)
        self._labels = len(lower_order.word)
        self._memory = 0
        probs = additive_smoothing(lower_order.count, unigram_total, vocab_size)
        arcs = [(lower_order.word, np.log10(probs), 1 + np.arange(self._labels))]
        failure_arcs = [([_ROOT], [0.0])]
        suffix_offset, offset = _ROOT, 1
        for ngrams in orders:
            mass = np.maximum(lower_order.mass, 1)
            backoff = np.where(
                lower_order.mass > 0, ngrams.discount * lower_order.fanout / mass, 1.0
            )
            failure_arcs.append((suffix_offset + lower_order.suffix, np.log10(backoff)))
            probs = backoff[ngrams.history] * probs[ngrams.suffix]
            probs += (
                np.maximum(ngrams.count - ngrams.discount, 0) / mass[ngrams.history]
            )
            seen = np.flatnonzero(ngrams.count)
            next_offset = offset + len(lower_order.word)
            targets = (
                offset + ngrams.suffix[seen]
                if ngrams.mass is None
                else next_offset + seen
            )
            keys = (offset + ngrams.history[seen]) * np.int64(
                self._labels
            ) + ngrams.word[seen]
            arcs.append((keys, np.log10(probs[seen]), targets))
            self._start = offset + lower_order.start
            self._memory += 1
            lower_order = ngrams
            suffix_offset = offset
            offset = next_offset
        keys, self._arc_weight, self._arc_target = map(np.concatenate, zip(*arcs))
        self._arcs = pd.Index(keys)
        self._failure, self._failure_weight = map(np.concatenate, zip(*failure_arcs))

    def traverse(self, word_ids: np.ndarray, reset_mask: np.ndarray) -> np.ndarray:
        """Score words from left to right and return the log10 probability of each.

        Where ``reset_mask`` is true, the automaton resets to its start state at zero cost. The
        input is split into fixed-size chunks (lanes) that advance in lockstep. A state depends only
        on the last n-1 words, so each lane reads that preceding context first to reach the same
        state that the previous lane ends in.
        """
        log_probs = np.zeros(len(word_ids))
        lane_starts = np.arange(0, len(word_ids), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT)
        for step in range(-self._memory, min(_LANE_TOKENS, len(word_ids))):
            positions = np.clip(lane_starts + step, 0, len(word_ids) - 1)
            step_log_probs = self._advance(states, word_ids[positions])
            states[reset_mask[positions]] = self._start
            is_scored = (
                (step >= 0)
                & (lane_starts + step < len(word_ids))
                & ~reset_mask[positions]
            )
            log_probs[positions[is_scored]] = step_log_probs[is_scored]
        return log_probs

    def _advance(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Advance each state in place, following failure arcs until an arc matches its word."""
        log_probs = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(
                states[pending] * self._labels + word_ids[pending]
            )
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            log_probs[matched] += self._arc_weight[arcs]
            states[matched] = self._arc_target[arcs]
            log_probs[pending] += self._failure_weight[states[pending]]
            states[pending] = self._failure[states[pending]]
        return log_probs
