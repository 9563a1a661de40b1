"""Tests for the distributed n-gram automaton against a reference Kneser-Ney implementation."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tableferry.llm import queries, tallies
from tableferry.llm.language_model import score_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    lower_ascii,
    random_words,
    with_conflicting_columns,
    words_of,
)

END_TOKEN = None


class KneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.mass = Counter()
        self.fanout = Counter()
        self.discount = {}
        for length, counts in self.counts.items():
            count_freqs = Counter(counts.values())
            self.discount[length] = (count_freqs[1] + 1) / (
                count_freqs[1] + 2 * count_freqs[2] + 3
            )
            for ngram, count in counts.items():
                self.mass[ngram[:-1]] += count
                self.fanout[ngram[:-1]] += 1

    def grams(self, text):
        tokens = (
            [END_TOKEN] * (self.order - 1) + words_of(lower_ascii(text)) + [END_TOKEN]
        )
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        count = self.counts[len(ngram)][ngram]
        total = self.mass[ngram[:-1]]
        if len(ngram) == 1:
            return (count + 0.5) / (total + 0.5 * (len(self.counts[1]) + 1))
        backoff_prob = self.probability(ngram[1:])
        discount = self.discount[len(ngram)]
        if not total:
            return backoff_prob
        return (
            max(count - discount, 0) + discount * self.fanout[ngram[:-1]] * backoff_prob
        ) / total

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def corpus():
    lengths = random.Random(0).choices([1, 2, 3, 30, 300, 900], k=40)
    texts = [
        " ".join(random_words(seed, count, 6 + seed))
        for seed, count in enumerate(lengths)
    ]
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *texts, *EDGE_CASE_TEXTS, texts[5].upper()])
    )
    return [*rows, rows[9], rows[10], (None, texts[3])]


@pytest.mark.parametrize(("order", "block_bytes"), [(2, 2**20), (3, 3000), (4, 20_000)])
def test_scores_match_reference_across_block_sizes(documents, order, block_bytes):
    rows = corpus()
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 4]
    model = KneserNey(train_texts, order)
    unigrams = Counter(ngram[-1] for text in train_texts for ngram in model.grams(text))
    docs_df = with_conflicting_columns(
        documents(rows), "training", "block", "score", "tokens"
    )
    scored = score_documents(
        docs_df, col("doc_id") % 4 > 0, order, block_bytes
    ).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored:
        text = dict(rows)[row.doc_id]
        counts = np.array([unigrams[ngram[-1]] for ngram in model.grams(text)])
        baseline = np.log10(
            (counts + 0.5) / (unigrams.total() + 0.5 * (len(unigrams) + 1))
        ).sum()
        assert (row.n_tokens, row.n_known) == (len(counts), np.count_nonzero(counts))
        assert row.train_tokens == unigrams.total()
        assert (row.base_score, row.score) == pytest.approx(
            (baseline, model.score(text)), abs=1e-8
        )


def test_reference_probabilities_sum_to_one_for_any_context():
    model = KneserNey([text for _, text in corpus()], 3)
    vocabulary = [word for (word,) in model.counts[1]] + ["unseen"]
    for context in [
        (END_TOKEN, END_TOKEN),
        ("w1", "w2"),
        ("unseen", "w3"),
        ("w3", "unseen"),
    ]:
        assert sum(
            model.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


def test_all_tokens_are_unknown_without_training_data(documents):
    (row,) = score_documents(documents([(1, "a b")]), lit(False)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0)


def test_empty_input_returns_no_scores(documents):
    assert score_documents(documents([])).collect() == []


def test_outperforms_unigram_baseline_on_held_out_documents(spark, tables_at):
    scores = (
        queries.language_model_scores(spark, tables_at("sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert sum(row.score > row.base_score for row in scores) > 0.9 * len(scores) > 100


@pytest.mark.parametrize("values", [[0], [255, 256], [2**64 - 1, 0, 2**40]])
def test_pack_unpack_round_trip(values):
    packed = tallies.pack(np.array(values, np.uint64))
    assert tallies.unpack(packed).view(np.uint64).tolist() == values


def test_group_distinguishes_hashes_differing_only_in_low_bits():
    hashes = np.array([2**63 + 1, 5, 2**63, 4, 5, 2**63 + 1], np.uint64)
    expected = np.unique(hashes, return_index=True, return_inverse=True)
    assert [arr.tolist() for arr in tallies.group(hashes)] == [
        arr.tolist() for arr in expected
    ]
