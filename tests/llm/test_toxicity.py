"""Check maximal segments against a reference implementation and the classifier on unseen documents."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry.llm import queries
from tableferry.llm.segments import ExtremeValueModel, maximal_segments
from tableferry.llm.toxicity import fit_toxicity
from tests.llm.corpora import EDGE_CASE_TEXTS, random_words, with_conflicting_columns
from tests.support import assert_same_rows, plan_text

LABELS_SCHEMA = "doc_id long, toxic int"


def reference_segments(scores, start, stop):
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides."""
    spans = [(a, b) for a in range(start, stop) for b in range(a + 1, stop + 1)]
    total, _, a, b = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=(0,) * 4
    )
    if total <= 0:
        return []
    sides = reference_segments(scores, start, a), reference_segments(scores, b, stop)
    return [*sides[0], (a, b, total), *sides[1]]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=30))
def test_finds_all_maximal_segments(scores):
    actual = maximal_segments(
        [(pos, score) for pos, score in enumerate(scores) if score > 0], 2
    )
    expected = reference_segments(scores, 0, len(scores))
    assert [
        (segment.first, segment.stop, segment.score) for segment in actual
    ] == expected


def test_p_values_are_calibrated_under_null_distribution():
    rng = np.random.default_rng(0)
    doc_scores = [2 + rng.exponential(1.5, rng.poisson(3)) for _ in range(5000)]
    null_model = ExtremeValueModel.fit(np.concatenate(doc_scores), 5000 * 100, floor=2)
    max_scores = np.array([scores.max() for scores in doc_scores if len(scores)])
    assert (
        np.exp(-null_model.surprise(max_scores, 100)) < 0.05
    ).sum() == pytest.approx(250, abs=40)
    assert np.isfinite(null_model.surprise(np.array([1e6]), 100)).all()


@pytest.fixture(scope="module")
def model(documents, frame):
    """Fit a model on synthetic data in which any word starting with "grumble" is toxic."""
    rng, rows = random.Random(0), []
    for doc_id in range(400):
        words = random_words(doc_id, 80, 300)
        for _ in range(0 if doc_id % 8 else 3):
            words[rng.randrange(80)] = f"grumble{rng.randrange(1000)}"
        rows.append((doc_id, " ".join(words)))
    labels = [
        (doc_id, int(doc_id % 8 == 0)) for doc_id in range(400 + len(EDGE_CASE_TEXTS))
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS, 400), rows[0], (None, "stray")]
    docs_df = with_conflicting_columns(documents(rows), "toxic", "family", "cell")
    return fit_toxicity(
        docs_df, frame([*labels, labels[0], (None, 1), (3, None)], LABELS_SCHEMA)
    )


def test_finds_all_toxic_passages_in_long_text(documents, model):
    clean_text = " ".join(random_words(1, 20_000, 300))
    text = f"😀 {clean_text} GRUMBLEfoot, w1 grumbler {clean_text} grumbles grumbled! {clean_text}"
    (row,) = model.score(documents([(1, text)])).collect()
    assert row.score > 0.7
    actual = [text[passage.start : passage.end] for passage in row.passages]
    assert actual == ["GRUMBLEfoot, w1 grumbler", "grumbles grumbled"]


def test_drop_toxic_keeps_edge_case_rows_and_scores_in_one_pass(frame, model):
    clean = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "w1 w2")]
    docs_df = frame([*clean, (None, "grumble grumble")], "doc_id long, text string")
    filtered_df = model.drop_toxic(with_conflicting_columns(docs_df, "score", "row"))
    assert_same_rows(filtered_df, [(*row, "own score", "own row") for row in clean])
    assert plan_text(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in plan_text(filtered_df)


def test_scores_are_low_without_toxic_training_examples(documents, frame):
    docs_df = documents([(1, "a b"), (2, "c d")])
    scores = (
        fit_toxicity(docs_df, frame([(1, 0), (2, 0)], LABELS_SCHEMA))
        .score(docs_df)
        .collect()
    )
    assert [row.score for row in scores] == pytest.approx([0.25, 0.25], abs=0.01)


def test_precision_and_recall_on_held_out_documents(spark, tables_at):
    data_dir = tables_at("sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    predictions = scores_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    true_positives = sum(row.toxic and row.predicted for row in predictions)
    assert true_positives > 0.95 * sum(row.predicted for row in predictions)
    assert true_positives > 0.85 * sum(row.toxic for row in predictions)
