"""Detect toxic passages as the maximal-scoring segments of a text's token log-odds.

The log-odds of each *term*, a word or word prefix, are estimated from labelled documents under a
Dirichlet prior. A word takes the score of its highest-scoring term, and a word with no known term
incurs a small penalty, so passages are detected regardless of text length. Each segment is compared
with the null distribution for clean texts of the same length, and the summed surprisal is
calibrated into a probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    log,
    pmod,
    struct,
    when,
    xxhash64,
)

from tableferry.llm.batches import with_batch_columns, map_slices, text_of
from tableferry.llm.segments import ExtremeValueModel, Segment, maximal_segments
from tableferry.llm.words import ALPHANUMERIC, TokenizedTexts, rolling_hashes
from tableferry.operators.joins import latest_per_key
from tableferry.workspace import scratch_space

# Word prefixes act as stems, covering inflections and compounds.
_STEM_LENGTHS = range(3, 11)
_FOLDS = 5
# A term must pass a likelihood-ratio test at about p = 0.0003, and raise the odds tenfold.
_MIN_DEVIANCE = 13.0
_MIN_LOG_ODDS = math.log(10)
_SLICE_BYTES = 2 * 2**20
_SCORE_SCHEMA = (
    "score double, evidence double, "
    "passages array<struct<start: int, end: int, score: double, p_value: double>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Toxic terms, their log-odds, and the penalty for a word that matches no term."""

    terms: pa.Array
    log_odds: np.ndarray
    word_cost: float

    def segments(self, words: TokenizedTexts) -> list[list[Segment]]:
        """Return the maximal-scoring segments of each text as word ranges."""
        vocabulary, word_ids = words.vocabulary()
        word_scores = np.zeros(len(vocabulary))
        weights = np.append(self.log_odds, 0.0)
        for terms in _extract_terms(vocabulary):
            term_ids = (
                pc.index_in(terms, self.terms).fill_null(len(self.terms)).to_numpy()
            )
            word_scores = np.maximum(word_scores, weights[term_ids])
        hits = np.flatnonzero(word_scores[word_ids])
        text_indices = words.bounds.searchsorted(hits, "right") - 1
        scored_hits = zip(
            text_indices,
            (hits - words.bounds[text_indices]).tolist(),
            word_scores[word_ids[hits]].tolist(),
        )
        segments_by_text = [[] for _ in words.counts()]
        for text_index, text_hits in groupby(scored_hits, lambda hit: hit[0]):
            segments_by_text[text_index] = maximal_segments(
                (hit[1:] for hit in text_hits), self.word_cost
            )
        return segments_by_text


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of its scores on clean text, and a logistic calibration.

    ``floor`` is the curve's lower bound: the fraction of texts with toxicity the lexicon misses.
    """

    lexicon: Lexicon
    chance: ExtremeValueModel
    intercept: float
    slope: float
    floor: float

    def score(self, docs: DataFrame, significance: float = 0.05) -> DataFrame:
        """Add or overwrite the ``score``, ``evidence`` and ``passages`` columns.

        The score ranges from 0 to 1 and depends only on the row's full text. Passages are the
        segments with a p-value of at most ``significance``, as half-open ranges of code points.
        Null and empty texts have no evidence and get the lowest score. Rows are scored
        independently, including duplicates and rows without an id.
        """
        score_batch = partial(self._score, significance)
        return with_batch_columns(
            docs, [text_of()], score_batch, _SCORE_SCHEMA, _SLICE_BYTES
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return the rows that score below the threshold, with their columns unchanged."""
        scored = self.score(docs.select("text", struct("*").alias("row")))
        return scored.where(col("score") < threshold).select("row.*")

    def _score(self, significance: float, docs: pa.RecordBatch) -> list:
        words = TokenizedTexts.of(docs["text"], ALPHANUMERIC)
        lengths = words.counts()
        evidence = np.zeros(len(docs))
        passages = [[] for _ in lengths]
        for row, segments in enumerate(self.lexicon.segments(words)):
            if segments:
                starts, ends, cumsum_before, cumsum_after = map(
                    np.array, zip(*segments)
                )
                surprisal = self.chance.surprise(
                    cumsum_after - cumsum_before, lengths[row]
                )
                evidence[row] = surprisal.sum()
                spans = words.character_spans(row, starts, ends)
                candidates = zip(
                    *spans, cumsum_after - cumsum_before, np.exp(-surprisal)
                )
                passages[row] = [
                    passage for passage in candidates if passage[-1] <= significance
                ]
        probs = _sigmoid(self.intercept + self.slope * np.log1p(evidence))
        return [self.floor + (1 - self.floor) * probs, evidence, passages]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 200_000,
    prior: float = 1.0,
    word_cost: float = 0.02,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 by the ``(doc_id, toxic)`` rows of ``labels``.

    At most ``max_examples`` labels are used, sampled by id hash, and the model keeps at most the
    ``max_terms`` most significant terms. These two limits bound the data sent to the executors.
    ``prior`` is the pseudocount, in words, of the prior that a term is uninformative. The null
    distribution and the calibration are fitted on out-of-fold scores.

    Labels with a null in either column are ignored, and conflicting labels resolve to toxic. Exact
    and near-duplicate texts count once. Unless both classes are present, no terms are learned and
    every text scores the smoothed fraction of toxic examples.
    """
    with scratch_space(docs.sparkSession) as scratch:
        size_cols = (
            when(col("cell") == cell, col("size")) for cell in range(2 * _FOLDS)
        )
        sums = [coalesce(F.sum(size_col), lit(0)) for size_col in size_cols]
        examples, cell_sizes = scratch.measure(
            _build_training_examples(docs, labels, max_examples), *sums
        )
        *fold_lexicons, lexicon = _fit_lexicons(
            examples, cell_sizes, max_terms, prior, word_cost
        )
        schema = "toxic boolean, n_words long, scores array<double>"
        oof_scores = map_slices(
            examples, partial(_score_out_of_fold, fold_lexicons), schema, _SLICE_BYTES
        )
        return _calibrate(lexicon, oof_scores.toArrow())


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``text``, ``size`` and ``cell`` (2 * fold + label) per near-duplicate group and label."""
    sample = (
        labels.select(
            "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = (
        docs.select("doc_id", text_of())
        .join(broadcast(sample), "doc_id")
        .drop("doc_id")
    )
    keyed = with_batch_columns(
        labelled, [col("text")], _compute_near_duplicate_keys, "family long, size long"
    )
    cell = pmod(xxhash64("family"), lit(_FOLDS)) * 2 + col("toxic")
    deduplicated = latest_per_key(keyed, ["family", "toxic"], ["text"])
    return deduplicated.select("text", "size", cell.alias("cell"))


def _compute_near_duplicate_keys(docs: pa.RecordBatch) -> list:
    """Return a fingerprint and the distinct word count of each text.

    The fingerprint combines the min and max shingle hashes, so near duplicates tend to share it.
    """
    words = TokenizedTexts.of(docs["text"], ALPHANUMERIC)
    word_hashes = np.split(words.hashes(), words.bounds[1:-1])
    shingle_hashes = (rolling_hashes(hashes, 3) for hashes in word_hashes)
    keys = [
        (hashes.min() >> np.uint64(1)) ^ hashes.max() if len(hashes) else 0
        for hashes in shingle_hashes
    ]
    return [
        np.array(keys, np.uint64).view(np.int64),
        [len(pd.unique(hashes)) for hashes in word_hashes],
    ]


def _extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return one term array per stem length, plus one of whole words marked by a trailing space."""
    lower = pc.utf8_lower(words.cast(pa.string()))
    lengths = pc.utf8_length(lower)
    stems = [
        pc.if_else(
            pc.greater_equal(lengths, size),
            pc.utf8_slice_codeunits(lower, 0, size),
            None,
        )
        for size in _STEM_LENGTHS
    ]
    return [*stems, pc.binary_join_element_wise(lower, "", " ")]


def _count_terms(examples: pa.RecordBatch) -> list:
    """Count the words matching each term in a slice, by cell. Each word counts once per text."""
    words = TokenizedTexts.of(examples["text"], ALPHANUMERIC)
    vocabulary, word_ids = words.vocabulary()
    n_texts = len(examples)
    word_ids, text_indices = np.divmod(
        pd.unique(word_ids.astype(np.int64) * n_texts + words.owners()), n_texts
    )
    cells = examples["cell"].to_numpy()[text_indices]
    distinct_terms, counts = [], []
    for terms in _extract_terms(vocabulary):
        encoded = terms.dictionary_encode()
        term_ids = encoded.indices.fill_null(-1).to_numpy().astype(np.int64)[word_ids]
        bins = (term_ids * 2 * _FOLDS + cells)[term_ids >= 0]
        distinct_terms.append(encoded.dictionary)
        counts.append(
            np.bincount(bins, minlength=len(distinct_terms[-1]) * 2 * _FOLDS).astype(
                np.int32
            )
        )
    return [
        pa.concat_arrays(distinct_terms),
        *np.concatenate(counts).reshape(-1, 2 * _FOLDS).T,
    ]


def _fit_lexicons(
    examples: DataFrame,
    cell_sizes: list[int],
    max_terms: int,
    prior: float,
    word_cost: float,
) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by one on all examples."""
    cell_cols = [f"cell_{cell}" for cell in range(2 * _FOLDS)]
    schema = ", ".join(["term string", *(f"{cell} int" for cell in cell_cols)])
    partial_counts = map_slices(examples, _count_terms, schema, _SLICE_BYTES)
    totals = partial_counts.groupBy("term").agg(
        *(F.sum(cell).alias(cell) for cell in cell_cols)
    )
    weights = []
    for held_out in range(_FOLDS + 1):
        train_folds = [fold for fold in range(_FOLDS) if fold != held_out]
        label_counts = [
            sum(col(cell_cols[2 * fold + label]) for fold in train_folds)
            for label in (0, 1)
        ]
        n_clean, n_toxic = (
            sum(cell_sizes[2 * fold + label] for fold in train_folds)
            for label in (0, 1)
        )
        log_odds, deviance = _log_odds_and_deviance(
            *label_counts, (n_toxic + 0.5) / (n_clean + n_toxic + 1), prior
        )
        is_informative = (log_odds >= _MIN_LOG_ODDS) & (deviance >= _MIN_DEVIANCE)
        weights.append(
            when(is_informative, log_odds).otherwise(0.0).alias(f"without_{held_out}")
        )
    term_weights = totals.select("term", deviance.alias("deviance"), *weights)
    weight_cols = term_weights.columns[2:]
    ranked_terms = term_weights.where(greatest(*weight_cols) > 0).orderBy(
        desc("deviance"), "term"
    )
    top_terms = ranked_terms.limit(max_terms).toArrow()
    terms = top_terms["term"].combine_chunks().cast(pa.string())
    return [
        Lexicon(terms, top_terms[name].to_numpy(), word_cost) for name in weight_cols
    ]


def _log_odds_and_deviance(
    n_clean: Column, n_toxic: Column, base_rate: float, prior: float
) -> tuple[Column, Column]:
    """Return a term's log-odds ratio (Dirichlet prior centred on ``base_rate``) and its deviance."""
    odds = (n_toxic + prior * base_rate) / (n_clean + prior * (1 - base_rate))
    deviance = sum(
        when(
            count > 0, 2 * count * log(count / (n_clean + n_toxic) / expected)
        ).otherwise(0.0)
        for count, expected in ((n_toxic, base_rate), (n_clean, 1 - base_rate))
    )
    return log(odds) - math.log(base_rate / (1 - base_rate)), deviance


def _score_out_of_fold(lexicons: list[Lexicon], examples: pa.RecordBatch) -> list:
    """Compute each example's segment scores using the lexicon fitted without its fold."""
    folds, labels = np.divmod(examples["cell"].to_numpy(), 2)
    is_toxic, lengths, scores = [], [], []
    for fold, lexicon in enumerate(lexicons):
        words = TokenizedTexts.of(examples["text"].filter(folds == fold), ALPHANUMERIC)
        is_toxic += (labels[folds == fold] == 1).tolist()
        lengths += words.counts().tolist()
        scores += [
            [segment.score for segment in segments]
            for segments in lexicon.segments(words)
        ]
    return [is_toxic, lengths, scores]


def _calibrate(lexicon: Lexicon, oof_scores: pa.Table) -> ToxicityModel:
    """Fit the null distribution on clean examples, then Platt scaling on all examples' evidence."""
    is_toxic = oof_scores["toxic"].to_numpy()
    lengths = oof_scores["n_words"].to_numpy()
    scores = pc.list_flatten(oof_scores["scores"]).to_numpy()
    text_indices = np.repeat(
        np.arange(len(oof_scores)),
        pc.list_value_length(oof_scores["scores"]).to_numpy(),
    )
    null_model = ExtremeValueModel.fit(
        scores[~is_toxic[text_indices]], lengths[~is_toxic].sum(), _MIN_LOG_ODDS
    )
    evidence = np.bincount(
        text_indices,
        null_model.surprise(scores, lengths[text_indices]),
        len(oof_scores),
    )
    features = np.column_stack([np.ones(len(oof_scores)), np.log1p(evidence)])
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    coefs, floor, ridge = np.zeros(2), 0.01, 0.01
    for _ in range(100):
        # Expectation-maximisation: fit the logistic curve to what the floor doesn't explain.
        probs = _sigmoid(features @ coefs)
        responsibilities = targets * probs / (floor + (1 - floor) * probs)
        floor = (np.sum(targets - responsibilities) + 1e-3) / (
            np.sum(1 - responsibilities) + 1
        )
        hessian = features.T * (probs * (1 - probs)) @ features + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (responsibilities - probs) - ridge * coefs
        )
        coefs += step / max(1.0, np.abs(step).max())
    return ToxicityModel(lexicon, null_model, coefs[0], max(coefs[1], 0.0), floor)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
