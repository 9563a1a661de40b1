"""Tests for matching benchmark n-grams on whole words and mapping them to source text offsets."""

import random

import pytest

from tableferry.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import random_words, with_conflicting_columns
from tests.support import assert_same_rows, plan_text

# Synthetic items, not taken from a real benchmark.
BENCHMARK_ITEMS = [
    ("q1", "What is the capital of São Tomé?", "It is São Tomé"),
    ("q2", "Name the capital of France", "Paris"),
    ("q2", "Name the capital of France", "Paris"),
    ("q3", None, "..."),
    (None, "no id here", None),
]


@pytest.fixture
def benchmark(frame):
    return frame(BENCHMARK_ITEMS, "item_id string, question string, answer string")


@pytest.mark.parametrize("automaton_bytes", [2**20, 30])
def test_passage_offsets_refer_to_original_text(documents, benchmark, automaton_bytes):
    rows = [
        (1, "😀 é: WHAT  is—x the\ncapital, of São Tomé! Or paris?"),
        (2, "Parisian comparison: the capital of"),
        (3, "name the capital of São"),
        (None, "No id here"),
        (5, None),
        (6, "filler " * 50_000 + "Paris"),
    ]
    docs_df = with_conflicting_columns(
        documents([*rows, rows[2]]), "passages", "item_ids", "n_hit"
    )
    result_df = find_contamination(
        docs_df, benchmark, 4, ["question", "answer"], automaton_bytes
    )
    actual = [
        (
            row.doc_id,
            row.n_hit,
            row.item_ids,
            [row.text[p.start : p.end] for p in row.passages],
        )
        for row in result_df.collect()
    ]
    overlapping = (3, 5, ["q1", "q2"], ["name the capital of São"])
    assert_same_rows(
        actual,
        [
            (1, 6, ["q1", "q2"], ["the\ncapital, of São Tomé", "paris"]),
            (2, 0, [], []),
            overlapping,
            overlapping,
            (None, 3, [], ["No id here"]),
            (5, 0, [], []),
            (6, 1, ["q2"], ["Paris"]),
        ],
    )


def test_drop_contaminated_scans_once_without_shuffle(frame, benchmark):
    docs_df = frame(
        [(1, "in Paris"), (2, "in Rome"), (3, None)], "doc_id long, text string"
    )
    docs_df = with_conflicting_columns(docs_df, "contaminated", "row")
    clean_df = drop_contaminated(docs_df, benchmark, fields=["answer"])
    extra_values = ("own contaminated", "own row")
    assert_same_rows(
        clean_df, [(2, "in Rome", *extra_values), (3, None, *extra_values)]
    )
    assert plan_text(clean_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in plan_text(clean_df)


@pytest.mark.parametrize("automaton_bytes", [2**20, 1500])
def test_distinguishes_words_with_colliding_symbols(documents, frame, automaton_bytes):
    rng = random.Random(0)
    items = {
        item_id: random_words(item_id, 1 + item_id % 5, 2000) for item_id in range(200)
    }
    texts = [
        random_words(1000 + n, 30, 2000) + rng.choice(items)[n % 2 :]
        for n in range(150)
    ]
    expected = []
    for doc_id, words in enumerate(texts):
        matches = [
            (item_id, range(pos, pos + len(ngram)))
            for item_id, item in items.items()
            for ngram in (
                item[start : start + 3] for start in range(max(len(item) - 2, 1))
            )
            for pos in range(len(words))
            if words[pos : pos + len(ngram)] == ngram
        ]
        hit_positions = {pos for _, positions in matches for pos in positions}
        expected.append(
            (doc_id, len(hit_positions), sorted({item_id for item_id, _ in matches}))
        )
    rows = [(item_id, " ".join(item)) for item_id, item in items.items()]
    docs_df = documents(enumerate(map(" ".join, texts)))
    benchmark_df = frame(rows, "item_id long, text string")
    result_df = find_contamination(
        docs_df, benchmark_df, 3, automaton_bytes=automaton_bytes
    )
    assert_same_rows(result_df.select("doc_id", "n_hit", "item_ids"), expected)


@pytest.mark.parametrize("items", [[], [(1, "...")], [(1, "two three")]])
def test_no_matches_without_ngrams_or_across_documents(frame, items):
    docs_df = frame(
        [(1, "one two"), (2, ""), (3, "three four")], "doc_id long, text string"
    )
    result_df = find_contamination(
        docs_df.coalesce(1), frame(items, "item_id long, text string")
    )
    assert_same_rows(result_df.select("n_words", "n_hit"), [(2, 0), (0, 0), (2, 0)])


def test_large_benchmark_does_not_materialize_document_text(
    spark, documents, benchmark
):
    result_df = find_contamination(
        documents([(1, "in Paris")]), benchmark, 4, ["answer"], 12
    )
    assert "text" not in spark.read.parquet(*result_df.inputFiles()).columns
