"""Each pipeline stage removes its injected test case and preserves all other documents."""

import pytest

import corpus_pipeline
from tableferry.llm import queries
from tableferry.llm.pieces import PieceCodec
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_words,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows

CONFLICTING_COLUMNS = (
    "row",
    "score",
    "kept",
    "removed",
    "n_words",
    "contaminated",
    "passages",
)


def text(seed, count=100):
    return " ".join(random_words(seed, count))


@pytest.fixture
def planted(frame, tmp_path):
    """Write a test corpus and return the expected output rows. The toxic word is synthetic."""
    clean = [(doc_id, text(doc_id)) for doc_id in range(200)]
    toxic = [
        (doc_id, f"grumble {text(doc_id)} grumble grumble")
        for doc_id in range(200, 230)
    ]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 300),
        (None, text(1)),
        (310, f"{text(310)} {text(5, 49)}"),
    ]
    duplicates = [
        clean[0],
        (400, text(1)),
        (401, f"{text(2)} appendix"),
        (402, text(3, 55)),
    ]
    overlapping = (500, f"{text(500)} {text(4, 60)}")
    contaminated = (600, f"{text(600)} {text(-7000, 12)}")
    rows = [*clean, *toxic, *edge_cases, *duplicates, overlapping, contaminated]
    docs_df = frame(rows, "doc_id long, text string").selectExpr(
        "*", "length(text) AS n_chars"
    )
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in range(220)]
    tables = {
        "documents": with_conflicting_columns(docs_df, *CONFLICTING_COLUMNS),
        "labels": frame(labels, "doc_id long, toxic int"),
        "benchmark": frame([(1, text(-7000, 30).upper())], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return [*clean, *edge_cases, (500, text(500))]


def test_removes_injected_cases_and_keeps_clean_documents(spark, planted, tmp_path):
    result_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "text",
        "n_chars",
        *CONFLICTING_COLUMNS,
        "token_ids",
        "n_tokens",
    ]
    decoded_df = PieceCodec(queries.tokenizer_file(queries.PIECE_MODEL)).decode(
        result_df
    )
    lengths = {
        doc_text: len(doc_text) for _, doc_text in planted if doc_text is not None
    }
    passthrough = [f"own {name}" for name in CONFLICTING_COLUMNS]
    assert_same_rows(
        decoded_df.drop("token_ids", "n_tokens"),
        [
            (doc_id, doc_text, lengths.get(doc_text), *passthrough, doc_text or "")
            for doc_id, doc_text in planted
        ],
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(tmp_path, empty=True)
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
