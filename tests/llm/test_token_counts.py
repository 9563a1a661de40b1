"""Check the token ledger's incremental totals against a full recount after each batch."""

import random
from collections import defaultdict

import pytest
import tokenizers

from tableferry.llm import queries
from tableferry.llm.token_counts import (
    TokenLedger,
    byte_bpe_tokenizer,
    count_tokens,
    word_tokenizer,
)
from tableferry.storage import StoragePath
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns, words_of
from tests.support import SimulatedCrash, assert_same_rows, crash_when

COUNTS_SCHEMA = (
    "doc_id long, source string, lang string, tokenizer string, n_tokens long"
)


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


def test_totals_match_full_recount_after_each_batch(ledger, frame):
    rng, current_rows = random.Random(0), {}
    for batch_id in range(4):
        keys = rng.sample([(doc_id, name) for doc_id in range(40) for name in "ab"], 30)
        choice = rng.choice
        rows = [
            (
                doc_id,
                choice(["web", None]),
                choice(["en", "fr"]),
                name,
                choice(range(9)),
            )
            for doc_id, name in keys
        ]
        deleted_ids = rng.choices(range(45), k=8)
        current_rows |= {(row[0], row[3]): row for row in rows}
        current_rows = {
            key: row for key, row in current_rows.items() if key[0] not in deleted_ids
        }
        counts_df = with_conflicting_columns(
            frame(rows + rows[:5], COUNTS_SCHEMA), "n_docs", "deleted"
        )
        assert ledger.commit(
            str(batch_id), counts_df, frame(zip(deleted_ids), "doc_id long")
        )
        if batch_id == 1:
            ledger.compact()
        groups = defaultdict(list)
        for row in current_rows.values():
            groups[row[1:4]].append(row[4])
        assert_same_rows(
            ledger.totals(),
            [(*key, len(counts), sum(counts)) for key, counts in groups.items()],
        )


def test_batch_is_committed_exactly_once_after_crash(
    spark, ledger, frame, tmp_path, monkeypatch
):
    rows = [(None, "web", "en", "a", 5)] * 2 + [(1, "web", "en", "a", None)]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoragePath, "write_text", crash_when(None, lambda *_: True))
        ledger.commit("first", frame(rows, COUNTS_SCHEMA))
    assert ledger.totals().isEmpty()
    assert ledger.commit("first", frame(rows, COUNTS_SCHEMA))
    assert ledger.commit("empty")
    reopened = TokenLedger(spark, str(tmp_path / "ledger"))
    assert not reopened.commit("first", frame(rows, COUNTS_SCHEMA))
    assert_same_rows(reopened.totals(), [("web", "en", "a", 3, 10)])


def test_counts_match_reference_tokenizer(frame):
    reference = tokenizers.Tokenizer.from_file(
        str(queries.tokenizer_file("byte_bpe_50k.json"))
    )
    reference.encode_special_tokens = True
    bpe = byte_bpe_tokenizer(queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    texts = [
        *EDGE_CASE_TEXTS,
        "It's 42 <|endoftext|>  ok",
        "Some words.  \n\n" * 15_000,
    ]
    rows = [(*row, None, None) for row in enumerate(texts)]
    docs_df = frame(rows, "doc_id long, text string, source string, lang string")
    counts_df = count_tokens(
        with_conflicting_columns(docs_df, "tokenizer", "n_tokens"),
        [word_tokenizer(), bpe],
    )
    tokenize_fns = {
        "words": words_of,
        bpe.version: lambda text: reference.encode(text or "").ids,
    }
    expected = [
        (row[0], name, len(tokenize_fns[name](row[1])))
        for row in rows
        for name in tokenize_fns
    ]
    assert_same_rows(counts_df.select("doc_id", "tokenizer", "n_tokens"), expected)
