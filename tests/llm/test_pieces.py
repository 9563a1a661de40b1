"""Tests for shared-prefix Viterbi tokenization: SentencePiece parity and lossless round trips."""

import random
from itertools import product

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tableferry.llm import queries
from tableferry.llm.pieces import PieceCodec
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import plan_text


@pytest.fixture(scope="module")
def model_file():
    return str(queries.tokenizer_file(queries.PIECE_MODEL))


def random_strings(symbols, count):
    rng = random.Random(0)
    return ["".join(rng.choices(symbols, k=rng.randrange(40))) for _ in range(count)]


def test_bpe_ids_match_sentencepiece_and_round_trip(documents, model_file):
    symbols = [
        *"aeinrst=-.1 \n\r\té漢😀𒀀\0",
        "    ",
        "the",
        "ing",
        "<s>",
        "<0x41>",
        "aaaa",
        "▁",
    ]
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, " " * 1000, *random_strings(symbols, 3000)])
    )
    codec = PieceCodec(model_file)
    reference = SentencePieceProcessor(model_file=model_file)
    docs_df = with_conflicting_columns(
        documents([*rows, rows[9], (None, "a")]), "token_ids", "decoded"
    )
    actual = codec.decode(codec.encode(docs_df)).collect()
    assert len(actual) == len(rows) + 2
    for row in actual:
        assert row.token_ids == reference.encode(row.text or "")
        assert row.n_tokens == len(row.token_ids)
        assert row.decoded == (row.text or "").replace("▁", " ")


def test_unigram_ids_match_sentencepiece(documents, tmp_path):
    model, rng = ModelProto(), random.Random(0)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    vocabulary = {
        "".join(parts) for parts in product(["", "▁"], *[["", "a", "b", "c"]] * 3)
    }
    for piece in sorted(vocabulary - {""}) + ["xa"]:
        model.pieces.add(piece=piece, score=-rng.randrange(256, 4096) / 256)
    (tmp_path / "tiny.model").write_bytes(model.SerializeToString())
    reference = SentencePieceProcessor(model_proto=model.SerializeToString())
    docs_df = documents(list(enumerate(random_strings("aabbc x?", 1000))))
    for row in PieceCodec(tmp_path / "tiny.model").encode(docs_df).collect():
        assert row.token_ids == reference.encode(row.text)


def test_decode_tolerates_invalid_token_ids(frame, model_file):
    # The IDs are deliberately invalid: null, out of range, and half of a two-byte character.
    tokens_df = frame(
        [(None,), ([],), ([1, None, -1, 10**6, 2],), ([198],)], "token_ids array<int>"
    )
    decoded = [
        row.decoded for row in PieceCodec(model_file).decode(tokens_df).collect()
    ]
    assert decoded == ["", "", "⁇  ⁇  ⁇ ", "�"]


def test_all_documents_round_trip_without_shuffle(spark, corpus_dir):
    result_df = queries.piece_round_trip(spark, corpus_dir)
    round_trip_flags = [row.round_trip for row in result_df.collect()]
    assert (
        round_trip_flags
        == [True] * queries.read_table(spark, corpus_dir, "documents").count()
    )
    assert "Exchange" not in plan_text(result_df)
