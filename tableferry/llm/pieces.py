"""Encode text as SentencePiece token ids and decode it again, without a shuffle.

Text is pre-tokenized into *words*: a run of space markers and the characters after it, up to any
punctuation that no piece joins to them. Pieces never cross word boundaries, so each task segments
only its distinct words, in sorted order, and then copies their token ids to every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tableferry.llm.batches import with_batch_columns, text_of
from tableferry.llm.lattice import Lattice
from tableferry.llm.words import (
    to_list_array,
    to_object_array,
    split_at_offsets,
    to_utf8_buffer,
)

# SentencePiece's space marker. Stored internally as a plain space, which takes only one byte.
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Larger slices allow more reuse of repeated words and shared prefixes.
_SLICE_BYTES = 8 * 2**20


class PieceCodec:
    """Encoder and decoder for a unigram or BPE SentencePiece model file.

    Token ids match SentencePiece's output. The library itself is only used to normalise the text.
    """

    def __init__(self, model_file: str | Path) -> None:
        self._model = Path(model_file).read_bytes()
        model = ModelProto.FromString(self._model)
        piece_types = ModelProto.SentencePiece
        pieces, byte_ids, surfaces = {}, {}, []
        for token_id, entry in enumerate(model.pieces):
            text = entry.piece.replace(_SPACE_MARKER, " ")
            surface = text.encode()
            if entry.type == piece_types.NORMAL and " " not in text.lstrip(" "):
                pieces[text] = token_id, entry.score
            elif entry.type == piece_types.BYTE:
                surface = bytes([int(text.strip("<>"), 16)])
                byte_ids[surface] = token_id
            elif entry.type == piece_types.UNKNOWN:
                unknown_id = token_id
                surface = model.trainer_spec.unk_surface.encode()
            elif entry.type == piece_types.CONTROL:
                surface = b""
            else:
                raise ValueError(
                    f"{entry.piece!r} is user-defined, unused or spans words"
                )
            surfaces.append(surface)
        if model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
            raise ValueError("only unigram and BPE models are supported")
        is_bpe = model.trainer_spec.model_type == TrainerSpec.BPE
        fallback_ids = [token_id for _, token_id in sorted(byte_ids.items())]
        self._lattice = Lattice(pieces, is_bpe, unknown_id, fallback_ids)
        self._breaks = _word_breaks(pieces, at_punctuation=bool(fallback_ids))
        prefix = b" " if model.normalizer_spec.add_dummy_prefix else b""
        self._spelling = _DecodeTable(
            pa.array(surfaces, pa.binary()), unknown_id, prefix
        )

    def encode(self, docs: DataFrame, verify: bool = False) -> DataFrame:
        """Tokenize ``text``, adding or replacing the ``token_ids`` and ``n_tokens`` columns.

        With ``verify``, the same task decodes the ids, and ``round_trip`` indicates whether the
        result matches the input. No BOS or EOS token is added. Null and empty texts have no tokens.
        Each row is encoded independently and in full, including duplicates and rows without an id.
        """
        normaliser = SentencePieceProcessor(model_proto=self._model)
        breaks = self._breaks
        lattice = self._lattice
        decode_table = self._spelling

        def encode_batch(batch: pa.RecordBatch) -> list:
            ids = _encode(normaliser, breaks, lattice, batch["text"])
            checks = (
                [pc.equal(decode_table.decode(ids), batch["text"])] if verify else []
            )
            return [ids, pc.list_value_length(ids), *checks]

        schema = "token_ids array<int>, n_tokens long" + (
            ", round_trip boolean" if verify else ""
        )
        return with_batch_columns(docs, [text_of()], encode_batch, schema, _SLICE_BYTES)

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` to text, adding or replacing the ``decoded`` column.

        A model with byte fallback and no normalisation reproduces the original text, except that
        U+2581, the space marker, decodes to a space. A null list decodes to an empty string. Null
        and invalid ids decode to the unknown piece, and invalid UTF-8 to U+FFFD.
        """
        ids = col("token_ids").alias("ids")
        decode_table = self._spelling
        return with_batch_columns(
            df,
            [ids],
            lambda batch: [decode_table.decode(batch["ids"])],
            "decoded string",
        )


@dataclass(frozen=True)
class _DecodeTable:
    """Lookup table from token id to bytes, with the ``prefix`` that encoding prepends to a text."""

    surfaces: pa.Array
    unknown_id: int
    prefix: bytes

    def decode(self, id_lists: pa.Array) -> pa.Array:
        offsets = np.append(
            0, np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        )
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        joined = to_object_array(
            pc.binary_join(to_list_array(self.surfaces.take(ids), offsets), b"")
        )
        return pa.array(
            text.removeprefix(self.prefix).decode(errors="replace") for text in joined
        )


def _word_breaks(pieces: Iterable[str], at_punctuation: bool) -> np.ndarray:
    """Build a lookup table of the adjacent byte pairs that form a word boundary.

    Without byte fallback, split only at spaces, since a run of unknown characters is a single token.
    """
    breaks = np.zeros((256, 256), bool)
    if at_punctuation:
        punctuation = [
            byte for byte in range(128) if not chr(byte).isalnum() and chr(byte) != " "
        ]
        breaks[punctuation, :] = breaks[:, punctuation] = True
        for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
            breaks[pair] = False
    breaks[:, ord(" ")] = np.arange(256) != ord(" ")
    return breaks


def _encode(
    normaliser: SentencePieceProcessor,
    breaks: np.ndarray,
    lattice: Lattice,
    texts: pa.Array,
) -> pa.Array:
    normalised = [
        normaliser.normalize(text).replace(_SPACE_MARKER, " ")
        for text in to_object_array(texts)
    ]
    data, text_offsets = to_utf8_buffer(pa.array(normalised, pa.large_string()))
    byte_values = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = breaks[byte_values[:-1], byte_values[1:]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = split_at_offsets(data, word_offsets).dictionary_encode()

    order = pc.sort_indices(words.dictionary).to_numpy()
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    ids, id_offsets = [], [0]
    for word_ids in lattice.segment(to_object_array(words.dictionary.take(order))):
        ids += word_ids
        id_offsets.append(len(ids))

    ids_by_word = to_list_array(pa.array(ids, pa.int32()), id_offsets).take(
        ranks[words.indices.to_numpy()]
    )
    return to_list_array(
        ids_by_word.values,
        ids_by_word.offsets.to_numpy()[word_offsets.searchsorted(text_offsets)],
    )
