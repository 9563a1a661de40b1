"""Score documents with a distributed n-gram language model trained on the corpus.

The model is interpolated Kneser-Ney over every n-gram of the training texts, with no pruning. It is
never collected on a single machine, so it can grow arbitrarily large. Documents are packed into
blocks of a few megabytes, and one exchange per n-gram order gives each block the corpus-wide
statistics of the n-grams it contains. Each block then builds the part of the backoff automaton
that its texts can reach and traverses it to score them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from tableferry.llm import tallies
from tableferry.llm.backoff import BackoffAutomaton, NGrams, additive_smoothing
from tableferry.llm.batches import arrow_schema, as_table, map_slices, text_of
from tableferry.llm.words import (
    TokenizedTexts,
    to_list_array,
    to_object_array,
    hash_words,
    rolling_hashes,
)
from tableferry.operators.joins import union_all
from tableferry.workspace import materialize, scratch_space

_BLOCK_SCHEMA = (
    "doc_ids array<long>, training array<boolean>, lengths binary, vocabulary binary, "
    "stream binary, tokens long, train_tokens long"
)
_SCORE_SCHEMA = "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double"

# Token 0 is the empty string in every block. It is used as both start padding and the end token.
_BOUNDARY_TOKEN_ID = 0
_SHARD_TOKENS = 1_000_000
# Rows are several megabytes each, so keep Parquet batches and row groups small.
_LARGE_ROW_OPTIONS = {
    "spark.sql.parquet.columnarReaderBatchSize": "16",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def score_documents(
    docs: DataFrame,
    training: Column | None = None,
    order: int = 3,
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Train on the rows where ``training`` is true (all rows by default) and score every row.

    Text is split on ASCII whitespace, with A-Z lowercased and one end token appended. To score one
    corpus with a model trained on another, union the two and select the training corpus with
    ``training``. ``block_bytes`` bounds per-task memory and does not affect the result.

    Returns one row per input row: ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (log10 probability under a unigram model with
    add-0.5 smoothing), ``score`` (log10 probability under the n-gram model) and ``perplexity``.

    Null text is treated as empty, so it has only the end token. A null ``training`` is treated as
    false, null ids are passed through, and duplicate rows are trained on and scored once per
    occurrence. Without training data, every token is out of vocabulary and scores 0. Other columns
    are ignored. N-grams are identified by 64-bit hashes.
    """
    if order < 2:
        raise ValueError("a backoff model needs an order of 2 or more")
    spark = docs.sparkSession
    is_training = lit(True) if training is None else coalesce(training, lit(False))
    texts = docs.select(
        col("doc_id").cast("long"), text_of(), is_training.alias("training")
    )
    packed = map_slices(texts, partial(_pack_block, order), _BLOCK_SCHEMA, block_bytes)
    with scratch_space(spark, _LARGE_ROW_OPTIONS) as scratch:
        blocks, (n_tokens, train_tokens) = scratch.measure(
            packed.withColumn("block", monotonically_increasing_id()),
            *map(_sum_or_zero, ("tokens", "train_tokens")),
        )
        shards = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            n_tokens // _SHARD_TOKENS,
        )
        replies, count_stats = {}, {}
        for length in range(order, 0, -1):
            build_requests = partial(_build_count_requests, length, shards)
            requests = _map_blocks(
                blocks,
                order,
                replies.get(length + 1),
                build_requests,
                tallies.REQUEST_SCHEMA,
            )
            replies[length], metrics = scratch.measure(
                tallies.aggregate_requests(requests).withColumn("length", lit(length)),
                *map(_sum_or_zero, ("seen", "once", "twice", "total")),
            )
            count_stats[length] = _NGramCountStats(*metrics)
        score_block = partial(_score, count_stats, train_tokens)
        all_replies = union_all(replies.values())
        scores = scratch.keep(
            _map_blocks(blocks, order, all_replies, score_block, _SCORE_SCHEMA)
        )
        extra_columns = {
            "train_tokens": lit(train_tokens).cast("long"),
            "perplexity": F.pow(10.0, -col("score") / col("n_tokens")),
        }
        return materialize(scores).withColumns(extra_columns)


@dataclass(frozen=True)
class _NGramCountStats:
    """Statistics for one order: distinct n-grams, those seen once and twice, and total count."""

    seen: int
    once: int
    twice: int
    total: int

    def discount(self) -> float:
        """Return Ney's discount estimate, adding one to each count to keep it between 0 and 1."""
        return (self.once + 1) / (self.once + 1 + 2 * (self.twice + 1))


class _TokenBlock:
    """Documents concatenated into a token id stream, each as padding, words and an end token."""

    def __init__(self, order: int, rows: pa.Table | pa.RecordBatch) -> None:
        (row,) = rows.to_pylist()
        self.order, self.number = order, row["block"]
        self.doc_ids = row["doc_ids"]
        self.training = np.array(row["training"])
        self.lengths = tallies.unpack(row["lengths"])
        self.stream = tallies.unpack(row["stream"])
        self._hashes = hash_words(zstandard.decompress(row["vocabulary"]).split(b" "))
        sizes = self.lengths + order
        self.starts = np.cumsum(sizes) - sizes
        self.padding = np.arange(len(self.stream)) < np.repeat(
            self.starts + order - 1, sizes
        )
        self.learned = np.repeat(self.training, sizes) & ~self.padding

    def grams(self, length: int) -> tallies.KeyGroups:
        """Return the n-grams ending at each token, grouped by hash."""
        if length == 1:
            keys, _, ranks = tallies.group(self._hashes)
            ngram_ids = ranks[self.stream]
            end_positions = np.empty(len(keys), np.int64)
            end_positions[ngram_ids[::-1]] = np.arange(len(ngram_ids))[::-1]
            return tallies.KeyGroups(keys, end_positions, ngram_ids)
        return tallies.group(
            np.roll(rolling_hashes(self._hashes[self.stream], length), length - 1)
        )

    def by_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.where(self.padding, 0, values), self.starts)


def _sum_or_zero(name: str) -> Column:
    return coalesce(F.sum(name), lit(0))


def _pack_block(order: int, docs: pa.RecordBatch) -> list:
    """Pack a batch of documents into one block row.

    Token ids are assigned by descending frequency so that the stream compresses well.
    """
    words = TokenizedTexts.of(pc.ascii_lower(docs["text"]))
    unique_words, codes = words.vocabulary()
    by_frequency = np.argsort(-np.bincount(codes), kind="stable")
    token_ids = np.empty(len(unique_words), np.int32)
    token_ids[by_frequency] = np.arange(1, len(unique_words) + 1)
    vocabulary = " ".join(["", *to_object_array(unique_words.take(by_frequency))])
    stream = np.full(len(codes) + order * len(docs), _BOUNDARY_TOKEN_ID)
    stream[np.arange(len(codes)) + order * words.owners() + order - 1] = token_ids[
        codes
    ]
    token_counts = words.counts() + 1
    return [
        to_list_array(docs["doc_id"], [0, len(docs)]),
        to_list_array(docs["training"], [0, len(docs)]),
        [tallies.pack(words.counts())],
        [zstandard.compress(vocabulary.encode())],
        [tallies.pack(stream)],
        [token_counts.sum()],
        [token_counts[docs["training"].to_numpy(zero_copy_only=False)].sum()],
    ]


def _map_blocks(
    blocks: DataFrame,
    order: int,
    replies: DataFrame | None,
    func: Callable[[_TokenBlock, pa.Table | None], list],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block, cogrouped with its replies if any are given."""
    if replies is None:
        return map_slices(
            blocks,
            lambda row: func(_TokenBlock(order, row), None),
            schema,
            slice_bytes=0,
        )
    output_schema = arrow_schema(schema)
    cogrouped = blocks.groupBy("block").cogroup(replies.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda row, block_replies: as_table(
            func(_TokenBlock(order, row), block_replies), output_schema
        ),
        schema,
    )


def _build_count_requests(
    length: int, shards: int, block: _TokenBlock, longer: pa.Table | None
) -> list:
    """Build requests containing a block's partial counts for n-grams of the given length.

    The highest order uses raw counts. Lower orders use continuation counts (the number of distinct
    preceding words). Continuation count, mass and fanout are all summed over the next-higher-order
    n-grams that the block owns. Unigrams also keep their raw counts.
    """
    keys, _, ngram_ids = block.grams(length)
    count_by_key = partial(np.bincount, minlength=len(keys))
    columns = []
    if longer is not None:
        count, *_, owned = tallies.read_replies(longer)
        ends = block.grams(length + 1).firsts[owned]
        contexts = ngram_ids[ends - 1]
        columns += [
            count_by_key(ngram_ids[ends]),
            count_by_key(contexts, count[owned]),
            count_by_key(contexts),
        ]
    if length in (1, block.order):
        columns.append(count_by_key(ngram_ids[block.learned]))
    return tallies.build_requests(block.number, keys, columns, shards)


def _score(
    censuses: Mapping[int, _NGramCountStats],
    train_tokens: int,
    block: _TokenBlock,
    replies: pa.Table,
) -> list:
    def read_stats(length: int) -> list[np.ndarray]:
        return tallies.read_replies(
            replies.filter(pc.equal(replies["length"], length))
        )[:-1]

    def iter_orders() -> Iterator[NGrams]:
        lower_order_ids = np.zeros(len(block.stream), np.int32)
        for length in range(1, block.order + 1):
            _, ends, ngram_ids = block.grams(length)
            count, mass, fanout, *_ = *read_stats(length), None, None
            links = (
                block.stream[ends],
                lower_order_ids[ends - 1],
                lower_order_ids[ends],
                ngram_ids[block.order - 2],
            )
            yield NGrams(*links, count, mass, fanout, censuses[length].discount())
            lower_order_ids = ngram_ids

    vocab_size = censuses[1].seen
    automaton = BackoffAutomaton(iter_orders(), censuses[1].total, vocab_size)
    scores = block.by_document(automaton.traverse(block.stream, block.padding))
    unigram_counts = read_stats(1)[-1][block.grams(1).places]
    return [
        block.doc_ids,
        block.training,
        block.lengths + 1,
        block.by_document(unigram_counts > 0),
        block.by_document(
            np.log10(additive_smoothing(unigram_counts, train_tokens, vocab_size))
        ),
        scores,
    ]
