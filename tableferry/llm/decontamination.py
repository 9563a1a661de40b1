"""Detect benchmark questions and answers in documents with an Aho-Corasick automaton.

The automaton uses one symbol per normalised word rather than per character, which makes it several
times smaller. Symbols can collide, so each match is verified with a 64-bit hash of its words.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from tableferry.llm.batches import with_batch_columns, temp_column_name, text_of
from tableferry.llm.words import (
    ALPHANUMERIC,
    HASH_BASE,
    TokenizedTexts,
    ranges_to_mask,
    mask_to_ranges,
)
from tableferry.operators.joins import skew_join, union_all
from tableferry.workspace import materialize, scratch_space

_PASSAGES = "array<struct<first_word: int, end_word: int, start: int, end: int>>"
_MATCH_COLUMNS = ("item_ids", "passages")
# A state's transitions are searched linearly, so the alphabet is kept small.
_ALPHABET_SIZE = 64


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    fields: Sequence[str] = ("text",),
    automaton_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Flag the words in each document that match a window (word n-gram) of any benchmark item.

    An item has an ``item_id`` and the text columns in ``fields``, such as a question and an answer.
    A window is ``window_words`` consecutive words of one field, or the whole field if it is shorter.
    ASCII case, punctuation and spacing are ignored.

    Returns all input rows and columns, adding or replacing ``n_words``, ``n_hit``, ``item_ids``
    (ascending), ``contaminated`` and ``passages``. Passages are the maximal runs of matched words,
    as zero-based, half-open ranges of words and of code points in the original text.

    Documents are scanned once and never shuffled. The benchmark's size is checked before it is
    broadcast, as it grows about 70 times on the executors. If it exceeds ``automaton_bytes``, it is
    split into shards of that size, which need one scan each and give the same result. Only matches
    from the extra shards are materialized, and they are joined to the documents once.

    Null text has no words, and an item without words matches nothing. An item with a null id still
    matches but isn't listed. Items are deduplicated, while duplicate documents are each flagged.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    texts = explode(array(*map(text_of, fields))).alias("text")
    items = benchmark.select("item_id", texts).filter("text != ''").distinct()
    (total_bytes,) = items.select(F.sum(octet_length("text"))).first()
    n_shards = max(1, math.ceil((total_bytes or 0) / automaton_bytes))
    ids_type = f"array<{items.schema['item_id'].dataType.simpleString()}>"
    schema = f"n_words long, n_hit long, item_ids {ids_type}, passages {_PASSAGES}"
    empty_matches = {
        "item_ids": array().cast(ids_type),
        "passages": array().cast(_PASSAGES),
    }

    def broadcast_index(shard_id: int) -> Broadcast:
        shard = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard_id
        )
        return docs.sparkSession.sparkContext.broadcast(
            _WindowIndex.of(shard.toArrow(), window_words)
        )

    def scan(df: DataFrame, windows: Broadcast) -> DataFrame:
        return with_batch_columns(
            df,
            [text_of(), *map(col, _MATCH_COLUMNS)],
            partial(_scan_for_matches, windows),
            schema,
        )

    annotated = docs.withColumns(empty_matches)
    if n_shards > 1:
        join_key = temp_column_name("digest")
        shard_matches = []
        with scratch_space(docs.sparkSession) as scratch:
            for windows in map(broadcast_index, range(1, n_shards)):
                matches = scan(
                    annotated.select("text", *_MATCH_COLUMNS), windows
                ).filter("n_hit > 0")
                matches = matches.select(
                    _text_digest().alias(join_key), *_MATCH_COLUMNS
                ).dropDuplicates([join_key])
                shard_matches.append(scratch.keep(matches))
                windows.destroy()
            agg_exprs = (
                flatten(collect_list(name)).alias(name) for name in _MATCH_COLUMNS
            )
            merged_matches = materialize(
                union_all(shard_matches).groupBy(join_key).agg(*agg_exprs)
            )
        keyed_docs = docs.drop(*_MATCH_COLUMNS).withColumn(join_key, _text_digest())
        annotated = skew_join(keyed_docs, merged_matches, [join_key], "left").drop(
            join_key
        )
    return scan(annotated, broadcast_index(0)).withColumn(
        "contaminated", col("n_hit") > 0
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, leaving the columns unchanged."""
    nested = docs.select("text", struct("*").alias("row"))
    return (
        find_contamination(nested, benchmark, **options)
        .filter("NOT contaminated")
        .select("row.*")
    )


@dataclass(frozen=True)
class _WindowIndex:
    """An automaton over the benchmark items' windows.

    ``keys`` holds the sorted window hashes, and ``holders`` the index into ``item_ids`` for each.
    """

    automaton: ahocorasick.Automaton | None
    keys: np.ndarray
    holders: np.ndarray
    item_ids: list

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> _WindowIndex:
        words = _normalise(items["text"].combine_chunks())
        hashes, counts = words.hashes(), words.counts()
        short_starts = words.bounds[:-1][(counts > 0) & (counts < window_words)]
        starts = np.append(words.run_starts(window_words), short_starts)
        item_indices = words.owners()[starts]
        stops = starts + np.minimum(counts[item_indices], window_words)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        symbols = _hashes_to_chars(hashes)
        for start, stop in zip(starts, stops):
            automaton.add_word(symbols[start:stop])
        automaton.make_automaton()
        keys = _range_hashes(hashes, starts, stops)
        order = keys.argsort()
        item_ids = items["item_id"].to_pylist()
        return cls(
            automaton if len(keys) else None, keys[order], item_indices[order], item_ids
        )

    def occurrences(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the half-open word ranges and keys of matching windows, ordered by end offset."""
        hashes = words.hashes()
        doc_indices = words.owners()
        matches = (
            self.automaton.iter(_hashes_to_chars(hashes)) if self.automaton else ()
        )
        last_indices, lengths = np.fromiter(matches, (np.int64, 2)).T
        starts = last_indices + 1 - lengths
        stops = last_indices + 1
        keys = _range_hashes(hashes, starts, stops)
        in_index = self.keys.searchsorted(keys) < self.keys.searchsorted(keys, "right")
        is_valid = in_index & (doc_indices[starts] == doc_indices[last_indices])
        return starts[is_valid], stops[is_valid], keys[is_valid]

    def items_with(self, keys: np.ndarray) -> set:
        """Return the ids of the items that contain any of the given windows."""
        keys = np.unique(keys)
        ranges = zip(
            self.keys.searchsorted(keys), self.keys.searchsorted(keys, "right")
        )
        return {
            self.item_ids[i] for low, high in ranges for i in self.holders[low:high]
        } - {None}


def _text_digest() -> Column:
    return unhex(sha2(text_of(), 256))


def _normalise(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(pc.ascii_lower(texts), ALPHANUMERIC)


def _hashes_to_chars(hashes: np.ndarray) -> str:
    """Map each word hash to one printable character."""
    return (hashes % _ALPHABET_SIZE + ord("0")).astype(np.uint8).tobytes().decode()


def _range_hashes(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    lengths = stops - starts
    combined = lengths.astype(np.uint64)
    for offset in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths > offset)
        combined[active] = (
            combined[active] * HASH_BASE + hashes[starts[active] + offset]
        )
    return combined


def _scan_for_matches(windows: Broadcast, docs: pa.RecordBatch) -> list:
    """Scan a batch with one automaton and merge its matches with any existing ids and passages."""
    words = _normalise(docs["text"])
    counts = words.counts()
    starts, stops, keys = windows.value.occurrences(words)
    item_ids, passages = (
        [existing or [] for existing in docs[name].to_pylist()]
        for name in _MATCH_COLUMNS
    )
    for row, (low, high) in enumerate(
        pairwise(stops.searchsorted(words.bounds, "right").tolist())
    ):
        if low == high and not passages[row]:
            continue
        offset = words.bounds[row]
        hit_mask = ranges_to_mask(
            counts[row], starts[low:high] - offset, stops[low:high] - offset
        )
        for existing in passages[row]:
            hit_mask[existing["first_word"] : existing["end_word"]] = True
        run_starts, run_stops = mask_to_ranges(hit_mask)
        spans = zip(
            run_starts.tolist(),
            run_stops.tolist(),
            *words.character_spans(row, run_starts, run_stops),
        )
        passages[row] = [
            dict(zip(("first_word", "end_word", "start", "end"), span))
            for span in spans
        ]
        item_ids[row] = sorted(
            windows.value.items_with(keys[low:high]).union(item_ids[row])
        )
    n_hit = [
        sum(span["end_word"] - span["first_word"] for span in doc_passages)
        for doc_passages in passages
    ]
    return [counts, n_hit, item_ids, passages]
