"""Remove passages that already appear in an earlier document, using seed-and-extend matching.

A *window* is a sequence of ``min_words`` words. Winnowing (Schleimer et al., 2003) selects one
*anchor* per window, an n-gram about half as long. Selection depends only on content, so equal
windows have equal anchors. Each anchor is joined only to its earliest occurrence, which keeps the
join linear in the number of duplicates. Adjacent or overlapping seeds are chained, and each chain
is extended word by word at both ends.

An anchor's earliest occurrence may have a different context than the duplicated passage. Only
windows that overhang an extended match can be missed this way, so a self-join on just those
windows makes the result exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    first,
    get,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    reverse,
    sequence,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tableferry.llm.batches import with_batch_columns, map_slices, text_of
from tableferry.llm.words import (
    HASH_BASE,
    TokenizedTexts,
    to_object_array,
    ranges_to_mask,
    matrix_to_list_array,
    rolling_hashes,
    mask_to_ranges,
)
from tableferry.operators.joins import skew_join
from tableferry.workspace import ScratchSpace, materialize, scratch_space

# Texts are keyed by id and checksum, to distinguish different texts that share an id.
_TEXT_KEY = ["doc_id", "version"]
_POSITION_KEY = [*_TEXT_KEY, "at"]
_SOURCE_POSITION_KEY = ["source_id", "source_version", "source_at"]
_CONTEXT_SCHEMA = (
    "doc_id long, version int, at int, first int, last int, "
    "source_id long, source_version int, source_at int, words array<long>"
)
_REMOVAL_SCHEMA = (
    "text string, n_words long, n_removed long, "
    "removed array<struct<first_word: int, end_word: int>>"
)


def find_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Find matches of at least ``min_words`` words between a document and one with a smaller id.

    Returns ``doc_id``, ``version`` (a checksum of the text), the zero-based, half-open range
    ``first_word`` to ``end_word``, and ``source_id``. Matches may overlap. For every window that
    appears in an earlier document, the matches cover at least its first occurrence in the text.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    lengths = _MatchLengths(min_words)
    texts = docs.select(*_text_key_columns(), text_of()).where(isnotnull("doc_id"))
    with scratch_space(docs.sparkSession) as scratch:
        chains = scratch.keep(
            _chain_seeds(_find_seeds(texts, lengths, scratch), lengths)
        )
        chain_ends = scratch.keep(_extend_chain_ends(chains, texts, lengths, scratch))
        return materialize(
            _maximal_matches(chain_ends, lengths).union(
                _overhanging_matches(chain_ends, lengths)
            )
        )


def remove_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every sequence of ``min_words`` words that appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalization. All
    matches are computed against the original input. Returns every row and column, with ``text``
    deduplicated, and adds or overwrites ``n_words``, ``n_removed`` and ``removed`` (the maximal
    word ranges). Retained text keeps its whitespace, and a text with no words left becomes empty.

    A null text stays null and has no words. Rows with a null id are neither modified nor used as
    sources. Rows that share an id are processed independently and never matched to each other, and
    passages repeated only within one document are retained. Empty input returns an empty result.
    """
    span = struct("first_word", "end_word")
    matches = (
        find_repeats(docs, min_words)
        .groupBy(*_TEXT_KEY)
        .agg(collect_set(span).alias("matches"))
    )
    keyed_docs = docs.drop("removed").select(
        *_text_key_columns(), struct("*").alias("row")
    )
    joined = skew_join(keyed_docs, matches, _TEXT_KEY, "left").selectExpr(
        "row.*", "matches AS removed"
    )
    input_cols = [
        text_of(),
        isnull("text").alias("missing"),
        col("removed").alias("matches"),
    ]
    return with_batch_columns(
        joined,
        input_cols,
        partial(_remove_matches, _MatchLengths(min_words)),
        _REMOVAL_SCHEMA,
    )


@dataclass(frozen=True)
class _MatchLengths:
    """Lengths in words. Anchors exceed half a window, so consecutive anchors never leave a gap."""

    window: int

    @property
    def anchor(self) -> int:
        return self.window // 2 + 1

    @property
    def flank(self) -> int:
        """Maximum number of words a window can extend beyond its anchor."""
        return self.window - self.anchor


def _text_key_columns() -> list[Column]:
    return [col("doc_id").cast("long"), F.hash("text").alias("version")]


def _find_seeds(
    texts: DataFrame, lengths: _MatchLengths, scratch: ScratchSpace
) -> DataFrame:
    """Return each repeat of an anchor, with the text key and ``shift`` of its earliest occurrence.

    Most anchors occur once and are dropped after one shuffle. To avoid skew from frequent anchors,
    only an anchor's *representatives*, one per slice of texts, are sorted together. The remaining
    occurrences look up their source through a skew join.
    """
    schema = "doc_id long, version int, anchor long, at int, stands_for int"
    # Representatives depend on row order, so materialize them to stay stable across task retries.
    anchors = scratch.keep(map_slices(texts, partial(_winnow, lengths), schema))
    window_spec = (
        Window.partitionBy("anchor")
        .orderBy(*_POSITION_KEY)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    source_cols = {
        alias: first(name).over(window_spec)
        for alias, name in zip(_SOURCE_POSITION_KEY, _POSITION_KEY)
    }
    representatives = anchors.where("stands_for > 0").withColumns(source_cols)
    is_repeat = struct(*_POSITION_KEY) != struct(*_SOURCE_POSITION_KEY)
    has_slice_duplicates = col("stands_for") > 1
    repeated = scratch.keep(representatives.where(is_repeat | has_slice_duplicates))
    sources = (
        repeated.where(has_slice_duplicates)
        .select("anchor", *_SOURCE_POSITION_KEY)
        .distinct()
    )
    slice_duplicates = skew_join(anchors.where("stands_for = 0"), sources, ["anchor"])
    seeds = repeated.where(is_repeat).unionByName(slice_duplicates)
    return seeds.selectExpr(
        *_POSITION_KEY, "source_id", "source_version", "source_at - at AS shift"
    )


def _chain_seeds(seeds: DataFrame, lengths: _MatchLengths) -> DataFrame:
    """Merge contiguous seeds on each diagonal into chains with ``first`` and ``last`` positions."""
    diagonal_key = [*_TEXT_KEY, "source_id", "source_version", "shift"]
    window_spec = Window.partitionBy(*diagonal_key).orderBy("at")
    is_contiguous = col("at") - lag("at").over(window_spec) <= lengths.anchor
    return (
        seeds.withColumn("opening", when(is_contiguous, None).otherwise(col("at")))
        .withColumn("first", F.max("opening").over(window_spec))
        .groupBy(*diagonal_key, "first")
        .agg(F.max("at").alias("last"))
    )


def _extend_chain_ends(
    chains: DataFrame, texts: DataFrame, lengths: _MatchLengths, scratch: ScratchSpace
) -> DataFrame:
    """Extend each chain outwards by comparing the context of its end seeds with the source's.

    Comparing one flank is sufficient, because a longer match would contain another seed. Each end
    carries its chain's columns into the join with its text, so its context words are shuffled only
    for the join with the source context.
    """
    chain_ends = chains.withColumn(
        "at", explode(array_distinct(array("first", "last")))
    )
    chain_ends = chain_ends.withColumn("source_at", col("at") + col("shift"))
    sources = chain_ends.select(*_SOURCE_POSITION_KEY).distinct().toDF(*_POSITION_KEY)
    positions = chain_ends.unionByName(sources, allowMissingColumns=True)
    position_struct = struct("at", "first", "last", *_SOURCE_POSITION_KEY)
    positions_by_text = positions.groupBy(*_TEXT_KEY).agg(
        collect_list(position_struct).alias("places")
    )
    texts_with_positions = skew_join(texts, positions_by_text, _TEXT_KEY)
    contexts = scratch.keep(
        map_slices(
            texts_with_positions, partial(_extract_contexts, lengths), _CONTEXT_SCHEMA
        )
    )
    source_contexts = (
        contexts.where(isnull("source_id"))
        .select(*_POSITION_KEY, "words")
        .dropDuplicates(_POSITION_KEY)
    )
    end_contexts = contexts.where(isnotnull("source_id"))
    paired = skew_join(
        end_contexts,
        source_contexts.toDF(*_SOURCE_POSITION_KEY, "source_words"),
        _SOURCE_POSITION_KEY,
    )

    def count_leading_matches(mask: Column) -> Column:
        return array_position(array_append(mask, False), False).cast("int") - 1

    match_mask = zip_with(
        "words", "source_words", lambda a, b: coalesce(a == b, lit(False))
    )
    extended = paired.withColumn("equal", match_mask).withColumns(
        {
            "back": count_leading_matches(reverse(F.slice("equal", 1, lengths.flank))),
            "ahead": count_leading_matches(
                F.slice("equal", lengths.flank + 1, lengths.window)
            ),
        }
    )
    # An anchor hash collision produces an empty match, which every window overhangs.
    is_true_match = col("ahead") >= lengths.anchor
    first_word = least("first", col("at") - col("back"))
    end_word = greatest(col("last") + lengths.anchor, col("at") + col("ahead"))
    return extended.select(
        *_POSITION_KEY,
        "first",
        "source_id",
        "words",
        when(is_true_match, first_word).otherwise(col("at")).alias("first_word"),
        when(is_true_match, end_word).otherwise(col("at")).alias("end_word"),
    )


def _maximal_matches(chain_ends: DataFrame, lengths: _MatchLengths) -> DataFrame:
    return (
        chain_ends.where("source_id < doc_id AND first_word < end_word")
        .groupBy(*_TEXT_KEY, "source_id", "first")
        .agg(
            F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word")
        )
        .where(col("end_word") - col("first_word") >= lengths.window)
        .select(*_TEXT_KEY, "first_word", "end_word", "source_id")
    )


def _overhanging_matches(chain_ends: DataFrame, lengths: _MatchLengths) -> DataFrame:
    """Self-join, by content hash, windows that contain an end seed but extend beyond its match."""
    first_word = col("at") - lengths.flank + col("step")
    windows = (
        chain_ends.withColumn("step", explode(sequence(lit(0), lit(lengths.flank))))
        .where(~first_word.between(col("first_word"), col("end_word") - lengths.window))
        .where(isnotnull(get("words", "step")))
        .where(isnotnull(get("words", col("step") + lengths.window - 1)))
        .withColumn("words", F.slice("words", col("step") + 1, lengths.window))
        .select(
            *_TEXT_KEY,
            first_word.alias("first_word"),
            xxhash64("words").alias("forwards"),
            xxhash64(reverse("words")).alias("backwards"),
        )
    )
    join_keys = ["forwards", "backwards"]
    doc_id_ranges = windows.groupBy(*join_keys).agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("latest")
    )
    return (
        skew_join(windows, doc_id_ranges.where("source_id < latest"), join_keys)
        .where("source_id < doc_id")
        .select(
            *_TEXT_KEY, "first_word", col("first_word") + lengths.window, "source_id"
        )
    )


def _hash_windows(
    words: TokenizedTexts, lengths: _MatchLengths
) -> tuple[np.ndarray, np.ndarray, pd.Index]:
    """Return the anchor hash at each word, the window starts, and window keys scoped to each text."""
    anchor_hashes = rolling_hashes(words.hashes(), lengths.anchor)
    window_starts = words.run_starts(lengths.window)
    prefix_hashes = anchor_hashes[window_starts] + words.owners()[window_starts].astype(
        np.uint64
    )
    keys = (prefix_hashes ^ prefix_hashes >> np.uint64(29)) * HASH_BASE + anchor_hashes[
        window_starts + lengths.flank
    ]
    return anchor_hashes, window_starts, pd.Index(keys)


def _winnow(lengths: _MatchLengths, docs: pa.RecordBatch) -> list:
    """Select the minimum-hash anchor of each window, deduplicating windows within a text.

    For an anchor's first occurrence in the slice, ``stands_for`` is the anchor's occurrence count
    in that slice. For its other occurrences it is 0.
    """
    docs = docs.sort_by([(name, "ascending") for name in _TEXT_KEY])
    words = TokenizedTexts.of(docs["text"])
    anchor_hashes, window_starts, keys = _hash_windows(words, lengths)
    n_windows = max(len(anchor_hashes) - lengths.flank, 0)
    min_hashes = anchor_hashes[:n_windows].copy()
    min_offsets = np.zeros(n_windows, np.int32)
    for offset in range(1, lengths.flank + 1):
        candidates = anchor_hashes[offset : offset + n_windows]
        np.putmask(min_offsets, candidates < min_hashes, offset)
        np.minimum(min_hashes, candidates, out=min_hashes)
    window_starts = window_starts[~keys.duplicated()]
    anchor_starts = np.flatnonzero(
        np.bincount(window_starts + min_offsets[window_starts])
    )
    text_indices = words.owners()[anchor_starts]
    key_cols = {name: docs[name].to_numpy()[text_indices] for name in _TEXT_KEY}
    anchor_cols = {
        "anchor": anchor_hashes[anchor_starts].view(np.int64),
        "at": anchor_starts - words.bounds[text_indices],
    }
    anchors = pd.DataFrame(key_cols | anchor_cols).drop_duplicates()
    codes, _ = pd.factorize(anchors["anchor"])
    anchors["stands_for"] = np.where(
        anchors.duplicated("anchor"), 0, np.bincount(codes)[codes]
    )
    return [anchors[name].to_numpy() for name in anchors]


def _extract_contexts(lengths: _MatchLengths, docs: pa.RecordBatch) -> list:
    """Return each position with the word hashes of its anchor and flanks, null if out of bounds."""
    words = TokenizedTexts.of(docs["text"])
    text_indices = pc.list_parent_indices(docs["places"]).to_numpy()
    positions = docs["places"].flatten()
    word_indices = positions.field("at").to_numpy()[:, None] + np.arange(
        -lengths.flank, lengths.window
    )
    out_of_bounds = (word_indices < 0) | (
        word_indices >= words.counts()[text_indices, None]
    )
    hashes = (
        words.hashes()
        .view(np.int64)
        .take(word_indices + words.bounds[text_indices, None], mode="clip")
    )
    key_cols = [docs[name].take(text_indices) for name in _TEXT_KEY]
    return [
        *key_cols,
        *positions.flatten(),
        matrix_to_list_array(hashes, out_of_bounds),
    ]


def _remove_matches(lengths: _MatchLengths, docs: pa.RecordBatch) -> list:
    """Remove the matched windows, including their other occurrences in the same text."""
    words = TokenizedTexts.of(docs["text"])
    n_words = len(words.starts)
    matches = docs["matches"].flatten()
    match_counts = pc.list_value_length(docs["matches"]).fill_null(0).to_numpy()
    word_offsets = np.repeat(words.bounds[:-1], match_counts)
    starts, ends = (
        word_offsets + matches.field(name).to_numpy()
        for name in ("first_word", "end_word")
    )
    _, window_starts, keys = _hash_windows(words, lengths)
    is_matched = ranges_to_mask(n_words, starts, ends - lengths.window + 1)[
        window_starts
    ]
    duplicate_starts = window_starts[keys.isin(keys[is_matched])]
    is_removed = ranges_to_mask(
        n_words, duplicate_starts, duplicate_starts + lengths.window
    )

    texts = np.where(
        to_object_array(docs["missing"]), None, to_object_array(docs["text"])
    )
    removed_ranges = [[] for _ in texts]
    for row in np.flatnonzero(match_counts):
        starts, ends = mask_to_ranges(
            is_removed[words.bounds[row] : words.bounds[row + 1]]
        )
        removed_ranges[row] = list(zip(starts.tolist(), ends.tolist()))
        texts[row] = _join_retained_words(words, row, is_removed)
    removed_counts = np.bincount(words.owners()[is_removed], minlength=len(docs))
    return [texts, words.counts(), removed_counts, removed_ranges]


def _join_retained_words(
    words: TokenizedTexts, row: int, is_removed: np.ndarray
) -> str:
    """Concatenate the retained word ranges, separated by the whitespace that followed each."""
    first_word, end_word = words.bounds[row : row + 2]
    starts, ends = mask_to_ranges(~is_removed[first_word:end_word])
    byte_offsets = np.append(words.starts[first_word:end_word], words.offsets[row + 1])
    byte_offsets[0] = words.offsets[row]
    retained = b"".join(
        words.data[start:end]
        for start, end in zip(byte_offsets[starts], byte_offsets[ends])
    )
    return (retained.rstrip() if is_removed[end_word - 1] else retained).decode()
