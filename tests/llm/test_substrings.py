"""Check seed-and-extend deduplication against a brute-force index of all sliding windows."""

import random

import pytest

from tableferry.llm.substrings import find_repeats, remove_repeats
from tableferry.workspace import ScratchSpace
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, settings, shuffle_stats


def deduplicate_by_brute_force(rows, length):
    def iter_windows(words):
        return enumerate(zip(*(words[offset:] for offset in range(length))))

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, window in iter_windows(words_of(text)):
            first_doc_ids.setdefault(window, doc_id)
    for doc_id, text in rows:
        words = words_of(text)
        starts = [
            pos
            for pos, window in iter_windows(words)
            if doc_id is not None and first_doc_ids[window] < doc_id
        ]
        removed_positions = {pos + offset for pos in starts for offset in range(length)}
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), remaining_words


def spliced_corpus(length, vocabulary):
    """Build texts from random-length slices of each other so anchors recur in different contexts."""
    rng = random.Random(length)
    texts = [
        random_words(0, 4 * length, vocabulary),
        ["ha"] * 3 * length,
        ["a", "b", "c"] * length,
    ]
    for seed in range(150):
        words = []
        for _ in range(rng.randint(1, 5)):
            source = rng.choice([*texts, words or texts[0]])
            start = rng.randrange(len(source))
            words += source[start : start + rng.randint(1, 3 * length)]
            words += random_words(rng.random(), rng.choice([0, 1, length]), vocabulary)
        texts.append(words)
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rows = list(zip(rng.sample(range(-200, 200), len(texts)), texts))
    return [*rows, rows[20], rows[21], (rows[22][0], texts[30]), (None, texts[0])]


@pytest.mark.parametrize(
    ("length", "vocabulary"), [(1, 900), (6, 4), (13, 2), (50, 5000)]
)
def test_remove_repeats_matches_brute_force(documents, length, vocabulary):
    rows = spliced_corpus(length, vocabulary)
    deduplicated = remove_repeats(documents(rows), length).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words_of(row.text))
        for row in deduplicated
    ]
    assert_same_rows(actual, list(deduplicate_by_brute_force(rows, length)))


def test_match_is_extended_to_full_length(documents):
    passage = random_words(1, 137)
    rows = [
        (1, " ".join(random_words(2, 30) + passage)),
        (2, " ".join(["new", *passage, "words"])),
    ]
    matches_df = find_repeats(documents(rows), 13).drop("version")
    assert_same_rows(matches_df, [(2, 1, 138, 1)])


def test_remove_repeats_preserves_whitespace_and_other_columns(documents):
    rows = [
        (1, "a b c"),
        (2, " é\n\na b  c\tx\ny\n"),
        (3, "x a b c\n"),
        (4, "a b c"),
        (5, None),
    ]
    docs_df = with_conflicting_columns(
        documents(rows), "row", "version", "matches", "removed", "n_words"
    )
    result_df = remove_repeats(docs_df, 3)
    assert_same_rows(
        result_df.select("doc_id", "text", "removed"),
        [
            (1, "a b c", []),
            (2, " é\n\nx\ny\n", [(1, 4)]),
            (3, "x", [(1, 4)]),
            (4, "", [(0, 3)]),
        ]
        + [(5, None, [])],
    )
    passthrough = result_df.select("row", "version", "matches").first()
    assert passthrough == ("own row", "own version", "own matches")


@pytest.fixture
def steps(spark, monkeypatch):
    """Record each materialized step's row count and shuffle stats, with auto-broadcast disabled."""
    step_stats, original_keep = [], ScratchSpace.keep

    def spy_keep(scratch, df):
        step_stats.append((df.count(), shuffle_stats(df)))
        return original_keep(scratch, df)

    monkeypatch.setattr(ScratchSpace, "keep", spy_keep)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield step_stats


def shuffle_counts_for_columns(steps, *columns):
    return [
        row_count
        for _, shuffles in steps
        for names, row_count in shuffles
        if names & set(columns)
    ]


def test_unique_anchors_are_shuffled_once(documents, steps):
    rows = [
        (doc_id, " ".join(random_words(doc_id, 500) + random_words(-1.5, 20)))
        for doc_id in range(30)
    ]
    assert find_repeats(documents(rows), 13).select("doc_id").distinct().count() == 29
    (anchor_count, _), *_ = steps
    assert sum(shuffle_counts_for_columns(steps, "anchor")) < 1.1 * anchor_count


def test_frequent_anchor_is_sorted_once_per_slice(documents, steps):
    rows = [(doc_id, " ".join(random_words(1, 13))) for doc_id in range(300)]
    matches_df = find_repeats(documents(rows), 13).drop("version")
    assert_same_rows(matches_df, [(doc_id, 0, 13, 0) for doc_id in range(1, 300)])
    assert shuffle_counts_for_columns(steps, "anchor")[0] == 3


def test_words_around_match_boundary_are_shuffled_once(documents, steps):
    rows = [(doc_id, " ".join(random_words(1, 13))) for doc_id in range(100)]
    assert find_repeats(documents(rows), 13).count() == 99
    assert sum(shuffle_counts_for_columns(steps, "words", "source_words")) < 1.1 * len(
        rows
    )


def test_duplicate_source_rows_do_not_duplicate_matches(documents):
    passage = " ".join(random_words(1, 13))
    rows = [(1, passage)] * 40 + [(2, passage), (None, passage), (3, None)]
    assert_same_rows(find_repeats(documents(rows), 13).drop("version"), [(2, 0, 13, 1)])


@pytest.mark.parametrize("tasks", [1, 7])
def test_edge_case_results_are_independent_of_partitioning(documents, tasks):
    passage, other_passage = (" ".join(random_words(seed, 20)) for seed in (1, 2))
    rows = [
        (9, f"x {passage} y {other_passage}"),
        (4, f"{passage} z"),
        (4, f"z {passage}"),
        (6, passage),
    ]
    rows = 3 * [
        *rows,
        (None, other_passage),
        (None, None),
        (1, None),
        (2, ""),
        (3, "too short"),
    ]
    deduplicated = remove_repeats(documents(rows).repartition(tasks), 13).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words_of(row.text))
        for row in deduplicated
    ]
    assert_same_rows(actual, list(deduplicate_by_brute_force(rows, 13)))
