"""Synthetic texts and tables for the corpus tests."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÉCOLE école x 😀",
    "a\0b c",
    "x" * 70_000,
]


def random_words(seed: int, count: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with those an operator uses internally."""
    return df.withColumns({name: lit(f"own {name}") for name in names})


def write_corpus(folder, empty: bool) -> None:
    passage = " ".join(random_words(1, 60))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        passage,
        passage.upper(),
        f"é {passage}\n\tend",
        "go " * 40,
    ]
    ids = [3 * i - 7 for i in range(len(texts))]
    nan, infinity = float("nan"), float("inf")
    vectors = [[1, 0], [1, 0], [0, 0], [-0.3, 2], None]
    vectors += [[nan, 1], [None, 1], [infinity, 1], [0.5], []]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": [None if i % 2 else "en" for i in range(len(texts))],
            "source": [None if i % 3 else "web" for i in range(len(texts))],
            "n_chars": [text and len(text) or None for text in texts],
        },
        "labels": {"doc_id": [*ids[:4], 999], "toxic": [0, 1, None, 0, 1]},
        "benchmark": {
            "item_id": [1, 2, 9, 10, 11],
            "text": [None, "?!", "Go, GO!", "go go go", "ÉCOLE"],
        },
        "pages": {
            "page_id": [1, 2, 3],
            "url": [None, "", "https://example.org/"],
            "html": [None, "", "<article><p>Tom &amp; Jerry 😀</p></article>"],
        },
        "embeddings": {
            "vec_id": [10 * i - 20 for i in range(len(vectors))],
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        },
    }
    for name, columns in tables.items():
        table = pa.table(columns)
        pq.write_table(
            table.slice(0, 0) if empty else table, folder / f"{name}.parquet"
        )
