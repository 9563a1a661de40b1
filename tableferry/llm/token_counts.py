"""Incrementally maintain token totals by source, language and tokenizer version.

A ledger stores signed per-document entries and their aggregated totals. Each batch converts its
inserts, updates and deletes into new entries and adds them to the previous totals, so no text is
counted twice. A batch's files become visible only once a small manifest references them.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from pathlib import Path

import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    exists,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    pandas_udf,
    regexp_count,
    struct,
)

from tableferry.llm.batches import text_of
from tableferry.llm.words import NON_SPACE
from tableferry.operators.joins import latest_per_key, skew_join
from tableferry.session import small_frame
from tableferry.storage import StoragePath
from tableferry.workspace import scratch_space

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
BYTE_BPE_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's splitter overflows its stack on a run of about a million characters of the same class.
_SAFE_CHARACTERS = 200_000

_GROUP_KEY = ["source", "lang", "tokenizer"]
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs long, n_tokens long"
)
_ENTRY_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"


@dataclass(frozen=True)
class Tokenizer:
    """A token counter for a text column. Counts can only be summed within one ``version``."""

    version: str
    count: Callable[[Column], Column]


def word_tokenizer() -> Tokenizer:
    """Return a tokenizer that counts words separated by ASCII whitespace."""
    return Tokenizer("words", lambda text: regexp_count(text, lit(f"{NON_SPACE}+")))


def byte_bpe_tokenizer(
    rank_file: str | Path, split_pattern: str = BYTE_BPE_SPLIT
) -> Tokenizer:
    """Build a tokenizer from a tiktoken rank file, versioned by file content and split pattern."""
    content = Path(rank_file).read_bytes()
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding, merge_only_encoding = (
        tiktoken.Encoding(
            "counting", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        for pattern in (split_pattern, r"[\s\S]+")
    )

    def count_bpe_tokens(text: str) -> int:
        if len(text) <= _SAFE_CHARACTERS:
            return len(encoding.encode_ordinary(text))
        return sum(
            len(merge_only_encoding.encode_ordinary(match[0]))
            for match in regex.finditer(split_pattern, text)
        )

    digest = hashlib.sha256(content + split_pattern.encode()).hexdigest()[:12]
    count_udf = pandas_udf(lambda texts: texts.map(count_bpe_tokens), "long")
    return Tokenizer(f"{Path(rank_file).stem}@{digest}", count_udf)


def count_tokens(docs: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
    """Return ``doc_id, source, lang, tokenizer, n_tokens`` for each input row and tokenizer.

    Null and empty texts have 0 tokens. Other columns are ignored.
    """
    counts = [
        struct(
            lit(tokenizer.version).alias("tokenizer"),
            tokenizer.count(col("text")).cast("long").alias("n_tokens"),
        )
        for tokenizer in tokenizers
    ]
    texts = docs.select("doc_id", "source", "lang", text_of())
    return texts.select("doc_id", "source", "lang", inline(array(*counts)))


@dataclass(frozen=True)
class _Manifest:
    """The ledger state after a commit. Paths are relative to the ledger folder."""

    number: int = 0
    batch_ids: Sequence[str] = ()
    entries: Sequence[str] = ()
    totals: Sequence[str] = ()


class TokenLedger:
    """Token totals stored in a folder accessible to all executors. Requires atomic renames."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = StoragePath.at(spark, folder)

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` by ``source``, ``lang`` and ``tokenizer``.

        A null source or language forms its own group. Groups with no documents are omitted.
        """
        return self._read(self._latest().totals, _TOTALS_SCHEMA)

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch idempotently. Return True if applied, or False if its id is already committed.

        Each row of ``counts``, as returned by ``count_tokens``, upserts a document's count, source
        and language for one tokenizer. Each ``doc_id`` in ``deleted`` is deleted for all
        tokenizers, even if it also appears in ``counts``. Deleting an unknown id is a no-op.

        Rows are deduplicated by id and tokenizer, keeping the highest token count. Rows with a null
        id can't be deduplicated or updated, so each is an insert. A null count is treated as 0, and
        an empty batch is recorded without changing the totals. An interrupted commit leaves the
        totals unchanged, and one that loses to a concurrent writer raises; both are safe to retry.
        """
        manifest = self._latest()
        if batch_id in manifest.batch_ids:
            return False
        empty_df = self._read([], _ENTRY_SCHEMA)
        deleted_ids = (
            (empty_df if deleted is None else deleted)
            .select("doc_id")
            .dropna()
            .distinct()
        )
        upserts = empty_df if counts is None else counts.withColumn("n_docs", lit(1))
        existing = self._read(manifest.entries, _ENTRY_SCHEMA)
        with scratch_space(self._spark) as scratch:
            upserts = scratch.keep(upserts.to(empty_df.schema).fillna({"n_tokens": 0}))
            entries_path = self._write(_compute_deltas(upserts, deleted_ids, existing))
        deltas = self._read([entries_path], _ENTRY_SCHEMA).drop("doc_id")
        totals_path = self._write(
            _sum_deltas(
                self._read(manifest.totals, _TOTALS_SCHEMA).union(deltas), _GROUP_KEY
            )
        )
        batch_ids = [*manifest.batch_ids, batch_id]
        self._publish(
            _Manifest(
                manifest.number + 1,
                batch_ids,
                [*manifest.entries, entries_path],
                [totals_path],
            )
        )
        return True

    def compact(self) -> None:
        """Compact the entries to one per document and tokenizer, so that commits read less data."""
        manifest = self._latest()
        entries_path = self._write(
            _sum_deltas(
                self._read(manifest.entries, _ENTRY_SCHEMA), ["doc_id", *_GROUP_KEY]
            )
        )
        self._publish(
            replace(manifest, number=manifest.number + 1, entries=[entries_path])
        )

    def _latest(self) -> _Manifest:
        commits_dir = self._folder / "commits"
        names = [name for name in commits_dir.names() if name.isdigit()]
        return (
            _Manifest(**json.loads((commits_dir / max(names)).read_text()))
            if names
            else _Manifest()
        )

    def _publish(self, manifest: _Manifest) -> None:
        (self._folder / "commits" / f"{manifest.number:012d}").write_text(
            json.dumps(asdict(manifest))
        )

    def _write(self, df: DataFrame) -> str:
        relative_path = f"data/{uuid.uuid4().hex}"
        df.write.parquet(str(self._folder / relative_path))
        return relative_path

    def _read(self, relative_paths: Sequence[str], schema: str) -> DataFrame:
        if not relative_paths:
            return small_frame(self._spark, [], schema)
        paths = [str(self._folder / relative_path) for relative_path in relative_paths]
        return self._spark.read.schema(schema).parquet(*paths)


def _compute_deltas(
    upserts: DataFrame, deleted_ids: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return the batch's counts minus the existing entries that it updates or deletes."""
    key = ["doc_id", "tokenizer"]
    deduplicated = latest_per_key(upserts.where(isnotnull("doc_id")), key, ["n_tokens"])
    additions = deduplicated.join(deleted_ids, "doc_id", "left_anti").union(
        upserts.where(isnull("doc_id"))
    )
    changed_keys = deduplicated.select(
        "doc_id", array("tokenizer").alias("only")
    ).unionByName(deleted_ids, allowMissingColumns=True)
    changes_by_doc = changed_keys.groupBy("doc_id").agg(
        bool_or(isnull("only")).alias("deleted"),
        flatten(collect_list("only")).alias("revised"),
    )
    is_updated = exists("revised", lambda version: version.eqNullSafe(col("tokenizer")))
    retractions = skew_join(existing, changes_by_doc, ["doc_id"]).where(
        col("deleted") | is_updated
    )
    retractions = retractions.select(
        "doc_id", *_GROUP_KEY, -col("n_docs"), -col("n_tokens")
    )
    return _sum_deltas(additions.union(retractions), ["doc_id", *_GROUP_KEY])


def _sum_deltas(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_docs", "n_tokens"))
    return entries.groupBy(*keys).agg(*sums).where("n_docs != 0 OR n_tokens != 0")
