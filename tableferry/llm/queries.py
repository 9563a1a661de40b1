"""Queries that run the corpus operators, each taking a Spark session and a data directory.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and
``embeddings``. Where a query is expressible in SQL, ``sql/<query>.sql`` has the DuckDB equivalent.
"""

from __future__ import annotations

import os
from importlib import resources
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    crc32,
    floor,
    length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from tableferry.errors import ConfigError
from tableferry.llm.batches import text_of
from tableferry.llm.decontamination import find_contamination
from tableferry.llm.html import fit_extractor
from tableferry.llm.language_model import score_documents
from tableferry.llm.minhash import MinHash
from tableferry.llm.near_duplicates import cluster_near_duplicates
from tableferry.llm.pieces import PieceCodec
from tableferry.llm.search import build_index
from tableferry.llm.substrings import remove_repeats
from tableferry.llm.toxicity import ToxicityModel, fit_toxicity
from tableferry.sources.tables import ParquetFolder

PIECE_MODEL = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return ParquetFolder(data_dir).table(spark, name)


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a vocabulary in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ConfigError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(tokenizer_dir, name)


def result_sql(name: str) -> str:
    """Load a query's reference SQL, which reads from views named after the tables."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def held_out(num_folds: int) -> Column:
    """Flag the one in ``num_folds`` documents held out from training for evaluation."""
    return crc32(col("doc_id").cast("string")) % num_folds == 1


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on two thirds of the labels."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out(3))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 80% of the corpus."""
    scores = score_documents(
        read_table(spark, data_dir, "documents"), training=~held_out(5)
    )
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
    return scores.select("doc_id", held_out(5).alias("held_out"), *metric_cols)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and an 80% similarity threshold."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, MinHash(shingle_words=4, min_percent=80))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page, removing boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    texts = fit_extractor(pages).extract(pages)
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    codec = PieceCodec(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    encoded = codec.encode(read_table(spark, data_dir, "documents"), verify=True)
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams seen in an earlier document, and return counts and a text hash."""
    deduped = remove_repeats(read_table(spark, data_dir, "documents"), min_words=13)
    clean_text = trim(
        regexp_replace(text_of(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2(clean_text, 256).alias("kept_sha256")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 matches for every twentieth embedding, quantised to steps of 1/64."""

    def quantise(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < float("inf"), floor(64 * value))

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantise).alias("vector")
    )
    return build_index(vectors).search(vectors.filter(col("vec_id") % 20 == 0), k=20)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the passages that contribute to it."""
    scored = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out(3).alias("held_out"), "score", predicted, "passages"
    )
