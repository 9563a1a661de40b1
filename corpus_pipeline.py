"""From raw documents to token ids: drop toxic texts, duplicates and benchmark leaks, then encode.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Every stage except the last preserves its input columns, regardless of their names. Empty and null
texts pass through all stages and produce no tokens; an empty table produces an empty result.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tableferry.llm import queries
from tableferry.llm.decontamination import drop_contaminated
from tableferry.llm.minhash import MinHash
from tableferry.llm.near_duplicates import drop_near_duplicates
from tableferry.llm.pieces import PieceCodec
from tableferry.llm.substrings import remove_repeats
from tableferry.workspace import materialize, scratch_space


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a model on the labels in ``sf_dir`` and drop toxic rows, scoring each independently."""
    return queries.train_toxicity_model(spark, sf_dir).drop_toxic(
        docs, queries.TOXICITY_THRESHOLD
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate group. Rows with a null id are all kept."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, min_percent=80))


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans that also occur in a document with a lower id.

    Documents that lose all their words are dropped. ``n_chars``, if present, is recomputed for
    modified texts. Duplicate rows are trimmed identically, and rows with a null id are unchanged.
    """
    deduped_df = remove_repeats(
        docs.select("doc_id", "text", struct("*").alias("row")), min_words=50
    )
    trimmed_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        trimmed_row = trimmed_row.withField("n_chars", length)
    is_unchanged = col("n_removed") == 0
    remaining_df = deduped_df.filter(is_unchanged | (col("n_removed") < col("n_words")))
    row = when(is_unchanged, col("row")).otherwise(trimmed_row)
    return remaining_df.withColumn("row", row).select("row.*")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing ten consecutive words of a benchmark item, or a whole shorter item."""
    return drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, replacing any existing columns with those names."""
    return PieceCodec(queries.tokenizer_file(queries.PIECE_MODEL)).encode(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_space(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", "false"
    )
    run_pipeline(builder.getOrCreate(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
