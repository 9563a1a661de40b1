"""Cluster near-duplicate documents using MinHash LSH with banding.

Documents with identical shingle sets are deduplicated to one representative. Documents that share a
band fall into the same bucket, where each is compared only with the bucket leader, so a group of
near duplicates needs one comparison per member. Buckets that still span multiple components are
resolved exactly by prefix filtering on their members' rarest shingles. Every candidate pair is
filtered by signature first and then verified against the full shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from tableferry.llm.batches import text_of
from tableferry.llm.components import connected_components
from tableferry.llm.minhash import MinHash
from tableferry.operators.joins import skew_join
from tableferry.workspace import ScratchSpace, materialize, scratch_space

# Target number of documents per salted join key (shingle, tile) in cross-component comparisons.
_TILE_MEMBERS = 256


def cluster_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Label each row with the minimum ``doc_id`` in its connected component of similar documents.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``,
    which is true for the minimum id in each cluster.

    Texts that are null or have no words never match. Neither do rows with a null id, which get a
    null component and are kept. Rows that share an id are treated as one document with the matches
    of all their texts. Other columns are ignored, and empty input produces an empty result.
    """
    texts = docs.select(col("doc_id").cast("long"), text_of())
    with scratch_space(docs.sparkSession) as scratch:
        sketches = scratch.keep(method.sketches(texts))
        components = _find_components(texts, sketches, method, scratch)
        clusters = _with_component(sketches.select("doc_id", "n_shingles"), components)
        is_representative = col("doc_id").eqNullSafe(col("component"))
        return materialize(
            clusters.withColumn("kept", is_representative).withColumnRenamed(
                "component", "component_id"
            )
        )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Keep the row with the minimum id in each cluster, preserving all columns.

    If several rows share that id, keep a single row with the text that sorts first. All rows with a
    null id are kept.
    """
    kept_ids = cluster_near_duplicates(docs, method).filter("kept").select("doc_id")
    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    row_num = row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    # Spark also applies this limit before the shuffle, and the join reuses the partitioning.
    deduped = (
        rows.filter(isnotnull("doc_id"))
        .withColumn("place", row_num)
        .filter("place = 1")
    )
    representatives = deduped.join(kept_ids.distinct(), "doc_id", "left_semi")
    return representatives.select("row.*").union(docs.filter(isnull("doc_id")))


@dataclass(frozen=True)
class _Verifier:
    """Verify LSH candidate pairs against their signatures and full shingle sets."""

    method: MinHash
    signatures: DataFrame
    sets: DataFrame

    def links(self, candidates: DataFrame) -> DataFrame:
        """Return the ``(one, other)`` candidate pairs that meet the similarity threshold."""
        pairs = candidates.select("one", "other").distinct()
        for features, is_similar in (
            (self.signatures, self.method.signatures_agree),
            (self.sets, self.method.sets_agree),
        ):
            for side in ("one", "other"):
                pairs = skew_join(pairs, features.toDF(side, f"{side}_value"), [side])
            pairs = pairs.filter(is_similar(col("one_value"), col("other_value")))
            pairs = pairs.select("one", "other")
        return pairs


def _find_components(
    texts: DataFrame, sketches: DataFrame, method: MinHash, scratch: ScratchSpace
) -> DataFrame:
    eligible = sketches.filter(isnotnull("doc_id") & (col("n_shingles") > 0))
    first_doc = F.min(struct("doc_id", "signature")).alias("first")
    deduped = scratch.keep(
        eligible.groupBy("digest").agg(first_doc).select("digest", "first.*")
    )
    canonical_ids = deduped.select("digest", col("doc_id").alias("other"))
    exact_matches = skew_join(
        eligible.selectExpr("digest", "doc_id AS one"), canonical_ids, ["digest"]
    )

    members = _bucket_members(deduped, method, scratch)
    candidates = skew_join(texts, members.select("doc_id"), ["doc_id"], "left_semi")
    sets = scratch.keep(
        method.sets(candidates).dropDuplicates(["doc_id", "digest"]).drop("digest")
    )
    verifier = _Verifier(method, deduped.select("doc_id", "signature"), sets)

    non_leaders = members.filter("doc_id != leader")
    edges = verifier.links(non_leaders.selectExpr("doc_id AS one", "leader AS other"))
    edges = scratch.keep(
        edges.union(exact_matches.select("one", "other").filter("one != other"))
    )
    components = connected_components(edges, scratch)

    candidate_shingles = _find_candidate_shingles(
        _with_component(non_leaders, components), verifier, scratch
    )
    new_edges = verifier.links(_pairs_across_components(candidate_shingles))
    new_edges, (new_count,) = scratch.measure(new_edges, count("*"))
    return (
        connected_components(new_edges.union(components), scratch)
        if new_count
        else components
    )


def _bucket_members(
    sketches: DataFrame, method: MinHash, scratch: ScratchSpace
) -> DataFrame:
    """Return ``(bucket, doc_id, leader)`` for buckets with more than one document.

    The leader is the member with the largest total size of shared buckets across its bands. Among
    edited copies, that is the text closest to the original, which most of the others are similar to.
    """
    bucket = explode(method.buckets(col("signature"))).alias("bucket")
    banded = sketches.select("doc_id", bucket)
    shared_buckets = banded.groupBy("bucket").count().filter("count > 1")
    total_bucket_size = (
        F.sum("count").over(Window.partitionBy("doc_id")).alias("company")
    )
    members = skew_join(banded, shared_buckets, ["bucket"])
    members = scratch.keep(members.select("bucket", "doc_id", total_bucket_size))
    leader = F.min(struct(-col("company"), "doc_id"))["doc_id"].alias("leader")
    leaders = members.groupBy("bucket").agg(leader)
    return scratch.keep(skew_join(members.drop("company"), leaders, ["bucket"]))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = skew_join(
        df, components.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _filter_cross_component_keys(
    df: DataFrame, key: str, *agg_exprs: Column
) -> DataFrame:
    """Keep rows whose key occurs in multiple components, and add the per-key aggregates."""
    spans_components = (F.min("component") != F.max("component")).alias("mixed")
    keys = (
        df.groupBy(key).agg(spans_components, *agg_exprs).filter("mixed").drop("mixed")
    )
    return skew_join(df, keys, [key])


def _find_candidate_shingles(
    non_leaders: DataFrame, verifier: _Verifier, scratch: ScratchSpace
) -> DataFrame:
    """Return each ``shingle`` that could produce a new edge for members of unresolved buckets.

    Documents in different components can only share shingles that occur in multiple components.
    Counting from their rarest shared shingle, each has a known number remaining, which gives the
    upper bound ``largest`` on the other's ``size`` (Xiao et al., 2008). This prefix filter removes
    boilerplate and text common to a group of copies from the join keys.
    """
    unresolved = _filter_cross_component_keys(non_leaders, "bucket").select(
        "doc_id", "component"
    )
    docs = skew_join(verifier.sets, scratch.keep(unresolved.distinct()), ["doc_id"])
    shingles = docs.withColumn("size", size("shingles").cast("long")).select(
        "doc_id", "component", "size", explode("shingles").alias("shingle")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "shingle")
    prefixes = scratch.keep(
        _filter_cross_component_keys(shingles, "shingle", count("*").alias("holders"))
        .withColumn("left", row_number().over(frequency_window).cast("long"))
        .filter(col("left") * 100 >= col("size") * verifier.method.min_percent)
        .withColumn(
            "largest", verifier.method.largest_partner(col("size"), col("left"))
        )
        .drop("holders", "left")
    )
    candidates = _filter_cross_component_keys(
        prefixes, "shingle", F.min("size").alias("smallest")
    )
    return scratch.keep(candidates.filter("largest >= smallest").drop("smallest"))


def _pairs_across_components(candidate_shingles: DataFrame) -> DataFrame:
    """Pair documents in different components that share a shingle and satisfy the size bounds.

    For each shingle, only documents outside its largest component are on the left side of the join.
    Frequent shingles are salted into tiles to distribute their comparisons across tasks.
    """
    shingle_stats = (
        candidate_shingles.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(struct("count", "component"))["component"].alias("main"),
            ceil(F.sum("count") / _TILE_MEMBERS).alias("tiles"),
        )
    )
    joined = skew_join(candidate_shingles, shingle_stats, ["shingle"])
    in_main_component = col("component") == col("main")
    member = struct(
        "doc_id", "component", "size", "largest", in_main_component.alias("inside")
    )
    all_salts = explode(sequence(lit(0), col("tiles") - 1)).alias("tile")
    salt = pmod(xxhash64("doc_id"), "tiles").alias("tile")
    replicated = joined.filter(~in_main_component).select(
        "shingle", all_salts, member.alias("a")
    )
    salted = joined.select("shingle", salt, member.alias("b"))
    return (
        skew_join(replicated, salted, ["shingle", "tile"])
        .filter("b.inside OR a.component < b.component")
        .filter("a.size <= b.largest AND b.size <= a.largest")
        .selectExpr(
            "least(a.doc_id, b.doc_id) AS one", "greatest(a.doc_id, b.doc_id) AS other"
        )
    )
