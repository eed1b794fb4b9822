"""Cluster and remove exact and near-duplicate documents.

Two documents are linked if their texts are identical, or if the weighted Jaccard similarity of their word
shingles reaches the threshold. A cluster (``class_id``) is a connected component of the resulting graph.

Identical texts are deduplicated first. The remaining texts get DartMinHash signatures and are grouped into
LSH buckets by band. Buckets are neither capped nor expanded into all pairs: members are compared with the
bucket's leader (its smallest id), which resolves most buckets. Where members end up in different clusters,
an exact prefix filter finds the links between those clusters. Every link is verified on the full texts.
Joins on a text, bucket or shingle are salted, as one group of duplicates may make up much of the corpus.

Rows that share an id are one document, linked through any of their texts. Rows with a null id belong to
no cluster. Null text is treated as empty, and a text without words is linked only to identical texts.
Texts are never truncated. Empty input yields an empty result, and other columns do not affect clustering.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsift.llm.expressions import text_or_empty
from claimsift.llm.frames import (
    salted_join,
    screen_by_id,
    stored_step,
    temp_column_name,
)
from claimsift.llm.shingles import band_keys, explode_shingles, similarity
from claimsift.operators.graph import connected_components
from claimsift.sources.scratch import materialize

# Prevents floating-point rounding from excluding a pair that is exactly at the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings. With the defaults, LSH misses three in a million pairs exactly at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows_per_band) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and all sizes at least 1"
            )


def find_duplicate_clusters(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, class_id)`` for every distinct id, where ``class_id`` is the smallest id in the cluster."""
    clusters = (
        docs.select("doc_id")
        .distinct()
        .join(_linked_documents(docs, likeness), "doc_id", "left")
    )
    return clusters.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row of each cluster, ordered by id and then text, plus all rows with a null id."""
    temp_col_name = temp_column_name()
    duplicate_ids = (
        _linked_documents(docs, likeness).filter("doc_id != class_id").select("doc_id")
    )
    candidate_docs, other_docs = screen_by_id(docs, duplicate_ids)
    retained_docs = candidate_docs.join(
        duplicate_ids.toDF(temp_col_name),
        F.col("doc_id") == F.col(temp_col_name),
        "left_anti",
    ).union(other_docs)
    num_ids, num_distinct_ids = docs.agg(
        F.count("doc_id"), F.count_distinct("doc_id")
    ).first()
    if num_ids == num_distinct_ids:
        return retained_docs
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("text", F.to_json(F.struct("*")))
    )
    deduplicated_docs = (
        retained_docs.filter("doc_id IS NOT NULL")
        .withColumn(temp_col_name, row_number)
        .filter(F.col(temp_col_name) == 1)
        .drop(temp_col_name)
    )
    return deduplicated_docs.unionByName(docs.filter("doc_id IS NULL"))


@stored_step
def _linked_documents(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return ``(doc_id, class_id)`` for documents with at least one link."""
    docs = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", text_or_empty().alias("text")
    )
    digest = F.unhex(F.md5("text"))
    bands = band_keys(
        "text", likeness.shingle_words, likeness.bands, likeness.rows_per_band
    )
    signatures = materialize(
        docs.select("doc_id", digest.alias("digest"), bands.alias("bands")),
        "signatures",
    )
    canonical_docs = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")
    )
    canonical_docs = materialize(canonical_docs, "originals")
    canonical_ids = canonical_docs.selectExpr("digest", "doc_id AS original")
    exact_links = salted_join(signatures, canonical_ids, ["digest"], "doc_id").select(
        "doc_id", "original"
    )

    bucket_members = _get_bucket_members(canonical_docs)
    candidate_keys = canonical_docs.select("doc_id", "digest").join(
        bucket_members.select("doc_id").distinct(), "doc_id"
    )
    candidate_docs, _ = screen_by_id(docs, bucket_members)
    texts = candidate_docs.withColumn("digest", digest).join(
        candidate_keys, ["doc_id", "digest"], "left_semi"
    )
    texts = materialize(texts.distinct().drop("digest"), "texts")

    non_leaders = bucket_members.filter("doc_id != leader")
    initial_clusters = _cluster_links(
        _verify_pairs(
            non_leaders.selectExpr("leader AS one", "doc_id AS other"), texts, likeness
        )
    )
    unresolved_texts = texts.join(
        _find_docs_in_mixed_buckets(non_leaders, initial_clusters), "doc_id"
    )
    cross_cluster_links = _verify_pairs(
        _find_cross_cluster_candidates(unresolved_texts, likeness), texts, likeness
    )
    return _cluster_links(
        initial_clusters.toDF("one", "other")
        .union(cross_cluster_links)
        .union(exact_links)
    )


def _get_bucket_members(canonical_docs: DataFrame) -> DataFrame:
    """Return ``(bucket, doc_id, leader)`` for LSH buckets with more than one document."""
    doc_buckets = canonical_docs.select("doc_id", F.explode("bands").alias("bucket"))
    buckets = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    shared_buckets = materialize(
        buckets.filter("leader < last").drop("last"), "buckets"
    )
    return materialize(
        salted_join(
            doc_buckets, shared_buckets, ["bucket"], "doc_id", keys_from=doc_buckets
        ),
        "members",
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    pairs = materialize(pairs.distinct(), "pairs")
    with_other_text = salted_join(
        pairs, texts.toDF("other", "other_text"), ["other"], "one"
    )
    with_both_texts = salted_join(
        with_other_text, texts.toDF("one", "text"), ["one"], "other", keys_from=pairs
    )
    is_similar = (
        similarity("text", "other_text", likeness.shingle_words) >= likeness.threshold
    )
    return with_both_texts.filter(is_similar).select("one", "other")


def _cluster_links(links: DataFrame) -> DataFrame:
    return connected_components(links).toDF("doc_id", "class_id")


def _find_docs_in_mixed_buckets(
    non_leaders: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return ``(doc_id, class_id)`` for documents that share a bucket with a document from another cluster."""
    assignments = non_leaders.join(clusters, "doc_id", "left").withColumn(
        "class_id", F.coalesce("class_id", "doc_id")
    )
    mixed_buckets = (
        assignments.groupBy("bucket")
        .agg(F.expr("min(class_id) < max(class_id) AS mixed"))
        .filter("mixed")
    )
    mixed_members = salted_join(
        assignments,
        materialize(mixed_buckets, "mixed"),
        ["bucket"],
        "doc_id",
        "left_semi",
        keys_from=non_leaders,
    )
    return mixed_members.select("doc_id", "class_id").distinct()


def _find_cross_cluster_candidates(
    texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Find a superset of the similar cross-cluster pairs by prefix and positional filtering (Xiao et al., 2008).

    With shingles sorted by ascending document frequency, two similar texts must share a shingle at which
    both have enough remaining weight to reach the threshold. Texts that share only boilerplate never do.
    Each text is first checked against a summary of every other cluster, so a large cluster is never self-joined.
    """
    threshold = likeness.threshold - _EPSILON
    overlap_ratio = threshold / (1 + threshold)
    prefixes = materialize(
        _group_shared_shingles(texts, likeness).filter(f"rest >= {threshold} * size"),
        "prefixes",
    )
    # The smaller text of a pair must share a larger fraction of its shingles, so a shorter prefix is enough.
    prefix_index = prefixes.filter(f"rest >= {2 * overlap_ratio} * size").selectExpr(
        "piece",
        "class_id AS other_class",
        "doc_id AS other",
        "size AS other_size",
        "rest AS other_rest",
    )
    cluster_summaries = prefix_index.groupBy("piece", "other_class").agg(
        F.min("other_size").alias("other_size"), F.max("other_rest").alias("other_rest")
    )
    positional_filter = f"other_size <= size AND least(rest, other_rest) >= {overlap_ratio} * (size + other_size)"
    candidate_prefixes = (
        salted_join(
            prefixes, materialize(cluster_summaries, "summaries"), ["piece"], "doc_id"
        )
        .filter(f"class_id != other_class AND {positional_filter}")
        .drop("other_size", "other_rest")
        .hint("rebalance")
    )
    return (
        salted_join(
            candidate_prefixes, prefix_index, ["piece", "other_class"], "doc_id"
        )
        .filter(positional_filter)
        .selectExpr("least(doc_id, other) AS one", "greatest(doc_id, other) AS other")
    )


def _group_shared_shingles(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Group shingles that occur in exactly the same texts, returning ``(doc_id, class_id, size, piece, rest)``.

    ``piece`` identifies the group, and ``rest`` is the cumulative weight of that group and all more frequent ones.
    Groups confined to one cluster are dropped because they cannot add new links.
    """
    occurrences = explode_shingles(
        texts.withColumn("version", F.xxhash64("text")), likeness.shingle_words
    )
    occurrences = materialize(occurrences, "occurrences")
    shingle_stats = occurrences.groupBy("key").agg(
        F.count("*").alias("holders"),
        F.bit_xor("version").alias("piece"),
        F.expr("min(class_id) < max(class_id) AS mixed"),
    )
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        F.desc("holders"), "piece"
    )
    return (
        salted_join(
            occurrences,
            materialize(shingle_stats.filter("mixed"), "shared-shingles"),
            ["key"],
            "doc_id",
        )
        .groupBy("doc_id", "version", "class_id", "size", "holders", "piece")
        .count()
        .select(
            "doc_id",
            "class_id",
            "size",
            "piece",
            F.sum("count").over(frequency_window).alias("rest"),
        )
    )
