"""Near-duplicate document clustering using DartMinHash LSH with exact similarity verification.

Two texts are linked by an edge if they share an LSH bucket and their weighted Jaccard similarity meets
the threshold; shingles are weighted by frequency. A cluster is a connected component of this graph.
Buckets are never truncated or exploded into pairs:

1. Exact duplicates are represented by the document with the smallest id.
2. Each document is compared with one bucket leader, which resolves nearly all duplicate groups.
3. Buckets that still span multiple clusters are searched exhaustively, in tiles of bounded size.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.kernels.arrays import column, vector_column
from tastegrid.llm.kernels.darts import (
    ShingleBags,
    band_buckets,
    find_cluster_edges,
    dart_min_hash,
    paired_weighted_jaccard,
)
from tastegrid.llm.tables import materialize_step
from tastegrid.llm.texts import map_texts, struct_lists, utf8
from tastegrid.operators.components import label_connected_components
from tastegrid.operators.joins import join_lookup, filter_by_keys
from tastegrid.operators.ranking import get_top_n_per_group
from tastegrid.sources.workspace import materialize

EDGE_SCHEMA = "node bigint, other bigint"

# Per-row overhead added to each text's byte size, which bounds the number of texts in a tile.
ROW_BYTES = 2048


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity and LSH settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of consecutive words per shingle.
        threshold: Minimum weighted Jaccard similarity for an edge.
        n_bands: Number of bands per signature. The defaults miss one in 20 million pairs at the threshold.
        band_size: Number of hash values per band.
        block_bytes: Target bytes of text on each side of a tile. Does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 32
    band_size: int = 4
    block_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.n_bands, self.band_size, self.block_bytes) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                f"All settings must be positive, and the threshold at most 1: {self}"
            )


def cluster_near_duplicates(
    docs: DataFrame, likeness: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Cluster ``doc_id, text`` rows and return ``doc_id, class_id``, where ``class_id`` is the cluster's smallest id.

    Null text is treated as empty. A text shorter than a shingle forms a single shingle, and one with no
    words matches only its exact duplicates. Rows with the same id count as one document, using the text
    with the greatest MD5 digest. Rows with a null id are not compared and get a null ``class_id``.
    """
    return _assign_clusters(docs, likeness).select("doc_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame, likeness: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Keep one row, with all columns, for the smallest id in each cluster. All rows with a null id are kept."""
    representatives = _assign_clusters(docs, likeness).filter("doc_id = class_id")
    rows = docs.select("doc_id", _text_digest(), F.struct("*").alias("row")).join(
        representatives, ["doc_id", "digest"], "left_semi"
    )
    deduplicated = get_top_n_per_group(
        rows, ["doc_id", "digest"], [F.to_json(F.col("row").dropFields("text"))], 1
    )
    return deduplicated.select("row.*").union(docs.filter(F.col("doc_id").isNull()))


def _assign_clusters(docs: DataFrame, likeness: NearDedupSettings) -> DataFrame:
    """Return ``doc_id, digest, class_id`` for each document."""
    texts = docs.select(F.col("doc_id").cast("bigint"), _text_digest(), "text")

    def compute_assignments() -> DataFrame:
        buckets = map_texts(
            partial(_compute_lsh_buckets, likeness), "array<bigint>", "text"
        )
        hashed = materialize(texts.select("doc_id", "digest", buckets.alias("buckets")))
        by_doc_id = hashed.dropna(subset="doc_id").groupBy("doc_id")
        unique_docs = by_doc_id.agg(
            F.max("digest").alias("digest"),
            F.max_by("buckets", "digest").alias("buckets"),
        )
        representatives = materialize(
            unique_docs.groupBy("digest").agg(
                F.min("doc_id").alias("node"), F.first("buckets").alias("buckets")
            )
        )
        components = label_connected_components(
            _build_edges(texts, representatives, likeness)
        )
        node_clusters = join_lookup(
            components,
            components.groupBy("label").agg(F.min("node").alias("class_id")),
            "label",
        )
        digest_clusters = representatives.join(
            node_clusters, "node", "left"
        ).selectExpr("digest", "coalesce(class_id, node) AS class_id")
        assignments = unique_docs.join(digest_clusters, "digest").select(
            "doc_id", "digest", "class_id"
        )
        return assignments.union(
            hashed.filter("doc_id IS NULL").select("doc_id", "digest", F.lit(None))
        )

    return materialize_step(docs.sparkSession, compute_assignments)


def _build_edges(
    all_texts: DataFrame, representatives: DataFrame, likeness: NearDedupSettings
) -> DataFrame:
    """Build edges with the same connected components as the full similarity graph of ``representatives``."""
    entries = representatives.select("node", F.explode("buckets").alias("bucket"))
    leaders = (
        entries.groupBy("bucket")
        .agg(F.min("node").alias("other"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    collisions = materialize(join_lookup(entries, leaders.drop("size"), "bucket"))
    candidate_keys = filter_by_keys(
        representatives, collisions.select("node").distinct(), "node"
    ).select("node", "digest")
    texts = all_texts.withColumnRenamed("doc_id", "node").join(
        candidate_keys, candidate_keys.columns, "left_semi"
    )
    texts = materialize(texts.dropDuplicates(candidate_keys.columns).drop("digest"))

    leader_edges = materialize(_link_to_bucket_leaders(collisions, texts, likeness))
    two_hop_paths = join_lookup(
        leader_edges, leader_edges.toDF("other", "further"), "other", "left"
    )
    members = join_lookup(collisions.drop("other"), two_hop_paths, "node", "left")
    members = members.select(
        "bucket", "node", F.coalesce("further", "other", "node").alias("class")
    )

    # Unresolved buckets with the same minimum cluster id mostly overlap, so search them as one group ("circle").
    cluster_ranges = members.groupBy("bucket").agg(
        F.min("class").alias("circle"), F.max("class").alias("last")
    )
    unresolved = join_lookup(members, cluster_ranges.filter("circle < last"), "bucket")
    candidate_groups = materialize(
        unresolved.select("circle", "node", "class").distinct()
    )
    if candidate_groups.isEmpty():
        return leader_edges
    candidates = _filter_candidates(
        texts.join(candidate_groups.drop("circle").distinct(), "node"), likeness
    )
    remaining = materialize(
        join_lookup(candidate_groups, filter_by_keys(texts, candidates, "node"), "node")
    )
    return leader_edges.union(
        materialize(_link_within_candidate_groups(remaining, likeness))
    )


def _link_to_bucket_leaders(
    collisions: DataFrame, texts: DataFrame, likeness: NearDedupSettings
) -> DataFrame:
    """Link each text to its most frequent bucket leader if their exact similarity meets the threshold."""
    leader_counts = collisions.filter("node <> other").groupBy("node", "other").count()
    pairs = get_top_n_per_group(
        leader_counts, ["node"], [F.desc("count"), "other"], 1
    ).join(texts, "node")
    pairs = join_lookup(
        pairs, texts.selectExpr("node AS other", "text AS other_text"), "other"
    )
    similarity = map_texts(
        partial(_compute_similarities, likeness), "double", "text", utf8("other_text")
    )
    return pairs.filter(similarity >= likeness.threshold).select("node", "other")


def _filter_candidates(texts: DataFrame, likeness: NearDedupSettings) -> DataFrame:
    """Keep texts whose fraction of shingle weight shared with other clusters meets the threshold.

    Only these texts can have a cross-cluster edge. This avoids pairwise comparison of the many
    documents that land in the same bucket just because they share a passage.
    """
    bags = map_texts(
        partial(_build_shingle_bags, likeness),
        "array<struct<shingle: bigint, weight: int>>",
        "text",
    )
    doc_shingles = materialize(texts.select("node", "class", bags.alias("bag"))).select(
        "node", "class", F.inline("bag")
    )
    shared_shingles = (
        doc_shingles.groupBy("shingle")
        .agg((F.min("class") < F.max("class")).alias("crosses"))
        .filter("crosses")
    )
    overlap_ratio = F.sum(F.when(F.col("crosses"), F.col("weight"))) / F.sum("weight")
    doc_overlaps = (
        join_lookup(doc_shingles, shared_shingles, "shingle", "left")
        .groupBy("node")
        .agg(overlap_ratio.alias("share"))
    )
    return doc_overlaps.filter(F.col("share") >= likeness.threshold)


def _link_within_candidate_groups(
    members: DataFrame, likeness: NearDedupSettings
) -> DataFrame:
    """Find edges within each candidate group by comparing its blocks in tiles.

    Blocks of the group's largest cluster are numbered last and are never compared with each other.
    """
    cluster_sizes = members.groupBy("circle", "class").agg(
        F.sum(F.length(utf8("text")) + ROW_BYTES).alias("load")
    )
    layouts = cluster_sizes.groupBy("circle").agg(
        F.max(F.struct("load", "class"))["class"].alias("largest"),
        F.ceil(F.max("load") / likeness.block_bytes).alias("n_settled"),
        F.ceil((F.sum("load") - F.max("load")) / likeness.block_bytes).alias("n_open"),
    )
    replicated = join_lookup(
        members, layouts.filter("n_open > 0"), "circle"
    ).selectExpr(
        "circle",
        "class",
        "text",
        "if(class = largest, n_open + pmod(xxhash64(node), n_settled), pmod(xxhash64(node), n_open)) AS block",
        "explode(sequence(0, n_open - 1 + if(class = largest, 0, n_settled))) AS partner",
    )
    tile_keys = F.least("block", "partner").alias("low"), F.greatest(
        "block", "partner"
    ).alias("high")
    tiles = replicated.select(
        "circle", *tile_keys, "class", utf8("text").alias("text")
    ).groupBy("circle", "low", "high")

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        bags = ShingleBags.of(tile["text"].to_pylist(), likeness.shingle_words)
        edges = find_cluster_edges(bags, column(tile, "class"), likeness.threshold)
        return pa.table({"node": edges[:, 0], "other": edges[:, 1]})

    return tiles.applyInArrow(find_tile_edges, EDGE_SCHEMA)


def _text_digest() -> Column:
    return F.unhex(F.md5(utf8("text"))).alias("digest")


def _compute_lsh_buckets(likeness: NearDedupSettings, texts: list[bytes]) -> pa.Array:
    signatures = dart_min_hash(
        ShingleBags.of(texts, likeness.shingle_words),
        likeness.n_bands * likeness.band_size,
    )
    return vector_column(band_buckets(signatures, likeness.n_bands))


def _compute_similarities(
    likeness: NearDedupSettings, texts: list[bytes], others: list[bytes]
) -> np.ndarray:
    return paired_weighted_jaccard(
        ShingleBags.of(texts + others, likeness.shingle_words)
    )


def _build_shingle_bags(likeness: NearDedupSettings, texts: list[bytes]) -> pa.Array:
    bags = ShingleBags.of(texts, likeness.shingle_words)
    return struct_lists(
        bags.sizes, shingle=bags.shingles.view(np.int64), weight=bags.weights
    )
