"""Near-duplicate detection using LSH on DartMinHash signatures, with exact verification of matches.

Texts with the same band hash share a bucket. The first pass compares each text with its bucket's
leader and a bounded number of other members, which resolves a large near-duplicate cluster in
linear time. Buckets that still span several clusters go through `prefix_filter`, which generates
only the candidate pairs that could reach the threshold, once each. Tasks return spanning forests
rather than pairs, and bucket size is not capped.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm import darts
from wardlens.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    group_batches_by_key,
    build_list_array,
    find_component_roots,
    mix64,
    coalesce_batches,
    chunk_text_batches,
)
from wardlens.llm.components import connected_components, update_components
from wardlens.llm.frames import (
    repartition_by_keys,
    filter_kept_rows,
    get_shuffle_partitions,
    stored,
    select_texts,
    tidy,
    join_aggregate,
)
from wardlens.llm.prefix_filter import (
    BOTH_SIDES,
    RIGHT,
    find_candidate_prefixes,
    assign_join_tiles,
)

# A tile's cost is quadratic in its row count, so every text counts as at least this many bytes.
_LEAST_BYTES = 4096
_LEAST_FELLOWS = 32
_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate text detection.

    Two texts are linked if the weighted Jaccard similarity of their shingles is at least
    `threshold`. A pair with similarity `s` shares no band with probability
    `(1 - s ** rows) ** bands`: 1 in 20,000 at the threshold with the defaults. A task compares
    about twice `tile_bytes` of text at a time.
    """

    threshold: float = 0.8
    words: int = 5
    bands: int = 25
    rows: int = 5
    seed: int = 0
    tile_bytes: int = 1 << 20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must lie above 0 and at 1 or below")


@tidy
def near_copies(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns `doc_id`, `class_id`, `kept`, `linked_id`, `similarity` and `text_sha256` for every row.
    A cluster is a connected component of linked texts. Its `class_id` is its smallest id, which is
    the document kept. Every other row reports the most similar directly linked document found and
    their exact similarity.

    Identical texts always share a cluster. Null text is treated as empty, texts without words match
    only exact duplicates, and texts are never truncated. Rows with the same id count as one
    document. A row with a null id joins a cluster only as an exact duplicate; otherwise it is kept
    with a null `class_id`. Other columns are ignored, and empty input gives empty output.
    """
    texts = select_texts(docs).withColumns(
        {
            "text_sha256": F.sha2("text", 256),
            "bytes": F.greatest(F.octet_length("text"), F.lit(_LEAST_BYTES)),
        }
    )
    signatures = texts.mapInArrow(
        partial(_compute_signatures, similarity=similarity),
        "doc_id bigint, text_sha256 string, bytes int, buckets array<bigint>",
    )
    signatures = stored(signatures, "signatures")
    members = stored(_find_candidate_buckets(signatures), "buckets")
    candidates = stored(_select_candidate_texts(texts, members), "candidates")

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        tile_texts = repartition_by_keys(
            stored(tiles, "tiles").join(candidates.drop("bytes"), "node"), "tile"
        )
        links = tile_texts.mapInArrow(
            partial(_verify_candidates, similarity=similarity),
            "node bigint, other bigint, linked_id bigint, similarity double",
        )
        return stored(links, "links")

    links = verify_tiles(_build_leader_tiles(members, candidates, similarity))
    clusters = connected_components(links)
    unresolved = stored(
        _unresolved_shingle_sets(members, clusters, candidates, similarity), "unsettled"
    )
    prefixes = find_candidate_prefixes(
        unresolved, similarity.threshold, similarity.tile_bytes
    )
    if not prefixes.isEmpty():
        prefix_links = verify_tiles(assign_join_tiles(prefixes))
        links, clusters = links.union(prefix_links), update_components(
            clusters, prefix_links
        )
    return _assign_clusters(signatures, clusters, links)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per `near_copies` cluster, preserving all input columns."""
    return filter_kept_rows(docs, near_copies(docs, similarity))


def _find_candidate_buckets(signatures: DataFrame) -> DataFrame:
    """Return `bucket`, `node`, `bytes` and `leader` for members of buckets with multiple texts."""
    nodes = signatures.groupBy("text_sha256", "bytes", "buckets").agg(
        F.min("doc_id").alias("node")
    )
    members = nodes.dropna().select(
        "node", "bytes", F.explode("buckets").alias("bucket")
    )
    leaders = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    return join_aggregate(
        members, leaders.filter("leader < last").drop("last"), "bucket"
    )


def _select_candidate_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Return `node`, `text` and its weight in `bytes` for the texts that share a bucket."""
    candidate_ids = members.select("node").distinct().hint("shuffle_hash")
    nodes = texts.selectExpr("doc_id AS node", "text", "bytes")
    return nodes.join(candidate_ids, "node", "left_semi").distinct()


def _build_leader_tiles(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Split each leader's followers into tiles and replicate the leader to each tile.

    Tiles are sized to at most half of the average bytes per shuffle partition.
    """
    total_bytes = candidates.agg(F.sum("bytes")).first()[0] or 0
    half_partition_bytes = max(
        total_bytes // (2 * get_shuffle_partitions(members)),
        _LEAST_FELLOWS * _LEAST_BYTES,
    )
    followers = (
        members.filter("node <> leader").select("leader", "node", "bytes").distinct()
    )
    num_tiles = F.ceil(
        F.sum("bytes") / min(similarity.tile_bytes, half_partition_bytes)
    ).alias("parts")
    salt = F.pmod(F.xxhash64("leader", "node"), F.col("parts"))
    tiles = join_aggregate(
        followers, followers.groupBy("leader").agg(num_tiles), "leader"
    ).select(
        F.xxhash64("leader", salt).alias("tile"),
        F.lit(BOTH_SIDES).alias("side"),
        F.explode(F.array("leader", "node")).alias("node"),
    )
    return tiles.distinct()


def _unresolved_shingle_sets(
    members: DataFrame,
    clusters: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the shingle sets of the texts that share a bucket with a text in another cluster."""
    clustered = members.join(clusters, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    bucket_flags = clustered.groupBy("bucket").agg(
        (F.min("root") < F.max("root")).alias("mixed")
    )
    nodes = join_aggregate(clustered, bucket_flags.filter("mixed"), "bucket").groupBy(
        "node"
    )
    texts = candidates.join(nodes.agg(F.min("root").alias("root")), "node")
    return texts.withColumn("set", F.xxhash64("node", "text")).mapInArrow(
        partial(_list_shingles, words=similarity.words),
        "node bigint, bytes int, root bigint, set bigint, elements array<bigint>",
    )


def _assign_clusters(
    signatures: DataFrame, clusters: DataFrame, links: DataFrame
) -> DataFrame:
    canonical_ids = signatures.groupBy("text_sha256").agg(F.min("doc_id").alias("node"))
    best_links = links.groupBy("node").agg(
        F.max(F.struct("similarity", "linked_id")).alias("link")
    )
    return (
        join_aggregate(signatures, canonical_ids, "text_sha256")
        .join(
            best_links.join(clusters, "node", "left").hint("rebalance"), "node", "left"
        )
        .withColumn("class_id", F.coalesce("root", "node"))
        .selectExpr(
            "doc_id",
            "class_id",
            "doc_id <=> class_id AS kept",
            "if(doc_id <=> node, link.linked_id, node) AS linked_id",
            "if(doc_id <=> node, link.similarity, 1D) AS similarity",
            "text_sha256",
        )
    )


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    num_hashes = similarity.bands * similarity.rows
    for chunk in chunk_text_batches(batches, _CHUNK_BYTES, max_rows=256):
        shingles = darts.build_shingles(chunk["text"], similarity.words)
        has_words = np.bincount(shingles.owners, minlength=len(chunk)) > 0
        signatures = darts.signatures(shingles, num_hashes, similarity.seed)[has_words]
        salted_hashes = mix64(
            signatures + np.arange(num_hashes, dtype=np.uint64) * GOLDEN_GAMMA
        )
        buckets = salted_hashes.reshape(-1, similarity.rows).sum(axis=1).view(np.int64)
        offsets = counts_to_offsets(has_words) * similarity.bands
        yield chunk.drop_columns("text").append_column(
            "buckets", build_list_array(offsets, buckets)
        )


def _list_shingles(
    batches: Iterable[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
        row_ids, elements = darts.to_unweighted_sets(
            darts.build_shingles(chunk["text"], words)
        )
        shingle_sets = build_list_array(
            np.searchsorted(row_ids, np.arange(len(chunk) + 1)), elements.view(np.int64)
        )
        yield chunk.drop_columns("text").append_column("elements", shingle_sets)


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    return coalesce_batches(
        _find_tile_links(tile, similarity)
        for tile in group_batches_by_key(batches, "tile")
    )


def _find_tile_links(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    """Return each linked `node` with its best match and its component root in the tile (`other`)."""
    tile = tile.sort_by([("side", "ascending"), ("node", "ascending")])
    nodes = tile["node"].to_numpy()
    sides = tile["side"].to_numpy()
    left = slice(np.searchsorted(sides, RIGHT))
    right = slice(np.searchsorted(sides, BOTH_SIDES), None)
    scores = np.zeros((len(nodes), len(nodes)))
    shingles = darts.build_shingles(tile["text"], similarity.words)
    scores[left, right] = darts.weighted_jaccard(shingles, left, right)
    scores = np.maximum(scores, scores.T) * np.not_equal.outer(nodes, nodes)
    adjacency = scores >= similarity.threshold
    linked_rows = np.flatnonzero(adjacency.any(axis=1))
    best_matches = scores[linked_rows].argmax(axis=1)
    return pa.record_batch(
        {
            "node": nodes[linked_rows],
            "other": nodes[
                find_component_roots(*np.nonzero(adjacency), len(nodes))[linked_rows]
            ],
            "linked_id": nodes[best_matches],
            "similarity": scores[linked_rows, best_matches],
        }
    )
