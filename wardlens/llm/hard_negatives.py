"""Exact hard negative mining, using segment summaries to prune candidates before scoring.

The first search finds each anchor's positives: the top-k rows with the same label. The second finds
the top-k rows with other labels in a score band below each positive. In both, a task holds a
bounded block of anchors in memory and streams its share of the candidates. Once an anchor's top-k
list is full, its band narrows and more candidates are pruned. Vectors are never broadcast or
collected to the driver.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.arrays import (
    expand_counts,
    stream_batches_by_key,
    build_list_array,
    find_run_starts,
)
from wardlens.llm.frames import get_shuffle_partitions, stored
from wardlens.llm.segment_summaries import (
    SummarisedVectors,
    exact_scores,
    prune_candidate_pairs,
    summaries,
)
from wardlens.operators.ranking import first_per_key
from wardlens.runtime import broadcast_if_small

_SCORE_BAND_SCHEMA = (
    "struct<positive_id: bigint, positive_score: bigint, low: bigint, high: bigint>"
)

# Upper bound on squared norms, and therefore on all scores.
_SCORE_LIMIT = 1 << 62

# Anchors and candidates compared per block, and the target maximum of candidates per tile.
_BLOCK_ROWS = 256
_MAX_TILE_ROWS = 1 << 20


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings, including the number of `positives` per anchor and `negatives` per positive.

    A negative must score between `least_percent` and `most_percent` of its positive's score: lower
    scores are easy negatives, and higher ones suggest a mislabelled row. A task holds about
    `tile_anchors` anchors, and every candidate is shuffled once per such block of anchors.
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    tile_anchors: int = 16_384

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.tile_anchors) < 1:
            raise ValueError("positives, negatives and tile_anchors must be 1 or more")
        if not 0 <= self.least_percent <= self.most_percent <= 100:
            raise ValueError("the band must lie between 0 and 100 percent")


def summarise_embeddings(embeddings: DataFrame, scale: float = 256) -> DataFrame:
    """Materialize `vec_id`, `label`, the quantized `vector` and its `summary` for each valid row.

    Each component `x` of `embedding` is quantized to `floor(scale * x)`. A row is dropped if its
    id, label or vector is null, if the vector is empty or has a null or non-finite component, or if
    its scores could overflow 64 bits. Rows are deduplicated by id, keeping the smallest by label
    and vector. Other columns are ignored, and empty input gives empty output.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * float(scale))
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = embeddings.dropna(subset=["vec_id", "label"]).filter(
        (F.size("embedding") > 0) & (squared_norm < _SCORE_LIMIT / 2)
    )
    quantized_df = valid_df.select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("string"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )
    summarised_df = first_per_key(
        quantized_df, ["vec_id"], "label", "vector"
    ).mapInArrow(
        _summarise_batches,
        "vec_id bigint, label string, vector array<bigint>, summary array<float>",
    )
    return stored(summarised_df, "summaries")


def mine_hard_negatives(
    summarised_df: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine (anchor, positive, negative) triplets from the output of `summarise_embeddings`.

    Rows matching `is_anchor` are anchors, and all rows are candidates. Returns `anchor_id`,
    `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`. A score is the
    inner product with the anchor; results are ranked by descending score, with ties broken by the
    smaller id. Only vectors of the same dimension are compared. A pair with too few negatives gets
    those available, and a pair whose positive scores below zero gets none.
    """
    anchors_df = summarised_df.filter(is_anchor)
    null_long = F.lit(None).cast("long")
    score = F.col("score").cast("decimal(20,0)")
    unbounded_band = F.struct(
        null_long, null_long, F.lit(-_SCORE_LIMIT), F.lit(_SCORE_LIMIT)
    ).cast(_SCORE_BAND_SCHEMA)
    queries_df = anchors_df.withColumn("bands", F.array(unbounded_band))
    positives_df = _search_top_k(
        queries_df, summarised_df, config.positives, config.tile_anchors, own_label=True
    )

    low = F.ceil(score * config.least_percent / 100)
    high = F.floor(score * config.most_percent / 100)
    band = F.struct("vec_id", "score", low, high).cast(_SCORE_BAND_SCHEMA)
    bands_df = (
        positives_df.filter(low <= high).groupBy("anchor_id").agg(F.collect_list(band))
    )
    queries_df = stored(
        anchors_df.join(bands_df.toDF("vec_id", "bands"), "vec_id"), "positives"
    )
    negatives_df = _search_top_k(
        queries_df,
        summarised_df,
        config.negatives,
        config.tile_anchors,
        own_label=False,
    )
    return negatives_df.selectExpr(
        "anchor_id",
        "band.positive_id",
        "rank",
        "vec_id AS negative_id",
        "band.positive_score",
        "score AS negative_score",
    )


def _search_top_k(
    anchors_df: DataFrame,
    candidates_df: DataFrame,
    count: int,
    tile_anchors: int,
    own_label: bool,
) -> DataFrame:
    """Return the top `count` candidates in each of an anchor's score `bands`.

    Candidates must have the anchor's label if `own_label` is set, and a different one otherwise.
    Comparable anchors and candidates share a blocking key, `space`, and each key's cross product is
    partitioned into a grid of tiles.
    """
    num_partitions = get_shuffle_partitions(candidates_df)
    tile_rows = min(
        max(math.ceil(candidates_df.count() / num_partitions), _BLOCK_ROWS),
        _MAX_TILE_ROWS,
    )
    blocking_key = F.xxhash64(F.size("vector"), *(["label"] if own_label else []))
    combined_df = anchors_df.unionByName(
        candidates_df, allowMissingColumns=True
    ).withColumns({"space": blocking_key, "turn": F.col("bands").isNull().cast("int")})
    grids_df = combined_df.groupBy("space").agg(
        F.ceil(F.count("bands") / tile_anchors).alias("height"),
        F.ceil(F.sum("turn") / tile_rows).alias("width"),
    )
    grids_df = broadcast_if_small(
        stored(grids_df.filter("height > 0"), "grids"), max_rows=1_000_000
    )

    def hash_bucket(size_col: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(size_col))

    def all_buckets(size_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(size_col) - 1)

    anchor_tiles = F.transform(
        all_buckets("width"), lambda i: F.xxhash64("space", hash_bucket("height"), i)
    )
    candidate_tiles = F.transform(
        all_buckets("height"), lambda i: F.xxhash64("space", i, hash_bucket("width"))
    )
    matches_df = (
        combined_df.join(grids_df, "space")
        .withColumn(
            "tile",
            F.explode(
                F.when(F.col("turn") == 0, anchor_tiles).otherwise(candidate_tiles)
            ),
        )
        .drop("space", "height", "width")
        .repartition(num_partitions, "tile")
        .sortWithinPartitions("tile", "turn", "vec_id")
        .mapInArrow(
            partial(_search_tiles, count=count, own_label=own_label),
            f"anchor_id bigint, band {_SCORE_BAND_SCHEMA}, vec_id bigint, score bigint",
        )
    )
    rank_window = Window.partitionBy("anchor_id", "band").orderBy(
        F.desc("score"), "vec_id"
    )
    return matches_df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= count
    )


class _TopKAccumulator:
    """Running top-k per score band for a block of anchors. Candidates must arrive sorted by id."""

    def __init__(self, anchors: pa.RecordBatch, count: int, own_label: bool) -> None:
        self.count, self.own_label = count, own_label
        self.ids = anchors["vec_id"].to_numpy()
        self.summarised = _to_summarised(anchors)
        self.labels = anchors["label"].dictionary_encode()
        self.bands = anchors["bands"].flatten()
        self.owners, _ = expand_counts(anchors["bands"].value_lengths().to_numpy())
        self.low, self.high = (
            np.array(self.bands.field(bound)) for bound in ("low", "high")
        )
        # Shape (3, n): the band index, candidate id and score of each entry.
        self.entries = np.empty((3, 0), np.int64)

    def offer(self, candidates: pa.RecordBatch) -> None:
        ids = candidates["vec_id"].to_numpy()
        summarised = _to_summarised(candidates)
        labels = pc.index_in(candidates["label"], self.labels.dictionary).fill_null(-1)
        same_label = np.equal.outer(self.labels.indices.to_numpy(), labels.to_numpy())
        pair_mask = (
            same_label & np.not_equal.outer(self.ids, ids)
            if self.own_label
            else ~same_label
        )
        band_starts = find_run_starts(self.owners)
        low = np.minimum.reduceat(self.low, band_starts)
        high = np.maximum.reduceat(self.high, band_starts)
        pair_mask = prune_candidate_pairs(
            self.summarised, summarised, pair_mask, low, high
        )
        scores = exact_scores(self.summarised, summarised, pair_mask)
        pair_mask &= (scores >= low[:, None]) & (scores <= high[:, None])
        active_bands = np.flatnonzero(pair_mask.any(axis=1)[self.owners])
        scores = scores[self.owners[active_bands]]
        in_band = pair_mask[self.owners[active_bands]]
        in_band &= (scores >= self.low[active_bands, None]) & (
            scores <= self.high[active_bands, None]
        )
        band_idx, candidate_idx = np.nonzero(in_band)
        self._enter(
            np.stack([active_bands[band_idx], ids[candidate_idx], scores[in_band]])
        )

    def findings(self) -> pa.RecordBatch:
        band_idx, ids, scores = self.entries
        anchor_ids = self.ids[self.owners[band_idx]]
        return pa.record_batch(
            {
                "anchor_id": anchor_ids,
                "band": self.bands.take(band_idx),
                "vec_id": ids,
                "score": scores,
            }
        )

    def _enter(self, new_entries: np.ndarray) -> None:
        band_idx, ids, scores = entries = np.hstack([self.entries, new_entries])
        entries = entries[:, np.lexsort((ids, -scores, band_idx))]
        _, ranks = expand_counts(np.bincount(band_idx))
        self.entries = entries[:, ranks < self.count]
        # Later candidates have larger ids and lose ties, so they must exceed the k-th score.
        full_bands, _, kth_scores = entries[:, ranks == self.count - 1]
        self.low[full_bands] = kth_scores + 1


def _search_tiles(
    batches: Iterable[pa.RecordBatch], count: int, own_label: bool
) -> Iterator[pa.RecordBatch]:
    for tile in stream_batches_by_key(batches, "tile"):
        sides = stream_batches_by_key(tile, "turn")
        accumulators: list[_TopKAccumulator] = []
        for rows in (block for side in sides for block in _iter_row_blocks(side)):
            if rows["bands"].null_count == 0:
                accumulators.append(_TopKAccumulator(rows, count, own_label))
            else:
                for accumulator in accumulators:
                    accumulator.offer(rows)
        yield from (accumulator.findings() for accumulator in accumulators)


def _iter_row_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _BLOCK_ROWS)
        for batch in batches
        for start in range(0, len(batch), _BLOCK_ROWS)
    )


def _to_matrix(rows: pa.ListArray) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def _to_summarised(batch: pa.RecordBatch) -> SummarisedVectors:
    return SummarisedVectors(_to_matrix(batch["vector"]), _to_matrix(batch["summary"]))


def _summarise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = batch["vector"].value_lengths()
        for dim in dims.unique():
            rows = batch.filter(pc.equal(dims, dim))
            summary_matrix = summaries(_to_matrix(rows["vector"]))
            offsets = np.arange(len(rows) + 1) * summary_matrix.shape[1]
            yield rows.append_column(
                "summary", build_list_array(offsets, summary_matrix.ravel())
            )
