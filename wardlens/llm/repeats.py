"""Exact substring deduplication across documents using suffix arrays.

A window is `length` consecutive bytes of one document. `anchors` partitions the windows that may
occur in another document so that equal windows land in the same shard. Identical pieces in a shard
are deduplicated, so a frequently copied passage is sorted only once. Equal windows are adjacent in
the shard's suffix array, and only those with the smallest document id are kept. Skewed shards are
split first to avoid straggler tasks.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.anchors import split_shard_ranges, find_candidate_ranges
from wardlens.llm.arrays import (
    counts_to_offsets,
    flatten_texts,
    merge_intervals,
    chunk_text_batches,
)
from wardlens.llm.frames import (
    repartition_by_keys,
    get_shuffle_partitions,
    stored,
    select_texts,
    tidy,
    new_scratch_path,
)
from wardlens.llm.shard_repeats import sort_shards, build_span_lists
from wardlens.llm.spill import Workspace
from wardlens.runtime import broadcast_if_small
from wardlens.sources.files import qualify_path

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_SLICE_RANGES_SQL = """transform(ranges, it -> named_struct(
    'shard', it.shard, 'start', it.start,
    'text', substring(text, it.start + 1, it.end - it.start)))"""

# Shards up to this size are not worth splitting.
_SMALL_SHARD_BYTES = 1 << 15


@dataclass(frozen=True)
class _SortConfig:
    """Shard sort settings. Shards over `max_bytes` are split on anchors of the longer `grams`."""

    length: int
    space: Workspace
    max_bytes: int
    grams: tuple[int, ...]


def remove_duplicate_spans(
    docs: DataFrame,
    length: int = 50,
    space: Workspace = Workspace(),
    max_shard_bytes: int = 256 << 20,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the maximal `removed` byte spans and the `kept` bytes per row.

    A byte is removed if it lies in a window of `length` UTF-8 bytes that also occurs in a document
    with a smaller id, so `kept` may end mid-character. Null text is treated as empty, and long text
    is never truncated. Rows with the same id are not deduplicated against each other, and rows with
    a null id are excluded from matching. Other columns are ignored and empty input produces empty
    output.

    A shard is split if it exceeds `max_shard_bytes` or half the average bytes per task. Shards too
    large for memory spill to the shared directory, unless `space` specifies another.
    """
    if length < 2:
        raise ValueError("a repeated passage has at least two bytes")
    texts = select_texts(docs).withColumn("text", F.col("text").cast("binary"))
    sorting = _SortConfig(
        length, space, max_shard_bytes, (length - length // 4, length)
    )
    spans = _spans_by_row(texts.filter("doc_id IS NOT NULL"), sorting)
    with_spans = texts.withColumn("row_key", _row_key()).join(
        spans.hint("shuffle_hash"), "row_key", "left"
    )
    return with_spans.drop("row_key").mapInArrow(
        _remove_spans,
        f"doc_id bigint, n_bytes bigint, removed {_SPANS_TYPE}, kept binary",
    )


def _row_key() -> Column:
    return F.unhex(F.md5(F.concat_ws(":", "doc_id", F.sha2("text", 256))))


@tidy
def _spans_by_row(texts: DataFrame, sorting: _SortConfig) -> DataFrame:
    spark = texts.sparkSession
    spill_dir = sorting.space.folder or qualify_path(
        spark, new_scratch_path(spark, "spill")
    )
    ranges = stored(find_candidate_ranges(texts, sorting.length), "ranges").hint(
        "shuffle_hash"
    )
    with_ranges = texts.join(ranges, "doc_id").withColumn("row_key", _row_key())
    return _find_duplicate_spans(
        with_ranges, replace(sorting, space=replace(sorting.space, folder=spill_dir))
    )


def _find_duplicate_spans(with_ranges: DataFrame, sorting: _SortConfig) -> DataFrame:
    """Return, per `row_key`, the `spans` in its `ranges` that also occur under a smaller `doc_id`.

    A piece is removed entirely if an earlier document has an identical one. Otherwise, only the
    duplicate spans found in its shard are removed.
    """
    pieces = (
        with_ranges.select("doc_id", "row_key", F.expr(_SLICE_RANGES_SQL).alias("cut"))
        .select("doc_id", "row_key", F.inline_outer("cut"))
        # Rows that share an id also join to each other's ranges, which may be out of bounds.
        .filter(F.length("text") >= sorting.length)
        .withColumn("piece", F.unhex(F.sha2(F.concat_ws(":", "shard", "text"), 256)))
        .withColumn("size", F.length("text"))
    )
    pieces = stored(pieces, "pieces")
    spans = F.expr(
        """transform(if(doc_id > first_id, array(struct(0L AS start, bigint(size) AS end)), found),
                     it -> struct(start + it.start AS start, start + it.end AS end))"""
    )
    return (
        pieces.select("doc_id", "row_key", "piece", "start", "size")
        .join(_find_spans_per_piece(pieces, sorting), "piece")
        .filter("doc_id > first_id OR size(found) > 0")
        .groupBy("row_key")
        .agg(F.flatten(F.collect_set(spans)).alias("spans"))
    )


def _find_spans_per_piece(pieces: DataFrame, sorting: _SortConfig) -> DataFrame:
    """Return each distinct `piece` with its `first_id` and the spans `found` in earlier pieces."""

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy("shard", "piece", "text").agg(
            F.min("doc_id").alias("first_id")
        )

    def find_shard_duplicates(df: DataFrame) -> DataFrame:
        return repartition_by_keys(deduplicate(df), "shard").mapInArrow(
            partial(sort_shards, length=sorting.length, space=sorting.space),
            f"piece binary, first_id bigint, found {_SPANS_TYPE}",
        )

    if not sorting.grams:
        return find_shard_duplicates(pieces)
    shard_sizes = pieces.select("shard", "piece", "size").distinct().groupBy("shard")
    shard_sizes = stored(shard_sizes.agg(F.sum("size").alias("size")), "shard-sizes")
    total_bytes, largest_shard_bytes = shard_sizes.agg(
        F.sum("size"), F.max("size")
    ).first()
    half_task_bytes = (total_bytes or 0) // (2 * get_shuffle_partitions(pieces))
    split_threshold = min(sorting.max_bytes, max(_SMALL_SHARD_BYTES, half_task_bytes))
    if not total_bytes or largest_shard_bytes <= split_threshold:
        return find_shard_duplicates(pieces)

    # Process skewed shards recursively, treating each piece as a separate document.
    num_splits = F.ceil(F.col("size") * sorting.length / split_threshold).alias("parts")
    skewed_shards = shard_sizes.filter(F.col("size") > split_threshold).select(
        "shard", num_splits
    )
    skewed_shards = broadcast_if_small(skewed_shards, max_rows=1_000_000)
    skewed_pieces = deduplicate(pieces.join(skewed_shards, "shard", "left_semi")).join(
        skewed_shards, "shard"
    )
    skewed_pieces = stored(
        split_shard_ranges(skewed_pieces, sorting.length, sorting.grams[0]), "crowded"
    )
    spans = _find_duplicate_spans(
        skewed_pieces.withColumnsRenamed({"first_id": "doc_id", "piece": "row_key"}),
        replace(sorting, grams=sorting.grams[1:]),
    )
    skewed_results = skewed_pieces.select("piece", "first_id").join(
        spans.toDF("piece", "found"), "piece", "left"
    )
    return stored(skewed_results, "verdicts").unionByName(
        find_shard_duplicates(pieces.join(skewed_shards, "shard", "left_anti"))
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_text_batches(batches, 4 << 20):
        data, offsets = flatten_texts(batch["text"])
        spans = batch["spans"].flatten()
        row_indices, starts, ends = merge_intervals(
            np.repeat(
                np.arange(len(batch)), batch["spans"].value_lengths().fill_null(0)
            ),
            spans.field("start").to_numpy(),
            spans.field("end").to_numpy(),
        )
        boundaries = np.stack(
            [starts + offsets[row_indices], ends + offsets[row_indices]], 1
        ).ravel()
        keep_mask = np.repeat(
            np.arange(len(boundaries) + 1) % 2 == 0,
            np.diff(boundaries, prepend=0, append=len(data)),
        )
        cumulative_removed = counts_to_offsets(ends - starts)[
            np.searchsorted(row_indices, np.arange(len(batch) + 1))
        ]
        kept_bytes = pa.Array.from_buffers(
            pa.large_binary(),
            len(batch),
            [
                None,
                pa.py_buffer(offsets - cumulative_removed),
                pa.py_buffer(data[keep_mask]),
            ],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": build_span_lists(row_indices, starts, ends, len(batch)),
                "kept": kept_bytes.cast(pa.binary()),
            }
        )
