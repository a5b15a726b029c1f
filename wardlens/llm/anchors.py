"""Shard a corpus so that equal byte windows are co-located, skipping those unique to one document.

A window's anchor is the minimum hash of the shorter n-grams inside it (Schleimer, Wilkerson and
Aiken, 2003), so equal windows have the same anchor and no duplicate is missed. Windows are assigned
to the shard of the first document containing their anchor, which keeps a copied passage contiguous.
A frequent anchor gets its own shard instead, which spreads a heavily duplicated passage over many
shards.

There is about one anchor per 15 bytes, so anchors are shuffled as packed arrays rather than rows.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.llm.arrays import (
    GOLDEN_GAMMA,
    expand_counts,
    flatten_texts,
    group_batches_by_key,
    build_list_array,
    merge_intervals,
    mix64,
    offsets_to_row_indices,
    find_run_starts,
    chunk_text_batches,
)
from wardlens.llm.frames import get_shuffle_partitions

# Minimum number of occurrences for an anchor to count as frequent. The per-packet threshold is
# lower for corpora with many packets, so that all packets combined emit at most one bucket's worth
# of segments for any anchor.
FREQUENT = 256
_SEGMENTS_PER_ANCHOR = 1 << 19

# A segment is a run of `windows` consecutive windows with the same anchor. Its `key` initially
# holds the anchor's low 32 bits (the high 32 bits select the bucket) and later holds the shard ID.
_FIELDS = [("doc_id", "i8"), ("start", "i4"), ("windows", "u1"), ("frequent", "?")]
_ANCHORED = np.dtype([("key", "u4"), *_FIELDS])
_SHARDED = np.dtype([("key", "i8"), *_FIELDS])
_PACKED = "bucket bigint, segments binary"
_RANGES = "array<struct<shard: bigint, start: int, end: int>>"
_MAX_WINDOWS = 128

_TEXT_PER_BUCKET = 8 << 20
_TEXT_PER_PACKET = 8 << 20
_WINDOWS_AT_A_TIME = 1 << 15


def find_candidate_ranges(texts_df: DataFrame, length: int) -> DataFrame:
    """Return `doc_id` and the byte `ranges` (`shard`, `start`, `end`) other documents may share.

    Any `length`-byte substring common to two documents falls within ranges of the same shard.
    """
    total_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(4 * get_shuffle_partitions(texts_df), total_bytes // _TEXT_PER_BUCKET)
    packet_threshold = min(
        FREQUENT, max(2, _SEGMENTS_PER_ANCHOR // (1 + total_bytes // _TEXT_PER_PACKET))
    )
    anchored_df = texts_df.mapInArrow(
        partial(
            _emit_anchored_segments,
            length=length,
            buckets=buckets,
            frequent_from=packet_threshold,
        ),
        _PACKED,
    )
    sharded_df = _repartition_by_bucket(anchored_df).mapInArrow(
        partial(_assign_shards, buckets=buckets // 4), _PACKED
    )
    return _repartition_by_bucket(sharded_df).mapInArrow(
        partial(_merge_segments, length=length), f"doc_id bigint, ranges {_RANGES}"
    )


def split_shard_ranges(pieces: DataFrame, length: int, gram: int) -> DataFrame:
    """Add `ranges` that distribute the windows of each `text` over `parts` sub-shards of `shard`.

    Equal windows are assigned to the same sub-shard. A larger `gram` gives a more even
    distribution and shorter ranges.
    """
    schema = StructType([*pieces.schema, *StructType.fromDDL(f"ranges {_RANGES}")])
    return pieces.mapInArrow(
        partial(_partition_windows, length=length, gram=gram), schema
    )


def _repartition_by_bucket(packets_df: DataFrame) -> DataFrame:
    """Assign buckets to partitions round-robin; hashing so few keys would double some tasks' load."""
    partitioned_df = packets_df.repartitionById(
        get_shuffle_partitions(packets_df), F.col("bucket").cast("int")
    )
    return partitioned_df.sortWithinPartitions("bucket")


def _partition_windows(
    batches: Iterable[pa.RecordBatch], length: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_text_batches(batches, 1 << 18):
        data, offsets = flatten_texts(batch["text"])
        starts, anchors = _find_anchor_runs(data, offsets, length, gram)
        row_indices = offsets_to_row_indices(starts, offsets)
        parent_shards, num_parts = (
            batch[name].to_numpy()[row_indices].view("u8")
            for name in ("shard", "parts")
        )
        shards = mix64(parent_shards * GOLDEN_GAMMA + mix64(anchors) % num_parts).view(
            "i8"
        )
        run_starts = find_run_starts(row_indices, shards)
        starts, row_indices, shards = (
            starts[run_starts],
            row_indices[run_starts],
            shards[run_starts],
        )
        ends = np.minimum(
            np.append(starts[1:], len(data)) + length - 1, offsets[row_indices + 1]
        )
        has_full_window = ends - starts >= length
        text_starts = offsets[row_indices]
        ranges = _build_range_structs(
            shards, starts - text_starts, ends - text_starts
        ).filter(has_full_window)
        list_offsets = np.searchsorted(
            row_indices[has_full_window], np.arange(len(batch) + 1)
        )
        yield batch.append_column("ranges", build_list_array(list_offsets, ranges))


def _build_range_structs(
    shards: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.StructArray:
    columns = [shards, starts.astype("i4"), ends.astype("i4")]
    return pa.StructArray.from_arrays(columns, ["shard", "start", "end"])


def _emit_anchored_segments(
    batches: Iterable[pa.RecordBatch], length: int, buckets: int, frequent_from: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_text_batches(batches, _TEXT_PER_PACKET):
        data, offsets = flatten_texts(batch["text"])
        starts, anchors = _find_anchor_runs(data, offsets, length, gram=length // 2)
        row_indices = offsets_to_row_indices(starts, offsets)
        stops = np.minimum(
            np.append(starts[1:], len(data)), offsets[row_indices + 1] - length + 1
        )
        run_ids, index_in_run = expand_counts(
            np.maximum(0, -((starts - stops) // _MAX_WINDOWS))
        )
        starts = starts[run_ids] + index_in_run * _MAX_WINDOWS
        anchors = mix64(anchors[run_ids])
        row_indices = row_indices[run_ids]
        segments = np.zeros(len(run_ids), _ANCHORED)
        segments["key"], segments["doc_id"] = (
            anchors,
            batch["doc_id"].to_numpy()[row_indices],
        )
        segments["start"] = starts - offsets[row_indices]
        segments["windows"] = np.minimum(stops[run_ids] - starts, _MAX_WINDOWS)

        # Segments of a locally frequent anchor need not be co-located. Send one to the anchor's
        # bucket to flag it as frequent, and salt the rest to avoid skew.
        unique_anchors, counts = np.unique(anchors, return_counts=True)
        hot_indices = np.flatnonzero(
            pc.is_in(anchors, pa.array(unique_anchors[counts >= frequent_from]))
        )
        segments["frequent"][hot_indices] = True
        salted_indices = np.delete(
            hot_indices, np.unique(anchors[hot_indices], return_index=True)[1]
        )
        salts = segments["doc_id"].astype("u8") * GOLDEN_GAMMA + segments[
            "start"
        ].astype("u8")
        anchors[salted_indices] = mix64(salts[salted_indices])
        yield _pack_segments(segments, (anchors >> np.uint64(32)) % np.uint64(buckets))


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and anchors of windows where the anchor changes or a text begins."""
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    prev_anchor = None
    for chunk_start in range(0, len(data) - length + 1, _WINDOWS_AT_A_TIME):
        chunk_anchors = _compute_window_anchors(
            data[chunk_start : chunk_start + _WINDOWS_AT_A_TIME + length - 1],
            length,
            gram,
        )
        is_run_start = np.append(
            chunk_anchors[0] != prev_anchor, chunk_anchors[1:] != chunk_anchors[:-1]
        )
        is_run_start[
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [chunk_start, chunk_start + len(chunk_anchors)]
                    )
                )
            ]
            - chunk_start
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        prev_anchor = chunk_anchors[-1]
        starts.append(run_starts + chunk_start)
        anchors.append(chunk_anchors[run_starts])
    return np.concatenate(starts), np.concatenate(anchors)


def _compute_window_anchors(data: np.ndarray, length: int, gram: int) -> np.ndarray:
    """Return every window's anchor, computing n-gram hashes and sliding minima by span doubling."""
    hashes = data + GOLDEN_GAMMA
    span = 1
    multiplier = np.array([GOLDEN_GAMMA])
    while step := min(span, gram - span):
        multiplier = mix64(multiplier) | np.uint64(1)
        combined = hashes[:-step] * multiplier
        combined += hashes[step:]
        hashes, span = combined, span + step
    hashes *= GOLDEN_GAMMA
    grams_per_window, span = length - span + 1, 1
    while step := min(span, grams_per_window - span):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def _assign_shards(
    batches: Iterable[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    for packets in group_batches_by_key(batches, "bucket"):
        segments = _unpack_segments(packets, _ANCHORED)
        sorted_keys = np.sort(
            segments["key"].astype("u8") << np.uint64(32)
            | np.arange(len(segments), dtype="u8")
        )
        order = sorted_keys.astype("u4")
        starts = find_run_starts(sorted_keys >> np.uint64(32))
        doc_ids = segments["doc_id"][order]
        counts = np.diff(starts, append=len(order))
        min_doc_ids = np.minimum.reduceat(doc_ids, starts)
        is_frequent = np.logical_or.reduceat(segments["frequent"][order], starts)
        is_frequent |= counts >= FREQUENT
        is_shared = is_frequent | (min_doc_ids < np.maximum.reduceat(doc_ids, starts))
        candidates = segments[order[np.repeat(is_shared, counts)]].astype(_SHARDED)
        candidates["frequent"] = np.repeat(is_frequent[is_shared], counts[is_shared])
        candidates["key"] = np.where(
            candidates["frequent"],
            ~candidates["key"],
            np.repeat(min_doc_ids[is_shared], counts[is_shared]),
        )
        yield _pack_segments(
            candidates, mix64(candidates["doc_id"].astype("u8")) % np.uint64(buckets)
        )


def _merge_segments(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Merge overlapping segments for each document and shard.

    Segments of frequent anchors are left unmerged so that their many copies yield identical pieces.
    """
    for packets in group_batches_by_key(batches, "bucket"):
        segments = _unpack_segments(packets, _SHARDED)
        merge_keys = np.where(segments["frequent"], segments["start"], -1)
        order = np.lexsort((merge_keys, segments["key"], segments["doc_id"]))
        segments = segments[order]
        group_starts = find_run_starts(
            segments["doc_id"], segments["key"], merge_keys[order]
        )
        starts = segments["start"].astype(np.int64)
        group_ids, starts, ends = merge_intervals(
            np.repeat(group_starts, np.diff(group_starts, append=len(order))),
            starts,
            starts + segments["windows"] + length - 1,
        )
        ranges = _build_range_structs(segments["key"][group_ids], starts, ends)
        doc_ids = segments["doc_id"][group_ids]
        doc_starts = find_run_starts(doc_ids)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[doc_starts],
                "ranges": build_list_array(np.append(doc_starts, len(doc_ids)), ranges),
            }
        )


def _pack_segments(segments: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize segments into one row per bucket, byte-transposed for better compression."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    byte_matrix = (
        segments.view(np.uint8)
        .reshape(len(segments), segments.itemsize)
        .take(order, axis=0)
    )
    starts = find_run_starts(buckets[order])
    packets = [
        byte_matrix[start:stop].T.tobytes()
        for start, stop in pairwise([*starts, len(order)])
    ]
    return pa.record_batch(
        {
            "bucket": buckets[order[starts]].astype("i8"),
            "segments": pa.array(packets, pa.binary()),
        }
    )


def _unpack_segments(packets: pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    data, offsets = flatten_texts(packets["segments"])
    byte_matrix = np.hstack(
        [
            data[start:stop].reshape(dtype.itemsize, -1)
            for start, stop in pairwise(offsets)
        ]
    )
    return np.ascontiguousarray(byte_matrix.T).view(dtype).ravel()
