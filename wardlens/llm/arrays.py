"""Arrow and NumPy helpers for code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


def locate(uri: str) -> tuple[FileSystem, str]:
    """Arrow's file system for a path as Hadoop spells it: unescaped, and with `s3a` for S3."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, and the offsets that bound each text in them."""
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, max_rows: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with at most `max_bytes` of `text`, or a single row."""
    for batch in batches:
        _, bounds = flatten_texts(batch["text"])
        start = 0
        while start < len(batch):
            fitting = (
                np.searchsorted(bounds, bounds[start] + max_bytes, "right") - 1 - start
            )
            size = min(max(1, fitting), max_rows)
            yield batch.slice(start, size)
            start += size


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], count: int = 256
) -> Iterator[pa.RecordBatch]:
    """Join tiny batches `count` at a time, as each batch that leaves a task has a fixed cost."""
    while some := list(islice(batches, count)):
        yield pa.concat_batches(some)


def stream_batches_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """The batches of each value of the integer `keys` in turn, from rows sorted by them."""

    def parts():
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, stop in pairwise([*find_run_starts(*columns), len(batch)]):
                yield tuple(column[start] for column in columns), batch.slice(
                    start, stop - start
                )

    for _, group in groupby(parts(), itemgetter(0)):
        yield map(itemgetter(1), group)


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """One batch per value of the integer `keys`, from rows that are sorted by them."""
    return (
        pa.concat_batches(list(parts))
        for parts in stream_batches_by_key(batches, *keys)
    )


def find_marked_runs(
    marked: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and stops of the runs of marked bytes, none crossing the end of a text."""
    joined = np.zeros(len(marked) + 1, bool)
    joined[1:-1] = marked[1:] & marked[:-1]
    joined[bounds] = False
    return np.flatnonzero(marked > joined[:-1]), np.flatnonzero(marked > joined[1:]) + 1


def offsets_to_row_indices(starts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The number of the text that each of the ascending offsets lies in."""
    return np.repeat(
        np.arange(len(bounds) - 1), np.diff(np.searchsorted(starts, bounds))
    )


def extract_slices(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.LargeBinaryArray:
    """Each `data[start:stop]`, for ranges that ascend and do not overlap."""
    cuts = np.zeros(2 * len(starts) + 1, np.int64)
    cuts[1::2], cuts[2::2] = starts, stops
    buffers = [None, pa.py_buffer(cuts), pa.py_buffer(data)]
    with_gaps = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, buffers)
    return with_gaps.take(np.arange(1, len(cuts), 2))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal rows begins."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(begins)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number `counts[i]` items for each `i`: whose each item is, and which of its owner's."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]


def counts_to_offsets(counts: Iterable[int]) -> np.ndarray:
    """The offsets that bound consecutive runs of the given lengths."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def build_list_array(bounds: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """A list column whose row `i` holds `values[bounds[i]:bounds[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def merge_intervals(
    owners: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each owner's intervals in order, joined where they meet. All values must fit 31 bits."""
    low = np.sort(owners << 32 | starts)
    high = np.sort(owners << 32 | ends)
    gaps = low[1:] > high[:-1]
    low = np.append(low[:1], low[1:][gaps])
    high = np.append(high[:-1][gaps], high[-1:])
    return low >> 32, low & 0xFFFFFFFF, high & 0xFFFFFFFF


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the SplitMix64 finaliser."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_slices(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each `data[start:stop]`, as a difference of polynomial prefix sums."""
    sums = np.zeros(len(data) + 1, np.uint64)
    terms = np.cumprod(np.broadcast_to(GOLDEN_GAMMA, len(data)))
    terms *= data
    np.cumsum(terms, out=sums[1:])
    unshift = np.cumprod(np.broadcast_to(_GOLDEN_GAMMA_INVERSE, len(data) + 1))
    return mix64(
        mix64((sums[stops] - sums[starts]) * unshift[starts])
        + (stops - starts).astype("u8")
    )


def find_component_roots(left: np.ndarray, right: np.ndarray, count: int) -> np.ndarray:
    """For each of `count` nodes, the lowest that the links `left`-`right` connect it with."""
    root = np.arange(count)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((above := root[root]) != root).any():
            root = above
        apart = root[left] != root[right]
        left = root[left[apart]]
        right = root[right[apart]]
    return root
