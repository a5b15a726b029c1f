"""Append-only record buffers (tapes) and a priority queue that spill to shared storage.

Spill files are written once, sequentially, and read by byte range, so any file system or object
store works. Each file is deleted as soon as it is no longer referenced.
"""

import uuid
from array import array
from bisect import bisect_right
from collections import defaultdict, deque
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise

import numpy as np
from numpy.typing import DTypeLike

from wardlens.llm.arrays import locate, find_run_starts


@dataclass(frozen=True)
class Workspace:
    """Memory limits and spill location for external-memory algorithms.

    Records are processed `block` at a time. Each tape or queue keeps `resident` bytes in memory
    and spills the rest to `folder`, a URI that Arrow can write to. Without a `folder`, nothing
    spills. Records are partitioned into, or merged from, at most `fan_out` runs at once.
    """

    folder: str | None = None
    block: int = 1 << 15
    resident: int = 1 << 24
    fan_out: int = 256

    def blocks(self, size: int) -> Iterator[tuple[int, int]]:
        return pairwise([*range(0, size, self.block), size])

    def room(self, dtype: DTypeLike) -> int:
        """Return the maximum number of `dtype` records to keep in memory."""
        return max(self.block, self.resident // np.dtype(dtype).itemsize)


def concat_records(chunks: Iterable[np.ndarray], dtype: np.dtype) -> np.ndarray:
    """Concatenate records as raw bytes, so NumPy copies them whole rather than field by field."""
    void_dtype = f"V{dtype.itemsize}"
    chunks = [chunk.view(void_dtype) for chunk in chunks] or [np.empty(0, void_dtype)]
    return np.concatenate(chunks).view(dtype)


class _SpillDirectory:
    """The spill location of one tape or queue, resolved lazily on the first write."""

    def __init__(self, uri: str | None, dtype: np.dtype) -> None:
        self.uri = uri
        self.dtype = dtype
        self.files = None
        self.path = ""

    def write(self, runs: Sequence[Collection[np.ndarray]]) -> "_File":
        """Write runs of records, each given as a collection of chunks, to a new spill file."""
        if self.files is None:
            self.files, self.path = locate(self.uri)
            self.files.create_dir(self.path)
        name = uuid.uuid4().hex
        with self.files.open_output_stream(
            f"{self.path}/{name}", None, 1 << 16
        ) as sink:
            for chunk in chain.from_iterable(runs):
                sink.write(np.ascontiguousarray(chunk).view(np.uint8))
        run_sizes = (sum(map(len, chunks)) for chunks in runs)
        return _File(self, name, array("I", accumulate(run_sizes, initial=0)))


@dataclass(slots=True)
class _File:
    """A spill file's name and run offsets. This handle stays in memory, so it must be small."""

    folder: _SpillDirectory
    name: str
    bounds: array

    def read(self, start: int, stop: int) -> np.ndarray:
        dtype = self.folder.dtype
        with self.folder.files.open_input_file(
            f"{self.folder.path}/{self.name}"
        ) as source:
            data = source.read_at(
                (stop - start) * dtype.itemsize, start * dtype.itemsize
            )
        return np.frombuffer(data, dtype)

    def __del__(self) -> None:
        self.folder.files.delete_file(f"{self.folder.path}/{self.name}")


class Tape:
    """A spillable record buffer that is first appended to and then read by range."""

    def __init__(
        self, space: Workspace, dtype: DTypeLike, chunks: Iterable[np.ndarray] = ()
    ):
        self.space = space
        self.dtype = np.dtype(dtype)
        self._size = 0
        self._folder = _SpillDirectory(space.folder, self.dtype)
        self._files: list[_File] = []
        self._bounds = [0]
        self._fresh: list[np.ndarray] = []
        for chunk in chunks:
            self.append(chunk)

    def __len__(self) -> int:
        return self._size

    @property
    def spilled(self) -> bool:
        return bool(self._files)

    def append(self, records: np.ndarray) -> None:
        self._fresh.append(records)
        self._size += len(records)
        if self._size - self._bounds[-1] > self.space.room(self.dtype):
            self.spill()

    def spill(self) -> None:
        """Flush the in-memory records to a spill file."""
        if self.space.folder and self._size > self._bounds[-1]:
            self._files.append(self._folder.write([self._fresh]))
            self._bounds.append(self._size)
            self._fresh = []

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the records in [`start`, `stop`), clipped to the tape. Do not mutate them."""
        start = max(0, start)
        stop = max(0, min(stop, self._size))
        if not self.spilled:
            if len(self._fresh) != 1:
                self._fresh = [concat_records(self._fresh, self.dtype)]
            return self._fresh[0][start:stop]
        self.spill()
        chunks = []
        file_index = bisect_right(self._bounds, start) - 1
        while start < stop:
            file_start = self._bounds[file_index]
            end = min(stop, self._bounds[file_index + 1])
            chunks.append(
                self._files[file_index].read(start - file_start, end - file_start)
            )
            start, file_index = end, file_index + 1
        return concat_records(chunks, self.dtype)

    def forward(self) -> Iterator[np.ndarray]:
        return (self.read(*block) for block in self.space.blocks(self._size))

    def backward(self) -> Iterator[np.ndarray]:
        size = self._size
        return (
            self.read(size - stop, size - start)[::-1]
            for start, stop in self.space.blocks(size)
        )


class RecordReader:
    """Reads a stream of records in batches of any size. Each batch is a copy."""

    def __init__(self, chunks: Iterable[np.ndarray], dtype: DTypeLike) -> None:
        self._parts = iter(chunks)
        self._rest = np.empty(0, dtype)

    def take(self, count: int) -> np.ndarray:
        chunks = []
        while count > len(self._rest):
            chunks.append(self._rest)
            count, self._rest = count - len(self._rest), next(self._parts)
        last_chunk, self._rest = self._rest[:count], self._rest[count:]
        return concat_records([*chunks, last_chunk], last_chunk.dtype)


class PriorityQueue:
    """A spillable radix heap keyed on the `priority` field, with FIFO order for ties.

    Priorities must be drained in ascending order, and records must not be pushed below the current
    priority. Priorities close to the current one each have their own bucket. More distant ones
    share a bucket, which is redistributed when the first of them is drained.
    """

    def __init__(self, space: Workspace, dtype: DTypeLike) -> None:
        self.dtype, self._space = np.dtype(dtype), space
        self._folder = _SpillDirectory(space.folder, self.dtype)
        self._current = self._resident = 0
        self._fresh: dict[int, deque[np.ndarray]] = defaultdict(deque)
        self._spilled: dict[int, deque[_File]] = defaultdict(deque)

    def push(self, records: np.ndarray) -> None:
        if len(records) == 0:
            return
        buckets = self._slots(records["priority"].astype(np.uint32))
        records = records.view((np.void, self.dtype.itemsize))
        order = np.argsort(buckets, kind="stable")
        starts = find_run_starts(buckets[order])
        runs = pairwise([*starts.tolist(), len(order)])
        for bucket, (start, stop) in zip(buckets[order[starts]].tolist(), runs):
            self._fresh[bucket].append(records.take(order[start:stop]))
        self._resident += len(records)
        if self._space.folder and self._resident > self._space.room(self.dtype):
            self._spill()

    def drain(self, priority: int) -> Iterator[np.ndarray]:
        """Pop all records with `priority` in blocks, including any pushed during iteration."""
        bucket, self._current = int(self._slots(np.uint32([priority]))[0]), priority
        if bucket >= self._space.fan_out:
            for records in self._emptied(bucket):
                self.push(records)
        return self._emptied(priority % self._space.fan_out)

    def _slots(self, priorities: np.ndarray) -> np.ndarray:
        """Map each priority to a bucket.

        The bucket encodes the position and value of the most significant digit that differs from
        the current priority.
        """
        base = self._space.fan_out
        high_digits = priorities // base
        current_high_digits = self._current // base
        level_offset = 0
        buckets = priorities - high_digits * base
        while (differs := high_digits != current_high_digits).any():
            level_offset += base
            buckets[differs] = level_offset + high_digits[differs] % base
            high_digits = high_digits // base
            current_high_digits = current_high_digits // base
        return buckets.astype(np.uint16)

    def _emptied(self, bucket: int) -> Iterator[np.ndarray]:
        chunks, size = [], 0
        while self._spilled[bucket] or self._fresh[bucket]:
            chunks.append(self._oldest(bucket))
            size += len(chunks[-1])
            if size >= self._space.block or not (
                self._spilled[bucket] or self._fresh[bucket]
            ):
                records, chunks, size = concat_records(chunks, self.dtype), [], 0
                yield from (
                    records[start:stop]
                    for start, stop in self._space.blocks(len(records))
                )

    def _oldest(self, bucket: int) -> np.ndarray:
        if self._spilled[bucket]:
            file = self._spilled[bucket].popleft()
            return file.read(*file.bounds[bucket : bucket + 2])
        self._resident -= len(self._fresh[bucket][0])
        return self._fresh[bucket].popleft()

    def _spill(self) -> None:
        runs = [self._fresh.get(bucket, ()) for bucket in range(max(self._fresh) + 1)]
        file, self._resident = self._folder.write(runs), 0
        for bucket, chunks in enumerate(runs):
            if chunks:
                self._spilled[bucket].append(file)
                chunks.clear()
