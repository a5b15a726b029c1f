"""External-memory sort, scatter and gather, implemented as sequential passes."""

from collections.abc import Iterable, Iterator

import numpy as np
from numpy.typing import DTypeLike

from wardlens.llm.spill import PriorityQueue, Tape, Workspace, concat_records


def external_scatter(
    updates: Iterable[tuple[np.ndarray, np.ndarray]],
    size: int,
    dtype: DTypeLike,
    space: Workspace,
) -> Iterator[np.ndarray]:
    """Scatter `(indices, values)` blocks into an array of `size` zeros and yield it page by page."""
    if size <= space.room(dtype):
        yield _filled(size, dtype, updates)
        return
    for start, stop, blocks in _partition_by_page(
        updates, size, space.room(dtype), dtype, space
    ):
        yield _filled(stop - start, dtype, blocks)


def external_gather(
    tape: Tape, index_blocks: Iterable[np.ndarray], count: int
) -> Iterator[np.ndarray]:
    """Gather the tape's records at `index_blocks`, which contain `count` indices in total."""
    if not tape.spilled:
        return map(tape.read(0, len(tape)).take, index_blocks)

    def enumerate_indices() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        position = 0
        for indices in index_blocks:
            yield indices, np.arange(position, position + len(indices))
            position += len(indices)

    def fetch_records() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        pages = _partition_by_page(
            enumerate_indices(),
            len(tape),
            tape.space.room(tape.dtype),
            np.int64,
            tape.space,
        )
        for start, stop, requests in pages:
            page = tape.read(start, stop)
            yield from (
                (positions, page.take(offsets)) for offsets, positions in requests
            )

    return external_scatter(fetch_records(), count, tape.dtype, tape.space)


def external_sort_by_key(tape: Tape) -> Iterator[np.ndarray]:
    """Return blocks of records sorted by ascending `key`, a byte string of two or more 32-bit words."""
    space = tape.space
    run_size = tape.space.room(tape.dtype)
    runs = []
    for start in range(0, len(tape), run_size):
        runs.append(
            Tape(space, tape.dtype, [_radix_sort(tape.read(start, start + run_size))])
        )
        if len(tape) > run_size:
            runs[-1].spill()
    while len(runs) > 1:
        runs = [
            *runs[space.fan_out :],
            Tape(space, tape.dtype, _merge_sorted_runs(runs[: space.fan_out])),
        ]
        runs[-1].spill()
    return runs[0].forward()


def _partition_by_page(
    entries: Iterable[tuple[np.ndarray, np.ndarray]],
    size: int,
    page_size: int,
    dtype: DTypeLike,
    space: Workspace,
) -> Iterator[tuple[int, int, Iterator[tuple[np.ndarray, np.ndarray]]]]:
    """Yield each page's start, stop and `(offsets, values)` blocks, with page-relative offsets."""
    queue = PriorityQueue(
        space, [("priority", "u4"), ("offset", "u4"), ("value", _void_dtype(dtype))]
    )
    for indices, values in entries:
        records = np.empty(len(indices), queue.dtype)
        records["priority"], records["offset"] = np.divmod(indices, page_size)
        records["value"] = values.view(_void_dtype(dtype))
        queue.push(records)
    for page, start in enumerate(range(0, size, page_size)):
        blocks = (
            (block["offset"], block["value"].view(dtype)) for block in queue.drain(page)
        )
        yield start, min(start + page_size, size), blocks


def _filled(
    size: int, dtype: DTypeLike, updates: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    page = np.zeros(size, _void_dtype(dtype))
    for indices, values in updates:
        page.put(indices, values.view(page.dtype))
    return page.view(dtype)


def _void_dtype(dtype: DTypeLike) -> np.dtype:
    return np.dtype((np.void, np.dtype(dtype).itemsize))


def _merge_sorted_runs(runs: list[Tape]) -> Iterator[np.ndarray]:
    dtype, cursors = runs[0].dtype, [0] * len(runs)
    buffer_size = max(1, runs[0].space.room(dtype) // len(runs))
    while any(
        map(
            len,
            buffers := [
                run.read(cursor, cursor + buffer_size)
                for run, cursor in zip(runs, cursors)
            ],
        )
    ):
        # No unread record sorts before the smallest of the buffers' last keys.
        max_key = min(buffer["key"][-1] for buffer in buffers if len(buffer))
        mergeable = [
            buffer[: np.searchsorted(buffer["key"], max_key, "right")]
            for buffer in buffers
        ]
        cursors = [cursor + len(block) for cursor, block in zip(cursors, mergeable)]
        yield _radix_sort(concat_records(mergeable, dtype))


def _radix_sort(records: np.ndarray) -> np.ndarray:
    """Sort by `key` one 32-bit word at a time, which is much faster than comparing strings."""
    first_word, *remaining_words = (
        np.ascontiguousarray(records["key"]).view(">u4").reshape(len(records), -1).T
    )
    order = np.arange(len(records))
    ranks = first_word.astype(np.uint64)
    sort_kind = "quicksort"
    for word in remaining_words:
        keys = ranks << np.uint64(32) | word[order]
        permutation = np.argsort(keys, kind=sort_kind)
        sort_kind = "stable"
        order = order[permutation]
        keys = keys[permutation]
        ranks = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0, dtype=np.uint64)
    return records.take(order)
