"""Find duplicate windows across the pieces of a shard, using their adjacency in suffix order."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from wardlens.llm.arrays import (
    counts_to_offsets,
    flatten_texts,
    build_list_array,
    offsets_to_row_indices,
    find_run_starts,
    chunk_text_batches,
)
from wardlens.llm.permuting import external_gather, external_scatter
from wardlens.llm.spill import RecordReader, Tape, Workspace
from wardlens.llm.suffix_sort import sorted_suffixes

_PIECE_DTYPE = np.dtype([("piece", "V32"), ("first_id", "i8"), ("size", "i8")])
# Per byte: the `first_id` of its piece, and whether a full-length window starts there.
_OWNER_DTYPE = np.dtype([("first_id", "i8"), ("whole", "?")])
# A suffix and its group. All suffixes in a group start with the same window.
_MEMBER_DTYPE = np.dtype([("position", "i8"), ("group", "i8")])
_NO_ID = np.iinfo(np.int64).max

# Small shards are batched into a single sort, up to roughly this size.
_BATCH_BYTES = 1 << 18


def sort_shards(
    batches: Iterable[pa.RecordBatch], length: int, space: Workspace
) -> Iterator[pa.RecordBatch]:
    """Yield each `piece` with the spans also `found` in a piece with a smaller `first_id`.

    Input rows must be grouped by `shard`.
    """
    shard_batch = _ShardBatch(length, space)
    last_shard_key = None
    for chunk in chunk_text_batches(batches, _BATCH_BYTES):
        shard_keys = chunk["shard"].to_numpy()
        shard_starts = find_run_starts(shard_keys)
        # Skip the sort for single-piece shards, which have nothing to compare against.
        is_singleton = np.zeros(len(chunk), bool)
        is_singleton[shard_starts[1:-1][np.diff(shard_starts)[1:] == 1]] = True
        singletons = chunk.filter(is_singleton).select(["piece", "first_id"])
        empty = np.empty(0, np.int64)
        yield singletons.append_column(
            "found", build_span_lists(empty, empty, empty, len(singletons))
        )
        in_last_shard = shard_keys == last_shard_key
        shard_batch.add(chunk.filter(in_last_shard))
        if not in_last_shard.all() and len(shard_batch.text) >= _BATCH_BYTES:
            yield from shard_batch.verdicts()
            shard_batch = _ShardBatch(length, space)
        shard_batch.add(chunk.filter(~in_last_shard & ~is_singleton))
        last_shard_key = shard_keys[-1]
    yield from shard_batch.verdicts()


def build_span_lists(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_rows: int
) -> pa.Array:
    """Group spans into one list per row. The spans must be sorted by `row_indices`."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return build_list_array(
        np.searchsorted(row_indices, np.arange(num_rows + 1)), spans
    )


class _ShardBatch:
    """The concatenated pieces of one or more complete shards."""

    def __init__(self, length: int, space: Workspace) -> None:
        self.length, self.space = length, space
        self.text = Tape(space, np.uint8)
        self.owners = Tape(space, _OWNER_DTYPE)
        self.pieces = Tape(space, _PIECE_DTYPE)
        self.batch_sizes = []

    def add(self, batch: pa.RecordBatch) -> None:
        if len(batch) == 0:
            return
        data, offsets = flatten_texts(batch["text"])
        pieces = np.empty(len(batch), _PIECE_DTYPE)
        pieces["piece"] = flatten_texts(batch["piece"])[0].view("V32")
        pieces["first_id"], pieces["size"] = batch["first_id"], np.diff(offsets)
        owners = np.empty((len(batch), 2), _OWNER_DTYPE)
        owners["first_id"], owners["whole"] = pieces["first_id"][:, None], (True, False)
        owner_offsets = np.append(
            0, np.stack([offsets[1:] - self.length + 1, offsets[1:]], 1)
        )
        for start, stop in self.space.blocks(len(data)):
            self.text.append(data[start:stop])
            self.owners.append(owners.repeat(np.diff(owner_offsets.clip(start, stop))))
        self.pieces.append(pieces)
        self.batch_sizes.append(len(batch))

    def verdicts(self) -> Iterator[pa.RecordBatch]:
        """Yield each piece with the spans whose windows also occur in a piece with a smaller id."""
        duplicate_flags = (
            (positions, np.ones(len(positions), bool)) for positions in self._repeated()
        )
        mask_reader = RecordReader(
            external_scatter(duplicate_flags, len(self.text), bool, self.space), bool
        )
        for pieces in map(
            RecordReader(self.pieces.forward(), _PIECE_DTYPE).take, self.batch_sizes
        ):
            offsets = counts_to_offsets(pieces["size"])
            run_bounds = np.flatnonzero(
                np.diff(mask_reader.take(offsets[-1]), prepend=False, append=False)
            )
            row_indices = offsets_to_row_indices(run_bounds[::2], offsets)
            starts = run_bounds[::2]
            ends = run_bounds[1::2] + self.length - 1
            duplicate_spans = build_span_lists(
                row_indices,
                starts - offsets[row_indices],
                ends - offsets[row_indices],
                len(pieces),
            )
            piece_keys = pa.array(pieces["piece"].tolist(), pa.binary())
            yield pa.record_batch(
                {
                    "piece": piece_keys,
                    "first_id": pieces["first_id"].copy(),
                    "found": duplicate_spans,
                }
            )

    def _repeated(self) -> Iterator[np.ndarray]:
        """Return the positions of windows whose `first_id` exceeds the minimum of their group."""
        members = Tape(self.space, _MEMBER_DTYPE, self._members())
        positions = (block["position"] for block in members.forward())
        owners = Tape(
            self.space,
            _OWNER_DTYPE,
            external_gather(self.owners, positions, len(members)),
        )
        # Minimum id of each group that touches a block boundary and so may span several blocks.
        boundary_min_ids: dict[int, int] = {}

        def find_duplicate_positions(
            member_block: np.ndarray, owner_block: np.ndarray
        ) -> np.ndarray:
            group_starts = find_run_starts(member_block["group"])
            ids = np.where(owner_block["whole"], owner_block["first_id"], _NO_ID)
            min_ids = np.minimum.reduceat(ids, group_starts)
            for boundary in (0, -1):
                group = int(member_block["group"][boundary])
                boundary_min_ids[group] = min_ids[boundary] = min(
                    min_ids[boundary], boundary_min_ids.get(group, _NO_ID)
                )
            exceeds_min_id = ids > min_ids.repeat(
                np.diff(group_starts, append=len(ids))
            )
            return member_block["position"][exceeds_min_id & owner_block["whole"]]

        # The first pass only populates `boundary_min_ids`; its results are discarded.
        for member_block, owner_block in zip(members.forward(), owners.forward()):
            find_duplicate_positions(member_block, owner_block)
        return map(find_duplicate_positions, members.forward(), owners.forward())

    def _members(self) -> Iterator[np.ndarray]:
        """Yield the suffixes that share their first window with an adjacent one, with group ids."""
        last_position = 0
        last_matched = False
        last_group = 0
        for suffixes in sorted_suffixes(self.text):
            positions = np.append(last_position, suffixes["position"])
            matches_previous = np.append(
                last_matched, suffixes["shared"] >= self.length
            )
            groups = last_group + np.append(0, np.cumsum(~matches_previous[1:]))
            # Emit the previous block's last suffix here only if it starts a group.
            should_emit = matches_previous | np.append(matches_previous[1:], False)
            should_emit[0] &= not last_matched
            members = np.empty(np.count_nonzero(should_emit), _MEMBER_DTYPE)
            members["position"], members["group"] = (
                positions[should_emit],
                groups[should_emit],
            )
            last_position = positions[-1]
            last_matched = matches_previous[-1]
            last_group = groups[-1]
            yield members
