"""Build a shard's suffix array by external induced sorting (Bingmann, Fischer and Osipov, 2013).

A suffix is *S-type* (`small`) if it sorts before the next suffix and *L-type* otherwise. An S-type
suffix that follows an L-type one is *LMS* (leftmost S-type). All LMS positions are sampled, plus
every seventh position in longer gaps between them. The samples are given lexicographic names based
on their leading symbols and sorted by recursing on those names, which also gives the longest common
prefix (LCP) of adjacent samples, measured in names. The two passes in `induction` then induce the
order and LCPs of all other suffixes.

The text is only read sequentially. Each sample's tuple carries the symbols back to the previous
sample, which is all the induction passes need, so a shard can be much larger than memory.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wardlens.llm.arrays import expand_counts
from wardlens.llm.induction import (
    CARRIED_SYMBOLS,
    Alphabet,
    SortedBlock,
    induce_suffix_order,
)
from wardlens.llm.permuting import (
    external_gather,
    external_scatter,
    external_sort_by_key,
)
from wardlens.llm.spill import RecordReader, Tape


def sorted_suffixes(text: Tape) -> Iterator[np.ndarray]:
    """Return the suffixes of a byte tape in blocks, in descending lexicographic order.

    Each record holds the suffix's `position` and, in `shared`, its LCP with the previous record.
    """
    byte_counts = sum(
        (np.bincount(block, minlength=256) for block in text.forward()),
        np.zeros(256, int),
    )
    distinct_bytes = np.flatnonzero(byte_counts)
    if len(text) == 0:
        return iter(())
    return _RecursionLevel(
        text, Alphabet(distinct_bytes, np.ones(len(distinct_bytes), bool))
    ).suffixes()


class _RecursionLevel:
    """Sorts the suffixes of the text at one level of the recursion."""

    def __init__(self, text: Tape, alphabet: Alphabet) -> None:
        self.text = text
        self.alphabet = alphabet
        self.space = text.space
        self.index = index_dtype = np.dtype(
            np.int32 if len(text) < 1 << 30 else np.int64
        )
        self.tuple = alphabet.tuple_type(text.dtype, index_dtype)
        # Keys are big-endian, so samples with different keys can be ordered by bytewise comparison.
        window_field = ("window", text.dtype.newbyteorder(">"), CARRIED_SYMBOLS + 1)
        self.key = np.dtype([window_field, ("ending", index_dtype.newbyteorder(">"))])
        self.keyed = np.dtype(
            [
                ("key", f"S{self.key.itemsize}"),
                ("position", index_dtype),
                ("number", index_dtype),
            ]
        )
        self.ranked = np.dtype([("number", index_dtype), ("shared", index_dtype)])

    def suffixes(self) -> Iterator[np.ndarray]:
        lms_samples, l_type_splits, s_type_splits = (
            SortedBlock(self.alphabet, self.space, self.tuple) for _ in range(3)
        )
        for samples in self._sorted_samples():
            lms_samples.append(
                samples, samples["small"] & ~samples["split"] & (samples["left"] > 0)
            )
            l_type_splits.append(samples, samples["split"] & ~samples["small"])
            s_type_splits.append(samples, samples["split"] & samples["small"])
        return induce_suffix_order(
            samples[-1:], lms_samples, l_type_splits, s_type_splits
        )

    def _sorted_samples(self) -> Iterator[np.ndarray]:
        """Yield the sample tuples in descending suffix order, with LCPs measured in symbols."""
        tuples, keys = self._samples()
        ranked = Tape(self.space, self.ranked, self._ranked(keys))

        def iter_first_mismatch_indices() -> Iterator[np.ndarray]:
            previous_index = 0
            for block in ranked.forward():
                pairs = np.stack(
                    [np.append(previous_index, block["number"][:-1]), block["number"]],
                    1,
                )
                yield (pairs + block["shared"][:, None]).ravel()
                previous_index = block["number"][-1]

        sample_indices = (block["number"] for block in ranked.forward())
        sample_reader = RecordReader(
            external_gather(tuples, sample_indices, len(ranked)), self.tuple
        )
        mismatch_reader = RecordReader(
            external_gather(keys, iter_first_mismatch_indices(), 2 * len(ranked)),
            self.keyed,
        )
        for start, stop in self.space.blocks(len(ranked)):
            block, pairs = sample_reader.take(stop - start), mismatch_reader.take(
                2 * (stop - start)
            )
            matched_lengths = pairs["position"][1::2] - block["position"]
            block["shared"] = matched_lengths + self._shared_prefixes(
                pairs[::2], pairs[1::2]
            )
            yield block

    def _shared_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP, in symbols, of each pair of sampled suffixes with different keys."""
        left_keys = left["key"].view(self.key)
        right_keys = right["key"].view(self.key)
        mismatches = left_keys["window"] != right_keys["window"]
        first_mismatch = mismatches.argmax(axis=1)
        extended_lcp = CARRIED_SYMBOLS + np.minimum(
            _runs(left_keys["ending"]), _runs(right_keys["ending"])
        ).clip(0)
        lcp = np.where(
            (first_mismatch > 0) | mismatches[:, 0], first_mismatch, extended_lcp
        )
        return np.minimum(
            lcp, len(self.text) - np.maximum(left["position"], right["position"])
        )

    def _ranked(self, keys: Tape) -> Iterator[np.ndarray]:
        """Yield the sample indices in descending suffix order, with LCPs measured in samples."""
        sorted_indices, bucket_bounds = Tape(self.space, self.index), [0]

        def assign_names() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            previous_key = None
            for block in external_sort_by_key(keys):
                is_new_key = np.append(
                    block["key"][0] != previous_key,
                    block["key"][1:] != block["key"][:-1],
                )
                ranks = bucket_bounds[-1] - 1 + np.cumsum(is_new_key, dtype=self.index)
                sorted_indices.append(block["number"].copy())
                # The block's last name may continue into the next block, so it gets its own bucket.
                bucket_bounds.extend((int(ranks[-1]), int(ranks[-1]) + 1))
                previous_key = block["key"][-1]
                yield block["number"], ranks

        reduced_text = Tape(
            self.space,
            self.index,
            external_scatter(assign_names(), len(keys), self.index, self.space),
        )
        if bucket_bounds[-1] == len(keys):
            order = (
                (sample_indices, 0) for sample_indices in sorted_indices.backward()
            )
        else:
            bucket_bounds = np.unique(bucket_bounds)
            next_level = _RecursionLevel(
                reduced_text, Alphabet(bucket_bounds[:-1], np.diff(bucket_bounds) == 1)
            )
            order = (
                (block["position"], block["shared"]) for block in next_level.suffixes()
            )
        for sample_indices, lcp in order:
            block = np.empty(len(sample_indices), self.ranked)
            block["number"], block["shared"] = sample_indices, lcp
            yield block

    def _samples(self) -> tuple[Tape, Tape]:
        """Build the sample tuples and sort keys in text order, including the end-of-text sample."""
        size, endings = len(self.text), self._endings()
        tuples = Tape(self.space, self.tuple)
        keys = Tape(self.space, self.keyed)
        last_position = -CARRIED_SYMBOLS
        last_is_split = False
        for start, stop in self.space.blocks(size + 1):
            padded_start = start - CARRIED_SYMBOLS
            padded_stop = stop + CARRIED_SYMBOLS
            padding = (max(0, -padded_start), max(0, padded_stop - size))
            symbols = np.pad(self.text.read(padded_start, padded_stop), padding)
            block_endings = endings.read(
                len(endings) - padded_stop, len(endings) - padded_start
            )[::-1]
            block_endings = np.pad(block_endings, (padding[0], 0), constant_values=-1)
            is_s_type = block_endings[CARRIED_SYMBOLS - 1 : -CARRIED_SYMBOLS] < 0
            is_s_type[-1] |= stop > size

            anchors = np.append(
                last_position, np.flatnonzero(is_s_type[1:] > is_s_type[:-1]) + start
            )
            anchor_indices, steps = expand_counts(
                -(np.diff(anchors, append=stop) // -CARRIED_SYMBOLS)
            )
            positions = anchors[anchor_indices] + steps * CARRIED_SYMBOLS
            is_split = np.append(last_is_split, steps[1:] > 0) & (positions > 0)
            offsets = positions[1:] - padded_start
            last_position = positions[-1]
            last_is_split = is_split[-1]
            windows = sliding_window_view(symbols, CARRIED_SYMBOLS + 1)[
                positions - padded_start
            ]

            samples = np.zeros(len(offsets), self.tuple)
            samples["position"], samples["run"] = positions[1:], _runs(
                block_endings[offsets]
            )
            samples["symbol"], samples["before"] = windows[1:, 0], windows[:-1, :-1]
            samples["left"], samples["relayed"] = (
                np.diff(positions.clip(0)),
                is_split[:-1],
            )
            samples["small"], samples["split"] = (
                block_endings[offsets] < 0,
                is_split[1:],
            )
            key_records = np.empty(len(offsets), self.keyed)
            key_records["position"], key_records["number"] = positions[1:], np.arange(
                len(offsets)
            ) + len(keys)
            key_view = key_records["key"].view(self.key)
            key_view["window"], key_view["ending"] = (
                windows[1:],
                block_endings[offsets + CARRIED_SYMBOLS],
            )
            tuples.append(samples)
            keys.append(key_records)
        return tuples, keys

    def _endings(self) -> Tape:
        """Encode each position's run length and suffix type, in reverse from past the text's end.

        An ending is the remaining length of the symbol's run, negated for an S-type suffix and
        increased by `CARRIED_SYMBOLS` for an L-type one. Compared as unsigned integers, endings
        order the suffixes that start with the same symbol.
        """
        endings = Tape(
            self.space, self.index, [np.arange(CARRIED_SYMBOLS + 1, dtype=self.index)]
        )
        last_symbol = 0
        last_run_length = 0
        last_is_s_type = False
        for symbols in self.text.backward():
            next_symbols = np.append(self.text.dtype.type(last_symbol), symbols[:-1])
            run_starts = np.flatnonzero(symbols != next_symbols)
            segment_lengths = np.diff(run_starts, prepend=0, append=len(symbols))
            run_lengths = np.arange(1, len(symbols) + 1) - np.append(
                -last_run_length, run_starts
            ).repeat(segment_lengths)
            is_s_type = np.append(
                last_is_s_type, symbols[run_starts] < next_symbols[run_starts]
            ).repeat(segment_lengths)
            endings.append(
                np.where(is_s_type, -run_lengths, run_lengths + CARRIED_SYMBOLS).astype(
                    self.index
                )
            )
            last_symbol = symbols[-1]
            last_run_length = run_lengths[-1]
            last_is_s_type = is_s_type[-1]
        return endings


def _runs(endings: np.ndarray) -> np.ndarray:
    return np.where(endings < 0, -endings, endings - CARRIED_SYMBOLS)
