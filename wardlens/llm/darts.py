"""Weighted word shingles and their DartMinHash signatures (Christiani, 2020).

Each shingle has a weight-by-rank plane, divided into regions. The shingle's hash seeds a Poisson
number of random points (darts) in each region. A dart hits a document if it lies below the
document's weight for that shingle. Each dart also hashes to a signature coordinate, which keeps the
minimum rank. Two documents match on a coordinate with probability equal to their weighted Jaccard
similarity.
"""

import math
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlens.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    expand_counts,
    flatten_texts,
    mix64,
    find_run_starts,
    hash_slices,
)

# Poisson CDF of the number of darts per unit area, scaled for lookup by 16 random bits.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]) * (
    1 << 16
)
_DART_COUNT_LOOKUP = np.searchsorted(_POISSON_CDF, np.arange(1 << 16)).astype(np.uint8)
_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class WeightedSets:
    """A batch of `size` weighted sets, with distinct `elements` sorted by set index (`owners`)."""

    size: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray


def build_shingles(texts: pa.Array, words: int) -> WeightedSets:
    """Return the hashed, lowercased word n-grams (n = `words`) of each text, weighted by count.

    Texts are tokenized on whitespace. A text with fewer than `words` words yields a single shingle,
    and a text with no words yields none.
    """
    padded_texts = pc.binary_join_element_wise(
        pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    data, text_offsets = flatten_texts(padded_texts)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    word_bounds = np.flatnonzero(np.diff(is_space, prepend=True))
    word_hashes = np.append(
        hash_slices(data, word_bounds[::2], word_bounds[1::2]),
        np.zeros(words, np.uint64),
    )
    word_offsets = np.searchsorted(word_bounds[::2], text_offsets)
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - words + 1, word_counts > 0)
    set_ids, positions = expand_counts(shingle_counts)
    ngram_hashes = np.zeros(len(word_hashes) - words, np.uint64)
    short_hashes = np.zeros(len(texts), np.uint64)
    for i in range(words):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += word_hashes[i : i + len(ngram_hashes)]
        short_hashes[word_counts == i + 1] = ngram_hashes[
            word_offsets[:-1][word_counts == i + 1]
        ]
    is_short = (word_counts > 0) & (word_counts < words)
    ngram_hashes[word_offsets[:-1][is_short]] = short_hashes[is_short]
    elements = mix64(ngram_hashes[word_offsets[set_ids] + positions])
    for start, stop in pairwise(counts_to_offsets(shingle_counts)):
        elements[start:stop].sort()
    run_starts = find_run_starts(set_ids, elements)
    return WeightedSets(
        len(texts),
        set_ids[run_starts],
        elements[run_starts],
        np.diff(run_starts, append=len(elements)),
    )


def signatures(sets: WeightedSets, num_hashes: int, seed: int = 0) -> np.ndarray:
    """Compute a signature of `num_hashes` minimum dart ranks per set. Empty sets share a signature.

    Each region spans twice the ranks of the previous one, and a set stops generating darts once all
    its coordinates are filled. For `k` coordinates, the cost is about the total weight plus
    `k log k` darts, rather than their product.
    """
    element_idx, strip_idx = expand_counts(np.ceil(sets.weights).astype(np.int64))
    set_ids = sets.owners[element_idx]
    residual_weights = sets.weights[element_idx] - strip_idx
    strip_hashes = mix64(
        sets.elements[element_idx]
        + strip_idx.view(np.uint64) * GOLDEN_GAMMA
        + np.uint64(seed)
    )
    min_ranks = np.full((sets.size, num_hashes), _EMPTY_BIN)
    for region in count():
        if len(strip_hashes) == 0:
            return min_ranks
        # Region r consists of the unit areas with ranks in [2 ** r - 1, 2 ** (r + 1) - 1).
        area_ranks = np.arange(2**region - 1, 2 ** (region + 1) - 1, dtype=np.uint64)
        area_hashes = mix64((strip_hashes[:, None] + area_ranks * GOLDEN_GAMMA).ravel())
        area_idx, dart_idx = expand_counts(
            _DART_COUNT_LOOKUP[area_hashes.astype(np.uint16)].astype(np.int64)
        )
        darts = mix64(area_hashes[area_idx] + dart_idx.view(np.uint64))
        dart_strips = area_idx >> region
        # A dart's hash determines its coordinate, its rank in the area and its weight in the strip.
        coordinates = (darts >> np.uint64(40)).view(np.int64) * num_hashes >> 24
        dart_ranks = area_ranks[area_idx & (len(area_ranks) - 1)] << np.uint64(
            40
        ) | darts & np.uint64((1 << 40) - 1)
        if residual_weights.min() < 1:
            dart_ranks[mix64(darts) >= residual_weights[dart_strips] * 2.0**64] = (
                _EMPTY_BIN
            )
        np.minimum.at(
            min_ranks.ravel(),
            set_ids[dart_strips] * num_hashes + coordinates,
            dart_ranks,
        )
        active = np.flatnonzero((min_ranks.max(axis=1) == _EMPTY_BIN)[set_ids])
        strip_hashes = strip_hashes[active]
        set_ids = set_ids[active]
        residual_weights = residual_weights[active]


def to_unweighted_sets(sets: WeightedSets) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer-weighted sets into unweighted sets with one distinct element per occurrence.

    Returns the set indices and the elements.
    """
    element_idx, occurrence = expand_counts(sets.weights)
    return (
        sets.owners[element_idx],
        sets.elements[element_idx] + occurrence.view(np.uint64) * GOLDEN_GAMMA,
    )


def weighted_jaccard(
    sets: WeightedSets,
    left: slice = slice(None),
    right: slice = slice(None),
    columns_at_a_time: int = 4096,
) -> np.ndarray:
    """Compute the exact `left` by `right` weighted Jaccard matrix for a small batch of sets."""
    set_ids, elements = to_unweighted_sets(sets)
    order = np.argsort(elements)
    doc_freqs = np.diff(find_run_starts(elements[order]), append=len(elements))
    rows = set_ids[order[np.repeat(doc_freqs > 1, doc_freqs)]]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    offsets = counts_to_offsets(doc_freqs)
    set_sizes = np.bincount(set_ids, minlength=sets.size)
    indices = np.arange(sets.size)
    intersection = np.zeros((len(indices[left]), len(indices[right])))
    for start in range(0, len(doc_freqs), columns_at_a_time):
        stop = min(start + columns_at_a_time, len(doc_freqs))
        incidence = np.zeros((sets.size, stop - start), np.float32)
        chunk = slice(offsets[start], offsets[stop])
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersection += incidence[left] @ incidence[right].T
    intersection = np.where(
        indices[left, None] == indices[right], set_sizes[right], intersection
    )
    return intersection / np.maximum(
        1, set_sizes[left, None] + set_sizes[right] - intersection
    )
