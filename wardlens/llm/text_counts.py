"""Exact word, character-class and repetition counts used by the text quality rules."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.llm.arrays import (
    flatten_texts,
    find_marked_runs,
    offsets_to_row_indices,
    extract_slices,
    chunk_text_batches,
)

# The ASCII character classes to count, keyed by output field name.
CHAR_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_punctuation": string.punctuation,
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
}
COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *CHAR_CLASSES,
)
WINDOW_WORDS = 3

_CHUNK_BYTES = 1 << 18

# Lookup table from byte value to a bitmask of the `CHAR_CLASSES` it belongs to.
_CHAR_CLASS_BITS = sum(
    np.isin(np.arange(256), list(chars.encode())).astype(np.uint8) << bit
    for bit, chars in enumerate(CHAR_CLASSES.values())
)


def text_counts(text: Column) -> Column:
    """Return a struct column of `COUNT_FIELDS`, computed over the full text, which must be non-null.

    Words are separated by ASCII whitespace (space, and tab through carriage return), and
    `word_chars` counts their code points. Lines are split on line feeds and counted only if they
    contain a word; `n_dup_lines` counts those that duplicate an earlier line. `n_repeat_words`
    counts the words covered by a word trigram that occurs at least twice in the text.
    """
    return F.arrow_udf(
        _count_batch, ", ".join(f"{name} bigint" for name in COUNT_FIELDS)
    )(text)


def _count_batch(texts: pa.Array) -> pa.Array:
    chunks = chunk_text_batches([pa.record_batch({"text": texts})], _CHUNK_BYTES)
    return pa.concat_arrays([_count_chunk(chunk["text"]) for chunk in chunks])


def _count_chunk(texts: pa.Array) -> pa.StructArray:
    data, offsets = flatten_texts(texts)

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, offsets))

    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    word_starts, word_stops = find_marked_runs(~is_whitespace, offsets)
    word_ids = _factorize(extract_slices(data, word_starts, word_stops))
    line_starts, line_stops = find_marked_runs(data != ord("\n"), offsets)
    has_word = np.searchsorted(word_starts, line_starts) < np.searchsorted(
        word_starts, line_stops
    )
    line_starts = line_starts[has_word]
    line_stops = line_stops[has_word]
    line_ids = _factorize_pairs(
        offsets_to_row_indices(line_starts, offsets),
        _factorize(extract_slices(data, line_starts, line_stops)),
    )
    class_bits = _CHAR_CLASS_BITS[data]
    columns = [
        count_per_text(word_starts),
        np.diff(offsets)
        - count_per_text(np.flatnonzero(is_whitespace | (data >> 6 == 2))),
        count_per_text(line_starts),
        count_per_text(
            np.delete(line_starts, np.unique(line_ids, return_index=True)[1])
        ),
        count_per_text(
            word_starts[
                _repeated_window_mask(
                    word_ids, offsets_to_row_indices(word_starts, offsets)
                )
            ]
        ),
        *(
            count_per_text(np.flatnonzero(class_bits & (1 << bit) != 0))
            for bit in range(len(CHAR_CLASSES))
        ),
    ]
    return pa.StructArray.from_arrays(columns, COUNT_FIELDS)


def _repeated_window_mask(words: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    num_windows = max(0, len(words) - WINDOW_WORDS + 1)
    window_starts = np.flatnonzero(
        row_indices[:num_windows] == row_indices[WINDOW_WORDS - 1 :]
    )
    window_ids = row_indices[window_starts] * len(words) + words[window_starts]
    for step in range(1, WINDOW_WORDS):
        window_ids = _factorize_pairs(window_ids, words[window_starts + step])
    is_repeated = np.zeros(len(words), bool)
    is_repeated[
        window_starts[np.bincount(window_ids)[window_ids] > 1, None]
        + np.arange(WINDOW_WORDS)
    ] = True
    return is_repeated


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as dense integer codes, one per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _factorize(first * (second.max(initial=0) + 1) + second)
