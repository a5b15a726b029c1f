"""Tokenize texts and extract spelling, shape and word class features for each distinct word."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlens.llm.arrays import flatten_texts, offsets_to_row_indices, extract_slices
from wardlens.llm.word_classes import CLASSES, STREET_SUFFIXES

# Shape and class IDs start at 1; 0 is reserved for padding beyond the text boundaries.
SHAPES = (
    *(
        "edge",
        "sign",
        "stop",
        "comma",
        "break",
        "year",
        "postcode",
        "number",
        "coded",
        "echo",
    ),
    *(
        "initial",
        "upper",
        "lower",
        "capital",
        "compound",
        "mixed",
        "caseless",
        "mailbox",
    ),
)
WORD_CLASSES = ("edge", "unlisted", "street_compound", *CLASSES)

_BLANK, _LETTER, _SIGN, _BREAK = range(4)
_BYTE_KINDS = np.array(
    [
        (
            _LETTER
            if byte >= 0x80 or chr(byte).isalnum()
            else _SIGN if byte > 0x20 else _BLANK
        )
        for byte in range(256)
    ],
    np.uint8,
)
_BYTE_KINDS[ord("\n")] = _BREAK


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch of texts, with each token's row index, byte range, shape and word ID.

    Words are lowercased, and the IDs in `word` index into `spellings` and `classes`.
    """

    data: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    shapes: np.ndarray
    word: np.ndarray
    spellings: pa.Array
    classes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        data, offsets = flatten_texts(texts)
        starts, stops = _token_ranges(data, offsets)
        encoded = extract_slices(data, starts, stops).dictionary_encode()
        unique_tokens = _decode_tokens(encoded.dictionary)
        token_ids = encoded.indices.to_numpy()
        shapes = _classify_shapes(unique_tokens)[token_ids]
        words = pc.utf8_lower(unique_tokens).dictionary_encode()
        repeats = np.flatnonzero(token_ids[1:] == token_ids[:-1])
        repeats = repeats[~np.isin(repeats + 1, np.searchsorted(starts, offsets))]
        shapes[repeats] = shapes[repeats + 1] = SHAPES.index("echo")
        # An email local part only suggests a name if it has two words, as in first.last@.
        at_idx = np.flatnonzero(data[starts[3:]] == ord("@")) + 3
        at_idx = at_idx[
            np.isin(data[starts[at_idx - 2]], tuple(b"._"))
            & (starts[at_idx - 1] == stops[at_idx - 3] + 1)
        ]
        at_idx = at_idx[
            (data[stops[at_idx - 1] - 1] > ord("9"))
            & (starts[at_idx] == stops[at_idx - 1])
        ]
        shapes[at_idx - 1] = shapes[at_idx - 3] = SHAPES.index("mailbox")
        word_ids = words.indices.to_numpy().astype(np.intp)[token_ids]
        vocab = words.dictionary
        row_indices = offsets_to_row_indices(starts, offsets)
        classes = _classify_words(vocab)
        return cls(
            data, offsets, row_indices, starts, stops, shapes, word_ids, vocab, classes
        )

    @property
    def endings(self) -> pa.Array:
        """The three-character suffix of each word in `spellings`."""
        return pc.utf8_slice_codeunits(self.spellings, -3)

    def code_points(
        self, row_indices: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets to code point offsets relative to the start of each text."""
        continuation_bytes = np.flatnonzero(self.data >> 6 == 2)
        endpoints = np.stack([byte_offsets, self.bounds[row_indices]])
        return np.subtract(
            *(endpoints - np.searchsorted(continuation_bytes, endpoints))
        )


def category_mask(
    ids: np.ndarray, categories: Sequence[str], *selected: str
) -> np.ndarray:
    """Return a mask of the `ids` whose name in `categories` is one of `selected`."""
    return np.isin(categories, selected)[ids]


def _token_ranges(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte ranges of alphanumeric, symbol and newline runs, split at text boundaries."""
    padded = np.pad(data, (0, 4))
    kinds = np.pad(_BYTE_KINDS[data], (0, 4))
    # These are the UTF-8 lead bytes for Latin-1 symbols and general punctuation.
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        kinds[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = _SIGN

    def find_byte_positions(char: str) -> np.ndarray:
        encoded = list(char.encode())
        positions = np.flatnonzero(data == encoded[0])[:, None] + np.arange(
            len(encoded)
        )
        return positions[(padded[positions] == encoded).all(axis=1)]

    kinds[find_byte_positions("\N{NO-BREAK SPACE}")] = _BLANK
    # Hyphens join any two words; apostrophes only join two uppercase letters, as in O'Brien.
    for char in "-'\N{RIGHT SINGLE QUOTATION MARK}":
        positions = find_byte_positions(char)
        neighbours = np.stack([positions[:, 0] - 1, positions[:, -1] + 1])
        is_joinable = (
            kinds[neighbours] == _LETTER
            if char == "-"
            else padded[neighbours] - np.uint8(65) < 26
        )
        kinds[positions[is_joinable.all(axis=0)]] = _LETTER
    kinds = kinds[: len(data)]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = kinds[1:] != kinds[:-1]
    is_boundary[offsets] = True
    return (
        np.flatnonzero(is_boundary[:-1] & (kinds > 0)),
        np.flatnonzero(is_boundary[1:] & (kinds > 0)) + 1,
    )


def _decode_tokens(tokens: pa.Array) -> pa.Array:
    try:
        return tokens.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [token.decode(errors="replace") for token in tokens.to_pylist()]
        )


def _classify_shapes(tokens: pa.Array) -> np.ndarray:
    data, offsets = flatten_texts(tokens)
    first_byte = data[offsets[:-1]]
    last_byte = data[offsets[1:] - 1]
    length = np.diff(offsets)
    is_symbol = (_BYTE_KINDS[first_byte] == _SIGN) | np.isin(first_byte, (0xC2, 0xE2))
    is_upper = np.array(pc.utf8_is_upper(tokens))
    is_numeric = np.array(pc.ascii_is_decimal(tokens))
    is_title = np.array(pc.utf8_is_title(tokens))
    # Order matters: the first matching condition determines the shape.
    conditions = {
        "break": first_byte == ord("\n"),
        "stop": is_symbol
        & (np.isin(first_byte, tuple(b".!?")) | np.isin(last_byte, tuple(b".!?"))),
        "comma": first_byte == ord(","),
        "sign": is_symbol,
        "year": is_numeric & (length == 4) & np.isin(first_byte, tuple(b"12")),
        "postcode": is_numeric & (length == 5),
        "number": is_numeric & (length < 5),
        "coded": (first_byte <= ord("9")) | (last_byte <= ord("9")),
        "initial": is_upper & is_title & (np.array(pc.utf8_length(tokens)) == 1),
        "upper": is_upper,
        "lower": np.array(pc.utf8_is_lower(tokens)),
        "capital": is_title & np.array(pc.utf8_is_alpha(tokens)),
        "compound": is_title,
        "mixed": np.array(pc.not_equal(tokens, pc.ascii_lower(tokens))),
    }
    shape_ids = [SHAPES.index(name) for name in conditions]
    return np.select(list(conditions.values()), shape_ids, SHAPES.index("caseless"))


def _classify_words(vocab: pa.Array) -> np.ndarray:
    """Return each word's class ID. Hyphenated words use their first part, except street names."""
    lexicon = [word for words in CLASSES.values() for word in words]
    class_ids = [
        WORD_CLASSES.index(name) for name, words in CLASSES.items() for _ in words
    ]
    first_parts = pc.list_element(pc.split_pattern(vocab, "-", max_splits=1), 0)
    lexicon_indices = (
        pc.index_in(first_parts, pa.array(lexicon)).fill_null(-1).to_numpy()
    )
    classes = np.append(class_ids, WORD_CLASSES.index("unlisted"))[lexicon_indices]
    for suffix in STREET_SUFFIXES:
        is_street = pc.and_(pc.ends_with(vocab, suffix), pc.not_equal(vocab, suffix))
        classes[np.array(is_street)] = WORD_CLASSES.index("street_compound")
    return classes
