"""Pre-tokenize texts into the words that a byte-level BPE vocabulary encodes independently."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from wardlens.llm.arrays import flatten_texts, build_list_array

# The pre-tokenization regex used to train the public 50k byte-level vocabularies, and the Unicode
# version that tiktoken uses for its character classes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
UNICODE_VERSION = "16.0"

# Unicode whitespace characters, and the UTF-8 lead bytes of the non-ASCII ones.
_WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WHITE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


@dataclass(frozen=True)
class Splitter:
    """Pre-tokenizer for `SPLIT_PATTERN`, with explicit `letters` and `digits` character ranges."""

    letters: str
    digits: str

    @classmethod
    def pinned(cls, spark: SparkSession, version: str = UNICODE_VERSION) -> "Splitter":
        """Build a splitter pinned to one Unicode version, independent of the regex engines.

        The ranges come from Spark's bundled ICU library, which records when each character was added.
        """
        unicode_set = getattr(spark._jvm, "com.ibm.icu.text.UnicodeSet")

        def get_char_ranges(category: str) -> str:
            chars = unicode_set().addAll(
                unicode_set(f"[[:{category}:]&[:Age={version}:]]")
            )
            return chars.toPattern(False)[1:-1]

        return cls(get_char_ranges("L"), get_char_ranges("N"))

    @property
    def pattern(self) -> str:
        letters = self.letters
        digits = self.digits
        space = _WHITE_SPACE
        return (
            f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^{space}{letters}{digits}]+"
            f"|[{space}]+(?![^{space}])|[{space}]+"
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
        """Split non-null texts into distinct words (as bytes) and each text's indices into them."""
        phrases, phrase_offsets = _split_phrases(texts)
        words, phrase_word_ids = self._words(phrases.dictionary)
        word_ids = phrase_word_ids.take(phrases.indices)
        return words, build_list_array(
            word_ids.offsets.to_numpy()[phrase_offsets], word_ids.values
        )

    def _words(self, phrases: pa.Array) -> tuple[pa.Array, pa.ListArray]:
        # Fast path: most phrases are a single run of letters, which the pattern would not split.
        is_word = pc.match_substring_regex(
            phrases, rf"\A ?[{self.letters}]+\z"
        ).to_numpy(False)
        single_words = phrases.filter(is_word).cast(pa.binary())
        to_split = phrases.filter(~is_word).to_pylist()
        matches = pa.array(
            map(re.compile(self.pattern).findall, to_split), pa.list_(pa.binary())
        )
        words = pa.concat_arrays([single_words, matches.values]).dictionary_encode()
        offsets = np.append(
            np.arange(len(single_words)), len(single_words) + matches.offsets.to_numpy()
        )
        original_order = (
            np.where(
                is_word, np.cumsum(is_word), len(single_words) + np.cumsum(~is_word)
            )
            - 1
        )
        return words.dictionary, build_list_array(offsets, words.indices).take(
            original_order
        )


def _split_phrases(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at guaranteed word boundaries; return phrases and each text's first phrase index.

    Splits occur before a space not followed by whitespace, and between an ASCII letter and an ASCII
    non-letter. The regex then runs once per distinct phrase instead of over the full text.
    """
    data, offsets = flatten_texts(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-2] = data[:-1] == ord(" ")
    is_start[:-2] &= data[1:] > ord(" ")
    for lead_byte in _WHITE_SPACE_LEAD_BYTES:
        is_start[:-2] &= data[1:] != lead_byte
    # Ignore the lookahead at a text's last byte, since it reads into the next text.
    is_start[offsets - 1] = False
    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_start[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_start[offsets] = True
    boundaries = np.flatnonzero(is_start)
    phrases = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return phrases.dictionary_encode(), np.searchsorted(boundaries, offsets)
