"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Texts are split into words and dictionary-encoded into blocks that store each distinct word once.
Spark applies the ranked merges to the bytes of those words, then assembles each text's token IDs
from the results. Words common to many blocks are encoded only once and cached in a size-bounded
lexicon that tasks read from shared storage. Texts are never shuffled, so frequent words and
duplicate texts do not create hot keys.

The vocabulary is a single literal. It appears only in plans without a shuffle of their own, because
Spark re-renders a plan, including its literals, after each stage.
"""

import base64
import json
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.arrays import build_list_array, chunk_text_batches
from wardlens.llm.frames import let, get_shuffle_partitions, stored, select_texts
from wardlens.llm.side_files import read_shared, distribute_files
from wardlens.llm.word_split import Splitter

# Every merge copies the accumulator array, so long words are processed in windows of this many
# bytes, plus an overlap of the last few preceding tokens.
WINDOW_BYTES = 64
_OVERLAP_TOKENS = 2

# Sentinel rank for pairs that cannot be merged, and the number of hash buckets in the rank map.
_NO_MERGE = (1 << 20) - 1
_BUCKETS = 1 << 15

# Every task reads the whole lexicon, so keep the file count low.
_LEXICON_FILES = 32

_BLOCK_SCHEMA = (
    "words array<binary>, known_ids array<array<int>>,"
    " docs array<struct<doc_id: bigint, words: array<int>>>"
)


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from byte strings to their merge rank, which is also their token ID."""

    ranks: dict[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        if max(self.ranks.values()) >= _NO_MERGE:
            raise ValueError(f"ranks must stay below {_NO_MERGE}")

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a rank file with one Base64-encoded piece and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls({base64.b64decode(piece): int(rank) for piece, rank in entries})


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    round_trip: bool = False,
    block_bytes: int = 4 << 20,
    lexicon_words: int = 1_000_000,
    lexicon_rows: int = 40_000,
) -> DataFrame:
    """Return `doc_id` and `token_ids` for every row, plus `decoded` bytes if `round_trip` is set.

    Special tokens are not used. Null or empty texts produce no tokens, and texts and words are
    never truncated. Null IDs and duplicate rows are preserved, other columns are ignored, and empty
    input produces empty output.

    Larger blocks re-encode fewer words but use about 15 times `block_bytes` of task memory. Block
    size is also capped by the session's Arrow batch size. The lexicon is only a performance
    optimization; it caches up to `lexicon_words` words from a sample of about `lexicon_rows` rows.
    """
    texts_df = select_texts(docs)
    splitter = Splitter.pinned(docs.sparkSession)
    sample_df = texts_df.sample(
        lexicon_rows / max(1, lexicon_rows, texts_df.count()), seed=0
    )
    extract_words = partial(
        _extract_block_words, splitter=splitter, block_bytes=block_bytes
    )
    common_words_df = (
        sample_df.mapInArrow(extract_words, "word binary")
        .filter(F.length("word") <= WINDOW_BYTES)
        .groupBy("word")
        .count()
        .orderBy(F.desc("count"), "word")
        .limit(lexicon_words)
    )
    vocab_literal = _vocabulary_literal(vocabulary)
    lexicon_files = _write_lexicon(common_words_df, vocab_literal)
    build_blocks = partial(
        _dictionary_encode_blocks,
        splitter=splitter,
        lexicon_files=lexicon_files,
        block_bytes=block_bytes,
    )

    def encode_doc(word_token_ids: Column, pieces: Column, doc: Column) -> Column:
        def build_row(token_ids: Column) -> Column:
            decoded_cols = (
                [_decode_token_ids(token_ids, pieces).alias("decoded")]
                if round_trip
                else []
            )
            return F.struct(
                doc["doc_id"].alias("doc_id"),
                token_ids.alias("token_ids"),
                *decoded_cols,
            )

        return let(
            F.flatten(
                F.transform(doc["words"], lambda word: F.get(word_token_ids, word))
            ),
            build_row,
        )

    def encode_block(pieces: Column, rank_map: Column) -> Column:
        word_token_ids = F.zip_with(
            "words",
            "known_ids",
            lambda word, cached_ids: F.coalesce(
                cached_ids, _encode_word(word, rank_map)
            ),
        )
        return let(
            word_token_ids,
            lambda ids: F.transform("docs", partial(encode_doc, ids, pieces)),
        )

    blocks_df = texts_df.mapInArrow(build_blocks, _BLOCK_SCHEMA)
    return blocks_df.select(F.inline(_with_vocabulary(vocab_literal, encode_block)))


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token IDs to bytes, skipping null and unknown IDs."""
    return _decode_token_ids(
        token_ids, _vocabulary_literal(vocabulary)["pieces"].cast("array<string>")
    )


def _decode_token_ids(token_ids: Column, pieces: Column) -> Column:
    # Spark's linear-time array join only supports strings. Binary/string casts preserve the bytes.
    return F.array_join(
        F.transform(token_ids, lambda token_id: F.get(pieces, token_id)), ""
    ).cast("binary")


def _write_lexicon(words: DataFrame, vocab_literal: Column) -> list[str]:
    """Write the words and their `ids` for all tasks to read, encoding them in a few large rows."""
    num_partitions = min(get_shuffle_partitions(words), _LEXICON_FILES)
    bucketed_df = words.withColumn(
        "part", F.pmod(F.hash("word"), F.lit(num_partitions))
    )
    grouped_df = (
        bucketed_df.repartitionById(num_partitions, "part")
        .groupBy("part")
        .agg(F.collect_list("word"))
    )

    def build_entries(_: Column, rank_map: Column) -> Column:
        return F.transform(
            "words",
            lambda word: F.struct(
                word.alias("word"), _encode_word(word, rank_map).alias("ids")
            ),
        )

    word_lists_df = stored(grouped_df.toDF("part", "words"), "common-words")
    lexicon_df = stored(
        word_lists_df.select(F.inline(_with_vocabulary(vocab_literal, build_entries))),
        "lexicon",
    )
    return distribute_files(words.sparkSession, lexicon_df.inputFiles())


def _vocabulary_literal(vocabulary: Vocabulary) -> Column:
    """Build a struct of `pieces` by rank and hash `buckets` of ranks, which Spark constant-folds."""
    pieces = [""] * (max(vocabulary.ranks.values()) + 1)
    buckets = [[] for _ in range(_BUCKETS)]
    for piece, rank in vocabulary.ranks.items():
        pieces[rank] = base64.b64encode(piece).decode()
        buckets[zlib.crc32(piece) % _BUCKETS].append(rank)
    vocab_json = json.dumps(
        {"pieces": pieces, "buckets": buckets}, separators=(",", ":")
    )
    return F.from_json(
        F.lit(vocab_json), "pieces array<binary>, buckets array<array<int>>"
    )


def _with_vocabulary(
    vocab_literal: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func` to the pieces and the rank map, which is bucketed as Spark map lookups are O(n)."""

    def unpack(vocabulary: Column) -> Column:
        def build_bucket_map(ranks: Column) -> Column:
            return F.map_from_arrays(
                F.transform(ranks, lambda rank: F.get(pieces, rank)), ranks
            )

        pieces = vocabulary["pieces"]
        lookup_tables = F.struct(
            pieces.cast("array<string>").alias("pieces"),
            F.transform(vocabulary["buckets"], build_bucket_map).alias("rank_map"),
        )
        return let(
            lookup_tables, lambda tables: func(tables["pieces"], tables["rank_map"])
        )

    return let(vocab_literal, unpack)


def _encode_word(word: Column, rank_map: Column) -> Column:
    """Return a word's token IDs by direct vocabulary lookup, falling back to BPE merging."""

    def lookup_rank(piece: Column) -> Column:
        return F.get(rank_map, F.crc32(piece).bitwiseAND(_BUCKETS - 1).cast("int"))[
            piece
        ]

    def get_span_rank(start: Column, stop: Column) -> Column:
        return lookup_rank(F.substring(word, start + 1, stop - start))

    def to_token_ids(boundaries: Column) -> Column:
        return _build_array(
            F.size(boundaries) - 1,
            lambda i: get_span_rank(F.get(boundaries, i), F.get(boundaries, i + 1)),
        )

    def find_boundaries(length: Column) -> Column:
        single_window = _merge_byte_pairs(
            F.lit(0), length, get_span_rank, bits=WINDOW_BYTES.bit_length()
        )
        return F.when(length <= WINDOW_BYTES, single_window).otherwise(
            _merge_in_windows(length, get_span_rank)
        )

    whole_word_id = lookup_rank(word)
    merged_ids = let(let(F.length(word), find_boundaries), to_token_ids)
    return F.when(whole_word_id.isNotNull(), F.array(whole_word_id)).otherwise(
        merged_ids
    )


def _merge_in_windows(
    length: Column, rank_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return a word's token boundaries from 0 to `length`, merging one window at a time.

    If the tokenizations of two overlapping spans share a token, no merge in the combined span
    crosses either boundary of that token. Each window is therefore merged from the start of a
    preceding token, and the result is valid if it reproduces that token. Otherwise, merging
    backtracks by one window.
    """

    def merge_next_window(runs: Column, _: Column) -> Column:
        overlap = F.element_at(runs, -1)
        start = F.get(overlap, 0)
        overlap_end = F.element_at(overlap, -1)

        def replace_last_runs(count: int, *new_runs: Column) -> Column:
            return F.concat(F.slice(runs, 1, F.size(runs) - count), F.array(*new_runs))

        def splice_or_backtrack(boundaries: Column) -> Column:
            num_committed = F.greatest(
                F.size(boundaries) - _OVERLAP_TOKENS - 1, F.lit(0)
            )
            next_runs = F.slice(boundaries, 1, num_committed), F.slice(
                boundaries, num_committed + 1, _OVERLAP_TOKENS + 1
            )
            is_valid = (start == 0) | (F.get(boundaries, 1) == F.get(overlap, 1))
            return F.when(is_valid, replace_last_runs(1, *next_runs)).otherwise(
                replace_last_runs(2, F.concat(F.element_at(runs, -2), overlap))
            )

        boundaries = _merge_byte_pairs(
            start, F.least(overlap_end + WINDOW_BYTES, length), rank_fn, bits=32
        )
        return F.when(
            overlap_end < length, let(boundaries, splice_or_backtrack)
        ).otherwise(runs)

    # Each backtrack undoes the run added by an earlier step, so there are fewer backtracks than
    # windows.
    max_steps = (2 * F.ceil(length / WINDOW_BYTES) - 1).cast("int")
    return F.flatten(
        F.aggregate(
            F.array_repeat(F.lit(0), max_steps), F.lit([[0]]), merge_next_window
        )
    )


def _merge_byte_pairs(
    first: Column, last: Column, rank_fn: Callable[[Column, Column], Column], bits: int
) -> Column:
    """Apply BPE merges between offsets `first` and `last` and return the token boundaries.

    Each part is packed into one integer, with its offset in the low `bits` bits and the rank of
    merging it with the next part in the high bits. The minimum value therefore identifies the
    leftmost merge with the lowest rank.
    """
    rank_multiplier = 1 << bits

    def unpack_offset(part: Column) -> Column:
        return part.bitwiseAND(rank_multiplier - 1).cast("int")

    def pack_part(start: Column, stop: Column) -> Column:
        return (
            F.coalesce(rank_fn(start, stop), F.lit(_NO_MERGE)) * rank_multiplier + start
        )

    def merge_at(parts: Column, merge_index: Column) -> Column:
        def get_updated_part(index: Column) -> Column:
            reranked_part = pack_part(
                unpack_offset(F.get(parts, index)),
                unpack_offset(F.get(parts, index + 3)),
            )
            return (
                F.when(index > merge_index, F.get(parts, index + 1))
                .when(index < merge_index - 1, F.get(parts, index))
                .otherwise(reranked_part)
            )

        return _build_array(F.size(parts) - 1, get_updated_part)

    def merge_best_pair(parts: Column, _: Column) -> Column:
        best_part = F.array_min(parts)
        merged_parts = let(
            F.array_position(parts, best_part).cast("int") - 1, partial(merge_at, parts)
        )
        return F.when(best_part < _NO_MERGE * rank_multiplier, merged_parts).otherwise(
            parts
        )

    def build_initial_part(start: Column) -> Column:
        # Sentinels: a null before the first byte and an empty part after the last.
        trailing_case = F.when(start + 2 > last, start + _NO_MERGE * rank_multiplier)
        return trailing_case.when(start >= first, pack_part(start, start + 2))

    def to_boundaries(parts: Column) -> Column:
        return _build_array(
            F.size(parts) - 1, lambda index: unpack_offset(F.get(parts, index + 1))
        )

    initial_parts = F.transform(F.sequence(first - 1, last), build_initial_part)
    return F.aggregate(
        F.array_repeat(F.lit(0), last - first - 1),
        initial_parts,
        merge_best_pair,
        to_boundaries,
    )


def _build_array(size: Column, value: Callable[[Column], Column]) -> Column:
    """Build an array from `value(index)`, which is cheaper than slicing and concatenating."""
    return F.transform(F.array_repeat(F.lit(0), size), lambda _, index: value(index))


def _iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for block in chunk_text_batches(batches, block_bytes):
        # Arrow's allocator would otherwise retain memory freed by earlier blocks and tasks.
        pa.default_memory_pool().release_unused()
        yield block


def _extract_block_words(
    batches: Iterable[pa.RecordBatch], splitter: Splitter, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for block in _iter_text_blocks(batches, block_bytes):
        yield pa.record_batch({"word": splitter.split(block["text"])[0]})


def _dictionary_encode_blocks(
    batches: Iterable[pa.RecordBatch],
    splitter: Splitter,
    lexicon_files: list[str],
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block: distinct words, their cached token IDs, and texts as word indices."""
    lexicon = pa.concat_tables(map(read_shared, lexicon_files)).combine_chunks()
    for block in _iter_text_blocks(batches, block_bytes):
        words, word_indices = splitter.split(block["text"])
        docs = pa.StructArray.from_arrays(
            [block["doc_id"], word_indices], ["doc_id", "words"]
        )
        columns = {
            "words": words,
            "known_ids": _lookup_token_ids(words, lexicon),
            "docs": docs,
        }
        yield pa.record_batch(
            {
                name: build_list_array([0, len(values)], values)
                for name, values in columns.items()
            }
        )


def _lookup_token_ids(words: pa.Array, lexicon: pa.Table) -> pa.ListArray:
    """Return each word's token IDs from the lexicon, or null if it is missing.

    The hash table is built on `words` because it is the smaller side.
    """
    word_indices = pc.index_in(lexicon["word"], words).fill_null(len(words)).to_numpy()
    lexicon_indices = np.full(len(words) + 1, -1)
    lexicon_indices[word_indices] = np.arange(len(word_indices))
    return (
        lexicon["ids"]
        .take(pa.array(lexicon_indices[:-1], mask=lexicon_indices[:-1] < 0))
        .combine_chunks()
    )
