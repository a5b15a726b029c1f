"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import random
import sys
from itertools import chain, product

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.llm.corpus import documents, sort_rows, edge_case_rows, random_text, sha256
from tests.support import create_df, read_input_rows, collect_sorted_tuples
from wardlens.llm import bpe, queries
from wardlens.llm.word_split import SPLIT_PATTERN, Splitter

EDGE_CASE_TEXTS = [
    "I'm sure they'll've  spaces \n\n and\ttabs   ",
    "a \xa0b  c 　 d \x85e \x1c f <|endoftext|> 12345 ١٢٣ 👩‍👩‍👧 é",
    "aaa aaaa aaaaa " + "a" * 255 + " " + "𝄞" * 255,
    "a" * 20_000,
    "\U000323b0's \U00010d4a's",
    "=" * 1001 + " " * 700 + random_text(1500, 1).replace(" ", ""),
]


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, tokenizer):
    rng = random.Random(0)
    alphabet = "  \n\t\r'stlre.,019éß中\xa0 ​—’　あ"
    fuzz_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(500)
    ]
    rows = [*enumerate([*EDGE_CASE_TEXTS, *fuzz_texts]), *edge_case_rows()]
    encoded_df = bpe.encode(
        documents(spark, rows), vocabulary, block_bytes=10_000, lexicon_words=500
    )
    actual = collect_sorted_tuples(
        encoded_df.withColumn("bytes", bpe.decode(F.col("token_ids"), vocabulary))
    )
    assert actual == sort_rows(
        (doc_id, tokenizer.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    )


def test_pretokenization_matches_tiktoken_for_every_code_point(spark):
    """The vocabulary merges any byte with `'`, `a` or `1`, so token ids reveal word boundaries."""
    tokens = [bytes([byte]) for byte in range(256)]
    tokens += [prefix + suffix for prefix in tokens for suffix in (b"'", b"a", b"1")]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference_tokenizer = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    no_split_tokenizer = tiktoken.Encoding(
        "", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
    )
    chars = [
        chr(code_point)
        for code_point in chain(range(0xD800), range(0xE000, sys.maxunicode + 1))
    ]
    splitter = Splitter.pinned(spark)
    for offset in range(0, len(chars), 1 << 14):
        text = "".join(
            f"{char}'s\n{char}a\n{char}1\n"
            for char in chars[offset : offset + (1 << 14)]
        )
        words, word_indices = splitter.split(pa.array([text]))
        token_ids = pa.array(
            map(no_split_tokenizer.encode_ordinary, words.cast(pa.string()).to_pylist())
        )
        assert (
            token_ids.take(word_indices.values)
            .flatten()
            .equals(pa.array(reference_tokenizer.encode_ordinary(text)))
        )


def test_windowed_encoding_matches_whole_word_encoding_when_merges_cascade(
    spark, monkeypatch
):
    monkeypatch.setattr(bpe, "WINDOW_BYTES", 3)
    rng = random.Random(0)
    alphabet = "cdefghijklmnopqrstuvwxyz"
    # Later pairs in the alphabet merge first, so each extra letter shifts all earlier token boundaries.
    tokens = [alphabet[i : i + 2] for i in reversed(range(len(alphabet) - 1))]
    ab_tokens = [
        "".join(letters)
        for length in range(2, 7)
        for letters in product("ab", repeat=length)
    ]
    tokens = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    tokens += map(str.encode, rng.sample(ab_tokens, 90))
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference_tokenizer = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = [alphabet[:length] for length in range(25)]
    texts += ["".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(300)]
    encoded_df = bpe.encode(documents(spark, enumerate(texts)), bpe.Vocabulary(ranks))
    assert collect_sorted_tuples(encoded_df) == [
        *enumerate(map(reference_tokenizer.encode_ordinary, texts))
    ]


def test_round_trip_plan_embeds_vocabulary_once_and_has_no_shuffle(spark, vocabulary):
    encoded_df = bpe.encode(
        documents(spark, [(1, "text")]), vocabulary, round_trip=True
    )
    plan = encoded_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and len(plan) < 25 * len(vocabulary.ranks)


def test_rank_ties_merge_leftmost_and_in_vocabulary_words_skip_merging(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"aa": 256,
        b"  ": 257,
        b"xyz": 300,
    }
    vocabulary = bpe.Vocabulary(ranks)
    encoded_df = bpe.encode(
        documents(spark, enumerate(["aaa  ", "xyz", "xyzx"])), vocabulary
    )
    assert collect_sorted_tuples(encoded_df) == [
        (0, [256, 97, 257]),
        (1, [300]),
        (2, [120, 121, 122, 120]),
    ]
    ids_df = create_df(spark, "ids array<int>", [([195, 299, None, 300, 9999],)])
    assert collect_sorted_tuples(
        ids_df.select(bpe.decode(F.col("ids"), vocabulary))
    ) == [(b"\xc3xyz",)]
    assert bpe.encode(documents(spark, []), vocabulary).isEmpty()


def test_empty_lexicon_does_not_change_token_ids(spark):
    vocabulary = bpe.Vocabulary(
        {bytes([byte]): byte for byte in range(256)} | {b"aa": 256}
    )
    encoded_df = bpe.encode(
        documents(spark, enumerate(["aaa", None])), vocabulary, lexicon_words=0
    )
    assert collect_sorted_tuples(encoded_df) == [(0, [256, 97]), (1, [])]


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="256 single bytes"):
        bpe.Vocabulary({b"a": 0})


def test_byte_bpe_query_matches_tiktoken(spark, small_dir, tokenizer):
    def compute_expected_columns(text):
        token_ids = tokenizer.encode_ordinary(text)
        return len(token_ids), sha256(",".join(map(str, token_ids))), sha256(text)

    expected = [
        (row["doc_id"], *compute_expected_columns(row["text"]))
        for row in read_input_rows(small_dir, "documents")
    ]
    assert collect_sorted_tuples(queries.byte_bpe(spark, small_dir)) == sort_rows(
        expected
    )
