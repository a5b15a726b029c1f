"""Tests for suffix sorting and duplicate span removal against brute force."""

import os
import subprocess
import sys
from itertools import groupby
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import FileSystem

from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    sha256,
    replace_random_words,
)
from tests.support import read_input_rows, collect_sorted_tuples
from wardlens.llm import anchors, queries, spill
from wardlens.llm.repeats import remove_duplicate_spans
from wardlens.llm.spill import Tape, Workspace
from wardlens.llm.suffix_sort import sorted_suffixes

# Sorts a small warm-up shard, then a lazily generated large one, and prints the increase in peak
# resident memory (RSS) in bytes. The small alphabet forces both sorts to recurse.
SORT_MEMORY_SCRIPT = r"""
import re, sys
import numpy as np
from wardlens.llm.spill import Tape, Workspace
from wardlens.llm.suffix_sort import sorted_suffixes

def sort(blocks):
    space = Workspace(sys.argv[1], block=1 << 13, resident=1 << 18, fan_out=16)
    parts = (np.random.default_rng(n).integers(0, 4, 1 << 12, np.uint8) for n in range(blocks))
    assert sum(map(len, sorted_suffixes(Tape(space, np.uint8, parts)))) == blocks << 12
    return int(re.search(r"VmHWM:\s*(\d+)", open("/proc/self/status").read())[1]) << 10

before = sort(32)
print(sort(int(sys.argv[2]) >> 12) - before)
"""


def brute_force_repeats(rows, length):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in encoded_rows if row[0] is not None):
        for i in range(len(text) - length + 1):
            first_doc_by_window.setdefault(text[i : i + length], doc_id)
    for doc_id, text in encoded_rows:
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[i : i + length]] < doc_id
            ):
                duplicate_mask[i : i + length] = True
        duplicate_runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        deduplicated = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(text), [
            (run[0], run[-1] + 1) for run in duplicate_runs
        ], deduplicated


def assert_suffixes_sorted(text, space):
    chunks = sorted_suffixes(Tape(space, np.uint8, [np.frombuffer(text, np.uint8)]))
    actual = [
        (text[position:], lcp)
        for chunk in chunks
        for position, lcp in chunk[["position", "shared"]]
    ]
    suffixes = sorted((text[position:] for position in range(len(text))), reverse=True)
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert actual == [*zip(suffixes, lcp_lengths)]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.sampled_from(b"\x00ab\xff"), max_size=60),
    st.integers(1, 4),
    st.booleans(),
)
def test_suffix_and_lcp_arrays_match_brute_force(
    tmp_path_factory, pattern, repeats, on_disk
):
    workspace = (
        Workspace(str(tmp_path_factory.getbasetemp()), 7, 10, 3)
        if on_disk
        else Workspace()
    )
    assert_suffixes_sorted(bytes(pattern * repeats), workspace)


@pytest.mark.parametrize("block", [16, 1000])
def test_sorts_long_constant_and_monotonic_runs_at_every_recursion_depth(
    tmp_path, block
):
    monotonic_runs = bytes([*range(40), *range(40, 0, -1)])
    interleaved_runs = b"".join(bytes([200, value]) for value in monotonic_runs)
    for text in (
        bytes(99),
        b"b" * 40 + b"a" * 30 + b"c" + b"a" * 31,
        monotonic_runs * 4,
        interleaved_runs * 3,
    ):
        assert_suffixes_sorted(text, Workspace(str(tmp_path), block, 10, 3))
    assert not list(tmp_path.iterdir())


def test_spills_to_non_local_filesystem(monkeypatch):
    mock_fs = Mock(wraps=FileSystem.from_uri("mock:")[0])
    monkeypatch.setattr(
        spill, "locate", lambda uri: (mock_fs, uri.removeprefix("store://"))
    )
    assert_suffixes_sorted(
        random_text(60, 0, "ab").encode() * 2, Workspace("store://spill", 32, 10)
    )
    assert mock_fs.open_output_stream.call_count == mock_fs.delete_file.call_count > 100


@pytest.mark.skipif(
    sys.platform != "linux", reason="reads the memory of a process from /proc"
)
def test_peak_memory_growth_is_under_one_third_of_shard_size(tmp_path):
    shard_bytes = 12 << 20
    command = [
        sys.executable,
        "-c",
        SORT_MEMORY_SCRIPT,
        str(tmp_path),
        str(shard_bytes),
    ]
    assert (
        int(subprocess.check_output(command, cwd=Path(__file__).parents[2]))
        < shard_bytes / 3
    )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("max_shard_bytes", [1 << 28, 2000], ids=["roomy", "crowded"])
def test_removes_duplicate_spans_from_all_but_first_document(spark, max_shard_bytes):
    text = random_text(300, 1)
    frequent_passage = random_text(60, 2)
    boundary_texts = [
        "A" + "q" * 20 + "r" * 29 + "B",
        "C" + "q" * 20 + "r" * 29 + "D",
        "é" * 25,
        "é" * 26,
    ]
    texts = [
        text + text,
        text,
        text[:70],
        text[70:],
        text[45:94],
        *boundary_texts,
        "z" * 70_000,
        "z" * 300,
    ]
    texts += [replace_random_words(text, 8, seed) for seed in range(5)]
    texts += [
        f"{random_text(3, seed)} {frequent_passage} {random_text(3, -seed)}"
        for seed in range(10, 10 + 9 * anchors.FREQUENT)
    ]
    rows = [*enumerate(texts, start=-3), *edge_case_rows(), (None, text), (9005, text)]
    result_df = remove_duplicate_spans(
        documents(spark, rows), max_shard_bytes=max_shard_bytes
    )
    assert collect_sorted_tuples(result_df) == sort_rows(brute_force_repeats(rows, 50))


@pytest.mark.parametrize("length", [2, 13])
def test_short_windows_and_small_alphabet_in_simulated_large_corpus(
    spark, tmp_path, monkeypatch, length
):
    monkeypatch.setattr(anchors, "_SEGMENTS_PER_ANCHOR", 1)
    rows = [(seed // 2, random_text(15, seed, "ab")) for seed in range(120)]
    result_df = remove_duplicate_spans(
        documents(spark, rows), length, Workspace(str(tmp_path), 256, 512)
    )
    assert collect_sorted_tuples(result_df) == sort_rows(
        brute_force_repeats(rows, length)
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_duplicate_spans(documents(spark, [])).isEmpty()


def test_suffix_array_dedup_query_matches_brute_force(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_input_rows(small_dir, "documents")
    ]
    assert collect_sorted_tuples(
        queries.suffix_array_dedup(spark, small_dir)
    ) == sort_rows(
        (
            doc_id,
            num_bytes,
            num_bytes - len(deduplicated),
            len(spans),
            sha256(deduplicated),
        )
        for doc_id, num_bytes, spans, deduplicated in brute_force_repeats(rows, 50)
    )
