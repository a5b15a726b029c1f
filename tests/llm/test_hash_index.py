"""Tests for exact deduplication and its extendible hash index against a dict-based reference."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import documents, sort_rows, edge_case_rows, random_text, sha256
from tests.support import read_input_rows, collect_dicts, collect_sorted_tuples
from wardlens.llm import queries
from wardlens.llm.hash_index import HashIndex, Layout, exact_copies


def brute_force_exact_duplicates(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    keep_ids = {
        text: max(set(ids) - {None}, default=None) for text, ids in ids_by_text.items()
    }
    return sort_rows(
        (doc_id, keep_ids[text], len(ids), doc_id == keep_ids[text], sha256(text))
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


@pytest.mark.parametrize(
    "layout",
    [Layout(1, 5000), Layout(2, 5000, key_bits=4)],
    ids=["splits", "collisions"],
)
def test_only_byte_identical_texts_are_duplicates(spark, layout):
    texts = [
        *(random_text(8, n % 150) for n in range(400)),
        *["hot"] * 200,
        "Hot",
        "hot ",
        "é",
        "é",
    ]
    rows = [*enumerate(texts, start=-5), *edge_case_rows(), (None, "hot")]
    assert collect_sorted_tuples(
        exact_copies(documents(spark, rows), layout)
    ) == brute_force_exact_duplicates(rows)


def test_add_reuses_unchanged_buckets_and_preserves_previous_generation(
    spark, tmp_path
):
    old_index = HashIndex(str(tmp_path / "my index"), Layout(1, 5000))
    old_index = old_index.add(
        documents(spark, [(n, random_text(8, n)) for n in range(200)])
    )
    new_docs = documents(spark, [(500, random_text(8, 3)), (501, "new")])
    new_index = old_index.add(new_docs)
    assert collect_sorted_tuples(
        old_index.look_up(new_docs), "doc_id", "keep_id", "group_size"
    ) == [(500, 3, 1), (501, None, 0)]
    assert collect_sorted_tuples(
        new_index.look_up(new_docs), "doc_id", "keep_id", "group_size"
    ) == [(500, 500, 2), (501, 501, 1)]
    old_buckets, new_buckets = (
        collect_dicts(spark.read.parquet(index.directory))
        for index in (old_index, new_index)
    )
    assert (
        sum(0.5 ** bucket["depth"] for bucket in new_buckets) == 2
        and len(old_buckets) > 25
    )
    assert len({bucket["depth"] for bucket in old_buckets}) > 1
    assert (
        1
        <= len(
            {bucket["path"] for bucket in old_buckets}
            - {bucket["path"] for bucket in new_buckets}
        )
        <= 2
    )


def test_lookup_reads_only_the_matching_bucket(spark, tmp_path):
    index = HashIndex(str(tmp_path), Layout(2, 5000))
    index = index.add(documents(spark, [(n, random_text(8, n)) for n in range(100)]))
    for bucket_file in tmp_path.glob("*/buckets/*/*.parquet"):
        if 7 not in pq.read_table(bucket_file)["keep_id"].to_pylist():
            bucket_file.write_text("spoilt on purpose, for the test")
    assert collect_sorted_tuples(
        index.look_up(documents(spark, [(500, random_text(8, 7))])), "keep_id"
    ) == [(7,)]


def test_exact_dedup_query_matches_brute_force(spark, medium_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_input_rows(medium_dir, "documents")
    ]
    assert collect_sorted_tuples(
        queries.exact_dedup(spark, medium_dir)
    ) == brute_force_exact_duplicates(rows)
