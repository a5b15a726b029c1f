"""Tests for language identification: parity with a reference PPM coder and held-out accuracy."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
import pytest

from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support import collect_by_key, read_input_rows, collect_sorted_tuples
from wardlens.llm import language, queries

ALPHABETS = {"aa": "abcde", "oo": "opqré", "zz": "abcde"}
TRAINING_ROWS = [
    (n, random_text(60, n, letters), name)
    for name, letters in ALPHABETS.items()
    for n in range(8)
]


@cache
def plain_counts(training, order):
    context_counts = defaultdict(Counter)
    for sample in training:
        for i, byte in enumerate(sample):
            for depth in range(min(order, i) + 1):
                context_counts[sample[i - depth : i]][byte] += 1
    return context_counts


def reference_code_length(training, text, order):
    context_counts = plain_counts(tuple(training), order)
    bits = 0.0
    for i, byte in enumerate(text):
        excluded = set()
        for depth in range(min(order, i), -1, -1):
            if counts := context_counts[text[i - depth : i]]:
                total = len(counts) + sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                )
                bits += math.log2(total / (counts[byte] or len(counts)))
                excluded |= set(counts)
                if counts[byte]:
                    break
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return language.fit(
        documents(spark, [*TRAINING_ROWS, (50, "unlabelled", None), (51, None, "aa")])
    )


def test_code_lengths_match_reference_across_chunks(model, monkeypatch):
    monkeypatch.setattr(language, "_CHUNK_BYTES", 37)
    texts = [
        "",
        "a",
        random_text(30, 99, "abcdeo"),
        TRAINING_ROWS[0][1],
        "",
        "中 é\x00",
    ]
    for lang, actual in zip(
        model.trees, model.code_lengths(pa.array(texts)).T, strict=True
    ):
        training = [text.encode() for _, text, label in TRAINING_ROWS if label == lang]
        assert actual == pytest.approx(
            [reference_code_length(training, text.encode(), 4) for text in texts]
        )


def test_prediction_handles_edge_cases_and_ties(spark, model):
    rows = [
        (1, random_text(20, 50, "abcde"), "oo"),
        (2, random_text(20, 51, "opqré")),
        (3, "12 ?!"),
        *edge_case_rows(),
    ]
    predictions = collect_sorted_tuples(
        language.predict_language(documents(spark, rows), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert predictions[:2] == [(1, "aa", 0.5), (2, "oo", 1.0)]
    assert predictions[2:6] == [
        (doc_id, "und", 0.0) for doc_id in (3, 9000, 9001, 9002)
    ]
    assert len(predictions) == len(rows)
    assert all(
        lang in ALPHABETS and 0 < score <= 1 for _, lang, score in predictions[6:]
    )
    assert language.predict_language(documents(spark, []), model).isEmpty()


def test_filter_drops_documents_matching_no_language(spark, model):
    docs = documents(
        spark, enumerate([random_text(9, 0, "opqré"), "这是另一种文字", "123", None])
    )
    filtered_df = language.filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns and collect_sorted_tuples(
        filtered_df, "doc_id"
    ) == [(0,)]
    empty_model = language.fit(docs)
    assert set(
        collect_sorted_tuples(language.predict_language(docs, empty_model), "lang_pred")
    ) == {("und",)}
    assert collect_sorted_tuples(
        language.filter_by_language(docs, empty_model), "doc_id"
    ) == [(0,), (1,)]


def test_rare_language_keeps_all_ngrams_under_class_imbalance(spark):
    majority_rows = [(n, random_text(300, n), f"large {n % 30}") for n in range(600)]
    rare_text = random_text(12, 0, "αβγδε")
    model = language.fit(documents(spark, [*majority_rows, (600, rare_text, "rare")]))
    text = random_text(9, 1, "αβγδε")
    assert len(model.trees) == 31
    assert model.code_lengths(pa.array([text]))[0, -1] == pytest.approx(
        reference_code_length([rare_text.encode()], text.encode(), 4)
    )
    predictions_df = language.predict_language(documents(spark, [(1, text)]), model)
    assert collect_sorted_tuples(predictions_df, "lang_pred") == [("rare",)]


def test_model_loads_from_filesystem_accessible_only_to_spark(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.models.link./shared", tmp_path.as_uri())
    language.fit(
        documents(spark, TRAINING_ROWS), order=2, path="viewfs://models/shared/trees"
    )
    model = language.load(spark, "viewfs://models/shared/trees")
    predictions_df = language.predict_language(
        documents(spark, [(1, random_text(9, 0, "opqré"))]), model
    )
    assert model.order == 2 and collect_sorted_tuples(predictions_df, "lang_pred") == [
        ("oo",)
    ]


def test_language_id_query_matches_reference_coder(spark, small_dir):
    rows = read_input_rows(small_dir, "documents")
    training = defaultdict(list)
    for row in rows:
        if zlib.crc32(str(row["doc_id"]).encode()) % 5:
            training[row["lang"]].append(row["text"].encode())
    predictions = collect_by_key(queries.language_id(spark, small_dir), "doc_id")
    for row in rows:
        text, prediction = row["text"].encode(), predictions[row["doc_id"]]
        bits, expected_lang = min(
            (reference_code_length(samples, text, 4), lang)
            for lang, samples in training.items()
        )
        assert prediction["lang_pred"] == expected_lang
        assert prediction["bits_per_byte"] == pytest.approx(bits / len(text))


def test_language_id_query_is_accurate_on_held_out_documents(spark, medium_dir):
    predictions = collect_by_key(queries.language_id(spark, medium_dir), "doc_id")
    rows = read_input_rows(medium_dir, "documents")
    assert {doc_id: row["held_out"] for doc_id, row in predictions.items()} == {
        row["doc_id"]: zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0 for row in rows
    }
    is_correct = [
        predictions[row["doc_id"]]["lang_pred"] == row["lang"]
        for row in rows
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert sum(is_correct) / len(is_correct) >= 0.98


def test_held_out_labels_are_excluded_from_training(spark):
    rows = [
        (n, "text", "out" if zlib.crc32(str(n).encode()) % 5 == 0 else "in")
        for n in range(30)
    ]
    model = queries.fit_language_model(documents(spark, [*rows, (None, "text", "out")]))
    assert list(model.trees) == ["in"]
