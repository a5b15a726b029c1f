"""Test batched CRC32 against zlib and importance resampling against a brute-force reference."""

import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import documents, sort_rows, edge_case_rows, random_text, sha256
from tests.support import read_input_rows, collect_sorted_tuples
from wardlens.llm import queries, resampling
from wardlens.llm.crc_matrices import ROW_WIDTH, crc32_batch
from wardlens.llm.resampling import (
    SamplingConfig,
    HashedNgramFeatures,
    fit_importance,
    filter_sampled,
    resample,
)


def plain_noise(id_, seed):
    uniform = (int(sha256(f"{seed}:{id_}")[:8], 16) + 0.5) / 2**32
    return math.floor(-1000 * math.log(-math.log(uniform)))


def brute_force_resample(
    rows,
    target_texts,
    features=HashedNgramFeatures(),
    config=SamplingConfig(),
    noise_fn=plain_noise,
):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text):
        words = tokenize(text)
        return [
            zlib.crc32(b" ".join(words[start : start + n])) % features.buckets
            for n in range(1, features.longest_run + 1)
            for start in range(len(words) - n + 1)
        ]

    raw_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    raw_total = raw_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    scored_rows = []
    for id_, text in rows:
        log_ratios = [
            math.floor(
                1000
                * math.log(
                    (target_counts[bucket] + 1)
                    * raw_total
                    / ((raw_counts[bucket] + 1) * target_total)
                )
            )
            for bucket in hash_ngrams(text)
        ]
        weight = sum(log_ratios) // max(1, len(log_ratios))
        score = None if id_ is None else weight + noise_fn(id_, config.seed)
        scored_rows.append(
            [id_, len(tokenize(text)), len(log_ratios), weight, score, None]
        )
    eligible = [
        row for row in scored_rows if row[1] >= config.min_words and row[0] is not None
    ]
    eligible.sort(key=lambda row: (-row[4], row[0], row[1]))
    for rank, row in enumerate(
        eligible[: len(eligible) * config.percent // 100], start=1
    ):
        row[5] = rank
    return sort_rows(map(tuple, scored_rows))


def test_crc32_batch_matches_zlib_across_lengths():
    rng = random.Random(0)
    lengths = [*range(3 * ROW_WIDTH + 2), *range(20), 1000, 37 * ROW_WIDTH, 300_001]
    values = [rng.randbytes(length) for length in lengths] + [
        bytes(5),
        bytes(2 * ROW_WIDTH),
    ]
    assert crc32_batch(pa.array(values)).tolist() == [
        zlib.crc32(value) for value in values
    ]
    assert crc32_batch(pa.array([b""])).tolist() == [0]
    assert crc32_batch(pa.array([], pa.binary())).tolist() == []


@pytest.mark.parametrize(
    "features",
    [HashedNgramFeatures(), HashedNgramFeatures(3, 97)],
    ids=["words", "runs"],
)
def test_resample_matches_brute_force_on_edge_cases(spark, features):
    texts = [random_text(15 + seed % 10, seed, "abcÉé") for seed in range(60)]
    texts += ["Up UP up_É é-x[y]z`@09:/", "x" * 100_000, "?! ..."]
    rows = [*enumerate(texts, start=-2), *edge_case_rows()]
    target_texts = [random_text(99, 0, "abÉ"), None, ""]
    docs = documents(spark, rows)
    config = SamplingConfig(percent=80)
    importance = fit_importance(
        docs, documents(spark, enumerate(target_texts)), features
    )
    assert collect_sorted_tuples(
        resample(docs, importance, config)
    ) == brute_force_resample(rows, target_texts, features, config)


def test_ties_at_cutoff_are_broken_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(resampling, "_noise", lambda seed: 0)
    rows = [(id_, "wanted" if id_ == 7 else "same") for id_ in range(10)]
    docs = documents(spark, rows)
    config = SamplingConfig(percent=39, min_words=1)
    importance = fit_importance(docs, documents(spark, [(0, "wanted " * 9)]))
    ranked_df = resample(docs, importance, config).dropna()
    assert collect_sorted_tuples(ranked_df, "rank", "doc_id") == [
        (1, 7),
        (2, 0),
        (3, 1),
    ]
    sampled_df = filter_sampled(docs, importance, config)
    assert sampled_df.columns == docs.columns and collect_sorted_tuples(
        sampled_df, "doc_id"
    ) == [(0,), (1,), (7,)]


@pytest.mark.parametrize(
    "rows", [[], [(1, random_text(30, 0))]], ids=["no rows", "too few to draw"]
)
def test_empty_or_tiny_corpus_yields_no_samples(spark, rows):
    docs = documents(spark, rows)
    result_df = resample(docs, fit_importance(docs, documents(spark, [])))
    assert collect_sorted_tuples(result_df) == brute_force_resample(rows, [])


def test_importance_resampling_query_matches_brute_force(spark, medium_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_input_rows(medium_dir, "documents")
    ]
    expected = brute_force_resample(
        rows, [row["text"] for row in read_input_rows(medium_dir, "benchmark")]
    )
    result_df = queries.importance_resampling(spark, medium_dir)
    assert collect_sorted_tuples(result_df) == [
        (id_, *rest) for id_, _, *rest in expected
    ]
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
