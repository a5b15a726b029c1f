"""Tests for segment summaries and hard negative mining against brute-force all-pairs scoring."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents
from tests.support import read_input_rows, collect_sorted_tuples
from wardlens.llm import queries
from wardlens.llm.hard_negatives import (
    MiningConfig,
    mine_hard_negatives,
    summarise_embeddings,
)
from wardlens.llm.segment_summaries import (
    SummarisedVectors,
    exact_scores,
    prune_candidate_pairs,
    summaries,
)

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_triples(rows, anchor_stride):
    rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    triples = []
    for anchor_id, anchor_vector, anchor_label in (
        row for row in rows if row[0] % anchor_stride == 0
    ):
        ranked = sorted(
            (
                -sum(a * b for a, b in zip(anchor_vector, vector)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, vector, label in rows
            if vec_id != anchor_id and len(vector) == len(anchor_vector)
        )
        for positive_score, positive_id in [
            (-sort_key, vec_id) for sort_key, vec_id, same_label in ranked if same_label
        ][:5]:
            negatives = [
                (vec_id, -sort_key)
                for sort_key, vec_id, same_label in ranked
                if not same_label
            ]
            in_band = [
                negative
                for negative in negatives
                if 50 * positive_score <= 100 * negative[1] <= 95 * positive_score
            ]
            for rank, (negative_id, negative_score) in enumerate(in_band[:3], start=1):
                triples.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        positive_score,
                        negative_score,
                    )
                )
    return sorted(triples)


def summarised(vectors):
    return SummarisedVectors(vectors, summaries(vectors))


@pytest.mark.parametrize("width", [1, 2, 7, 64, 301])
@pytest.mark.parametrize("largest", [2, 200, 10**8])
def test_pruning_keeps_pairs_whose_score_equals_the_bounds(width, largest):
    vectors = np.random.default_rng(width).integers(-largest, largest, (40, width))
    summarised_vectors = summarised(vectors)
    scores = vectors @ vectors.T
    for shift in (0, 1, 7):
        pair_mask = np.roll(np.eye(40, dtype=bool), shift, axis=1)
        for candidate_mask in (pair_mask, np.ones((40, 40), bool)):
            assert prune_candidate_pairs(
                summarised_vectors,
                summarised_vectors,
                candidate_mask,
                scores[pair_mask],
                scores[pair_mask],
            )[pair_mask].all()
            assert (
                exact_scores(summarised_vectors, summarised_vectors, candidate_mask)[
                    candidate_mask
                ]
                == scores[candidate_mask]
            ).all()


def test_summaries_prune_most_pairs_for_high_and_low_score_bands():
    vectors = np.random.default_rng(0).normal(0, 32, (300, 64)).astype(int)
    summarised_vectors = summarised(vectors)
    candidate_mask = np.ones((300, 300), bool)
    lower = np.full(300, 35_000)
    upper = np.full(300, 10**6)
    assert (
        prune_candidate_pairs(
            summarised_vectors, summarised_vectors, candidate_mask, lower, upper
        ).mean()
        < 0.05
    )
    assert (
        prune_candidate_pairs(
            summarised_vectors, summarised_vectors, candidate_mask, -upper, -lower
        ).mean()
        < 0.05
    )


def test_triples_match_brute_force_with_ties_label_skew_and_multiple_tiles(spark):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-3, 4, (2400, 12)) / 256
    vectors[::3] = vectors[0]
    labels = np.where(rng.random(2400) < 0.4, 0, rng.integers(1, 500, 2400))
    rows = list(zip(range(-200, 2200), vectors.tolist(), labels.tolist()))
    summarised_df = summarise_embeddings(documents(spark, rows, EMBEDDINGS_SCHEMA))
    triples_df = mine_hard_negatives(
        summarised_df, F.col("vec_id") % 20 == 0, MiningConfig(tile_anchors=32)
    )
    assert collect_sorted_tuples(triples_df) == brute_force_triples(rows, 20)


def test_invalid_rows_are_ignored_and_score_band_is_inclusive(spark):
    def make_vectors(*scores):
        return [[score / 256, 0.0] for score in scores]

    rows = [
        *zip(range(7), make_vectors(1, 100, 96, 95, 50, 49, -5), [1, 1, 2, 2, 2, 2, 1])
    ]
    rows += [(50, [0.0], 1), (51, [0.001], 1), (52, [-0.001], 2), (100, [1.0] * 3, 9)]
    rows += [
        (150, [1e6] * 4, 1),
        (151, [1e6 + 1 / 256] * 4, 1),
        (152, [9e5 + 1 / 256] * 4, 2),
    ]
    invalid_vectors = [
        None,
        [],
        [0.3, None],
        [0.3, math.nan],
        [0.3, math.inf],
        [0.3, 1e300],
    ]
    ignored_rows = [(200 + n, vector, 2) for n, vector in enumerate(invalid_vectors)]
    ignored_rows += [
        (300, [0.3, 0.0], None),
        (None, [0.3, 0.0], 2),
        rows[3],
        (4, [0.3, 0.0], 3),
    ]
    triples_df = queries.build_training_triples(
        documents(spark, rows + ignored_rows, EMBEDDINGS_SCHEMA)
    )
    expected = brute_force_triples(rows, 50)
    assert expected[:3] == [
        (0, 1, 1, 3, 100, 95),
        (0, 1, 2, 4, 100, 50),
        (50, 51, 1, 52, 0, 0),
    ]
    assert collect_sorted_tuples(triples_df) == expected and len(expected) == 4


def test_empty_input_returns_no_rows(spark):
    assert queries.build_training_triples(
        documents(spark, [], EMBEDDINGS_SCHEMA)
    ).isEmpty()


def test_triples_match_brute_force_on_sample_embeddings(spark, small_dir):
    rows = [tuple(row.values()) for row in read_input_rows(small_dir, "embeddings")]
    triples_df = queries.build_training_triples(
        queries.read_table(spark, small_dir, "embeddings")
    )
    assert collect_sorted_tuples(triples_df) == brute_force_triples(rows, 50)
    assert [dtype for _, dtype in triples_df.dtypes] == ["bigint"] * 2 + ["int"] + [
        "bigint"
    ] * 3
