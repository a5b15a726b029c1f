"""Tests for text quality metrics and the false rejection rate bound of calibrated cutoffs."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, sort_rows, edge_case_rows, random_text
from tests.support import (
    collect_by_key,
    create_df,
    read_input_rows,
    collect_sorted_tuples,
)
from wardlens.llm import queries
from wardlens.llm.quality_rules import (
    QualityPolicy,
    calibrate_cutoffs,
    apply_quality_rules,
    filter_by_quality,
    measure,
)
from wardlens.llm.risk_bounds import (
    binomial_cdf,
    count_certified_candidates,
    clopper_pearson_upper_bound,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
BASE_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_binomial_cdf_and_upper_bound_match_exact_values():
    rate = Fraction(1, 20)
    for errors, trials in [(0, 1), (0, 59), (3, 200), (20, 20), (700, 16_000)]:
        numerator = sum(
            math.comb(trials, k) * 19 ** (trials - k) for k in range(errors + 1)
        )
        assert binomial_cdf(errors, trials, 0.05) == pytest.approx(
            float(numerator * rate**trials)
        )
    assert clopper_pearson_upper_bound(0, 100, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 100)
    )
    assert binomial_cdf(
        4, 300, clopper_pearson_upper_bound(4, 300, 0.01)
    ) == pytest.approx(0.01)
    assert (
        clopper_pearson_upper_bound(5, 5, 0.05)
        == clopper_pearson_upper_bound(0, 0, 0.05)
        == 1
    )


def test_fixed_sequence_testing_stops_at_first_failure():
    assert count_certified_candidates([0, 1, 9, 0], 100, 0.05, 0.05) == 2
    assert [
        count_certified_candidates([0], trials, 0.05, 0.05) for trials in (0, 58, 59)
    ] == [0, 0, 1]


def test_counts_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "é𝄞",
        "#|",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        "\x0b",
        "\xa0",
        "\x1c",
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(500)
    ]
    boundary_texts = [
        random_text(49, 0),
        random_text(50, 0),
        "x " * 25 + random_text(25, 0),
        "x " * 26 + random_text(25, 0),
    ]
    rows = [
        *enumerate([*boundary_texts, "a b", "c a b c", "a b c", *fuzz_texts]),
        *edge_case_rows(),
    ]
    actual = collect_sorted_tuples(
        measure(documents(spark, rows)), "doc_id", *BASE_COLUMNS
    )
    assert actual == sort_rows(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    assert [row[-1] for row in actual[:4]] == [True, False, False, True]


def test_false_rejection_rate_is_bounded_in_every_stratum(spark):
    """Good ratios are uniform, so the true false rejection rate is known; bad ratios overlap them."""
    num_strata, stratum_size = 40, 3000
    rng = np.random.default_rng(0)
    is_good = rng.random(num_strata * stratum_size) < 0.6
    ratios = np.where(
        is_good, rng.random(len(is_good)), rng.uniform(0.85, 1, len(is_good))
    )
    rows = [
        (n, str(n % num_strata), ratio, False)
        for n, ratio in enumerate(ratios.tolist())
    ]
    metrics_df = create_df(
        spark, "doc_id bigint, stratum string, x double, base_failed boolean", rows
    )
    labels_df = create_df(spark, LABELS_SCHEMA, enumerate(is_good.astype(int).tolist()))
    cutoff_rows = calibrate_cutoffs(
        metrics_df, labels_df, QualityPolicy(rules={"x": "x"})
    ).collect()
    false_rejection_rates = [1 - row.cutoffs.get("x", 1) for row in cutoff_rows]
    assert (
        len(cutoff_rows) == num_strata
        and max(false_rejection_rates) <= 0.05
        and np.mean(false_rejection_rates) > 0.015
    )
    for row in cutoff_rows:
        assert row.bound == pytest.approx(
            clopper_pearson_upper_bound(row.n_rejected, row.n_good, 0.05 / num_strata)
        )
        assert row.bound <= 0.05


def test_calibrates_cutoffs_per_stratum(spark):
    def make_text(seed, with_symbols):
        return random_text(60, seed).replace(" ", "### " if with_symbols else " ")

    # Symbols indicate low quality in prose but are normal in code. "rare" has too few labels to calibrate.
    strata = [None] * 400 + ["code"] * 400 + ["rare"] * 40
    has_symbols = [n % 4 == 0 or stratum == "code" for n, stratum in enumerate(strata)]
    rows = [
        (n, make_text(n, has_symbols[n]), stratum) for n, stratum in enumerate(strata)
    ]
    labels = [
        (n, int(stratum == "code" or not has_symbols[n]))
        for n, stratum in enumerate(strata)
    ]
    noisy_labels = [
        *labels,
        *labels[:50],
        (1, 0),
        (2, None),
        (3, 7),
        (None, 1),
        (5000, 1),
    ]
    cutoffs_df = calibrate_cutoffs(
        measure(documents(spark, rows * 2)),
        create_df(spark, LABELS_SCHEMA, noisy_labels),
    )
    by_stratum = collect_by_key(cutoffs_df, "stratum")
    assert (
        "symbols" in dict(by_stratum[None]["cutoffs"])
        and 150 < by_stratum[None]["n_good"] < 250
    )
    assert by_stratum["code"]["cutoffs"] == by_stratum["rare"]["cutoffs"] == []

    held_out_strata = [None, "code", "rare", "unseen"]
    held_out_rows = [
        (n, make_text(1000 + n, True), stratum)
        for n, stratum in enumerate(held_out_strata)
    ]
    docs_df = documents(
        spark,
        [
            *held_out_rows,
            (4, random_text(500, 0), None),
            (5, "short", "code"),
            (6, None),
        ],
    )
    filtered_df = filter_by_quality(docs_df, cutoffs_df)
    assert filtered_df.columns == docs_df.columns and collect_sorted_tuples(
        filtered_df, "doc_id"
    ) == [(1,), (2,), (3,), (4,)]


def test_ratio_equal_to_cutoff_passes(spark):
    docs_df = documents(spark, [(1, "#abc"), (2, "#ab")])
    cutoffs_df = spark.sql(
        "SELECT string(null) AS stratum, map('symbols', 0.25D) AS cutoffs"
    )
    policy = QualityPolicy(min_words=1)
    actual = collect_sorted_tuples(
        apply_quality_rules(measure(docs_df, policy), cutoffs_df, policy),
        "doc_id",
        "failed_rules",
        "kept",
    )
    assert actual == [(1, [], True), (2, ["symbols"], False)]


def test_applies_only_base_rules_without_labels(spark):
    metrics_df = measure(
        documents(spark, [(1, "### " + random_text(60, 0)), (2, None), (None, "x")])
    )
    cutoffs_df = calibrate_cutoffs(metrics_df, create_df(spark, LABELS_SCHEMA, []))
    actual = collect_sorted_tuples(
        apply_quality_rules(metrics_df, cutoffs_df), "doc_id", "kept"
    )
    assert actual == [(1, True), (2, False), (None, False)]
    assert apply_quality_rules(measure(documents(spark, [])), cutoffs_df).isEmpty()


def test_quality_verdicts_query_matches_reference_and_labels(spark, medium_dir):
    result_df = queries.quality_verdicts(spark, medium_dir)
    assert collect_sorted_tuples(result_df, "doc_id", *BASE_COLUMNS) == sort_rows(
        (row["doc_id"], *reference_counts(row["text"]))
        for row in read_input_rows(medium_dir, "documents")
    )
    assert result_df.filter("base_failed AND kept").isEmpty()
    labelled_df = result_df.join(
        queries.read_table(spark, medium_dir, "labels"), "doc_id"
    )
    grouped_by_quality = labelled_df.filter("NOT base_failed").groupBy("quality")
    pass_rates = dict(
        collect_sorted_tuples(grouped_by_quality.agg(F.avg(F.col("kept").cast("int"))))
    )
    assert pass_rates[1] >= 0.95 and pass_rates[0] < 0.7
