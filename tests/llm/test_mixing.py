"""Tests for source mixing, checked against a water-filling reference that uses exact fractions."""

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support import read_input_rows, collect_dicts, collect_sorted_tuples
from wardlens.llm import mixing, queries
from wardlens.llm.mixing import MixRecipe, mix_sources, plan_mix


def water_filling_targets(sizes, weights, budget, max_epochs):
    remaining_budget, targets = Fraction(budget) * sum(sizes.values()), {}
    while active_weights := {
        source: weights[source] for source in sizes if source not in targets
    }:
        shares = {
            source: remaining_budget * weight / sum(active_weights.values())
            for source, weight in active_weights.items()
        }
        capped = {
            s: max_epochs * sizes[s]
            for s in shares
            if shares[s] > max_epochs * sizes[s]
        }
        targets |= capped or shares
        remaining_budget -= sum(capped.values())
    return targets


def assert_follows_recipe(plan, rows):
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for text, source in rows:
        source_sizes[source] += len((text or "").encode().split())
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = water_filling_targets(
        source_sizes, dict(zip(sources, cycle((5, 2, 1)))), 1.5, 2
    )
    assert len(plan) == len(rows)
    for row in plan:
        assert row["source_size"] == source_sizes[row["source"]]
        assert row["target"] == pytest.approx(float(targets[row["source"]]))
        assert abs(row["copies"] - row["target"] / max(1, row["source_size"])) < 1
        sampled_sizes[row["source"]] += row["copies"] * row["size"]
        max_doc_sizes[row["source"]] = max(max_doc_sizes[row["source"]], row["size"])
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in source_sizes
    )


def test_redistributes_excess_budget_and_sorts_sources_by_code_point(spark):
    doc_counts = {"B": 2, "a": 30, "z": 3000, "é": 150, "￿": 60, "𝄞": 400}
    rows = [
        (n, random_text(1 + n % 9, n), None, s)
        for s, count in doc_counts.items()
        for n in range(count)
    ]
    rows += [
        (1, "a\xa0b\x0bc", None, ""),
        (2, None, None, "empty"),
        *((*row, None, None) for row in edge_case_rows()),
    ]
    docs_df = documents(spark, rows)
    plan_df = plan_mix(docs_df, queries.RECIPE)
    assert_follows_recipe(
        collect_dicts(plan_df), [(text, source) for _, text, _, source in rows]
    )

    mixed_df = mix_sources(docs_df.repartition(3), queries.RECIPE)
    expected_copies = Counter()
    for doc_id, source, count in collect_sorted_tuples(
        plan_df, "doc_id", "source", "copies"
    ):
        expected_copies[doc_id, source] += count
    assert (
        mixed_df.columns == docs_df.columns
        and Counter(collect_sorted_tuples(mixed_df, "doc_id", "source"))
        == expected_copies
    )


def test_respects_named_weights_seed_and_max_epochs(spark):
    docs_df = documents(
        spark, [(n, "one two", None, ("a", None, "c")[n % 3]) for n in range(300)]
    )
    samples = [
        collect_sorted_tuples(
            mix_sources(docs_df, MixRecipe({"a": 3, None: 1}, 0.4, seed=seed)),
            "source",
            "doc_id",
        )
        for seed in (1, 2)
    ]
    assert Counter(source for source, _ in samples[0]) == {"a": 90, None: 30}
    assert samples[0] != samples[1]
    capped_plan_df = plan_mix(
        docs_df, MixRecipe({"a": 1, "c": 2}, budget=9, max_epochs=3)
    )
    assert set(collect_sorted_tuples(capped_plan_df, "source", "target", "copies")) == {
        ("a", 600, 3),
        ("c", 600, 3),
        (None, 0, 0),
    }


def test_multi_pass_plan_matches_single_pass_plan(spark, monkeypatch):
    docs_df = documents(
        spark, [(n, "word " * (n % 3), None, "web") for n in range(6000)]
    )
    single_pass_plan = collect_sorted_tuples(plan_mix(docs_df, queries.RECIPE))
    monkeypatch.setattr(mixing, "_SORTED_ROWS", 2)
    assert collect_sorted_tuples(plan_mix(docs_df, queries.RECIPE)) == single_pass_plan


def test_recipe_rejects_empty_or_negative_weights():
    for weights in ((), (1, -1)):
        with pytest.raises(ValueError, match="recipe"):
            MixRecipe(weights)


def test_source_mix_query_follows_recipe(spark, small_dir):
    plan = collect_dicts(queries.source_mix(spark, small_dir))
    assert all(row["taken"] == row["copies"] * row["size"] for row in plan)
    assert_follows_recipe(
        plan,
        [
            (row["text"], row["source"])
            for row in read_input_rows(small_dir, "documents")
        ],
    )
