"""Quality rules with cutoffs calibrated to bound the false rejection rate in each stratum.

Fixed base rules are applied first. Labelled documents that pass them are split into two folds. Per
stratum, the tuning fold proposes a sequence of increasingly strict cutoffs for all rules jointly.
The holdout fold tests them in that order with exact binomial tests, Bonferroni-corrected across
strata, and the most accurate certified candidate is selected.

All labels are used. They are pre-aggregated to counts before being grouped by stratum, so a task
receives at most a few thousand rows regardless of stratum size.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.frames import stored, text_or_empty
from wardlens.llm.risk_bounds import (
    count_certified_candidates,
    clopper_pearson_upper_bound,
)
from wardlens.llm.text_counts import text_counts
from wardlens.runtime import broadcast_if_small

# Ratios in [0, 1], as SQL over `text_counts.COUNT_FIELDS`. A rule fails above its cutoff.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "punctuation": "try_divide(n_punctuation, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "digits": "try_divide(n_digits, word_chars)",
    "short_words": "try_divide(n_words, word_chars)",
    "long_words": "1 - try_divide(n_words, word_chars)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
}

# Cutoffs are multiples of 1 / _GRID_SIZE. A power of two keeps double comparisons exact.
_GRID_SIZE = 256

_CUTOFFS_SCHEMA = "stratum string, cutoffs map<string, double>, n_good bigint, n_rejected bigint, bound double"


@dataclass(frozen=True)
class QualityPolicy:
    """Quality rules and the risk tolerance used to calibrate their cutoffs.

    With probability `confidence`, no stratum rejects more than `max_false_rejection` of the good
    documents that pass the base rules, provided the labelled documents are a random sample.
    """

    stratum: str = "lang"
    min_words: int = 50
    max_repeat_percent: int = 50
    rules: Mapping[str, str] = field(default_factory=RULES.copy)
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    holdout_percent: int = 67
    candidates: int = 12
    seed: int = 0

    def __post_init__(self) -> None:
        fractions = (
            self.max_false_rejection,
            self.confidence,
            self.holdout_percent / 100,
        )
        if not (
            all(0 < fraction < 1 for fraction in fractions)
            and self.rules
            and self.candidates > 0
        ):
            raise ValueError(
                "a policy needs rules, candidates, and shares between 0 and 1"
            )


def measure(docs: DataFrame, policy: QualityPolicy = QualityPolicy()) -> DataFrame:
    """Return `doc_id`, `stratum`, the `text_counts` metrics and `base_failed` for every row.

    Null or empty text yields zero counts, and long text is never truncated. Null ids and duplicate
    rows are preserved, other columns are ignored and empty input produces empty output.
    """
    return _compute_text_metrics(docs, policy, F.col("doc_id").cast("long"))


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Calibrate `cutoffs` per `stratum` from `measure` output and `labels` (`doc_id`, `quality`).

    The cutoffs reject `n_rejected` of the `n_good` good holdout documents, and `bound` is an upper
    confidence bound on the true rate. A stratum with no certified candidate gets empty cutoffs or
    no row, and null is treated as a regular stratum. Quality 1 is good and 0 is bad; other, null
    and conflicting labels are ignored, and duplicate rows count once.
    """
    quantized = stored(_quantize_labelled_rows(metrics, labels, policy), "graded")
    proposals = stored(
        _propose_cutoffs(quantized.filter("NOT held_out"), policy), "proposals"
    )
    alpha = (1 - policy.confidence) / max(1, proposals.count())
    trials = _join_strata(quantized.filter("held_out"), proposals).select(
        "stratum", "good", "grades", F.posexplode("candidates").alias("step", "cutoffs")
    )
    is_rejected = F.array_contains(
        F.zip_with("grades", "cutoffs", lambda value, cutoff: value > cutoff), True
    )
    outcomes = trials.groupBy("stratum", "step", "cutoffs").agg(
        F.count_if("good").alias("n_good"),
        F.count_if(F.col("good") & is_rejected).alias("n_rejected"),
        F.count_if(~F.col("good") & is_rejected).alias("n_caught"),
    )

    def certify_stratum(table: pa.Table) -> pa.Table:
        return _certify_cutoffs(table, policy, alpha)

    return stored(
        outcomes.groupBy("stratum").applyInArrow(certify_stratum, _CUTOFFS_SCHEMA),
        "cutoffs",
    )


def apply_quality_rules(
    metrics: DataFrame, cutoffs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Add `failed_rules` and the `kept` flag to the output of `measure`.

    A ratio equal to its cutoff passes. In a stratum without cutoffs, only the base rules apply.
    """
    violations = (
        F.when(_clipped_ratio(rule) > F.col("cutoffs")[name], name)
        for name, rule in policy.rules.items()
    )
    return (
        _join_strata(metrics, cutoffs.select("stratum", "cutoffs"))
        .select(
            *metrics.columns,
            F.array_compact(F.array(*violations)).alias("failed_rules")
        )
        .withColumn("kept", F.expr("NOT base_failed AND size(failed_rules) = 0"))
    )


def filter_by_quality(
    docs: DataFrame, cutoffs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows of `docs` that pass `apply_quality_rules`, preserving all columns."""
    metrics = _compute_text_metrics(docs, policy, F.struct("*").alias("row"))
    return apply_quality_rules(metrics, cutoffs, policy).filter("kept").select("row.*")


def _compute_text_metrics(
    docs: DataFrame, policy: QualityPolicy, passthrough_col: Column
) -> DataFrame:
    stratum = F.col(policy.stratum).cast("string").alias("stratum")
    with_counts = docs.select(
        passthrough_col, stratum, text_counts(text_or_empty()).alias("counts")
    )
    n_words = F.col("n_words")
    n_repeats = F.col("n_repeat_words")
    base_failed = (n_words < policy.min_words) | (
        100 * n_repeats > policy.max_repeat_percent * n_words
    )
    return (
        with_counts.select("*", "counts.*")
        .drop("counts")
        .withColumn("base_failed", base_failed)
    )


def _clipped_ratio(rule: str) -> Column:
    return F.least(F.greatest(F.expr(rule).cast("double"), F.lit(0.0)), F.lit(1.0))


def _join_strata(df: DataFrame, strata: DataFrame) -> DataFrame:
    lookup = broadcast_if_small(strata.withColumnRenamed("stratum", "name"))
    return df.join(lookup, F.col("stratum").eqNullSafe(F.col("name")), "left").drop(
        "name"
    )


def _quantize_labelled_rows(
    metrics: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    """Return labelled rows that pass the base rules, with their ratios quantized into `grades`."""
    quality = F.col("quality").try_cast("double")
    consistent_labels = (
        labels.filter(quality.isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.every(quality == 1).alias("good"), F.every(quality == 0).alias("bad"))
        .filter("good OR bad")
    )
    bins = F.array(
        *(F.ceil(_clipped_ratio(rule) * _GRID_SIZE) for rule in policy.rules.values())
    )
    eligible = metrics.filter("NOT base_failed").select(
        "doc_id", "stratum", bins.alias("grades")
    )
    split_bucket = F.pmod(F.xxhash64(F.lit(policy.seed), "doc_id"), F.lit(100))
    labelled = eligible.join(consistent_labels, "doc_id").distinct()
    return labelled.select(
        "stratum",
        "grades",
        "good",
        (split_bucket < policy.holdout_percent).alias("held_out"),
    )


def _propose_cutoffs(tuning_fold: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Propose `candidates` per stratum, from lenient to strict, each with a maximum bin per rule."""
    histograms = (
        tuning_fold.select(
            "stratum", "good", F.posexplode("grades").alias("rule", "grade")
        )
        .groupBy("stratum", "rule", "grade")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )

    def propose_for_stratum(table: pa.Table) -> pa.Table:
        return pa.table(
            {"stratum": table["stratum"][:1], "candidates": [_path(table, policy)]}
        )

    schema = "stratum string, candidates array<array<bigint>>"
    return histograms.groupBy("stratum").applyInArrow(propose_for_stratum, schema)


def _path(histogram: pa.Table, policy: QualityPolicy) -> list[list[int]]:
    """Return each rule's best cutoff for a sequence of doubling false rejection budgets."""

    def count_above_cutoffs(column: str) -> np.ndarray:
        counts = np.zeros((len(policy.rules), _GRID_SIZE + 1), np.int64)
        counts[histogram["rule"].to_numpy(), histogram["grade"].to_numpy()] = histogram[
            column
        ]
        return counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)

    good_rejected = count_above_cutoffs("good")
    bad_rejected = count_above_cutoffs("bad")
    max_budget = (
        policy.max_false_rejection
        * histogram["good"].to_numpy().sum()
        / len(policy.rules)
    )
    budgets = [
        0,
        *(max_budget / 2**step for step in reversed(range(policy.candidates - 1))),
    ]
    candidates = [
        [*map(partial(_best_cutoff, budget), good_rejected, bad_rejected)]
        for budget in budgets
    ]
    return np.minimum.accumulate(candidates).tolist()


def _best_cutoff(allowance: float, lost: np.ndarray, caught: np.ndarray) -> int:
    """Return the best cutoff (the median on ties), or the grid maximum if no gain is positive."""
    gain = np.where(lost <= allowance, caught - lost, 0)
    best_cutoffs = np.flatnonzero(gain == gain.max())
    return best_cutoffs[len(best_cutoffs) // 2] if gain.max() > 0 else _GRID_SIZE


def _certify_cutoffs(
    outcomes: pa.Table, policy: QualityPolicy, alpha: float
) -> pa.Table:
    steps = outcomes.sort_by("step").to_pylist()
    n_good = steps[0]["n_good"]
    error_counts = [step["n_rejected"] for step in steps]
    certified = steps[
        : count_certified_candidates(
            error_counts, n_good, policy.max_false_rejection, alpha
        )
    ]
    no_cutoffs = {"cutoffs": [], "n_rejected": 0, "n_caught": 0}
    best = max(
        certified or [no_cutoffs],
        key=lambda step: step["n_caught"] - step["n_rejected"],
    )
    rule_bins = zip(policy.rules, best["cutoffs"])
    cutoffs = {
        name: max_bin / _GRID_SIZE
        for name, max_bin in rule_bins
        if max_bin < _GRID_SIZE
    }
    return pa.table(
        {
            "stratum": outcomes["stratum"][:1],
            "cutoffs": pa.array([cutoffs], pa.map_(pa.string(), pa.float64())),
            "n_good": [n_good],
            "n_rejected": [best["n_rejected"]],
            "bound": [
                (
                    clopper_pearson_upper_bound(best["n_rejected"], n_good, alpha)
                    if cutoffs
                    else 0.0
                )
            ],
        }
    )
