"""Importance resampling of a corpus towards a target distribution (Xie et al., 2023).

Word n-grams are hashed into buckets. A bucket's gain is the log ratio of its frequency in the
target to its frequency in the corpus, and a document's weight is the mean gain of its features.
Adding Gumbel noise to the weights and taking the top scores samples without replacement.

The texts are scanned twice and never shuffled: tasks return a count per bucket, then a few numbers
per document. Gains, weights and scores are fixed-point integers in thousandths of a nat, so results
do not depend on summation order.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.arrays import (
    flatten_texts,
    find_marked_runs,
    offsets_to_row_indices,
    extract_slices,
    chunk_text_batches,
)
from wardlens.llm.crc_matrices import crc32_batch
from wardlens.llm.frames import broadcast_model, lean_actions, stored, select_texts
from wardlens.operators.quantiles import value_counts, with_running_total
from wardlens.operators.ranking import number_rows

UNITS_PER_NAT = 1000

_CHUNK_BYTES = 1 << 20

# Byte normalization table: lowercases A-Z and maps non-alphanumeric ASCII (word separators) to 0.
_IN_WORDS = np.array(
    [
        *(ord(chr(byte).lower()) * chr(byte).isalnum() for byte in range(128)),
        *range(128, 256),
    ],
    np.uint8,
)


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Space-joined n-grams of up to `longest_run` words, hashed into `buckets` with CRC-32."""

    longest_run: int = 1
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest_run < 1 or not 1 <= self.buckets <= 1 << 22:
            raise ValueError(
                f"features need a word or more, and 1 to {1 << 22} buckets"
            )

    def hashed(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and hash buckets of all unigrams, then bigrams, and so on."""
        data, offsets = flatten_texts(texts)
        data = _IN_WORDS[data]
        starts, stops = find_marked_runs(data != 0, offsets)
        words = extract_slices(data, starts, stops)
        row_indices = offsets_to_row_indices(starts, offsets)
        ngrams = words
        separator = pa.scalar(b" ", words.type)
        for shift in range(self.longest_run):
            if shift:
                ngrams = pc.binary_join_element_wise(
                    ngrams[:-1], words[shift:], separator
                )
            same_row = row_indices[: len(ngrams)] == row_indices[shift:]
            encoded = ngrams.dictionary_encode()
            buckets = (crc32_batch(encoded.dictionary) % self.buckets).astype(np.intp)
            yield row_indices[shift:][same_row], buckets[
                encoded.indices.to_numpy()[same_row]
            ]


@dataclass(frozen=True)
class ImportanceModel:
    """The gain (target-to-corpus log frequency ratio) of each hash bucket of `features`."""

    features: HashedNgramFeatures
    gains: np.ndarray


@dataclass(frozen=True)
class SamplingConfig:
    """Settings to sample `percent` of the documents with at least `min_words`, rounding down."""

    percent: int = 10
    min_words: int = 20
    seed: int = 2024

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError("percent must lie between 0 and 100")


def fit_importance(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> ImportanceModel:
    """Fit per-bucket gains from all `text` in `target` and `docs`, using add-one smoothing.

    Duplicate rows are counted each time, and a table with no words gives a uniform distribution.
    """
    corpus_counts, target_counts = (
        _bucket_counts(table, features) + 1.0 for table in (docs, target)
    )
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    gains = [math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios]
    return ImportanceModel(features, np.array(gains))


def compute_weights(docs: DataFrame, importance: ImportanceModel) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_features` and `weight` (floored mean gain) for every row.

    Null or empty text has no features and weight 0, and long texts and words are never truncated.
    Null ids and duplicate rows are preserved, other columns are ignored and empty input produces
    empty output.
    """
    return select_texts(docs).mapInArrow(
        partial(
            _compute_batch_weights,
            importance=broadcast_model(docs.sparkSession, importance),
        ),
        "doc_id bigint, n_words bigint, n_features bigint, weight bigint",
    )


def resample(
    docs: DataFrame,
    importance: ImportanceModel,
    config: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return `compute_weights` output with a noisy `score` and a 1-based `rank` for sampled rows.

    Ties are broken by the smaller id, and rows with the same id get consecutive ranks. Rows with a
    null id have no score, are never sampled and do not count towards the sample size.
    """
    scored = compute_weights(docs, importance).withColumn(
        "score", F.col("weight") + _noise(config.seed)
    )
    scored = stored(scored, "scores")
    is_eligible = (F.col("n_words") >= config.min_words) & F.col("score").isNotNull()
    sample_size, min_score = _find_score_cutoff(
        scored.filter(is_eligible), config.percent
    )
    # Sort only the rows at or above the score cutoff.
    is_candidate = (
        is_eligible & (F.col("score") >= min_score) if sample_size else F.lit(False)
    )
    ranked = number_rows(
        scored.filter(is_candidate), F.desc("score"), "doc_id", "n_words"
    )
    rank = F.when(F.col("posicao") <= sample_size, F.col("posicao"))
    return ranked.select(*scored.columns, rank.alias("rank")).unionByName(
        scored.filter(~is_candidate), allowMissingColumns=True
    )


def filter_sampled(
    docs: DataFrame,
    importance: ImportanceModel,
    config: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return the rows of `docs` whose id is sampled by `resample`, preserving all columns."""
    sampled_ids = (
        resample(docs, importance, config).filter("rank IS NOT NULL").select("doc_id")
    )
    return docs.join(sampled_ids, docs["doc_id"] == sampled_ids["doc_id"], "left_semi")


def _noise(seed: int) -> Column:
    """Derive Gumbel noise from a hash of the id, so it is deterministic across task retries."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-UNITS_PER_NAT * F.ln(-F.ln(uniform)))


def _find_score_cutoff(scored: DataFrame, percent: int) -> tuple[int, int | None]:
    """Return the sample size and the minimum score among the sampled rows."""
    counts = with_running_total(value_counts(scored, ["score"]))
    with_sample_size = counts.withColumn("size", F.expr(f"total * {percent} DIV 100"))
    top_scores = with_sample_size.filter("total - below - n < size")
    sample_size, min_score = top_scores.agg(F.max("size"), F.min("valor")).first()
    return sample_size or 0, min_score


def _bucket_counts(table: DataFrame, features: HashedNgramFeatures) -> np.ndarray:
    texts = table.select(F.col("text").cast("string")).dropna()
    partial_counts = texts.mapInArrow(
        partial(_count_bucket_batches, features=features), "bucket bigint, count bigint"
    )
    with lean_actions(table.sparkSession):
        aggregated = (
            partial_counts.groupBy("bucket")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
    totals = np.zeros(features.buckets, np.int64)
    totals[aggregated["bucket"].to_numpy()] = aggregated["count"].to_numpy()
    return totals


def _count_bucket_batches(
    batches: Iterable[pa.RecordBatch], features: HashedNgramFeatures
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(features.buckets, np.int64)
    for batch in chunk_text_batches(batches, _CHUNK_BYTES):
        for _, buckets in features.hashed(batch["text"]):
            counts += np.bincount(buckets, minlength=len(counts))
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def _compute_batch_weights(
    batches: Iterable[pa.RecordBatch], importance: Broadcast
) -> Iterator[pa.RecordBatch]:
    features = importance.value.features
    gains = importance.value.gains
    for batch in chunk_text_batches(batches, _CHUNK_BYTES):
        ngram_counts = []
        total_gain = np.zeros(len(batch), np.int64)
        for row_indices, buckets in features.hashed(batch["text"]):
            ngram_counts.append(np.bincount(row_indices, minlength=len(batch)))
            np.add.at(total_gain, row_indices, gains[buckets])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": ngram_counts[0],
                "n_features": sum(ngram_counts),
                "weight": total_gain // np.maximum(1, sum(ngram_counts)),
            }
        )
