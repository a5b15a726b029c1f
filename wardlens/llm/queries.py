"""Queries that run each corpus operator on a full table with production settings and compact output."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm import bpe, credentials, language, personal_data, quality_rules
from wardlens.llm.frames import ensure_bounded_batches, stored
from wardlens.llm.hard_negatives import mine_hard_negatives, summarise_embeddings
from wardlens.llm.hash_index import exact_copies
from wardlens.llm.line_blocks import extract_main_text
from wardlens.llm.mixing import MixRecipe, plan_mix
from wardlens.llm.near_copies import near_copies
from wardlens.llm.near_vectors import near_vectors
from wardlens.llm.repeats import remove_duplicate_spans
from wardlens.llm.resampling import fit_importance, resample

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
RECIPE = MixRecipe(weights=(5, 2, 1), budget=1.5, max_epochs=2)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from a corpus directory."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% of documents held out from language model training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_language_model(docs: DataFrame) -> language.LanguageModel:
    """Fit the language model on labelled documents that have an id and are not held out."""
    return language.fit(docs.filter(~held_out()))


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's `token_ids`, with SHA-256 digests of the ids and the decoded bytes."""
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = bpe.Vocabulary.read(os.path.join(vocabulary_dir, VOCABULARY_FILE))
    token_ids = F.col("token_ids")
    return bpe.encode(docs, vocabulary, round_trip=True).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json(token_ids), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        token_ids,
    )


def build_training_triples(embeddings: DataFrame, every: int = 50) -> DataFrame:
    """Mine positives and hard negatives from all rows for each id divisible by `every`."""
    return mine_hard_negatives(
        summarise_embeddings(embeddings), F.col("vec_id") % every == 0
    )


def byte_bpe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    digests = tokenize_documents(read_table(spark, sf_dir, "documents")).drop(
        "token_ids"
    )
    return ensure_bounded_batches(digests, "token-digests")


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove substrings of 50 bytes or more that also occur in an earlier document."""
    return remove_duplicate_spans(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster embeddings within each label that are connected by cosine similarity >= 0.98."""
    return near_vectors(read_table(spark, sf_dir, "embeddings"))


def minhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose five-word shingles have similarity >= 0.8."""
    return near_copies(read_table(spark, sf_dir, "documents")).drop("text_sha256")


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect keys, tokens and multi-part credentials in every document."""
    detections = credentials.find_secrets(read_table(spark, sf_dir, "documents"))
    return _summarize_spans(
        detections, [rule.kind for rule in credentials.RULES if not rule.weak]
    )


def html_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main article text from every web page."""
    articles = extract_main_text(read_table(spark, sf_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def personal_data_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect PII: email and IP addresses, card and phone numbers, names and street addresses."""
    docs = read_table(spark, sf_dir, "documents")
    detections = personal_data.find_personal_data(docs, personal_data.fit_tagger())
    return _summarize_spans(detections, list(personal_data.PATTERNS))


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained on 80% of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    return ensure_bounded_batches(
        language.predict_language(docs, fit_language_model(docs)), "languages"
    ).select(
        "doc_id",
        held_out().eqNullSafe(True).alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan a data mix of 1.5 times the corpus size, with at most two epochs per source."""
    return plan_mix(read_table(spark, sf_dir, "documents"), RECIPE).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map every document to the canonical document among its exact duplicates."""
    return exact_copies(read_table(spark, sf_dir, "documents"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate every document against the base rules and the cutoffs calibrated for its language."""
    metrics = stored(
        quality_rules.measure(read_table(spark, sf_dir, "documents")), "measures"
    )
    cutoffs = quality_rules.calibrate_cutoffs(
        metrics, read_table(spark, sf_dir, "labels")
    )
    return quality_rules.apply_quality_rules(metrics, cutoffs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def importance_resampling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample 10% of the documents, weighted towards the benchmark's word distribution."""
    docs = read_table(spark, sf_dir, "documents")
    importance = fit_importance(docs, read_table(spark, sf_dir, "benchmark"))
    return resample(docs, importance).drop("n_words")


def _summarize_spans(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return counts and a digest of the `base_kinds` spans, plus all spans as `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(items, ",")

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
