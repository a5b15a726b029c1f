"""Corpus preparation pipeline: language filtering, deduplication, source mixing and tokenization.

Each stage consumes the full output of the previous one. Results are written to Parquet and read
back, so losing an executor recomputes at most part of one stage. Every stage except the last
returns input rows unmodified, including any extra columns. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlens.llm import queries
from wardlens.llm.frames import ensure_bounded_batches, lean_actions
from wardlens.llm.hash_index import drop_exact_duplicates
from wardlens.llm.language import filter_by_language
from wardlens.llm.mixing import mix_sources
from wardlens.llm.near_copies import drop_near_duplicates
from wardlens.sources.files import create_scratch_dir, write_parquet


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the labeled languages.

    Texts are never truncated, and duplicate rows are either all kept or all dropped.
    """
    return ensure_bounded_batches(
        filter_by_language(docs, queries.fit_language_model(docs)), "identified"
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id.

    Duplicate rows collapse to one. Null text is treated as empty, and texts are never truncated.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each cluster.

    Duplicate rows collapse to one. Null text is treated as empty, and texts are never truncated.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to approximate the target source weights.

    Each row is emitted at most twice and keeps its id. Null text counts as zero words, texts are
    never truncated, and duplicate rows are sampled together.
    """
    return mix_sources(docs, queries.RECIPE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each row and a digest of the decoded text.

    Null text yields no tokens, texts are never truncated, and duplicate rows are preserved.
    """
    return ensure_bounded_batches(queries.tokenize_documents(docs), "tokens")


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("minhash_dedup", remove_near_copies),
    ("source_mix", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir` and return the tokenized corpus.

    Stage outputs are written under `output_dir`. If it is not set, they go to a scratch directory
    in shared storage that is kept until Spark stops.
    """
    base_dir = output_dir or create_scratch_dir(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with lean_actions(spark):
            docs = write_parquet(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs
