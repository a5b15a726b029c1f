"""End-to-end tests for the five-stage corpus pipeline."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    sha256,
    replace_random_words,
)
from tests.support import collect_sorted_tuples


def test_each_stage_produces_expected_output(spark, tmp_path, tokenizer):
    clean_rows = [(n, random_text(120, n), "xx", f"source {n % 3}") for n in range(60)]
    duplicate_rows = [
        (100, *clean_rows[0][1:]),
        (101, replace_random_words(clean_rows[1][1], 1, 0), "xx", None),
        clean_rows[2],
    ]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            *duplicate_rows,
            (102, "12 34 !?", "xx", None),
            *edge_case_rows(),
        ],
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    tokens_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    *stage_dfs, mixed_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(df.dtypes == docs_df.dtypes for df in (*stage_dfs, mixed_df))

    id_counts = [
        Counter(doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id"))
        for df in (docs_df, *stage_dfs)
    ]
    dropped_ids = [
        sorted((before - after).elements())
        for before, after in zip(id_counts, id_counts[1:])
    ]
    assert dropped_ids == [[102, 9000, 9001, 9002, 9003], [0, 2, 9005], [101]]
    sampled_row_counts = Counter(collect_sorted_tuples(mixed_df))
    assert (
        set(sampled_row_counts) <= set(collect_sorted_tuples(stage_dfs[-1]))
        and max(sampled_row_counts.values()) == 2
    )
    assert collect_sorted_tuples(
        tokens_df, "doc_id", "token_ids", "decoded_sha256"
    ) == sort_rows(
        (doc_id, tokenizer.encode_ordinary(text), sha256(text))
        for doc_id, text in collect_sorted_tuples(mixed_df, "doc_id", "text")
    )


def test_empty_input_returns_empty_result(spark, tmp_path, vocabulary):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
