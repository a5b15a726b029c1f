"""Tests for Arrow batch sizing, intermediate file cleanup and model broadcast to Python workers."""

import subprocess
import sys

import pyarrow as pa

from tests.support import collect_sorted_tuples
from wardlens.llm.frames import broadcast_model, ensure_bounded_batches, stored, tidy
from wardlens.llm.language import LanguageModel
from wardlens.sources.files import exists


def batch_sizes(session):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": [sum(map(len, batch["text"].to_pylist()))]})

    texts_df = session.range(0, 120, 1, 1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    sizes_df = ensure_bounded_batches(
        texts_df.mapInArrow(measure_batches, "bytes bigint"), "sizes"
    )
    return [size for (size,) in collect_sorted_tuples(sizes_df)]


def test_arrow_batches_are_bounded_and_session_conf_is_restored(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    original_conf = session.conf.getAll
    assert batch_sizes(session) == [4_000_000] * 3
    assert session.conf.getAll == original_conf


def test_explicit_session_batch_size_is_respected(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "64MB")
    assert batch_sizes(session) == [12_000_000]


def test_tidy_deletes_intermediate_files_and_keeps_input_and_output(spark):
    intermediate_files = []

    @tidy
    def double_ids(df):
        intermediate_df = stored(df.selectExpr("2 * id AS id"), "step")
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    input_df = stored(spark.range(3), "given")
    assert (
        collect_sorted_tuples(double_ids(input_df)) == [(0,), (2,), (4,)]
        and input_df.count() == 3
    )
    assert intermediate_files and not any(
        exists(spark, path) for path in intermediate_files
    )


def test_broadcast_model_unpickles_without_package_installed(spark):
    broadcast = broadcast_model(spark, LanguageModel({}, order=3))
    load_script = (
        "import pickle, sys; print(pickle.load(open(sys.argv[1], 'rb')).order)"
    )
    assert (
        subprocess.check_output(
            [sys.executable, "-I", "-c", load_script, broadcast._path]
        )
        == b"3\n"
    )
