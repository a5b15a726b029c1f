"""Tests for Parquet upserts: correctness, I/O cost and on-disk layout."""

import pytest

from tests.support import create_df, collect_sorted_tuples
from wardlens.sources.keyed_table import KeyedTable


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), "value string, id int", ["id"], runs_per_merge=3
    )


def rows(table, *records):
    return create_df(table.spark, table.schema, records)


def test_upserts_keep_latest_value_per_key_across_compactions(table, tmp_path):
    assert not table.exists() and table.read().isEmpty()
    expected = {}
    for step in range(5):
        updates = {key: f"step {step}" for key in (0, step, step + 1)}
        table.upsert(rows(table, *((value, key) for key, value in updates.items())))
        expected |= updates
        assert collect_sorted_tuples(table.read(), "id", "value") == sorted(
            expected.items()
        )
    run_ranges = sorted(
        tuple(map(int, path.name.split("-"))) for path in tmp_path.iterdir()
    )
    assert run_ranges == [(0, 2), (3, 3), (4, 4)]


def test_retrying_upsert_that_triggered_compaction_is_idempotent(table):
    for version in (0, 1, 2, 3, 3):
        assert table.read(before=version).count() == version
        assert collect_sorted_tuples(
            table.upsert(rows(table, ("x", version)), version)
        ) == [("x", version)]
    assert collect_sorted_tuples(table.read(), "id") == [(0,), (1,), (2,), (3,)]


@pytest.mark.parametrize("max_broadcast_keys", [0, 100])
def test_lookup_returns_same_rows_with_and_without_broadcast(
    spark, tmp_path, max_broadcast_keys
):
    table = KeyedTable(
        spark, str(tmp_path), "value string, id int", ["id"], 2, max_broadcast_keys
    )
    table.upsert(rows(table, ("a", 1), ("b", 2), ("c", 3)))
    table.upsert(rows(table, ("new", 3)))
    keys_df = create_df(spark, "id int", [(1,), (3,), (3,), (9,)])
    assert collect_sorted_tuples(table.lookup(keys_df)) == [("a", 1), ("new", 3)]
    assert collect_sorted_tuples(table.lookup(keys_df, before=1)) == [
        ("a", 1),
        ("c", 3),
    ]
    assert table.lookup(keys_df.limit(0)).isEmpty()


def test_failed_write_is_not_committed_and_can_be_retried(table):
    table.upsert(rows(table, ("a", 1)))
    failing_df = table.spark.range(4).selectExpr(
        "string(raise_error('stop')) value", "int(id) id"
    )
    with pytest.raises(Exception, match="stop"):
        table.upsert(failing_df, 1)
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    for _ in range(2):
        table.upsert(rows(table, ("b", 2)), 1)
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]
    with pytest.raises(ValueError, match="would be hidden"):
        table.upsert(rows(table, ("late", 1)), 0)


def test_small_upserts_are_compacted_without_rewriting_base_files(spark, tmp_path):
    def stat_part_files():
        return {path: path.stat() for path in tmp_path.rglob("part-*")}

    table = KeyedTable(spark, str(tmp_path), "value string, id int", ["id"])
    table.upsert(
        spark.range(50_000).selectExpr("md5(string(id)) AS value", "int(id) AS id")
    )
    before = stat_part_files()
    for step in range(50):
        table.upsert(rows(table, ("new", 1000 * step)))
    after = stat_part_files()
    assert all(
        after[path].st_mtime_ns == stat.st_mtime_ns for path, stat in before.items()
    )
    assert sum(s.st_size for s in after.values()) < 1.01 * sum(
        s.st_size for s in before.values()
    )
    assert len(list(tmp_path.iterdir())) <= 6 and table.superseded() == []
    assert collect_sorted_tuples(
        table.read().selectExpr("count(*)", "count_if(value = 'new')")
    ) == [(50_000, 50)]


def test_preexisting_directories_are_listed_as_superseded_but_not_deleted(
    table, tmp_path
):
    table.upsert(rows(table, ("a", 1)))
    table.upsert(rows(table, ("b", 2)))
    existing_dirs = sorted(map(str, tmp_path.iterdir()))
    reopened = KeyedTable(table.spark, table.path, table.schema, table.key)
    for value in "cde":
        reopened.replace(rows(table, (value, 3)))
    assert collect_sorted_tuples(reopened.read()) == [("e", 3)]
    assert reopened.superseded() == existing_dirs and len(list(tmp_path.iterdir())) == 4


@pytest.mark.parametrize(
    "key_type, keys",
    [("int", [3, 99_998, 99_999]), ("string", ["35001", "35998", "35999"])],
)
def test_lookup_pushes_down_separate_range_for_outlier_key(
    spark, tmp_path, capsys, key_type, keys
):
    table = KeyedTable(spark, str(tmp_path), f"id {key_type}", ["id"])
    table.upsert(spark.range(100_000).selectExpr(f"{key_type}(id) AS id"))
    result_df = table.lookup(create_df(spark, table.schema, [(key,) for key in keys]))
    assert collect_sorted_tuples(result_df) == [(key,) for key in keys]
    result_df.explain("formatted")
    assert f"LessThanOrEqual(id,{keys[0]})" in capsys.readouterr().out
