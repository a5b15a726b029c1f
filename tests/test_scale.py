"""Tests for query plan and runtime properties that matter on a cluster."""

import re
from types import SimpleNamespace

import pytest

from tests.support import create_df, collect_sorted_tuples
from wardlens import runtime
from wardlens.cli import available_queries
from wardlens.operators.admissions import pivot_by_chapter, aggregate_current_records
from wardlens.plans import (
    admissions,
    extraction,
    facilities,
    modelling,
    reports,
    serving,
    star_schema,
)


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


@pytest.fixture
def plan_of(large, small_dir, capsys):
    def explain(query) -> str:
        query(large, small_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "label_resolution",
        "network_capacity",
        "demand_trends",
        "reconcile_totals",
        "published_totals_check",
        "key_constraints",
        "tabulate_filtered",
    ],
)
def test_plan_has_no_cross_join_forced_broadcast_or_python_udf(plan_of, name):
    plan = plan_of(available_queries()[name])
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python", plan)


def test_monthly_fact_combines_sources_in_one_shuffle(plan_of):
    assert plan_of(star_schema.monthly_fact).count("Exchange") == 1


def test_q1_prunes_unused_columns_and_tables(plan_of):
    plan = plan_of(reports.q1_over_capacity)
    assert "TakeOrderedAndProject" in plan and "Broadcast" not in plan
    assert not re.search("valor_total|mesorregiao|sih_cid_capitulo", plan)


def test_hot_keys_are_reduced_before_shuffle(plan_of):
    def get_plan_before_shuffle(query, key: str) -> str:
        return plan_of(query).split(f"Exchange hashpartitioning({key}")[1]

    tabulation_plan = plan_of(admissions.tabulate_filtered)
    assert re.search(
        r"hashpartitioning\([^)]*versao.*\n.*HashAggregate", tabulation_plan
    )
    assert re.search(
        r"hashpartitioning\(n_aih#\w+, 8.*\n.*partial_max\(versao", tabulation_plan
    )
    assert "partial_min" in get_plan_before_shuffle(
        facilities.facility_flatten, "codigo_cnes"
    )
    assert "WindowGroupLimit" in get_plan_before_shuffle(
        serving.top_diagnoses_per_municipality, "codigo"
    )


def test_sort_task_count_scales_linearly_with_row_count(large, capsys):
    def count_sort_tasks(num_rows: int) -> int:
        records_df = large.range(num_rows).selectExpr(
            "id AS n_aih",
            "1 AS versao",
            "'a2501.dbf' AS arquivo",
            "1 AS valor_total",
            "1 AS dias_permanencia",
        )
        aggregate_current_records(records_df, records_df, []).explain()
        _, shuffle_plan = capsys.readouterr().out.split(
            "Exchange hashpartitioning(n_aih"
        )
        # AQE may coalesce partitions unless the partition count is set explicitly.
        assert "REPARTITION_BY_NUM" in shuffle_plan and "Sort" not in shuffle_plan
        return int(re.match(r"#\w+, (\d+)", shuffle_plan)[1])

    num_rows = 1_000_000 * large.sparkContext.defaultParallelism
    assert count_sort_tasks(3 * num_rows) == 3 * count_sort_tasks(num_rows)


@pytest.mark.parametrize("hot", [-1, None])
def test_skewed_admission_key_is_preaggregated_before_repartition(
    large, monkeypatch, capsys, hot
):
    monkeypatch.setattr("wardlens.operators.ranking.ROWS_PER_TASK", 20)
    rows = [
        *(
            (admission_id, 1, "a2501.dbf", "11", "Cap 01")
            for admission_id in range(100)
        ),
        *(
            (admission_id, 2, "a2502.dbf", "22", "Cap 02")
            for admission_id in [*range(10)] * 2
        ),
        *[(hot, 1, "a2501.dbf", "11", "Cap 01"), (hot, 2, "a2501.dbf", "22", None)]
        * 100,
    ]
    records_df = create_df(large, "sih_aih", rows)
    assert collect_sorted_tuples(
        pivot_by_chapter(records_df), "codigo", "cap_01", "cap_02", "outros", "total"
    ) == [
        ("11", 90, 0, 0, 90),
        ("22", 0, 10, 1, 11),
        ("TOTAL", 90, 10, 1, 101),
    ]
    aggregate_current_records(records_df, records_df, ["codigo"]).explain()
    assert "partial_max" in capsys.readouterr().out.split("REPARTITION_BY_NUM")[1]


def test_file_filters_are_pushed_down_to_scan(plan_of):
    assert "EqualTo(formato,html)" in plan_of(extraction.crosstab_cells)
    assert "In(tipo_unidade" in plan_of(facilities.facility_flatten)


def test_page_parsing_has_no_join_and_uses_python_udf_only_for_rare_entities(plan_of):
    plan = plan_of(extraction.crosstab_cells)
    assert not re.search("Join|Cartesian|Broadcast", plan)
    assert re.findall(r"\w*Python \[\w+\(CASE WHEN RLIKE|Python", plan) == [
        "ArrowEvalPython [_number_entities_batch(CASE WHEN RLIKE"
    ]


def test_tabulation_pushes_down_filters_and_avoids_sort_aggregate(plan_of):
    plan = plan_of(admissions.tabulate_filtered)
    assert "EqualTo(capitulo_cid10,Cap 10)" in plan and "EqualTo(sexo,F)" in plan
    assert "SortAggregate" not in plan


def test_q8_prunes_unused_facility_fields(plan_of):
    plan = plan_of(reports.q8_alerted_infrastructure)
    assert "centro_cirurgico" in plan and not re.search(
        "nome_|descricao_|latitude", plan
    )


def test_broadcast_hint_applies_only_to_small_tables(large, capsys):
    for num_rows, expect_broadcast in ((10, True), (11, False)):
        lookup_df = runtime.broadcast_if_small(large.range(num_rows), max_rows=10)
        large.range(100).join(lookup_df, "id").explain()
        assert ("Broadcast" in capsys.readouterr().out) == expect_broadcast


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert runtime.repartition_for_parallelism(df, "id") is df


def test_results_survive_loss_of_shuffle_output_and_cached_blocks(spark, small_dir):
    ranking_df = modelling.criticality_ranking(spark, small_dir)
    expected = sorted(ranking_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    assert (
        sorted(ranking_df.collect())
        == sorted(ranking_df.select("*").collect())
        == expected
    )


def stub_session(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_shared_checkpoint_dir():
    configured_session = stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert runtime.resolve_output_dir(configured_session, None, "job").startswith(
        "hdfs:///shared/"
    )
    assert runtime.get_shared_dir(stub_session("local[2]", {}))
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            runtime.get_shared_dir(stub_session(master, {}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert runtime.run_concurrently(
        spark, spark.range(2).count, spark.range(3).count
    ) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
