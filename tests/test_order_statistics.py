"""Tests for distributed row numbering, quantiles and the summary statistics built on them."""

from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import collect_by_key, create_df, collect_sorted_tuples
from wardlens.operators import profiling
from wardlens.operators.quantiles import exact_quantiles
from wardlens.operators.ranking import number_rows


def column(spark, values, schema="x double"):
    return create_df(spark, schema, [(value,) for value in values])


def test_row_numbers_are_consecutive_across_partitions_with_many_ties(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(3000).selectExpr("id", "if(id % 2 = 0, 5, id % 11) AS score")
    expected = sorted(collect_sorted_tuples(df), key=lambda row: (-row[1], row[0]))
    numbered_df = number_rows(df, F.desc("score"), "id")
    assert numbered_df.select(F.spark_partition_id()).distinct().count() == 8
    assert collect_sorted_tuples(numbered_df) == [
        (row_number, *row) for row_number, row in enumerate(expected, start=1)
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.integers(-300, 300) | st.integers(-(10**9), 10**9), min_size=1, max_size=80
    )
)
def test_quantiles_interpolate_like_numpy(spark, hundredths):
    values = [n / 100 for n in hundredths]
    probabilities = [0, 0.05, 0.5, 0.97, 1]
    actual = exact_quantiles(column(spark, [*values, None]), ["x"], probabilities)["x"]
    assert list(map(float, actual)) == pytest.approx(
        np.quantile(values, probabilities), abs=1e-7
    )


def test_quantiles_are_exact_decimals_or_none_for_all_null_column(spark):
    df = column(spark, [1.0, 2.0, 4.0, 10.0], "x double, y double")
    assert exact_quantiles(df, ["x", "y"], [0.05, 0.95]) == {
        "x": (Decimal("1.15"), Decimal("9.1")),
        "y": (None, None),
    }


@pytest.mark.parametrize(
    "volumes, needed",
    [([50, 30, 20], 2), ([10] * 10, 6), ([90, 5, 5, 0], 1), ([0, 0], None)],
)
def test_pareto_concentration(spark, volumes, needed):
    df = column(spark, volumes, "internacoes_12m bigint")
    assert collect_sorted_tuples(profiling.pareto_concentration(df)) == [
        (len(volumes), sum(volumes), needed)
    ]


def test_histogram_bins_include_lower_edge(spark):
    df = column(spark, [-4.0, 0.1, 0.3, 0.39, 9.0])
    histogram_df = profiling.clipped_histogram(df, {"x": profiling.Binning(0, 0.4, 4)})
    assert collect_sorted_tuples(histogram_df, "inicio", "fim", "municipios") == [
        (0.0, 0.1, 1),
        (0.1, 0.2, 1),
        (0.2, 0.3, 0),
        (0.3, 0.4, 3),
    ]


def test_profiling_handles_constant_column(spark):
    df = create_df(spark, "x double, y double", [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)])
    histogram_df = profiling.clipped_histogram(df, {"x": profiling.Binning(0, 9, 2)})
    assert collect_sorted_tuples(histogram_df, "inicio", "fim", "municipios") == [
        (-0.4, 0.1, 0),
        (0.1, 0.6, 3),
    ]
    assert collect_sorted_tuples(profiling.correlation(df, "x", "y")) == [(3, None)]
    assert collect_by_key(profiling.describe(df, ["x"]), "metrica")["x"]["desvio"] == 0
    assert (
        collect_by_key(profiling.describe(df.limit(1), ["x"]), "metrica")["x"]["desvio"]
        is None
    )
