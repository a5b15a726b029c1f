"""Tests for month and region lookups against the serving tables."""

from tests.support import collect_sorted_tuples, write_inputs
from wardlens.operators.lookups import LookupFilter
from wardlens.plans.publishing import answer_lookups, served_lookups


def count_scanned_rows(df) -> dict[str, int]:
    """Execute the query and return each catalog table scan's output row count, before filtering."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return {
        scan.tableIdentifier()
        .get()
        .table(): scan.metrics()
        .apply("numOutputRows")
        .value()
        for scan in scans
    }


def test_filters_match_exactly_and_unknown_codes_have_no_region(own_database, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        ibge_municipios=[
            ("1", "", "A", "", "Vale"),
            ("2", "", "B", "", "vale"),
            ("3", "", "C"),
        ],
        cnes_leitos=[("1", "A", 9, 7)],
        sih_internacoes_mes=[
            *((code, "", "2025/Jan", 1.0) for code in "1239"),
            *[("1", "", "2025/Fev", 2.0)] * 2,
        ],
    )
    lookups = [
        LookupFilter(months=["2025-01", "2025-12"]),
        LookupFilter(regions=["Vale", "vale ", None]),
        LookupFilter(["2025-02"], ["Vale", "vale"]),
        LookupFilter(regions=[]),
        LookupFilter(months=[None]),
    ]
    result_df = served_lookups(own_database, data_dir, lookups=lookups)
    assert collect_sorted_tuples(result_df, *result_df.columns[:7]) == [
        (1, "1", "2025-01", "A", "Vale", 7, 1),
        (1, "2", "2025-01", "B", "vale", 0, 1),
        (1, "3", "2025-01", "C", None, 0, 1),
        (1, "9", "2025-01", None, None, None, 1),
        (2, "1", "2025-01", "A", "Vale", 7, 1),
        (2, "1", "2025-02", "A", "Vale", 7, 2),
        (3, "1", "2025-02", "A", "Vale", 7, 2),
    ]
    assert answer_lookups(own_database, [LookupFilter()]).count() == 5
    assert answer_lookups(own_database, []).isEmpty()


def test_lookups_prune_scans_before_and_after_reload(own_database, tmp_path):
    own_database.conf.set("spark.sql.adaptive.enabled", False)
    own_database.conf.set("spark.sql.shuffle.partitions", 2)
    for num_rows in (20_000, 16_000):
        codes = [str(i) for i in range(num_rows)]
        data_dir = write_inputs(
            tmp_path / str(num_rows),
            ibge_municipios=[
                (code, code, "A", "", f"R{int(code) % 20}") for code in codes
            ],
            sih_internacoes_mes=[
                (code, "", f"2025-0{code[-1]}", 1.0) for code in codes
            ],
        )
        by_month_df = served_lookups(
            own_database, data_dir, lookups=[LookupFilter(months=["2025-05"])]
        )
        by_region_df = answer_lookups(own_database, [LookupFilter(regions=["R7"])])
        assert (by_month_df.count(), by_region_df.count()) == (
            num_rows / 10,
            num_rows / 20,
        )
        assert count_scanned_rows(by_month_df)["fato_internacao_mes"] <= num_rows / 4
        assert count_scanned_rows(by_region_df)["dim_municipio"] <= num_rows / 5
