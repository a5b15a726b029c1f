"""Data quality checks. Failures are reported as result rows, never raised as exceptions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens import rules
from wardlens.operators.indicators import IS_MODELLED
from wardlens.operators.views import combine_summary_rows

ERROR, WARNING = "error", "warning"

# SQL aggregates over an indicator table that compute the published headline metrics.
PUBLISHED_METRIC_EXPRESSIONS = {
    "internacoes": "coalesce(sum(internacoes_12m), 0)",
    "leitos_sus": "coalesce(sum(leitos_sus), 0)",
    "populacao": "coalesce(sum(populacao), 0)",
    "municipios": "count(*)",
    "criticos": f"count_if(alerta_capacidade = '{rules.CRITICAL}')",
    "atencao": f"count_if(alerta_capacidade = '{rules.ATTENTION}')",
    "cluster_n": f"count_if({IS_MODELLED})",
}


class Check(NamedTuple):
    """A comparison of two integers. `observed`, `expected` and `passes` are SQL expressions."""

    name: str
    observed: str
    expected: str = "0"
    severity: str = ERROR
    passes: str = "observed = expected"


class KeyConstraint(NamedTuple):
    """A two-column primary key, and whether its first column is a foreign key to the territory."""

    table: DataFrame
    place: Column
    category: Column
    place_is_municipality: bool = True


def run_checks(metrics: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate `checks` against a single-row DataFrame of metrics and return one row per check."""
    check_structs = ", ".join(
        f"struct('{check.name}' AS check_name, '{check.severity}' AS severity,"
        f" bigint({check.observed}) AS observed, bigint({check.expected}) AS expected)"
        for check in checks
    )
    when_clauses = " ".join(
        f"WHEN '{check.name}' THEN {check.passes}" for check in checks
    )
    passed_sql = f"coalesce(CASE check_name {when_clauses} END, false) AS passed"
    return metrics.selectExpr(f"inline(array({check_structs}))").selectExpr(
        "*", passed_sql
    )


def orphan_keys(fact: DataFrame, territory: DataFrame) -> DataFrame:
    """Return monthly fact codes missing from the territory table, with their admission totals."""
    totals_by_code = fact.groupBy("codigo").agg(
        F.count("*").alias("meses"), F.sum("internacoes").alias("internacoes")
    )
    return totals_by_code.join(territory, "codigo", "left_anti")


def reconcile_totals(
    fact: DataFrame,
    diagnoses: DataFrame,
    state_fact: DataFrame,
    indicators: DataFrame,
    territory: DataFrame,
    state: str = rules.STATE_CODE,
) -> DataFrame:
    """Reconcile the independent tabulations and the indicators against the monthly fact total.

    The source suppresses very small cells in cross-tabulations, so the diagnosis total is checked
    with a 0.1% tolerance and a mismatch is only a warning.
    """

    def sum_column(df: DataFrame, alias: str, column: str = "internacoes") -> DataFrame:
        return df.selectExpr(f"coalesce(sum({column}), 0) AS {alias}")

    totals = combine_summary_rows(
        sum_column(fact, "monthly"),
        sum_column(state_fact.filter(F.col("codigo") == state), "national"),
        sum_column(indicators, "indicators", "internacoes_12m"),
        sum_column(diagnoses, "diagnoses"),
        orphan_keys(fact, territory).selectExpr("count(*) AS orphans"),
    )
    within_tolerance = "1000 * abs(observed - expected) < expected"
    return run_checks(
        totals,
        [
            Check("national_total", "national", "monthly"),
            Check("indicator_total", "indicators", "monthly"),
            Check("diagnosis_total", "diagnoses", "monthly", WARNING, within_tolerance),
            Check("orphan_codes", "orphans"),
        ],
    )


def check_indicator_invariants(
    indicators: DataFrame,
    territory: DataFrame,
    plausible_cost_range: tuple[float, float] = (100, 50_000),
    min_admissions: int = 100,
) -> DataFrame:
    """Check the indicators for missing municipalities, invalid values and implausible costs."""
    min_cost, max_cost = plausible_cost_range
    violation_conditions = {
        "negative_population": "populacao < 0",
        "negative_admissions": "internacoes_12m < 0",
        "public_beds_exceed_total": "leitos_sus > leitos_existentes",
        "occupancy_without_beds": "leitos_sus = 0 AND ocupacao_estimada_pct IS NOT NULL",
        "long_stay_alerted": (
            f"perfil_permanencia = '{rules.LONG_STAY}'"
            f" AND alerta_capacidade IN {rules.EVALUATED_ALERTS}"
        ),
    }
    is_cost_implausible = (
        f"internacoes_12m >= {min_admissions}"
        f" AND custo_medio_internacao NOT BETWEEN {min_cost} AND {max_cost}"
    )
    counts = indicators.selectExpr(
        "count(*) AS present",
        *(
            f"count_if({condition}) AS {name}"
            for name, condition in violation_conditions.items()
        ),
        f"count_if({is_cost_implausible}) AS implausible",
    )
    return run_checks(
        combine_summary_rows(counts, territory.selectExpr("count(*) AS known")),
        [
            Check("municipality_count", "present", "known"),
            *(Check(name, name) for name in violation_conditions),
            Check("implausible_cost", "implausible", severity=WARNING),
        ],
    )


def headline_figures(indicators: DataFrame) -> DataFrame:
    """Return a single row with one column per metric in `PUBLISHED_METRIC_EXPRESSIONS`."""
    return indicators.selectExpr(
        *(f"{sql} AS {name}" for name, sql in PUBLISHED_METRIC_EXPRESSIONS.items())
    )


def pivot_claimed_metrics(claimed_metrics: DataFrame) -> DataFrame:
    """Pivot (`nome`, `valor`) rows to the `headline_figures` schema; missing metrics are null."""
    return claimed_metrics.selectExpr(
        *(
            f"max(if(nome = '{name}', valor, NULL)) AS {name}"
            for name in PUBLISHED_METRIC_EXPRESSIONS
        )
    )


def check_published(
    observed: DataFrame, published: DataFrame, kpis: DataFrame
) -> DataFrame:
    """Check that the `published` metrics and the dashboard `kpis` match the `observed` metrics.

    `observed` and `published` are single-row DataFrames with the columns of `headline_figures`.
    """
    metrics = combine_summary_rows(
        observed,
        published.selectExpr(
            *(f"{name} AS published_{name}" for name in PUBLISHED_METRIC_EXPRESSIONS)
        ),
        kpis.selectExpr("coalesce(internacoes_12m, 0) AS payload"),
    )
    checks = [
        Check(name, name, f"published_{name}") for name in PUBLISHED_METRIC_EXPRESSIONS
    ]
    return run_checks(metrics, [*checks, Check("payload", "internacoes", "payload")])


def find_classification_mismatches(
    indicator_table: DataFrame, indicator_view: DataFrame
) -> DataFrame:
    """Return municipalities that the indicator table and the view classify differently."""
    class_columns = ("perfil_permanencia", "alerta_capacidade")
    report_columns = ("media_permanencia", "ocupacao_estimada_pct", *class_columns)
    suffixed_view = indicator_view.selectExpr(
        "codigo", *(f"{name} AS {name}_visao" for name in report_columns)
    )
    return (
        indicator_table.select("codigo", "municipio", *report_columns)
        .join(suffixed_view, "codigo")
        .filter(" OR ".join(f"{name} != {name}_visao" for name in class_columns))
    )


def combine_check_results(results_by_family: Mapping[str, DataFrame]) -> DataFrame:
    """Union the results of all check families. `run_passed` is true if all error checks passed."""
    labelled_results = (
        df.selectExpr(f"'{family}' AS family", "*")
        for family, df in results_by_family.items()
    )
    return _union_all(labelled_results).selectExpr(
        "*", f"bool_and(passed OR severity != '{ERROR}') OVER () AS run_passed"
    )


def count_key_violations(
    constraints: Mapping[str, KeyConstraint], territory: DataFrame
) -> DataFrame:
    """Count not-null, primary key and foreign key violations in each table.

    Rows are aggregated by key and then by location before joining to the territory table, so
    neither null keys nor a very large municipality can skew the join.
    """
    valid_codes = territory.selectExpr("codigo AS place", "true AS known")
    return _union_all(
        _count_table_violations(name, constraint, valid_codes)
        for name, constraint in constraints.items()
    )


def check_label_domains(
    dfs: Sequence[DataFrame], domains: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count each distinct value in the label columns and flag whether its domain allows it.

    Each column is read from the first DataFrame in `dfs` that contains it.
    """

    def check_domain(column: str, allowed_labels: Sequence[str]) -> DataFrame:
        source_df = next(df for df in dfs if column in df.columns)
        return (
            source_df.groupBy(
                F.lit(column).alias("coluna"), F.col(column).alias("valor")
            )
            .agg(F.count("*").alias("municipios"))
            .withColumn(
                "permitido", F.col("valor").isin(*allowed_labels).eqNullSafe(True)
            )
        )

    return _union_all(
        check_domain(column, labels) for column, labels in domains.items()
    )


def _count_table_violations(
    table_name: str, constraint: KeyConstraint, valid_codes: DataFrame
) -> DataFrame:
    key_counts = constraint.table.groupBy(
        constraint.place.alias("place"), constraint.category.alias("category")
    ).count()
    is_key_complete = "place != '' AND category != ''"
    location_counts = key_counts.groupBy("place").agg(
        F.expr("sum(count) AS all_rows"),
        F.expr(f"sum(if({is_key_complete}, count, 0)) AS keyed_rows"),
        F.expr(f"count_if({is_key_complete}) AS keys"),
    )
    violation_exprs = {
        "not_null": "all_rows - keyed_rows",
        "primary_key": "keyed_rows - keys",
    }
    if constraint.place_is_municipality:
        location_counts = location_counts.join(valid_codes, "place", "left")
        violation_exprs["foreign_key"] = "if(known, 0, keyed_rows)"
    map_entries = ", ".join(
        f"'{kind}', coalesce(sum({expr}), 0)" for kind, expr in violation_exprs.items()
    )
    return (
        location_counts.selectExpr(
            "coalesce(sum(all_rows), 0) AS registros", f"map({map_entries}) AS counts"
        )
        .selectExpr("registros", "explode(counts) AS (restricao, violacoes)")
        .selectExpr(
            f"'{table_name}' AS tabela",
            "restricao",
            "registros",
            "violacoes",
            "violacoes = 0 AS passed",
        )
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
