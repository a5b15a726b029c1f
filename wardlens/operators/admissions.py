"""Deduplicate admission records to their latest version, tabulate them and profile deliveries.

This is the largest table, and it can be heavily skewed toward one municipality. Individual records
are only shuffled by admission ID. Coarser keys use partial aggregation before the shuffle, so no
key needs salting.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.numbers import exact_ratio
from wardlens.functions.periods import period_of_file
from wardlens.operators.months import keep_last_months, last_months
from wardlens.operators.ranking import last_per_key_in_batches
from wardlens.rules import TOTAL, UNKNOWN, WINDOW_MONTHS
from wardlens.runtime import materialize

CURRENT_RECORD_SCHEMA = (
    "n_aih bigint, versao int, periodo string, codigo string, capitulo_cid10 string,"
    " faixa_etaria string, sexo string, dias_permanencia int, valor_total decimal(16,2)"
)

# ICD-10 chapter codes that get their own pivot column.
CHAPTERS = tuple(f"Cap {number:02d}" for number in range(1, 22))
OTHER_CHAPTERS = "outros"

# Derived dimensions available for tabulation in addition to the record columns.
DERIVED_DIMENSIONS = {
    "periodo": lambda: period_of_file(F.col("arquivo")),
    "codigo_uf": lambda: F.substring("codigo", 1, 2),
}


def with_record_period(records: DataFrame) -> DataFrame:
    """Derive `periodo` and project raw records to `CURRENT_RECORD_SCHEMA`."""
    return records.select(
        "n_aih",
        "versao",
        _month_or_file_name().alias("periodo"),
        "codigo",
        "capitulo_cid10",
        "faixa_etaria",
        "sexo",
        "dias_permanencia",
        "valor_total",
    )


def drop_superseded(candidates: DataFrame, records: DataFrame) -> DataFrame:
    """Drop `candidates` for which `records` has a higher version of the same admission.

    Only corrections can supersede a record, so only their two key columns are shuffled.
    """
    corrections = records.filter(
        F.col("versao") > records.agg(F.min("versao")).scalar()
    )
    latest = corrections.groupBy(F.col("n_aih").alias("_aih")).agg(
        F.max("versao").alias("_latest")
    )
    return candidates.join(
        latest, F.expr("n_aih = _aih AND versao < _latest"), "left_anti"
    )


def tabulate_records(
    records: DataFrame,
    dimensions: Sequence[str],
    months: int | Sequence[str] = WINDOW_MONTHS,
    filters: Mapping[str, str | Sequence[str]] | None = None,
) -> DataFrame:
    """Aggregate the latest version of each admission by month and `dimensions`.

    `months` is a list of months or the number of most recent months. `filters` maps other columns
    to their allowed values. Both apply after corrections, so a record whose latest version no
    longer matches is excluded. Dimension values that are missing or equal to the total label are
    labelled as unknown.

    Predicates are pushed down to the scan. Finding the most recent months takes a full pass over
    the records, so without filters the month window is applied to the monthly aggregates instead.
    """
    filtered = records
    for name, values in (filters or {}).items():
        filtered = filtered.filter(has_value(name, values))
    if not isinstance(months, int):
        filtered = filtered.filter(has_value("periodo", months))
    aggregated = aggregate_current_records(records, filtered, dimensions)
    if not isinstance(months, int):
        return aggregated
    if not filters:
        return keep_last_months(materialize(aggregated), months)
    record_periods = records.select("n_aih", "versao", _category_column("periodo"))
    recent_months = last_months(drop_superseded(record_periods, records), months)
    return aggregated.join(F.broadcast(recent_months), "periodo", "left_semi")


def aggregate_current_records(
    records: DataFrame,
    filtered: DataFrame,
    dimensions: Sequence[str],
    **extra_keys: Column,
) -> DataFrame:
    """Aggregate `filtered` by month and `dimensions`, excluding rows superseded in `records`."""
    group_columns = list(dict.fromkeys(["periodo", *dimensions]))
    keys = [
        *map(_category_column, group_columns),
        *(key.alias(name) for name, key in extra_keys.items()),
    ]
    projected = filtered.select(
        "n_aih", "versao", *keys, "valor_total", "dias_permanencia"
    )
    # Unfiltered input contains every version, so deduplication takes one shuffle instead of two.
    if filtered is records:
        current = last_per_key_in_batches(projected, ["n_aih"], "versao")
    else:
        current = drop_superseded(projected.distinct(), records)
    with_count = current.withColumn("internacoes", F.lit(1))
    return with_count.groupBy(*group_columns, *extra_keys).agg(*measure_aggregates())


def has_value(dimension: str, values: str | Sequence[str]) -> Column:
    """Return a predicate that is true when `dimension` exactly matches one of `values`."""
    return _dimension(dimension).isin(
        [values] if isinstance(values, str) else list(values)
    )


def tabulate(
    records: DataFrame,
    dimensions: Sequence[str] | Mapping[str, str],
    months: int | Sequence[str] = WINDOW_MONTHS,
    filters: Mapping[str, str | Sequence[str]] | None = None,
) -> DataFrame:
    """Build a cube of admissions, amount and mean length of stay by `dimensions`, with totals.

    Pass a mapping of output column to dimension to rename the columns. See `tabulate_records` for
    `months` and `filters`. Totals are computed over records, not by averaging group means.
    """
    aliases = (
        dimensions
        if isinstance(dimensions, Mapping)
        else dict(zip(dimensions, dimensions))
    )
    aggregated = tabulate_records(records, list(aliases.values()), months, filters)
    cube = aggregated.withColumns(
        {name: F.col(source) for name, source in aliases.items()}
    ).cube(*aliases)
    return with_mean_stay(cube.agg(*measure_aggregates()).fillna(TOTAL, list(aliases)))


def pivot_by_chapter(
    records: DataFrame, months: int | Sequence[str] = WINDOW_MONTHS
) -> DataFrame:
    """Pivot admissions per municipality by diagnosis chapter, with row and column totals."""
    aggregated = tabulate_records(records, ["codigo", "capitulo_cid10"], months)
    conditions = {
        chapter.lower().replace(" ", "_"): f"= '{chapter}'" for chapter in CHAPTERS
    }
    conditions[OTHER_CHAPTERS] = f"NOT IN {CHAPTERS}"
    counts = [
        F.expr(f"sum(if(capitulo_cid10 {condition}, internacoes, 0)) AS {name}")
        for name, condition in conditions.items()
    ]
    pivoted = aggregated.rollup("codigo").agg(
        *counts, F.sum("internacoes").alias("total")
    )
    return pivoted.fillna(TOTAL, ["codigo"])


def cells_to_monthly_fact(aggregated: DataFrame) -> DataFrame:
    """Convert municipality-month aggregates to a monthly fact table for deriving indicators."""
    return with_mean_stay(aggregated.filter(F.col("codigo") != UNKNOWN)).withColumn(
        "media_permanencia", F.col("media_permanencia").cast("decimal(12,2)")
    )


def measure_aggregates() -> list[Column]:
    """Return sum expressions for records or pre-aggregated rows. Nulls count as 0."""
    return [
        F.expr("sum(internacoes) AS internacoes"),
        F.expr("cast(coalesce(sum(valor_total), 0) AS decimal(26,2)) AS valor_total"),
        F.expr("coalesce(sum(dias_permanencia), 0) AS dias_permanencia"),
    ]


def with_mean_stay(aggregated: DataFrame) -> DataFrame:
    """Replace total days with the mean length of stay, rounded to one decimal place."""
    mean_stay = exact_ratio("dias_permanencia", "internacoes", 1)
    return aggregated.withColumn("media_permanencia", mean_stay).drop(
        "dias_permanencia"
    )


def profile_delivery(
    records: DataFrame, sketch_bits: int = 14, accuracy: int = 1000
) -> DataFrame:
    """Profile each month's raw records in a single pass using fixed-size sketches.

    Distinct counts have a standard error of about `2 ** (-sketch_bits / 2)`, and percentiles have
    a rank error of at most `1 / accuracy`.
    """

    def approx_distinct(expression: str) -> Column:
        return F.expr(
            f"hll_sketch_estimate(hll_sketch_agg({expression}, {sketch_bits}))"
        )

    def approx_percentiles(name: str) -> Column:
        return F.expr(
            f"percentile_approx(double({name}), array(0.5D, 0.95D), {accuracy})"
        )

    monthly_stats = records.groupBy(_month_or_file_name().alias("periodo")).agg(
        F.count("*").alias("registros"),
        approx_distinct("n_aih").alias("internacoes"),
        # The HLL sketch ignores empty strings, so add a prefix to count them like any other code.
        approx_distinct("concat('#', codigo)").alias("municipios"),
        approx_percentiles("dias_permanencia").alias("dias"),
        approx_percentiles("valor_total").alias("valor"),
    )
    return monthly_stats.selectExpr(
        "* EXCEPT (dias, valor)",
        "dias[0] AS dias_p50",
        "dias[1] AS dias_p95",
        "valor[0] AS valor_p50",
        "valor[1] AS valor_p95",
    )


def _dimension(name: str) -> Column:
    return DERIVED_DIMENSIONS[name]() if name in DERIVED_DIMENSIONS else F.col(name)


def _category_column(name: str) -> Column:
    value = _dimension(name)
    value_or_unknown = F.when(~value.isin("", TOTAL), value).otherwise(UNKNOWN)
    return (value if name == "periodo" else value_or_unknown).alias(name)


def _month_or_file_name() -> Column:
    return F.coalesce(_dimension("periodo"), F.col("arquivo"))
