"""Monthly totals and capacity alerts from a stream of admission records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.periods import period_of_file
from wardlens.functions.text import default_if_empty
from wardlens.operators.admissions import cells_to_monthly_fact, measure_aggregates
from wardlens.operators.conform import MONTHLY_KEY
from wardlens.operators.indicators import derive_indicators, is_alerted
from wardlens.operators.merging import select_rows_to_upsert
from wardlens.operators.months import last_months
from wardlens.rules import UNKNOWN, WINDOW_MONTHS
from wardlens.runtime import materialize
from wardlens.sources.keyed_table import KeyedTable

ADMISSION_STATE_SCHEMA = (
    "n_aih bigint, versao int, codigo string, periodo string, valor_total decimal(16,2),"
    " dias_permanencia int"
)
TOTALS_SCHEMA = (
    "codigo string, periodo string, internacoes bigint, valor_total decimal(26,2),"
    " dias_permanencia bigint"
)
MONTH_SCHEMA = "periodo string, internacoes bigint"
ALERT_SCHEMA = (
    "codigo string, municipio string, leitos_sus bigint, internacoes_12m bigint,"
    " media_permanencia double, ocupacao_estimada_pct double, alerta_capacidade string"
)


def select_admission_state(records: DataFrame) -> DataFrame:
    """Project records to `ADMISSION_STATE_SCHEMA`. Apply to the stream to enable column pruning."""
    return records.select(
        "n_aih",
        "versao",
        default_if_empty(F.col("codigo"), UNKNOWN).alias("codigo"),
        period_of_file(F.col("arquivo")).alias("periodo"),
        "valor_total",
        "dias_permanencia",
    )


class MonthlyTotals:
    """Totals per municipality and month, updated incrementally from each batch's net deltas.

    A correction can move an admission to another municipality or month, so the last counted
    version must be retained indefinitely. That history is too large for a state store and is
    persisted as a table instead.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._counted = KeyedTable(
            spark, f"{folder}/aih_contadas", ADMISSION_STATE_SCHEMA, ["n_aih"]
        )
        self._totals = KeyedTable(
            spark, f"{folder}/totais_mensais", TOTALS_SCHEMA, MONTHLY_KEY
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge a batch from `select_admission_state` into the totals and return its net deltas."""
        existing_df = self._counted.lookup(batch_df.select("n_aih"), before=batch_id)
        changes_df = select_rows_to_upsert(existing_df, batch_df, ["n_aih"], "versao")
        # The change set is persisted with the superseded versions, so it is computed only once.
        deltas_df = materialize(
            _compute_net_deltas(self._counted.upsert(changes_df, batch_id))
        )
        previous_totals_df = self._totals.lookup(
            deltas_df.select(*MONTHLY_KEY), before=batch_id
        )
        self._totals.upsert(
            _aggregate_monthly_totals(previous_totals_df.unionByName(deltas_df)),
            batch_id,
        )
        return deltas_df

    def read(self, codes_df: DataFrame | None = None) -> DataFrame:
        """Return totals for months with admissions, optionally only for the codes in `codes_df`."""
        totals_df = (
            self._totals.read() if codes_df is None else self._totals.lookup(codes_df)
        )
        return totals_df.filter("internacoes > 0")


class CapacityAlerts:
    """Capacity alerts per municipality, based on the latest twelve months.

    Each batch recomputes alert levels only for the municipalities it affects. A full recompute
    runs only when the window shifts, which is detected from a small table of admissions per month.
    """

    def __init__(self, spark: SparkSession, folder: str, dimension: DataFrame):
        self._dimension = dimension
        self._totals = MonthlyTotals(spark, folder)
        self._months = KeyedTable(spark, f"{folder}/meses", MONTH_SCHEMA, ["periodo"])
        self._alerts = KeyedTable(spark, f"{folder}/alertas", ALERT_SCHEMA, ["codigo"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch from `select_admission_state`, raise new alerts and clear resolved ones."""
        deltas_df = self._totals.apply(batch_df, batch_id)
        previous_months_df = self._months.read(before=batch_id)
        by_month = previous_months_df.union(
            deltas_df.select(*previous_months_df.columns)
        ).groupBy("periodo")
        self._months.replace(
            by_month.agg(F.sum("internacoes").alias("internacoes")), batch_id
        )
        window = _get_window_months(self._months.read())
        if window == _get_window_months(previous_months_df):
            codes_df = deltas_df.select("codigo").distinct()
            affected_df = self._dimension.join(codes_df, "codigo", "left_semi")
            # A resolved alert is overwritten with its new level, which `read` filters out.
            self._alerts.upsert(
                self._grade(affected_df, self._totals.read(codes_df), window), batch_id
            )
        else:
            alert_levels_df = self._grade(self._dimension, self._totals.read(), window)
            self._alerts.replace(alert_levels_df.filter(is_alerted()), batch_id)

    def read(self) -> DataFrame:
        """Return the active alerts."""
        return self._alerts.read().filter(is_alerted())

    def _grade(
        self, dimension: DataFrame, totals_df: DataFrame, window: list[str]
    ) -> DataFrame:
        fact_df = cells_to_monthly_fact(totals_df.filter(F.col("periodo").isin(window)))
        return derive_indicators(dimension, fact_df).select(*self._alerts.columns)


def _get_window_months(months_df: DataFrame) -> list[str]:
    latest_months_df = last_months(months_df.filter("internacoes > 0"), WINDOW_MONTHS)
    return [row.periodo for row in latest_months_df.collect()]


def _compute_net_deltas(changes_df: DataFrame) -> DataFrame:
    """Return the net change per municipality and month: new versions minus superseded ones."""

    def build_delta(record: Column, sign: int) -> Column:
        return F.struct(
            *(record[name].alias(name) for name in MONTHLY_KEY),
            F.lit(sign).alias("internacoes"),
            *(
                (sign * record[name]).alias(name)
                for name in ("valor_total", "dias_permanencia")
            ),
        )

    deltas = F.array(
        build_delta(F.struct(*changes_df.columns), 1),
        build_delta(F.col("anterior"), -1),
    )
    return _aggregate_monthly_totals(
        changes_df.select(F.inline(deltas)).filter("periodo IS NOT NULL")
    )


def _aggregate_monthly_totals(df: DataFrame) -> DataFrame:
    return df.groupBy(*MONTHLY_KEY).agg(*measure_aggregates())
