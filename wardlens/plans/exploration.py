"""Exploratory analyses that justify the thresholds and model choices."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators import profiling, questions
from wardlens.operators.indicators import filter_active_municipalities
from wardlens.warehouse import TABLE_NAMES, Warehouse, in_scratch

OCCUPANCY = "ocupacao_estimada_pct"
STAY = "media_permanencia"


def alert_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert level's count and share among municipalities with an occupancy rating."""
    return profiling.alert_distribution(Warehouse.open(spark, data_dir).capacity)


def network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how many municipalities provide hospital care and can therefore be compared."""
    return profiling.network_coverage(Warehouse.open(spark, data_dir).capacity)


def pareto_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure demand concentration as the number of municipalities with half of all admissions."""
    return profiling.pareto_concentration(Warehouse.open(spark, data_dir).capacity)


def describe_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, spread and quartiles of occupancy and length of stay.

    Only municipalities with beds and admissions are included.
    """
    return profiling.describe(
        _load_active_municipalities(spark, data_dir), [OCCUPANCY, STAY]
    )


def clipped_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of occupancy and length of stay to show where the thresholds fall.

    Occupancy is clipped at 200% and length of stay at 30 days.
    """
    binnings = {
        OCCUPANCY: profiling.Binning(0, 200, 45),
        STAY: profiling.Binning(0, 30, 60),
    }
    return profiling.clipped_histogram(
        _load_active_municipalities(spark, data_dir), binnings
    )


def threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows selected by each threshold: stays of 8 or 20 days, trend r2 of 0.4 or 0.5."""
    warehouse = Warehouse.open(spark, data_dir, in_scratch)
    stay_counts = profiling.threshold_counts(
        filter_active_municipalities(warehouse.capacity), STAY, (8, 20)
    )
    return stay_counts.union(
        profiling.threshold_counts(warehouse.trends, "r2", (0.4, 0.5))
    )


def supply_pressure_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between bed density and occupancy.

    A value near 0 means that bed scarcity does not explain capacity pressure.
    """
    return profiling.correlation(
        _load_active_municipalities(spark, data_dir), "leitos_sus_10k_hab", OCCUPANCY
    )


def longest_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six longest mean stays, which show why alerts exclude long-stay hospitals."""
    return questions.longest_stay(Warehouse.open(spark, data_dir).capacity)


def fact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the row count and coverage of each fact table to detect incomplete loads."""
    warehouse = Warehouse.open(spark, data_dir)

    def profile_fact(fact_name: str, location_key: str, category_key: str) -> DataFrame:
        is_monthly = category_key == "periodo"
        return profiling.fact_profile(
            getattr(warehouse, fact_name), location_key, category_key
        ).selectExpr(
            f"'{TABLE_NAMES[fact_name]}' AS tabela",
            "registros",
            "territorios",
            f"if({is_monthly}, categorias, NULL) AS meses",
            f"if({is_monthly}, NULL, categorias) AS capitulos",
            f"if({is_monthly}, primeira, NULL) AS periodo_inicio",
            f"if({is_monthly}, ultima, NULL) AS periodo_fim",
        )

    return (
        profile_fact("monthly_fact", "codigo", "periodo")
        .union(profile_fact("diagnosis_fact", "codigo", "capitulo_cid10"))
        .union(profile_fact("state_fact", "uf", "periodo"))
    )


def _load_active_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_active_municipalities(Warehouse.open(spark, data_dir).capacity)
