"""Filter the monthly fact table by month, region or both for the dashboard."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACE_COLUMNS = ("municipio", "regiao_intermediaria", "leitos_sus")


@dataclass(frozen=True)
class LookupFilter:
    """Months and intermediate regions to match, exactly as stored. None disables that filter."""

    months: Sequence[str] | None = None
    regions: Sequence[str] | None = None


def look_up(
    dimension: DataFrame, fact: DataFrame, lookup_filter: LookupFilter
) -> DataFrame:
    """Return matching fact rows, enriched with the municipality's name, region and public beds.

    Both filters are pushed down to the scans. Codes missing from the dimension have no region, so
    their rows are returned only when there is no region filter.
    """
    municipalities = dimension.select("codigo", *PLACE_COLUMNS)
    if lookup_filter.months is not None:
        fact = fact.filter(F.col("periodo").isin(list(lookup_filter.months)))
    if lookup_filter.regions is not None:
        municipalities = municipalities.filter(
            F.col("regiao_intermediaria").isin(list(lookup_filter.regions))
        )
    measure_columns = fact.drop("codigo", "periodo").columns
    joined = fact.join(
        municipalities, "codigo", "left" if lookup_filter.regions is None else "inner"
    )
    return joined.select("codigo", "periodo", *PLACE_COLUMNS, *measure_columns)
