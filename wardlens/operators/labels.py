"""Match free-text labels to a vocabulary and normalize names for display."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.text import (
    search_key,
    to_search_key,
    strip,
    strip_accents,
    title_case,
)
from wardlens.operators.ranking import first_per_key


class UnknownName(LookupError):
    """Raised when a user-supplied name matches none of the available options."""

    def __init__(self, name: str, options: Sequence[str]) -> None:
        super().__init__(f"{name!r} matches none of: {', '.join(options)}")
        self.name = name


def resolve_name(name: str, options: Sequence[str]) -> str:
    """Resolve a single name to an option, using the same matching rules as `resolve_labels`."""
    name_key = to_search_key(name)
    matches = [
        option for option in options if name_key and name_key in to_search_key(option)
    ]
    if not matches:
        raise UnknownName(name, options)
    return min(matches, key=lambda option: to_search_key(option) != name_key)


def resolve_labels(df: DataFrame, column: str, options: DataFrame) -> DataFrame:
    """Resolve each distinct value of `column` to one of `options` (`chave`, `rotulo`).

    Prefers an exact match on the search key, then the first option whose key contains the label's.
    Options are short, so exploding their keys into all substrings turns the "contains" match into
    an equi-join and avoids a cross join of labels and options.
    """
    option_keys = options.select(
        "chave", "rotulo", search_key(F.col("rotulo")).alias("whole")
    )
    substrings = (
        option_keys.filter("whole != ''")
        .selectExpr("*", "explode(sequence(1, length(whole))) AS start")
        .selectExpr("*", "explode(sequence(1, length(whole) - start + 1)) AS size")
        .selectExpr(
            "substring(whole, start, size) AS chave_busca",
            "size < length(whole) AS partial",
            "chave",
            "rotulo",
        )
    )
    best_matches = first_per_key(substrings, ["chave_busca"], "partial", "chave")
    label_counts = df.filter(F.col(column).isNotNull()).groupBy(column).count()
    return (
        label_counts.withColumn("chave_busca", search_key(F.col(column)))
        .join(best_matches, "chave_busca", "left")
        .selectExpr(
            column,
            "chave_busca",
            "rotulo",
            """CASE WHEN partial THEN 'parcial' WHEN NOT partial THEN 'exato'
                    ELSE 'sem_opcao' END AS situacao""",
            "count AS registros",
        )
    )


def display_names(territory: DataFrame) -> DataFrame:
    """Return each municipality's name without accents, in title case and as a search key."""
    name = F.col("municipio")
    return territory.withColumn("sem_acentos", strip(strip_accents(name))).select(
        "codigo",
        "sem_acentos",
        title_case(F.col("sem_acentos")).alias("titulo"),
        search_key(name).alias("chave_busca"),
    )
