"""Helpers for monthly periods, stored as 'YYYY-MM' strings so that they sort chronologically."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese month abbreviations in calendar order.
MONTH_NAMES = (
    "jan",
    "fev",
    "mar",
    "abr",
    "mai",
    "jun",
    "jul",
    "ago",
    "set",
    "out",
    "nov",
    "dez",
)


def normalize_period(period: Column) -> Column:
    """Normalize a period such as '2025/Fev' to '2025-02'.

    Values without a slash are returned unchanged. Unknown months default to January.
    """
    map_entries = ", ".join(
        f"'{name}', '-{n:02d}'" for n, name in enumerate(MONTH_NAMES, start=1)
    )
    suffix_by_month = F.expr(f"map({map_entries})")
    slash_pos = F.instr(period, "/")
    suffix = F.coalesce(
        # Fast path: look up the common format without evaluating the regex.
        suffix_by_month[F.lower(F.substr(period, slash_pos + 1))],
        suffix_by_month[F.lower(F.regexp_extract(period, r"(?U)/\s*+(.{0,3})", 1))],
        F.lit("-01"),
    )
    return F.when(
        slash_pos > 0, F.concat(F.substring_index(period, "/", 1), suffix)
    ).otherwise(period)


def period_of_file(name: Column) -> Column:
    """The month of a source file: 'nixa2406.dbf' is '2024-06'. Other names give null."""
    period = F.concat(
        F.lit("20"), F.substring(name, -8, 2), F.lit("-"), F.substring(name, -6, 2)
    )
    return F.when(F.substring(name, -8, 8).rlike(r"(?i)\A[0-9]{4}\.dbf"), period)


def is_period(text: Column) -> Column:
    """Check whether `text` matches the 'YYYY-MM' format."""
    return text.rlike(r"\A[0-9]{4}-[0-9]{2}\z")
