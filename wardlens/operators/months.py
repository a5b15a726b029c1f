"""Month windows based on the months present in the data rather than on the calendar."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.rules import WINDOW_MONTHS


def first_months(df: DataFrame, count: int) -> DataFrame:
    """Return the earliest `count` distinct `periodo` values; always small enough to broadcast."""
    return _limit_distinct_months(df, count, F.asc_nulls_last("periodo"))


def last_months(df: DataFrame, count: int) -> DataFrame:
    """Return the latest `count` distinct `periodo` values; always small enough to broadcast."""
    return _limit_distinct_months(df, count, F.desc_nulls_last("periodo"))


def keep_last_months(df: DataFrame, count: int = WINDOW_MONTHS) -> DataFrame:
    """Filter to the latest `count` months in `df`. Rows with a null month are dropped."""
    retained_months = F.broadcast(last_months(df, count))
    return df.join(retained_months, "periodo", "left_semi").select(*df.columns)


def _limit_distinct_months(df: DataFrame, count: int, order: Column) -> DataFrame:
    return df.select("periodo").distinct().orderBy(order).limit(count)
