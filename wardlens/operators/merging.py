"""Upsert incoming batches into stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.conform import MONTHLY_KEY, MONTHLY_MEASURES, with_average_cost
from wardlens.operators.indicators import is_alerted
from wardlens.operators.months import last_months
from wardlens.operators.ranking import last_per_key
from wardlens.rules import WINDOW_MONTHS
from wardlens.runtime import materialize

# Values of `origem`, the change type of each row in the revised monthly fact table.
KEPT = "mantido"
UPDATED = "atualizado"
INSERTED = "inserido"


def select_rows_to_upsert(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str], *version_columns: str
) -> DataFrame:
    """Return incoming rows that have a new key or are newer according to `version_columns`.

    The row being replaced is attached as the `anterior` struct so it can be subtracted from
    totals. Duplicate and stale rows are dropped, which makes replays idempotent. The join key is
    unique on both sides.
    """
    key = list(key)
    latest = last_per_key(incoming, key, *version_columns)
    previous = existing.select(*key, F.struct(*existing.columns).alias("anterior"))
    is_newer = F.struct(*version_columns) > F.struct(
        *(f"anterior.{name}" for name in version_columns)
    )
    return latest.join(previous, key, "left").filter(
        F.col("anterior").isNull() | is_newer
    )


def with_revision_columns(fact: DataFrame) -> DataFrame:
    """Add `origem` so the fact table matches the schema `revise_monthly_fact` takes and returns."""
    return fact.withColumn("origem", F.lit(KEPT))


def build_revised_rows(existing: DataFrame, accepted_lines: DataFrame) -> DataFrame:
    """Build the monthly fact rows to update or insert from accepted CSV lines.

    The last line for each key overwrites all of its measures. `origem` is relative to the
    originally stored table, so reapplying the same lines is idempotent.
    """
    key = list(MONTHLY_KEY)
    latest = last_per_key(
        accepted_lines.select(*key, *MONTHLY_MEASURES, "arquivo_id", "linha"),
        key,
        "arquivo_id",
        "linha",
    )
    change_type = F.when(F.col("origem") != INSERTED, UPDATED).otherwise(INSERTED)
    changes = latest.fillna(0, MONTHLY_MEASURES).join(
        existing.select(*key, "origem"), key, "left"
    )
    return materialize(
        with_average_cost(changes)
        .withColumn("origem", change_type)
        .select(*existing.columns)
    )


def find_expired_months(
    existing: DataFrame, changes: DataFrame, months: int = WINDOW_MONTHS
) -> DataFrame:
    """Return the months that fall outside the latest `months` months of both tables combined."""
    all_months = existing.select("periodo").union(changes.select("periodo")).distinct()
    return all_months.join(
        F.broadcast(last_months(all_months, months)), "periodo", "left_anti"
    )


def revise_monthly_fact(
    existing: DataFrame, changes: DataFrame, months: int = WINDOW_MONTHS
) -> DataFrame:
    """Upsert the output of `build_revised_rows` and retain only the latest `months` months."""
    unchanged = existing.join(changes, list(MONTHLY_KEY), "left_anti")
    retained_months = last_months(
        existing.select("periodo").union(changes.select("periodo")), months
    )
    merged = unchanged.unionByName(changes).join(
        F.broadcast(retained_months), "periodo", "left_semi"
    )
    return merged.select(*existing.columns)


def find_alert_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return municipalities whose alert level differs between two indicator tables.

    `notificar` flags those that require action now but did not before.
    """
    previous_alerts = before.selectExpr(
        "codigo",
        "municipio",
        "alerta_capacidade AS alerta_antes",
        "ocupacao_estimada_pct AS ocupacao_antes",
    )
    current_alerts = after.selectExpr(
        "codigo",
        "alerta_capacidade AS alerta_depois",
        "ocupacao_estimada_pct AS ocupacao_depois",
    )
    return (
        previous_alerts.join(current_alerts, "codigo")
        .filter("alerta_antes != alerta_depois")
        .select(
            "codigo",
            "municipio",
            "alerta_antes",
            "alerta_depois",
            "ocupacao_antes",
            "ocupacao_depois",
            (is_alerted("alerta_depois") & ~is_alerted("alerta_antes")).alias(
                "notificar"
            ),
        )
    )
