"""Load CSV files into typed tables, quarantining rows that fail validation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from wardlens.sources.files import CSV_OPTIONS, write_parquet

ACCEPTED, REJECTED = "aceita", "rejeitada"


@dataclass(frozen=True)
class RowConstraints:
    """Constraints a row must satisfy to be loaded, in addition to type checks."""

    required: Sequence[str] = ()
    max_length: int = 120
    """Maximum string length in characters, unless overridden per column in `lengths`."""
    lengths: Mapping[str, int] = field(default_factory=dict)


class LoadResult(NamedTuple):
    """The output of a load, partitioned into accepted and rejected rows."""

    rows: DataFrame
    path: str
    written: Observation

    @property
    def counts(self) -> tuple[int, int]:
        """The accepted and rejected row counts, as observed during the write."""
        return self.written.get[ACCEPTED], self.written.get[REJECTED]

    @property
    def accepted(self) -> DataFrame:
        """The typed rows that passed validation."""
        return self.rows.filter(F.col("situacao") == ACCEPTED).drop(
            "situacao", "motivo", "texto"
        )

    @property
    def accepted_path(self) -> str:
        """The partition directory of the accepted rows."""
        return f"{self.path}/situacao={ACCEPTED}"

    @property
    def rejected(self) -> DataFrame:
        """The rejected rows, each with its raw values (`texto`) and rejection reason (`motivo`)."""
        return self.rows.filter(F.col("situacao") == REJECTED).drop("situacao")


def read_and_validate_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    constraints: RowConstraints = RowConstraints(),
    parent: DataFrame | None = None,
) -> DataFrame:
    """Read CSV columns by header name, cast them to `schema` and validate each row.

    Empty fields are null. If `parent` is given, `codigo` is checked as a foreign key to it. For
    invalid rows, `motivo` names the first failed rule and its column, and `texto` holds the raw
    values as JSON.
    """
    raw_df = spark.read.csv(path, enforceSchema=False, **CSV_OPTIONS).select(
        *schema.names
    )
    cast_exprs = {
        c.name: f"try_cast({c.name} AS {c.dataType.simpleString()})" for c in schema
    }
    reject_rules = {}
    for name, cast_expr in cast_exprs.items():
        if isinstance(schema[name].dataType, StringType):
            max_length = constraints.lengths.get(name, constraints.max_length)
            reject_rules[f"tamanho: {name}"] = f"length({name}) > {max_length}"
        else:
            reject_rules[f"tipo: {name}"] = (
                f"{name} IS NOT NULL AND {cast_expr} IS NULL"
            )
    reject_rules |= {
        f"obrigatorio: {name}": f"{name} IS NULL" for name in constraints.required
    }
    if parent is not None:
        raw_df = raw_df.join(
            parent.selectExpr("codigo", "true AS _known"), "codigo", "left"
        )
        reject_rules["orfao: codigo"] = "_known IS NULL"
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in reject_rules.items()
    )
    return raw_df.selectExpr("*", f"CASE {when_clauses} END AS motivo").selectExpr(
        *(f"{cast_expr} AS {name}" for name, cast_expr in cast_exprs.items()),
        "motivo",
        f"if(motivo IS NULL, NULL, to_json(struct({', '.join(schema.names)}))) AS texto",
    )


def write_validated_rows(
    validated_df: DataFrame, path: str, sort_by: Sequence[str] = ()
) -> LoadResult:
    """Write accepted and rejected rows in a single pass, overwriting any previous load."""
    status_df = validated_df.withColumns(
        {
            "texto": F.expr("if(motivo IS NULL, NULL, texto)"),
            "situacao": F.expr(f"if(motivo IS NULL, '{ACCEPTED}', '{REJECTED}')"),
        }
    )
    observation = Observation()
    counts = [
        F.count_if(F.col("situacao") == status).alias(status)
        for status in (ACCEPTED, REJECTED)
    ]
    written_df = write_parquet(
        status_df,
        path,
        "situacao",
        sort_by=sort_by,
        observation=observation,
        metrics=counts,
    )
    return LoadResult(written_df, path, observation)
