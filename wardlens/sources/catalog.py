"""Register tables and views in the current database, with comments for SQL users."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wardlens import glossary
from wardlens.sources.files import CSV_OPTIONS, qualify_path

_ALLOWED_LABELS_PREFIX = " Allowed labels: "


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    source: str = "parquet",
) -> DataFrame:
    """Create or replace an external table over the files at `path`.

    Only external tables are replaced, because dropping a managed table would delete its data.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} already exists and is not an external table")
        spark.sql(f"DROP TABLE {name}")
    commented_schema = StructType(
        [
            StructField(
                c.name, c.dataType, metadata={"comment": _get_column_comment(c.name)}
            )
            for c in schema
        ]
    )
    options = CSV_OPTIONS if source == "csv" else {}
    description = glossary.TABLE_DESCRIPTIONS.get(name, "")
    # The catalog would resolve a relative path against the database location.
    location = qualify_path(spark, path)
    return spark.catalog.createTable(
        name, location, source, commented_schema, description, **options
    )


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a permanent view with view and column comments from the glossary."""
    columns = spark.sql(query).columns
    comments = ", ".join(
        f"{column} COMMENT {_quote_sql_string(_get_column_comment(column))}"
        for column in columns
    )
    description = _quote_sql_string(glossary.TABLE_DESCRIPTIONS[name])
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} ({comments}) COMMENT {description} AS {query}"
    )


def resolve_table_dir(spark: SparkSession, table_dir: str | None, job_name: str) -> str:
    """Return `table_dir` if given, otherwise the job's path under the current database location."""
    if table_dir:
        return table_dir
    database = spark.catalog.getDatabase(spark.catalog.currentDatabase())
    return f"{database.locationUri}/wardlens-{job_name}"


def build_data_dictionary(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Return one row of catalog metadata per column of each table or view, with row counts."""

    def describe_table(name: str) -> DataFrame:
        return spark.sql(f"DESCRIBE TABLE {name}").select(
            F.lit(name).alias("objeto"),
            F.col("col_name").alias("coluna"),
            F.col("data_type").alias("tipo"),
            spark.table(name).agg(F.count("*")).scalar().alias("registros"),
            F.col("comment").alias("descricao"),
            F.get(F.split("comment", _ALLOWED_LABELS_PREFIX), 1).alias("dominio"),
        )

    return reduce(DataFrame.union, map(describe_table, names))


def _get_column_comment(column: str) -> str:
    labels = glossary.DOMAINS.get(column)
    domain = _ALLOWED_LABELS_PREFIX + "|".join(sorted(labels)) if labels else ""
    return glossary.COLUMN_DESCRIPTIONS.get(column, "") + domain


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
