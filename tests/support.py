"""Helpers for building test input and comparing results."""

import json
import math
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.sources.tables import SCHEMAS

RECEIVED_AT = datetime(2025, 7, 1)


def session_with_new_database(spark: SparkSession) -> SparkSession:
    """Create a session whose current database is new and empty."""
    session = spark.newSession()
    database_name = f"db_{uuid.uuid4().hex}"
    session.sql(f"CREATE DATABASE {database_name}")
    session.catalog.setCurrentDatabase(database_name)
    return session


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows of a DataFrame as dictionaries."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str = "codigo") -> dict:
    """Collect rows into a dictionary indexed by the `key` column, which must be unique."""
    rows = collect_dicts(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or partial dicts; `schema` is DDL or an input table name."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), _resolve_schema(schema))


def append_parquet_file(
    data_dir: Path, table_name: str, rows: Iterable[Sequence | Mapping]
) -> None:
    """Append one Parquet file to an input table, creating the table if it does not exist."""
    folder = data_dir / f"{table_name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table_name, rows),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )


def write_inputs(data_dir: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write all input tables to `data_dir`; omitted tables are written empty."""
    for table_name in SCHEMAS:
        append_parquet_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read the rows of an input table without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_json_document(folder: Path) -> dict:
    """Read the single JSON document that a job wrote to `folder`."""
    (part_file,) = folder.glob("part-*")
    return json.loads(part_file.read_text("utf-8"))


def landed(
    file_id: int, file_format: str, kind: str, content: bytes | None, month="2025-06"
) -> tuple:
    """Build a row for the raw file landing table (`arquivos_brutos`)."""
    return file_id, file_format, kind, month, RECEIVED_AT, content


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    """Run SQL in DuckDB, with the input tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source_path = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{source_path}'"
            )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def assert_same_rows(actual: Sequence[dict], expected: Sequence[dict]) -> None:
    """Assert that rows are equal, ignoring order and floating-point summation error."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not expected:
        return
    assert set(actual[0]) == set(expected[0]), set(actual[0]) ^ set(expected[0])
    columns = sorted(
        expected[0], key=lambda c: any(isinstance(row[c], float) for row in expected)
    )

    def sort_rows(rows: Sequence[dict]) -> list[dict]:
        return sorted(
            rows, key=lambda row: _sort_key([row[column] for column in columns])
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        mismatches = {
            c: (actual_row[c], expected_row[c])
            for c in columns
            if not _values_match(actual_row[c], expected_row[c])
        }
        assert not mismatches, f"{mismatches} in {expected_row}"


def assert_within_rank_error(
    estimate: float, values: Sequence, probability: float, relative_error: float
) -> None:
    """Assert that an approximate percentile is within the given relative rank error."""
    sorted_values = sorted(map(float, values))
    count = len(values)
    min_rank = max(math.floor((probability - relative_error) * count) - 1, 0)
    max_rank = min(math.ceil((probability + relative_error) * count), count - 1)
    assert sorted_values[min_rank] <= estimate <= sorted_values[max_rank]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-10)
    return actual == expected


def _sort_key(values: Sequence) -> list:
    return [(value is None, value) for value in values]


def _resolve_schema(schema: str) -> StructType:
    return StructType.fromDDL(SCHEMAS.get(schema, schema))


def _to_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    arrow_schema = to_arrow_schema(_resolve_schema(schema))
    decimal_columns = [
        field.name for field in arrow_schema if pa.types.is_decimal(field.type)
    ]
    records = [
        dict(r if isinstance(r, Mapping) else zip(arrow_schema.names, r)) for r in rows
    ]
    for record in records:
        record |= {
            c: Decimal(str(record[c]))
            for c in decimal_columns
            if record.get(c) is not None
        }
    return pa.Table.from_pylist(records, arrow_schema)
