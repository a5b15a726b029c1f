"""File sinks, their readers and file system helpers.

Each writer overwrites the table at its path and returns a DataFrame that reads it back, which
truncates the lineage for downstream steps. Tables are directories of part files that tasks
write in parallel.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter
from pyspark.sql.types import StructType

from wardlens.runtime import resolve_output_dir

# Lossless RFC 4180: quotes are doubled, and surrounding whitespace and line breaks are preserved.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so keep them small.
CSV_ROWS_PER_FILE = 1_000_000
DOCUMENTS_PER_ARRAY = 10_000

# Overwrite all partitions and write a _SUCCESS marker, regardless of cluster defaults.
_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

# Readers skip whole row groups and pages based on their min/max statistics.
_DATA_SKIPPING_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.row.count.limit": 1000,
}

# Matches everything a completed or interrupted Spark write leaves in its output directory.
_OUTPUT_FILE_GLOB = "{part-*,_*,.*.crc,.spark-staging-*,*=*}"


def write_parquet(
    table: DataFrame,
    path: str,
    *partition_by: str,
    sort_by: Sequence[str] = (),
    observation: Observation | None = None,
    metrics: Sequence[Column] = (),
) -> DataFrame:
    """Write a table as Parquet, optionally partitioned by `partition_by`.

    With `sort_by`, rows are globally sorted and written in small row groups and pages, enabling
    data skipping on the first sort column. End `sort_by` with a key column so that the sort can
    spread a skewed value over many tasks. If given, `observation` collects `metrics`, which are
    aggregates over the written rows.
    """
    df = table.orderBy(*partition_by, *sort_by) if sort_by else table
    if observation is not None:
        # Observe after the sort, which scans its input an extra time to sample range boundaries.
        df = df.observe(observation, *metrics)
    writer = _safe_overwrite_writer(df, path).options(
        **(_DATA_SKIPPING_OPTIONS if sort_by else {})
    )
    writer.partitionBy(*partition_by).parquet(path)
    written_df = table.sparkSession.read.schema(table.schema).parquet(path)
    return written_df.select(*table.columns) if partition_by else written_df


def create_scratch_dir(spark: SparkSession, name: str) -> str:
    """Create a directory in shared storage that is deleted when the application exits."""
    path = resolve_output_dir(spark, None, f"scratch-{name}")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def write_scratch(table: DataFrame, name: str) -> DataFrame:
    """Write a table as Parquet to a new scratch directory (see `create_scratch_dir`)."""
    return write_parquet(table, f"{create_scratch_dir(table.sparkSession, name)}/rows")


def write_csv(table: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a table as UTF-8 CSV with a header. Null is an empty field; an empty string is `""`."""
    writer = _safe_overwrite_writer(table, path).partitionBy(*partition_by)
    writer.options(**CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE).csv(path)
    return read_csv(table.sparkSession, path, table.schema).select(*table.columns)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV with an explicit schema, so codes stay strings. A header mismatch is an error."""
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    # With a Unicode noncharacter as nullValue, only an unquoted empty field is read as null.
    return reader.csv(path, nullValue=chr(0xFFFF), enforceSchema=False)


def write_json(table: DataFrame, path: str) -> DataFrame:
    """Write a table as JSON Lines, with missing values as explicit nulls."""
    _safe_overwrite_writer(table, path).json(path, ignoreNullFields=False)
    return table.sparkSession.read.schema(table.schema).json(path)


def write_lines(table: DataFrame, column: str, path: str) -> DataFrame:
    """Write a column of single-line strings, such as serialized JSON documents, as text files."""
    _safe_overwrite_writer(table.select(column), path).text(path)
    return table.sparkSession.read.text(path).toDF(column)


def write_json_arrays(
    table: DataFrame, column: str, path: str, per_array: int = DOCUMENTS_PER_ARRAY
) -> DataFrame:
    """Write distinct JSON documents as one array per file, with about `per_array` in each."""
    num_shards = max(1, math.ceil(table.count() / per_array))
    elements = F.array_join(F.sort_array(F.collect_list(column)), ",")
    arrays = table.groupBy(F.pmod(F.xxhash64(column), F.lit(num_shards))).agg(
        F.concat(F.lit("["), elements, F.lit("]")).alias(column)
    )
    _safe_overwrite_writer(arrays.select(column), path).option(
        "maxRecordsPerFile", 1
    ).text(path)
    return table.sparkSession.read.text(path).toDF(column)


def list_committed_tables(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the tables directly under `folder` with a `_SUCCESS` marker."""
    fs, marker_glob = _get_fs_and_path(spark, f"{folder}/*/_SUCCESS")
    statuses = fs.globStatus(marker_glob)
    return sorted(status.getPath().getParent().getName() for status in statuses or ())


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


class OwnFolders:
    """Tracks the directories a writer has created, which are the only ones it may delete."""

    def __init__(self) -> None:
        self._made: set[str] = set()

    def claim(self, spark: SparkSession, path: str) -> None:
        """Create the directory and take ownership of it, unless it already exists."""
        fs, hadoop_path = _get_fs_and_path(spark, path)
        if not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path):
            self._made.add(path)

    def remove(self, spark: SparkSession, path: str) -> bool:
        """Delete the directory if `claim` created it, and return whether it was deleted."""
        if path not in self._made:
            return False
        self._made.remove(path)
        fs, hadoop_path = _get_fs_and_path(spark, path)
        return fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, resolved the same way as by readers and writers."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop FileSystem and Path, which support any storage the cluster can access."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _safe_overwrite_writer(table: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if `path` contains anything but Spark output."""
    fs, hadoop_path = _get_fs_and_path(table.sparkSession, path)
    if fs.exists(hadoop_path):
        _, output_glob = _get_fs_and_path(
            table.sparkSession, f"{path}/{_OUTPUT_FILE_GLOB}"
        )
        if len(fs.listStatus(hadoop_path)) > len(fs.globStatus(output_glob) or ()):
            raise FileExistsError(
                f"{path} holds files that are not the output of an earlier run"
            )
    return table.write.mode("overwrite").options(**_OVERWRITE_OPTIONS)
