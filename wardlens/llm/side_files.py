"""Distribute Parquet side inputs to tasks without collecting them on the driver."""

from collections.abc import Iterable
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import SparkSession


def distribute_files(spark: SparkSession, uris: Iterable[str]) -> list[str]:
    """Make Parquet files available to all tasks and return the names to pass to `read_shared`.

    Files on a mounted file system are read in place. For any other store, each executor downloads
    a copy using Spark's file systems and credentials, so those files must exist until Spark stops.
    """
    names = []
    for uri in uris:
        parsed_uri = urlparse(uri)
        path = unquote(parsed_uri.path)
        if parsed_uri.scheme != "file":
            spark.sparkContext.addFile(uri)
            path = path.rpartition("/")[2]
        names.append(path)
    return names


def read_shared(name: str) -> pa.Table:
    """Read a Parquet file by the name that `distribute_files` returned for it."""
    with pq.ParquetFile(SparkFiles.get(name), memory_map=True) as file:
        return file.read(use_threads=False)
