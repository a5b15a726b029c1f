"""Deduplicate and rank rows without shuffling a whole table or a hot key to a single task."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.runtime import materialize

# Number of low bits in `monotonically_increasing_id` that hold the row offset within a partition.
_PARTITION_OFFSET_BITS = 33

# Target number of rows each task sorts in `last_per_key_in_batches`, which bounds task memory.
ROWS_PER_TASK = 500_000
# Number of key hash buckets in which rows are counted to detect hot keys.
_COUNT_BUCKETS = 4096


def first_per_key(df: DataFrame, key: Sequence[str], *order: Column | str) -> DataFrame:
    """Return the row with the smallest `order` values for each key.

    Uses an aggregate, so partial aggregation leaves one row per key per task before the shuffle.
    """
    return _pick_per_key(df, key, order, F.min)


def last_per_key(df: DataFrame, key: Sequence[str], *order: Column | str) -> DataFrame:
    """Return the row with the largest `order` values for each key; see `first_per_key`."""
    return _pick_per_key(df, key, order, F.max)


def last_per_key_in_batches(
    df: DataFrame, key: Sequence[str], *order: Column | str
) -> DataFrame:
    """Run `last_per_key` on a large stored table with few duplicate keys. Triggers an eager count.

    Partial aggregation barely reduces such data, and Spark sizes post-shuffle partitions by
    compressed bytes, far below their in-memory size. The partition count is therefore derived from
    the row count, so more rows produce more tasks rather than larger ones. Only buckets containing
    hot keys are pre-aggregated.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(_COUNT_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    row_count = sum(bucket_sizes.values())
    hot_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > row_count / _COUNT_BUCKETS + ROWS_PER_TASK
    ]
    if hot_buckets:
        pre_aggregated = last_per_key(df.filter(bucket.isin(hot_buckets)), key, *order)
        df = df.filter(~bucket.isin(hot_buckets)).union(pre_aggregated)
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / ROWS_PER_TASK),
    )
    return last_per_key(df.repartition(num_partitions, *key), key, *order)


def top_n(df: DataFrame, count: int, *order: Column | str) -> DataFrame:
    """Return the first `count` rows by `order`, numbered from 1 in a leading `posicao` column.

    Each task keeps only its local top rows, so the window processes at most `count` rows.
    """
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(count).select(position.alias("posicao"), "*")


def top_n_per_key(
    df: DataFrame, key: str, count: int, *order: Column | str
) -> DataFrame:
    """Return the first `count` rows by `order` for each key, numbered from 1 in `posicao`.

    Spark also applies the limit before the shuffle, so a hot key shuffles `count` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("posicao", position).filter(f"posicao <= {count}")


def number_rows(df: DataFrame, *order: Column | str) -> DataFrame:
    """Number all rows from 1 by `order`, in a leading `posicao` column.

    The data is range-partitioned and sorted, and each partition is offset by the row count of the
    preceding ones. End `order` with a unique key to make the numbering deterministic and let the
    sort split large ties across partitions. The sorted data is materialized so that partition
    sizes and row positions always come from the same evaluation.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    with_partition_id = sorted_df.withColumn(
        "_part", F.shiftright("_id", _PARTITION_OFFSET_BITS)
    )
    # One row per partition, so both the window and the broadcast are bounded by the task count.
    partition_offsets = (
        with_partition_id.groupBy("_part")
        .count()
        .selectExpr("_part", "sum(count) OVER (ORDER BY _part) - count AS _offset")
    )
    position = F.expr(f"_offset + _id % {2**_PARTITION_OFFSET_BITS} + 1")
    return with_partition_id.join(F.broadcast(partition_offsets), "_part").select(
        position.alias("posicao"), *df.columns
    )


def _pick_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    # A single struct with the sort values first shuffles less than `max_by` and breaks all ties.
    key_and_order_columns = {
        *key,
        *(sort_key for sort_key in order if isinstance(sort_key, str)),
    }
    row_struct = F.struct(
        *order, *(name for name in df.columns if name not in key_and_order_columns)
    )
    deduplicated = df.groupBy(*key).agg(agg_func(row_struct).alias("_row"))
    return deduplicated.select(
        *(name if name in key else f"_row.{name}" for name in df.columns)
    )
