"""DataFrame steps that the corpus operators share."""

import pickle
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.sources.files import OwnFolders, create_scratch_dir, write_parquet

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_SCRATCH_DIR: ContextVar[str | None] = ContextVar("workbench", default=None)


def text_or_empty() -> Column:
    """The `text` column, with null read as the empty text."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Just `doc_id` and a non-null `text`, so that no other column can clash with a working one."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


class _CloudpickleWrapper:
    """Unpickles as `value`. A plain pickle, which broadcasts use, would only name its classes."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Share a model of bounded size with executors, which need not have this package."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` evaluated once, even where `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def get_shuffle_partitions(table: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(table: DataFrame, *keys: str) -> DataFrame:
    """Bring equal keys together for work that costs far more than its bytes suggest.

    The partition count is explicit, since adaptive execution would merge partitions by size.
    """
    return table.repartition(get_shuffle_partitions(table), *keys).sortWithinPartitions(
        *keys
    )


def join_aggregate(
    rows: DataFrame, totals: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows with an aggregate by `key`, such that adaptive execution can split a hot key.

    It splits only joins whose sides both come straight from a shuffle, which an aggregate on the
    same key would spare.
    """
    return rows.join(totals.hint("rebalance"), key, how)


@contextmanager
def lean_actions(spark: SparkSession) -> Iterator[None]:
    """Keep down the disk and memory that the actions in the block take, and then restore both.

    Spark frees the shuffle files of each action as soon as it has ended. Texts go to Python in
    batches of 4 MB rather than 64, unless the session names a size itself, because a task holds
    several copies of a batch outside the heap. A longer text still arrives whole.
    """
    before = {
        key: spark.conf.get(key, None)
        for key in (_SHUFFLE_CLEANUP_CONF, _ARROW_BATCH_BYTES_CONF)
    }
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    spark.conf.set(
        _ARROW_BATCH_BYTES_CONF, before[_ARROW_BATCH_BYTES_CONF] or 4_000_000
    )
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A new shared path, which lasts as long as the `tidy` call around it, or Spark."""
    bench = _SCRATCH_DIR.get()
    return (
        f"{bench}/{name}-{uuid.uuid4().hex}"
        if bench
        else create_scratch_dir(spark, name)
    )


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a step's result to a `working_folder`, and free the shuffle files that led up to it."""
    with lean_actions(table.sparkSession):
        return write_parquet(
            table, f"{new_scratch_path(table.sparkSession, name)}/rows"
        )


def tidy(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Have an operator store its result, and then remove all that it stored on the way there."""

    @wraps(operator)
    def run(*args, **kwargs) -> DataFrame:
        table = next(
            given for given in (*args, *kwargs.values()) if isinstance(given, DataFrame)
        )
        spark, own = table.sparkSession, OwnFolders()
        folder = new_scratch_path(spark, operator.__name__.strip("_"))
        own.claim(spark, f"{folder}/steps")
        outer = _SCRATCH_DIR.set(f"{folder}/steps")
        try:
            with lean_actions(spark):
                return write_parquet(operator(*args, **kwargs), f"{folder}/rows")
        finally:
            _SCRATCH_DIR.reset(outer)
            own.remove(spark, f"{folder}/steps")

    return run


def ensure_bounded_batches(table: DataFrame, name: str) -> DataFrame:
    """The table itself if the session bounds its Arrow batches, and else `stored` right away."""
    bounded = table.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is not None
    return table if bounded else stored(table, name)


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of `docs` that `decisions` (`doc_id`, `text_sha256`, `kept`) keeps, all columns.

    Of rows with the same id and text only one stays, and always the same one.
    """

    def identity(digest: Column) -> Column:
        return F.concat_ws(":", digest, F.col("doc_id").cast("long")).alias("identity")

    rows = docs.select(
        identity(F.sha2(text_or_empty(), 256)), F.struct("*").alias("row")
    )
    wanted = decisions.filter("kept").select(identity(F.col("text_sha256"))).distinct()
    repeats = Window.partitionBy("identity").orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    single = rows.withColumn("repeat", F.row_number().over(repeats)).filter(
        "repeat = 1"
    )
    return single.join(wanted, "identity", "left_semi").select("row.*")
