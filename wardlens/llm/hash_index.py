"""Exact deduplication using an extendible hash index on shared storage.

The top bits of a text's 64-bit key select its partition (`owner`), and the following bits select a
slot in that partition's directory. A bucket that exceeds its capacity splits on the next bit,
doubling the directory if there is no spare slot. Hash collisions are resolved by chaining and
comparing the text bytes.

Bucket files are immutable. Each task writes new files under unique names and returns its directory,
which Spark commits as a table, so a failed or retried task cannot corrupt the index.
"""

import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.arrays import locate, chunk_text_batches
from wardlens.llm.frames import (
    filter_kept_rows,
    lean_actions,
    get_shuffle_partitions,
    stored,
    select_texts,
    tidy,
    new_scratch_path,
)
from wardlens.sources.files import qualify_path, write_parquet

DIRECTORY_SCHEMA = "owner int, depth int, prefix bigint, path string"
_ENTRY_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "text": pa.large_binary(),
        "text_sha256": pa.string(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
    }
)

# Memory overhead per entry (excluding text), and the depth at which buckets overflow, not split.
_ENTRY_BYTES = 600
_MAX_DEPTH = 20


@dataclass(frozen=True)
class Layout:
    """Partitioning and bucket settings shared by all generations of an index.

    The index has `2 ** owner_bits` partitions. Keys are truncated to their top `key_bits` bits;
    fewer bits produce longer collision chains.
    """

    owner_bits: int
    bucket_bytes: int = 32 << 20
    key_bits: int = 64

    @classmethod
    def fitting(cls, docs: DataFrame) -> "Layout":
        """Use about as many partitions as `docs` has, and at least the shuffle partition count."""
        num_partitions = max(
            docs.rdd.getNumPartitions(), get_shuffle_partitions(docs), 2
        )
        return cls(math.ceil(math.log2(num_partitions)))

    def key(self) -> Column:
        return F.xxhash64("text").bitwiseAND(-1 << (64 - self.key_bits)).alias("key")


@dataclass(frozen=True)
class HashIndex:
    """One generation of the index under `folder`, identified by its `directory` table path."""

    folder: str
    layout: Layout
    directory: str | None = None

    def add(self, docs: DataFrame) -> "HashIndex":
        """Upsert `docs` and return the next generation, which reuses unchanged bucket files."""
        spark = docs.sparkSession
        owner_bits = self.layout.owner_bits
        keyed_df = select_texts(docs).select(
            self.layout.key(), F.col("text").cast("binary"), "doc_id"
        )
        new_entries_df = keyed_df.mapInArrow(
            _combine_duplicates,
            "key bigint, text binary, keep_id bigint, group_size bigint",
        ).withColumn("owner", F.shiftrightunsigned("key", 64 - owner_bits).cast("int"))
        # Directory rows have a null key, so they sort before the texts in each partition.
        combined_df = new_entries_df.unionByName(
            self._directory_table(docs), allowMissingColumns=True
        )
        combined_df = combined_df.repartitionById(
            1 << owner_bits, "owner"
        ).sortWithinPartitions("owner", "key")
        generation_path = f"{qualify_path(spark, self.folder)}/{uuid.uuid4().hex}"
        directory_df = combined_df.withColumn(
            "text_sha256", F.sha2("text", 256)
        ).mapInArrow(
            partial(
                _build_index_partitions,
                layout=self.layout,
                folder=f"{generation_path}/buckets",
            ),
            DIRECTORY_SCHEMA,
        )
        with lean_actions(spark):
            write_parquet(directory_df, f"{generation_path}/directory")
        return replace(self, directory=f"{generation_path}/directory")

    def look_up(self, docs: DataFrame, read_all: bool = False) -> DataFrame:
        """Return `doc_id`, `text_sha256`, `keep_id` and `group_size` for each row of `docs`.

        `group_size` is 0 for texts not in the index. Only buckets that the texts hash to are read,
        unless `read_all` is set, which skips the pruning step and scans every bucket.
        """
        probes_df = select_texts(docs).select(
            "doc_id", self.layout.key(), F.sha2("text", 256).alias("text_sha256")
        )
        buckets = self._directory_table(docs)
        if not read_all:
            probes_df = stored(probes_df, "probes")
            buckets = self._holding(buckets, probes_df)
        entries_df = buckets.repartition(get_shuffle_partitions(docs)).mapInArrow(
            _read_entries,
            "key bigint, text_sha256 string, keep_id bigint, group_size bigint",
        )
        # Force a sort-merge join: the planner estimates the size of the entries from the small
        # directory table and would otherwise broadcast them.
        joined_df = probes_df.join(
            entries_df.hint("merge"), ["key", "text_sha256"], "left"
        )
        return joined_df.drop("key").fillna({"group_size": 0})

    def _holding(self, buckets: DataFrame, probes_df: DataFrame) -> DataFrame:
        """Filter `buckets` to those whose owner and prefix match a probe key's leading bits."""
        depth = F.explode(F.sequence(F.lit(0), buckets.agg(F.max("depth")).scalar()))
        leading_bits = F.expr(
            f"shiftrightunsigned(key, {64 - self.layout.owner_bits} - depth)"
        )
        probe_prefixes_df = probes_df.withColumn("depth", depth).select(
            "depth", leading_bits.alias("leading")
        )
        keyed_buckets_df = buckets.withColumn(
            "leading", F.expr("shiftleft(bigint(owner), depth) + prefix")
        )
        return keyed_buckets_df.join(
            probe_prefixes_df.distinct(), ["depth", "leading"], "left_semi"
        )

    def _directory_table(self, docs: DataFrame) -> DataFrame:
        paths = [self.directory] if self.directory else []
        return docs.sparkSession.read.schema(DIRECTORY_SCHEMA).parquet(*paths)


@tidy
def exact_copies(docs: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row of `docs`.

    Texts are compared byte for byte, whatever their length, and the largest id in each duplicate
    group is kept. Null text is treated as the empty string, and a null id ranks below any other.
    Repeated rows count towards the group size and get the same result. Other columns are ignored,
    and empty input gives empty output.
    """
    index_path = new_scratch_path(docs.sparkSession, "hash-index")
    index = HashIndex(index_path, layout or Layout.fitting(docs)).add(docs)
    return index.look_up(docs, read_all=True).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` by text, keeping all columns of the row chosen by `exact_copies`."""
    return filter_kept_rows(docs, exact_copies(docs))


@dataclass(eq=False)
class _Bucket:
    """Entries whose keys share a `depth`-bit `prefix`, in memory (`chains`) or on disk (`path`)."""

    depth: int
    prefix: int
    path: str | None = None
    chains: dict[int, list[dict]] = field(default_factory=dict)
    size: int = 0

    def insert(self, entry: dict) -> None:
        chain = self.chains.setdefault(entry["key"], [])
        for existing in chain:
            if existing["text"] == entry["text"]:
                ids = {existing["keep_id"], entry["keep_id"]} - {None}
                existing["keep_id"] = max(ids, default=None)
                existing["group_size"] += entry["group_size"]
                return
        chain.append(entry)
        self.size += len(entry["text"]) + _ENTRY_BYTES

    def drain(self) -> list[dict]:
        entries = [entry for chain in self.chains.values() for entry in chain]
        self.chains, self.size = {}, 0
        return entries

    def load(self) -> None:
        if self.path:
            for entry in _read_bucket(self.path).to_pylist():
                self.insert(entry)
            self.path = None

    def save(self, folder: str) -> None:
        if self.chains:
            self.path = f"{folder}/{uuid.uuid4().hex}.parquet"
            fs, path = locate(self.path)
            fs.create_dir(path.rpartition("/")[0])
            table = pa.Table.from_pylist(self.drain(), _ENTRY_SCHEMA)
            pq.write_table(
                table, path, filesystem=fs, compression="zstd", use_dictionary=False
            )


class _Directory:
    """The hash directory for one index partition. Keys must be inserted in ascending order."""

    def __init__(self, layout: Layout, folder: str) -> None:
        self.layout, self.folder = layout, folder
        self.depth, self.slots = 0, [_Bucket(0, 0)]
        self.current = self.slots[0]

    def place(self, bucket: _Bucket) -> None:
        """Point the slots matching the bucket's prefix at it, doubling the directory as needed."""
        while self.depth < bucket.depth:
            self.slots = [slot for slot in self.slots for _ in range(2)]
            self.depth += 1
        num_slots = 1 << (self.depth - bucket.depth)
        self.slots[bucket.prefix * num_slots : (bucket.prefix + 1) * num_slots] = [
            bucket
        ] * num_slots

    def insert(self, entry: dict) -> None:
        bucket = self._open(entry["key"])
        bucket.insert(entry)
        while (
            bucket.size > self.layout.bucket_bytes
            and len(bucket.chains) > 1
            and bucket.depth < _MAX_DEPTH
        ):
            bucket = self._split(bucket, entry["key"])

    def close(self) -> list[_Bucket]:
        self.current.save(self.folder)
        return list(dict.fromkeys(self.slots))

    def _find(self, key: int) -> _Bucket:
        return self.slots[
            (key >> (64 - self.layout.owner_bits - self.depth)) % len(self.slots)
        ]

    def _open(self, key: int) -> _Bucket:
        """Load the bucket for `key`, flushing the previous one so that only one is in memory."""
        bucket = self._find(key)
        if bucket is not self.current:
            self.current.save(self.folder)
            self.current = bucket
            bucket.load()
        return bucket

    def _split(self, bucket: _Bucket, key: int) -> _Bucket:
        children = [
            _Bucket(bucket.depth + 1, 2 * bucket.prefix + bit) for bit in (0, 1)
        ]
        for child in children:
            self.place(child)
        for entry in bucket.drain():
            self._find(entry["key"]).insert(entry)
        self.current = self._find(key)
        children[1 - self.current.prefix % 2].save(self.folder)
        return self.current


def _combine_duplicates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate duplicates within each batch so that a hot key does not skew its partition."""
    for batch in chunk_text_batches(batches, 16 << 20):
        groups = pa.table(batch).group_by(["key", "text"], use_threads=False)
        aggregated = groups.aggregate([("doc_id", "max"), ([], "count_all")])
        renamed = aggregated.rename_columns(
            {"doc_id_max": "keep_id", "count_all": "group_size"}
        )
        yield from renamed.to_batches()


def _build_index_partitions(
    batches: Iterable[pa.RecordBatch], layout: Layout, folder: str
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for chunk in chunk_text_batches(batches, 1 << 20)
        for row in chunk.to_pylist()
    )
    schema = pa.schema(
        {
            "owner": pa.int32(),
            "depth": pa.int32(),
            "prefix": pa.int64(),
            "path": pa.string(),
        }
    )
    for partition_id, partition_rows in groupby(rows, itemgetter("owner")):
        directory = _Directory(layout, f"{folder}/{partition_id}")
        for row in partition_rows:
            if row["key"] is None:
                directory.place(_Bucket(row["depth"], row["prefix"], row["path"]))
            else:
                directory.insert({name: row[name] for name in _ENTRY_SCHEMA.names})
        buckets = [
            {"owner": partition_id, **vars(bucket)} for bucket in directory.close()
        ]
        yield pa.RecordBatch.from_pylist(buckets, schema)


def _read_bucket(uri: str, columns: list[str] | None = None) -> pa.Table:
    fs, path = locate(uri)
    with pq.ParquetFile(path, filesystem=fs) as bucket_file:
        return bucket_file.read(columns, use_threads=False)


def _read_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    columns = [name for name in _ENTRY_SCHEMA.names if name != "text"]
    for batch in batches:
        for path in batch["path"].drop_null().to_pylist():
            yield from _read_bucket(path, columns).to_batches()
