"""Upserts on plain Parquet, for sessions without a transactional table format."""

import operator
import os
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.operators.ranking import last_per_key
from wardlens.runtime import create_local_relation
from wardlens.sources.files import (
    OwnFolders,
    list_committed_tables,
    get_size_in_bytes,
    write_parquet,
)

# Approximate number of key range predicates that a lookup pushes down to its scans.
_KEY_RANGES = 64


class _SortedRun(NamedTuple):
    """A directory holding the result of writes `first` to `last`, range-partitioned by key."""

    first: int
    last: int


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with a primary key, stored as a few sorted runs.

    Each write goes to its own numbered directory and becomes visible on commit, so an interrupted
    write leaves the previous state intact. Reusing the latest write number redoes that write, which
    makes streaming batch replays idempotent. A run is compacted only once newer runs total half its
    size, so small upserts do not rewrite a large table. Returned DataFrames are valid until the
    next write.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    runs_per_merge: int = 4
    max_broadcast_keys: int = 1_000_000
    _own: OwnFolders = field(default_factory=OwnFolders, init=False, repr=False)

    @property
    def columns(self) -> list[str]:
        """The column names of `schema`."""
        return StructType.fromDDL(self.schema).names

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._runs)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the prior one if `before` is the latest write number."""
        return self._combine([self._scan(run) for run in self._live(before)])

    def lookup(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of `read` that match `keys`, which has the first or all key columns.

        Scans are pruned to the relevant key ranges. Small key sets are broadcast, so that a small
        batch does not shuffle the stored table; larger ones use a regular join.
        """
        run_dfs = [self._scan(run) for run in self._live(before)]
        if run_dfs:
            key_count, range_filter = _compute_key_ranges(keys)
            lookup_keys = (
                F.broadcast(keys)
                if key_count <= self.max_broadcast_keys
                else keys.distinct()
            )
            run_dfs = [
                df.filter(range_filter)
                .join(lookup_keys, keys.columns, "left_semi")
                .select(*df.columns)
                for df in run_dfs
            ]
        return self._combine(run_dfs)

    def upsert(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        """Insert `rows`, which must be unique by key, replacing existing rows with the same key.

        Returns a DataFrame that reads back only the upserted rows, for downstream processing.
        """
        number = self._write_number(number)
        written_df = self._write(rows, _SortedRun(number, number))
        self._merge_runs(before=number)
        self._retire()
        return written_df

    def replace(self, rows: DataFrame, number: int | None = None) -> None:
        """Overwrite the table with `rows`, which may be derived from `read`."""
        self._write(rows, _SortedRun(0, self._write_number(number)))
        self._retire()

    def superseded(self) -> list[str]:
        """Return the directories no longer needed to read the table or replay its latest write.

        This instance deletes those it created; cleaning up the rest is left to the table's owner.
        """
        retained_runs = {
            *self._live(),
            *self._live(before=self._write_number(None) - 1),
        }
        return [self._folder(run) for run in sorted(self._runs - retained_runs)]

    @cached_property
    def _runs(self) -> set[_SortedRun]:
        names = list_committed_tables(self.spark, self.path)
        return {_SortedRun(*map(int, name.split("-"))) for name in names}

    def _live(self, before: int | None = None) -> list[_SortedRun]:
        """Return the runs that are not superseded by another run, oldest first."""
        live_runs: list[_SortedRun] = []
        for run in sorted(self._runs, key=lambda run: (run.first, -run.last)):
            if (before is None or run.last < before) and (
                not live_runs or run.first > live_runs[-1].last
            ):
                live_runs.append(run)
        return live_runs

    def _folder(self, run: _SortedRun) -> str:
        return f"{self.path}/{run.first:010d}-{run.last:010d}"

    def _scan(self, run: _SortedRun) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._folder(run))

    def _write(self, rows: DataFrame, run: _SortedRun) -> DataFrame:
        self._runs.discard(run)
        self._own.claim(self.spark, self._folder(run))
        written_df = write_parquet(rows.orderBy(*self.key), self._folder(run))
        self._runs.add(run)
        return written_df

    def _merge_runs(self, before: int) -> None:
        """Compact runs, starting at the oldest that is at most twice the size of all newer ones."""
        runs = self._live(before)
        sizes = [get_size_in_bytes(self.spark, self._folder(run)) for run in runs]
        for start in range(len(runs) - self.runs_per_merge + 1):
            if sizes[start] <= 2 * sum(sizes[start + 1 :]):
                merged_df = self._combine([self._scan(run) for run in runs[start:]])
                self._write(merged_df, _SortedRun(runs[start].first, runs[-1].last))
                return

    def _retire(self) -> None:
        removed_dirs = {
            run_dir
            for run_dir in self.superseded()
            if self._own.remove(self.spark, run_dir)
        }
        self._runs.difference_update(
            [run for run in self._runs if self._folder(run) in removed_dirs]
        )

    def _combine(self, run_dfs: list[DataFrame]) -> DataFrame:
        if len(run_dfs) < 2:
            return (
                run_dfs[0]
                if run_dfs
                else create_local_relation(self.spark, [], self.schema)
            )
        base, *deltas = run_dfs
        changes = deltas[0]
        if len(deltas) > 1:
            versioned_deltas = (
                df.withColumn("_write", F.lit(i)) for i, df in enumerate(deltas)
            )
            changes = last_per_key(
                reduce(DataFrame.union, versioned_deltas), self.key, "_write"
            )
        unchanged = base.join(changes, list(self.key), "left_anti")
        return unchanged.select(*base.columns).union(changes.select(*base.columns))

    def _write_number(self, number: int | None) -> int:
        latest = max((run.last for run in self._runs), default=-1)
        if number is not None and number < latest:
            raise ValueError(
                f"{self.path} is at write {latest}, so write {number} would be hidden;"
                " a stream must keep its progress folder for as long as it keeps its tables"
            )
        return latest + 1 if number is None else number


def _compute_key_ranges(keys: DataFrame) -> tuple[int, Column]:
    """Return the key count and a range predicate on the first key column that skips large gaps."""
    leading_key = F.col(keys.columns[0])
    key_count, min_key, max_key = keys.agg(
        F.count(leading_key), F.min(leading_key), F.max(leading_key)
    ).first()
    if key_count == 0:
        return 0, F.lit(False)
    if isinstance(min_key, int):
        bucket = F.floor(leading_key / ((max_key - min_key) // _KEY_RANGES + 1))
    else:
        bucket = F.left(
            leading_key,
            F.lit(len(os.path.commonprefix([str(min_key), str(max_key)])) + 2),
        )
    ranges = (
        keys.groupBy(bucket)
        .agg(F.min(leading_key), F.max(leading_key))
        .take(2 * _KEY_RANGES)
    )
    if len(ranges) == 2 * _KEY_RANGES:
        return key_count, leading_key.between(min_key, max_key)
    predicates = [
        (leading_key >= lower) & (leading_key <= upper) for _, lower, upper in ranges
    ]
    # Build a balanced OR tree to keep the filter depth within what the Parquet reader can handle.
    while len(predicates) > 1:
        predicates = [
            reduce(operator.or_, predicates[i : i + 2])
            for i in range(0, len(predicates), 2)
        ]
    return key_count, predicates[0]
