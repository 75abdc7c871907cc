"""Incrementally updated Parquet tables with crash-safe commits.

A table is a plain partitioned Parquet folder `<output>/<name>` that any Parquet reader can use. A batch lists,
reads and writes only the affected partitions. A change is fully staged, then committed by renaming it to the
table's `pending` folder. Its contents are then moved into the table one by one; if a run is interrupted, the
next access to the table completes the commit. Each table supports one writer at a time.

A run deletes superseded partitions that it wrote itself. Those from earlier runs are backed up to
`_replaced/`, so a run leaves at most one backup per partition, regardless of how many batches it processes.

Keys are matched with sort-merge joins. The key sets grow with the batch or the table, and the planner, which
only sees compressed file sizes, would otherwise collect them on the driver for a broadcast join.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from queuelens.functions.columns import is_first_occurrence
from queuelens.sinks.files import (
    new_staging_location,
    empty_dataframe,
    move_to_backup,
    state_folder,
)
from queuelens.sinks.filesystem import Location
from queuelens.sinks.workspace import checkpoint_rows, materialize

Transform = Callable[[DataFrame], DataFrame]

# An append compacts a partition once it has this many small files and they make up at least half of its files.
MAX_SMALL_FILES = 12
SMALL_FILE_BYTES = 4 * 1024**2
INDEX_BUCKETS = 8


def batch_range_filter(batch: DataFrame, column: str) -> Column:
    """Build a predicate on the batch's min/max range of `column`, which lets scans skip files."""
    min_value, max_value = batch.agg(F.min(column), F.max(column)).first()
    return F.col(column).between(min_value, max_value)


def _collect_partition_values(df: DataFrame, column: str) -> set[str]:
    """Collect distinct partition values as they appear in folder names. Safe on the driver: one value per folder."""
    return {
        value
        for (value,) in df.select(column)
        .distinct()
        .selectExpr(f"string({column})")
        .collect()
    }


def _read_partitions(
    folder: Location, schema: str, column: str, values: set[str]
) -> DataFrame:
    """Read the given partitions without listing the others."""
    paths = [
        partition.path
        for value in sorted(values)
        if (partition := folder / f"{column}={value}").exists()
    ]
    reader = folder.spark.read.schema(schema).option("basePath", folder.path)
    return reader.parquet(*paths) if paths else empty_dataframe(folder.spark, schema)


@dataclass(frozen=True)
class _Table:
    """Base class for partitioned tables. `key` is the join key that matches a batch to stored rows.

    `partition_by` is a non-null date or a low-cardinality numeric or string column. If it is not part of the key,
    a compact index maps keys to candidate partitions. The index has a row for each value of `located_by`, which
    defaults to the full key.
    """

    spark: SparkSession
    output: str
    name: str
    schema: str
    key: Sequence[str]
    partition_by: str
    located_by: Sequence[str] = ()
    _own_files: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    @property
    def folder(self) -> Location:
        return Location(self.spark, self.output) / self.name

    @property
    def state(self) -> Location:
        return Location(self.spark, state_folder(self.output, self.name))

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def read(self) -> DataFrame:
        self._recover()
        if not self.folder.exists():
            return empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.folder.path)
            .select(*self.columns)
        )

    def partitions(self) -> set[str]:
        """Return the values of all non-empty partitions as strings."""
        self._recover()
        return {name.partition("=")[2] for name in self.folder.subfolders()}

    def read_only(self, partitions: set[str]) -> DataFrame:
        self._recover()
        return _read_partitions(
            self.folder, self.schema, self.partition_by, partitions
        ).select(*self.columns)

    def read_partitions(self, df: DataFrame) -> DataFrame:
        """Read only the partitions whose values occur in `df`."""
        return self.read_only(_collect_partition_values(df, self.partition_by))

    @cached_property
    def _index(self) -> "AppendTable":
        schema = "digest BIGINT, home STRING, bucket BIGINT"
        key = ["digest", "home", "bucket"]
        return AppendTable(self.spark, self.state.path, "homes", schema, key, "bucket")

    def _digest(self) -> list[Column]:
        """Build the hash and bucket columns. Hashes are far smaller than keys; a collision only adds a partition read."""
        digest = F.xxhash64(*(self.located_by or self.key))
        return [
            digest.alias("digest"),
            digest.bitwiseAND(INDEX_BUCKETS - 1).alias("bucket"),
        ]

    def _homes(self, keys: DataFrame) -> set[str]:
        """Return the partitions that may contain any of the keys."""
        if self.partition_by in self.key:
            return _collect_partition_values(keys, self.partition_by)
        key_hashes = keys.select(*self._digest()).distinct()
        return _collect_partition_values(
            self._index.read_partitions(key_hashes).join(
                key_hashes.hint("merge"), "digest", "left_semi"
            ),
            "home",
        )

    def _note_homes(self, df: DataFrame) -> None:
        """Index rows before they are written. Stale entries left by an interrupted run are harmless."""
        if self.partition_by not in self.key:
            self._index.append_new(
                df.select(
                    *self._digest(),
                    F.col(self.partition_by).cast("string").alias("home"),
                )
            )

    def _write(
        self,
        df: DataFrame,
        folder: Location,
        distinct: bool = False,
        prepartitioned_df: DataFrame | None = None,
    ) -> None:
        """Write partitioned Parquet. Rebalancing gives small partitions one file and splits large ones across tasks.

        Additional rows in `prepartitioned_df` are written without a shuffle.
        """
        df = df.select(*self.columns)
        partitioned_df = (
            self._once_in_ranges(df)
            if distinct
            else df.hint("rebalance", self.partition_by)
        )
        if prepartitioned_df is not None:
            partitioned_df = partitioned_df.union(
                prepartitioned_df.select(*self.columns)
            )
        sorted_df = partitioned_df.sortWithinPartitions(self.partition_by, self.key[0])
        sorted_df.write.partitionBy(self.partition_by).parquet(folder.path)

    def _once_in_ranges(self, df: DataFrame) -> DataFrame:
        """Range-partition by partition column and key, then deduplicate, sharing one shuffle and sort with the write."""
        range_columns = [self.partition_by, *self.key]
        is_first = is_first_occurrence(*dict.fromkeys([*range_columns, *self.columns]))
        return (
            df.repartitionByRange(*range_columns)
            .withColumn("_first", is_first)
            .filter("_first")
            .drop("_first")
        )

    def _commit(self, staging: Location) -> None:
        """Commit a staged change: full partitions in `new`, appended files in `added` and ledger files in `seen`."""
        for data_folder in (staging / "new", staging / "added"):
            self._own_files.update(
                name
                for partition in data_folder.subfolders()
                for name in (data_folder / partition).files()
            )
        pending = self.state / "pending"
        staging.move_to(pending)
        self._move_in(pending)
        for partition in (pending / "old").subfolders():
            if (
                superseded_files := (pending / "old" / partition).files().keys()
            ) <= self._own_files:
                (pending / "old" / partition).remove_own()
            self._own_files.difference_update(superseded_files)
        if (pending / "old").subfolders():
            move_to_backup(pending / "old", self.output, self.name)
        pending.remove_own()

    def _recover(self) -> None:
        """Complete any pending commit left by an interrupted run."""
        if (pending := self.state / "pending").exists():
            self._move_in(pending)
            move_to_backup(pending, self.output, self.name)

    def _move_in(self, pending: Location) -> None:
        """Apply a pending commit. Each move removes its source, so a retry performs only the remaining moves."""
        self.folder.create_folder()
        for partition in (pending / "new").subfolders():
            staged = pending / "new" / partition
            live = self.folder / partition
            if live.exists():
                live.move_to(pending / "old" / partition)
            staged.move_to(live if staged.files() else pending / "emptied" / partition)
        for source, target in (
            (pending / "added", self.folder),
            (pending / "seen", self.state / "seen"),
        ):
            for partition in source.subfolders():
                for name in (source / partition).files():
                    (source / partition / name).move_to(target / partition / name)


class AppendTable(_Table):
    """An append-only table."""

    def append_new(self, df: DataFrame) -> None:
        """Deduplicate by key and append the rows whose key is not stored yet. Writes nothing if there are none."""
        self._recover()
        new_df = df.select(*self.columns).dropDuplicates(list(self.key))
        staging = new_staging_location(self.spark, self.output)
        if self.folder.exists():
            new_df = checkpoint_rows(new_df)
            existing_df = self.read_only(self._homes(new_df)).filter(
                batch_range_filter(new_df, self.key[0])
            )
            new_df = new_df.join(
                existing_df.hint("merge"), list(self.key), "left_anti"
            ).select(*self.columns)
            if not (
                affected_partitions := _collect_partition_values(
                    new_df, self.partition_by
                )
            ):
                return
            self._note_homes(new_df)
            if partitions_to_compact := set(
                filter(self._is_littered, affected_partitions)
            ):
                needs_compaction = (
                    F.col(self.partition_by).cast("string").isin(*partitions_to_compact)
                )
                self._write(
                    self.read_only(partitions_to_compact).union(
                        new_df.filter(needs_compaction)
                    ),
                    staging / "new",
                )
                new_df = new_df.filter(~needs_compaction)
        elif self.partition_by not in self.key:
            new_df = checkpoint_rows(new_df)
            self._note_homes(new_df)
        self._write(new_df, staging / "added")
        self._commit(staging)

    def _is_littered(self, partition: str) -> bool:
        sizes = (self.folder / f"{self.partition_by}={partition}").files().values()
        return sum(size < SMALL_FILE_BYTES for size in sizes) >= max(
            MAX_SMALL_FILES, len(sizes) / 2
        )


class MergeTable(_Table):
    """A table that supports upserts by rewriting only the affected partitions."""

    def replace(
        self,
        df: DataFrame,
        keys: DataFrame | None = None,
        distinct: bool = False,
        laid_out: bool = False,
    ) -> None:
        """Upsert `df`, replacing all stored rows that match `keys` (by default, the keys in `df`).

        With `distinct`, the rewritten partitions are deduplicated. Alternatively, `laid_out` indicates that the
        caller has already partitioned `df` for the desired file layout, so it is not shuffled again.
        """
        keys = (df if keys is None else keys).select(*self.key)
        join_condition = [
            F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")) for name in self.key
        ]

        def apply_upsert(existing_df: DataFrame) -> DataFrame:
            unmatched_df = existing_df.alias("old").join(
                keys.alias("new").hint("merge"), join_condition, "left_anti"
            )
            return (
                unmatched_df
                if laid_out
                else unmatched_df.union(df.select(*self.columns))
            )

        self._commit(self._draft(df, keys, apply_upsert, distinct, laid_out))

    def accumulate(
        self,
        batch: DataFrame,
        id_columns: Sequence[str],
        to_updates: Transform,
        combine: Transform,
    ) -> None:
        """Merge each source row into the table exactly once, even if it arrives in several batches.

        `to_updates` maps source rows to table rows, and `combine` aggregates those together with the stored rows.
        `id_columns` uniquely identify a source row. The IDs are recorded in a ledger in the same commit, so a crash
        cannot lose or double-count a row. The ledger is partitioned by the date of `taken_at`.
        """
        self._recover()
        new_df = batch.withColumn("poll_date", F.to_date("taken_at"))
        new_df = new_df.join(
            self._seen(new_df, id_columns).hint("merge"), list(id_columns), "left_anti"
        )
        new_df = checkpoint_rows(new_df.distinct())
        if not new_df.isEmpty():
            self._merge(
                new_df, id_columns, checkpoint_rows(to_updates(new_df)), combine
            )

    def absorb(
        self, batch: DataFrame, id_columns: Sequence[str], combine: Transform
    ) -> None:
        """Like `accumulate`, for wide source rows that have the table's columns. `combine` must deduplicate them.

        The batch is scanned several times. It is anti-joined with the ledger and materialized only if the ledger
        overlaps its range of the first ID column, which must be numeric.
        """
        self._recover()
        new_df = batch.withColumn("poll_date", F.to_date("taken_at"))
        processed_ids = self._seen(new_df, id_columns).filter(
            batch_range_filter(new_df, id_columns[0])
        )
        if has_overlap := not processed_ids.isEmpty():
            new_df = new_df.join(
                processed_ids.hint("merge"), list(id_columns), "left_anti"
            )
        if not new_df.isEmpty():
            new_df = materialize(new_df) if has_overlap else new_df
            self._merge(new_df, id_columns, new_df, combine)

    def _seen(self, batch: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        """Read the already processed IDs from the ledger for the batch's poll dates."""
        ledger = self.state / "seen"
        schema = ", ".join(map(" ".join, batch.select(*id_columns, "poll_date").dtypes))
        dates = (
            _collect_partition_values(batch, "poll_date") if ledger.exists() else set()
        )
        return _read_partitions(ledger, schema, "poll_date", dates).select(*id_columns)

    def _merge(
        self,
        source_df: DataFrame,
        id_columns: Sequence[str],
        updates_df: DataFrame,
        combine: Transform,
    ) -> None:
        """Merge `updates_df` into the table and record the IDs of `source_df` in the ledger, in a single commit."""
        staging = self._draft(
            updates_df,
            updates_df,
            lambda existing_df: combine(
                existing_df.union(updates_df.select(*self.columns))
            ),
        )
        ledger_df = source_df.select(*id_columns, "poll_date").hint(
            "rebalance", "poll_date"
        )
        sorted_df = ledger_df.sortWithinPartitions("poll_date", *id_columns)
        sorted_df.write.partitionBy("poll_date").parquet((staging / "seen").path)
        self._commit(staging)

    def drop_partitions(self, partitions: set[str]) -> None:
        self._recover()
        if partitions:
            self._commit(
                self._superseding(
                    new_staging_location(self.spark, self.output), partitions
                )
            )

    def _draft(
        self,
        df: DataFrame,
        keys: DataFrame,
        transform: Transform,
        distinct: bool = False,
        laid_out: bool = False,
    ) -> Location:
        """Apply `transform` to the partitions that contain any of `keys` or receive rows from `df`, and stage them."""
        self._recover()
        partitions = self._homes(keys) if self.folder.exists() else set()
        if self.folder.exists() and self.partition_by not in self.key:
            partitions |= _collect_partition_values(df, self.partition_by)
        self._note_homes(df)
        staging = new_staging_location(self.spark, self.output)
        self._write(
            transform(self.read_only(partitions)),
            staging / "new",
            distinct,
            df if laid_out else None,
        )
        return self._superseding(staging, partitions)

    def _superseding(self, staging: Location, partitions: set[str]) -> Location:
        """Ensure each replaced partition has a staging folder. An empty folder drops the partition on commit."""
        for value in partitions:
            (staging / "new" / f"{self.partition_by}={value}").create_folder()
        return staging
