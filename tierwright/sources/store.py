"""Atomic commits for plain Parquet tables, so an interrupted job never leaves a partially written table.

A job writes to new directories and then commits a small, versioned manifest that records every table's current
directories and the job's progress. Readers use the latest manifest. Nothing is overwritten or deleted,
and a store supports only one writer at a time.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum, auto
from itertools import takewhile
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from tierwright.concurrency import map_concurrently
from tierwright.operators.merge import (
    latest_per_key,
    union_all,
    exclude_changed_keys,
    upsert,
)
from tierwright.operators.skew import fits_broadcast, rebalance
from tierwright.schemas import require_columns
from tierwright.scratch import new_scratch_path
from tierwright.sources.files import Folder

# A write triggers compaction if the table would otherwise be read from more directories than this.
MAX_FOLDERS = 8
# Salt buckets per partition of a large table, so that no single task has to sort and write a whole market.
# Buckets are assigned to tasks by hash, so a small number would often collide on the same task.
SPLITS_PER_PARTITION = 32
# Progress key that records the input directory of the store's last job.
SOURCE_DIR = "source_dir"


class WriteMode(Enum):
    """How published rows are applied to a table."""

    REPLACE = auto()
    APPEND = auto()
    UPSERT = auto()


@dataclass(frozen=True, eq=False)
class Table:
    name: str
    schema: StructType
    mode: WriteMode = WriteMode.REPLACE
    key: list[str] = field(default_factory=list)
    # Must be non-null string columns.
    partition_by: tuple[str, ...] = ()
    # Rows are clustered by these columns within each partition, so that filters can skip row groups.
    cluster_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class StagedWrite:
    """Data written to a store directory but not yet committed."""

    folder: str


@dataclass(frozen=True, eq=False)
class ScopedUpsert:
    """Rows to upsert with few distinct values in the key column `section`, so most existing rows cannot match."""

    rows: DataFrame
    section: str


class Store:
    """A set of tables under one root directory whose changes are committed atomically.

    Upserts are merge-on-read: only changed rows are written, so the cost is proportional to the size of
    the change. `initial` supplies seed data for tables that have never been published; the first upsert
    merges into it, after which the store no longer depends on it. `version` opens an earlier version.

    If `market` is set, the store reads only that market's rows, and callers must publish only that market's rows.
    In tables partitioned by market, other markets' files are then neither opened nor rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial: Mapping[Table, DataFrame] | None = None,
        version: int | None = None,
        market: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self.market = market
        self._files = Folder(spark, root)
        self._initial = initial or {}
        self.version = self._latest_version() if version is None else version
        manifest = (
            json.loads(self._files.read_text(_manifest_path(self.version)))
            if self.version
            else {}
        )
        self.folders: dict[str, list[str]] = manifest.get("folders", {})
        self.progress: dict[str, Any] = manifest.get("progress", {})
        # Maps each directory known to contain a single market to that market.
        self._owners: dict[str, str] = manifest.get("owners", {})

    def holds(self, table: Table) -> bool:
        return table.name in self.folders

    def inherited(self, key: str) -> Any:
        """Return the progress value for `key`, falling back to upstream stores if this store has none."""
        if key in self.progress or SOURCE_DIR not in self.progress:
            return self.progress.get(key)
        return Store(self.spark, self.progress[SOURCE_DIR]).inherited(key)

    def read(self, table: Table) -> DataFrame:
        if self.holds(table):
            return self._combine(
                table, self._in_reach(self.folders[table.name]), self.market
            )
        if table in self._initial:
            return filter_by_market(self._initial[table], self.market)
        return self.spark.createDataFrame([], table.schema).limit(0)

    def paths(self, table: Table) -> list[str]:
        return [f"{self.root}/{folder}" for folder in self.folders[table.name]]

    def write(self, table: Table, df: DataFrame, **options: str | int) -> StagedWrite:
        """Select the table's columns from `df` and stage them in a new directory."""
        require_columns(table.name, df.schema, table.schema)
        folder = f"{table.name}/{uuid4().hex}"
        df = _repartition_for_write(df.select(*table.schema.names), table)
        df.write.options(**options).partitionBy(*table.partition_by).parquet(
            f"{self.root}/{folder}"
        )
        return StagedWrite(folder)

    def write_apart(
        self, df: DataFrame, is_rejected: Column, *partition_by: str
    ) -> tuple[StagedWrite, StagedWrite]:
        """Stage accepted and rejected rows in separate directories, in a single pass over `df`."""
        folder = f"loads/{uuid4().hex}"
        status = when(is_rejected, "rejected").otherwise("accepted")
        df.withColumn("verdict", status).write.partitionBy(
            "verdict", *partition_by
        ).parquet(f"{self.root}/{folder}")
        accepted_folder = f"{folder}/verdict=accepted"
        rejected_folder = f"{folder}/verdict=rejected"
        self._files.create_folders(accepted_folder, rejected_folder)
        return StagedWrite(accepted_folder), StagedWrite(rejected_folder)

    def read_written(self, table: Table, staged: StagedWrite) -> DataFrame:
        return self._scan(table, staged.folder)

    def publish(
        self,
        changes: Mapping[Table, DataFrame | StagedWrite | ScopedUpsert],
        **progress: Any,
    ) -> None:
        """Commit all table changes and progress metadata atomically. Keys must be unique within each upsert."""
        new_folders = map_concurrently(
            self.spark, lambda table: self._apply(table, changes[table]), changes
        )
        self._commit(
            {table.name: folders for table, folders in zip(changes, new_folders)},
            progress,
        )

    def compact(self, table: Table) -> None:
        """Compact a table into one directory that needs no join on read and works with any Parquet reader."""
        merged_df = self._combine(table, self.folders[table.name])
        self._commit({table.name: [self.write(table, merged_df).folder]}, {})

    def _commit(self, folders: dict[str, list[str]], progress: dict[str, Any]) -> None:
        folders, progress = self.folders | folders, self.progress | progress
        owners = {
            name: self._owners[name]
            for names in folders.values()
            for name in names
            if name in self._owners
        }
        manifest_json = json.dumps(
            {"folders": folders, "owners": owners, "progress": progress}, indent=2
        )
        self._files.create_text(_manifest_path(self.version + 1), manifest_json)
        self.version, self.folders, self.progress = self.version + 1, folders, progress

    def _apply(
        self, table: Table, change: DataFrame | StagedWrite | ScopedUpsert
    ) -> list[str]:
        """Stage one table's change and return the table's updated list of directories."""
        change, scope_col = (
            (change.rows, change.section)
            if isinstance(change, ScopedUpsert)
            else (change, None)
        )
        is_first_upsert = (
            table.mode is WriteMode.UPSERT
            and table in self._initial
            and not self.holds(table)
        )
        if is_first_upsert:
            updates_df = (
                self.read_written(table, change)
                if isinstance(change, StagedWrite)
                else change
            )
            change = upsert(
                self._initial[table],
                updates_df.select(*table.schema.names),
                table.key,
                scope_col,
            )
        staged = (
            change if isinstance(change, StagedWrite) else self.write(table, change)
        )
        if table.mode is WriteMode.REPLACE or is_first_upsert:
            return [staged.folder]
        folders = [*self.folders.get(table.name, []), self._claimed(staged)]
        return (
            folders
            if len(self._in_reach(folders)) <= MAX_FOLDERS
            else self._consolidate(table, folders)
        )

    def _claimed(self, staged: StagedWrite) -> str:
        if self.market is not None:
            self._owners[staged.folder] = self.market
        return staged.folder

    def _in_reach(self, folders: list[str]) -> list[str]:
        return [
            name
            for name in folders
            if self.market in (None, self._owners.get(name, self.market))
        ]

    def _consolidate(self, table: Table, folders: list[str]) -> list[str]:
        """Compact the newest directories into one, skipping older ones that are larger than all later ones combined.

        A market-scoped store can compact only its own directories, and only those written after the last shared one.
        """
        newest_first = reversed(self._in_reach(folders))
        candidates = list(
            takewhile(
                lambda name: self.market is None or name in self._owners, newest_first
            )
        )[::-1]
        if len(candidates) < 2:
            return folders
        sizes = [self._files.bytes_under(folder) for folder in candidates]
        start_index = next(
            (i for i in range(len(sizes) - 2) if sizes[i] <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        compacted_folder = self._claimed(
            self.write(table, self._combine(table, candidates[start_index:]))
        )
        return [
            *(name for name in folders if name not in candidates[start_index:]),
            compacted_folder,
        ]

    def _scan(self, table: Table, folder: str) -> DataFrame:
        df = self.spark.read.schema(table.schema).parquet(f"{self.root}/{folder}")
        if not table.partition_by:
            return df
        # Spark writes empty strings and nulls to the same default partition, so restore the empty strings.
        partition_exprs = {
            name: f"coalesce({name}, '') AS {name}" for name in table.partition_by
        }
        return df.selectExpr(
            *(partition_exprs.get(name, name) for name in table.schema.names)
        )

    def _combine(
        self, table: Table, folders: list[str], market: str | None = None
    ) -> DataFrame:
        base_df, *deltas = [
            filter_by_market(self._scan(table, folder), market) for folder in folders
        ]
        if table.mode is not WriteMode.UPSERT or not deltas:
            return union_all([base_df, *deltas])
        if len(deltas) == 1:
            return upsert(base_df, deltas[0], table.key)
        versioned_df = union_all(
            [df.withColumn("written", lit(i)) for i, df in enumerate(deltas)]
        )
        latest_df = latest_per_key(versioned_df, table.key, ["written"]).drop("written")
        return exclude_changed_keys(base_df, versioned_df, table.key).unionByName(
            latest_df
        )

    def _latest_version(self) -> int:
        """Find the latest manifest by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = 0, 1
        while step:
            if self._files.has(_manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _repartition_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Shuffle by the partition columns to avoid every task writing a small file to every partition."""
    if not table.partition_by:
        return df
    layout_cols = (*table.partition_by, *table.cluster_by)
    if fits_broadcast(df):
        # A rebalance would coalesce a tiny table into a single task that writes its partitions sequentially.
        repartitioned_df = df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *table.partition_by
        )
    else:
        salt = pmod(xxhash64(*(table.key or df.columns)), lit(SPLITS_PER_PARTITION))
        repartitioned_df = rebalance(
            df.withColumn("_share", salt), *layout_cols, "_share"
        ).drop("_share")
    return repartitioned_df.sortWithinPartitions(*layout_cols)


def filter_by_market(df: DataFrame, market: str | None) -> DataFrame:
    """Return the rows for `market`, or all rows if it is None."""
    if market is None:
        return df
    return df.filter(
        col("dataset" if "dataset" in df.columns else "market_code") == market
    )


def _manifest_path(version: int) -> str:
    return f"manifests/{version:010d}.json"


def open_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    initial: Mapping[Table, DataFrame] | None = None,
    market: str | None = None,
) -> Store:
    """Open the output store for a job that reads `data_dir`, at `out_dir` if given or in a new shared scratch directory."""
    source = Folder(spark, data_dir)
    if out_dir is not None and Folder(spark, out_dir).lies_within(source):
        raise ValueError(
            f"the output folder {out_dir} must lie outside the input folder {data_dir}"
        )
    store = Store(
        spark, out_dir or new_scratch_path(spark, "store"), initial, market=market
    )
    store.progress[SOURCE_DIR] = source.uri
    return store
