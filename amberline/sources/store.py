"""Versioned state store: immutable Parquet directories committed atomically through a manifest.

A run modifies several tables, and readers must never see an expired row without its replacement.
Parquet supports neither updates nor transactions, so a job writes new directories and then commits
a single versioned manifest, which only lists the directories of each table. Until that commit,
readers see the previous version.

A history table has two manifest entries: the directories its expired rows are read from, and those
its unexpired rows are read from. Each row's flag determines which entry it belongs to.

The manifest does not track partitions: a directory may be partitioned, in which case Spark prunes
partitions using the query's filters.

Tables that no job has modified are read from the input directory, which is read-only. Data is
never overwritten or deleted.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from amberline.sources.files import FileSystemClient
from amberline.sources.scratch import new_scratch_path
from amberline.sources.tables import HistoryTable, Table

Manifest = dict[str, list[str]]


class ConcurrentModificationError(RuntimeError):
    """Another job modified the same table first. Nothing was committed; rerun this job."""


class Store:
    """The tables in `input_dir`, overlaid with the changes committed to `state_dir`.

    If `state_dir` is omitted, changes go to a new scratch directory (an isolated working copy).
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, state_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.files = FileSystemClient(spark)
        self.input_dir = input_dir
        self._state_dir = state_dir

    @property
    def state_dir(self) -> str:
        if self._state_dir is None:
            self._state_dir = new_scratch_path(self.spark, "state")
        return self._state_dir

    def manifest_path(self, version: int, draft_name: str | None = None) -> str:
        if draft_name:
            return f"{self.state_dir}/_drafts/{version:010d}-{draft_name}"
        return f"{self.state_dir}/_versions/{version:010d}"

    def version(self) -> int:
        """Return the latest committed version number; 0 means the unmodified input directory."""
        if self._state_dir is None:
            return 0

        def is_unused(version: int) -> bool:
            return not self.files.exists(self.manifest_path(version))

        upper = 1
        while not is_unused(upper):
            upper *= 2
        return bisect_left(range(upper), True, lo=upper // 2 + 1, key=is_unused) - 1

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of all tables at the latest version, isolated from later commits."""
        if version := self.version():
            manifest_json = self.files.read_text(self.manifest_path(version))
            return Snapshot(self, version, json.loads(manifest_json))
        return Snapshot(self, 0, {})

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def read_input(self, table: Table) -> DataFrame:
        """Read `table` from the input directory, ignoring any committed changes."""
        return self.scan(table, self.input_folders(table))

    def stream_input(self, table: Table, files_per_batch: int) -> DataFrame:
        """Read `table` from the input directory as a file stream."""
        return table.read_stream(self.spark, self.input_dir, files_per_batch)

    def input_folders(self, table: Table) -> list[str]:
        input_path = self.files.absolute(table.path(self.input_dir))
        if table.required or self.files.exists(input_path):
            return [input_path]
        # Without this check, a mistyped path would look like an empty history and pass every audit.
        if not self.files.exists(self.input_dir):
            raise FileNotFoundError(f"There is no input folder {self.input_dir}")
        return []

    def scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read the rows of `table` stored in `folders`."""
        reader = self.spark.read.schema(table.ddl)
        groups = group_folders_for_scan(table, folders)
        scans = [reader.parquet(*paths).selectExpr(*table.columns) for paths in groups]
        return (
            reduce(lambda a, b: a.union(b), scans) if scans else table.empty(self.spark)
        )

    def begin(self) -> "Draft":
        """Begin a transaction on top of the latest version."""
        base = self.snapshot()
        return Draft(base, base.manifest)

    def resume(self, name: str) -> "Draft | None":
        """Load the draft saved as `name`, if any, unless a version was committed since it began."""
        base = self.snapshot()
        path = self.manifest_path(base.version + 1, name)
        if not self.files.exists(path):
            return None
        return Draft(base, json.loads(self.files.read_text(path)))

    @contextmanager
    def change(self) -> Iterator["Draft"]:
        """Yield a draft and commit it if the block exits without an exception."""
        draft = self.begin()
        yield draft
        draft.publish()

    def write(
        self, table: Table, df: DataFrame, path: str, partition_by: Sequence[str]
    ) -> None:
        """Write rows of `table` to the new directory `path`. All data writes use this method."""
        df.write.partitionBy(*partition_by).parquet(path)

    def published(self) -> None:
        """Post-commit hook for stores that also expose their tables elsewhere."""


class Snapshot:
    """A consistent view of all tables at a single version."""

    def __init__(self, store: Store, version: int, manifest: Manifest) -> None:
        self.store = store
        self.spark = store.spark
        self.version = version
        self.manifest = manifest

    def has(self, table: Table) -> bool:
        """Return whether any job has written `table`."""
        return table.name in self.manifest

    def folders(self, table: Table) -> dict[str, list[str]]:
        """Return the directories of `table`, keyed by the SQL predicate to apply when reading."""
        folder_lists = [self._listed(table, key) for key in _manifest_keys(table)]
        if folder_lists[0] == folder_lists[-1]:
            return {"true": folder_lists[0]}
        return dict(zip((f"NOT ({table.is_expired})", table.is_expired), folder_lists))

    def reads_input(self, table: Table) -> bool:
        """Return whether any rows of `table` are still read from the input directory."""
        paths = set().union(*self.folders(table).values())
        return not self.has(table) or not paths.isdisjoint(
            self.store.input_folders(table)
        )

    def read(self, table: Table) -> DataFrame:
        if not self.has(table):
            return self.store.read_input(table)
        scans = [
            self.store.scan(table, f).filter(cond)
            for cond, f in self.folders(table).items()
        ]
        return reduce(lambda a, b: a.union(b), scans)

    def unexpired(self, history: HistoryTable) -> DataFrame:
        """Read the rows not flagged 'N', without listing the expired-only directories."""
        df = self.store.scan(history, self._listed(history, history.name))
        return df.filter(f"NOT ({history.is_expired})")

    def with_archive(self, history: HistoryTable) -> DataFrame:
        """Read all rows of `history`, including archived ones."""
        return self.read(history).union(self.read(history.archive))

    def _listed(self, table: Table, key: str) -> list[str]:
        return (
            self.manifest[key]
            if key in self.manifest
            else self.store.input_folders(table)
        )


class Draft(Snapshot):
    """An uncommitted transaction on top of `base`, with read-your-writes semantics.

    Different tables may be modified from different threads. Methods that add rows return a scan of
    the written data and accept a partition column in `by`.
    """

    def __init__(self, base: Snapshot, manifest: Manifest) -> None:
        super().__init__(base.store, base.version + 1, dict(manifest))
        self._base = base.manifest
        self._state_dir = self.store.state_dir

    def append(
        self,
        table: Table,
        df: DataFrame,
        by: str | None = None,
        location: str | None = None,
    ) -> DataFrame:
        """Append `df` to `table`, writing to `location` instead of the state directory if given."""
        written = self._write(table, df, by, location)
        for key in _manifest_keys(table):
            self.manifest[key] = self._listed(table, key) + written
        return self.store.scan(table, written)

    def replace(self, table: Table, df: DataFrame, by: str | None = None) -> DataFrame:
        """Replace the entire contents of `table` with `df`."""
        written = self._write(table, df, by)
        self.manifest.update(dict.fromkeys(_manifest_keys(table), written))
        return self.store.scan(table, written)

    def supersede(
        self,
        history: HistoryTable,
        existing_df: DataFrame,
        new_df: DataFrame | None = None,
    ) -> DataFrame:
        """Replace the unexpired rows of `history` with `existing_df`, and append `new_df`.

        Previously expired rows are not rewritten, so the cost scales with the size of the latest
        snapshot rather than the full history.
        """

        def with_partition_column(df: DataFrame, origin: str) -> DataFrame:
            kind = when(expr(history.is_expired), f"{origin}-expired").otherwise(
                f"{origin}-latest"
            )
            return history.conform(df).withColumn("kind", kind)

        df = with_partition_column(existing_df, "earlier")
        if new_df is not None:
            df = df.union(with_partition_column(new_df, "new"))
        path = self._new_folder(history)
        self.store.write(history, df, path, ["kind"])
        written = self.store.files.subfolders(path)
        latest_key, expired_key = _manifest_keys(history)
        expired = [folder for folder in written if folder.endswith("-expired")]
        self.manifest[expired_key] = self._listed(history, expired_key) + expired
        self.manifest[latest_key] = [
            folder for folder in written if folder not in expired
        ]
        return self.store.scan(
            history, [folder for folder in written if "/kind=new-" in folder]
        )

    def take_over(self, history: HistoryTable) -> None:
        """Copy all of `history` to the state directory, partitioned by expiry status.

        This saves the next run a full scan to find the few rows it may expire.
        """
        df = self.read(history)
        self.manifest.update(dict.fromkeys(_manifest_keys(history), []))
        self.supersede(history, df)

    def save(self, name: str) -> None:
        """Save the draft for `Store.resume` without making it visible to readers."""
        path = self.store.manifest_path(self.version, name)
        self.store.files.create_text(path, json.dumps(self.manifest, indent=1))

    def publish(self) -> None:
        """Commit all changes atomically, on top of any concurrent commits to other tables."""
        changes = _diff_manifests(self._base, self.manifest)
        while True:
            latest = self.store.snapshot()
            if conflicts := sorted(
                changes.keys() & _diff_manifests(self._base, latest.manifest)
            ):
                raise ConcurrentModificationError(
                    f"Another job has changed {', '.join(conflicts)}"
                )
            path = self.store.manifest_path(latest.version + 1)
            with suppress(FileExistsError):
                self.store.files.create_text(
                    path, json.dumps(latest.manifest | changes, indent=1)
                )
                break
        self.store.published()

    def _write(
        self, table: Table, df: DataFrame, by: str | None, location: str | None = None
    ) -> list[str]:
        df = table.conform(df)
        folder = self._new_folder(table, location)
        if by is None:
            self.store.write(table, df, folder, [])
            return [folder]
        partition_root = table.path(folder)
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        self.store.write(table, df.hint("rebalance", by), partition_root, [by])
        return (
            [partition_root] if self.store.files.has_subfolders(partition_root) else []
        )

    def _new_folder(self, table: Table, location: str | None = None) -> str:
        root = self.store.files.absolute(location or self._state_dir)
        return f"{root}/{table.name}/{self.version:010d}-{uuid4().hex}"


def group_folders_for_scan(table: Table, folders: Sequence[str]) -> list[list[str]]:
    """Split `folders` into groups that Spark can read in a single scan.

    A directory named like an input table may be partitioned, so it must be read separately.
    """
    partitioned = [folder for folder in folders if folder.endswith(table.path(""))]
    unpartitioned = [folder for folder in folders if folder not in partitioned]
    return [
        group for group in (*([root] for root in partitioned), unpartitioned) if group
    ]


def _manifest_keys(table: Table) -> list[str]:
    return (
        [table.name, f"{table.name}/expired"]
        if isinstance(table, HistoryTable)
        else [table.name]
    )


def _diff_manifests(before: Manifest, after: Manifest) -> Manifest:
    return {
        key: folders for key, folders in after.items() if before.get(key) != folders
    }
