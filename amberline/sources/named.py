"""A store that reads Spark catalog tables by name and syncs its own tables to the catalog.

Each history is exposed as a view over its current data folders, so plain SQL never sees superseded
versions or partial runs, and updating the view moves no data. The execution state remains an
editable table whose location is set to each new version. Both are single catalog operations that
delete no files. If a job stops between publishing and syncing, the next job completes the sync.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from functools import partial, reduce
from operator import and_
from posixpath import basename, commonprefix
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from amberline.session import run_concurrently, configured
from amberline.sources.schemas import HISTORIES, TABLE_EXECUTIONS
from amberline.sources.store import Snapshot, Store, group_folders_for_scan
from amberline.sources.tables import HistoryTable, Table, describe_table

log = logging.getLogger(__name__)

# View property that records which state folder backs the view.
_OWNER_PROPERTY = "amberline.state"
_SET_ASIDE, _ARCHIVE = "_original", "_archive"
_OLD_ROW_COLUMN = "_amberline_old_row"

# Spark sorts rows written to two partitions unless it may keep more than two file writers open.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


class NamedStore(Store):
    """A `Store` with some tables in the Spark catalog; `names` maps internal to catalog names.

    Other tables are read from `input_dir`, if given. An existing table under a history's catalog
    name seeds that history: its rows are copied once, and it is renamed to `<name>_original` so
    that the view can take its name. Archived rows are exposed in the view `<name>_archive`. The
    execution state must be an unpartitioned Parquet table with no extra columns, and is created
    if it is missing.
    """

    def __init__(
        self,
        spark: SparkSession,
        names: Mapping[str, str],
        state_dir: str,
        input_dir: str | None = None,
    ) -> None:
        super().__init__(spark, input_dir, state_dir)
        self.names = names
        self._histories = [history for history in HISTORIES if history.name in names]

    def open(self) -> "NamedStore":
        """Import any histories that are not yet in the state folder, and sync the catalog."""
        self._check_executions()
        transaction = self.begin()
        if new_histories := [
            history for history in self._histories if transaction.reads_input(history)
        ]:
            with configured(self.spark, _UNSORTED_WRITE_SETTINGS):
                run_concurrently(
                    self.spark,
                    [
                        partial(transaction.take_over, history)
                        for history in new_histories
                    ],
                )
            transaction.publish()
        else:
            self.published()
        return self

    def read_input(self, table: Table) -> DataFrame:
        name = self.names.get(table.name)
        if name is None or not (table.required or self.spark.catalog.tableExists(name)):
            return super().read_input(table)
        if owner := isinstance(table, HistoryTable) and _get_owner(
            describe_table(self.spark, name)
        ):
            raise ValueError(f"{name} shows the state in {owner}")
        df = self._as_it_is_now(name)
        existing_columns = {column.lower() for column in df.columns}
        missing_columns = {
            column: lit(None)
            for column in table.columns
            if column not in existing_columns
        }
        return table.conform(df.withColumns(missing_columns))

    def stream_input(self, table: Table, files_per_batch: int) -> DataFrame:
        if table.name not in self.names:
            return super().stream_input(table, files_per_batch)
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        return table.conform(reader.table(self.names[table.name]))

    def input_folders(self, table: Table) -> list[str]:
        if self.input_dir is not None:
            return super().input_folders(table)
        if table.required:
            raise ValueError(f"The table {table.name} needs a name or an input folder")
        return []

    def scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Scan `folders`, but read the execution state from the catalog once it is synced there."""
        if (
            table is TABLE_EXECUTIONS
            and table.name in self.names
            and self._was_shown(folders)
        ):
            return self.read_input(table)
        return super().scan(table, folders)

    def published(self) -> None:
        """Sync the latest version to the catalog.

        Histories are synced first, so no table appears processed before its history is visible.
        """
        synced_version = None
        while synced_version != (snapshot := self.snapshot()).version:
            run_concurrently(
                self.spark, [partial(self._show, snapshot, h) for h in self._histories]
            )
            self._show_executions(snapshot)
            synced_version = snapshot.version

    def rewrite(
        self, table: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Point a catalog input table at a transformed copy of all its columns, if any row changes.

        `transform` must work row by row and pass other columns through. The table is left
        unchanged if it is not a plain Parquet table or is modified concurrently.
        """
        name = self.names[table.name]
        original_df = self._as_it_is_now(name)
        original_files = set(original_df.inputFiles())
        updated_df = transform(original_df.withColumn(_OLD_ROW_COLUMN, struct("*")))
        equality_checks = [
            col(_quote_identifier(c)).eqNullSafe(col(_OLD_ROW_COLUMN)[c])
            for c in original_df.columns
        ]
        if updated_df.filter(~reduce(and_, equality_checks)).isEmpty():
            return
        if not _is_plain_parquet(describe_table(self.spark, name)):
            log.warning("%s is no plain Parquet table, so it stays as it is", name)
            return
        folder = self.files.absolute(
            f"{self.state_dir}/_named/{table.name}-{uuid4().hex}"
        )
        self.write(table, updated_df.drop(_OLD_ROW_COLUMN), folder, [])
        if set(self._as_it_is_now(name).inputFiles()) == original_files:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_literal(folder)}")

    def _show(self, snapshot: Snapshot, history: HistoryTable) -> None:
        """Sync a history's views, archive first, so that no row is ever missing from both."""
        name = self.names[history.name]
        if snapshot.has(history.archive):
            self._show_view(snapshot, history.archive, _add_suffix(name, _ARCHIVE))
        self._show_view(snapshot, history, name)

    def _show_view(self, snapshot: Snapshot, table: Table, name: str) -> None:
        state_uri = self.files.absolute(self.state_dir)
        table_info = describe_table(self.spark, name)
        query = _build_view_query(table, snapshot.folders(table))
        if _get_owner(table_info) == state_uri:
            if table_info["view_text"] != query:
                self.spark.sql(f"ALTER VIEW {name} AS {query}")
            return
        if table_info and table.name not in self.names:
            log.warning(
                "The name %s is taken, so SQL can't read %s there", name, table.name
            )
            return
        if _get_owner(table_info):
            raise ValueError(f"{name} shows the state in {_get_owner(table_info)}")
        if table_info:
            object_type = "VIEW" if table_info["type"] == "VIEW" else "TABLE"
            self.spark.sql(
                f"ALTER {object_type} {name} RENAME TO {_add_suffix(name, _SET_ASIDE)}"
            )
        properties = (
            f"TBLPROPERTIES ('{_OWNER_PROPERTY}' = {_quote_literal(state_uri)})"
        )
        self.spark.sql(f"CREATE VIEW {name} {properties} AS {query}")

    def _show_executions(self, snapshot: Snapshot) -> None:
        table = TABLE_EXECUTIONS
        name = self.names.get(TABLE_EXECUTIONS.name)
        if (
            name is None
            or not snapshot.has(table)
            or self._was_shown(snapshot.manifest[table.name])
        ):
            return
        [folder] = snapshot.manifest[table.name]
        location = f"LOCATION {_quote_literal(folder)}"
        if table_info := describe_table(self.spark, name):
            missing_columns = [
                f"{c} {data_type}"
                for c, data_type in table.types.items()
                if c not in _get_column_types(table_info)
            ]
            if missing_columns:
                self.spark.sql(
                    f"ALTER TABLE {name} ADD COLUMNS ({', '.join(missing_columns)})"
                )
            self.spark.sql(f"ALTER TABLE {name} SET {location}")
        else:
            self.spark.sql(
                f"CREATE TABLE {name} ({table.ddl}) USING parquet {location}"
            )
        with suppress(FileExistsError):
            self.files.create_text(self._receipt(folder), name)

    def _check_executions(self) -> None:
        name = self.names.get(TABLE_EXECUTIONS.name)
        if name and (table_info := describe_table(self.spark, name)):
            unexpected_columns = (
                _get_column_types(table_info).items() - TABLE_EXECUTIONS.types.items()
            )
            if unexpected_columns or not _is_plain_parquet(table_info):
                raise ValueError(
                    f"{name} must be a Parquet table without partitions,"
                    f" and with no other columns than {TABLE_EXECUTIONS.ddl}"
                )

    def _was_shown(self, folders: Sequence[str]) -> bool:
        return any(self.files.exists(self._receipt(folder)) for folder in folders)

    def _receipt(self, folder: str) -> str:
        return f"{self.state_dir}/_shown/{basename(folder)}"

    def _as_it_is_now(self, name: str) -> DataFrame:
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)


def _build_view_query(
    table: Table, folders_by_condition: Mapping[str, Sequence[str]]
) -> str:
    columns = ", ".join(
        f"CAST({c} AS {data_type}) AS {c}" for c, data_type in table.types.items()
    )
    selects = [
        f"SELECT {columns} FROM parquet.`{_pattern(group).replace('`', '``')}` WHERE {condition}"
        for condition, folders in folders_by_condition.items()
        for group in group_folders_for_scan(table, folders)
    ]
    return " UNION ALL ".join(selects) or table.empty_sql


def _pattern(folders: Sequence[str]) -> str:
    """Build a glob pattern that matches exactly `folders`."""
    if len(folders) == 1:
        return folders[0]
    root, separator, _ = commonprefix(list(folders)).rpartition("/")
    return f"{root}/{{{','.join(folder.removeprefix(root + separator) for folder in folders)}}}"


def _add_suffix(name: str, suffix: str) -> str:
    return f"{name[:-1]}{suffix}`" if name.endswith("`") else name + suffix


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _get_owner(table_info: dict) -> str | None:
    return table_info.get("table_properties", {}).get(_OWNER_PROPERTY)


def _get_column_types(table_info: dict) -> dict[str, str]:
    return {
        column["name"].lower(): column["type"]["name"]
        for column in table_info["columns"]
    }


def _is_plain_parquet(table_info: dict) -> bool:
    is_partitioned_or_bucketed = (
        "partition_columns" in table_info or "num_buckets" in table_info
    )
    return (
        table_info.get("provider", "").lower() == "parquet"
        and not is_partitioned_or_bucketed
    )
