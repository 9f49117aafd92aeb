"""Schemas, sessions and file listings for the monitored tables that rules run against."""

import json
import re
from collections.abc import Iterable, Mapping
from contextlib import suppress
from functools import reduce
from posixpath import dirname
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, lit, xxhash64

from amberline.session import RULE_SQL_SETTINGS, create_child_session
from amberline.sources.scratch import materialize
from amberline.sources.tables import Table, describe_table, table_path

POSTINGS = Table(
    "postings",
    {
        "posting_id": "bigint",
        "account_id": "bigint",
        "business_date": "date",
        "posted_at": "timestamp",
        "loaded_at": "timestamp",
        "amount": "decimal(18,2)",
        "currency": "string",
        "channel": "string",
        "memo": "string",
    },
    required=True,
)

LEDGER_ENTRIES = Table(
    "ledger_entries",
    {
        "entry_id": "bigint",
        "posting_id": "bigint",
        "account_id": "bigint",
        "business_date": "date",
        "booked_at": "timestamp",
        "amount": "decimal(18,2)",
        "currency": "string",
    },
    required=True,
)

ACCOUNTS = Table(
    "accounts",
    {
        "account_id": "bigint",
        "parent_account_id": "bigint",
        "branch_id": "bigint",
        "holder_name": "string",
        "holder_email": "string",
        "tax_ref": "string",
        "product_code": "string",
        "account_status": "string",
        "currency": "string",
        "opened_on": "date",
        "closed_on": "date",
        "opening_balance": "decimal(18,2)",
        "closing_balance": "decimal(18,2)",
    },
    required=True,
)

BRANCHES = Table(
    "branches",
    {
        "branch_id": "bigint",
        "branch_name": "string",
        "region_code": "string",
        "opened_on": "date",
    },
    required=True,
)

BANK_TABLES = {
    table.name: table for table in (POSTINGS, LEDGER_ENTRIES, ACCOUNTS, BRANCHES)
}

# Column holding a hash of the source file path.
FILE_COLUMN = "_file"

# Formats whose tables consist only of data files, which SQL can query directly by path.
FILE_FORMATS = frozenset({"csv", "json", "orc", "parquet", "text"})

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def monitored_session(
    spark: SparkSession, folder: str, names: Iterable[str] = tuple(BANK_TABLES)
) -> SparkSession:
    """Create a session for rule SQL with a temp view for each named Parquet table in `folder`.

    The session is isolated from `spark`, so rules and the caller never share temp views.
    Tables without a declared schema have it inferred from their files.
    """
    session = create_child_session(spark, RULE_SQL_SETTINGS)
    for name in names:
        if name in BANK_TABLES:
            df = BANK_TABLES[name].read(session, folder)
        else:
            df = session.read.parquet(table_path(folder, name))
        df.createOrReplaceTempView(name)
        _register_by_file_view(df, name)
    return session


def named_session(spark: SparkSession, names: Mapping[str, str]) -> SparkSession:
    """Like `monitored_session`, but `names` maps each view name to a Spark catalog table."""
    session = create_child_session(spark, RULE_SQL_SETTINGS)
    session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    tables = {view_name: session.table(name) for view_name, name in names.items()}
    for view_name, df in tables.items():
        df.createOrReplaceTempView(view_name)
        # Views and tables in external systems have no file metadata.
        with suppress(AnalysisException):
            _register_by_file_view(df, view_name)
    return session


def by_file_view(name: str) -> str:
    """Return the name of the temp view that adds `FILE_COLUMN` to a file-based monitored table."""
    return f"_{name}_by_file"


def get_table_paths(
    folder: str, names: Iterable[str] = tuple(BANK_TABLES)
) -> dict[str, str]:
    """Map each table name to its data path under `folder`."""
    return {name: table_path(folder, name) for name in names}


def list_files(spark: SparkSession, *folders: str, layout: str = "") -> DataFrame:
    """Return the `FILE_COLUMN` and `file_version` of each file currently in `folders`.

    The version hashes path, size, modification time and `layout` (how the files are read).
    """
    files_df = spark.read.load(list(folders), "binaryFile", recursiveFileLookup=True)
    metadata_columns = [
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    ]
    return files_df.select(
        _file(), xxhash64(*metadata_columns, lit(layout)).alias("file_version")
    )


def list_named_files(spark: SparkSession, name: str) -> DataFrame | None:
    """Like `list_files`, but for a Spark catalog table, covering only its current partitions.

    Returns None if the table has no files or its files alone don't determine its rows: a view, an
    unsupported format, or a table with a partition folder not named after its partition values.
    """
    table_info = describe_table(spark, name)
    if table_info.get("provider", "").lower() not in FILE_FORMATS:
        return None
    spark.catalog.refreshTable(name)
    folders = sorted(
        {unquote(dirname(file)) for file in spark.table(name).inputFiles()}
    )
    if partition_depth := len(table_info.get("partition_columns", ())):
        partitions = {
            row.partition for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        if (
            not {"/".join(folder.split("/")[-partition_depth:]) for folder in folders}
            <= partitions
        ):
            return None
    escaped_paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", folder) for folder in folders]
    layout = json.dumps(
        [table_info["columns"], table_info.get("storage_properties")], sort_keys=True
    )
    return list_files(spark, *escaped_paths, layout=layout) if escaped_paths else None


def materialize_file_listings(listings: Mapping[str, DataFrame]) -> DataFrame:
    """Union one or more file listings into a scratch table, tagging each with its `table_name`.

    Reading a listing takes as many tasks as scanning its table, so each is read only once.
    """
    tagged_dfs = (
        files_df.withColumn("table_name", lit(table))
        for table, files_df in listings.items()
    )
    return materialize(
        reduce(lambda acc, df: acc.union(df), tagged_dfs).hint("rebalance"), "files"
    )


def compute_table_versions(
    files_df: DataFrame, tables: Iterable[str]
) -> dict[str, str]:
    """Return a digest of the file versions in `files_df` for each of `tables`."""
    digests = dict(
        files_df.groupBy("table_name").agg(bit_xor("file_version")).collect()
    )
    return {table: str(digests.get(table)) for table in tables}


def _file() -> Column:
    return xxhash64("_metadata.file_path").alias(FILE_COLUMN)


def _register_by_file_view(df: DataFrame, name: str) -> None:
    df.select("*", _file()).createOrReplaceTempView(by_file_view(name))
