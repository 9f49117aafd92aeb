"""Scheduled runs on tables that are accessed only by name through the Spark catalog."""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from amberline.functions.numbers import sum_or_zero
from amberline.operators import catalog
from amberline.operators.relational import union_by_name
from amberline.plans.quality_run import RunOptions, scheduled_run
from amberline.sources.monitored import named_session
from amberline.sources.named import NamedStore
from amberline.sources.schemas import (
    HISTORIES,
    REFRESH_METADATA,
    RULES,
    TABLE_EXECUTIONS,
    TABLE_NAME,
)

INTERNAL_TABLES = tuple(
    table.name for table in (RULES, REFRESH_METADATA, TABLE_EXECUTIONS, *HISTORIES)
)


def qualify_table_names(
    database: str, tables: Iterable[str] = INTERNAL_TABLES
) -> dict[str, str]:
    """Map each of `tables` to its qualified name in `database`."""
    return {table: f"{database}.{table}" for table in tables}


def run_on_named_tables(
    spark: SparkSession,
    names: Mapping[str, str],
    monitored_names: Mapping[str, str],
    state_dir: str,
    run_date: date,
    time_limit: float | None = None,
) -> DataFrame:
    """Execute a scheduled run on the current contents of catalog tables, and return its summary.

    `names` maps each of `INTERNAL_TABLES` to its catalog name, and `monitored_names` does the same
    for the tables that rule SQL reads. After the run, the catalog tables expose the normalized
    rules, processed flags and full histories; see `NamedStore`. Their files are in `state_dir`.
    """
    store = NamedStore(spark, names, state_dir).open()
    store.rewrite(RULES, catalog.normalize)
    open_monitored = partial(named_session, spark, monitored_names)
    options = RunOptions(time_limit=time_limit, names=monitored_names)
    return scheduled_run(store, open_monitored, run_date, options)


def count_published_rows(spark: SparkSession, names: Mapping[str, str]) -> DataFrame:
    """Count the rows visible through the catalog `names`, per history table and monitored table.

    Results and statuses that don't match exactly one rule catalog row are counted under null names.
    """
    rules = catalog.normalize(spark.table(names[RULES.name]))
    rule_tables = catalog.filter_unique_rules(rules.select("rule_id", *TABLE_NAME))
    count_dfs = []
    for history in HISTORIES:
        is_latest = col(history.latest_flag) == "Y"
        has_rule_id = "rule_id" in history.types
        grouped = spark.table(names[history.name]).groupBy(
            ["rule_id"] if has_rule_id else TABLE_NAME
        )
        counts = grouped.agg(
            lit(history.name).alias("history_table"),
            count("*").alias("total_rows"),
            count_if(is_latest).alias("latest_rows"),
            F.max(when(is_latest, col("snapshot_date"))).alias("latest_date"),
        )
        count_dfs.append(
            counts.join(rule_tables, "rule_id", "left") if has_rule_id else counts
        )
    sum_exprs = [
        sum_or_zero(column).alias(column) for column in ("total_rows", "latest_rows")
    ]
    grouped_by_table = union_by_name(*count_dfs).groupBy("history_table", *TABLE_NAME)
    return grouped_by_table.agg(*sum_exprs, F.max("latest_date").alias("latest_date"))
