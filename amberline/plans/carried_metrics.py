"""Incremental metric computation that caches state across runs so rules scan only changed files."""

import re
from collections import ChainMap, defaultdict
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from amberline.operators import file_partials, metrics
from amberline.operators.aggregates import parse_aggregate, resolve_table_names
from amberline.operators.file_partials import AggregatePart, AggregateTotal
from amberline.operators.metrics import NULL_VALUE, OK, SQL_ERROR, Metric
from amberline.operators.relational import union_by_name
from amberline.session import run_concurrently
from amberline.sources.monitored import (
    FILE_FORMATS,
    materialize_file_listings,
    list_files,
    list_named_files,
    compute_table_versions,
)
from amberline.sources.schemas import FILE_PARTIALS, RULE_METRICS
from amberline.sources.store import Draft

_PartsByQuery = Mapping[str, Sequence[AggregatePart]]


class IncrementalMetrics:
    """Compute metrics from the state cached in `draft`, and update that state for later runs.

    `folders` maps monitored tables to their directories, and `names` maps other monitored tables to
    their Spark catalog names. Create the instance before opening those tables, so that the next run
    treats any file that arrives in between as new.
    """

    def __init__(
        self,
        draft: Draft,
        folders: Mapping[str, str],
        names: Mapping[str, str] | None = None,
    ) -> None:
        spark = draft.spark
        tasks = {t: partial(list_files, spark, folder) for t, folder in folders.items()}
        tasks |= {
            t: partial(list_named_files, spark, name)
            for t, name in (names or {}).items()
        }
        listings = dict(
            zip(map(str.lower, tasks), run_concurrently(spark, tasks.values()))
        )
        files_by_table = {
            table: files for table, files in listings.items() if files is not None
        }
        self._draft = draft
        self._files = (
            materialize_file_listings(files_by_table) if files_by_table else None
        )
        self._versions = (
            compute_table_versions(self._files, files_by_table)
            if files_by_table
            else {}
        )
        self._other_sources = (
            FILE_FORMATS
            | _catalog_name_prefixes(spark)
            | (listings.keys() - files_by_table)
        )

    def run(
        self, monitored: SparkSession, queries: Sequence[str], run_dates: Sequence[date]
    ) -> list[Metric]:
        """Return the same metrics as `metrics.run_texts` for a single run date.

        Single-table counts, exact sums, minima and maxima, and arithmetic on them, scan only
        unprocessed files. Any other query reuses its cached result within a day while the files of
        the tables it references are unchanged, unless it may also read other sources.
        """
        [run_date] = run_dates
        resolved = resolve_table_names(monitored, queries)
        parts_by_table = defaultdict(dict)
        table_by_sql = {
            sql: (file_partials.get_incremental_table(sql) or "").lower()
            for sql in resolved.values()
        }
        candidates = [
            sql for sql, table in table_by_sql.items() if table in self._versions
        ]
        analysis_tasks = [
            partial(file_partials.parts_of, monitored, sql, run_date)
            for sql in candidates
        ]
        for sql, parts in zip(candidates, run_concurrently(monitored, analysis_tasks)):
            if parts:
                parts_by_table[table_by_sql[sql]][sql] = parts
        non_incremental = [
            query
            for query, sql in resolved.items()
            if sql not in parts_by_table.get(table_by_sql[sql], ())
        ]
        tasks = [
            partial(self._merge_files, parts_by_table),
            partial(self._reuse_or_run, non_incremental),
        ]
        merged_metrics, other_metrics = run_concurrently(
            monitored, [partial(task, monitored, run_date) for task in tasks]
        )
        metric_by_sql = {metric.sql: metric for metric in merged_metrics}
        return other_metrics + [
            metric_by_sql[sql]._replace(sql=q)
            for q, sql in resolved.items()
            if sql in metric_by_sql
        ]

    def _merge_files(
        self,
        parts_by_table: Mapping[str, _PartsByQuery],
        monitored: SparkSession,
        run_date: date,
    ) -> list[Metric]:
        if not parts_by_table:
            return []
        start = metrics.utc_now()
        totals = self._totals(parts_by_table, monitored)
        end = metrics.utc_now()
        results = []
        final_queries = {}
        for sql, parts in ChainMap(*parts_by_table.values()).items():
            if not totals.keys() >= set(parts):
                # Run the original query so it fails with the same message as a non-incremental run.
                final_queries[sql] = sql
            elif parse_aggregate(sql).is_one_call:
                value = totals[parts[0]].value
                outcome = NULL_VALUE if value is None else OK
                results.append(Metric(sql, run_date, start, end, outcome, value))
            else:
                final_queries[sql] = file_partials.build_final_query(sql, parts, totals)
        if final_queries:
            final_metrics = metrics.run_texts(
                monitored, list(final_queries.values()), [run_date]
            )
            metric_by_query = {
                metric.sql: metric._replace(start=start) for metric in final_metrics
            }
            results += [
                metric_by_query[query]._replace(sql=sql)
                for sql, query in final_queries.items()
            ]
        return results

    def _totals(
        self, parts_by_table: Mapping[str, _PartsByQuery], monitored: SparkSession
    ) -> dict[AggregatePart, AggregateTotal]:
        """Store partial aggregates for new files and return each part's total, where available."""
        existing_partials = self._draft.read(FILE_PARTIALS)
        distinct_parts = {
            table: set().union(*by_query.values())
            for table, by_query in parts_by_table.items()
        }
        part_queries = {
            table: {part.text for part in parts}
            for table, parts in distinct_parts.items()
        }
        is_due = col("table_name").isin(list(parts_by_table))
        updated_partials, failed_queries = file_partials.update_partials(
            monitored, part_queries, self._files, existing_partials.filter(is_due)
        )
        stored_partials = self._draft.replace(
            FILE_PARTIALS,
            union_by_name(existing_partials.filter(~is_due), updated_partials),
        )
        valid_parts = {
            part
            for parts in distinct_parts.values()
            for part in parts
            if part.text not in failed_queries
        }
        return file_partials.merge_partials(stored_partials, valid_parts)

    def _reuse_or_run(
        self, queries: Sequence[str], monitored: SparkSession, run_date: date
    ) -> list[Metric]:
        """Run uncached queries. Cache hits get the current time and zero duration; errors are rerun."""
        if not queries:
            return []
        is_reusable = (col("run_date") == run_date) & (col("outcome") != SQL_ERROR)
        cached_df = (
            self._draft.read(RULE_METRICS)
            .filter(is_reusable)
            .dropna(subset="input_version")
        )
        cached_metrics = (Metric(**row) for row in cached_df.toArrow().to_pylist())
        cache_hits = {
            m.sql: m for m in cached_metrics if m.input_version == self._version(m.sql)
        }
        computed = metrics.run_texts(
            monitored, [q for q in queries if q not in cache_hits], [run_date]
        )
        computed = [
            metric._replace(input_version=self._version(metric.sql))
            for metric in computed
        ]
        metrics_df = metrics.metrics_to_dataframe(
            self._draft.spark, [*cache_hits.values(), *computed]
        )
        self._draft.replace(RULE_METRICS, metrics_df.coalesce(1))
        now = metrics.utc_now()
        return computed + [
            cache_hits[q]._replace(start=now, end=now)
            for q in queries
            if q in cache_hits
        ]

    def _version(self, sql: str) -> str | None:
        tokens = set(re.findall(r"\w+", sql.lower()))
        table_versions = [
            version
            for table, version in sorted(self._versions.items())
            if table in tokens
        ]
        is_uncacheable = file_partials.is_volatile(sql) or tokens & self._other_sources
        return (
            " ".join(table_versions) if table_versions and not is_uncacheable else None
        )


def _catalog_name_prefixes(spark: SparkSession) -> set[str]:
    """Return the identifiers that can start a table name in Spark's catalogs."""
    names = [
        row.tableName
        for row in spark.sql("SHOW TABLES").collect()
        if not row.isTemporary
    ]
    for object_type in ("CATALOGS", "DATABASES"):
        names += [name for (name,) in spark.sql(f"SHOW {object_type}").collect()]
    return {name.lower() for name in names}
