"""Compute count, sum, min and max incrementally from cached per-file partial aggregates.

A table-level aggregate is merged from the partials of the table's files. A cached partial stays
valid while its file's path, size and modification time are unchanged. Each file is therefore
counted once however often it is seen, replaced files are rescanned, and deleted files are dropped.
Partials are stored as strings to preserve the full precision of any numeric type.

Arithmetic on these aggregates, such as a ratio or a range, is evaluated from the totals of its
parts (the individual aggregate calls). A part shared by several rules is computed and stored once.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from functools import partial
from itertools import batched, chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    explode,
    lit,
    map_from_arrays,
    try_sum,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, LongType, NumericType

from amberline.functions.text import constant_map
from amberline.operators import metrics
from amberline.operators.aggregates import (
    MAX_AGGREGATES_PER_SCAN,
    parse_aggregate,
    uses_run_date,
    build_query,
)
from amberline.operators.relational import union_by_name
from amberline.session import run_concurrently
from amberline.sources.monitored import FILE_COLUMN, by_file_view
from amberline.sources.scratch import materialize

# Functions whose result can change even when the data does not.
_VOLATILE = re.compile(
    r"\b(?:current_\w+|curdate|now|localtimestamp|unix_timestamp|rand\w*|uniform|uuid|shuffle"
    r"|tablesample|monotonically_increasing_id|spark_partition_id|today|yesterday|tomorrow)\b",
    re.IGNORECASE,
)
# SQL that depends on other rows: subqueries (with or without the SELECT keyword) and DISTINCT.
_CROSS_ROW_SQL = re.compile(
    r"\bselect\b|\(\s*(?:table|from|with)\b|\bdistinct\b(?!\s+from\b)", re.IGNORECASE
)
# Star expansion, which would also pick up the file identifier column.
_STAR_EXPANSION = re.compile(r"(?:(?<!\bcount)\(|,)\s*(?:[\w`]+\.)?\*", re.IGNORECASE)
_COUNT_FUNCTIONS = ("count", "count_if")
_MERGE_FUNCTIONS = {
    **dict.fromkeys(_COUNT_FUNCTIONS, try_sum),
    "sum": try_sum,
    "min": F.min,
    "max": F.max,
}
_FILE_KEY = ["table_name", "file_version"]


class AggregatePart(NamedTuple):
    """The standalone query, function name and SQL result type of one aggregate call."""

    text: str
    function: str
    kind: str


class AggregateTotal(NamedTuple):
    """The merged result of a part, as a float metric and as a full-precision string."""

    value: float | None = None
    digits: str | None = None


def is_volatile(text: str) -> bool:
    """Return whether the query may be time-dependent or nondeterministic."""
    return bool(_VOLATILE.search(text))


def get_incremental_table(text: str) -> str | None:
    """Return the query's table if its aggregates appear incrementally computable, else None."""
    aggregate = parse_aggregate(text)
    functions = {call.function for call in aggregate.calls} if aggregate else set()
    if not functions or not functions <= _MERGE_FUNCTIONS.keys():
        return None
    varies_by_run = uses_run_date(text) or is_volatile(text)
    has_unsupported_sql = _CROSS_ROW_SQL.search(
        aggregate.column
    ) or _STAR_EXPANSION.search(aggregate.column)
    return None if varies_by_run or has_unsupported_sql else aggregate.table.strip("`")


def parts_of(monitored: SparkSession, text: str, run_date: date) -> list[AggregatePart]:
    """Split a query accepted by `get_incremental_table` into its aggregate parts.

    Returns an empty list if the query is invalid or any part can't be merged exactly.
    Floating-point sums are excluded because they depend on summation order.
    """
    if metrics.validate_query(monitored, text, run_date):
        return []
    table = get_incremental_table(text).lower()
    parts = []
    for function, call in parse_aggregate(text).calls:
        query = build_query(call, table)
        data_type = LongType()
        if function not in _COUNT_FUNCTIONS:
            if metrics.validate_query(monitored, query, run_date):
                return []
            data_type = monitored.sql(query).schema[0].dataType
        if not isinstance(data_type, NumericType) or (function, data_type) == (
            "sum",
            DoubleType(),
        ):
            return []
        parts.append(AggregatePart(query, function, data_type.simpleString()))
    return parts


def update_partials(
    monitored: SparkSession,
    texts: Mapping[str, set[str]],
    files: DataFrame,
    cached_partials: DataFrame,
) -> tuple[DataFrame, set[str]]:
    """Refresh `cached_partials` against the `files` listing for each table's part queries, `texts`.

    Partials are rows of `table_name`, `sql`, `file_version` and `value`. Returns all valid partials
    (including those of other queries) and the queries that failed, whose partials are incomplete.
    """
    spark = files.sparkSession
    all_queries = list(chain.from_iterable(texts.values()))
    queries_df = spark.createDataFrame(
        pa.table({"sql": pa.array(all_queries, pa.string())})
    )
    valid_partials = cached_partials.join(files, _FILE_KEY, "left_semi")
    reusable_partials = valid_partials.join(queries_df, "sql", "left_semi")
    cached_queries = {
        text for (text,) in reusable_partials.select("sql").distinct().collect()
    }
    cached_counts = {
        table: len(queries & cached_queries) for table, queries in texts.items()
    }
    new_files = (
        _find_unmeasured_files(
            files, cached_partials.join(queries_df, "sql", "left_semi"), cached_counts
        )
        if cached_queries
        else {}
    )
    scans = []
    for table, queries in texts.items():
        scans += [
            (table, batch, "true")
            for batch in batched(
                sorted(queries - cached_queries), MAX_AGGREGATES_PER_SCAN
            )
        ]
        if table in new_files:
            file_filter = f"{FILE_COLUMN} IN ({', '.join(f'{file_id}L' for file_id in new_files[table])})"
            scans += [
                (table, batch, file_filter)
                for batch in batched(
                    sorted(queries & cached_queries), MAX_AGGREGATES_PER_SCAN
                )
            ]
    jobs = [partial(_compute_partials, monitored, *scan) for scan in scans]
    partials_by_batch = dict(chain.from_iterable(run_concurrently(spark, jobs)))
    failed_queries = {
        text
        for batch, partials in partials_by_batch.items()
        if partials is None
        for text in batch
    }
    if new_partials := [
        partials for partials in partials_by_batch.values() if partials is not None
    ]:
        versioned = files.join(
            union_by_name(*new_partials), ["table_name", FILE_COLUMN]
        )
        valid_partials = union_by_name(
            valid_partials, versioned.select(valid_partials.columns)
        )
    return valid_partials.dropDuplicates(["sql", "file_version"]), failed_queries


def merge_partials(
    partials: DataFrame, parts: Collection[AggregatePart]
) -> dict[AggregatePart, AggregateTotal]:
    """Merge partials into one total per part, omitting totals that overflow or are not finite."""
    parts_by_query = {part.text: part for part in parts}
    merge_groups = defaultdict(list)
    for part in parts:
        merge_groups[_MERGE_FUNCTIONS[part.function], part.kind].append(part.text)
    merged_dfs = [
        _totals(partials.filter(col("sql").isin(queries)), *spec)
        for spec, queries in merge_groups.items()
    ]
    totals = {
        part: (
            AggregateTotal(0.0, "0")
            if part.function in _COUNT_FUNCTIONS
            else AggregateTotal()
        )
        for part in parts
    }
    for text, value, exact_value in (
        union_by_name(*merged_dfs).collect() if merged_dfs else ()
    ):
        if value is not None and math.isfinite(value):
            totals[parts_by_query[text]] = AggregateTotal(value, exact_value)
        else:
            del totals[parts_by_query[text]]
    return totals


def build_final_query(
    text: str,
    parts: Sequence[AggregatePart],
    totals: Mapping[AggregatePart, AggregateTotal],
) -> str:
    """Build a query that evaluates `text` from the totals of its `parts`, without a table scan."""

    def to_sql_literal(part: AggregatePart) -> str:
        exact_value = totals[part].digits
        return f"CAST({'NULL' if exact_value is None else repr(exact_value)} AS {part.kind})"

    return f"SELECT {parse_aggregate(text).with_calls(map(to_sql_literal, parts))}"


def _totals(
    partials: DataFrame, merge_fn: Callable[[Column], Column], data_type: str
) -> DataFrame:
    """Merge each query's non-null partials. The total is null if it does not fit `data_type`."""
    value = col("value").try_cast(data_type)
    total = when(bool_and(value.isNotNull()), merge_fn(value).try_cast(data_type))
    by_query = partials.dropna(subset="value").groupBy("sql")
    return by_query.agg(
        total.cast("double").alias("total"), total.cast("string").alias("digits")
    )


def _find_unmeasured_files(
    files: DataFrame, partials: DataFrame, query_counts: Mapping[str, int]
) -> dict[str, list[int]]:
    """Return, per table, the ids of the files to scan because they lack at least one partial."""
    expected_count = constant_map(query_counts, "bigint")[col("table_name")]
    partial_counts = files.join(partials.groupBy(_FILE_KEY).count(), _FILE_KEY, "left")
    pending_files = partial_counts.filter(zeroifnull("count") != expected_count).select(
        "table_name", FILE_COLUMN
    )
    file_ids_by_table = defaultdict(list)
    for table, file_id in pending_files.collect():
        file_ids_by_table[table].append(file_id)
    return file_ids_by_table


def _compute_partials(
    monitored: SparkSession, table: str, texts: Sequence[str], of_files: str
) -> list[tuple[Sequence[str], DataFrame | None]]:
    """Compute partials in one scan pruned by `of_files`; split and retry `texts` on failure."""
    columns = ", ".join(
        f"CAST({parse_aggregate(text).column} AS string)" for text in texts
    )
    try:
        by_file = monitored.sql(
            f"SELECT {FILE_COLUMN}, array({columns}) AS partials"
            f" FROM {by_file_view(table)} AS {table} WHERE {of_files} GROUP BY {FILE_COLUMN}"
        )
        entries = explode(map_from_arrays(lit(list(texts)), "partials")).alias(
            "sql", "value"
        )
        partials = materialize(by_file.select(FILE_COLUMN, entries), "file-partials")
        return [(texts, partials.withColumn("table_name", lit(table)))]
    except Exception as error:
        if metrics.was_cancelled(monitored, error):
            raise
        if len(texts) == 1:
            return [(texts, None)]
        batches = metrics.split_failed_batch(texts, error)
    return [
        result
        for batch in batches
        for result in _compute_partials(monitored, table, batch, of_files)
    ]
