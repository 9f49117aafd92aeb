"""Suggest new catalog rules based on the monitored data and existing rules.

Each table is profiled to generate candidate rules for completeness, uniqueness, referential
integrity, allowed values and value ranges. Each candidate's SQL is then run like any other rule's.
Candidates that most rows pass and that no active rule covers are proposed with the thresholds of
similar rules, raised where needed so that today's data is Green.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    greatest,
    isnull,
    lit,
    percentile_approx,
    regexp_extract,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import FractionalType, IntegralType, StringType, StructField

from amberline.functions.numbers import next_integer, percent
from amberline.functions.text import ascii_lower, strip
from amberline.operators import catalog, metrics, profiling
from amberline.operators.profiling import quoted
from amberline.operators.relational import lookup, union_by_name
from amberline.session import run_concurrently
from amberline.sources.schemas import RULES
from amberline.sources.scratch import materialize

_MIN_KEY_DISTINCTNESS = 0.9
_MIN_ROWS_PER_CODE = 10
_MIN_CODE_SHARE = 0.01
# A string column is categorical if its frequent values cover this share, regardless of cardinality.
_MIN_CODE_COVERAGE = 0.5
# Range checks extend the p1-p99 interval on each side by this multiple of its width.
_RANGE_MARGIN = 3
_MAX_FAULTY_PERCENT = 20
_MIN_PEER_RULES = 3
_THRESHOLD_HEADROOM = 1.5


class _ColumnProfile(NamedTuple):
    """A column's estimated statistics, plus its frequent values if it appears categorical."""

    field: StructField
    filled: int
    distinct: int
    central_range: Sequence[float] = ()
    codes: Sequence[str] = ()

    @property
    def is_key(self) -> bool:
        is_integer = isinstance(self.field.dataType, IntegralType)
        return is_integer and self.distinct > _MIN_KEY_DISTINCTNESS * self.filled


class _CandidateRule(NamedTuple):
    data_table: str
    data_column: str
    dq_dimension: str
    rule_description: str
    numerator_sql: str
    denominator_sql: str


def suggest_rules(
    rules: DataFrame,
    monitored_spark: SparkSession,
    tables: Sequence[str],
    run_date: date,
) -> DataFrame:
    """Return catalog rows with status 'Proposed' for the given `tables` in `monitored_spark`.

    Three extra columns support each proposal: today's `observed_result`, the number of `peer_rules`
    the thresholds were derived from, and the `threshold_basis` used to match those rules.
    Candidates that can't be measured or have too many violations are returned as 'Rejected', with
    a `rejection_reason`.
    """
    profiles = run_concurrently(
        monitored_spark,
        [partial(_profile_columns, monitored_spark.table(t)) for t in tables],
    )
    candidate_rows = [
        candidate._asdict()
        for candidate in _generate_candidates(dict(zip(tables, profiles)))
    ]
    schema = pa.schema(dict.fromkeys(_CandidateRule._fields, pa.string()))
    candidates = rules.sparkSession.createDataFrame(
        pa.Table.from_pylist(candidate_rows, schema)
    )
    candidates = candidates.withColumn("dimension", ascii_lower("dq_dimension"))
    existing = _existing_rules(rules, tables)
    join_keys = ["data_table", "data_column", "dimension"]
    new_candidates = candidates.join(
        existing.select(join_keys).distinct(), join_keys, "left_anti"
    )
    measured = (
        metrics.with_metrics(
            new_candidates, metrics.measure(new_candidates, monitored_spark, run_date)
        )
        .withColumn("observed_result", percent("numerator.value", "denominator.value"))
        .withColumn("rejection_reason", _rejection_reason())
    )
    proposals = _with_thresholds(measured, existing).withColumns(
        {
            "rule_id": concat_ws("-", lit("proposed"), *join_keys),
            "status": when(isnull("rejection_reason"), "Proposed").otherwise(
                "Rejected"
            ),
            "rule_behavior": lit(catalog.STANDARD),
            "threshold_type": lit(catalog.PERCENT),
        }
    )
    evidence_columns = [
        "observed_result",
        "peer_rules",
        "threshold_basis",
        "rejection_reason",
    ]
    return union_by_name(proposals, RULES.empty(rules.sparkSession)).select(
        *RULES.columns, *evidence_columns
    )


def _rejection_reason() -> Column:
    error_message = coalesce("numerator.message", "denominator.message")
    violation_message = f"Over {_MAX_FAULTY_PERCENT}% of the rows break it"
    return (
        when(error_message.isNotNull(), concat(lit("Its SQL failed: "), error_message))
        .when(isnull("observed_result"), "There are no rows to measure it on")
        .when(col("observed_result") > _MAX_FAULTY_PERCENT, violation_message)
    )


def _profile_columns(rows: DataFrame) -> list[_ColumnProfile]:
    counts = profiling.estimate_cardinality(rows).collect()
    profiles = {
        name: _ColumnProfile(rows.schema[name], *values) for name, *values in counts
    }
    if fractional_columns := [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, FractionalType)
    ]:
        ranges = rows.approxQuantile(
            list(map(quoted, fractional_columns)), [0.01, 0.99], 0.001
        )
        for name, central_range in zip(fractional_columns, ranges):
            profiles[name] = profiles[name]._replace(central_range=central_range)
    if string_columns := [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]:
        for name, codes in _find_code_columns(rows, string_columns).collect():
            profiles[name] = profiles[name]._replace(codes=codes)
    return list(profiles.values())


def _find_code_columns(rows: DataFrame, string_columns: Sequence[str]) -> DataFrame:
    """Return the categorical columns among `string_columns`, each with its allowed values."""
    frequent_values = profiling.find_frequent_values(
        rows, string_columns, _MIN_CODE_SHARE
    )
    # Among variants that differ only in case or padding, only the most frequent is valid.
    variants = frequent_values.groupBy(
        "column_name", "filled_rows", ascii_lower(strip("column_value"))
    )
    return (
        variants.agg(F.max(struct("value_rows", "column_value")).alias("top"))
        .groupBy("column_name", "filled_rows")
        .agg(
            collect_list("top.column_value").alias("codes"),
            F.sum("top.value_rows").alias("n"),
        )
        .filter(col("n") >= _MIN_CODE_COVERAGE * col("filled_rows"))
        .filter(col("n") >= _MIN_ROWS_PER_CODE * size("codes"))
        .select("column_name", sort_array("codes"))
    )


def _generate_candidates(
    table_profiles: Mapping[str, Sequence[_ColumnProfile]],
) -> Iterator[_CandidateRule]:
    # Assume that a key in a table's first column is its primary key.
    parent_tables = {
        first.field.name: table
        for table, (first, *_) in table_profiles.items()
        if first.is_key
    }
    for table, profiles in table_profiles.items():
        row_count_sql = f"SELECT count(*) FROM {table}"
        for profile in profiles:
            name = profile.field.name
            for dimension, description, sql in _infer_constraints(
                table, profile, parent_tables.get(name)
            ):
                yield _CandidateRule(
                    table,
                    name,
                    dimension,
                    f"{table}.{name} {description}",
                    sql,
                    row_count_sql,
                )


def _infer_constraints(
    table: str, profile: _ColumnProfile, parent_table: str | None
) -> Iterator[tuple[str, str, str]]:
    """Yield (dimension, description, violation count SQL) for each inferred column constraint."""
    column = quoted(profile.field.name)
    count_where = f"SELECT count(*) FROM {table} WHERE"
    yield "Completeness", "is filled", f"{count_where} {profiling.is_missing_sql(profile.field)}"
    if profile.is_key:
        duplicates_sql = (
            f"SELECT count({column}) - count(DISTINCT {column}) FROM {table}"
        )
        yield "Uniqueness", "has no value twice", duplicates_sql
    if parent_table and parent_table != table:
        key_counts_sql = (
            f"SELECT {column}, count({column}) AS uses FROM {table} GROUP BY ALL"
        )
        orphans_sql = f"SELECT coalesce(sum(uses), 0) FROM ({key_counts_sql}) ANTI JOIN {parent_table} USING ({column})"
        yield "Integrity", f"is found in {parent_table}", orphans_sql
    if profile.codes:
        codes = ", ".join(map(_sql_string_literal, profile.codes))
        yield "Validity", f"is one of {codes}", f"{count_where} {column} NOT IN ({codes})"
    if profile.central_range:
        low, high = profile.central_range
        margin = _RANGE_MARGIN * (high - low)
        if 0 < margin < math.inf:
            bounds = f"{low - margin:.3g} AND {high + margin:.3g}"
            out_of_range_sql = f"{count_where} {column} NOT BETWEEN {bounds}"
            yield "Plausibility", f"lies between {bounds.lower()}", out_of_range_sql


def _sql_string_literal(text: str) -> str:
    # Escape the brace to prevent Spark variable substitution in values like "${name}".
    return "'" + text.translate({ord(char): "\\" + char for char in "\\'{"}) + "'"


def _existing_rules(rules: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Return the valid, active column rules. `data_table` is the first of `tables` in their SQL."""
    table = regexp_extract("numerator_sql", rf"\b({'|'.join(tables)})\b", 1)
    valid_rules = catalog.validate(rules, catalog.is_active()).filter(
        "error_code IS NULL"
    )
    column_rules = valid_rules.filter("data_column IS NOT NULL").select(
        table.alias("data_table"),
        "data_column",
        ascii_lower("dq_dimension").alias("dimension"),
        "check_mode",
        "amber_threshold",
        "red_threshold",
    )
    return materialize(column_rules, "existing-rules")


def _with_thresholds(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Add the median thresholds of the most similar percent rules, raised to leave headroom."""
    percent_rules = existing.filter(col("check_mode") == catalog.PERCENT)
    join_keys_by_basis = {
        "same_column_and_dimension": ["data_column", "dimension"],
        "same_dimension": ["dimension"],
    }
    for basis, join_keys in join_keys_by_basis.items():
        peer_stats = struct(
            lit(basis).alias("basis"),
            count("*").alias("rules"),
            percentile_approx("amber_threshold", 0.5).alias("amber"),
            percentile_approx("red_threshold", 0.5).alias("red"),
        )
        peer_groups = percent_rules.groupBy(join_keys).agg(peer_stats.alias(basis))
        eligible_groups = peer_groups.filter(col(f"{basis}.rules") >= _MIN_PEER_RULES)
        candidates = lookup(candidates, eligible_groups, join_keys, "left")
    min_amber = next_integer(col("observed_result") * _THRESHOLD_HEADROOM)
    return candidates.withColumn("peers", coalesce(*join_keys_by_basis)).withColumns(
        {
            "amber_threshold": greatest("peers.amber", min_amber).cast("string"),
            "red_threshold": greatest("peers.red", 2 * min_amber).cast("string"),
            "peer_rules": zeroifnull("peers.rules"),
            "threshold_basis": coalesce("peers.basis", lit("observed_data")),
        }
    )
