"""Built-in aggregate and row-level data quality checks that read the monitored tables directly."""

from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from amberline.functions.grades import Thresholds
from amberline.operators import accounts, integrity, postings, profiling
from amberline.operators.relational import union_by_name
from amberline.plans import quarantine
from amberline.queries.defaults import FIRST_BUSINESS_DATE, RUN_DATE
from amberline.session import run_concurrently
from amberline.sources.monitored import ACCOUNTS, BANK_TABLES, LEDGER_ENTRIES, POSTINGS
from amberline.sources.store import Store

# Amber and Red thresholds for each type of issue, in percent.
MISSING_VALUE_THRESHOLDS = Thresholds(amber=5, red=10)
LATE_ROW_THRESHOLDS = Thresholds(amber=5, red=10)
UNMATCHED_ROW_THRESHOLDS = Thresholds(amber=1, red=5)
VOLUME_CHANGE_THRESHOLDS = Thresholds(amber=25, red=50)
DRIFT_THRESHOLDS = Thresholds(amber=5, red=10)

UNIQUE_KEYS = {
    "postings": "posting_id",
    "ledger_entries": "posting_id",
    "accounts": "account_id",
}

# Maps each parent key to the foreign key columns that reference it.
FOREIGN_KEYS = {
    "accounts.account_id": (
        "postings.account_id",
        "ledger_entries.account_id",
        "accounts.parent_account_id",
    ),
    "postings.posting_id": ("ledger_entries.posting_id",),
    "branches.branch_id": ("accounts.branch_id",),
}


def _check_each_table(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str],
    check: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    """Run `check` on each named table and union the results, with a leading `table_name` column."""

    def check_table(name: str) -> DataFrame:
        results = check(name, BANK_TABLES[name].read(spark, data_dir))
        return results.select(lit(name).alias("table_name"), "*")

    return union_by_name(
        *run_concurrently(spark, [partial(check_table, name) for name in names])
    )


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every column of every monitored table by its percentage of missing values."""
    return _check_each_table(
        spark,
        data_dir,
        BANK_TABLES,
        lambda _, df: profiling.check_completeness(df, MISSING_VALUE_THRESHOLDS),
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each monitored column's cardinality to identify keys and categorical columns."""
    return _check_each_table(
        spark, data_dir, BANK_TABLES, lambda _, df: profiling.estimate_cardinality(df)
    )


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys, distinguishing exact duplicates from conflicting versions."""

    def check_uniqueness(name: str, df: DataFrame) -> DataFrame:
        # Each ledger entry gets its own ID and timestamp, so ignore those when comparing versions.
        return integrity.find_duplicate_keys(
            df.drop("entry_id", "booked_at"), UNIQUE_KEYS[name]
        )

    return _check_each_table(spark, data_dir, UNIQUE_KEYS, check_uniqueness)


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every foreign key between the monitored tables by its percentage of orphan rows."""

    def read_column(qualified_name: str) -> DataFrame:
        table, column = qualified_name.split(".")
        return BANK_TABLES[table].read(spark, data_dir).select(column)

    results = [
        integrity.check_referential_integrity(
            read_column(parent_key),
            {name: read_column(name) for name in foreign_keys},
            UNMATCHED_ROW_THRESHOLDS,
        )
        for parent_key, foreign_keys in FOREIGN_KEYS.items()
    ]
    return union_by_name(*results)


def dominant_values(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.015
) -> DataFrame:
    """Find frequent values in postings columns, such as default values and hot keys."""
    columns = ["account_id", "currency", "channel", "memo"]
    frequent_values = profiling.find_frequent_values(
        POSTINGS.read(spark, data_dir), columns, min_share
    )
    return frequent_values.selectExpr(
        "column_name", "column_value", "value_rows AS approx_rows"
    )


def sampled_percent_check(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Estimate null rates from a random sample of postings, for a quick preliminary grade."""
    sample = profiling.sample_parquet_rows(
        POSTINGS.read(spark, data_dir), fraction, seed
    )
    columns = ["account_id", "amount", "currency", "memo"]
    return profiling.check_null_rates(sample, columns, MISSING_VALUE_THRESHOLDS)


def quarantine_invalid_postings(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Store valid and quarantined postings separately; return the quarantined rows with reasons."""
    screened = quarantine.screen_postings(Store(spark, data_dir, state_dir))
    quarantined = screened.filter("verdict = 'quarantined'")
    return quarantined.select(
        "posting_id", "account_id", "amount", "currency", "reasons"
    )


def load_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each day's postings by the percentage that arrived more than a day late."""
    return postings.check_timeliness(
        POSTINGS.read(spark, data_dir), LATE_ROW_THRESHOLDS
    )


def daily_volume_variance(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: date = FIRST_BUSINESS_DATE,
    last_date: date = RUN_DATE,
    window_days: int = 7,
) -> DataFrame:
    """Grade each channel's daily row count to detect partial, duplicate and missing loads."""
    postings_df = POSTINGS.read(spark, data_dir)
    return postings.check_volume_variance(
        postings_df, first_date, last_date, window_days, VOLUME_CHANGE_THRESHOLDS
    )


def distribution_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade the daily distribution drift of channels, currencies and amount magnitudes."""
    dimensions = {
        "channel": col("channel"),
        "currency": col("currency"),
        "amount": profiling.magnitude_bucket(col("amount")),
    }
    return profiling.check_drift(
        POSTINGS.read(spark, data_dir), "business_date", dimensions, DRIFT_THRESHOLDS
    )


def source_target_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare postings with ledger entries by key and list the mismatches."""
    return integrity.find_row_differences(
        POSTINGS.read(spark, data_dir),
        LEDGER_ENTRIES.read(spark, data_dir),
        key="posting_id",
        compared=["account_id", "business_date", "amount", "currency"],
        loaded_at="loaded_at",
    )


def source_target_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile postings and ledger row counts and amounts by business date and currency."""
    return integrity.control_totals(
        POSTINGS.read(spark, data_dir),
        LEDGER_ENTRIES.read(spark, data_dir),
        keys=["business_date", "currency"],
        amount="amount",
        thresholds=UNMATCHED_ROW_THRESHOLDS,
    )


def balance_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the accounts whose opening balance plus postings differs from their closing balance."""
    return postings.find_balance_mismatches(
        ACCOUNTS.read(spark, data_dir), POSTINGS.read(spark, data_dir)
    )


def account_hierarchy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every account rolls up to a root account, without cycles or missing parents."""
    return accounts.hierarchy_outcomes(ACCOUNTS.read(spark, data_dir))


def duplicate_holder_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that likely have the same holder, linked transitively by shared identifiers."""
    return accounts.holder_groups(ACCOUNTS.read(spark, data_dir))
