"""Data quality checks for postings: row validity, timeliness, daily volume and balances."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    datediff,
    explode,
    isnull,
    lit,
    map_from_entries,
    nullif,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from amberline.functions.grades import GREEN, Thresholds
from amberline.functions.numbers import percent, percent_change, round2
from amberline.functions.times import (
    MICROS_PER_DAY,
    micros_between,
    utc_date,
    whole_seconds,
)
from amberline.operators.integrity import MONEY_TYPE
from amberline.operators.relational import lookup, with_match_flag, one, sum_by_key
from amberline.sources.scratch import materialize

CURRENCIES = ("USD", "EUR", "GBP", "CAD", "JPY")


def with_violation_reasons(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add `reasons`, a comma-separated list of violated row-level rules (null for valid postings).

    Unknown accounts are identified first, using only the ID columns. There are normally few of
    them, so Spark can broadcast them and avoid shuffling the wide posting rows.
    """
    account_ids = sum_by_key(
        ["account_id"],
        postings.select("account_id"),
        accounts.select("account_id", one("known")),
    )
    unknown_ids = materialize(
        account_ids.filter("known = 0").select("account_id"), "unknown-accounts"
    )
    violations = {
        "no_account": isnull("account_id"),
        "unknown_account": col("is_unknown"),
        "no_date": isnull("business_date"),
        "no_amount": isnull("amount") | (col("amount") == 0),
        "bad_currency": isnull("currency") | ~col("currency").isin(*CURRENCIES),
    }
    reasons = concat_ws(
        ",", *(when(condition, name) for name, condition in violations.items())
    )
    flagged = with_match_flag(postings, unknown_ids, "is_unknown", salted=True)
    return flagged.select(*postings.columns, nullif(reasons, lit("")).alias("reasons"))


def check_timeliness(postings: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Grade each day by the percentage of postings first loaded over 24 hours after posting."""
    delay = col("delay")
    return (
        postings.groupBy("posting_id", "posted_at")
        .agg(F.min(micros_between("posted_at", "loaded_at")).alias("delay"))
        .groupBy(utc_date("posted_at").alias("posted_date"))
        .agg(
            count("*").alias("posting_count"),
            count_if(delay > MICROS_PER_DAY).alias("late_postings"),
            whole_seconds(F.max(delay)).alias("max_delay_seconds"),
        )
        .withColumns(thresholds.verdict(percent("late_postings", "posting_count")))
    )


def check_volume_variance(
    postings: DataFrame,
    first_date: date,
    last_date: date,
    window_days: int,
    thresholds: Thresholds,
) -> DataFrame:
    """Grade each channel's daily row count in a date range against its trailing average.

    Days without rows count as 0, which exposes missing loads. The first `window_days` days are a
    warm-up period and are graded Green.
    """
    date_col = col("business_date")
    # Rows outside the date range are not counted, but their channel still appears in the output.
    date_in_range = when(date_col.between(first_date, last_date), date_col).alias(
        "business_date"
    )
    map_entry = when(date_col.isNotNull(), struct(date_col, "count"))
    counts_by_date = map_from_entries(collect_list(map_entry))
    date_spine = sequence(lit(first_date), lit(last_date))
    daily_counts = (
        postings.groupBy("channel", date_in_range)
        .count()
        .groupBy("channel")
        .agg(counts_by_date.alias("counts"))
        .withColumn("business_date", explode(date_spine))
        .select(
            "channel",
            date_col,
            zeroifnull(try_element_at("counts", date_col)).alias("row_count"),
        )
    )
    trailing_window = (
        Window.partitionBy("channel").orderBy(date_col).rowsBetween(-window_days, -1)
    )
    has_baseline = datediff(date_col, lit(first_date)) >= window_days
    return (
        daily_counts.withColumn(
            "baseline",
            when(has_baseline, round2(avg("row_count").over(trailing_window))),
        )
        .withColumns(
            thresholds.verdict(percent_change(col("row_count"), col("baseline")))
        )
        .withColumn(
            "result_rag", when(has_baseline, col("result_rag")).otherwise(GREEN)
        )
    )


def find_balance_mismatches(accounts: DataFrame, postings: DataFrame) -> DataFrame:
    """Return accounts whose opening balance plus postings differs from their closing balance.

    Postings are deduplicated by ID, keeping the most recently loaded record.
    """
    movements = (
        postings.groupBy("posting_id")
        .agg(F.max(struct("loaded_at", "amount", "account_id")).alias("newest"))
        .groupBy(col("newest.account_id").alias("account_id"))
        .agg(F.sum("newest.amount").alias("moved"))
    )
    balance_columns = ["account_id", "opening_balance", "closing_balance"]
    balances = accounts.select(balance_columns).dropna().distinct()
    movement = zeroifnull("moved")
    difference = col("closing_balance") - col("opening_balance") - movement
    return (
        lookup(balances, movements, ["account_id"], "left")
        .withColumns(
            {"movement": movement.cast(MONEY_TYPE), "gap": difference.cast(MONEY_TYPE)}
        )
        .drop("moved")
        .filter("gap <> 0")
    )
