"""A predefined rule suite for an order book, and an example of monitoring another dataset."""

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from amberline.operators import catalog, checks
from amberline.operators.catalog import COUNT, P2P, PERCENT, STANDARD
from amberline.sources.monitored import monitored_session
from amberline.sources.schemas import RULES

ORDER_TABLES = ("orders", "lineitem", "customer", "supplier")

# Line items are pre-aggregated to one row per order, or per order and ship date, before joining to
# orders, so an order with a very large number of line items does not skew the joins.
_DUPLICATE_ORDERS = "SELECT count(*) - count(DISTINCT o_orderkey) FROM orders"
_HIGH_VALUE_ORDERS = "SELECT count(*) FROM orders WHERE o_totalprice > 450000"
_ORDERS_WITHOUT_LINES = """
    SELECT count(*) FROM orders
    ANTI JOIN (SELECT DISTINCT l_orderkey FROM lineitem) ON l_orderkey = o_orderkey"""
_HIGH_DISCOUNTS = "SELECT count(*) FROM lineitem WHERE l_discount > 0.08"
_SHIPPED_EARLY = """
    SELECT coalesce(sum(line_count), 0)
    FROM (SELECT l_orderkey, l_shipdate, count(*) AS line_count FROM lineitem GROUP BY ALL)
    SEMI JOIN orders ON l_orderkey = o_orderkey AND l_shipdate < o_orderdate"""
_MISSING_SHIP_DATES = "SELECT count(*) FROM lineitem WHERE l_shipdate IS NULL"
_ORPHAN_LINES = """
    SELECT coalesce(sum(line_count), 0)
    FROM (SELECT l_orderkey, count(*) AS line_count FROM lineitem GROUP BY ALL)
    ANTI JOIN orders ON l_orderkey = o_orderkey"""
_NEGATIVE_CUSTOMER_BALANCES = "SELECT count(*) FROM customer WHERE c_acctbal < 0"
_NEGATIVE_SUPPLIER_BALANCES = "SELECT count(*) FROM supplier WHERE s_acctbal < 0"

# Rule ID, table, column, check kind, check mode, amber and red thresholds, and violation count SQL.
_SUITE = (
    ("Q01", "orders", "o_orderkey", STANDARD, COUNT, 1, 10, _DUPLICATE_ORDERS),
    ("Q02", "orders", "o_totalprice", STANDARD, PERCENT, 5, 15, _HIGH_VALUE_ORDERS),
    ("Q03", "orders", None, P2P, PERCENT, 1, 5, _ORDERS_WITHOUT_LINES),
    ("Q04", "lineitem", "l_discount", STANDARD, PERCENT, 20, 30, _HIGH_DISCOUNTS),
    ("Q05", "lineitem", "l_shipdate", STANDARD, PERCENT, 5, 10, _SHIPPED_EARLY),
    ("Q06", "lineitem", "l_shipdate", STANDARD, COUNT, 1, 10, _MISSING_SHIP_DATES),
    ("Q07", "lineitem", None, P2P, COUNT, 1, 10, _ORPHAN_LINES),
    (
        "Q08",
        "customer",
        "c_acctbal",
        STANDARD,
        PERCENT,
        10,
        20,
        _NEGATIVE_CUSTOMER_BALANCES,
    ),
    ("Q11", "supplier", None, STANDARD, COUNT, 1, 6, _NEGATIVE_SUPPLIER_BALANCES),
)


def order_book_rules(spark: SparkSession) -> DataFrame:
    """Return the suite as a standard rule catalog."""
    rows = []
    for rule_id, table, column, kind, mode, amber, red, violation_sql in _SUITE:
        row_count_sql = f"SELECT count(*) FROM {table}"
        is_inverted = (kind, mode) == (P2P, PERCENT)
        settings = {
            "rule_id": rule_id,
            "status": "Active",
            "data_source": "sales",
            "data_schema": "order_book",
            "data_table": table,
            "data_column": column,
            "asset_id": f"{table}.{column}" if column else table,
            "rule_behavior": kind,
            "threshold_type": mode,
            "amber_threshold": str(amber),
            "red_threshold": str(red),
            "numerator_sql": row_count_sql if is_inverted else violation_sql,
            "denominator_sql": violation_sql if is_inverted else row_count_sql,
        }
        rows.append(dict.fromkeys(RULES.columns) | settings)
    return spark.createDataFrame(pa.Table.from_pylist(rows), RULES.ddl)


def check_order_book(spark: SparkSession, folder: str, run_date: date) -> DataFrame:
    """Run the suite on the order tables in `folder`, returning each rule's violation count and grade."""
    rules = catalog.validate(order_book_rules(spark))
    outcomes = checks.evaluate(
        rules, monitored_session(spark, folder, ORDER_TABLES), run_date
    )
    is_inverted = (col("check_kind") == P2P) & (col("check_mode") == PERCENT)
    violation_count = when(is_inverted, col("denominator.value")).otherwise(
        col("numerator.value")
    )
    return outcomes.select(
        "rule_id",
        violation_count.cast("bigint").alias("faulty_rows"),
        "rule_result",
        "result_rag",
    )
