"""In-process DuckDB reference implementation for cross-checking query results."""

import math
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa

from amberline.queries.defaults import RUN_DATE
from amberline.queries.plain_sql import plain_sql
from amberline.sources.schemas import (
    ELEMENT_HEALTH,
    EXECUTION_STATUS,
    RULE_RESULTS,
    TABLE_HEALTH,
)


class Duck:
    """Expose a directory's tables as DuckDB views and build `metric_values` from its rules."""

    def __init__(self, input_dir: Path | str) -> None:
        self.db = duckdb.connect()
        self.db.execute("SET TimeZone = 'UTC'")
        for table_path in Path(input_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            self.db.execute(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
        if (Path(input_dir) / "rules.parquet").exists():
            self.measure(RUN_DATE)

    def query(self, sql: str) -> pa.Table:
        return self.db.sql(sql).to_arrow_table()

    def expected(self, query_name: str) -> pa.Table:
        """Run the reference SQL for `query_name` and return its result."""
        return self.query(plain_sql(query_name))

    def replace(self, view_name: str, sql: str) -> None:
        """Replace `view_name` with the materialized result of `sql`."""
        snapshot = self.query(sql)
        self.db.execute(f"DROP VIEW {view_name}")
        self.db.register(view_name, snapshot)

    def measure(self, run_date: date) -> None:
        """Populate `metric_values` by running each distinct rule catalog query separately."""
        queries = self.db.sql(
            "SELECT DISTINCT unnest([numerator_sql, denominator_sql]) FROM rules"
        )
        metric_rows = [
            (sql, *self._metric(sql, run_date))
            for (sql,) in queries.fetchall()
            if sql is not None
        ]
        schema = "sql TEXT, outcome TEXT, value DOUBLE"
        self.db.execute(f"CREATE OR REPLACE TABLE metric_values ({schema})")
        for row in metric_rows:
            self.db.execute("INSERT INTO metric_values VALUES (?, ?, ?)", row)

    def apply_run(self) -> None:
        """Simulate a scheduled run in SQL: expire and append rows in the four history tables."""
        rule_filter = f"rule_id IN (SELECT rule_id FROM ({plain_sql('pending_rules')}))"
        table_filter = (
            f"EXISTS (FROM ({plain_sql('pending_tables')}) AS p"
            " WHERE p.data_schema = h.data_schema AND p.data_table = h.data_table)"
        )
        steps = [
            (EXECUTION_STATUS, rule_filter, "log_rule_statuses"),
            (RULE_RESULTS, rule_filter, "run_rules"),
            (ELEMENT_HEALTH, table_filter, "element_health_rollup"),
            (TABLE_HEALTH, table_filter, "table_health_rollup"),
        ]
        for history_table, run_filter, query_name in steps:
            name = history_table.name
            flag = history_table.latest_flag
            expire_sql = f"SELECT * REPLACE (if({run_filter}, 'N', {flag}) AS {flag}) FROM {name} AS h"
            self.replace(
                name, f"{expire_sql} UNION ALL BY NAME FROM ({plain_sql(query_name)})"
            )

    def _metric(self, sql: str, run_date: date) -> tuple[str, float | None]:
        # Unlike Spark's, DuckDB's trim removes more than ASCII spaces by default.
        sql = sql.replace("trim(memo)", "trim(memo, ' ')")
        sql = sql.replace(":run_date", f"DATE '{run_date}'")
        try:
            if [
                statement.type.name for statement in self.db.extract_statements(sql)
            ] != ["SELECT"]:
                return "SQL_ERROR", None
            rows = self.db.sql(sql).fetchall()
        except duckdb.Error:
            return "SQL_ERROR", None
        if not rows:
            return "EMPTY_RESULT", None
        value = rows[0][0]
        if value is None:
            return "NULL_VALUE", None
        if type(value) not in (int, float, Decimal) or not math.isfinite(value):
            return "SQL_ERROR", None
        return "OK", float(value)
