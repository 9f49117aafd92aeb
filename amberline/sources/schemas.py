"""Schemas of the monitor's own tables: rule catalog, refresh tracking, history and run reports."""

from amberline.sources.tables import HistoryTable, Table

# Runs are scoped by schema and table. Health is also keyed by source system.
TABLE_NAME = ["data_schema", "data_table"]
TABLE_KEY = ["data_source", *TABLE_NAME]
COLUMN_KEY = [*TABLE_KEY, "data_column"]


def _string_columns(*columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, "string")


def _bigint_columns(*columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, "bigint")


RULES = Table(
    "rules",
    {
        **_string_columns(
            "rule_id", "status", *COLUMN_KEY, "cde_flag", "asset_id", "rule_description"
        ),
        **_string_columns(
            "dq_dimension", "rule_behavior", "rule_type", "rule_priority"
        ),
        **_string_columns(
            "threshold_type",
            "amber_threshold",
            "red_threshold",
            "variance_type",
            "cde_id",
        ),
        "process_days": "bigint",
        **_string_columns("numerator_sql", "denominator_sql"),
    },
    required=True,
)

# The rule catalog with its optional columns: aggregate expressions to use instead of queries, and
# a timeout for the rule's SQL.
RULES_WITH_OPTIONS = Table(
    RULES.name,
    {
        **RULES.types,
        **_string_columns("numerator_expr", "denominator_expr"),
        "time_limit_seconds": "bigint",
    },
    required=True,
)

REFRESH_METADATA = Table(
    "refresh_metadata",
    _string_columns("dataset_id", "table_name", "refreshed_today_flag"),
    required=True,
)

# Refresh metadata plus the columns added by merging in refresh events. `flag_date` is the date
# that `refreshed_today_flag` applies to.
MERGED_REFRESH_METADATA = Table(
    REFRESH_METADATA.name,
    {
        **REFRESH_METADATA.types,
        "last_event_id": "bigint",
        "last_refresh_date": "date",
        "is_new": "boolean",
        "last_refreshed_at": "timestamp",
        "flag_date": "date",
    },
    required=True,
)

REFRESH_EVENTS = Table(
    "refresh_events",
    {
        "event_id": "bigint",
        **_string_columns("dataset_id", "table_name"),
        "refreshed_at": "timestamp",
        "received_at": "timestamp",
    },
    required=True,
)

# The flag reflects the last write, so jobs rely on the date; see `worklist.executions_as_of`.
TABLE_EXECUTIONS = Table(
    "table_executions",
    {
        **_string_columns(*TABLE_NAME, "table_processed_today"),
        "last_processed_date": "date",
        "merge_action": "string",
    },
)

# Single-row table holding the day after the last closed day.
OPEN_DAY = Table("open_day", {"day": "date"})

# Results of the rule queries from one day's runs, with the version of the input files they read.
RULE_METRICS = Table(
    "rule_metrics",
    {
        "sql": "string",
        "run_date": "date",
        "start": "timestamp",
        "end": "timestamp",
        "outcome": "string",
        "value": "double",
        **_string_columns("message", "input_version"),
    },
)

# Per-file partial aggregates (count, sum, min or max). Each file is identified by a hash of its
# path, size and modification time.
FILE_PARTIALS = Table(
    "file_partials",
    {
        **_string_columns("table_name", "sql"),
        "file_version": "bigint",
        "value": "string",
    },
)

# Results cached for the next variance baselines, and the rules they fully cover. The cache holds
# each rule's latest `depth` results as long as the history's files match `history_version`.
CARRIED_RESULTS = Table(
    "carried_results",
    {
        "rule_id": "string",
        "snapshot_date": "date",
        "execution_start": "timestamp",
        "execution_id": "string",
        "numerator_result": "double",
    },
)
CARRIED_RULES = Table(
    "carried_rules",
    {"rule_id": "string", "depth": "bigint", "history_version": "string"},
)

RULE_RESULTS = HistoryTable(
    "rule_results",
    {
        **_string_columns("rule_id", "rule_level", "execution_id"),
        "snapshot_date": "date",
        **_string_columns("cde_flag", "is_latest_snapshot_flag"),
        "execution_start": "timestamp",
        "execution_end": "timestamp",
        "execution_duration_seconds": "double",
        "numerator_result": "double",
        "denominator_result": "double",
        "rule_result": "double",
        "threshold_type": "string",
        **_bigint_columns("amber_threshold", "red_threshold"),
        "result_rag": "string",
    },
    latest_flag="is_latest_snapshot_flag",
    outcome="result_rag",
)

EXECUTION_STATUS = HistoryTable(
    "execution_status",
    {
        **_string_columns("execution_id", "rule_id"),
        "snapshot_date": "date",
        **_string_columns(
            "is_latest_snapshot_flag", "is_successful", "error_code", "error_message"
        ),
    },
    latest_flag="is_latest_snapshot_flag",
    outcome="is_successful",
)

ELEMENT_HEALTH = HistoryTable(
    "element_health",
    {
        "snapshot_date": "date",
        **_string_columns("pde_id", *COLUMN_KEY),
        **_bigint_columns("green_rules", "amber_rules", "red_rules", "total_rules"),
        **_string_columns("is_latest_snapshot", "data_element_rag"),
    },
    latest_flag="is_latest_snapshot",
    outcome="data_element_rag",
)

TABLE_HEALTH = HistoryTable(
    "table_health",
    {
        **_string_columns(*TABLE_KEY),
        "snapshot_date": "date",
        **_string_columns("data_element_table_health", "table_load_health"),
        **_bigint_columns(
            "tl_green_rules", "tl_amber_rules", "tl_red_rules", "tl_total_rules"
        ),
        **_string_columns("is_latest_snapshot", "overall_table_health", "table_id"),
    },
    latest_flag="is_latest_snapshot",
    outcome="overall_table_health",
)

HISTORIES = (RULE_RESULTS, EXECUTION_STATUS, ELEMENT_HEALTH, TABLE_HEALTH)

_RUN_COLUMN_TYPES = {"run_id": "bigint", "run_date": "date"}

RUN_SCOPE = Table("run_scope", {**_RUN_COLUMN_TYPES, **_string_columns(*TABLE_NAME)})

RUN_SUMMARY = Table(
    "run_summary",
    {
        **RUN_SCOPE.types,
        **_bigint_columns(
            "total_rules", "successful_rules", "failed_rules", "elements"
        ),
        **_string_columns("overall_table_health", "table_processed_today"),
    },
)

RUN_TOTALS = Table(
    "run_totals",
    {
        **_RUN_COLUMN_TYPES,
        **_bigint_columns(
            "tables_processed", "rules_executed", "rules_passed", "rules_failed"
        ),
    },
)
