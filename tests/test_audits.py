"""Test that each audit passes on consistent history and detects its injected fault."""

import pytest

from amberline.operators import invariants, reconcile
from amberline.queries.defaults import RUN_DATE
from amberline.sources.schemas import (
    ELEMENT_HEALTH,
    EXECUTION_STATUS,
    HISTORIES,
    REFRESH_METADATA,
    RULE_RESULTS,
    RULES,
    TABLE_EXECUTIONS,
    TABLE_HEALTH,
)
from tests.support.records import result, make_rule
from tests.support.rows import collect_by_key, make_dataframe

TABLE = {
    "data_source": "core",
    "data_schema": "main",
    "data_table": "a",
    "snapshot_date": RUN_DATE,
}


def make_rule_counts(prefix, green, amber, red):
    counts = {"green": green, "amber": amber, "red": red, "total": green + amber + red}
    return {f"{prefix}{name}_rules": count for name, count in counts.items()}


def element(rag, *rule_counts):
    return {
        **TABLE,
        "data_column": "x",
        "data_element_rag": rag,
        **make_rule_counts("", *rule_counts),
    }


def table(element_rag, load_rag, overall_rag, *rule_counts):
    columns = ("data_element_table_health", "table_load_health", "overall_table_health")
    load_counts = make_rule_counts("tl_", *rule_counts) if rule_counts else {}
    return {
        **TABLE,
        **dict(zip(columns, (element_rag, load_rag, overall_rag))),
        **load_counts,
    }


CONSISTENT_DAY = {
    REFRESH_METADATA: [
        {"dataset_id": "main", "table_name": "a", "refreshed_today_flag": "Y"}
    ],
    TABLE_EXECUTIONS: [
        {"data_schema": "main", "data_table": "a ", "table_processed_today": "Y"}
    ],
    RULES: [make_rule("column"), make_rule("load", data_column=None)],
    RULE_RESULTS: [result("column"), result("load")],
    EXECUTION_STATUS: [
        {"rule_id": rule_id, "is_successful": "Y"} for rule_id in ("column", "load")
    ],
    ELEMENT_HEALTH: [element("Green", 1, 0, 0)],
    TABLE_HEALTH: [table("Green", "Green", "Green", 1, 0, 0)],
}


def override_rows(target_table, **overrides):
    return {
        target_table: [{**row, **overrides} for row in CONSISTENT_DAY[target_table]]
    }


# The first three cases keep both counts equal, so only a set comparison detects them.
MISSING_DATA_CASES = {
    "refreshed_processed": override_rows(REFRESH_METADATA, dataset_id="other"),
    "element_coverage": override_rows(ELEMENT_HEALTH, data_column="y"),
    "table_coverage": override_rows(TABLE_HEALTH, data_source=None),
    "defined_executed": {RULES: [*CONSISTENT_DAY[RULES], make_rule("never attempted")]},
    "successful_logged": override_rows(EXECUTION_STATUS, is_successful="N"),
    "rule_totals": override_rows(TABLE_HEALTH, tl_total_rules=None),
}

INCONSISTENCY_CASES = {
    RULE_RESULTS: {
        "rule_green": result("r", value=5, rag="Green"),
        "rule_amber": result("r", value=10, rag="Amber"),
        "rule_red": result("r", value=9.99, rag="Red"),
    },
    ELEMENT_HEALTH: {
        "element_green": element("Green", 1, 1, 0),
        "element_amber": element("Amber", 0, 1, 1),
        "element_red": element("Red", 0, 1, 0),
    },
    TABLE_HEALTH: {
        "table_no_load": table("Amber", None, "Green"),
        "load_green": table("Green", "Green", "Green", 1, 1, 0),
        "load_amber": table("Green", "Amber", "Amber", 1, 0, 0),
        "load_red": table("Green", "Red", "Red", 0, 1, 0),
        "overall_green": table("Amber", "Green", "Green", 1, 0, 0),
        "overall_amber_source": table(None, "Green", "Amber", 1, 0, 0),
        "overall_amber_no_red": table("Red", "Amber", "Amber", 0, 1, 0),
        "overall_red": table("Amber", "Amber", "Red", 0, 1, 0),
    },
}


@pytest.mark.parametrize("loss", [None, *MISSING_DATA_CASES])
def test_each_reconciliation_detects_only_its_own_mismatch(spark, loss):
    dfs = {
        t: make_dataframe(spark, t, rows)
        for t, rows in (CONSISTENT_DAY | MISSING_DATA_CASES.get(loss, {})).items()
    }
    histories = reconcile.Histories(*(dfs[history] for history in HISTORIES))
    results_df = reconcile.reconcile_day(
        dfs[REFRESH_METADATA], dfs[TABLE_EXECUTIONS], dfs[RULES], histories
    )
    assert collect_by_key(results_df, "check_name", "is_match") == {
        name: name != loss for name in MISSING_DATA_CASES
    }


@pytest.mark.parametrize("copies", [0, 2])
def test_each_invariant_counts_only_its_own_violations(spark, copies):
    histories = [
        make_dataframe(
            spark,
            history,
            CONSISTENT_DAY[history] + list(invalid_rows.values()) * copies,
        )
        for history, invalid_rows in INCONSISTENCY_CASES.items()
    ]
    check_names = [
        name for invalid_rows in INCONSISTENCY_CASES.values() for name in invalid_rows
    ]
    results = collect_by_key(
        invariants.count_violations(*histories), "check_name", "violations", "passed"
    )
    assert results == dict.fromkeys(check_names, (copies, copies == 0))
