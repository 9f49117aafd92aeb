import pytest

from amberline import cli
from amberline.sources.json_records import RECORD_FORMAT
from amberline.sources.schemas import REFRESH_EVENTS, RULE_RESULTS
from amberline.sources.store import Store
from amberline.sources.tables import Table
from tests.support.records import (
    days_ago,
    utc_timestamp,
    notice,
    result,
    make_rule,
    write_input_tables,
)
from tests.support.rows import collect_by_key, append_rows, make_dataframe


@pytest.fixture
def store(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path / "in", [make_rule("r", "SELECT count(*) FROM parcels")]
    )
    append_rows(
        input_dir, Table("parcels", {"id": "bigint"}), [{"id": n} for n in range(7)]
    )
    return Store(spark, input_dir, str(tmp_path / "state"))


@pytest.fixture
def amberline(store):
    def run_cli(command):
        return cli.main(
            [*command.split(), "--input", store.input_dir, "--state", store.state_dir]
        )

    return run_cli


def read_grades_by_date(store):
    return collect_by_key(store.read(RULE_RESULTS), "snapshot_date", "result_rag")


def test_two_day_workflow_end_to_end(store, amberline, capsys):
    assert amberline("reconcile --date 2024-01-29") == cli.EXIT_CHECKS_FAILED
    assert "FAIL  refreshed_processed: 1 against 0" in capsys.readouterr().out
    assert amberline("run --date 2024-01-29 --monitor parcels") == 0
    assert amberline("reconcile --date 2024-01-29") == 0
    assert amberline("close-day --date 2024-01-29") == 0
    assert amberline("consolidate") == 0
    append_rows(store.input_dir, REFRESH_EVENTS, [notice(1, "a")])
    assert amberline("watch --date 2024-01-30 --monitor parcels") == 0
    assert amberline("audit") == 0
    assert read_grades_by_date(store) == {days_ago(1): "Amber", days_ago(0): "Amber"}
    capsys.readouterr()
    assert amberline("export table_health --where is_latest_snapshot='Y'") == 0
    stdout = capsys.readouterr().out
    assert "2024-01-30" in stdout and "2024-01-29" not in stdout


def test_backfills_past_day_and_archives_old_history(store, amberline, tmp_path):
    append_rows(
        store.input_dir,
        RULE_RESULTS,
        [result("r", days_ago(9), is_latest_snapshot_flag="Y")],
    )
    append_rows(
        store.input_dir, REFRESH_EVENTS, [notice(1, "a", utc_timestamp(days_ago(1)))]
    )
    assert (
        amberline("operate --date 2024-01-29 --until 2024-01-29 --monitor parcels") == 0
    )
    options = f"--cutoff 2024-01-29 --archive-dir {tmp_path / 'cold'}"
    assert amberline(f"query archive_old_history {options}") == 0
    assert read_grades_by_date(store) == {days_ago(1): "Amber"}


def test_rules_can_read_spark_catalog_tables(spark, store, amberline):
    spark.range(12).createOrReplaceTempView("parcels")
    assert amberline("replay 2024-01-29 2024-01-30 --monitor-catalog") == 0
    assert read_grades_by_date(store) == {days_ago(1): "Red", days_ago(0): "Red"}


def test_audit_reports_violations_in_loaded_records(spark, amberline, tmp_path, capsys):
    invalid_df = make_dataframe(
        spark, RULE_RESULTS, [result("r", value=99, rag="Green")]
    )
    invalid_df.write.options(**RECORD_FORMAT).json(str(tmp_path / "records"))
    assert amberline(f"load {tmp_path / 'records'}") == 0
    assert amberline("audit") == cli.EXIT_CHECKS_FAILED
    failures = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("FAIL")
    ]
    assert failures == ["FAIL  rule_green: 1 violations"]


def test_query_accepts_options_and_writes_output(spark, folder_of, tmp_path):
    output = str(tmp_path / "ranking")
    options = f"--places 1 --input {folder_of('messy')} --output {output} --format csv".split()
    assert cli.main(["query", "worst_tables", *options]) == 0
    assert [row.place for row in spark.read.csv(output, header=True).collect()] == [
        "1"
    ] * 3


def test_write_command_requires_state_dir(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--input", "anywhere"])
    assert "--state" in capsys.readouterr().err
