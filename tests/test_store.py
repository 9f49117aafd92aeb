from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, when

from amberline.session import run_concurrently
from amberline.sources.schemas import RULE_RESULTS, RULES
from amberline.sources.scratch import materialize_counting
from amberline.sources.store import ConcurrentModificationError, Store
from amberline.sources.tables import Table
from tests.support.faults import unreadable
from tests.support.records import days_ago, result
from tests.support.rows import append_rows, make_dataframe, sorted_rows

NUMBERS = Table("numbers", {"id": "bigint"})
OTHERS = Table("others", {"id": "bigint"})
LATEST_FLAG = RULE_RESULTS.latest_flag


@pytest.fixture
def store(spark, tmp_path):
    append_rows(tmp_path / "in", NUMBERS, [{"id": 100}])
    return Store(spark, str(tmp_path / "in"), str(tmp_path / "state"))


def ids(df):
    return sorted(row.id for row in df.collect())


def test_unmodified_tables_fall_back_to_input_or_empty(store):
    assert (store.version(), ids(store.read(NUMBERS)), ids(store.read(OTHERS))) == (
        0,
        [100],
        [],
    )


def test_missing_required_table_raises(store):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        store.read(RULES)


def test_missing_input_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path / "mistyped")).read(RULE_RESULTS)


def test_multi_table_changes_are_published_atomically(spark, store):
    snapshot_before = store.snapshot()
    with store.change() as txn:
        assert ids(txn.append(NUMBERS, spark.range(2))) == [0, 1]
        txn.replace(OTHERS, txn.read(NUMBERS))
        assert (ids(store.read(NUMBERS)), ids(store.read(OTHERS))) == ([100], [])
    assert ids(store.read(NUMBERS)) == ids(store.read(OTHERS)) == [0, 1, 100]
    assert (
        ids(snapshot_before.read(NUMBERS))
        == ids(NUMBERS.read(spark, store.input_dir))
        == [100]
    )


def test_failed_write_raises_and_publishes_nothing(spark, store):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"), store.change() as txn:
        txn.append(NUMBERS, spark.range(2))
        txn.append(OTHERS, spark.range(2).selectExpr("1 DIV id AS id"))
    assert (store.version(), ids(store.read(NUMBERS))) == (0, [100])


def test_concurrent_writes_to_same_table_conflict(spark, store):
    slow_txn = store.begin()
    slow_txn.replace(NUMBERS, spark.range(1))
    with store.change() as fast_txn:
        fast_txn.replace(NUMBERS, spark.range(2))
    with pytest.raises(ConcurrentModificationError):
        slow_txn.publish()
    assert ids(store.read(NUMBERS)) == [0, 1]


def test_concurrent_writes_to_different_tables_succeed(spark, store):
    tables = [Table(f"table_{n}", NUMBERS.types) for n in range(8)]
    transactions = [store.begin() for _ in tables]
    for n, (txn, table) in enumerate(zip(transactions, tables)):
        txn.append(table, spark.range(n, n + 1))
    run_concurrently(spark, [txn.publish for txn in transactions])
    assert [ids(store.read(table)) for table in tables] == [[n] for n in range(8)]


def test_saved_transaction_is_resumable_until_new_version_is_published(spark, store):
    txn = store.begin()
    txn.append(NUMBERS, spark.range(1))
    txn.save("nightly")
    assert ids(store.read(NUMBERS)) == [100]
    assert ids(store.resume("nightly").read(NUMBERS)) == [0, 100]
    assert store.resume("another") is None
    store.begin().publish()
    assert store.resume("nightly") is None


def test_version_returns_latest_published_version(store):
    for expected in range(1, 20):
        store.begin().publish()
        assert store.version() == expected


def test_filtered_read_prunes_partitions(spark, store):
    results = make_dataframe(
        spark, RULE_RESULTS, [result("a", days_ago(n)) for n in range(3)]
    )
    with store.change() as txn:
        for partition_column in ("snapshot_date", "snapshot_date", None):
            txn.append(RULE_RESULTS, results, partition_column)
        assert txn.append(RULE_RESULTS, results.limit(0), "snapshot_date").isEmpty()
    with unreadable(
        Path(store.state_dir).rglob(f"snapshot_date={days_ago(2)}/*.parquet")
    ):
        assert (
            store.read(RULE_RESULTS).filter(col("snapshot_date") > days_ago(2)).count()
            == 6
        )


def test_supersede_preserves_rows_inserted_as_expired(spark, store):
    rows = [
        result("a", days_ago(1)),
        result("a", **{LATEST_FLAG: "Y"}),
        result("b", **{LATEST_FLAG: None}),
    ]
    with store.change() as txn:
        new_df = make_dataframe(spark, RULE_RESULTS, rows)
        assert (
            txn.supersede(RULE_RESULTS, RULE_RESULTS.empty(spark), new_df).count() == 3
        )
        txn.append(RULE_RESULTS, new_df)
        txn.supersede(RULE_RESULTS, txn.unexpired(RULE_RESULTS))
    assert sorted_rows(store.read(RULE_RESULTS)) == sorted_rows(new_df.union(new_df))


def test_supersede_does_not_rewrite_expired_history(spark, store):
    expired = [result("a", days_ago(n)) for n in range(10, 60)]
    latest = [result(rule_id, days_ago(9), **{LATEST_FLAG: "Y"}) for rule_id in "ab"]
    append_rows(store.input_dir, RULE_RESULTS, expired + latest)
    for age_days in (2, 1, 0):
        with store.change() as txn:
            flag = when(col("rule_id") == "a", "N").otherwise(col(LATEST_FLAG))
            new_df = make_dataframe(
                spark,
                RULE_RESULTS,
                [result("a", days_ago(age_days), **{LATEST_FLAG: "Y"})],
            )
            txn.supersede(
                RULE_RESULTS,
                txn.unexpired(RULE_RESULTS).withColumn(LATEST_FLAG, flag),
                new_df,
            )
    snapshot = store.snapshot()
    unexpired = snapshot.unexpired(RULE_RESULTS).select("rule_id", "snapshot_date")
    assert sorted_rows(unexpired) == [("a", days_ago(0)), ("b", days_ago(9))]
    assert len(unexpired.inputFiles()) == 2
    assert snapshot.read(RULE_RESULTS).count() == 55
    written = spark.read.parquet(
        f"{store.state_dir}/rule_results", recursiveFileLookup=True
    )
    assert written.count() == 9


def test_temporary_stores_and_scratch_tables_use_checkpoint_directory(spark, store):
    with Store(spark, store.input_dir).change() as txn:
        stored = txn.append(NUMBERS, spark.range(1))
    scratch, odd_count = materialize_counting(
        spark.range(5), "test", col("id") % 2 == 1
    )
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert odd_count == 2
    for path in stored.inputFiles() + scratch.inputFiles():
        assert Path(path.removeprefix("file:")).is_relative_to(
            checkpoint_dir.removeprefix("file:")
        )
