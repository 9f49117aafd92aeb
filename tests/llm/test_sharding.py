import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from amberline.llm import queries
from amberline.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import read_stored_texts
from tests.support.rows import assert_same_rows, collect_by_key


def assert_balanced_and_gapless(rows, n_shards):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    sizes = [max(row.size or 0, 0) for row in rows]
    assert set(shards) <= set(range(n_shards))
    for shard_id in range(n_shards):
        shard_bytes = sum(max(row.size or 0, 0) for row in shards[shard_id])
        assert abs(shard_bytes - sum(sizes) / n_shards) <= max(sizes)
        assert sorted(row.slot for row in shards[shard_id]) == list(
            range(len(shards[shard_id]))
        )


def test_shards_are_boxes_split_along_widest_dimension(spark, tmp_path):
    grid_df = spark.range(256).selectExpr(
        "id AS doc_id", "id % 16 x", "id DIV 16 * 1e6 y", "10 size"
    )
    sharded_df = assign_shards(grid_df, "size", ["x", "y"], target_bytes=700)
    quadrants = (
        sharded_df.selectExpr("shard", "x >= 8", "y >= 8e6").distinct().collect()
    )
    assert sorted(quadrants) == [(n, n >= 2, n % 2 == 1) for n in range(4)]

    write_shards(sharded_df, str(tmp_path / "out"))
    assert pq.read_table(tmp_path / "out" / "shard=3")["slot"].to_pylist() == list(
        range(64)
    )


def test_shards_match_reference_kd_tree(spark):
    rng = np.random.default_rng(5)
    n_rows = 400
    n_shards = 7
    points = np.array([rng.choice(20_000, n_rows, replace=False) for _ in "xyz"]).T
    scaled = (points - points.min(axis=0)) / np.ptp(points, axis=0)
    sizes = rng.integers(1, 500, n_rows)

    def partition_rows(row_ids, start, end, byte_offset):
        if end - start == 1:
            return dict.fromkeys(row_ids, start)
        mid = (start + end) // 2
        split_dim = np.ptp(scaled[row_ids], axis=0).argmax()
        row_ids = sorted(row_ids, key=lambda row_id: scaled[row_id, split_dim])
        cumulative_bytes = byte_offset + np.cumsum([0, *sizes[row_ids]])
        split_index = np.abs(cumulative_bytes - sizes.sum() * mid // n_shards).argmin()
        left = partition_rows(row_ids[:split_index], start, mid, byte_offset)
        return left | partition_rows(
            row_ids[split_index:], mid, end, cumulative_bytes[split_index]
        )

    table = pa.table(
        {"doc_id": range(n_rows), "size": sizes, **dict(zip("xyz", points.T))}
    )
    sharded_df = assign_shards(
        spark.createDataFrame(table), "size", list("xyz"), shards=n_shards
    )
    assert collect_by_key(sharded_df, "doc_id", "shard") == partition_rows(
        list(range(n_rows)), 0, n_shards, 0
    )


def test_sharding_is_balanced_and_deterministic_with_skew_duplicates_and_nulls(
    spark, configure
):
    df = (
        spark.range(0, 9_000, 1, 4)
        .selectExpr("nullif(if(id % 3 = 0, 0, id), 1) AS doc_id")
        .selectExpr(
            "doc_id",
            "if(doc_id % 2 = 0, 'hot', string(nullif(doc_id % 5, 0))) AS source",
            "array(double('NaN'), double('-inf'), 1e308, -1e308)[int(doc_id % 4)] AS x",
            "date_add(DATE '2024-01-01', int(doc_id % 3)) AS day",
            "(doc_id * doc_id + 40) % 97 - 1 AS size",
        )
    )
    sharded_df = assign_shards(df, "size", ["source", "x", "day"], shards=5)
    assert_balanced_and_gapless(sharded_df.collect(), 5)
    configure({"spark.sql.shuffle.partitions": "3"})
    rerun_df = assign_shards(
        df.repartition(7), "size", ["source", "x", "day"], shards=5
    )
    assert_same_rows(rerun_df.drop("x"), sharded_df.drop("x"))


def test_handles_oversized_row_and_more_shards_than_rows(spark):
    df = spark.sql("VALUES (1, 1), (2, 1000000), (3, 1) AS rows(doc_id, size)")
    assert_balanced_and_gapless(
        assign_shards(df, "size", ["size"], shards=8).collect(), 8
    )


def test_query_produces_forty_balanced_shards(spark, folder_of):
    rows = sorted(queries.balanced_shards(spark, folder_of("sf0.01")).collect())
    assert_balanced_and_gapless(rows, 40)
    contents = [text.encode() for text in read_stored_texts(folder_of("sf0.01"))]
    assert [(row.size, row.text_crc32, row.law, row.grown_shard) for row in rows] == [
        (len(content) + 16, zlib.crc32(content), "bytes", None) for content in contents
    ]
