"""Partition rows into size-balanced shards, clustered by metadata as the leaves of a k-d tree.

Each node is split along its widest dimension at the weighted median, or the nearest quantile that
gives each side a whole number of shards. All split points of a level are found together by
iteratively refining histograms, so rows are scanned but not shuffled, and only one row per node is
collected. Uses only Spark built-in functions.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    from_json,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType, TimestampType

from amberline.llm.columns import restore_columns, stash_columns
from amberline.sources.scratch import materialize

# The high bits of a split key hold the row's coordinate along the dimension. The low bits break
# ties by content hash and then, for identical rows, by position.
_COORDINATE_BITS = 16
_CONTENT_BITS = 30
_POSITION_BITS = 16
_BINS = 4096
_ROWS_PER_BLOCK = 1_000_000
MAX_SHARDS = 1 << 20


@dataclass
class _Node:
    """A k-d tree node covering shards [`first`, `end`). Keys below `cut` go to the left child."""

    first: int
    end: int
    bytes_before: int = 0
    dimension: int = 0
    cut: int = 0
    left_bytes: int = 0

    @property
    def middle(self) -> int:
        return (self.first + self.end) // 2

    def children(self) -> tuple["_Node", "_Node"]:
        """Return both children. For a leaf, the left is empty and the right keeps its shard."""
        left = _Node(self.first, self.middle, self.bytes_before)
        return left, _Node(self.middle, self.end, self.bytes_before + self.left_bytes)


def assign_shards(
    df: DataFrame,
    size: Column | str,
    dimensions: Sequence[str],
    *,
    target_bytes: int = 1 << 30,
    shards: int | None = None,
) -> DataFrame:
    """Add `shard` and `slot`, the row's zero-based index within its shard in pseudorandom order.

    The shard count is `shards` if given, and is otherwise derived from `target_bytes`. Each shard
    deviates from the mean by at most one row's `size`, so some may be empty if rows are very few or
    very large. Null or negative sizes count as 0. Numeric, date and timestamp `dimensions` are
    ordered by value and other types by hash; null, NaN and infinite values sort first. Tied rows,
    including identical ones, can be split across shards.

    All rows and other columns are preserved; existing `shard` and `slot` columns are overwritten.
    `df` must have a `doc_id` column. The result is independent of the input partitioning.
    """
    values = {
        f"value{n}": _to_finite_number(df, name) for n, name in enumerate(dimensions)
    }
    points = materialize(
        stash_columns(
            df,
            weight=greatest(size, lit(0)).cast("bigint"),
            content=xxhash64("doc_id", size, *dimensions),
            position=xxhash64(monotonically_increasing_id()),
            **values,
        ),
        "shard-points",
    )
    min_max_exprs = [array(F.min(name), F.max(name)) for name in values]
    n_rows, total_bytes, *extents = points.agg(
        count("*"), F.sum("weight"), *min_max_exprs
    ).first()
    total_bytes = total_bytes or 0
    shards = max(1, math.ceil(total_bytes / target_bytes)) if shards is None else shards
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"There must be 1 to {MAX_SHARDS} shards, not {shards}")

    coordinates = [
        _min_max_scale(name, *extent) for name, extent in zip(values, extents)
    ]
    points = points.withColumns({"at": array(*coordinates), "node": lit(0)})
    level = [_Node(0, shards)]
    for _ in range((shards - 1).bit_length()):
        _find_split_points(
            points,
            level,
            _choose_split_dimensions(points, level, len(dimensions)),
            total_bytes,
            shards,
        )
        in_right_child = _split_key(level) >= _lookup_by_node(
            [node.cut for node in level]
        )
        # Use a generator so Spark cannot inline each level into the next, which would make the
        # query plan grow exponentially.
        child_index = explode(array(2 * col("node") + in_right_child.cast("int")))
        points = points.withColumn("node", child_index)
        level = [child for node in level for child in node.children()]
    points = points.withColumn(
        "shard", _lookup_by_node([node.first for node in level]).cast("int")
    )
    return restore_columns(_assign_slots(points, n_rows, shards), df, "shard", "slot")


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _to_finite_number(df: DataFrame, name: str) -> Column:
    data_type = df.select(name).schema[0].dataType
    column = col(name)
    if isinstance(data_type, DateType | TimestampType):
        column = column.cast("timestamp")
    elif not isinstance(data_type, NumericType):
        column = when(column.isNotNull(), xxhash64(column))
    number = column.cast("double")
    return when(F.abs(number) < math.inf, number)


def _min_max_scale(name: str, low: float | None, high: float | None) -> Column:
    """Min-max scale a column to integer coordinates so widths are comparable across dimensions."""
    if low == high:
        return lit(0).cast("bigint")
    fraction = (col(name) / 2 - low / 2) / (high / 2 - low / 2)
    return coalesce(floor(fraction * ((1 << _COORDINATE_BITS) - 2)) + 1, lit(0))


def _lookup_by_node(values: Sequence[int]) -> Column:
    """Index `values` by each row's node. JSON encoding makes a list of any length one literal."""
    return from_json(lit(json.dumps(values)), "array<bigint>")[col("node")]


def _split_key(level: Sequence[_Node]) -> Column:
    key = col("at")[_lookup_by_node([node.dimension for node in level]).cast("int")]
    for name, bits in (("content", _CONTENT_BITS), ("position", _POSITION_BITS)):
        key = shiftleft(key, bits).bitwiseOR(shiftrightunsigned(name, 64 - bits))
    return key


def _choose_split_dimensions(
    points: DataFrame, level: list[_Node], n_dimensions: int
) -> dict[int, range]:
    """Set each non-leaf node's split dimension to its widest, and return key ranges by node."""
    coordinates = [col("at")[dimension] for dimension in range(n_dimensions)]
    bounding_boxes = points.groupBy("node").agg(
        *(array(F.min(c), F.max(c)) for c in coordinates)
    )
    tiebreak_bits = _CONTENT_BITS + _POSITION_BITS
    search_ranges = {}
    for node_index, *bounds in bounding_boxes.collect():
        node = level[node_index]
        if node.end - node.first > 1:
            node.dimension = max(
                range(n_dimensions), key=lambda d: bounds[d][1] - bounds[d][0]
            )
            low, high = bounds[node.dimension]
            search_ranges[node_index] = range(
                low << tiebreak_bits, (high + 1) << tiebreak_bits
            )
    return search_ranges


def _find_split_points(
    points: DataFrame,
    level: list[_Node],
    search_ranges: dict[int, range],
    total_bytes: int,
    shards: int,
) -> None:
    """Narrow each node's search range to the key at which its left shards reach their target size.

    Targets are fractions of `total_bytes`, so errors do not accumulate across successive splits.
    """
    while search_ranges:
        targets = [
            total_bytes * n.middle // shards - n.bytes_before - n.left_bytes
            for n in level
        ]
        key_ranges = [
            search_ranges.get(node_index, range(0)) for node_index in range(len(level))
        ]
        low = _lookup_by_node([r.start for r in key_ranges])
        end = _lookup_by_node([r.stop for r in key_ranges])
        shifts = [(len(r) // _BINS).bit_length() for r in key_ranges]
        histogram = (
            points.select("node", "weight", _split_key(level).alias("key"))
            .filter((col("key") >= low) & (col("key") < end))
            .groupBy(
                "node",
                call_function("shiftright", col("key") - low, _lookup_by_node(shifts)),
            )
            .agg(F.sum("weight"), F.min("key"), F.max("key"))
            .toDF("node", "bin", "weight", "low", "high")
        )
        preceding_weight = F.sum("weight").over(
            Window.partitionBy("node").orderBy("low")
        ) - col("weight")
        split_bins = (
            histogram.withColumn("before", preceding_weight)
            .filter(col("before") <= greatest(_lookup_by_node(targets), lit(0)))
            .groupBy("node")
            .agg(F.max(struct("low", "high", "before", "weight")))
        )
        search_ranges = {}
        for node_index, (
            first_key,
            last_key,
            preceding_bytes,
            bin_bytes,
        ) in split_bins.collect():
            node = level[node_index]
            node.cut, node.left_bytes = first_key, node.left_bytes + preceding_bytes
            if first_key < last_key:
                search_ranges[node_index] = range(first_key, last_key + 1)
            elif bin_bytes < 2 * (targets[node_index] - preceding_bytes):
                node.cut, node.left_bytes = first_key + 1, node.left_bytes + bin_bytes


def _assign_slots(points: DataFrame, n_rows: int, shards: int) -> DataFrame:
    """Assign row numbers block by block, so that no task has to sort an entire shard.

    Blocks are ranges of the content hash, so the block count does not affect the slots.
    """
    n_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_bits = (
        max(8 * n_partitions, n_rows // _ROWS_PER_BLOCK) // shards + 1
    ).bit_length()
    points = points.withColumn("block", shiftright("content", 64 - block_bits))
    block_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("block")
    ) - col("count")
    blocks = points.groupBy("shard", "block").count().withColumn("base", block_offset)
    row_number = F.row_number().over(
        Window.partitionBy("shard", "block").orderBy("content", "position")
    )
    return points.join(blocks, ["shard", "block"]).withColumn(
        "slot", col("base") + row_number - 1
    )
