"""Helpers for building small test tables and comparing results regardless of row order."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from amberline.sources.tables import Table

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from `rows` with the schema of `table`. Omitted columns are null."""
    rows = list(rows)
    unknown_columns = {column for row in rows for column in row} - set(table.types)
    assert not unknown_columns, f"{table.name} has no columns {unknown_columns}"
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in table.types.items()}
    )
    return pa.Table.from_pylist(rows, schema)


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def append_rows(data_dir: Path | str, table: Table, rows: Iterable[Mapping]) -> None:
    """Append `rows` to `table` in `data_dir` as a new Parquet file."""
    table_dir = Path(table.path(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(table, rows), table_dir / ".incoming")
    (table_dir / ".incoming").rename(table_dir / f"part-{part_number:03d}.parquet")


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict mapping each `key` to its column value, or to a tuple for multiple columns."""
    rows = df.select(key, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def sorted_rows(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data

    def sort_key(row: tuple) -> list:
        # Sort by non-float columns first so floating-point error can't change the row order.
        cells = sorted(
            zip(table.schema.types, row), key=lambda cell: pa.types.is_floating(cell[0])
        )
        return [(value is not None, value) for _, value in cells]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, including duplicates (float tolerance 1e-9)."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert actual.num_rows == expected.num_rows


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
