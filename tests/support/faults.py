"""Fault injection helpers for simulating mid-job failures and detecting unexpected reads."""

import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from amberline.sources.store import Store
from amberline.sources.tables import Table


class InjectedWriteError(OSError):
    """A simulated write failure."""


class FailingStore(Store):
    """A store whose writes to one table fail after the data files have been written."""

    def __init__(
        self, spark: SparkSession, input_dir: str, state_dir: str, failing_table: Table
    ) -> None:
        super().__init__(spark, input_dir, state_dir)
        self.failing = failing_table

    def write(
        self, table: Table, df: DataFrame, path: str, partition_by: Sequence[str]
    ) -> None:
        super().write(table, df, path, partition_by)
        if table.name == self.failing.name:
            raise InjectedWriteError(path)


@contextmanager
def unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt files by zeroing them, preserving their sizes and timestamps."""
    originals = {
        path: (path.read_bytes(), path.stat()) for path in paths if path.is_file()
    }
    assert originals

    def write_preserving_timestamps(path: Path, content: bytes) -> None:
        path.write_bytes(content)
        os.utime(
            path, ns=(originals[path][1].st_atime_ns, originals[path][1].st_mtime_ns)
        )

    for path, (content, _) in originals.items():
        write_preserving_timestamps(path, bytes(len(content)))
    try:
        yield
    finally:
        for path, (content, _) in originals.items():
            write_preserving_timestamps(path, content)
