"""Deduplication of streaming DataFrames."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from amberline.sources.shipping import distribute_package


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate `stream` on `key_columns` across all micro-batches.

    Spark shuffles a stream before dropping duplicates, so a heavily duplicated key would overload
    one task. To avoid this skew, identical rows are first dropped map-side within each Arrow batch.
    """
    distribute_package(stream.sparkSession)
    return stream.mapInArrow(_deduplicate_batches, stream.schema).dropDuplicates(
        list(key_columns)
    )


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
        yield from grouped.aggregate([]).to_batches()
