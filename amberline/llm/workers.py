"""Running array code on the executors, a few megabytes of rows at a time."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from amberline.sources.shipping import distribute_package

SLICE_BYTES = 1 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers import this library, and give them small batches by default."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    distribute_package(spark)


def make_arrow_udf(
    spark: SparkSession,
    function: Callable[..., pa.Array],
    returns: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Make a column function of a function of Arrow arrays, the first of which is never null.

    `function` sees about `slice_bytes` of its first argument at a time, which bounds its memory.
    It is broadcast, so the object of a bound method reaches each worker once and lasts there from
    task to task. Callers must bound that object's size.
    """
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(function)

    def apply(*columns: pa.Array) -> pa.Array:
        parts = iter_slices(columns[0], slice_bytes)
        result = pa.concat_arrays(
            [shared.value(*(c[part] for c in columns)) for part in parts]
        )
        release_memory()
        return result

    apply.__name__ = getattr(function, "func", function).__name__
    return arrow_udf(apply, returns)


def release_memory() -> None:
    """Hand spare memory back. Workers outlive their tasks, and would keep their peak."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_slices(values: pa.Array, size: int) -> Iterator[slice]:
    """Cut strings or lists into runs of rows whose lengths add up to `size` and one row at most."""
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = measure(values).to_numpy().astype(np.int64) + 1
    cuts = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // size)) + 1
    return map(slice, [0, *cuts], [*cuts, len(values)])


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Equally long arrays as one array of records."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
