"""Serialize named arrays of any length to one Arrow IPC file, to store in a column or memory-map."""

from collections.abc import Mapping
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from amberline.sources.files import FileSystemClient
from amberline.sources.scratch import new_scratch_path

Arrays = Mapping[str, np.ndarray | pa.Array]


def serialize_arrays(arrays: Arrays, compression: str | None = None) -> pa.Buffer:
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(a)], a)
            for name, a in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression)
    with pa.ipc.new_file(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue()


def deserialize_arrays(source: pa.Buffer | pa.NativeFile) -> dict[str, pa.Array]:
    """Read arrays written by `serialize_arrays`. Zero-copy unless they were compressed."""
    batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values for name in batch.schema.names}


def distribute_arrays(spark: SparkSession, arrays: Arrays) -> str:
    """Distribute `arrays` as a Spark file and return the name to pass to `mmap_arrays`.

    Each executor fetches the file once, including executors added later.
    """
    file_name = f"{uuid4().hex}.arrow"
    path = f"{new_scratch_path(spark, 'arrays')}/{file_name}"
    FileSystemClient(spark).create(path, memoryview(serialize_arrays(arrays)))
    spark.sparkContext.addFile(path)
    return file_name


def mmap_arrays(file_name: str) -> dict[str, pa.Array]:
    """Memory-map distributed arrays so that all workers on an executor share one copy."""
    return deserialize_arrays(pa.memory_map(SparkFiles.get(file_name)))
