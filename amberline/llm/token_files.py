"""Read and write training token ids as Arrow stream files of fixed-length sequences.

Documents are packed contiguously in `doc_id` order. Each row of a file is one sequence:

- `input_ids`: a fixed-size list of the smallest unsigned type that fits the vocabulary;
- `attention_mask`: a fixed-size list that is false for the padding at the end of the file;
- `doc_ids` and `doc_ends`: the ids and end offsets of the documents that end in this sequence.

The stream format has no footer, so a Parquet table named `index` in the same folder lists the files
and their batch offsets. Only indexed files belong to the dataset: each task attempt writes unique
file names, and Spark commits the index rows of only one attempt.
"""

import os
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64
from tokenizers import Tokenizer

from amberline.llm.arrays import (
    flat_items,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_uint32,
    concat_lists_by_row,
)
from amberline.llm.columns import sanitize_text
from amberline.llm.workers import prepare_workers, release_memory, iter_slices
from amberline.sources.files import FileSystemClient

_BATCH_TOKENS = 1 << 19
_SLICE_BYTES = 6 << 20
_WORDS_PER_CALL = 128
_MAX_CACHED_WORDS = 800_000
_MAX_OPEN_FILES = 64

_FILE_ENTRY_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "number": pa.int32(),
        "file": pa.string(),
        "n_documents": pa.int64(),
        "n_tokens": pa.int64(),
        "n_sequences": pa.int64(),
        "batch_sequences": pa.int32(),
        "batch_positions": pa.list_(pa.int64()),
    }
)
_FILE_ENTRY_DDL = (
    "part int, number int, file string, n_documents bigint, n_tokens bigint, n_sequences bigint,"
    " batch_sequences int, batch_positions array<bigint>"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    sequence_length: int = 2048,
    file_tokens: int = 1 << 27,
    by_word: bool = False,
) -> DataFrame:
    """Encode `docs` with a `tokenizers` file, write them to a new `folder` and return its index.

    `end_id` is appended to each document, so null or empty text encodes to that id alone. Null
    document ids sort first. Rows with duplicate ids are all written, ordered by text hash. Other
    columns are ignored. The writer rolls over to a new file after reaching `file_tokens` tokens,
    and documents never span files. Empty input produces an empty index.

    `by_word` encodes each distinct word once, which is much faster. It requires a tokenizer that
    discards whitespace and raises ValueError otherwise.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    encoder = _CachingEncoder(
        Tokenizer.from_str(Path(tokenizer_path).read_text("utf-8")), by_word
    )
    id_type = np.min_scalar_type(max(encoder.largest_id, end_id))
    layout = _FileLayout(
        FileSystemClient(spark).absolute(folder),
        sequence_length,
        file_tokens,
        id_type,
        end_id,
    )
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Prevent every task from starting one tokenizer thread per core, each with its own cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoded = (
            (
                batch["doc_id"][row_slice],
                broadcast_encoder.value.encode(batch["text"][row_slice]),
            )
            for batch in batches
            for row_slice in iter_slices(batch["text"], min(_SLICE_BYTES, file_tokens))
        )
        for file_number, first_slice in enumerate(encoded):
            writer = _FileWriter(layout, TaskContext.get().partitionId(), file_number)
            yield pa.RecordBatch.from_pylist(
                [writer.fill(chain([first_slice], encoded))], _FILE_ENTRY_SCHEMA
            )
        release_memory()

    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )
    sorted_docs = (
        texts.withColumn("tie", xxhash64("text"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
    )
    # An unpartitioned window is safe here because there is only one row per file.
    preceding_files = Window.orderBy("part", "number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    index = sorted_docs.mapInArrow(write_partition, _FILE_ENTRY_DDL).withColumns(
        {
            "first_token": coalesce(F.sum("n_tokens").over(preceding_files), lit(0)),
            "first_sequence": coalesce(
                F.sum("n_sequences").over(preceding_files), lit(0)
            ),
        }
    )
    index.drop("part", "number").write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document, with `doc_id`, `token_ids` and the global token offset `start`.

    `packed_ids` contains the same token ids as little-endian unsigned 32-bit integers.
    """
    prepare_workers(spark)
    root = FileSystemClient(spark).absolute(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _open(f"{root}/{entry['file']}") as source:
                yield from _unpack_documents(
                    pa.ipc.open_stream(source), entry["first_token"]
                )
        release_memory()

    index = spark.read.parquet(f"{folder}/index").select("file", "first_token")
    partitioned_index = index.repartition(max(1, index.count()))
    output_schema = (
        "doc_id bigint, start bigint, token_ids array<int>, packed_ids binary"
    )
    return partitioned_index.mapInArrow(read_partition, output_schema)


class TokenSequences(Sequence):
    """Random access to the sequences in a folder, for training without Spark.

    Each item is an (input ids, attention mask) pair. Local files are memory-mapped, in which case
    both arrays are zero-copy views of the file.
    """

    def __init__(self, folder: str) -> None:
        fs, path = _locate(f"{folder}/index")
        self._index = pq.read_table(path, filesystem=fs).sort_by("first_sequence")
        self._firsts = lengths_to_offsets(self._index["n_sequences"].to_numpy())
        self._folder = folder

    def __len__(self) -> int:
        return int(self._firsts[-1])

    def __getitem__(self, number: int) -> tuple[pa.Array, pa.BooleanArray]:
        number = range(len(self))[number]
        file_idx = bisect_right(self._firsts, number) - 1
        batch_size = self._index["batch_sequences"][file_idx].as_py()
        batch_idx, row_idx = divmod(number - int(self._firsts[file_idx]), batch_size)
        source, schema = _open_with_schema(
            f"{self._folder}/{self._index['file'][file_idx]}"
        )
        position = self._index["batch_positions"][file_idx][batch_idx].as_py()
        message = pa.ipc.read_message(
            source.get_stream(position, source.size() - position)
        )
        batch = pa.ipc.read_record_batch(message, schema)
        return (
            batch["input_ids"][row_idx].values,
            batch["attention_mask"][row_idx].values,
        )


class _CachingEncoder:
    """Tokenizer wrapper that caches the first words seen, which tend to include the common ones."""

    def __init__(self, tokenizer: Tokenizer, by_word: bool) -> None:
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._tokenizer, self._space_id = tokenizer, None
        self.largest_id = max(tokenizer.get_vocab().values())
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        if by_word:
            probe = pa.array([" It's a  probe,\tof 12 34\r\nwords. "])
            expected = self.encode(probe)
            # Use a space token as a delimiter so that many words can be encoded in one call.
            tokenizer.add_special_tokens([" "])
            self._space_id = tokenizer.token_to_id(" ")
            if self.encode(probe) != expected:
                raise ValueError(
                    "This tokenizer encodes white space, so it can't work by word"
                )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._space_id is None:
            return pa.array(map(self._encode_text, texts.to_pylist()), self._ids.type)
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        n_cached = len(self._words)
        dict_array = pa.concat_arrays(
            [self._words, words.flatten()]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._encode_words(dict_array.dictionary[n_cached:])]
        )
        self._words, self._ids = (
            dict_array.dictionary[:_MAX_CACHED_WORDS],
            ids[:_MAX_CACHED_WORDS],
        )
        return concat_lists_by_row(
            ids.take(dict_array.indices[n_cached:]), words.offsets.to_numpy()
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        batch_offsets = np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words))
        lines = pc.binary_join(list_array(words, batch_offsets), " ").to_pylist()
        ids = np.concatenate(
            [self._encode_text(""), *(self._encode_text(f"{x} ") for x in lines)]
        )
        spaces = np.flatnonzero(ids == self._space_id)
        return list_array(
            np.delete(ids, spaces), np.append(0, spaces - np.arange(len(words)))
        )

    def _encode_text(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.int32)


@dataclass(frozen=True)
class _FileLayout:
    folder: str
    sequence_length: int
    file_tokens: int
    id_type: np.dtype
    end_id: int

    @property
    def batch_sequences(self) -> int:
        return max(1, min(_BATCH_TOKENS, self.file_tokens // 4) // self.sequence_length)

    @property
    def schema(self) -> pa.Schema:
        return pa.schema(
            {
                "input_ids": pa.list_(
                    pa.from_numpy_dtype(self.id_type), self.sequence_length
                ),
                "attention_mask": pa.list_(pa.bool_(), self.sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            }
        )


class _FileWriter:
    """Packs documents into one file, buffering token ids only until they fill a batch."""

    def __init__(self, layout: _FileLayout, part: int, number: int) -> None:
        self._layout = layout
        self._ids = np.empty(0, layout.id_type)
        self._doc_ids = pa.array([], pa.int64())
        self._doc_ends = np.empty(0, np.int64)
        self._entry = {
            "part": part,
            "number": number,
            "file": f"tokens-{part:06d}-{number:04d}-{uuid4().hex}.arrows",
            "n_documents": 0,
            "n_tokens": 0,
            "n_sequences": 0,
            "batch_sequences": layout.batch_sequences,
            "batch_positions": [],
        }

    def fill(self, documents: Iterator[tuple[pa.Array, pa.ListArray]]) -> dict:
        """Write `documents` until the file is full or the input ends, and return its index entry."""
        layout = self._layout
        batch_tokens = layout.batch_sequences * layout.sequence_length
        fs, folder = _locate(layout.folder)
        fs.create_dir(folder)
        with (
            fs.open_output_stream(f"{folder}/{self._entry['file']}") as sink,
            pa.ipc.new_stream(sink, layout.schema) as stream,
        ):

            def write_batch(batch: pa.RecordBatch) -> None:
                stream.write_batch(batch)
                position = sink.tell() - pa.ipc.get_record_batch_size(batch)
                self._entry["batch_positions"].append(position)
                self._entry["n_sequences"] += len(batch)

            for doc_ids, token_ids in documents:
                self._hold(doc_ids, token_ids)
                while len(self._ids) >= batch_tokens:
                    write_batch(self._take(batch_tokens))
                if self._entry["n_tokens"] >= layout.file_tokens:
                    break
            if len(self._ids):
                write_batch(self._take(len(self._ids)))
        return self._entry

    def _hold(self, doc_ids: pa.Array, token_ids: pa.ListArray) -> None:
        ids, offsets = flat_items(token_ids)
        ids = np.insert(
            ids.astype(self._layout.id_type), offsets[1:], self._layout.end_id
        )
        ends = len(self._ids) + np.cumsum(np.diff(offsets) + 1)
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._doc_ends = np.concatenate([self._doc_ends, ends])
        self._ids = np.concatenate([self._ids, ids])
        self._entry["n_documents"] += len(doc_ids)
        self._entry["n_tokens"] += len(ids)

    def _take(self, n_tokens: int) -> pa.RecordBatch:
        length = self._layout.sequence_length
        padded = np.pad(self._ids[:n_tokens], (0, -n_tokens % length))
        doc_offsets = np.searchsorted(
            self._doc_ends, np.arange(0, len(padded) + 1, length), "right"
        )
        n_docs = doc_offsets[-1]
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
            pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(padded)) < n_tokens), length
            ),
            list_array(self._doc_ids[:n_docs], doc_offsets),
            list_array(
                ((self._doc_ends[:n_docs] - 1) % length + 1).astype(np.int32),
                doc_offsets,
            ),
        ]
        self._ids = self._ids[n_tokens:]
        self._doc_ids, self._doc_ends = (
            self._doc_ids[n_docs:],
            self._doc_ends[n_docs:] - n_tokens,
        )
        return pa.record_batch(columns, schema=self._layout.schema)


def _unpack_documents(
    batches: Iterator[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    """Reconstruct documents from the packed sequences of one file."""
    remainder = np.empty(0, np.int32)
    for batch in batches:
        mask = batch["attention_mask"].flatten()
        input_ids = (
            batch["input_ids"].flatten().filter(mask).cast(pa.int32()).to_numpy()
        )
        ends, doc_offsets = flat_items(batch["doc_ends"])
        ends = (
            len(remainder)
            + offsets_to_row_indices(doc_offsets) * batch["input_ids"].type.list_size
            + ends
        )
        ids = np.concatenate([remainder, input_ids])
        offsets = np.append(0, ends)
        token_ids = list_array(ids[: offsets[-1]], offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start + offsets[:-1],
                "token_ids": token_ids,
                "packed_ids": pack_uint32(token_ids),
            }
        )
        remainder = ids[offsets[-1] :]
        start = start + offsets[-1]


def _locate(path: str) -> tuple[FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return LocalFileSystem(use_mmap=True), os.path.abspath(
            path.removeprefix("file:")
        )
    return FileSystem.from_uri(path)


def _open(path: str) -> pa.NativeFile:
    fs, resolved_path = _locate(path)
    return fs.open_input_file(resolved_path)


@lru_cache(_MAX_OPEN_FILES)
def _open_with_schema(path: str) -> tuple[pa.NativeFile, pa.Schema]:
    source = _open(path)
    return source, pa.ipc.read_schema(source)
