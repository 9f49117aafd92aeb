"""Byte-level BPE encoding and decoding from a `.tiktoken` rank file, matching tiktoken's output.

Texts are pre-tokenized into pieces by a regex. The distinct pieces of a batch are bucketed by
length, and each bucket is a padded matrix of ids. In every pass each row merges its leftmost
lowest-rank pair and shifts left, the two new pairs are looked up in a hash table, and finished rows
are removed. Very long pieces use the same matrices as overlapping windows; see `long_pieces`.
"""

import base64
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col

from amberline.llm.arrays import (
    IntHashTable,
    binary_array,
    flat_bytes,
    flat_items,
    list_array,
    lengths_to_offsets,
    pack_uint32,
    concat_ranges,
    concat_lists_by_row,
)
from amberline.llm.columns import restore_columns, stash_columns, sanitize_text
from amberline.llm.long_pieces import encode_in_windows
from amberline.llm.pieces import SPLIT_PATTERN, split_pieces
from amberline.llm.workers import make_arrow_udf, struct_array

_BUCKET_WIDTHS = np.array(
    [4, *(width << shift for shift in range(28) for width in (8, 12))]
)
_MAX_UNWINDOWED_PIECE_BYTES = 256
_NO_MERGE = np.iinfo(np.int32).max


def encode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add `token_ids` for each text, without truncation or special tokens.

    Null and empty texts produce no ids. When pairs tie in rank, the leftmost is merged. All rows,
    including duplicates, and other columns are preserved; an existing `token_ids` is replaced.
    """
    encoder = Encoder(read_ranks(ranks_path), pattern)
    encode_udf = make_arrow_udf(docs.sparkSession, encoder.encode, "array<int>")
    return docs.withColumn("token_ids", encode_udf(sanitize_text()))


def decode(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column.

    Null lists and null ids within a list produce no bytes. An unknown id raises an error.
    """
    decode_udf = make_arrow_udf(
        df.sparkSession, Decoder(read_ranks(ranks_path)).decode, "binary"
    )
    return df.withColumn(
        "decoded", decode_udf(array_compact(coalesce("token_ids", array())))
    )


def round_trip(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Apply `encode` and `decode` using one Python worker per task instead of two.

    Also adds `packed_ids`, the ids as little-endian unsigned 32-bit integers.
    """
    ranks = read_ranks(ranks_path)
    round_trip_udf = make_arrow_udf(
        docs.sparkSession,
        partial(_round_trip, Encoder(ranks, pattern), Decoder(ranks)),
        "token_ids array<int>, packed_ids binary, decoded binary",
    )
    encoded = stash_columns(docs, coded=round_trip_udf(sanitize_text()))
    outputs = {
        name: col("coded")[name] for name in ("token_ids", "packed_ids", "decoded")
    }
    return restore_columns(encoded, docs, **outputs)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping. A token's rank is also its id."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Decoder:
    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._tokens = _tokens_by_id(ranks)

    def decode(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        ids, offsets = flat_items(token_ids)
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("A token id is not in the vocabulary")
        content, token_offsets = flat_bytes(tokens)
        return binary_array(content, token_offsets[offsets]).cast(pa.binary())


class Encoder:
    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self._pattern = pattern
        self._tokens = _tokens_by_id(ranks)
        self._token_lengths = pc.binary_length(self._tokens).to_pylist()
        self._padding = len(self._tokens)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = IntHashTable(missing=_NO_MERGE)
        self._pairs.add(left << 32 | right, merged)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces = split_pieces(texts, self._pattern)
        dict_array = pieces.values.dictionary_encode()
        return concat_lists_by_row(
            self._encode_pieces(dict_array.dictionary).take(dict_array.indices),
            pieces.offsets,
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        content, offsets = flat_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # Each piece's token ids overwrite its leading byte ids in place.
        ids = self._byte_ids[content]
        counts = lengths.copy()

        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        is_token = (vocab_ids >= 0) & (lengths > 0)
        ids[starts[is_token]], counts[is_token] = vocab_ids[is_token], 1

        is_long = counts > _MAX_UNWINDOWED_PIECE_BYTES
        self._merge(ids, starts, counts, np.flatnonzero((counts > 1) & ~is_long))
        long_pieces = pieces.filter(is_long).to_pylist()
        long_piece_ids = encode_in_windows(
            long_pieces, self._merge_windows, self._token_lengths
        )
        for piece, merged in zip(np.flatnonzero(is_long), long_piece_ids):
            ids[starts[piece] : starts[piece] + len(merged)], counts[piece] = (
                merged,
                len(merged),
            )
        return list_array(
            ids[concat_ranges(starts, counts)], lengths_to_offsets(counts)
        )

    def _merge_windows(self, windows: list[bytes]) -> list[list[int]]:
        content, offsets = flat_bytes(pa.array(windows))
        ids = self._byte_ids[content]
        starts = offsets[:-1]
        counts = np.diff(offsets)
        self._merge(ids, starts, counts, np.arange(len(windows)))
        return list_array(
            ids[concat_ranges(starts, counts)], lengths_to_offsets(counts)
        ).to_pylist()

    def _merge(
        self,
        ids: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
        indices: np.ndarray,
    ) -> None:
        """Merge the segments of `ids` selected by `indices` in place and update their `counts`."""
        widths = _BUCKET_WIDTHS[np.searchsorted(_BUCKET_WIDTHS, counts[indices])]
        for width in np.unique(widths):
            bucket = indices[widths == width]
            matrix = np.full((len(bucket), width), self._padding, np.int32)
            is_filled = np.arange(width) < counts[bucket, None]
            matrix[is_filled] = ids[concat_ranges(starts[bucket], counts[bucket])]
            for finished, rows in self._merge_rows(bucket, matrix):
                is_filled = rows != self._padding
                counts[finished] = is_filled.sum(axis=1)
                ids[concat_ranges(starts[finished], counts[finished])] = rows[is_filled]

    def _merge_rows(
        self, indices: np.ndarray, matrix: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply merges until none remain, yielding `indices` and their rows as they finish."""
        # Pad one column on each side so that every merged token has two neighbours.
        matrix = np.pad(matrix, ((0, 0), (1, 1)), constant_values=self._padding)
        ranks = self._rank(matrix[:, :-1], matrix[:, 1:])
        while len(indices):
            pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(indices)), pos]
            if (done := merged == _NO_MERGE).any():
                yield indices[done], matrix[done]
                indices = indices[~done]
                matrix = matrix[~done]
                ranks = ranks[~done]
                pos, merged = pos[~done], merged[~done]
            rows = np.arange(len(indices))
            is_before_merge = np.arange(ranks.shape[1]) < pos[:, None]
            matrix = np.where(is_before_merge, matrix[:, :-1], matrix[:, 1:])
            ranks = np.where(is_before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            matrix[rows, pos] = merged
            ranks[rows, pos - 1] = self._rank(matrix[rows, pos - 1], merged)
            ranks[rows, pos] = self._rank(merged, matrix[rows, pos + 1])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get((left.astype(np.int64) << 32 | right).ravel()).reshape(
            left.shape
        )


def _round_trip(encoder: Encoder, decoder: Decoder, texts: pa.Array) -> pa.StructArray:
    ids = encoder.encode(texts)
    return struct_array(
        token_ids=ids, packed_ids=pack_uint32(ids), decoded=decoder.decode(ids)
    )


def _tokens_by_id(ranks: dict[bytes, int]) -> pa.LargeBinaryArray:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.large_binary())
