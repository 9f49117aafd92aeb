"""Compute exact token counts with a compiled byte-level transducer, without materializing tokens.

Texts are split into short chunks, and each vectorized step advances thousands of chunks by one
byte. Each chunk gets a state map from its candidate entry states to the resulting exit state and
token count. A parallel prefix scan composes the maps into cumulative counts, so one very large text
is counted as fast as many small ones.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from amberline.llm.arrays import (
    IntHashTable,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from amberline.llm.columns import sanitize_text
from amberline.llm.transducer import END_OF_TEXT, START_STATE, Transducer, Vocabulary
from amberline.llm.workers import make_arrow_udf

_CHUNK_BYTES = 128
_CHUNKS_AT_ONCE = 12_288
# States depend mostly on recent input, so this lookback nearly always predicts a chunk's entry state.
_LOOKBACK_BYTES = 20


def count_tokens(
    docs: DataFrame, tokenizer_path: str, *, max_transitions: int = 1_000_000
) -> DataFrame:
    """Add `n_bytes` and `n_tokens` columns using a byte-level BPE `tokenizers` file.

    Special tokens in the text count as one token each, and none are inserted. Null or empty text
    has zero tokens, and long texts are not truncated. All input rows and columns are returned,
    including duplicate rows. Existing columns with the output names are overwritten.

    A worker clears its transition cache once it exceeds `max_transitions`, which bounds memory use
    without affecting the counts.
    """
    counter = TokenCounter(Vocabulary(tokenizer_path), max_transitions)
    count_udf = make_arrow_udf(
        docs.sparkSession, counter.count, "bigint", slice_bytes=6 << 20
    )
    n_bytes = octet_length(sanitize_text()).cast("bigint")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": count_udf(sanitize_text())}
    )


class _StateMaps(NamedTuple):
    """One row per (chunk, entry state). `successor` is the next chunk's row for the exit state."""

    exit: np.ndarray
    emitted: np.ndarray
    successor: np.ndarray


class TokenCounter:
    def __init__(self, vocabulary: Vocabulary, max_transitions: int) -> None:
        self._transducer = Transducer(vocabulary)
        self._max_transitions = max_transitions

    def count(self, texts: pa.Array) -> pa.Array:
        chunks, offsets = _split_into_chunks(texts)
        totals = np.zeros(len(chunks) + 1, np.int64)
        state = START_STATE
        for start in range(0, len(chunks), _CHUNKS_AT_ONCE):
            if len(self._transducer) > self._max_transitions:
                state = self._transducer.forget_all_but(state)
            batch = chunks[start : start + _CHUNKS_AT_ONCE]
            cumulative_counts, state = _prefix_scan(
                self._state_maps(batch, state), len(batch)
            )
            totals[start + 1 : start + 1 + len(batch)] = (
                totals[start] + cumulative_counts
            )
        return pa.array(np.diff(totals[offsets]))

    def _state_maps(self, chunks: np.ndarray, initial_state: int) -> _StateMaps:
        """Evaluate each chunk from its predicted state and all of the previous chunk's exit states."""
        predicted, _ = self._run(
            chunks[:-1, -_LOOKBACK_BYTES:], np.full(len(chunks) - 1, START_STATE)
        )
        predicted = np.append(initial_state, predicted)
        pending_keys = np.arange(len(chunks)) << 32 | predicted
        key_to_row, results = IntHashTable(missing=-1), []
        while len(pending_keys):
            key_to_row.add(pending_keys, len(key_to_row) + np.arange(len(pending_keys)))
            chunk_ids = pending_keys >> 32
            exit_states, emitted = self._run(
                chunks[chunk_ids], pending_keys & 0xFFFFFFFF
            )
            next_keys = (chunk_ids + 1) << 32 | exit_states
            results.append((exit_states, emitted, next_keys))
            unmapped = next_keys[
                (key_to_row.get(next_keys) < 0) & (chunk_ids + 1 < len(chunks))
            ]
            pending_keys = _expand_entry_states(unmapped, predicted)
            pending_keys = pending_keys[key_to_row.get(pending_keys) < 0]
        exit_states, emitted, next_keys = map(np.concatenate, zip(*results))
        return _StateMaps(exit_states, emitted, key_to_row.get(next_keys))

    def _run(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        total = np.zeros(len(chunks), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            states, emitted = self._transducer.step(states, symbols)
            total += emitted
        return states, total


def _split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk matrix and per-text offsets. END_OF_TEXT pads each text's last chunk."""
    content, offsets = flat_bytes(texts)
    lengths = np.diff(offsets)
    padding = _CHUNK_BYTES - lengths % _CHUNK_BYTES
    run_lengths = np.column_stack([lengths, padding]).ravel()
    is_text = np.repeat(np.tile([True, False], len(lengths)), run_lengths)
    chunks = np.full(len(is_text), END_OF_TEXT, np.uint8)
    chunks[is_text] = content
    return chunks.reshape(-1, _CHUNK_BYTES), lengths_to_offsets(
        (lengths + padding) // _CHUNK_BYTES
    )


def _expand_entry_states(entry_keys: np.ndarray, predicted: np.ndarray) -> np.ndarray:
    """Expand (chunk, entry state) keys to all chunks with the same predicted state.

    In periodic text the lookback cannot determine the phase, so a misprediction for one chunk
    repeats in all of them. Correcting them individually would take one pass per chunk.
    """
    corrections = np.unique(predicted[entry_keys >> 32] << 32 | entry_keys & 0xFFFFFFFF)
    mispredicted, corrected = np.divmod(corrections, 1 << 32)
    sort_order = np.argsort(predicted)
    low, high = np.searchsorted(predicted[sort_order], [mispredicted, mispredicted + 1])
    return sort_order[concat_ranges(low, high - low)] << 32 | corrected.repeat(
        high - low
    )


def _prefix_scan(maps: _StateMaps, n_chunks: int) -> tuple[np.ndarray, int]:
    """Return the cumulative token count per chunk and the final state, starting from row 0.

    Uses pointer doubling: each pass composes every map with the next map of equal span. Maps that
    span `k` chunks extend the resolved path from the first `k` chunks to the next `k`. Values past
    the last chunk are invalid and are truncated.
    """
    emitted, successor = maps.emitted, maps.successor
    path = np.zeros(1, np.int64)
    prefix_counts = np.zeros(1, np.int64)
    while len(path) < n_chunks:
        prefix_counts = np.append(prefix_counts, prefix_counts + emitted[path])[
            :n_chunks
        ]
        path = np.append(path, successor[path])[:n_chunks]
        emitted = emitted + emitted[successor]
        successor = successor[successor]
    return prefix_counts + maps.emitted[path], int(maps.exit[path[-1]])
