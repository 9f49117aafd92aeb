"""Ragged arrays stored as flat values and offsets: row `i` is `flat[offsets[i]:offsets[i + 1]]`."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

ASCII_WHITE_SPACE = b" \t\n\v\f\r"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes in `strings`, along with the row offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flat_items(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened numeric values of `lists`, along with the row offsets."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def pack_uint32(lists: pa.ListArray) -> pa.BinaryArray:
    """Serialize each list as little-endian unsigned 32-bit integers."""
    items, offsets = flat_items(lists)
    return binary_array(items.astype("<u4"), 4 * offsets).cast(pa.binary())


def concat_lists_by_row(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists that belong to each row."""
    items, inner_offsets = flat_items(lists)
    return list_array(items, inner_offsets[offsets])


class Words(NamedTuple):
    """Words in a batch: their bytes, start positions in the flat text, lengths and row offsets."""

    values: pa.LargeBinaryArray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, separators: Iterable[int]) -> Words:
    """Lowercase ASCII letters and split each text into words on the ASCII `separators`."""
    data, offsets = flat_bytes(texts)
    separators = bytes(separators)
    lowercased = data.tobytes().lower()
    in_word = np.frombuffer(
        lowercased.translate(bytes(b not in separators for b in range(256))), bool
    )
    is_continuation = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=is_continuation[1:-1])
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    lengths = np.flatnonzero(in_word & ~is_continuation[1:]) + 1 - starts
    word_bytes = np.frombuffer(lowercased.translate(None, separators), np.uint8)
    values = binary_array(word_bytes, lengths_to_offsets(lengths))
    return Words(values, starts, lengths, np.searchsorted(starts, offsets))


class IntHashTable:
    """A vectorized linear-probing hash table that maps non-negative integers to integers."""

    _FREE = -1
    # Fibonacci hashing multiplier: 2**64 divided by the golden ratio, as a signed integer.
    _MULTIPLIER = np.int64(-0x61C8864680B583EB)

    def __init__(self, missing: int, value_type: type = np.int32) -> None:
        self._missing = missing
        self._size = 0
        self._allocate(4, value_type)

    def __len__(self) -> int:
        return self._size

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or `missing` if the key is not found."""
        slots = self._home(keys)
        slot_keys = self._keys[slots]
        probing = np.flatnonzero((slot_keys != keys) & (slot_keys != self._FREE))
        while len(probing):
            slots[probing] = next_slots = (slots[probing] + 1) & self._last_slot
            slot_keys = self._keys[next_slots]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys != self._FREE)]
        return self._values[slots]

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        self._size += len(keys)
        if 2 * self._size > len(self._keys):
            is_occupied = self._keys != self._FREE
            keys = np.concatenate([self._keys[is_occupied], keys])
            values = np.concatenate([self._values[is_occupied], values])
            self._allocate((3 * self._size).bit_length(), self._values.dtype)
        slots = self._home(keys)
        while len(keys):
            is_free = self._keys[slots] == self._FREE
            self._keys[slots[is_free]] = keys[is_free]
            is_inserted = self._keys[slots] == keys
            self._values[slots[is_inserted]] = values[is_inserted]
            keys = keys[~is_inserted]
            values = values[~is_inserted]
            slots = (slots[~is_inserted] + 1) & self._last_slot

    def _allocate(self, bits: int, value_type: type) -> None:
        self._shift, self._last_slot = 64 - bits, (1 << bits) - 1
        self._keys = np.full(1 << bits, self._FREE, np.int64)
        self._values = np.full(1 << bits, self._missing, value_type)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys * self._MULTIPLIER >> self._shift) & self._last_slot
