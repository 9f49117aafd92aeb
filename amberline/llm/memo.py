"""Memoization for vectorized functions over Arrow arrays."""

from collections.abc import Callable

import pyarrow as pa


class BatchMemoizer:
    """Memoize `compute`, calling it only with the distinct keys that are not already cached.

    While the cache exceeds `max_bytes`, its newer half is evicted, since frequent keys tend to
    appear early.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array], max_bytes: int) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._keys: list[pa.Array] = []
        self._values: list[pa.Array] = []

    def __call__(self, keys: pa.Array) -> pa.Array:
        n_cached = sum(map(len, self._keys))
        # Dictionary indices are assigned in order of appearance, so cached keys keep their indices.
        encoded = pa.concat_arrays([*self._keys, keys]).dictionary_encode()
        distinct_keys = encoded.dictionary
        values = pa.concat_arrays(
            [*self._values, self._compute(distinct_keys[n_cached:])]
        )
        result = values.take(encoded.indices[n_cached:])
        while (
            len(distinct_keys)
            and distinct_keys.nbytes + values.nbytes > self._max_bytes
        ):
            distinct_keys, values = (
                distinct_keys[: len(distinct_keys) // 2],
                values[: len(distinct_keys) // 2],
            )
        self._keys, self._values = [distinct_keys], [values]
        return result
