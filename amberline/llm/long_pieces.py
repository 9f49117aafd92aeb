"""Exact BPE encoding of long pieces, using overlapping windows that fit into short rows.

Encoding a row is quadratic in its width, so a megabyte-long piece can't be a single row. However, a
token sequence is the BPE encoding of its bytes if that holds for every adjacent pair: the first
merge across a token boundary would also occur for that pair in isolation. Two windows can therefore
be joined wherever both have the same token at the same offset.

Boundaries divide the piece at a fixed stride. Each window extends one stride past its boundary, and
the next starts at the token covering that boundary. If it encodes that token differently, the
stride was too short and is doubled. Each window's start thus depends on the previous window. To
still encode in batches, starts are guessed and then corrected, which converges in a few passes.
"""

from array import array
from bisect import bisect
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

_FIRST_STEP = 32
# Chunk size: the number of input bytes whose windows are held in memory at once.
_STRETCH = 1 << 17

# Maps each window to its token ids and their start offsets.
_WindowCache = dict[bytes, tuple[list[int], list[int]]]


def encode_in_windows(
    pieces: Sequence[bytes],
    encode_batch: Callable[[list[bytes]], list[list[int]]],
    token_lengths: Sequence[int],
) -> list[array]:
    """Encode each piece in windows, returning the same ids as `encode_batch` on the whole piece."""
    states = [_PieceEncodingState(piece) for piece in pieces]
    pending = list(states)
    while pending:
        batch, batch_bytes, cache = [], 0, {}
        while pending and batch_bytes < _STRETCH:
            batch.append(pending.pop())
            batch_bytes += batch[-1].bytes_left
        while uncached := list(
            {w for state in batch for w, *_ in state.ahead(cache)} - cache.keys()
        ):
            for window, ids in zip(uncached, encode_batch(uncached)):
                cache[window] = ids, [
                    0,
                    *accumulate(map(token_lengths.__getitem__, ids)),
                ]
        pending += [state for state in batch if not state.advance(cache)]
    return [state.ids for state in states]


class _PieceEncodingState:
    """Encoding progress for one piece. `ids` runs through the first token of the next window."""

    def __init__(self, piece: bytes) -> None:
        self._piece = piece
        self._begin(_FIRST_STEP)

    @property
    def bytes_left(self) -> int:
        return len(self._piece) - self._start

    def ahead(self, cache: _WindowCache) -> Iterator[tuple[bytes, int, int]]:
        """Yield `(window, start, boundary)` for each window in the next chunk."""
        start, stride = self._start, self._step
        for boundary in range(self._line, self._line + _STRETCH, stride):
            window = self._piece[start : boundary + stride]
            yield window, start, boundary
            if boundary + stride >= len(self._piece):
                return
            if window in cache:
                _, offsets = cache[window]
                start += offsets[bisect(offsets, boundary - start) - 1]
            else:
                start = boundary

    def advance(self, cache: _WindowCache) -> bool:
        """Consume the next chunk, whose windows must be cached. Return whether the piece is done."""
        for window, start, boundary in self.ahead(cache):
            ids, offsets = cache[window]
            if self.ids and self.ids.pop() != ids[0]:
                self._begin(2 * self._step)
                return False
            if boundary + self._step >= len(self._piece):
                self.ids.extend(ids)
                return True
            n_accepted = bisect(offsets, boundary - start)
            self.ids.extend(ids[:n_accepted])
            self._start, self._line = (
                start + offsets[n_accepted - 1],
                boundary + self._step,
            )
        return False

    def _begin(self, stride: int) -> None:
        self.ids, self._start, self._line, self._step = array("i"), 0, stride, stride
