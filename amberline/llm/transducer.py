"""A byte-level BPE tokenizer compiled into a deterministic transducer from bytes to token counts.

Each state tracks the input that is still unresolved:

- buffered bytes that may form a character or a special token;
- buffered characters whose pre-tokenizer piece depends on lookahead;
- the character class of the current piece, and its candidate tokenizations.

The candidates are tracked by weighted subset construction. A token sequence is the BPE encoding of
its bytes if and only if every adjacent pair is compatible, so a candidate needs only its last
complete token, the bytes after it, and its token count. Each transition emits the count common to
all candidates. The state space is finite but too large to enumerate, so transitions are compiled
lazily on first use.
"""

import json
import marshal
from pathlib import Path

import numpy as np
import pyarrow as pa

from amberline.llm.arrays import IntHashTable
from amberline.llm.pieces import CONTRACTIONS, SPACE, classify_characters

START_STATE = 0
# Sentinel that never occurs in valid UTF-8. It flushes pending tokens and resets to START_STATE.
END_OF_TEXT = 0xFF

# Character class for a piece that cannot be extended.
_CLOSED = 0
_NO_TOKEN = -1
_EMPTY_PIECE = ((_NO_TOKEN, b"", 0),)
# States are stored serialized. This marshal version produces identical bytes for equal values.
_MARSHAL_VERSION = 2
_SERIALIZED_START_STATE = marshal.dumps(
    (b"", "", _CLOSED, _EMPTY_PIECE), _MARSHAL_VERSION
)


class Vocabulary:
    """The merges and special tokens of a `tokenizers` file. Tokens are numbered in merge order."""

    def __init__(self, path: str) -> None:
        spec = json.loads(Path(path).read_text("utf-8"))
        _require_plain_byte_level_bpe(spec)
        self.specials = {token["content"].encode() for token in spec["added_tokens"]}
        self.special_prefixes = {
            s[:end] for s in self.specials for end in range(1, len(s))
        }
        self._kinds: dict[str, int] = {}
        self._merged: dict[tuple[int, int], int] = {}
        self._parts = [(byte, byte) for byte in range(256)]
        tokens = {bytes([byte]): byte for byte in range(256)}
        byte_decoder = _byte_alphabet()
        for merge in spec["model"]["merges"]:
            parts = merge.split(" ") if isinstance(merge, str) else merge
            left, right = (
                part.translate(byte_decoder).encode("latin-1") for part in parts
            )
            pair = tokens.get(left), tokens.get(right)
            if None in pair or left + right in tokens or not self.may_follow(*pair):
                raise ValueError(
                    f"The merge {merge} does not continue the merges before it"
                )
            tokens[left + right] = self._merged[pair] = len(self._parts)
            self._parts.append(pair)
        # Map each token prefix to its token id, or to _NO_TOKEN if it is not a complete token.
        self.prefixes = {
            t[:end]: _NO_TOKEN for t in tokens for end in range(1, len(t))
        } | tokens

    def may_follow(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenated bytes of two tokens as that same pair.

        Undoes their merges in reverse order, checking for an earlier merge across the boundary.
        """
        rank_limit = no_merge_rank = len(self._parts)
        while self._merged.get((left, right), no_merge_rank) >= rank_limit:
            if left < 256 and right < 256:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                # Equal-rank merges apply left to right, so the one across the boundary goes first.
                rank_limit = right + 1
                right = self._parts[right][0]
        return False

    def kind(self, character: str) -> int:
        """Return the character's class in the pre-tokenizer split pattern."""
        if (char_class := self._kinds.get(character)) is None:
            char_class = self._kinds[character] = classify_characters(
                pa.array([character])
            ).item()
        return char_class


class Transducer:
    """Lazily compiled transition table from (state, byte) to (next state, emitted token count)."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._clear()

    def __len__(self) -> int:
        return len(self._transitions)

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one byte, returning the next states and emitted token counts."""
        keys = states << 8 | symbols
        transitions = self._transitions.get(keys)
        if len(cache_misses := np.flatnonzero(transitions < 0)):
            new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
            compiled = np.array([self._compile(key) for key in new_keys.tolist()])
            self._transitions.add(new_keys, compiled)
            transitions[cache_misses] = compiled[inverse]
        return transitions >> 32, transitions & 0xFFFFFFFF

    def forget_all_but(self, state: int) -> int:
        """Clear the transition cache to free memory, and return the new id of `state`."""
        serialized_state = self._states[state]
        self._clear()
        return self._number(serialized_state)

    def _clear(self) -> None:
        self._transitions = IntHashTable(missing=-1, value_type=np.int64)
        self._states, self._numbers = [_SERIALIZED_START_STATE], {
            _SERIALIZED_START_STATE: START_STATE
        }

    def _number(self, state: bytes) -> int:
        if (state_id := self._numbers.get(state)) is None:
            state_id = self._numbers[state] = len(self._states)
            self._states.append(state)
        return state_id

    def _compile(self, key: int) -> int:
        transition = _Transition(
            self._vocabulary, *marshal.loads(self._states[key >> 8])
        )
        transition.read_byte(key & 0xFF)
        next_state = marshal.dumps(
            (transition.raw, transition.held, transition.run, transition.readings),
            _MARSHAL_VERSION,
        )
        return self._number(next_state) << 32 | transition.emitted


class _Transition:
    """Mutable state used to compute the transition for one input byte."""

    __slots__ = ("vocabulary", "raw", "held", "run", "readings", "emitted")

    def __init__(
        self,
        vocabulary: Vocabulary,
        raw: bytes,
        pending: str,
        piece_class: int,
        candidates: tuple,
    ) -> None:
        self.vocabulary = vocabulary
        self.raw = raw
        self.held = pending
        self.run = piece_class
        self.readings = candidates
        self.emitted = 0

    def read_byte(self, byte: int) -> None:
        """Buffer a byte and consume complete characters that cannot be part of a special token."""
        is_end = byte == END_OF_TEXT
        raw = self.raw if is_end else self.raw + bytes([byte])
        while raw and (is_end or raw not in self.vocabulary.special_prefixes):
            if raw in self.vocabulary.specials:
                self.emitted += 1
                raw, is_end = b"", True
                break
            width = 1 + (raw[0] >= 0xC0) + (raw[0] >= 0xE0) + (raw[0] >= 0xF0)
            if len(raw) < width:
                break
            # If the input starts mid-character, skip the remaining UTF-8 continuation bytes.
            self.held += raw[:width].decode(errors="ignore")
            raw = raw[width:]
        self.raw = raw
        while self.held and self._place_next(is_end):
            pass
        if is_end:
            self._begin_piece(_CLOSED)

    def _place_next(self, is_end: bool) -> bool:
        """Assign the next buffered character to a piece, or return False if it needs lookahead."""
        pending = self.held
        classify = self.vocabulary.kind
        consumed = pending[0]
        char_class = classify(consumed)
        if char_class == SPACE:
            if self.run != SPACE:
                self._begin_piece(SPACE)
            if len(pending) == 1 and not is_end:
                return False
            # The last character of a whitespace run starts the next piece if it is a plain space.
            # Otherwise it forms its own piece.
            if len(pending) > 1 and (next_class := classify(pending[1])) != SPACE:
                self._begin_piece(next_class if consumed == " " else _CLOSED)
        elif char_class != self.run:
            self._begin_piece(_CLOSED)
            if pending.startswith(CONTRACTIONS):
                consumed = next(filter(pending.startswith, CONTRACTIONS))
            elif not is_end and any(
                suffix.startswith(pending) for suffix in CONTRACTIONS
            ):
                return False
            else:
                self.run = char_class
        for byte in consumed.encode():
            self._extend_piece(bytes([byte]))
        self.held = pending[len(consumed) :]
        return True

    def _begin_piece(self, piece_class: int) -> None:
        self.emitted += self.readings[-1][2]
        self.run, self.readings = piece_class, _EMPTY_PIECE

    def _extend_piece(self, byte: bytes) -> None:
        """Extend the candidate tokenizations by one byte and prune those that cannot continue.

        Exactly one completes a token at this byte, producing a new candidate that is stored last.
        """
        prefixes = self.vocabulary.prefixes
        may_follow = self.vocabulary.may_follow
        candidates, completed = [], None
        for previous, prefix, count in self.readings:
            prefix += byte
            if (token := prefixes.get(prefix)) is None:
                continue
            candidates.append((previous, prefix, count))
            if token != _NO_TOKEN and not completed:
                if previous == _NO_TOKEN or may_follow(previous, token):
                    completed = (token, b"", count + 1)
        candidates.append(completed)
        min_count = min([count for _, _, count in candidates])
        self.emitted += min_count
        self.readings = tuple(
            [(token, prefix, count - min_count) for token, prefix, count in candidates]
        )


def _byte_alphabet() -> dict[int, int]:
    """Map the code points from U+0100 used in tokenizer files back to non-printable bytes."""
    non_printable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return dict(enumerate(non_printable, 0x100))


def _require_plain_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added = spec["added_tokens"]
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    contents = [token["content"] for token in added]
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported))
        or spec["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[flag]
            for token in added
            for flag in ("single_word", "lstrip", "rstrip")
        )
        or any(
            inner in outer for inner in contents for outer in contents if inner != outer
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers can be compiled")
