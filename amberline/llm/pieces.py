"""Pre-tokenization for byte-level BPE: split texts into pieces that are encoded independently."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from amberline.llm.arrays import binary_array, flat_bytes, lengths_to_offsets

# Pre-tokenization regex of the public 50k byte-level vocabularies, and the contractions it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

LETTER, NUMBER, SPACE, OTHER = range(1, 5)

# Arrow treats these separators as whitespace, but Unicode does not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


class Pieces(NamedTuple):
    """Flattened pieces for a batch of texts, with the offset of each text's first piece."""

    values: pa.LargeBinaryArray
    offsets: np.ndarray


def split_pieces(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> Pieces:
    """Return the matches of `pattern` in `texts`, which must be non-null, valid UTF-8.

    The default pattern uses a vectorised path that avoids a Python object per piece. Other patterns
    fall back to the `regex` module, whose Unicode version may be newer than the tokenizer's.
    """
    if pattern != SPLIT_PATTERN:
        all_matches = [
            [m[0] for m in regex.finditer(pattern, text)] for text in texts.to_pylist()
        ]
        values = pa.array(all_matches, pa.list_(pa.large_binary())).flatten()
        return Pieces(
            values, lengths_to_offsets([len(matches) for matches in all_matches])
        )

    data, offsets = flat_bytes(texts)
    classes = classify_bytes(data)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    is_piece_start = is_text_start.copy()
    is_piece_start[1:-1] |= classes[1:] != classes[:-1]

    # The last character of a whitespace run is its own piece, unless it is an ASCII space, which
    # prefixes the next piece.
    run_ends = (
        np.flatnonzero(
            (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_text_start[1:-1]
        )
        + 1
    )
    last_char_starts = run_ends - 1
    while (is_continuation := _is_continuation_byte(data[last_char_starts])).any():
        last_char_starts -= is_continuation
    is_piece_start[last_char_starts] = True
    is_piece_start[run_ends] = data[last_char_starts] != ord(" ")

    # Keep a contraction as a single piece when its apostrophe starts a piece.
    apostrophes = np.flatnonzero(is_piece_start[:-1] & (data == ord("'")))
    for contraction in CONTRACTIONS:
        starts = apostrophes
        for step, letter in enumerate(contraction[1:].encode(), 1):
            starts = starts[~is_text_start[starts + step]]
            starts = starts[data[starts + step] == letter]
        is_piece_start[starts + 1], is_piece_start[starts + len(contraction)] = (
            False,
            True,
        )

    boundaries = np.flatnonzero(is_piece_start)
    return Pieces(binary_array(data, boundaries), np.searchsorted(boundaries, offsets))


def classify_characters(characters: pa.Array) -> np.ndarray:
    """Classify each character with Arrow, whose Unicode version matches the tokenizer libraries."""
    is_separator = pc.is_in(characters, pa.array(list(_SEPARATORS)))
    class_masks = {
        LETTER: pc.utf8_is_alpha(characters),
        NUMBER: pc.utf8_is_numeric(characters),
        SPACE: pc.and_not(pc.utf8_is_space(characters), is_separator),
    }
    return np.select(
        list(map(np.asarray, class_masks.values())), np.uint8(list(class_masks)), OTHER
    )


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each UTF-8 byte, the class of the character it belongs to."""
    classes = classify_characters(pa.array(map(chr, range(0x80)), pa.string()))[
        data & 0x7F
    ]
    is_non_ascii = data >= 0x80
    non_ascii = data[is_non_ascii]
    offsets = np.append(
        np.flatnonzero(~_is_continuation_byte(non_ascii)), len(non_ascii)
    )
    characters = binary_array(non_ascii, offsets).cast(pa.large_string())
    classes[is_non_ascii] = classify_characters(characters).repeat(np.diff(offsets))
    return classes


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80
