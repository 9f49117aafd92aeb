"""A common interface to the `tokenizers` and `sentencepiece` libraries.

Texts with a leading space are encoded to ids, and ids are decoded to bytes. Special tokens are
never added, and their strings in a text are treated as plain text. An instance holds only its file
contents until first use, so it is cheap to send to the workers.
"""

from abc import ABC, abstractmethod
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from amberline.llm.arrays import (
    binary_array,
    flat_bytes,
    flat_items,
    list_array,
    lengths_to_offsets,
)
from amberline.llm.pieces import SPACE, Pieces, classify_bytes

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_WORDS_PER_CALL = 32

# Bytes that byte-level vocabularies map to themselves. The rest map to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class ByteTokenizer(ABC):
    def __init__(self, path: str) -> None:
        self._file = Path(path).read_bytes()

    @abstractmethod
    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts that begin with a space into token ids."""

    @abstractmethod
    def _token_bytes(self) -> list[bytes]:
        """Return the bytes of each token, indexed by id."""

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode the words produced by `split_before_spaces`."""
        return self.encode(words)

    def decode(self, ids: pa.ListArray) -> pa.LargeBinaryArray:
        flat_ids, offsets = flat_items(ids)
        content, token_offsets = flat_bytes(self.tokens.take(flat_ids))
        return binary_array(content, token_offsets[offsets])

    @cached_property
    def tokens(self) -> pa.LargeBinaryArray:
        return pa.array(self._token_bytes(), pa.large_binary())

    @cached_property
    def lengths(self) -> np.ndarray:
        return pc.binary_length(self.tokens).to_numpy()

    @cached_property
    def is_space_marked(self) -> np.ndarray:
        return np.asarray(pc.starts_with(self.tokens, " "))


class ByteLevelTokenizer(ByteTokenizer):
    """Tokenizer backed by a byte-level `.json` file from the `tokenizers` library."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._library.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in chunks to amortize call overhead, then split the ids by byte offset."""
        content, offsets = flat_bytes(words)
        is_chunk_boundary = np.arange(len(offsets)) % _WORDS_PER_CALL == 0
        is_chunk_boundary[1:] |= np.asarray(
            pc.not_equal(pc.utf8_rtrim_whitespace(words), words)
        )
        is_chunk_boundary[-1] = True
        chunks = binary_array(content, offsets[is_chunk_boundary]).cast(
            pa.large_string()
        )
        ids, _ = flat_items(self.encode(chunks))
        return list_array(
            ids, np.searchsorted(lengths_to_offsets(self.lengths[ids]), offsets)
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._file)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _token_bytes(self) -> list[bytes]:
        non_printable = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
        unicode_to_byte = dict(enumerate(non_printable, 0x100))
        tokens = map(self._library.id_to_token, range(self._library.get_vocab_size()))
        return [
            token.translate(unicode_to_byte).encode("latin-1", "replace")
            for token in tokens
        ]


class SentencePieceTokenizer(ByteTokenizer):
    """Tokenizer backed by a `sentencepiece` `.model` file that adds the leading space itself."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        stripped = pc.utf8_slice_codeunits(texts, 1).to_pylist()
        return pa.array(
            self._library.encode(stripped, num_threads=1) if stripped else [],
            _TOKEN_IDS_TYPE,
        )

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._file)

    def _token_bytes(self) -> list[bytes]:
        def id_to_bytes(token_id: int) -> bytes:
            piece = self._library.id_to_piece(token_id)
            if self._library.is_byte(token_id):
                return bytes([int(piece.strip("<>"), 16)])
            return piece.replace("\u2581", " ").encode()

        return list(map(id_to_bytes, range(len(self._library))))


def load_tokenizer(path: str) -> ByteTokenizer:
    return (
        ByteLevelTokenizer(path)
        if path.endswith(".json")
        else SentencePieceTokenizer(path)
    )


def split_before_spaces(texts: pa.Array) -> Pieces:
    """Split texts before each space, unless it follows whitespace or ends the text."""
    content, offsets = flat_bytes(texts)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = (content[1:] == ord(" ")) & (
        classify_bytes(content)[:-1] != SPACE
    )
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Pieces(
        binary_array(content, boundaries), np.searchsorted(boundaries, offsets)
    )
