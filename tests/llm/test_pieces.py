from itertools import pairwise, product

import pyarrow as pa
import pytest
import regex

from amberline.llm.pieces import SPLIT_PATTERN, split_pieces


def split_into_pieces(texts):
    values, offsets = split_pieces(texts)
    values = values.cast(pa.large_string()).to_pylist()
    return [values[start:end] for start, end in pairwise(offsets)]


def test_short_text_splits_match_regex_regardless_of_adjacent_rows():
    alphabet = "'slé1. \n　"
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product(alphabet, repeat=length)
    ]
    assert split_into_pieces(pa.array(texts)) == list(
        map(regex.compile(SPLIT_PATTERN).findall, texts)
    )


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\w+"])
@pytest.mark.parametrize("n_texts", [0, 2])
def test_empty_input_returns_no_pieces(pattern, n_texts):
    values, offsets = split_pieces(pa.array([""] * n_texts, pa.string()), pattern)
    assert (len(values), offsets.tolist()) == (0, [0] * (n_texts + 1))


def test_split_respects_array_slice_bounds():
    texts = pa.array(["it'", "s we'll  go ", "on"])
    assert split_into_pieces(texts[1:2]) == [["s", " we", "'ll", " ", " go", " "]]
