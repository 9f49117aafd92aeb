from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings, strategies

from amberline.llm import bpe, long_pieces, queries
from amberline.llm.pieces import SPLIT_PATTERN
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edge_case_text_strategy,
    collect_column_by_id,
    make_documents,
    generate_prose,
    read_stored_texts,
    tokenizer_file,
)
from tests.support.rows import sorted_rows

RANKS = "byte_bpe_multi_50k.tiktoken"


def make_tiktoken_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(tokenizer_file(RANKS))


@pytest.fixture(scope="module")
def library(ranks):
    return make_tiktoken_encoding(ranks)


@pytest.fixture(scope="module")
def encoder(ranks):
    return bpe.Encoder(ranks)


@settings(deadline=None, database=None)
@given(strategies.lists(edge_case_text_strategy, max_size=8))
def test_encoding_matches_tiktoken_on_generated_texts(encoder, library, texts):
    actual = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    assert actual == list(map(library.encode_ordinary, texts))


def test_encodes_varying_piece_lengths_and_tied_pairs(encoder, library):
    letters = "".join(filter(str.isalpha, generate_prose(4_000, 1)))
    lengths = [*range(1, 70), 127, 128, 129, 511, 512, 513, 20_000]
    texts = [
        text[:length]
        for text in (letters, "a" * 20_000, "=" * 600)
        for length in lengths
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


def test_merge_matrix_width_is_bounded_for_long_pieces(encoder, library, monkeypatch):
    widths = set()
    merge_rows = encoder._merge_rows
    rng = Random(1)

    def merge_rows_spy(members, matrix):
        widths.add(matrix.shape[1])
        return merge_rows(members, matrix)

    monkeypatch.setattr(encoder, "_merge_rows", merge_rows_spy)
    texts = [
        "".join(filter(str.isalpha, generate_prose(50_000, 1))),
        "".join(rng.choice("=-*.") * rng.randint(1, 400) for _ in range(100)),
        " " + "a" * 1_000_000,
        "x" + "漢字かな" * 20_000 + " " * 10_000,
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )
    assert max(widths) <= 1024


@pytest.mark.parametrize("seed", range(8))
def test_encoding_matches_tiktoken_with_random_ranks_and_small_windows(
    monkeypatch, seed
):
    monkeypatch.setattr(long_pieces, "_FIRST_STEP", 1)
    monkeypatch.setattr(long_pieces, "_STRETCH", 100)
    rng = Random(seed)
    ngrams = [
        bytes(ngram)
        for length in range(2, 7)
        for ngram in product(b"ab", repeat=length)
    ]
    tokens = [*rng.sample(ngrams, 70), *(bytes([byte]) for byte in range(256))]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("ab", [seed + 1, 1], k=n)) for n in (257, 300, 700)]
    actual = bpe.Encoder(ranks).encode(pa.array(texts)).to_pylist()
    assert actual == list(map(make_tiktoken_encoding(ranks).encode_ordinary, texts))


def test_unicode_character_classes_match_tiktoken(encoder, library):
    characters = [chr(code) for code in range(0x34000) if not 0xD800 <= code < 0xE000]
    lines = [f"a{character}'s 1{character}  {character}" for character in characters]
    texts = [
        "\n".join(lines[start : start + 4096]) for start in range(0, len(lines), 4096)
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


def test_supports_custom_split_pattern(ranks):
    pattern = r"(\p{N}{1,3})|\p{L}+|\s"
    texts = ["", "...", "In 1234567 it's größer.\n", generate_prose(200, 3)]
    actual = bpe.Encoder(ranks, pattern).encode(pa.array(texts)).to_pylist()
    assert actual == list(
        map(make_tiktoken_encoding(ranks, pattern).encode_ordinary, texts)
    )


def test_supports_ranks_out_of_merge_order():
    tokens = [b"abab", b"xyz", b"aba", b"ba", b"ab"]
    ranks = {
        token: n for n, token in enumerate([*tokens, *(bytes([b]) for b in range(256))])
    }
    texts = ["xyz", "xyzx", "ababa", "b" + "ab" * 400]
    actual = bpe.Encoder(ranks).encode(pa.array(texts)).to_pylist()
    assert actual == list(map(make_tiktoken_encoding(ranks).encode_ordinary, texts))


def test_round_trips_edge_cases_and_long_texts(spark, library):
    texts = [*EDGE_CASE_TEXTS, generate_prose(400_000, 2)]
    path = tokenizer_file(RANKS)
    decoded_df = bpe.decode(bpe.encode(make_documents(spark, texts), path), path)
    actual = [row[1:] for row in sorted_rows(decoded_df.drop("text"))]
    assert actual == [
        (library.encode_ordinary(t or ""), (t or "").encode()) for t in texts
    ]


def test_decode_skips_null_ids_and_rejects_unknown_ids(spark, ranks):
    df = spark.sql(f"VALUES (0, NULL), (1, array(NULL, {ranks[b'a']}))")
    df = df.toDF("doc_id", "token_ids")
    assert collect_column_by_id(bpe.decode(df, tokenizer_file(RANKS)), "decoded") == [
        b"",
        b"a",
    ]
    with pytest.raises(IndexError):
        bpe.Decoder(ranks).decode(pa.array([[len(ranks)]]))


def test_round_trip_query_returns_token_and_byte_digests(spark, folder_of, library):
    def build_expected_row(text):
        ids = np.array(library.encode_ordinary(text), "<u4")
        return len(ids), sha256(ids).hexdigest(), sha256(text.encode()).hexdigest()

    actual = sorted_rows(queries.bpe_round_trip(spark, folder_of("sf0.001")))
    assert [row[1:] for row in actual] == list(
        map(build_expected_row, read_stored_texts(folder_of("sf0.001")))
    )
