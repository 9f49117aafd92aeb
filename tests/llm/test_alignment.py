import json
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from amberline.llm import queries
from amberline.llm.alignment import Aligner, align_tokens, count_links, score_links
from amberline.llm.byte_tokenizers import load_tokenizer
from amberline.llm.memo import BatchMemoizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edge_case_text_strategy,
    make_documents,
    generate_prose,
    read_stored_texts,
    tokenizer_file,
)
from tests.support.rows import sorted_rows

WHITESPACE_TEXTS = [
    " ",
    "a ",
    "a  ",
    "  a",
    "a \n b",
    "a\xa0 \xa0 b ",
    "é  à\u3000 x",
    "a▁b c",
    "<s> </s>",
]


def tokenizer_paths():
    return [tokenizer_file(name) for name in queries.ALIGNED_TOKENIZERS]


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(tokenizer_paths()[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=tokenizer_paths()[1])


@cache
def aligner(by_word):
    return Aligner(*map(load_tokenizer, tokenizer_paths()), by_word)


def plain_groups(text):
    """Return reference alignment groups as pairs of ID lists, using the full text and no anchors."""
    a, b = libraries()
    encoded = a.encode(f" {text}", add_special_tokens=False)
    b_ids = b.encode(text or "")
    pieces = [
        (
            bytes.fromhex(piece[3:5])
            if b.is_byte(token)
            else piece.replace("▁", " ").encode()
        )
        for token, piece in zip(b_ids, map(b.id_to_piece, b_ids))
    ]
    if not text or b"".join(pieces) != f" {text}".encode():
        return []
    # Byte-level tokens use one character per byte, so string length equals byte length.
    a_ends = {
        end: n for n, end in enumerate(accumulate(map(len, encoded.tokens), initial=0))
    }
    b_ends = {end: n for n, end in enumerate(accumulate(map(len, pieces), initial=0))}
    a_ids = encoded.ids
    boundaries = sorted(a_ends.keys() & b_ends.keys())
    return [
        (a_ids[a_ends[start] : a_ends[end]], b_ids[b_ends[start] : b_ends[end]])
        for start, end in zip(boundaries, boundaries[1:])
    ]


def serialize_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def plain_alignment(text):
    groups = plain_groups(text)
    links = Counter((a[-1], b[-1]) for a, b in groups)
    return {
        "a_ids": [token for a, _ in groups for token in a],
        "b_ids": [token for _, b in groups for token in b],
        "n_groups": len(groups),
        "groups": serialize_groups(groups),
        "links": [
            {"a_id": a, "b_id": b, "repeats": n} for (a, b), n in sorted(links.items())
        ],
    }


def reference_scores(groups_by_doc):
    links_by_doc = [[(a[-1], b[-1]) for a, b in groups] for groups in groups_by_doc]
    counts = Counter(link for links in links_by_doc for link in links)
    max_counts = Counter()
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    return [
        (
            len(links),
            sum(counts[a, b] == max_counts[b] for a, b in links),
            sum(map(counts.get, links)),
        )
        for links in links_by_doc
    ]


@pytest.mark.parametrize("by_word", [False, True])
def test_alignment_matches_reference_on_edge_cases_and_long_texts(by_word):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *WHITESPACE_TEXTS,
        generate_prose(30_000, 1),
        "漢字かな" * 5_000,
    ]
    for batch in (texts, [""], ["\u2581"], texts[::-1]):
        assert aligner(by_word).align(pa.array(batch)).to_pylist() == [
            *map(plain_alignment, batch)
        ]


@settings(max_examples=150, deadline=None)
@given(strategies.lists(edge_case_text_strategy, min_size=1, max_size=4))
def test_alignment_matches_reference_on_generated_texts(texts):
    assert aligner(True).align(pa.array(texts)).to_pylist() == list(
        map(plain_alignment, texts)
    )


def test_decodes_byte_level_tokens_to_original_bytes():
    text = "".join(map(chr, range(0x800))) + "漢😀"
    [(piece, _)] = pre_tokenizers.ByteLevel(False, use_regex=False).pre_tokenize_str(
        text
    )
    vocab = json.loads(Path(tokenizer_paths()[0]).read_text())["model"]["vocab"]
    decoded = load_tokenizer(tokenizer_paths()[0]).decode(
        pa.array([[vocab[char] for char in piece]])
    )
    assert decoded.to_pylist() == [text.encode()]


def test_repeated_windows_are_aligned_once(monkeypatch):
    instance = Aligner(*map(load_tokenizer, tokenizer_paths()))
    aligned = []
    align_windows = instance._align_windows
    monkeypatch.setattr(
        instance,
        "_align_windows",
        lambda batch: aligned.extend(batch) or align_windows(batch),
    )
    for text in ("one two one two one", "two three one"):
        instance.align(pa.array([text] * 5))
    assert len(aligned) == 3


def test_memoizer_returns_correct_results_after_eviction():
    misses = []
    memo = BatchMemoizer(
        lambda keys: misses.extend(keys.to_pylist()) or pc.utf8_upper(keys),
        max_bytes=60,
    )
    for keys in ("abab", "cdefghab", "hga"):
        assert "".join(memo(pa.array(list(keys))).to_pylist()) == keys.upper()
    assert "".join(misses) == "abcdefghhg"


def test_links_are_counted_across_rows_and_ties_are_marked_best(spark):
    links = [[(1, 7, 2), (2, 7, 1)], [(2, 7, 1), (3, 7, 1), (1, 8, 1)], [], None]
    schema = "doc_id long, links array<struct<a_id: int, b_id: int, repeats: int>>"
    aligned_df = spark.createDataFrame(list(enumerate(links)), schema).coalesce(2)
    expected_counts = [
        (1, 7, 2, True),
        (1, 8, 1, True),
        (2, 7, 2, True),
        (3, 7, 1, False),
    ]
    assert sorted_rows(count_links(aligned_df)) == expected_counts
    expected_scores = [(0, 3, 3, 6), (1, 3, 2, 4), (2, 0, 0, 0), (3, 0, 0, 0)]
    assert sorted_rows(score_links(aligned_df).drop("links")) == expected_scores


def test_scores_null_and_duplicate_texts(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:5]]
    scored_df = score_links(
        align_tokens(make_documents(spark, texts), *tokenizer_paths())
    )
    actual = sorted_rows(scored_df.select("doc_id", "n_links", "n_best", "count_sum"))
    assert [row[1:] for row in actual] == reference_scores(map(plain_groups, texts))


def test_token_alignment_query_matches_reference(spark, folder_of):
    groups_by_doc = list(map(plain_groups, read_stored_texts(folder_of("sf0.001"))))
    expected = [
        (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            *scores,
            sha256(serialize_groups(groups).encode()).hexdigest() if groups else "",
        )
        for groups, scores in zip(groups_by_doc, reference_scores(groups_by_doc))
    ]
    actual = sorted_rows(queries.token_alignment(spark, folder_of("sf0.001")))
    assert [row[1:] for row in actual] == expected
