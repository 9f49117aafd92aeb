from random import Random

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Regex, Tokenizer, pre_tokenizers

from amberline.llm import queries, token_counts
from amberline.llm.token_counts import TokenCounter, count_tokens
from amberline.llm.transducer import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edge_case_text_strategy,
    make_documents,
    generate_prose,
    read_stored_texts,
    tokenizer_file,
)
from tests.support.rows import sorted_rows

BYTE_BPE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def library_counts():
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_BPE))
    return lambda texts: [
        len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts
    ]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(tokenizer_file(BYTE_BPE))


@pytest.fixture(scope="module")
def counter(vocabulary):
    return TokenCounter(vocabulary, max_transitions=10**6)


@settings(deadline=None, database=None)
@given(strategies.lists(edge_case_text_strategy, max_size=8))
def test_counts_match_library_for_arbitrary_text(counter, library_counts, texts):
    assert counter.count(pa.array(texts, pa.string())).to_pylist() == library_counts(
        texts
    )


def test_counts_match_library_for_pretokens_spanning_many_chunks(
    counter, library_counts
):
    long_word = "".join(filter(str.isalpha, generate_prose(2_000, 3)))
    texts = [
        long_word,
        *(prefix + char * 3_001 for prefix in ("", "ab ") for char in "a=-0 \n漢😀"),
    ]
    assert counter.count(pa.array(texts)).to_pylist() == library_counts(texts)


def test_counts_match_library_for_randomly_concatenated_tokens(counter, library_counts):
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_BPE))
    rng = Random(4)
    sampled_ids = [rng.choices(range(50_257), k=12) for _ in range(400)]
    texts = [
        text.replace(" ", "") for text in tokenizer.decode_batch(sampled_ids, False)
    ]
    assert counter.count(pa.array(texts)).to_pylist() == library_counts(texts)


def test_resetting_transition_cache_mid_text_preserves_counts(
    vocabulary, library_counts, monkeypatch
):
    monkeypatch.setattr(token_counts, "_CHUNKS_AT_ONCE", 5)
    texts = [generate_prose(400, 5), "", "é" * 900]
    uncached_counter = TokenCounter(vocabulary, max_transitions=0)
    assert uncached_counter.count(pa.array(texts)).to_pylist() == library_counts(texts)


@pytest.mark.parametrize(
    ("name", "is_in"), [("L", pc.utf8_is_alpha), ("N", pc.utf8_is_numeric)]
)
def test_arrow_unicode_categories_match_library(name, is_in):
    all_chars = [chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    splitter = pre_tokenizers.Split(Regex(rf"\p{{{name}}}+"), "removed", invert=True)
    matched = "".join(
        pretoken for pretoken, _ in splitter.pre_tokenize_str("".join(all_chars))
    )
    assert "".join(pc.filter(all_chars, is_in(all_chars)).to_pylist()) == matched


def test_vocabulary_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(tokenizer_file("word_bpe_49k.json"))


def test_count_tokens_handles_edge_case_and_long_texts(spark, library_counts):
    texts = [*EDGE_CASE_TEXTS, generate_prose(250_000, 6)]
    counts_df = count_tokens(make_documents(spark, texts), tokenizer_file(BYTE_BPE))
    byte_lengths = [len((text or "").encode()) for text in texts]
    actual = [row[1:] for row in sorted_rows(counts_df.drop("text"))]
    assert actual == list(zip(byte_lengths, library_counts(texts)))


def test_query_flags_documents_over_token_limit(spark, folder_of, library_counts):
    counts = library_counts(read_stored_texts(folder_of("sf0.001")))
    actual = sorted_rows(queries.token_counts(spark, folder_of("sf0.001")))
    assert [row[2:] for row in actual] == [(count, count > 1024) for count in counts]
