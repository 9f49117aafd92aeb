import zlib
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from amberline.llm import queries
from amberline.llm.token_files import (
    TokenSequences,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents,
    generate_prose,
    read_stored_texts,
    tokenizer_file,
)
from tests.support.rows import sorted_rows

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
TEXTS = [
    *EDGE_CASE_TEXTS,
    "# has the end id #",
    generate_prose(3_000, 0),
    *(generate_prose(n, n) for n in range(60)),
]


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [EOS_TOKEN_ID]
        for text in texts
    ]


@pytest.fixture(scope="module", params=[WORD_BPE, BYTE_BPE])
def written(request, spark, tmp_path_factory):
    """Write reversed rows to many small files; return the directory and expected token IDs."""
    output_dir = str(tmp_path_factory.mktemp("token files") / "out")
    docs = make_documents(spark, reversed(TEXTS), reversed(range(len(TEXTS))))
    options = {
        "sequence_length": 16,
        "file_tokens": 500,
        "by_word": request.param == WORD_BPE,
    }
    index_df = write_token_files(
        docs, output_dir, tokenizer_file(request.param), EOS_TOKEN_ID, **options
    )
    assert index_df.count() > 3
    return output_dir, reference_token_ids(request.param, TEXTS)


def test_round_trip_preserves_document_order_and_token_ids(spark, written):
    output_dir, expected = written
    # Simulate a partial file left behind by a failed task attempt.
    Path(output_dir, "tokens-000000-0000-lost.arrows").write_bytes(b"cut off")
    offsets = accumulate(map(len, expected), initial=0)
    actual = sorted_rows(read_token_files(spark, output_dir).drop("packed_ids"))
    assert actual == list(zip(range(len(expected)), offsets, expected))


def test_long_text_round_trips_without_truncation(spark, tmp_path):
    texts = ["short", generate_prose(200_000, 1), "short again"]
    output_dir = str(tmp_path / "out")
    write_token_files(
        make_documents(spark, texts),
        output_dir,
        tokenizer_file(WORD_BPE),
        EOS_TOKEN_ID,
        by_word=True,
    )
    actual = collect_column_by_id(read_token_files(spark, output_dir), "token_ids")
    assert actual == reference_token_ids(WORD_BPE, texts)


def test_sequences_support_zero_copy_random_access(written):
    output_dir, expected = written
    sequences = TokenSequences(output_dir)
    baseline_bytes = pa.total_allocated_bytes()
    reversed_sequences = list(reversed(sequences))
    assert pa.total_allocated_bytes() <= baseline_bytes
    assert {(len(ids), len(mask), ids.type) for ids, mask in reversed_sequences} == {
        (16, 16, pa.uint16())
    }
    unpadded_ids = [
        ids.filter(mask).to_pylist() for ids, mask in reversed(reversed_sequences)
    ]
    assert list(chain(*unpadded_ids)) == list(chain(*expected))
    with pytest.raises(IndexError):
        sequences[len(sequences)]


def test_write_preserves_null_and_duplicate_doc_ids(spark, tmp_path):
    docs = make_documents(spark, ["b", "a", "a", "c"], [7, None, None, 7]).selectExpr(
        "*", "1 AS tie"
    )
    write_token_files(
        docs, str(tmp_path / "out"), tokenizer_file(WORD_BPE), EOS_TOKEN_ID
    )
    actual = sorted_rows(
        read_token_files(spark, str(tmp_path / "out")).select("start", "doc_id")
    )
    assert actual == [(0, None), (2, None), (4, 7), (6, 7)]


def test_empty_input_writes_no_token_files(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    assert write_token_files(
        make_documents(spark, []), output_dir, tokenizer_file(WORD_BPE), EOS_TOKEN_ID
    ).isEmpty()
    assert read_token_files(spark, output_dir).isEmpty()
    assert list(TokenSequences(output_dir)) == []


def test_by_word_rejects_tokenizer_that_encodes_whitespace(spark, tmp_path):
    docs = make_documents(spark, [])
    tokenizer_path = tokenizer_file(BYTE_BPE)
    with pytest.raises(ValueError, match="white space"):
        write_token_files(
            docs, str(tmp_path / "out"), tokenizer_path, EOS_TOKEN_ID, by_word=True
        )


def test_query_reports_offset_length_and_checksum_per_document(spark, folder_of):
    token_ids = reference_token_ids(WORD_BPE, read_stored_texts(folder_of("sf0.001")))
    lengths = list(map(len, token_ids))
    checksums = [zlib.crc32(np.array(ids, "<u4")) for ids in token_ids]
    actual = sorted_rows(queries.packed_token_files(spark, folder_of("sf0.001")))
    assert [row[1:] for row in actual] == list(
        zip(accumulate([0, *lengths]), lengths, checksums)
    )
