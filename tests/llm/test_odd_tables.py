"""Test all operators on empty tables, nulls, long texts, duplicates and column name collisions."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, octet_length

from amberline.llm import bpe, pii, quality, queries, simhash
from amberline.llm.alignment import align_tokens, score_links
from amberline.llm.boosting import BoostingTrainer
from amberline.llm.decontamination import find_contamination
from amberline.llm.exact_dedup import mark_duplicates
from amberline.llm.main_text import extract_main_text
from amberline.llm.sharding import assign_shards
from amberline.llm.token_counts import count_tokens
from amberline.llm.url_filter import filter_urls
from tests.llm.corpus import make_documents, tokenizer_file
from tests.support.rows import assert_same_rows

# Intermediate column names used by the operators, plus names that require quoting.
INTERNAL_COLUMN_NAMES = (
    """row word bits length best node at content position weight value0 block base count
    found entities terms first component aligned scores
    _salt _input0 _right_host a.b `c` d,e""".split()
)


def untrained_model():
    n_features = len(quality.document_statistics(pa.array([""])))
    return BoostingTrainer(trees=2).fit(np.empty((0, n_features)), np.empty(0))


def with_own_benchmark(rows):
    return find_contamination(
        rows, rows.sparkSession.sql("SELECT 1 AS item_id, 'mail' AS text")
    )


def aligned_and_scored(rows):
    return score_links(
        align_tokens(rows, *map(tokenizer_file, queries.ALIGNED_TOKENIZERS))
    )


NATIVE_OPERATORS = {
    "sanitise": pii.sanitise,
    "filter_urls": lambda rows: filter_urls(rows, queries.URL_RULES),
    "assign_shards": lambda rows: assign_shards(
        rows, octet_length("text"), ["url"], shards=2
    ),
    "mark_duplicates": mark_duplicates,
}
OPERATORS = NATIVE_OPERATORS | {
    "encode": lambda rows: bpe.encode(rows, tokenizer_file("byte_bpe_50k.tiktoken")),
    "score_quality": lambda rows: quality.score_quality(rows, untrained_model()),
    "count_tokens": lambda rows: count_tokens(
        rows, tokenizer_file("byte_bpe_50k.json")
    ),
    "find_contamination": with_own_benchmark,
    "near_duplicates": lambda rows: simhash.group_near_duplicates(
        simhash.with_fingerprints(rows)
    ),
    "align_tokens": aligned_and_scored,
}


@pytest.fixture(scope="module")
def rows(spark):
    # The email address is synthetic, and the last row is deliberately invalid UTF-8.
    texts = ["mail a@b.c", "mail a@b.c", None, "", "<a long " * 150_000]
    docs_df = make_documents(spark, texts, [1, 1, None, 2, 2])
    docs_df = docs_df.union(spark.sql("SELECT 3L, CAST(X'61FF62' AS string)"))
    return docs_df.selectExpr(
        "*", "'http://a.org/' || doc_id AS url", "make_valid_utf8(text) AS html"
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_columns_and_handles_empty_input(
    rows, name, capsys
):
    operator = OPERATORS[name]
    empty_df = operator(rows.where("doc_id < 0"))
    assert empty_df.collect() == []
    added_cols = empty_df.columns[len(rows.columns) :]

    extra_cols = [*INTERNAL_COLUMN_NAMES, *map(str.upper, added_cols)]
    result_df = operator(
        rows.select("*", *(lit("extra").alias(col) for col in extra_cols))
    )
    actual = result_df.drop("text").toArrow()
    assert result_df.columns == [*rows.columns, *INTERNAL_COLUMN_NAMES, *added_cols]
    assert {
        value for col in INTERNAL_COLUMN_NAMES for value in actual[col].to_pylist()
    } == {"extra"}
    assert_same_rows(actual.select(["doc_id", "url"]), rows.select("doc_id", "url"))
    assert result_df.select(added_cols).dtypes == empty_df.select(added_cols).dtypes

    result_df.explain()
    plan = capsys.readouterr().out
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)
    assert name not in NATIVE_OPERATORS or not re.search("Python|Pandas|InArrow", plan)


def test_extraction_overwrites_text_and_preserves_other_columns(rows):
    extra_cols = [
        lit("extra").alias(col) for col in [*INTERNAL_COLUMN_NAMES, "N_CHARS"]
    ]
    result_df = extract_main_text(rows.select("*", *extra_cols))
    assert result_df.columns == [
        "doc_id",
        "url",
        "html",
        *INTERNAL_COLUMN_NAMES,
        "text",
        "n_chars",
    ]
    texts = sorted(result_df.toArrow()["text"].to_pylist())
    assert texts == ["", "", "", "a\ufffdb", "mail a@b.c", "mail a@b.c"]
    assert extract_main_text(rows.where("doc_id < 0")).collect() == []
