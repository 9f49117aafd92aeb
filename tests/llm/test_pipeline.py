import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from amberline.llm import bpe
from amberline.llm.queries import read_table
from amberline.sources.scratch import materialize
from tests.llm.corpus import make_documents, generate_prose, tokenizer_file
from tests.support.rows import collect_by_key, sorted_rows

QUESTION = "Which of the following made up words comes first in a made up alphabet?"
CLEAN_TEXTS = {n: generate_prose(200 + 90 * n, n) for n in range(30)} | {
    30: generate_prose(60_000, 30)
}
# Each stage must remove exactly the documents listed for it.
REMOVED_BY_STAGE = {
    "quality_classifier": {n: f"BUY$$$ {n} NOW!!! " * n for n in range(100, 130)},
    "exact_dedup": {200: CLEAN_TEXTS[1], 201: CLEAN_TEXTS[2].replace(" ", "", 1)},
    "simhash_near_dedup": {
        300: CLEAN_TEXTS[29] + " kalo",
        301: "Mu " + CLEAN_TEXTS[29],
    },
    "benchmark_decontamination": {
        400: f"{generate_prose(900, 400)} {QUESTION.lower()}"
    },
    "byte_level_bpe": {},
}
TEXTS = CLEAN_TEXTS | {
    n: text for texts in REMOVED_BY_STAGE.values() for n, text in texts.items()
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labelled_ids = [*CLEAN_TEXTS, *REMOVED_BY_STAGE["quality_classifier"]]
    tables = {
        "documents": {"doc_id": list(TEXTS), "text": list(TEXTS.values())},
        "labels": {
            "doc_id": labelled_ids,
            "quality": [int(n in CLEAN_TEXTS) for n in labelled_ids],
        },
        "benchmark": {"item_id": [1], "text": [QUESTION]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return str(path)


def test_each_stage_removes_expected_documents_and_preserves_schema(spark, folder):
    conflicting_columns = [
        "score",
        "kept",
        "fingerprint",
        "wins",
        "id_hash",
        "n_hit",
        "spans",
        "decoded",
    ]
    docs = read_table(spark, folder)
    edge_case_docs = spark.sql("VALUES (NULL, NULL), (NULL, '')").union(
        docs.filter("doc_id = 3")
    )
    docs = docs.union(edge_case_docs).withColumns(
        dict.fromkeys(conflicting_columns, lit("extra"))
    )
    expected_dtypes = docs.dtypes
    expected_ids = set(TEXTS)
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = materialize(stage(spark, docs, folder), name)
        expected_ids -= set(REMOVED_BY_STAGE[name])
        assert {row.doc_id for row in docs.select("doc_id").collect()} - {
            None
        } == expected_ids
    assert docs.count() == docs.select("doc_id").distinct().count()


def test_pipeline_output_decodes_to_clean_documents(spark, folder):
    tokens_df = corpus_pipeline.run(spark, folder)
    decoded_df = bpe.decode(tokens_df, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    assert collect_by_key(decoded_df, "doc_id", "decoded") == {
        n: text.encode() for n, text in CLEAN_TEXTS.items()
    }


def test_tokenize_preserves_null_and_duplicate_rows(spark, folder):
    docs = make_documents(spark, [None, "", "the", "the"], [None, 1, 2, 2])
    tokens_df = corpus_pipeline.tokenize(
        spark, docs.withColumn("n_tokens", lit("extra")), folder
    )
    assert sorted_rows(tokens_df.select("doc_id", "n_tokens")) == [
        (None, 0),
        (1, 0),
        (2, 1),
        (2, 1),
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, folder, name, stage):
    assert stage(spark, read_table(spark, folder).limit(0), folder).collect() == []
