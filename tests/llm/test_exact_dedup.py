from random import Random

import duckdb
import pytest
from pyspark.sql.functions import col, lit, udf

from amberline.llm import queries
from amberline.llm.exact_dedup import list_duplicates, mark_duplicates
from amberline.llm.plain_sql import EXACT_DUPLICATES_SQL
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from tests.support.duck import Duck
from tests.support.rows import assert_same_rows


@pytest.mark.parametrize(
    "max_filter_words", [1, 10**6], ids=["saturated filter", "ample filter"]
)
@pytest.mark.parametrize("operator", [mark_duplicates, list_duplicates])
def test_duplicate_groups_and_retained_rows_match_reference_sql(
    spark, operator, max_filter_words
):
    rng = Random(1)
    texts = [
        "".join(rng.choices("abé \t\v\xa0", k=rng.randint(0, 7))) for _ in range(2_000)
    ]
    texts += ["the same"] * 1_000 + EDGE_CASE_TEXTS
    ids = [rng.choice([None, 1, n, n, n]) for n in range(len(texts))]
    docs_df = make_documents(spark, texts, ids)
    marked_df = operator(docs_df, max_filter_words=max_filter_words)
    expected = (
        duckdb.connect()
        .register("documents", docs_df.toArrow())
        .sql(EXACT_DUPLICATES_SQL)
    )
    assert_same_rows(marked_df.select(expected.columns), expected.to_arrow_table())


def test_nearly_all_unique_rows_skip_shuffle(spark):
    text_expr = "string(if(id < 1000, id % 500, id)) AS text"
    marked_df = mark_duplicates(
        spark.range(0, 50_000, 1, 4).selectExpr("id AS doc_id", text_expr)
    )
    candidates_df = spark.read.parquet(
        *(f for f in marked_df.inputFiles() if "possible-repeats" in f)
    )
    assert 1_000 <= candidates_df.count() < 1_300
    assert marked_df.filter("NOT kept").count() == 500


def test_list_duplicates_reads_each_text_once_with_extra_columns(spark):
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def read_text(doc_id):
        read_count.add(1)
        return f"text {doc_id % 70}"

    docs_df = spark.range(0, 100, 1, 2).select(
        col("id").alias("doc_id"),
        read_text("id").alias("text"),
        lit("x").alias("length"),
    )
    assert list_duplicates(docs_df).filter("kept").count() == 70
    assert read_count.value == 100
    assert list_duplicates(docs_df.limit(0)).collect() == []


def test_exact_duplicates_query_matches_reference_sql(spark, folder_of):
    expected = Duck(folder_of("sf0.01")).query(EXACT_DUPLICATES_SQL)
    assert_same_rows(queries.exact_duplicates(spark, folder_of("sf0.01")), expected)
