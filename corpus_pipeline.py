"""Pipeline that turns raw documents into token IDs for training. Part of `amberline.llm`.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the input tables. All
stages but the last are filters: they return a subset of the rows of `docs` with every column
unchanged, regardless of column names. Every stage processes the full text, treats null text as an
empty string, and returns no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from amberline.llm import decontamination, exact_dedup, quality, queries, simhash
from amberline.llm.columns import restore_columns, stash_columns
from amberline.session import build_session
from amberline.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a text-only quality classifier trained on the labelled input."""
    model = queries.quality_model(spark, sf_dir)
    scored = quality.score_quality(stash_columns(docs, text=col("text")), model)
    return restore_columns(scored.filter(col("score") >= queries.MIN_QUALITY), docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest ID.

    Null IDs sort last, and fully identical rows are reduced to one.
    """
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash near-duplicate cluster: the one with the smallest non-null ID."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with no words are kept."""
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(
        docs, benchmark, window=queries.BENCHMARK_WINDOW
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id` and token IDs, with digests of the tokens and the decoded text."""
    return queries.encode_and_decode(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and encode it for training."
    )
    parser.add_argument(
        "input", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)
