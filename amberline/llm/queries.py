"""Corpus operators with production settings, exposed as functions of `(spark, data_dir)`.

Each query reads full tables and returns its full result, with long outputs replaced by digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    transform,
    when,
)

from amberline.llm import bpe, exact_dedup, pii, quality, sharding, simhash, token_files
from amberline.llm.alignment import align_tokens, score_links
from amberline.llm.boosting import BoostedTrees
from amberline.llm.columns import sanitize_text
from amberline.llm.decontamination import find_contamination
from amberline.llm.lexical_search import build_index, search
from amberline.llm.main_text import extract_main_text
from amberline.llm.token_counts import count_tokens
from amberline.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from amberline.sources.scratch import new_scratch_path
from amberline.sources.tables import table_path

END_OF_DOCUMENT_ID = 2
MIN_QUALITY = 0.3
TOKEN_LIMIT = 1024
SHARDS = 40
ROW_OVERHEAD_BYTES = 16
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
BENCHMARK_WINDOW = 10
SEARCH_PLACES = 20
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def packed_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files and return each document's offset, length and checksum."""
    output_dir = output_dir or new_scratch_path(spark, "token-files")
    tokenizer_path = _get_tokenizer_path(tokenizer_dir, "word_bpe_49k.json")
    docs = read_table(spark, data_dir)
    token_files.write_token_files(
        docs, output_dir, tokenizer_path, END_OF_DOCUMENT_ID, by_word=True
    )
    return token_files.read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        _array_length("token_ids").alias("n_tokens"),
        crc32("packed_ids").alias("ids_crc32"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document and the terms that could re-identify it."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    kinds = [detector.kind for detector in pii.DETECTORS]
    return pii.sanitise(read_table(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *(_array_length(filter_spans(kind)).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        _array_length(filter_spans("term")).alias("n_term"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and decoded bytes."""
    return encode_and_decode(read_table(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's multilingual BPE `token_ids`, with digests for verification."""
    ranks_path = _get_tokenizer_path(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    return bpe.round_trip(docs, ranks_path).select(
        "doc_id",
        _array_length("token_ids").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 20% holdout set."""
    scored = quality.score_quality(
        read_table(spark, data_dir), quality_model(spark, data_dir)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def quality_model(spark: SparkSession, data_dir: str) -> BoostedTrees:
    """Train a model on the quality labels, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    labels = labels.select("doc_id", col("quality").alias("label"))
    return quality.train_quality_model(read_table(spark, data_dir), labels)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    tokenizer_path = _get_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json")
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    counts = count_tokens(read_table(spark, data_dir), tokenizer_path)
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its matching URL rule, falling back to host reputation."""
    verdicts = filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matching item ids."""
    docs = read_table(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark, window=BENCHMARK_WINDOW).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_length("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to size-balanced shards, clustered by language, source and length."""
    size = octet_length(sanitize_text()).cast("bigint") + ROW_OVERHEAD_BYTES
    docs = read_table(spark, data_dir).select(
        "doc_id",
        "lang",
        "source",
        size.alias("size"),
        crc32(sanitize_text()).alias("text_crc32"),
    )
    sharded = sharding.assign_shards(
        docs, "size", ["lang", "source", "size"], shards=SHARDS
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and flag the document to keep in each group."""
    flagged = exact_dedup.list_duplicates(read_table(spark, data_dir))
    return flagged.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    docs = simhash.with_fingerprints(read_table(spark, data_dir), SHINGLE_WORDS)
    grouped = simhash.group_near_duplicates(
        docs.select("doc_id", "fingerprint"), MAX_BIT_DISTANCE
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return grouped.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two vocabularies and score the links by frequency."""
    paths = [_get_tokenizer_path(tokenizer_dir, name) for name in ALIGNED_TOKENIZERS]
    aligned = align_tokens(read_table(spark, data_dir), *paths, by_word=True).select(
        "doc_id",
        _array_length("a_ids").alias("n_a"),
        _array_length("b_ids").alias("n_b"),
        "n_groups",
        when(col("n_groups") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256"),
        "links",
    )
    count_columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return score_links(aligned).select("doc_id", *count_columns, "groups_sha256")


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked documents for each benchmark item."""
    index = build_index(read_table(spark, data_dir))
    ranked = search(index, read_table(spark, data_dir, "benchmark"), SEARCH_PLACES)
    return ranked.select("item_id", "rank", "doc_id", "score")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def _get_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _array_length(column: Column | str) -> Column:
    return F.size(column).cast("bigint")
