"""Exact BM25 ranking of a corpus for a set of queries, using integer scores.

Text is tokenized on non-alphanumeric ASCII characters, and A to Z are lowercased. Given N documents
with at least one term and L terms in total, a term with document frequency df has the IDF weight

    w = floor(1000 * ln((2 N + 2) / (2 df + 1)))

and its impact in a document of n terms, where its term frequency is tf, is

    10**9 tf div (1000 tf + k1 (100 - b + (b n N div L)))

with k1 in tenths and b in percent. A score is the sum of weight times impact over a query's terms,
including duplicates.

The index is a table of shards. Each stores the term-document matrix for a few megabytes of text as
a K2-treap of impacts. Shards are built within their input partition, so postings are never shuffled
and no term can be a hot key. Queries are broadcast, and each task returns only its top-k documents.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    ln,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    row_number,
    spark_partition_id,
    struct,
)

from amberline.functions.text import ascii_lower
from amberline.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    split_words,
)
from amberline.llm.columns import restore_columns, stash_columns, sanitize_text
from amberline.llm.k2_treap import K2Treap, TopK, Search, QueryTerms
from amberline.llm.workers import (
    make_arrow_udf,
    prepare_workers,
    release_memory,
    iter_slices,
)
from amberline.operators.relational import lookup, union_by_name
from amberline.sources.scratch import materialize, new_scratch_path

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())

_SHARD_DDL = (
    "n_documents bigint, doc_ids array<bigint>, terms array<string>, frequencies array<int>,"
    " treap binary"
)
_HITS_DDL = "query bigint, doc_id bigint, score bigint"
# Parquet would otherwise buffer hundreds of shards before checking their size.
_INDEX_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}

# These limits bound the memory of a treap traversal, which may hold a cursor per term and document.
_DOCUMENTS_PER_SHARD = 4096
_TERMS_PER_DESCENT = 1024
_REDUCERS_PER_QUERY = 64
# Sentinel for a null id, which therefore sorts last in ties.
_NO_ID = np.iinfo(np.int64).max


class BM25Params(NamedTuple):
    """BM25 parameters for term frequency saturation (k1) and document length normalization (b)."""

    k1_tenths: int = 12
    b_percent: int = 25


def build_index(
    docs: DataFrame,
    output_path: str | None = None,
    scoring: BM25Params = BM25Params(),
    *,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Write a full-text index of `docs` to a new directory at `output_path`, or to scratch space.

    Returns the index, which can be reloaded with `spark.read.parquet(output_path)`. Null and empty
    texts have no terms and never match, and duplicate rows count as separate documents. Only
    `doc_id` and `text` are read. The input is scanned twice, since impacts need the mean length.
    """
    spark = docs.sparkSession
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_NO_ID))
    texts = docs.select(doc_id.alias("doc_id"), sanitize_text().alias("text"))
    lengths = texts.select(
        make_arrow_udf(spark, _count_terms, "bigint")("text").alias("n")
    )
    totals = lengths.agg(count_if(col("n") > 0), F.sum("n")).first()
    build_shards = partial(
        _index_batches, scoring=scoring, totals=tuple(totals), shard_bytes=shard_bytes
    )
    output_path = output_path or new_scratch_path(spark, "lexical-index")
    texts.mapInArrow(build_shards, _SHARD_DDL).write.options(
        **_INDEX_PARQUET_OPTIONS
    ).parquet(output_path)
    return spark.read.schema(_SHARD_DDL).parquet(output_path)


def search(
    index: DataFrame,
    queries: DataFrame,
    places: int = 20,
    *,
    block_terms: int = 1 << 19,
) -> DataFrame:
    """Return the top `places` documents for each query's `text`, with one row per hit.

    Adds `rank` (1 to at most `places`), `doc_id` and a positive `score`. Ties are broken by
    ascending id, nulls last. Queries with no matches, including null and empty ones, produce no
    rows, and duplicate queries each get their own results. Other query columns are preserved, unless
    an added column of the same name overwrites them.

    Queries are broadcast in blocks of about `block_terms` terms, with one index scan per block.
    """
    spark = index.sparkSession
    prepare_workers(spark)
    terms = regexp_extract_all(ascii_lower(sanitize_text()), lit(_TERM_PATTERN), 0)
    tokenized = stash_columns(queries, terms=terms, query=monotonically_increasing_id())
    tokenized = materialize(tokenized, "queries")
    hits = [spark.createDataFrame([], _HITS_DDL).limit(0)]
    for block in _iter_query_blocks(
        _weight_query_terms(tokenized, index), block_terms, places
    ):
        broadcast_block = spark.sparkContext.broadcast(block)
        shards = index.select("doc_ids", "terms", "treap")
        block_hits = shards.mapInArrow(
            partial(_search_batches, block=broadcast_block, places=places), _HITS_DDL
        )
        hits.append(materialize(block_hits, "hits"))
        broadcast_block.destroy()

    def select_top_k(df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(desc("score"), "doc_id")
        )
        return df.withColumn("rank", rank).filter(col("rank") <= places)

    salted = union_by_name(*hits).withColumn(
        "merger", spark_partition_id() % _REDUCERS_PER_QUERY
    )
    ranked = select_top_k(select_top_k(salted, "query", "merger"), "query").join(
        tokenized, "query"
    )
    doc_id = nullif(col("doc_id"), lit(_NO_ID))
    return restore_columns(ranked, queries, "rank", doc_id=doc_id, score=col("score"))


def _count_terms(texts: pa.Array) -> pa.Array:
    return pa.array(np.diff(split_words(texts, _SEPARATORS).offsets))


def _index_batches(
    batches: Iterable[pa.RecordBatch],
    scoring: BM25Params,
    totals: tuple[int, int],
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    for _, parts in groupby(_split_into_shards(batches, shard_bytes), itemgetter(0)):
        docs = pa.concat_batches([part for _, part in parts]).sort_by("doc_id")
        if shard := _index_shard(docs, scoring, *totals):
            yield shard
        release_memory()


def _split_into_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    total_bytes = 0
    min_doc_bytes = shard_bytes // _DOCUMENTS_PER_SHARD + 1
    for batch in batches:
        offsets = total_bytes + lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy().clip(min_doc_bytes)
        )
        runs = np.unique(
            offsets[:-1] // shard_bytes, return_index=True, return_counts=True
        )
        total_bytes = offsets[-1]
        for shard_id, start, count in zip(*runs):
            yield shard_id, batch.slice(start, count)


def _index_shard(
    docs: pa.RecordBatch, scoring: BM25Params, n_documents: int, n_terms: int
) -> pa.RecordBatch | None:
    vocabulary, term_idx, doc_idx, term_freqs = _build_postings(docs["text"])
    if not len(vocabulary):
        return None
    k1, b = scoring
    lengths = np.bincount(doc_idx, term_freqs).astype(np.int64).tolist()
    norms = np.array([100 - b + b * n * n_documents // n_terms for n in lengths])
    impacts = 10**9 * term_freqs // (1000 * term_freqs + k1 * norms[doc_idx])
    # Sorting by document frequency clusters rare terms, so most submatrices in their rows are empty.
    doc_freqs = np.bincount(term_idx).astype(np.int32)
    by_frequency = np.argsort(-doc_freqs, stable=True)
    treap = K2Treap.build(np.argsort(by_frequency)[term_idx], doc_idx, impacts)
    list_values = {
        "doc_ids": docs["doc_id"],
        "terms": vocabulary.take(by_frequency).cast(pa.string()),
        "frequencies": doc_freqs[by_frequency],
    }
    list_columns = {
        name: list_array(items, [0, len(items)]) for name, items in list_values.items()
    }
    count_column = {"n_documents": [np.count_nonzero(lengths)]}
    return pa.record_batch(count_column | list_columns | {"treap": [treap.to_bytes()]})


def _build_postings(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and each posting's term index, document index and term frequency."""
    words = split_words(texts, _SEPARATORS)
    encoded = words.values.dictionary_encode()
    posting_keys = encoded.indices.to_numpy().astype(
        np.int64
    ) << 32 | offsets_to_row_indices(words.offsets)
    posting_keys, term_freqs = np.unique(posting_keys, return_counts=True)
    return encoded.dictionary, posting_keys >> 32, posting_keys & 0xFFFFFFFF, term_freqs


def _weight_query_terms(queries: DataFrame, index: DataFrame) -> DataFrame:
    """Return each query's distinct `terms` with positive IDF and their `factors` (count * IDF)."""
    n_documents = index.agg(F.sum("n_documents")).first()[0] or 0
    query_terms = queries.select("query", explode("terms").alias("term"))
    query_terms = materialize(
        query_terms.groupBy("query", "term").count(), "query-terms"
    )
    doc_freqs = index.select(inline(arrays_zip("terms", "frequencies"))).toDF(
        "term", "frequency"
    )
    idf_ratio = lit(float(2 * n_documents + 2)) / (2 * F.sum("frequency") + 1)
    weight = floor(1000 * ln(idf_ratio)).alias("weight")
    weights = (
        doc_freqs.join(query_terms, "term", "left_semi")
        .groupBy("term")
        .agg(weight)
        .filter("weight > 0")
    )
    entry = struct("term", (col("count") * col("weight")).alias("factor"))
    entries = (
        lookup(query_terms, weights, ["term"])
        .groupBy("query")
        .agg(collect_list(entry).alias("e"))
    )
    return entries.selectExpr("query", "e.term AS terms", "e.factor AS factors")


def _iter_query_blocks(
    weighted_queries: DataFrame, block_terms: int, places: int
) -> Iterator[pa.RecordBatch]:
    """Fetch queries in blocks. Size counts both terms and top-k slots, since both use memory."""
    block, size = [], 0
    for row in weighted_queries.toLocalIterator():
        block.append(row.asDict())
        size += len(row.terms) + places
        if size >= block_terms:
            yield pa.RecordBatch.from_pylist(block)
            block, size = [], 0
    if block:
        yield pa.RecordBatch.from_pylist(block)


def _search_batches(
    batches: Iterable[pa.RecordBatch], block: Broadcast, places: int
) -> Iterator[pa.RecordBatch]:
    """Search a task's shards with a shared top-k, so earlier scores help prune later shards."""
    query_ids, terms, factors = block.value.columns
    offsets = terms.offsets.to_numpy()
    flat_factors = factors.flatten().to_numpy()
    query_idx = offsets_to_row_indices(offsets)
    top_k = TopK(len(query_ids), places)
    for doc_ids, vocabulary, treap in (
        shard for batch in batches for shard in zip(*batch.columns)
    ):
        searcher = Search(
            K2Treap.from_bytes(treap.as_buffer()), doc_ids.values.to_numpy()
        )
        term_rows = (
            pc.index_in(terms.flatten(), vocabulary.values).fill_null(-1).to_numpy()
        )
        for query_slice in iter_slices(terms, _TERMS_PER_DESCENT):
            indices = np.arange(offsets[query_slice.start], offsets[query_slice.stop])
            indices = indices[term_rows[indices] >= 0]
            searcher.improve(
                top_k,
                QueryTerms(
                    query_idx[indices], term_rows[indices], flat_factors[indices]
                ),
            )
        release_memory()
    hit_idx = np.nonzero(top_k.scores)
    hits = [query_ids.take(hit_idx[0]), top_k.labels[hit_idx], top_k.scores[hit_idx]]
    yield pa.record_batch(hits, ["query", "doc_id", "score"])
