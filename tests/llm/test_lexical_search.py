import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from amberline.llm import queries
from amberline.llm.k2_treap import K2Treap, TopK, Search, QueryTerms
from amberline.llm.lexical_search import build_index, search
from amberline.llm.plain_sql import RANKED_SEARCH_SQL
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_prose
from tests.support.duck import Duck
from tests.support.rows import assert_same_rows

COLUMNS = ["item_id", "rank", "doc_id", "score"]


def random_grid(seed, shape, density, max_weight):
    rng = np.random.default_rng(seed)
    grid = rng.integers(1, max_weight + 1, shape) * (rng.random(shape) < density)
    grid[-1, -1] = max_weight
    return grid


def build_treap(grid):
    return K2Treap.from_bytes(
        K2Treap.build(*np.nonzero(grid), grid[grid > 0]).to_bytes()
    )


def build_terms(query_weights):
    query_ids, term_ids = np.nonzero(query_weights)
    return QueryTerms(
        query_ids, term_ids.astype(np.int32), query_weights[query_ids, term_ids]
    )


GRID_CASES = [
    ((1, 1), 1, 1),
    ((3, 70), 0.9, 2),
    ((300, 41), 0.05, 1000),
    ((64, 300), 0.4, 10**6),
]


@pytest.mark.parametrize("grid", GRID_CASES)
def test_treap_node_stores_max_remaining_weight_in_submatrix(grid):
    grid = random_grid(1, *grid)
    treap = build_treap(grid)
    submatrices = [(0, 0, 1 << treap.height, len(treap.weights) - 1)]
    for node, (top, left, size, rank) in enumerate(submatrices):
        rank -= int(treap.drops[node])
        point = top + int(treap.rows[node]), left + int(treap.columns[node])
        assert (
            grid[point] == treap.weights[rank] == grid[top:, left:][:size, :size].max()
        )
        grid[point], half = 0, size // 2
        quadrants = [divmod(q, 2) for q in range(4) if treap.quadrants[node] >> q & 1]
        submatrices += [
            (top + half * row, left + half * col, half, rank) for row, col in quadrants
        ]
    assert not grid.any()


@pytest.mark.parametrize("grid", GRID_CASES)
@pytest.mark.parametrize("places", [1, 7, 500])
def test_top_k_search_matches_brute_force(grid, places):
    shards = [random_grid(seed, *grid) for seed in (2, 3)]
    query_weights = random_grid(4, (30, len(shards[0])), 0.1, 3)
    top_k = TopK(len(query_weights), places)
    labels = [2 * np.arange(shard.shape[1]) - n for n, shard in enumerate(shards)]
    for shard, shard_labels in zip(shards, labels):
        Search(build_treap(shard), shard_labels).improve(
            top_k, build_terms(query_weights)
        )
    for scores, *actual in zip(
        query_weights @ np.hstack(shards), top_k.scores, top_k.labels
    ):
        ranked = sorted(
            (-score, label) for score, label in zip(scores, np.hstack(labels)) if score
        )
        assert [(-score, label) for score, label in zip(*actual) if score] == ranked[
            :places
        ]


def test_search_prunes_ranges_that_cannot_reach_top_k(monkeypatch):
    grid = np.ones((4, 4096), np.int64)
    expanded = []
    halve = Search._halve
    grid[:, 3000] = 50

    def halve_spy(self, ranges, *args):
        expanded.extend(ranges.first)
        return halve(self, ranges, *args)

    monkeypatch.setattr(Search, "_halve", halve_spy)
    top_k = TopK(1, 1)
    Search(build_treap(grid), np.arange(4096)).improve(
        top_k, build_terms(np.ones((1, 4), np.int64))
    )
    assert (top_k.labels.item(), top_k.scores.item()) == (3000, 200)
    assert len(expanded) < 400


def test_ranking_matches_reference_sql_with_edge_cases_ties_shards_and_blocks(
    spark, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        *["Ka lo, KA!"] * 30,
        generate_prose(60_000, 0),
        *(generate_prose(n, n) for n in range(90)),
    ]
    ids = [None if n % 11 == 0 else (7 * n) % 50 - 10 for n in range(len(texts))]
    query_texts = [
        *EDGE_CASE_TEXTS,
        "ka ka lo",
        "ka ka lo",
        "unheard",
        generate_prose(8, 1),
        generate_prose(3_000, 2),
    ]
    docs_df = make_documents(spark, texts, ids).withColumn("score", lit("extra"))
    queries_df = make_documents(
        spark, query_texts, [None, *(n // 2 for n in range(1, len(query_texts)))]
    )
    queries_df = queries_df.selectExpr(
        "doc_id AS item_id", "text", "'extra' AS query", "0 AS RANK"
    )
    conn = duckdb.connect()
    conn.register("documents", docs_df.toArrow()).register(
        "benchmark", queries_df.toArrow()
    )

    build_index(docs_df, str(tmp_path / "index"), shard_bytes=4_000)
    index_df = spark.read.parquet(str(tmp_path / "index"))
    ranked_df = search(index_df, queries_df, block_terms=150)
    assert index_df.count() > 5
    assert ranked_df.columns == ["item_id", "text", "query", *COLUMNS[1:]]
    assert_same_rows(
        ranked_df.select(COLUMNS), conn.sql(RANKED_SEARCH_SQL).to_arrow_table()
    )
    assert search(index_df, queries_df.limit(0)).isEmpty()


@pytest.mark.parametrize("texts", [[], [None, "", " ,;"]])
def test_corpus_without_terms_has_no_matches(spark, texts):
    queries_df = spark.createDataFrame(pa.table({"text": ["anything"]}))
    assert search(build_index(make_documents(spark, texts)), queries_df).collect() == []


def test_ranked_search_query_matches_reference_sql(spark, folder_of):
    data_dir = folder_of("sf0.01")
    assert_same_rows(
        queries.ranked_search(spark, data_dir), Duck(data_dir).query(RANKED_SEARCH_SQL)
    )
