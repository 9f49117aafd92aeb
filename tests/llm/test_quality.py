import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from amberline.llm import quality, queries
from amberline.llm.boosting import BoostingTrainer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents,
    generate_prose,
)
from tests.support.rows import assert_same_rows, collect_by_key


def test_boosting_learns_feature_interaction_and_matches_reference_traversal():
    samples = np.random.default_rng(0).normal(size=(3_000, 4))
    labels = ((samples[:, 0] > 0.3) != (samples[:, 2] > -0.5)).astype(float)
    forest = BoostingTrainer(feature_share=1).fit(samples[:2_000], labels[:2_000])
    scores = forest.probabilities(samples[2_000:])
    assert np.mean((scores > 0.5) == labels[2_000:]) > 0.98

    def reference_probability(sample):
        margin = forest.bias
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(features)]
        return 1 / (1 + np.exp(-margin))

    assert scores[:50] == pytest.approx(
        list(map(reference_probability, samples[2_000:2_050]))
    )


def test_histogram_splits_match_exhaustive_search():
    rng = np.random.default_rng(1)
    trainer = BoostingTrainer(trees=4, depth=3, feature_share=1)
    samples = rng.integers(0, 25, (1_500, 3)).astype(float)
    labels = (samples[:, 0] * samples[:, 1] / 576 + rng.random(len(samples))) / 2

    def fit_leaf_values(node_mask, residuals, weights, depth):
        def score_node(mask):
            return residuals[mask].sum() ** 2 / (weights[mask].sum() + trainer.ridge)

        splits = [
            (node_mask & (column <= threshold), node_mask & (column > threshold))
            for column in (samples.T if depth else [])
            for threshold in np.unique(column)
        ]
        splits = [
            s
            for s in splits
            if min(weights[mask].sum() for mask in s) >= trainer.min_leaf_weight
        ]
        best_split = max(
            splits, key=lambda split: sum(map(score_node, split)), default=()
        )
        if sum(map(score_node, best_split)) > score_node(node_mask):
            return sum(
                fit_leaf_values(mask, residuals, weights, depth - 1)
                for mask in best_split
            )
        return (
            node_mask
            * residuals[node_mask].sum()
            / (weights[node_mask].sum() + trainer.ridge)
        )

    forest = trainer.fit(samples, labels)
    margins = np.full(len(samples), forest.bias)
    root_mask = np.ones(len(samples), bool)
    for _ in range(trainer.trees):
        p = 1 / (1 + np.exp(-margins))
        margins += trainer.learning_rate * fit_leaf_values(
            root_mask, labels - p, p * (1 - p), trainer.depth
        )
    assert forest.probabilities(samples) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_document_statistics_are_finite_and_independent_of_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "Go go GO\nstop # now\nstop # now"
    ]
    batch_stats = quality.document_statistics(pa.array(texts))
    for i, text in enumerate(texts):
        doc_stats = quality.document_statistics(pa.array([text]))
        assert all(
            np.isfinite(doc_stats[n][0]) and doc_stats[n][0] == batch_stats[n][i]
            for n in batch_stats
        )
    names = (
        "words",
        "lines",
        "echoed_words",
        "repeated_words",
        "repeated_lines",
        "symbols",
    )
    assert [batch_stats[name][-1] for name in names] == [
        9,
        3,
        2 / 9,
        5 / 9,
        1 / 3,
        2 / 30,
    ]


def test_training_handles_dirty_labels_with_capped_sample(spark):
    texts = [
        generate_prose(40, n) if n % 2 else f"$$$ {n} " * 30 for n in range(200)
    ] + EDGE_CASE_TEXTS
    docs = make_documents(spark, texts)
    dirty_labels_sql = "VALUES (NULL, 1), (0, NULL), (0, 0), (2, 1), (999, 0)"
    labels_df = (
        spark.range(150)
        .selectExpr("id AS doc_id", "id % 2 AS label")
        .union(spark.sql(dirty_labels_sql))
    )
    model = quality.train_quality_model(docs.union(docs), labels_df, max_examples=60)
    scores = collect_column_by_id(quality.score_quality(docs, model), "score")
    assert [round(score) for score in scores[150:200]] == [
        n % 2 for n in range(150, 200)
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[200] == scores[201]


def test_empty_training_set_yields_neutral_scores(spark):
    docs = make_documents(spark, ["some text", None])
    model = quality.train_quality_model(
        docs, spark.range(0).selectExpr("id doc_id", "1 label")
    )
    assert collect_column_by_id(quality.score_quality(docs, model), "score") == [
        0.5,
        0.5,
    ]


def test_query_predicts_held_out_labels_without_leakage(spark, folder_of, tmp_path):
    input_dir = folder_of("sf0.01")
    labels = pq.read_table(f"{input_dir}/labels.parquet").to_pylist()
    held_out = [
        row for row in labels if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ]
    scores_df = queries.quality_scores(spark, input_dir)
    actual = collect_by_key(scores_df, "doc_id", "held_out", "predicted")
    assert (
        np.mean([actual[row["doc_id"]] == (True, row["quality"]) for row in held_out])
        >= 0.97
    )

    for row in held_out:
        row["quality"] = 1 - row["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{input_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scores_df)
