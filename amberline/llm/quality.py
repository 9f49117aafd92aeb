"""Document quality scoring with boosted trees, using only text statistics as features."""

import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from amberline.llm.arrays import (
    ASCII_WHITE_SPACE,
    flat_bytes,
    flat_items,
    list_array,
    offsets_to_row_indices,
    split_words,
)
from amberline.llm.boosting import BoostingTrainer, BoostedTrees
from amberline.llm.columns import sanitize_text
from amberline.llm.workers import make_arrow_udf

# Byte classes for the character ratio features. Non-ASCII characters are counted by lead byte.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": ASCII_WHITE_SPACE,
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "brackets": b"()[]{}<>",
    "symbols": b"#$%&*+=@\\^_`|~",
    "controls": bytes([*range(9), *range(14, 32), 127]),
    "beyond_ascii": bytes(range(0xC0, 0x100)),
}


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 50_000,
    boosting: BoostingTrainer = BoostingTrainer(),
) -> BoostedTrees:
    """Train a quality classifier on `docs`, given `labels` with `doc_id` and a 0 or 1 `label`.

    Samples at most `max_examples` labelled documents by id hash and collects their features, not
    their texts, to the driver. Null labels and ids are dropped, and multiple labels for a document
    are averaged. With no training examples, the model always predicts 0.5.
    """
    sampled_labels = (
        labels.select("doc_id", col("label").cast("double").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    features_udf = make_arrow_udf(docs.sparkSession, _statistics_lists, "array<double>")
    sample_key = xxhash64("doc_id", "text").alias("draw")
    examples = (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .select("label", sample_key, features_udf("text").alias("row"))
        # Reapply the limit, since duplicate ids can fan out the join beyond `max_examples`.
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )
    features, _ = flat_items(examples["row"].combine_chunks())
    n_features = len(document_statistics(pa.array([""])))
    return boosting.fit(features.reshape(-1, n_features), examples["label"].to_numpy())


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add `score`, the predicted probability of label 1, computed on the untruncated text.

    Identical texts get identical scores, and null is scored as an empty string. All rows, including
    duplicates, and all other columns are preserved. An existing `score` column is overwritten.
    """
    score_udf = make_arrow_udf(
        docs.sparkSession, partial(_score_texts, model), "double"
    )
    return docs.withColumn("score", score_udf(sanitize_text()))


def document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute character distribution, word and line length, and repetition features per text."""
    data, offsets = flat_bytes(texts)
    n_texts = len(texts)
    n_characters = pc.utf8_length(texts).to_numpy()
    histogram = np.bincount(
        offsets_to_row_indices(offsets) * 256 + data, minlength=n_texts * 256
    )
    histogram = histogram.reshape(n_texts, 256)
    statistics = {
        name: _safe_ratio(histogram[:, list(byte_values)].sum(axis=1), n_characters)
        for name, byte_values in _BYTE_CLASSES.items()
    }
    byte_probs = _safe_ratio(histogram, np.diff(offsets)[:, None])
    statistics["byte_entropy"] = -(
        byte_probs * np.log2(byte_probs + (histogram == 0))
    ).sum(axis=1)
    statistics["characters"] = n_characters
    statistics |= _unit_statistics(texts, "words", ASCII_WHITE_SPACE, short=3, long=12)
    return statistics | _unit_statistics(texts, "lines", b"\n\r", short=30, long=500)


def _unit_statistics(
    texts: pa.Array, unit_name: str, separators: bytes, short: int, long: int
) -> dict[str, np.ndarray]:
    units = split_words(texts, separators)
    text_indices = offsets_to_row_indices(units.offsets)
    n_units = np.diff(units.offsets)

    def mean_per_text(
        values: np.ndarray, indices: np.ndarray = text_indices
    ) -> np.ndarray:
        return _safe_ratio(np.bincount(indices, values, len(texts)), n_units)

    keys = text_indices << 32 | units.values.dictionary_encode().indices.to_numpy()
    unique_keys, counts = np.unique(keys, return_counts=True)
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, unique_keys >> 32, counts - 1)
    mean_length = mean_per_text(units.lengths)
    return {
        unit_name: n_units,
        f"mean_length_of_{unit_name}": mean_length,
        f"length_variance_of_{unit_name}": mean_per_text(units.lengths**2)
        - mean_length**2,
        f"short_{unit_name}": mean_per_text(units.lengths <= short),
        f"long_{unit_name}": mean_per_text(units.lengths >= long),
        f"repeated_{unit_name}": mean_per_text(counts - 1, unique_keys >> 32),
        f"echoed_{unit_name}": mean_per_text(np.diff(keys, prepend=-1) == 0),
        f"commonest_of_{unit_name}": _safe_ratio(max_repeats, n_units),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _statistics_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(document_statistics(texts).values()))


def _statistics_lists(texts: pa.Array) -> pa.ListArray:
    matrix = _statistics_matrix(texts)
    return list_array(matrix.ravel(), np.arange(len(texts) + 1) * matrix.shape[1])


def _score_texts(model: BoostedTrees, texts: pa.Array) -> pa.Array:
    return pa.array(model.probabilities(_statistics_matrix(texts)))
