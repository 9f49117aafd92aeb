"""Small test corpora. All texts are synthetic."""

import os
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "It's THEY'RE we'll 'tis 'l 'r ''ve   spaced\n\n\nout \n",
    "Größe ΣΟΦΟΣ İstanbul 漢字かな e\u0301 \u0301 👩\u200d👩\u200d👧 ٣٤ ½",
    "nul\x00 sep\x1c\x1f next\x85line no\xa0break \u2028\u3000\ufeff",
    "a<|endoftext|>b <|endoftext|> <|startoftext|><|endoftext <<|endoftext|>|>",
    # A letter and a digit added after Unicode 16.
    "ab\u088f's 12\U00011de0's",
]

_FRAGMENTS = [
    *" \n\t\xa0\x1c'aAeé漢😀1½.=<|",
    "'s",
    "'re",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
]
edge_case_text_strategy = strategies.lists(
    strategies.sampled_from(_FRAGMENTS) | strategies.characters(codec="utf-8"),
    max_size=120,
).map("".join)


def tokenizer_file(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.exit("Set TOKENIZER_DIR to the folder that holds the tokenizer files")
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def generate_prose(n_words: int, seed: int) -> str:
    rng = Random(seed)
    syllables = [
        "an",
        "ble",
        "che",
        "dor",
        "ên",
        "fi",
        "gü",
        "ing",
        "ka",
        "lo",
        "mu",
        "tion",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice([""] * 8 + [",", ".", ".\n"]) for word in words)


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a (`doc_id`, `text`) DataFrame with a few partitions. IDs default to 0, 1, 2, ..."""
    texts = pa.array(list(texts), pa.string())
    ids = pa.array(range(len(texts)) if ids is None else list(ids), pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).coalesce(3)


def collect_column_by_id(df: DataFrame, name: str) -> list:
    return [row[name] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def read_stored_texts(data_dir: str) -> list[str]:
    """Return the document texts stored in `data_dir`, ordered by `doc_id`."""
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
