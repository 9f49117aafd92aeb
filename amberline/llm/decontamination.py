"""Detect benchmark contamination in a corpus with a single Aho-Corasick automaton.

Texts are normalised to words: A to Z are lower-cased, and every non-alphanumeric ASCII character is
a separator. The automaton's symbols are the benchmark's words, and its patterns are the word
n-grams of each item. Each executor fetches it once and memory-maps it, so every document is scanned
once, without a shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat_ws,
    octet_length,
    sort_array,
)

from amberline.llm import bundles
from amberline.llm.arrays import (
    Words,
    flat_bytes,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    split_words,
)
from amberline.llm.automaton import UNKNOWN, Automaton
from amberline.llm.columns import restore_columns, stash_columns, sanitize_text
from amberline.llm.workers import make_arrow_udf, struct_array

_SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
_SPANS_DDL = (
    "array<struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>>"
)
_CONTAMINATION_DDL = (
    f"n_words bigint, n_hit bigint, spans {_SPANS_DDL}, item_ids array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    max_item_bytes: int = 128 << 20,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `spans` and `item_ids` by matching `docs` against `benchmark`.

    `benchmark` has the columns `item_id` and `text`. A word is a hit if it is part of a match of
    `window` consecutive words of an item, or of an entire shorter item. `spans` are the runs of
    consecutive hits, with `start` and exclusive `end` in code points of the original text.
    `item_ids` are the distinct ids of the matched items, as sorted strings.

    Null and empty texts have no words and match nothing, on either side. An item with a null id
    produces hits but is not listed, and duplicate items count once. Documents are scanned in full.
    All rows, including duplicates, and other columns are preserved; existing columns with an output
    name are replaced.

    The automaton is built on the driver and needs about 25 times the size of the items in memory.
    A benchmark larger than `max_item_bytes` is rejected before it is collected.
    """
    spark = docs.sparkSession
    name = bundles.distribute_arrays(
        spark, _compile(_collect_benchmark_items(benchmark, max_item_bytes), window)
    )
    scanned = stash_columns(
        docs,
        found=make_arrow_udf(spark, partial(_scan_texts, name), _CONTAMINATION_DDL)(
            sanitize_text()
        ),
    )
    return restore_columns(
        scanned,
        docs,
        n_words=col("found.n_words"),
        n_hit=col("found.n_hit"),
        spans=col("found.spans"),
        item_ids=sort_array(array_distinct(array_compact("found.item_ids"))),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows of `docs` with no `find_contamination` hits, keeping the input schema."""
    scanned = find_contamination(
        stash_columns(docs, text=col("text")), benchmark, **options
    )
    return restore_columns(scanned.filter(col("n_hit") == 0), docs)


def _collect_benchmark_items(benchmark: DataFrame, max_bytes: int) -> pa.Table:
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    [size] = items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()
    if (size or 0) > max_bytes:
        raise ValueError(
            f"The benchmark has {size} bytes; raise max_item_bytes if memory allows"
        )
    return items.toArrow()


def _compile(items: pa.Table, window: int) -> bundles.Arrays:
    """Build the automaton's arrays, its vocabulary and the mapping from end nodes to items."""
    words = split_words(items["text"].combine_chunks(), _SEPARATORS)
    vocabulary = pc.unique(words.values)
    n_words = np.diff(words.offsets)
    lengths = np.minimum(n_words, window)
    n_windows = (n_words - lengths + 1) * (n_words > 0)
    item_idx = offsets_to_row_indices(lengths_to_offsets(n_windows))
    starts = concat_ranges(words.offsets[:-1], n_windows)
    automaton, end_nodes = Automaton.build(
        _words_to_symbols(words, vocabulary), starts, lengths[item_idx]
    )
    return automaton._asdict() | {
        "vocabulary": vocabulary,
        "node_items": np.unique(end_nodes << 32 | item_idx),
        "item_ids": items["item_id"].combine_chunks(),
    }


def _scan_texts(name: str, texts: pa.Array) -> pa.StructArray:
    return _match_benchmark(bundles.mmap_arrays(name), texts)


def _match_benchmark(compiled: bundles.Arrays, texts: pa.Array) -> pa.StructArray:
    automaton = Automaton(*(np.asarray(compiled[field]) for field in Automaton._fields))
    words = split_words(texts, _SEPARATORS)
    word_to_text = offsets_to_row_indices(words.offsets)
    last, nodes = automaton.scan(_words_to_symbols(words, compiled["vocabulary"]))
    first = last + 1 - automaton.depths(nodes)
    within_text = word_to_text[first] == word_to_text[last]
    first, last, nodes = first[within_text], last[within_text], nodes[within_text]

    n_starts, n_ends = (
        np.bincount(pos, minlength=len(word_to_text) + 1) for pos in (first, last + 1)
    )
    is_hit = np.cumsum(n_starts - n_ends)[:-1] > 0
    return struct_array(
        n_words=np.diff(words.offsets),
        n_hit=np.bincount(word_to_text[is_hit], minlength=len(texts)),
        spans=_build_hit_spans(
            texts, words, np.flatnonzero(is_hit), word_to_text[is_hit]
        ),
        item_ids=_get_matched_item_ids(compiled, len(texts), word_to_text[last], nodes),
    )


def _words_to_symbols(words: Words, vocabulary: pa.Array) -> np.ndarray:
    return (
        pc.add(pc.index_in(words.values, vocabulary), UNKNOWN + 1)
        .fill_null(UNKNOWN)
        .to_numpy()
    )


def _get_matched_item_ids(
    compiled: bundles.Arrays, n_texts: int, texts: np.ndarray, nodes: np.ndarray
) -> pa.ListArray:
    node_items = np.asarray(compiled["node_items"])
    texts, nodes = np.divmod(np.unique(texts << 32 | nodes), 1 << 32)
    low, high = np.searchsorted(node_items, [nodes << 32, (nodes + 1) << 32])
    items = node_items[concat_ranges(low, high - low)] & 0xFFFFFFFF
    texts, items = np.divmod(np.unique(texts.repeat(high - low) << 32 | items), 1 << 32)
    offsets = np.searchsorted(texts, np.arange(n_texts + 1))
    return list_array(compiled["item_ids"].take(items), offsets)


def _build_hit_spans(
    texts: pa.Array, words: Words, hit_idx: np.ndarray, text_idx: np.ndarray
) -> pa.ListArray:
    """Group consecutive hits into spans with offsets into the original texts.

    `hit_idx` holds the word index of each hit, and `text_idx` the index of the text containing it.
    """
    run_starts = np.flatnonzero(np.diff(hit_idx + text_idx, prepend=-2) > 1)
    first = hit_idx[run_starts]
    n_words = np.diff(run_starts, append=len(hit_idx))
    text_idx = text_idx[run_starts]
    last = first + n_words - 1
    content, offsets = flat_bytes(texts)
    continuations = np.flatnonzero(content & 0xC0 == 0x80)

    def to_code_point_offset(byte_offset: np.ndarray) -> np.ndarray:
        return byte_offset - np.searchsorted(continuations, byte_offset)

    text_starts = to_code_point_offset(offsets[text_idx])
    spans = struct_array(
        first_word=first - words.offsets[text_idx],
        n_words=n_words,
        start=to_code_point_offset(words.starts[first]) - text_starts,
        end=to_code_point_offset(words.starts[last] + words.lengths[last])
        - text_starts,
    )
    return list_array(spans, np.searchsorted(text_idx, np.arange(len(texts) + 1)))
