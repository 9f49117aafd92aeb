"""Align the token sequences that two tokenizers, A and B, produce for the same texts.

Distillation between models with different vocabularies requires knowing which tokens cover the same
bytes. Token boundaries shared by both tokenizers split the two sequences into groups. A link is the
pair of final tokens in a group, which end at the same byte offset.

Each text is first tokenized in full. An anchor is an offset at which both sequences start a
space-prefixed token, verified by their cumulative byte counts. Anchors split the sequences into
windows, usually one word long. A window's alignment depends only on its token IDs, so it is
computed once and memoized with those IDs as the cache key.
"""

import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline

from amberline.llm.arrays import (
    IntHashTable,
    binary_array,
    flat_bytes,
    flat_items,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_lists_by_row,
)
from amberline.llm.byte_tokenizers import (
    ByteTokenizer,
    load_tokenizer,
    split_before_spaces,
)
from amberline.llm.columns import (
    get_stashed_column,
    restore_columns,
    stash_columns,
    sanitize_text,
)
from amberline.llm.memo import BatchMemoizer
from amberline.llm.workers import make_arrow_udf, struct_array
from amberline.sources.scratch import materialize

_ALIGNMENT_FIELDS = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "n_groups": "bigint",
    "groups": "string",
    "links": "array<struct<a_id: int, b_id: int, repeats: int>>",
}
_SCORE_FIELDS = dict.fromkeys(["n_links", "n_best", "count_sum"], "bigint")

# Sized so two token IDs and a row index within the batch pack into one 64-bit integer.
_ID_BITS = 21
_ID_MASK = (1 << _ID_BITS) - 1
# Separates A's token IDs from B's in a window's cache key.
_SIDE_SEPARATOR = np.int32(-1)
_WORD_MEMO_BYTES = 24 << 20
_WINDOW_MEMO_BYTES = 8 << 20


def align_tokens(
    docs_df: DataFrame, a_path: str, b_path: str, *, by_word: bool = False
) -> DataFrame:
    """Add `a_ids`, `b_ids`, `n_groups`, `groups` and `links` for each full, space-prefixed text.

    Each path points to a byte-level `.json` or a SentencePiece `.model`. `groups` formats the IDs
    as `a1,a2|b1;a3|b2,b3`, and `links` holds the distinct linked ID pairs with their counts in
    `repeats`. With `by_word`, each distinct word is encoded only once. This is faster and produces
    the same IDs, provided neither tokenizer uses context across a space that follows a word.

    A text that is null, empty or does not round-trip byte for byte through both tokenizers gets no
    IDs, groups or links. All input rows, including duplicates, are preserved, as are all input
    columns except those overwritten by an output column with the same name.
    """
    aligner = Aligner(load_tokenizer(a_path), load_tokenizer(b_path), by_word)
    align_udf = make_arrow_udf(
        docs_df.sparkSession, aligner.align, _fields_to_ddl(_ALIGNMENT_FIELDS)
    )
    stashed_df = stash_columns(docs_df, aligned=align_udf(sanitize_text()))
    return restore_columns(
        stashed_df,
        docs_df,
        **{name: col("aligned")[name] for name in _ALIGNMENT_FIELDS},
    )


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Count links per (`a_id`, `b_id`) and flag the most frequent pair per `b_id` as `is_best`.

    All pairs tied for the highest `count` are flagged. Linked tokens end at the same offset, so one
    is a suffix of the other and the vocabularies bound the row count regardless of corpus size.
    """
    links_df = aligned_df.select(inline("links"))
    counts_df = links_df.groupBy("a_id", "b_id").agg(F.sum("repeats").alias("count"))
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    return counts_df.withColumn("is_best", col("count") == max_count)


def score_links(aligned_df: DataFrame) -> DataFrame:
    """Score each row's `links` by their frequency across all rows.

    Adds `n_links` (total links), `n_best` (links whose pair is `is_best`) and `count_sum` (the sum
    of each link's count from `count_links`). Null or empty links score zero, and duplicate rows are
    counted separately. The input is materialized because it is read twice, so drop large columns
    first. Input columns are preserved unless an output column has the same name.
    """
    stashed_df = materialize(stash_columns(aligned_df), "alignments")
    links = get_stashed_column(aligned_df, "links")
    scorer = _LinkScorer(count_links(stashed_df.select(links.alias("links"))).toArrow())
    score_udf = make_arrow_udf(
        aligned_df.sparkSession, scorer.score, _fields_to_ddl(_SCORE_FIELDS)
    )
    stashed_df = stashed_df.withColumn("scores", score_udf(coalesce(links, array())))
    return restore_columns(
        stashed_df, aligned_df, **{name: col("scores")[name] for name in _SCORE_FIELDS}
    )


class Aligner:
    """Aligns batches of texts. Its caches persist for the lifetime of the worker."""

    def __init__(
        self, a: ByteTokenizer, b: ByteTokenizer, by_word: bool = False
    ) -> None:
        self._sides = (a, b)
        self._by_word = by_word

    def align(self, texts: pa.Array) -> pa.StructArray:
        a_ids, b_ids = self._tokenise(texts)
        keys, window_offsets = self._windows(a_ids, b_ids)
        windows = self._window_memo(keys)
        pairs, offsets = flat_items(
            concat_lists_by_row(windows.field("pairs"), window_offsets)
        )
        return struct_array(
            a_ids=a_ids,
            b_ids=b_ids,
            n_groups=np.diff(offsets),
            groups=pc.binary_join(
                list_array(windows.field("groups"), window_offsets), ";"
            ),
            links=_count_pairs_per_row(pairs, offsets),
        )

    @cached_property
    def _word_memo(self) -> BatchMemoizer:
        return BatchMemoizer(self._encode_words, _WORD_MEMO_BYTES)

    @cached_property
    def _window_memo(self) -> BatchMemoizer:
        return BatchMemoizer(self._align_windows, _WINDOW_MEMO_BYTES)

    def _tokenise(self, texts: pa.Array) -> list[pa.ListArray]:
        """Encode with both tokenizers, returning empty lists where either fails to round-trip."""
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        prefixed_texts = pc.binary_replace_slice(texts, 0, 0, " ")
        if self._by_word:
            words = split_before_spaces(prefixed_texts)
            encoded = [
                concat_lists_by_row(word_ids, words.offsets)
                for word_ids in self._word_memo(words.values).flatten()
            ]
        else:
            encoded = [tokenizer.encode(prefixed_texts) for tokenizer in self._sides]
        is_valid = pc.not_equal(texts, "")
        for tokenizer, ids in zip(self._sides, encoded):
            is_lossless = pc.equal(
                tokenizer.decode(ids), prefixed_texts.cast(pa.large_binary())
            )
            is_valid = pc.and_(is_valid, is_lossless)
        return [_mask_lists(is_valid, ids) for ids in encoded]

    def _encode_words(self, words: pa.Array) -> pa.StructArray:
        a, b = (
            tokenizer.encode_words(words.cast(pa.large_string()))
            for tokenizer in self._sides
        )
        return struct_array(a=a, b=b)

    def _windows(
        self, *encoded: pa.ListArray
    ) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Return each window's token IDs as a cache key, and the window offsets for each text.

        Every text is prefixed with a space, so it always starts at an anchor.
        """
        (a, a_offsets), (b, _) = map(flat_items, encoded)
        space_indices = [
            np.flatnonzero(tokenizer.is_space_marked[ids])
            for tokenizer, ids in zip(self._sides, (a, b))
        ]
        byte_starts = [
            offsets[indices]
            for offsets, indices in zip(self._byte_offsets(a, b), space_indices)
        ]
        anchors = [
            indices[is_shared]
            for indices, is_shared in zip(
                space_indices, _intersection_masks(*byte_starts)
            )
        ]
        a_keys, b_keys = (
            binary_array(ids, ids.itemsize * np.append(window_starts, len(ids)))
            for ids, window_starts in zip((a, b), anchors)
        )
        separator = pa.scalar(_SIDE_SEPARATOR.tobytes(), pa.large_binary())
        keys = pc.binary_join_element_wise(a_keys, b_keys, separator)
        return keys, np.searchsorted(anchors[0], a_offsets)

    def _align_windows(self, keys: pa.LargeBinaryArray) -> pa.StructArray:
        """Return each window's `groups` as a string and its linked ID `pairs` in order."""
        data, offsets = flat_bytes(keys)
        ids = data.view(np.int32)
        window_indices = offsets_to_row_indices(offsets // ids.itemsize)
        is_separator = ids == _SIDE_SEPARATOR
        is_a = np.cumsum(is_separator) == window_indices
        a, b = ids[is_a], ids[~is_a & ~is_separator]
        a_last, b_last = map(
            np.flatnonzero,
            _intersection_masks(*(bounds[1:] for bounds in self._byte_offsets(a, b))),
        )
        group_offsets = np.searchsorted(
            window_indices[is_a][a_last], np.arange(len(keys) + 1)
        )
        groups = pc.binary_join_element_wise(
            _listed(a, a_last), _listed(b, b_last), "|"
        )
        return struct_array(
            groups=pc.binary_join(list_array(groups, group_offsets), ";"),
            pairs=list_array(
                a[a_last].astype(np.int64) << _ID_BITS | b[b_last], group_offsets
            ),
        )

    def _byte_offsets(self, *id_arrays: np.ndarray) -> list[np.ndarray]:
        return [
            lengths_to_offsets(tokenizer.lengths[ids])
            for tokenizer, ids in zip(self._sides, id_arrays)
        ]


class _LinkScorer:
    def __init__(self, counts: pa.Table) -> None:
        a, b, self._counts, self._is_best = map(np.asarray, counts.columns)
        self._places = IntHashTable(missing=-1)
        self._places.add(a.astype(np.int64) << _ID_BITS | b, np.arange(len(a)))

    def score(self, links: pa.ListArray) -> pa.StructArray:
        a, b, repeats = (
            field.to_numpy().astype(np.int64) for field in links.flatten().flatten()
        )
        offsets = lengths_to_offsets(links.value_lengths().to_numpy())
        pair_indices = self._places.get(a << _ID_BITS | b)
        weights = (1, self._is_best[pair_indices], self._counts[pair_indices])
        sums = [
            np.diff(lengths_to_offsets(repeats * weight)[offsets]) for weight in weights
        ]
        return struct_array(**dict(zip(_SCORE_FIELDS, sums)))


def _intersection_masks(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.isin(left, right, kind="table"), np.isin(right, left, kind="table")


def _mask_lists(keep_mask: pa.BooleanArray, lists: pa.ListArray) -> pa.ListArray:
    lengths = lists.value_lengths().to_numpy() * np.asarray(keep_mask)
    return list_array(
        flat_items(lists.filter(keep_mask))[0], lengths_to_offsets(lengths)
    )


def _listed(ids: np.ndarray, group_last_indices: np.ndarray) -> pa.StringArray:
    id_strings = pa.array(ids).cast(pa.string())
    return pc.binary_join(
        list_array(id_strings, np.append(0, group_last_indices + 1)), ","
    )


def _count_pairs_per_row(pairs: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    unique_keys, counts = np.unique(
        offsets_to_row_indices(offsets) << 2 * _ID_BITS | pairs, return_counts=True
    )
    links = struct_array(
        a_id=(unique_keys >> _ID_BITS & _ID_MASK).astype(np.int32),
        b_id=(unique_keys & _ID_MASK).astype(np.int32),
        repeats=counts.astype(np.int32),
    )
    return list_array(
        links, np.searchsorted(unique_keys >> 2 * _ID_BITS, np.arange(len(offsets)))
    )


def _fields_to_ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
