"""Group near-duplicate documents using SimHash fingerprints and sharded BK-trees.

When split into radius + k blocks, two fingerprints within the Hamming radius match on at least k
blocks (Manku et al., WWW 2007). Each distinct fingerprint is therefore assigned to one bucket per
combination of k blocks, and only those buckets' trees are searched. Buckets are hash-partitioned
into shards, and oversized shards are split into pieces with their own trees. Searches return
spanning forests instead of all pairs, and the groups are their connected components. The search has
no false negatives.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from amberline.llm.arrays import (
    ASCII_WHITE_SPACE,
    flat_bytes,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    split_words,
)
from amberline.llm.bk_trees import Trees, find_spanning_edges
from amberline.llm.columns import restore_columns, stash_columns, sanitize_text
from amberline.llm.workers import make_arrow_udf, prepare_workers
from amberline.operators.graphs import connected_components
from amberline.operators.relational import lookup
from amberline.sources.scratch import materialize, materialize_counting

_SEED = 42
_BUCKET_SIZE = 1024
_MAX_AGREEING_BLOCKS = 4
_NODE_BYTES = 24
_ROW_KEY_BYTES = 32
_MAX_BROADCAST_BYTES = 16 << 20
_TREES_DDL = "struct<buckets: array<bigint>, fingerprints: array<bigint>, child_keys: array<bigint>>"


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a 64-bit SimHash `fingerprint`, the bitwise majority of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle; null, empty or blank text gets fingerprint 0.
    Long texts are not truncated, and tied bits are set to 0.
    """
    simhash_udf = make_arrow_udf(
        docs.sparkSession, partial(_simhash, shingle_words), "bigint"
    )
    return docs.withColumn("fingerprint", simhash_udf(sanitize_text()))


def group_near_duplicates(
    rows: DataFrame,
    radius: int = 4,
    *,
    piece_size: int = 16_384,
    max_broadcast_bytes: int = _MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add `component_id`, `group_size` and `kept` to rows with a `doc_id` and a `fingerprint`.

    Rows are connected if their fingerprints differ in at most `radius` bits; a null fingerprint is
    treated as 0. `component_id` is the smallest id in the connected component (nulls last). Exactly
    one row with that id is marked `kept`, even among identical rows. All input rows and columns are
    returned, and existing columns with the output names are overwritten. The input is materialized
    once, so drop unneeded wide columns first.

    Each task holds trees of at most about `piece_size` nodes. The trees are broadcast to the search
    tasks if their total size is within `max_broadcast_bytes`, and shuffled otherwise.
    """
    fingerprint = coalesce("fingerprint", lit(0))
    docs = stash_columns(
        rows, doc_id=col("doc_id"), node=fingerprint, row=monotonically_increasing_id()
    )
    docs = materialize(docs, "fingerprints")
    first_row = F.min(struct(isnull("doc_id").alias("is_null"), "doc_id", "row")).alias(
        "first"
    )
    nodes, n_nodes = materialize_counting(
        docs.groupBy("node").agg(first_row, count("*").alias("copies")),
        "distinct-fingerprints",
    )
    edges = _find_near_duplicate_edges(
        nodes.select("node"), n_nodes, radius, piece_size, max_broadcast_bytes
    )
    labelled = nodes.join(connected_components(edges), "node", "left")
    labelled = labelled.withColumn("component", coalesce("component", "node"))
    labelled = materialize(labelled, "components")
    groups = labelled.groupBy("component").agg(
        F.min("first").alias("best"), F.sum("copies").alias("group_size")
    )
    members = lookup(labelled, groups, ["component"]).select(
        "node", "best", "group_size"
    )
    return restore_columns(
        lookup(docs, members, ["node"], salted=True),
        rows,
        component_id=col("best.doc_id"),
        group_size=col("group_size"),
        kept=col("best.row") == col("row"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving its columns.

    Grouping uses only ids and fingerprints. The texts are not shuffled as long as the join keys of
    the rows with near duplicates fit within the broadcast threshold.
    """
    join_keys = ["id_hash", "text_hash"]
    rows = stash_columns(
        docs,
        doc_id=col("doc_id"),
        text=col("text"),
        id_hash=xxhash64("doc_id"),
        text_hash=xxhash64("text"),
    )
    fingerprints = with_fingerprints(rows, shingle_words).select(
        "doc_id", "fingerprint", *join_keys
    )
    grouped = group_near_duplicates(fingerprints, radius).filter("group_size > 1")
    duplicate_keys, n_duplicate_keys = materialize_counting(
        grouped.groupBy(*join_keys).agg(bool_or("kept").alias("wins")),
        "near-duplicates",
    )
    if n_duplicate_keys * _ROW_KEY_BYTES <= _MAX_BROADCAST_BYTES:
        duplicate_keys = broadcast(duplicate_keys)
    flagged = rows.drop("doc_id", "text").join(duplicate_keys, join_keys, "left")
    representatives = flagged.filter("wins").dropDuplicates(join_keys)
    return restore_columns(
        flagged.filter(isnull("wins")).unionByName(representatives), docs
    )


def _simhash(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = split_words(texts, ASCII_WHITE_SPACE)
    word_bytes, offsets = flat_bytes(words.values)
    joined_words = np.insert(word_bytes, offsets[1:], ord(" ")).tobytes()
    word_starts = offsets + np.arange(len(offsets))
    n_words = np.diff(words.offsets)
    widths = np.minimum(n_words, shingle_words)
    n_shingles = (n_words - widths + 1) * (n_words > 0)
    first_words = concat_ranges(words.offsets[:-1], n_shingles)
    starts = word_starts[first_words]
    ends = word_starts[first_words + widths.repeat(n_shingles)] - 1
    digests = (
        xxh64_intdigest(joined_words[a:b], _SEED)
        for a, b in zip(starts.data, ends.data)
    )
    hashes = np.fromiter(digests, "<u8", len(starts))

    # Per-byte histograms need only 8 passes over the hashes, compared with 64 for per-bit counts.
    bin_offsets = offsets_to_row_indices(lengths_to_offsets(n_shingles)) * 256
    byte_to_bits = np.arange(256)[:, None] >> np.arange(8) & 1
    bit_counts = [
        np.bincount(bin_offsets + values, minlength=len(texts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def _bucket_masks(n_nodes: int, radius: int) -> list[int]:
    """Return one bitmask per block combination, using enough blocks to keep buckets small."""
    needed_bits = math.log2(max(1, n_nodes / _BUCKET_SIZE))
    n_matching = 1
    while (
        n_matching < _MAX_AGREEING_BLOCKS
        and 64 * n_matching / (radius + n_matching) < needed_bits
    ):
        n_matching += 1
    n_blocks = radius + n_matching
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = [sum(combination) for combination in combinations(blocks, n_matching)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_near_duplicate_edges(
    nodes: DataFrame,
    n_nodes: int,
    radius: int,
    piece_size: int,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Return spanning edges (a, b) that connect all fingerprints within `radius` of each other."""
    spark = nodes.sparkSession
    prepare_workers(spark)
    masks = _bucket_masks(n_nodes, radius)
    n_entries = n_nodes * len(masks)
    n_shards = 2 * n_entries // piece_size + 1
    buckets = [xxhash64(lit(mask), col("node").bitwiseAND(mask)) for mask in masks]
    entries = nodes.withColumn("bucket", explode(array(*buckets)))
    entries = entries.withColumn("shard", pmod("bucket", lit(n_shards)))
    piece_counts = entries.groupBy("shard").agg(
        ceil(count("*") / piece_size).alias("pieces")
    )
    forests = materialize(
        lookup(entries, piece_counts, ["shard"])
        .select(
            "shard", pmod(xxhash64("node"), "pieces").alias("piece"), "bucket", "node"
        )
        .groupBy("shard", "piece")
        .applyInArrow(_build_trees, f"shard bigint, piece bigint, trees {_TREES_DDL}"),
        "bk-trees",
    )

    # Edges are undirected, so each piece searches only its own trees and those of earlier pieces.
    target_piece = explode(sequence(lit(0), "piece")).alias("piece")
    queries = forests.select(
        "shard", target_piece, "trees.buckets", "trees.fingerprints"
    )
    # Use a fixed partition count, since searches cost far more than their input size suggests.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    queries = queries.repartition(n_partitions, "shard", "piece")
    if n_entries * _NODE_BYTES <= max_broadcast_bytes:
        forests = broadcast(forests)
    joined = queries.join(forests, ["shard", "piece"])
    return joined.mapInArrow(
        partial(_search_trees, radius), "a bigint, b bigint"
    ).distinct()


def _build_trees(entries: pa.Table) -> pa.Table:
    trees = Trees.build(*(_as_uint64(entries[name]) for name in ("bucket", "node")))
    field_arrays = [
        list_array(field.view(np.int64), [0, len(field)]) for field in trees
    ]
    record = pa.StructArray.from_arrays(field_arrays, names=Trees._fields)
    return entries.select(["shard", "piece"])[:1].append_column("trees", record)


def _search_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for record, *queries in zip(
            batch["trees"], batch["buckets"], batch["fingerprints"]
        ):
            trees = Trees(*(_as_uint64(record[name].values) for name in Trees._fields))
            a, b = find_spanning_edges(
                trees, *(_as_uint64(field.values) for field in queries), radius
            )
            yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})


def _as_uint64(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy().view(np.uint64)
