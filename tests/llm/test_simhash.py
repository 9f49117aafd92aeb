from functools import reduce
from operator import xor
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from amberline.llm import queries, simhash
from amberline.llm.bk_trees import Trees, find_spanning_edges
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents,
    generate_prose,
    read_stored_texts,
)
from tests.support.rows import sorted_rows


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def within_hamming_radius(fingerprints, radius):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius


def reference_components(fingerprints, radius):
    adjacency = within_hamming_radius(fingerprints, radius)
    labels = np.arange(len(fingerprints))
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def clustered_fingerprints():
    """Generate equal parts random, densely clustered and chained (3-5 bits apart) fingerprints."""
    rng = Random(7)

    def flip_bits(fingerprint, n_bits, positions=range(64)):
        return reduce(
            xor, (1 << bit for bit in rng.sample(positions, n_bits)), fingerprint
        )

    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    fingerprints += [
        flip_bits(fingerprints[5], rng.randint(0, 8), range(0, 64, 4))
        for _ in range(400)
    ]
    for _ in range(400):
        fingerprints.append(flip_bits(fingerprints[-1], rng.choice([3, 4, 4, 4, 4, 5])))
    rng.shuffle(fingerprints)
    return fingerprints


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "A\tb\vc\fd",
        "a b c d e",
        "x " * 50,
        generate_prose(300_000, 1),
    ]
    actual = collect_column_by_id(
        simhash.with_fingerprints(make_documents(spark, texts)), "fingerprint"
    )
    assert [fingerprint % 2**64 for fingerprint in actual] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize("radius", [0, 4, 30, 64])
def test_bk_tree_search_returns_exactly_the_nodes_within_radius(radius):
    fingerprints = np.unique(np.array(clustered_fingerprints(), np.uint64))
    buckets = fingerprints % 3
    trees = Trees.build(buckets[buckets != 1], fingerprints[buckets != 1])
    match_counts = np.zeros((len(buckets), len(buckets)), int)
    for query_indices, nodes in trees.search(buckets, fingerprints, radius):
        np.add.at(
            match_counts,
            (query_indices, np.searchsorted(fingerprints, trees.fingerprints[nodes])),
            1,
        )
    same_tree = (buckets[:, None] == buckets) & (buckets != 1)
    assert (
        match_counts == within_hamming_radius(fingerprints, radius) & same_tree
    ).all()


def test_dense_cluster_is_connected_without_all_pairs_comparison(monkeypatch):
    fingerprints = np.random.default_rng(0).permutation(1 << 14).astype(np.uint64)
    buckets = np.zeros_like(fingerprints)
    original_search = Trees.search
    match_counts = []

    def counting_search(*args):
        for matches in original_search(*args):
            match_counts.append(len(matches[0]))
            yield matches

    monkeypatch.setattr(Trees, "search", counting_search)
    roots, members = find_spanning_edges(
        Trees.build(buckets, fingerprints), buckets, fingerprints, 4
    )
    assert (set(roots), len(set(members))) == ({0}, len(fingerprints) - 1)
    # Each of these fingerprints has 1,470 others within the Hamming radius.
    assert sum(match_counts) < 50 * len(fingerprints)


@pytest.mark.parametrize("n_nodes", [10, 10**8, 10**10, 10**15])
def test_near_duplicates_share_a_bucket_at_any_corpus_size(n_nodes):
    rng = Random(8)
    masks = simhash._bucket_masks(n_nodes, 4)
    for _ in range(2_000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(differing_bits & mask == 0 for mask in masks)


@pytest.mark.parametrize(
    "options",
    [{}, {"piece_size": 40, "max_broadcast_bytes": 0}],
    ids=["small", "as if large"],
)
def test_near_duplicate_groups_match_brute_force(spark, options):
    fingerprints = clustered_fingerprints()
    signed = np.array(fingerprints, np.uint64).view(np.int64)
    df = spark.createDataFrame(
        pa.table({"doc_id": range(len(signed)), "fingerprint": signed})
    )
    grouped_df = simhash.group_near_duplicates(df, 4, **options).drop("fingerprint")
    labels = reference_components(fingerprints, 4)
    expected = [
        (n, label, labels.count(label), n == label) for n, label in enumerate(labels)
    ]
    assert sorted_rows(grouped_df) == expected


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    long_text = generate_prose(3_000, 1)
    short_text = generate_prose(50, 2)
    unique_text = generate_prose(50, 3)
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (None, long_text.upper().lower()),
        (5, short_text),
        (5, short_text),
    ]
    rows += [(None, unique_text), (8, None), (9, " ")]
    docs = make_documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    actual = sorted_rows(simhash.drop_near_duplicates(docs))
    assert actual == [
        (None, unique_text),
        (3, f"{long_text} more"),
        (5, short_text),
        (8, None),
    ]


def test_query_matches_brute_force(spark, folder_of):
    fingerprints = list(map(plain_fingerprint, read_stored_texts(folder_of("sf0.01"))))
    ids, hex_fingerprints, components = zip(
        *sorted_rows(queries.near_duplicates(spark, folder_of("sf0.01")))
    )
    assert list(hex_fingerprints) == [
        f"{fingerprint:016x}" for fingerprint in fingerprints
    ]
    assert list(components) == [
        ids[label] for label in reference_components(fingerprints, 4)
    ]
