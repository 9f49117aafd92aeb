"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialized to scratch storage, so query plans stay small and losing an executor
requires recomputing at most the current iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from amberline.operators.relational import lookup, union_by_name
from amberline.sources.scratch import materialize, materialize_counting


def find_roots(parents: DataFrame) -> DataFrame:
    """Find the root of each distinct `node` by following `parent` links.

    The `outcome` is 'rooted' if the path reaches a node without a parent (`root`) after `depth`
    steps, 'dangling' if it reaches an id with no matching node, and 'cycle' if it never terminates.

    Uses pointer jumping: each iteration extends every unresolved path with the path of the node it
    has reached, doubling its length. If a path is finite, so are all its suffixes, and at least one
    of them resolves per iteration. So once an iteration resolves none, the rest are cycles.
    """
    is_root = isnull("parent")
    is_unresolved = isnull("outcome")
    initial_paths = parents.select(
        "node",
        coalesce("parent", "node").alias("reached"),
        when(is_root, 0).otherwise(1).cast("bigint").alias("steps"),
        when(is_root, "rooted").alias("outcome"),
    )
    paths, unresolved_count = materialize_counting(
        initial_paths, "walks", is_unresolved
    )
    resolved_paths, previous_count = [], None
    while unresolved_count and unresolved_count != previous_count:
        next_hops = union_by_name(paths, *resolved_paths).toDF(
            "reached", "further", "more_steps", "end"
        )
        extended_paths = lookup(
            paths.filter(is_unresolved), next_hops, ["reached"], "left", salted=True
        ).select(
            "node",
            col("further").alias("reached"),
            (col("steps") + col("more_steps")).alias("steps"),
            when(isnull("further"), "dangling").otherwise(col("end")).alias("outcome"),
        )
        resolved_paths.append(paths.filter(~is_unresolved))
        previous_count = unresolved_count
        paths, unresolved_count = materialize_counting(
            extended_paths, "walks", is_unresolved
        )
    is_rooted = col("outcome") == "rooted"
    return union_by_name(paths, *resolved_paths).select(
        "node",
        coalesce("outcome", lit("cycle")).alias("outcome"),
        when(is_rooted, col("reached")).alias("root"),
        when(is_rooted, col("steps")).alias("depth"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` in the edges (a, b) with a representative of its `component`.

    Each iteration merges every node into a low-ranked neighbour under a new pseudo-random order and
    drops the resulting self-loops. The graph shrinks by a constant factor per iteration regardless
    of its shape (randomised contraction; Boegeholz, Brand and Todor, ICDE 2020).
    """
    edges, edge_count = materialize_counting(edges.filter("a <> b"), "edges")
    label_mappings = []
    while edge_count:
        min_neighbours = _min_neighbours(edges, seed=len(label_mappings))
        # A second hop, to the neighbour's own minimum neighbour, roughly halves the iterations.
        label_mappings.append(
            materialize(_relabel(min_neighbours, "component", min_neighbours), "merges")
        )
        contracted_edges = _relabel(
            _relabel(edges, "a", label_mappings[-1]), "b", label_mappings[-1]
        ).filter("a <> b")
        canonical_edges = contracted_edges.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, edge_count = materialize_counting(canonical_edges.distinct(), "edges")
    if not label_mappings:
        return edges.toDF("node", "component")
    return reduce(
        lambda acc, mapping: _relabel(mapping, "component", acc),
        reversed(label_mappings),
    )


def _min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the one with the lowest seeded hash among itself and its neighbours."""
    rank_a, rank_b = (xxhash64(lit(seed), endpoint) for endpoint in "ab")
    min_endpoint = when(rank_a < rank_b, col("a")).otherwise(col("b"))
    return (
        edges.withColumn("node", explode(array("a", "b")))
        .groupBy("node")
        .agg(min_by(min_endpoint, least(rank_a, rank_b)).alias("component"))
    )


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component from `labels`, keeping unmatched nodes."""
    labelled = lookup(rows, labels.toDF(column, "label"), [column], "left", salted=True)
    return labelled.withColumn(column, coalesce("label", column)).drop("label")
