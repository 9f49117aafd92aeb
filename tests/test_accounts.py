"""Test the account graph checks against plain Python reference traversals."""

from collections import defaultdict
from random import Random

import pytest

from amberline.operators import accounts, graphs
from amberline.queries import data_checks
from amberline.sources.monitored import ACCOUNTS
from tests.support.rows import collect_by_key, make_dataframe


def reference_traversal_outcomes(rows):
    parents = defaultdict(set)
    for row in rows:
        parents[row["account_id"]] |= {row["parent_account_id"]} - {None}
    outcomes = {}
    for start in parents:
        node, visited = start, set()
        while parents.get(node) and node not in visited:
            visited.add(node)
            node = min(parents[node])
        if node in visited:
            outcomes[start] = ("cycle", None, None)
        else:
            outcomes[start] = (
                ("rooted", node, len(visited))
                if node in parents
                else ("dangling", None, None)
            )
    return outcomes


def flood_fill_groups(rows):
    neighbours = defaultdict(set)
    for row in rows:
        for column in ("holder_email", "tax_ref"):
            if value := (row[column] or "").strip(" ").encode().lower():
                neighbours[row["account_id"]].add((column, value))
                neighbours[column, value].add(row["account_id"])
    groups = {}
    for start in {row["account_id"] for row in rows}:
        visited, frontier = set(), {start} - set(groups)
        while frontier:
            visited |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - visited
        members = [node for node in visited if isinstance(node, int)]
        if len(members) > 1:
            groups.update(dict.fromkeys(members, (min(members), len(members))))
    return groups


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records each `materialize_counting` call, one per graph iteration."""
    calls = []
    materialize_counting = graphs.materialize_counting

    def record_call(*args):
        calls.append(args)
        return materialize_counting(*args)

    monkeypatch.setattr(graphs, "materialize_counting", record_call)
    return calls


def test_hierarchy_outcomes(spark, data_dir, duck):
    actual_df = data_checks.account_hierarchy_check(spark, data_dir)
    expected = reference_traversal_outcomes(duck.query("FROM accounts").to_pylist())
    assert (
        collect_by_key(actual_df, "account_id", "outcome", "root_id", "depth")
        == expected
    )


def test_holder_groups(spark, data_dir, duck):
    actual_df = data_checks.duplicate_holder_groups(spark, data_dir)
    expected = flood_fill_groups(duck.query("FROM accounts").to_pylist())
    assert collect_by_key(actual_df, "account_id", "group_id", "group_size") == expected


@pytest.mark.parametrize("longest", ["rooted", "dangling", "cycle"])
def test_deep_hierarchies_resolve_in_few_iterations(spark, passes, longest):
    top_parents = {"rooted": None, "dangling": -1, "cycle": 20_002}
    rows = [{"account_id": 99_999, "parent_account_id": 99_999}]
    for first_id, (outcome, top_parent) in zip(
        (0, 10_000, 20_000), top_parents.items()
    ):
        ids = range(first_id, first_id + (1_025 if outcome == longest else 4))
        rows += [
            {"account_id": a, "parent_account_id": p}
            for a, p in zip(ids, [top_parent, *ids])
        ]
    actual_df = accounts.hierarchy_outcomes(make_dataframe(spark, ACCOUNTS, rows))
    assert collect_by_key(
        actual_df, "account_id", "outcome", "root_id", "depth"
    ) == reference_traversal_outcomes(rows)
    assert len(passes) <= 14


def test_long_chain_and_shared_placeholder_each_form_one_group(spark, passes):
    # The email addresses and tax references are synthetic.
    ids = Random(3).sample(range(1_000), 600)
    chain_rows = [
        {
            "account_id": account,
            "holder_email": f"{i // 2}@x.example",
            "tax_ref": str((i + 1) // 2),
        }
        for i, account in enumerate(ids)
    ]
    hot_key_rows = [
        {"account_id": n, "holder_email": None, "tax_ref": "N/A"}
        for n in range(1_000, 4_000)
    ]
    actual_df = accounts.holder_groups(
        make_dataframe(spark, ACCOUNTS, chain_rows + hot_key_rows)
    )
    groups = collect_by_key(actual_df, "account_id", "group_id", "group_size")
    assert groups == flood_fill_groups(chain_rows + hot_key_rows)
    assert set(groups.values()) == {(min(ids), 600), (1_000, 3_000)}
    assert len(passes) <= 14
