"""Graph-based checks on relationships between accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trim

from amberline.functions.text import ascii_lower
from amberline.operators.graphs import connected_components, find_roots
from amberline.operators.relational import lookup
from amberline.sources.scratch import materialize

_HOLDER_IDENTIFIERS = ["holder_email", "tax_ref"]


def hierarchy_outcomes(accounts: DataFrame) -> DataFrame:
    """Determine whether each account rolls up to a root account, a missing parent or a cycle.

    If an account has multiple parents, the smallest parent ID is used.
    """
    parents = accounts.groupBy(col("account_id").alias("node")).agg(
        F.min("parent_account_id").alias("parent")
    )
    return find_roots(parents).withColumnsRenamed(
        {"node": "account_id", "root": "root_id"}
    )


def holder_groups(accounts: DataFrame) -> DataFrame:
    """Group accounts linked transitively by email or tax reference, omitting unlinked accounts."""
    join_keys = ["kind", "value"]
    identifiers = (
        accounts.unpivot("account_id", _HOLDER_IDENTIFIERS, *join_keys)
        .withColumn("value", ascii_lower(trim("value")))
        .filter("value <> ''")
        .distinct()
    )
    # Linking to the smallest account ID per identifier gives the same components as linking all
    # pairs, but needs only one edge per row, even for a placeholder value shared by most accounts.
    hubs = identifiers.groupBy(join_keys).agg(
        F.min("account_id").alias("b"), count("*").alias("n")
    )
    linked = lookup(identifiers, hubs.filter("n > 1"), join_keys, salted=True)
    edges = linked.selectExpr("account_id AS a", "b")
    members = materialize(connected_components(edges), "holder-groups")
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return lookup(members, groups, ["component"], salted=True).select(
        col("node").alias("account_id"), "group_id", "group_size"
    )
