"""Independent DuckDB SQL reference implementations of the queries, for documentation and tests."""

from functools import cache
from importlib.resources import files
from string import Template


@cache
def plain_sql(name: str) -> str:
    """Load `sql/<name>.sql`, replacing each `$other` with `sql/<other>.sql` as a subquery."""
    template = Template(
        files(__package__).joinpath("sql", f"{name}.sql").read_text("utf-8")
    )
    subqueries = {
        identifier: f"(\n{plain_sql(identifier)})"
        for identifier in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)
