"""Parse single-table aggregate metrics and batch them into shared table scans.

Two forms are supported: aggregate expressions that rules define instead of queries, and queries of
the form `SELECT <arithmetic on aggregates> FROM t [WHERE ...]`. Only the outer structure is matched
here; Spark parses and validates the rest. Any other query runs unchanged.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import batched, chain
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    isnotnull,
    lit,
    replace,
    when,
)

# Stay below the field limit at which Spark disables whole-stage code generation.
MAX_AGGREGATES_PER_SCAN = 64

_FLAGS = re.IGNORECASE | re.DOTALL | re.ASCII


def _nested_parens_pattern(outer: str, inner: str, depth: int = 8) -> str:
    """Build a regex matching a sequence of `outer` tokens and parenthesized `inner` tokens."""
    nested = rf"|\({_nested_parens_pattern(inner, inner, depth - 1)}\)" if depth else ""
    return f"(?:{outer}{nested})*+"


# Neither comments nor escaped quotes are matched, as either could hide a parenthesis.
_SLASH_OR_MINUS = r"/(?!\*)|-(?!-)"
_TOKEN = rf"""'(?:[^'\\]|\\[^'])*+'|"(?:[^"\\]|\\[^"])*+"|`[^`]*+`|[^()'"`/-]|{_SLASH_OR_MINUS}"""
_ENCLOSED = _nested_parens_pattern(_TOKEN, _TOKEN)
_AGGREGATE_CALL = re.compile(
    rf"\b(?P<function>avg|count|count_if|max|min|sum)\s*\((?P<argument>{_ENCLOSED})\)"
    rf"(?:\s*filter\s*\(\s*where\b(?P<condition>{_ENCLOSED})\))?",
    _FLAGS,
)
_SCALAR_FUNCTION = (
    r"(?:abs|ceil|coalesce|floor|greatest|least|nullif|round|try_divide)\s*(?=\()"
)
_OPERATION = rf"[\s\d.+*%]|{_SLASH_OR_MINUS}|{_SCALAR_FUNCTION}"
_ARITHMETIC = re.compile(_nested_parens_pattern(_OPERATION, f"{_OPERATION}|,"), _FLAGS)

_AGGREGATE_QUERY = re.compile(
    r"(?:--[^\r\n\\]*+[\r\n]\s*+)*+select\s++(?P<expression>.+?)(?:\s++as\s++\w++)?"
    r"\s++from\s++(?P<table>[\w.]+)(?:\s+where\s(?P<condition>.+))?",
    _FLAGS,
)
_UNSUPPORTED_CLAUSE = re.compile(
    r"\b(?:select|group|having|order|limit)\b", re.IGNORECASE
)
_DISTINCT = re.compile(r"\(\s*distinct\b", re.IGNORECASE)

# The newline terminates any trailing SQL comment in the expression.
_EXPRESSION_QUERY_FORMAT = "SELECT (%s\n) FROM %s -- aggregate"
_DATABASE = re.compile(r"`\w+`", re.ASCII)
_QUOTED_IDENTIFIER = "`(?:[^`]|``)*`"
_EXPRESSION_QUERY = re.compile(
    rf"SELECT \((?P<expression>.*)\n\) FROM (?:(?P<schema>{_QUOTED_IDENTIFIER})\.)?(?P<table>{_QUOTED_IDENTIFIER})"
    " -- aggregate",
    re.DOTALL,
)


class AggregateCall(NamedTuple):
    """The function name and full SQL of one aggregate call in an expression."""

    function: str
    sql: str


class AggregateQuery(NamedTuple):
    """An aggregate `expression` over the rows of `table` that match `condition`."""

    table: str
    expression: str
    condition: str | None = None

    @property
    def column(self) -> str:
        """The equivalent SQL expression over the unfiltered table."""
        filtered = self.condition and self.with_calls(call.sql for call in self.calls)
        return f"({filtered or self.expression}\n)"

    @property
    def calls(self) -> list[AggregateCall]:
        """The aggregate calls, filtered by `condition`; empty unless the rest is arithmetic."""
        if not _ARITHMETIC.fullmatch(_AGGREGATE_CALL.sub("0", self.expression)):
            return []
        return [
            self._filtered(*call.groups())
            for call in _AGGREGATE_CALL.finditer(self.expression)
        ]

    @property
    def is_one_call(self) -> bool:
        return bool(_AGGREGATE_CALL.fullmatch(self.expression.strip()))

    def with_calls(self, replacements: Iterable[str]) -> str:
        """Return the expression with `replacements` substituted for its `calls`, in order."""
        remaining = iter(replacements)
        return _AGGREGATE_CALL.sub(lambda _: next(remaining), self.expression)

    def _filtered(
        self, function: str, argument: str, call_condition: str | None
    ) -> AggregateCall:
        conditions = " AND ".join(
            f"({c}\n)" for c in (self.condition, call_condition) if c
        )
        function = function.lower()
        clause = conditions and f" FILTER (WHERE {conditions})"
        return AggregateCall(function, f"{function}({argument}){clause}")


def build_query(expression: str, table: str) -> str:
    """Build the SQL for an aggregate expression over an unqualified table name."""
    return _EXPRESSION_QUERY_FORMAT % (expression, f"`{table}`")


def build_query_column(expression: Column) -> Column:
    """Build a column holding the SQL for an aggregate expression over each catalog row's table."""
    name_parts = [col("data_schema"), col("data_table")]
    backtick = lit("`")
    quoted = [
        concat(backtick, replace(part, backtick, lit("``")), backtick)
        for part in name_parts
    ]
    query = format_string(_EXPRESSION_QUERY_FORMAT, expression, concat_ws(".", *quoted))
    return when(expression.isNotNull() & isnotnull("data_table"), query)


def resolve_table_names(session: SparkSession, texts: Iterable[str]) -> dict[str, str]:
    """Map each query to the SQL to execute in `session`.

    Expression queries use the unqualified table name unless their schema exists as a database.
    """
    resolved = {text: text for text in texts}
    qualified_matches = [
        match
        for match in map(_EXPRESSION_QUERY.fullmatch, resolved)
        if match and match["schema"]
    ]
    candidates = {
        match["schema"]
        for match in qualified_matches
        if _DATABASE.fullmatch(match["schema"])
    }
    databases = set(filter(session.catalog.databaseExists, candidates))
    for match in qualified_matches:
        if match["schema"] not in databases:
            resolved[match.string] = _EXPRESSION_QUERY_FORMAT % (
                match["expression"],
                match["table"],
            )
    return resolved


def parse_aggregate(text: str) -> AggregateQuery | None:
    """Parse an expression query or a simple non-DISTINCT aggregate query; otherwise return None."""
    if expression_match := _EXPRESSION_QUERY.fullmatch(text):
        table = ".".join(filter(None, expression_match.group("schema", "table")))
        return AggregateQuery(table, expression_match["expression"])
    query_match = _AGGREGATE_QUERY.fullmatch(text.strip().rstrip("; \t\r\n"))
    if not query_match or _UNSUPPORTED_CLAUSE.search(query_match["condition"] or ""):
        return None
    aggregate = AggregateQuery(**query_match.groupdict())
    return (
        aggregate
        if aggregate.calls and not _DISTINCT.search(aggregate.expression)
        else None
    )


def build_validation_sql(text: str) -> str:
    """Build a query that Spark can resolve only if `text` is valid.

    Selecting an expression alongside count(*) requires it to be an aggregate. Parsing it without
    enclosing parentheses ensures it can't escape them and alter other columns in a shared scan.
    """
    if not _EXPRESSION_QUERY.fullmatch(text):
        return text
    aggregate = parse_aggregate(text)
    return f"SELECT count(*), {aggregate.expression}\nFROM {aggregate.table}"


def uses_run_date(text: str) -> bool:
    return "run_date" in text


def group_by_scan(
    texts: Iterable[str], *, several_dates: bool = False
) -> list[Sequence[str]]:
    """Batch the aggregate queries in `texts` by table; every other query gets its own batch.

    Aggregates filtered by run date are batched separately to preserve file pruning. With
    `several_dates`, so is every aggregate that must run once per date. DISTINCT aggregates are also
    separated, since their shuffle would otherwise include every other aggregate once per value.
    """
    groups, standalone = defaultdict(list), []
    for text in texts:
        if aggregate := parse_aggregate(text):
            table = re.sub(r"`(\w+)`", r"\1", aggregate.table)
            is_date_dependent = uses_run_date(
                text if several_dates else aggregate.condition or ""
            )
            groups[table, is_date_dependent, bool(_DISTINCT.search(text))].append(text)
        else:
            standalone.append([text])
    return [
        *chain.from_iterable(
            batched(group, MAX_AGGREGATES_PER_SCAN) for group in groups.values()
        ),
        *standalone,
    ]


def shared_scan_sql(texts: Sequence[str]) -> str:
    """Build one query whose leading columns are the results of a `group_by_scan` batch."""
    if len(texts) == 1 and not _EXPRESSION_QUERY.fullmatch(texts[0]):
        return texts[0]
    aggregates = [parse_aggregate(text) for text in texts]
    columns = ", ".join(aggregate.column for aggregate in aggregates)
    conditions = [aggregate.condition for aggregate in aggregates]
    where_clause = (
        ""
        if None in conditions
        else "WHERE " + " OR ".join(f"({c}\n)" for c in conditions)
    )
    # The trailing count(*) guarantees a single row even if every expression is constant.
    return f"SELECT {columns}, count(*) FROM {aggregates[0].table} {where_clause}"
