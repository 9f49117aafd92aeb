"""Allowing or blocking pages by rules, and by their hosts' links where no rule fits.

Trust flows along links from trusted hosts, as personalised PageRank (Gyongyi et al., VLDB 2004).
Distrust flows against them from blocked hosts, since a site answers for what it links to but not
for who links to it (Krishnan and Raj, AIRWeb 2006). Built-in functions only.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    least,
    length,
    lit,
    max_by,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from amberline.functions.text import ascii_lower
from amberline.llm.columns import restore_columns, stash_columns
from amberline.operators.relational import lookup, union_by_name
from amberline.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*+)([^?#]*+)"
_HREF_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?(?:https?:)?//([^?#"'\s<>]++)"""
)
# What may stand around the name of a host: a user, a closing dot and a port.
_HOST_STRIP_PATTERN = r"(?s)\A.*@|\.?:[0-9]*+\z|\.\z"
_MAX_LABELS = 127

_SCORE_COLUMNS = ("trust", "distrust")
_SENDER_KEY = ["is_trust", "host"]
_LINKS_PER_SALT = 10_000


class Rule(NamedTuple):
    """A verdict on `host` and its subdomains, for the paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    *,
    seeds: DataFrame | None = None,
    min_distrust: float = 0.05,
    damping: float = 0.85,
    tolerance: float = 0.001,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `trust`, `distrust` and `verdict` to pages with `url` and `html`.

    The longest rule that fits decides; of equally long ones, one that blocks. Other pages are
    blocked if their host's distrust is above its trust and at least `min_distrust`. In the graph a
    host is its name alone, without a user or a port. It starts with the shares of its pages that
    rules allow and block, or of the links to it if it has no page, as blocked hosts seldom do.

    `seeds` is the place for host lists of any size. Each `host` adds its `trust` and `distrust` to
    itself and its subdomains, and the longest name that fits decides. Case does not matter, a
    repeated host counts with its highest scores, and a null adds nothing.

    A url that is null or lacks "://" has an empty host and path, no scores, and is allowed. A null
    `html` has no links, and a long one is read whole. Every row is returned, with its other
    columns; any that has an added name is replaced. Repeated pages count again in their host's
    shares, and repeated links count once.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    rows = stash_columns(pages, host=ascii_lower(host), path=path, html=col("html"))
    rows = rows.withColumns(
        {
            "rule": _longest_matching_rule(rules, col("path")),
            "node": _normalize_host("host"),
        }
    )

    hosted = rows.withColumn("host", col("node")).filter(col("host") != "")
    links = materialize(host_links(hosted, rules), "host-links")
    starts = _compute_rule_seed_scores(hosted, links, rules)
    if seeds is not None:
        starts = union_by_name(starts, _lookup_seed_scores(starts, seeds))
    scores = propagate_trust(links, starts, damping=damping, tolerance=tolerance)
    scores = materialize(scores.withColumnRenamed("host", "node"), "host-scores")

    trust, distrust = (coalesce(name, lit(0.0)) for name in _SCORE_COLUMNS)
    by_links = when((distrust > trust) & (distrust >= min_distrust), BLOCK).otherwise(
        ALLOW
    )
    return restore_columns(
        lookup(rows, scores, ["node"], "left", salted=True),
        pages,
        "host",
        "path",
        rule=col("rule.name"),
        trust=trust,
        distrust=distrust,
        verdict=coalesce("rule.verdict", by_links),
    )


def host_links(pages: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
    """Each `source` host with each other host, `target`, that the `html` of its pages links to.

    `trust` and `distrust` are the shares of those links that `rules` allow and block.
    """
    addresses = array_distinct(regexp_extract_all("html", lit(_HREF_PATTERN), 1))
    links = pages.select(
        col("host").alias("source"), explode(addresses).alias("address")
    )
    parts = split("address", "/", 2)
    path = concat_ws("", lit("/"), get(parts, 1))
    links = links.withColumn("host", _normalize_host(parts[0])).filter(
        "host NOT IN ('', source)"
    )
    judged = links.withColumn("rule", _longest_matching_rule(rules, path))
    return judged.groupBy("source", col("host").alias("target")).agg(*_verdict_shares())


def _normalize_host(host: Column | str) -> Column:
    return regexp_replace(ascii_lower(host), _HOST_STRIP_PATTERN, "")


def _verdict_shares() -> list[Column]:
    return [
        avg(col("rule.verdict").eqNullSafe(verdict).cast("double")).alias(score)
        for score, verdict in zip(_SCORE_COLUMNS, (ALLOW, BLOCK))
    ]


def _compute_rule_seed_scores(
    pages: DataFrame, links: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Every host's start. One that has pages goes by those, which others' links can't sway."""
    # A rule for a whole host also speaks for pages that it misses by a port or an empty path.
    judged = pages.withColumn(
        "rule", coalesce("rule", _longest_matching_rule(rules, lit("/")))
    )
    crawled = judged.groupBy("host").agg(*_verdict_shares(), lit(1).alias("priority"))
    linked = links.groupBy(col("target").alias("host"))
    linked = linked.agg(
        *(avg(s).alias(s) for s in _SCORE_COLUMNS), lit(0).alias("priority")
    )
    hosts = union_by_name(crawled, linked).groupBy("host")
    return hosts.agg(
        *(max_by(score, "priority").alias(score) for score in _SCORE_COLUMNS)
    )


def _lookup_seed_scores(hosts: DataFrame, seeds: DataFrame) -> DataFrame:
    listed = seeds.groupBy(_normalize_host("host").alias("suffix")).agg(
        *(F.max(s).alias(s) for s in _SCORE_COLUMNS)
    )
    labels = split("host", r"\.")
    counts = sequence(lit(1), least(size(labels), lit(_MAX_LABELS)))
    suffixes = transform(counts, lambda n: array_join(F.slice(labels, -n, n), "."))
    named = hosts.select("host", explode(suffixes).alias("suffix"))
    fitting = lookup(named, listed, ["suffix"], salted=True).groupBy("host")
    return fitting.agg(
        *(max_by(score, length("suffix")).alias(score) for score in _SCORE_COLUMNS)
    )


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = 0.001,
) -> DataFrame:
    """The `trust` and `distrust` of each `host` that the `seeds` reach over distinct `links`.

    The links are read several times, so they should be a stored table.

    In every pass a host hands on `damping` of what it has just received, split evenly over its
    links, and its score is all that it ever receives. That is personalised PageRank in units of one
    seed, so thresholds don't depend on the size of the graph. Both directions share their passes,
    which end when all further ones together could add at most `tolerance` to either's scores. That
    too is in units of one seed, however many there are, and should lie well below any threshold.
    """
    if not 0 < damping < 1:
        raise ValueError("The damping must lie between 0 and 1")
    steps, degrees = _build_salted_edges(links)
    start = seeds.selectExpr(
        "host", "stack(2, true, trust, false, distrust) AS (is_trust, mass)"
    )
    wave, moving = _materialize_iteration(start.filter("mass > 0"))
    waves = [wave]
    # The links stay partitioned from pass to pass. Lost blocks are rebuilt from the stored ones.
    steps = (
        steps.repartition(*_SENDER_KEY, "salt")
        .sortWithinPartitions(*_SENDER_KEY, "salt")
        .persist()
    )
    try:
        while max(moving) * damping / (1 - damping) > tolerance:
            shares = wave.join(degrees, _SENDER_KEY).select(
                *_SENDER_KEY,
                explode(sequence(lit(0), col("salts") - 1)).alias("salt"),
                (damping * col("mass") / col("count")).alias("mass"),
            )
            handed = steps.join(shares, [*_SENDER_KEY, "salt"])
            wave, moving = _materialize_iteration(
                handed.selectExpr("is_trust", "next AS host", "mass")
            )
            waves.append(wave)
    finally:
        steps.unpersist()
    return union_by_name(*waves).groupBy("host").agg(*_totals())


def _build_salted_edges(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The links in both directions, salted so that a hub's are split, and each host's counts."""
    directed = "stack(2, true, source, target, false, target, source) AS (is_trust, host, next)"
    steps = links.selectExpr(directed)
    salts = ceil(col("count") / _LINKS_PER_SALT)
    degrees = materialize(
        steps.groupBy(_SENDER_KEY).count().withColumn("salts", salts), "host-degrees"
    )
    with_hubs = lookup(
        steps, degrees.filter("salts > 1"), _SENDER_KEY, "left", salted=True
    )
    salt = pmod(xxhash64("next"), coalesce("salts", lit(1))).alias("salt")
    return with_hubs.select(*_SENDER_KEY, salt, "next"), degrees


def _materialize_iteration(received: DataFrame) -> tuple[DataFrame, list[float]]:
    wave = received.groupBy(_SENDER_KEY).agg(F.sum("mass").cast("double").alias("mass"))
    observation = Observation()
    stored = materialize(wave.observe(observation, *_totals()), "host-wave")
    return stored, list(observation.get.values())


def _totals() -> list[Column]:
    sides = {"trust": col("is_trust"), "distrust": ~col("is_trust")}
    return [
        coalesce(F.sum(when(side, col("mass"))), lit(0.0)).alias(name)
        for name, side in sides.items()
    ]


def _longest_matching_rule(rules: Sequence[Rule], path: Column) -> Column:
    dotted_host = concat(lit("."), "host")
    fitting = [
        when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    return coalesce(*fitting, lit(None).cast("struct<name: string, verdict: string>"))
