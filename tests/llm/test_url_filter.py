"""URL filter tests. All hostnames are fictitious."""

import re
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from amberline.llm import queries, url_filter
from amberline.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    filter_urls,
    host_links,
    propagate_trust,
)
from tests.support.rows import collect_by_key, sorted_rows


def make_pages(spark, html_by_url):
    columns = {"url": list(html_by_url), "html": list(html_by_url.values())}
    return spark.createDataFrame(
        pa.table(columns, pa.schema(dict.fromkeys(columns, pa.string())))
    )


def make_links_html(*hosts):
    return "".join(f'<a href="https://{host}/">link</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.ORG/es/x?y#z": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
        ),
        "http://example.org/en/123": ("example.org", "/en/123", "example.org/en/1"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "http://org/": ("org", "/", "org/"),
        "http://example.org": ("example.org", "", None),
        "http://example.org?/es/": ("example.org", "", None),
        "http://a.com:80/de/": ("a.com:80", "/de/", None),
        "://ÉA.com/de/\n?u=http://b.org/": ("Éa.com", "/de/\n", "com/de/"),
        "file:///de/": ("", "/de/", None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    verdicts_df = filter_urls(
        make_pages(spark, dict.fromkeys(expected)), queries.URL_RULES
    )
    verdict_by_rule = {rule.name: rule.verdict for rule in queries.URL_RULES} | {
        None: ALLOW
    }
    assert collect_by_key(verdicts_df, "url", "host", "path", "rule", "verdict") == {
        url: (*parts, verdict_by_rule[parts[-1]]) for url, parts in expected.items()
    }


def test_block_rule_takes_precedence_over_allow_rule_of_equal_length(spark):
    rules = [Rule(ALLOW, "a.test", "/"), Rule(BLOCK, "test", "/xy")]
    verdicts_df = filter_urls(make_pages(spark, {"http://a.test/xy": ""}), rules)
    assert sorted_rows(verdicts_df.select("rule", "verdict")) == [("test/xy", BLOCK)]


def test_host_links_includes_only_external_links(spark):
    html = """<A class=x HREF='//B.test?q'> <a href=http://c.test> <a href="/local">
        <a href="http://a.test/self"> <img src="http://d.test/"> <a data-href="http://e.test/">"""
    links_df = host_links(
        make_pages(spark, {"a.test": html + make_links_html("c.test")}).toDF(
            "host", "html"
        )
    )
    edges = sorted_rows(links_df.select("source", "target"))
    assert edges == [("a.test", "b.test"), ("a.test", "c.test")]


def test_trust_propagates_forward_and_distrust_backward(spark):
    outlinks = {
        "good": ["friend"],
        "friend": ["bad"],
        "bad": ["victim"],
        "victim": [],
        "farm": ["bad"],
        "feeder": ["farm"],
        "fan": ["good", "farm"],
        "reseller": ["listed"],
    }
    pages_df = make_pages(
        spark,
        {
            f"http://{host}/": make_links_html(*targets)
            for host, targets in outlinks.items()
        },
    )
    seeds_df = spark.sql("SELECT 'listed' AS host, 0 AS trust, 1 AS distrust")
    verdicts_df = filter_urls(
        pages_df, [Rule(ALLOW, "good"), Rule(BLOCK, "bad")], seeds=seeds_df
    )
    blocked = {
        host
        for host, verdict in collect_by_key(verdicts_df, "host", "verdict").items()
        if verdict == BLOCK
    }
    assert blocked == {"bad", "farm", "feeder", "fan", "reseller"}


def test_unrelated_seeds_do_not_affect_verdicts(spark):
    outlinks = {"feeder": ["farm"], "farm": ["bad"], "bad": []}
    pages_df = make_pages(
        spark,
        {
            f"http://{host}/": make_links_html(*targets)
            for host, targets in outlinks.items()
        },
    )
    unrelated_seeds_df = spark.range(5_000).selectExpr(
        "'other' || id AS host", "0 trust", "1 distrust"
    )
    baseline, with_seeds = (
        collect_by_key(
            filter_urls(pages_df, [Rule(BLOCK, "bad")], seeds=seeds_df),
            "host",
            "verdict",
            "distrust",
        )
        for seeds_df in (None, unrelated_seeds_df)
    )
    assert with_seeds == baseline
    assert with_seeds["feeder"] == (BLOCK, pytest.approx(0.85**2))


def test_scores_match_exact_pagerank_with_salted_hub(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "_LINKS_PER_SALT", 8)
    rng, n_hosts, damping = Random(2), 40, 0.5
    edges = {tuple(rng.sample(range(n_hosts), 2)) for _ in range(70)}
    edges |= {(host, 0) for host in range(1, n_hosts - 5)}
    seed_scores = np.array(
        [
            [rng.random() * (n % 7 == direction) for direction in (0, 1)]
            for n in range(n_hosts)
        ]
    )
    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(zip(*edges))] = 1
    links_df = spark.createDataFrame(
        pa.table(list(zip(*edges)), names=["source", "target"])
    )
    seeds = pa.table(
        {
            "host": range(n_hosts),
            "trust": seed_scores[:, 0],
            "distrust": seed_scores[:, 1],
        }
    )
    scores_df = propagate_trust(
        links_df, spark.createDataFrame(seeds), damping=damping, tolerance=0.002
    )
    actual = collect_by_key(scores_df, "host", "trust", "distrust")
    for direction, matrix in enumerate([adjacency, adjacency.T]):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(n_hosts) - damping * transition_matrix.T, seed_scores[:, direction]
        )
        errors = [
            abs(actual.get(host, (0, 0))[direction] - expected[host])
            for host in range(n_hosts)
        ]
        assert sum(errors) == pytest.approx(0, abs=0.002)


def test_seeds_match_uncrawled_hosts_including_ports_and_subdomains(spark):
    blocked = ["bad.test", "Bad.test:443", "www.bad.test", "me@bad.test."]
    blocked += ["listed.test", "a.listed.test"]
    allowed = ["notbad.test", "bad.test.example", "spared.listed.test", "unscored.test"]
    pages_df = make_pages(
        spark,
        {
            f"http://{n}/": make_links_html(target)
            for n, target in enumerate(blocked + allowed)
        },
    )
    seeds_df = spark.sql(
        "VALUES ('Listed.Test', 0, 1), ('listed.test', NULL, 1), ('spared.listed.test', 0, 0),"
        " ('unscored.test', NULL, NULL), (NULL, 0, 1)"
    ).toDF("host", "trust", "distrust")
    verdicts_df = filter_urls(pages_df, [Rule(BLOCK, "bad.test")], seeds=seeds_df)
    actual = [
        row[1:]
        for row in sorted_rows(verdicts_df.select("host", "verdict", "distrust"))
    ]
    weights = [1 / 3, 1 / 3, 1, 1 / 3, 1, 1]
    assert (
        actual
        == [(BLOCK, pytest.approx(0.85 * weight)) for weight in weights]
        + [(ALLOW, 0)] * 4
    )


def plain_rule(url):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    host = host.lower()
    matching_rules = [
        rule
        for rule in queries.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        max(matching_rules, key=lambda rule: len(rule.name), default=None),
    )


def reference_verdicts(rows):
    """Compute the expected query rows, without scores, by solving the PageRank equations."""

    def compute_verdict_fractions(rules):
        verdicts = [rule and rule.verdict for rule in rules]
        return [verdicts.count(verdict) / len(rules) for verdict in (ALLOW, BLOCK)]

    rules_by_host = defaultdict(list)
    rules_by_edge = defaultdict(list)
    for row in rows:
        source, _, rule = plain_rule(row["url"])
        rules_by_host[source].append(rule)
        for target, _, rule in map(
            plain_rule, set(re.findall('href="(http.*?)"', row["html"]))
        ):
            rules_by_edge[source, target].append(rule)
    hosts = sorted({*rules_by_host, *(target for _, target in rules_by_edge)})
    seed_scores = [
        (
            compute_verdict_fractions(rules_by_host[host])
            if host in rules_by_host
            else np.mean(
                [
                    compute_verdict_fractions(rules)
                    for (_, dst), rules in rules_by_edge.items()
                    if dst == host
                ],
                0,
            )
        )
        for host in hosts
    ]
    adjacency = np.array(
        [[a != b and (a, b) in rules_by_edge for b in hosts] for a in hosts], float
    )
    trust, distrust = (
        np.linalg.solve(
            np.eye(len(hosts)) - 0.85 * (m.T / np.maximum(m.sum(1), 1)), seed
        )
        for m, seed in zip((adjacency, adjacency.T), np.transpose(seed_scores))
    )
    link_verdicts = dict(
        zip(hosts, np.where((distrust > trust) & (distrust >= 0.05), BLOCK, ALLOW))
    )
    return [
        (
            row["page_id"],
            host,
            path,
            rule and rule.name,
            rule.verdict if rule else link_verdicts[host],
        )
        for row in rows
        for host, path, rule in [plain_rule(row["url"])]
    ]


def test_query_matches_reference_verdicts(spark, folder_of, tmp_path):
    rng = Random(4)

    def generate_url(tier):
        host = (
            f"tier{tier}-{rng.randrange(8)}.example.{rng.choice(['com', 'org', 'net'])}"
        )
        return (
            f"http://{host}/{rng.choice(['de', 'fr', 'es', 'en'])}/{rng.randrange(30)}"
        )

    rows = pq.read_table(f"{folder_of('sf0.01')}/pages.parquet").to_pylist()
    for i in range(1, 90):
        html = "".join(
            f'<a href="{generate_url(i % 3 + 1)}">' for _ in range(rng.randint(0, 3))
        )
        rows.append({"page_id": -i, "url": generate_url(i % 3), "html": html})
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "pages.parquet")
    verdicts_df = queries.url_verdicts(spark, str(tmp_path)).drop("trust", "distrust")
    assert sorted_rows(verdicts_df) == sorted(reference_verdicts(rows))
