"""Test URL rules against hand-written cases and trust propagation against a direct PageRank solution."""

import random

import numpy as np
import pytest

from editscreen.llm.queries import URL_RULES, url_verdicts
from editscreen.llm.tasks import create_local_dataframe
from editscreen.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    TrustSettings,
    build_host_graph,
    classify_urls,
    propagate_trust,
)
from tests.llm import corpus
from tests.support import assert_same_rows

# Synthetic URLs with their expected host, path, rule and verdict.
URL_CASES = [
    ("https://Shop.COM/A?b#c", "shop.com", "/A", "com/", ALLOW),
    ("http://m.example.com/en/1", "m.example.com", "/en/1", "example.com/en/", BLOCK),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    ("x://net/es/\nline://b.com/", "net", "/es/\nline://b.com/", "net/es/", BLOCK),
    ("http://a.net/de/?/fr/", "a.net", "/de/", None, ALLOW),
    ("http://bare.com?/", "bare.com", "", None, ALLOW),
    ("http://É.com:80/", "É.com:80", "/", None, ALLOW),
    ("file:///es/", "", "/es/", None, ALLOW),
    ("example.com/en/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def make_links_html(*hosts):
    return "".join(f'<a href="https://{host}/">link</a>' for host in hosts)


def pagerank(adjacency, seed_nodes, damping=0.85):
    restart = np.bincount(seed_nodes, minlength=len(adjacency)) / len(seed_nodes)
    transitions = np.array(
        [row / row.sum() if row.any() else restart for row in adjacency]
    )
    return np.linalg.solve(
        np.eye(len(adjacency)) - damping * transitions.T, (1 - damping) * restart
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [*enumerate(URL_CASES), (0, URL_CASES[0]), (None, URL_CASES[1])]
    pages_df = create_local_dataframe(
        spark,
        [(page_id, case[0], None) for page_id, case in cases],
        corpus.PAGES_SCHEMA,
    )
    verdicts_df = classify_urls(
        corpus.with_clashing_columns(pages_df, "host", "rule", "trust"), URL_RULES
    )
    assert_same_rows(
        verdicts_df.drop("trust", "distrust"),
        [(page_id, *case[1:]) for page_id, case in cases],
    )


def test_host_graph_includes_only_anchors_to_other_hosts(spark):
    html = """<A class=x HREF = 'HTTP://B.test/x'> <a href=//c.test> <a href="/d.test"> <a href="https://a.test/">
              <img src="http://e.test/"> <a data-href="http://f.test/"> <a href="mailto:me@g.test">"""
    rows = [
        (
            1,
            "http://a.test/",
            html + "<a " * 50_000 + make_links_html("z.test", "b.test"),
        ),
        (2, None, make_links_html("y.test")),
    ]
    expected = [("a.test", f"{name}.test") for name in "bcz"]
    edges_df = build_host_graph(
        create_local_dataframe(
            spark, [*rows, (3, "none", make_links_html("x.test"))], corpus.PAGES_SCHEMA
        )
    )
    assert_same_rows(edges_df.select("source", "target"), expected)


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trusted(spark):
    outlinks = {
        "good": ["news"],
        "news": ["blog", "spam"],
        "blog": [],
        "farm": ["spam"],
        "feeder": ["farm"],
        "spam": [],
    }
    rows = [
        (0, f"http://{host}/", make_links_html(*targets))
        for host, targets in {**outlinks, "alone": []}.items()
    ]
    rules = [Rule(ALLOW, "good"), Rule(BLOCK, "spam")]
    settings = TrustSettings(min_distrust=0.1)
    verdicts = classify_urls(
        create_local_dataframe(spark, rows, corpus.PAGES_SCHEMA).coalesce(1),
        rules,
        settings=settings,
    ).collect()
    assert {row.host for row in verdicts if row.verdict == BLOCK} == {
        "spam",
        "farm",
        "feeder",
    }


def test_distrust_propagates_along_chain_with_many_isolated_seeds(spark):
    pages_df = create_local_dataframe(
        spark,
        [
            (1, "http://a/", make_links_html("b")),
            (2, "http://b/", make_links_html("s0")),
        ],
        corpus.PAGES_SCHEMA,
    )
    seeds_df = create_local_dataframe(
        spark, [(f"s{n}", BLOCK) for n in range(1000)], "host STRING, verdict STRING"
    )
    mean_distrust = (1000 + 0.85 + 0.85**2) / 1002
    verdicts_df = classify_urls(pages_df, [], seeds_df).select(
        "host", "verdict", "distrust"
    )
    assert_same_rows(
        verdicts_df,
        [("a", BLOCK, 0.85**2 / mean_distrust), ("b", BLOCK, 0.85 / mean_distrust)],
    )


def test_trust_and_distrust_converge_to_personalised_pagerank(spark, large_scale_plans):
    rng = random.Random(4)
    num_hosts = 30
    damping = 0.3
    edges = {
        (rng.randrange(25), rng.choice([0, rng.randrange(num_hosts)]))
        for _ in range(120)
    }
    edges_df = create_local_dataframe(
        spark, [(f"h{a}", f"h{b}") for a, b in edges], "source STRING, target STRING"
    ).coalesce(2)
    seeds = [
        ("h1", ALLOW),
        ("H2", ALLOW),
        ("h1", ALLOW),
        ("h0", BLOCK),
        ("h5", None),
        (None, BLOCK),
    ]
    scores_df = propagate_trust(
        edges_df,
        create_local_dataframe(spark, seeds, "host STRING, verdict STRING"),
        TrustSettings(damping, 1e-3),
    )

    adjacency = np.zeros((num_hosts, num_hosts))
    scores = np.zeros((num_hosts, 2))
    adjacency[*zip(*edges)] = 1
    for host, *host_scores in scores_df.collect():
        scores[int(host[1:])] = host_scores
    expected = [
        pagerank(adjacency, [1, 2], damping),
        pagerank(adjacency.T, [0], damping),
    ]
    assert scores.T == pytest.approx(np.array(expected), abs=1e-3)


def test_query_propagates_distrust_from_uncrawled_blocked_host(spark, tmp_path):
    addresses = [
        "shop.com",
        "news.test",
        "farm.test",
        "feeder.test",
        "quiet.test",
        "spam.net/es",
    ]
    edges = [(0, 1), (1, 4), (2, 5), (3, 2), (3, 1)]
    rows = [
        (
            n,
            f"http://{addresses[n]}/",
            make_links_html(*(addresses[b] for a, b in edges if a == n)),
        )
        for n in range(5)
    ]
    create_local_dataframe(spark, rows, corpus.PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    verdicts = sorted(url_verdicts(spark, str(tmp_path)).collect())

    adjacency = np.zeros((6, 6))
    adjacency[*zip(*edges)] = 1
    expected = (
        6 * np.array([pagerank(adjacency, [0]), pagerank(adjacency.T, [5])]).T[:5]
    )
    assert np.array([row[-2:] for row in verdicts]) == pytest.approx(
        expected, abs=TrustSettings().max_error
    )
    assert [row.host for row in verdicts if row.verdict == BLOCK] == [
        "farm.test",
        "feeder.test",
    ]
