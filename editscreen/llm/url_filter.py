"""Classify URLs with hand-written rules, falling back to trust propagation over the host link graph.

Trust propagates forward along links from trusted hosts (TrustRank: Gyongyi et al., 2004). Distrust propagates
backward from blocked hosts to the hosts that link to them (Anti-TrustRank: Krishnan and Raj, 2006). Both are
personalised PageRank scores, computed together with joins. No Python runs on the executors.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    explode_outer,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

from editscreen.operators.skew import join_lookup_table, repeated_joins
from editscreen.operators.tallies import counts, sum_aggregates
from editscreen.sources.scratch import IterativeMaterializer, materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HREF_PATTERN = (
    r"""(?i)<a(?:\s[^<>]*?)?\shref\s*+=\s*+["']?\s*+(?:https?:)?//(?!/)([^?#"'<>\s]+)"""
)
_SCORE_COLUMNS = ("trust", "distrust")
_URL_COUNT_CONDITIONS = {
    "urls": "true",
    **{verdict: f"verdict = '{verdict}'" for verdict in (ALLOW, BLOCK)},
}


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, got {self.verdict!r}")

    @property
    def name(self) -> str:
        """The rule as results show it, such as ``example.com/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class TrustSettings:
    """Trust propagation settings and thresholds for blocking a host.

    Attributes:
        damping: The fraction of a host's score that propagates to its neighbours.
        tolerance: Convergence tolerance, as a fraction of ``min_distrust`` (or of the mean score, if that is lower or
            ``min_distrust`` is 0). Iteration stops once all remaining score mass could change no host's score by more.
        min_distrust: The minimum distrust required to block a host, where 1 is the mean over all hosts.
        max_distrust_share: Such a host is blocked if its distrust exceeds this fraction of its trust plus distrust.
    """

    damping: float = 0.85
    tolerance: float = 0.01
    min_distrust: float = 0.5
    max_distrust_share: float = 0.5

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "spreading only ends with a damping below 1 and a positive tolerance"
            )

    @property
    def max_error(self) -> float:
        """The maximum deviation of any host's score from its converged value, where 1 is the mean over all hosts."""
        return self.tolerance * (self.min_distrust if 0 < self.min_distrust < 1 else 1)


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[Rule],
    seeds_df: DataFrame | None = None,
    settings: TrustSettings = TrustSettings(),
) -> DataFrame:
    """Classify each page (``page_id``, ``url``, ``html``) as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none matches), ``verdict``, and the host's ``trust`` and
    ``distrust``. The longest matching rule determines the verdict, with ties going to the first. If no rule matches,
    the host's scores determine the verdict, and a host with no distrust is allowed.

    A URL that is null or lacks ``://`` has an empty host and path and is excluded from the graph. Null HTML has no
    links, and long HTML is not truncated. Each input row produces one output row, even if it is a duplicate or has a
    null id. Empty input returns an empty result. Other columns are ignored.

    Args:
        seeds_df: Any number of (``host``, ``verdict``) rows that seed trust (allow) and distrust (block). Defaults to
            the hosts where the rules give a majority of pages the same verdict. Blocked hosts are rarely crawled, so
            for a host without pages the target URLs of its inbound links are counted instead.
    """
    labeled_df = apply_rules(pages_df, rules)
    hosts_df = materialize(
        labeled_df.filter("host != ''")
        .groupBy("host")
        .agg(*counts(_URL_COUNT_CONDITIONS))
    )
    host_graph_df = materialize(build_host_graph(pages_df, rules))
    links_df = host_graph_df.select("source", "target")
    if seeds_df is None:
        targets_df = host_graph_df.groupBy(col("target").alias("host")).agg(
            *sum_aggregates(_URL_COUNT_CONDITIONS)
        )
        majority_cases = " ".join(
            f"WHEN 2 * {verdict} > urls THEN '{verdict}'" for verdict in (ALLOW, BLOCK)
        )
        all_hosts_df = hosts_df.union(targets_df.join(hosts_df, "host", "left_anti"))
        seeds_df = materialize(
            all_hosts_df.selectExpr(
                "host", f"CASE {majority_cases} END AS verdict"
            ).dropna()
        )
    host_count = (
        hosts_df.select("host")
        .union(links_df.select("target"))
        .union(seeds_df.select("host"))
        .distinct()
        .count()
    )
    normalised_df = propagate_trust(links_df, seeds_df, settings, host_count)
    scores_df = materialize(
        normalised_df.withColumns(
            {score: col(score) * host_count for score in _SCORE_COLUMNS}
        )
    )

    salted_df = labeled_df.withColumn("draw", xxhash64("page_id", "path"))
    scored_pages_df = join_lookup_table(salted_df, scores_df, "host", "draw").fillna(
        0.0, _SCORE_COLUMNS
    )
    trust, distrust = map(col, _SCORE_COLUMNS)
    is_distrusted = (distrust >= settings.min_distrust) & (
        distrust > settings.max_distrust_share * (trust + distrust)
    )
    verdict = coalesce("verdict", when(is_distrusted, BLOCK).otherwise(ALLOW))
    return scored_pages_df.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), *_SCORE_COLUMNS
    )


def apply_rules(
    pages_df: DataFrame, rules: Sequence[Rule], key_col: str = "page_id"
) -> DataFrame:
    """Return each URL's ``key_col``, ``host``, ``path``, and best-matching ``rule`` and ``verdict`` (null if none)."""
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    rule_matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    best_match = coalesce(
        *rule_matches, lit(None).cast("STRUCT<rule: STRING, verdict: STRING>")
    )
    parsed_df = pages_df.select(
        key_col, _ascii_lower(host).alias("host"), path.alias("path")
    )
    return parsed_df.withColumn("deciding", best_match).select(
        *parsed_df.columns, "deciding.*"
    )


def build_host_graph(pages_df: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
    """Return the distinct (``source``, ``target``) edges of the host link graph, excluding self-loops.

    ``urls`` counts the links for each edge. ``allow`` and ``block`` count those that the rules allow or block.
    """
    source = _ascii_lower(regexp_extract("url", _HOST_AND_PATH_PATTERN, 1))
    hrefs = array_distinct(regexp_extract_all("html", lit(_HREF_PATTERN)))
    links_df = pages_df.select(
        source.alias("source"), explode_outer(hrefs).alias("address")
    )
    urls_df = links_df.selectExpr(
        "source", "concat('://', address, if(contains(address, '/'), '', '/')) AS url"
    )
    labeled_df = apply_rules(urls_df, rules, "source").filter(
        "source NOT IN ('', host) AND host != ''"
    )
    return labeled_df.groupBy("source", col("host").alias("target")).agg(
        *counts(_URL_COUNT_CONDITIONS)
    )


def propagate_trust(
    links_df: DataFrame,
    seeds_df: DataFrame,
    settings: TrustSettings = TrustSettings(),
    host_count: int | None = None,
) -> DataFrame:
    """Return each reached host's fraction of total ``trust`` and ``distrust``, given materialized, distinct links.

    Iteration n computes the contribution of paths of length n, and the PageRank is the sum over all iterations.
    Normalising that sum is equivalent to redistributing the score of dangling nodes to the seeds. The links are
    partitioned once, with those of high-degree hosts split to avoid skew. Each iteration shuffles only scores, and is
    materialized with the running totals, replacing the previous iteration.

    The error in each score is at most ``settings.max_error / host_count``. ``host_count`` defaults to the number of
    distinct hosts in the links and seeds.
    """
    if host_count is None:
        host_count = (
            links_df.select("source")
            .union(links_df.select("target"))
            .union(seeds_df.select("host"))
            .distinct()
            .count()
        )
    seeds_by_host = seeds_df.filter("host != ''").groupBy(
        _ascii_lower(col("host")).alias("host")
    )
    seed_exprs = (
        F.max(col("verdict").eqNullSafe(verdict).cast("double"))
        for verdict in (ALLOW, BLOCK)
    )
    initial_scores_df = seeds_by_host.agg(
        *(expr.alias(score) for expr, score in zip(seed_exprs, _SCORE_COLUMNS))
    )
    materializer, totals = IterativeMaterializer(links_df.sparkSession), dict.fromkeys(
        _SCORE_COLUMNS, 0.0
    )
    residual_factor = settings.damping / (1 - settings.damping)
    contrib_exprs = [f"{score} * {score}_passed AS {score}" for score in _SCORE_COLUMNS]
    cumulative_cols = {f"{score}_so_far": col(score) for score in _SCORE_COLUMNS}
    is_active = "trust > 0 OR distrust > 0"
    scores_df = materializer.replace(
        initial_scores_df.filter(is_active).withColumns(cumulative_cols)
    )
    with repeated_joins(
        _build_weighted_edges(links_df, settings.damping), "host", "draw"
    ) as join_edges:
        while True:
            deltas = scores_df.agg(*sum_aggregates(_SCORE_COLUMNS)).first()
            totals = {score: totals[score] + deltas[score] for score in _SCORE_COLUMNS}
            residual = max(
                deltas[score] * residual_factor / (totals[score] or 1.0)
                for score in _SCORE_COLUMNS
            )
            if residual * host_count <= settings.max_error:
                break
            contribs_df = (
                join_edges(scores_df.filter(is_active))
                .selectExpr("receiver AS host", *contrib_exprs)
                .withColumns(cumulative_cols)
            )
            combined_df = contribs_df.unionByName(
                scores_df.drop(*_SCORE_COLUMNS), allowMissingColumns=True
            )
            scores_df = materializer.replace(
                combined_df.groupBy("host").agg(
                    *sum_aggregates([*_SCORE_COLUMNS, *cumulative_cols])
                )
            )
    return scores_df.select(
        "host",
        *(
            (col(f"{score}_so_far") / (totals[score] or 1.0)).alias(score)
            for score in _SCORE_COLUMNS
        ),
    )


def _build_weighted_edges(links_df: DataFrame, damping: float) -> DataFrame:
    """Return forward and reverse edges, weighted by the fraction of each ``host`` score sent to ``receiver``."""
    forward_df = links_df.selectExpr(
        "source AS host", "target AS receiver", "true AS along"
    )
    edges_df = forward_df.union(links_df.selectExpr("target", "source", "false"))
    degrees_df = edges_df.groupBy("host").agg(
        F.expr("count_if(along) AS outward"), F.expr("count_if(!along) AS inward")
    )
    joined_df = join_lookup_table(
        edges_df.withColumn("draw", xxhash64("receiver")),
        materialize(degrees_df),
        "host",
        "draw",
    )
    return materialize(
        joined_df.selectExpr(
            "host",
            "receiver",
            "draw",
            f"if(along, {damping}D / outward, 0D) AS trust_passed",
            f"if(along, 0D, {damping}D / inward) AS distrust_passed",
        )
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
