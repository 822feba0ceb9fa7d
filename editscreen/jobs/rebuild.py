"""Rebuild a blocklist whose Bloom filter has been saturated by feedback and produces too many false positives.

Usernames cannot be recovered from a Bloom filter. However, the screening verdicts record which accounts were flagged
and added, and the initial members can be found by probing it with the known bots and the last rebuild's usernames.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from editscreen.defaults import FP_RATE
from editscreen.model.artifacts import Artifacts
from editscreen.operators.bloom import BloomFilter, FilterShape
from editscreen.operators.screening import BLOCKED, FLAGGED
from editscreen.sources.scratch import materialize
from editscreen.streaming.memory import load_latest_filter
from editscreen.streaming.runs import Run

log = logging.getLogger(__name__)

# Size the rebuilt filter for this multiple of its member count, leaving capacity for future feedback.
CAPACITY_HEADROOM = 2.0


def rebuild_blocklist(
    run: Run,
    known_bots: DataFrame,
    artifacts: Artifacts,
    fp_rate: float = FP_RATE,
    headroom: float = CAPACITY_HEADROOM,
) -> DataFrame:
    """Rebuild and publish the blocklist of a stopped screening run, leaving the model unchanged.

    The new blocklist contains only the accounts that the run flagged and the known bots that match its filter. Known
    bots are each ``username`` in ``known_bots`` (ignoring nulls and duplicates) and those listed by the last rebuild.
    Returns all known bots and screened accounts with their ``blocked_edits``, ``listed_as`` (``flagged``, ``known_bot``
    or null), and whether they match the old filter and the new one as saved. The verdicts are read once and
    pre-aggregated to one row per account before the shuffle.
    """
    if headroom < 1:
        raise ValueError(
            f"a filter needs room for at least its own names, got a headroom of {headroom}"
        )
    old_filter = load_latest_filter(run)
    verdicts = run.read("verdicts", "username STRING, verdict STRING")
    known_usernames = known_bots.select("username").union(artifacts.load_listed_names())
    combined_df = verdicts.unionByName(
        known_usernames, allowMissingColumns=True
    ).filter("username IS NOT NULL")
    account_stats = combined_df.groupBy("username").agg(
        expr(f"count_if(verdict = '{BLOCKED}') AS blocked_edits"),
        expr(f"bool_or(verdict = '{FLAGGED}') AS was_flagged"),
        expr("bool_or(verdict IS NULL) AS is_known"),
    )
    reason_expr = f"CASE WHEN was_flagged THEN '{FLAGGED}' WHEN is_known AND hit_before THEN 'known_bot' END AS listed_as"
    probed_df = old_filter.probe(
        materialize(account_stats), "username", None, "hit_before"
    )
    accounts = materialize(
        probed_df.selectExpr("username", "blocked_edits", reason_expr, "hit_before")
    )

    members = accounts.filter("listed_as IS NOT NULL")
    member_count = members.count()
    shape = FilterShape.sized_for(
        math.ceil(headroom * member_count), fp_rate, old_filter.shape.hash_family
    )
    artifacts.save_listed_names(members)
    release = artifacts.publish(
        blocklist=BloomFilter.of(members, "username", shape).with_insertions(
            member_count
        )
    )
    log.info(
        "rebuilt the blocklist of %d bits with %d bits for %d names",
        old_filter.shape.size,
        shape.size,
        member_count,
    )
    return artifacts.load_blocklist(release.filter_version).probe(
        accounts, "username", None, "hit_after"
    )
