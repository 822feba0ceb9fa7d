"""Tests for rebuilding a feedback-saturated blocklist against a reference implementation, using synthetic accounts."""

import pytest

from editscreen.cli import parse_arguments
from editscreen.jobs.rebuild import rebuild_blocklist
from editscreen.model.artifacts import Artifacts
from editscreen.model.trees import Tree
from editscreen.operators.bloom import BloomFilter, FilterShape
from editscreen.streaming.screen import AdaptiveScreen
from tests import by_hand, invented
from tests.inbox import Inbox
from tests.support import assert_same_rows, set_bits

# This tree flags exactly the edits whose comment contains the "bot" keyword.
TREE = {
    "tree_id": 0,
    "split_feature": ["kw_bot"],
    "threshold": [0.5],
    "missing_left": [True],
    "left_child": [-1],
    "right_child": [-2],
    "leaf_value": [-5.0, 5.0],
}
MODEL = [Tree(*(TREE[name] for name in Tree._fields))]
TINY_FILTER_SHAPE = FilterShape(16, 2, 0.1)


def make_user_edits(users):
    defaults = {"received_at": invented.START, "title": "A", "bot": False}
    return [
        {**defaults, "edit_id": n, "timestamp": n, "user": user, "comment": user}
        for n, user in enumerate(users)
    ]


def names(spark, *usernames):
    return spark.createDataFrame(zip(usernames), "username STRING")


def test_rebuild_retains_only_flagged_accounts_and_blocklisted_known_bots(
    spark, events, tmp_path, either_scale
):
    rows = make_user_edits(
        [
            *(f"bot {n}" for n in range(8)),
            *(f"person {n % 30}" for n in range(50)),
            None,
        ]
    )
    initial_filter = BloomFilter.of(names(spark, "seed"), "username", TINY_FILTER_SHAPE)
    reference_filter = by_hand.ReferenceBloomFilter(
        TINY_FILTER_SHAPE.size, TINY_FILTER_SHAPE.hash_count
    )
    reference_filter.insert("seed")
    AdaptiveScreen(events.run(), MODEL, initial_filter).events(events.deliver(rows))
    artifacts = Artifacts(spark, str(tmp_path / "kit"))
    known_bots = ["seed", *(f"known {n}" for n in range(10))]
    accounts = rebuild_blocklist(
        events.run(), names(spark, *known_bots, "seed", None), artifacts, headroom=1
    )

    verdicts = by_hand.columns(
        by_hand.screen_edits(
            by_hand.build_timed_edits(rows), [TREE], reference_filter, True
        ),
        "username",
        "verdict",
    )
    retained = {
        name: "known_bot" for name in known_bots if name in reference_filter
    } | {n: v for n, v in verdicts if v == "flagged"}
    rebuilt_filter = by_hand.ReferenceBloomFilter.holding(retained)
    all_users = {*known_bots, *dict(verdicts)}
    expected = [
        (
            n,
            verdicts.count((n, "blocked")),
            retained.get(n),
            n in reference_filter,
            n in rebuilt_filter,
        )
        for n in all_users
    ]
    assert_same_rows(accounts, expected)
    assert accounts.filter(
        "blocked_edits > 0 AND NOT hit_after"
    ).count() > 5 and not set(known_bots) <= set(retained)
    saved_filter = artifacts.load_blocklist()
    assert set_bits(
        saved_filter
    ) == rebuilt_filter.bits and saved_filter.count_insertions() == len(retained)


def test_cli_retains_flagged_accounts_across_rebuilds(
    spark, empty_tables, tmp_path_factory
):
    artifacts = Artifacts(spark, str(tmp_path_factory.mktemp("kit")))
    artifacts.publish(MODEL, BloomFilter.empty(spark, TINY_FILTER_SHAPE))
    capture_args = f"--capture {empty_tables}/captured_edits.parquet --format parquet"
    for user in "first bot", "second bot":
        inbox = Inbox(spark, tmp_path_factory.mktemp("job"), "edit_events")
        inbox.deliver(make_user_edits([user]))
        for command in (
            f"watch --events {inbox.folder} --once --output {inbox.output}",
            f"rebuild-blocklist --run {inbox.output} {capture_args} --fp-rate 0.001",
        ):
            args = parse_arguments([*command.split(), "--artifacts", artifacts.folder])
            report = args.job(spark, args)
    assert_same_rows(report, [("flagged", True, True, 1), ("known_bot", True, True, 1)])
    assert artifacts.current_release().model_version == 1
    assert artifacts.load_blocklist().shape == FilterShape.sized_for(4, 0.001)


def test_rebuild_publishes_nothing_on_missing_filter_or_insufficient_headroom(
    spark, events, tmp_path
):
    artifacts = Artifacts(spark, str(tmp_path / "kit"))
    for headroom, message in [(2, "keeps no filter"), (0.5, "needs room")]:
        with pytest.raises(ValueError, match=message):
            rebuild_blocklist(events.run(), names(spark), artifacts, headroom=headroom)
    assert artifacts.current_release().filter_version == 0
