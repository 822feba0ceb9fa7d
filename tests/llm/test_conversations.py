"""Tests for conversation repair against a brute-force search over edits. All turns are synthetic."""

import hashlib
import heapq
import random
import re
from itertools import groupby, pairwise

import pytest

from editscreen.llm import queries
from editscreen.llm.conversations import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from editscreen.llm.tasks import create_local_dataframe
from editscreen.llm.turn_edits import EditCosts
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_clashing_columns
from tests.support import assert_same_rows, settings, read_table_rows

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def brute_force_min_cost_repair(rows, defects, costs):
    """Search edit sequences, ordered by cost and then audit string, until one yields a valid conversation."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, pos, turns = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in turns)
        if pos == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, turns
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (pos, len(audit), initials[-1:]) in visited
        ):
            continue
        visited.add((pos, len(audit), initials[-1:]))
        edits = [(costs.insert, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if pos < len(rows):
            edits.append((costs.delete, "D", 1, []))
            if defects[pos] not in ("blank", "duplicate"):
                keep_cost = costs.truncated * (defects[pos] == "truncated")
                edits.append((keep_cost, "K", 1, [rows[pos]]))
                edits += [
                    (costs.rerole + keep_cost, "R", 1, [(role, rows[pos][1])])
                    for role in ("user", "assistant")
                ]
        for edit_cost, op_code, consumed, new_turns in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + op_code,
                    pos + consumed,
                    (*turns, *new_turns),
                ),
            )


def reference_report(turns, costs=EditCosts()):
    filled_turns = [
        (conv_id, turn, *(" " if value is None else value for value in rest))
        for conv_id, turn, *rest in turns
    ]
    filled_turns.sort(
        key=lambda row: (repr(row[0]), row[1] is not None, row[1] or 0, *row[2:])
    )
    for conv_id, conv_turns in groupby(filled_turns, lambda row: row[0]):
        conv_turns = list(conv_turns)
        rows, turn_numbers, defects = (
            [row[2:] for row in conv_turns],
            {row[1] for row in conv_turns} - {None},
            [],
        )
        for i, (role, text) in enumerate(rows):
            non_whitespace = re.sub("[\x20\x09-\x0d]", "", text)
            is_truncated = non_whitespace[-1:] not in ".!?"
            checks = {
                "blank": not non_whitespace,
                "duplicate": (role, text) in rows[:i],
                "truncated": is_truncated,
            }
            defects.append(
                next((defect for defect, detected in checks.items() if detected), None)
            )
        cost, audit, repaired = brute_force_min_cost_repair(rows, defects, costs)
        yield (
            conv_id,
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *(defects.count(defect) for defect in ("blank", "duplicate", "truncated")),
            sum(
                a[:1] + b[:1] not in ("su", "ua", "au")
                for (a, _), (b, _) in pairwise(rows)
            ),
            cost,
            audit,
            hashlib.sha256(
                "\n".join(f"{role}:{text}" for role, text in repaired).encode()
            ).hexdigest(),
        )


def random_turns(seed, num_conversations, max_turns):
    rng = random.Random(seed)
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "system", "tool", "", None]
    texts = [
        f"Line {n}{end}" for n in range(2 * max_turns) for end in (".", "?\n", "")
    ] + ["", " \t", None]
    for conv_id in range(num_conversations):
        for _ in range(rng.randint(1, max_turns)):
            yield conv_id, rng.choice([None, *range(-2, 2 * max_turns)]), rng.choice(
                roles
            ), rng.choice(texts)


@pytest.mark.parametrize("segment_turns", [1, 3, 256])
def test_repairs_match_brute_force_for_any_segment_size(spark, segment_turns):
    turns = list(random_turns(1, 400, 12))
    with settings(spark, NO_COALESCE_SETTINGS):
        segments_df = repair_conversations(
            create_local_dataframe(spark, turns, TURNS_SCHEMA),
            segment_turns=segment_turns,
        )
    assert_same_rows(build_repair_report(segments_df), reference_report(turns))


def test_custom_costs_can_favor_consecutive_insertions(spark):
    turns = [*random_turns(2, 100, 6), (-1, 0, "system", "Be brief.")]
    costs = EditCosts(5, 9, 1, 2)
    report_df = build_repair_report(
        repair_conversations(
            create_local_dataframe(spark, turns, TURNS_SCHEMA), costs, segment_turns=2
        )
    )
    expected = list(reference_report(turns, costs))
    assert_same_rows(report_df, expected)
    assert min(expected)[7] == "KII"


def test_repaired_turns_are_returned_in_order(spark):
    turns = [
        ("system", "Be brief."),
        ("assistant", "Hello."),
        ("user", "Why?"),
        ("user", "Why?"),
        ("user", "So"),
    ]
    turns_df = create_local_dataframe(
        spark, [(7, 2 * n, *turn) for n, turn in enumerate(turns)], TURNS_SCHEMA
    )
    segments_df = repair_conversations(turns_df, segment_turns=2)
    assert [
        row[3:] for row in sorted(explode_repaired_turns(segments_df).collect())
    ] == [
        ("system", "Be brief."),
        ("user", ""),
        ("assistant", "Hello."),
        ("user", "Why?"),
        ("assistant", "So"),
    ]
    assert build_repair_report(segments_df).first()[:8] == (
        7,
        4,
        0,
        1,
        1,
        3,
        8,
        "KIKKDR",
    )


def test_skewed_conversation_is_split_across_tasks(spark):
    turns = [
        (0, n, random.Random(n).choice(["user", "assistant"]), f"Line {n % 80}.")
        for n in range(90)
    ]
    turns += [(conv_id, 0, "user", "Anyone?") for conv_id in range(1, 10)]
    with settings(spark, NO_COALESCE_SETTINGS):
        segments_df = repair_conversations(
            create_local_dataframe(spark, turns, TURNS_SCHEMA)
        )
    assert segments_df.filter("conv_id = 0").count() >= 6
    assert_same_rows(build_repair_report(segments_df), reference_report(turns))


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    turns = [
        (n % 2, n, "user", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 200_000), "End."])
    ]
    turns += [
        turns[-1],
        (None, None, None, None),
        (None, 1, "assistant", "Lost."),
        (5, None, "user", "No number."),
    ]
    turns_df = with_clashing_columns(
        create_local_dataframe(spark, turns, TURNS_SCHEMA),
        "segment",
        "whole",
        "turns",
        "cost",
        "audit",
    )
    assert_same_rows(
        build_repair_report(repair_conversations(turns_df)), reference_report(turns)
    )
    empty_df = repair_conversations(turns_df.limit(0))
    assert (
        build_repair_report(empty_df).isEmpty()
        and explode_repaired_turns(empty_df).isEmpty()
    )


def test_gap_count_is_capped_at_max_bigint(spark):
    turns_df = create_local_dataframe(
        spark,
        [(1, -(2**63), "user", "Far."), (1, 2**63 - 1, "assistant", "Apart.")],
        TURNS_SCHEMA,
    )
    assert build_repair_report(repair_conversations(turns_df)).first().gaps == 2**63 - 1


def test_repair_query_reports_every_stored_conversation(spark, medium_tables):
    turns = [
        tuple(row.values()) for row in read_table_rows(medium_tables, "conversations")
    ]
    assert_same_rows(
        queries.conversation_repairs(spark, medium_tables), reference_report(turns)
    )
