"""Detect structural faults in conversations and repair them with minimum-cost edits.

Turns are globally sorted once and split into *segments* of bounded size. Nearly every conversation fits in a single
segment and is repaired without another shuffle. Conversations that are long or touch a partition boundary may have
several segments, which are processed in parallel: each is summarized as twenty transition weights, those determine the
state at every segment boundary, and each segment is then repaired between its entry and exit states. The result does
not depend on where the boundaries fall.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    sha2,
)

from editscreen.llm import turn_edits
from editscreen.llm.tasks import Record, column_ddl, map_records
from editscreen.llm.turn_edits import (
    DELETE,
    FINISHED,
    INSERT,
    KEEP,
    ROLE_NAMES,
    START,
    EditCosts,
    RowKind,
)
from editscreen.operators.skew import HIGHEST_ID
from editscreen.sources.scratch import materialize

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = ".!?"
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_SEGMENT_CHARACTERS = 2**20
_COUNT_COLUMNS_DDL = ", ".join(f"{name} BIGINT" for name in COUNT_COLUMNS)


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_turns: int = 256
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text``, returning one row per conversation segment.

    The result has ``conv_id``, a ``segment`` id that increases within the conversation, the ``repaired`` turns, the
    ``audit`` trail of edits (Keep, Rerole, Delete, Insert an empty turn) and these counts, additive across segments:

    * ``gaps``: missing turn numbers between the minimum and the maximum, capped at 2^63 - 1;
    * ``blank``, ``duplicate``, ``truncated``: rows by their first matching fault: empty or whitespace-only text, the
      same role and text as an earlier row, or no trailing ``.``, ``!`` or ``?``. The first two are always deleted;
    * ``illegal``: role transitions other than system to user, user to assistant, or assistant to user;
    * ``cost``: the total edit cost. Ties are broken by choosing the repair whose audit string sorts first.

    ``whole`` is true if the segment is known to contain the entire conversation. Roles are identified by their first
    letter. A null role or text becomes one space, null turns sort first, and null ids form one conversation. Rows with
    the same turn are ordered by role and then text, and a repeated row counts as a duplicate. Texts are used in full
    regardless of length. Other columns are ignored, and empty input gives empty output.
    """
    key_ddl = column_ddl(turns, "conv_id")
    segments = materialize(_build_segments(turns, segment_turns))
    whole_df = segments.filter("whole").withColumns(
        {"enters": lit(START), "leaves": lit(FINISHED)}
    )
    split_df = _with_cross_segment_duplicates(segments.filter("NOT whole"))
    split_df = split_df.join(_compute_boundary_states(split_df, costs), "segment")
    schema = f"{key_ddl}, segment BIGINT, repaired ARRAY<STRUCT<role: STRING, text: STRING>>, audit STRING"

    def repair_segments(df: DataFrame, is_whole: bool) -> DataFrame:
        repaired_df = map_records(
            df,
            partial(map, partial(_repair_segment, costs=costs)),
            f"{schema}, {_COUNT_COLUMNS_DDL}",
            16,
        )
        return repaired_df.withColumn("whole", lit(is_whole))

    return repair_segments(whole_df, True).union(repair_segments(split_df, False))


def explode_repaired_turns(segments: DataFrame) -> DataFrame:
    """Explode the output of ``repair_conversations`` to one row per turn; ``segment`` and ``position`` give the order.

    Conversations with no remaining turns are omitted.
    """
    turns = segments.select(
        "conv_id", "segment", posexplode("repaired").alias("position", "turn")
    )
    return turns.select("conv_id", "segment", "position", "turn.*")


def build_repair_report(segments: DataFrame) -> DataFrame:
    """Aggregate the output of ``repair_conversations`` to one row per conversation: counts, ``audit`` and a checksum.

    ``repaired_sha256`` hashes the repaired turns as ``role:text`` lines, or the empty string if no turns remain. The
    checksum must be computed sequentially, so all segments of a conversation are streamed through a single task.
    """
    lines = expr(
        "array_join(transform(repaired, turn -> concat(turn.role, ':', turn.text)), '\\n')"
    )
    rendered_df = segments.select(
        "conv_id", *COUNT_COLUMNS, "audit", lines.alias("lines"), "segment", "whole"
    )
    whole_df = rendered_df.filter("whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", sha2("lines", 256).alias("repaired_sha256")
    )
    schema = f"{column_ddl(segments, 'conv_id')}, {_COUNT_COLUMNS_DDL}, audit STRING, repaired_sha256 STRING"
    return whole_df.union(
        _apply_per_conversation(
            rendered_df.filter("NOT whole"), _aggregate_segments, schema
        )
    )


def _build_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    string_cols = (
        coalesce(make_valid_utf8(col(name).cast("string")), lit(" "))
        for name in ("role", "text")
    )
    normalized_df = turns.select(
        "conv_id", col("turn").cast("bigint"), *string_cols
    ).toDF("conv_id", "turn", "role", "text")
    # Range boundaries are computed from a sample of the keys. Use a text prefix to keep that sample small.
    partitioned_df = normalized_df.repartitionByRange(
        "conv_id", "turn", "role", expr("left(text, 32)")
    )
    schema = f"{column_ddl(normalized_df, 'conv_id')}, turns ARRAY<BIGINT>, roles ARRAY<STRING>, texts ARRAY<STRING>"
    segment_fn = partial(_segment_partition, segment_turns=segment_turns)
    segments = map_records(
        partitioned_df.sortWithinPartitions(*normalized_df.columns),
        segment_fn,
        f"{schema}, whole BOOLEAN",
        16,
    )
    return segments.withColumn("segment", monotonically_increasing_id())


def _segment_partition(rows: Iterable[Record], segment_turns: int) -> Iterator[Record]:
    """Split a sorted partition into segments.

    Its first and last conversations may continue in adjacent partitions, so they are never marked ``whole``.
    """
    segment, char_count = None, 0
    for row in rows:
        conv_id_changed = segment is not None and row["conv_id"] != segment["conv_id"]
        if (
            not segment
            or conv_id_changed
            or len(segment["turns"]) == segment_turns
            or char_count > _SEGMENT_CHARACTERS
        ):
            if segment:
                yield {**segment, "whole": segment["whole"] and conv_id_changed}
            segment = {
                "conv_id": row["conv_id"],
                "turns": [],
                "roles": [],
                "texts": [],
                "whole": conv_id_changed,
            }
            char_count = 0
        segment["turns"].append(row["turn"])
        segment["roles"].append(row["role"])
        segment["texts"].append(row["text"])
        char_count += len(row["text"])
    if segment:
        yield {**segment, "whole": False}


def _with_cross_segment_duplicates(segments: DataFrame) -> DataFrame:
    """Add ``seen_before``: the first index in the segment of each (role, text) pair also found in an earlier segment."""
    digests_expr = "zip_with(roles, texts, (role, text) -> sha2(concat(length(role), ':', role, text), 256)) AS digests"
    first_occurrences = segments.selectExpr(
        "conv_id", "segment", digests_expr
    ).selectExpr(
        "conv_id",
        "segment",
        "inline(transform(array_distinct(digests), d -> struct(d AS digest, array_position(digests, d) - 1 AS place)))",
    )
    earliest_segment = F.min("segment").over(Window.partitionBy("conv_id", "digest"))
    duplicates = first_occurrences.withColumn("earliest", earliest_segment).filter(
        "segment > earliest"
    )
    duplicate_indices = duplicates.groupBy("segment").agg(
        collect_list("place").alias("seen_before")
    )
    return segments.join(duplicate_indices, "segment", "left")


def _compute_boundary_states(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Return each segment's optimal ``enters`` and ``leaves`` states, with the preceding row's turn and role initial."""

    def summarize_segment(segment: Record) -> Record:
        weights = turn_edits.compute_transition_weights(
            _classify_rows(segment, _detect_faults(segment)), costs
        )
        last_row = {
            "last_turn": segment["turns"][-1],
            "last_initial": segment["roles"][-1][:1],
        }
        return {
            "conv_id": segment["conv_id"],
            "segment": segment["segment"],
            "crossings": weights,
            **last_row,
        }

    def resolve_states(summaries: Iterable[Record]) -> Iterator[Record]:
        summaries = list(summaries)
        states = turn_edits.decode_boundary_states(
            [summary["crossings"] for summary in summaries]
        )
        for prev_summary, summary, (entry_state, exit_state) in zip(
            [{}, *summaries], summaries, pairwise(states)
        ):
            prev_row = {
                "previous_turn": prev_summary.get("last_turn"),
                "previous_initial": prev_summary.get("last_initial"),
            }
            yield {
                "segment": summary["segment"],
                "enters": entry_state,
                "leaves": exit_state,
                **prev_row,
            }

    summary_ddl = "segment BIGINT, crossings ARRAY<ARRAY<BIGINT>>, last_turn BIGINT, last_initial STRING"
    summaries = map_records(
        segments,
        partial(map, summarize_segment),
        f"{column_ddl(segments, 'conv_id')}, {summary_ddl}",
    )
    states_schema = "segment BIGINT, enters INT, leaves INT, previous_turn BIGINT, previous_initial STRING"
    return _apply_per_conversation(summaries, resolve_states, states_schema)


def _apply_per_conversation(
    segments: DataFrame,
    group_fn: Callable[[Iterable[Record]], Iterator[Record]],
    schema: str,
) -> DataFrame:
    def process_partition(records: Iterable[Record]) -> Iterator[Record]:
        for _, group in groupby(records, itemgetter("conv_id")):
            yield from group_fn(group)

    return map_records(
        segments.repartition("conv_id").sortWithinPartitions("conv_id", "segment"),
        process_partition,
        schema,
    )


def _detect_faults(segment: Record) -> list[str | None]:
    faults = []
    seen = set()
    duplicate_indices = set(segment.get("seen_before") or ())
    for index, (role, text) in enumerate(zip(segment["roles"], segment["texts"])):
        last_char = text.rstrip(_WHITE_SPACE)[-1:]
        if not last_char:
            faults.append("blank")
        elif index in duplicate_indices or (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if last_char in _SENTENCE_ENDS else "truncated")
        seen.add((role, text))
    return faults


def _classify_rows(segment: Record, faults: list[str | None]) -> tuple[RowKind, ...]:
    rows = zip(segment["roles"], faults)
    return tuple(
        RowKind(role[:1], fault in ("blank", "duplicate"), fault == "truncated")
        for role, fault in rows
    )


def _repair_segment(segment: Record, costs: EditCosts) -> Record:
    faults = _detect_faults(segment)
    state = segment["enters"]
    paths = turn_edits.cheapest_paths(
        _classify_rows(segment, faults), segment["leaves"], costs
    )
    audit = paths.audit(state)
    cost = paths.cost(state)
    rows = zip(segment["roles"], segment["texts"])
    repaired_turns = []
    for edit_op in audit:
        role, text = ("", "") if edit_op == INSERT else next(rows)
        state = turn_edits.next_state(state, edit_op, role[:1])
        if edit_op != DELETE:
            repaired_turns.append(
                (role if edit_op == KEEP else ROLE_NAMES[state], text)
            )

    turn_numbers = {segment.get("previous_turn"), *segment["turns"]} - {None}
    role_initials = [
        segment.get("previous_initial"),
        *(role[:1] for role in segment["roles"]),
    ]
    return {
        "conv_id": segment["conv_id"],
        "segment": segment["segment"],
        "repaired": repaired_turns,
        "audit": audit,
        "gaps": (
            min(
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers),
                HIGHEST_ID,
            )
            if turn_numbers
            else 0
        ),
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(
            a is not None and a + b not in _VALID_ROLE_TRANSITIONS
            for a, b in pairwise(role_initials)
        ),
        "cost": cost,
    }


def _aggregate_segments(segments: Iterable[Record]) -> Iterator[Record]:
    totals, audits, checksum, separator = (
        dict.fromkeys(COUNT_COLUMNS, 0),
        [],
        hashlib.sha256(),
        b"",
    )
    for segment in segments:
        totals = {
            name: min(total + segment[name], HIGHEST_ID)
            for name, total in totals.items()
        }
        audits.append(segment["audit"])
        if segment["lines"]:
            checksum.update(separator + segment["lines"].encode())
            separator = b"\n"
    yield {
        "conv_id": segment["conv_id"],
        **totals,
        "audit": "".join(audits),
        "repaired_sha256": checksum.hexdigest(),
    }
