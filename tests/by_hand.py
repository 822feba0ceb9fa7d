"""Row-by-row reference implementations in plain Python that share no code with the library."""

import hashlib
import json
import math
from datetime import UTC, datetime

KEYWORDS = ("revert", "undo", "fix", "auto", "bot", "updated", "added")


def murmur3(text, seed):
    """Return the signed MurmurHash3 (x86, 32-bit) of a string's UTF-8 bytes."""

    def rotate_left(value, bits):
        return (value << bits | value >> (32 - bits)) % 2**32

    data, state = text.encode(), seed
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51 % 2**32, 15)
            * 0x1B873593
            % 2**32
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B % 2**32
    state = (state ^ state >> 13) * 0xC2B2AE35 % 2**32
    return ((state ^ state >> 16) + 2**31) % 2**32 - 2**31


class ReferenceBloomFilter:
    """A Bloom filter backed by a set of bit positions."""

    def __init__(self, size, hash_count, bits=()):
        self.size = size
        self.hash_count = hash_count
        self.bits = set(bits)

    @classmethod
    def stored(cls, document):
        return cls(
            document["size"],
            document["hash_count"],
            (i for i, bit in enumerate(document["bit_array"]) if bit),
        )

    @classmethod
    def holding(cls, names):
        """Build a filter containing ``names``, sized for a 10% false positive rate."""
        capacity = max(len(names), 1)
        size = math.ceil(capacity * math.log(10) / math.log(2) ** 2)
        bloom = cls(size, math.ceil(size / capacity * math.log(2)))
        for name in names:
            bloom.insert(name)
        return bloom

    def positions(self, name):
        return {murmur3(name, seed) % self.size for seed in range(self.hash_count)}

    def insert(self, name):
        self.bits |= self.positions(name)

    def __contains__(self, name):
        return self.positions(name) <= self.bits


def _reject_constant(name):
    raise ValueError(name)


def get_rejection_reason(line):
    """Return the reason a JSON line fails validation, or None if it is valid."""
    try:
        event = json.loads(line, parse_constant=_reject_constant)
    except ValueError:
        return "not_object"
    if not isinstance(event, dict):
        return "not_object"
    if event.get("bot") is None:
        return "no_bot"
    if "title" not in event:
        return "no_title"
    if event.get("timestamp") is None:
        return "no_timestamp"
    field_types = {"bot": [bool], "timestamp": [int, float], "length": [dict]}
    field_types |= dict.fromkeys(["title", "user", "comment"], [str])
    if any(
        event.get(key) is not None and type(event[key]) not in allowed
        for key, allowed in field_types.items()
    ):
        return "wrong_type"
    page_sizes = [(event.get("length") or {}).get(key) for key in ("old", "new")]
    return (
        "wrong_type"
        if any(size is not None and type(size) is not int for size in page_sizes)
        else None
    )


def parse_events(lines):
    """Parse valid lines into events, using the line id as the edit id."""
    valid_lines = [line for line in lines if not get_rejection_reason(line["value"])]
    return [
        {**json.loads(line["value"]), **line, "edit_id": line["line_id"]}
        for line in valid_lines
    ]


def build_timed_edits(events):
    """Convert valid events to edits with an interval, size and formatted time, preserving input order."""
    edits, last_timestamps = [], {}
    for event in events:
        if event["bot"] is None or event["timestamp"] is None:
            continue
        timestamp = float(event["timestamp"])
        length = event.get("length") or {}
        page_sizes = length.get("old"), length.get("new")
        edits.append(
            {
                **event,
                "username": event.get("user") or "",
                "timestamp": timestamp,
                "comment": event.get("comment") or "",
                "edit_size": (
                    None if None in page_sizes else page_sizes[1] - page_sizes[0]
                ),
                "time_interval": (
                    timestamp - last_timestamps[event["title"]]
                    if event["title"] in last_timestamps
                    else None
                ),
                "formatted_time": datetime.fromtimestamp(timestamp, UTC).isoformat(" ")[
                    :19
                ],
            }
        )
        last_timestamps[event["title"]] = timestamp
    return edits


def extract_keywords(comment):
    return [word for word in KEYWORDS if word in (comment or "").lower()] or [
        "generic_edit"
    ]


def signature(edit):
    interval = edit["time_interval"]
    size = edit["edit_size"]
    parts = (
        "" if interval is None else f"{interval:.1f}",
        " ".join(extract_keywords(edit["comment"])),
        edit["title"] or "",
    )
    return hashlib.sha256(
        f"{'|'.join(parts)}|{'' if size is None else size}".encode()
    ).hexdigest()


def score(trees, edit):
    """Compute an edit's bot probability by traversing each tree, given as a dictionary."""
    features = {
        f"kw_{token}": int(token in extract_keywords(edit["comment"]))
        for token in (*KEYWORDS, "generic_edit")
    }
    features.update(
        time_interval=edit["time_interval"], edit_size=edit["edit_size"] or 0
    )
    log_odds = 0.0
    for tree in trees:
        node = 0
        while node >= 0:
            value = features[tree["split_feature"][node]]
            go_left = (
                tree["missing_left"][node]
                if value is None
                else value <= tree["threshold"][node]
            )
            node = tree["left_child" if go_left else "right_child"][node]
        log_odds += tree["leaf_value"][-node - 1]
    return 1 / (1 + math.exp(-log_odds))


def screen_edits(edits, trees, bloom, feedback):
    """Return the edits with a score and verdict. With ``feedback``, add flagged usernames to ``bloom`` in place."""
    screened_edits = []
    for edit in edits:
        probability = None if edit["username"] in bloom else score(trees, edit)
        verdict = (
            "blocked"
            if probability is None
            else "flagged" if probability > 0.2 else "passed"
        )
        if feedback and verdict == "flagged":
            bloom.insert(edit["username"])
        screened_edits.append({**edit, "score": probability, "verdict": verdict})
    return screened_edits


def window_start(row, window_seconds):
    return int(row["received_at"].timestamp()) // window_seconds * window_seconds


def columns(rows, *names):
    return [tuple(row[name] for name in names) for row in rows]
