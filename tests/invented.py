"""Small test tables covering edge cases. All accounts, pages and malformed texts are synthetic."""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq

from tests.by_hand import KEYWORDS, ReferenceBloomFilter

START = datetime(2024, 3, 10, 4, 59, 50, tzinfo=UTC)
CSV_HEADER = "title,username,timestamp,bot_ground_truth,time_interval,comment,edit_size,formatted_time"
SCORED_HEADER = (
    "title,timestamp,is_bot_predicted,time_interval,comment,edit_size,formatted_time"
)

TITLES = [
    None,
    "",
    " ",
    "Hot",
    "hot",
    "Hot ",
    "Café",
    "Café",
    "a|b",
    "#1",
    "null",
    *(f"Page {n}" for n in range(25)),
]
USERS = [
    None,
    "",
    "BusyBot",
    "busybot",
    " BusyBot",
    "Ботик",
    "ロボ",
    "\U0001f916",
    *(f"User {n}" for n in range(60)),
]
COMMENTS = [
    None,
    "",
    "both prefixes",
    "update",
    "Robot: Automatically UPDATED links",
    'Undo, reverted "spam"',
    "first line\nADDED\r\nthird\rline",
    "ends in a backslash \\",
    '\\"',
    " ｂｏｔ and bоt are look-alikes ",
    "x" * 5000 + " fix",
]
SIZES = [None, "", "0", "-20", "300", " 7 ", "+5", "-3.5", "1e3", ".5", "5."]
SIZES += ["NaN", "n/a", "1,024", "1e999", "12d", "−8"]

_VALID_JSON_FIELDS = '"title":"Hot","bot":true,"timestamp":1700000000'
EDGE_CASE_LINES = [
    "",
    "   ",
    "null",
    "42",
    '"text"',
    "[]",
    "{}",
    f"[{{{_VALID_JSON_FIELDS}}}]",
    f"{{{_VALID_JSON_FIELDS}",
    f"{{{_VALID_JSON_FIELDS},}}",
    f"{{{_VALID_JSON_FIELDS}}}{{{_VALID_JSON_FIELDS}}}",
    f"{{{_VALID_JSON_FIELDS}}},{{{_VALID_JSON_FIELDS}}}",
    f"{{{_VALID_JSON_FIELDS}}} and more",
    f"{{{_VALID_JSON_FIELDS}}}]}}",
    f'{{{_VALID_JSON_FIELDS}}},{{"seal":1}}]}}',
    f'{{}}],"items":[{{}},{{{_VALID_JSON_FIELDS}}}',
    f" \t{{{_VALID_JSON_FIELDS}}} \t",
    "{'title':'Hot','bot':true,'timestamp':1}",
    f'{{{_VALID_JSON_FIELDS},"other":NaN}}',
    f'{{{_VALID_JSON_FIELDS},"other":01}}',
    f'{{{_VALID_JSON_FIELDS},"other":"\\q"}}',
    f'{{{_VALID_JSON_FIELDS},"comment":"cut \\u12"}}',
    f'{{{_VALID_JSON_FIELDS},"comment":"raw\ttab"}}',
    f'{{{_VALID_JSON_FIELDS},"comment":"\\ud83e\\udd16 \\"fix\\"\\n\\/ NaN,}}"}}',
    f'{{{_VALID_JSON_FIELDS},"seal":"x","damage":"y","items":3}}',
    f'{{{_VALID_JSON_FIELDS},"other":{{"a":1,"a":2}}}}',
    f'{{"title":5,"bot":"no",{_VALID_JSON_FIELDS}}}',
    f'{{{_VALID_JSON_FIELDS},"bot":null}}',
    f'{{{_VALID_JSON_FIELDS},"user":7}}',
    f'{{{_VALID_JSON_FIELDS},"user":true}}',
    f'{{{_VALID_JSON_FIELDS},"user":"7","comment":"true"}}',
    f'{{{_VALID_JSON_FIELDS},"comment":["a"]}}',
    f'{{{_VALID_JSON_FIELDS},"comment":{{"a":1,"a":2}}}}',
    f'{{{_VALID_JSON_FIELDS},"length":5}}',
    f'{{{_VALID_JSON_FIELDS},"length":[]}}',
    f'{{{_VALID_JSON_FIELDS},"length":""}}',
    f'{{{_VALID_JSON_FIELDS},"length":"{{\\"old\\":1}}"}}',
    f'{{{_VALID_JSON_FIELDS},"length":{{}}}}',
    f'{{{_VALID_JSON_FIELDS},"length":{{"old":1.0,"new":2}}}}',
    f'{{{_VALID_JSON_FIELDS},"length":{{"old":"1","new":2}}}}',
    f'{{{_VALID_JSON_FIELDS},"length":{{"old":"x","old":1,"new":9}}}}',
    f'{{{_VALID_JSON_FIELDS},"length":5,"length":{{"old":1,"new":3,"OLD":"x"}}}}',
    '{"title":null,"bot":false,"timestamp":1.7e9}',
    '{"\\u0074itle":"","bot":false,"timestamp":253402300799.0,"user":null,"comment":null,"length":null}',
    '{"Title":"Hot","bot":false,"timestamp":0}',
    '{"moved":{"title":"Hot"},"bot":false,"timestamp":0}',
    '{"title":"Hot","bot":false}',
    '{"title":"Hot","bot":1,"timestamp":5}',
    '{"title":"Hot","bot":"true","timestamp":5}',
    '{"title":"Hot","bot":"true"}',
    '{"title":"Hot","bot":true,"timestamp":"5"}',
]

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_LINE_FIELDS = {
    "line_id": pa.int64(),
    "received_at": _TIMESTAMP_TYPE,
    "value": pa.string(),
}
SCHEMAS = {
    "feed_lines": _LINE_FIELDS,
    "edit_lines": _LINE_FIELDS,
    "edit_events": {
        "edit_id": pa.int64(),
        "received_at": _TIMESTAMP_TYPE,
        **dict.fromkeys(["wiki", "event_type", "title", "user"], pa.string()),
        "timestamp": pa.int64(),
        "bot": pa.bool_(),
        "comment": pa.string(),
        "length": pa.struct({"old": pa.int64(), "new": pa.int64()}),
    },
    "captured_edits": {
        "row_id": pa.int64(),
        **dict.fromkeys(["title", "username"], pa.string()),
        "timestamp": pa.float64(),
        "bot_ground_truth": pa.bool_(),
        "time_interval": pa.float64(),
        **dict.fromkeys(["comment", "edit_size", "formatted_time"], pa.string()),
    },
    "capture_files": {"file_id": pa.int64(), "content": pa.string()},
    "logged_scores": {"edit_id": pa.int64(), "score": pa.float64()},
    "title_state": {"title": pa.string(), "last_timestamp": pa.float64()},
    "stored_filters": {
        "filter_name": pa.string(),
        "size": pa.int64(),
        "hash_count": pa.int32(),
        "fp_rate": pa.float64(),
        "bit_array": pa.list_(pa.int32()),
    },
    "model_trees": {
        "tree_id": pa.int64(),
        "split_feature": pa.list_(pa.string()),
        "threshold": pa.list_(pa.float64()),
        "missing_left": pa.list_(pa.bool_()),
        **dict.fromkeys(["left_child", "right_child"], pa.list_(pa.int32())),
        "leaf_value": pa.list_(pa.float64()),
    },
}


def write_table(path, table_name, rows):
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name])), path
    )


def write_tables(data_dir, tables):
    """Write every table as Parquet with its rows shuffled. Tables missing from ``tables`` are written empty."""
    for table_name in SCHEMAS:
        rows = tables.get(table_name, [])
        write_table(
            data_dir / f"{table_name}.parquet",
            table_name,
            random.Random(1).sample(rows, len(rows)),
        )
    return str(data_dir)


def _skewed_choice(rng, values, hot_key):
    return hot_key if rng.random() < 1 / 3 else rng.choice(values)


def events(rng, count):
    """Generate events skewed toward one title and one user, with some arriving out of ID order."""
    rows, arrival_time = [], START
    for i in range(count):
        arrival_time += timedelta(
            seconds=(
                3600 if i in (count // 3, count // 2) else rng.choice([0, 0.001, 1, 5])
            )
        )
        lengths = [None, 0, 100, 130, 2**31]
        rows.append(
            {
                "edit_id": i * 7 - 100,
                "received_at": arrival_time
                - timedelta(seconds=rng.choice([0] * 9 + [3601])),
                "wiki": rng.choice([None, "", "Hot", "main", "main", "main"]),
                "event_type": rng.choice(["edit", "log"]),
                "title": _skewed_choice(rng, TITLES, "Hot"),
                "user": _skewed_choice(rng, USERS, "BusyBot"),
                "timestamp": rng.choice(
                    [None, 0, 253402300799, 1710037800]
                    + [int(arrival_time.timestamp())] * 16
                ),
                "bot": rng.choice([None, True, True] + [False] * 7),
                "comment": rng.choice(COMMENTS),
                "length": rng.choice(
                    [None]
                    + [{"old": rng.choice(lengths), "new": rng.choice(lengths)}] * 5
                ),
            }
        )
    return rows


def lines(rng, count):
    rows = []
    for event in events(rng, count):
        line_id = event.pop("edit_id")
        received_at = event.pop("received_at")
        text = json.dumps(event, ensure_ascii=line_id % 2)
        rows.append({"line_id": line_id, "received_at": received_at, "value": text})
    for row, edge_case in zip(rng.sample(rows, len(EDGE_CASE_LINES)), EDGE_CASE_LINES):
        row["value"] = edge_case
    return rows


def _make_feed_lines(rng):
    prefixes = ["data: "] * 12 + [
        "",
        "data:",
        "DATA: ",
        " data: ",
        "data: data: ",
        "id: ",
    ]
    return [
        {**line, "value": rng.choice(prefixes) + line["value"]}
        for line in lines(rng, 300)
    ]


def capture(rng, count):
    """Generate ``captured_edits`` rows, about a third of which share one timestamp."""
    return [
        {
            "row_id": 1000 - 3 * i,
            "title": _skewed_choice(rng, TITLES, "Hot"),
            "username": _skewed_choice(rng, USERS, "BusyBot"),
            "timestamp": float(
                _skewed_choice(rng, range(1700000000, 1700000100), 1700000090)
            ),
            "bot_ground_truth": rng.random() < 0.2,
            "time_interval": rng.choice([None, 0.0, 5.0, -12000000.0]),
            "comment": rng.choice(COMMENTS),
            "edit_size": rng.choice(SIZES),
            "formatted_time": "2023-11-14 22:13:20",
        }
        for i in range(count)
    ]


def to_csv_text(records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([CSV_HEADER.split(","), *records])
    return buffer.getvalue()


def _make_capture_files(rng):
    full_csv = to_csv_text(list(row.values())[1:] for row in capture(rng, 60))
    edge_case_records = [
        ["NaN", "None", "unknown", "True", "", "", "", ""],
        ["a", "b", "NaN", "True", "", "", "", ""],
        ["a", "b", "5", "maybe", "", "", "", ""],
        ["a", "b", "5", " True", "", "", "", ""],
        ["NaN", "None", " 5e0 ", "tRuE", "inf", "null", "Infinity", ""],
        ["a", "b", "5", "True", "", "", "", "", "ninth"],
        ["a", "b", "5", "True", "", "", "", "", ""],
        ["a", "b", "5", "True", "", "", ""],
    ]
    contents = [
        full_csv,
        full_csv,
        full_csv + full_csv,
        to_csv_text(edge_case_records),
        CSV_HEADER,
        f"{CSV_HEADER}\r\n\r\n",
    ]
    contents += [
        full_csv[:end]
        for end in rng.sample(range(len(CSV_HEADER) + 2, len(full_csv)), 5)
    ]
    contents += [
        f'{CSV_HEADER}\r\na,b,5,True,,"cut, inside\r\nquotes',
        f"{CSV_HEADER}\r\na,b,5,True,,,,no line end",
    ]
    return [
        {"file_id": file_id, "content": content}
        for file_id, content in enumerate(contents)
    ]


def make_filter_row(name, size, hash_count, members):
    bloom = ReferenceBloomFilter(size, hash_count)
    for member in members:
        bloom.insert(member)
    bits = [int(position in bloom.bits) for position in range(size)]
    return {
        "filter_name": name,
        "size": size,
        "hash_count": hash_count,
        "fp_rate": 0.1,
        "bit_array": bits,
    }


def _make_filter_rows():
    """Build valid and invalid Bloom filter rows. The deployed filter is small enough to cause hash collisions."""
    valid_row = make_filter_row("blocklist", 131, 3, USERS[8:20])
    return [
        valid_row,
        {
            **make_filter_row("it's a \\replica", 131, 3, ["", *USERS[20:30]]),
            "fp_rate": 0.5,
        },
        make_filter_row("more hashes", 131, 7, USERS[30:35]),
        make_filter_row("one word", 64, 1, USERS[2:40]),
        make_filter_row("one bit", 1, 2, ["anyone"]),
        make_filter_row("", 480, 4, []),
        {**valid_row, "filter_name": "cut short", "bit_array": [1] * 130},
        {**valid_row, "filter_name": "too long", "bit_array": [1] * 132},
        {**valid_row, "filter_name": "holds a two", "bit_array": [1] * 130 + [2]},
        {**valid_row, "filter_name": "holds a minus", "bit_array": [-1] + [1] * 130},
        {**valid_row, "filter_name": "holds a null", "bit_array": [1] * 130 + [None]},
        {**valid_row, "filter_name": "no hashes", "hash_count": 0},
        {**valid_row, "filter_name": "no bits", "size": 0, "bit_array": []},
    ]


def random_tree(rng, num_leaves):
    """Build a decision tree by repeatedly splitting a random leaf."""
    thresholds = {
        "time_interval": [-1.0, 0.0, 1.0, 5.0, 30.5],
        "edit_size": [-30.0, 0.0, 0.5, 30.0, 100.0],
    }
    features = [*thresholds] * 4 + [
        f"kw_{word}" for word in (*KEYWORDS, "generic_edit")
    ]
    children = [[-1, -2]]
    for split in range(1, num_leaves - 1):
        pair, side = rng.choice(
            [(pair, side) for pair in children for side in (0, 1) if pair[side] < 0]
        )
        children.append([pair[side], -split - 2])
        pair[side] = split
    split_features = rng.choices(features, k=num_leaves - 1)
    return {
        "split_feature": split_features,
        "threshold": [
            rng.choice(thresholds.get(feature, [0.0, 0.5]))
            for feature in split_features
        ],
        "missing_left": [rng.random() < 0.5 for _ in split_features],
        "left_child": [pair[0] for pair in children],
        "right_child": [pair[1] for pair in children],
        "leaf_value": [rng.uniform(-1.2, 0.4) for _ in range(num_leaves)],
    }


@cache
def odd_tables():
    rng = random.Random(2024)
    edit_events = events(rng, 400)
    scores = [None, 0.0, 0.07, 0.1, 0.1, 0.15, 0.2, 0.2, 0.29, 0.5, 0.57, 0.995, 1.0]
    logged_scores = [
        {
            "edit_id": row["edit_id"] + rng.choice([0] * 9 + [1]),
            "score": rng.choice(scores),
        }
        for row in edit_events
    ]
    return {
        "feed_lines": _make_feed_lines(rng),
        "edit_lines": lines(rng, 600),
        "edit_events": edit_events,
        "captured_edits": capture(rng, 207),
        "capture_files": _make_capture_files(rng),
        "logged_scores": logged_scores + logged_scores[:50] + logged_scores[:1] * 200,
        "title_state": [
            {"title": title, "last_timestamp": 1710046800.0}
            for title in ["Gone", *TITLES[1:20]]
        ],
        "stored_filters": _make_filter_rows(),
        "model_trees": [
            {"tree_id": 10 * n - 5, **random_tree(rng, num_leaves)}
            for n, num_leaves in enumerate([2, 5, 31, 64, 9])
        ],
    }
