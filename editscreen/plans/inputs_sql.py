"""Shared fragments for the DuckDB reference queries, which run on views named after the input tables.

The SQL favors readability and correctness over scalability: it uses plain window functions, traverses every tree
and hashes byte by byte. Each fragment is a list of common table expressions (CTEs) or part of a select list.
"""

from __future__ import annotations

from editscreen.functions.keywords import KEYWORDS, TOKENS

KEYWORD_LIST = (
    f"list_filter({list(KEYWORDS)}, lambda word: contains(lower(comment), word))"
)
COMMENT_KEYWORDS = (
    f"coalesce(nullif(array_to_string({KEYWORD_LIST}, ' '), ''), 'generic_edit')"
)
FORMATTED_TIME = (
    "strftime(make_timestamp(timestamp::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S')"
)
BATCH_START = "epoch_us(received_at) // 5000000 * 5"
HOUR_START = "epoch_us(received_at) // 3600000000 * 3600"

TRAINING_COLUMNS = f"""title, username, timestamp, bot AS bot_ground_truth, time_interval, comment, edit_size,
    {FORMATTED_TIME} AS formatted_time"""

CLASS_COUNTS = "count(*) AS total_edits, count(*) FILTER (bot) AS bot_edits, count(*) FILTER (NOT bot) AS human_edits"


def keyword_flags(tokens: tuple[str, ...] | list[str] = TOKENS) -> str:
    """Build the select list of binary keyword features for ``comment``."""
    return ", ".join(
        f"list_contains(string_split({COMMENT_KEYWORDS}, ' '), '{t}')::INT AS kw_{t}"
        for t in tokens
    )


def finite_number(text_expr: str) -> str:
    """Build an expression that parses text as a finite decimal number, or yields null if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"try_cast({text_expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text_expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def percentage(numerator: str, denominator: str) -> str:
    """Build a percentage expression, rounded half up to two decimal places."""
    return f"((20000 * {numerator} + {denominator}) // nullif(2 * {denominator}, 0))::DOUBLE / 100"


def classification_metrics(predicted: str) -> str:
    """Build the select list of confusion matrix counts and metrics, using ``bot`` as the label."""
    return f"""
        count(*) FILTER (bot AND {predicted}) AS tp,
        count(*) FILTER (NOT bot AND {predicted}) AS fp,
        count(*) FILTER (bot AND NOT {predicted}) AS fn,
        count(*) FILTER (NOT bot AND NOT {predicted}) AS tn,
        coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
        coalesce(tp / nullif(tp + fp, 0), 0) AS bot_precision,
        coalesce(tp / nullif(tp + fn, 0), 0) AS bot_recall,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS bot_f1"""


EDITS = """edits AS (
    SELECT edit_id, received_at, wiki, title, "user", coalesce("user", '') AS username,
           timestamp::DOUBLE AS timestamp, bot, coalesce(comment, '') AS comment,
           length['new'] - length['old'] AS edit_size,
           (timestamp - lag(timestamp) OVER (PARTITION BY title ORDER BY edit_id))::DOUBLE AS time_interval
    FROM edit_events
    WHERE bot IS NOT NULL AND timestamp IS NOT NULL)"""

SIGNED = f"""signed AS (
    SELECT *, sha256(concat(time_interval::DECIMAL(20, 1), '|', {COMMENT_KEYWORDS}, '|', title, '|', edit_size))
              AS signature
    FROM edits)"""

PREDICTIONS = """predictions AS (
    SELECT edit_id, received_at, "user", coalesce("user", '') AS username, bot, score
    FROM edit_events JOIN (SELECT DISTINCT edit_id, score FROM logged_scores) USING (edit_id)
    WHERE bot IS NOT NULL AND score IS NOT NULL)"""

KNOWN_BOTS = """known_bots AS (
    SELECT DISTINCT username FROM captured_edits WHERE bot_ground_truth AND username IS NOT NULL)"""

SPLIT_CAPTURE = """split_capture AS (
    SELECT *, CASE WHEN time_rank <= n * 8 // 10 THEN 'train'
                   WHEN time_rank <= n * 9 // 10 THEN 'validation'
                   ELSE 'test' END AS split
    FROM (SELECT *, row_number() OVER (ORDER BY timestamp, row_id) AS time_rank, count(*) OVER () AS n
          FROM captured_edits))"""

FILTERS = """sound_filters AS (
    SELECT * FROM stored_filters
    WHERE size > 0 AND hash_count > 0 AND len(bit_array) = size
      AND len(list_filter(bit_array, lambda entry: entry IN (0, 1))) = size),
filter_bits AS (
    SELECT filter_name, bit_position
    FROM (SELECT filter_name, unnest(bit_array) AS entry, unnest(range(size)) AS bit_position FROM sound_filters)
    WHERE entry = 1),
deployed AS (SELECT filter_name, size, hash_count FROM sound_filters WHERE filter_name = 'blocklist'),
deployed_bits AS (SELECT bit_position FROM filter_bits WHERE filter_name = 'blocklist')"""


def sized_for(key_count: str, fp_rate: str = "0.1::DOUBLE") -> str:
    """Build the Bloom filter ``size`` and ``hash_count`` expressions for a key count and false positive rate."""
    size = f"ceil(-greatest({key_count}, 1) * ln({fp_rate}) / ln(2) ** 2)"
    return f"{size}::BIGINT AS size, ceil({size} / greatest({key_count}, 1) * ln(2))::INT AS hash_count"


def _mod_multiply(value: str, multiplier: int) -> str:
    return f"(({value})::UBIGINT * {multiplier}::UBIGINT % 4294967296)::BIGINT"


def _rotate_left(value: str, bits: int) -> str:
    return f"(({value} << {bits}) % 4294967296 + ({value} >> {32 - bits}))"


def positions(cte_name: str, source_sql: str) -> str:
    """Build a CTE that explodes each input row into one row per MurmurHash3 ``bit_position`` of its username.

    ``source_sql`` must provide the ``username``, ``size`` and ``hash_count`` columns.
    """
    block = " + ".join(
        f"coalesce(bytes[4 * b + {i + 1}], 0) * {256**i}" for i in range(4)
    )
    return f"""{cte_name} AS (
    WITH encoded AS (
        SELECT *, list_transform(regexp_extract_all(hex(encode(username)), '..'), lambda x: ('0x' || x)::BIGINT)
                  AS bytes
        FROM ({source_sql})),
    blocks AS (
        SELECT *, list_transform(range(len(bytes) // 4 + 1), lambda b: {_mod_multiply(block, 0xCC9E2D51)}) AS raw
        FROM encoded),
    seeded AS (
        SELECT *, list_transform(raw, lambda k: {_mod_multiply(_rotate_left("k", 15), 0x1B873593)}) AS mixed,
               unnest(range(hash_count)) AS seed
        FROM blocks),
    hashed AS (
        SELECT *,
            list_reduce(list_prepend(seed, mixed[:-2]),
                        lambda h, k: ({_rotate_left("xor(h, k)", 13)} * 5 + {0xE6546B64}) % 4294967296) AS h0,
            xor(xor(h0, mixed[-1]), len(bytes)) AS h1,
            {_mod_multiply("xor(h1, h1 >> 16)", 0x85EBCA6B)} AS h2,
            {_mod_multiply("xor(h2, h2 >> 13)", 0xC2B2AE35)} AS h3,
            (xor(h3, h3 >> 16) + 2147483648) % 4294967296 - 2147483648 AS h4
        FROM seeded)
    SELECT * EXCLUDE (bytes, raw, mixed, seed, h0, h1, h2, h3, h4), (h4 % size + size) % size AS bit_position
    FROM hashed)"""


# Look up each username in the deployed Bloom filter: name_positions has its bit positions, deployed_hits the result.
DEPLOYED_HITS = f"""{positions("name_positions", "FROM (SELECT DISTINCT username FROM edits), deployed")},
deployed_hits AS (
    SELECT username, bool_and(bit_position IN (FROM deployed_bits)) AS hit FROM name_positions GROUP BY username)"""


def filter_growth_ctes(insertions_sql: str) -> str:
    """Build CTEs that replay inserting the selected edits' usernames into the deployed Bloom filter.

    They track the newly set bits (``new_bits``) and the edit after which each username starts to match.
    """
    return f"""new_bits AS (
    SELECT bit_position, min(edit_id) AS edit_id
    FROM ({insertions_sql}) JOIN name_positions USING (username)
    WHERE bit_position NOT IN (FROM deployed_bits)
    GROUP BY bit_position),
completions AS (
    SELECT username, CASE WHEN count(edit_id) = count(*) THEN max(edit_id) END AS hits_after
    FROM name_positions LEFT JOIN new_bits USING (bit_position)
    WHERE bit_position NOT IN (FROM deployed_bits)
    GROUP BY username),
growing_hits AS (
    SELECT edit_id, hit OR coalesce(hits_after < edit_id, false) AS hit
    FROM edits JOIN deployed_hits USING (username) LEFT JOIN completions USING (username))"""


def leaf_value_ctes(source_sql: str) -> str:
    """Build CTEs that compute the leaf value for each ``id`` in each tree. Requires WITH RECURSIVE."""
    features = ["time_interval", "edit_size", *(f"kw_{token}" for token in TOKENS)]
    when_clauses = " ".join(f"WHEN '{name}' THEN {name}" for name in features)
    return f"""featured AS MATERIALIZED (SELECT id, time_interval, edit_size, {keyword_flags()} FROM ({source_sql})),
splits AS MATERIALIZED (
    SELECT tree_id, unnest(range(len(threshold)))::INT AS node, unnest(split_feature) AS feature,
           unnest(threshold) AS threshold, unnest(missing_left) AS missing_left,
           unnest(left_child) AS left_child, unnest(right_child) AS right_child
    FROM model_trees),
walk AS (
    SELECT id, tree_id, 0 AS node FROM featured, model_trees
    UNION ALL
    SELECT id, tree_id, if(coalesce(CASE feature {when_clauses} END <= threshold, missing_left), left_child, right_child)
    FROM walk JOIN splits USING (tree_id, node) JOIN featured USING (id)),
leaves AS (
    SELECT id, tree_id, leaf
    FROM walk JOIN (SELECT tree_id, -1 - unnest(range(len(leaf_value))) AS node, unnest(leaf_value) AS leaf
                    FROM model_trees) USING (tree_id, node))"""


SCORED = f"""{leaf_value_ctes("SELECT edit_id AS id, time_interval, coalesce(edit_size, 0) AS edit_size, comment FROM edits")},
scored AS MATERIALIZED (
    FROM edits
    JOIN (SELECT id AS edit_id, 1 / (1 + exp(-sum(leaf))) AS score FROM leaves GROUP BY id) USING (edit_id))"""


def _field(key: str, entries_col: str = "entries") -> str:
    return f"list_filter({entries_col}, lambda entry: entry.key = '{key}')[-1].value"


def line_validation_ctes(lines_sql: str) -> str:
    """Build CTEs that tag invalid lines with a rejection ``reason`` and parse valid ones into ``decoded`` edits."""
    keys = ("title", "user", "timestamp", "bot", "comment", "length")
    without_strings = r"""regexp_replace(value, '"([^"\\]|\\.)*"', '""', 'g')"""
    is_nonstandard_json = (
        rf"regexp_matches({without_strings}, '(?i)nan|inf|,\s*[}}\]]')"
    )
    return f"""objects AS (
    SELECT *, CASE WHEN json_valid(value) AND NOT {is_nonstandard_json} AND regexp_matches(value, '^\\s*{{')
                   THEN value::JSON END AS event
    FROM ({lines_sql})),
fields AS (
    SELECT *, {", ".join(f"{_field(key)} AS raw_{key}" for key in keys)}
    FROM (SELECT *, (SELECT list({{key: e.key, value: e.value}} ORDER BY e.id) FROM json_each(event) e) AS entries
          FROM objects)),
lengths AS (
    SELECT *, {_field("old", "ends")} AS raw_old, {_field("new", "ends")} AS raw_new
    FROM (SELECT *, (SELECT list({{key: e.key, value: e.value}} ORDER BY e.id) FROM json_each(raw_length) e) AS ends
          FROM fields)),
inspected AS MATERIALIZED (
    SELECT *, CASE
        WHEN event IS NULL THEN 'not_object'
        WHEN coalesce(json_type(raw_bot), 'NULL') = 'NULL' THEN 'no_bot'
        WHEN NOT list_contains(json_keys(event), 'title') THEN 'no_title'
        WHEN coalesce(json_type(raw_timestamp), 'NULL') = 'NULL' THEN 'no_timestamp'
        WHEN json_type(raw_bot) != 'BOOLEAN'
          OR json_type(raw_timestamp) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
          OR json_type(raw_title) NOT IN ('VARCHAR', 'NULL')
          OR json_type(raw_user) NOT IN ('VARCHAR', 'NULL')
          OR json_type(raw_comment) NOT IN ('VARCHAR', 'NULL')
          OR json_type(raw_length) NOT IN ('OBJECT', 'NULL')
          OR json_type(raw_old) NOT IN ('BIGINT', 'UBIGINT', 'NULL')
          OR json_type(raw_new) NOT IN ('BIGINT', 'UBIGINT', 'NULL') THEN 'wrong_type' END AS reason
    FROM lengths),
decoded AS (
    SELECT line_id, raw_title ->> '$' AS title, coalesce(raw_user ->> '$', '') AS username,
           raw_timestamp::DOUBLE AS timestamp, raw_bot::BOOLEAN AS bot, coalesce(raw_comment ->> '$', '') AS comment,
           raw_old::BIGINT AS length_old, raw_new::BIGINT AS length_new
    FROM inspected WHERE reason IS NULL)"""
