"""DuckDB SQL reference queries for ``editscreen.plans.filters``."""

from editscreen.plans.inputs_sql import (
    BATCH_START,
    DEPLOYED_HITS,
    EDITS,
    FILTERS,
    KNOWN_BOTS,
    PREDICTIONS,
    SPLIT_CAPTURE,
    line_validation_ctes,
    percentage,
    positions,
    sized_for,
)

_MEMBER_FILTER_CTES = f"""shape AS (SELECT {sized_for("count(*)")}, count(*) AS names FROM members),
{positions("member_positions", "FROM members, shape")}"""

_ALL_PROBES = f"""{FILTERS},
accounts AS (SELECT coalesce("user", '') AS username, count(*) AS edits FROM edit_events GROUP BY ALL),
{positions("account_positions", "FROM accounts, (SELECT filter_name, size, hash_count FROM sound_filters)")},
probes AS (
    SELECT filter_name, username, bool_and(filter_bits.bit_position IS NOT NULL) AS hit
    FROM account_positions LEFT JOIN filter_bits USING (filter_name, bit_position)
    GROUP BY filter_name, username)"""

SIZES_FOR_RATES = f"""
WITH {KNOWN_BOTS}
SELECT fp_rate, names, {sized_for("names", "fp_rate")},
       (1 - (1 - 1 / size) ** (hash_count * names)) ** hash_count AS expected_fp_rate
FROM (SELECT unnest([0.1, 0.01, 0.001])::DOUBLE AS fp_rate, (SELECT count(*) FROM known_bots) AS names)"""

FP_RATES_OVER_TIME = f"""
WITH {EDITS}, {FILTERS},
inserted AS (
    SELECT {BATCH_START} AS batch_start, row_number() OVER (PARTITION BY username ORDER BY received_at) = 1 AS debut
    FROM edits WHERE bot),
so_far AS (
    SELECT DISTINCT batch_start, count(*) OVER (ORDER BY batch_start) AS insertions,
           count(*) FILTER (debut) OVER (ORDER BY batch_start) AS names
    FROM inserted)
SELECT so_far.*, (1 - (1 - 1 / size) ** (hash_count * insertions)) ** hash_count AS fp_by_insertions,
       (1 - (1 - 1 / size) ** (hash_count * names)) ** hash_count AS fp_by_names
FROM so_far, deployed"""

KNOWN_BOT_BITS = f"""
WITH {KNOWN_BOTS}, members AS (FROM known_bots), {_MEMBER_FILTER_CTES}
SELECT DISTINCT bit_position, size, hash_count, names FROM member_positions"""

CONFIRMED_BOT_BITS = f"""
WITH {KNOWN_BOTS}, {PREDICTIONS},
members AS (FROM known_bots WHERE username IN (SELECT "user" FROM predictions WHERE bot AND score >= 0.5)),
{_MEMBER_FILTER_CTES}
SELECT DISTINCT bit_position, size, hash_count, names FROM member_positions"""

FILTER_HEALTH = f"""
WITH {FILTERS}
SELECT filter_name, size, hash_count, fp_rate, sound, if(sound, list_sum(bit_array), NULL)::BIGINT AS set_bits,
       (set_bits / size) ** hash_count AS current_fp_rate
FROM (SELECT *, filter_name IN (SELECT filter_name FROM sound_filters) AS sound FROM stored_filters)"""

ACCOUNT_PROBES = f"WITH {_ALL_PROBES} SELECT * FROM probes"

GATED_EDITS = f"""
WITH {EDITS}, {FILTERS}, {DEPLOYED_HITS}
SELECT edit_id, username, title, bot FROM edits JOIN deployed_hits USING (username) WHERE NOT hit"""

ERRORS_BY_FILTER = f"""
WITH {EDITS}, {_ALL_PROBES}
SELECT filter_name, count(*) FILTER (bot) AS bot_edits, count(*) FILTER (NOT bot) AS human_edits,
       count(*) FILTER (bot AND hit) AS true_positives, count(*) FILTER (NOT bot AND hit) AS false_positives,
       {percentage("false_positives", "human_edits")} AS false_positive_pct
FROM (SELECT filter_name FROM sound_filters) LEFT JOIN (FROM probes JOIN edits USING (username)) USING (filter_name)
GROUP BY filter_name"""

BITS_ADDED_BY_KNOWN_BOTS = f"""
WITH {KNOWN_BOTS}, {FILTERS}, {positions("bot_positions", "FROM known_bots, deployed")}
SELECT bit_position, count(DISTINCT username) AS names
FROM bot_positions ANTI JOIN deployed_bits USING (bit_position)
GROUP BY bit_position"""

BLOCKED_BY_MERGED_FILTER = f"""
WITH {_ALL_PROBES},
replicas AS (SELECT filter_name FROM sound_filters SEMI JOIN deployed USING (size, hash_count)),
blocked AS (
    SELECT username, edits FROM account_positions WHERE filter_name = 'blocklist' GROUP BY ALL
    HAVING bool_and(bit_position IN (SELECT bit_position FROM filter_bits SEMI JOIN replicas USING (filter_name))))
SELECT username, edits, count(*) FILTER (hit) AS single_hits
FROM blocked JOIN probes USING (username) SEMI JOIN replicas USING (filter_name)
GROUP BY ALL"""

INSERTIONS_BY_STAGE = f"""
WITH {KNOWN_BOTS}, {line_validation_ctes("FROM edit_lines")},
inserted AS (
    SELECT 1 AS since, username FROM known_bots
    UNION SELECT 2, "user" FROM edit_events WHERE bot AND "user" IS NOT NULL
    UNION SELECT 3, raw_user ->> '$' FROM inspected
          WHERE reason IS NULL AND raw_bot::VARCHAR = 'true' AND json_type(raw_user) = 'VARCHAR'),
shape AS (SELECT {sized_for("count(*)")} FROM known_bots),
{positions("inserted_positions", "FROM inserted, shape")},
stages AS (
    SELECT stage, size, hash_count, (SELECT count(*) FROM inserted WHERE since <= number) AS insertions,
           (SELECT count(DISTINCT bit_position) FROM inserted_positions WHERE since <= number) AS set_bits
    FROM (VALUES (1, 'built'), (2, 'extended'), (3, 'merged')) AS named(number, stage), shape)
SELECT *, (1 - (1 - 1 / size) ** (hash_count * insertions)) ** hash_count AS expected_fp_rate FROM stages"""

NAME_DETECTIONS = f"""
WITH {SPLIT_CAPTURE},
members AS (
    SELECT DISTINCT username FROM split_capture WHERE split = 'train' AND bot_ground_truth AND username IS NOT NULL),
{_MEMBER_FILTER_CTES},
{positions("test_positions", "FROM split_capture, shape WHERE split = 'test' AND username IS NOT NULL")},
hits AS (
    SELECT row_id FROM test_positions GROUP BY row_id
    HAVING bool_and(bit_position IN (SELECT bit_position FROM member_positions)))
SELECT row_id, username, bot_ground_truth, row_id IN (FROM hits) AS hit FROM split_capture WHERE split = 'test'"""
