"""DuckDB reference queries for ``editscreen.plans.screening``."""

from itertools import permutations

from editscreen.plans.inputs_sql import (
    DEPLOYED_HITS,
    EDITS,
    FILTERS,
    FORMATTED_TIME,
    KNOWN_BOTS,
    PREDICTIONS,
    SCORED,
    filter_growth_ctes,
    leaf_value_ctes,
    percentage,
)

_VERDICT = "CASE WHEN hit THEN 'blocked' WHEN score > 0.2::DOUBLE THEN 'flagged' ELSE 'passed' END AS verdict"


def screening_ctes(edits_cte: str) -> str:
    """Build the verdict CTEs without feedback (``fixed``) and with feedback (``adaptive``) from an ``edits`` CTE."""
    return f"""RECURSIVE {edits_cte}, {SCORED}, {FILTERS}, {DEPLOYED_HITS},
{filter_growth_ctes("FROM scored WHERE score > 0.2::DOUBLE")},
fixed AS (SELECT *, {_VERDICT} FROM scored JOIN deployed_hits USING (username)),
adaptive AS (SELECT *, {_VERDICT} FROM scored JOIN growing_hits USING (edit_id))"""


SCREENING_CTES = screening_ctes(EDITS)

SCORES = f"WITH RECURSIVE {EDITS}, {SCORED} SELECT edit_id, score FROM scored"

# mix is a coalition bitmask: bits 1, 2 and 4 select the edit's interval, size and comment over the blank baseline's.
_COALITIONS = """
    SELECT {edit_id: edit_id, mix: mix} AS id, if(mix & 1 > 0, time_interval, NULL) AS time_interval,
           if(mix & 2 > 0, coalesce(edit_size, 0), 0) AS edit_size, if(mix & 4 > 0, comment, '') AS comment
    FROM edits, range(8) AS mixes(mix)"""


def _shapley_effect_sql(feature_bit: int) -> str:
    coalitions = [
        sum(order[: order.index(feature_bit)]) for order in permutations((1, 2, 4))
    ]
    return f"({' + '.join(f'(odds[{1 + mask + feature_bit}] - odds[{1 + mask}])' for mask in coalitions)}) / {len(coalitions)}"


SHAPLEY_EFFECTS = f"""
WITH RECURSIVE {EDITS}, {leaf_value_ctes(_COALITIONS)},
mixed AS (
    SELECT id.edit_id, list(total ORDER BY id.mix) AS odds
    FROM (SELECT id, sum(leaf) AS total FROM leaves GROUP BY id) GROUP BY ALL)
SELECT edit_id, 1 / (1 + exp(-odds[8])) AS score,
       {_shapley_effect_sql(1)} AS interval_effect, {_shapley_effect_sql(2)} AS size_effect, {_shapley_effect_sql(4)} AS keyword_effect
FROM mixed"""

STATIC_VERDICTS = f"WITH {SCREENING_CTES} SELECT edit_id, username, if(hit, NULL, score) AS score, verdict FROM fixed"

ADAPTIVE_VERDICTS = f"WITH {SCREENING_CTES} SELECT edit_id, username, if(hit, NULL, score) AS score, verdict FROM adaptive"

OUTCOMES_BY_SCREEN = f"""
WITH {SCREENING_CTES},
judged AS (SELECT 'static' AS screen, verdict, bot FROM fixed UNION ALL SELECT 'adaptive', verdict, bot FROM adaptive),
cells AS (
    SELECT screen, verdict, count(*) FILTER (bot) AS bot_edits, count(*) FILTER (NOT bot) AS human_edits
    FROM (SELECT screen, unnest(['blocked', 'flagged', 'passed']) AS verdict
          FROM (SELECT unnest(['static', 'adaptive']) AS screen))
    LEFT JOIN judged USING (screen, verdict)
    GROUP BY screen, verdict)
SELECT *, {percentage("bot_edits", "sum(bot_edits) OVER (PARTITION BY screen)")} AS bot_pct,
       {percentage("human_edits", "sum(human_edits) OVER (PARTITION BY screen)")} AS human_pct
FROM cells"""

BLOCKED_HUMANS = f"""
WITH {SCREENING_CTES}
SELECT username, count(*) AS edits, count(*) FILTER (verdict = 'blocked') AS blocked_edits,
       min(edit_id) FILTER (verdict = 'blocked') AS first_blocked_id,
       CASE WHEN username IN (SELECT username FROM deployed_hits WHERE hit) THEN 'saved_filter'
            WHEN bool_or(verdict = 'flagged') THEN 'model'
            ELSE 'collision' END AS cause
FROM adaptive GROUP BY username
HAVING blocked_edits > 0 AND NOT bool_or(bot)"""

EXACT_LIST_VERDICTS = f"""
WITH {PREDICTIONS}, {KNOWN_BOTS},
earlier AS (
    SELECT *, username IN (FROM known_bots) AS known,
           min(edit_id) FILTER (score > 0.2::DOUBLE)
               OVER (PARTITION BY username ORDER BY edit_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS flag
    FROM predictions)
SELECT edit_id, username, {_VERDICT}, if(known, NULL, flag) AS listed_by
FROM (SELECT *, known OR flag IS NOT NULL AS hit FROM earlier)"""

SCORED_CSV_ROWS = f"""
WITH {SCREENING_CTES}
SELECT nullif(title, '') AS title, timestamp, score AS is_bot_predicted, time_interval,
       nullif(comment, '') AS comment, edit_size, {FORMATTED_TIME} AS formatted_time
FROM fixed WHERE NOT hit"""
