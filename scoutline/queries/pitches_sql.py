"""The pitch and run-value queries in DuckDB SQL."""

from scoutline.queries.common_sql import (
    ANALYSIS_COLUMNS,
    LABELLED_CTES,
    PREPARED_COLUMNS,
    TRAINING_PERIOD_FILTER,
)

EXTRACT_DATE_RANGE = f"""
SELECT {ANALYSIS_COLUMNS} FROM pitches
WHERE game_type IN ('F', 'D', 'L', 'W') AND year(game_date) BETWEEN 2018 AND 2024
"""

LABEL_PITCHES = f"""
WITH {LABELLED_CTES}
SELECT pitch_id, decision, contact, cstrike, count_state, bb_barrels, pitch_result, count_result
FROM labelled
"""

PREPARE_PITCHES = f"WITH {LABELLED_CTES} SELECT {PREPARED_COLUMNS} FROM counted WHERE {TRAINING_PERIOD_FILTER}"

_TRACKING_COLUMNS = "pitch_id, pfx_x, pfx_z, plate_x, plate_z, release_speed"
MODEL_TRAINING_SETS = f"""
WITH tracked AS (
    FROM ({PREPARE_PITCHES}) WHERE pfx_x + pfx_z + plate_x + plate_z + release_speed IS NOT NULL
),
with_count AS (FROM tracked WHERE balls + strikes IS NOT NULL)
SELECT 'strike' AS model_name, {_TRACKING_COLUMNS}, NULL::INT AS balls, NULL::INT AS strikes,
    NULL::DOUBLE AS launch_angle, cstrike::DOUBLE AS target_value, NULL::VARCHAR AS target_class
FROM tracked WHERE decision = 0
UNION ALL
SELECT 'contact', {_TRACKING_COLUMNS}, balls, strikes, NULL, contact, NULL FROM with_count WHERE decision = 1
UNION ALL
SELECT 'swing', {_TRACKING_COLUMNS}, balls, strikes, NULL, decision, NULL FROM with_count
UNION ALL
SELECT 'exit_velocity', {_TRACKING_COLUMNS}, balls, strikes, launch_angle, launch_speed, NULL
FROM with_count WHERE contact = 1 AND launch_angle + launch_speed IS NOT NULL
UNION ALL
SELECT 'outcome', {_TRACKING_COLUMNS}, balls, strikes, NULL, NULL, bb_barrels
FROM with_count WHERE contact = 1 AND bb_barrels IS NOT NULL
"""

RUN_VALUE_BY_RESULT = f"""
WITH {LABELLED_CTES}
SELECT pitch_result, count(*) AS n_pitches, count(delta_run_exp) AS n_valued,
    avg(delta_run_exp) AS xrv
FROM counted GROUP BY pitch_result
"""

RUN_VALUE_BY_COUNT_RESULT = f"""
WITH {LABELLED_CTES}
SELECT count_result, count(*) AS n_pitches, avg(delta_run_exp) AS crv
FROM counted GROUP BY count_result
"""

BALL_STRIKE_VALUES = f"""
WITH {LABELLED_CTES}
SELECT count_state,
    count(*) FILTER (description = 'ball') AS n_balls,
    count(*) FILTER (description = 'called_strike') AS n_called,
    avg(delta_run_exp) FILTER (description = 'ball') AS ball_rv,
    avg(delta_run_exp) FILTER (description = 'called_strike') AS strike_rv
FROM counted GROUP BY count_state
"""

OUTCOME_RUN_VALUES = f"""
WITH {LABELLED_CTES}
SELECT bb_barrels, count(*) AS n_pitches, avg(delta_run_exp) AS run_value
FROM counted WHERE contact = 1 AND {TRAINING_PERIOD_FILTER} GROUP BY bb_barrels
"""

BATTED_BALL_CLASS_COUNTS = f"""
WITH {LABELLED_CTES}
SELECT season, bb_barrels, count(*) AS n_pitches,
    count(*) / sum(count(*)) OVER (PARTITION BY season) AS share,
    CASE WHEN count(*) >= 10 THEN bb_barrels END AS masked_class
FROM counted WHERE season IS NOT NULL GROUP BY season, bb_barrels
"""

BATTER_RUN_VALUES = f"""
WITH {LABELLED_CTES},
valued AS (
    SELECT *, avg(delta_run_exp) OVER (PARTITION BY season, pitch_result) AS by_result,
        avg(delta_run_exp) OVER (PARTITION BY season, count_result) AS by_count
    FROM counted WHERE season IS NOT NULL
)
SELECT season, batter, count(*) AS n_pitches, avg(by_result) AS xrv, avg(by_count) AS crv,
    avg(delta_run_exp) AS actual_rv
FROM valued WHERE batter IS NOT NULL GROUP BY season, batter
"""
