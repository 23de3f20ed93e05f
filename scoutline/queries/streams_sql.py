"""DuckDB SQL queries for each streaming job's output after all input has been processed."""

from scoutline.queries.common_sql import IN_CELLS_CTES, LABELLED_CTES, REVISED_CTES

STREAM_DEDUPLICATE_PITCHES = (
    "SELECT DISTINCT * EXCLUDE (game_pk, des, received_at) FROM pitches"
)

STREAM_MERGE_REVISIONS = f"""
WITH {REVISED_CTES}
SELECT batter, count(*) AS n_pitches, count(*) FILTER (is_revised) AS n_revised,
    avg(launch_speed) AS mean_ev, avg(plate_z) AS mean_plate_z
FROM revised GROUP BY batter
"""

STREAM_SCORE_PITCHES = f"""
WITH {IN_CELLS_CTES}
SELECT pitch_id, batter, game_date, decision, contact, count_state, pitch_result, xev, pow_score,
    con_score
FROM in_cells
"""

STREAM_RUN_VALUES = f"""
WITH {LABELLED_CTES}
SELECT season, count_state, pitch_result, count(*) AS n_pitches, avg(delta_run_exp) AS crv
FROM counted WHERE season IS NOT NULL GROUP BY season, count_state, pitch_result
"""

STREAM_BATTER_SCORES = f"""
WITH {IN_CELLS_CTES}
SELECT season, batter, count(*) AS n_pitches, count(*) FILTER (decision = 1) AS n_swings,
    avg(pow_score) AS pow_score, avg(con_score) AS con_score, max(launch_speed) AS max_ev
FROM in_cells WHERE season IS NOT NULL AND batter IS NOT NULL GROUP BY season, batter
"""

STREAM_QUALIFIER_DATES = f"""
WITH {LABELLED_CTES}
SELECT season, batter, count(*) AS n_pitches,
    list(game_date ORDER BY game_date)[1000] AS qualified_on
FROM counted WHERE season IS NOT NULL AND batter IS NOT NULL GROUP BY season, batter
"""
