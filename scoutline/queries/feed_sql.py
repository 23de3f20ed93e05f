"""DuckDB SQL reference implementations of the feed queries."""

from scoutline.queries.common_sql import GAME_TYPE_FILTER, LABELLED_CTES, REVISED_CTES

REBUILD_PITCH_STORE = f"""
WITH {LABELLED_CTES}
SELECT season, game_type, count(*) AS n_pitches, count(launch_speed) AS n_tracked,
    count(DISTINCT batter) AS n_batters, min(game_date) AS first_date, max(game_date) AS last_date
FROM labelled GROUP BY season, game_type
"""

MERGE_PITCH_REVISIONS = f"WITH {REVISED_CTES} SELECT * FROM revised"

PITCH_FEED_AUDIT = f"""
WITH {LABELLED_CTES}
SELECT season, count(*) AS n_pitches, count(*) - count(DISTINCT pitch_id) AS n_repeats,
    count(*) - count(*) FILTER ({GAME_TYPE_FILTER}) AS n_other_games,
    count(*) - count(batter) AS n_no_batter,
    count(*) - count(pfx_x + pfx_z + plate_x + plate_z + release_speed) AS n_no_tracking,
    count(*) - count(*) FILTER (balls IN (0, 1, 2, 3) AND strikes IN (0, 1, 2)) AS n_bad_count,
    count(*) - count(description) AS n_no_description,
    count(*) - count(delta_run_exp) AS n_no_run_value,
    count(*) FILTER (description = 'hit_into_play' AND launch_speed IS NULL) AS n_untracked_in_play
FROM labelled GROUP BY season
"""

LOOKUP_COVERAGE_AUDIT = f"""
WITH {LABELLED_CTES},
batters AS (
    SELECT season, batter, count(*) AS n_pitches FROM counted
    WHERE season IS NOT NULL AND batter IS NOT NULL GROUP BY season, batter
)
SELECT b.*, key_mlbam IS NOT NULL AS in_registry,
    (name_first || name_last) IS NOT NULL AS has_name,
    key_fangraphs IS NOT NULL AS has_external_id,
    EXISTS (FROM sprint_times t WHERE t.player_id = b.batter AND t.season = b.season
        AND hp_to_1b IS NOT NULL) AS has_sprint_time,
    EXISTS (FROM half_splits h WHERE h.playerid = key_fangraphs AND h.season = b.season
        AND pa > 250 AND wrc_plus IS NOT NULL) AS has_target
FROM batters b LEFT JOIN players ON key_mlbam = batter
"""
