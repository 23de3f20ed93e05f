"""DuckDB CTEs and SQL helpers shared by the other ``_sql`` modules.

They implement each rule as directly as possible and share no code with the Spark plans.
"""

SKILLS = ("dec", "pow", "prep", "con")

GAME_TYPE_FILTER = "game_type IN ('R', 'F', 'D', 'L', 'W')"
TRAINING_PERIOD_FILTER = "game_date BETWEEN DATE '2018-01-01' AND DATE '2021-12-31'"
GRADING_PERIOD_FILTER = "game_date BETWEEN DATE '2024-04-01' AND DATE '2024-12-31'"

LABELLED_CTES = f"""
labelled AS (
    SELECT *,
        CAST(year(game_date) AS INTEGER) AS season,
        CASE WHEN description IN ('ball', 'called_strike', 'blocked_ball', 'hit_by_pitch',
            'pitchout') THEN 0 ELSE 1 END AS decision,
        CASE WHEN description IN ('hit_into_play', 'foul', 'foul_tip', 'foul_bunt',
            'bunt_foul_tip', 'foul_pitchout') THEN 1 ELSE 0 END AS contact,
        CASE WHEN description = 'called_strike' THEN 1 ELSE 0 END AS cstrike,
        concat(balls, '-', strikes) AS count_state,
        concat(bb_type, launch_speed_angle) AS bb_barrels,
        coalesce(nullif(description, 'hit_into_play'), bb_barrels) AS pitch_result,
        count_state || pitch_result AS count_result
    FROM pitches
),
counted AS (SELECT * FROM labelled WHERE {GAME_TYPE_FILTER})"""

IN_CELLS_CTES = f"""{LABELLED_CTES},
class_values AS (
    SELECT bb_barrels, avg(delta_run_exp) AS run_value
    FROM counted WHERE contact = 1 AND {TRAINING_PERIOD_FILTER} GROUP BY bb_barrels
),
cells AS (
    SELECT concat(zone_x, '/', zone_z, '/', balls, '/', strikes) AS cell, * FROM model_cells
),
listed AS (SELECT cell, unnest(outcomes, recursive := true) FROM cells),
swing_values AS (
    SELECT cell,
        coalesce(sum(p * run_value), 0) AS swing_rv,
        first(bb_barrels ORDER BY p DESC, bb_barrels) AS top_class,
        first(run_value ORDER BY p DESC, bb_barrels) AS top_class_rv
    FROM cells LEFT JOIN listed USING (cell) LEFT JOIN class_values USING (bb_barrels)
    GROUP BY cell
),
zoned AS (
    SELECT *, concat(
        CASE WHEN plate_x IS NOT NULL THEN least(greatest(floor(2 * plate_x), -4), 3)::INT END, '/',
        CASE WHEN plate_z IS NOT NULL THEN least(greatest(floor(2 * plate_z), 0), 9)::INT END, '/',
        balls, '/', strikes) AS cell
    FROM counted
),
in_cells AS (
    SELECT zoned.*, p_swing, p_called, p_contact AS xcon, swing_rv, top_class, top_class_rv,
        p_called * (1 - p_swing) AS p_strike,
        1 - p_swing - p_strike AS p_ball,
        CASE WHEN launch_speed IS NOT NULL AND ev_base IS NOT NULL THEN
            least(greatest(ev_base + ev_slope * abs(coalesce(launch_angle, 0)), 0), 120) END AS xev,
        launch_speed - xev AS pow_score,
        CASE WHEN decision = 1 THEN contact - p_contact END AS con_score
    FROM zoned LEFT JOIN cells USING (cell) LEFT JOIN swing_values USING (cell)
)"""

REVISED_CTES = """
winners AS (
    SELECT * FROM pitch_revisions
    QUALIFY row_number() OVER (PARTITION BY pitch_id ORDER BY revised_at DESC, revision_id DESC) = 1
),
revised AS (
    SELECT * EXCLUDE (game_pk, des, received_at), false AS is_revised
    FROM pitches ANTI JOIN winners USING (pitch_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (revision_id, revised_at, is_void), true AS is_revised
    FROM winners WHERE NOT is_void
)"""

WITH_TARGETS_CTE = """
with_targets AS (
    SELECT * FROM saved_grades JOIN (
        SELECT DISTINCT season, playerid AS idfg, pa, wrc_plus
        FROM half_splits WHERE pa > 250 AND wrc_plus IS NOT NULL
    ) USING (season, idfg)
)"""

ANALYSIS_COLUMNS = """pitch_id, game_date, home_team, batter, balls, strikes, description,
    release_speed, pfx_x, pfx_z, plate_x, plate_z, launch_speed, launch_angle, delta_run_exp,
    woba_value, woba_denom, estimated_woba_using_speedangle"""

PREPARED_COLUMNS = f"""{ANALYSIS_COLUMNS}, decision, contact, cstrike, count_state,
    CASE WHEN count(*) OVER (PARTITION BY bb_barrels) >= 10 THEN bb_barrels END AS bb_barrels,
    pitch_result, count_result,
    avg(delta_run_exp) OVER (PARTITION BY pitch_result) AS xrv,
    avg(delta_run_exp) OVER (PARTITION BY count_result) AS crv"""


def union_all(queries) -> str:
    """Combine queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(queries)


def in_top_decile_sql(column: str, partition_by: str) -> str:
    """Build a predicate for values at or above the batter's p90, using integer arithmetic."""
    return f"""(batter IS NOT NULL AND {column} IS NOT NULL
        AND 10 * (count({column}) OVER (PARTITION BY {partition_by} ORDER BY {column}) - 1)
            >= 9 * (count({column}) OVER (PARTITION BY {partition_by}) - 1))"""


def grade_sql(
    column: str,
    cohort_filter: str = "n_pitches >= 1000",
    over: str = "",
    sign: str = "+",
) -> str:
    """Build a 20-80 grade expression, standardized against rows matching ``cohort_filter``."""
    cohort_value = f"CASE WHEN {cohort_filter} THEN {column} END"
    mean, sd = (
        f"{aggregate}({cohort_value}) OVER ({over})"
        for aggregate in ("avg", "stddev_samp")
    )
    return f"CASE WHEN {sd} > 1e-13 THEN 50 {sign} 10 * ({column} - {mean}) / {sd} END"


def scored_ctes(row_filter: str = "true", league_key: str = "0") -> str:
    """Build the pitch-level ``scored`` and batter-level ``rollup`` CTEs, per ``league_key``."""
    return f"""{IN_CELLS_CTES},
chosen AS (SELECT *, {league_key} AS league FROM in_cells WHERE {row_filter}),
valued AS (
    SELECT *,
        avg(delta_run_exp) OVER (PARTITION BY league, pitch_result) AS result_value,
        avg(CASE WHEN description = 'ball' THEN delta_run_exp END) OVER same_count AS ball_rv,
        avg(CASE WHEN description = 'called_strike' THEN delta_run_exp END) OVER same_count
            AS strike_rv,
        72 + 6.5 * (pow_score - avg(pow_score) OVER same_league)
            / nullif(stddev_samp(pow_score) OVER same_league, 0) AS bat_speed
    FROM chosen
    WINDOW same_count AS (PARTITION BY league, balls, strikes), same_league AS (PARTITION BY league)
),
scored AS (
    SELECT *,
        strike_rv * p_strike + ball_rv * p_ball AS from_takes,
        swing_rv * p_swing + from_takes AS x_pitch_score,
        CASE WHEN p_strike + p_ball > 0 THEN from_takes / (p_strike + p_ball) ELSE 0 END
            AS take_score,
        CASE WHEN decision = 1 THEN swing_rv ELSE take_score END - x_pitch_score AS dec_score,
        {in_top_decile_sql("launch_speed", "league, batter")} AS is_hard,
        {in_top_decile_sql("bat_speed", "league, batter")} AS is_fast
    FROM valued
),
rollup AS (
    SELECT league, batter, count(*) AS n_pitches,
        avg(dec_score) AS dec_score, avg(con_score) AS con_score, avg(result_value) AS xrv,
        avg(s.pow_score) AS pow_score,
        quantile_cont(launch_speed, 0.9) AS ev90, quantile_cont(launch_speed, 0.95) AS ev95,
        max(launch_speed) AS max_ev,
        count(*) FILTER (is_hard) AS n_hard,
        stddev_samp(s.pow_score) FILTER (is_hard) AS prep_score,
        count(s.bat_speed) AS n_tracked, avg(s.bat_speed) AS bat_speed,
        quantile_cont(s.bat_speed, 0.9) AS bat_speed_p90,
        quantile_cont(s.bat_speed, 0.95) AS bat_speed_p95, max(s.bat_speed) AS max_bat_speed,
        count(*) FILTER (is_fast) AS n_fast,
        stddev_samp(s.bat_speed) FILTER (is_fast) AS std_bat_speed
    FROM scored s WHERE batter IS NOT NULL GROUP BY league, batter
)"""
