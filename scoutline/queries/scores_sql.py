"""The pitch-score queries in DuckDB SQL."""

from scoutline.queries.common_sql import (
    GRADING_PERIOD_FILTER,
    IN_CELLS_CTES,
    LABELLED_CTES,
    PREPARED_COLUMNS,
    in_top_decile_sql,
    scored_ctes,
)

_DECISION_COLUMNS = """p_swing, p_strike, p_ball, swing_rv, ball_rv, strike_rv, x_pitch_score,
    take_score, s.dec_score"""

PITCH_EXPECTATIONS = f"""
WITH {IN_CELLS_CTES} SELECT pitch_id, batter, p_swing, p_strike, p_ball, xcon, xev FROM in_cells
"""

SWING_RUN_VALUES = f"""
WITH {IN_CELLS_CTES} SELECT pitch_id, swing_rv, top_class, top_class_rv FROM in_cells
"""

DECISION_SCORES = f"""
WITH {scored_ctes()} SELECT pitch_id, batter, decision, {_DECISION_COLUMNS} FROM scored s
"""

POWER_SCORES = f"""
WITH {scored_ctes()} SELECT pitch_id, batter, launch_speed, xev, pow_score, bat_speed FROM scored
"""

CONTACT_SCORES = f"""
WITH {IN_CELLS_CTES} SELECT pitch_id, batter, decision, contact, xcon, con_score FROM in_cells
"""

TOP_DECILE_CONTACT = f"""
WITH {LABELLED_CTES},
tops AS (
    SELECT batter, quantile_cont(launch_speed, 0.9) AS ev90,
        quantile_cont(launch_speed, 0.95) AS ev95, max(launch_speed) AS max_ev
    FROM counted GROUP BY batter
)
SELECT pitch_id, batter, launch_speed, ev90, ev95, max_ev,
    {in_top_decile_sql("launch_speed", "batter")} AS is_top
FROM counted LEFT JOIN tops USING (batter)
"""

SCORE_SEASON_PITCHES = f"""
WITH {scored_ctes(GRADING_PERIOD_FILTER)}
SELECT {PREPARED_COLUMNS}, {_DECISION_COLUMNS}, xev, s.pow_score, s.bat_speed, xcon, s.con_score,
    ev90, ev95, max_ev, bat_speed_p90, bat_speed_p95, max_bat_speed,
    CASE WHEN is_fast THEN std_bat_speed END AS std_bat_speed,
    CASE WHEN is_hard THEN prep_score END AS prep_score
FROM scored s LEFT JOIN rollup USING (batter)
"""

# One row per binary classifier and applicable pitch.
_FORECASTS_CTES = f"""{IN_CELLS_CTES},
found AS (FROM in_cells WHERE p_swing IS NOT NULL),
forecasts AS (
    SELECT season, 'swing' AS model_name, p_swing AS score, decision AS event FROM found
    UNION ALL SELECT season, 'strike', p_called, cstrike FROM found WHERE decision = 0
    UNION ALL SELECT season, 'contact', xcon, contact FROM found WHERE decision = 1
)"""

SAVED_MODEL_LOSS = f"""
WITH {_FORECASTS_CTES},
losses AS (
    SELECT season, model_name, -ln(greatest(if(event = 1, score, 1 - score), 1e-6)) AS loss
    FROM forecasts
    UNION ALL
    SELECT season, 'outcome', -ln(greatest(coalesce(p, 0), 1e-6))
    FROM found LEFT JOIN listed USING (cell, bb_barrels) WHERE contact = 1
    UNION ALL
    SELECT season, 'exit_velocity', pow_score * pow_score
    FROM found WHERE contact = 1 AND launch_speed IS NOT NULL
)
SELECT season, model_name, count(*) AS n_pitches, avg(loss) AS loss
FROM losses WHERE season IS NOT NULL GROUP BY season, model_name
"""

# Isotonic regression on ``points`` using the max-min formula: the fitted value at each score is
# the max over start <= score of the min over end >= score of the event rate in [start, end].
_ISOTONIC_FIT_CTES = """
stretches AS (
    SELECT a.curve, a.score AS start, b.score,
        sum(b.events) OVER onward / sum(b.n) OVER onward AS rate
    FROM points a JOIN points b ON a.curve = b.curve AND a.score <= b.score
    WINDOW onward AS (PARTITION BY a.curve, a.score ORDER BY b.score)
),
fit AS (
    SELECT curve, score, max(least_rate) AS fitted FROM (
        SELECT *, min(rate) OVER (PARTITION BY curve, start ORDER BY score DESC) AS least_rate
        FROM stretches
    ) GROUP BY curve, score
)"""

ISOTONIC_CALIBRATION = f"""
WITH {_FORECASTS_CTES},
points AS (
    SELECT model_name AS curve, score, count(*) AS n, sum(event)::BIGINT AS events
    FROM forecasts GROUP BY curve, score
),
{_ISOTONIC_FIT_CTES}
SELECT curve AS model_name, score, n AS n_pitches, events / n AS observed_rate, fitted AS calibrated
FROM points JOIN fit USING (curve, score)
"""

CALIBRATE_OUTCOME_CLASSES = f"""
WITH {IN_CELLS_CTES},
per_cell AS (
    SELECT cell, l.bb_barrels AS curve, p AS score, count(*) AS n,
        count(*) FILTER (l.bb_barrels = c.bb_barrels) AS events
    FROM in_cells c JOIN listed l USING (cell) WHERE contact = 1 GROUP BY cell, curve, score
),
points AS (
    SELECT curve, score, sum(n)::BIGINT AS n, sum(events)::BIGINT AS events
    FROM per_cell GROUP BY curve, score
),
{_ISOTONIC_FIT_CTES}
SELECT zone_x, zone_z, balls, strikes, curve AS bb_barrels, score AS p, fitted,
    coalesce(fitted / nullif(sum(fitted) OVER same_cell, 0), 1 / count(*) OVER same_cell)
        AS calibrated
FROM per_cell JOIN fit USING (curve, score) JOIN cells USING (cell)
WINDOW same_cell AS (PARTITION BY cell)
"""
