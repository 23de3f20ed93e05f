"""DuckDB SQL reference implementations of the batter queries that have exact results."""

from itertools import combinations

from scoutline.queries.common_sql import (
    GAME_TYPE_FILTER,
    GRADING_PERIOD_FILTER,
    IN_CELLS_CTES,
    LABELLED_CTES,
    REVISED_CTES,
    SKILLS,
    grade_sql,
    in_top_decile_sql,
    scored_ctes,
    union_all,
)

_METRICS = (
    *("dec_score", "bat_speed", "bat_speed_p95", "std_bat_speed", "con_score"),
    *("xrv", "ev95", "pow_score", "prep_score"),
)

_IDENTITIES_CTE = r"""
identities AS (
    SELECT key_mlbam AS batter,
        array_to_string(list_transform(
            regexp_extract_all(name_first || ' ' || name_last, '\pL+|\PL+'),
            lambda run: upper(run[1]) || lower(run[2:])), '') AS player_name,
        key_fangraphs AS idfg
    FROM players
)"""


def _graded_ctes(sprint_season: str) -> str:
    league_window = "PARTITION BY league"
    return f"""
timed AS (
    SELECT rollup.*, coalesce(hp_to_1b, avg(hp_to_1b) OVER ({league_window})) AS sprint_speed
    FROM rollup LEFT JOIN (SELECT DISTINCT * FROM sprint_times) t
        ON player_id = batter AND t.season = {sprint_season}
),
graded AS (
    SELECT league, batter, n_pitches, sprint_speed,
        {grade_sql("dec_score", over=league_window)} AS dec_grade,
        {grade_sql("pow_score", over=league_window)} AS mpow_grade,
        {grade_sql("prep_score", over=league_window, sign="-")} AS prep_grade,
        {grade_sql("std_bat_speed", over=league_window)} AS alt_pow_grade,
        {grade_sql("con_score", over=league_window)} AS con_grade,
        {grade_sql("sprint_speed", over=league_window)} AS speed_grade,
        {grade_sql("bat_speed_p95", over=league_window)} AS pow_grade,
        {grade_sql("ev95", over=league_window)} AS ev95_grade
    FROM timed
)"""


def _exit_velocity_grades_sql(table: str) -> str:
    return f"""
SELECT batter, n_pitches, n_pitches >= 1000 AS is_qualified, ev95, {grade_sql("ev95")} AS ev95_grade
FROM (
    SELECT batter, count(*) AS n_pitches, quantile_cont(launch_speed, 0.95) AS ev95
    FROM {table} WHERE {GAME_TYPE_FILTER} AND batter IS NOT NULL GROUP BY batter
)"""


BAT_SPEED_PROFILE = f"""
WITH {scored_ctes()}
SELECT batter, n_tracked, bat_speed, bat_speed_p90, bat_speed_p95, max_bat_speed, n_fast AS n_top,
    std_bat_speed
FROM rollup
"""

PREPAREDNESS_SCORES = f"""
WITH {scored_ctes()} SELECT batter, ev90, n_hard AS n_top, prep_score FROM rollup
"""

BATTER_ROLLUP = f"""
WITH {scored_ctes()}
SELECT batter, n_pitches, {", ".join(_METRICS)},
    row_number() OVER (ORDER BY dec_score DESC NULLS LAST, batter) AS place
FROM rollup
"""

BATTER_POWER_STATS = f"""
WITH {IN_CELLS_CTES}
SELECT *, (mean_pow - avg(mean_pow) OVER ()) / nullif(stddev_samp(mean_pow) OVER (), 0) AS z
FROM (
    SELECT batter, count(pow_score) AS n_scores, avg(pow_score) AS mean_pow,
        stddev_samp(pow_score) AS sd_pow, quantile_cont(pow_score, 0.95) AS p95_pow
    FROM in_cells WHERE batter IS NOT NULL GROUP BY batter HAVING n_scores >= 10
)
"""

DECISIONS_BY_COUNT = f"""
WITH {scored_ctes()}
SELECT batter, count_state, count(*) AS n_pitches, avg(decision) AS swing_rate,
    avg(p_swing) AS expected_swing_rate, avg(s.dec_score) AS dec_score, sum(s.dec_score) AS dec_runs
FROM scored s WHERE batter IS NOT NULL GROUP BY batter, count_state
"""

SEASON_TO_DATE_SCORES = f"""
WITH {IN_CELLS_CTES},
months AS (SELECT DISTINCT batter, season, last_day(game_date) AS month_end FROM counted)
SELECT batter, month_end, count(*) AS n_pitches, count(*) >= 1000 AS is_qualified,
    avg(pow_score) AS pow_score, avg(con_score) AS con_score,
    quantile_cont(launch_speed, 0.95) AS ev95
FROM months JOIN in_cells USING (batter, season)
WHERE game_date <= month_end GROUP BY batter, month_end
"""

QUALIFIER_MOMENTS = f"WITH {scored_ctes()}\n" + union_all(
    f"""SELECT '{metric}' AS measure, count({metric}) AS n_qualifiers, avg({metric}) AS mean_value,
    stddev_samp({metric}) AS sd_value FROM rollup WHERE n_pitches >= 1000"""
    for metric in _METRICS
)

QUALIFIED_GRADES = f"WITH {scored_ctes()}, {_graded_ctes('2024')} SELECT * EXCLUDE (league) FROM graded"

GRADE_EVERY_SEASON = f"""
WITH {scored_ctes("season IS NOT NULL", "season")}, {_graded_ctes("league")}
SELECT league AS season, * EXCLUDE (league) FROM graded
"""

SPLIT_HALF_RELIABILITY = f"""
WITH {scored_ctes()},
games AS (
    SELECT batter, season, game_pk,
        row_number() OVER (PARTITION BY batter, season ORDER BY min(game_date), game_pk) % 2 AS half
    FROM scored WHERE game_pk IS NOT NULL GROUP BY batter, season, game_pk
),
halves AS (
    SELECT batter, season, half, count(*) AS n, avg(dec_score) AS "dec", avg(pow_score) AS pow,
        stddev_samp(pow_score) FILTER (is_top) AS prep, avg(con_score) AS con
    FROM (
        SELECT *, {in_top_decile_sql("launch_speed", "batter, season, half")} AS is_top
        FROM scored JOIN games USING (batter, season, game_pk)
    ) GROUP BY batter, season, half
),
by_metric AS (UNPIVOT halves ON "dec", pow, prep, con INTO NAME metric VALUE score),
pairs AS (
    SELECT metric AS skill, a.n + b.n AS n, a.score AS odd, b.score AS even
    FROM by_metric a JOIN by_metric b USING (batter, season, metric) WHERE a.half > b.half
)
SELECT metric, min_pitches, count(odd) AS n_pairs,
    if(n_pairs >= 3, nullif(corr(odd, even), 'nan'), NULL) AS correlation,
    if(correlation > 0, 2 * correlation / (1 + correlation), NULL) AS reliability
FROM unnest({list(SKILLS)}) m(metric) CROSS JOIN unnest([1, 250, 500, 1000, 2000]) q(min_pitches)
    LEFT JOIN pairs ON skill = metric AND n >= min_pitches
GROUP BY metric, min_pitches
"""

MIDSEASON_BACKTEST = f"""
WITH {scored_ctes("month(game_date) <= 6", "season")},
results AS (
    SELECT season AS league, batter, month(game_date) <= 6 AS is_early, sum(woba_denom) AS pa,
        sum(woba_value) / pa AS woba,
        sum(coalesce(estimated_woba_using_speedangle, woba_value)) / pa AS xwoba
    FROM counted WHERE woba_value IS NOT NULL AND woba_denom > 0 GROUP BY season, batter, is_early
),
lines AS (
    SELECT rollup.*, early.woba, early.xwoba, late.pa AS late_pa, late.woba AS late_woba
    FROM rollup LEFT JOIN (FROM results WHERE is_early) early USING (league, batter)
        LEFT JOIN (FROM results WHERE NOT is_early) late USING (league, batter)
)
SELECT league AS season, batter, predictor, early_value, late_pa, late_woba,
    count(if(late_pa > 250, early_value, NULL)) OVER same AS n_batters,
    if(n_batters >= 3, nullif(corr(if(late_pa > 250, early_value, NULL), late_woba) OVER same,
        'nan'), NULL) AS correlation
FROM lines UNPIVOT INCLUDE NULLS (early_value FOR predictor IN (
    dec_score, pow_score, prep_score, con_score, ev95, xrv, woba, xwoba))
WINDOW same AS (PARTITION BY league, predictor)
"""

METRIC_SCALE_GRADES = f"WITH {scored_ctes()}\n" + union_all(
    f"""SELECT batter, '{skill}' AS metric, {skill}_score AS observed,
    count({skill}_score) OVER () AS n_batters, {grade_sql(f"{skill}_score", "true")} AS grade
    FROM rollup""" for skill in SKILLS
)

EXIT_VELOCITY_GRADES = _exit_velocity_grades_sql("pitches")

SPEED_GRADES = f"""
WITH {LABELLED_CTES},
timed AS (
    SELECT season, batter, n_pitches,
        coalesce(hp_to_1b, avg(hp_to_1b) OVER (PARTITION BY season)) AS sprint_speed,
        hp_to_1b IS NULL AS is_imputed
    FROM (
        SELECT season, batter, count(*) AS n_pitches FROM counted
        WHERE season IS NOT NULL AND batter IS NOT NULL GROUP BY season, batter
    ) LEFT JOIN (
        SELECT DISTINCT season, player_id AS batter, hp_to_1b FROM sprint_times
    ) USING (season, batter)
)
SELECT *, {grade_sql("sprint_speed", over="PARTITION BY season")} AS speed_grade,
    100 - speed_grade AS inverted_grade
FROM timed
"""

BATTER_IDENTITIES = f"""
WITH {LABELLED_CTES}, {_IDENTITIES_CTE}
SELECT * FROM (SELECT DISTINCT batter FROM counted WHERE batter IS NOT NULL)
LEFT JOIN identities USING (batter)
"""

SKILL_INDEPENDENCE = f"WITH {scored_ctes()}\n" + union_all(
    f"""SELECT '{a}' AS measure_a, '{b}' AS measure_b, count({a} + {b}) AS n_batters,
    nullif(corr({a}, {b}), 'NaN') AS correlation FROM rollup WHERE n_pitches >= 1000"""
    for a, b in combinations(
        ("con_score", "dec_score", "ev95", "pow_score", "prep_score"), 2
    )
)

SAMPLE_SIZE_INTERVALS = f"""
WITH {scored_ctes()},
scores AS (
    SELECT *, avg(score) OVER own AS observed, count(*) OVER own AS n_scores,
        avg(score) OVER (PARTITION BY metric) AS league_mean
    FROM (
        SELECT batter, unnest(['dec', 'pow', 'con']) AS metric,
            unnest([dec_score, pow_score, con_score]) AS score
        FROM scored WHERE batter IS NOT NULL
    ) WHERE score IS NOT NULL
    WINDOW own AS (PARTITION BY metric, batter)
),
components AS (
    SELECT metric, sum((score - observed) ^ 2) / (count(*) - count(DISTINCT batter)) AS noise,
        greatest(0, (sum((observed - league_mean) ^ 2) - (count(DISTINCT batter) - 1) * noise)
            / (count(*) - avg(n_scores))) AS talent
    FROM scores GROUP BY metric
)
SELECT batter, metric, n_scores, observed, talent / (talent + noise / n_scores) AS reliability,
    reliability * observed + (1 - reliability) * league_mean AS estimate,
    estimate - 1.96 * sqrt(reliability * noise / n_scores) AS ci_lower,
    2 * estimate - ci_lower AS ci_upper
FROM (SELECT DISTINCT ON (batter, metric) * FROM scores) JOIN components USING (metric)
"""

PARK_POWER_BIAS = f"""
WITH {IN_CELLS_CTES},
visits AS (
    SELECT season, batter, home_team, count(*) AS n, avg(pow_score) AS mean
    FROM in_cells WHERE pow_score IS NOT NULL GROUP BY season, batter, home_team
),
differences AS (
    SELECT season, here.home_team, here.n,
        here.mean - sum(away.n * away.mean) / sum(away.n) AS difference,
        here.n * sum(away.n) / (here.n + sum(away.n)) AS weight
    FROM visits here JOIN visits away USING (season, batter)
    WHERE here.home_team != away.home_team
    GROUP BY season, batter, here.home_team, here.n, here.mean
)
SELECT season, home_team, count(*) AS n_batters, sum(n)::BIGINT AS n_scores,
    sum(weight * difference) / sum(weight) AS pow_bias
FROM differences GROUP BY season, home_team
"""

SWING_VALUE_SENSITIVITY = f"""
WITH {scored_ctes()}
SELECT *, {grade_sql("expected_score")} AS expected_grade, {grade_sql("likeliest_score")} AS likeliest_grade
FROM (
    SELECT batter, count(*) AS n_pitches, avg(dec_score) AS expected_score,
        avg(if(decision = 1, top_class_rv, take_score) - top_class_rv * p_swing - from_takes)
            AS likeliest_score
    FROM scored WHERE batter IS NOT NULL GROUP BY batter
)
"""

REGRADE_AFTER_REVISIONS = f"""
WITH {REVISED_CTES}
SELECT batter, coalesce(b.n_pitches, 0) AS n_pitches_before,
    coalesce(a.n_pitches, 0) AS n_pitches_after, b.ev95 AS ev95_before, a.ev95 AS ev95_after,
    b.ev95_grade AS grade_before, a.ev95_grade AS grade_after
FROM ({_exit_velocity_grades_sql("pitches")}) b
FULL JOIN ({_exit_velocity_grades_sql("revised")}) a USING (batter)
"""

# Covers only the grading run columns that are not derived from a posterior.
EXACT_BATTER_GRADES = f"""
WITH {scored_ctes(GRADING_PERIOD_FILTER)}, {_graded_ctes("2024")}, {_IDENTITIES_CTE}
SELECT graded.* EXCLUDE (league), player_name, idfg, {", ".join(_METRICS)},
    {", ".join(f"{grade_sql(f'{s}_score', 'true')} AS {s}_bayes_grade" for s in SKILLS)},
    NULL::DOUBLE AS ovr_grade
FROM graded JOIN rollup USING (batter) LEFT JOIN identities USING (batter)
"""
