"""The report queries in DuckDB SQL."""

from scoutline.queries.common_sql import SKILLS, WITH_TARGETS_CTE, union_all

_GRADE_COLUMNS = {
    **{skill: f"{skill}_bayes_grade" for skill in SKILLS},
    "speed": "speed_grade",
}

_GRADES_BY_SKILL = union_all(
    f"""SELECT season, batter, player_name, '{skill}' AS metric, {skill}_bayes_grade AS grade,
    {skill}_ci_lower_grade AS grade_lower, {skill}_ci_upper_grade AS grade_upper, skill_total
    FROM complete"""
    for skill in SKILLS
)
_COMPLETE_CTES = f"""
complete AS (
    SELECT *, dec_bayes_grade + pow_bayes_grade + prep_bayes_grade + con_bayes_grade AS skill_total
    FROM saved_grades WHERE COLUMNS('^(dec|pow|prep|con)_.*_grade$') IS NOT NULL
),
by_skill AS ({_GRADES_BY_SKILL})"""


def _round_for_display_sql(expr: str) -> str:
    """Return SQL that rounds half to even at two decimals, ignoring floating-point error."""
    return f"round_even(round(({expr}) * 100, 9), 0) / 100"


def _unpivot_grades_sql(table: str) -> str:
    return union_all(
        f"SELECT *, '{metric}' AS metric, {column} AS grade FROM {table}"
        for metric, column in _GRADE_COLUMNS.items()
    )


LEADERBOARD = f"""
WITH {_COMPLETE_CTES},
averaged AS (
    SELECT *, coalesce((skill_total + ovr_grade) / 5, skill_total / 4) AS mean FROM complete
)
SELECT season, row_number() OVER (PARTITION BY season ORDER BY mean DESC, batter) AS place,
    batter, player_name, {_round_for_display_sql("dec_bayes_grade")} AS swing_decision,
    {_round_for_display_sql("pow_bayes_grade")} AS power, {_round_for_display_sql("prep_bayes_grade")} AS preparedness,
    {_round_for_display_sql("con_bayes_grade")} AS contact, {_round_for_display_sql("ovr_grade")} AS overall_grade,
    {_round_for_display_sql("mean")} AS average
FROM averaged
"""

LEADERBOARD_PAGES = f"""
WITH {_COMPLETE_CTES},
shown AS (
    SELECT season, batter, player_name, {_round_for_display_sql("dec_bayes_grade")} AS swing_decision,
        {_round_for_display_sql("pow_bayes_grade")} AS power, {_round_for_display_sql("con_bayes_grade")} AS contact
    FROM complete
),
placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY season ORDER BY power DESC, swing_decision DESC, batter) - 1 AS ahead
    FROM shown WHERE contact >= 50
)
SELECT season, ahead // 20 + 1 AS page, (ahead % 20 + 1)::INT AS line, * EXCLUDE (season, ahead)
FROM placed
"""

_PAGE_REQUESTS = (
    ("season = 2024", "place", 1),
    (
        "season = 2024 AND power >= 45 AND player_name LIKE '%v%'",
        "contact DESC, overall_grade",
        2,
    ),
    ("season = 2023 AND average < 55", "player_name DESC", 4),
)
FETCH_BOARD_PAGE = f"WITH board AS ({LEADERBOARD})\n" + union_all(
    f"""SELECT {request_id} AS request_id,
        (row_number() OVER (ORDER BY {order_by}, place) - {20 * (page - 1)})::INT AS line,
        count(*) OVER () AS n_matches, * EXCLUDE (season, place)
    FROM board WHERE {condition} QUALIFY line BETWEEN 1 AND 20"""
    for request_id, (condition, order_by, page) in enumerate(_PAGE_REQUESTS, start=1)
)

_SQUARED_DISTANCE_EXPR = " + ".join(
    f"(a.{skill}_bayes_grade - b.{skill}_bayes_grade) ^ 2" for skill in SKILLS
)
SIMILAR_BATTERS = f"""
WITH {_COMPLETE_CTES}
SELECT season, a.batter,
    row_number() OVER (PARTITION BY season, a.batter ORDER BY sqrt({_SQUARED_DISTANCE_EXPR}), b.batter)::INT
        AS place,
    b.batter AS similar_batter, b.player_name AS similar_name, sqrt({_SQUARED_DISTANCE_EXPR}) AS distance
FROM complete a JOIN complete b USING (season) WHERE a.batter != b.batter QUALIFY place <= 5
"""

SKILL_LEADERS = f"""
WITH {_COMPLETE_CTES}
SELECT season, metric,
    (row_number() OVER (PARTITION BY season, metric ORDER BY grade DESC, batter))::INT AS place,
    batter, player_name, grade
FROM by_skill QUALIFY place <= 20
"""

PLAYER_DIRECTORY = f"""
WITH {_COMPLETE_CTES}
SELECT season,
    row_number() OVER (PARTITION BY season ORDER BY player_name NULLS LAST, batter) AS place,
    batter, player_name,
    nullif(count(player_name) OVER (PARTITION BY season, player_name), 0) AS n_same_name
FROM complete
"""

PLAYER_CARDS = f"""
WITH {_COMPLETE_CTES}
SELECT season, batter, player_name,
    CASE metric WHEN 'dec' THEN 'Swing Decision' WHEN 'pow' THEN 'Power'
        WHEN 'prep' THEN 'Preparedness' ELSE 'Contact' END AS skill,
    {_round_for_display_sql("grade")} AS grade, grade_lower, grade_upper,
    {_round_for_display_sql("skill_total / 4")} AS mean_grade
FROM by_skill
"""

COMPARE_PLAYERS = f"""
SELECT pick_id, batter, skill, player_name, grade, grade_lower, grade_upper, mean_grade
FROM (SELECT DISTINCT pick_id, season, unnest(player_names) AS player_name FROM player_picks)
JOIN ({PLAYER_CARDS}) USING (season, player_name)
"""

FULL_DENSITY_CURVES = f"""
WITH {_COMPLETE_CTES},
points AS (
    SELECT *, 20 + 60 * point / 99 AS x,
        -0.5 * pow((x - grade) / nullif((grade_upper - grade_lower) / 3.92, 0), 2) AS exponent
    FROM (SELECT *, unnest(range(100))::INT AS point FROM by_skill)
)
SELECT season, batter, metric, point, x,
    exp(exponent - max(exponent) OVER (PARTITION BY season, batter, metric)) AS y
FROM points
"""

GRADE_DENSITY_CURVES = f"""
FROM ({FULL_DENSITY_CURVES}) WHERE metric != 'prep'
UNION ALL
(WITH {_COMPLETE_CTES} SELECT season, batter, metric, 0, grade, 1 FROM by_skill WHERE metric = 'prep')
"""

SCOUTING_LABELS = f"""
SELECT season, batter, metric, grade,
    CASE WHEN grade < 25 THEN 20 WHEN grade < 35 THEN 30 WHEN grade < 45 THEN 40
        WHEN grade < 55 THEN 50 WHEN grade < 65 THEN 60 WHEN grade < 75 THEN 70 ELSE 80
    END AS anchor,
    ['Poor', 'Well Below Average', 'Below Average', 'Average', 'Above Average',
        'Well Above Average', 'Elite'][anchor // 10 - 1] AS grade_label
FROM ({_unpivot_grades_sql("saved_grades")}) WHERE grade IS NOT NULL
"""

GRADES_CSV_ROUND_TRIP = "SELECT * FROM saved_grades"

GRADE_TARGET_CORRELATION = f"""
WITH {WITH_TARGETS_CTE}
SELECT season, metric, count(grade) AS n_batters,
    nullif(corr(wrc_plus, grade), 'NaN') AS correlation,
    nullif(regr_slope(wrc_plus, grade), 'NaN') AS slope
FROM ({_unpivot_grades_sql("with_targets")}) GROUP BY season, metric
"""

YEAR_TO_YEAR_STABILITY = f"""
WITH grades AS ({_unpivot_grades_sql("saved_grades")})
SELECT a.season, metric, count(a.grade + b.grade) AS n_batters,
    nullif(corr(a.grade, b.grade), 'NaN') AS correlation,
    avg(abs(a.grade - b.grade)) AS mean_abs_change
FROM grades a JOIN grades b USING (batter, metric)
WHERE b.season = a.season + 1 GROUP BY a.season, metric
"""
