"""DuckDB SQL queries for the inputs to the overall model."""

from scoutline.queries.common_sql import SKILLS, WITH_TARGETS_CTE

GRADES_WITH_TARGETS = f"""
WITH {WITH_TARGETS_CTE}
SELECT season, batter, player_name, idfg, speed_grade, dec_bayes, pow_bayes, prep_bayes, con_bayes,
    pa, wrc_plus
FROM with_targets
"""


def _has_valid_bounds_sql(skill: str) -> str:
    max_deviation = f"4 * greatest(({skill}_ci_upper - {skill}_ci_lower) / 3.92, 0.001)"
    return f"""greatest({skill}_ci_lower, {skill}_bayes - {max_deviation})
        < least({skill}_ci_upper, {skill}_bayes + {max_deviation})"""


_IS_COMPLETE = " AND ".join(
    f"{skill}_{suffix} IS NOT NULL"
    for skill in SKILLS
    for suffix in ("bayes", "ci_lower", "ci_upper")
)

DRAW_QUALITY_GATE = f"""
SELECT season, count(*) AS n_batters, count(*) FILTER (is_complete) AS n_complete,
    count(*) FILTER (is_complete AND NOT has_room) AS n_unusable,
    n_unusable / nullif(n_complete, 0) AS unusable_share,
    5 * n_unusable < n_complete AS passed
FROM (
    SELECT season, {_IS_COMPLETE} AS is_complete, {" AND ".join(map(_has_valid_bounds_sql, SKILLS))} AS has_room
    FROM saved_grades
) GROUP BY season
"""

_MOMENT_AGGREGATES = ", ".join(
    f"avg({s}_draw) AS {s}_mean, stddev_samp({s}_draw) AS {s}_sd" for s in SKILLS
)

DRAW_SUMMARY_WEIGHTS = f"""
WITH summary AS (
    SELECT batter, count(*) AS n_draws, {_MOMENT_AGGREGATES},
        max(speed_grade) AS speed_grade, max(wrc_plus) AS wrc_plus,
        1 / (list_avg([dec_sd, pow_sd, prep_sd, con_sd]) + 1e-6) AS certainty
    FROM saved_draws GROUP BY batter
)
SELECT * EXCLUDE (certainty), certainty / sum(certainty) OVER () AS weight FROM summary
"""
