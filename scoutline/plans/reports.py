"""Build leaderboard and player comparison tables from saved grades."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoutline.functions import scale
from scoutline.functions.statistics import clamp, row_mean
from scoutline.operators.lookup import join_lookup
from scoutline.operators.neighbours import find_nearest_neighbours
from scoutline.operators.ranking import top_n_per_group, with_rank
from scoutline.operators.reshape import to_long
from scoutline.settings import SKILLS
from scoutline.sources.schemas import quoted
from scoutline.sources.scratch import materialize

GRADE_SUFFIX = "_bayes_grade"
SKILL_GRADES = {skill: skill + GRADE_SUFFIX for skill in SKILLS}
ALL_GRADES = {**SKILL_GRADES, "speed": "speed_grade"}

# Maps each leaderboard column to its source grade column.
_LEADERBOARD_COLUMNS = {
    **{
        name.lower().replace(" ", "_"): SKILL_GRADES[skill]
        for skill, name in SKILLS.items()
    },
    "overall_grade": "ovr_grade",
}
_IDENTITY_COLUMNS = ("season", "batter", "player_name")

CURVE_POINTS = 100


def _grade_interval_columns(skill: str) -> dict[str, str]:
    return {
        "grade": SKILL_GRADES[skill],
        "grade_lower": f"{skill}_ci_lower_grade",
        "grade_upper": f"{skill}_ci_upper_grade",
    }


def filter_fully_graded(grades: DataFrame) -> DataFrame:
    """Keep batters with a grade and interval for every skill, as required for reports."""
    return grades.dropna(
        subset=[name for s in SKILLS for name in _grade_interval_columns(s).values()]
    )


def _build_leaderboard(grades: DataFrame) -> DataFrame:
    alias_exprs = (
        f"{source} AS {name}" for name, source in _LEADERBOARD_COLUMNS.items()
    )
    leaderboard = filter_fully_graded(grades).selectExpr(
        *_IDENTITY_COLUMNS, *alias_exprs
    )
    return leaderboard.withColumn("average", row_mean(list(_LEADERBOARD_COLUMNS)))


def _round_for_display(leaderboard: DataFrame) -> DataFrame:
    return leaderboard.withColumns(
        {n: scale.for_display(F.col(n)) for n in (*_LEADERBOARD_COLUMNS, "average")}
    )


def rank_by_average(grades: DataFrame) -> DataFrame:
    """Rank batters per season by the mean of their four skill grades and overall grade, if any."""
    ranked = with_rank(
        _build_leaderboard(grades), [F.desc("average"), "batter"], ["season"]
    )
    return _round_for_display(ranked).select(
        "season", "place", *_IDENTITY_COLUMNS[1:], *_LEADERBOARD_COLUMNS, "average"
    )


def with_display_headers(leaderboard: DataFrame) -> DataFrame:
    """Select the player name followed by the grade columns, with human-readable headers."""
    display_cols = [
        name
        for name in leaderboard.columns
        if name in (*_LEADERBOARD_COLUMNS, "average")
    ]
    alias_exprs = (
        F.col(name).alias(name.replace("_", " ").title()) for name in display_cols
    )
    return leaderboard.select(F.col("player_name").alias("Name"), *alias_exprs)


def paginate(
    grades: DataFrame,
    condition: Column | str,
    order_by: Sequence[Column | str],
    page_size: int = 20,
) -> DataFrame:
    """Filter and sort each season's leaderboard by display values, adding ``page`` and ``line``."""
    if page_size < 1:
        raise ValueError("A page needs at least one line")
    filtered = _round_for_display(_build_leaderboard(grades)).where(condition)
    return with_rank(filtered, [*order_by, "batter"], ["season"]).selectExpr(
        "season",
        f"(place - 1) DIV {page_size:d} + 1 AS page",
        f"int((place - 1) % {page_size:d} + 1) AS line",
        "* EXCEPT (season, place)",
    )


@dataclass(frozen=True)
class PageRequest:
    """A request for one page of a season's leaderboard. Prefix a sort key with ``-`` for DESC."""

    season: int
    condition: str = "true"
    sort_keys: Sequence[str] = ()
    page: int = 1
    page_size: int = 20

    def __post_init__(self) -> None:
        if self.page < 1 or self.page_size < 1:
            raise ValueError("Pages count from 1, and each needs at least one line")


def get_leaderboard_page(grades: DataFrame, request: PageRequest) -> DataFrame:
    """Return one page with row numbers (``line``) and the count across all pages (``n_matches``).

    Filtering and sorting use display values, nulls sort last, and ties keep leaderboard order.
    This avoids ranking the full leaderboard: each task emits at most offset + limit rows.
    """
    leaderboard = _build_leaderboard(grades.where(F.col("season") == request.season))
    matches = _round_for_display(
        leaderboard.withColumn("exact", F.col("average"))
    ).where(request.condition)
    order_by = [
        *(
            F.desc(key[1:]) if key[0] == "-" else F.asc_nulls_last(key)
            for key in request.sort_keys
        ),
        F.desc("exact"),
        F.asc("batter"),
    ]
    offset = (request.page - 1) * request.page_size
    page = matches.orderBy(*order_by).offset(offset).limit(request.page_size)
    return page.select(
        F.row_number()
        .over(Window.partitionBy("season").orderBy(*order_by))
        .alias("line"),
        matches.agg(F.count("*")).scalar().alias("n_matches"),
        *(*_IDENTITY_COLUMNS[1:], *_LEADERBOARD_COLUMNS, "average"),
    )


def rank_by_all_skills(grades: DataFrame) -> DataFrame:
    """Rank batters per season across all skills, returning one row per batter and skill.

    Any column whose name contains ``GRADE_SUFFIX`` is treated as a skill, so new skills are
    automatically included in ``mean_grade``, ``average`` and ``place``.
    """
    grade_cols = [name for name in grades.columns if GRADE_SUFFIX in name]
    quoted_cols = [quoted(name) for name in grade_cols]
    skills = F.lit([name.replace(GRADE_SUFFIX, "") for name in grade_cols])
    batters = filter_fully_graded(grades).select(
        "season",
        "batter",
        F.map_from_arrays(skills, F.array(*quoted_cols)).alias("grades"),
        row_mean(quoted_cols).alias("mean_grade"),
        row_mean([*quoted_cols, "ovr_grade"]).alias("average"),
    )
    ranked = with_rank(batters, [F.desc("average"), "batter"], ["season"])
    display_exprs = (
        scale.for_display(F.col(name)).alias(name)
        for name in ("grade", "mean_grade", "average")
    )
    by_skill = ranked.select("*", F.explode("grades").alias("skill", "grade"))
    return by_skill.select("season", "batter", "skill", *display_exprs, "place")


def find_similar_batters(grades: DataFrame, n_neighbours: int = 5) -> DataFrame:
    """Find each batter's nearest neighbours in the same season, using the four skill grades."""
    batters = filter_fully_graded(grades)
    neighbours = find_nearest_neighbours(
        batters, "batter", list(SKILL_GRADES.values()), ["season"], n_neighbours
    )
    names = batters.selectExpr(
        "season", "batter AS neighbour", "player_name AS similar_name"
    )
    return join_lookup(
        materialize(neighbours, "neighbours"), names, ["season", "neighbour"]
    ).selectExpr(
        "season",
        "batter",
        "place",
        "neighbour AS similar_batter",
        "similar_name",
        "distance",
    )


def get_skill_leaders(grades: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` batters per season and skill."""
    columns_by_skill = {
        skill: {"grade": source} for skill, source in SKILL_GRADES.items()
    }
    by_skill = to_long(
        filter_fully_graded(grades), _IDENTITY_COLUMNS, "metric", columns_by_skill
    )
    leaders = top_n_per_group(
        by_skill, [F.desc("grade"), "batter"], ["season", "metric"], top_n
    )
    return leaders.select("season", "metric", "place", "batter", "player_name", "grade")


def build_player_directory(grades: DataFrame) -> DataFrame:
    """Rank each season's players alphabetically and count the players sharing each name."""
    players = filter_fully_graded(grades).select(*_IDENTITY_COLUMNS)
    named_players = players.where("player_name IS NOT NULL")
    name_counts = named_players.groupBy("season", "player_name").agg(
        F.count("*").alias("n_same_name")
    )
    ranked = with_rank(players, [F.asc_nulls_last("player_name"), "batter"], ["season"])
    joined = join_lookup(ranked, name_counts, ["season", "player_name"])
    return joined.select("season", "place", "batter", "player_name", "n_same_name")


def build_player_cards(
    grades: DataFrame, id_cols: Sequence[str] = _IDENTITY_COLUMNS
) -> DataFrame:
    """Return one row per fully graded batter and skill, with grade, interval and mean grade."""
    mean_grade = scale.for_display(row_mean(list(SKILL_GRADES.values())))
    batters = filter_fully_graded(grades).withColumn("mean_grade", mean_grade)
    columns_by_skill = {
        name: _grade_interval_columns(skill) for skill, name in SKILLS.items()
    }
    cards = to_long(batters, [*id_cols, "mean_grade"], "skill", columns_by_skill)
    grade = scale.for_display(F.col("grade")).alias("grade")
    return cards.select(
        *id_cols, "skill", grade, "grade_lower", "grade_upper", "mean_grade"
    )


def select_players(
    grades: DataFrame, names: Sequence[str] = (), batter_ids: Sequence[int] = ()
) -> DataFrame:
    """Filter to players matching any of the given names or IDs."""
    return grades.where(
        F.col("player_name").isin(*names) | F.col("batter").isin(*batter_ids)
    )


def resolve_comparison_requests(requests: DataFrame, grades: DataFrame) -> DataFrame:
    """Build cards for each request by season and name, matching all players who share a name.

    Spark's adaptive skew join splits requests for popular players across tasks.
    """
    requested_players = requests.select(
        "pick_id",
        "season",
        F.explode(F.array_distinct("player_names")).alias("player_name"),
    )
    matched = requested_players.join(grades, ["season", "player_name"])
    cards = build_player_cards(matched, ("pick_id", "batter", "player_name"))
    return cards.selectExpr(
        "pick_id", "batter", "skill", "* EXCEPT (pick_id, batter, skill)"
    )


def build_density_curves(
    grades: DataFrame, as_points: Sequence[str] = ("prep",)
) -> DataFrame:
    """Evaluate each skill's normal density on the 20-80 scale, normalized to a peak of 1.

    The peak is the grid point nearest the grade, so no second pass is needed. Normalizing in log
    space keeps the curve defined even where the density would underflow to 0. Skills in
    ``as_points`` are returned as a single point at their grade instead.
    """
    last_index = CURVE_POINTS - 1
    span = float(scale.HIGHEST - scale.LOWEST)
    grade = F.col("grade")
    is_point = F.col("metric").isin(*as_points)

    def index_to_grade(index: Column) -> Column:
        return scale.LOWEST + span * index / last_index

    def log_density(index: Column) -> Column:
        z = F.try_divide(index_to_grade(index) - grade, F.col("sd"))
        return -0.5 * z * z

    peak_position = clamp((grade - scale.LOWEST) * last_index / span, 0, last_index)
    columns_by_skill = {skill: _grade_interval_columns(skill) for skill in SKILLS}
    curves = (
        to_long(
            filter_fully_graded(grades),
            ["season", "batter"],
            "metric",
            columns_by_skill,
        )
        .withColumn("sd", scale.interval_sd(F.col("grade_lower"), F.col("grade_upper")))
        .withColumn(
            "peak",
            F.greatest(
                log_density(F.floor(peak_position)), log_density(F.ceil(peak_position))
            ),
        )
        .withColumn(
            "point",
            F.explode(F.sequence(F.lit(0), F.when(is_point, 0).otherwise(last_index))),
        )
    )
    index = F.col("point")
    x = F.when(is_point, grade).otherwise(index_to_grade(index))
    y = F.when(is_point, 1.0).otherwise(F.exp(log_density(index) - F.col("peak")))
    return curves.select(
        "season", "batter", "metric", "point", x.alias("x"), y.alias("y")
    )


def label_grades(grades: DataFrame) -> DataFrame:
    """Return one row per non-null grade, with its nearest scale anchor and scouting label."""
    columns_by_metric = {
        metric: {"grade": source} for metric, source in ALL_GRADES.items()
    }
    return (
        to_long(grades, ["season", "batter"], "metric", columns_by_metric)
        .where("grade IS NOT NULL")
        .withColumn("anchor", scale.nearest_anchor(F.col("grade")))
        .withColumn("grade_label", scale.anchor_label(F.col("anchor")))
    )
