"""Aggregate scored pitches into per-batter metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoutline.functions.statistics import sd_from_sums, z_score
from scoutline.operators.cohorts import with_z_scores
from scoutline.operators.lookup import join_lookup
from scoutline.operators.percentiles import exact_percentiles
from scoutline.plans.prepare import PREPARED_COLUMNS
from scoutline.plans.run_values import mask_rare_classes
from scoutline.plans.scoring import BAT_SPEED_SD, DECISION_COLUMNS, projected_bat_speed
from scoutline.settings import MIN_POWER_SCORES, MIN_QUALIFYING_PITCHES
from scoutline.sources.scratch import materialize

METRICS = (
    "dec_score",
    "bat_speed",
    "bat_speed_p95",
    "std_bat_speed",
    "con_score",
    "xrv",
    "ev95",
    "pow_score",
    "prep_score",
)

_BATTER_STAT_COLUMNS = (
    "ev90",
    "ev95",
    "max_ev",
    "bat_speed_p90",
    "bat_speed_p95",
    "max_bat_speed",
)
SCORED_COLUMNS = (
    *PREPARED_COLUMNS,
    *DECISION_COLUMNS,
    *("xev", "pow_score", "bat_speed", "xcon", "con_score"),
    *_BATTER_STAT_COLUMNS,
    *("std_bat_speed", "prep_score"),
)

_EXIT_VELOCITY_NAMES = {
    "launch_speed_p90": "ev90",
    "launch_speed_p95": "ev95",
    "launch_speed_max": "max_ev",
    "launch_speed_top_sd": "prep_score",
}
_BAT_SPEED_SOURCES = {
    "bat_speed": "pow_score",
    "bat_speed_p90": "pow_score_p90",
    "bat_speed_p95": "pow_score_p95",
    "max_bat_speed": "pow_score_max",
}


def filter_known_batters(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``batter``."""
    return df.where("batter IS NOT NULL")


def filter_tracked_contact(pitches: DataFrame) -> DataFrame:
    """Keep only pitches that can have a power score, avoiding lookups for the rest."""
    return pitches.where("batter IS NOT NULL AND launch_speed IS NOT NULL")


def decision_score_order() -> list[Column]:
    """Return the sort order for batter tables: decision score descending, then batter ID."""
    return [F.desc_nulls_last("dec_score"), F.asc("batter")]


def compute_upper_tail_stats(
    pitches: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
    spread_of: str | None = "pow_score",
) -> DataFrame:
    """Compute upper percentiles of exit velocity or power, and top-decile spread, per batter.

    The spread is the standard deviation of ``spread_of``. For exit velocity it is ``prep_score``:
    beating expectation by a consistent margin on the hardest contact indicates preparedness.
    """
    # Spark's fast prefix sort only uses the first key, so put the high-cardinality key first.
    keys = ["batter", *group_cols]
    tail_stats = exact_percentiles(
        filter_tracked_contact(pitches), keys, columns, (90, 95), spread_of
    )
    return tail_stats.withColumnsRenamed(_EXIT_VELOCITY_NAMES)


def _aggregate_batter_means(
    scored: DataFrame, scores: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    return scored.groupBy(*group_cols, "batter").agg(
        F.expr("count(*) AS n_pitches"),
        F.expr("count(pow_score) AS n_scores"),
        F.expr("sum(pow_score * pow_score) AS pow_squares"),
        *(F.expr(f"avg({name}) AS {name}") for name in ("pow_score", *scores)),
    )


def aggregate_skill_scores(
    scored: DataFrame, group_cols: Sequence[str] = (), extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each batter's four skill scores, ``ev95`` and ``extra_cols`` means (no bat speed)."""
    means = _aggregate_batter_means(
        filter_known_batters(scored),
        ("dec_score", "con_score", *extra_cols),
        group_cols,
    )
    return means.join(
        compute_upper_tail_stats(scored, ["launch_speed"], group_cols),
        [*group_cols, "batter"],
        "left",
    )


def materialize_scores(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Materialize the columns needed for batter aggregates so pitches are scored only once."""
    score_cols = ("launch_speed", "pow_score", "dec_score", "con_score", "xrv")
    return materialize(scored.select(*group_cols, "batter", *score_cols), "scores")


def summarize_batters(
    scored: DataFrame,
    group_cols: Sequence[str] = (),
    scores: Sequence[str] = ("dec_score", "con_score", "xrv"),
    tails: Sequence[str] = ("launch_speed", "pow_score"),
) -> DataFrame:
    """Compute per-batter metrics, materializing the aggregates for reuse.

    Pitches with a null batter count towards league statistics and are grouped into their own row.

    Bat speed is an increasing linear function of the power score, so its percentiles, top decile
    and standard deviation are derived from those of the power score. The league mean and standard
    deviation come from per-batter sums, avoiding another pass over the pitches.
    """
    means = _aggregate_batter_means(scored, scores, group_cols)
    batter_stats = materialize(
        means.join(
            compute_upper_tail_stats(scored, tails, group_cols),
            [*group_cols, "batter"],
            "left",
        ),
        "batters",
    )

    count = F.sum("n_scores")
    total = F.sum(F.expr("n_scores * pow_score"))
    league_stats = batter_stats.groupBy(*group_cols).agg(
        F.try_divide(total, count).alias("league_pow_mean"),
        F.nullifzero(sd_from_sums(count, total, F.sum("pow_squares"))).alias(
            "league_pow_sd"
        ),
    )
    bat_speed_exprs = {
        name: _bat_speed(source) for name, source in _BAT_SPEED_SOURCES.items()
    }
    bat_speed_exprs["std_bat_speed"] = BAT_SPEED_SD * F.expr(
        "pow_score_top_sd / league_pow_sd"
    )
    return join_lookup(batter_stats, league_stats, group_cols).withColumns(
        bat_speed_exprs
    )


def _bat_speed(power_col: str) -> Column:
    return projected_bat_speed(
        z_score(F.col(power_col), F.col("league_pow_mean"), F.col("league_pow_sd"))
    )


def compute_bat_speed_profiles(scored: DataFrame) -> DataFrame:
    """Summarize projected bat speed per batter: mean, upper tail and top-decile spread."""
    summary = summarize_batters(scored, scores=(), tails=["pow_score"])
    return filter_known_batters(summary).selectExpr(
        "batter",
        "if(bat_speed IS NULL, 0, n_scores) AS n_tracked",
        *_BAT_SPEED_SOURCES,
        "if(bat_speed IS NULL, 0, pow_score_top_n) AS n_top",
        "std_bat_speed",
    )


def build_scored_pitch_output(scored: DataFrame, summary: DataFrame) -> DataFrame:
    """Join batter stats to scored pitches; standard deviations are null outside the top decile."""
    helper_cols = (
        "league_pow_mean",
        "league_pow_sd",
        "launch_speed_top_from",
        "pow_score_top_from",
    )
    batter_stats = summary.select(
        "batter", *_BATTER_STAT_COLUMNS, "std_bat_speed", "prep_score", *helper_cols
    )
    pitch_exprs = {
        "bat_speed": _bat_speed("pow_score"),
        "std_bat_speed": F.expr(
            "if(pow_score >= pow_score_top_from, std_bat_speed, NULL)"
        ),
        "prep_score": F.expr(
            "if(launch_speed >= launch_speed_top_from, prep_score, NULL)"
        ),
    }
    joined = join_lookup(mask_rare_classes(scored), batter_stats, ["batter"])
    return joined.withColumns(pitch_exprs).selectExpr(*SCORED_COLUMNS)


def flag_hardest_contact(pitches: DataFrame) -> DataFrame:
    """Add each batter's ``ev90``, ``ev95`` and ``max_ev``, and a top-decile flag ``is_top``."""
    tail_stats = compute_upper_tail_stats(
        pitches, ["launch_speed"], spread_of=None
    ).drop("launch_speed_top_n")
    is_top = F.expr("coalesce(launch_speed >= launch_speed_top_from, false)")
    flagged = join_lookup(pitches, tail_stats, ["batter"]).withColumn("is_top", is_top)
    return flagged.drop("launch_speed_top_from")


def aggregate_exit_velocity(pitches: DataFrame) -> DataFrame:
    """Compute ``n_pitches`` and ``ev95`` per batter. No model is required."""
    pitches = filter_known_batters(pitches)
    counts = pitches.groupBy("batter").agg(F.count("*").alias("n_pitches"))
    percentiles = exact_percentiles(pitches, ["batter"], ["launch_speed"], [95])
    return counts.join(
        percentiles.selectExpr("batter", "launch_speed_p95 AS ev95"), "batter", "left"
    )


def compute_power_means(scored: DataFrame) -> DataFrame:
    """Compute power score count, mean and standard deviation for batters with enough scores."""
    return (
        filter_tracked_contact(scored)
        .groupBy("batter")
        .agg(
            F.count("pow_score").alias("n_scores"),
            F.avg("pow_score").alias("mean_pow"),
            F.stddev_samp("pow_score").alias("sd_pow"),
        )
        .where(F.col("n_scores") >= MIN_POWER_SCORES)
    )


def compute_power_statistics(scored: DataFrame) -> DataFrame:
    """Extend ``compute_power_means`` with p95 and the z-score of the mean across batters."""
    percentiles = exact_percentiles(
        filter_tracked_contact(scored), ["batter"], ["pow_score"], [95]
    )
    power_stats = compute_power_means(scored).join(
        percentiles.selectExpr("batter", "pow_score_p95 AS p95_pow"), "batter", "left"
    )
    return with_z_scores(materialize(power_stats, "power"), {"z": "mean_pow"})


def aggregate_decisions_by_count(scored: DataFrame) -> DataFrame:
    """Compute actual and expected swing rates and decision run values per batter and count."""
    return (
        filter_known_batters(scored)
        .groupBy("batter", "count_state")
        .agg(
            F.count("*").alias("n_pitches"),
            F.avg("decision").alias("swing_rate"),
            F.avg("p_swing").alias("expected_swing_rate"),
            F.avg("dec_score").alias("dec_score"),
            F.sum("dec_score").alias("dec_runs"),
        )
    )


def aggregate_season_to_date(
    scored: DataFrame, min_pitches: int = MIN_QUALIFYING_PITCHES
) -> DataFrame:
    """Compute season-to-date metrics per batter for each month in which they saw a pitch."""
    keys = ["batter", "season", "month"]
    dated = filter_known_batters(scored).where("season IS NOT NULL")
    dated = dated.withColumn("month", F.month("game_date"))

    agg_exprs = {
        "n_pitches": F.count("*"),
        **{f"{score}_sum": F.sum(score) for score in ("pow_score", "con_score")},
        **{f"{score}_n": F.count(score) for score in ("pow_score", "con_score")},
    }
    cumulative_window = Window.partitionBy("batter", "season").orderBy("month")
    running_totals = (
        dated.groupBy(*keys)
        .agg(*(agg_expr.alias(name) for name, agg_expr in agg_exprs.items()))
        .withColumns({name: F.sum(name).over(cumulative_window) for name in agg_exprs})
    )
    running_totals = materialize(running_totals, "month-ends")

    # Percentiles are not additive, so replicate value counts into the batter's later months.
    month_bitmasks = running_totals.groupBy("batter", "season").agg(
        F.expr("bit_or(1 << month) AS months")
    )
    speed_counts = (
        filter_tracked_contact(dated)
        .groupBy(*keys, "launch_speed")
        .agg(F.count("*").alias("seen"))
    )
    remaining_months = F.expr(
        "filter(sequence(month, 12), later -> bit_get(months, later) = 1)"
    )
    expanded = join_lookup(
        materialize(speed_counts, "speeds"), month_bitmasks, ["batter", "season"]
    )
    expanded = expanded.withColumn("month", F.explode(remaining_months))
    percentiles = exact_percentiles(
        expanded, keys, ["launch_speed"], [95], copies="seen"
    )
    return running_totals.join(percentiles, keys, "left").selectExpr(
        "batter",
        "last_day(make_date(season, month, 1)) AS month_end",
        "n_pitches",
        f"n_pitches >= {min_pitches:d} AS is_qualified",
        "try_divide(pow_score_sum, pow_score_n) AS pow_score",
        "try_divide(con_score_sum, con_score_n) AS con_score",
        "launch_speed_p95 AS ev95",
    )
