"""The command line: one subcommand for each job."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scoutline import settings
from scoutline.jobs import exports, grading, overall, training
from scoutline.jobs.end_to_end import train_and_forecast
from scoutline.jobs.ingest import append_folder, ingest_folder, merge_into_store
from scoutline.models.pitch_models import PitchModels, load_pitch_models
from scoutline.models.specs import PITCH_MODELS, ModelSpec
from scoutline.models.tuning import FULL_SEARCH, QUICK_SEARCH, Search
from scoutline.plans import reports
from scoutline.plans.prepare import select_and_label
from scoutline.plans.run_values import compute_class_run_values
from scoutline.plans.scoring import SWING_VALUES
from scoutline.session import build_session
from scoutline.settings import TRAINING_PERIOD, Period
from scoutline.sources import files, versions
from scoutline.sources.downloads import stream_downloads
from scoutline.sources.inputs import read_input, read_pitches
from scoutline.sources.pitch_store import PitchStore
from scoutline.streaming.feed import load_downloads
from scoutline.streaming.runs import StreamRun

_PATHS = {
    "downloads": "folder of pitch CSV downloads",
    "store": "pitch store",
    "pitches": "pitch store or Parquet table of pitches",
    "revisions": "table of corrections to pitches",
    "models": "folder of trained models, or for grading also a Parquet table of model cells",
    "results": "folder for the CSV outputs",
    "sprint-times": "table of running times",
    "players": "player registry",
    "splits": "table of second-half results",
    "grades": "saved grades",
    "draws": "cached skill samples",
}


def _build_search(args: Namespace) -> Search:
    search = QUICK_SEARCH if args.quick else FULL_SEARCH
    return search if args.trials is None else replace(search, trials=args.trials)


def _build_grading_run(args: Namespace) -> grading.GradingRun:
    return grading.GradingRun(
        args.suffix,
        Period(args.start, args.end),
        args.sprint_year,
        args.qualifier,
        args.game_types,
        swing_value=args.swing_value,
        invert_speed=args.invert_speed,
    )


def _build_overall_fit(args: Namespace) -> overall.OverallFit:
    return overall.OverallFit(args.year, args.target, qualifier=args.qualifier)


def _load_pitches_and_models(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, PitchModels]:
    pitches = read_pitches(spark, args.pitches)
    class_values = compute_class_run_values(select_and_label(pitches, TRAINING_PERIOD))
    return pitches, load_pitch_models(spark, args.models, class_values)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Replace the pitch store by the records of a folder of CSV downloads."""
    ingest_folder(spark, args.downloads, args.store)


def append(spark: SparkSession, args: Namespace) -> None:
    """Add the downloads that the pitch store has not seen yet."""
    append_folder(spark, args.downloads, args.store)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Load downloads as they arrive in a folder, without reading earlier ones again."""
    downloads = stream_downloads(spark, args.downloads)
    store = PitchStore(spark, args.store)
    load_downloads(
        downloads, store, StreamRun(args.checkpoint, args.interval)
    ).awaitTermination()


def revise(spark: SparkSession, args: Namespace) -> None:
    """Merge corrections into the pitch store."""
    stamp = ("pitch_id", "revision_id", "revised_at", "is_void")
    revisions = read_input(spark, args.revisions, "pitch_revisions", required=stamp)
    merge_into_store(revisions, PitchStore(spark, args.store))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Gather the pitch store's small files, and list the folders that it no longer uses."""
    PitchStore(spark, args.store).compact()
    print("\n".join(versions.list_superseded_folders(spark, args.store)))


def train(spark: SparkSession, args: Namespace) -> None:
    """Tune, calibrate and save the pitch models."""
    specs = PITCH_MODELS
    if args.specs:
        specs = [
            ModelSpec(**spec) for spec in json.loads(files.read_text(spark, args.specs))
        ]
    pitches = read_pitches(spark, args.pitches)
    period = Period(args.start, args.end)
    saved = training.train_models(
        pitches,
        args.models,
        period,
        args.game_types,
        specs,
        _build_search(args),
        args.retrain,
    )
    training.training_report(spark, saved).show(len(saved), truncate=False)


def grade(spark: SparkSession, args: Namespace) -> None:
    """Write the scored pitches and the grades of a period."""
    overall_model = None
    if args.overall_model:
        folder = args.overall_models or args.models
        overall_model = overall.load_overall_model(spark, folder, args.overall_model)
    grading.grade_period(
        *_load_pitches_and_models(spark, args),
        read_input(spark, args.sprint_times, "sprint_times", args.sprint_year),
        read_input(spark, args.players, "players"),
        args.results,
        _build_grading_run(args),
        overall_model,
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Grade every season whose grades are missing or out of date, each against its own league."""
    sprint_times = read_input(
        spark, args.sprint_times, "sprint_times", required=["season"]
    )
    inputs = (*_load_pitches_and_models(spark, args), sprint_times)
    grading.backfill_seasons(*inputs, args.results, args.qualifier, args.regrade)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Add new downloads to the store, merge corrections and regrade the seasons that changed."""
    args.pitches = args.store
    for step in (append, revise, backfill):
        step(spark, args)


def fit_overall(spark: SparkSession, args: Namespace) -> None:
    """Fit and save the overall model on a season's grades and second-half results."""
    overall.fit_from_files(
        spark, args.grades, args.splits, args.models, _build_overall_fit(args)
    )


def draw(spark: SparkSession, args: Namespace) -> None:
    """Cache samples of the skills of a season's batters, together with their target."""
    fit = overall.OverallFit(
        args.year, args.target, qualifier=args.qualifier, draws=args.samples
    )
    grades = overall.open_grades(spark, args.grades, fit)
    overall.cache_draws(
        grades, overall.open_splits(spark, args.splits, fit), args.draws, fit
    )


def fit_from_draws(spark: SparkSession, args: Namespace) -> None:
    """Fit and save the overall model on cached skill samples."""
    target = {args.target: "double"}
    draws = read_input(spark, args.draws, "saved_draws", extra=target, required=target)
    overall.fit_from_draws(draws, args.models, _build_overall_fit(args))


def run_all(spark: SparkSession, args: Namespace) -> None:
    """Train, grade, fit the overall model and forecast, skipping the stages that are done."""
    train_and_forecast(
        read_pitches(spark, args.pitches),
        read_input(spark, args.sprint_times, "sprint_times", required=["season"]),
        read_input(spark, args.players, "players"),
        overall.open_splits(spark, args.splits, _build_overall_fit(args)),
        args.models,
        args.results,
        _build_grading_run(args),
        _build_overall_fit(args),
        search=_build_search(args),
    )


def leaderboard(spark: SparkSession, args: Namespace) -> None:
    """Write the leaderboard of saved grades, and print the top of the latest season's."""
    grades = read_input(spark, args.grades, "saved_grades", required=["season"])
    board = exports.export_leaderboards(grades, args.results)
    ordered = board.orderBy(board.season.desc(), "place")
    reports.with_display_headers(ordered).show(truncate=False)


def compare(spark: SparkSession, args: Namespace) -> None:
    """Print the grades and intervals of the named players."""
    grades = read_input(spark, args.grades, "saved_grades")
    cards = reports.build_player_cards(reports.select_players(grades, args.names))
    cards.orderBy("player_name", "batter", "season", "skill").show(
        cards.count(), truncate=False
    )


def page(spark: SparkSession, args: Namespace) -> None:
    """Print one page of a season's leaderboard, filtered and sorted as asked."""
    grades = read_input(spark, args.grades, "saved_grades", args.season)
    request = reports.PageRequest(
        args.season, args.where, args.sort, args.page, args.page_size
    )
    reports.get_leaderboard_page(grades, request).show(args.page_size, truncate=False)


def _add_period_options(parser: ArgumentParser, default: Period | None = None) -> None:
    for end, meaning in (("start", "first day"), ("end", "last day")):
        given = {"default": getattr(default, end)} if default else {"required": True}
        parser.add_argument(f"--{end}", type=date.fromisoformat, help=meaning, **given)
    parser.add_argument(
        "--game-types", nargs="+", default=settings.GAME_TYPES, help="games to use"
    )


def _qualifier_option(parser: ArgumentParser) -> None:
    meaning = "pitches that make a batter part of the yardstick"
    parser.add_argument(
        "--qualifier", type=int, default=settings.MIN_QUALIFYING_PITCHES, help=meaning
    )


def _quick_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--quick", action="store_true", help="try two settings, and stop sooner"
    )


def _trials_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--trials", type=int, help="settings to try for each pitch model"
    )


def _grading_options(parser: ArgumentParser) -> None:
    _add_period_options(parser)
    parser.add_argument("--suffix", required=True, help="names the run's outputs")
    parser.add_argument(
        "--sprint-year", type=int, required=True, help="season of the run"
    )
    parser.add_argument(
        "--swing-value",
        choices=SWING_VALUES,
        default="expected",
        help="how to value a swing",
    )
    parser.add_argument(
        "--invert-speed", action="store_true", help="grade faster runners higher"
    )


def _overall_options(parser: ArgumentParser) -> None:
    _qualifier_option(parser)
    parser.add_argument(
        "--year", type=int, default=settings.OVERALL_SEASON, help="season to fit"
    )
    parser.add_argument(
        "--target", default=settings.OVERALL_TARGET, help="column to forecast"
    )


def build_parser() -> ArgumentParser:
    """The parser of all subcommands. Each leaves its function in ``run``."""
    parser = ArgumentParser(
        prog="scoutline", description="Scouting grades from pitch data."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, paths: str, *options: Callable) -> ArgumentParser:
        sub = commands.add_parser(
            run.__name__.replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        sub.set_defaults(run=run)
        for name in paths.split():
            sub.add_argument(f"--{name}", required=True, help=_PATHS[name])
        for add in options:
            add(sub)
        return sub

    command(ingest, "downloads store")
    command(append, "downloads store")
    sub = command(watch, "downloads store")
    sub.add_argument(
        "--checkpoint", required=True, help="shared folder for the stream's progress"
    )
    sub.add_argument(
        "--interval", help="such as '5 minutes'; without it, stop when caught up"
    )
    command(revise, "revisions store")
    command(compact, "store")

    sub = command(train, "pitches models", _quick_option, _trials_option)
    _add_period_options(sub, TRAINING_PERIOD)
    sub.add_argument(
        "--specs", help="JSON list of model specs to train instead of the five"
    )
    sub.add_argument(
        "--retrain", action="store_true", help="also train models that are saved"
    )

    grading_paths = "pitches models sprint-times players results"
    sub = command(grade, grading_paths, _grading_options, _qualifier_option)
    sub.add_argument(
        "--overall-model", metavar="TARGET", help="forecast with this overall model"
    )
    sub.add_argument(
        "--overall-models", help="its folder, if not that of the pitch models"
    )
    sub = command(backfill, "pitches models sprint-times results", _qualifier_option)
    sub.add_argument(
        "--regrade", type=int, nargs="+", default=(), help="seasons to grade again"
    )
    refresh_paths = "downloads revisions store models sprint-times results"
    command(refresh, refresh_paths, _qualifier_option).set_defaults(regrade=())

    sub = command(draw, "grades splits draws", _overall_options)
    sub.add_argument(
        "--samples", type=int, default=settings.NUM_DRAWS, help="draws per batter"
    )
    command(fit_overall, "grades splits models", _overall_options)
    command(fit_from_draws, "draws models", _overall_options)
    searching = (_quick_option, _trials_option)
    command(
        run_all,
        f"{grading_paths} splits",
        _grading_options,
        _overall_options,
        *searching,
    )
    command(leaderboard, "grades results")
    sub = command(page, "grades")
    sub.add_argument("--season", type=int, required=True, help="season of the board")
    sub.add_argument("--where", default="true", help="filter, such as 'power >= 45'")
    sub.add_argument(
        "--sort",
        type=lambda keys: keys.split(","),
        default=(),
        help="as in --sort=-power,contact",
    )
    sub.add_argument("--page", type=int, default=1, help="page to print")
    sub.add_argument("--page-size", type=int, default=20, help="lines on a page")
    command(compare, "grades").add_argument("names", nargs="+", help="display names")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. Missing or unusable inputs end it with a message instead of a trace."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("scoutline").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (FileNotFoundError, overall.UnusableGradesError) as problem:
        raise SystemExit(f"scoutline: {problem}") from problem
