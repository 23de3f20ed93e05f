"""End-to-end tests for typical CLI workflows."""

import json

import pyarrow.parquet as pq
import pytest

from scoutline import cli
from scoutline.sources.csv_files import read_published_csv
from scoutline.sources.inputs import read_pitches
from tests.support import data_dir, make_revision, make_input_df, values


def run(command, *extra, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    cli.main([command, *flags, *extra])


def sample(table_name, scale="sf0.001"):
    return f"{data_dir(scale)}/{table_name}.parquet"


def list_published_outputs(root_dir):
    return sorted(
        path.parent.parent.name for path in root_dir.glob("*/*/*/_PUBLISHED.json")
    )


@pytest.fixture
def grading_options(tmp_path):
    return {
        "pitches": sample("pitches"),
        "sprint_times": sample("sprint_times"),
        "players": sample("players"),
        "results": tmp_path / "results",
        "suffix": "Latest",
        "start": "2024-12-31",
        "end": "2024-04-01",
        "sprint_year": 2024,
        "qualifier": 20,
    }


def test_ingest_revise_and_compact_store(spark, tmp_path, capsys):
    downloads_dir = tmp_path / "downloads"
    store_dir = tmp_path / "store"
    revisions_path = tmp_path / "fixes.parquet"
    downloads_dir.mkdir()
    (downloads_dir / "a.csv").write_text("pitch_id\n1\n2\n")
    run("ingest", downloads=downloads_dir, store=store_dir)
    pq.write_table(
        make_input_df(
            spark, "pitch_revisions", [make_revision(1, 2, 1, True)]
        ).toArrow(),
        revisions_path,
    )
    run("revise", revisions=revisions_path, store=store_dir)
    (downloads_dir / "b.csv").write_text("pitch_id\n3\n")
    run("append", downloads=downloads_dir, store=store_dir)
    (downloads_dir / "c.csv").write_text("pitch_id\n2\n4\n")
    run(
        "watch",
        downloads=downloads_dir,
        store=store_dir,
        checkpoint=tmp_path / "progress",
    )
    run("compact", store=store_dir)

    stored_df = read_pitches(spark, str(store_dir))
    assert values(stored_df, "pitch_id") == [1, 3, 4]
    unused_dirs = capsys.readouterr().out.split()
    assert unused_dirs and not any(
        directory in path
        for directory in unused_dirs
        for path in stored_df.inputFiles()
    )


def test_train_from_spec_file(tmp_path, capsys):
    spec = {
        "name": "height",
        "rows": "true",
        "features": ["pfx_z"],
        "target": "plate_z",
        "loss": "mae",
    }
    (tmp_path / "specs.json").write_text(json.dumps([spec]))
    options = {"models": tmp_path / "models", "specs": tmp_path / "specs.json"}
    run("train", "--quick", pitches=sample("pitches"), **options)
    assert (
        list_published_outputs(tmp_path) == ["height"]
        and "mae" in capsys.readouterr().out
    )


def test_grade_with_overall_model_and_generate_reports(
    spark, tmp_path, grading_options, capsys
):
    models_dir = tmp_path / "models"
    results_dir = tmp_path / "results"
    run("fit-from-draws", draws=sample("saved_draws", "sf0.01"), models=models_dir)
    overall_options = {"overall_model": "wrc_plus", "overall_models": models_dir}
    run("grade", models=sample("model_cells"), **overall_options, **grading_options)
    run("leaderboard", grades=results_dir / "grades_Latest", results=results_dir)

    leader = (
        read_published_csv(spark, f"{results_dir}/leaderboard_2024")
        .where("place = 1")
        .first()
    )
    assert leader.overall_grade is not None
    header, _, first_line = capsys.readouterr().out.splitlines()[1:4]
    assert "|Swing Decision|" in header and first_line.startswith(
        f"|{leader.player_name}"
    )
    run("compare", leader.player_name, grades=results_dir / "grades_Latest")
    assert capsys.readouterr().out.count(leader.player_name) == 4
    run(
        "page",
        grades=results_dir / "grades_Latest",
        season=2024,
        sort="-average",
        page_size=1,
    )
    assert leader.player_name in capsys.readouterr().out


def test_fit_from_csv_reports_missing_input(tmp_path):
    csv_paths = {"grades": tmp_path / "grades.csv", "splits": tmp_path / "splits.csv"}
    options = {
        **csv_paths,
        "models": tmp_path / "models",
        "year": 2023,
        "target": "ops",
    }
    grades = pq.read_table(sample("saved_grades")).to_pandas().query("season == 2023")
    grades.drop(columns="season").to_csv(csv_paths["grades"])
    with pytest.raises(SystemExit, match="No half_splits found"):
        run("fit-overall", **options)

    splits = pq.read_table(sample("half_splits")).rename_columns(
        ["PlayerId", "season", "PA", "ops"]
    )
    splits.to_pandas().to_csv(csv_paths["splits"])
    run("fit-overall", **options)
    assert list_published_outputs(tmp_path) == ["overall_ops"]

    draw_options = {"draws": tmp_path / "draws", "year": 2023, "target": "ops"}
    run("draw", **csv_paths, **draw_options)
    run("fit-from-draws", models=options["models"], **draw_options)
    markers = (tmp_path / "models").glob("overall_ops/*/_PUBLISHED.json")
    direct_rmse, cached_rmse = (
        json.loads(marker.read_text())["holdout_rmse"] for marker in markers
    )
    assert cached_rmse == pytest.approx(direct_rmse)
