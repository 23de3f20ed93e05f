"""Path conventions for job outputs under their base directories."""

from __future__ import annotations

import re

_VALID_NAME_PATTERN = re.compile(r"\w[\w .+-]*")


def _validate_name(name: str) -> str:
    if not _VALID_NAME_PATTERN.fullmatch(name) or name.startswith("_"):
        raise ValueError(f"{name!r} cannot be part of a folder name")
    return name


def season_suffix(season: int) -> str:
    """Return the default output suffix for a season's grading run."""
    return f"{season}Grades"


def grades_path(results_dir: str, suffix: str) -> str:
    """Return the path to a run's grades."""
    return f"{results_dir}/grades_{_validate_name(suffix)}"


def scored_pitches_path(results_dir: str, suffix: str) -> str:
    """Return the path to a run's scored pitches."""
    return f"{results_dir}/pitches_{_validate_name(suffix)}"


def draws_path(results_dir: str, suffix: str) -> str:
    """Return the path to the skill samples drawn from a run's grades."""
    return f"{results_dir}/draws_{_validate_name(suffix)}"


def leaderboard_path(results_dir: str, season: int) -> str:
    """Return the path to a season's leaderboard."""
    return f"{results_dir}/leaderboard_{season}"


def model_path(models_dir: str, name: str) -> str:
    """Return the path to a pitch model."""
    return f"{models_dir}/{_validate_name(name)}"


def overall_model_path(models_dir: str, target: str) -> str:
    """Return the path to the overall model that predicts ``target``."""
    return f"{models_dir}/overall_{_validate_name(target)}"


def class_values_path(base_dir: str) -> str:
    """Return the path to the run values of the batted-ball classes."""
    return f"{base_dir}/class_run_values"
