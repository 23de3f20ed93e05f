"""Versioned outputs with atomic commits. Old versions are never deleted.

Each write goes to a new ``version=N`` folder and is committed by adding a marker file. Readers use
the latest committed version, so a failed write leaves the previous version current, and jobs
still reading the previous version are unaffected. Each output supports only one writer at a
time.

A hint file stores a recent version number, so the latest can be found without a full listing.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, is_dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from scoutline.sources import files

_COMMIT_MARKER_FILE = "_PUBLISHED.json"
_VERSION_HINT_FILE = "_RECENT"
_VERSION_DIGITS = 9


@dataclass(frozen=True)
class Version:
    """A committed version's folder and the metadata recorded by its writer."""

    folder: str
    about: dict[str, Any]


def _to_json(value: Any) -> str:
    return json.dumps(
        value, default=lambda obj: asdict(obj) if is_dataclass(obj) else str(obj)
    )


def _list_version_folders(spark: SparkSession, path: str) -> list[str]:
    return files.matching_names(spark, f"{path}/version={'[0-9]' * _VERSION_DIGITS}")


def _version_path(path: str, number: int) -> str:
    return f"{path}/version={number:0{_VERSION_DIGITS}d}"


def _get_max_version_number(spark: SparkSession, path: str) -> int:
    """Return the highest version number, including uncommitted writes, or 0 if there is none."""
    try:
        number = int(files.read_text(spark, f"{path}/{_VERSION_HINT_FILE}"))
    except (Py4JJavaError, ValueError):
        # The hint file does not exist yet or is only partially written.
        number = max(
            (
                int(name[-_VERSION_DIGITS:])
                for name in _list_version_folders(spark, path)
            ),
            default=0,
        )
    while files.exists(spark, _version_path(path, number + 1)):
        number += 1
    return number


def get_latest(spark: SparkSession, path: str) -> Version | None:
    """Return the latest committed version, or None if there is none."""
    for number in range(_get_max_version_number(spark, path), 0, -1):
        marker_path = f"{_version_path(path, number)}/{_COMMIT_MARKER_FILE}"
        if files.exists(spark, marker_path):
            return Version(
                _version_path(path, number),
                json.loads(files.read_text(spark, marker_path)),
            )
    return None


def require_latest(spark: SparkSession, path: str, output_name: str) -> Version:
    """Return the latest committed version, or raise FileNotFoundError naming ``output_name``."""
    version = get_latest(spark, path)
    if version is None:
        raise FileNotFoundError(f"No {output_name} found at {path}")
    return version


def is_done(spark: SparkSession, path: str, run_config: Any) -> bool:
    """Return whether the latest version was built with ``run_config``, so a rerun can be skipped."""
    version = get_latest(spark, path)
    return version is not None and version.about.get("recipe") == json.loads(
        _to_json(run_config)
    )


def publish(
    spark: SparkSession, path: str, write_fn: Callable[[str], Mapping[str, Any]]
) -> Version:
    """Call ``write_fn`` on a new version folder, then commit it with the returned metadata."""
    number = _get_max_version_number(spark, path) + 1
    folder = _version_path(path, number)
    metadata_json = _to_json(write_fn(folder))
    if files.exists(spark, _version_path(path, number + 1)):
        raise RuntimeError(
            f"Another job has started to write {path}; this write is abandoned"
        )
    files.create_text(spark, f"{folder}/{_COMMIT_MARKER_FILE}", metadata_json)
    files.overwrite_text(spark, f"{path}/{_VERSION_HINT_FILE}", str(number))
    return Version(folder, json.loads(metadata_json))


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List older folders not referenced by the latest version, for a retention job to delete."""
    latest_version = get_latest(spark, path)
    if latest_version is None:
        return []
    referenced = {
        folder.split("/")[0] for folder in latest_version.about.get("folders", ())
    }
    unreferenced = (
        f"{path}/{name}"
        for name in _list_version_folders(spark, path)
        if name not in referenced
    )
    return [folder for folder in unreferenced if folder < latest_version.folder]
