"""The season-partitioned pitch table and the metadata needed for idempotent loads and revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.sources.downloads import extract_download_records, parse_records
from scoutline.sources.partitioned_table import (
    PartitionedTable,
    Snapshot,
    build_season_filter,
    partition_folder,
    get_distinct_seasons,
)
from scoutline.sources.revisions import (
    mark_revised,
    replace_revised,
    get_latest_revisions,
)
from scoutline.sources.schemas import TABLE_SCHEMAS
from scoutline.sources.scratch import job_scratch, materialize
from scoutline.sources.tables import with_season

_PITCH_SCHEMA = {
    **TABLE_SCHEMAS["pitches"],
    "other_columns": "map<string,string>",
    "season": "int",
    "file_name": "string",
    "revision_id": "bigint",
}
_STORE_SCHEMA = {
    **_PITCH_SCHEMA,
    **TABLE_SCHEMAS["pitch_revisions"],
    "record": "string",
    "kind": "string",
}


class PitchStore:
    """Storage for pitches, quarantined records, loaded file names and applied revisions.

    All four share one table, partitioned by ``kind``, so they are committed atomically: a file
    is listed as loaded if and only if its pitches are stored.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = PartitionedTable(
            spark, path, _STORE_SCHEMA, ("kind", "season"), ("game_date",)
        )

    def pitches(self) -> DataFrame:
        """Return the pitches with all revisions applied. Revised rows have a ``revision_id``."""
        return _filter_by_kind(self._table.snapshot(), "pitch").selectExpr(
            *_PITCH_SCHEMA
        )

    def set_aside(self) -> DataFrame:
        """Return the file name and raw text of records quarantined for having too many fields."""
        return _filter_by_kind(self._table.snapshot(), "set_aside").select(
            "file_name", "record"
        )

    def loaded_files(self) -> DataFrame:
        """Return the names of all loaded files, including those that contained no pitches."""
        return _filter_by_kind(self._table.snapshot(), "file").select("file_name")

    def replace(self, pitches: DataFrame) -> None:
        """Overwrite the entire store with the given pitches."""
        self._table.replace(_with_kind(with_season(pitches), "pitch"))

    def replace_with_records(self, records: DataFrame) -> None:
        """Overwrite the entire store with the given download records."""
        self._table.replace(_build_record_rows(records))

    def add_records(self, records: DataFrame) -> None:
        """Append records, skipping file names that have already been loaded.

        A late-arriving download never restores a pitch that has been revised or voided.
        """
        snapshot = self._table.snapshot()
        new_df = _build_record_rows(
            records.join(_filter_by_kind(snapshot, "file"), "file_name", "left_anti")
        )
        if _has_revision_log(snapshot):
            marked_df = mark_revised(
                materialize(new_df, "new-pitches"),
                get_latest_revisions(_read_revision_log(snapshot)),
            )
            new_df = marked_df.where("winner_id IS NULL")
        self._table.append(new_df, snapshot)

    def add_downloads(self, downloads: DataFrame) -> None:
        """Run ``add_records`` on any input that ``extract_download_records`` accepts."""
        self.add_records(extract_download_records(downloads))

    def apply_revisions(self, revisions: DataFrame) -> None:
        """Apply revisions, rewriting only the affected season partitions.

        This is idempotent and order-independent, because only revisions newer than those in the
        revision log take effect. Pitches without a revision are never shuffled.
        """
        snapshot = self._table.snapshot()
        with job_scratch(revisions.sparkSession):
            incoming_df = materialize(
                get_latest_revisions(_to_revision_log_rows(revisions)), "offered"
            )
            changes_df = (
                _filter_newer_revisions(incoming_df, snapshot)
                if _has_revision_log(snapshot)
                else incoming_df
            )
            if changes_df.isEmpty():
                return

            marked_df = mark_revised(_filter_by_kind(snapshot, "pitch"), changes_df)
            outdated_df = marked_df.where("winner_id IS NOT NULL")
            upserts_df = changes_df.where("NOT is_void")
            seasons = get_distinct_seasons(
                outdated_df.select("season").union(upserts_df.select("season"))
            )
            pitches = _with_kind(
                replace_revised(
                    marked_df.where(build_season_filter(seasons)), changes_df
                ),
                "pitch",
            )
            output_df = pitches.unionByName(
                _with_kind(changes_df, "revision"), allowMissingColumns=True
            )
            replaced_partitions = [
                partition_folder(kind="pitch", season=season) for season in seasons
            ]
            self._table.replace_partitions(output_df, replaced_partitions, snapshot)

    def compact(self) -> None:
        """Compact the small files left by repeated appends without changing any rows."""
        self._table.compact()


def _filter_by_kind(snapshot: Snapshot, kind: str) -> DataFrame:
    return snapshot.rows.where(F.col("kind") == kind)


def _has_revision_log(snapshot: Snapshot) -> bool:
    return any(name.startswith("kind=revision/") for name in snapshot.partitions)


def _filter_newer_revisions(incoming_df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Keep incoming revisions newer than those in the log, reading only its ids and timestamps."""
    version_columns = ["pitch_id", "revised_at", "revision_id"]
    join_keys = ["pitch_id", "revision_id"]
    marked_df = mark_revised(
        _read_revision_log(snapshot).select(*version_columns), incoming_df
    )
    existing_df = marked_df.where("winner_id IS NOT NULL").select(*version_columns)
    # A logged revision that is still the latest lacks its other columns, but the anti join drops it.
    latest_revisions = get_latest_revisions(
        incoming_df.unionByName(existing_df, allowMissingColumns=True)
    )
    return materialize(latest_revisions.join(existing_df, join_keys, "anti"), "winners")


def _read_revision_log(snapshot: Snapshot) -> DataFrame:
    return _to_revision_log_rows(_filter_by_kind(snapshot, "revision"))


def _to_revision_log_rows(revisions: DataFrame) -> DataFrame:
    return with_season(revisions.selectExpr(*TABLE_SCHEMAS["pitch_revisions"]))


def _with_kind(df: DataFrame, kind: str) -> DataFrame:
    # Spark drops a plain literal from the sort order, so the writer would re-sort without game_date.
    return df.withColumn("kind", F.explode(F.array(F.lit(kind))))


def _build_record_rows(records: DataFrame) -> DataFrame:
    raw_text = F.when(F.col("kind") != "pitch", F.col("record"))
    return parse_records(records).withColumn("record", raw_text)
