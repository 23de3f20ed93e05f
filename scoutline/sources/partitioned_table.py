"""Partitioned Parquet tables with atomic appends and partition overwrites."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from contextlib import AbstractContextManager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.session import with_settings
from scoutline.sources import files, versions
from scoutline.sources.schemas import Schema, conform_to_schema, to_ddl

_SMALL_FOLDER_BYTES = 1024**3
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Rows buffered for a sort take about 25 times as much space as they do in Parquet.
SORTABLE_SPLIT_BYTES = 16 * 1024**2


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the input split size so that each task can sort without spilling."""
    configured_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    overrides = {"spark.sql.files.maxPartitionBytes": str(SORTABLE_SPLIT_BYTES)}
    return with_settings(
        spark, overrides if SORTABLE_SPLIT_BYTES < configured_bytes else {}
    )


def get_distinct_seasons(rows: DataFrame) -> list[int | None]:
    """Collect the distinct seasons. The result is small, with at most one value per year."""
    return [row.season for row in rows.select("season").distinct().collect()]


def build_season_filter(seasons: Collection[int | None]) -> Column:
    """Build a ``season`` filter that allows partition pruning. None matches undated rows."""
    in_seasons = F.col("season").isin(
        [season for season in seasons if season is not None]
    )
    return in_seasons | F.isnull("season") if None in seasons else in_seasons


def partition_folder(**values: int | str | None) -> str:
    """Return the Hive-style partition path for values that need no escaping."""
    return "/".join(
        f"{name}={_NULL_PARTITION_VALUE if value is None else value}"
        for name, value in values.items()
    )


class Snapshot(NamedTuple):
    """A point-in-time view of a table."""

    rows: DataFrame
    folders: list[str]

    @property
    def partitions(self) -> set[str]:
        """The names of the non-empty partitions, such as ``season=2024``."""
        return set(map(_get_partition_name, self.folders))


class PartitionedTable:
    """A versioned table where each version lists its active partition folders, new and inherited.

    A change writes only the affected rows or partitions. Writes use optimistic concurrency: they
    apply to a base snapshot (by default the current one) and fail if the table has changed since.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str] = ("season",),
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.sort_by = sort_by

    def snapshot(self) -> Snapshot:
        """Return the current snapshot, which is isolated from later writes."""
        folders = self._folders()
        return Snapshot(self._scan(folders), folders)

    def read(self) -> DataFrame:
        """Read the rows of the current snapshot."""
        return self.snapshot().rows

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._write(rows, None, [])

    def append(self, rows: DataFrame, base_snapshot: Snapshot | None = None) -> None:
        """Append rows without reading or rewriting existing data."""
        folders = base_snapshot.folders if base_snapshot else self._folders()
        self._write(rows, folders, folders)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Iterable[str],
        base_snapshot: Snapshot | None = None,
    ) -> None:
        """Drop the given partitions and append ``rows`` in a single commit."""
        folders = (base_snapshot or self.snapshot()).folders
        replaced_partitions = set(partitions)
        retained_folders = [
            name
            for name in folders
            if _get_partition_name(name) not in replaced_partitions
        ]
        self._write(rows, folders, retained_folders)

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert rows, rewriting only affected partitions. ``keys`` must determine the partition."""
        partition_values = rows.select(*self.partition_by).distinct().collect()
        if partitions := {partition_folder(**row.asDict()) for row in partition_values}:
            folders = self._folders()
            retained_folders = [
                name for name in folders if _get_partition_name(name) not in partitions
            ]
            existing_df = self._scan(sorted(set(folders) - set(retained_folders)))
            merged_df = existing_df.join(rows, list(keys), "left_anti").unionByName(
                rows
            )
            self._write(
                merged_df.hint("rebalance", *self.partition_by),
                folders,
                retained_folders,
            )

    def compact(self) -> None:
        """Compact the small folders that appends leave in a partition. Large ones are not read."""
        folders = self._folders()
        sizes = {
            name: files.size_in_bytes(self.spark, f"{self.path}/{name}")
            for name in folders
        }
        small_folders = [name for name in folders if sizes[name] < _SMALL_FOLDER_BYTES]
        folder_counts = Counter(map(_get_partition_name, small_folders))
        if folders_to_compact := [
            name
            for name in small_folders
            if folder_counts[_get_partition_name(name)] > 1
        ]:
            df = self._scan(folders_to_compact).hint(
                "rebalance", *self.partition_by, *self.sort_by
            )
            self._write(df, folders, sorted(set(folders) - set(folders_to_compact)))

    def _folders(self) -> list[str]:
        version = versions.get_latest(self.spark, self.path)
        return version.about["folders"] if version else []

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return conform_to_schema(self.spark.range(0).drop("id"), self.schema).limit(
                0
            )
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.path
        )
        df = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        return df.selectExpr(*self.schema)

    def _write(
        self, rows: DataFrame, expected: list[str] | None, retained_folders: list[str]
    ) -> None:
        # Avoid a shuffle: each task writes its own rows of each partition, regardless of its size.
        output_df = conform_to_schema(rows, self.schema)
        if sort_columns := [*self.partition_by, *self.sort_by]:
            output_df = output_df.sortWithinPartitions(*sort_columns)

        def write_version(folder: str) -> dict[str, Any]:
            with limit_split_size(self.spark):
                output_df.write.partitionBy(*self.partition_by).parquet(
                    folder, compression="zstd"
                )
            if expected is not None and self._folders() != expected:
                raise RuntimeError(
                    f"Another job has changed {self.path}; this write is abandoned"
                )
            return {"folders": retained_folders + self._partition_folders(folder)}

        versions.publish(self.spark, self.path, write_version)

    def _partition_folders(self, version_folder: str) -> list[str]:
        folders = [version_folder.removeprefix(f"{self.path}/")]
        for column in self.partition_by:
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in files.matching_names(
                    self.spark, f"{self.path}/{parent}/{column}=*"
                )
            ]
        return folders


class BucketedTable(PartitionedTable):
    """A table partitioned by season and batter hash bucket to limit how much an upsert rewrites.

    The number of buckets must not change after the table is created.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, buckets: int
    ) -> None:
        super().__init__(spark, path, {**schema, "bucket": "int"}, ("season", "bucket"))
        self.buckets = buckets

    def read(self) -> DataFrame:
        """Read the current snapshot without the ``bucket`` column."""
        return super().read().drop("bucket")

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert rows by ``keys``, which must include ``season`` and ``batter``."""
        super().upsert(
            rows.withColumn("bucket", F.pmod(F.hash("batter"), self.buckets)), keys
        )


def _get_partition_name(folder: str) -> str:
    return folder.partition("/")[2]
