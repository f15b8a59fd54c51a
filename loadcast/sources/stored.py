"""Output tables with atomic commits, so that a failed job cannot corrupt them.

Spark's overwrite mode deletes the old files before writing the new ones. Here every write goes to a new directory. A
full overwrite is committed by renaming that directory to its final name. A merge is committed by writing a small
manifest that lists the table's directories. Readers never see a mix of old and new data, and a job can overwrite a
table that it is reading.
"""

import json
import logging
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, concat_ws, expr, lit

from loadcast.functions.times import partition_period, merge_unit
from loadcast.sources.files import FORMAT_OPTIONS, empty_table, scan_files
from loadcast.sources.filesystem import Folder
from loadcast.sources.workspace import materialize, resolve_output_dir

# Compaction thresholds: a period with rewritten units is compacted once it reaches this many directories or units.
MAX_PERIOD_FOLDERS = 64
MAX_REWRITTEN_UNITS = 512

_MANIFESTS_DIR = "_manifests"
_TABLE_METADATA = "_table"
_WHOLE_TABLE_PARTITION = "all"

log = logging.getLogger(__name__)


def _get_partition_period(part: str) -> str:
    """Return the period of a partition key, either ``<period>`` (its start date) or ``<period>/<unit>``."""
    return part.partition("/")[0]


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of a table as of one commit. Version 0 is the state before the first commit."""

    spark: SparkSession
    path: str
    version: int = 0
    format: str = ""
    schema: str = ""
    folders: Mapping[str, Sequence[str]] = field(default_factory=dict)
    # Latest version of each individually rewritten unit. Superseded rows remain in the period's files.
    rewritten: Mapping[str, int] = field(default_factory=dict)

    @property
    def periods(self) -> set[str]:
        """The ISO start dates of the periods that contain data."""
        return set(self.folders)

    def paths(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the data directories, optionally limited to the given partitions."""
        periods = (
            self.folders
            if partitions is None
            else set(map(_get_partition_period, partitions))
        )
        return [
            f"{self.path}/{name}"
            for period in sorted(periods)
            for name in self.folders.get(period, ())
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the snapshot with its stored schema, optionally limited to the given partitions."""
        if not self.version:
            raise FileNotFoundError(f"No finished write in {self.path}")
        partitions = self.periods if partitions is None else set(partitions)
        periods = {part for part in partitions if part == _get_partition_period(part)}
        df = self._scan(periods)
        if units := sorted(
            part for part in partitions if _get_partition_period(part) not in periods
        ):
            df = df.union(
                self._scan(units).filter(f"_unit IN ({', '.join(map(repr, units))})")
            )
        if self.rewritten:
            latest_versions = pa.table(
                {"_rewritten": [*self.rewritten], "_latest": [*self.rewritten.values()]}
            )
            is_superseded = expr("_unit = _rewritten AND _version < _latest")
            df = df.join(
                broadcast(self.spark.createDataFrame(latest_versions)),
                is_superseded,
                "left_anti",
            )
        return df.drop("_unit", "_version")

    def _scan(self, partitions: Iterable[str]) -> DataFrame:
        if paths := self.paths(partitions):
            return scan_files(self.spark, paths, self.schema, self.format)
        return empty_table(self.spark, self.schema)


class StoredTable:
    """A versioned Parquet table that supports upserts from a single writer at a time.

    ``period`` is the date expression that files are partitioned by, such as the month of a timestamp column. It must
    be the same for all versions of a row. ``unit`` is a finer-grained string expression with the same constraint. A
    merge reads and writes only the units that receive rows, while the full history still needs few files. Set
    ``ranged`` if each task's rows already span only a few periods, to skip the shuffle before writing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: Column | None = None,
        unit: Column | None = None,
        ranged: bool = False,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._period = (
            lit(_WHOLE_TABLE_PARTITION) if period is None else period.cast("string")
        )
        self._part = (
            self._period if unit is None else concat_ws("/", self._period, unit)
        )
        self._ranged = ranged

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        latest_file = self._folder.last_name(f"{_MANIFESTS_DIR}/*.json")
        manifest = (
            json.loads(self._folder.read_text(f"{_MANIFESTS_DIR}/{latest_file}"))
            if latest_file
            else {}
        )
        return Snapshot(self._spark, self.path, **manifest)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.snapshot().version > 0

    def paths(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the data directories of the latest snapshot."""
        return self.snapshot().paths(partitions)

    def superseded_paths(self) -> list[str]:
        """Return unreferenced data directories. A retention policy may delete them while no job is running."""
        active_dirs = {
            name.partition("/")[0]
            for names in self.snapshot().folders.values()
            for name in names
        }
        return [
            f"{self.path}/{name}"
            for name in self._folder.names("data-*")
            if name not in active_dirs
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to the given partitions."""
        return self.snapshot().read(partitions)

    def replace(self, df: DataFrame, partitions: Iterable[str] | None = None) -> None:
        """Overwrite the table, or only the given partitions, with ``df``."""
        snapshot = self.snapshot()
        self._write(
            df,
            snapshot,
            replaced=snapshot.periods if partitions is None else set(partitions),
        )

    def upsert(
        self, df: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """Upsert ``df``, using ``deduplicate`` to resolve rows with the same key. Only changed partitions are written.

        Returns every partition that received rows, changed or not, so downstream tables catch up after a failed run.
        """
        snapshot = self.snapshot()
        if not snapshot.periods:
            self._write(deduplicate(df), snapshot, replaced=set())
            return sorted(self.snapshot().periods)
        incoming_df = materialize(deduplicate(df))
        if partitions := self._parts_of(incoming_df):
            existing_df = snapshot.read(partitions).select(*incoming_df.columns)
            merged_df = materialize(deduplicate(existing_df.unionByName(incoming_df)))
            if changed_keys := self._parts_of(merged_df.exceptAll(existing_df)):
                changed_keys_df = broadcast(
                    self._spark.createDataFrame(pa.table({"_changed": changed_keys}))
                )
                self._write(
                    merged_df.join(
                        changed_keys_df, self._part == col("_changed"), "left_semi"
                    ),
                    snapshot,
                    set(changed_keys),
                )
        return partitions

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose key is not already in the table. ``df`` must be unique on ``keys``."""
        snapshot = self.snapshot()
        if snapshot.version:
            df = materialize(df)
            existing_df = snapshot.read(self._parts_of(df)).hint("merge")
            df = df.join(existing_df, list(keys), "left_anti").select(*df.columns)
        self._write(df, snapshot, replaced=set())

    def _parts_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition keys in ``df``. The result grows with the date range, not the row count."""
        return sorted(df.select(self._part).distinct().toArrow()[0].to_pylist())

    def _write(self, df: DataFrame, previous: Snapshot, replaced: set[str]) -> None:
        """Commit the version after ``previous``. Fails if a concurrent writer has already committed it."""
        version = previous.version + 1
        folders = {
            period: names
            for period, names in previous.folders.items()
            if period not in replaced
        }
        unit_versions = {**previous.rewritten, **dict.fromkeys(replaced, version)}
        rewritten = {
            unit: latest
            for unit, latest in unit_versions.items()
            if _get_partition_period(unit) in folders
        }
        periods_to_compact = {
            period
            for period, count in Counter(map(_get_partition_period, rewritten)).items()
            if count >= MAX_REWRITTEN_UNITS
            or len(folders[period]) >= MAX_PERIOD_FOLDERS
        }
        if periods_to_compact:
            df = df.unionByName(
                replace(previous, rewritten=rewritten).read(periods_to_compact)
            )
            folders = {
                period: names
                for period, names in folders.items()
                if period not in periods_to_compact
            }
            rewritten = {
                unit: latest
                for unit, latest in rewritten.items()
                if _get_partition_period(unit) in folders
            }

        data_dir = f"data-{version:010d}-{uuid4().hex[:8]}"
        # Rebalancing keeps the file count per period low while splitting skewed periods. Sorting enables data skipping.
        with_period_df = df.withColumn("period", self._period)
        partitioned_df = (
            with_period_df
            if self._ranged and not periods_to_compact
            else with_period_df.hint("rebalance", "period")
        )
        output_df = partitioned_df.withColumns(
            {"_unit": self._part, "_version": lit(version)}
        )
        output_df.sortWithinPartitions("period", "_unit").write.parquet(
            f"{self.path}/{data_dir}", partitionBy="period"
        )
        for folder in self._folder.names(f"{data_dir}/period=*"):
            period = folder.removeprefix("period=")
            folders[period] = [*folders.get(period, ()), f"{data_dir}/{folder}"]
        metadata = {
            "version": version,
            "format": "parquet",
            "schema": _to_nullable_ddl(output_df.drop("period")),
        }
        manifest = metadata | {"folders": folders, "rewritten": rewritten}
        self._folder.write_text(
            f"{_MANIFESTS_DIR}/{version:010d}.json", json.dumps(manifest)
        )
        log.info("Wrote version %d of %s", version, self.path)


def _to_nullable_ddl(df: DataFrame) -> str:
    return df.schema.toNullable().toDDL()


def open_series_table(
    spark: SparkSession,
    path: str,
    ts: Column | str,
    key: str = "zone_id",
    ranged: bool = False,
) -> StoredTable:
    """Open a time series table whose merge unit is one day of one hash bucket of zones or sites."""
    return StoredTable(spark, path, partition_period(ts), merge_unit(ts, key), ranged)


def write_table(
    df: DataFrame, output_dir: str | None, name: str, format: str = "parquet"
) -> DataFrame:
    """Publish ``df`` to ``<output_dir>/<name>`` as a plain directory that any tool can read, and read it back.

    Files are written to a staging directory, which is renamed once the write completes. The previous version is moved
    to ``<output_dir>/_versions``. An existing directory that this function did not write is never modified.
    """
    spark = df.sparkSession
    output_folder = Folder(spark, resolve_output_dir(spark, output_dir))
    if output_folder.has(name) and not output_folder.has(f"{name}/{_TABLE_METADATA}"):
        raise FileExistsError(f"{output_folder.path}/{name} holds something else")
    version_dir = f"_versions/{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid4().hex[:8]}"
    staging_folder = Folder(spark, f"{output_folder.path}/{version_dir}/{name}")
    df.write.save(staging_folder.path, format, **FORMAT_OPTIONS[format])
    staging_folder.write_text(
        _TABLE_METADATA, json.dumps({"schema": _to_nullable_ddl(df), "format": format})
    )
    if output_folder.has(name):
        output_folder.rename(name, f"{version_dir}/previous-{name}")
    output_folder.rename(f"{version_dir}/{name}", name)
    return read_table(spark, output_folder.path, name)


def read_table(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the latest version of a table written by :func:`write_table` or :class:`StoredTable`."""
    folder = Folder(spark, f"{output_dir}/{name}")
    if folder.has(_TABLE_METADATA):
        return scan_files(
            spark, folder.path, **json.loads(folder.read_text(_TABLE_METADATA))
        )
    return StoredTable(spark, folder.path).read()
