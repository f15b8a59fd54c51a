"""Readers for the landed input tables at ``<data_dir>/<name>.parquet``, each a single file or a directory."""

import json
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, unix_millis

from loadcast.session import run_concurrently
from loadcast.sources.files import empty_table, exact_path
from loadcast.sources.filesystem import Folder
from loadcast.sources.schemas import SCHEMAS, to_ddl
from loadcast.sources.stored import StoredTable

# Maximum input size per micro-batch, so that a backlog is processed in restartable chunks.
STREAM_BATCH_BYTES = 256 * 2**30


def get_landed_schema(name: str) -> str:
    """Return the declared schema of a landed table as a DDL string."""
    return to_ddl(SCHEMAS[name])


def get_landed_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return a list containing the landed table's path, or an empty list if it does not exist."""
    return (
        [f"{data_dir}/{name}.parquet"]
        if Folder(spark, data_dir).has(f"{name}.parquet")
        else []
    )


def read_landed(
    spark: SparkSession, data_dir: str, name: str, optional: bool = False
) -> DataFrame:
    """Read a landed table with its declared schema. A missing ``optional`` table returns an empty DataFrame."""
    if optional and not get_landed_paths(spark, data_dir, name):
        return empty_table(spark, get_landed_schema(name))
    return spark.read.schema(get_landed_schema(name)).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table as a file stream with its declared schema."""
    reader = spark.readStream.schema(get_landed_schema(name)).option(
        "maxBytesPerTrigger", STREAM_BATCH_BYTES
    )
    # The file source requires a directory or a glob; a single-name glob also matches a plain file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


class UnmergedFiles:
    """Tracks landed files that have not yet been merged into a stored table.

    Files are identified by path, size and modification time, so late-arriving and replaced files count as new. The
    merge log is written after the merge. A failure between the two reprocesses some files, which is safe because
    merges are idempotent.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, table: StoredTable, *names: str
    ):
        self._spark = spark
        self._records = Folder(spark, f"{table.path}/_merged")
        latest_log_file = self._records.last_name("*.json")
        self._number = (
            int(latest_log_file.removesuffix(".json")) if latest_log_file else 0
        )
        self._merged = (
            json.loads(self._records.read_text(latest_log_file))
            if latest_log_file
            else {}
        )
        listing_jobs = [
            partial(self._stamps, get_landed_paths(spark, data_dir, name))
            for name in names
        ]
        self._landed = dict(zip(names, run_concurrently(spark, listing_jobs)))

    def _stamps(self, paths: list[str]) -> dict[str, str]:
        if not paths:
            return {}
        files_df = self._spark.read.format("binaryFile").load(paths)
        return dict(
            files_df.select(
                "path", concat_ws("@", "length", unix_millis("modificationTime"))
            ).collect()
        )

    def __bool__(self) -> bool:
        return any(map(self.paths, self._landed))

    @property
    def is_first_merge(self) -> bool:
        """True if no files have been merged yet."""
        return not self._merged

    def paths(self, name: str) -> list[str]:
        """Return the glob-escaped paths of a landed table's unmerged files."""
        return [
            exact_path(path)
            for path, fingerprint in self._landed[name].items()
            if self._merged.get(path) != fingerprint
        ]

    def read(self, name: str) -> DataFrame:
        """Read a landed table's unmerged files with its declared schema."""
        if paths := self.paths(name):
            return self._spark.read.schema(get_landed_schema(name)).parquet(*paths)
        return empty_table(self._spark, get_landed_schema(name))

    def record_as_merged(self, exclude: Collection[str] = ()) -> None:
        """Record the landed files as merged, except those in ``exclude``, which will be retried."""
        merged_files = {
            path: fingerprint
            for files in self._landed.values()
            for path, fingerprint in files.items()
            if path not in exclude
        }
        self._records.write_text(
            f"{self._number + 1:010d}.json", json.dumps(merged_files)
        )
