"""Checkpointing and staging of intermediate results on shared storage, so that they survive executor loss."""

import gc
import tempfile
import time
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread
from uuid import uuid4
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SHUFFLE_CLEANUP_SECONDS = 45
# Py4J releases JVM references to garbage-collected Python objects from a thread that polls once a second.
_DETACH_SECONDS = 2

_checkpoints: WeakSet[DataFrame] = WeakSet()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, setting it on the SparkContext if needed.

    It may be left unset only in local mode, where a temporary directory is used instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="loadcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir``, falling back to a unique path under the checkpoint directory."""
    return (
        str(output_dir)
        if output_dir
        else f"{get_checkpoint_dir(spark)}/loadcast-{uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a reliable checkpoint once, so that downstream steps can reuse it without recomputation."""
    if df not in _checkpoints:
        get_checkpoint_dir(df.sparkSession)
        df = df.checkpoint()
        _checkpoints.add(df)
    return df


def stage(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that downstream reads can prune columns and partitions."""
    path = resolve_output_dir(df.sparkSession)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clean_up_shuffle_files(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark deletes unreferenced shuffle files.

    Spark detects these only after a garbage collection, which it requests every 30 minutes by default. That setting,
    ``spark.cleaner.periodicGC.interval``, cannot be changed in a running session.
    """
    # Cleanup after the first GC pass can release the last reference to a shuffle, which the second pass collects.
    for _ in range(2):
        gc.collect()
        time.sleep(_DETACH_SECONDS)
        spark._jvm.System.gc()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Call :func:`clean_up_shuffle_files` periodically in a background thread during a long series of jobs."""
    stop_event = Event()

    def run_cleanup_loop() -> None:
        while not stop_event.wait(SHUFFLE_CLEANUP_SECONDS):
            clean_up_shuffle_files(spark)

    thread = Thread(target=run_cleanup_loop, daemon=True)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
