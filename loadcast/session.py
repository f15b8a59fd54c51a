"""SparkSession configuration and helpers. The jobs also work with any other session."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Landed files are highly compressed, so even small ones are worth splitting across cores.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The JVM does not JIT-compile larger methods, and whole-stage codegen over a hundred columns easily exceeds this.
    HUGE_METHOD_LIMIT_KEY: "8000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every Column costs more than planning when tables are a hundred columns wide.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Result = TypeVar("Result")

# Acts as a reference count: a session appears once per active tuned_for_wide_rows block that uses the override.
_method_limit_sessions: list[SparkSession] = []
_method_limit_lock = Lock()


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("loadcast").config(
        map={**DEFAULT_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def tuned_for_wide_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the codegen method limit from :func:`build_session` if the session does not set one.

    The override is removed when the last active block exits. Without it, transformations over all features run as
    interpreted bytecode and take several times as long.
    """
    with _method_limit_lock:
        if (
            uses_override := spark in _method_limit_sessions
            or spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None
        ):
            spark.conf.set(HUGE_METHOD_LIMIT_KEY, DEFAULT_CONFIG[HUGE_METHOD_LIMIT_KEY])
            _method_limit_sessions.append(spark)
    try:
        yield
    finally:
        with _method_limit_lock:
            if uses_override:
                _method_limit_sessions.remove(spark)
                if spark not in _method_limit_sessions:
                    spark.conf.unset(HUGE_METHOD_LIMIT_KEY)


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently, inheriting the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
