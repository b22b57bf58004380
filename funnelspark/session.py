"""Spark session configuration and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from funnelspark.errors import SettingsError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Joins rely on adaptive query execution (enabled by default) for broadcasting and skew handling.
# These settings trigger both earlier; values set on the cluster take precedence.
JOIN_SETTINGS = {
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# By default, Spark launches one task per partition directory just to list its files.
LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

STARTUP_SETTINGS = {
    # Above 2,000 shuffle partitions, Spark would otherwise average block sizes and hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "3",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many short queries, so minimize per-query overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_tuned_sessions: WeakSet[SparkSession] = WeakSet()
_scoped_scratch_dirs: ContextVar[list] = ContextVar("scoped_folders")


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the package defaults, overridden by `settings`."""
    options = {**STARTUP_SETTINGS, **(settings or {})}
    return tune_session(
        SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    )


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply `JOIN_SETTINGS` and listing parallelism once per session, keeping existing values.

    The settings last for the life of the session. Every job calls this when opening its sources or
    warehouse, before starting any threads.
    """
    if spark not in _tuned_sessions:
        parallelism = str(max(spark.sparkContext.defaultParallelism, 8))
        _apply_default_settings(
            spark, JOIN_SETTINGS | {LISTING_PARALLELISM_SETTING: parallelism}
        )
        _tuned_sessions.add(spark)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, set by `spark.checkpoint.dir`.

    A checkpoint directory is required except in local mode, which falls back to a temporary one.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise SettingsError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="funnelspark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in shared storage."""
    return f"{get_shared_dir(spark)}/funnelspark/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def write_scratch(rows: DataFrame, partition_by: str | None = None) -> str:
    """Write `rows` as Parquet to a new shared scratch directory, deleted on application exit."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path, mode="errorifexists", partitionBy=partition_by)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.deleteOnExit(hadoop_path)
    _scoped_scratch_dirs.get([]).append((fs, hadoop_path))
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the directories that `write_scratch` created within this context."""
    scratch_dirs = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for fs, hadoop_path in scratch_dirs:
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet. Unlike `checkpoint`, allows column pruning on wide data."""
    return rows.sparkSession.read.schema(rows.schema).parquet(write_scratch(rows))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    applied_keys = _apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
