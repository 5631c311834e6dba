"""Checkpoint directories and scratch tables on cluster-wide shared storage."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The JVM never JIT-compiles methods over 8,000 bytes, which whole-stage codegen exceeds at a few dozen columns.
CODEGEN_LIMIT_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# The socket to a Python worker can deadlock when both sides fill its buffers. For UDFs that process each
# batch quickly, an idle timeout fails the hung task so that Spark retries it.
UDF_TIMEOUT_SETTINGS = {
    "spark.sql.execution.pyspark.udf.idleTimeoutSeconds": "30s",
    "spark.sql.execution.pyspark.udf.killOnIdleTimeout": "true",
}

# Parquet buffers an entire row group on write and read, and each reader thread keeps an off-heap copy.
# At the default 128 MB, a few scans of a wide table can exceed an executor's memory limit.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(8 << 20)}

_scoped_folders: ContextVar[list[files.TemporaryFolder]] = ContextVar("scoped_folders")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory configured by ``spark.checkpoint.dir``, initializing checkpointing if needed.

    The setting is optional only for local sessions, which fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="panelcast-"))
    return (checkpoint_dir or sc.getCheckpointDir()).rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def make_scratch_path(spark: SparkSession) -> str:
    """Return a new path on shared storage, cleaned up when the current scope (or, if none, the application) ends."""
    temp_dir = files.TemporaryFolder(spark, ensure_checkpoint_dir(spark))
    _scoped_folders.get([]).append(temp_dir)
    return f"{temp_dir.path}/rows"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release this scope's scratch tables on exit, so that they do not accumulate in a long-running session."""
    temp_dirs: list[files.TemporaryFolder] = []
    token = _scoped_folders.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.release()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config with ``settings``, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Clean up shuffle files as soon as each query finishes instead of waiting for garbage collection."""
    return session_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"})


def materialize(
    df: DataFrame, path: str | None = None, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back. The result survives executor loss and allows column pruning.

    To keep the result beyond a :func:`scratch_scope`, pass a new ``path`` allocated before entering the scope.
    ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    path = path or make_scratch_path(spark)
    with session_settings(spark, CODEGEN_LIMIT_SETTINGS):
        df.write.option("parquet.enable.dictionary", False).options(
            **(options or {})
        ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_features(df: DataFrame) -> DataFrame:
    """:func:`materialize` features or predictions with small row groups and a UDF timeout that retries hung tasks."""
    with session_settings(df.sparkSession, UDF_TIMEOUT_SETTINGS):
        return materialize(df, options=SMALL_ROW_GROUP_OPTIONS)
