"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet, so that they outlive any executor.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured shared directory, falling back to a temporary directory in local mode."""
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    return f"file:{_get_temp_dir().name}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


class ScratchDir:
    """A temporary directory for the intermediate results of one job.

    When used as a context manager, the directory is deleted on exit. Otherwise it backs a
    lazily evaluated result and is deleted when the application ends.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")
        self._path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(
            self._folder
        )
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._kept = 0

    def new_path(self) -> str:
        """Return a unique path in this directory."""
        self._kept += 1
        if self._kept == 1:
            self._fs.mkdirs(self._path)
            self._fs.deleteOnExit(self._path)
        return f"{self._folder}/{self._kept}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back, truncating its lineage."""
        path = self.new_path()
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch space so that a lazy result can reuse it without recomputing it."""
    return ScratchDir(df.sparkSession).keep(df)


@cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="quotehouse-", ignore_cleanup_errors=True)
