"""Scratch space in the cluster's shared directory, configured by ``spark.checkpoint.dir``.

Intermediate results are materialized there as Parquet. This truncates their lineage, lets them
survive executor loss, and gives the planner accurate sizes before it chooses a join strategy.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from quadrangle.sources.storage import StoragePath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@cache
def _local_mode_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="quadrangle-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return checkpoint_dir or _local_mode_folder()


def new_folder(spark: SparkSession, prefix: str) -> StoragePath:
    """Return a unique path under the shared folder."""
    return StoragePath(spark, _shared_folder(spark)) / f"{prefix}-{uuid.uuid4().hex}"


class Scratch:
    """A temporary folder for intermediate tables.

    When used as a context manager, the folder is deleted on exit. A job whose result still reads
    from the folder leaves it in place, as Spark does with its own checkpoints.
    """

    def __init__(self, spark: SparkSession, prefix: str = "scratch"):
        self._spark = spark
        self._folder = new_folder(spark, prefix).claim()

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove_if_own()

    def path(self, name: str) -> StoragePath:
        return self._folder / name

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame backed by the written files."""
        path = self.path(uuid.uuid4().hex)
        df.write.parquet(path.uri)
        return self._spark.read.schema(df.schema).parquet(path.pattern)
