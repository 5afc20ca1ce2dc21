"""Locations for job tables and working files, on storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripmill.filesystem import get_fs_and_path
from tripmill.sinks.tables import ensure_namespace, get_namespace_location


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tripmill-"))
    return configured_dir or sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a randomly named folder under the shared folder. It is deleted when the application exits."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/tripmill_{uuid.uuid4().hex}"
    filesystem, path = get_fs_and_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch folder and delete it when the `with` block exits."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        filesystem, path = get_fs_and_path(spark, folder)
        filesystem.delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder, so the data survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Like `checkpoint`, but write Parquet, so Spark has accurate size statistics and can broadcast a small result."""
    folder = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class Workspace:
    """A catalog namespace for a job's tables, plus a folder for working files such as streaming checkpoints.

    An explicit `namespace` is created if it does not exist and persists, so the next run can overwrite or resume
    this run's work. Otherwise the job gets a temporary namespace in a scratch folder, which suits a trial run.
    """

    def __init__(self, spark: SparkSession, namespace: str | None = None) -> None:
        self.spark = spark
        self.namespace = namespace or f"tripmill_{uuid.uuid4().hex}"
        ensure_namespace(
            spark,
            self.namespace,
            location=None if namespace else create_scratch_folder(spark),
        )

    def table(self, name: str) -> str:
        """Return the namespace-qualified table name."""
        return f"{self.namespace}.{name}"

    def path(self, name: str) -> str:
        """Return the path of a working file or folder."""
        return (
            f"{get_namespace_location(self.spark, self.namespace)}/working-files/{name}"
        )
