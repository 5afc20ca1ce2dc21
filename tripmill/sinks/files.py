"""Write plain Parquet directories for consumers that do not use the catalog."""

from __future__ import annotations

import uuid
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id

from tripmill.filesystem import escape_glob, get_fs_and_path, qualify_path
from tripmill.operators.columns import union_all
from tripmill.session import overridden
from tripmill.workspace import temporary_folder

# Limits concurrent file writers per task, since each one buffers a row group in memory.
_FEW_FILES_THRESHOLD = 16


def overwrite_parquet(rows: DataFrame, folder: str) -> None:
    """Overwrite `folder` with one Parquet file per task.

    Spark's overwrite mode deletes everything at the target path, so this raises `FileExistsError` if the
    path contains anything other than Spark Parquet output, or if `rows` is read from it.
    """
    _require_replaceable(rows, folder)
    rows.write.mode("overwrite").option("maxRecordsPerFile", 0).parquet(folder)


def write_if_absent(rows: DataFrame, folder: str) -> bool:
    """Atomically write `rows` to `folder` unless it exists. Return True if this call wrote it.

    Files are staged in a hidden sibling directory that Spark ignores, so a failed write exposes no partial output.
    """
    fs, target_path = get_fs_and_path(rows.sparkSession, folder)
    if fs.exists(target_path):
        return False
    staging_path = f"{target_path.getParent().toString()}/_{uuid.uuid4().hex}"
    rows.write.parquet(staging_path)
    if not fs.rename(get_fs_and_path(rows.sparkSession, staging_path)[1], target_path):
        raise OSError(f"could not rename {staging_path} to {folder}")
    return True


def write_balanced_files(rows: DataFrame, folder: str, files: int = 4) -> None:
    """Overwrite `folder` with `files` Parquet files, distributing rows round-robin to avoid key skew.

    Each file is written by one task, which must read all of its rows. With few files each task's input is large,
    so rows are staged as Parquet on shared storage, which is much more compact than the equivalent shuffle data.
    """
    if 1 <= files <= _FEW_FILES_THRESHOLD:
        _require_replaceable(rows, folder)
        _overwrite_via_staging(rows, folder, files)
    else:
        overwrite_parquet(rows.repartition(files), folder)


def _overwrite_via_staging(rows: DataFrame, folder: str, files: int) -> None:
    spark = rows.sparkSession
    bucket_col = f"share_{uuid.uuid4().hex}"
    # The lower 33 bits of the ID are the row index within a task. The partition ID staggers each task's first bucket.
    round_robin_index = monotonically_increasing_id() % (1 << 33) + spark_partition_id()
    conf_overrides = {
        "spark.sql.maxConcurrentOutputFileWriters": str(files + 1),
        # Spark would otherwise run a union of single partitions as one task.
        "spark.sql.unionOutputPartitioning": "false",
    }
    with temporary_folder(spark) as temp_dir, overridden(spark, conf_overrides):
        bucketed_df = rows.withColumn(bucket_col, round_robin_index % files)
        bucketed_df.write.partitionBy(bucket_col).parquet(f"{temp_dir}/pieces")
        staged_df = spark.read.schema(bucketed_df.schema).parquet(
            escape_glob(f"{temp_dir}/pieces")
        )
        bucket_dfs = (
            staged_df.filter(col(bucket_col) == bucket).drop(bucket_col).coalesce(1)
            for bucket in range(files)
        )
        overwrite_parquet(union_all(bucket_dfs), folder)


def _require_replaceable(rows: DataFrame, folder: str) -> None:
    fs, target_path = get_fs_and_path(rows.sparkSession, folder)
    if fs.exists(target_path):
        file_names = [
            status.getPath().getName() for status in fs.listStatus(target_path)
        ]
        if not all(map(_is_parquet_output, file_names)):
            raise FileExistsError(f"{folder} holds more than an earlier Parquet output")
        target_prefix = urlparse(qualify_path(rows.sparkSession, folder)).path + "/"
        if any(
            unquote(urlparse(file).path).startswith(target_prefix)
            for file in rows.inputFiles()
        ):
            raise FileExistsError(f"{folder} holds the rows that are to be written")


def _is_parquet_output(name: str) -> bool:
    return (
        name in ("_SUCCESS", "_temporary")
        or name.startswith("part-")
        and name.endswith(".parquet")
    )
