"""File utilities built on the Hadoop FileSystem API, so paths resolve the same way as in `spark.read`."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, since a catalog would resolve a relative path against a different base."""
    filesystem, hadoop_path = get_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def base_name(path: str) -> str:
    """Return the last component of `path`."""
    return path.rstrip("/").rpartition("/")[2]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so `path` matches literally. Spark treats every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return True if a file or directory exists at `path`."""
    filesystem, hadoop_path = get_fs_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, hadoop_path = get_fs_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str, content: str = "") -> None:
    """Write `content` to a marker file, unless `path` already exists."""
    filesystem, hadoop_path = get_fs_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        with closing(filesystem.create(hadoop_path, False)) as stream:
            stream.write(content.encode())


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the content of a marker file written by `create_marker`."""
    filesystem, hadoop_path = get_fs_and_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted file and directory paths matching `pattern`, fetched from the JVM as a single string."""
    filesystem, hadoop_path = get_fs_and_path(spark, pattern)
    statuses = filesystem.globStatus(hadoop_path)
    if not statuses:
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return sorted(
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
    )


def glob_visible_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the non-hidden paths matching `pattern`. Each may be a single file or a directory of part files."""
    return [
        path
        for path in glob(spark, pattern)
        if not base_name(path).startswith(("_", "."))
    ]
