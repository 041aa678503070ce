"""File and directory helpers for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the names directly under `folder` that match a glob; empty if it does not exist."""
    return [
        status.getPath().getName() for status in _list_statuses(spark, folder, pattern)
    ]


def find_any_file(spark: SparkSession, folder: str) -> str | None:
    """Return the path of any one file in an existing directory, without a full listing."""
    fs, hadoop_path = _resolve(spark, folder)
    statuses = fs.listStatusIterator(hadoop_path)
    return statuses.next().getPath().toString() if statuses.hasNext() else None


def list_data_file_sizes(spark: SparkSession, folder: str) -> list[int]:
    """Return the size in bytes of each Parquet file directly under `folder`."""
    return [status.getLen() for status in _list_statuses(spark, folder, "*.parquet")]


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. Use only on paths the caller has just created."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.delete(hadoop_path, True):
        raise OSError(f"could not remove {path}")


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if the path already exists."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(content))


def _list_statuses(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return fs.listStatus(hadoop_path, glob_filter)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
