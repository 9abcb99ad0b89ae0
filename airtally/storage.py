"""Filesystem operations missing from the DataFrame API, for any storage that Spark can read."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file without overwriting and return its fully qualified URI."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    return fs.makeQualified(hadoop_path).toUri().toString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its filesystem scheme."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory within the same filesystem. The target must not exist."""
    fs, source_path = get_filesystem_and_path(spark, source)
    _, target_path = get_filesystem_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}.")


def is_local_path(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on the local filesystem rather than HDFS or an object store."""
    fs, _ = get_filesystem_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [child.getPath().getName() for child in fs.listStatus(hadoop_path)]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths of the files and directories matching a glob pattern."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    return [match.getPath().toString() for match in fs.globStatus(hadoop_path) or ()]


def matches_any(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern has any matches, without fetching their paths from the JVM."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def set_modification_time(spark: SparkSession, directory: str, epoch_ms: int) -> None:
    """Set the modification time of the files in a directory."""
    fs, hadoop_path = get_filesystem_and_path(spark, directory)
    for child in fs.listStatus(hadoop_path):
        fs.setTimes(child.getPath(), epoch_ms, -1)


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
