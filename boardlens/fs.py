"""File-system checks through the Hadoop FileSystem API of the session.

They work on whatever file system the path names (local, HDFS, object stores).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete_output(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its _SUCCESS marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files in a written folder (markers and hidden files left out)."""
    fs, hpath = _fs_path(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when ``path`` does not exist)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def qualified_path(spark: SparkSession, path: str) -> str:
    """The absolute, decoded path part of ``path`` on its file system (no scheme)."""
    fs, hpath = _fs_path(spark, path)
    return str(fs.makeQualified(hpath).toUri().getPath()).rstrip("/")


def shared_uri(spark: SparkSession, path: str) -> str:
    """``path`` as a URI that tasks can open with :func:`task_file`, on the session's file system."""
    fs, hpath = _fs_path(spark, path)
    uri = str(fs.makeQualified(hpath).toString()).rstrip("/")
    return uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri


def task_file(uri: str, mode: str):
    """Open a file from within a task ("rb" or "wb") on whatever file system the URI names."""
    from pyarrow.fs import FileSystem

    fs, path = FileSystem.from_uri(uri)
    if mode == "rb":
        return fs.open_input_stream(path, compression=None)
    fs.create_dir(path.rpartition("/")[0], recursive=True)
    return fs.open_output_stream(path, compression=None)
