"""Hadoop FileSystem helpers for any path Spark can access: local, HDFS or object storage."""

import re
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, as it appears in Spark's file listings."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def uri_to_path(uri: str) -> str:
    """Convert a file URI reported by Spark to a qualified path."""
    return unquote(uri).replace(":///", ":/", 1)


def literal(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the qualified path if ``pattern`` exists literally, otherwise its glob matches.

    Hidden paths are excluded because Spark skips them. Raises ``FileNotFoundError`` if no visible
    path matches.
    """
    fs, hadoop_path = _resolve(spark, pattern)
    statuses = (
        [fs.getFileStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else fs.globStatus(hadoop_path)
    )
    paths = [status.getPath().toString() for status in statuses or ()]
    if visible_paths := [
        path for path in paths if not path.rpartition("/")[2].startswith((".", "_"))
    ]:
        return visible_paths
    raise FileNotFoundError(f"{pattern} names nothing that is not hidden")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted non-hidden entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory, raising ``FileExistsError`` if the destination exists."""
    fs, source_path = _resolve(spark, source)
    _, destination_path = _resolve(spark, destination)
    if fs.exists(destination_path):
        raise FileExistsError(destination)
    if not fs.rename(source_path, destination_path):
        raise OSError(f"could not rename {source} to {destination}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file without overwriting an existing one."""
    temp_path = f"{path.rpartition('/')[0]}/_{uuid4().hex}"
    fs, hadoop_path = _resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


class TemporaryFolder:
    """A uniquely named temporary directory, deleted on ``close`` or application exit."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent}/{label}-{uuid4().hex}"
        self._system, self._made = _resolve(spark, self.path)
        self._system.mkdirs(self._made)
        self._system.deleteOnExit(self._made)

    def close(self) -> None:
        """Delete the temporary directory and its contents."""
        self._system.delete(self._made, True)
        self._system.cancelDeleteOnExit(self._made)
