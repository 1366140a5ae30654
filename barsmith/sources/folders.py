"""Hadoop file system utilities for folders and shared scratch space."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_SCRATCH_SCOPE: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


class Folder:
    """A folder accessed through the Hadoop FileSystem API, supporting local, HDFS and cloud paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the names of the direct children, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._location).getLength()

    def create(self) -> Folder:
        """Create the folder if it does not exist. Raise ``OSError`` if it is not writable."""
        with self.temporary_child("_probe"):
            return self

    def write_file(self, name: str, content: bytes) -> str:
        """Write a small new file to the folder and return its fully qualified path."""
        file = self / name
        stream = self._files.create(file._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self._files.makeQualified(file._location).toString()

    def rename(self, target: Folder) -> None:
        if not self._files.rename(self._location, target._location):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Folder]:
        """Yield a uniquely named subfolder that is deleted when the context exits."""
        child = self.new_child(prefix)
        try:
            yield child
        finally:
            self._files.delete(child._location, True)

    def child_until_exit(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self.new_child(prefix)
        self._files.deleteOnExit(child._location)
        return child

    def new_child(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        try:
            created = self._files.mkdirs(child._location)
        except Py4JJavaError as error:
            raise OSError(
                f"cannot write to {self.path}: {error.java_exception.getMessage()}"
            ) from error
        if not created:
            raise OSError(f"cannot write to {self.path}")
        return child


def _scratch_root(spark: SparkSession) -> Folder:
    """``spark.checkpoint.dir``. Only a single-machine session may leave it out, and then gets a local folder."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Folder(spark, root or tempfile.gettempdir())


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return the path of a new shared folder, deleted when the current ``scratch_scope`` or the application exits."""
    scope = _SCRATCH_SCOPE.get()
    return (
        scope.new_child(prefix)
        if scope
        else _scratch_root(spark).child_until_exit(prefix)
    ).path


def write_app_scoped_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a shared file and return its path. It is kept until application exit, regardless of ``scratch_scope``."""
    return _scratch_root(spark).child_until_exit("file").write_file(name, content)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in this context on exit, so they do not accumulate in long-running jobs."""
    with _scratch_root(spark).temporary_child("scope") as scope:
        token = _SCRATCH_SCOPE.set(scope)
        try:
            yield
        finally:
            _SCRATCH_SCOPE.reset(token)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to shared scratch space as Parquet and read it back, so it is computed only once.

    Unlike a cache, the copy survives executor loss, and it gives the optimizer accurate size
    statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, prefix)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
