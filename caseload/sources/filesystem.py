"""Basic file operations for any file system that Spark supports.

PySpark has no API for these, so this is the only module that calls into the JVM directly.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._new_path = _hadoop_path_class(spark)
        self._files = self._new_path(str(path)).getFileSystem(_hadoop_settings(spark))

    def has(self, name: str) -> bool:
        """Return whether the file or subfolder exists."""
        return self._files.exists(self._child(name))

    def list(self, name: str) -> list[str]:
        """Return a subfolder's sorted entry names, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._child(name)) if self.has(name) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, name: str) -> int:
        """Return the total size of a subfolder in bytes."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Move a file or subfolder. The destination must not already exist."""
        self._files.mkdirs(self._child(new_name).getParent())
        if self.has(new_name) or not self._files.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def make_temporary(self, name: str) -> str:
        """Create a subfolder that is deleted on application exit, and return its path."""
        child = self._child(name)
        if self._files.exists(child) or not self._files.mkdirs(child):
            raise FileExistsError(f"{self.path}/{name}")
        self._files.deleteOnExit(child)
        return f"{self.path}/{name}"

    @contextmanager
    def temporary(self, name: str) -> Iterator[str]:
        """Like :meth:`make_temporary`, but delete the subfolder when the context exits."""
        path = self.make_temporary(name)
        try:
            yield path
        finally:
            self._files.delete(self._child(name), True)
            self._files.cancelDeleteOnExit(self._child(name))

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")


def list_input_files(df: DataFrame, limit: int) -> list[str]:
    """List up to ``limit`` input files without copying a potentially huge listing from the JVM."""
    return [unquote(file) for file in islice(df._jdf.inputFiles(), limit)]


def first_row_per_partition(df: DataFrame) -> DataFrame:
    """Apply only the ``LocalLimit`` of ``limit(1)``, so each task stops reading after one row."""
    spark = df.sparkSession
    sql = spark._jvm.org.apache.spark.sql
    local_limit_plan = df.limit(1)._jdf.queryExecution().analyzed().child()
    return DataFrame(
        sql.classic.Dataset.ofRows(spark._jsparkSession, local_limit_plan), spark
    )


def read_parquet_column_names(spark: SparkSession, file: str) -> list[str]:
    """Read the column names from a Parquet file's footer."""
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(_hadoop_settings(spark), _hadoop_path_class(spark)(file))
    schema = footer.getFileMetaData().getSchema()
    return [schema.getFieldName(i) for i in range(schema.getFieldCount())]


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a session size setting in bytes, regardless of the unit it was specified in."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key)
    )


def _hadoop_path_class(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _hadoop_settings(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()
