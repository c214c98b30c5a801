"""Metadata file I/O and folder listings on any file system Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. File names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def address(self) -> str:
        """The fully qualified path, with scheme and authority, so it resolves independently of Spark's configuration."""
        return self._system.makeQualified(self._at("")).toString()

    def exists(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return [
            _relative_name(status, pattern)
            for status in self._system.globStatus(self._at(pattern)) or []
        ]

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def _at(self, name: str):
        return self._path_type(f"{self.path}/{name}")


class OwnedFolder(Folder):
    """A new, uniquely named folder. Only these folders are ever deleted, since they hold no data from other writers."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self, name: str = "") -> None:
        """Recursively delete this folder, or the named subfolder."""
        self._system.delete(self._at(name), True)
        self._system.cancelDeleteOnExit(self._at(name))


class TemporaryFolder(OwnedFolder):
    """A new folder that is deleted on application exit unless it is removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, f"{prefix}-")
        self._system.mkdirs(self._at(""))
        self._system.deleteOnExit(self._at(""))


def read_files(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read files with Spark's ``binaryFile`` source, adding zero-byte files as rows with only ``path`` populated."""
    files_df = spark.read.load(path, format="binaryFile", **options)
    # The scan silently skips empty files. Spark's file listing includes them, so convert it to a DataFrame in the JVM.
    jvm = spark._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files_df._jdf.inputFiles()
    )
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(uris, jvm.Encoders.STRING()).toDF(), spark
    )
    paths_df = uris_df.selectExpr(f"{uri_to_path_sql('value')} AS path")
    return files_df.unionByName(
        paths_df.join(files_df, "path", "left_anti"), allowMissingColumns=True
    )


def uri_to_path_sql(uri_expr: str) -> str:
    """Return SQL that decodes a URI, such as ``_metadata.file_path``, to match the ``path`` column of ``read_files``."""
    return f"replace(url_decode(replace({uri_expr}, '+', '%2B')), ':///', ':/')"


def _relative_name(status, pattern: str) -> str:
    """Return the trailing path segments that correspond to the glob pattern."""
    return "/".join(status.getPath().toString().split("/")[-pattern.count("/") - 1 :])
