"""Small-file I/O on any Hadoop-compatible file system (HDFS, object stores, local disk)."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`, using the cluster's configuration and credentials."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


class Location:
    """A file, or a directory whose entries are accessed by relative path."""

    def __init__(self, spark: SparkSession, path: str):
        self._files, self._path = hadoop_path(spark, path)

    def _child(self, name: str) -> JavaObject:
        return self._path.suffix(f"/{name}")

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def paths(self, pattern: str) -> list[str]:
        """List the files and directories that match a relative glob pattern."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._child(pattern)) or []
        ]

    def names(self, pattern: str) -> list[str]:
        return [path.rpartition("/")[2] for path in self.paths(pattern)]

    def has_match(self, pattern: str) -> bool:
        return bool(self._files.globStatus(self._child(pattern)))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish(name, text.encode("utf-8"))

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was published by another writer"
            )
