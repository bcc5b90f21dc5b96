"""Hadoop FileSystem helpers for paths and small text files."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the same Hadoop connectors as Spark's readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        """Return whether the path is an existing directory."""
        return self._system.isDirectory(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._hadoop_path).getLength()

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._system.globStatus((self / pattern)._hadoop_path) or []
        prefix_length = len(self.qualified()) + 1
        return sorted(
            status.getPath().toString()[prefix_length:] for status in statuses
        )

    def holds(self, pattern: str) -> bool:
        """Return whether any entry matches a glob pattern."""
        return len(self._system.globStatus((self / pattern)._hadoop_path) or []) > 0

    def remove(self) -> None:
        """Recursively delete a directory created by this application."""
        self._system.delete(self._hadoop_path, True)

    def remove_on_exit(self) -> None:
        """Mark a scratch directory created by this application for deletion on exit."""
        self._system.deleteOnExit(self._hadoop_path)

    def signature(self) -> str:
        """Return a fingerprint that changes when a file at or under this path is added, deleted or modified."""
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        return str(
            files_df.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()[0]
        )

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file."""
        stream = self._system.create(self._hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
