"""Directory listing and small-file I/O on any file system Spark is configured for."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class StoragePath:
    """A local, HDFS or object-store path, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location in every process."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether this path or glob pattern matches any file or directory."""
        return bool(self._files.globStatus(self._path))

    def contains(self, other: str) -> bool:
        """Return whether ``other`` is this path or one of its descendants."""
        return StoragePath(self._spark, other)._absolute().startswith(self._absolute())

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match ``pattern``."""
        matches = self._files.globStatus((self / pattern)._path) or []
        return sorted(status.getPath().toString() for status in matches)

    def any_data_file(self) -> str | None:
        """Return the name of one file at or under this path that Spark would read, if any."""
        for match in self._files.globStatus(self._path) or []:
            file_iterator = self._files.listFiles(match.getPath(), True)
            while file_iterator.hasNext():
                name = file_iterator.next().getPath().getName()
                if not name.startswith(("_", ".")):
                    return name
        return None

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small file to a temporary path, then rename it to avoid partial reads."""
        temp_path = StoragePath(self._spark, f"{self}.draft")._path
        with closing(self._files.create(temp_path, True)) as stream:
            stream.write(text.encode())
        if not self._files.rename(temp_path, self._path):
            raise OSError(f"could not create {self}")

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def delete(self) -> None:
        self._files.delete(self._path, True)

    def delete_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)

    def _absolute(self) -> str:
        return self.uri().rstrip("/") + "/"
