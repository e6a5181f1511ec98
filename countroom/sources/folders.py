"""Lightweight file and directory operations on any filesystem configured for Spark."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_type(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._files.exists(self._child(name))

    def create(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._files.mkdirs(self._child(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._files.globStatus(self._child(pattern)) or []
        return sorted(
            status.getPath().toString().removeprefix(f"{self.uri}/")
            for status in statuses
        )

    def size_of(self, name: str) -> int:
        """Return the total size in bytes of all files under a subdirectory."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        """Atomically write a small file that must not already exist."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(f"{self.uri}/{name}")

    def _child(self, name: str):
        return self._path_type(self._path, name)


class OwnedFolder(Folder):
    """A uniquely named temporary directory. Only the object that created it may delete it."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str) -> None:
        super().__init__(spark, f"{parent_dir}/{prefix}-{uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory immediately instead of at application exit."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
