"""File system operations that Spark's readers and writers do not provide."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def make_staging_name() -> str:
    """Return a unique name for staged output, prefixed so that Spark's readers ignore it."""
    return f"_draft-{uuid.uuid4().hex}"


class Folder:
    """A directory on a Hadoop-compatible file system. All entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def is_on_local_disk(self) -> bool:
        """Return whether the directory is on the local file system."""
        return self._files.getUri().getScheme() == "file"

    def exists(self, name: str = "") -> bool:
        """Return whether an entry (by default, the directory itself) exists."""
        return self._files.exists(self._resolve(name))

    def create(self, name: str = "") -> None:
        """Create a subdirectory (by default, the directory itself) if it does not exist."""
        self._files.mkdirs(self._resolve(name))

    def size(self) -> int:
        """Return the total size in bytes of the data at this path."""
        return self._files.getContentSummary(self._resolve("")).getLength()

    def names(self, name: str = "") -> list[str]:
        """Return a subdirectory's sorted entry names, excluding those Spark treats as hidden."""
        if not self.exists(name):
            return []
        statuses = self._files.listStatus(self._resolve(name))
        entries = (status.getPath().getName() for status in statuses)
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination exists. Atomic except on object stores."""
        if self.exists(new_name):
            raise FileExistsError(self / new_name)
        if not self._files.rename(self._resolve(name), self._resolve(new_name)):
            raise OSError(f"could not move {self / name} to {self / new_name}")

    def discard(self, name: str) -> None:
        """Recursively delete an entry that the caller created during this run."""
        if not name:
            raise ValueError("only an entry of the folder can be discarded")
        self._files.delete(self._resolve(name), True)

    def discard_at_exit(self, name: str) -> None:
        """Mark an entry that the caller just created for deletion when the application exits."""
        self._files.deleteOnExit(self._resolve(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically write a small UTF-8 file. The file must not already exist."""
        staging_name = make_staging_name()
        stream = self._files.create(self._resolve(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._files.mkdirs(self._resolve(name).getParent())
        self.rename(staging_name, name)

    def _resolve(self, name: str) -> JavaObject:
        return self._hadoop_path(self / name)
