"""Basic file operations on any Hadoop-compatible file system."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from ledgerwing.errors import StorageError


@dataclass(frozen=True)
class Location:
    """A path or URI, resolved with the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def parent(self) -> "Location":
        _, path = self._resolve()
        return Location(self.spark, path.getParent().toString())

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def size(self) -> int:
        """Return the total size in bytes of the files under this path; 0 if it does not exist."""
        file_system, path = self._resolve()
        return (
            file_system.getContentSummary(path).getLength()
            if file_system.exists(path)
            else 0
        )

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory; empty if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(path)
        )

    def touch(self) -> None:
        """Create an empty file unless the path already exists."""
        file_system, path = self._resolve()
        file_system.createNewFile(path)

    def rename(self, destination: "Location") -> None:
        """Move this directory to ``destination``, which must not exist."""
        file_system, path = self._resolve()
        _, new_path = destination._resolve()
        if file_system.exists(new_path) or not file_system.rename(path, new_path):
            raise StorageError(f"could not move {self.path} to {destination.path}")

    def delete(self) -> None:
        """Delete this directory recursively. Use only on directories the current job created."""
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def delete_on_exit(self) -> None:
        """Delete this directory on application exit, with the same caveat as :meth:`delete`."""
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        file_system = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return file_system, file_system.makeQualified(path)
