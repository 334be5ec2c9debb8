"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for a path, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._system.exists(self._path(path))

    def children(self, folder: str) -> list[str]:
        """List the names of a folder's direct children; empty if the folder does not exist."""
        if not self.exists(folder):
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        ]

    def contents(self, folder: str) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes of a folder."""
        summary = self._system.getContentSummary(self._path(folder))
        return summary.getFileCount(), summary.getLength()

    def release_at_exit(self, temp_folder: str) -> None:
        """Mark a folder just created by this application for deletion on exit."""
        self._system.deleteOnExit(self._path(temp_folder))

    def release(self, temp_folder: str) -> None:
        """Delete a folder immediately if it is marked for deletion on exit; otherwise no-op."""
        if self._system.cancelDeleteOnExit(self._path(temp_folder)):
            self._system.delete(self._path(temp_folder), True)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path(f"{path}.pending")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(path)):
            raise OSError(f"Could not create {path}")
