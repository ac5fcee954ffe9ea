"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder path accessible from every node in the cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme of the file system that Spark resolves it to."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        return (
            [status.getPath().getName() for status in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )

    def make_folder(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small file atomically. An existing file is never overwritten."""
        folder, _, name = self._text.rpartition("/")
        temp_file = SharedPath(self.spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename_to(self)

    def rename_to(self, target: SharedPath) -> None:
        """Rename the file or folder to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")


class ManagedFolder(SharedPath):
    """A uniquely named temporary folder owned by this process. The library never deletes any other kind of path."""

    def __init__(self, parent: SharedPath, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder immediately instead of on application exit."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
