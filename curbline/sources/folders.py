"""Directory operations on any file system Spark supports: HDFS, an object store or a local disk."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory wrapper for listing and small text file I/O via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(path)
        self._system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._system.makeQualified(path)
        self.path: str = self._path.toString()

    def child(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def holds(self, name: str) -> bool:
        return self._system.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._system.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def data_files(self) -> dict[str, int]:
        """Return the size in bytes of each file that Spark would read here, sorted by name."""
        files = (
            status for status in self._system.listStatus(self._path) if status.isFile()
        )
        sizes = sorted(
            (status.getPath().getName(), status.getLen()) for status in files
        )
        return {name: size for name, size in sizes if not name.startswith(("_", "."))}

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._entry(name))
        try:
            io_utils = getattr(self._spark._jvm, "org.apache.commons.io.IOUtils")
            return io_utils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename an entry, creating parent directories as needed. ``target`` must not exist."""
        destination = self._entry(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._entry(source), destination):
            raise OSError(f"could not rename {source} to {target} in {self.path}")

    def _entry(self, name: str):
        return self._new_path(f"{self.path}/{name}")


class NewFolder(Folder):
    """A directory that did not exist before this run, so the run can safely delete it."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self._system.exists(self._path):
            raise FileExistsError(self.path)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self.create()
        self._system.deleteOnExit(self._path)
