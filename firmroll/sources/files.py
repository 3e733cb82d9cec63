"""File system operations that Spark's readers and writers do not provide."""

import re
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


class HadoopFileSystem:
    """Wrapper around a location's Hadoop file system. Supports any URI that Spark can read."""

    def __init__(self, spark: SparkSession, location: str):
        self._context = spark.sparkContext
        self._path = getattr(self._context._jvm, "org.apache.hadoop.fs.Path")
        self._conf = self._context._jsc.hadoopConfiguration()
        self._fs = self._path(location).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        ]

    def size(self, uri: str) -> int:
        return self._fs.getFileStatus(self._path_of(uri)).getLen()

    def tail(self, uri: str, n_bytes: int) -> bytes:
        """Read the last ``n_bytes`` of a file, or the whole file if it is shorter."""
        path = self._path_of(uri)
        stream = self._fs.open(path)
        try:
            stream.seek(max(self._fs.getFileStatus(path).getLen() - n_bytes, 0))
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def move(self, source: str, destination: str) -> None:
        """Move a file or folder. The destination must not already exist."""
        self._fs.mkdirs(self._path(destination).getParent())
        self._rename_without_replacing(self._path(source), self._path(destination))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_once(self, path: str, text: str) -> bool:
        """Create a file atomically by renaming a temp file. Return False if the path exists."""
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        try:
            self._rename_without_replacing(temp_path, self._path(path))
        except (Py4JJavaError, OSError):
            if not self.exists(path):
                raise
            self._fs.delete(temp_path, False)
            return False
        return True

    def _path_of(self, uri: str):
        return self._path(getattr(self._context._jvm, "java.net.URI")(uri))

    def _rename_without_replacing(self, source, destination) -> None:
        """Use FileContext's no-overwrite rename if supported; otherwise check existence first."""
        uri = self._fs.getUri()
        if self._conf.get(f"fs.AbstractFileSystem.{uri.getScheme()}.impl"):
            hadoop = self._context._jvm.org.apache.hadoop.fs
            no_options = self._context._gateway.new_array(hadoop.Options.Rename, 0)
            file_context = hadoop.FileContext.getFileContext(uri, self._conf)
            file_context.rename(source, destination, no_options)
        elif self._fs.exists(destination) or not self._fs.rename(source, destination):
            raise OSError(f"could not create {destination}")

    def temporary_folder(self, parent: str) -> "TemporaryFolder":
        """Create a folder under ``parent`` that is deleted when the application exits."""
        path = f"{parent.rstrip('/')}/firmroll-{uuid4().hex}"
        self._fs.mkdirs(self._path(path))
        self._fs.deleteOnExit(self._path(path))
        return TemporaryFolder(path, self._fs, self._path(path))


class TemporaryFolder:
    """A temporary folder created by this run. The library never deletes any other folder."""

    def __init__(self, path: str, file_system, hadoop_path):
        self.path = path
        self._fs = file_system
        self._hadoop_path = hadoop_path

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)
        self._fs.cancelDeleteOnExit(self._hadoop_path)
