"""File utilities for the Hadoop file system that Spark is configured to use."""

import re
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[*?{}\[\]\\]", r"\\\g<0>", path)


class Folder:
    """A folder accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path_class = sc._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(path)
        self._file_system = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self.uri: str = self._file_system.makeQualified(hadoop_path).toString()

    def child(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def exists(self, name: str) -> bool:
        return self._file_system.exists(self._path(name))

    def names(self, name: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path(name))
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted basenames of all paths matching a glob pattern."""
        statuses = self._file_system.globStatus(
            self._path_class(f"{escape_glob(self.uri)}/{pattern}")
        )
        return sorted(status.getPath().getName() for status in statuses or ())

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._file_system.getContentSummary(
            self._path_class(self.uri)
        ).getLength()

    def read_text(self, name: str) -> str:
        with closing(self._file_system.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid4().hex}"
        self.overwrite_text(temp_name, text)
        self._file_system.mkdirs(self._path(name).getParent())
        if self.exists(name) or not self._file_system.rename(
            self._path(temp_name), self._path(name)
        ):
            raise FileExistsError(f"Another writer has created {self.child(name)}.")

    def overwrite_text(self, name: str, text: str) -> None:
        with closing(self._file_system.create(self._path(name), True)) as stream:
            stream.write(text.encode())

    def _path(self, name: str):
        return self._path_class(self.child(name))


class OwnedFolder(Folder):
    """A uniquely named subfolder created by this object. Only owned folders can be deleted."""

    def __init__(self, parent: Folder, prefix: str):
        self._path_class = parent._path_class
        self._file_system = parent._file_system
        self.name = f"{prefix}-{uuid4().hex[:12]}"
        self.uri = parent.child(self.name)
        self._file_system.mkdirs(self._path_class(self.uri))

    def remove(self) -> None:
        self._file_system.delete(self._path_class(self.uri), True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path_class(self.uri))
