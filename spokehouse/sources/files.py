"""File operations that Spark's readers and writers do not provide.

They use the session's Hadoop file systems, so they work wherever Spark can write a table.
"""

import re
import uuid

from pyspark.sql import SparkSession


class FileSystemClient:
    """File operations on any path accessible to `spark`."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._jvm.org.apache.hadoop.fs.Path

    def _open(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of the file at `path`, or of all files under it if it is a directory."""
        fs, hadoop_path = self._open(path)
        return sum(
            fs.getContentSummary(status.getPath()).getLength()
            for status in fs.globStatus(hadoop_path) or []
        )

    def is_file(self, path: str) -> bool:
        """Return whether `path` is a file."""
        fs, hadoop_path = self._open(path)
        return fs.isFile(hadoop_path)

    def find(self, base_dir: str, pattern: str) -> list[str]:
        """Return the sorted relative paths under `base_dir` that match the glob `pattern`."""
        fs, hadoop_path = self._open(f"{escape_glob(base_dir)}/{pattern}")
        depth = pattern.count("/") + 1
        matches = [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        ]
        return sorted("/".join(path.split("/")[-depth:]) for path in matches)

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        fs, hadoop_path = self._open(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small file to a temporary path and rename it, so that readers never see a partial write."""
        fs, temp_path = self._open(f"{path}.draft")
        stream = fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(f"{path}.draft", path)

    def rename(self, path: str, new_path: str) -> None:
        """Move a file or directory to `new_path`, which must not already exist."""
        fs, source = self._open(path)
        destination = self._path(new_path)
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(source, destination):
            raise OSError(f"Could not move {path} to {new_path}.")

    def new_folder(self, parent: str, prefix: str) -> "OwnFolder":
        """Create a uniquely named directory under `parent`."""
        return OwnFolder(*self._open(f"{parent}/{prefix}-{uuid.uuid4().hex}"))


class OwnFolder:
    """A directory created by this run. It is the only kind of path that the library ever deletes."""

    def __init__(self, fs, hadoop_path):
        self._system, self._location = fs, hadoop_path
        self._system.mkdirs(hadoop_path)
        self.path: str = hadoop_path.toString()

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._location, True)

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
