"""File operations missing from the DataFrame API, for any file system configured in Spark."""

import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for `location`."""
    path = getattr(spark._jvm, _PATH_CLASS)(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


class Folder:
    """A directory whose contents are accessed by relative path."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._new_path = getattr(spark._jvm, _PATH_CLASS)
        self._fs, root = hadoop_path(spark, location)
        self.location = self._fs.makeQualified(root).toString().rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def is_file(self, name: str) -> bool:
        return self._fs.isFile(self._resolve(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        matches = self._fs.globStatus(self._resolve(pattern)) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(m.getPath().toString().split("/")[-depth:]) for m in matches
        )

    def descendants(self, name: str) -> list[str]:
        """Recursively list the relative paths of all files and directories under `name`."""
        children = self.find(f"{name}/*")
        return children and children + self.descendants(f"{name}/*")

    def data_files(self, name: str) -> Iterator[tuple[str, int, int]]:
        """Yield (relative path, size, modification time) for each file Spark reads for `name`."""
        is_file = self.is_file(name)
        for status in self._fs.listStatus(self._resolve(name)):
            basename = status.getPath().getName()
            relative_path = name if is_file else f"{name}/{basename}"
            if basename.startswith(("_", ".")) or basename.endswith("._COPYING_"):
                continue
            if status.isDirectory():
                yield from self.data_files(relative_path)
            else:
                yield relative_path, status.getLen(), status.getModificationTime()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically, without overwriting an existing one."""
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._resolve(name)):
            raise FileExistsError(self.path(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The destination must not exist."""
        target = self._resolve(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._resolve(name), target):
            raise OSError(f"cannot move {self.path(name)} to {self.path(new_name)}")

    def remove(self, name: str) -> None:
        """Delete a file or directory. Use only on paths the caller created in the current run."""
        self._fs.delete(self._resolve(name), True)

    def _resolve(self, name: str) -> JavaObject:
        return self._new_path(self.path(name))
