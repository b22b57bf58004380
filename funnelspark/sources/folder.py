"""Directory listing and small-file I/O on any file system accessible to Spark."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._apache = spark._jvm.org.apache
        self._new_path = self._apache.hadoop.fs.Path
        root = self._new_path(path)
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(root).toString()

    def names(self, pattern: str) -> list[str]:
        """List the names that match a glob pattern, in alphabetical order."""
        matches = self._files.globStatus(self._child(pattern))
        if not matches:
            return []
        # Fetch the listing as one '{a,b,c}' string to avoid several Py4J calls per file.
        paths = self._apache.hadoop.fs.FileUtil.stat2Paths(matches)
        listing = self._apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        return sorted(listing.removeprefix(f"{self.path}/").split(f",{self.path}/"))

    def has(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        target_path = self._child(name)
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")
