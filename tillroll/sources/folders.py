"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. This class never deletes or overwrites its contents."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._java = spark._jvm
        self._hadoop_path = self._java.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted entry names in this directory or the given subdirectory."""
        folder = self._hadoop_path(self / subdir)
        if not self._files.exists(folder):
            return []
        # Join the paths in the JVM, because one Py4J call per entry is slow for tables with thousands of loads.
        paths = self._java.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(folder)
        )
        listing = self._java.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def make_folder(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._files.mkdirs(self._hadoop_path(self / name))

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        source = self._hadoop_path(self / old_name)
        target = self._hadoop_path(self / new_name)
        if self._files.exists(target) or not self._files.rename(source, target):
            raise OSError(f"Could not rename {self / old_name} to {self / new_name}")

    def uri(self, name: str) -> str:
        """Return an entry's fully qualified URI, for consumers that treat paths without a scheme as local."""
        return self._files.makeQualified(self._hadoop_path(self / name)).toString()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small binary file."""
        stream = self._files.create(self._hadoop_path(self / name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
