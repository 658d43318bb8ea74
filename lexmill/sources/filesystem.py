"""A minimal wrapper around the Hadoop FileSystem API for any path that Spark can read."""

import json
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._system.getFileStatus(self._path).isDirectory()

    def count(self, pattern: str) -> int:
        """Count the directory entries matching a glob pattern. Return 0 if this is a file."""
        glob_filter = self.spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        return (
            len(self._system.listStatus(self._path, glob_filter))
            if self.is_folder()
            else 0
        )

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves identically in every process."""
        return self._system.makeQualified(self._path).toString()

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def version(self) -> str:
        """Return a version string that changes when files are added, removed or rewritten."""
        summary = self._system.getContentSummary(self._path)
        mtime = self._system.getFileStatus(self._path).getModificationTime()
        return f"{summary.getFileCount()} files, {summary.getLength()} bytes, modified {mtime}"

    def row_groups(self) -> int:
        """Return this Parquet file's row group count, which limits its read parallelism."""
        parquet = self.spark._jvm.org.apache.parquet.hadoop
        file = parquet.util.HadoopInputFile.fromPath(self._path, self._system.getConf())
        with closing(parquet.ParquetFileReader.open(file)) as reader:
            return reader.getRowGroups().size()

    def touch(self) -> None:
        """Create an empty file, which must not exist yet."""
        self._system.create(self._path, False).close()

    def write_json(self, content: Mapping[str, object]) -> None:
        """Atomically create a small JSON file, which must not exist yet."""
        temp_file = Location(
            self.spark, f"{self._path.getParent().toString()}/_{uuid4().hex}"
        )
        with closing(self._system.create(temp_file._path, False)) as stream:
            stream.write(json.dumps(content, indent=2).encode())
        temp_file.rename(self)

    def read_json(self) -> dict:
        """Read and parse a small JSON file."""
        with closing(self._system.open(self._path)) as stream:
            return json.loads(stream.readAllBytes())

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator["Location"]:
        """Create a uniquely named subdirectory and delete it on exit."""
        temp_dir = self / f"{prefix}-{uuid4().hex}"
        temp_dir.make_folder()
        try:
            yield temp_dir
        finally:
            self._system.delete(temp_dir._path, True)

    def rename(self, target: "Location") -> None:
        """Move this file or directory to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")
