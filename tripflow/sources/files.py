"""Utilities for any Hadoop-compatible file system (HDFS, object stores, local disks)."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Spark's default minimum split size. Parquet files are only split at row group boundaries.
_MIN_SPLIT_BYTES = 4 * 2**20


def file_stream_reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    """Return a file stream reader, optionally limited to ``max_files`` per micro-batch."""
    reader = spark.readStream
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


class FileSystemDirectory:
    """File system operations that tables need beyond Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._new_path(self._root, name) if name else self._root

    def qualified_path(self) -> str:
        """Return the fully qualified path, which resolves identically in every process."""
        return self._files.makeQualified(self._root).toString()

    def depth(self) -> int:
        """Return the number of path components from the file system root to this directory."""
        return self._files.makeQualified(self._root).depth()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._root)

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Yield the path of a new temporary subdirectory and delete it on exit."""
        temp_dir = self._path(f"tripflow-scratch-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._files.delete(temp_dir, True)

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._files.exists(self._path(name))

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._files.isFile(self._root)

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the entries matching a glob pattern, in path order."""
        matches = self._files.globStatus(self._path(pattern)) or []
        return [match.getPath().getName() for match in matches]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names(pattern)`` without fetching the others from the JVM."""
        matches = self._files.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def parquet_splits(self, name: str) -> int | None:
        """Return a Parquet file's maximum number of input splits, or None if it is not a file."""
        if not self._files.isFile(self._path(name)):
            return None
        status = self._files.getFileStatus(self._path(name))
        input_file_cls = getattr(
            self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        )
        reader_cls = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        with closing(
            reader_cls.open(input_file_cls.fromStatus(status, self._files.getConf()))
        ) as reader:
            return min(
                reader.getRowGroups().size(), status.getLen() // _MIN_SPLIT_BYTES + 1
            )

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.exists(new_name) or not self._files.rename(
            self._path(name), self._path(new_name)
        ):
            raise FileExistsError(self._path(new_name).toString())

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"_unfinished-{uuid.uuid4().hex}"
        with closing(self._files.create(self._path(temp_name), False)) as stream:
            stream.write(text.encode())
        self.move(temp_name, name)
