"""Readers for externally written JSON files: request lines and single-document archive objects.

Both are read as plain text and decoded later, so a malformed line or file can be quarantined
with its file name and raw content.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.sources.files import FileSystemDirectory, file_stream_reader


def read_request_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name`` and ``line_text`` for every line in a file or directory tree."""
    lines = spark.read.text(path, recursiveFileLookup=True)
    return lines.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line_text"),
    )


class ObjectFolder:
    """A batch and streaming source of uploads (``schemas.UPLOAD``) from an archive of JSON files.

    The upload ID is a hash of the body and the path relative to the archive root, so IDs stay
    stable when the archive is copied to another location.
    """

    def __init__(self, spark: SparkSession, path: str, lines: bool = False):
        """Treat each file as one document, or as JSON Lines if ``lines`` is true."""
        self.spark = spark
        self.path = path
        self.lines = lines
        self._options = {"wholetext": not lines, "recursiveFileLookup": True}

    def read(self) -> DataFrame:
        return self._as_uploads(self.spark.read.text(self.path, **self._options))

    def stream(self, max_per_trigger: int | None = None) -> DataFrame:
        reader = file_stream_reader(self.spark, max_per_trigger)
        return self._as_uploads(reader.text(self.path, **self._options))

    def newest_days(self) -> list["ObjectFolder"]:
        """List date partitions written by ingestion, newest first. Other archives have none."""
        partitions = FileSystemDirectory(self.spark, self.path).names(
            "trip_date=[0-9]*"
        )
        return [
            ObjectFolder(self.spark, f"{self.path}/{partition}", self.lines)
            for partition in partitions[::-1]
        ]

    def _as_uploads(self, text_df: DataFrame) -> DataFrame:
        file_path = F.col("_metadata.file_path")
        depth = FileSystemDirectory(self.spark, self.path).depth()
        relative_path = F.regexp_replace(
            file_path, f"^[^/]*(//[^/]*)?(/[^/]*){{{depth}}}", ""
        )
        return text_df.select(
            F.xxhash64(relative_path, "value").alias("upload_id"),
            file_path.alias("object_name"),
            F.col("_metadata.file_modification_time").alias("uploaded_at"),
            F.col("value").alias("body"),
        )
