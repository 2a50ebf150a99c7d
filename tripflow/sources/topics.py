"""Kafka-backed and file-backed message topics, and other streaming file sources."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.operators.topic_health import is_unread
from tripflow.schemas import RECORD, RECORD_KEY
from tripflow.sources.files import FileSystemDirectory, file_stream_reader
from tripflow.sources.layouts import record_layout
from tripflow.sources.tables import AppendTable

KAFKA_SCHEME = "kafka://"
_ORIGIN_HEADER = "tripflow-origin"
# Added to the partition number from the origin header so that, on a topic shared with other
# producers, the record's key cannot collide with that of a record without the header.
ORIGIN_PARTITIONS = 1_000_000
_EARLIEST_OFFSET = -2  # The connector's sentinel for "earliest" in startingOffsets.


class StreamSource(Protocol):
    """An unbounded source that supports batch and streaming reads."""

    def read(self) -> DataFrame:
        """Read all currently available rows as a batch."""

    def stream(self, max_intake: int | None = None) -> DataFrame:
        """Stream from the start, with at most ``max_intake`` files or offsets per micro-batch."""


class Topic(StreamSource, Protocol):
    """A writable stream source of records (``schemas.RECORD``)."""

    def prepare(self) -> None:
        """Initialize the topic so that it is readable before anything has been published."""

    def publish(self, records: DataFrame) -> None:
        """Publish distinct records with keys that are stable across retries."""


class FileSource:
    """A landing directory of Parquet files with a fixed schema, or a single Parquet file."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self, max_intake: int | None = None) -> DataFrame:
        path = self.path
        if FileSystemDirectory(self.spark, path).is_file():
            # The streaming file source accepts a single file only as a glob pattern.
            parent, slash, name = path.rpartition("/")
            path = f"{parent}{slash}{{{name}}}"
        reader = file_stream_reader(self.spark, max_intake).schema(self.schema)
        return reader.parquet(path, recursiveFileLookup=True)


class FolderTopic(FileSource):
    """A topic backed by an append-only log of Parquet files. Publishing is idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, RECORD)
        self._log = AppendTable(spark, path, record_layout(RECORD))

    def prepare(self) -> None:
        FileSystemDirectory(self.spark, self.path).create()

    def publish(self, records: DataFrame) -> None:
        self._log.append_new(records)

    def published(self) -> DataFrame:
        """Return the published records. Unlike ``read``, treat a missing directory as empty."""
        return self._log.read().select(RECORD.names)


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Convert records to Kafka sink rows, with an origin header and no message key."""
    origin = F.concat_ws(":", *RECORD_KEY, F.unix_micros("msg_time")).cast("binary")
    header = F.struct(F.lit(_ORIGIN_HEADER).alias("key"), origin.alias("value"))
    return records.select(
        F.col("msg_value").alias("value"), F.array(header).alias("headers")
    )


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to records, preferring the origin header's key and timestamp."""
    headers = F.filter("headers", lambda header: header["key"] == _ORIGIN_HEADER)
    origin = F.split(F.get(headers, 0)["value"].cast("string"), ":")
    origin_partition = F.get(origin, 0).try_cast("int") + ORIGIN_PARTITIONS
    origin_timestamp = F.timestamp_micros(F.get(origin, 2).try_cast("long"))
    return kafka_df.select(
        F.coalesce(origin_partition, "partition").alias("msg_partition"),
        F.coalesce(F.get(origin, 1).try_cast("long"), "offset").alias("msg_offset"),
        F.coalesce(origin_timestamp, "timestamp").alias("msg_time"),
        F.col("value").alias("msg_value"),
    )


class KafkaTopic:
    """A topic on a Kafka broker. Requires the ``spark-sql-kafka-0-10`` package.

    Spark's Kafka sink provides at-least-once delivery. A record republished by a retry has the
    same origin header, so downstream jobs can deduplicate it by key.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        """Configure the connector with ``options``, such as ``minPartitions`` or security settings.

        The ``partitions`` option is not forwarded. It sets the partition count for ``starting_at``.
        """
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": servers, **(options or {})}
        self.partitions = int(self.options.pop("partitions", 0))

    def starting_at(self, positions: Mapping[int, int]) -> "KafkaTopic":
        """Return this topic starting at the given per-partition offsets, defaulting to earliest.

        The connector fails unless every partition is listed, so set the ``partitions`` option if
        the highest-numbered ones may have no offset. Offsets from origin headers do not refer to
        this broker and are ignored.
        """
        offsets = {
            p: offset for p, offset in positions.items() if p < ORIGIN_PARTITIONS
        }
        if not offsets:
            return self
        partitions = range(max(self.partitions, max(offsets) + 1))
        offsets_json = json.dumps(
            {self.name: {p: offsets.get(p, _EARLIEST_OFFSET) for p in partitions}}
        )
        options = self.options | {"startingOffsets": offsets_json}
        return KafkaTopic(
            self.spark, options["kafka.bootstrap.servers"], self.name, options
        )

    def read_options(self, max_intake: int | None = None) -> dict[str, str]:
        """Build the Kafka source options, starting from the earliest offsets by default."""
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        if max_intake:
            options["maxOffsetsPerTrigger"] = str(max_intake)
        return options | self.options

    def read(self) -> DataFrame:
        return from_kafka_rows(
            self.spark.read.load(format="kafka", **self.read_options())
        )

    def stream(self, max_intake: int | None = None) -> DataFrame:
        options = self.read_options(max_intake)
        return from_kafka_rows(self.spark.readStream.load(format="kafka", **options))

    def prepare(self) -> None:
        """Do nothing, since topics are created on the broker."""

    def publish(self, records: DataFrame) -> None:
        to_kafka_rows(records).write.save(
            format="kafka", topic=self.name, **self.options
        )


@dataclass(frozen=True)
class ConsumerBacklog:
    """The unread records of a topic, starting at a consumer group's offsets (``positions``).

    Kafka reads seek to those offsets, and file reads skip earlier data using Parquet statistics.
    """

    topic: StreamSource
    positions: Mapping[int, int]

    def read(self) -> DataFrame:
        return self._source().read().filter(is_unread(self.positions))

    def stream(self, max_intake: int | None = None) -> DataFrame:
        return self._source().stream(max_intake).filter(is_unread(self.positions))

    def _source(self) -> StreamSource:
        is_kafka = isinstance(self.topic, KafkaTopic)
        return self.topic.starting_at(self.positions) if is_kafka else self.topic


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open a topic at ``kafka://host:port[,host:port]/name[?option=value&...]`` or a directory."""
    if not location.startswith(KAFKA_SCHEME):
        return FolderTopic(spark, location)
    url = urlsplit(location)
    name = url.path.strip("/")
    if not (url.netloc and name):
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic, got {location!r}")
    return KafkaTopic(spark, url.netloc, name, dict(parse_qsl(url.query)))
