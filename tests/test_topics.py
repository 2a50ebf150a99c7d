"""Tests for topic URIs and conversion to and from Spark's Kafka connector schema."""

import json
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows
from tests.samples import at, make_record, topic
from tripflow.sources.topics import (
    ORIGIN_PARTITIONS,
    ConsumerBacklog,
    from_kafka_rows,
    open_topic,
    to_kafka_rows,
)


def test_kafka_uri_is_parsed_into_brokers_topic_and_options(spark):
    source = open_topic(
        spark, "kafka://one.invalid:9092,two.invalid:9092/source?minPartitions=6"
    )
    assert source.read_options(max_intake=500) == {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "subscribe": "source",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": "500",
        "minPartitions": "6",
    }
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic(spark, "kafka://one.invalid:9092")


def test_kafka_round_trip_preserves_origin_metadata(spark):
    sent_df = to_kafka_rows(
        topic(spark, [make_record(7, "{}", at(microseconds=5), partition=2)])
    )
    broker_metadata = {
        "partition": F.lit(0),
        "offset": F.lit(99).cast("long"),
        "timestamp": F.lit(at()),
    }
    received_df = sent_df.withColumns(broker_metadata)
    assert_rows(
        from_kafka_rows(received_df),
        [(ORIGIN_PARTITIONS + 2, 7, at(microseconds=5), b"{}")],
    )

    no_headers_df = received_df.withColumn(
        "headers", F.when(F.lit(False), F.col("headers"))
    )
    assert_rows(from_kafka_rows(no_headers_df), [(0, 99, at(), b"{}")])


@pytest.mark.usefixtures("spark")
def test_backlog_reads_start_from_committed_offsets():
    mock_spark = mock.Mock()
    source = open_topic(mock_spark, "kafka://one.invalid:9092/source?partitions=3")
    backlog = ConsumerBacklog(source, {1: 70, ORIGIN_PARTITIONS: 5})
    backlog.read()
    backlog.stream()
    for reader in (mock_spark.read, mock_spark.readStream):
        options = reader.load.call_args.kwargs
        assert json.loads(options["startingOffsets"]) == {
            "source": {"0": -2, "1": 70, "2": -2}
        }
        assert "partitions" not in options
