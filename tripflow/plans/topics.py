"""Monitoring and data quality reports for the source and result topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import topic_health
from tripflow.operators.decoding import decode_requests, deduplicate_records
from tripflow.schemas import COORDINATES, RECORD_KEY
from tripflow.sources.inputs import read_table_repartitioned, read_table
from tripflow.workspace import collect_bounded


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode well-formed requests into typed columns, including those too incomplete to price.

    Intended for ad hoc analysis of the source topic. Unlike the stores, it includes phone numbers.
    """
    requests = decode_requests(
        deduplicate_records(read_table(spark, data_dir, "ride_requests"))
    )
    contact_columns = ["client_nom", "client_phone", "driver_nom", "driver_phone"]
    return requests.filter(F.col("message").isNotNull()).select(
        *RECORD_KEY,
        "msg_time",
        "confort",
        "prix_base_per_km",
        *COORDINATES,
        *contact_columns
    )


def dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate requests by the hash of their raw payload.

    ``records`` counts how often a payload was published, and ``deliveries`` how often it was
    received. The earliest record of each group is kept. Payloads are not decoded.
    """
    return topic_health.deduplicate_by_value(
        read_table(spark, data_dir, "ride_requests")
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types on both topics to detect schema drift.

    Topics enforce no schema, so a renamed key or quoted number first appears here, as a rare path
    with its first-seen time. Paths go two levels deep, as in ``properties-client.latitude``.
    """
    requests, results = (
        read_table_repartitioned(spark, data_dir, table).withColumn(
            "topic_name", F.lit(topic)
        )
        for topic, table in (("source", "ride_requests"), ("result", "ride_results"))
    )
    return topic_health.profile_json_fields(requests.union(results))


def intake_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, skipped, malformed and incomplete requests per hour.

    Every record has exactly one status, so the four counts reconcile with the total record count.
    """
    return topic_health.hourly_intake_counts(
        read_table_repartitioned(spark, data_dir, "ride_requests")
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume and consumer group lag for each partition of the source topic.

    Offsets have gaps, so lag is a count of unread records rather than an offset difference. If a
    group has no committed offset for a partition, all records in that partition count as unread.
    """
    commits = collect_bounded(
        read_table(spark, data_dir, "consumer_offsets"), "committed offsets"
    )
    return topic_health.measure_lag(
        read_table(spark, data_dir, "ride_requests"), commits
    )


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find priced messages over ten minutes late and flag those whose hourly window had closed.

    Lateness is measured against the maximum event time of preceding records in the partition. The
    result shows the watermark delay that hourly revenue needs, and what a shorter delay would drop.
    """
    return topic_health.find_late_records(read_table(spark, data_dir, "ride_results"))
