"""Topic health metrics: duplicates, schema drift, rejected records, consumer lag and late data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tripflow.functions.columns import bind
from tripflow.functions.json_text import (
    allow_duplicate_json_keys,
    members,
    object_tree,
    outline,
    outline_member_type,
)
from tripflow.functions.times import (
    HOUR_SECONDS,
    SECOND_MICROS,
    hour_start,
    period_number,
)
from tripflow.operators.decoding import (
    STATUSES,
    decode_requests,
    message_text,
    deduplicate_by_record_key,
)
from tripflow.schemas import RECORD_KEY
from tripflow.workspace import materialize

BLOCK_OFFSETS = 2**20


def content_id(value_col: str = "msg_value") -> Column:
    """Return a content-based ID: the SHA-256 hex digest of the column's bytes."""
    return F.sha2(value_col, 256)


def deduplicate_by_value(records: DataFrame) -> DataFrame:
    """Return the earliest record for each distinct value, with record and delivery counts."""
    deliveries = (
        records.filter(F.col("msg_value").isNotNull())
        .groupBy(*RECORD_KEY, "msg_time", content_id().alias("content_id"))
        .count()
    )
    deduplicated = deliveries.groupBy("content_id").agg(
        F.min(F.struct("msg_time", *RECORD_KEY)).alias("first"),
        F.count("*").alias("records"),
        F.sum("count").alias("deliveries"),
        F.max("msg_time").alias("last_time"),
    )
    first_cols = [f"first.{name}" for name in (*RECORD_KEY, "msg_time")]
    return deduplicated.select(
        "content_id", *first_cols, "records", "deliveries", "last_time"
    )


def _typed_paths(tree: Column) -> Column:
    """Return distinct (key_path, json_type) pairs from the top two levels of an object outline."""

    def get_entries(value: Column) -> Column:
        return F.coalesce(F.map_entries(members(value)), F.array())

    def to_field(path: Column, value: Column) -> Column:
        return F.struct(
            path.alias("key_path"), outline_member_type(value).alias("json_type")
        )

    def flatten_entry(parent: Column) -> Column:
        children = F.transform(
            get_entries(parent["value"]),
            lambda child: to_field(
                F.concat_ws(".", parent["key"], child["key"]), child["value"]
            ),
        )
        return F.concat(F.array(to_field(parent["key"], parent["value"])), children)

    paths = F.array_distinct(F.flatten(F.transform(get_entries(tree), flatten_entry)))
    return F.when(tree.isNotNull(), paths)


def profile_json_fields(records: DataFrame) -> DataFrame:
    """Return each key path and JSON type per ``topic_name``, with its share of JSON objects.

    Producers use few distinct schemas, so records are counted by structural outline and only the
    outlines are parsed.
    """
    allow_duplicate_json_keys(records.sparkSession)
    outlines = (
        deduplicate_by_record_key(
            records, "topic_name", "msg_time", outline(message_text()).alias("outline")
        )
        .groupBy("topic_name", "outline")
        .agg(
            F.count("*").alias("records"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )
    fields = bind(object_tree(F.col("outline")), _typed_paths)
    schemas = materialize(outlines.withColumn("shape", fields)).filter(
        F.col("shape").isNotNull()
    )
    topics = schemas.groupBy("topic_name").agg(F.sum("records").alias("records"))
    counts_by_topic = topics.select(
        F.map_from_entries(F.collect_list(F.struct("*")))
    ).scalar()
    return (
        schemas.select("*", F.inline("shape"))
        .groupBy("topic_name", "key_path", "json_type")
        .agg(
            F.sum("records").alias("records"),
            (F.sum("records") / counts_by_topic[F.col("topic_name")]).alias("share"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def hourly_intake_counts(records: DataFrame) -> DataFrame:
    """Count request deliveries, distinct records and records per status for each hour."""
    hour = hour_start("msg_time").alias("window_start")
    deliveries = decode_requests(records).groupBy(*RECORD_KEY, hour, "status").count()
    return deliveries.groupBy("window_start").agg(
        F.sum("count").alias("deliveries"),
        F.count("*").alias("records"),
        *(F.count_if(F.col("status") == status).alias(status) for status in STATUSES),
    )


def get_committed_offsets(commits: Sequence[Row], group: str) -> dict[int, int]:
    """Return a consumer group's next offset to read for each partition with a commit."""
    return {
        row.msg_partition: row.next_offset for row in commits if row.group_name == group
    }


def is_unread(offsets: Mapping[int, int]) -> Column:
    """Check whether a record is at or past the committed offset, or its partition has no commit."""
    # Unlike a map lookup, plain comparisons can be pushed down to skip fully consumed files.
    filters = (
        f"(msg_partition <> {p:d} OR msg_offset >= {offset:d})"
        for p, offset in offsets.items()
    )
    return F.expr(" AND ".join(filters) or "true")


def measure_lag(records: DataFrame, commits: Sequence[Row]) -> DataFrame:
    """Compute throughput and consumer lag for each consumer group and partition."""
    groups = sorted({row.group_name for row in commits})
    unread_by = [
        F.when(is_unread(get_committed_offsets(commits, group)), group)
        for group in groups
    ]
    size_bytes = F.coalesce(F.octet_length("msg_value"), F.lit(0))
    minute_stats = (
        deduplicate_by_record_key(records, "msg_time", size_bytes.alias("bytes"))
        .groupBy(
            "msg_partition",
            period_number("msg_time", 60).alias("minute"),
            F.array(*unread_by).cast("array<string>").alias("unread_by"),
        )
        .agg(
            F.count("*").alias("records"),
            F.sum("bytes").alias("bytes"),
            F.min("msg_time").alias("oldest"),
        )
    )
    unread = F.array_contains("unread_by", F.col("group_name"))
    return (
        minute_stats.withColumns(
            {
                "load": F.sum("records").over(
                    Window.partitionBy("msg_partition", "minute")
                )
            }
        )
        .withColumn("group_name", F.explode(F.lit(groups).cast("array<string>")))
        .groupBy("group_name", "msg_partition")
        .agg(
            F.sum("records").alias("records"),
            F.max("load").alias("peak_per_minute"),
            F.sum(F.when(unread, F.col("records")).otherwise(0)).alias("lag_records"),
            F.sum(F.when(unread, F.col("bytes")).otherwise(0)).alias("lag_bytes"),
            F.min(F.when(unread, F.col("oldest"))).alias("oldest_unread"),
        )
    )


def with_high_watermark(
    records: DataFrame, block_offsets: int = BLOCK_OFFSETS
) -> DataFrame:
    """Return each record's time and ``high_time``, the max time at lower offsets in its partition.

    A window over a whole topic partition would run in a single task, so offsets are bucketed into
    blocks. One window computes the running maximum within each block, and a second window over the
    block maxima propagates it across blocks.
    """
    block_keys = ["msg_partition", "block"]
    bucketed = deduplicate_by_record_key(records, "msg_time").withColumn(
        "block", F.expr(f"msg_offset div {block_offsets:d}")
    )
    frame = (Window.unboundedPreceding, -1)
    cross_block_window = (
        Window.partitionBy("msg_partition").orderBy("block").rowsBetween(*frame)
    )
    in_block_window = (
        Window.partitionBy(block_keys).orderBy("msg_offset").rowsBetween(*frame)
    )
    prior_max = (
        bucketed.groupBy(block_keys)
        .agg(F.max("msg_time").alias("latest"))
        .select(*block_keys, F.max("latest").over(cross_block_window).alias("carried"))
    )
    high_time = F.greatest("carried", F.max("msg_time").over(in_block_window))
    return bucketed.join(prior_max, block_keys).select(
        *RECORD_KEY, "msg_time", high_time.alias("high_time")
    )


def find_late_records(records: DataFrame, allowed_seconds: int = 600) -> DataFrame:
    """Return records more than ``allowed_seconds`` behind their partition's high watermark."""
    lateness_micros = F.unix_micros("high_time") - F.unix_micros("msg_time")
    hour_end = (period_number("msg_time", HOUR_SECONDS) + 1) * HOUR_SECONDS
    return (
        with_high_watermark(records)
        .filter(lateness_micros > allowed_seconds * SECOND_MICROS)
        .withColumn("late_seconds", F.floor(lateness_micros / SECOND_MICROS))
        .withColumn(
            "hour_closed", F.unix_seconds("high_time") >= hour_end + allowed_seconds
        )
    )
