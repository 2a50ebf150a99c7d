"""Pricing jobs that turn requests from the source topic or files into priced messages."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.json_text import top_level_keys
from tripflow.functions.numbers import money_sum
from tripflow.operators import pricing
from tripflow.operators.decoding import (
    decode_requests,
    deduplicate_records,
    is_valid,
    deduplicate_by_record_key,
    published_trips,
    rejected_records,
)
from tripflow.operators.repair import repair_requests
from tripflow.operators.topic_health import content_id, get_committed_offsets
from tripflow.schemas import COMMITTED_OFFSET, DOUBLE, INT, LONG, RECORD_KEY, struct
from tripflow.sources import stores
from tripflow.sources.files import FileSystemDirectory
from tripflow.sources.inputs import TableSource, read_table_repartitioned, read_table
from tripflow.sources.json_files import read_request_lines
from tripflow.sources.tables import AppendTable, VersionedTable
from tripflow.sources.topics import ConsumerBacklog, StreamSource, FolderTopic, Topic
from tripflow.workspace import (
    cached,
    collect_bounded,
    fan_out,
    resolve_output_dir,
    get_shared_dir,
    create_small_dataframe,
)

PRICED_COLUMNS = (
    *RECORD_KEY,
    "confort",
    "prix_base_per_km",
    "distance_km",
    "travel_cost",
)
_PROGRESS = struct(
    msg_partition=INT,
    start_offset=LONG,
    records=LONG,
    priced=LONG,
    revenue_eur=DOUBLE,
    next_offset=LONG,
)


def pricing_outputs(spark: SparkSession, root: str) -> tuple[FolderTopic, AppendTable]:
    """Return the result topic and request quarantine table, each in a subdirectory of ``root``."""
    quarantine = stores.record_quarantine_table(spark, f"{root}/rejected_requests")
    return FolderTopic(spark, f"{root}/results"), quarantine


def _build_output_writers(
    results: Topic, quarantine: AppendTable
) -> list[Callable[[DataFrame], None]]:
    return [
        lambda outcomes: results.publish(outcomes.filter(is_valid())),
        lambda outcomes: quarantine.append_new(rejected_records(outcomes)),
    ]


def run_pricing(requests: DataFrame, results: Topic, quarantine: AppendTable) -> None:
    """Publish every valid request with its distance and fare, and quarantine the rejected ones."""
    fan_out(
        pricing.pricing_outcomes(requests), *_build_output_writers(results, quarantine)
    )


def _progress_by_partition(outcomes: DataFrame) -> dict[int, tuple]:
    partition_stats = outcomes.groupBy("msg_partition").agg(
        F.count("*").alias("records"),
        F.count_if(is_valid()).alias("priced"),
        money_sum(F.when(is_valid(), F.col("travel_cost"))).alias("revenue_eur"),
        (F.max("msg_offset") + 1).alias("next_offset"),
    )
    return {
        row[0]: row[1:] for row in collect_bounded(partition_stats, "topic partitions")
    }


def read_committed_offsets(offsets: VersionedTable, group: str) -> dict[int, int]:
    """Return a consumer group's committed offsets, keyed by partition."""
    return get_committed_offsets(
        collect_bounded(offsets.read(), "committed offsets"), group
    )


def price_and_commit(
    backlog: DataFrame,
    group: str,
    offsets: VersionedTable,
    results: Topic,
    quarantine: AppendTable,
) -> dict[int, tuple]:
    """Price records, commit the consumer group's offsets and return per-partition statistics.

    Offsets are committed only after the results are written, and never decrease. A run that fails
    before the commit is retried from the previous offsets without publishing duplicates.
    """
    outcomes = pricing.pricing_outcomes(backlog)
    partition_stats, *_ = fan_out(
        outcomes, _progress_by_partition, *_build_output_writers(results, quarantine)
    )
    new_offsets = (
        (group, partition, next_offset)
        for partition, (*_, next_offset) in partition_stats.items()
    )
    commits = offsets.read().union(
        create_small_dataframe(offsets.spark, new_offsets, COMMITTED_OFFSET)
    )
    max_offset = F.max("next_offset").alias("next_offset")
    offsets.replace_all(commits.groupBy(*offsets.layout.key).agg(max_offset))
    return partition_stats


def price_backlog(
    requests: StreamSource,
    group: str,
    offsets: VersionedTable,
    results: Topic,
    quarantine: AppendTable,
) -> DataFrame:
    """Price a consumer group's backlog, commit its offsets and return progress by partition."""
    start_offsets = read_committed_offsets(offsets, group)
    partition_stats = price_and_commit(
        ConsumerBacklog(requests, start_offsets).read(),
        group,
        offsets,
        results,
        quarantine,
    )
    progress = {
        partition: (0, 0, None, offset) for partition, offset in start_offsets.items()
    } | partition_stats
    rows = (
        (partition, start_offsets.get(partition), *stats)
        for partition, stats in progress.items()
    )
    return create_small_dataframe(offsets.spark, rows, _PROGRESS)


def bootstrap_offsets(commits: DataFrame, path: str) -> VersionedTable:
    """Open the offsets table at ``path``, seeding it with external ``commits`` if it is new."""
    offsets = stores.committed_offsets_table(commits.sparkSession, path)
    if not offsets.exists():
        offsets.replace_all(commits)
    return offsets


def load_request_files(
    spark: SparkSession, folder: str, loaded: AppendTable, quarantine: AppendTable
) -> None:
    """Deduplicate and price JSON Lines requests, skipping blank and previously loaded lines."""
    distinct_lines = (
        read_request_lines(spark, folder)
        .filter(F.col("line_text").rlike(r"\S"))
        .groupBy(content_id("line_text").alias("record_id"), "line_text")
        .agg(F.count("*").alias("copies"), F.min("file_name").alias("file_name"))
    )
    requests = distinct_lines.withColumn("msg_value", F.col("line_text").cast("binary"))
    priced_requests = pricing.price_requests(requests).withColumn(
        "message", pricing.result_text()
    )
    fan_out(
        priced_requests.select(
            *distinct_lines.columns,
            "status",
            "confort",
            "distance_km",
            "travel_cost",
            "message",
        ),
        lambda outcomes: loaded.append_new(outcomes.filter(is_valid())),
        lambda outcomes: quarantine.append_new(rejected_records(outcomes)),
    )


def quarantine_rejects(requests: DataFrame, quarantine: AppendTable) -> None:
    """Quarantine invalid requests without pricing the valid ones."""
    rejected_requests = rejected_records(decode_requests(requests))
    with cached(
        deduplicate_by_record_key(rejected_requests, "msg_time", "msg_value", "reason")
    ) as records:
        quarantine.append_new(records)


def replay_quarantine(
    quarantine: AppendTable, results: Topic, recovered: AppendTable
) -> None:
    """Repair, price and publish recoverable requests, and record them in ``recovered``.

    Quarantined rows are retained; ``recovered.missing(quarantine.read())`` returns unresolved ones.
    """
    outcomes = pricing.pricing_outcomes(
        repair_requests(recovered.missing(quarantine.read()))
    )
    with cached(outcomes.filter(is_valid())) as repaired_requests:
        results.publish(repaired_requests)
        recovered.append(repaired_requests)


def price_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Price all requests on the source topic and return the contents of the result topic.

    A valid request has a comfort key, a price and both positions. Invalid requests are quarantined
    instead of failing the job. Records are deduplicated by partition and offset, not by payload.
    """
    results, quarantine = pricing_outputs(spark, resolve_output_dir(spark, output_dir))
    run_pricing(read_table(spark, data_dir, "ride_requests"), results, quarantine)
    return published_trips(results.published()).select(*PRICED_COLUMNS)


def price_from_committed_offsets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    group: str = "pricing",
) -> DataFrame:
    """Resume pricing from a consumer group's committed offsets and report its progress.

    This lets the job replace another consumer without reprocessing its records. Offsets also
    advance past rejected records, so that they cannot block a partition.
    """
    root = resolve_output_dir(spark, output_dir)
    offsets = bootstrap_offsets(
        read_table(spark, data_dir, "consumer_offsets"), f"{root}/offsets"
    )
    requests = TableSource(spark, data_dir, "ride_requests")
    return price_backlog(requests, group, offsets, *pricing_outputs(spark, root))


def load_initial_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage and load the stored initial request files, returning one row per distinct valid line.

    Lines have no offsets, so each is keyed by the SHA-256 of its text. This makes loading
    idempotent, even when files overlap.
    """
    root = resolve_output_dir(spark, output_dir)
    loaded = stores.loaded_requests(spark, f"{root}/loaded_requests")
    quarantine = stores.line_quarantine_table(spark, f"{root}/rejected_lines")
    # The reader strips a byte-order mark at the start of a file. Prefix each line with a newline
    # to preserve its bytes; the extra blank lines are skipped on load.
    prefixed_line = F.concat(F.lit("\n"), "line_text")
    lines = read_table(spark, data_dir, "request_lines").select(
        "file_name", prefixed_line
    )
    with FileSystemDirectory(spark, get_shared_dir(spark)).scratch() as path:
        lines.write.partitionBy("file_name").text(f"{path}/files")
        load_request_files(spark, f"{path}/files", loaded, quarantine)
    return loaded.read().drop("message")


def decode_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid requests and return them with their rejection reasons.

    The reason is ``malformed`` if the payload is not a single JSON object with correctly typed
    fields, or ``missing_field`` if it is well-formed but lacks a field required for pricing.
    """
    _, quarantine = pricing_outputs(spark, resolve_output_dir(spark, output_dir))
    quarantine_rejects(
        read_table_repartitioned(spark, data_dir, "ride_requests"), quarantine
    )
    payload_size = F.octet_length("msg_value").cast(LONG).alias("value_bytes")
    return quarantine.read().select(*RECORD_KEY, "msg_time", "reason", payload_size)


def quarantine_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair and price requests rejected only for quoted numbers or an alternate longitude key.

    These are real trips with minor format errors that would otherwise never be billed. Returns
    the recovered requests as read back from the result topic.
    """
    root = resolve_output_dir(spark, output_dir)
    results, quarantine = pricing_outputs(spark, root)
    recovered = stores.recovered_records_table(spark, f"{root}/recovered_requests")
    quarantine_rejects(
        read_table_repartitioned(spark, data_dir, "ride_requests"), quarantine
    )
    replay_quarantine(quarantine, results, recovered)
    recovered_results = results.published().join(
        recovered.read(), RECORD_KEY, "left_semi"
    )
    return published_trips(recovered_results).select(*PRICED_COLUMNS)


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output JSON message and its top-level keys for each valid request.

    All input fields are passed through, since consumers may depend on fields that pricing does not
    use. Only a producer-supplied distance or fare is overwritten.
    """
    records = deduplicate_records(read_table(spark, data_dir, "ride_requests"))
    top_keys = F.array_join(F.sort_array(top_level_keys(F.col("message"))), ",")
    return (
        pricing.price_requests(records)
        .filter(is_valid())
        .withColumn("message", pricing.result_text())
        .select(
            *RECORD_KEY,
            "distance_km",
            "travel_cost",
            top_keys.alias("top_keys"),
            "message",
        )
    )


def comfort_multiplier_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage and revenue by comfort label, flagging labels that get the default multiplier.

    Labels must match exactly, so requests labelled "high" or "Medium" are silently undercharged.
    ``base_eur`` is the label's total fare before the multiplier is applied.
    """
    return pricing.multiplier_usage(
        read_table_repartitioned(spark, data_dir, "ride_requests")
    )
