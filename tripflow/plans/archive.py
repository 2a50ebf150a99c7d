"""Jobs and queries that read, export to, compact and audit the JSON archive."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import times
from tripflow.functions.json_text import append_members, to_json_string
from tripflow.functions.numbers import money_sum
from tripflow.operators.decoding import (
    archived_trips,
    decode_uploads,
    is_valid,
    malformed_body,
)
from tripflow.operators.documents import flatten_points
from tripflow.operators.reconciliation import overwritten_uploads
from tripflow.schemas import TEXT, TRIP_COLUMNS, UPLOAD_ID, struct
from tripflow.sources import stores
from tripflow.sources.inputs import read_table_repartitioned, read_table
from tripflow.sources.tables import AppendTable, StagedWrite, VersionedTable
from tripflow.workspace import cached, fan_out, resolve_output_dir

ARCHIVE_VIEW = "archived_rides"


class CountMismatchError(RuntimeError):
    """Raised when the output record count does not match the input record count."""


def unreadable_uploads(spark: SparkSession, root: str) -> AppendTable:
    """Return the quarantine table for malformed archive objects under ``root``."""
    return stores.upload_quarantine_table(spark, f"{root}/unreadable_uploads")


def archive_view(uploads: DataFrame, name: str = ARCHIVE_VIEW) -> DataFrame:
    """Return a typed DataFrame over the archive and register it as the temp view ``name``."""
    trips = archived_trips(uploads).select("upload_id", "object_name", *TRIP_COLUMNS)
    trips.createOrReplaceTempView(name)
    return trips


def quarantine_malformed_uploads(uploads: DataFrame, unreadable: AppendTable) -> None:
    """Append malformed objects, including their names, to the quarantine table."""
    with cached(
        decode_uploads(uploads).filter(~is_valid()).select(uploads.columns)
    ) as malformed:
        unreadable.append_new(malformed)


def load_uploads(
    uploads: DataFrame, warehouse: VersionedTable, unreadable: AppendTable
) -> None:
    """Idempotently load uploads into the warehouse by document date; quarantine malformed ones."""
    fan_out(
        decode_uploads(uploads).withColumn("body", malformed_body()),
        lambda decoded: warehouse.append_new(decoded.filter(is_valid())),
        lambda decoded: unreadable.append_new(decoded.filter(~is_valid())),
    )
    warehouse.compact(settled_only=True)


def _compacted_line() -> Column:
    """Build one JSON line from the raw body and its upload metadata, preserving unknown keys."""
    # Valid JSON has raw line breaks only between tokens, so replacing them with spaces is safe.
    one_line = F.replace(
        F.replace("body", F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" ")
    )
    upload_metadata = {
        "upload_id": F.col("upload_id"),
        "object_name": to_json_string(F.col("object_name")),
        "uploaded_at": to_json_string(times.stamp_text("uploaded_at")),
    }
    return append_members(one_line, upload_metadata)


def _stored_lines(compacted: VersionedTable, days: Collection[str]) -> DataFrame:
    """Read the raw JSON lines for the given days, with their upload IDs and timestamps."""
    lines = compacted.spark.read.text(
        compacted.read(days).inputFiles(), recursiveFileLookup=True
    )
    fields = F.from_json("value", struct(UPLOAD_ID, agent_timestamp=TEXT))
    return lines.select(
        fields["upload_id"].alias("upload_id"),
        times.parse_timestamp(fields["agent_timestamp"]).alias("agent_timestamp"),
        F.col("value").alias("json_line"),
    )


def compact_archive(
    uploads: DataFrame, compacted: VersionedTable, unreadable: AppendTable
) -> None:
    """Compact single-document objects into daily JSON Lines files, merging with existing data.

    Lines are upserted by upload ID. Record counts are reconciled first, and the staged files are
    published only if every input object is accounted for.
    """
    line = F.when(is_valid(), _compacted_line())
    decoded = decode_uploads(uploads).withColumns(
        {"json_line": line, "body": malformed_body()}
    )

    def stage_valid(df: DataFrame) -> tuple[StagedWrite, int]:
        lines = df.filter(is_valid()).select(
            "upload_id", "agent_timestamp", "json_line"
        )
        retained_count = 0
        if compacted.exists():
            existing = _stored_lines(compacted, compacted.parts_of(lines))
            retained = existing.join(
                lines.select("upload_id"), "upload_id", "left_anti"
            )
            lines = lines.union(retained)
            retained_count = retained.count()
        staged = compacted.stage(lines)
        return staged, compacted.read_draft(staged).count() - retained_count

    def quarantine_malformed(df: DataFrame) -> int:
        malformed = df.filter(~is_valid())
        unreadable.append_new(malformed)
        return malformed.join(
            unreadable.around(malformed), "upload_id", "left_semi"
        ).count()

    (staged, compacted_count), quarantined_count, input_count = fan_out(
        decoded.select(*uploads.columns, "status", "agent_timestamp", "json_line"),
        stage_valid,
        quarantine_malformed,
        lambda df: df.count(),
    )
    if compacted_count + quarantined_count != input_count:
        raise CountMismatchError(
            f"read {input_count} objects, packed {compacted_count}, set {quarantined_count} aside"
        )
    compacted.publish(staged, replacing=staged.parts)


def manifest(compacted: VersionedTable) -> DataFrame:
    """Summarize each daily partition of a compacted archive by reading its files."""
    return (
        compacted.read()
        .groupBy("trip_date")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(times.utc_day("uploaded_at") > F.col("trip_date")).alias(
                "late_uploads"
            ),
            F.min("agent_timestamp").alias("first_stamp"),
            F.max("agent_timestamp").alias("last_stamp"),
            money_sum("travel_cost").alias("revenue_eur"),
        )
    )


def copy_rides(rides: DataFrame, target: AppendTable) -> None:
    """Append the rides missing from ``target``, an archive or any other date-partitioned table."""
    target.append_new(rides)


def archive_external_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the archive's well-formed documents and register the ``archived_rides`` view.

    The documents are not copied; their bodies are parsed on every read. Unparseable objects are
    quarantined with their names so that they cannot fail an analyst's query.
    """
    uploads = read_table_repartitioned(spark, data_dir, "ride_archive")
    quarantine_malformed_uploads(
        uploads, unreadable_uploads(spark, resolve_output_dir(spark, output_dir))
    )
    return archive_view(uploads)


def archive_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the warehouse table to a JSON archive, and return the rides as read back from it.

    The round trip shows that the export preserves nulls, NaN and microseconds, which are easily
    lost in JSON. ``stamp_text`` is the timestamp as serialized in the files.
    """
    archive = stores.json_archive(
        spark, f"{resolve_output_dir(spark, output_dir)}/exported_rides"
    )
    copy_rides(read_table(spark, data_dir, "rides"), archive)
    reader = spark.read.schema(struct(archive.layout.schema, agent_timestamp=TEXT))
    rides = reader.json(archive.path).withColumnRenamed("agent_timestamp", "stamp_text")
    rides = flatten_points(rides).withColumn(
        "agent_timestamp", times.parse_timestamp("stamp_text")
    )
    label = times.object_label("agent_timestamp").alias("object_label")
    return rides.select("ride_id", label, "stamp_text", *TRIP_COLUMNS)


def archive_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the archive into daily partitions and return their manifest.

    Compaction avoids the read overhead of one small file per trip. Documents are partitioned by
    their own timestamp, and ``late_uploads`` counts those uploaded on a later day.
    """
    root = resolve_output_dir(spark, output_dir)
    compacted = stores.compacted_archive(spark, f"{root}/compacted_archive")
    uploads = read_table_repartitioned(spark, data_dir, "ride_archive")
    compact_archive(uploads, compacted, unreadable_uploads(spark, root))
    return manifest(compacted)


def archive_overwritten_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uploads that a later upload of the same name overwrites in an unversioned archive.

    Objects are named by upload time, so uploads within the same second collide. A trip is lost
    only if ``copy_survives`` is false.
    """
    return overwritten_uploads(
        read_table_repartitioned(spark, data_dir, "ride_archive")
    )


def object_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rides that would share each object name in a one-file-per-ride export."""
    label = times.object_label("agent_timestamp").alias("object_label")
    rides = read_table(spark, data_dir, "rides")
    return rides.groupBy(label).agg(F.count("*").alias("rides"))
