"""Deliver documents to an external search index and record a delivery receipt for each."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.geo import has_valid_coordinates
from tripflow.functions.numbers import is_finite
from tripflow.operators.decoding import is_valid, rejected_records
from tripflow.operators.documents import PARTIES, flatten_points
from tripflow.plans.landing import (
    TimestampProvider,
    clock_stamp,
    message_stamp,
    result_outcomes,
)
from tripflow.schemas import DOCUMENT, DOUBLE, RECORD_KEY, TEXT
from tripflow.sources.inputs import read_table
from tripflow.sources.layouts import JsonLinesLayout, record_layout
from tripflow.sources.search_index import (
    BulkFileIndex,
    HttpIndex,
    SearchIndex,
    document_id,
)
from tripflow.sources.stores import record_quarantine_table
from tripflow.sources.tables import FOLLOWED_UP_TO, AppendTable, VersionedTable
from tripflow.workspace import fan_out, resolve_output_dir

_RECEIPTS = record_layout(refusal=TEXT, document=TEXT)


def delivery_receipts(spark: SparkSession, path: str) -> VersionedTable:
    """Open the receipts table: each document's key, plus the reason and JSON text if rejected."""
    return VersionedTable(spark, path, _RECEIPTS)


def rejected_documents(receipts: VersionedTable) -> DataFrame:
    """Return the receipts of rejected documents, which serve as the delivery job's quarantine."""
    return (
        receipts.read()
        .filter(F.col("refusal").isNotNull())
        .select(_RECEIPTS.schema.names)
    )


def mapping_violation() -> Column:
    """Return a trip's first index mapping violation, or null. Invalid trips need not be sent."""
    checks = [
        F.when(
            F.col(field.name).isNotNull() & ~is_finite(field.name),
            f"{field.name}: not finite",
        )
        for field in DOCUMENT
        if field.dataType == DOUBLE
    ]
    for party in PARTIES:
        is_incomplete_point = (
            F.col(f"{party}_lat").isNull() != F.col(f"{party}_lon").isNull()
        )
        checks.append(
            F.when(is_incomplete_point, f"{party}_location: incomplete point")
        )
        checks.append(
            F.when(~has_valid_coordinates(party), f"{party}_location: not on the globe")
        )
    return F.coalesce(*checks)


def _index_requests(documents: DataFrame) -> DataFrame:
    # The index accepts a null geo-point, but not a struct with two null coordinates.
    location_columns = {
        f"{party}_location": F.when(
            F.coalesce(f"{party}_lat", f"{party}_lon").isNotNull(),
            F.col(f"{party}_location"),
        )
        for party in PARTIES
    }
    trips = flatten_points(documents).withColumns(location_columns)
    return trips.select(
        *RECORD_KEY,
        document_id(),
        JsonLinesLayout(DOCUMENT, key=[]).json_line().alias("document"),
        mapping_violation().alias("refusal"),
    )


@dataclass(frozen=True)
class IndexDelivery:
    """Sends documents to an external search index and tracks their delivery receipts.

    If ``screened`` is set, documents that violate the index mapping are rejected before sending.
    """

    index: SearchIndex
    receipts: VersionedTable
    screened: bool = True

    def send(self, documents: DataFrame, notes: dict | None = None) -> None:
        """Send documents that have no receipt yet, and store any that are rejected.

        Receipts are written last. If the index is unavailable, this call fails and the next one
        retries the same documents with the same IDs.
        """
        is_rejected = F.col("refusal").isNotNull()
        requests = _index_requests(self.receipts.missing(documents))
        fails_validation = is_rejected & F.lit(self.screened)
        responses = self.index.send(requests.filter(~fails_validation).drop("refusal"))
        outcomes = responses.unionByName(requests.filter(fails_validation))
        rejected_payload = F.when(is_rejected, F.col("document"))
        self.receipts.append(
            outcomes.withColumn("document", rejected_payload), notes=notes
        )
        self.receipts.compact()

    def follow(self, source_table: VersionedTable) -> None:
        """Send documents added to ``source_table`` since the last call, preserving timestamps."""
        last_sent_version = self.receipts.snapshot().notes.get(FOLLOWED_UP_TO, 0)
        snapshot = source_table.snapshot()
        if snapshot.version > last_sent_version:
            self.send(
                source_table.read(after_version=last_sent_version),
                {FOLLOWED_UP_TO: snapshot.version},
            )


def deliver_results(
    results: DataFrame,
    delivery: IndexDelivery,
    quarantine: AppendTable,
    stamp: TimestampProvider = clock_stamp,
) -> None:
    """Index priced messages without landing them first, and quarantine malformed ones."""
    fan_out(
        result_outcomes(results, stamp),
        lambda outcomes: delivery.send(outcomes.filter(is_valid())),
        lambda outcomes: quarantine.append_new(rejected_records(outcomes)),
    )


def index_rejected_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    index_url: str | None = None,
) -> DataFrame:
    """Deliver the result topic to a search index and return the records that failed to index.

    Failures include rejected documents and malformed records, which have no document. If
    ``index_url`` is not set, documents that match the index mapping are written to bulk files.
    """
    root = resolve_output_dir(spark, output_dir)
    index = HttpIndex(index_url) if index_url else BulkFileIndex(f"{root}/bulk_files")
    delivery = IndexDelivery(
        index, delivery_receipts(spark, f"{root}/delivery_receipts")
    )
    quarantine = record_quarantine_table(spark, f"{root}/rejected_results")
    results = read_table(spark, data_dir, "ride_results")
    deliver_results(results, delivery, quarantine, message_stamp)
    malformed_records = quarantine.read().select(
        *RECORD_KEY, F.col("reason").alias("refusal")
    )
    return rejected_documents(delivery.receipts).unionByName(
        malformed_records, allowMissingColumns=True
    )
