"""Tests for search index delivery, using a stub HTTP transport to avoid network access."""

import json
import uuid
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tests import plain_python
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    list_data_files,
    collect_dicts,
    sorted_offsets,
)
from tests.samples import NAN, make_record, result, topic
from tripflow.plans import search_delivery
from tripflow.plans.landing import flatten_trips
from tripflow.sources.search_index import (
    BulkFileIndex,
    HttpIndex,
    IndexUnavailableError,
)
from tripflow.sources.stores import TripStores, record_quarantine_table
from tripflow.sources.topics import FolderTopic
from tripflow.streaming import ingestion
from tripflow.streaming.ingestion_sql import DELIVERY_OUTCOMES


def make_scripted_index(*responses: int | list[int]) -> tuple[HttpIndex, list]:
    """Return a stub index that serves ``responses`` in order, along with its request log.

    Each response is an HTTP status for the whole request or a list of per-item statuses.
    """
    requests, remaining = [], list(responses)

    def transport(request):
        requests.append(request)
        response = remaining.pop(0)
        if isinstance(response, int):
            return response, b"{}"
        items = [
            {"index": {"status": status, "error": "made up"}} for status in response
        ]
        return 200, json.dumps({"items": items}).encode()

    options = {"attempts": 3, "first_pause_seconds": 0, "transport": transport}
    return HttpIndex("https://index.invalid", **options), requests


def make_rejecting_index(log_dir: Path) -> HttpIndex:
    """Return a stub index that rejects van trips and logs each ID a task sends to ``log_dir``."""

    def transport(request):
        lines = [json.loads(line) for line in (request.data or b"").splitlines()]
        items = []
        for action, document in zip(lines[::2], lines[1::2]):
            (log_dir / f"{uuid.uuid4().hex}.sent").write_text(action["index"]["_id"])
            status = 400 if document["confort"] == "van" else 201
            items.append({"index": {"status": status, "error": "no vans"}})
        return 200, json.dumps({"items": items}).encode()

    return HttpIndex("https://index.invalid", bulk_size=2, transport=transport)


def test_retries_only_documents_with_transient_errors():
    index, requests = make_scripted_index(503, [201, 429, 400], [200])
    assert index.send_bulk({"a": "{}", "b": "{}", "c": "{}"}) == {"c": '400 "made up"'}
    assert requests[-1].data == b'{"index": {"_id": "b"}}\n{}\n'


def test_document_is_rejected_when_forbidden_or_retries_are_exhausted():
    index, requests = make_scripted_index([403, 429], [500], [429])
    assert index.send_bulk({"a": "{}", "b": "{}"}) == {
        "a": '403 "made up"',
        "b": '429 "made up"',
    }
    assert len(requests) == 3


@pytest.mark.parametrize("replies", [[503, 503, 503], [401]])
def test_delivery_fails_on_unavailable_index_or_auth_error(replies):
    with pytest.raises(IndexUnavailableError):
        make_scripted_index(*replies)[0].send_bulk({"a": "{}"})


def test_missing_index_is_created_with_geo_point_mappings():
    index, requests = make_scripted_index(404, 200, 200)
    index.create_if_absent()
    index.create_if_absent()
    assert [request.method for request in requests] == ["HEAD", "PUT", "HEAD"]
    assert requests[1].data.count(b"geo_point") == 2


def test_delivery_stores_rejected_documents_and_is_idempotent(spark, tmp_path):
    values = [
        result(),
        result(confort="van"),
        result(NAN),
        result(client=(91.0, 0.0)),
        {"a": 1},
    ]
    values.append('{"cut off on purpose')
    results_df = topic(
        spark, [make_record(offset, value) for offset, value in enumerate(values)] * 2
    )
    receipts = search_delivery.delivery_receipts(spark, str(tmp_path / "receipts"))
    delivery = search_delivery.IndexDelivery(make_rejecting_index(tmp_path), receipts)
    quarantine = record_quarantine_table(spark, str(tmp_path / "rejected"))
    for _ in range(2):
        search_delivery.deliver_results(results_df, delivery, quarantine)
    assert sorted_offsets(quarantine.read()) == [5]

    assert sorted(path.read_text() for path in tmp_path.glob("*.sent")) == [
        "0-0",
        "0-1",
        "0-4",
    ]
    rejected_df = search_delivery.rejected_documents(receipts)
    assert_rows(
        rejected_df.select("msg_offset", "refusal"),
        [
            (1, '400 "no vans"'),
            (2, "travel_cost: not finite"),
            (3, "client_location: not on the globe"),
        ],
    )
    assert (
        json.loads(rejected_df.filter("msg_offset = 1").first().document)["confort"]
        == "van"
    )


def fits_the_index(trip: dict) -> bool:
    numeric_values = [
        trip[name] for name in ("prix_base_per_km", "distance_km", "travel_cost")
    ]
    for party in ("client", "driver"):
        point = {axis: trip[f"{party}_{axis}"] for axis in ("lat", "lon")}
        is_missing = set(point.values()) == {None}
        if not (
            is_missing or plain_python.position({f"{party}_location": point}, party)
        ):
            return False
    return all(
        value is None or plain_python.is_finite(value) for value in numeric_values
    )


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_every_document_is_written_to_bulk_file_or_rejected(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    rejected = collect_dicts(
        search_delivery.index_rejected_documents(spark, data_dir, str(tmp_path))
    )
    files = list_data_files(tmp_path / "bulk_files")
    actions = [line for path in files for line in path.read_bytes().splitlines()[::2]]
    trips = collect_dicts(flatten_trips(spark, data_dir))

    def get_document_ids(rows) -> list[str]:
        return sorted(f"{row['msg_partition']}-{row['msg_offset']}" for row in rows)

    delivered_ids = sorted(json.loads(action)["index"]["_id"] for action in actions)
    assert delivered_ids == get_document_ids(filter(fits_the_index, trips))
    unindexable = [row for row in rejected if row["refusal"] != "malformed"]
    assert get_document_ids(unindexable) == get_document_ids(
        trip for trip in trips if not fits_the_index(trip)
    )
    assert (len(rejected) > len(unindexable)) == bool(trips)


def test_index_outage_does_not_block_archiving_and_index_catches_up(spark, tmp_path):
    results = FolderTopic(spark, f"{tmp_path}/in")
    stores = TripStores.under(spark, str(tmp_path))
    results.publish(topic(spark, [make_record(1, result())]))
    receipts = search_delivery.delivery_receipts(spark, f"{tmp_path}/receipts")
    for index in (make_scripted_index(503, 503)[0], BulkFileIndex(f"{tmp_path}/bulk")):
        sync_index = search_delivery.IndexDelivery(index, receipts).follow
        query = ingestion.start_landing(
            results, f"{tmp_path}/progress", stores, follower=sync_index
        )
        query.awaitTermination()
        assert sorted_offsets(stores.archive.read()) == [1]
    [archive_file], [bulk_file] = list_data_files(
        tmp_path / "archive"
    ), list_data_files(tmp_path / "bulk")
    document = json.loads(bulk_file.read_text().splitlines()[1])
    assert document.items() <= json.loads(archive_file.read_text()).items()


@pytest.mark.parametrize("tables", ["generated", "awkward", "empty"])
def test_index_and_archive_timestamps_match_across_restart(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    started_at = datetime.now(UTC)
    outcomes = ingestion.stream_deliver_and_archive(
        spark, data_dir, str(tmp_path)
    ).toArrow()
    assert_matches_sql(
        outcomes.drop(["archive_stamp", "index_stamp"]), DELIVERY_OUTCOMES, data_dir
    )
    for row in collect_dicts(outcomes):
        assert started_at <= row["archive_stamp"] <= datetime.now(UTC)
        assert row["index_stamp"] == (row["archive_stamp"] if row["indexed"] else None)
    receipts = search_delivery.delivery_receipts(spark, f"{tmp_path}/delivery_receipts")
    rejected_df = search_delivery.rejected_documents(receipts)
    assert rejected_df.count() == outcomes["indexed"].to_pylist().count(False)
