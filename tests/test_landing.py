"""Tests that landing keeps the index, archive and warehouse consistent across store failures."""

from datetime import UTC, datetime

import pytest

from tests.comparing import assert_rows, list_data_files, collect_dicts
from tests.failures import outage
from tests.samples import at, make_record, result, topic
from tripflow.plans import landing
from tripflow.schemas import DOCUMENT
from tripflow.sources import tables
from tripflow.sources.stores import TripStores

# Synthetic test data; the third value is intentionally truncated.
RECORDS = [
    make_record(1, result(note="not for any store")),
    make_record(2, {"confort": None}, time=at(days=1)),
    make_record(3, '{"confort": "med'),
    make_record(4, "[]"),
]


@pytest.fixture
def stores(spark, tmp_path):
    return TripStores.under(spark, str(tmp_path))


def assert_stores_consistent(stores: TripStores) -> list[dict]:
    index_rows, archive_rows, warehouse_rows = (
        collect_dicts(
            store.read().select("msg_offset", *DOCUMENT.names).orderBy("msg_offset")
        )
        for store in (stores.index, stores.archive, stores.warehouse)
    )
    assert index_rows == archive_rows == warehouse_rows
    return index_rows


def test_landing_writes_documents_once_to_all_stores_without_phone_numbers(
    spark, stores, tmp_path
):
    start_time = datetime.now(UTC)
    landing.run_landing(topic(spark, RECORDS * 2), stores)
    documents = assert_stores_consistent(stores)
    assert [document["msg_offset"] for document in documents] == [1, 2]
    assert start_time <= documents[0]["agent_timestamp"] <= datetime.now(UTC)
    assert_rows(
        stores.quarantine.read().select("msg_value"), [(RECORDS[2]["msg_value"],)]
    )
    archive_text = "".join(
        path.read_text() for path in list_data_files(tmp_path / "archive")
    )
    assert "0000000001" not in archive_text and "not for any store" not in archive_text

    files_before = list_data_files(tmp_path)
    landing.run_landing(topic(spark, RECORDS), stores)
    assert list_data_files(tmp_path) == files_before


@pytest.mark.parametrize(
    ("store", "step"),
    [("index", "publish"), ("archive", "append"), ("warehouse", "publish")],
)
def test_landing_recovers_from_partial_failure_with_same_timestamps(
    spark, stores, store, step
):
    with outage(getattr(stores, store), step):
        landing.run_landing(topic(spark, RECORDS), stores)
    landing.run_landing(topic(spark, [*RECORDS, make_record(5, result())]), stores)
    assert [
        document["msg_offset"] for document in assert_stores_consistent(stores)
    ] == [1, 2, 5]
    assert stores.quarantine.read().count() == 1


def test_landing_compacts_small_files(spark, stores, monkeypatch):
    monkeypatch.setattr(tables, "MAX_WRITES_PER_PART", 2)
    records = [
        make_record(n, result(), time=at(days=day))
        for n, day in enumerate([0, 0, 0, 1])
    ]
    for count in range(1, 5):
        landing.run_landing(
            topic(spark, records[:count]), stores, landing.message_stamp
        )
    assert [
        document["msg_offset"] for document in assert_stores_consistent(stores)
    ] == [0, 1, 2, 3]
    assert (
        len(stores.index.read().inputFiles())
        == len(stores.warehouse.read().inputFiles())
        == 2
    )


def test_upsert_is_atomic_and_idempotent(spark, stores):
    def upsert(records: list[dict]) -> None:
        results_df = topic(spark, records)
        landing.upsert_index(
            results_df, stores.index, stores.quarantine, landing.message_stamp
        )

    def read_costs():
        return stores.index.read().select("msg_offset", "travel_cost")

    upsert([make_record(1, result(1.0)), make_record(3, result(3.0))])
    with outage(stores.index, "publish"):
        upsert(RECORDS)
    assert_rows(read_costs(), [(1, 1.0), (3, 3.0)])
    for _ in range(2):
        upsert(RECORDS)
        assert_rows(read_costs(), [(1, 10.0), (2, None), (3, 3.0)])
