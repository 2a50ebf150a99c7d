"""Tests for pricing job outputs and idempotency."""

import json

import pytest

from tests.comparing import assert_rows, list_data_files, sorted_offsets
from tests.failures import outage
from tests.samples import (
    ABSENT,
    make_dataframe,
    make_record,
    make_request,
    topic,
    write_tables,
)
from tripflow.plans import pricing
from tripflow.sources import stores
from tripflow.sources.topics import FolderTopic

# Synthetic payloads; the fourth is intentionally corrupt.
VALUES = [
    make_request(confort=None, note="kept"),
    make_request(prix_base_per_km="2,5"),
    make_request(confort=ABSENT),
    b"\xff not text",
    "{}",
]
RECORDS = [make_record(offset, value) for offset, value in enumerate(VALUES)]


@pytest.fixture
def outputs(spark, tmp_path):
    return pricing.pricing_outputs(spark, str(tmp_path))


def test_requests_are_published_skipped_or_quarantined_with_raw_payload(spark, outputs):
    results, quarantine = outputs
    pricing.run_pricing(topic(spark, RECORDS * 2), results, quarantine)

    [published] = results.read().collect()
    fare = {"distance_km": 13.54, "travel_cost": 27.07}
    assert json.loads(published.msg_value) == VALUES[0] | fare
    reasons = {1: "malformed", 2: "missing_field", 3: "malformed"}
    assert_rows(
        quarantine.read().select("reason", "msg_value"),
        [(reason, RECORDS[offset]["msg_value"]) for offset, reason in reasons.items()],
    )


def test_rerun_completes_failed_run_and_is_idempotent(spark, outputs, tmp_path):
    results, quarantine = outputs
    with outage(quarantine, "append"):
        pricing.run_pricing(topic(spark, RECORDS), results, quarantine)
    pricing.run_pricing(topic(spark, RECORDS), results, quarantine)
    assert sorted_offsets(results.read()) == [0] and sorted_offsets(
        quarantine.read()
    ) == [1, 2, 3]

    files_before = list_data_files(tmp_path)
    pricing.run_pricing(topic(spark, RECORDS), results, quarantine)
    assert list_data_files(tmp_path) == files_before


def test_consumer_group_commits_only_its_own_offsets_after_publishing(
    spark, outputs, tmp_path
):
    commits = [("pricing", 0, 2), ("replay", 0, 1)]
    offsets = stores.committed_offsets_table(spark, str(tmp_path / "offsets"))
    rows = [dict(zip(offsets.layout.schema.names, commit)) for commit in commits]
    offsets.replace_all(make_dataframe(spark, "consumer_offsets", rows))
    requests = FolderTopic(spark, str(tmp_path / "requests"))
    requests.publish(
        topic(spark, [make_record(offset, make_request()) for offset in (1, 2, 5)])
    )

    with outage(outputs[0], "publish"):
        pricing.price_backlog(requests, "pricing", offsets, *outputs)
    assert_rows(offsets.read(), commits)

    first_run_df, second_run_df = (
        pricing.price_backlog(requests, "pricing", offsets, *outputs) for _ in "12"
    )
    assert_rows(first_run_df, [(0, 2, 2, 2, 54.14, 6)])
    assert_rows(second_run_df, [(0, 6, 0, 0, None, 6)])
    assert_rows(offsets.read(), [("pricing", 0, 6), ("replay", 0, 1)])
    assert sorted_offsets(outputs[0].read()) == [2, 5]


def test_file_load_is_idempotent_and_skips_blank_lines(spark, tmp_path):
    line = json.dumps(make_request())
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "first.json").write_text(
        f"{line}\n\n  \nnull\nnot json\n{line}\n"
    )
    loaded = stores.loaded_requests(spark, str(tmp_path / "loaded"))
    quarantine = stores.line_quarantine_table(spark, str(tmp_path / "rejected"))
    for _ in range(2):
        pricing.load_request_files(spark, str(tmp_path / "files"), loaded, quarantine)
    assert_rows(loaded.read().select("copies", "travel_cost"), [(2, 27.07)])
    assert_rows(
        quarantine.read().select("reason", "line_text"), [("malformed", "not json")]
    )


@pytest.mark.parametrize("marks", [("\ufeff", ""), ("", "\ufeff")])
def test_line_with_byte_order_mark_is_rejected_regardless_of_position(
    spark, tmp_path, marks
):
    lines = [
        {
            "line_id": n,
            "file_name": "a.json",
            "line_text": mark + json.dumps(make_request()),
        }
        for n, mark in enumerate(marks)
    ]
    data_dir = write_tables(tmp_path, request_lines=lines)
    assert_rows(
        pricing.load_initial_requests(spark, data_dir, data_dir).select("copies"),
        [(1,)],
    )
    [rejected] = (
        stores.line_quarantine_table(spark, f"{data_dir}/rejected_lines")
        .read()
        .collect()
    )
    assert rejected.line_text.startswith("\ufeff")


def test_replay_publishes_recovered_records_once_and_keeps_others_quarantined(
    spark, outputs, tmp_path
):
    results, quarantine = outputs
    recovered = stores.recovered_records_table(spark, str(tmp_path / "recovered"))
    pricing.run_pricing(topic(spark, RECORDS), results, quarantine)
    with outage(recovered, "append"):
        pricing.replay_quarantine(quarantine, results, recovered)
    for _ in range(2):
        pricing.replay_quarantine(quarantine, results, recovered)

    assert sorted_offsets(results.read()) == [0, 1]
    assert sorted_offsets(recovered.missing(quarantine.read())) == [2, 3]
    repaired_payload = json.loads(
        results.read().filter("msg_offset = 1").first().msg_value
    )
    assert repaired_payload == make_request(
        prix_base_per_km=2.5, distance_km=13.54, travel_cost=33.84
    )
