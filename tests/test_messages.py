"""Tests for message decoding, re-encoding and profiling, using Python's JSON parser as the reference."""

import json
import math
import random
import re
from collections import Counter

import pytest

from tests import plain_python
from tests.awkward_tables import edge_case_payloads
from tests.comparing import collect_dicts, read_input_rows
from tests.samples import make_record, make_request, write_tables
from tripflow.operators.decoding import decode_requests, is_valid, rejected_records
from tripflow.operators.repair import repair_requests
from tripflow.plans.pricing import encode_messages
from tripflow.plans.topics import message_schema_drift
from tripflow.sources.inputs import read_table

JSON_FRAGMENTS = [
    *'{}[]":,\\ \t\n-+.0e9',
    "null",
    "true",
    "NaN",
    "Infinity",
    '"x":1,',
    "\\u00e9",
    "é",
]


@pytest.fixture(scope="module")
def damaged(tmp_path_factory) -> str:
    """Write synthetic requests, each fuzzed with one or two random edits, and return the data directory."""
    rng = random.Random(11)
    seeds = [
        text
        for text in edge_case_payloads(make_request())
        if isinstance(text, str) and len(text) < 999
    ]
    payloads = []
    for _ in range(6_000):
        text = rng.choice([json.dumps(make_request()), rng.choice(seeds)])
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice([*JSON_FRAGMENTS, ""])
                + text[pos + rng.randint(0, 2) :]
            )
        payloads.append(text)
    records = [make_record(offset, payload) for offset, payload in enumerate(payloads)]
    return write_tables(tmp_path_factory.mktemp("damaged"), ride_requests=records)


@pytest.fixture(params=["generated", "awkward", "damaged"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_partition_offset(rows: list[dict]) -> dict[tuple, dict]:
    return {(row["msg_partition"], row["msg_offset"]): row for row in rows}


def read_message_values(data_dir: str) -> dict[tuple, bytes | None]:
    records = index_by_partition_offset(read_input_rows(data_dir, "ride_requests"))
    return {key: row["msg_value"] for key, row in records.items()}


def parse_comparable_json(text: str | bytes, **options):
    """Parse JSON, replacing non-finite constants with sentinels so that NaN values compare equal."""
    return json.loads(text, parse_constant=lambda name: ("bare", name), **options)


def without_repeats(members: list[tuple]) -> dict:
    assert len(dict(members)) == len(members)
    return dict(members)


def test_validation_status_matches_reference_implementation(spark, data_dir):
    decoded_df = decode_requests(read_table(spark, data_dir, "ride_requests"))
    for row in collect_dicts(decoded_df.select("msg_value", "status")):
        assert row["status"] == plain_python.request_status(row["msg_value"]), row[
            "msg_value"
        ]


def test_result_preserves_request_fields_and_adds_distance_and_fare(spark, data_dir):
    payloads = read_message_values(data_dir)
    valid_keys = [
        key
        for key, value in payloads.items()
        if plain_python.request_status(value) == "valid"
    ]
    rows = collect_dicts(encode_messages(spark, data_dir))
    assert len(rows) == len(valid_keys) and index_by_partition_offset(
        rows
    ).keys() == set(valid_keys)

    for key, row in index_by_partition_offset(rows).items():
        pricing_fields = {name: row[name] for name in ("distance_km", "travel_cost")}
        expected = parse_comparable_json(payloads[key]) | parse_comparable_json(
            json.dumps(pricing_fields)
        )
        assert (
            parse_comparable_json(row["message"], object_pairs_hook=without_repeats)
            == expected
        )
        assert row["top_keys"] == ",".join(sorted(expected))


def test_fares_match_pricing_formula(spark, generated):
    for row in collect_dicts(encode_messages(spark, generated)):
        message = json.loads(row["message"])
        parties = [message[party] for party in plain_python.PARTIES]
        distance_km = plain_python.distance_km(
            *((party["latitude"], party["logitude"]) for party in parties)
        )
        multiplier = {"medium": 1.5, "hight": 2}.get(message["confort"], 1)
        fare = message["prix_base_per_km"] * distance_km * multiplier
        for name, expected in (("distance_km", distance_km), ("travel_cost", fare)):
            assert row[name] == pytest.approx(expected, abs=0.006, nan_ok=True)
            assert math.isnan(expected) or row[name] == round(row[name], 2)


def mended(payload: bytes | None) -> dict | None:
    """Repair a rejected request by parsing quoted numbers and renaming ``longitude`` to ``logitude``.

    Return None if the request was already valid or is still invalid after repair.
    """

    def coerce_numeric_field(obj: dict, key: str) -> None:
        if isinstance(obj.get(key), str) and re.fullmatch(
            r"-?[0-9]+([.,][0-9]+)?", obj[key]
        ):
            obj[key] = float(obj[key].replace(",", "."))

    message = plain_python.parse(payload)
    if not isinstance(message, dict) or plain_python.request_status(payload) == "valid":
        return None
    coerce_numeric_field(message, "prix_base_per_km")
    for party in map(message.get, plain_python.PARTIES):
        if isinstance(party, dict):
            if "logitude" not in party and "longitude" in party:
                party["logitude"] = party.pop("longitude")
            for axis in plain_python.AXES:
                coerce_numeric_field(party, axis)
    return (
        message
        if plain_python.request_status(json.dumps(message).encode()) == "valid"
        else None
    )


def test_repair_changes_only_quoted_numbers_and_longitude_key(spark, data_dir):
    expected = {
        key: mended(value) for key, value in read_message_values(data_dir).items()
    }
    rejected_df = rejected_records(
        decode_requests(read_table(spark, data_dir, "ride_requests"))
    )
    repaired_df = decode_requests(repair_requests(rejected_df)).filter(is_valid())
    rows = index_by_partition_offset(
        collect_dicts(repaired_df.select("msg_partition", "msg_offset", "msg_value"))
    )
    assert {
        key: parse_comparable_json(row["msg_value"]) for key, row in rows.items()
    } == {
        key: parse_comparable_json(json.dumps(message))
        for key, message in expected.items()
        if message
    }


def test_drift_report_counts_every_path_and_type(spark, data_dir):
    expected = Counter()
    for message in map(plain_python.parse, read_message_values(data_dir).values()):
        if isinstance(message, dict):
            members = list(message.items())
            for key, value in message.items():
                if isinstance(value, dict):
                    members += [
                        (f"{key}.{nested_key}", item)
                        for nested_key, item in value.items()
                    ]
            expected.update(
                {(path, plain_python.json_type(value)) for path, value in members}
            )
    rows = collect_dicts(
        message_schema_drift(spark, data_dir).filter("topic_name = 'source'")
    )
    assert {
        (row["key_path"], row["json_type"]): row["records"] for row in rows
    } == expected
