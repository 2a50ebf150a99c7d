"""Edge-case input tables. All data is synthetic, and much of it is deliberately malformed."""

import json
import random

from tests.samples import (
    ABSENT,
    INF,
    NAN,
    at,
    document,
    make_record,
    make_request,
    result,
    make_upload,
)

LABELS = ["standard", "medium", "hight", "high", " MEDIUM ", "hİgh", "", None]
NAMES = [
    "Velma",
    "velma",
    "Ravel ",
    "VÉL",
    "é",
    "é",
    "",
    None,
    'a "b"\nc:',
    "😀",
    "～",
]
COSTS = [12.5, 12.5, 10.0, 9.99, 0.1, 0.2, -0.3, 0.0, -0.0, 7.125, 5e9, None, NAN, INF]
PRICES = [2.0, 2.0, 1.35, 0.0, -1.0, None, NAN]
POINTS = [
    *[(46.0, 0.0)] * 4,
    *[(46.5, 0.5)] * 3,
    (46.004, -0.004),
    (46.01, 0.01),
    (47.2, 1.1),
    (0.0, 0.0),
    (-33.3, -70.7),
    (85.0, 180.0),
    (-90.0, -180.0),
    (12.0, 179.99),
    (999.0, 0.0),
    (46.0, None),
    (NAN, 1.0),
    (-INF, 1.0),
]
TIMES = [
    at(),
    at(microseconds=1),
    at(minutes=59, seconds=59, microseconds=999_999),
    at(hours=1),
    at(hours=1, minutes=10),
    at(hours=23, minutes=59, seconds=59, milliseconds=500),
    at(days=1, hours=2, minutes=30),
    at(days=1, hours=5, minutes=45),
    at(days=7, hours=2),
    at(days=8),
    at(days=8, hours=1, minutes=10),
]
POSTED_HOURS = [at(), at(days=9), at(days=9, minutes=5), at(days=10), None]


def edge_case_payloads(valid_message: dict) -> list[str | bytes | None]:
    """Return variants of a message that cover JSON parsing edge cases. Most are malformed."""
    text = json.dumps(valid_message)
    inner = text[1:-1]

    def with_price(price: str) -> str:
        return text.replace('"prix_base_per_km": 2', f'"prix_base_per_km": {price}')

    prices = [
        '"2"',
        '"2,5"',
        '"-2.5"',
        '"2."',
        '" 2"',
        '"2\\n"',
        '"NaN"',
        '""',
        "true",
        "[2]",
    ]
    prices += ["NaN", "Infinity", "-Infinity", "+Infinity", "+INF", "nan", "2e0", "02"]
    prices += ["null", "{}"]
    return [
        *[None, "", "  ", "not json", "17", "true", '"text"', f"[{text}]", text[:-1]],
        *["null", " false", "0", "-0.0", "0e3", '""', "[ ]", "\n{\t}\r"],
        *[f"{text} sent", f"{text}{text}", f"{text},{text}", f"{text}]"],
        *[f'{text},"x":1', text + "}"],
        *["﻿" + text, "\x0c" + text, text.replace('"', "'"), text[:-1] + ",}"],
        text.encode().replace(b"Ada", b"Ad\xe9"),
        text.replace("Ada", "A\tda"),
        f" \r\n{json.dumps(valid_message, indent=2)}\n",
        *map(with_price, prices),
        f'{{"confort": "hight", {inner}}}',
        f'{{{inner}, "confort": null}}',
        f'{{"prix_base_per_km": "wrong", "properties-client": 1, {inner}}}',
        f'{{{inner}, "prix_base_per_km": "3"}}',
        f'{{{inner}, "app": {{"v": 1, "v": [NaN, "NaN", {{"k": null}}]}}, "app.v": []}}',
        text.replace('"latitude"', '"latitude": "x", "latitude"', 1),
        text.replace("confort", "\\u0063onfort"),
        text.replace("confort", "Confort"),
        text.replace("logitude", "longitude"),
        text.replace('"logitude": 0.0', '"longitude": "0,25"'),
        text.replace('"logitude": 0.0', '"logitude": null, "longitude": 1'),
        *(
            json.dumps(valid_message | {"properties-client": client})
            for client in (None, "", [], {}, "x")
        ),
        *(
            json.dumps(valid_message | {"confort": label})
            for label in (7, True, ["a", 1], {"k": "v"})
        ),
        json.dumps(valid_message | {"travel_cost": 1.5, "note": 'é\\"}' * 9_000}),
        json.dumps(valid_message | {"travel_cost": "1.5"}),
        json.dumps(make_request(name=ABSENT, nomclient="misplaced")),
        json.dumps({"ping": 1}),
    ]


def _generate_topic_records(rng: random.Random, messages: list) -> list[dict]:
    rng.shuffle(messages)
    # These offsets cross both a segment boundary and block boundaries within a segment.
    records = [
        make_record(
            2**22 - 100 + i * 2, value, rng.choice(TIMES), rng.choice([0, 0, 3])
        )
        for i, value in enumerate(messages)
    ]
    resent_records = [
        row | {"msg_offset": row["msg_offset"] + 301} for row in rng.sample(records, 15)
    ]
    return [*records, *resent_records, *rng.sample(records, 15), *records[:1] * 60]


def _random_document(rng: random.Random) -> dict:
    return document(
        time=rng.choice(TIMES),
        client=rng.choice([*POINTS, None]),
        driver=rng.choice([*POINTS[:10] * 3, *POINTS, None]),
        confort=rng.choice(LABELS),
        prix_base_per_km=rng.choice(PRICES),
        client_nom=rng.choice(NAMES),
        driver_nom=rng.choice(NAMES),
        distance_km=rng.choice([0.0, 67.6, None, NAN]),
        travel_cost=rng.choice(COSTS),
    )


def _random_message_fields(rng: random.Random) -> dict:
    return {
        "client": rng.choice(POINTS),
        "driver": rng.choice(POINTS[:12]),
        "name": rng.choice([*NAMES, ABSENT]),
        "confort": rng.choice([*LABELS, ABSENT]),
        "prix_base_per_km": rng.choice(PRICES),
    }


def _generate_uploads(rng: random.Random, ingested_trips: list[dict]) -> list[dict]:
    timestamps = [
        "2025-03-09T02:30:00.5",
        "2025-04-31T10:00:00",
        "2025-03-08T24:00:00",
        None,
        5,
        "",
    ]
    timestamps += [
        "2025-04-08T10:00:00Z",
        "2025-04-08 10:00:00",
        "2025-04-08T10:00:00.1234567",
    ]
    text = make_upload(0, document())["body"]
    bodies = [
        *rng.sample(ingested_trips, 40) * 2,
        *(_random_document(rng) for _ in range(40)),
        *(document(time=timestamp) for timestamp in timestamps),
        document(time=at(days=9), origin={"lot": 3}, upload_id="theirs", trip_date=1),
        document(travel_cost="NaN"),
        document(client_location=[]),
        text.replace(", ", ",\r\n"),
        '{"travel_cost": "wrong", "client_location": 1, ' + text[1:],
        *["", "{}", "null", text[:-5], text + " x"],
    ]
    rng.shuffle(bodies)
    return [
        make_upload(
            500 - i, body, f'rides/"{rng.randrange(70)}.json', rng.choice(TIMES)
        )
        for i, body in enumerate(bodies)
    ]


def build_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for every input table except the cluster centres."""
    rng = random.Random(7)
    ingested_trips = [_random_document(rng) for _ in range(400)]
    ingested_trips += [
        document(client=(46.0, step / 100), driver=(46.0, 0.0)) for step in range(60)
    ]
    reingested_trips = [
        trip | {"agent_timestamp": rng.choice(TIMES)}
        for trip in rng.sample(ingested_trips, 30)
    ]
    requests = [make_request(**_random_message_fields(rng)) for _ in range(120)]
    results = [
        result(rng.choice(COSTS), **_random_message_fields(rng)) for _ in range(120)
    ]
    ride_results = _generate_topic_records(
        rng, [*results, *edge_case_payloads(result())]
    )
    indexed_keys = {
        (row["msg_partition"], row["msg_offset"]) for row in ride_results[:50]
    } | {(5, 1)}
    return {
        "ride_requests": _generate_topic_records(
            rng, [*requests, *edge_case_payloads(make_request())]
        ),
        "ride_results": ride_results,
        "result_batches": [
            {
                "batch_no": batch_no,
                "msg_partition": partition,
                "end_offset": 2**22 + 100 * batch_no,
            }
            for batch_no in (0, 1)
            for partition in (0, 3)
        ],
        "request_lines": [
            {
                "line_id": n,
                "file_name": rng.choice(["a.json", "_b c.json"]),
                "line_text": line,
            }
            for n, line in enumerate(
                [*map(json.dumps, requests * 2), *edge_case_payloads(make_request())]
            )
            if isinstance(line, str) and "\n" not in line
        ],
        "rides": [
            trip | {"ride_id": 1_000 - 3 * i}
            for i, trip in enumerate(
                [*ingested_trips, *reingested_trips, *ingested_trips[:1] * 40]
            )
        ],
        "ride_index": [
            _random_document(rng) | {"msg_partition": partition, "msg_offset": offset}
            for partition, offset in sorted(indexed_keys)
        ],
        "ride_archive": _generate_uploads(rng, ingested_trips),
        "revenue_postings": [
            {
                "window_start": rng.choice(POSTED_HOURS),
                "cluster_id": rng.choice([1, 2, None]),
                "confort": rng.choice(LABELS[-3:] + LABELS[:1]),
                "revenue_eur": rng.choice(COSTS),
            }
            for _ in range(200)
        ],
        "index_responses": [
            {
                "msg_partition": partition,
                "msg_offset": offset,
                "attempt": attempt,
                "status": status,
            }
            for partition, offset in sorted(indexed_keys)
            for attempt in rng.sample(range(1, 7), 4)
            for status in rng.choices([200, 299, 300, 403, 429, 429, 500, 504, None])
        ],
        "consumer_offsets": [
            {"group_name": "pricing", "msg_partition": 0, "next_offset": 2**22},
            {"group_name": "pricing", "msg_partition": 8, "next_offset": 5},
            {"group_name": "replay", "msg_partition": 3, "next_offset": 2**40},
        ],
    }
