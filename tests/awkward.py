"""Synthetic input tables covering boundary values, ties, duplicates and malformed text."""

import random

from tests.builders import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    T0,
    millis_to_datetime,
    message,
    make_response_body,
    make_response,
)

NAN, INFINITY = float("nan"), float("inf")
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

# Synthetic SQL injection payloads, and benign text that resembles them.
SQL_INJECTION_CASES = [
    "x' OR '1'='1",
    "a;b",
    "''",
    "'\n'",
    "(SELECT 1)",
    "(éSELECT)",
    "(SELECTION)",
    "(_DROP)",
    "--DROP\n",
    "DROP TABLE t",
    "drop --",
    "O'Neil",
    ' a,"b"\r\n\\\'; ',
    "/*UnIoN*/",
    "'" + "long " * 4000 + "'",
]
VINS = [f"V{n:02}" for n in range(14)]
BLANK_VINS = [None, "", " ", NO_BREAK_SPACE]
EDGE_CASE_VINS = [
    *BLANK_VINS,
    "\t",
    "null",
    " V01",
    "v01",
    "V01" + WIDE_SPACE,
    "é",
    "😀",
]
MANUFACTURERS = [
    "Maker",
    " Maker ",
    f"Maker{NO_BREAK_SPACE}",
    "Maker\t",
    "Ölmobil ",
    "",
    " ",
    None,
]
GEARS = [
    *[
        "0",
        "7",
        "03",
        "2.5",
        "-0.5",
        "1e1",
        ".5",
        "5.",
        "+2",
        " 3\t",
        "2147483647",
        "2147483648",
    ],
    *[
        "REVERSE",
        f"{WIDE_SPACE}neutral ",
        "\tneutral",
        "PARK",
        "",
        "NaN",
        "0x10",
        "1d",
        "４",
        None,
    ],
]
EDGE_CASE_TIMESTAMPS = [
    None,
    -1,
    0,
    253_402_300_799_999,
    253_402_300_800_000,
    -62_135_596_800_000,
]
EXTREME_TIMESTAMPS = [-(2**63), 2**63 - 1]
CLUSTER_CENTERS = [(48.0, 11.0), (-0.001, 179.999), (0.001, -179.999), (89.995, 20.0)]
EDGE_CASE_COORDINATES = [
    (0.0, 0.0),
    (-0.0, 0.0),
    (None, 1.0),
    (NAN, 1.0),
    (91.0, 0.0),
    (1.0, INFINITY),
]
BOUNDARY_COORDINATES = [(90.0, 180.0), (-90.0, -180.0), (0.0, 5.0), (-0.0, 5.0)]


def _generate_messages(rng: random.Random, count: int) -> list[dict]:
    def sample_value(typical_values, edge_cases, edge_case_rate=0.15):
        return rng.choice(
            edge_cases if rng.random() < edge_case_rate else typical_values
        )

    def generate_message() -> dict:
        latitude, longitude = rng.choice(CLUSTER_CENTERS)
        nearby_point = latitude - rng.choice([0, 0.002, 0.004, 0.03, 0.06]), longitude
        latitude, longitude = sample_value(
            [nearby_point], EDGE_CASE_COORDINATES + BOUNDARY_COORDINATES
        )
        start_ms = rng.choice(
            [T0, T0, T0, T0 - 17 * HOUR_MS - 30 * MINUTE_MS, T0 + 2 * DAY_MS]
        )
        event_ms = (
            start_ms
            + rng.choice([0, 1, 2, 3, 6, 12, 13, 19]) * 5 * MINUTE_MS
            + rng.choice([-1, 0, 1])
        )
        received_ms = T0 + rng.choice(
            [-4 * DAY_MS, -3 * DAY_MS, -DAY_MS, 0, HOUR_MS, 7 * HOUR_MS]
        )
        return message(
            sample_value(
                ["V00"] * 7 + VINS, EDGE_CASE_VINS + SQL_INJECTION_CASES[:3], 0.25
            ),
            sample_value([event_ms], EDGE_CASE_TIMESTAMPS + EXTREME_TIMESTAMPS, 0.08),
            manufacturer=sample_value(
                MANUFACTURERS[:3], MANUFACTURERS + SQL_INJECTION_CASES[:4]
            ),
            year=sample_value([2020], [None, 0, 1990, 1991], 0.03),
            model=sample_value(
                ["Model"], [None, "", "Model ", *SQL_INJECTION_CASES], 0.1
            ),
            latitude=latitude,
            longitude=longitude,
            velocity=sample_value(
                [0, 0, 10, 20, 21, 100, 101], [None, -1, 202, 203, 65535, 2**40], 0.04
            ),
            frontLeftDoorState=sample_value(
                ["LOCKED", "UNLOCKED", None], ["locked", "", "AJAR"]
            ),
            wipersState=rng.choice([True, False, None]),
            gearPosition=sample_value("123456", GEARS, 0.4),
            driverSeatbeltState=rng.choice(["LOCKED", "UNLOCKED", "unlocked", None]),
            received_at=millis_to_datetime(
                received_ms + rng.choice([-0.001, 0, 0.001])
            ),
        )

    return [generate_message() for _ in range(count)]


def _generate_responses(
    rng: random.Random, existing_messages: list[dict]
) -> list[dict]:
    def filter_serializable(messages: list[dict]) -> list[dict]:
        return [
            m
            for m in messages
            if m["latitude"] is not NAN and m["longitude"] != INFINITY
        ]

    schema_mismatch_body = """ [ {}, {"vin": 7, "gearPosition": 2.5, "velocity": 87.0, "year": "1990"},
        {"velocity": "87", "vin": "V01", "wipersState": "AUTO", "latitude": 3, "timestamp": 1e3},
        {"model": true, "manufacturer": ["x"], "VIN": "V02", "longitude": "NaN", "year": {"a": 1}},
        {"vin": "V03", "timestamp": 9223372036854775808, "fuelLevel": 4, "firmware": 7, "": null},
        {"fuelLevel": 4.5, "firmware": "a\\"b\\\\", "modem": {"k": 1, "k": 2},
         "x": 1, "x": "s"}]\n"""
    new_messages = filter_serializable(_generate_messages(rng, 150))
    valid_bodies = [
        make_response_body(*new_messages[:80]),
        make_response_body(*new_messages[70:]),
        make_response_body(*filter_serializable(existing_messages[:40])),
        schema_mismatch_body,
        "[]",
    ]
    # Synthetic malformed response bodies.
    invalid_bodies = [None, "", "{}", "[1]", "[{},null]"]
    invalid_bodies += ['[{"vin":"V', "[{}] x", "[{}],[]", "[{'a':1}]", "<p>"]
    rows = [
        make_response(n, body, run_id=n % 2)
        for n, body in enumerate(valid_bodies, start=1)
    ]
    failures = [{"body": body} for body in invalid_bodies] + [
        {"status_code": code} for code in (None, 400)
    ]
    for run_id, failure in enumerate(failures, start=10):
        for step in range(3):
            body = make_response_body(*new_messages[: step + 1])
            row = make_response(run_id * 10 + step, body, run_id, request_no=3 - step)
            rows.append(row | failure if step == 1 else row)
    return rows


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Return edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    messages = _generate_messages(rng, 1500)
    messages += rng.sample(messages, 60) + [message("V00")] * 30
    messages += [
        m | {"received_at": millis_to_datetime(T0 + DAY_MS + 1)}
        for m in rng.sample(messages, 20)
    ]
    timestamps = [m["timestamp"] for m in messages]
    rules = [
        ("velocity", None, 0.0, 202.0),
        ("velocity", None, 0.0, 202.0),
        ("velocity", "Maker", NAN, 100.0),
        ("velocity", "", 10.0, NAN),
        ("year", " Maker ", 2021.0, None),
        ("latitude", None, -90.0, 90.0),
        ("longitude", "Ölmobil", 20.0, -20.0),
        ("timestamp", None, 0.0, None),
        ("year", None, None, None),
        ("Velocity", None, 0.0, 1.0),
        (None, None, 0.0, 1.0),
    ]
    regexes = [
        ";",
        ";",
        "",
        None,
        "(",
        "a{2,1}",
        "(?i)union",
        "'.'",
        "('(''|[^'])*')",
        r"\bDROP$",
    ]
    scopes = [
        *[("2026-03-16", hour) for hour in (None, 0, 17, 17, 24, -1)],
        *[
            (date, None)
            for date in (None, "0001-01-01", "0000-01-01", "2026-02-29", "2026-3-16")
        ],
        *[(date, 23) for date in (None, "1969-12-31", "2030-01-01")],
        *[(date, 23) for date in ("2026-03-16\n", "２０２６-03-16", "")],
    ]
    rule_fields = ("field_name", "manufacturer", "min_value", "max_value")
    return {
        "vehicle_messages": messages,
        "api_responses": _generate_responses(rng, messages),
        "state_lookups": [
            {
                "lookup_id": n,
                "vin": rng.choice([*VINS, *EDGE_CASE_VINS, "X"]),
                "as_of_ms": as_of_ms,
            }
            for n, as_of_ms in enumerate(
                rng.choices([*timestamps[:100], T0 + 9 * HOUR_MS, T0 - 5], k=300)
            )
        ],
        "reviewed_values": [
            {
                "review_id": n,
                "flagged_at": millis_to_datetime(T0 - rng.choice([0, DAY_MS])),
                "field_name": "model",
                "field_value": rng.choice([None, "", "Model", *SQL_INJECTION_CASES]),
                "hostile": rng.choice([True, False, None]),
            }
            for n in range(80)
        ],
        "injection_patterns": [
            {"pattern_id": n, "regex": r} for n, r in enumerate(regexes)
        ],
        "anomaly_rules": [
            {
                "rule_id": n,
                "anomaly_type": "range" if n else None,
                **dict(zip(rule_fields, rule)),
            }
            for n, rule in enumerate(rules)
        ],
        "refresh_requests": [
            {"request_id": n, "scope_date": date, "scope_hour": hour}
            for n, (date, hour) in enumerate(scopes)
        ],
    }
