"""Small synthetic table exports covering the edge cases that the schemas allow."""

import json
import random
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

# The accented codes look alike but differ in Unicode form; the last two sort differently in UTF-16 and by code point.
CODES = [
    *["Hq7Vz2Rig0Kx", "a", "A", " a ", "", "b", "c", "\u00e9", "e\u0301"],
    *["NULL", "\\N", 'x;"y"\r\nz', "\U0001f600", "\uffee"],
]
AREAS = [
    None,
    "",
    "office",
    "Office",
    "office ",
    "007",
    "lab/clean room",
    "entrepôt",
    "a=b%2F #?[*]",
    "_x",
    "NULL",
]
TYPES = [None, "", "infrared", " Infrared "]
CUSTOMERS = [None, "", "NULL", 'Oak, "North"; Annex', "two\nlines", "空調"]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "  ",
    "junk",
    "2024-03-20",
    " 2024-03-20T08:00:00.000Z",
    "2024-03-20T08:00:00Z",
    "2024-03-20T08:00:00.000000Z",
    "2024-03-20T08:00:00.000+02:00",
    "2024-02-30T08:00:00.000Z",
    "2024-03-20T24:00:00.000Z",
    "2024-03-31T02:30:00.5",
    "2024-03-31 02:30:00.500Z",
    "2024-03-31T03:30:00.50Z",
    "2000-01-01T00:00:00.000Z",
    "2025-03-20T08:00:00.000Z",
]
EDGE_CASE_LINES = [
    "",
    "   ",
    "{}",
    "[]",
    "null",
    "link down",
    '{"device": "a", "timest',
    '{"device": "a"} trailing',
    '{"device": 7, "timestamp": "2024-04-09T01:00:00.0Z", "CO2_level": "19", "humidity": 21.5, "temperature": 3}',
    '{"device": "a", "timestamp": null, "co2_level": 1, "extra": {"nested": [1, 2]}}',
    '{"device": "a", "timestamp": "2024-04-09", "humidity": 100000000000000000000, "flags": ["x"], "mains": true}',
    '{"timestamp": "2024-04-09T01:00:00.0Z", "nothing": null}',
]

_TEXT = pa.string()
_NUMBER = pa.int64()
_DAY = pa.date32()
_MEASURE_TYPES = {"co2_level": _NUMBER, "humidity": _NUMBER, "temperature": _NUMBER}
_LANDED_SCHEMA = {
    "device": _TEXT,
    "timestamp": _TEXT,
    **_MEASURE_TYPES,
    "received": _DAY,
}
_DEVICES_SCHEMA = {"code": _TEXT, "type": _TEXT, "area": _TEXT, "customer": _TEXT}
_STORED_SCHEMA = {
    "device": _TEXT,
    **_MEASURE_TYPES,
    "timestamp": _DAY,
    "detailed_timestamp": pa.timestamp("us", "UTC"),
    "received": _DAY,
}


def write_exports(output_dir):
    rng = random.Random(7)

    def write_table(name, schema, rows):
        table = pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in rows], pa.schema(schema)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")

    def random_measures():
        return (
            rng.choice([None, 0, 65535, 400, 401, 1200, 1201, 1500, 1500, 1500]),
            rng.choice([None, 255, 30, 40, 40, 40]),
            rng.choice([None, -127, 20, 20, 20, 21]),
        )

    def random_attributes():
        return rng.choice(TYPES), rng.choice(AREAS), rng.choice(CUSTOMERS)

    def make_landed_row(received):
        event_time = datetime.combine(received, datetime.min.time()) - timedelta(
            hours=6 * rng.randint(-3, 9)
        )
        raw_timestamp = (
            rng.choice(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.15
            else f"{event_time.isoformat()}.000Z"
        )
        return rng.choice([None, *CODES]), raw_timestamp, *random_measures(), received

    arrival_dates = [
        date(2024, 3, day) for day in (17, 18, 19, 20, 24, 25, 27, 28, 31)
    ] + [date(2024, 4, 1)]
    samples = [
        make_landed_row(received) for received in arrival_dates for _ in range(120)
    ]
    write_table("landing_samples", _LANDED_SCHEMA, samples + [samples[5]] * 400)
    write_table(
        "resent_samples",
        _LANDED_SCHEMA,
        [make_landed_row(date(2024, 3, day)) for day in (18, 31) for _ in range(90)],
    )

    stored_rows = []
    for start in (
        datetime(2024, 2, 27),
        datetime(2024, 3, 2),
        datetime(2024, 3, 15),
        datetime(2025, 2, 27),
    ):
        for code in CODES:
            step = rng.choice([1, 3, 6])
            stuck_values = random_measures() if rng.random() < 0.3 else None
            for hours in range(0, 72, step):
                event_time = start.replace(tzinfo=timezone.utc) + timedelta(hours=hours)
                received = min(
                    event_time.date() + timedelta(days=rng.randint(0, 1)),
                    date(2024, 3, 18),
                )
                if rng.random() < 0.9:
                    stored_rows.append(
                        (
                            code,
                            *(stuck_values or random_measures()),
                            event_time.date(),
                            event_time,
                            received,
                        )
                    )
    write_table("stored_samples", _STORED_SCHEMA, stored_rows)

    write_table(
        "stored_devices",
        _DEVICES_SCHEMA,
        [(code, *random_attributes()) for code in [*CODES[:-3], "silent"]],
    )
    landed_devices = [
        (rng.choice([None, "new", *CODES]), *random_attributes()) for _ in range(16)
    ]
    write_table("landing_devices", _DEVICES_SCHEMA, landed_devices + landed_devices[:5])
    updates = [
        (
            rng.choice([None, "new", *CODES]),
            *random_attributes(),
            rng.choice(arrival_dates),
        )
        for _ in range(70)
    ]
    write_table(
        "device_updates", {**_DEVICES_SCHEMA, "received": _DAY}, updates + updates[:9]
    )

    keys = ("device", "timestamp", "CO2_level", "humidity", "temperature")
    raw_lines = [
        json.dumps(dict(zip(keys, row))) for row in samples[:150]
    ] + EDGE_CASE_LINES * 2
    line_rows = [
        (date(2024, 4, rng.randint(9, 11)), rng.choice(["a.json", "b.json"]), line)
        for line in raw_lines
    ]
    write_table(
        "landing_lines",
        {"received": _DAY, "file_name": _TEXT, "line": _TEXT},
        line_rows,
    )

    ship_dates = [None, datetime(1995, 12, 31, 23, 30), datetime(1996, 1, 1, 0, 30)]
    items = [
        (rng.randint(1, 9), rng.choice([None, 1.0, 2.5]), rng.choice(ship_dates))
        for _ in range(60)
    ]
    write_table(
        "lineitem",
        {
            "l_orderkey": _NUMBER,
            "l_quantity": pa.float64(),
            "l_shipdate": pa.timestamp("us"),
        },
        items,
    )
    orders = [(key, rng.choice([None, "", "1-URGENT", "5-LOW"])) for key in range(1, 8)]
    write_table("orders", {"o_orderkey": _NUMBER, "o_orderpriority": _TEXT}, orders)
