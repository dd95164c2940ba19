"""Odd rows for every table. All are made up, and many are corrupted on purpose."""

import json
import random

from tests.builders import (
    INF,
    NAN,
    SHEET_HEADER,
    utc_time,
    deployment,
    device,
    make_device_entry,
    make_sheet_export,
    make_history_body,
    make_snapshot_body,
    make_history_point,
    make_reading,
    make_response,
    sample,
    snapshot,
    make_uuid,
)

_FIRST_ID = 9_000_000
_WORKSPACE = 900
_HOUR = "2021-10-31 01:00"
_TIME = utc_time(_HOUR, seconds=5)

# Pairs of (expected status, payload).
RESPONSE_BODIES = [
    ("bad_body", None),
    ("bad_body", ""),
    ("bad_body", "<html>502</html>"),
    ("bad_body", '{"errors": []}'),
    ("bad_body", '{"data": {"allDevices": null}}'),
    ("bad_body", '{"data": {"allDevices": {}}}'),
    ("bad_body", '{"data": {"alldevices": []}}'),
    ("bad_body", "{'data': {'allDevices': []}}"),
    ("bad_body", make_snapshot_body()[:-1]),
    ("bad_body", make_snapshot_body() + " and more"),
    ("bad_body", make_snapshot_body() + make_snapshot_body()),
    ("bad_body", f"[{make_snapshot_body()}]"),
    (
        "bad_history",
        make_snapshot_body(make_device_entry(1, history='[{"time": "2021')),
    ),
    (
        "bad_history",
        make_snapshot_body(
            make_device_entry(1, history=json.dumps(make_history_point(_TIME)))
        ),
    ),
    ("bad_history", make_snapshot_body(make_device_entry(1, history="null"))),
    ("bad_history", make_snapshot_body(make_device_entry(1, history="[] []"))),
    ("bad_history", make_history_body(make_history_point("never"), None)),
    ("bad_history", make_history_body(make_history_point(_TIME), 5)),
    ("bad_sample", make_history_body({"CO2": 400})),
    ("bad_sample", make_history_body(make_history_point("2021-02-30T10:00:00Z"))),
    ("bad_sample", make_history_body(make_history_point(_TIME, "ERR"))),
    ("bad_sample", make_history_body(make_history_point(_TIME, "12f"))),
    ("bad_sample", make_history_body(make_history_point(_TIME, ""))),
    ("bad_sample", make_history_body(make_history_point(_TIME, PM10=True))),
    (
        "bad_sample",
        make_history_body(make_history_point(_TIME, LORAWAN_DATARATE="x" * 17)),
    ),
    (
        "bad_sample",
        make_history_body(
            make_history_point(_TIME, BATTERY="x" * 129), make_history_point(_TIME)
        ),
    ),
    (
        "bad_sample",
        make_snapshot_body(
            make_device_entry(
                1, id="sensor-1", history=json.dumps([make_history_point(_TIME)])
            )
        ),
    ),
    (
        "bad_sample",
        make_snapshot_body(
            make_device_entry(
                1, id=None, history=json.dumps([make_history_point(_TIME)])
            )
        ),
    ),
    (
        "repeated_key",
        make_history_body(
            make_history_point(_TIME, 400), make_history_point(_TIME, 410)
        ),
    ),
    (
        "repeated_key",
        make_snapshot_body(
            *(
                make_device_entry(
                    1, id=device_id, history=json.dumps([make_history_point(_TIME)])
                )
                for device_id in (make_uuid(1), make_uuid(1).upper())
            )
        ),
    ),
    ("accepted", make_snapshot_body()),
    (
        "accepted",
        make_snapshot_body(
            None,
            5,
            make_device_entry(1),
            make_device_entry(2, history=None),
            make_device_entry(3, id="sensor-3", history=""),
        ),
    ),
    (
        "accepted",
        make_history_body(
            make_history_point(
                _TIME, AIR_QUALITY="😷" * 128, co2=None, OTHER={"a": [1]}
            )
        ),
    ),
    (
        "accepted",
        make_history_body(
            make_history_point(_TIME, "NaN"),
            make_history_point("2021-10-31T01:00:05Z", 1e3),
            make_history_point(utc_time(_HOUR, hours=1)),
        ),
    ),
    (
        "accepted",
        make_history_body(
            make_history_point(_TIME, "NaN"),
            make_history_point("2021-10-31 01:30:00", "580.5"),
            make_history_point(utc_time(_HOUR, minutes=9)),
        ),
    ),
]
SNAPSHOT_BODIES = [
    ("bad_body", None),
    ("bad_body", make_snapshot_body(make_device_entry(1))[:-3]),
    (
        "missing_value",
        make_snapshot_body(
            make_device_entry(1, verboseName=None), make_device_entry(2, id="x")
        ),
    ),
    ("missing_value", make_snapshot_body(None)),
    ("missing_value", make_snapshot_body(7)),
    ("bad_id", make_snapshot_body(make_device_entry(1, id=make_uuid(1) + "\n"))),
    ("too_long", make_snapshot_body(make_device_entry(1, name="é" * 129))),
    (
        "repeated_key",
        make_snapshot_body(
            make_device_entry(1), make_device_entry(2, id=make_uuid(1).upper())
        ),
    ),
    (
        "repeated_key",
        make_snapshot_body(make_device_entry(1), make_device_entry(2, serial="SN1")),
    ),
    (
        "repeated_key",
        make_snapshot_body(make_device_entry(1), make_device_entry(2, name="N1")),
    ),
    ("accepted", make_snapshot_body()),
    (
        "accepted",
        make_snapshot_body(
            make_device_entry(1, name="😷" * 128),
            make_device_entry(20, serial="SN2"),
            make_device_entry(21, name="Twin"),
        ),
    ),
    (
        "accepted",
        make_snapshot_body(
            make_device_entry(1, softwareVersion="2"),
            make_device_entry(20, serial="SN21"),
            make_device_entry(22, name="Twin"),
        ),
    ),
    (
        "accepted",
        make_snapshot_body(
            make_device_entry(
                1,
                name="Director's box",
                currentMeasurements=[None, {"field": {"unit": ""}}],
            )
        ),
    ),
]
_ROW = ["SN1", "One", "1/7/2021"]
SHEET_GRIDS = [
    ("no_header", None),
    ("no_header", []),
    ("no_rows", [SHEET_HEADER]),
    ("no_rows", [None]),
    ("missing_header", [None, _ROW]),
    ("missing_header", [["Serial-Number", "Name", "Start Date"], _ROW]),
    ("missing_value", [SHEET_HEADER, _ROW, []]),
    ("missing_value", [SHEET_HEADER, None]),
    ("missing_value", [SHEET_HEADER, ["SN1", "One", ""]]),
    ("bad_date", [SHEET_HEADER, ["SN1", "One", "31/02/2021"]]),
    ("bad_date", [[*SHEET_HEADER, "End Date"], [*_ROW, "16/04/21"]]),
    ("bad_number", [[*SHEET_HEADER, "Height"], [*_ROW, "99.995"]]),
    ("bad_number", [[*SHEET_HEADER, "Height"], [*_ROW, "1e1"]]),
    ("bad_number", [[*SHEET_HEADER, "CO2 Baseline"], [*_ROW, "-100000"]]),
    ("too_long", [[*SHEET_HEADER, "Description"], [*_ROW, "x" * 257]]),
    ("repeated_key", [SHEET_HEADER, _ROW, ["SN1", "Again", "01/07/2021"]]),
    (
        "accepted",
        [
            [*SHEET_HEADER, None, "Größe", "Comments"],
            [*_ROW, "a", "b", "x" * 5000],
            ["", "", "1/7/2021"],
        ],
    ),
    (
        "accepted",
        [
            ["zone", *SHEET_HEADER, " Height\xa0\n", "Site", "ZONE", "Comments"],
            ["old", *_ROW, " .755 ", "City Theatre", " Z1 ", 'a,"b"\r\nc\\', "extra"],
            ["old", "SN2", None, "30/10/2021"],
        ],
    ),
]

_EDGE_CASE_STRINGS = [None, "", " ", "Z1", "Z1 ", "z1", "NULL", 'a,"b"\nc\\', "é😷"]
_EDGE_CASE_NUMBERS = [None, NAN, INF, -INF, 0.0, -40.0, 1500.0, 800.0]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "2021-10-31",
    "2021-13-01T00:00:00Z",
    "2021-10-31T24:00:00",
    "x" * 200,
]


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Build rows for eight sensors in two rooms, spanning the end of daylight saving time in London."""
    rng = random.Random(7)
    readings = [
        row for number in range(1, 9) for row in _make_random_walk_readings(rng, number)
    ]
    invalid_samples = [
        sample(1, text, workspace_id=_WORKSPACE) for text in _INVALID_TIMESTAMPS
    ]
    return {
        "history_responses": [
            make_response(_FIRST_ID + index, _HOUR, body, _WORKSPACE)
            | {"fetched_at": utc_time(_HOUR, hours=index // 2)}
            for index, (_, body) in enumerate(RESPONSE_BODIES)
        ],
        "device_responses": [
            snapshot(_FIRST_ID + index, body, _WORKSPACE)
            for index, (_, body) in enumerate(SNAPSHOT_BODIES)
        ],
        "deployment_sheets": [
            make_sheet_export(_FIRST_ID + index, grid, _WORKSPACE)
            for index, (_, grid) in enumerate(SHEET_GRIDS)
        ],
        "raw_samples": [
            delivery for row in readings[::2] for delivery in _make_deliveries(rng, row)
        ]
        + invalid_samples,
        "clean_readings": readings,
        "devices": [
            *(device(number) for number in range(1, 4)),
            device(4, name="N3", tags=["reference"], online=True),
            device(5, product="unknown", tags=["Reference"]),
            device(6) | {"object": '{"online": true, "tags": ["refe'},
            device(7) | {"object": ""},
        ],
        "deployments": [
            row
            for number in (1, 2, 3, 4, 5, 6, 9)
            for row in _make_placements(rng, number)
        ],
    }


def _make_random_walk_readings(rng: random.Random, number: int) -> list[dict]:
    rows = []
    time = utc_time("2021-10-30 21:00")
    co2 = 900.0
    while time < utc_time("2021-10-31 14:00"):
        step = rng.choice([-45.25, -12.5, 0, 20.75, 60])
        for _ in range(rng.randrange(5, 40)):
            time = utc_time(
                time.isoformat(),
                seconds=rng.choices([120, 60, 30.5, 600, 660], [60, 4, 1, 1, 1])[0],
            )
            co2 = min(max(co2 + step, 400), 2600)
            row = make_reading(
                number,
                time,
                co2,
                air_quality=rng.choice(["Good", "good", "Poor", "", None]),
            )
            if rng.random() < 0.04:
                row[rng.choice(["co2", "humidity", "temperature"])] = rng.choice(
                    _EDGE_CASE_NUMBERS
                )
            rows.append(row)
    return rows


def _make_deliveries(rng: random.Random, row: dict) -> list[dict]:
    def make_delivery() -> dict:
        timestamp_str = (
            row["time_"]
            .isoformat(sep=rng.choice("T "))
            .replace("+00:00", rng.choice(["Z", "", "+01:00"]))
        )
        signal_and_pm_columns = ("lorawan_rssi", "lorawan_snr", "pm1", "pm25", "pm10")
        return row | {
            "device_id": rng.choices(
                [row["device_id"], row["device_id"].upper(), ""], [30, 1, 1]
            )[0],
            "time_": timestamp_str,
            "lorawan_datarate": rng.choices(
                ["SF7", "SF8", None, "x" * 17], [9, 9, 3, 1]
            )[0],
            "battery": rng.choice(_EDGE_CASE_STRINGS),
            **{
                name: rng.choice([*_EDGE_CASE_NUMBERS, 2.5, 7.0])
                for name in signal_and_pm_columns
            },
            "workspace_id": _WORKSPACE,
            "received_at": utc_time(
                "2021-10-31 06:00", days=rng.choice([-20, 0, 0, 3])
            ),
        }

    first = make_delivery()
    return rng.choice(
        [[first], [first, first], [first, make_delivery(), make_delivery()]]
    )


def _make_placements(rng: random.Random, number: int) -> list[dict]:
    periods = [
        ("2021-10-01 23:00", "2021-10-30 23:00"),
        ("2021-10-20 23:00", "2021-10-10 23:00"),
        ("2021-10-29 23:00", None),
        ("2021-10-30 23:00", "2021-11-05"),
        ("2021-12-01", None),
    ]
    return [
        deployment(
            number,
            start,
            end,
            baseline=rng.choice([None, "0", "410.25"]),
            site=rng.choices(["City Theatre", "", None], [8, 1, 1])[0],
            room=rng.choice(["Stage", "Stage", "Bar"]),
            workspace_id=_WORKSPACE,
            **{
                name: rng.choice(_EDGE_CASE_STRINGS)
                for name in ("city", "area", "zone", "comments")
            },
        )
        for start, end in rng.sample(periods, 4)
    ]
