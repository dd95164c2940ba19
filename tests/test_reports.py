"""Test reports on small datasets against hand-calculated expected values."""

from datetime import date

from roomair.plans import (
    climate,
    coverage,
    dry_runs,
    fleet,
    integrity,
    payloads,
    placements,
    research,
    ventilation,
)
from tests.builders import (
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
    values,
)


def test_sheet_edit_impact_counts_gained_lost_and_moved_readings(spark, dataset):
    edited_rows = [
        [f"SN{n}", "", "1/6/2021", site]
        for n, site in ((1, "Hall"), (3, "Annex"), (4, ""))
    ]
    data_dir = dataset(
        clean_readings=[
            make_reading(n, utc_time(time))
            for n in range(1, 6)
            for time in ("2021-07-08 23:30", "10:00")
        ],
        devices=map(device, range(1, 5)),
        deployments=[
            deployment(2, site="Hall"),
            deployment(3, site="Hall"),
            deployment(4),
        ],
        deployment_sheets=[
            make_sheet_export(1, [[*SHEET_HEADER, "Site"], *edited_rows])
        ],
    )
    day = date(2021, 7, 9)
    assert values(
        dry_runs.sheet_edit_impact(spark, data_dir),
        "device_id",
        "day",
        "gained",
        "lost",
        "moved",
    ) == [
        (make_uuid(1), day, 2, 0, 0),
        (make_uuid(2), day, 0, 2, 0),
        (make_uuid(3), day, 0, 0, 2),
    ]


def test_history_dry_run_compares_hourly_samples_as_multisets(spark, dataset):
    stored_samples = [
        sample(1, utc_time(time)) for time in ("10:00", "10:00", "10:02", "11:00")
    ]
    body = make_history_body(
        make_history_point(utc_time("10:00")),
        make_history_point(utc_time("10:02"), 900),
        make_history_point(utc_time("11:00")),
    )
    data_dir = dataset(
        raw_samples=[*stored_samples, sample(1, utc_time("10:04"), workspace_id=2)],
        history_responses=[
            make_response(1, "10:00", body),
            make_response(2, "10:00", None),
            make_response(3, "12:00", make_snapshot_body()),
        ],
    )
    report_df = dry_runs.history_dry_run(spark, data_dir)
    assert values(report_df, "response_id", "added", "removed", "unchanged") == [
        (1, 1, 2, 1),
        (3, 0, 0, 0),
    ]


def test_refetch_is_compared_with_previous_accepted_response(spark, dataset):
    first_body = make_history_body(
        *(make_history_point(utc_time(time)) for time in ("10:00", "10:02", "10:04"))
    )
    second_body = make_history_body(
        make_history_point(utc_time("10:00"), "500.0"),
        make_history_point(utc_time("10:02"), 501),
        make_history_point(utc_time("10:06")),
        make_history_point(utc_time("10:08")),
    )
    data_dir = dataset(
        history_responses=[
            make_response(n, "10:00", body)
            for n, body in enumerate([first_body, "{", second_body])
        ]
    )
    report_df = payloads.refetch_changes(spark, data_dir)
    assert values(report_df, "response_id", "previous_id") == [(2, 0)]
    assert values(report_df, "added", "removed", "changed", "unchanged") == [
        (2, 1, 1, 1)
    ]


def test_missing_batch_hours_uses_table_wide_time_range(spark, dataset):
    workspace_responses = [
        make_response(1, "10:00", make_snapshot_body()),
        make_response(2, "11:00", "{"),
        make_response(3, "13:00", make_snapshot_body()),
    ]
    report_df = coverage.missing_batch_hours(
        spark,
        dataset(
            history_responses=[
                *workspace_responses,
                make_response(4, "14:00", make_snapshot_body(), 2),
            ]
        ),
    )
    assert values(
        report_df, "workspace_id", "first_hour", "last_hour", "hours", "rejected_hours"
    ) == [
        (1, utc_time("11:00"), utc_time("12:00"), 2, 1),
        (1, utc_time("14:00"), utc_time("14:00"), 1, 0),
        (2, utc_time("10:00"), utc_time("13:00"), 4, 0),
    ]


def test_placement_conflicts_checks_all_earlier_placements(spark, dataset):
    day_ranges = [(1, 10), (3, 4), (10, 12), (14, 13), (15, None), (20, 21)]
    deployments = [
        deployment(1, f"2021-07-{start:02}", end and f"2021-07-{end:02}")
        for start, end in day_ranges
    ]
    report_df = placements.placement_conflicts(spark, dataset(deployments=deployments))
    assert values(report_df, "start_time", "issue", "covered_until") == [
        (utc_time("2021-07-03"), "overlap", utc_time("2021-07-10")),
        (utc_time("2021-07-10"), "handover", utc_time("2021-07-10")),
        (utc_time("2021-07-14"), "inverted", None),
        (utc_time("2021-07-15"), "gap", utc_time("2021-07-12")),
        (utc_time("2021-07-20"), "overlap", None),
    ]


def test_device_history_versions_reverted_name_and_ignores_absence(spark, dataset):
    bodies = [
        (
            make_snapshot_body(make_device_entry(1, name=name))
            if name
            else make_snapshot_body()
        )
        for name in ("A", None, "A", "B", "A")
    ]
    report_df = fleet.device_change_history(
        spark, dataset(device_responses=map(snapshot, range(5), bodies))
    )
    first_seen_at, renamed_at, reverted_at = (
        utc_time("2021-11-01", hours=hours) for hours in (0, 18, 24)
    )
    assert values(
        report_df, "version", "verbose_name", "valid_from", "valid_to", "snapshots"
    ) == [
        (1, "A", first_seen_at, renamed_at, 2),
        (2, "B", renamed_at, reverted_at, 1),
        (3, "A", reverted_at, None, 1),
    ]


def test_interpolates_only_short_gaps(spark, dataset):
    co2_by_minute = {0: 400, 1: None, 3: 430, 14: 900}
    data_dir = dataset(
        clean_readings=[
            make_reading(1, utc_time("23:58", minutes=minute), co2)
            for minute, co2 in co2_by_minute.items()
        ]
    )
    assert values(
        research.minute_interpolation(spark, data_dir), "time_", "co2", "interpolated"
    ) == [
        (utc_time("23:58"), 400, False),
        (utc_time("23:59"), 410, True),
        (utc_time("2021-07-10 00:00"), 420, True),
        (utc_time("2021-07-10 00:01"), 430, False),
        (utc_time("2021-07-10 00:12"), 900, False),
    ]


def test_exposure_duration_extends_to_next_reading_or_defaults_to_two_minutes(
    spark, dataset
):
    co2_by_time = {
        "10:00": 800,
        "10:05": NAN,
        "10:10": 1500,
        "10:12": 1501,
        "10:23": 1600,
    }
    data_dir = dataset(
        clean_readings=[
            make_reading(1, utc_time(time), co2) for time, co2 in co2_by_time.items()
        ],
        devices=[device(1)],
        deployments=[deployment(1)],
    )
    assert values(
        ventilation.co2_band_exposure(spark, data_dir),
        "band",
        "sensor_minutes",
        "share",
    ) == [
        ("high", 4, 0.25),
        ("low", 10, 0.625),
        ("raised", 2, 0.125),
    ]


def test_rollup_level_distinguishes_null_name_from_subtotal(spark, dataset):
    location = {"city": "York", "site": "Hall", "area": "Foyer"}
    data_dir = dataset(
        clean_readings=[
            make_reading(1, utc_time("10:00"), 500),
            make_reading(1, utc_time("10:02"), NAN),
            make_reading(2, utc_time("10:00"), 900),
        ],
        devices=[device(1), device(2)],
        deployments=[
            deployment(1, zone="Bar", baseline=400, **location),
            deployment(2, **location),
        ],
    )
    report_df = climate.location_rollup(spark, data_dir)
    assert values(
        report_df,
        "level",
        "zone",
        "readings",
        "devices",
        "co2_mean",
        "co2_max",
        "excess_mean",
    ) == [
        *((level, None, 3, 2, 700, 900, 500) for level in range(4)),
        (4, None, 1, 1, 900, 900, 900),
        (4, "Bar", 2, 1, 500, 500, 100),
    ]


def test_value_domain_check_reports_every_violated_rule(spark, dataset):
    # The device's JSON object is intentionally malformed.
    long_text = "é" * 129
    malformed_json = '1],"x":[2'
    data_dir = dataset(
        raw_samples=[
            sample(1, long_text),
            sample(1, long_text),
            sample(1, None, device_id=make_uuid(1).upper()),
        ],
        clean_readings=[make_reading(1, utc_time("10:00"), device_id="")],
        devices=[device(1) | {"object": malformed_json}],
        deployments=[
            deployment(
                1, site=long_text[1:], description=long_text, comments=9 * long_text
            )
        ],
    )
    report_df = integrity.value_domain_check(spark, data_dir)
    assert values(
        report_df, "table_name", "column_name", "rule", "value", "row_count"
    ) == [
        ("clean_readings", "device_id", "uuid", "", 1),
        ("devices", "object", "json", malformed_json, 1),
        ("raw_samples", "time_", "length", long_text, 2),
        ("raw_samples", "time_", "time", long_text, 2),
    ]


def test_ventilation_per_person_uses_decay_rate_volume_and_head_counts(spark, dataset):
    # CO2 above the outdoor level halves every ten minutes, giving 6 ln 2 = 4.159 air changes per hour.
    room = {"site": "Hall", "room": "1"}
    data_dir = dataset(
        clean_readings=[
            make_reading(1, utc_time("10:00", minutes=10 * step), 420 + 1600 / 2**step)
            for step in range(4)
        ],
        devices=[device(1)],
        deployments=[deployment(1, **room), deployment(1, "2021-07-01", **room)],
        rooms=[
            {"room_id": 1, "volume_m3": 360.0, **room},
            {"room_id": 2, "volume_m3": NAN, **room},
            {"room_id": 3},
        ],
        head_counts=[
            {"room_id": n, "people": people}
            for n in (1, 2)
            for people in (None, -1, 0, 8, 8, 12, 90)
        ],
    )
    report_df = ventilation.ventilation_per_person(spark, data_dir).selectExpr(
        "room_id",
        "decays",
        "typical_people",
        "round(litres_per_second_per_person, 2) AS litres",
    )
    assert values(report_df, *report_df.columns) == [
        (1, 1, 10, 41.59),
        (2, 1, 10, None),
        (3, 0, None, None),
    ]
