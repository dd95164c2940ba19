from datetime import date

import pytest

from roomair import schemas
from roomair.functions.times import hours_between
from roomair.loads import samples
from roomair.plans import climate, ingest
from tests.builders import (
    SHEET_HEADER,
    utc_time,
    deployment,
    device,
    make_device_entry,
    make_sheet_export,
    make_dataframe,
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


def test_reruns_only_failed_hours(spark, dataset, store):
    def make_valid_response(response_id, hour):
        return make_response(
            response_id,
            hour,
            make_history_body(make_history_point(utc_time(hour), response_id)),
        )

    responses = [
        make_valid_response(1, "10:00"),
        make_response(2, "11:00", None),
        make_response(3, "12:00", "{"),
    ]
    ingest.failed_hour_rerun(
        spark, dataset(history_responses=responses), store.dataset.folder
    )
    initial_files = set(store.raw.read().inputFiles())

    responses += [
        make_valid_response(4, "10:00"),
        make_response(5, "11:00", ""),
        make_valid_response(6, "11:00"),
        make_valid_response(7, "11:00"),
    ]
    report_df = ingest.failed_hour_rerun(
        spark, dataset(history_responses=responses), store.dataset.folder
    )
    assert values(
        report_df, "batch_hour", "state", "attempts", "response_id", "raw_rows"
    ) == [
        (utc_time("10:00"), "loaded", 1, 1, 1),
        (utc_time("11:00"), "recovered", 3, 6, 1),
        (utc_time("12:00"), "failed", 1, None, 0),
    ]
    assert values(store.raw.read(), "co2") == [1, 6]
    assert initial_files < set(store.raw.read().inputFiles())


def test_every_input_sample_is_loaded_or_quarantined(spark, store):
    first_ts = utc_time("10:00")
    second_ts = utc_time("10:02")
    batch = [
        *[sample(1, first_ts, 900)] * 3,
        sample(
            1,
            first_ts,
            600,
            device_id=make_uuid(1).upper(),
            received_at=utc_time("2021-07-12"),
        ),
        *[sample(1, second_ts, 700)] * 2,
        sample(1, None),
        sample(1, "soon"),
        sample(1, first_ts, device_id="sensor-1"),
        sample(1, first_ts, lorawan_datarate="x" * 17),
    ]
    expected_invalid = [
        (reason, 500, 1)
        for reason in ("bad_id", "bad_time", "missing_time", "too_long")
    ]
    quarantine = store.table(samples.REJECTED_SAMPLES)
    for _ in range(2):
        samples.load_samples(store, make_dataframe(spark, schemas.RAW_SAMPLES, batch))
        assert values(store.raw.read(), "device_id", "co2") == [
            (make_uuid(1), 600),
            (make_uuid(1), 700),
        ]
        assert values(quarantine.read(), "reason", "co2", "copies") == sorted(
            [*expected_invalid, ("superseded", 700, 1), ("superseded", 900, 3)]
        )

    correction = sample(1, first_ts, 650, received_at=utc_time("2021-07-13"))
    samples.load_samples(
        store, make_dataframe(spark, schemas.RAW_SAMPLES, [correction])
    )
    assert values(store.raw.read(), "co2") == [650, 700]
    assert ("superseded", 600) in values(quarantine.read(), "reason", "co2")


def test_runs_individual_loads_by_name(spark, dataset, store):
    data_dir = dataset(
        history_responses=[
            make_response(
                1, "10:00", make_history_body(make_history_point(utc_time("10:30")))
            )
        ],
        device_responses=[snapshot(1, make_snapshot_body(make_device_entry(1)))],
        deployment_sheets=[
            make_sheet_export(
                1, [[*SHEET_HEADER, "Site"], ["SN1", "One", "1/7/2021", "Hall"]]
            )
        ],
    )
    expected_by_load = {
        "deployments": [],
        "history": [(None, None)],
        "devices": [("SN1", "Hall")],
    }
    for load_name, expected in expected_by_load.items():
        result_df = ingest.full_dataset_build(
            spark, data_dir, store.dataset.folder, [load_name]
        )
        assert values(result_df, "serial_number", "site") == expected
    with pytest.raises(ValueError, match="Choose loads"):
        ingest.full_dataset_build(spark, data_dir, loads=["weather"])


def test_incremental_zone_stats_rewrite_only_affected_days(spark, dataset, store):
    def update_stats(*readings):
        data_dir = dataset(
            clean_readings=readings, devices=[device(1)], deployments=[deployment(1)]
        )
        return climate.zone_daily_stats_incremental(
            spark, data_dir, store.dataset.folder, since=utc_time("12:00")
        )

    initial_readings = [
        make_reading(1, utc_time("2021-07-08 10:00"), 400),
        make_reading(1, utc_time("10:00"), 500),
    ]
    initial_files = set(update_stats(*initial_readings).inputFiles())
    for _ in range(2):
        stats_df = update_stats(
            *initial_readings, make_reading(1, utc_time("12:00"), 700)
        )
        assert values(stats_df, "day", "readings", "co2_mean") == [
            (date(2021, 7, 8), 1, 400),
            (date(2021, 7, 9), 2, 600),
        ]
    assert len(initial_files & set(stats_df.inputFiles())) == 1
