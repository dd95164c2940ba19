import math
import re
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from roomair import schemas
from roomair.operators import views
from roomair.operators.cleaning import with_parsed_timestamp
from roomair.operators.placement import join_deployments
from roomair.plans import research
from roomair.plans.inputs import load_readings_with_location
from roomair.sources.catalog import register_dataset, register_date_range
from roomair.sources.dataset import Dataset
from tests.builders import (
    NAN,
    utc_time,
    deployment,
    device,
    make_dataframe,
    make_reading,
    sample,
    make_uuid,
    values,
)
from tests.compare import assert_matches_statement, assert_same_rows


def test_partial_samples_merge_only_within_same_minute(spark, dataset):
    samples = [
        sample(1, utc_time("10:00:05"), 600, air_quality="good", temperature=None),
        sample(
            1,
            "2021-07-09T11:00:59.999999+01:00",
            580,
            air_quality="Poor",
            humidity=None,
            temperature=21,
        ),
        sample(2, utc_time("10:00:05"), temperature=None),
        sample(2, utc_time("10:01:00"), humidity=None),
    ]
    minutes_df = research.clean_minutes(spark, dataset(raw_samples=samples))
    assert values(minutes_df, *minutes_df.columns) == [
        (make_uuid(1), utc_time("10:00"), "good", 600, 40, 21)
    ]


def test_clean_minutes_treats_nan_as_maximum(spark, dataset):
    data_dir = dataset(
        raw_samples=[
            sample(1, utc_time("10:00:05"), NAN),
            sample(1, utc_time("10:00:06"), 900),
        ]
    )
    (co2,) = values(research.clean_minutes(spark, data_dir), "co2")
    assert math.isnan(co2)


def test_reading_at_handover_matches_both_deployments(spark, dataset):
    handover_time = "2021-07-08 23:00"
    data_dir = dataset(
        clean_readings=[
            make_reading(1, utc_time(handover_time, minutes=minutes), 400)
            for minutes in (-1, 0, 1)
        ],
        devices=[device(1)],
        deployments=[
            deployment(1, end=handover_time, zone="Z1", baseline=410),
            deployment(1, handover_time, zone="Z2"),
        ],
    )
    assert values(
        research.located_readings(spark, data_dir), "time_utc", "zone", "co2_excess"
    ) == [
        (utc_time(handover_time, minutes=-1), "Z1", -10),
        (utc_time(handover_time), "Z1", -10),
        (utc_time(handover_time), "Z2", 400),
        (utc_time(handover_time, minutes=1), "Z2", 400),
    ]


def test_location_is_null_for_unknown_devices_and_future_readings(spark, dataset):
    data_dir = dataset(
        clean_readings=[
            make_reading(1, utc_time("10:00")),
            make_reading(1, utc_time("10:01")),
            make_reading(2, utc_time("10:00")),
        ],
        devices=[device(1)],
        deployments=[deployment(1, zone="Z1"), deployment(2, zone="Z1")],
    )
    located_df = research.located_readings(spark, data_dir, as_of=utc_time("10:00"))
    assert values(located_df, "serial_number", "zone") == [
        (None, None),
        ("SN1", None),
        ("SN1", "Z1"),
    ]


@pytest.mark.usefixtures("real_now")
def test_open_ended_deployment_ends_at_current_time(spark, dataset):
    readings = [
        make_reading(1, utc_time("2022-06-01")),
        make_reading(1, utc_time("2999-06-01")),
    ]
    data_dir = dataset(
        clean_readings=readings,
        devices=[device(1)],
        deployments=[deployment(1, site="Hall")],
    )
    assert [
        site
        for _, site in values(
            research.located_readings(spark, data_dir), "time_utc", "site"
        )
    ] == ["Hall", None]


def test_zone_stats_aggregate_across_sites_despite_site_filter(spark, dataset):
    data_dir = dataset(
        clean_readings=[
            make_reading(1, utc_time("10:00"), 400),
            make_reading(2, utc_time("10:00"), 600),
        ],
        devices=[device(1), device(2)],
        deployments=[
            deployment(1, site="A", zone="Z1"),
            deployment(2, site="B", zone="Z1"),
        ],
    )
    research.reading_view(spark, data_dir)
    filtered_df = spark.sql("SELECT * FROM reading WHERE site = 'B'")
    assert values(
        filtered_df, "co2_zone_mean", "co2_area_min", "co2_mean_rolling_5_rows"
    ) == [(500, 400, 500)]


def test_rolling_frames_span_6_and_31_rows_regardless_of_time_gaps(spark, dataset):
    data_dir = dataset(
        clean_readings=[
            make_reading(1, utc_time("10:00", hours=9 * i), 400 + 10 * i)
            for i in range(32)
        ]
    )
    rows = values(
        research.reading_view(spark, data_dir), "time_utc", *views.ROLLING_FRAMES
    )
    assert [row[1] for row in rows[:8]] == [400, 405, 410, 415, 420, 425, 435, 445]
    assert [row[2:] for row in rows[30:]] == [(400, 700), (410, 710)]


def test_rolling_co2_matches_sql_with_small_time_blocks(spark, awkward_data):
    readings_df = load_readings_with_location(Dataset(spark, awkward_data), None)
    projected_df = readings_df.select(
        "zone", "time_utc", "device_id", "start_time", "co2"
    )
    assert_matches_statement(
        views.with_rolling_co2(projected_df, block_seconds=300),
        "zone_rolling_by_rows",
        awkward_data,
    )


def test_daily_stats_support_utc_day_boundaries(spark, dataset):
    readings = [
        make_reading(1, utc_time("22:30"), 400),
        make_reading(1, utc_time("23:30"), 600),
    ]
    data = Dataset(spark, dataset(clean_readings=readings))
    tables = (data.clean_readings, data.devices, data.deployments)
    assert values(views.build_reading_view(*tables, as_of=None), "co2_area_mean") == [
        400,
        600,
    ]
    assert values(
        views.build_reading_view(*tables, as_of=None, time_zone="UTC"), "co2_area_mean"
    ) == [500, 500]


def test_site_extract_has_inclusive_local_bounds_and_is_case_sensitive(spark, dataset):
    times = [
        "2021-07-08 22:59",
        "2021-07-08 23:00",
        "2021-07-09 23:00",
        "2021-07-09 23:01",
    ]
    data_dir = dataset(
        clean_readings=[
            make_reading(device_number, utc_time(time))
            for device_number in (1, 2)
            for time in times
        ],
        devices=[device(1), device(2)],
        deployments=[
            deployment(1, site="City Theatre"),
            deployment(2, site="Lecture theatre"),
        ],
    )
    extract_df = research.site_extract(spark, data_dir)
    assert values(extract_df, "time_europe_london") == [
        datetime(2021, 7, 9),
        datetime(2021, 7, 10),
    ]


def test_collation_compares_labels_in_locale_order(spark, dataset):
    data_dir = dataset(
        raw_samples=[
            sample(1, utc_time("10:00"), air_quality=label)
            for label in ("good", "Poor")
        ]
    )
    minutes_df = research.clean_minutes(spark, data_dir, collation="en")
    assert values(minutes_df, "air_quality") == ["Poor"]
    assert minutes_df.dtypes == research.clean_minutes(spark, data_dir).dtypes


def test_stats_can_be_partitioned_by_site(spark, dataset):
    data_dir = dataset(
        clean_readings=[
            make_reading(1, utc_time("10:00"), 400),
            make_reading(2, utc_time("10:00"), 600),
        ],
        devices=[device(1), device(2)],
        deployments=[
            deployment(1, site="A", zone="Z1"),
            deployment(2, site="B", zone="Z1"),
        ],
    )
    data = Dataset(spark, data_dir)
    view_df = views.build_reading_view(
        data.clean_readings, data.devices, data.deployments, None, within=["site"]
    )
    assert values(
        view_df, "co2_zone_mean", "co2_area_min", "co2_mean_rolling_5_rows"
    ) == [(400,) * 3, (600,) * 3]


@pytest.mark.usefixtures("nothing_is_small")
def test_block_range_join_handles_years_of_daily_deployments(spark):
    days = [utc_time("2010-01-01", days=day).isoformat() for day in range(4001)]
    daily_deployments = [
        deployment(1, days[day], days[day + 1], zone=str(day)) for day in range(4000)
    ]
    mistyped_deployments = [
        deployment(1, "0201-06-01", "0201-06-02"),
        deployment(1, "9021-06-01"),
    ]
    time_col = timestamp_seconds(
        utc_time("2010-01-01 00:30").timestamp() + 3600 * col("id")
    )
    readings_df = spark.range(24 * 4000).select(
        "id", lit(make_uuid(1)).alias("device_id"), time_col.alias("time_")
    )
    dimension_dfs = make_dataframe(spark, schemas.DEVICES, [device(1)]), make_dataframe(
        spark, schemas.DEPLOYMENTS, daily_deployments + mistyped_deployments
    )
    joined_df = join_deployments(readings_df, *dimension_dfs, None, "left")
    assert tuple(
        joined_df.selectExpr("count(*)", "count_if(zone = string(id div 24))").first()
    ) == (96_000, 96_000)


def test_single_day_view_matches_full_view_without_full_scan(spark, store):
    def make_readings(device_number, start, num_rows):
        return [
            make_reading(
                device_number,
                utc_time(start, minutes=7 * i),
                400 + 31 * i % 97 + device_number,
            )
            for i in range(num_rows)
        ]

    # Zone B has a gap of several weeks, zone C has no history, and the local day starts at 23:00 UTC.
    readings = [
        *(
            row
            for start in ("2020-01-01", "2021-07-08 18:00", "2021-07-09 22:00")
            for row in make_readings(1, start, 60)
        ),
        *(
            row
            for start in ("2020-01-01", "2021-05-20", "2021-06-10", "10:00")
            for row in make_readings(2, start, 20)
        ),
        *make_readings(3, "12:00", 3),
    ]
    deployments = [
        deployment(1, "2019-01-01", zone="A"),
        deployment(2, "2019-01-01", zone="B"),
    ]
    store.deployments.create(
        make_dataframe(
            spark,
            schemas.DEPLOYMENTS,
            [*deployments, deployment(3, "2021-07-08 23:00", zone="C")],
        )
    )
    store.devices.create(make_dataframe(spark, schemas.DEVICES, map(device, (1, 2, 3))))
    store.clean.create(make_dataframe(spark, schemas.CLEAN_READINGS, readings))
    store.raw.create(
        with_parsed_timestamp(
            make_dataframe(
                spark,
                schemas.RAW_SAMPLES,
                [sample(1, row["time_"]) for row in readings],
            )
        )
    )
    register_dataset(store.dataset, None)
    expected = spark.sql(
        "SELECT * FROM reading WHERE date(time_europe_london) = '2021-07-09'"
    ).toArrow()

    # Corrupt the 2020 partitions so that any attempt to read them fails.
    for file in Path(store.dataset.folder).glob("*/part=2020*/*.parquet"):
        file.write_text("corrupted on purpose")
    register_date_range(store.dataset, None, date(2021, 7, 9), date(2021, 7, 9))
    assert spark.table("reading").columns == expected.column_names
    assert_same_rows(spark.sql("SELECT * FROM reading").toArrow(), expected)
    for name in ("raw", "clean", "reading"):
        assert spark.table(name).count() == len(expected)
        partition_hours = re.findall(
            r"part=(\d{10})", " ".join(spark.table(name).inputFiles())
        )
        assert (min(partition_hours), max(partition_hours)) == (
            "2021070823",
            "2021070922",
        )
