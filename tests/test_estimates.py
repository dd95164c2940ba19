"""Tests for approximate and model-based jobs, checked against error bounds, held-out data or synthetic ground truth."""

import math
import random
from collections import Counter
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from roomair.models import clusters, faults, forecast, labels
from roomair.plans import climate, coverage
from tests.builders import (
    utc_time,
    deployment,
    device,
    make_reading,
    sample,
    make_uuid,
    values,
)
from tests.compare import assert_same_rows, run_sql

FINITE_READINGS = "FROM clean_readings WHERE isfinite(co2) AND isfinite(humidity) AND isfinite(temperature)"


def test_site_quantile_rank_error_is_within_half_a_percent(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    exact = run_sql(
        "SELECT site, list(co2) AS co2 FROM {{placed_readings}} WHERE isfinite(co2) GROUP BY 1",
        data_dir,
    )
    site_co2 = {row["site"]: np.array(row["co2"]) for row in exact.to_pylist()}
    estimates = climate.approx_site_co2_quantiles(spark, data_dir).collect()
    assert {row.site: row.readings for row in estimates} == {
        site: len(co2) for site, co2 in site_co2.items()
    }
    for site, _, *quantiles in estimates:
        for rank, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in site_co2[site]
            assert (
                (site_co2[site] < estimate).mean() - 0.005
                <= rank
                <= (site_co2[site] <= estimate).mean() + 0.005
            )


def test_sketches_count_distinct_devices_per_period(spark, dataset):
    devices_by_day = {
        "2021-07-11": range(3),
        "2021-07-12": range(20_000),
        "2021-07-13": range(10_000, 30_000),
    }
    samples = [
        sample(device_num, utc_time(day))
        for day, device_nums in devices_by_day.items()
        for device_num in device_nums
    ]
    samples += [
        sample(0, "unreadable"),
        sample(0, utc_time("2021-07-11"), device_id=""),
    ]
    report_df = coverage.approx_active_devices(spark, dataset(raw_samples=samples))
    assert values(report_df, "period", "period_start", "samples", "devices") == [
        ("all", date(2021, 7, 11), 40_004, pytest.approx(30_001, rel=0.03)),
        ("day", date(2021, 7, 11), 4, 4),
        ("day", date(2021, 7, 12), 20_000, pytest.approx(20_000, rel=0.03)),
        ("day", date(2021, 7, 13), 20_000, pytest.approx(20_000, rel=0.03)),
        ("week", date(2021, 7, 5), 4, 4),
        ("week", date(2021, 7, 12), 40_000, pytest.approx(30_000, rel=0.03)),
    ]


def test_clusters_are_compact_and_days_are_assigned_to_nearest_centroid(
    spark, awkward_data
):
    days = clusters.device_day_clusters(spark, awkward_data).toArrow()
    expected_sql = f"""
        SELECT device_id, (time_ AT TIME ZONE 'Europe/London')::DATE AS day, avg(co2) AS co2_mean,
               avg(humidity) AS humidity_mean, avg(temperature) AS temperature_mean
        {FINITE_READINGS} GROUP BY ALL HAVING count(*) >= 30"""
    assert_same_rows(days.drop_columns("cluster"), run_sql(expected_sql, awkward_data))

    points, cluster_ids = (
        np.column_stack([days[name] for name in days.column_names[2:5]]),
        days["cluster"].to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == cluster_ids
    ).mean() >= 0.95
    assert ((points - centroids[cluster_ids]) ** 2).sum() <= 0.55 * (points**2).sum()


def test_four_distinct_points_get_separate_clusters_despite_duplicates(spark, dataset):
    co2_levels = [500] * 40 + [501, 900, 3000]
    readings = [
        make_reading(device_num, utc_time("10:00"), co2)
        for device_num, co2 in enumerate(co2_levels)
    ]
    clustered_df = clusters.device_day_clusters(
        spark, dataset(clean_readings=readings), min_readings=1
    )
    assert sorted(Counter(values(clustered_df, "cluster")).values()) == [1, 1, 1, 40]


def test_forecast_beats_persistence_baseline_without_lookahead(
    spark, awkward_data, dataset
):
    scored = forecast.co2_forecast(spark, awkward_data).toArrow()
    expected_sql = """
        SELECT now.device_id, now.time_, now.co2, later.co2 AS actual_co2
        FROM clean_readings AS now JOIN clean_readings AS later
            ON later.device_id = now.device_id AND later.time_ = now.time_ + INTERVAL 30 MINUTE
        WHERE isfinite(now.co2) AND isfinite(later.co2) AND now.time_ >= '2021-10-01'"""
    assert_same_rows(
        scored.drop_columns("predicted_co2"), run_sql(expected_sql, awkward_data)
    )
    rows = scored.to_pandas().set_index(["device_id", "time_"])
    assert np.isfinite(rows.predicted_co2).all()
    assert (rows.predicted_co2 - rows.actual_co2).abs().mean() <= 0.95 * (
        rows.co2 - rows.actual_co2
    ).abs().mean()

    cutoff = utc_time("2021-10-31 03:00")
    readings = pq.read_table(f"{awkward_data}/clean_readings.parquet").to_pylist()
    perturbed = [
        row | {"co2": row["co2"] * 2} if row["time_"] > cutoff and row["co2"] else row
        for row in readings
    ]
    rescored = (
        forecast.co2_forecast(spark, dataset(clean_readings=perturbed))
        .toArrow()
        .to_pandas()
    )
    up_to_cutoff = rescored[rescored.time_ <= cutoff].set_index(["device_id", "time_"])
    np.testing.assert_allclose(
        up_to_cutoff.predicted_co2, rows.predicted_co2[up_to_cutoff.index], rtol=1e-9
    )


def test_classifier_predicts_labels_for_held_out_readings(spark, test_data):
    data_dir = str(test_data / "sf0.001")
    scored = labels.air_quality_classifier(spark, data_dir).toArrow()
    expected_sql = f"""
        SELECT device_id, time_, if(lower(air_quality) IN {tuple(labels.LABELS)}, lower(air_quality), NULL) AS label
        {FINITE_READINGS} AND time_ >= '2021-10-01'"""
    assert_same_rows(
        scored.drop_columns("predicted_label"), run_sql(expected_sql, data_dir)
    )
    rows = scored.to_pandas()
    assert set(rows.predicted_label) <= set(labels.LABELS)
    assert (rows.predicted_label == rows.label)[rows.label.notna()].mean() >= 0.8


def test_classifier_has_no_label_leakage(spark, dataset):
    def make_readings(day, **co2_by_label):
        return [
            make_reading(co2, utc_time(day), co2, air_quality=label)
            for label, co2 in co2_by_label.items()
        ]

    train = make_readings("2021-09-01", GOOD=700, Poor=2000)
    held_out = make_readings("2021-10-01", poor=700, x=2000)
    scored_df = labels.air_quality_classifier(
        spark, dataset(clean_readings=train + held_out)
    )
    assert values(scored_df, "label", "predicted_label") == [
        (None, "poor"),
        ("poor", "good"),
    ]


def simulate_room_co2(people_per_100_m3, air_changes=2.0):
    """Yield simulated room CO2 levels at two-minute intervals, given the occupancy at each step."""
    excess = 0.0
    for occupancy in people_per_100_m3:
        yield 420 + excess
        steady_state = occupancy * 180 / air_changes
        excess = steady_state + (excess - steady_state) * math.exp(-air_changes / 30)


def test_classifies_injected_anomalies_without_false_positives(spark, dataset):
    rng = random.Random(5)
    room_co2 = list(simulate_room_co2([0] * 20 + [8] * 40 + [0] * 40))
    other_room_co2 = list(simulate_room_co2([0] * 65 + [8] * 35))
    anomalies = {
        (1, 3): (
            "fault",
            lambda step, co2: {"co2": 640.0, "humidity": 44.0} if step > 40 else {},
        ),
        (2, 4): (
            "fault",
            lambda step, co2: {"temperature": -40.0} if step % 5 == 0 else {},
        ),
        (3, 5): ("drift", lambda step, co2: {"co2": co2 + 150}),
        (4, 6): ("moved", lambda step, co2: {"co2": other_room_co2[step]}),
    }
    readings = []
    samples = []
    device_nums = range(1, 7)
    days = range(1, 9)
    for device_num in device_nums:
        for day in days:
            _, corrupt = anomalies.get((device_num, day), (None, lambda step, co2: {}))
            for step, co2 in enumerate(room_co2):
                time = utc_time(f"2021-07-0{day} 09:00", minutes=2 * step)
                noisy = make_reading(
                    device_num,
                    time,
                    co2 + 8 * device_num + rng.gauss(0, 6),
                    humidity=rng.gauss(45, 1),
                )
                readings.append(noisy | corrupt(step, noisy["co2"]))
                rssi = rng.gauss(-105 if (device_num, day) == (5, 7) else -80, 2)
                samples.append(sample(device_num, time, lorawan_rssi=rssi))
    data_dir = dataset(
        clean_readings=readings,
        raw_samples=samples,
        devices=map(device, device_nums),
        deployments=[
            deployment(device_num, site="Hall", room="1") for device_num in device_nums
        ],
    )
    expected = {key: verdict for key, (verdict, _) in anomalies.items()} | {
        (5, 7): "moved"
    }
    assert values(
        faults.sensor_fault_scores(spark, data_dir), "device_id", "day", "verdict"
    ) == [
        (
            make_uuid(device_num),
            date(2021, 7, day),
            expected.get((device_num, day), "normal"),
        )
        for device_num in device_nums
        for day in days
    ]


@pytest.mark.parametrize(("job", "estimate"), [(faults.sensor_fault_scores, "score")])
def test_estimates_are_finite_for_edge_case_rows(spark, awkward_data, job, estimate):
    estimates = values(job(spark, awkward_data), estimate)
    assert estimates and all(math.isfinite(value) and value >= 0 for value in estimates)
