"""Test block-wise operators against brute-force results, using small blocks to exercise block boundaries."""

import math
import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif

from roomair.functions.times import seconds_between, time_bucket_index
from roomair.operators import series
from roomair.operators.alerts import co2_alerts
from roomair.operators.rolling import rolling_rows
from roomair.schemas import TIMESTAMP, DOUBLE, STRING, build_schema
from tests.builders import utc_time, make_dataframe, values

SCHEMA = build_schema(key=STRING, time_=TIMESTAMP, value=DOUBLE)
block_sizes = pytest.mark.parametrize("block_seconds", [7, 150, 10**9])


def _make_points(rng: random.Random, count: int) -> list[tuple]:
    seconds, value, points = 0.0, 1.0, []
    for _ in range(count):
        seconds += rng.choice([0.5, 5, 5, 10, 30, 30.5, 400])
        value = value if rng.random() < 0.7 else float(rng.randrange(4))
        points.append((utc_time("23:00", seconds=seconds), value))
    return points


SERIES = {
    key: _make_points(random.Random(count), count)
    for key, count in {None: 300, "": 80, "lone": 1}.items()
}


@pytest.fixture(scope="module")
def rows(spark):
    points = [
        {"key": key, "time_": time, "value": value}
        for key in SERIES
        for time, value in SERIES[key]
    ]
    return make_dataframe(spark, SCHEMA, random.Random(0).sample(points, len(points)))


@block_sizes
def test_time_range_window_matches_brute_force(rows, block_seconds):
    def sum_over_range(window):
        return {
            "total": F.sum("value").over(
                series.time_range_window(window, -60, 30, open_start=True)
            )
        }

    result_df = series.with_bounded_window(
        rows, ["key"], sum_over_range, before=60, after=30, block_seconds=block_seconds
    )
    assert values(result_df, "key", "time_", "total") == [
        (
            key,
            time,
            sum(
                value
                for other_time, value in points
                if -60 < (other_time - time).total_seconds() <= 30
            ),
        )
        for key, points in SERIES.items()
        for time, _ in points
    ]


@block_sizes
@pytest.mark.parametrize("descending", [False, True])
def test_preceding_aggregates_match_brute_force(rows, block_seconds, descending):
    aggregations = {"total": (F.sum, col("value"))}
    result_df = series.with_preceding_aggregates(
        rows,
        ["key"],
        ["time_"],
        aggregations,
        descending=descending,
        block_seconds=block_seconds,
    )
    expected = []
    for key, points in SERIES.items():
        for index, (time, _) in enumerate(points):
            preceding = points[index + 1 :] if descending else points[:index]
            expected.append(
                (key, time, sum(value for _, value in preceding) if preceding else None)
            )
    assert values(result_df, "key", "time_", "total") == expected


@block_sizes
def test_find_runs_matches_brute_force(rows, block_seconds):
    def is_same_run(previous, current):
        return (previous["value"] == current["value"]) & (
            seconds_between(previous["time_"], current["time_"]) <= 30
        )

    result_df = series.find_runs(
        rows,
        ["key"],
        ["time_"],
        is_same_run,
        totals={"total": (F.sum, col("value"))},
        keep=col("length") >= 2,
        block_seconds=block_seconds,
    )
    expected = []
    for key, points in SERIES.items():
        runs = [[points[0]]]
        for previous, current in pairwise(points):
            if (
                previous[1] != current[1]
                or (current[0] - previous[0]).total_seconds() > 30
            ):
                runs.append([])
            runs[-1].append(current)
        expected += [
            (key, run[0][0], run[-1][0], len(run), len(run) * run[0][1])
            for run in runs
            if len(run) >= 2
        ]
    assert (
        values(result_df, "key", "first.time_", "last.time_", "length", "total")
        == expected
    )


@block_sizes
def test_find_gaps_matches_brute_force(rows, block_seconds):
    result_df = series.find_gaps(
        rows.union(rows), ["key"], "time_", 30, block_seconds=block_seconds
    )
    assert values(result_df, "key", "gap_start", "gap_end") == [
        (key, start, end)
        for key, points in SERIES.items()
        for (start, _), (end, _) in pairwise(points)
        if (end - start).total_seconds() > 30
    ]


@block_sizes
def test_row_frames_include_rows_with_null_values(rows, block_seconds):
    with_nulls_df = rows.withColumn("value", nullif("value", lit(0.0)))
    frames = {"total": (F.sum, 2), "filled": (F.count, 30)}
    result_df = rolling_rows(
        with_nulls_df,
        ["key"],
        ["time_"],
        time_bucket_index("time_", block_seconds),
        "value",
        frames,
    )

    def get_frame_values(points, index, preceding):
        return [
            value for _, value in points[max(index - preceding, 0) : index + 1] if value
        ]

    assert values(result_df, "key", "time_", "total", "filled") == [
        (
            key,
            time,
            sum(get_frame_values(points, index, 2)) or None,
            len(get_frame_values(points, index, 30)),
        )
        for key, points in SERIES.items()
        for index, (time, _) in enumerate(points)
    ]


@block_sizes
def test_alerts_open_above_high_threshold_and_clear_below_low_threshold(
    rows, block_seconds
):
    result_df = co2_alerts(rows.toDF("device_id", "time_", "co2"), 2, 1, block_seconds)
    expected = []
    for key, points in SERIES.items():
        alert = None
        for time, value in points:
            if alert is None and value > 2:
                expected.append(alert := [key, time, None, 0])
            if alert and value < 1:
                alert[2], alert = time, None
            elif alert:
                alert[3] += 1
    assert values(
        result_df, "device_id", "opened_at", "cleared_at", "readings"
    ) == list(map(tuple, expected))
