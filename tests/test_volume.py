"""Test that jobs minimize shuffles and scale partition counts with input size. All data is synthetic."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from roomair import schemas
from roomair.loads.samples import REJECTED_SAMPLES, load_samples
from roomair.models import faults
from roomair.operators import tasks
from roomair.operators.keyed import count_row_occurrences
from roomair.plans import calibration, dry_runs, placements, ventilation
from roomair.streaming import samples
from tests.builders import (
    NAN,
    utc_time,
    deployment,
    device,
    make_sheet_export,
    make_dataframe,
    make_history_body,
    make_history_point,
    make_reading,
    make_response,
    sample,
    make_uuid,
    values,
)
from tests.compare import assert_matches_statement


@pytest.fixture
def small_crowds(monkeypatch):
    monkeypatch.setattr(tasks, "CROWD_ROWS", 20)


@pytest.fixture
def plan_of(capsys, nothing_is_small):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(plan_of, monkeypatch):
    """Capture the query plan of every Parquet write during the test."""

    def capture_plan_and_write(
        writer, *args, original_write=DataFrameWriter.parquet, **kwargs
    ):
        plans.append(plan_of(writer._df))
        original_write(writer, *args, **kwargs)

    plans = []
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def find_shuffles(column, *plans):
    """Return whether each shuffle that includes the column has an explicit partition count."""
    exchange_args = re.findall(
        rf"\) Exchange\nInput .*\b{column}#.*\nArguments: (.*)", "".join(plans)
    )
    return ["REPARTITION_BY_NUM" in args for args in exchange_args]


def test_load_samples_shuffles_once_for_validation_and_once_per_table(
    spark, store, written_plans
):
    load_samples(
        store,
        make_dataframe(
            spark,
            schemas.RAW_SAMPLES,
            [sample(1, utc_time("10:00"), co2) for co2 in (500, 600)],
        ),
    )
    assert values(store.raw.read(), "co2") == [600]
    assert len(find_shuffles("pm10", *written_plans)) == 3


def test_load_samples_counts_hot_key_duplicates_and_preserves_values(
    spark, store, small_crowds
):
    hot_key_samples = [
        *[sample(1, utc_time("10:00"), -0.0)] * 30,
        *[sample(1, utc_time("10:00"), -5, device_id=make_uuid(1).upper())] * 2,
    ]
    load_samples(
        store,
        make_dataframe(
            spark, schemas.RAW_SAMPLES, [*hot_key_samples, sample(2, utc_time("10:00"))]
        ),
    )
    assert list(map(repr, values(store.raw.read(), "co2"))) == ["-0.0", "500.0"]
    assert values(store.table(REJECTED_SAMPLES).read(), "co2", "copies") == [
        (-5, 2),
        (0, 29),
    ]


def test_repartition_by_locality_splits_skewed_group(spark):
    df = spark.range(4 * tasks.CROWD_ROWS).selectExpr("0 AS place", "id % 1000 AS key")
    partitioned_df = tasks.repartition_by_locality(
        df, ["place"], ["key"], lambda skewed_df: skewed_df.distinct()
    )
    assert (
        len(set(values(partitioned_df, tasks.PARTITION_KEY)))
        == partitioned_df.count()
        == 1000
    )


@pytest.fixture
def room(spark, dataset, monkeypatch):
    """Build three hours of data for three sensors in one room, lowering the task size to force many partitions."""
    monkeypatch.setattr(
        tasks, "BYTES_PER_TASK", 1500 / spark.sparkContext.defaultParallelism
    )
    measurements = [
        (n, utc_time("10:00", minutes=2 * step), 500 + step * n % 37)
        for n in (1, 2, 3)
        for step in range(90)
    ]
    sheet = [
        ["Serial Number", "Name", "Start Date", "Site"],
        ["SN1", "N1", "1/6/2021", "Annex"],
    ]
    return dataset(
        clean_readings=[make_reading(*row) for row in measurements],
        raw_samples=[
            sample(*row, received_at=utc_time(hour))
            for row in measurements
            for hour in ("20:00", "23:00")
        ],
        trial_readings=[make_reading(*row) for row in measurements],
        devices=[device(n) for n in (1, 2, 3)],
        deployments=[
            deployment(n, site="Hall", room="Foyer", zone="Door") for n in (1, 2, 3)
        ],
        history_responses=[
            make_response(
                1,
                "10:00",
                make_history_body(
                    make_history_point(utc_time("10:00")),
                    make_history_point(utc_time("10:01")),
                ),
            )
        ],
        deployment_sheets=[make_sheet_export(1, sheet)],
    )


def test_row_occurrence_counts_are_exact_for_hot_and_normal_keys(spark, small_crowds):
    before = [*[(1, NAN)] * 30, (1, None), (2, None), (2, 5.0)]
    after = [*[(1, NAN)] * 29, (1, None), (2, None), (2, 6.0)]
    input_dfs = (
        spark.createDataFrame(rows, "sensor int, co2 double")
        for rows in (before, after)
    )
    counts = values(
        count_row_occurrences(*input_dfs, near=["sensor"]),
        "sensor",
        "copies_before",
        "copies_after",
    )
    assert counts == [(1, 1, 1), (1, 30, 29), (2, 0, 1), (2, 1, 0), (2, 1, 1)]


def test_history_dry_run_repartitions_full_rows_once(spark, room, plan_of):
    changes_df = dry_runs.history_dry_run(spark, room)
    assert find_shuffles("pm10", plan_of(changes_df)) == [True]
    assert values(changes_df, "added", "removed", "unchanged") == [(1, 179, 1)]


def test_fault_scores_avoid_shuffling_levels_and_use_shuffled_hash_join(
    spark, room, written_plans
):
    assert values(faults.sensor_fault_scores(spark, room), "readings") == [90] * 3
    assert find_shuffles("level", *written_plans) == []
    assert find_shuffles("humidity", *written_plans) == [True]
    assert "ShuffledHashJoin" in "".join(written_plans)


def test_sensor_pairing_uses_explicit_repartitions_instead_of_join(
    spark, room, plan_of
):
    pairs_df = calibration.colocated_sensor_agreement(spark, room)
    assert find_shuffles("slot", plan_of(pairs_df)) == [True, True]
    assert_matches_statement(pairs_df, "colocated_sensor_agreement", room)


def test_sensor_offsets_shuffle_slots_only_for_pairing(spark, room, written_plans):
    assert (
        values(
            calibration.sensor_offsets(spark, room, iterations=1), "neighbours", "slots"
        )
        == [(2, 180)] * 3
    )
    assert find_shuffles("slot", *written_plans) == [True, True]


def test_sheet_edit_impact_compares_locations_after_one_explicit_repartition(
    spark, room, plan_of
):
    impact_df = dry_runs.sheet_edit_impact(spark, room)
    # The first shuffle joins the readings to their deployments.
    assert find_shuffles("time_", plan_of(impact_df)) == [False, True]
    assert values(impact_df, "gained", "lost", "moved") == [
        (0, 0, 90),
        (0, 90, 0),
        (0, 90, 0),
    ]


def test_dedup_within_and_across_batches_uses_one_explicit_repartition(
    spark, room, written_plans
):
    assert_matches_statement(
        samples.stream_sample_dedup(spark, room), "stream_sample_dedup", room
    )
    # In each of the two batches, the second shuffle partitions the new samples by hour for writing.
    assert find_shuffles("co2", *written_plans) == [True, False] * 2


def test_calibration_fit_shuffles_levels_only_by_explicit_repartition(
    spark, room, plan_of
):
    fits_df = calibration.sensor_calibration_fit(spark, room)
    assert find_shuffles("slot", plan_of(fits_df)) == [True]
    assert_matches_statement(fits_df, "sensor_calibration_fit", room)


def test_baseline_value_counts_use_explicit_repartition(
    spark, room, plan_of, monkeypatch
):
    monkeypatch.setattr(tasks, "BYTES_PER_TASK", tasks.BYTES_PER_TASK / 2)
    estimates_df = placements.co2_baseline_estimate(spark, room)
    assert find_shuffles("co2", plan_of(estimates_df))[0]
    assert_matches_statement(estimates_df, "co2_baseline_estimate", room)


def test_baseline_is_exact_for_skewed_placement(spark, room, small_crowds):
    assert_matches_statement(
        placements.co2_baseline_estimate(spark, room), "co2_baseline_estimate", room
    )


def test_incoming_and_stored_minutes_merge_with_one_explicit_repartition(
    spark, room, written_plans
):
    assert_matches_statement(
        samples.stream_clean_minutes(spark, room), "stream_clean_minutes", room
    )
    merge_plans = [plan for plan in written_plans if "max(co2" in plan]
    assert find_shuffles("device_id", *merge_plans) == [True] * 2


def test_rolling_window_and_lookback_rows_use_explicit_repartitions(
    spark, room, plan_of
):
    rolling_df = ventilation.zone_rolling_by_rows(spark, room)
    assert find_shuffles("time_utc", plan_of(rolling_df)) == [True, True]
    assert_matches_statement(rolling_df, "zone_rolling_by_rows", room)
