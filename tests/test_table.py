from itertools import count
from pathlib import Path

import pytest

from roomair.functions.times import hours_between
from roomair.schemas import CLEAN_READINGS
from roomair.sources.dataset import Dataset
from roomair.sources.folders import Location
from roomair.sources.store import Store, open_store
from roomair.sources.table import Layout
from tests.builders import utc_time, make_dataframe, make_reading, values


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the job process."""


def readings(spark, *times, co2=500):
    return make_dataframe(
        spark, CLEAN_READINGS, [make_reading(1, utc_time(time), co2) for time in times]
    )


@pytest.fixture(params=[1, 24], ids=["hourly", "daily"])
def table(request, spark, tmp_path):
    clean_table = Store(spark, str(tmp_path), Layout(period_hours=request.param)).clean
    clean_table.create(
        readings(spark, "2021-07-08 10:00", "09:59", "10:00", "11:59", "12:00")
    )
    return clean_table


def test_replace_hours_clears_hours_without_new_rows_and_preserves_others(spark, table):
    other_day_files = set(
        table.read_hours(
            hours_between(utc_time("2021-07-08"), utc_time("00:00"))
        ).inputFiles()
    )
    table.replace_hours(
        hours_between(utc_time("10:00"), utc_time("12:00")),
        readings(spark, "10:30", co2=900),
    )
    assert values(table.read(), "time_") == [
        utc_time("2021-07-08 10:00"),
        utc_time("09:59"),
        utc_time("10:30"),
        utc_time("12:00"),
    ]
    assert other_day_files < set(table.read().inputFiles())


def test_replace_hours_supports_non_contiguous_hours(spark, table):
    hour_9, _, hour_11 = hours_between(utc_time("09:00"), utc_time("12:00"))
    table.replace_hours([hour_9, hour_11], readings(spark))
    assert values(table.read(), "time_") == [
        utc_time("2021-07-08 10:00"),
        utc_time("10:00"),
        utc_time("12:00"),
    ]


def test_replace_hours_can_delete_all_rows(spark, table):
    table.replace_hours(
        hours_between(utc_time("2021-07-08"), utc_time("2021-07-10")), readings(spark)
    )
    assert table.read().count() == 0


@pytest.mark.parametrize("share_done", [0, 0.5, 0.99])
def test_crash_during_partition_swap_causes_no_data_loss(
    spark, table, monkeypatch, share_done
):
    move_counter = count()
    total_moves = 2 * (len(table.partitions()) - 1)

    def move_or_crash(location, path, name, original_move=Location._move):
        if next(move_counter) == int(share_done * total_moves):
            raise SimulatedCrash
        original_move(location, path, name)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "_move", move_or_crash)
        table.upsert(
            readings(spark, "09:30", "10:00", "11:30", "12:00", co2=900),
            ["device_id", "time_"],
        )

    expected_co2 = [500, 500, 500, 900, 900, 900, 900]
    assert values(table.read(), "co2") == expected_co2
    table.append(readings(spark, "2021-07-10", co2=1000))
    assert values(spark.read.parquet(table.location.path), "co2") == [
        *expected_co2,
        1000,
    ]
    table.replace_hours(
        hours_between(utc_time("00:00"), utc_time("13:00")), readings(spark)
    )
    assert values(table.read(), "co2") == [500, 1000]


def test_failed_validation_leaves_table_unchanged(table):
    def fail_validation(_):
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        table.replace(
            table.partitions(),
            lambda existing_df: existing_df.limit(1),
            fail_validation,
        )
    assert table.read().count() == 5


def test_replace_hours_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="not to be replaced"):
        table.replace_hours(
            hours_between(utc_time("10:00"), utc_time("11:00")),
            readings(spark, "2021-07-08 10:30"),
        )
    assert table.read().count() == 5


def test_reopened_store_preserves_layout_and_tables(spark, table, tmp_path):
    reopened_store = Store(spark, str(tmp_path), Layout(period_hours=6))
    reopened_store.clean.create(readings(spark, "15:00"))
    reopened_store.create_tables()
    assert reopened_store.layout == table.layout
    assert [df.count() for df in reopened_store.dataset.tables().values()] == [
        0,
        5,
        0,
        0,
    ]


def test_empty_store_is_partitioned_by_hour(spark, dataset):
    assert open_store(Dataset(spark, dataset()), None).layout.period_hours == 1


def test_replace_commits_staged_files_without_rewrite_and_archives_old_files(table):
    def get_file_names(files):
        return {Path(file).name for file in files}

    old_file_names = get_file_names(table.read().inputFiles())
    staged_files = []
    table.replace(
        table.partitions(),
        lambda existing_df: existing_df,
        lambda staged_df: staged_files.extend(staged_df.inputFiles()),
    )
    assert (
        get_file_names(table.read().inputFiles())
        == get_file_names(staged_files)
        != old_file_names
    )
    assert (
        get_file_names(Path(table.location.path).glob("_replaced/*/part=*/*.parquet"))
        == old_file_names
    )


def test_store_rejects_plain_dataset_directory(spark, dataset):
    with pytest.raises(ValueError, match="not a store"):
        Store(spark, dataset())


def test_time_range_read_prunes_partitions(spark, table, tmp_path):
    result_df = Dataset(spark, str(tmp_path)).clean_between(
        utc_time("10:00"), utc_time("12:00")
    )
    assert values(result_df, "time_") == [utc_time("10:00"), utc_time("11:59")]
    assert not [file for file in result_df.inputFiles() if "part=20210708" in file]
    assert values(table.read_between(None, utc_time("09:59")), "time_") == [
        utc_time("2021-07-08 10:00")
    ]
