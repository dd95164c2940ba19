"""Store lifecycle tests: initial load from files, dry run, reload, repair, backup and restore."""

from collections import Counter
from pathlib import Path

import pytest
from roomair.functions.times import hours_between
from roomair.plans import coverage, ingest
from roomair.streaming.samples import stream_device_status
from tests.builders import utc_time, make_device_entry, make_reading, sample, values

# Key columns for each table. The first column identifies the sensor.
KEYS = {
    "raw": ("device_id", "workspace_id", "time_"),
    "clean": ("device_id", "time_"),
    "device": ("device_id",),
    "deployment": ("serial_number", "workspace_id", "start_time"),
}


def rows_by_key(data):
    return {
        (table_name, *map(row.get, KEYS[table_name])): row
        for table_name, df in zip(KEYS, data.tables().values(), strict=True)
        for row in df.drop("received_at").toArrow().to_pylist()
    }


def count_changes(before, after):
    changed_keys = [
        key
        for key in before.keys() & after.keys()
        if repr(before[key]) != repr(after[key])
    ]
    change_counters = [
        Counter(key[:2] for key in keys)
        for keys in (after.keys() - before, before.keys() - after, changed_keys)
    ]
    return sorted(
        (*sensor_key, *(counter[sensor_key] for counter in change_counters))
        for sensor_key in sum(change_counters, Counter())
    )


def write_landing_files(landing_dir, files):
    landing_dir.mkdir()
    for name, content in files.items():
        (landing_dir / name).write_text(content)
    return str(landing_dir)


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def test_stream_replay_is_idempotent_and_resumable(spark, dataset, store):
    samples = [sample(1, utc_time("10:00"))] * 2
    for rows in (samples, samples, [*samples, sample(1, utc_time("11:00"))]):
        status_df = stream_device_status(
            spark, dataset(raw_samples=rows), store.dataset.folder
        )
        assert values(status_df, "deliveries") == [len(rows)]


def test_same_day_batches_accumulate_and_duplicate_batch_counts_once(
    spark, dataset, store
):
    first_batch, second_batch = (
        dataset(raw_samples=[sample(n, utc_time("10:00")) for n in device_numbers])
        for device_numbers in ([1, 2, 3], [4, 5])
    )
    for batch in (first_batch, second_batch, second_batch):
        report_df = coverage.approx_active_devices(spark, batch, store.dataset.folder)
    assert values(report_df, "samples", "devices") == [(5, 5)] * 3


@pytest.mark.parametrize("job", [ingest.clean_range_rebuild, ingest.history_backfill])
def test_explicit_store_path_requires_time_range(spark, dataset, store, job):
    with pytest.raises(ValueError, match="start and the end"):
        job(spark, dataset(), store.dataset.folder)
