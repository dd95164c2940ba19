import pytest

from roomair import schemas
from roomair.operators import history as histories
from roomair.plans import dry_runs, payloads
from tests.awkward import RESPONSE_BODIES
from tests.builders import (
    utc_time,
    device,
    make_device_entry,
    make_dataframe,
    make_history_body,
    make_snapshot_body,
    make_history_point,
    make_response,
    snapshot,
    make_uuid,
    values,
)


def _expected_statuses(cases):
    return [(index, status) for index, (status, _) in enumerate(cases)]


def test_history_response_validation_assigns_expected_statuses(spark):
    rows = [
        make_response(index, "2021-10-31 01:00", body)
        for index, (_, body) in enumerate(RESPONSE_BODIES)
    ]
    validated_df = histories.validate_responses(
        make_dataframe(spark, schemas.HISTORY_RESPONSES, rows)
    )
    assert values(validated_df, "response_id", "status") == _expected_statuses(
        RESPONSE_BODIES
    )


def test_flatten_parses_numeric_strings_and_ignores_unknown_keys(spark, dataset):
    body = make_history_body(
        {"time": "2021-07-09T10:00:05+00:00", "CO2": 600, "OTHER": 1},
        {"time": "2021-07-09 12:00:40", "CO2": "580.5", "humidity": 40},
    )
    flattened_df = payloads.history_flatten(
        spark, dataset(history_responses=[make_response(1, "10:00", body)])
    )
    assert values(flattened_df, "time_", "co2", "humidity") == [
        ("2021-07-09 12:00:40", 580.5, None),
        ("2021-07-09T10:00:05+00:00", 600, None),
    ]


def test_metric_list_is_configurable(spark, dataset):
    data_dir = dataset(
        history_responses=[
            make_response(
                1,
                "10:00",
                make_history_body(
                    make_history_point(utc_time("10:00"), PM1=2, BATTERY="")
                ),
            )
        ]
    )
    metrics_df = payloads.history_selected_metrics(
        spark, data_dir, ["PM1", "BATTERY", "PM10"]
    )
    assert values(metrics_df, "metric", "number_value", "text_value") == [
        ("BATTERY", None, ""),
        ("PM1", 2, None),
    ]
    with pytest.raises(ValueError, match="Choose metrics"):
        payloads.history_selected_metrics(spark, data_dir, ["OZONE"])


def test_device_dry_run_reports_changes_and_rejections_but_ignores_json_formatting(
    spark, dataset
):
    reordered = dict(reversed(make_device_entry(1).items()))
    body = make_snapshot_body(
        reordered,
        make_device_entry(2, name="Renamed"),
        make_device_entry(4),
        make_device_entry(5, serial="SN3"),
    )
    data_dir = dataset(
        devices=[device(1), device(2), device(3)], device_responses=[snapshot(1, body)]
    )
    assert values(
        dry_runs.device_dry_run(spark, data_dir), "device_id", "change", "detail"
    ) == [
        (make_uuid(2), "changed", "object,verbose_name"),
        (make_uuid(4), "added", None),
        (make_uuid(5), "refused", "serial_number_taken"),
    ]
