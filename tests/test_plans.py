"""Tests for the physical plan properties that jobs need to run at scale."""

import re

import pytest

from roomair.jobs import JOBS
from roomair.plans import research

SERIES_JOBS = [
    "reading_view",
    "zone_rolling_by_time",
    "co2_spikes",
    "co2_band_exposure",
    "co2_exceedance_episodes",
    "minute_interpolation",
    "stuck_sensor_runs",
    "reporting_gaps",
]
OTHER_JOBS = [
    "history_flatten",
    "sheet_records",
    "colocated_sensor_agreement",
    "missing_batch_hours",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("name", SERIES_JOBS + OTHER_JOBS)
def test_plan_has_no_forced_broadcast_cartesian_join_or_python_udf(
    spark, awkward_data, plan_of, name
):
    assert not re.search(
        "Broadcast|Cartesian|BatchEvalPython", plan_of(JOBS[name](spark, awkward_data))
    )


@pytest.mark.parametrize("name", SERIES_JOBS)
def test_time_series_are_hash_partitioned_by_block(spark, awkward_data, plan_of, name):
    plan = plan_of(JOBS[name](spark, awkward_data))
    assert re.search(r"hashpartitioning\([^)]*_block", plan)
    assert "SinglePartition" not in plan


def test_reading_view_prunes_unselected_aggregates(spark, awkward_data, plan_of):
    plan = plan_of(research.reading_view(spark, awkward_data).select("site", "co2"))
    assert plan.count("clean_readings.parquet") == 1
    assert not re.search(r"(avg|min|max|sum|count)\(co2|humidity", plan)
    assert len(re.findall(r"\) Exchange\nInput .*\bco2#", plan)) <= 1


def test_site_extract_pushes_down_time_and_site_filters(spark, awkward_data, plan_of):
    pushed_filters = " ".join(
        re.findall(
            "PushedFilters: .*", plan_of(research.site_extract(spark, awkward_data))
        )
    )
    assert "GreaterThanOrEqual(time_" in pushed_filters
    assert "StringContains(site,Theatre)" in pushed_filters


def test_filters_do_not_reparse_history_json(spark, awkward_data, plan_of):
    validated_df, flattened_df = (
        JOBS[name](spark, awkward_data)
        for name in ("history_response_check", "history_flatten")
    )
    assert plan_of(flattened_df).count("from_json") == plan_of(validated_df).count(
        "from_json"
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_located_readings_shuffles_readings_once(spark, awkward_data, plan_of):
    plan = plan_of(research.located_readings(spark, awkward_data))
    assert len(re.findall(r"\) Exchange\nInput .*humidity", plan)) == 1
