"""Tests for bucketed hourly partitions, which store the same rows as unbucketed ones but rewrite fewer of them."""

import pytest

from roomair import schemas
from roomair.loads.samples import load_samples
from roomair.sources.store import Store
from roomair.sources.table import Layout
from tests.builders import utc_time, make_dataframe, sample, values


@pytest.fixture
def divided(spark, tmp_path):
    return Store(spark, str(tmp_path / "divided"), Layout(period_buckets=8))


def test_deduplicates_samples_across_workspace_buckets(spark, divided):
    for workspace_id in (1, 2, 3):
        row = sample(
            1,
            utc_time("10:00"),
            workspace_id=workspace_id,
            received_at=utc_time("23:00", minutes=workspace_id),
        )
        load_samples(divided, make_dataframe(spark, schemas.RAW_SAMPLES, [row]))
    assert values(divided.raw.read(), "workspace_id") == [3]
