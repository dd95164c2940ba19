"""Test that every job with an equivalent SQL statement returns exactly the same rows as that statement."""

import json

import pyarrow as pa
import pytest

from roomair import statements
from roomair.jobs import JOBS
from roomair.sources.dataset import RESEARCH_TABLES, Dataset
from roomair.sources.store import open_store
from tests.compare import assert_matches_statement, assert_same_rows, run_sql


def _normalize_json_objects(table: pa.Table) -> pa.Table:
    """Normalize device JSON objects so that comparisons ignore whitespace and key order."""
    if "object" not in table.column_names:
        return table

    def normalize_json(text: str) -> str:
        try:
            return json.dumps(json.loads(text), sort_keys=True)
        except json.JSONDecodeError:
            return text

    objects = pa.array(map(normalize_json, table["object"].to_pylist()), pa.string())
    return table.drop_columns("object").append_column("object", objects)


@pytest.mark.parametrize("name", sorted(statements.NAMES.intersection(JOBS)))
def test_job_matches_sql_statement(spark, awkward_data, name):
    expected = run_sql(statements.load_statement(name), awkward_data)
    actual = JOBS[name](spark, awkward_data).toArrow()
    assert expected.num_rows > 0
    assert_same_rows(_normalize_json_objects(actual), _normalize_json_objects(expected))


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "name", ["located_readings", "placement_summary", "sheet_edit_impact"]
)
def test_deployment_join_matches_sql_without_broadcast(spark, awkward_data, name):
    assert_matches_statement(JOBS[name](spark, awkward_data), name, awkward_data)


def test_reports_match_sql_when_reading_from_store(spark, awkward_data):
    store = open_store(Dataset(spark, awkward_data), None, *RESEARCH_TABLES.values())
    for name in ("clean_minutes", "site_extract", "required_value_check"):
        assert_matches_statement(
            JOBS[name](spark, store.dataset.folder), name, awkward_data
        )
