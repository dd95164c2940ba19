import csv
from pathlib import Path

import pytest
from hypothesis import settings
from hypothesis import strategies as st

from roomair import schemas
from roomair.plans.research import located_readings
from roomair.schemas import TIMESTAMP, build_schema
from roomair.sources.response_files import (
    read_response_files,
    write_response_files,
)
from roomair.sources.sheet_files import read_sheet_files, write_sheet_files
from tests.builders import (
    utc_time,
    make_device_entry,
    make_sheet_export,
    make_dataframe,
    make_reading,
    make_response,
    values,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    '""',
    '"',
    "\\",
    'a,"b"\nc',
    " x ",
    "\r",
    "a\r\nb",
    "#",
    "é😷",
    "\\N",
    "\t",
]
edge_case_text = st.text(' ,"\\\r\n#aé\t', max_size=8)
few_examples = settings(max_examples=4, deadline=None, database=None, derandomize=True)


def test_response_files_store_raw_body_with_metadata_in_file_name(spark, tmp_path):
    hours = ["2021-07-08 23:00", "00:00", "01:00", "2021-07-11"]
    responses = [
        make_response(index, hour, f'{{"é": {index}}}\r\n ', workspace=-index)
        for index, hour in enumerate(hours)
    ]
    output_dir = str(tmp_path / "with space")
    for _ in range(2):
        assert (
            write_response_files(
                make_dataframe(spark, schemas.HISTORY_RESPONSES, responses), output_dir
            )
            == 4
        )
    assert (
        Path(output_dir, "20210709/workspace--1-hour-2021070900.json").read_bytes()
        == responses[1]["body"].encode()
    )

    result_df = read_response_files(
        spark, output_dir, utc_time(hours[0]), utc_time("01:00")
    )
    columns = ("batch_hour", "workspace_id", "body")
    assert values(result_df, *columns) == [
        tuple(row[name] for name in columns) for row in responses[:2]
    ]
    assert (
        read_response_files(
            spark, output_dir, utc_time("2022-01-01"), utc_time("2022-01-02")
        ).count()
        == 0
    )


def test_sheet_files_are_compatible_with_stdlib_csv(spark, tmp_path):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    ragged_sheet = make_sheet_export(1, [texts, ["short"], texts * 2])
    write_sheet_files(
        make_dataframe(spark, schemas.DEPLOYMENT_SHEETS, [ragged_sheet]), str(tmp_path)
    )
    expected_grid = [texts, ["short"] + [""] * (len(texts) - 1), texts]
    with (tmp_path / "workspace-1.csv").open(newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == expected_grid

    csv_rows = [["b", "a"], ["", 'say "hi"' * 5000], ["x" * 100_000, ""]]
    with (tmp_path / "workspace-2.csv").open(
        "w", newline="", encoding="utf-8-sig"
    ) as file:
        csv.writer(file).writerows(csv_rows)
    assert values(read_sheet_files(spark, str(tmp_path)), "workspace_id", "grid") == [
        (1, expected_grid),
        (2, csv_rows),
    ]
