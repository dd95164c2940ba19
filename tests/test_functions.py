import json
import sys
import unicodedata
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.types import DecimalType

from roomair.functions import text, times
from roomair.functions.columns import finite
from roomair.functions.json_text import is_json
from roomair.schemas import TIMESTAMP, LONG, DOUBLE, STRING, build_schema
from tests.builders import INF, NAN, utc_time, make_dataframe, make_uuid, values


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases, input_type=STRING):
        inputs = [{"index": index, "input": value} for index, value in enumerate(cases)]
        df = make_dataframe(
            spark, build_schema(index=LONG, input=input_type), inputs
        ).withColumn("output", column_fn("input"))
        outputs = [output for _, output in values(df, "index", "output")]
        assert dict(zip(cases, outputs, strict=True)) == cases

    return assert_cases


def test_parses_timestamps_with_utc_offset(check):
    cases = {
        "2021-07-09T11:00:59.999999+01:00": utc_time("10:00:59.999999"),
        "2021-07-09 06:30:00.5-03:30": utc_time("10:00:00.5"),
        "2021-07-09T10:00:00Z": utc_time("10:00"),
        "2021-07-10T09:00:00+23:00": utc_time("10:00"),
        "1969-12-31T23:59:59.25Z": utc_time("1969-12-31 23:59:59.25"),
    }
    check(times.parse_instant, cases)


def test_naive_timestamps_parse_as_local_using_standard_time_at_dst_transitions(check):
    cases = {
        "2021-07-09T11:00:00": utc_time("10:00"),
        "2021-10-31T00:59:59": utc_time("2021-10-30 23:59:59"),
        "2021-10-31T01:00:00": utc_time("2021-10-31 01:00"),
        "2021-10-31T01:30:00.25": utc_time("2021-10-31 01:30:00.25"),
        "2022-03-27T00:30:00": utc_time("2022-03-27 00:30"),
        "2022-03-27T01:30:00": utc_time("2022-03-27 01:30"),
        "2022-03-27T02:00:00": utc_time("2022-03-27 01:00"),
    }
    check(times.parse_instant, cases)


def test_invalid_timestamps_parse_to_null(check):
    suffixes = [
        "",
        "T10:00",
        "T24:00:00Z",
        "T10:00:60Z",
        "T10:00:00.1234567Z",
        "T10:00:00+0100",
        "T10:00:00Z\n",
    ]
    other_invalid = [
        None,
        "",
        "2021-02-29T10:00:00Z",
        "0000-01-01T00:00:00Z",
        " 2021-07-09T10:00:00Z",
    ]
    check(
        times.parse_instant,
        dict.fromkeys([f"2021-07-09{suffix}" for suffix in suffixes] + other_invalid),
    )


def test_local_time_handles_dst_transitions(check):
    cases = {
        utc_time("2021-10-31 00:30"): datetime(2021, 10, 31, 1, 30),
        utc_time("2021-10-31 01:30"): datetime(2021, 10, 31, 1, 30),
        utc_time("2022-03-27 00:59"): datetime(2022, 3, 27, 0, 59),
        utc_time("2022-03-27 01:00"): datetime(2022, 3, 27, 2),
    }
    check(times.local_time, cases, TIMESTAMP)


def test_local_date_rolls_over_before_utc_date_during_dst(check):
    timestamp = utc_time("2021-07-08 23:30:10.5")
    check(times.local_date, {timestamp: date(2021, 7, 9)}, TIMESTAMP)
    check(times.utc_date, {timestamp: date(2021, 7, 8)}, TIMESTAMP)
    check(times.hour_label, {timestamp: 2021070823}, TIMESTAMP)
    check(times.utc_text, {timestamp: "2021-07-08T23:30:10Z"}, TIMESTAMP)


def test_sheet_dates_parse_day_first_as_local_midnight(check):
    cases = {
        "6/4/2021": utc_time("2021-04-05 23:00"),
        "09/12/2021": utc_time("2021-12-09"),
    }
    invalid = dict.fromkeys(
        [None, "", "31/02/2021", "16/04/21", "2021-04-06", "6/4/2021 ", "1/1/0000"]
    )
    check(
        lambda column: times.local_midnight(times.parse_day_first(column)),
        cases | invalid,
    )


def test_hours_between_requires_ordered_hour_aligned_bounds():
    assert len(times.hours_between(utc_time("10:00"), utc_time("13:00"))) == 3
    for start, end in [("10:30", "13:00"), ("13:00", "10:00")]:
        with pytest.raises(ValueError, match="whole hours"):
            times.hours_between(utc_time(start), utc_time(end))


def test_headers_are_normalised(check):
    cases = {
        " Serial Number\xa0\n": "serial_number",
        "Height (m)": "height_m",
        "Serial-Number": "serialnumber",
        "End  Date": "end__date",
        "CO₂ Baseline*": "co₂_baseline",
        "Größe": "grösse",
        None: "",
    }
    check(text.normalize_header, cases)


def test_case_folding_matches_python_for_all_cased_letters(check):
    letters = (
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)) != "Cs"
    )
    cased = [
        letter
        for letter in letters
        if len({letter, letter.upper(), letter.casefold()}) > 1
    ]
    words = [f"a{letter}" for letter in cased] + ["ΟΔΟΣ ΟΔΟΣ"]
    check(text.fold_case, {word: word.casefold() for word in words})


def test_parse_decimal_rounds_half_away_from_zero(check):
    cases = {
        "1.005": Decimal("1.01"),
        " -1.005 ": Decimal("-1.01"),
        ".75": Decimal("0.75"),
        "2.": Decimal(2),
    }
    invalid = dict.fromkeys(["99.995", "1e1", "1,5", "", ".", "\t1"])
    check(lambda column: text.parse_decimal(column, DecimalType(4, 2)), cases | invalid)


def test_is_uuid_is_case_insensitive(check):
    check(
        text.is_uuid,
        {
            make_uuid(1): True,
            make_uuid(1).upper(): True,
            make_uuid(1) + "\n": False,
            make_uuid(1)[1:]: False,
        },
    )


def test_is_json_requires_single_well_formed_value(check):
    valid = dict.fromkeys(["null", "5", '"a"', ' {"a": [1, {}]} '], True)
    invalid = dict.fromkeys(
        ["", "{", "{} x", "1, 2", "{'a': 1}", '{"a": NaN}', '{"a": 1,}', "{}]}"], False
    )
    check(is_json, valid | invalid)


def test_is_json_matches_stdlib_on_trailing_content(check):
    def is_parseable(document):
        try:
            json.loads(document)
        except ValueError:
            return False
        return True

    fragments = [
        "]",
        "}",
        "[",
        "{",
        ",",
        " ",
        '"',
        "1",
        ',"x":',
        ',"x":[',
        ',"values":[',
        ',"ended":true}',
        '"skipped":',
    ]
    suffixes = [
        "".join(parts)
        for length in range(5)
        for parts in product(fragments, repeat=length)
    ]
    documents = [
        value + suffix for value in ("1", '{"a": []}', "") for suffix in suffixes
    ]
    check(is_json, {document: is_parseable(document) for document in documents})


def test_non_finite_values_become_null(check):
    check(
        finite,
        {
            1.5: 1.5,
            sys.float_info.max: sys.float_info.max,
            NAN: None,
            INF: None,
            -INF: None,
        },
        DOUBLE,
    )
