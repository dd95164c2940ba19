"""Strict JSON parsing.

``from_json`` alone is too permissive for validation: it ignores trailing content after the first value,
accepts an object as a single-element array, and returns partial results on a schema mismatch.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, size, when
from pyspark.sql.types import ArrayType, BooleanType, DataType

from roomair.functions.columns import ColumnLike, bind
from roomair.schemas import STRING, build_schema

_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def _parse_wrapped(text: ColumnLike, data_type: DataType) -> Column:
    """Parse exactly one JSON value into a single-element array, or return null for any other input.

    The text is embedded in two wrapper documents, as an array element and as an object member. Crafted
    input can close either wrapper early, but anything that can follow a complete value in an array is a
    syntax error in an object. Both therefore parse to the end only if there is no trailing content.
    """
    array_wrapper = concat(lit('{"values":['), text, lit('],"ended":true}'))
    object_wrapper = concat(lit('{"skipped":'), text, lit(',"ended":true}'))
    status_schema = build_schema(ended=BooleanType(), unreadable=STRING)

    def is_fully_parsed(parsed: Column) -> Column:
        return parsed["ended"] & parsed["unreadable"].isNull()

    def extract_if_valid(parsed: Column) -> Column:
        is_single_value = is_fully_parsed(parsed) & (size(parsed["values"]) == 1)
        return when(
            is_single_value
            & bind(
                from_json(object_wrapper, status_schema, _STANDARD_JSON),
                is_fully_parsed,
            ),
            parsed["values"],
        )

    return bind(
        from_json(
            array_wrapper,
            build_schema(status_schema, values=ArrayType(data_type)),
            _STANDARD_JSON,
        ),
        extract_if_valid,
    )


def decode_json(text: ColumnLike, data_type: DataType) -> Column:
    """Parse JSON text, returning null unless the entire text is one value matching ``data_type``.

    Keys are case-sensitive and unknown keys are ignored. A string field accepts any JSON value;
    non-string values are kept as JSON text.
    """
    return get(_parse_wrapped(text, data_type), 0)


def is_json(text: ColumnLike) -> Column:
    """Check whether the text is exactly one JSON value."""
    return _parse_wrapped(text, STRING).isNotNull()


def parse_device_list(body: ColumnLike, element_type: DataType = STRING) -> Column:
    """Extract the ``data.allDevices`` array from a sensor service response, or return null if there is none."""
    response_schema = build_schema(
        data=build_schema(allDevices=ArrayType(element_type))
    )
    return decode_json(body, response_schema)["data"]["allDevices"]
