"""String validation, parsing and normalization for identifiers, numbers and spreadsheet headers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    lower,
    regexp_replace,
    split,
    transform,
    translate,
    trim,
    upper,
    when,
)
from pyspark.sql.types import DecimalType

from roomair.functions.columns import ColumnLike, as_column

_UUID = r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER = rf"^\s*(?:{_DECIMAL}(?:[eE][+-]?\d+)?|(?i:NaN|[+-]?Infinity))\s*\z"
_WHITE_SPACE = r"[\s\p{Z}\x1c-\x1f\x85]"

# Letters whose case-folded form differs from their lowercase form: final sigma and lowercase Cherokee.
_CASEFOLD_EXCEPTIONS = "ς" + "".join(
    chr(code).lower() for code in range(0x13A0, 0x13F6)
)
# Case folding leaves dotless i unchanged, although it uppercases to ASCII I.
_DOTLESS_I = "ı"


def is_uuid(text: ColumnLike) -> Column:
    """Check whether the text is a UUID in 8-4-4-4-12 hexadecimal format, ignoring case."""
    return as_column(text).rlike(_UUID)


def is_number(text: ColumnLike) -> Column:
    """Check whether the text is a valid floating-point number. A cast alone would also accept ``12f``."""
    return as_column(text).rlike(_NUMBER)


def parse_decimal(text: ColumnLike, decimal_type: DecimalType) -> Column:
    """Parse a plain decimal string as ``decimal_type``, rounding half away from zero.

    Leading and trailing spaces are ignored. Returns null on malformed input or overflow.
    """
    trimmed = trim(text)
    return when(trimmed.rlike(rf"^{_DECIMAL}\z"), trimmed.try_cast(decimal_type))


def fold_case(text: ColumnLike) -> Column:
    """Apply Unicode case folding: like lowercasing, but ``ß`` becomes ``ss`` and ligatures are expanded."""
    parts = split(text, _DOTLESS_I)
    # Use one pass per conversion, because Spark collapses directly nested case conversions to the outermost.
    for convert in (lower, upper, lower):
        parts = transform(parts, convert)
    return translate(
        array_join(parts, _DOTLESS_I),
        _CASEFOLD_EXCEPTIONS,
        _CASEFOLD_EXCEPTIONS.casefold(),
    )


def normalize_header(text: ColumnLike) -> Column:
    """Convert a header to a field name: ``' Height (m) '`` becomes ``height_m``. Null becomes an empty string."""
    stripped = regexp_replace(
        coalesce(text, lit("")), rf"^{_WHITE_SPACE}+|{_WHITE_SPACE}+\z", ""
    )
    return regexp_replace(
        translate(fold_case(stripped), " ", "_"), r"[^\p{L}\p{N}_]", ""
    )
