"""General-purpose helpers for building column expressions."""

import operator
import sys
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, get, transform, when

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its mapping key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def first_matching_case(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Build a CASE WHEN that returns the key of the first true condition. Null conditions count as false."""
    (label, condition), *rest = cases.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters cannot inline it. Use only as a top-level column.

    Predicate pushdown copies a projected expression into the filter, which would parse the
    same text several times. Spark cannot push a filter on a generator's output below the generator.
    """
    return explode(array(value))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return get(transform(array(value), func), 0)


def is_finite(*values: ColumnLike) -> Column:
    """Check that no value is null, NaN or infinite. Uses range predicates to allow Parquet pushdown."""
    return all_of(
        as_column(value).between(-sys.float_info.max, sys.float_info.max)
        for value in values
    )


def finite(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(value), as_column(value))
