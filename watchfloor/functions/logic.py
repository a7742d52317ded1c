"""Column expressions for conditional logic, constant lookups and aggregation."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, value)`` pairs, falling back to ``default``."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def map_lookup(
    key: Column, mapping: Mapping[object, object], default: object = None
) -> Column:
    """Look up ``key`` in a static mapping whose values may be literals or column expressions."""
    return first_match(
        ((key == map_key, value) for map_key, value in mapping.items()), default
    )


def bucketize(value: Column, buckets: Mapping[float, str], below: str) -> Column:
    """Return the label of the highest lower bound that ``value`` meets, or ``below`` if it meets none or is null."""
    return first_match(
        ((value >= bound, buckets[bound]) for bound in sorted(buckets, reverse=True)),
        below,
    )


def record(**fields: object) -> Column:
    """Build a struct from named column expressions and literals."""
    return F.named_struct(*(F.lit(part) for field in fields.items() for part in field))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def decimal_sum(value: Column | str) -> Column:
    """Sum integers as ``decimal(38,0)`` so that forged input values cannot cause an overflow."""
    return total(
        (F.col(value) if isinstance(value, str) else value).cast("decimal(38,0)")
    )


def saturating_sum(value: Column | str) -> Column:
    """Sum integers, clamping the result to the bigint range."""
    return clamp_to_bigint(decimal_sum(value))


def clamp_to_bigint(number: Column) -> Column:
    """Cast an integral decimal to bigint, clamping out-of-range values."""
    return F.coalesce(
        number.try_cast("bigint"),
        F.when(number > 0, 2**63 - 1).when(number < 0, -(2**63)),
    )


def sorted_list(value: Column | str) -> Column:
    """Collect a group's non-null values into a sorted array."""
    return F.sort_array(F.collect_list(value))
