"""Reports and exports over the business tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.logic import all_of
from watchfloor.operators.ordering import with_position


def select_records(
    table: DataFrame, columns: Sequence[str], **filters: object
) -> DataFrame:
    """Select ``columns`` from rows matching all filters, each an exact value or an inclusive ``(low, high)`` range."""
    predicates = [
        (
            F.col(name).between(*value)
            if isinstance(value, tuple)
            else F.col(name) == value
        )
        for name, value in filters.items()
    ]
    return table.filter(all_of(predicates)).select(*columns)


def exact_mean(amount: Column | str) -> Column:
    """Compute the mean of a decimal column from its exact sum, without rounding to the column's scale."""
    return F.try_divide(F.sum(amount).cast("double"), F.count(amount))


def category_totals(table: DataFrame, by: str, **measures: Column) -> DataFrame:
    """Count ``records`` and aggregate the named measures per ``category``. Nulls form their own category."""
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    return table.groupBy(F.col(by).alias("category")).agg(
        F.count("*").alias("records"), *aggregates
    )


def monthly_counts(table: DataFrame, time_col: str) -> DataFrame:
    """Return the row ``count`` per calendar month of a timezone-naive column. Nulls form their own group."""
    return table.groupBy(
        F.trunc(F.col(time_col).cast("date"), "month").alias("month_start")
    ).count()


def paginate(
    table: DataFrame, order_by: Sequence[Column | str], page_size: int = 100
) -> DataFrame:
    """Add 1-based ``page_no`` and ``place`` columns using one distributed sort. ``order_by`` must be a total order."""
    return with_position(table, order_by).selectExpr(
        "* EXCEPT (position)",
        f"position div {page_size} + 1 AS page_no",
        f"int(position % {page_size} + 1) AS place",
    )


def page_records(
    table: DataFrame, order_by: Sequence[Column | str], limit: int, offset: int = 0
) -> DataFrame:
    """Return one page with each row's ``position``, avoiding the single-task bottleneck of a large ``OFFSET``."""
    return with_position(table, order_by).filter(
        F.col("position").between(offset, offset + limit - 1)
    )
