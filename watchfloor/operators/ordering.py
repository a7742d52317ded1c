"""Row positions, running totals and medians over a global sort order, without a single-partition window.

Rows are range-partitioned, sorted and materialized, which keeps partition boundaries stable across retries. Each
partition is then processed independently and offset by the totals of the preceding partitions, which requires
collecting only one number per shuffle partition.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.sources.workspace import materialize, materialize_measuring

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def with_position(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add each row's 0-based ``position`` in the given sort order."""
    partitioned = _range_partition_and_sort(rows, order_by)
    offset = _partition_offsets(partitioned, {"rows": F.lit(1)})["rows"]
    return partitioned.withColumn("position", offset + F.col("row_in_range")).drop(
        "range_id", "row_in_range"
    )


def with_running_totals(
    rows: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a running total, including the current row, for each named integer expression in ``amounts``."""
    partitioned = _range_partition_and_sort(rows, order_by)
    offsets = _partition_offsets(partitioned, amounts)
    running_window = (
        Window.partitionBy("range_id")
        .orderBy("row_in_range")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: offsets[name] + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return partitioned.withColumns(totals).drop("range_id", "row_in_range")


def exact_median(rows: DataFrame, value: Column) -> float | None:
    """Return the median of the non-null values, or None if there are none. For an even count, average the middle two."""
    counts = (
        rows.groupBy(value.alias("value")).count().filter(F.col("value").isNotNull())
    )
    counts, total_count = materialize_measuring(counts, F.sum("count"))
    if not total_count:
        return None
    cumulative = with_running_totals(counts, ["value"], {"through": F.col("count")})
    is_middle_value = (cumulative.through >= (total_count + 1) // 2) & (
        cumulative.through - F.col("count") <= total_count // 2
    )
    return cumulative.filter(is_middle_value).agg(F.avg("value")).first()[0]


def _range_partition_and_sort(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    index_cols = {
        "range_id": F.spark_partition_id(),
        "row_in_range": F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
    }
    return materialize(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(index_cols)
    )


def _partition_offsets(
    partitioned: DataFrame, amounts: Mapping[str, Column]
) -> dict[str, Column]:
    """Build an expression for each amount that gives its total over all partitions before the current row's."""
    sums = partitioned.groupBy("range_id").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    sums_by_range = {row.range_id: row for row in sums.collect()}
    offsets = {}
    for name in amounts:
        partition_totals = [
            sums_by_range[range_id][name] if range_id in sums_by_range else 0
            for range_id in range(max(sums_by_range, default=0))
        ]
        offset_literals = ", ".join(
            f"{offset}L" for offset in accumulate(partition_totals, initial=0)
        )
        offsets[name] = F.expr(f"array({offset_literals})[range_id]")
    return offsets
