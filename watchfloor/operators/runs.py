"""Detect runs of consecutive rows (gaps and islands) without sorting all rows of a key in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    continues: Callable[[Column, Column], Column],
    sums: Sequence[str] = (),
    peaks: Sequence[str] = (),
) -> DataFrame:
    """Split each key's rows, sorted by ``order``, into runs wherever ``continues(previous, current)`` is not true.

    ``continues`` receives two structs of the ``order`` columns. ``chunk`` must be non-decreasing in that order and is
    typically a time bucket. Runs are first detected within each chunk in parallel. Only the partial runs at a chunk
    boundary, at most two per chunk, are then brought together per key and merged.

    Returns one row per run: the keys; the structs ``first``, ``last`` and ``following`` (the row after the run, if
    any); ``length``; the sum of each column in ``sums``; and the maximum of each in ``peaks`` as ``peak_<column>``.
    """

    def is_continuation(previous: Column, current: Column) -> Column:
        return (
            previous.isNotNull()
            & current.isNotNull()
            & continues(previous, current).eqNullSafe(True)
        )

    def assign_run_ids(same_run: Column, window: WindowSpec) -> Column:
        return F.count_if(~same_run).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    sum_exprs = [F.sum(name).alias(name) for name in sums]

    chunk_window = Window.partitionBy(*keys, "chunk").orderBy(*order)
    prev_row = F.col("before")
    current_row = F.col("step")
    next_row = F.col("after")
    partial_runs = (
        df.withColumns({"chunk": chunk, "step": F.struct(*order)})
        .withColumns(
            {
                "before": F.lag(current_row).over(chunk_window),
                "after": F.lead(current_row).over(chunk_window),
            }
        )
        .withColumn(
            "piece",
            assign_run_ids(is_continuation(prev_row, current_row), chunk_window),
        )
        .groupBy(*keys, "chunk", "piece")
        .agg(
            F.min(current_row).alias("first"),
            F.max(current_row).alias("last"),
            F.max(next_row).alias("following"),
            F.bool_or(prev_row.isNull()).alias("opens_chunk"),
            F.bool_or(next_row.isNull()).alias("closes_chunk"),
            F.count("*").alias("length"),
            *sum_exprs,
            *(F.max(name).alias(f"peak_{name}") for name in peaks),
        )
    )

    opens_chunk = F.col("opens_chunk")
    closes_chunk = F.col("closes_chunk")
    merge_window = Window.partitionBy(*keys, "lane").orderBy("chunk", "piece")
    following = F.when(closes_chunk, F.lead("first").over(merge_window)).otherwise(
        F.col("following")
    )
    return (
        partial_runs.withColumn(
            "lane", F.when(~opens_chunk & ~closes_chunk, F.col("chunk"))
        )
        .withColumns(
            {"before": F.lag("last").over(merge_window), "following": following}
        )
        .withColumn(
            "run",
            assign_run_ids(
                opens_chunk & is_continuation(prev_row, F.col("first")), merge_window
            ),
        )
        .groupBy(*keys, "lane", "run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max_by("following", "chunk").alias("following"),
            F.sum("length").alias("length"),
            *sum_exprs,
            *(F.max(f"peak_{name}").alias(f"peak_{name}") for name in peaks),
        )
        .drop("lane", "run")
    )
