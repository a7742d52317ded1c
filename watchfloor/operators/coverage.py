"""Compute the coverage of rows by key ranges without a range join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.logic import record
from watchfloor.operators.ordering import with_running_totals
from watchfloor.operators.rows import union_all
from watchfloor.sources.workspace import materialize_measuring

# Cap blocks at 2^16 rows to bound the number of rows per join key, regardless of range width.
MAX_BLOCK_LEVEL = 16
# Tie-break order for equal keys: a range opens before a row and closes after it, so both bounds are inclusive.
_OPEN, _ROW, _CLOSE = 0, 1, 2


def range_coverage(
    df: DataFrame, ranges: DataFrame, max_level: int = MAX_BLOCK_LEVEL
) -> DataFrame:
    """Aggregate, for each covered row, the ranges that contain its key.

    ``df`` has a unique ``id`` and a ``key``. ``ranges`` has one row per ``owner``, ``low`` and ``high``, with a
    ``reads`` count and a ``first_read`` timestamp. The result has, per ``id``, the total ``reads``, the number
    of distinct ``owners`` and the earliest ``first_read``.

    Counts come from a single sweep-line pass over the sorted range endpoints and rows. Cost scales with the number of
    ranges plus rows, regardless of range width or overlap.
    """
    endpoints = _range_endpoints(ranges.filter(F.col("low") <= F.col("high")))
    points = df.filter(F.col("key").isNotNull()).withColumns(
        {"kind": F.lit(_ROW), "read_change": F.lit(0), "owner_change": F.lit(0)}
    )
    is_row = F.col("kind") == _ROW
    sweep = with_running_totals(
        union_all([endpoints, points]),
        ["key", "kind", "id", "owner", "low", "high"],
        {
            "reads": F.col("read_change"),
            "owners": F.col("owner_change"),
            "rows_passed": is_row.cast("int"),
        },
    )
    sweep, row_count = materialize_measuring(
        sweep.filter(~is_row | (F.col("reads") > 0)), F.max("rows_passed")
    )

    spans = (
        sweep.filter(~is_row)
        .groupBy("owner", "low", "high", "first_read")
        .agg(F.min("rows_passed").alias("start"), F.max("rows_passed").alias("stop"))
    )
    root_level = (row_count or 0).bit_length()
    blocks = _earliest_per_block(
        spans.withColumn("level", _explode_levels(root_level)), max_level
    )
    return (
        sweep.filter(is_row)
        .select(
            "id",
            "reads",
            "owners",
            "rows_passed",
            _explode_levels(min(root_level, max_level)).alias("level"),
        )
        .withColumn("block", F.expr("shiftright(rows_passed - 1, level)"))
        .join(blocks, ["level", "block"])
        .groupBy("id", "reads", "owners")
        .agg(F.min("first_read").alias("first_read"))
    )


def _range_endpoints(ranges: DataFrame) -> DataFrame:
    """Explode ranges into endpoints with read and owner deltas. An owner counts while any of its ranges is open."""
    endpoint_pair = F.array(
        record(key=F.col("low"), kind=_OPEN, sign=1),
        record(key=F.col("high"), kind=_CLOSE, sign=-1),
    )
    # Each owner's endpoint signs sum to zero, so a global running total resets between owners.
    endpoints = with_running_totals(
        ranges.select("*", F.inline(endpoint_pair)),
        ["owner", "key", "kind", "low", "high"],
        {"depth": F.col("sign")},
    )
    return endpoints.selectExpr(
        "owner",
        "low",
        "high",
        "first_read",
        "key",
        "kind",
        "sign * reads AS read_change",
        "int(depth > 0) - int(depth - sign > 0) AS owner_change",
    )


def _explode_levels(max_level: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(max_level)))


def _earliest_per_block(spans: DataFrame, max_level: int) -> DataFrame:
    """Split row spans ``[start, stop)`` into aligned blocks of 2^level rows and return each block's earliest read.

    As in a segment tree, a span needs at most two blocks per level. The sweep cannot compute a minimum because it is
    not invertible when a range closes. Instead, each row joins to the one block per level that contains it.
    """
    block_bounds = spans.selectExpr(
        "level",
        "first_read",
        "-shiftright(-start, level) AS first",
        "shiftright(stop, level) - 1 AS last",
    ).filter("first <= last")
    unpaired_blocks = F.expr(
        "array(if(first % 2 = 1, first, NULL), if(last % 2 = 0, last, NULL))"
    )
    blocks = block_bounds.select(
        "level", "first_read", F.explode(unpaired_blocks).alias("block")
    ).dropna(subset="block")
    earliest_read = F.min("first_read").alias("first_read")
    excess_levels = f"greatest(level - {max_level}, 0)"
    sub_blocks = F.expr(
        f"explode(sequence(shiftleft(block, {excess_levels}), shiftleft(block + 1, {excess_levels}) - 1))"
    )
    split_blocks = (
        blocks.groupBy("level", "block")
        .agg(earliest_read)
        .withColumn("block", sub_blocks)
    )
    return split_blocks.groupBy(
        F.least("level", F.lit(max_level)).alias("level"), "block"
    ).agg(earliest_read)
