"""General-purpose DataFrame transformations."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions.logic import record
from watchfloor.sources.workspace import materialize_with_count

MAX_BROADCAST_KEYS = 2_000_000
NUM_SALT_BUCKETS = 32


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    After a plain projection, Catalyst inlines the expression into every downstream filter on it, which would parse the
    same text several times. Filters on a generator's output cannot be pushed down, while filters on other columns
    still reach the scan.
    """
    return rows.select("*", F.inline(F.array(record(**columns))))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
    distinct: bool = False,
) -> DataFrame:
    """Return the top ``limit`` rows per group, with their 1-based rank in ``place``.

    Each task prunes to the limit before the shuffle. With ``distinct``, rows in a group that tie on ``order_by`` are
    deduplicated without an extra shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    if not distinct:
        return rows.withColumn("place", F.row_number().over(window)).filter(
            F.col("place") <= limit
        )
    is_duplicate = F.row_number().over(window) > F.rank().over(window)
    ranked = rows.withColumns(
        {"place": F.dense_rank().over(window), "is_repeat": is_duplicate}
    )
    return ranked.filter((F.col("place") <= limit) & ~F.col("is_repeat")).drop(
        "is_repeat"
    )


def join_salted(
    rows: DataFrame,
    summary: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a much smaller one-row-per-key summary, salting on ``spread_by`` to spread skewed keys across tasks."""
    replicated = summary.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    return (
        _with_salt(rows, spread_by)
        .join(replicated, [*join_keys, "salt"], how)
        .drop("salt")
    )


def with_group_aggregate(
    rows: DataFrame,
    output_col: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    key: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add the per-key sum, minimum or maximum of ``value`` to each row. Drops null keys and reads the input twice.

    A window would send all rows of a hot key to one task, as would a join with the unsalted aggregate, which adaptive
    query execution cannot split. Here only one partial aggregate per salt is merged for each key, and small keys are
    not replicated.
    """
    salted = _with_salt(rows, spread_by)
    partial = salted.groupBy(key, "salt").agg(agg_func(value).alias(output_col))
    combined = partial.withColumn(
        output_col, agg_func(F.col(output_col)).over(Window.partitionBy(key))
    )
    return salted.join(combined, [key, "salt"]).select(*rows.columns, output_col)


def prefilter_by_keys(
    rows: DataFrame,
    filter_keys: DataFrame,
    key: str,
    max_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Drop rows whose key is not in ``filter_keys`` before any shuffle, using a broadcast semi-join.

    False positives may remain, so an exact join must follow. The keys are counted, then broadcast as 8-byte hashes.
    If there are more than ``max_keys``, the input is returned unfiltered.
    """
    hashes, key_count = materialize_with_count(
        filter_keys.select(F.xxhash64(key).alias("wanted_hash")).distinct()
    )
    if key_count > max_keys:
        return rows
    return rows.join(
        F.broadcast(hashes), F.xxhash64(key) == F.col("wanted_hash"), "left_semi"
    )


def _with_salt(rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    return rows.withColumn("salt", F.pmod(F.hash(*spread_by), F.lit(NUM_SALT_BUCKETS)))
