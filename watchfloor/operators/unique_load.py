"""Load rows into a table with multiple unique columns, skipping conflicts.

The result matches inserting the rows one by one with ``ON CONFLICT DO NOTHING``. A skipped row does not block later
rows, so whether a row is inserted can depend on a chain of earlier rows. Neither an anti-join nor deduplicating to the
first row per key is sufficient.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.logic import record
from watchfloor.operators.graphs import connected_components, to_undirected
from watchfloor.operators.ordering import with_position
from watchfloor.operators.rows import union_all, with_group_aggregate
from watchfloor.sources.workspace import materialize, materialize_with_count

ROWS_PER_BATCH = 500_000

_PARALLEL_PASSES = 3


@dataclass(frozen=True)
class LoadResult:
    """The result of a load: the ``id`` assigned to each inserted row, and the row counts."""

    ids: DataFrame
    inserted: int
    skipped: int
    stored: int


def insert_if_absent(
    incoming: DataFrame, path: str, schema: str, unique_cols: Sequence[str], order: str
) -> LoadResult:
    """Append non-conflicting rows to the Parquet table at ``path``, with sequential IDs after its maximum ``id``."""
    existing = incoming.sparkSession.read.schema(schema).parquet(path)
    insertable = with_position(
        select_insertable_rows(existing, incoming, unique_cols, order), [order]
    )
    existing_count, max_id, incoming_count, inserted_count = (
        existing.agg(F.count("*"), F.coalesce(F.max("id"), F.lit(0)))
        .select("*", *(df.agg(F.count("*")).scalar() for df in (incoming, insertable)))
        .first()
    )
    ids = insertable.select(order, (F.col("position") + max_id + 1).alias("id"))
    incoming.join(ids, order).select(existing.columns).write.mode("append").parquet(
        path
    )
    return LoadResult(
        ids,
        inserted_count,
        incoming_count - inserted_count,
        existing_count + inserted_count,
    )


def select_insertable_rows(
    existing: DataFrame,
    incoming: DataFrame,
    unique_cols: Sequence[str],
    order: str,
    batch_size: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Return the ``order`` values of the insertable incoming rows. ``order`` must be unique, and nulls never conflict.

    The first passes accept rows that are the first occurrence of all their unique values, and drop rows that conflict
    with them. This resolves a value shared by millions of rows in one pass, but a chain of conflicts only two rows at
    a time. The remaining rows are therefore split into conflict groups with no values in common, and each later pass
    resolves the earliest ``batch_size`` rows of every group, regardless of its size.
    """
    keyed = incoming.select(F.col(order).alias("row"), *unique_cols)
    has_value = F.greatest(F.lit(False), *map(F.isnotnull, unique_cols))
    accepted_dfs = [keyed.filter(~has_value).select("row")]
    pending, num_pending = materialize_with_count(
        _drop_conflicting_rows(keyed.filter(has_value), existing, unique_cols)
    )
    while num_pending:
        if len(accepted_dfs) <= _PARALLEL_PASSES:
            accepted = materialize(_first_for_all_keys(pending, unique_cols))
        else:
            pending = (
                pending
                if "tangle" in pending.columns
                else materialize(_with_conflict_groups(pending, unique_cols))
            )
            accepted = materialize(
                _resolve_conflict_batch(pending, unique_cols, batch_size)
            )
        accepted_dfs.append(accepted.select("row"))
        pending, num_pending = materialize_with_count(
            _drop_conflicting_rows(pending, accepted, unique_cols)
        )
    return union_all(accepted_dfs).toDF(order)


def _drop_conflicting_rows(
    df: DataFrame, existing: DataFrame, unique_cols: Sequence[str]
) -> DataFrame:
    """Anti-join against a stored table on each unique column. Adaptive query execution splits skewed join keys."""
    for name in unique_cols:
        df = df.join(existing.select(name), name, "left_anti")
    return df


def _explode_unique_values(df: DataFrame, unique_cols: Sequence[str]) -> DataFrame:
    """Explode each row into one row per non-null unique column."""
    values = F.array(
        *(record(field=name, value=F.col(name).cast("string")) for name in unique_cols)
    )
    return df.select(
        F.struct("row", *unique_cols).alias("claimant"), F.inline(values)
    ).dropna(subset="value")


def _first_for_all_keys(df: DataFrame, unique_cols: Sequence[str]) -> DataFrame:
    """Return the rows that are the first occurrence of all their non-null unique values."""
    first_rows = (
        _explode_unique_values(df, unique_cols)
        .groupBy("field", "value")
        .agg(F.min("claimant").alias("claimant"))
    )
    non_null_count = sum(F.col(name).isNotNull().cast("int") for name in unique_cols)
    first_counts = first_rows.groupBy("claimant").count().select("claimant.*", "count")
    return first_counts.filter(F.col("count") == non_null_count).drop("count")


def _with_conflict_groups(df: DataFrame, unique_cols: Sequence[str]) -> DataFrame:
    """Add the conflict group ID, ``tangle``: the earliest row in each connected component of the conflict graph."""
    row_keys = _explode_unique_values(df, unique_cols).selectExpr(
        "struct(field, value) AS claim", "claimant.row AS source"
    )
    edges = with_group_aggregate(
        row_keys, "target", F.min, F.col("source"), key="claim", spread_by=["source"]
    )
    components = connected_components(materialize(to_undirected(edges))).toDF(
        "row", "tangle"
    )
    return df.join(components, "row", "left").withColumn(
        "tangle", F.coalesce("tangle", "row")
    )


def _resolve_conflict_batch(
    df: DataFrame, unique_cols: Sequence[str], batch_size: int
) -> DataFrame:
    """Return the insertable rows among the earliest ``batch_size`` rows of each conflict group.

    Later rows cannot affect the result. An arbitrary conflict graph cannot be resolved in parallel, so each group's
    batch is processed sequentially.
    """
    names = list(unique_cols)

    def resolve_group(group):
        ordered = group.sort_by("row")
        # Dictionary-encode each column from 0, and give each null its own code so that nulls never conflict.
        encoded = (
            ordered[name]
            .combine_chunks()
            .dictionary_encode()
            .indices.fill_null(-1)
            .to_numpy()
            for name in names
        )
        null_codes = len(ordered) + np.arange(len(ordered))
        seen = set()
        mask = []
        key_codes = [
            np.where(codes < 0, null_codes, codes) * len(names) + index
            for index, codes in enumerate(encoded)
        ]
        for row_codes in np.transpose(key_codes).tolist():
            mask.append(seen.isdisjoint(row_codes))
            if mask[-1]:
                seen.update(row_codes)
        return ordered.filter(mask)

    ranked = with_position(df, ["tangle", "row"])
    ranked = with_group_aggregate(
        ranked, "first", F.min, F.col("position"), key="tangle", spread_by=["row"]
    )
    batch = ranked.filter(F.col("position") - F.col("first") < batch_size).select(
        df.columns
    )
    return batch.groupBy("tangle").applyInArrow(resolve_group, batch.schema)
