"""Alert suppression: notify once, then suppress repeats for a fixed cooldown.

Each notification depends on the previous one, which would normally require one sequential pass per group. To spread a
skewed group over many tasks, time is split into chunks. For every event that could be a chunk's first notification, the
chunk computes where the resulting *chain* of notifications would end. Only these candidate chains are scanned per
group, which determines the cooldown carried over into each chunk.

Chunks are processed with running window aggregates over one sort, and chains are streamed, so nothing is collected.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions.times import MICROS_PER_SECOND

COOLDOWNS_PER_CHUNK = 8


def notifications(
    counts: DataFrame, keys: Sequence[str], cooldown_seconds: int
) -> DataFrame:
    """Return one row per notification: the keys, ``notified_at`` and the ``events`` in its cooldown, including its own.

    ``counts`` holds the number of ``events`` per group and distinct ``received_at``. A notification fires at a group's
    first timestamp, and again at the first timestamp after each cooldown expires.
    """
    cooldown_us = cooldown_seconds * MICROS_PER_SECOND
    ts = F.unix_micros("received_at")
    chunked = counts.select(
        *keys,
        ts.alias("at"),
        F.floor(ts / (cooldown_us * COOLDOWNS_PER_CHUNK)).alias("chunk"),
        "events"
    )

    # Seed each chunk with the previous chunk's last notification as a zero-event row, so its cooldown carries over.
    carryover = _select_chains(
        _candidate_chains(chunked, keys, cooldown_us), keys, cooldown_us
    )
    seeded = chunked.unionByName(
        carryover.selectExpr(*keys, "exit AS at", "chunk + 1 AS chunk", "0 AS events")
    )
    running_window = Window.partitionBy(*keys, "chunk").orderBy("at")
    assigned = seeded.withColumn("start", F.min("at").over(running_window))
    for _ in range(COOLDOWNS_PER_CHUNK):
        next_start = F.min(
            F.when(F.col("at") >= F.col("start") + cooldown_us, F.col("at"))
        ).over(running_window)
        assigned = assigned.withColumn("start", F.coalesce(next_start, "start"))
    return assigned.groupBy(
        *keys, F.timestamp_micros("start").alias("notified_at")
    ).agg(F.sum("events").alias("events"))


def _candidate_chains(
    chunked: DataFrame, keys: Sequence[str], cooldown_us: int
) -> DataFrame:
    """Return each chunk's possible first notification times (``entry``) with the resulting last one (``exit``)."""
    chunk_window = Window.partitionBy(*keys, "chunk")
    desc_window = chunk_window.orderBy(F.desc("at"))
    after_cooldown = desc_window.rangeBetween(Window.unboundedPreceding, -cooldown_us)
    # A carried-over cooldown expires before one starting at the chunk's first event would, which limits the entries.
    is_unreachable = (
        F.lead("at").over(desc_window) >= F.min("at").over(chunk_window) + cooldown_us
    )
    chains = chunked.withColumns({"exit": F.col("at"), "out_of_reach": is_unreachable})
    for _ in range(COOLDOWNS_PER_CHUNK - 1):
        chains = chains.withColumn(
            "exit", F.coalesce(F.last("exit").over(after_cooldown), "at")
        )
    # Adjacent entries usually lead to the same exit, so only the last of them needs to be kept.
    entries = chains.filter("out_of_reach IS NOT TRUE").withColumn(
        "next_exit", F.lag("exit").over(desc_window)
    )
    return entries.filter("NOT exit <=> next_exit").selectExpr(
        *keys, "chunk", "at AS entry", "exit"
    )


def _select_chains(
    chains: DataFrame, keys: Sequence[str], cooldown_us: int
) -> DataFrame:
    """Keep each chain that starts once the cooldown from the group's previously selected chain has expired."""
    fields = ["entry", "exit", *keys]

    def filter_batches(batches):
        current_key, cooldown_end = None, 0
        for batch in batches:
            mask = []
            for entry, exit_, *row_key in zip(
                *(batch[name].to_pylist() for name in fields), strict=True
            ):
                mask.append(row_key != current_key or entry >= cooldown_end)
                if mask[-1]:
                    current_key = row_key
                    cooldown_end = exit_ + cooldown_us
            yield batch.filter(mask)

    return (
        chains.repartition(*keys)
        .sortWithinPartitions(*keys, "entry")
        .mapInArrow(filter_batches, chains.schema)
    )
