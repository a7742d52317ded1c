"""Aggregate over a time range relative to each row, without a range join.

A range join would pair each probe row with every data point in its range, which is quadratic for a hot key. Instead,
probes and points are sorted together in short time buckets (``slot``) per key and evaluated with running aggregates.
The work stays linear, and a hot key is spread over as many tasks as it has buckets.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from watchfloor.functions.text import fill_null
from watchfloor.operators.rows import union_all

# Bucket length as a multiple of the range length. At most a quarter of the points are replicated to a second bucket.
_RANGES_PER_BUCKET = 4


@dataclass(frozen=True)
class TimeRange:
    """An inclusive range from ``start`` to ``end`` microseconds after a probe's ``event_time``, within its key.

    Prepare the rows with ``interleave`` or ``around_each``, add columns built by the other methods, then filter on
    ``is_probe``. All window frames are expanding frames, which Spark evaluates in one pass.
    """

    keys: tuple[str, ...]
    start: int
    end: int
    slot_length: int | None = None

    def interleave(self, probes: DataFrame, points: DataFrame) -> DataFrame:
        """Bucket and union probes and points, replicating each point to every bucket where a probe could match it."""
        bucketed = probes.withColumn("at", F.unix_micros("event_time")).withColumn(
            "slot", self._slot(F.col("at"))
        )
        return union_all(
            [
                bucketed.withColumn("is_probe", F.lit(True)),
                self._spread(points).withColumn("is_probe", F.lit(False)),
            ]
        )

    def around_each(self, df: DataFrame, replication_filter: str = "true") -> DataFrame:
        """Bucket each row as both probe and point. Only rows matching ``replication_filter`` go to other buckets."""
        replicated = self._spread(df).withColumn(
            "is_probe", F.col("slot") == self._slot(F.col("at"))
        )
        return replicated.filter(f"is_probe OR {replication_filter}")

    def total(self, amount: Column | str) -> Column:
        """Sum ``amount`` over the range."""
        return self.balance(amount, amount)

    def balance(self, increment: Column | str, decrement: Column | str) -> Column:
        """Return the sum of ``increment`` up to the range's end, minus the sum of ``decrement`` before its start."""
        added = F.sum(increment).over(self._up_to(self.end))
        removed = F.sum(decrement).over(self._up_to(self.start - 1))
        return fill_null(added, 0) - fill_null(removed, 0)

    def earliest(self, condition: Column, *fields: Column | str) -> Column:
        """Return a struct of ``event_time`` and ``fields`` for the first point in range that matches ``condition``."""
        desc_window = Window.partitionBy(*self.keys, "slot").orderBy(F.desc("at"))
        from_start = desc_window.rangeBetween(Window.unboundedPreceding, -self.start)
        return self._in_range(
            F.min(F.when(condition, F.struct("event_time", *fields))).over(from_start)
        )

    def latest(self, condition: Column, *fields: Column | str) -> Column:
        """Like ``earliest``, but return the last matching point in range at or before the probe's time."""
        until_probe = self._up_to(min(self.end, 0))
        return self._in_range(
            F.max(F.when(condition, F.struct("event_time", *fields))).over(until_probe)
        )

    def _spread(self, points: DataFrame) -> DataFrame:
        ts = F.col("at")
        buckets = F.sequence(
            self._slot(ts - max(self.end, 0)), self._slot(ts - min(self.start, 0))
        )
        return points.withColumn("at", F.unix_micros("event_time")).withColumn(
            "slot", F.explode(buckets)
        )

    def _slot(self, ts: Column) -> Column:
        return F.floor(
            ts
            / (
                self.slot_length
                or _RANGES_PER_BUCKET * (max(self.end, 0) - min(self.start, 0) + 1)
            )
        )

    def _up_to(self, offset: int) -> WindowSpec:
        return (
            Window.partitionBy(*self.keys, "slot")
            .orderBy("at")
            .rangeBetween(Window.unboundedPreceding, offset)
        )

    def _in_range(self, point: Column) -> Column:
        return F.when(
            (F.unix_micros(point["event_time"]) - F.col("at")).between(
                self.start, self.end
            ),
            point,
        )
