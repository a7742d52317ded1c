"""Shared input reader for jobs that process normalised events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from watchfloor.operators.events import normalize_candidates, normalize_messages
from watchfloor.sources.event_store import EventStore
from watchfloor.sources.tables import read_table


def read_events(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    event_filters: Sequence[tuple[str, Sequence[str]]] = (),
) -> DataFrame:
    """Read events from the store at ``store_dir`` if set, otherwise normalise them from ``siem_messages``.

    ``event_filters`` lists the ``(source_type, rules)`` pairs the caller needs, to avoid parsing other messages.
    It is only a pre-filter: the caller must still filter the result.
    """
    if store_dir:
        return EventStore(store_dir).scan(spark)
    if event_filters:
        return normalize_candidates(
            read_table(spark, data_dir, "siem_messages"), event_filters
        )
    return normalize_messages(read_table(spark, data_dir, "siem_messages"))
