"""Group WARC records into captures: one nested row per request, its response and their metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.llm.tables import store, materialize_with_metric
from watchfloor.operators.graphs import symmetrize_edges

_RESPONSE_TYPES = ("response", "revisit", "resource")
_PAYLOAD_COLUMNS = ("payload", "payload_bytes", "payload_digest")
_MESSAGE_COLUMNS = ("record_id", "record_type", "http_head", "refers_to", "complete")


def assemble_captures(records: DataFrame, keep_payloads: bool = True) -> DataFrame:
    """Group ``read_records`` rows into captures by their ``WARC-Concurrent-To`` ids, across all archives.

    Returns ``capture_id, url, captured_at``, the structs ``request`` and ``response``, and the array ``metadata``.
    The response is a response, revisit or resource record, and its id becomes the capture id. Links are treated as
    undirected and transitive, because crawlers differ in which record declares them. If ``keep_payloads`` is false,
    requests and responses keep only their payload size and digest, so no page content is shuffled.

    A record linked to multiple responses is assigned to the nearest one, with ties broken by smallest id. If a capture
    has multiple requests, the one with the smallest id is kept. Requests without a response and unlinked metadata
    become captures with null fields. Records are deduplicated, and a missing id is replaced with a content hash. Other
    record types and columns are ignored.
    """
    rec_type = F.col("record_type")
    content_hash = F.md5(
        F.concat_ws(
            " ",
            rec_type,
            "url",
            F.unix_micros("captured_at"),
            "http_head",
            "payload_digest",
        )
    )
    members = records.filter(
        rec_type.isin(*_RESPONSE_TYPES, "request", "metadata")
    ).withColumns(
        {
            "record_id": F.coalesce("record_id", content_hash),
            "payload": F.when(
                (rec_type == "metadata") | F.lit(keep_payloads), F.col("payload")
            ),
        }
    )
    members = store(
        members.select(
            *_MESSAGE_COLUMNS, *_PAYLOAD_COLUMNS, "url", "captured_at", "concurrent_to"
        )
    )

    message = F.struct(*_MESSAGE_COLUMNS, *_PAYLOAD_COLUMNS)
    is_response = rec_type.isin(*_RESPONSE_TYPES)
    primary_record = F.min(
        F.struct(~is_response, rec_type == "metadata", "url", "captured_at")
    )
    metadata_entry = F.when(
        rec_type == "metadata", F.struct("record_id", F.col("payload").alias("block"))
    )
    return (
        members.join(_assign_capture_ids(members), "record_id")
        .groupBy("capture_id")
        .agg(
            primary_record["url"].alias("url"),
            primary_record["captured_at"].alias("captured_at"),
            F.min(F.when(rec_type == "request", message)).alias("request"),
            F.min(F.when(is_response, message)).alias("response"),
            F.sort_array(F.collect_set(metadata_entry)).alias("metadata"),
        )
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Fill in each revisit's payload, size and digest from the referenced response, and add ``original_metadata``.

    All three fields are null if that response is missing from ``captures``. Only revisits go through the join.
    """
    captures = store(captures.drop("original_metadata"))
    is_revisit = F.col("response.record_type").eqNullSafe("revisit")
    originals = captures.filter(~is_revisit).select(
        F.struct("capture_id", "response", "metadata").alias("original")
    )
    joined = captures.filter(is_revisit).join(
        originals, F.expr("response.refers_to = original.capture_id"), "left"
    )
    response = F.col("response")
    for name in _PAYLOAD_COLUMNS:
        response = response.withField(name, F.col(f"original.response.{name}"))
    resolved = joined.withColumns(
        {"response": response, "original_metadata": F.col("original.metadata")}
    )
    return resolved.drop("original").unionByName(
        captures.filter(~is_revisit), allowMissingColumns=True
    )


def _assign_capture_ids(records: DataFrame) -> DataFrame:
    """Map each ``record_id`` to a ``capture_id`` by label propagation, first from responses and then from requests."""
    edges = symmetrize_edges(
        records.selectExpr(
            "record_id AS source", "explode(concurrent_to) AS target"
        ).distinct()
    )
    labels = records.select(
        "record_id", "record_type", F.lit(None).cast("string").alias("capture_id")
    )
    for seed_types in (_RESPONSE_TYPES, ("request",)):
        seed_id = F.when(F.col("record_type").isin(*seed_types), F.col("record_id"))
        labels = labels.withColumn("capture_id", F.coalesce("capture_id", seed_id))
        n_updated = 1
        n_unassigned = 1
        while n_updated and n_unassigned:
            assigned = labels.selectExpr(
                "record_id AS source", "capture_id AS offer"
            ).dropna()
            candidates = edges.join(assigned, "source").selectExpr(
                "target AS record_id", "offer"
            )
            merged = labels.unionByName(candidates, allowMissingColumns=True).groupBy(
                "record_id"
            )
            merged = merged.agg(
                *(
                    F.min(name).alias(name)
                    for name in ("record_type", "capture_id", "offer")
                )
            )
            merged = merged.dropna(subset="record_type").selectExpr(
                "record_id",
                "record_type",
                "nvl(capture_id, offer) AS capture_id",
                "capture_id IS NULL AS was_open",
            )
            progress = F.expr(
                "array(count_if(was_open AND capture_id IS NOT NULL), count_if(capture_id IS NULL))"
            )
            labels, (n_updated, n_unassigned) = materialize_with_metric(
                merged, progress
            )
            labels = labels.drop("was_open")
        if not n_unassigned:
            break
    return labels.select(
        "record_id", F.coalesce("capture_id", "record_id").alias("capture_id")
    )
