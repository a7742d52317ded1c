"""Builders for input rows. All addresses, accounts, SQL statements and log lines in the tests are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchfloor.sources.schemas import TABLE_SCHEMAS

MIDNIGHT = datetime(2025, 3, 1, tzinfo=UTC)
LOG_FORMAT = "%d/%b/%Y:%H:%M:%S %z"

_message_counter = count()


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``MIDNIGHT``, the reference time for the tests."""
    return MIDNIGHT + timedelta(seconds=seconds)


def make_kafka_metadata(seconds: float) -> dict:
    """Build the Kafka metadata columns for a new message received at the given time."""
    return {
        "msg_offset": next(_message_counter),
        "msg_partition": 0,
        "received_at": at(seconds),
    }


def request(seconds: float = 0, **fields) -> dict:
    """Build a ``web_requests`` row."""
    defaults = {
        "ip": "192.0.2.1",
        "method": "GET",
        "path": "/",
        "status": 200,
        "bytes": 10,
        "ua": "Browser/1.0",
    }
    return (
        make_kafka_metadata(seconds)
        | defaults
        | {"ts": at(seconds).strftime(LOG_FORMAT)}
        | fields
    )


def statement(text: str | None, seconds: float = 0, **fields) -> dict:
    """Build a ``sql_audit`` row."""
    defaults = {
        "user_db": "clerk",
        "ip_source": "192.0.2.1",
        "query_text": text,
        "rows_returned": 1,
        "duration_ms": 1,
    }
    return (
        make_kafka_metadata(seconds)
        | defaults
        | {"ts": at(seconds).isoformat()}
        | fields
    )


def host_alert(
    rule_id: str,
    seconds: float = 0,
    level: int = 10,
    host="web1",
    host_ip="10.0.0.1",
    **data,
) -> dict:
    """Build a ``host_alerts`` row."""
    return make_kafka_metadata(seconds) | {
        "timestamp": at(seconds).isoformat(),
        "rule": {"id": rule_id, "level": level},
        "agent": {"name": host, "ip": host_ip},
        "data": data,
    }


def message(payload: dict | bytes | None, seconds: float = 0, **fields) -> dict:
    """Build a ``shop_messages`` row, or a ``siem_messages`` row if a topic is given."""
    value = json.dumps(payload).encode() if isinstance(payload, dict) else payload
    return (
        make_kafka_metadata(seconds)
        | {"msg_key": b"someone", "msg_value": value}
        | fields
    )


def event(source_type: str, rule: str, seconds: float = 0, **fields) -> dict:
    """Build a row in the common event schema."""
    defaults = dict.fromkeys(("description", "ip_source", "user_name", "host"), "")
    timestamps = {"event_time": at(seconds), "received_at": at(seconds)}
    return (
        defaults
        | timestamps
        | {"source_type": source_type, "rule": rule, "severity": "HIGH", "tags": []}
        | fields
    )


def sample(
    seconds: float, value: float | None, metric: str = "queue_depth", **labels
) -> dict:
    """Build a ``metric_samples`` row."""
    return {"ts": at(seconds), "metric": metric, "labels": labels, "value": value}


def make_log_line(seconds: float = 0, **fields) -> str:
    """Build an access log line in the combined log format."""
    return (
        '{ip} - - [{ts}] "{method} {path} HTTP/1.1" {status} {bytes} "-" "{ua}"'.format(
            **request(seconds, **fields)
        )
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from the rows. ``schema`` is an input table name or a DDL string."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def append_input_file(input_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append the rows to an input table as a new file, renamed atomically so streams never read a partial file."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), table_dir / ".unfinished")
    (table_dir / ".unfinished").rename(
        table_dir / f"part-{next(_message_counter)}.parquet"
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (default: all) as sorted tuples, or scalars for a single column. Nulls sort first."""
    table = df.select(*(columns or df.columns)).toArrow()
    rows = sorted(
        zip(*(column.to_pylist() for column in table), strict=True),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in rows] if table.num_columns == 1 else rows


def _to_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)
