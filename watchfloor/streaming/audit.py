"""Streaming services for the SQL audit feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.logic import saturating_sum
from watchfloor.functions.times import MINUTE, period_start, add_seconds
from watchfloor.operators import db_rules
from watchfloor.operators.db_hunts import find_dumps_after_scans
from watchfloor.operators.requests import is_watched_path, timestamped_requests
from watchfloor.operators.rows import union_all
from watchfloor.operators.statements import statement_features, timestamped_statements
from watchfloor.settings import (
    DATABASE_RULES,
    THRESHOLDS,
    WINDOW_SECONDS,
    DatabaseRules,
    Thresholds,
)
from watchfloor.sources.schemas import DB_ALERT, DB_ALERTS_TOPIC
from watchfloor.streaming.job import StreamJob
from watchfloor.streaming.windows import (
    ARRIVAL,
    CLOCK,
    DUE,
    OutputSpec,
    WindowedService,
    build_window_columns,
)

_MATCH_SCHEMA = (
    "msg_partition int, msg_offset bigint, dump_time timestamp, ip string, user_db string, scans bigint, "
    "first_scan timestamp, last_scan timestamp, slot_end timestamp"
)


def db_monitor(
    job: StreamJob, rules: DatabaseRules = DATABASE_RULES
) -> WindowedService:
    """Build a service that publishes alerts for the six database rules, keyed by severity, as arrival windows close."""

    def prepare(audit_df: DataFrame) -> DataFrame:
        windowed_df = db_rules.windowed_statements(
            statement_features(audit_df, rules), rules, "received_at"
        )
        window_end = add_seconds("window_start", rules.window_seconds)
        return db_rules.statement_marks(
            windowed_df, rules, window_end.alias(DUE), F.col(ARRIVAL)
        )

    def build_alerts(closed_df: DataFrame) -> DataFrame:
        return db_rules.db_alerts_from_tallies(closed_df, rules)

    output = OutputSpec(DB_ALERTS_TOPIC, DB_ALERT, build_alerts, F.col("severity"))
    return WindowedService(
        job,
        "db-monitor",
        prepare,
        db_rules.tally_statements,
        (output,),
        keeps_arrivals=True,
    )


def build_account_window_service(
    job: StreamJob, window_seconds: int = WINDOW_SECONDS
) -> WindowedService:
    """Build a service that stores the statement count and total rows returned per account and arrival window."""

    def prepare(audit_df: DataFrame) -> DataFrame:
        return timestamped_statements(audit_df).select(
            *build_window_columns("received_at", window_seconds),
            "user_db",
            "rows_returned"
        )

    def aggregate(statements_df: DataFrame) -> DataFrame:
        agg_exprs = F.count("*").alias("statements"), saturating_sum(
            "rows_returned"
        ).alias("rows_returned")
        return statements_df.groupBy(CLOCK, "window_start", "user_db").agg(*agg_exprs)

    schema = "window_start timestamp, user_db string, statements bigint, rows_returned bigint"
    output = OutputSpec("windows", schema, lambda closed_df: closed_df.drop(CLOCK))
    return WindowedService(job, "accounts", prepare, aggregate, (output,))


def scan_then_dump(
    job: StreamJob, thresholds: Thresholds = THRESHOLDS, lookback_minutes: int = 5
) -> WindowedService:
    """Build a service that stores table dumps whose source IP requested a watched path within the lookback period.

    Reads the request feed and the audit feed. A stream-stream join would emit every scan/dump pair. Instead, both are
    counted in state under the time slot of the dumps they can match, then matched in a single sorted pass once the
    slower feed closes that slot.
    """
    lookback_seconds = lookback_minutes * MINUTE
    rules = thresholds.database

    def prepare(requests_df: DataFrame, audit_df: DataFrame) -> DataFrame:
        slot_end = add_seconds(
            period_start("event_time", lookback_seconds), lookback_seconds
        )
        scans_df = timestamped_requests(
            requests_df.filter(is_watched_path(thresholds.web))
        ).select(
            "ip",
            "event_time",
            F.explode(F.array(slot_end, add_seconds(slot_end, lookback_seconds))).alias(
                "slot_end"
            ),
        )
        dumps_df = (
            db_rules.windowed_statements(
                statement_features(audit_df.filter("ip_source <> ''"), rules), rules
            )
            .filter(db_rules.statement_tests(rules)[db_rules.TABLE_DUMP])
            .withColumns({"ip": F.col("ip_source"), "slot_end": slot_end})
            .select(
                "ip", "event_time", "slot_end", "msg_partition", "msg_offset", "user_db"
            )
        )
        return union_all([scans_df, dumps_df]).withColumn(DUE, F.col("slot_end"))

    def match_dumps_to_scans(closed_df: DataFrame) -> DataFrame:
        is_dump = F.isnotnull("msg_offset")
        matched_df = find_dumps_after_scans(
            closed_df.filter(is_dump).drop(CLOCK, "count"),
            closed_df.filter(~is_dump).selectExpr(
                "ip", "slot_end", "event_time", "count AS scans"
            ),
            lookback_seconds,
            keys=("ip", "slot_end"),
        )
        return matched_df.withColumnRenamed("event_time", "dump_time")

    def aggregate(events_df: DataFrame) -> DataFrame:
        return events_df.groupBy(*events_df.columns).count()

    return WindowedService(
        job,
        "scan-then-dump",
        prepare,
        aggregate,
        (OutputSpec("matches", _MATCH_SCHEMA, match_dumps_to_scans),),
        ("slot_end",),
    )
