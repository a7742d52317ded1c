"""Backtests for evaluating and tuning the detection rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions.logic import any_of, map_lookup, record
from watchfloor.functions.times import utc_date
from watchfloor.operators import db_rules
from watchfloor.operators.db_rules import (
    HIGH_QUERY_VOLUME,
    HIGH_ROWS_RETURNED,
    MULTI_TABLE_ACCESS,
)
from watchfloor.operators.rows import union_all
from watchfloor.operators.statements import account_volumes
from watchfloor.operators.traffic import requests_per_window
from watchfloor.operators.web_rules import HIGH_REQUEST_RATE
from watchfloor.settings import DATABASE_RULES, THRESHOLDS, DatabaseRules, Thresholds

NORMAL_SCENARIO = "normal"


def evaluate_rule_quality(
    features: DataFrame, rules: DatabaseRules = DATABASE_RULES
) -> DataFrame:
    """Compute the confusion matrix, precision and recall for each database rule and for all combined (``ANY``).

    A sample is an (account, window) pair with a labelled statement. It is an attack if any of its labels is not normal.
    """
    statement_flags = {
        name: F.bool_or(condition)
        for name, condition in db_rules.statement_tests(rules).items()
    }
    samples = db_rules.account_activity(
        db_rules.windowed_statements(features, rules),
        rules,
        attack=F.bool_or(F.col("scenario") != NORMAL_SCENARIO),
        **statement_flags,
    )
    flags = {name: F.col(name) for name in statement_flags} | db_rules.activity_tests(
        rules
    )
    scored = samples.withColumns(flags).withColumn("ANY", any_of(map(F.col, flags)))

    def confusion_matrix(name: str) -> Column:
        flagged, attack = F.col(name), F.col("attack")
        return record(
            rule=name,
            true_positives=F.count_if(flagged & attack),
            false_positives=F.count_if(flagged & ~attack),
            false_negatives=F.count_if(~flagged & attack),
            true_negatives=F.count_if(~flagged & ~attack),
        )

    matrices = scored.agg(
        F.array(*map(confusion_matrix, [*flags, "ANY"])).alias("matrices")
    ).select(F.inline("matrices"))
    return matrices.selectExpr(
        "*",
        "try_divide(true_positives, true_positives + false_positives) AS alert_precision",
        "try_divide(true_positives, true_positives + false_negatives) AS alert_recall",
    )


def triage_multi_table_alerts(
    features: DataFrame, rules: DatabaseRules = DATABASE_RULES
) -> DataFrame:
    """Return each multi-table alert with the tables its account had not referenced on any earlier day.

    An alert with no ``new_tables`` is marked ``suppressed``. Account history comes from the aggregated activity, which
    has one row per account and window regardless of query volume.
    """
    activity = db_rules.account_activity(
        db_rules.windowed_statements(features, rules), rules
    )
    day = utc_date("window_start")

    def table_if_new(table: str) -> Column:
        access_date = F.when(F.array_contains("tables", table), day)
        return F.when(
            access_date == F.min(access_date).over(Window.partitionBy("user_db")), table
        )

    new_tables = F.array_compact(
        F.array(*map(table_if_new, sorted(rules.sensitive_tables)))
    )
    alerts = activity.withColumn("new_tables", new_tables).filter(
        db_rules.activity_tests(rules)[MULTI_TABLE_ACCESS]
    )
    return alerts.selectExpr(
        "window_start",
        "user_db",
        "tables",
        "new_tables",
        "size(new_tables) = 0 AS suppressed",
    )


def sweep_thresholds(
    requests: DataFrame,
    statements: DataFrame,
    thresholds: Thresholds = THRESHOLDS,
    factors: Sequence[float] = (0.5, 1, 2, 4),
) -> DataFrame:
    """Count the alerts, actors and windows each volume rule would flag at several multiples of its threshold."""
    web = thresholds.web
    database = thresholds.database
    limits = {
        HIGH_REQUEST_RATE: web.request_limit,
        HIGH_QUERY_VOLUME: database.statement_limit,
        HIGH_ROWS_RETURNED: database.row_limit,
    }
    candidates = {
        rule: F.lit(sorted({int(limit * factor) for factor in factors}))
        for rule, limit in limits.items()
    }
    threshold = F.explode(map_lookup(F.col("rule"), candidates).cast("array<bigint>"))

    per_ip = requests_per_window(requests, "ip", web.window_seconds).selectExpr(
        "window_start",
        "ip AS actor",
        f"'{HIGH_REQUEST_RATE}' AS rule",
        "requests AS volume",
    )
    per_account = account_volumes(statements, database.window_seconds).unpivot(
        ["window_start", F.col("user_db").alias("actor")],
        [
            F.col("statements").alias(HIGH_QUERY_VOLUME),
            F.col("rows_returned").alias(HIGH_ROWS_RETURNED),
        ],
        "rule",
        "volume",
    )
    alerts = (
        union_all([per_ip, per_account])
        .withColumn("threshold", threshold)
        .filter("volume > threshold")
    )
    # A placeholder row with a null actor keeps each rule and threshold in the report even if it raises no alerts.
    placeholders = requests.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(limits))).alias("rule")
    )
    return (
        union_all([alerts, placeholders.withColumn("threshold", threshold)])
        .groupBy("rule", "threshold")
        .agg(
            F.count("actor").alias("alerts"),
            F.count_distinct("actor").alias("actors"),
            F.count_distinct("window_start").alias("windows"),
        )
    )
