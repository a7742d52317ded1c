"""Feature extraction and aggregations for audited SQL statements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions import sql_text
from watchfloor.functions.logic import saturating_sum
from watchfloor.functions.text import fill_null
from watchfloor.functions.times import iso_time, resolve_event_time, period_start
from watchfloor.operators.rows import with_columns_evaluated_once
from watchfloor.settings import (
    DATABASE_RULES,
    UNKNOWN_USER,
    WINDOW_SECONDS,
    DatabaseRules,
)


def timestamped_statements(audit: DataFrame) -> DataFrame:
    """Add ``event_time`` to audit rows and fill in defaults for a null account, query text or row count."""
    return audit.withColumns(
        {
            "event_time": resolve_event_time(iso_time(F.col("ts"))),
            "user_db": fill_null("user_db", UNKNOWN_USER),
            "query_text": fill_null("query_text"),
            "rows_returned": fill_null("rows_returned", 0),
        }
    )


def statement_features(
    audit: DataFrame, rules: DatabaseRules = DATABASE_RULES
) -> DataFrame:
    """Return timestamped statements with their query type, referenced tables and the three flags the rules check."""
    query_lower = F.col("lowered")
    statements = with_columns_evaluated_once(
        audit, lowered=F.lower(fill_null("query_text"))
    )
    query_type = F.coalesce("query_type", sql_text.statement_type(F.col("query_text")))
    features = {
        "query_type": query_type,
        "table_names": sql_text.named_tables(query_lower),
        "unfiltered_select": sql_text.is_unfiltered_select(query_lower),
        "is_ddl": query_type.isin(*rules.ddl_types),
        "catalog_access": sql_text.mentions(query_lower, rules.system_catalogs),
    }
    return timestamped_statements(statements).withColumns(features).drop("lowered")


def account_volumes(
    statements: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count ``statements`` and sum ``rows_returned`` per event-time window and account."""
    return statements.groupBy(
        period_start("event_time", window_seconds).alias("window_start"), "user_db"
    ).agg(
        F.count("*").alias("statements"),
        saturating_sum("rows_returned").alias("rows_returned"),
    )


def fingerprint_stats(statements: DataFrame) -> DataFrame:
    """Aggregate execution count, distinct accounts, cost and first-seen time per query fingerprint."""
    return statements.groupBy(
        sql_text.fingerprint(F.lower("query_text")).alias("fingerprint")
    ).agg(
        F.count("*").alias("statements"),
        F.count_distinct("user_db").alias("accounts"),
        saturating_sum("rows_returned").alias("rows_returned"),
        F.max("duration_ms").alias("max_duration_ms"),
        F.min("event_time").alias("first_seen"),
    )
