"""Hunt for what window rules miss or cannot quantify: scraping, slow exfiltration, account misuse, exposed clients."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.logic import saturating_sum, total
from watchfloor.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    period_index,
    period_start,
    explode_window_ends,
    utc_date,
)
from watchfloor.operators.coverage import range_coverage
from watchfloor.operators.db_rules import (
    HIGH_QUERY_VOLUME,
    HIGH_ROWS_RETURNED,
    activity_tests,
)
from watchfloor.operators.rows import (
    union_all,
    with_columns_evaluated_once,
    with_group_aggregate,
)
from watchfloor.operators.runs import find_runs
from watchfloor.operators.statements import account_volumes
from watchfloor.operators.time_ranges import TimeRange
from watchfloor.settings import DATABASE_RULES, DatabaseRules
from watchfloor.sources.workspace import materialize

_PAGINATION_PATTERN = r" limit ([0-9]{1,9}) offset ([0-9]{1,9})\z"
_CLIENT_RANGE_PATTERN = r"numero_client BETWEEN '([^']*+)' AND '([^']*+)'"


def find_paged_scraping_runs(statements: DataFrame, min_pages: int = 5) -> DataFrame:
    """Return one row per run of at least ``min_pages`` consecutive ``LIMIT``/``OFFSET`` pages of the same query."""
    lower_query = F.col("lowered")
    candidates = with_columns_evaluated_once(
        statements, lowered=F.lower("query_text")
    ).filter(lower_query.contains(" offset "))
    paginated = with_columns_evaluated_once(
        candidates, clause=F.regexp_extract(lower_query, _PAGINATION_PATTERN, 0)
    ).filter("clause <> ''")
    page_reads = paginated.select(
        "user_db",
        F.left(lower_query, F.length(lower_query) - F.length("clause")).alias(
            "query_stem"
        ),
        "event_time",
        F.regexp_extract("clause", _PAGINATION_PATTERN, 1)
        .try_cast("bigint")
        .alias("page_size"),
        F.regexp_extract("clause", _PAGINATION_PATTERN, 2)
        .try_cast("bigint")
        .alias("page_offset"),
        "msg_partition",
        "msg_offset",
        "rows_returned",
    )
    runs = find_runs(
        page_reads.distinct(),
        keys=["user_db", "query_stem"],
        order=["event_time", "page_offset", "msg_partition", "msg_offset", "page_size"],
        chunk=period_index("event_time", MINUTE),
        continues=lambda previous, current: current.page_offset
        == previous.page_offset + previous.page_size,
        sums=["rows_returned"],
    )
    return runs.filter(F.col("length") >= min_pages).selectExpr(
        "user_db",
        "query_stem",
        "first.event_time AS first_read",
        "last.event_time AS last_read",
        "length AS pages",
        "first.page_offset AS first_offset",
        "rows_returned",
    )


def detect_slow_exfiltration(
    statements: DataFrame,
    rules: DatabaseRules = DATABASE_RULES,
    window_minutes: int = 5,
    row_limit: int = 3000,
) -> DataFrame:
    """Find sliding windows in which an account read over ``row_limit`` rows without exceeding the alert threshold."""
    return (
        account_volumes(statements, rules.window_seconds)
        .withColumn("tick", explode_window_ends("window_start", window_minutes))
        .groupBy("tick", "user_db")
        .agg(
            saturating_sum("rows_returned").alias("rows_returned"),
            F.sum("statements").alias("statements"),
            F.max("rows_returned").alias("peak_window_rows"),
        )
        .filter(
            (F.col("rows_returned") > row_limit)
            & (F.col("peak_window_rows") <= rules.row_limit)
        )
    )


def find_new_addresses(statements: DataFrame) -> DataFrame:
    """Find the first use of each IP by an account seen from another IP on an earlier day, with first-day totals."""
    daily_stats = (
        statements.filter("ip_source <> ''")
        .groupBy("user_db", "ip_source", utc_date("event_time"))
        .agg(
            F.min("event_time").alias("first_seen"),
            F.count("*").alias("statements"),
            saturating_sum("rows_returned").alias("rows_returned"),
        )
    )
    first_day = F.min(F.struct("first_seen", "statements", "rows_returned")).alias(
        "day"
    )
    first_uses = materialize(
        daily_stats.groupBy("user_db", "ip_source")
        .agg(first_day)
        .select("user_db", "ip_source", "day.*")
    )
    with_account_since = with_group_aggregate(
        first_uses,
        "account_since",
        F.min,
        F.col("first_seen"),
        "user_db",
        spread_by=["ip_source"],
    )
    return with_account_since.filter(utc_date("first_seen") > utc_date("account_since"))


def find_suspect_ranges(
    statements: DataFrame, rules: DatabaseRules = DATABASE_RULES
) -> DataFrame:
    """Return the client number ranges that each account read during windows in which it triggered a volume rule."""
    predicates = activity_tests(rules)
    volumes = account_volumes(statements, rules.window_seconds)
    alerted_windows = volumes.filter(
        predicates[HIGH_ROWS_RETURNED] | predicates[HIGH_QUERY_VOLUME]
    )

    def extract_bound(group: int) -> Column:
        return F.regexp_extract("query_text", _CLIENT_RANGE_PATTERN, group)

    return (
        statements.filter(F.col("query_text").rlike(_CLIENT_RANGE_PATTERN))
        .withColumn("window_start", period_start("event_time", rules.window_seconds))
        .groupBy(
            "window_start",
            "user_db",
            extract_bound(1).alias("low"),
            extract_bound(2).alias("high"),
        )
        .agg(F.count("*").alias("reads"), F.min("event_time").alias("first_read"))
        .join(alerted_windows, ["window_start", "user_db"], "left_semi")
        .groupBy(F.col("user_db").alias("owner"), "low", "high")
        .agg(F.sum("reads").alias("reads"), F.min("first_read").alias("first_read"))
    )


def find_exposed_clients(
    ranges: DataFrame, accounts: DataFrame, payments: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Return each client in a suspect range with its read, account and payment counts and total contract value."""
    coverage = range_coverage(accounts.selectExpr("id", "numero_client AS key"), ranges)
    # A union and one aggregation replace two joins, and partial aggregation reduces skewed clients before the shuffle.
    facts = union_all(
        [
            coverage.withColumnRenamed("id", "client_id"),
            payments.selectExpr("client_id", "1 AS payment"),
            contracts.select("client_id", "valeur"),
        ]
    )
    clients = facts.groupBy("client_id").agg(
        F.max("reads").alias("suspect_reads"),
        F.max("owners").alias("accounts"),
        F.min("first_read").alias("first_read"),
        F.count("payment").alias("payments"),
        total("valeur").cast("decimal(28,2)").alias("contract_value"),
    )
    return clients.dropna(subset="suspect_reads")


def find_dumps_after_scans(
    dumps: DataFrame,
    scans: DataFrame,
    lookback_seconds: int,
    keys: tuple[str, ...] = ("ip",),
) -> DataFrame:
    """Return dumps within ``lookback_seconds`` after a scan from the same IP, with the scan count and time range.

    Each row of ``scans`` holds the ``scans`` count for one timestamp.
    """
    lookback = TimeRange(keys, -lookback_seconds * MICROS_PER_SECOND, -1)
    is_scan = ~F.col("is_probe")
    matched = lookback.interleave(dumps, scans).withColumns(
        {
            "scans": lookback.total("scans"),
            "first_scan": lookback.earliest(is_scan)["event_time"],
            "last_scan": lookback.latest(is_scan)["event_time"],
        }
    )
    return matched.filter("is_probe AND scans > 0").select(
        *dumps.columns, "scans", "first_scan", "last_scan"
    )
