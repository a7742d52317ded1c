"""Correlation rules over normalized events, evaluated at every whole minute (a tick).

All rules are evaluated in a single pass. Events are first exploded into *tick matches*: one row per event, matching
condition and tick whose window contains the event. Firings, context and evidence are all aggregated from these rows.
"""

from collections.abc import Iterator, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.logic import (
    all_of,
    any_of,
    first_match,
    map_lookup,
    record,
    sorted_list,
    total,
)
from watchfloor.functions.text import empty_to_null
from watchfloor.functions.times import MINUTE, period_start, explode_window_ends
from watchfloor.operators.rows import top_n_per_group, union_all
from watchfloor.settings import CORRELATION_RULES, EventCondition, CorrelationRule
from watchfloor.sources.workspace import materialize

Rules = Sequence[CorrelationRule]

INCIDENT_KEY = ("tick", "rule", "ip")
# Fields kept as evidence. Their order defines the sort key used to rank a condition's events.
EVIDENCE_FIELDS = (
    "event_time",
    "source_type",
    "severity",
    "rule",
    "description",
    "ip_source",
    "user_name",
    "host",
)
# Fields in which an empty string represents a missing value.
_OPTIONAL_FIELDS = ("ip_source", "user_name", "host")


def filter_relevant_events(
    events: DataFrame, rules: Rules = CORRELATION_RULES
) -> DataFrame:
    """Keep only the events and columns that the rules use. On a stored table the filter is pushed down to the scan."""
    is_relevant = any_of(
        _matches_condition(rule, condition)
        for _, rule, condition in _enumerate_conditions(rules)
    )
    return events.filter(is_relevant).select(*EVIDENCE_FIELDS, "received_at")


def match_events_per_tick(
    events: DataFrame, rules: Rules = CORRELATION_RULES
) -> DataFrame:
    """Return one row per event, matching ``condition`` and ``tick``, with the ``value`` that the condition counts."""
    return _explode_ticks(_match_conditions(events, rules), "event.event_time")


def summarize_ticks(events: DataFrame, rules: Rules = CORRELATION_RULES) -> DataFrame:
    """Summarize tick matches for ``incidents``: count rows with a null ``event``, plus the earliest events as evidence.

    Both are computed per minute, then exploded to the ticks whose windows contain that minute. Scans the events twice.
    """
    matched = _match_conditions(events, rules).withColumn(
        "minute", period_start("event.event_time", MINUTE)
    )
    group_keys = ["minute", "minutes", "rule", "ip", "condition"]
    counts = matched.groupBy(*group_keys, "value").agg(F.sum("copies").alias("copies"))
    earliest = top_n_per_group(
        matched,
        group_keys,
        ["event"],
        max(condition.evidence for *_, condition in _enumerate_conditions(rules)),
    )
    return _explode_ticks(
        union_all([counts, earliest.select(*group_keys, "event", "copies")]), "minute"
    ).drop("minute")


def firings(tick_matches: DataFrame, rules: Rules = CORRELATION_RULES) -> DataFrame:
    """Return one row per tick, rule and IP for which the rule fires, with its ``severity`` and ``event_count``."""
    return _evaluate_rules(_value_counts(tick_matches), rules).select(
        *INCIDENT_KEY, "severity", "event_count"
    )


def firings_with_context(
    tick_matches: DataFrame, rules: Rules = CORRELATION_RULES
) -> DataFrame:
    """Return firings with a ``context`` struct of the value lists and counts configured on their conditions."""
    fired = _evaluate_rules(
        _with_listed_values(_value_counts(tick_matches), rules),
        rules,
        context=_aggregate_context(rules),
    )
    return fired.select(*INCIDENT_KEY, "severity", "event_count", "context")


def incidents(summaries: DataFrame, rules: Rules = CORRELATION_RULES) -> DataFrame:
    """Build analyst-facing incidents: firings with a ``description``, ``context`` and the earliest ``evidence``."""
    counts = summaries.filter("event IS NULL")
    evidence_rows = summaries.filter("event IS NOT NULL")
    combined = union_all(
        [
            _with_listed_values(_value_counts(counts), rules),
            _earliest_events(evidence_rows, rules),
        ]
    )
    evidence = F.flatten(
        sorted_list(F.when(F.isnotnull("events"), F.struct("condition", "events")))[
            "events"
        ]
    )
    fired = _evaluate_rules(
        combined, rules, context=_aggregate_context(rules), evidence=evidence
    )

    def format_description(rule: CorrelationRule) -> Column:
        origin = F.concat(F.lit(" from "), "ip") if rule.per_ip else F.lit("")
        return F.format_string(
            f"%s: %d events%s in {rule.minutes} min",
            F.lit(rule.summary),
            "event_count",
            origin,
        )

    description = map_lookup(
        F.col("rule"), {rule.name: format_description(rule) for rule in rules}
    ).alias("description")
    return fired.select(
        *INCIDENT_KEY, "severity", "event_count", description, "context", "evidence"
    )


def correlate(events: DataFrame, rules: Rules = CORRELATION_RULES) -> DataFrame:
    """Correlate stored events into incidents with context and evidence."""
    return incidents(
        materialize(summarize_ticks(filter_relevant_events(events, rules), rules)),
        rules,
    )


def find_firings_missed_live(
    tick_matches: DataFrame, rules: Rules = CORRELATION_RULES
) -> DataFrame:
    """Return the firings that depend on late-arriving events, meaning those not received before the tick."""
    on_time_copies = F.when(F.col("received_at") < F.col("tick"), F.col("copies"))
    value_counts = _value_counts(
        tick_matches,
        total(on_time_copies).alias("arrived"),
        F.max("received_at").alias("received_at"),
    )
    fired = _evaluate_rules(
        value_counts,
        rules,
        fired_live=_all_conditions_met(rules, among=F.col("arrived") > 0),
        arrived_count=F.sum("arrived"),
        last_arrival=F.max("received_at"),
    )
    return fired.filter(~F.col("fired_live")).select(
        *INCIDENT_KEY, "event_count", "arrived_count", "last_arrival"
    )


def _enumerate_conditions(
    rules: Rules,
) -> Iterator[tuple[int, CorrelationRule, EventCondition]]:
    pairs = ((rule, condition) for rule in rules for condition in rule.conditions)
    return ((index, rule, condition) for index, (rule, condition) in enumerate(pairs))


def _match_conditions(events: DataFrame, rules: Rules) -> DataFrame:
    def build_match(
        index: int, rule: CorrelationRule, condition: EventCondition
    ) -> Column:
        value = F.col(condition.spanning)
        return record(
            condition=F.when(_matches_condition(rule, condition), index),
            rule=rule.name,
            minutes=rule.minutes,
            ip=F.col("ip_source") if rule.per_ip else "",
            value=(
                empty_to_null(value)
                if condition.spanning in _OPTIONAL_FIELDS
                else value
            ),
        )

    matches = F.inline(
        F.array(*(build_match(*entry) for entry in _enumerate_conditions(rules)))
    )
    matched = events.select(
        F.struct(*EVIDENCE_FIELDS).alias("event"),
        "received_at",
        matches,
        F.lit(1).alias("copies"),
    )
    return matched.dropna(subset="condition")


def _explode_ticks(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn("tick", explode_window_ends(time_col, F.col("minutes"))).drop(
        "minutes"
    )


@cache
def _matches_condition(rule: CorrelationRule, condition: EventCondition) -> Column:
    allowed_values = {
        "source_type": (condition.source_type,),
        "rule": condition.rules,
        "severity": condition.severities,
    }
    required_fields = (
        (*condition.filled, "ip_source") if rule.per_ip else condition.filled
    )
    predicates = [
        F.col(field).isin(*values) for field, values in allowed_values.items() if values
    ]
    return all_of(predicates + [F.col(field) != "" for field in required_fields])


def _value_for_condition(index: int, column: str) -> Column:
    return F.when(F.col("condition") == index, F.col(column))


def _value_counts(tick_matches: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per distinct value, so high-cardinality IPs or hosts are counted without collecting them."""
    return tick_matches.groupBy(*INCIDENT_KEY, "condition", "value").agg(
        F.sum("copies").alias("copies"), *aggregates
    )


def _all_conditions_met(rules: Rules, among: Column) -> Column:
    """Aggregate value counts to check that every condition of the group's rule meets its distinct-value threshold."""
    is_counted = among & F.col("value").isNotNull()
    return all_of(
        (F.col("rule") != rule.name)
        | (F.count_if(is_counted & (F.col("condition") == index)) >= condition.at_least)
        for index, rule, condition in _enumerate_conditions(rules)
    )


def _evaluate_rules(
    value_counts: DataFrame, rules: Rules, **aggregates: Column
) -> DataFrame:
    evaluated = value_counts.groupBy(*INCIDENT_KEY).agg(
        _all_conditions_met(rules, among=F.lit(True)).alias("fires"),
        F.sum("copies").alias("event_count"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    severity = map_lookup(F.col("rule"), {rule.name: rule.severity for rule in rules})
    return evaluated.filter("fires").withColumn("severity", severity)


def _with_listed_values(value_counts: DataFrame, rules: Rules) -> DataFrame:
    """Add a ``listed`` column of the values to include in the context. Size limits are applied before collecting."""
    list_limits = {
        index: condition.listed
        for index, _, condition in _enumerate_conditions(rules)
        if condition.values_as
    }
    caps = {index: cap for index, cap in list_limits.items() if cap}
    condition = F.col("condition")
    value = F.col("value")
    with_uncapped = value_counts.withColumn(
        "listed", F.when(condition.isin(*(list_limits.keys() - caps.keys())), value)
    )
    if not caps:
        return with_uncapped
    capped = value_counts.filter(condition.isin(*caps) & value.isNotNull())
    smallest_values = top_n_per_group(
        capped, [*INCIDENT_KEY, "condition"], ["value"], max(caps.values())
    )
    smallest_values = smallest_values.filter(
        F.col("place") <= map_lookup(condition, caps)
    )
    return union_all(
        [
            with_uncapped,
            smallest_values.select(*INCIDENT_KEY, "condition", value.alias("listed")),
        ]
    )


def _aggregate_context(rules: Rules) -> Column:
    """Build an aggregate struct with the context fields of all rules. Fields belonging to other rules are null."""
    cases: dict[str, list[tuple[Column, Column]]] = {}
    for index, rule, condition in _enumerate_conditions(rules):
        field_specs = (
            (condition.values_as, sorted_list, "listed"),
            (condition.value_count_as, F.count, "value"),
            (condition.event_count_as, F.sum, "copies"),
        )
        for name, aggregate, column in field_specs:
            if name:
                case = (
                    F.col("rule") == rule.name,
                    aggregate(_value_for_condition(index, column)),
                )
                cases.setdefault(name, []).append(case)
    return record(
        ip=empty_to_null("ip"),
        **{name: first_match(rule_cases) for name, rule_cases in cases.items()},
    )


def _earliest_events(tick_matches: DataFrame, rules: Rules) -> DataFrame:
    """Collect the earliest ``events`` per incident and condition. Duplicates count toward the evidence limit."""
    evidence_limits = {
        index: condition.evidence
        for index, _, condition in _enumerate_conditions(rules)
    }
    max_events = max(evidence_limits.values())
    earliest = top_n_per_group(
        tick_matches, [*INCIDENT_KEY, "condition"], ["event"], max_events
    )
    repeated_events = F.array_repeat(
        "event", F.least("copies", F.lit(max_events)).cast("int")
    )
    sorted_events = F.sort_array(F.flatten(F.collect_list(repeated_events)))
    return earliest.groupBy(*INCIDENT_KEY, "condition").agg(
        F.slice(
            sorted_events, 1, map_lookup(F.col("condition"), evidence_limits)
        ).alias("events")
    )
