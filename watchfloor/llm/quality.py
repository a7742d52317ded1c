"""Filter documents by quality using two fixed rules and a decision list learned from labelled documents.

The corpus is evaluated with built-in functions only, in a single scan with no shuffle.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.llm.columns import select_id_and_text, text_of
from watchfloor.llm.decision_lists import DecisionList, learn_decision_list
from watchfloor.llm.text_statistics import COUNT_COLUMNS, RATIO_COLUMNS, with_statistics
from watchfloor.operators.rows import with_columns_evaluated_once

MAX_EXAMPLES = 20_000
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

_BASE_FAILED_EXPR = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
)


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DecisionList:
    """Learn rejection rules from ``labels``, where ``quality`` is 0 for a bad ``doc_id`` and 1 for a good one.

    At most ``max_examples`` labelled ids are sampled by hash, and only their statistics are collected to the driver.
    Documents that fail the fixed rules are excluded from training because the list is never applied to them. Null ids
    and labels are ignored. Duplicate ids count once, with their lowest label. The list is empty unless both classes
    are present.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.min("quality") == 0).alias("bad")
    )
    sample = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    sample_stats = with_statistics(
        select_id_and_text(docs).join(F.broadcast(sample), "doc_id")
    )
    example = F.array(
        F.expr(_BASE_FAILED_EXPR).cast("double"),
        F.col("bad").cast("double"),
        *RATIO_COLUMNS,
    )
    rows = sorted(sample_stats.groupBy("doc_id").agg(F.min(example)).collect())
    base_failed, is_bad, *features = (
        np.array([values for _, values in rows]).reshape(-1, 2 + len(RATIO_COLUMNS)).T
    )
    base_passed = base_failed == 0
    examples = {
        name: values[base_passed]
        for name, values in zip(RATIO_COLUMNS, features, strict=True)
    }
    return learn_decision_list(examples, is_bad[base_passed] == 1)


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` statistics (counts and ratios), ``base_failed``, ``rule`` and ``kept``.

    A text fails the fixed rules if it has fewer than ten words or more than 20% of its words are in repeated 5-grams.
    For other texts, ``rule`` is the first learned rule that rejects them. ``kept`` is true if no rule rejects the text.
    Null and empty texts have no words and fail. Texts are not truncated. The output has one row per input row, even for
    duplicate or null ids. Other input columns are ignored.
    """
    return _with_quality_flags(select_id_and_text(docs), rules).select(
        "doc_id", *COUNT_COLUMNS, *RATIO_COLUMNS, "base_failed", "rule", "kept"
    )


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, preserving all input columns."""
    wrapped = docs.select(F.struct("*").alias("document"), text_of().alias("text"))
    return _with_quality_flags(wrapped, rules).filter("kept").select("document.*")


def _with_quality_flags(df: DataFrame, rules: DecisionList) -> DataFrame:
    base_failed = F.expr(_BASE_FAILED_EXPR)
    evaluated = with_columns_evaluated_once(
        with_statistics(df),
        base_failed=base_failed,
        rule=F.when(~base_failed, rules.first_rule()),
    )
    return evaluated.withColumn("kept", F.expr("NOT base_failed AND rule IS NULL"))
