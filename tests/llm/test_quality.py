"""Test text statistics against a pure Python reference, and learned rules against held-out examples."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    normalize_rows,
    with_conflicting_columns,
    words,
)
from watchfloor.llm.decision_lists import Condition, DecisionList, learn_decision_list
from watchfloor.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from watchfloor.llm.tables import read_corpus
from watchfloor.llm.text_statistics import COUNT_COLUMNS

UPPERCASE_RULES = DecisionList(((Condition("capital_share", True, 0.5),),))


def brute_force_quality_stats(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    counts = (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        num_repeated,
    )
    return *counts, len(tokens) < 10 or 100 * num_repeated > 20 * len(tokens)


def predict_flags(rules, examples):
    rule_masks = (
        [condition.holds(examples[condition.feature]) for condition in rule]
        for rule in rules.rules
    )
    return np.any(
        [np.all(condition_masks, axis=0) for condition_masks in rule_masks], axis=0
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_counts_and_base_rules_match_brute_force(spark):
    repeat_template = "a b c d e {} a b c d e"
    rows = [(i, " ".join(words(i, 3 * i, vocabulary=3))) for i in range(30)]
    rows += [(30, None), (31, " \n\t"), (32, "a\nb\na\n \n \na\r\n#😀\xa0<|>\x0bz")]
    rows += [(33, "x " * 6), (None, generate_text(1, 10))]
    rows += [
        (34, generate_text(1, 9)),
        (35, repeat_template.format(generate_text(1, 40))),
        (35, repeat_template.format(generate_text(1, 39))),
        (34, generate_text(1, 9)),
    ]
    rows += [(36, f"{generate_text(2, 60_000)}\n{generate_text(2, 20_000)}")]

    evaluated_df = evaluate_quality(
        with_conflicting_columns(documents(spark, rows)), DecisionList()
    )

    actual = evaluated_df.select("doc_id", *COUNT_COLUMNS, "base_failed").collect()
    assert normalize_rows(actual) == normalize_rows(
        [(doc_id, *brute_force_quality_stats(text or "")) for doc_id, text in rows]
    )


def test_learns_disjunction_of_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(1)

    def generate_examples(count):
        examples = {name: rng.random(count) for name in "abcd"}
        return examples, ((examples["a"] > 0.7) & (examples["b"] <= 0.4)) | (
            examples["c"] > 0.9
        )

    (train_examples, train_labels), (test_examples, test_labels) = generate_examples(
        4000
    ), generate_examples(4000)
    rules = learn_decision_list(
        train_examples, train_labels ^ (rng.random(4000) < 0.03)
    )

    assert (predict_flags(rules, test_examples) == test_labels).mean() > 0.98
    assert len(rules.rules) <= 5


def test_learns_no_rules_from_noise_or_single_class():
    rng = np.random.default_rng(1)
    examples = {"a": rng.random(500), "tied": np.zeros(500)}

    for labels in (rng.random(500) < 0.05, np.zeros(500, bool), np.ones(500, bool)):
        assert learn_decision_list(examples, labels) == DecisionList()


def test_reports_first_matching_rule(spark):
    rules = DecisionList(
        (
            (Condition("id", True, 1.5), Condition("id", False, 2.0)),
            (Condition("id", True, 0.5),),
        )
    )

    matched_rules = [
        row[0] for row in spark.range(4).select(rules.first_rule()).collect()
    ]

    assert matched_rules == [None, "id > 0.5", "id > 1.5 AND id <= 2.0", "id > 0.5"]


def test_learned_rules_generalize_to_held_out_labels(spark, sample_dir):
    docs_df, labels_df = (
        read_corpus(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_train = F.xxhash64("doc_id") > 0

    rules = learn_quality_rules(docs_df, labels_df.filter(is_train))

    evaluated_df = evaluate_quality(docs_df, rules).join(
        labels_df.filter(~is_train), "doc_id"
    )
    assert rules.rules
    assert evaluated_df.agg(F.expr("avg(int(kept = (quality = 1)))")).first()[0] > 0.97


def test_rules_learned_on_short_documents_keep_long_clean_document(spark):
    repetitive_texts = [
        " ".join(f"{word} {word}" for word in words(i, 15)) for i in range(20)
    ]
    rows = list(enumerate(repetitive_texts + [generate_text(i, 30) for i in range(40)]))

    rules = learn_quality_rules(
        documents(spark, rows),
        make_labels_df(spark, [(i, int(i >= 20)) for i, _ in rows]),
    )

    test_df = documents(
        spark,
        [(1, repetitive_texts[0]), (2, " ".join(words(1, 20_000, vocabulary=3000)))],
    )
    assert [row.doc_id for row in drop_low_quality(test_df, rules).collect()] == [2]


def test_handles_conflicting_and_null_labels_and_respects_max_examples(spark):
    rows = [
        (i, generate_text(i, 30).upper() if i < 20 else generate_text(i, 30))
        for i in range(60)
    ]
    label_rows = (
        [(i, 1) for i in range(60)]
        + [(i, 0) for i in range(20)]
        + [(None, 0), (30, None)]
    )
    docs_df = documents(spark, rows * 2)
    labels_df = make_labels_df(spark, label_rows)

    assert learn_quality_rules(docs_df, labels_df) == UPPERCASE_RULES
    assert learn_quality_rules(docs_df, labels_df, max_examples=2) == DecisionList()


def test_drops_low_quality_rows_and_preserves_columns(spark):
    valid_rows = [
        (1, generate_text(1, 30)),
        (1, generate_text(1, 30)),
        (None, generate_text(2, 30)),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, [*valid_rows, (1, generate_text(3, 30).upper()), (2, None), (3, "")]
        )
    )

    filtered_df = drop_low_quality(docs_df, UPPERCASE_RULES)

    assert filtered_df.columns == docs_df.columns
    assert normalize_rows(filtered_df.collect()) == normalize_rows(
        [(*row, *CONFLICTING_COLUMNS) for row in valid_rows]
    )


def test_empty_tables(spark):
    assert (
        learn_quality_rules(documents(spark, []), make_labels_df(spark, []))
        == DecisionList()
    )
    assert evaluate_quality(documents(spark, []), UPPERCASE_RULES).isEmpty()
