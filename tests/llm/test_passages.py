"""Test chaining against quadratic dynamic programming, and passage detection against all 50-word windows."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    documents,
    replace_words,
    generate_text,
    normalize_rows,
    with_conflicting_columns,
    words,
)
from watchfloor.llm import open_seeds
from watchfloor.llm.chaining import (
    Anchor,
    align_chain,
    find_best_chains,
    find_best_window,
    score_chains,
)
from watchfloor.llm.likely_sources import (
    NO_LINK,
    SeedOccurrences,
    WindowAlignmentFilter,
)
from watchfloor.llm.passages import find_passages, remove_passages
from watchfloor.llm.words import Words

POSITIONS = st.integers(0, 80)
ANCHORS = st.lists(
    st.builds(Anchor, POSITIONS, POSITIONS, st.integers(3, 12)), max_size=25
).map(sorted)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_word != right_word),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row[-1]


def collect_passages(spark, rows):
    return sorted(
        tuple(row)[:7]
        for row in find_passages(
            with_conflicting_columns(documents(spark, rows))
        ).collect()
    )


@settings(deadline=None, database=None, max_examples=200)
@given(ANCHORS)
def test_fenwick_tree_finds_best_predecessors(anchors):
    expected = []
    for current in anchors:
        gaps = [
            (
                current.start - a.start - a.length + 2,
                current.source_start - a.source_start - a.length + 2,
            )
            for a in anchors
        ]
        candidate_scores = [
            score - 0.25 * sum(gap)
            for score, gap in zip(expected, gaps, strict=False)
            if min(gap) >= 0
        ]
        expected.append(current.length + max([0, *candidate_scores]))

    assert [score for score, _ in score_chains(anchors, 0.25, 2)] == pytest.approx(
        expected
    )
    assert (
        sorted(
            anchor
            for chain in find_best_chains(anchors, 0.25, 2, 10)
            for anchor in chain
        )
        == anchors
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from("abc"), max_size=10),
    st.lists(st.sampled_from("abc"), max_size=10),
)
def test_gap_cost_equals_edit_distance(gap, source_gap):
    prefix, suffix = words(1, 60), words(2, 60)
    chain = [Anchor(20, 20, 10), Anchor(70 + len(gap), 70 + len(source_gap), 10)]

    aligned = align_chain(
        chain, prefix + gap + suffix, prefix + source_gap + suffix, edit_cost=5
    )

    assert aligned == [
        (0, 120 + len(gap), 0, 120 + len(source_gap), edit_distance(gap, source_gap))
    ]


def test_finds_exact_and_edited_passages_with_offsets(spark):
    passage = generate_text(1, 120)
    other_passage = generate_text(2, 60)
    edited = replace_words(passage, 30, 90).replace(f" {passage.split()[60]} ", " ")
    rows = [
        (1, f"{generate_text(3, 10)} {passage} {other_passage}"),
        (2, f"{generate_text(4, 30_000)} {passage.upper().replace(' ', ', ')}"),
        (3, f"{generate_text(5, 5)} {edited} {generate_text(6, 40)}"),
        (4, f"{other_passage} {passage}"),
        (5, f"{generate_text(1, 49)} {generate_text(7, 20)}"),
        (6, f"{generate_text(1, 50)} {generate_text(8, 20)}"),
        (7, f"{other_passage} {passage}"),
        (7, f"{other_passage} {passage}"),
        *[
            (8, None),
            (9, ""),
            (10, "short"),
            (11, "short"),
            (None, passage),
            (12, f"{generate_text(9, 60)} {generate_text(9, 60)}"),
        ],
    ]

    assert collect_passages(spark, rows) == [
        (2, 30_000, 30_120, 1, 10, 130, 0),
        (3, 5, 124, 1, 10, 130, 3),
        (4, 0, 60, 1, 130, 190, 0),
        (4, 60, 180, 1, 10, 130, 0),
        (6, 0, 50, 1, 10, 60, 0),
        (7, 0, 180, 4, 0, 180, 0),
        (12, 60, 120, 12, 0, 60, 0),
    ]


def test_covers_all_duplicate_windows_without_false_positives(spark, many_partitions):
    rng, word_pool = random.Random(1), words(1, 400)
    texts = [word_pool[start : start + 30] for start in range(0, 400, 15)]
    for i in range(40):
        starts = (rng.randrange(340) for _ in range(3))
        parts = (
            word_pool[pos : pos + rng.randrange(20, 70)] + words(pos + 400 * i, pos % 4)
            for pos in starts
        )
        texts.append([word for part in parts for word in part])
    texts += [
        ["same"] * 70,
        ["same"] * 3000,
        ["tick", "tock"] * 40,
        ["tock", "tick"] * 45,
    ]

    passages = collect_passages(
        spark, [(i, " ".join(doc_words)) for i, doc_words in enumerate(texts)]
    )

    covered, first_occurrence = defaultdict(set), {}
    for doc_id, start, end, source_id, source_start, source_end, edits in passages:
        covered[doc_id] |= set(range(start, end))
        assert (source_id, source_end) <= (doc_id, start) and end - start >= 50
        assert (
            edit_distance(
                texts[doc_id][start:end], texts[source_id][source_start:source_end]
            )
            <= edits
        )
        assert 5 * edits <= max(end - start, source_end - source_start)
    for doc_id, doc_words in enumerate(texts):
        for start in range(len(doc_words) - 49):
            if first_occurrence.setdefault(
                tuple(doc_words[start : start + 50]), (doc_id, start + 50)
            ) <= (doc_id, start):
                assert covered[doc_id] >= set(range(start, start + 50))
    assert 20 < len(passages) < 200


@pytest.mark.parametrize("cell_rows", [open_seeds.CELL_ROWS, 8])
def test_finds_edited_passage_despite_earlier_fragments(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(open_seeds, "CELL_ROWS", cell_rows)
    passage = words(1, 200)
    edited = replace_words(" ".join(passage), *range(20, 200, 40))
    fragments = [passage[start : start + 30] for start in range(0, 200, 15)] * 14
    rows = [
        (2 * i + 1, " ".join(fragment + words(i + 2, 30)))
        for i, fragment in enumerate(fragments)
    ]

    passages = collect_passages(
        spark, [*rows, (200, " ".join(passage)), (1000, edited)]
    )

    assert passages == [
        (1000, 0, 200, 200, 0, 200, edit_distance(edited.split(), passage))
    ]


def test_near_matches_do_not_mask_true_source(spark):
    passage = words(1, 80)
    fragments = [passage[start : start + 45] for start in (0, 18, 35)] * 70
    rows = [
        (i, " ".join([*fragment, f"end{i}"])) for i, fragment in enumerate(fragments)
    ]

    passages = collect_passages(
        spark,
        [
            *rows,
            (1000, generate_text(1, 80)),
            (1001, replace_words(generate_text(1, 80), 40)),
        ],
    )

    assert passages == [(1001, 0, 80, 1000, 0, 80, 1)]


@pytest.fixture
def fetched(monkeypatch):
    """Record how many occurrences have their context extracted in each pass over the unresolved seeds."""
    counts = []
    original_in_cells = open_seeds._in_cells
    monkeypatch.setattr(
        open_seeds,
        "_in_cells",
        lambda df, width: counts.append(df.count()) or original_in_cells(df, width),
    )
    return counts


def test_skips_candidates_after_last_unresolved_occurrence(spark, monkeypatch, fetched):
    monkeypatch.setattr(open_seeds, "CELL_ROWS", 1000)
    rows = [(i, f"start{i} " + "tick tock " * 100) for i in range(60)]

    passages = collect_passages(spark, rows)

    covered = {
        (doc_id, pos)
        for doc_id, start, end, *_ in passages
        for pos in range(start, end)
    }
    assert covered == {
        (doc_id, pos) for doc_id in range(60) for pos in range(1 if doc_id else 51, 201)
    }
    assert len(fetched) > 1 and max(fetched) <= 200


def test_skips_candidates_that_only_extend_a_match(spark, fetched):
    rows = [(i, f"{generate_text(1, 80)} end{i}") for i in range(100)]
    rows += [
        (100 + pos, replace_words(generate_text(1, 80), pos)) for pos in range(10, 20)
    ]
    rows += [(200, f"{generate_text(1, 35)} {generate_text(2, 30)}")]

    passages = collect_passages(spark, rows)

    assert passages == [
        (doc_id, 0, 80, 0, 0, 80, int(doc_id > 100)) for doc_id, _ in rows[1:-1]
    ]
    assert sum(fetched) < 2 * len(rows)


@pytest.mark.parametrize("doc_id", [50, 51])
def test_already_matched_span_with_frequent_seeds_can_be_a_source(spark, doc_id):
    combined = words(1, 60) + words(2, 60)
    texts = {i: [*words(2, 60), f"between{i}", *words(1, 60)] for i in range(100)}
    texts |= {50: combined + words(3, 60), 51: words(4, 180)}
    texts[doc_id].append(replace_words(" ".join(combined[30:90]), 30))

    passages = collect_passages(
        spark, [(i, " ".join(doc_words)) for i, doc_words in texts.items()]
    )

    assert [row for row in passages if row[2] > 180] == [
        (doc_id, 180, 240, 50, 30, 90, 1)
    ]


def test_finds_short_passages_with_many_edits(spark):
    edit_cases = [
        (60, range(9, 59, 10)),
        (60, range(7, 60, 8)),
        (100, range(7, 100, 8)),
        (55, range(6, 55, 7)),
        (60, range(6, 60, 6)),
        (60, range(25, 35)),
        (50, [2, 47]),
    ]
    rows, expected = [], []
    for i, (length, positions) in enumerate(edit_cases * 10):
        passage = generate_text(i, length)
        rows += [
            (i, passage),
            (
                100 + i,
                f"{generate_text(100 + i, 9)} {replace_words(passage, *positions)} and so on",
            ),
        ]
        # Four trailing matches only just offset the preceding edit's cost, so a long enough passage excludes them.
        end = positions[-1] if length - positions[-1] == 5 else length
        expected.append(
            (100 + i, 9, 9 + end, i, 0, end, sum(pos < end for pos in positions))
        )

    assert collect_passages(spark, rows) == expected


def test_finds_passage_ending_after_many_consecutive_edits(spark):
    rows = [
        (1, generate_text(1, 50)),
        (2, replace_words(generate_text(1, 50), *range(39, 48))),
    ]
    rows += [(3, "la " * 41 + "di " * 8 + "da"), (4, "la " * 41 + "do " * 8 + "da")]

    assert collect_passages(spark, rows) == [
        (2, 0, 50, 1, 0, 50, 9),
        (4, 0, 50, 3, 0, 50, 8),
    ]


def get_candidate_pairs(texts, start, repeats):
    """Return the (later, earlier) text index pairs that pass the filter, given a shared seed at ``start``."""
    alignment_filter = WindowAlignmentFilter(50, 0.8, 6)
    tokenized = Words.of(pa.array(map(" ".join, texts)))
    indices = np.arange(len(texts))
    contexts = alignment_filter.contexts(
        tokenized, tokenized.bounds[:-1] + start, repeats
    )
    occurrences = SeedOccurrences(
        0 * indices,
        indices,
        np.full_like(indices, start),
        repeats,
        np.full_like(indices, NO_LINK),
        contexts,
    )
    return set(
        zip(
            *alignment_filter.first_passing(occurrences, indices, indices, len(texts)),
            strict=True,
        )
    )


@pytest.mark.parametrize(
    ("frequent", "repeats"), [(words(0, 14), 1), (["la"] * 42, 37)]
)
def test_frequent_seed_needs_few_word_level_comparisons(monkeypatch, frequent, repeats):
    texts = [[f"before{i}"] * 60 + frequent + [f"after{i}"] * 60 for i in range(2000)]
    texts.append(
        replace_words(
            " ".join(texts[1500]), *range(60 + len(frequent), 170, 6)
        ).split()[:-1]
    )
    comparison_counts = []
    original_method = WindowAlignmentFilter.passing_places
    monkeypatch.setattr(
        WindowAlignmentFilter,
        "passing_places",
        lambda *args: comparison_counts.append(len(args[2])) or original_method(*args),
    )

    assert (2000, 1500) in get_candidate_pairs(texts, 60, np.full(len(texts), repeats))
    assert sum(comparison_counts) < 2 * len(texts)


def test_alignment_filter_has_no_false_negatives():
    rng = random.Random(1)

    def generate_word_runs(count):
        return [
            word
            for word in rng.choices("abcd", k=count)
            for _ in range(rng.randrange(1, 25))
        ][:count]

    repeats = np.array([rng.choice([1, 1, 3, 12]) for _ in range(24)])
    texts = [
        generate_word_runs(40) + ["la"] * (count + 5) + generate_word_runs(40)
        for count in repeats
    ]

    matching_pairs = {
        (later, earlier)
        for later in range(len(texts))
        for earlier in range(later)
        for shift in range(1 - repeats[earlier], repeats[later])
        if find_best_window(
            Anchor(40 + max(shift, 0), 40 - min(shift, 0), 6),
            texts[later],
            texts[earlier],
            5,
            50,
            6,
        )
    }
    assert len(matching_pairs) > 5 and matching_pairs <= get_candidate_pairs(
        texts, 40, repeats
    )


def test_deduplicates_passages_within_a_document(spark):
    exact_passage = generate_text(1, 60)
    fuzzy_passage = generate_text(2, 70)
    periodic_passage = generate_text(3, 60)
    rows = [
        (1, f"{exact_passage} between {exact_passage} end"),
        (
            2,
            f"{fuzzy_passage} between {replace_words(fuzzy_passage, *range(7, 64, 8))} end",
        ),
        (
            3,
            f"{periodic_passage} {periodic_passage} {periodic_passage} {generate_text(3, 25)} end",
        ),
        (4, "same " * 99),
        (5, "other " * 500),
    ]
    docs_df = documents(spark, rows)

    actual = sorted(remove_passages(docs_df, find_passages(docs_df)).collect())

    deduplicated_rows = [
        (1, f"{exact_passage} between end"),
        (2, f"{fuzzy_passage} between end"),
        (3, f"{periodic_passage} end"),
    ]
    assert actual == [*deduplicated_rows, rows[3], (5, "other " * 50)]


def test_removal_keeps_first_occurrence(spark):
    passage = generate_text(1, 60)
    rows = [
        (1, f"First: {passage}."),
        (2, f"Déjà vu, {passage}. The end."),
        (3, passage),
        (4, None),
        (None, passage),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))

    deduplicated_df = remove_passages(docs_df, find_passages(docs_df))

    expected = [rows[0], (2, "Déjà vu, The end."), (3, ""), *rows[3:]]
    assert normalize_rows(deduplicated_df.collect()) == normalize_rows(
        [(*row, *CONFLICTING_COLUMNS) for row in expected]
    )


def test_removal_updates_n_chars_only_for_modified_texts(spark):
    docs_df = documents(spark, [(1, "één two three"), (2, "whole")]).withColumn(
        "n_chars", F.lit(99)
    )
    passages_df = spark.createDataFrame(
        [(1, 1, 2)], "doc_id long, start long, end long"
    )

    assert sorted(remove_passages(docs_df, passages_df).collect()) == [
        (1, "één three", 9),
        (2, "whole", 99),
    ]


def test_empty_input_returns_no_passages(spark):
    assert collect_passages(spark, []) == []
