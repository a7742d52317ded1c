"""Test winnowing-based decontamination against a brute-force sliding window search."""

import re
from itertools import permutations

import numpy as np
import pyarrow as pa

from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    normalize_rows,
    with_conflicting_columns,
    words,
)
from watchfloor.llm.decontamination import drop_contaminated, find_overlaps
from watchfloor.llm.words import Words


def split(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_overlaps(text, items):
    doc_words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        width = min(len(split(item)), 10)
        windows = {
            tuple(split(item)[start : start + width])
            for start in range(len(split(item)) - width + 1)
        } - {()}
        for start in range(len(doc_words) - width + 1):
            if tuple(doc_words[start : start + width]) in windows:
                hit_positions |= set(range(start, start + width))
                matched_ids.add(item_id)
    return len(doc_words), sorted(hit_positions), sorted(matched_ids - {None})


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def test_fingerprints_are_sparse_and_cover_every_window():
    positions, _ = Words.of(pa.array([generate_text(1, 5000)])).winnow(5, 10)

    assert (
        positions[0] <= 5
        and positions[-1] >= 4990
        and max(positions[1:] - positions[:-1]) <= 6
    )
    assert len(positions) < 5000 / 3


def test_hashes_match_only_for_equal_words_of_any_length():
    long_word = "語" * 1_000_000
    permuted_words = [
        "".join(blocks) for blocks in permutations(["a" * 8, "b" * 8, "c" * 8])
    ]
    distinct = [
        *("a" * size for size in range(1, 40)),
        *permuted_words,
        long_word,
        f"{long_word}x",
        f"x{long_word}",
    ]

    hashes, reversed_hashes = np.split(
        Words.of(pa.array([" ".join(distinct), ", ".join(distinct[::-1])])).hashes, 2
    )

    assert hashes.tolist() == reversed_hashes[::-1].tolist()
    assert len(set(hashes)) == len(distinct)


def test_overlaps_match_brute_force(spark):
    long_item = generate_text(1, 40)
    items = [(i, " ".join(words(100 + i, 8 + i, vocabulary=2))) for i in range(8)]
    items += [
        (10, long_item),
        (10, long_item),
        (11, long_item),
        (12, "Éa, TWO"),
        (None, "nameless item"),
    ]
    items += [(13, None), (14, " - "), (15, "same " * 12)]
    rows = [(i, " ".join(words(i, 20 * i, vocabulary=2))) for i in range(20)]
    rows += [
        (20, None),
        (21, "..."),
        (22, "Éa two"),
        (23, "éa two"),
        (24, "a nameless_item"),
        (25, "same " * 500),
    ]
    rows += [
        (26, " ".join(long_item.split()[3:12])),
        (27, "!\n".join(long_item.upper().split()[3:13])),
    ]
    rows += [
        (28, f"{generate_text(2, 30_000)} {long_item}"),
        (None, long_item),
        (22, "Éa two"),
        (22, "other"),
    ]

    overlaps = find_overlaps(
        with_conflicting_columns(documents(spark, rows)), benchmark(spark, items)
    ).collect()

    hits = [[pos for span in row.spans for pos in range(*span)] for row in overlaps]
    actual = [
        (row.doc_id, row.n_words, positions, row.item_ids)
        for row, positions in zip(overlaps, hits, strict=True)
    ]
    assert normalize_rows(actual) == normalize_rows(
        [(doc_id, *brute_force_overlaps(text, items)) for doc_id, text in rows]
    )
    assert [row.n_hit for row in overlaps] == list(map(len, hits))


def test_only_contaminated_rows_are_dropped(spark):
    item = generate_text(1, 12)
    clean = [
        (1, generate_text(2, 30)),
        (1, generate_text(2, 30)),
        (2, None),
        (3, ""),
        (None, "fine"),
        (4, "fine"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*clean, (4, f"a {item}"), (None, item), (5, item), (5, item)])
    )

    decontaminated_df = drop_contaminated(docs, benchmark(spark, [(1, item)]))

    assert decontaminated_df.columns == docs.columns
    assert normalize_rows(decontaminated_df.collect()) == normalize_rows(
        [(*row, *CONFLICTING_COLUMNS) for row in clean]
    )


def test_empty_tables(spark):
    assert find_overlaps(documents(spark, []), benchmark(spark, [(1, "a b")])).isEmpty()
    assert (
        find_overlaps(documents(spark, [(1, "a b")]), benchmark(spark, []))
        .first()
        .n_hit
        == 0
    )
