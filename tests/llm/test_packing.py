"""Test sequence packing against the tokenizer library and a sequential bin-packing reference."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.made_up import (
    documents,
    generate_text,
    normalize_rows,
    with_conflicting_columns,
)
from watchfloor.llm.packing import (
    tokenize_and_split,
    assemble_sequences,
    pack_pieces,
    plan_placements,
)
from watchfloor.llm.tokenizing import tokenizer_path

TOKENIZER = "byte_bpe_50k.json"


def pack_sequentially(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    bins = []
    while remaining and 3 * remaining[0] > capacity:
        bins.append([remaining.pop(0)])
        candidates = [
            length
            for length in remaining
            if 3 * length > capacity >= length + bins[-1][0]
        ]
        if candidates:
            remaining.remove(candidates[0])
            bins[-1].append(candidates[0])
    for length in remaining:
        if not any(sum(bin_lengths) + length <= capacity for bin_lengths in bins):
            bins.append([])
        max(
            (
                bin_lengths
                for bin_lengths in bins
                if sum(bin_lengths) + length <= capacity
            ),
            key=sum,
        ).append(length)
    return bins


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_histogram_plan_matches_sequential_packing(lengths):
    sequence_lengths = Counter()
    for run in plan_placements(Counter(lengths), 30):
        for rank in range(run.pieces):
            sequence_id = run.first_sequence + rank // run.per_sequence
            assert (
                sequence_lengths[sequence_id]
                == run.first_offset + rank % run.per_sequence * run.length
            )
            sequence_lengths[sequence_id] += run.length

    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert sorted(sequence_lengths.values()) == sorted(
        map(sum, pack_sequentially(lengths, 30))
    )


def test_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(1)
    histogram = {length: rng.randrange(10**9) + 1 for length in range(1, 2049)}

    runs = plan_placements(histogram, 2048)

    assert len(runs) < 20_000
    assert sum(run.pieces for run in runs) == sum(histogram.values())


def test_packed_sequences_match_document_token_ids(spark, many_partitions):
    rows = [(i, generate_text(i, i)) for i in range(40)]
    rows += [
        (40, None),
        (41, "a  <|endoftext|>\u00a0 b\0 \n\n😀 "),
        (42, generate_text(1, 5000)),
        (None, "x"),
        (7, generate_text(7, 7)),
    ]
    rows += [(43, " a" * 63), (44, " a" * 64)]
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = list(range(len(ids), 0, -64))[::-1]
        expected += [
            (doc_id, piece, max(end - 64, 0), ids[max(end - 64, 0) : end])
            for piece, end in enumerate(ends)
        ]

    pieces_df = tokenize_and_split(
        with_conflicting_columns(documents(spark, rows)),
        tokenizer_path(TOKENIZER),
        capacity=64,
    )
    packed_df = pack_pieces(
        pieces_df.withColumn("row", pieces_df.piece).withColumn(
            "offset", pieces_df.piece
        ),
        capacity=64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }

    packed_rows = packed_df.collect()
    sequence_lengths = defaultdict(int)
    for row in packed_rows:
        sequence_lengths[row.sequence_id] += row.length
    actual = [
        (
            r.doc_id,
            r.row,
            r.start,
            sequences[r.sequence_id][r.offset : r.offset + r.length],
        )
        for r in packed_rows
    ]
    assert normalize_rows(actual) == normalize_rows(expected)
    assert (
        sequence_lengths == {i: len(ids) for i, ids in sequences.items()}
        and max(sequence_lengths.values()) == 64
    )
    assert len(sequences) == len(
        pack_sequentially([row.length for row in packed_rows], 64)
    )


def test_empty_input_returns_no_sequences(spark):
    assert pack_pieces(
        tokenize_and_split(documents(spark, []), tokenizer_path(TOKENIZER))
    ).isEmpty()


def test_oversized_or_null_length_pieces_raise_error(spark):
    pieces_df = spark.createDataFrame(
        [(1, 0, 9), (2, 0, None), (3, 0, 8)], "doc_id long, piece int, length long"
    )

    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces_df, capacity=8)
