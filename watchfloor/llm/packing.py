"""Pack tokenized documents into fixed-capacity training sequences without splitting documents that fit.

A sequence can hold at most two pieces longer than a third of its capacity, so those are paired by greedy matching.
Smaller pieces are then placed using best-fit decreasing. Pieces of equal length are interchangeable, so the packing is
planned on the length histogram, which has at most ``capacity`` entries regardless of corpus size. Each piece's
placement is then derived from its rank.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.llm.arrays import (
    lengths_to_offsets,
    unflatten_bytes,
    slice_batches,
    concat_ranges,
)
from watchfloor.llm.columns import select_id_and_text, unique_column_name
from watchfloor.llm.tables import store
from watchfloor.llm.tokenizing import SLICE_BYTES, broadcast_tokenizer_cache, token_ids
from watchfloor.operators.ordering import with_position

DEFAULT_SEQUENCE_LENGTH = 2048


class PlacementRun(NamedTuple):
    """Equal-length pieces placed ``per_sequence`` at a time, at the same offset in consecutive sequences."""

    length: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _FreeSpace(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first_sequence: int
    sequences: int


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Encode each ``text`` with a tokenizer file, append ``eos_id``, and split documents that exceed ``capacity``.

    Returns ``doc_id, piece, start, length`` and the ``ids`` as little-endian unsigned 32-bit integers. Only the first
    piece of a document can be shorter than the capacity. Null or empty text yields only the EOS token. Each input row
    is split independently, even if its id is duplicated or null. Other input columns are ignored.
    """
    get_encoder = broadcast_tokenizer_cache(docs.sparkSession, tokenizer, token_ids)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            ids, offsets = get_encoder().apply(batch["text"])
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = token_counts[doc_indices] - capacity * (
                piece_counts[doc_indices] - 1 - piece_indices
            )
            lengths = np.minimum(ends, capacity)
            token_bytes = (
                np.insert(ids, offsets[1:], eos_id).astype("<u4").view(np.uint8)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": unflatten_bytes(
                        token_bytes, 4 * lengths_to_offsets(lengths), pa.binary()
                    ),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row, given its ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Among pieces of equal length, smaller ids are
    placed first, and duplicate rows are placed separately. Empty input yields no sequences. Existing ``sequence_id``
    and ``offset`` columns are replaced, and all others are kept. Raises ``ValueError`` if a length is not between 1
    and ``capacity``.
    """
    row_id_col = unique_column_name(pieces, "row")
    pieces = store(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    runs = np.array(
        sorted(plan_placements(histogram, capacity), reverse=True), np.int64
    ).reshape(-1, len(PlacementRun._fields))
    plan = dict(zip(PlacementRun._fields, runs.T, strict=True))
    plan = pieces.sparkSession.createDataFrame(
        pa.table({**plan, "first_position": lengths_to_offsets(plan["pieces"])[:-1]})
    )
    ranked = with_position(
        pieces.select(row_id_col, "length", "doc_id", "piece"),
        [F.desc("length"), "doc_id", "piece", row_id_col],
    )
    placements = (
        ranked.join(F.broadcast(plan), "length")
        .withColumn("rank", F.col("position") - F.col("first_position"))
        .filter("rank >= 0 AND rank < pieces")
        .selectExpr(
            row_id_col,
            "first_sequence + rank DIV per_sequence AS sequence_id",
            "first_offset + rank % per_sequence * length AS offset",
        )
    )
    return pieces.join(placements, row_id_col).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def plan_placements(histogram: Mapping[int, int], capacity: int) -> list[PlacementRun]:
    """Compute a bin-packing plan from a histogram of piece lengths.

    Each length adds at most three groups of identically packed sequences, and a sequence holds fewer than
    ``sqrt(2 * capacity)`` distinct lengths. This bounds the number of runs regardless of the piece counts, so the plan
    can be broadcast.
    """
    large_counts = {
        length: count for length, count in histogram.items() if 3 * length > capacity
    }
    runs, gaps, next_sequence = [], [], 0
    for length, paired_length, count in _pair_lengths(large_counts, capacity):
        runs.append(PlacementRun(length, count, next_sequence, 1, 0))
        if paired_length:
            runs.append(PlacementRun(paired_length, count, next_sequence, 1, length))
        insort(
            gaps, _FreeSpace(capacity - length - paired_length, next_sequence, count)
        )
        next_sequence += count

    # Empty sequences form the largest gap. Reserve one per piece so they never run out.
    gaps.append(_FreeSpace(capacity, next_sequence, sum(histogram.values())))
    for length in sorted(histogram.keys() - large_counts.keys(), reverse=True):
        remaining = histogram[length]
        while remaining:
            free_space, first_sequence, num_sequences = gaps.pop(
                bisect_left(gaps, (length,))
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(remaining // per_sequence, num_sequences)
            runs.append(
                PlacementRun(
                    length,
                    num_filled * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            insort(
                gaps,
                _FreeSpace(
                    free_space - per_sequence * length, first_sequence, num_filled
                ),
            )
            if num_filled < num_sequences:
                insort(
                    gaps,
                    _FreeSpace(
                        free_space,
                        first_sequence + num_filled,
                        num_sequences - num_filled,
                    ),
                )
            remaining -= num_filled * per_sequence
    return runs


def _pair_lengths(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, int, int]]:
    """Greedily pair the longest piece with the longest that still fits. Yields ``(length, paired_length or 0, count)``."""
    remaining = dict(histogram)
    lengths = sorted(histogram)
    while lengths:
        length = lengths.pop()
        if 2 * length <= capacity and remaining[length] > 1:
            yield length, length, remaining[length] // 2
            remaining[length] %= 2
        while remaining[length] and (
            num_fitting := bisect_right(lengths, capacity - length)
        ):
            paired_length = lengths[num_fitting - 1]
            count = min(remaining[length], remaining[paired_length])
            yield length, paired_length, count
            remaining[length] -= count
            remaining[paired_length] -= count
            if not remaining[paired_length]:
                lengths.remove(paired_length)
        if remaining[length]:
            yield length, 0, remaining[length]
