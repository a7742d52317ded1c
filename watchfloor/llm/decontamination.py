"""Detect benchmark contamination in training documents by winnowing.

Both sides keep the smallest k-gram hash of every window of words (Schleimer, Wilkerson and Aiken, "Winnowing: Local
Algorithms for Document Fingerprinting", 2003). A shared window has the same fingerprint on both sides, so joining on
fingerprints has no false negatives. Each hit is then expanded to its surrounding windows, which are compared as text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.logic import record
from watchfloor.llm.arrays import unflatten_lists, slice_batches
from watchfloor.llm.bloom import split_join_by_bloom_filter
from watchfloor.llm.columns import select_id_and_text, text_of, unique_column_name
from watchfloor.llm.tables import store, materialize_with_metric
from watchfloor.llm.words import Words, sliding_minimum

WINDOW_WORDS = 10
GRAM_WORDS = 5

_BITMAP_CELLS_PER_WINDOW = 4
_MAX_BITMAP_CELLS = 1 << 22


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    ngram_size: int = GRAM_WORDS,
) -> DataFrame:
    """Find overlaps between each document's ``text`` and the ``text`` of every benchmark item.

    Items are split into sliding windows of ``window_size`` words; a shorter item is a single window. A document word
    counts as a hit if it falls within any occurrence of a window. Returns ``doc_id, text_hash, n_words, n_hit``, the
    matching ``spans`` as word offsets with exclusive ends, and the sorted ``item_ids`` of the matching items.

    Returns one row per input row, even for duplicate or null ids. Null and empty texts have no words, on either side.
    Duplicate items count once, and items with a null id produce hits but are omitted from ``item_ids``. An empty
    benchmark produces no hits. Texts are not truncated, and other input columns are ignored.
    """
    windows = _build_benchmark_windows(benchmark, window_size, ngram_size)
    windows, (n_windows, lengths) = materialize_with_metric(
        windows, F.struct(F.count("*"), F.collect_set("length"))
    )
    texts = select_id_and_text(docs).withColumn("text_hash", _text_hash())
    scanned = _fingerprint_documents(
        texts,
        _build_bitmap_filter(windows, n_windows),
        lengths or [window_size],
        ngram_size,
    )
    scanned = store(scanned.withColumn("row", F.monotonically_increasing_id()))

    lookup = store(
        windows.groupBy("fingerprint", "length", "passage").agg(
            F.collect_set("item_id").alias("item_ids")
        )
    )
    hits = scanned.select("row", F.inline("hits")).join(
        lookup, ["fingerprint", "length"], "left_semi"
    )
    candidates = hits.selectExpr(
        "*", "explode(sequence(0, size(context) - length)) AS shift"
    ).selectExpr(
        "row",
        "context_start + shift AS start",
        "array_join(slice(context, shift + 1, length), ' ') AS passage",
    )
    matches = candidates.join(lookup, "passage").groupBy("row")
    matches = matches.agg(
        _union_arrays(F.expr("sequence(start, start + length - 1)")).alias("places"),
        _union_arrays(F.col("item_ids")).alias("items"),
    )
    hit_positions = F.coalesce("places", F.array())
    return scanned.join(matches, "row", "left").select(
        "doc_id",
        "text_hash",
        "n_words",
        F.size(hit_positions).cast("long").alias("n_hit"),
        F.coalesce(_positions_to_spans(F.col("places")), F.array()).alias("spans"),
        F.coalesce("items", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    ngram_size: int = GRAM_WORDS,
) -> DataFrame:
    """Drop rows for which ``find_overlaps`` reports a hit. Preserves all columns and does not deduplicate rows."""
    join_key = unique_column_name(docs, "text_hash")
    hit_col = unique_column_name(docs, "hit")
    overlaps = find_overlaps(docs, benchmark, window_size, ngram_size).filter(
        "n_hit > 0"
    )
    contaminated = overlaps.select(
        F.col("text_hash").alias(join_key), F.lit(True).alias(hit_col)
    ).distinct()
    clean, joined = split_join_by_bloom_filter(
        docs.withColumn(join_key, _text_hash()), contaminated, join_key
    )
    return clean.unionByName(joined.filter(F.col(hit_col).isNull()).drop(hit_col)).drop(
        join_key
    )


def _text_hash() -> Column:
    return F.struct(
        F.xxhash64(text_of()).alias("high"),
        F.xxhash64(F.lit(1), text_of()).alias("low"),
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_size: int, ngram_size: int
) -> DataFrame:
    """Return one row per window of each item, with its ``length``, ``fingerprint`` and ``passage`` text."""
    items = benchmark.select("item_id", text_of().alias("text"))

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words = Words.of(batch["text"])
            window_lengths = np.repeat(
                np.minimum(words.counts, window_size), words.counts
            ).astype(np.int32)
            for length in np.unique(window_lengths).tolist():
                k = min(ngram_size, length)
                starts = np.flatnonzero(
                    words.begins_window(length) & (window_lengths == length)
                )
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(words.text_of(starts)),
                        "length": window_lengths[starts],
                        "fingerprint": sliding_minimum(words.grams(k), length - k + 1)[
                            starts
                        ].view(np.int64),
                        "passage": words.spell(starts, window_lengths[starts]),
                    }
                )

    schema = f"item_id {items.dtypes[0][1]}, length int, fingerprint long, passage array<string>"
    return items.mapInArrow(extract_windows, schema).withColumn(
        "passage", F.array_join("passage", " ")
    )


def _build_bitmap_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a bitmap of 64-bit cells, capped at 32 MiB, with one bit set per benchmark fingerprint."""
    n_cells = min(_BITMAP_CELLS_PER_WINDOW * n_windows + 1, _MAX_BITMAP_CELLS)
    cell_bits = windows.groupBy(
        F.expr(f"pmod(shiftright(fingerprint, 6), {n_cells}) AS cell")
    )
    cell_bits = cell_bits.agg(
        F.expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits")
    ).toArrow()
    bitmap = np.zeros(n_cells, np.int64)
    bitmap[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
    return bitmap


def _fingerprint_documents(
    texts: DataFrame, bitmap: np.ndarray, lengths: list[int], ngram_size: int
) -> DataFrame:
    """Winnow each text once per window length, keeping fingerprints that pass the bitmap filter and their context.

    The filter is only an optimization, to avoid shuffling fingerprints that cannot match in the join. The context holds
    every word that shares a window with the fingerprint, so the full text is not needed again.
    """
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(bitmap)

    def find_candidate_hits(words: Words, length: int) -> pa.Table:
        k = min(ngram_size, length)
        cells = broadcast_bitmap.value
        positions, hashes = words.winnow(k, length)
        hashes = hashes.view(np.int64)
        hit_indices = np.flatnonzero(
            (cells[(hashes >> 6) % len(cells)] >> (hashes & 63)) & 1
        )
        positions, row_indices = positions[hit_indices], words.text_of(
            positions[hit_indices]
        )
        starts = np.maximum(positions + k - length, words.bounds[row_indices])
        return pa.table(
            {
                "owner": row_indices,
                "length": np.full(len(positions), length, np.int32),
                "fingerprint": hashes[hit_indices],
                "context_start": (starts - words.bounds[row_indices]).astype(np.int32),
                "context": words.spell(
                    starts,
                    np.minimum(positions + length, words.bounds[row_indices + 1])
                    - starts,
                ),
            }
        )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words = Words.of(batch["text"])
            hits = pa.concat_tables(
                find_candidate_hits(words, length) for length in lengths
            ).sort_by("owner")
            offsets = np.searchsorted(
                hits["owner"].to_numpy(), np.arange(len(batch) + 1)
            )
            fields = [column.combine_chunks() for column in hits.columns[1:]]
            hit_lists = unflatten_lists(
                pa.StructArray.from_arrays(fields, hits.column_names[1:]), offsets
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_words": words.counts,
                    "hits": hit_lists,
                }
            )

    return texts.mapInArrow(
        fingerprint_batches,
        "doc_id long, text_hash struct<high: long, low: long>, n_words long, "
        "hits array<struct<length: int, fingerprint: long, context_start: int, context: array<string>>>",
    )


def _union_arrays(arrays: Column) -> Column:
    """Aggregate a group's arrays into one sorted array of distinct elements."""
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _positions_to_spans(positions: Column) -> Column:
    """Collapse consecutive positions in a sorted array into ``start, end`` spans with exclusive ends."""
    first_positions = F.filter(
        positions, lambda pos, index: ~F.get(positions, index - 1).eqNullSafe(pos - 1)
    )
    last_positions = F.filter(
        positions, lambda pos, index: ~F.get(positions, index + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        first_positions,
        last_positions,
        lambda first, last: record(start=first, end=last + 1),
    )
