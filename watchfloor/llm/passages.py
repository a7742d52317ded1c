"""Detect exact and near-duplicate passages using seed-chain-align.

A seed is a hashed word n-gram. The first pass joins each occurrence to the seed's first occurrence, so a passage shared
by a million documents produces a million matches rather than one per document pair. Short winnowed seeds tolerate
edits, and every n-gram of the minimum passage length is also a seed, so no exact duplicate can be missed.

This resolves most duplicates cheaply, but a short seed may first occur in a third document that contains little else of
the passage, and winnowing may drop all seeds of an edited passage. The second pass therefore checks every uncovered
shared short seed, winnowed or not, against a growing number of documents that contain it, until the seed is covered or
its candidates are exhausted. In this pass, a single seed hit is enough to attempt an extension.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.llm.arrays import unflatten_lists, flatten_lists, slice_batches
from watchfloor.llm.bloom import BlockedBloomFilter, split_join_by_bloom_filter
from watchfloor.llm.chaining import (
    Alignment,
    Anchor,
    align_chain,
    find_best_chains,
    find_best_window,
    build_chain_from_seed,
    clip_chain,
    find_long_alignments,
    expand_chain,
)
from watchfloor.llm.columns import text_of, unique_column_name
from watchfloor.llm.copies import get_distinct_texts, find_exact_duplicates
from watchfloor.llm.likely_sources import WindowAlignmentFilter
from watchfloor.llm.open_seeds import (
    count_seed_occurrences,
    find_candidate_sources,
    find_open_seeds,
)
from watchfloor.llm.shared_seeds import (
    WORD_BYTES,
    index_texts,
    group_positions_by_text,
    get_words_and_positions,
)
from watchfloor.llm.tables import store, materialize_with_count
from watchfloor.llm.words import Words, sliding_minimum

_SEEDS_SCHEMA = "doc_id long, length int, seeds array<long>, places array<int>"
_PASSAGE_COLUMNS = (
    "doc_id",
    "start",
    "end",
    "source_doc_id",
    "source_start",
    "source_end",
    "edits",
)
_GROWTH_FACTOR = 64


@dataclass(frozen=True)
class PassageSearchConfig:
    """Match thresholds and search parameters for duplicate passages. All lengths are in words."""

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 6
    seed_window: int = 15
    gap_cost: float = 0.1
    max_gap: int = 50

    def __post_init__(self) -> None:
        if not (
            0 < self.seed_words <= self.seed_window <= self.min_words
            and 0 < self.min_identity < 1
        ):
            raise ValueError(
                "Needs 0 < seed_words <= seed_window <= min_words and 0 < min_identity < 1"
            )

    @property
    def min_chain(self) -> int:
        """Minimum span for aligning a first-occurrence chain. The seeds of an exact duplicate always reach it."""
        return min(
            self.min_words // 2,
            self.min_words - 2 * (self.seed_window - self.seed_words),
        )

    @property
    def edit_cost(self) -> float:
        """Penalty per edit, in words, chosen so that an alignment at ``min_identity`` scores zero."""
        return round(1 / (1 - self.min_identity), 9)

    @property
    def window_test(self) -> WindowAlignmentFilter:
        """Filter that a candidate source must pass before it is aligned."""
        return WindowAlignmentFilter(self.min_words, self.min_identity, self.seed_words)


DEFAULT_PASSAGE_SEARCH = PassageSearchConfig()


def find_passages(
    docs: DataFrame, search: PassageSearchConfig = DEFAULT_PASSAGE_SEARCH
) -> DataFrame:
    """Return one row per passage duplicated from a document with a smaller id or from earlier in the same document.

    The output has ``doc_id, start, end, source_doc_id, source_start, source_end`` (word offsets, end-exclusive), the
    number of word-level ``edits``, and ``identity``, defined as 1 - edits / length of the longer span. Case and
    punctuation are ignored. Every word in an exact duplicate of ``min_words`` words is covered by a passage. A near
    duplicate is aligned if it has an intact seed in a window of ``min_words`` words that meets ``min_identity`` and
    starts and ends with matching words. Passages may overlap each other, but never their own source.

    Texts are not truncated, and null or empty texts have no passages. An exact duplicate document yields one passage
    whose source is the smallest id with that text. Rows with the same id are deduplicated to the text with the smallest
    digest. Rows with a null id cannot be referenced and are dropped. Other input columns are ignored.
    """
    duplicates, _, total_bytes = find_exact_duplicates(docs)
    indexed = store(
        index_texts(
            get_distinct_texts(docs, duplicates), total_bytes, search.seed_words
        )
    )
    matches = _match_first_occurrences(_extract_seeds(indexed, search))
    matches = matches.filter(
        f"doc_id <> source_doc_id OR start - source_start >= {search.min_words}"
    )
    aligned = _add_remaining_passages(
        store(_align_chains(store(_build_chains(matches, search)), indexed, search)),
        indexed,
        search,
    )

    word_counts = indexed.filter(F.col("n_words") >= search.min_words).selectExpr(
        "doc_id AS class_id", "n_words"
    )
    full_matches = duplicates.filter("doc_id <> class_id").join(word_counts, "class_id")
    full_matches = full_matches.selectExpr(
        "doc_id", "0", "n_words", "class_id", "0", "n_words", "0"
    ).toDF(*_PASSAGE_COLUMNS)
    identity = F.expr("1 - edits / greatest(end - start, source_end - source_start)")
    return aligned.unionByName(full_matches).withColumn("identity", identity)


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove each passage from the ``text`` of its ``doc_id``, preserving all rows and columns.

    A removed span runs from the passage's first word up to the next retained word. First occurrences have no source
    and are retained. Null texts stay null. If ``n_chars`` is present, it is recomputed for the modified texts.
    """

    @F.arrow_udf("string")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        cleaned_texts = []
        for text, text_spans in zip(texts, spans.to_pylist(), strict=True):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            word_starts = np.append(Words.of(pa.array([text])).edges[::2], len(data))
            keep_mask = np.ones(len(data), bool)
            for span in text_spans or ():
                keep_mask[slice(*word_starts.take(span, mode="clip"))] = False
            cleaned_texts.append(data[keep_mask].tobytes().decode(errors="replace"))
        return pa.array(cleaned_texts, pa.string())

    spans_col = unique_column_name(docs, "spans")
    spans_by_doc = passages.groupBy("doc_id").agg(
        F.collect_list(F.array("start", "end")).alias(spans_col)
    )
    unmatched, candidates = split_join_by_bloom_filter(docs, spans_by_doc, "doc_id")
    cleaned = candidates.withColumn(
        "text", F.when(F.col("text").isNotNull(), remove_spans(text_of(), spans_col))
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col(spans_col).isNotNull(), F.length("text")).otherwise(
            F.col("n_chars")
        )
        cleaned = cleaned.withColumn("n_chars", n_chars)
    return unmatched.unionByName(cleaned.drop(spans_col))


def _extract_seeds(indexed: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Extract each text's shared winnowed seeds, plus its ``min_words``-grams whose short seeds are all shared."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "words"):
            words, positions = get_words_and_positions(batch)
            is_shared = np.zeros(len(words.hashes), bool)
            is_shared[positions] = True
            short_starts, hashes = words.winnow(search.seed_words, search.seed_window)
            yield _build_seed_batch(
                batch,
                words,
                search.seed_words,
                short_starts[is_shared[short_starts]],
                hashes[is_shared[short_starts]],
            )
            all_shared = sliding_minimum(
                is_shared, search.min_words - search.seed_words + 1
            )
            long_starts = np.flatnonzero(
                all_shared & words.begins_window(search.min_words)
            )
            covered_positions = np.flatnonzero(
                ~sliding_minimum(~is_shared[::-1], search.seed_words)[::-1]
            )
            hashes = replace(words, hashes=words.hashes[covered_positions]).grams(
                search.min_words
            )
            yield _build_seed_batch(
                batch,
                words,
                search.min_words,
                long_starts,
                hashes[np.searchsorted(covered_positions, long_starts)],
            )

    return indexed.mapInArrow(extract_batches, _SEEDS_SCHEMA)


def _build_seed_batch(
    texts: pa.RecordBatch,
    words: Words,
    seed_length: int,
    positions: np.ndarray,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": texts["doc_id"],
            "length": np.full(len(texts), seed_length, np.int32),
            "seeds": unflatten_lists(
                hashes.view(np.int64), np.searchsorted(positions, words.bounds)
            ),
            "places": group_positions_by_text(words, positions),
        }
    )


def _match_first_occurrences(doc_seeds: DataFrame) -> DataFrame:
    """Join each occurrence of a repeated seed to that seed's first occurrence."""
    occurrences = doc_seeds.select(
        "doc_id", "length", F.inline(F.arrays_zip("seeds", "places"))
    )
    occurrences = occurrences.toDF("doc_id", "length", "seed", "start")
    seed_stats = occurrences.groupBy("seed").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")
    )
    first_occurrences = (
        seed_stats.filter("n > 1")
        .select("seed", "first.*")
        .toDF("seed", "source_doc_id", "source_start")
    )
    return occurrences.join(store(first_occurrences), "seed").drop("seed")


def _build_chains(matches: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Build each document pair's chains as flattened anchor lists. A pair has at most two matches per word."""

    def chain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = flatten_lists(batch["matches"])
            row_indices, chains = [], []
            for row_index, (start, stop) in enumerate(pairwise(offsets)):
                anchors = _merge_into_anchors(
                    values[start:stop].reshape(-1, 3), search.min_words
                )
                for chain in find_best_chains(
                    anchors, search.gap_cost, search.seed_words - 1, search.max_gap
                ):
                    if (
                        chain[-1].start + chain[-1].length - chain[0].start
                        >= search.min_chain
                    ):
                        row_indices.append(row_index)
                        chains.append([value for anchor in chain for value in anchor])
            pairs = batch.select(["doc_id", "source_doc_id"]).take(
                pa.array(row_indices, pa.int32())
            )
            yield pairs.append_column("anchors", pa.array(chains, pa.list_(pa.int32())))

    pairs = matches.groupBy("doc_id", "source_doc_id").agg(
        F.flatten(F.collect_list(F.array(*Anchor._fields))).alias("matches"),
        F.expr("max(start + length) - min(start) AS reach"),
    )
    candidate_pairs = pairs.filter(F.col("reach") >= search.min_chain)
    return candidate_pairs.mapInArrow(
        chain_batches, "doc_id long, source_doc_id long, anchors array<int>"
    )


def _merge_into_anchors(matches: np.ndarray, min_words: int) -> list[Anchor]:
    """Merge overlapping or adjacent matches on each diagonal, and drop those covered by passage-length anchors.

    Periodic text matches its source on a new diagonal at every word, which would otherwise yield a passage for each.
    """
    starts, source_starts, lengths = matches.astype(np.int64).T
    diagonal_keys = ((source_starts - starts) << 32) + starts
    order = np.argsort(diagonal_keys)
    max_ends = np.maximum.accumulate((diagonal_keys + lengths)[order])
    is_anchor_start = np.append(True, diagonal_keys[order][1:] > max_ends[:-1])
    first_indices = order[is_anchor_start]
    merged_lengths = (
        max_ends[np.roll(is_anchor_start, -1)] - diagonal_keys[order][is_anchor_start]
    )
    merged = sorted(
        map(
            Anchor,
            starts[first_indices].tolist(),
            source_starts[first_indices].tolist(),
            merged_lengths.tolist(),
        )
    )

    long_anchors, short_anchors = [], []
    for anchor in merged:
        if (
            long_anchors
            and anchor.start + anchor.length
            <= long_anchors[-1].start + long_anchors[-1].length
        ):
            continue
        if anchor.length < min_words:
            short_anchors.append(anchor)
            continue
        while (
            len(long_anchors) > 1
            and anchor.start <= long_anchors[-2].start + long_anchors[-2].length
        ):
            long_anchors.pop()
        long_anchors.append(anchor)
    return sorted(long_anchors + short_anchors)


def _align_chains(
    chains: DataFrame, indexed: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Align each chain and return the resulting passages."""

    def get_bounds(field_index: int) -> tuple[Column, Column]:
        return F.col("anchors")[field_index], F.element_at(
            "anchors", field_index - 3
        ) + F.element_at("anchors", -1)

    return _align_document_pairs(
        chains, indexed, get_bounds(0), get_bounds(1), search, _align_along_chain
    )


def _align_along_chain(
    chain: list[Anchor], own: list, other: list, lead: int, search: PassageSearchConfig
) -> Iterator[Alignment]:
    """Yield the alignments along a chain. The first ``lead`` words of ``other`` precede ``own`` in the corpus.

    A tandem repeat overlaps its own source, so it is aligned in segments that do not.
    """

    def align_anchors(
        anchors: list[Anchor], words: list, source: list
    ) -> Iterator[Alignment]:
        alignments = (
            align_chain(anchors, words, source, search.edit_cost) if anchors else []
        )
        return find_long_alignments(
            alignments, words, source, search.edit_cost, search.min_words
        )

    for alignment in align_anchors(chain, own, other):
        if alignment.source_end <= lead + alignment.start:
            yield alignment
            continue
        matches = expand_chain(chain, own, other)
        split = alignment.start
        last_split = alignment.end - search.min_words
        while True:
            next_split = split + search.seed_words
            for segment in align_anchors(
                clip_chain(matches, split, lead + split),
                own[split:],
                other[: lead + split],
            ):
                yield segment._replace(
                    start=split + segment.start, end=split + segment.end
                )
                next_split = max(next_split, split + segment.end)
            if split == last_split or next_split >= alignment.end:
                break
            split = min(next_split, last_split)


def _add_remaining_passages(
    passages: DataFrame, indexed: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Add passages until every shared seed is covered or has exhausted its earlier candidate sources."""
    window_filter = search.window_test
    covered_spans = F.flatten(F.collect_list(F.array("start", "end"))).alias("covered")
    pending_starts = F.collect_set("start").alias("unsettled")

    texts = indexed.join(
        passages.groupBy("doc_id").agg(covered_spans).hint("shuffle_hash"),
        "doc_id",
        "left",
    )
    texts = texts.withColumn("unsettled", F.lit(None).cast("array<int>"))
    seed_counts, frequent_seeds = count_seed_occurrences(texts, window_filter)
    seeds = seed_counts.filter("begins_match")
    search_width = 1
    while (
        hits := find_candidate_sources(
            texts, seeds, frequent_seeds, window_filter, search_width
        )
    ) is not None:
        new_passages = _extend_seed_hits(
            hits.dropna(subset="source_doc_id"), indexed, search
        )
        passages = passages.unionByName(
            store(_drop_nested_passages(new_passages, "doc_id"))
        )
        pending = (
            hits.filter("source_doc_id IS NULL").groupBy("doc_id").agg(pending_starts)
        )
        pending = pending.join(
            passages.groupBy("doc_id").agg(covered_spans), "doc_id", "left"
        )
        resolved, maybe_pending = split_join_by_bloom_filter(indexed, pending, "doc_id")
        empty_array = F.array().cast("array<int>")
        maybe_pending = maybe_pending.withColumn(
            "unsettled", F.coalesce("unsettled", empty_array)
        )
        texts = maybe_pending.unionByName(
            resolved.withColumn("unsettled", empty_array), allowMissingColumns=True
        )
        seeds = seed_counts.drop("last_open", "open_link").join(
            find_open_seeds(maybe_pending, window_filter), "seed"
        )
        search_width *= _GROWTH_FACTOR
    return _drop_nested_passages(passages, "doc_id", "source_doc_id")


def _extend_seed_hits(
    hits: DataFrame, indexed: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Extend single seed hits into passages. Extension is unbounded, so both texts are fetched in full."""
    seeds = F.sort_array(
        F.collect_list(F.array("start", "source_start", F.lit(search.seed_words)))
    )
    pairs = hits.groupBy("doc_id", "source_doc_id").agg(
        F.flatten(seeds).alias("anchors")
    )
    full_bounds = F.lit(0), (F.length("all_words") / WORD_BYTES).cast("int")
    doc_ids, num_docs = materialize_with_count(
        hits.selectExpr("explode(array(doc_id, source_doc_id)) AS doc_id").distinct()
    )
    texts = BlockedBloomFilter.of(doc_ids, "doc_id", num_docs).possible_hits(
        indexed, "doc_id"
    )
    return _align_document_pairs(
        pairs, texts, full_bounds, full_bounds, search, _align_uncovered_seeds
    )


def _align_uncovered_seeds(
    seeds: list[Anchor], own: list, other: list, lead: int, search: PassageSearchConfig
) -> Iterator[Alignment]:
    covered = np.zeros(len(own), bool)
    for seed in seeds:
        if not covered[seed.start : seed.start + seed.length].all():
            for alignment in _align_around_seed(seed, own, other, lead, search):
                covered[alignment.start : alignment.end] = True
                yield alignment


def _align_around_seed(
    seed: Anchor, own: list, other: list, lead: int, search: PassageSearchConfig
) -> list[Alignment]:
    """Return the alignments overlapping a seed. The window doubles until it contains them, so a miss is cheap."""
    margin = search.max_gap + search.seed_words
    radius = search.min_words + margin
    while True:
        offset, source_offset = max(seed.start - radius, 0), max(
            seed.source_start - 2 * radius, 0
        )
        words = own[offset : seed.start + radius]
        source = other[source_offset : seed.source_start + 2 * radius]
        local_seed = Anchor(
            seed.start - offset, seed.source_start - source_offset, seed.length
        )
        chain = build_chain_from_seed(local_seed, words, source, search.max_gap)
        alignments = list(
            _align_along_chain(
                chain, words, source, lead + offset - source_offset, search
            )
        )
        # Fall back to the best window: a seed left uncovered despite a valid source would retry every similar source.
        if not any(
            span.start <= local_seed.start
            and local_seed.start + local_seed.length <= span.end
            for span in alignments
        ):
            best = find_best_window(
                local_seed,
                words,
                source,
                search.edit_cost,
                search.min_words,
                search.window_test.most_edits,
            )
            if best and best.source_end <= lead + offset - source_offset + best.start:
                alignments.append(best)
        passages = [
            Alignment(
                *np.add(
                    span, (offset, offset, source_offset, source_offset, 0)
                ).tolist()
            )
            for span in alignments
            if span.start < local_seed.start + local_seed.length
            and local_seed.start < span.end
        ]
        if all(
            max(seed.start - span.start, span.end - seed.start) + margin <= radius
            for span in passages
        ):
            return passages
        radius *= 2


def _drop_nested_passages(passages: DataFrame, *keys: str) -> DataFrame:
    """Drop passages that are contained in another passage with the same keys."""
    window = Window.partitionBy(*keys).orderBy(
        "start", F.desc("end"), "edits", *_PASSAGE_COLUMNS[3:6]
    )
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        passages.withColumn("reached", prev_max_end)
        .filter("reached IS NULL OR end > reached")
        .drop("reached")
    )


def _align_document_pairs(
    pairs: DataFrame,
    indexed: DataFrame,
    bounds: tuple[Column, Column],
    source_bounds: tuple[Column, Column],
    search: PassageSearchConfig,
    aligner: Callable[..., Iterable[Alignment]],
) -> DataFrame:
    """Align each pair's ``anchors``, fetching only the words within the bounds, plus a margin, from both documents."""

    def with_words(df: DataFrame, prefix: str, start: Column, end: Column) -> DataFrame:
        offset = F.greatest(start - search.min_words, F.lit(0))
        word_slice = F.col("all_words").substr(
            WORD_BYTES * offset + 1, WORD_BYTES * (end + search.min_words - offset)
        )
        texts = indexed.selectExpr(f"doc_id AS {prefix}doc_id", "words AS all_words")
        # Use a sort-merge join: both sides grow with the corpus, so neither should be broadcast.
        joined = df.join(texts.hint("merge"), f"{prefix}doc_id")
        return joined.withColumns(
            {f"{prefix}skipped": offset, f"{prefix}words": word_slice}
        ).drop("all_words")

    def align_row(row: dict) -> Iterator[tuple]:
        own, other = (
            np.frombuffer(row[column], "<u4").tolist()
            for column in ("words", "source_words")
        )
        offset = row["skipped"]
        source_offset = row["source_skipped"]
        anchors = np.reshape(row["anchors"], (-1, 3)) - (offset, source_offset, 0)
        lead = (
            offset - source_offset
            if row["doc_id"] == row["source_doc_id"]
            else len(other)
        )
        for alignment in aligner(
            list(map(Anchor._make, anchors.tolist())), own, other, lead, search
        ):
            source = (
                row["source_doc_id"],
                source_offset + alignment.source_start,
                source_offset + alignment.source_end,
            )
            yield row[
                "doc_id"
            ], offset + alignment.start, offset + alignment.end, *source, alignment.edits

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "words"):
            passages = np.array(
                [passage for row in batch.to_pylist() for passage in align_row(row)],
                np.int64,
            )
            yield pa.record_batch(
                list(passages.reshape(-1, len(_PASSAGE_COLUMNS)).T), _PASSAGE_COLUMNS
            )

    pairs_with_words = with_words(
        with_words(pairs, "source_", *source_bounds), "", *bounds
    )
    return pairs_with_words.mapInArrow(
        align_batches, ", ".join(f"{name} long" for name in _PASSAGE_COLUMNS)
    )
