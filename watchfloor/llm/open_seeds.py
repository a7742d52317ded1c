"""Find additional candidate sources for *open* seeds: shared seeds not yet covered by any passage.

An open seed is compared with all its earlier occurrences, starting with only a few, so that a passage shared by a
million documents is resolved without pairwise comparison. For a frequent seed, all occurrences are hash-partitioned
into blocks and the open ones into lanes. Each (block, lane) pair forms a grid cell of bounded size. Occurrences
preceded by the seed's most common preceding word are handled by that word's seed, so they get separate blocks and
lanes, which are not compared with each other.

Most occurrences of a frequent seed cannot be a source: they come after its last open occurrence, or have the same
preceding word as all the open ones. This information is broadcast to tasks up front, so the first occurrence of a
passage does not cause all later ones to be shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.llm.arrays import (
    unflatten_bytes,
    is_run_start,
    flatten_bytes,
    slice_batches,
)
from watchfloor.llm.likely_sources import (
    NO_LINK,
    SKETCH_DTYPE,
    SeedOccurrences,
    WindowAlignmentFilter,
)
from watchfloor.llm.shared_seeds import flatten_positions, get_words_and_positions
from watchfloor.llm.tables import compute_num_groups, store, materialize_with_metric
from watchfloor.llm.words import Words, sliding_minimum

CELL_ROWS = 1 << 14

_GROUP_ROWS, _BATCH_ROWS = 60_000, 20_000
_MAX_FILTER_WORDS = 1 << 21
_FILTER_SHIFTS = (34, 40, 46, 52, 58)
_FEW_HOLDERS = 64
_MAX_FREQUENT = 1 << 19
_LONG = np.iinfo(np.int64)
_OCCURRENCE_SCHEMA = "seed long, link long, open boolean, doc_id long"
_OCCURRENCE_CONTEXT_SCHEMA = (
    f"{_OCCURRENCE_SCHEMA}, start int, repeats int, context binary"
)
_HIT_SCHEMA = "doc_id long, start int, source_doc_id long, source_start int"
_GRID_COLUMNS = "blocks", "odd_blocks", "lanes", "odd_lanes"
_OPEN_SEED_COLUMNS = "seed", "last_open", "open_link"


def count_seed_occurrences(
    indexed_df: DataFrame, alignment_filter: WindowAlignmentFilter
) -> tuple[DataFrame, DataFrame]:
    """Return seeds open after their first occurrence, as in ``find_open_seeds``, plus their grid and ``begins_match``.

    Also returns the grids of all hot seeds, open or not: those with too many occurrences for one cell. The indexed
    texts must include their ``covered`` span boundaries and their ``unsettled`` positions (null if all are unsettled).
    """

    def explode_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "words"):
            yield _extract_occurrences(batch, alignment_filter)[0].drop_columns(
                ["start", "repeats"]
            )

    by_link = indexed_df.mapInArrow(explode_occurrences, _OCCURRENCE_SCHEMA).groupBy(
        "seed", "link"
    )
    by_link = by_link.agg(
        F.count("*").alias("n_holders"),
        F.count_if("open").alias("n_open"),
        F.expr("max(if(open, doc_id, NULL)) AS last_open"),
        F.expr("min(if(open, NULL, doc_id)) AS first_covered"),
    )
    seeds = by_link.groupBy("seed").agg(
        *(F.sum(name).alias(name) for name in ("n_holders", "n_open")),
        F.max("last_open").alias("last_open"),
        F.expr("max(last_open) >= min(first_covered) AS follows_covered"),
        # If all occurrences of a seed follow the same word, the preceding seed already accounts for them.
        F.expr(f"count(*) > 1 OR min(link) = {NO_LINK} AS begins_match"),
        *(
            F.expr(
                f"max_by({name}, if(link = {NO_LINK}, NULL, shiftleft(n_holders, 32) + link)) AS usual_{name}"
            )
            for name in ("link", "n_holders", "n_open")
        ),
    )
    needs_source = F.expr("n_open > 1 OR follows_covered")
    is_hot = F.col("n_holders") > CELL_ROWS
    seeds = _with_grid(store(seeds.filter(needs_source | is_hot)))
    seeds = seeds.withColumn(
        "open_link", F.expr(f"if(usual_n_open = n_open, usual_link, {NO_LINK})")
    )
    return seeds.filter(needs_source), seeds.filter(is_hot).selectExpr(
        "seed", "usual_link AS usual", *_GRID_COLUMNS
    )


def find_open_seeds(
    indexed_df: DataFrame, alignment_filter: WindowAlignmentFilter
) -> DataFrame:
    """Return each ``seed`` with an open occurrence, and the last document in which it is open (``last_open``).

    ``open_link`` is the word that precedes all its open occurrences, or ``NO_LINK`` if there is no such word.
    """

    def extract_open_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "words"):
            rows = _extract_occurrences(batch, alignment_filter)[0]
            rows = rows.filter(rows["open"]).select(["seed", "link", "doc_id"])
            rows = rows.sort_by([(name, "descending") for name in rows.column_names])
            yield rows.filter(
                is_run_start(rows["seed"].to_numpy(), rows["link"].to_numpy())
            )

    by_seed = indexed_df.mapInArrow(
        extract_open_occurrences, "seed long, link long, doc_id long"
    ).groupBy("seed")
    open_link = F.expr(f"if(min(link) = max(link), min(link), {NO_LINK}) AS open_link")
    return by_seed.agg(F.max("doc_id").alias("last_open"), open_link)


def find_candidate_sources(
    indexed_df: DataFrame,
    seeds: DataFrame,
    hot_seeds: DataFrame,
    alignment_filter: WindowAlignmentFilter,
    width: int,
) -> DataFrame | None:
    """Pair open occurrences with candidate sources, up to ``width`` from each of ``width`` blocks.

    ``seeds`` and ``hot_seeds`` are as returned by ``count_seed_occurrences``. An occurrence with candidates left to
    check gets an extra row with a null source. Returns None if no seed is open.
    """

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "words"):
            rows, words, positions = _extract_occurrences(batch, alignment_filter)
            selected = np.flatnonzero(
                _might_contain(bloom_filter.value, rows["seed"].to_numpy())
            )
            selected = selected[
                _is_open_or_candidate_source(frequent_seeds.value, rows.take(selected))
            ]
            for offset in range(0, len(selected), _BATCH_ROWS):
                indices = selected[offset : offset + _BATCH_ROWS]
                contexts = alignment_filter.contexts(
                    words, positions[indices], rows["repeats"].to_numpy()[indices]
                ).view(np.uint8)
                packed = unflatten_bytes(
                    contexts.ravel(),
                    contexts.shape[1] * np.arange(len(contexts) + 1),
                    pa.binary(),
                )
                yield rows.take(indices).append_column("context", packed)

    def match_candidates(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(name, "ascending") for name in ("seed", "cell", "doc_id", "start")]
        )
        columns = {
            name: group[name].to_numpy()
            for name in group.column_names
            if name != "context"
        }
        contexts = (
            flatten_bytes(group["context"].combine_chunks())[0]
            .view(SKETCH_DTYPE)
            .reshape(len(group), -1)
        )
        cell_ids = np.cumsum(is_run_start(columns["seed"], columns["cell"]))
        rows = SeedOccurrences(
            cell_ids,
            columns["doc_id"],
            columns["start"],
            columns["repeats"],
            columns["link"],
            contexts,
        )
        queries = np.flatnonzero(columns["asks"])
        candidates = np.flatnonzero(columns["holds"])
        query_idx, source_idx = alignment_filter.first_passing(
            rows, queries, candidates, width + 1
        )
        is_overflow = (
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) == width
        )
        unresolved = group.select(["doc_id", "start"]).take(
            np.union1d(query_idx[is_overflow], queries[columns["more"][queries]])
        )
        query_idx = query_idx[~is_overflow]
        source_idx = source_idx[~is_overflow]
        pairs, starts, source_starts = alignment_filter.passing_places(
            rows, query_idx, source_idx
        ).astype(np.int32)
        hits = {"doc_id": rows.docs[query_idx[pairs]], "start": starts}
        hits |= {
            "source_doc_id": rows.docs[source_idx[pairs]],
            "source_start": source_starts,
        }
        return pa.concat_tables([pa.table(hits), unresolved], promote_options="default")

    num_cells_sql = f"least(blocks, {width}) * odd_lanes + least(odd_blocks, {width}) * (lanes - odd_lanes)"
    estimated_rows = F.expr(
        f"n_holders + if(n_holders > {CELL_ROWS}, {2 * CELL_ROWS} * ({num_cells_sql}), 0) AS n_rows"
    )
    seeds, (num_seeds, total_rows) = materialize_with_metric(
        seeds.select(*_OPEN_SEED_COLUMNS, estimated_rows),
        F.array(F.count("*"), F.sum("n_rows")),
    )
    if not num_seeds:
        return None
    bloom_filter = _build_bloom_filter(seeds, num_seeds)
    frequent_seeds = _broadcast_frequent_seeds(seeds, hot_seeds, total_rows)
    # Small enough to broadcast: there is at most one hot seed per ``CELL_ROWS`` words of the corpus.
    occurrences = (
        indexed_df.mapInArrow(extract_contexts, _OCCURRENCE_CONTEXT_SCHEMA)
        .join(F.broadcast(hot_seeds), "seed", "left")
        .fillna(1, list(_GRID_COLUMNS))
    )
    group_id = F.pmod(
        F.xxhash64("seed", "cell"),
        F.lit(compute_num_groups(indexed_df.sparkSession, total_rows, _GROUP_ROWS)),
    )
    hits = store(
        _in_cells(occurrences, width)
        .withColumn("group", group_id)
        .groupBy("group")
        .applyInArrow(match_candidates, _HIT_SCHEMA)
    )
    bloom_filter.destroy()
    frequent_seeds.destroy()
    return hits


def _extract_occurrences(
    batch: pa.RecordBatch, alignment_filter: WindowAlignmentFilter
) -> tuple[pa.RecordBatch, Words, np.ndarray]:
    """Return one row per shared seed occurrence, the batch's words, and each row's position in those words.

    In a run of one repeated word, a single row represents up to ``min_words`` ``repeats`` of the seed.
    """
    words, positions = get_words_and_positions(batch)
    text_indices = words.text_of(positions)
    seeds = words.grams(alignment_filter.seed_words)[positions].view(np.int64)
    is_consecutive = ~is_run_start(positions - np.arange(len(positions)), text_indices)
    is_open = _is_open(
        batch, words, positions, is_consecutive, alignment_filter.seed_words
    ) & (words.counts[text_indices] >= alignment_filter.min_words)
    is_linked = is_consecutive & (np.roll(is_open, 1) | ~is_open)
    run_starts, repeats = _split_runs(
        is_run_start(seeds, is_open) | ~is_consecutive, alignment_filter.min_words
    )
    positions = positions[run_starts]
    text_indices = text_indices[run_starts]
    columns = {
        "seed": seeds[run_starts],
        "link": np.where(
            is_linked[run_starts] & (repeats == 1),
            words.hashes[positions - 1].view(np.int64),
            NO_LINK,
        ),
        "open": is_open[run_starts],
        "doc_id": batch["doc_id"].take(text_indices),
        "start": (positions - words.bounds[text_indices]).astype(np.int32),
        "repeats": repeats.astype(np.int32),
    }
    return pa.record_batch(columns), words, positions


def _with_grid(seeds: DataFrame) -> DataFrame:
    """Add each seed's ``blocks`` and ``lanes`` counts. The first ``odd_*`` are for all but its most common link."""
    for dimension, count_col in ("blocks", "n_holders"), ("lanes", "n_open"):
        top_link_count = F.coalesce(f"usual_{count_col}", F.lit(0))
        other_buckets = F.ceil((F.col(count_col) - top_link_count) / CELL_ROWS)
        seeds = seeds.withColumns(
            {
                f"odd_{dimension}": other_buckets,
                dimension: other_buckets + F.ceil(top_link_count / CELL_ROWS),
            }
        )
    return seeds


def _in_cells(placed: DataFrame, width: int) -> DataFrame:
    """Replicate each occurrence to every ``cell`` where it is a query (``asks``) or a candidate source (``holds``).

    ``more`` flags occurrences that have blocks left to search beyond the first ``width``.
    """

    def build_bucket_sql(dimension: str) -> str:
        other_buckets = f"odd_{dimension}"
        row_hash = "xxhash64(doc_id, start)"
        return f"if(link = usual, {other_buckets} + pmod({row_hash}, {dimension} - {other_buckets}), pmod({row_hash}, {other_buckets}))"

    bucketed = placed.filter("lanes > 0").selectExpr(
        "*",
        f"{build_bucket_sql('blocks')} AS block",
        f"if(open, {build_bucket_sql('lanes')}, -1) AS lane",
        "if(link = usual, odd_lanes, lanes) AS lanes_met",
        "if(open, if(link = usual, odd_blocks, blocks), 0) AS blocks_met",
    )
    source_cells = "if(lanes_met > 0, sequence(block * lanes, block * lanes + lanes_met - 1), array())"
    query_cells = "sequence(lane, blocks_met * lanes - 1, lanes)"
    cell = F.explode(
        F.expr(
            f"if(blocks_met > 0, array_union({source_cells}, {query_cells}), {source_cells})"
        )
    )
    bucketed = bucketed.withColumn("cell", cell).filter(f"cell div lanes < {width}")
    return bucketed.selectExpr(
        "cell",
        *placed.drop("open", "usual", *_GRID_COLUMNS).columns,
        "cell % lanes = lane AS asks",
        "cell div lanes = block AS holds",
        f"blocks_met > {width} AND cell < lanes AS more",
    )


def _build_bloom_filter(seeds: DataFrame, count: int) -> Broadcast:
    """Broadcast a Bloom filter (at most 16 MiB) to check before extracting contexts. Seeds are already hashes."""
    words = np.zeros(min(count // 3 + 1, _MAX_FILTER_WORDS), np.int64)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    word_masks = (
        seeds.groupBy(F.expr(f"pmod(seed, {len(words)}) AS word"))
        .agg(F.expr(f"bit_or({bitmask_sql})"))
        .toArrow()
    )
    words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(words)


def _might_contain(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    words = bloom_filter[seeds % len(bloom_filter)]
    return np.logical_and.reduce(
        [words >> (seeds >> shift & 63) & 1 for shift in _FILTER_SHIFTS]
    )


def _broadcast_frequent_seeds(
    seeds: DataFrame, hot_seeds: DataFrame, size: int
) -> Broadcast:
    """Broadcast the sorted frequent seeds with ``last_open`` and ``open_link``. A final sentinel accepts other seeds.

    The frequency threshold grows with the workload ``size``, so the table is at most 12 MiB, excluding hot seeds.
    Hot seeds are included even if never open, since one Bloom filter false positive would otherwise shuffle all their
    occurrences.
    """
    threshold = min(max(size // _MAX_FREQUENT, _FEW_HOLDERS), CELL_ROWS)
    hot_seed_defaults = hot_seeds.select("seed", F.lit(_LONG.min), F.lit(NO_LINK))
    frequent_seeds = (
        seeds.filter(F.col("n_rows") > threshold)
        .select(*_OPEN_SEED_COLUMNS)
        .union(hot_seed_defaults)
        .toArrow()
    )
    frequent_seeds = frequent_seeds.sort_by(
        [("seed", "ascending"), ("last_open", "descending")]
    )
    lookup = np.column_stack(
        [
            [column.to_numpy() for column in frequent_seeds.columns],
            (_LONG.max, _LONG.max, NO_LINK),
        ]
    )
    return seeds.sparkSession.sparkContext.broadcast(lookup)


def _is_open_or_candidate_source(
    lookup: np.ndarray, rows: pa.RecordBatch
) -> np.ndarray:
    """Return a mask of the occurrences that are open or could be the source of an open one."""
    frequent_seeds, last_open, open_link = lookup
    seeds, links, doc_ids = (
        rows[name].to_numpy() for name in ("seed", "link", "doc_id")
    )
    indices = np.searchsorted(frequent_seeds, seeds)
    indices[frequent_seeds[indices] != seeds] = -1
    could_be_source = (doc_ids <= last_open[indices]) & (
        (links != open_link[indices]) | (links == NO_LINK)
    )
    return rows["open"].to_numpy(zero_copy_only=False) | could_be_source


def _split_runs(
    start_mask: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, splitting runs longer than ``max_length``."""
    indices = np.arange(len(start_mask))
    run_starts = np.flatnonzero(
        (indices - np.maximum.accumulate(indices * start_mask)) % max_length == 0
    )
    return run_starts, np.diff(run_starts, append=len(start_mask))


def _is_open(
    batch: pa.RecordBatch,
    words: Words,
    places: np.ndarray,
    is_consecutive: np.ndarray,
    length: int,
) -> np.ndarray:
    """Flag seeds that contain an uncovered word and are unresolved, directly or via an earlier seed in their run."""
    span_bounds = flatten_positions(words, batch["covered"])
    size = len(words.hashes) + 1
    coverage = np.cumsum(
        np.bincount(span_bounds[::2], minlength=size)
        - np.bincount(span_bounds[1::2], minlength=size)
    )
    unresolved = np.repeat(
        batch["unsettled"].is_null().to_numpy(zero_copy_only=False), words.counts
    )
    unresolved[flatten_positions(words, batch["unsettled"])] = True
    last_unresolved, run_start = (
        np.maximum.accumulate(np.where(mask, places, -1))
        for mask in (unresolved[places], ~is_consecutive)
    )
    return (last_unresolved >= run_start) & ~sliding_minimum(coverage > 0, length)[
        places
    ]
