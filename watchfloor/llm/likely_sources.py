"""Filter the earlier occurrences of a seed down to the candidates that could be the source of a repeated passage.

Each seed occurrence has a *context*: a two-byte hash of each nearby word. Equal words have equal hashes, so the edit
distance between contexts never exceeds the distance between their texts. A candidate is therefore pruned only if no
passage-length window around the seed is within the edit limit.

Three filters run in sequence, each using a lower bound on the edit distance. A query occurrence is compared with all
earlier candidates pooled together, then with each candidate's bag of words, and finally by word-level alignment.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from watchfloor.llm.arrays import lengths_to_offsets, is_run_start, concat_ranges
from watchfloor.llm.words import Words

NO_LINK = -1
SKETCH_DTYPE = np.dtype("<u2")

_NO_WORD, _NO_OWN_WORD = 0, 0xFFFF
_FEW_PAIRS, _PAIRS_AT_ONCE = 256, 1 << 12
_SIEVE_PAIRS, _SIEVE_SLOTS = 1 << 15, 1 << 10
_POOL_PAIRS_PER_ROW = 100
_POOL_WORDS = 3
_POOL_MULTIPLIER = np.uint32(0x9E3779B1)
_ROUNDING_TOLERANCE = 1e-3

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SeedOccurrences:
    """Seed occurrences, sorted by comparison group, then by document and position.

    Two occurrences with equal ``links`` extend a match that starts one word earlier, so that word's seed handles them.
    A seed made of one repeated word can start at ``repeats`` consecutive positions, and its context surrounds them all.
    """

    groups: np.ndarray
    docs: np.ndarray
    starts: np.ndarray
    repeats: np.ndarray
    links: np.ndarray
    contexts: np.ndarray


@dataclass(frozen=True)
class WindowAlignmentFilter:
    """Checks whether at least ``min_words`` around a seed align with a candidate, with matching words at both ends."""

    min_words: int
    min_identity: float
    seed_words: int

    @property
    def most_edits(self) -> int:
        """Maximum edits per window. Words found only in the source lengthen the window and so allow more edits."""
        return int(
            round(self.min_words * (1 - self.min_identity) / self.min_identity, 9)
        )

    @property
    def reach(self) -> int:
        """Number of context words on each side of a seed."""
        return self.min_words - self.seed_words + self.most_edits

    def contexts(
        self, words: Words, positions: np.ndarray, repeats: np.ndarray
    ) -> np.ndarray:
        """Build one row per position: the words before the seed, its first word, and the words after its repeats."""
        padded_indices = np.arange(len(words.hashes)) + self.reach * np.repeat(
            np.arange(len(words.counts)), words.counts
        )
        sketch = np.full(
            len(padded_indices) + self.reach * len(words.bounds) + self.seed_words,
            _NO_WORD,
            SKETCH_DTYPE,
        )
        sketch[self.reach :][padded_indices] = (
            words.hashes * (_NO_OWN_WORD - 1) + (1 << 32) >> 32
        )
        before = sliding_window_view(sketch, self.reach + 1)[padded_indices[positions]]
        after = sliding_window_view(sketch, self.reach)[
            padded_indices[positions] + self.reach + self.seed_words + repeats - 1
        ]
        return np.hstack([before, after])

    def first_passing(
        self,
        rows: SeedOccurrences,
        queries: np.ndarray,
        candidates: np.ndarray,
        limit: int,
    ) -> Pairs:
        """Return sorted (query, candidate) pairs, keeping at most the first ``limit`` earlier matches per query."""
        group_starts = np.searchsorted(rows.groups[candidates], rows.groups)
        n_earlier = (
            np.searchsorted(candidates, np.arange(len(rows.groups))) - group_starts
        )
        n_matches = np.zeros(len(rows.groups), int)
        matches = [(queries[:0], candidates[:0])]
        low = 0
        high = 4
        while len(
            queries := queries[
                (n_earlier[queries] > low) & (n_matches[queries] < limit)
            ]
        ):
            counts = np.minimum(n_earlier[queries], high) - low
            for query, candidate in _rebatch_pairs(
                self._pairs(
                    rows, queries, candidates, group_starts[queries] + low, counts
                )
            ):
                needs_check = (rows.links[query] != rows.links[candidate]) | (
                    rows.links[query] == NO_LINK
                )
                needs_check &= n_matches[query] < limit
                query = query[needs_check]
                candidate = candidate[needs_check]
                matched = np.unique(self.passing_places(rows, query, candidate)[0])
                matches.append((query[matched], candidate[matched]))
                np.add.at(n_matches, query[matched], 1)
            low, high = high, 16 * high
        query, candidate = map(np.concatenate, zip(*matches, strict=True))
        order = np.lexsort((candidate, query))
        selected = order[
            np.arange(len(query)) - np.searchsorted(query[order], query[order]) < limit
        ]
        return query[selected], candidate[selected]

    def passing_places(
        self, rows: SeedOccurrences, query: np.ndarray, candidate: np.ndarray
    ) -> np.ndarray:
        """Return the pair index and both start positions of passing pairs, with one column per repeat shift."""
        counts = rows.repeats[query] + rows.repeats[candidate] - 1
        pair_indices = np.repeat(np.arange(len(query)), counts)
        shifts = concat_ranges(1 - rows.repeats[candidate], counts)
        query = query[pair_indices]
        candidate = candidate[pair_indices]
        offsets = np.maximum(shifts, 0)
        source_offsets = np.maximum(-shifts, 0)
        starts = rows.starts[query] + offsets
        source_starts = rows.starts[candidate] + source_offsets
        passes = (rows.docs[query] != rows.docs[candidate]) | (
            starts - source_starts >= self.min_words
        )
        non_overlapping = np.flatnonzero(passes)
        for i in range(0, len(non_overlapping), _PAIRS_AT_ONCE):
            batch = non_overlapping[i : i + _PAIRS_AT_ONCE]
            sides = self._own_sides(rows, query[batch], offsets[batch]), self._sides(
                rows, candidate[batch], source_offsets[batch]
            )
            passes[batch] = self._aligns(*sides)
        return np.stack([pair_indices[passes], starts[passes], source_starts[passes]])

    def _pairs(
        self,
        rows: SeedOccurrences,
        queries: np.ndarray,
        candidates: np.ndarray,
        offsets: np.ndarray,
        counts: np.ndarray,
    ) -> Iterator[Pairs]:
        """Pair each query with ``counts`` candidates starting at its offset. Large groups are prefiltered."""
        bounds = np.append(np.flatnonzero(is_run_start(offsets)), len(offsets))
        is_large = (
            np.diff(
                lengths_to_offsets(counts * (2 * rows.repeats[queries] - 1))[bounds]
            )
            > _FEW_PAIRS
        )
        small_group_indices = np.flatnonzero(np.repeat(~is_large, np.diff(bounds)))
        for batch in np.array_split(
            small_group_indices, counts[small_group_indices].sum() // _PAIRS_AT_ONCE + 1
        ):
            yield np.repeat(queries[batch], counts[batch]), candidates[
                concat_ranges(offsets[batch], counts[batch])
            ]
        for start, stop in zip(
            bounds[:-1][is_large], bounds[1:][is_large], strict=True
        ):
            group_queries = queries[start:stop]
            group_candidates = candidates[offsets[start] :][: counts[stop - 1]]
            links, link_counts = np.unique(
                rows.links[group_queries], return_counts=True
            )
            top_link = links[link_counts.argmax()]
            has_top_link = (rows.links[group_queries] == top_link) & (
                top_link != NO_LINK
            )
            yield from self._sieve(
                rows,
                group_queries[has_top_link],
                group_candidates[rows.links[group_candidates] != top_link],
            )
            yield from self._sieve(rows, group_queries[~has_top_link], group_candidates)

    def _sieve(
        self, rows: SeedOccurrences, queries: np.ndarray, candidates: np.ndarray
    ) -> Iterator[Pairs]:
        """Prune later candidates, and those whose bag of words lacks an endpoint or too many words of every window."""
        if len(queries) * len(candidates) > _POOL_PAIRS_PER_ROW * (
            len(queries) + len(candidates)
        ):
            queries = queries[self._fits_pool(rows, queries, candidates)]
        if (
            len(candidates) * rows.repeats[queries].sum()
            + len(queries) * (rows.repeats[candidates] - 1).sum()
            <= _FEW_PAIRS
        ):
            query_indices, candidate_indices = np.nonzero(queries[:, None] > candidates)
            yield queries[query_indices], candidates[candidate_indices]
            return
        is_absent = np.ones((2, _SIEVE_SLOTS, len(candidates)), np.uint8)
        side = np.arange(2)[:, None]
        is_absent[
            side,
            self._offered(rows, candidates) % _SIEVE_SLOTS,
            np.arange(len(candidates)),
        ] = 0
        for batch in np.array_split(
            queries,
            min(len(queries) * len(candidates) // _SIEVE_PAIRS + 1, len(queries)),
        ):
            absent_in_earlier = is_absent[
                :, :, : np.searchsorted(candidates, batch[-1])
            ]
            missing_words = absent_in_earlier[
                side, self._own_sides(rows, batch) % _SIEVE_SLOTS
            ]
            query_indices, candidate_indices = np.nonzero(
                self._has_window(self._edit_bounds(missing_words, missing_words))
            )
            is_earlier = candidates[candidate_indices] < batch[query_indices]
            yield batch[query_indices[is_earlier]], candidates[
                candidate_indices[is_earlier]
            ]

    def _fits_pool(
        self, rows: SeedOccurrences, queries: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Check whether each query has a window that could match the pooled n-grams of all its earlier candidates.

        An n-gram missing from every candidate costs an edit, whichever one is the source. This check generates no
        pairs, and prunes most occurrences of a frequent line surrounded by unrelated text.
        """
        query_sides = self._own_sides(rows, queries)
        candidate_sides = self._offered(rows, candidates)
        bits = min((4 * candidate_sides.size).bit_length(), 24)
        n_earlier = np.searchsorted(candidates, queries)
        ranks = np.arange(len(candidates), dtype=np.min_scalar_type(len(candidates)))
        is_unseen = np.zeros((_POOL_WORDS, *query_sides.shape), bool)
        for lookback, (query_hashes, candidate_hashes) in enumerate(
            zip(
                _iter_ngram_hashes(query_sides),
                _iter_ngram_hashes(candidate_sides),
                strict=True,
            )
        ):
            first_candidate = np.full(1 << bits, len(candidates), ranks.dtype)
            np.minimum.at(
                first_candidate,
                (candidate_hashes >> 32 - bits).ravel(),
                np.broadcast_to(ranks, candidate_hashes.shape).ravel(),
            )
            is_unseen[lookback, lookback:] = (
                first_candidate[query_hashes >> 32 - bits] >= n_earlier
            )
        needs_edit = is_unseen[0].copy()
        for i in range(1, len(query_sides)):
            for lookback in range(1, min(i + 1, _POOL_WORDS)):
                needs_edit[i] |= is_unseen[lookback, i] & ~needs_edit[
                    i - lookback : i
                ].any(axis=0)
        return self._has_window(
            self._edit_bounds(needs_edit.view(np.uint8), is_unseen[0].view(np.uint8))
        )

    def _edit_bounds(
        self, needs_edit: np.ndarray, is_mismatch: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on edits for each prefix length. Prefixes that end on a mismatch exceed the limit."""
        edits = np.zeros(
            (len(needs_edit) + 1, *needs_edit.shape[1:]),
            _edit_distance_dtype(self.reach, self.most_edits),
        )
        for i, increment in enumerate(needs_edit):
            np.add(edits[i], increment, out=edits[i + 1])
        edits[1:] += is_mismatch * edits.dtype.type(self.most_edits + 1)
        return edits

    def _aligns(
        self, query_sides: np.ndarray, candidate_sides: np.ndarray
    ) -> np.ndarray:
        """Check for a window within the edit limit whose alignment reaches ``min_identity`` or the context's end."""
        edits = np.zeros(
            (len(query_sides) + 1, *query_sides.shape[1:]),
            _edit_distance_dtype(self.reach, self.most_edits),
        )
        for i, edits_by_shift in enumerate(
            _iter_prefix_edit_distances(query_sides, candidate_sides, self.most_edits)
        ):
            edits_by_shift.min(axis=0, out=edits[i + 1])
        passes = self._has_window(edits)
        borderline = np.flatnonzero(
            passes & (edits[-self.seed_words - 1 :].min(axis=(0, 1)) > self.most_edits)
        )
        if len(borderline):
            passes[borderline] = self._reaches_identity(
                query_sides.take(borderline, axis=2),
                candidate_sides.take(borderline, axis=2),
            )
        return passes

    def _reaches_identity(
        self, query_sides: np.ndarray, candidate_sides: np.ndarray
    ) -> np.ndarray:
        """Check whether any window meets ``min_identity`` relative to its length in the query or in the candidate."""
        shifts = np.arange(-self.most_edits, self.most_edits + 1, dtype=np.float32)[
            :, None, None
        ]
        scores = np.zeros((len(query_sides) + 1, 2, 2, query_sides.shape[2]))
        edit_cost = np.float32(1 / (1 - self.min_identity))
        for length, edits in enumerate(
            _iter_prefix_edit_distances(query_sides, candidate_sides, self.most_edits),
            1,
        ):
            costs = np.where(edits > self.most_edits, np.inf, edit_cost * edits)
            scores[length, :, 0], scores[length, :, 1] = length - costs.min(
                axis=0
            ), length - (costs - shifts).min(axis=0)
        return (
            self._best_window(-scores).min(axis=0)
            <= self.seed_words + _ROUNDING_TOLERANCE
        )

    def _has_window(self, edits: np.ndarray) -> np.ndarray:
        return self._best_window(edits) <= self.most_edits

    def _best_window(self, costs: np.ndarray) -> np.ndarray:
        """Return the minimum cost of a window of at least ``min_words``, given prefix costs on each side of a seed."""
        flank_words = self.min_words - self.seed_words
        min_costs = costs[: flank_words + 1].copy()
        min_costs[flank_words] = costs[flank_words:].min(axis=0)
        for i in reversed(range(flank_words)):
            np.minimum(min_costs[i], min_costs[i + 1], out=min_costs[i])
        return (min_costs[:, 0] + min_costs[::-1, 1]).min(axis=0)

    def _sides(
        self,
        rows: SeedOccurrences,
        indices: np.ndarray,
        repeat_offset: np.ndarray | int,
    ) -> np.ndarray:
        """Return the left and right context of each seed at ``repeat_offset``, indexed by (distance, side, row)."""
        distances = np.arange(1, self.reach + 1)[:, None]
        before, after = (
            np.maximum(distances - n_repeats, 0)
            for n_repeats in (repeat_offset, rows.repeats[indices] - 1 - repeat_offset)
        )
        seed_offsets = indices * rows.contexts.shape[1] + self.reach
        return np.stack(
            [
                rows.contexts.take(seed_offsets - before),
                rows.contexts.take(seed_offsets + after),
            ],
            axis=1,
        )

    def _own_sides(
        self,
        rows: SeedOccurrences,
        indices: np.ndarray,
        repeat_offset: np.ndarray | int = 0,
    ) -> np.ndarray:
        sides = self._sides(rows, indices, repeat_offset)
        return sides + (sides == _NO_WORD) * SKETCH_DTYPE.type(_NO_OWN_WORD)

    def _offered(self, rows: SeedOccurrences, candidates: np.ndarray) -> np.ndarray:
        """Return left and right candidate contexts that cover every short n-gram on that side of any seed repeat."""
        distances = np.maximum(np.arange(1 - _POOL_WORDS, self.reach + 1), 0)
        return rows.contexts[candidates].T[self.reach + np.outer(distances, (-1, 1))]


def _iter_ngram_hashes(sides: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hashes of all word n-grams for n from 1 to ``_POOL_WORDS``, salted by side."""
    hashes = np.broadcast_to(np.arange(2, dtype=np.uint32)[:, None] << 16, sides.shape)
    for offset in range(_POOL_WORDS):
        hashes = (hashes + sides[offset:]) * _POOL_MULTIPLIER
        yield hashes
        hashes = hashes[:-1]


def _edit_distance_dtype(context_length: int, max_edits: int) -> np.dtype:
    return np.min_scalar_type(2 * (context_length + 2 * max_edits + 1))


def _iter_prefix_edit_distances(
    query_sides: np.ndarray, candidate_sides: np.ndarray, max_edits: int
) -> Iterator[np.ndarray]:
    """Yield each query prefix's banded edit distances by shift, ending on a match. Exact up to ``max_edits``."""
    dtype = _edit_distance_dtype(len(query_sides), max_edits)
    candidate_sides = np.pad(candidate_sides, ((max_edits, max_edits), (0, 0), (0, 0)))
    band = np.abs(np.arange(-max_edits, max_edits + 1)).astype(dtype)[
        :, None, None
    ] + np.zeros(query_sides.shape[1:], dtype)
    for i, word in enumerate(query_sides):
        is_mismatch = (candidate_sides[i : i + len(band)] != word).view(np.uint8)
        deletion_costs = band[1:] + 1
        yield band + is_mismatch * dtype.type(max_edits + 1)
        band += is_mismatch
        np.minimum(band[:-1], deletion_costs, out=band[:-1])
        for gap in (1 << power for power in range(max_edits.bit_length())):
            np.minimum(band[gap:], band[:-gap] + gap, out=band[gap:])


def _rebatch_pairs(pairs: Iterable[Pairs]) -> Iterator[Pairs]:
    """Regroup pairs into batches large enough to amortize per-batch overhead but small enough for the CPU cache."""
    buffer = np.empty((2, 0), np.int64)
    for batch in pairs:
        buffer = np.concatenate([buffer, batch], axis=1)
        bounds = range(0, buffer.shape[1] + 1, _PAIRS_AT_ONCE)
        yield from (tuple(buffer[:, start:stop]) for start, stop in pairwise(bounds))
        buffer = buffer[:, bounds[-1] :]
    yield tuple(buffer)
