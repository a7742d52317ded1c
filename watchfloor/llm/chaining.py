"""Chain exact matches between two texts and align the chains at word level.

Chaining is sparse dynamic programming with a linear gap cost (Abouelhoda and Ohlebusch, "Chaining Algorithms for
Multiple Genome Comparison", 2005). Alignment follows furthest-reaching diagonals (Ukkonen, "Algorithms for Approximate
String Matching", 1985), so its cost grows with the number of edits rather than the text length.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np

_MAX_EDITS_WITHOUT_GAIN = 5
# At this cost, an extension improves the score if it has more matching words than edits.
_LENIENT_EDIT_COST = 2


class Anchor(NamedTuple):
    """An exact match of ``length`` words, at ``start`` in a text and at ``source_start`` in its source."""

    start: int
    source_start: int
    length: int


class Alignment(NamedTuple):
    """A text span, the corresponding source span, and the number of word edits between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    def score(self, edit_cost: float) -> float:
        """Return the length of the longer span minus the total edit cost."""
        return (
            max(self.end - self.start, self.source_end - self.source_start)
            - edit_cost * self.edits
        )


class MaxFenwickTree:
    """A Fenwick tree for prefix maxima, with O(log n) updates and queries."""

    def __init__(self, size: int, default: tuple) -> None:
        self._tree = [default] * (size + 1)

    def offer(self, index: int, entry: tuple) -> None:
        """Update the maximum at the 1-based ``index`` with ``entry``."""
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], entry)
            index += index & -index

    def best(self, index: int) -> tuple:
        """Return the maximum entry at positions 1 through ``index``."""
        prefix_max = self._tree[0]
        while index:
            prefix_max = max(prefix_max, self._tree[index])
            index -= index & -index
        return prefix_max


def score_chains(
    anchors: Sequence[Anchor], gap_cost: float, overlap: int
) -> list[tuple[float, int]]:
    """Return the score and predecessor index (or -1) of the best chain ending at each of the sorted anchors.

    A chain's anchors are ordered in both texts, and each may overlap the next by up to ``overlap`` words. Its score is
    the total anchor length minus ``gap_cost`` per gap word in either text. The gap cost separates into one term for
    each of the two anchors, so finding the best predecessor is a prefix-maximum query over source positions.
    """
    ends = [
        (a.start + a.length - overlap, a.source_start + a.length - overlap, i)
        for i, a in enumerate(anchors)
    ]
    source_ends = sorted({source_end for _, source_end, _ in ends})
    tree = MaxFenwickTree(len(source_ends), (-math.inf, -1))
    pending = sorted(ends, reverse=True)
    scores = []
    for start, source_start, length in anchors:
        while pending and pending[-1][0] <= start:
            end, source_end, i = pending.pop()
            priority = scores[i][0] + gap_cost * (end + source_end)
            tree.offer(bisect_right(source_ends, source_end), (priority, i))
        priority, predecessor = tree.best(bisect_right(source_ends, source_start))
        gain = priority - gap_cost * (start + source_start)
        scores.append((length + gain, predecessor) if gain > 0 else (length, -1))
    return scores


def find_best_chains(
    anchors: Sequence[Anchor], gap_cost: float, overlap: int, max_gap: int
) -> Iterator[list[Anchor]]:
    """Partition the sorted anchors into chains, best first, splitting at gaps of more than ``max_gap`` words."""
    scores = score_chains(anchors, gap_cost, overlap)
    visited = set()
    for i in sorted(range(len(anchors)), key=lambda i: -scores[i][0]):
        chain = []
        while i >= 0 and i not in visited:
            start, source_start, length = anchors[i]
            if (
                chain
                and max(chain[-1].start - start, chain[-1].source_start - source_start)
                - length
                > max_gap
            ):
                break
            visited.add(i)
            chain.append(anchors[i])
            i = scores[i][1]
        if chain:
            yield chain[::-1]


def build_chain_from_seed(
    seed: Anchor, words: list, source: list, max_gap: int
) -> list[Anchor]:
    """Build a chain in both directions from a seed by repeatedly adding the nearest match of the seed's length."""
    end = seed.start + seed.length
    source_end = seed.source_start + seed.length
    backward = _iter_forward_anchors(
        Anchor(0, 0, seed.length), words[:end][::-1], source[:source_end][::-1], max_gap
    )
    *left, seed_left = [
        Anchor(end - i - size, source_end - j - size, size) for i, j, size in backward
    ][::-1]
    seed_right, *right = _iter_forward_anchors(seed, words, source, max_gap)
    return [
        *left,
        seed_left._replace(length=seed_left.length + seed_right.length - seed.length),
        *right,
    ]


def expand_chain(chain: Sequence[Anchor], words: list, source: list) -> list[Anchor]:
    """Expand each anchor in the chain to include all adjacent matching words."""
    return [
        Anchor(seg.start, seg.source_start, seg.end - seg.start)
        for seg in _expand_anchors(chain, words, source)
    ]


def clip_chain(chain: Sequence[Anchor], start: int, source_end: int) -> list[Anchor]:
    """Clip a chain to ``text[start:]`` and ``source[:source_end]``, making text offsets relative to ``start``."""
    clipped = []
    for anchor in chain:
        left_trim = max(start - anchor.start, 0)
        if (
            length := min(anchor.length, source_end - anchor.source_start) - left_trim
        ) > 0:
            clipped.append(
                Anchor(
                    anchor.start + left_trim - start,
                    anchor.source_start + left_trim,
                    length,
                )
            )
    return clipped


def align_chain(
    chain: Sequence[Anchor], words: list, source: list, edit_cost: float
) -> list[Alignment]:
    """Align a chain's gaps, extend its ends, and return its best-scoring segments, which cover every anchor.

    Two segments are merged if each scores at least the penalty of the gap between them, so no score is negative.
    """
    matches = _expand_anchors(chain, words, source)
    first = matches[0]
    left, source_left, edits = _find_best_extension(
        words[: first.start][::-1], source[: first.source_start][::-1], edit_cost
    )
    matches[0] = first._replace(
        start=first.start - left,
        source_start=first.source_start - source_left,
        edits=edits,
    )
    last = matches[-1]
    right, source_right, edits = _find_best_extension(
        words[last.end :], source[last.source_end :], edit_cost
    )
    matches[-1] = last._replace(
        end=last.end + right,
        source_end=last.source_end + source_right,
        edits=last.edits + edits,
    )

    segments, gap_edits = [], []
    for seg in matches:
        gap_distance = (
            _gap_edit_distance(segments[-1], seg, words, source) if segments else 0
        )
        while segments:
            prev = segments[-1]
            merged = prev._replace(
                end=seg.end,
                source_end=seg.source_end,
                edits=prev.edits + gap_distance + seg.edits,
            )
            if merged.score(edit_cost) < max(
                prev.score(edit_cost), seg.score(edit_cost)
            ):
                break
            seg, gap_distance = merged, gap_edits.pop()
            segments.pop()
        segments.append(seg)
        gap_edits.append(gap_distance)
    return segments


def find_long_alignments(
    segments: Sequence[Alignment],
    words: list,
    source: list,
    edit_cost: float,
    min_words: int,
) -> Iterator[Alignment]:
    """Combine a chain's segments into alignments with at least ``min_words`` words and a non-negative score.

    The best-scoring segment of a passage can be shorter than the passage itself, so a short segment is merged with its
    neighbours, or else extended, even if that lowers its score. Each segment offsets at most ``min_words`` of the gap
    penalties, which prevents a long match from pulling in unrelated text.
    """
    is_long = [seg.end - seg.start >= min_words for seg in segments]
    gap_edits = [
        _gap_edit_distance(*neighbours, words, source)
        for neighbours in pairwise(segments)
    ]
    excess_scores = [max(seg.score(edit_cost) - min_words, 0) for seg in segments]
    last_covered = -1
    for first, merged in enumerate(segments):
        best = merged
        last = first
        total_excess = excess_scores[first]
        for i in range(first + 1, len(segments)):
            if is_long[i - 1] and is_long[i]:
                break
            seg, total_excess = segments[i], total_excess + excess_scores[i]
            edits = merged.edits + gap_edits[i - 1] + seg.edits
            merged = merged._replace(
                end=seg.end, source_end=seg.source_end, edits=edits
            )
            if merged.score(edit_cost) >= total_excess:
                best, last = merged, i
        if last > last_covered:
            for candidate in _iter_extensions(best, words, source, edit_cost):
                if (
                    candidate.end - candidate.start >= min_words
                    and candidate.score(edit_cost) >= 0
                ):
                    last_covered = last
                    yield candidate
                    break


def find_best_window(
    seed: Anchor,
    words: list,
    source: list,
    edit_cost: float,
    min_words: int,
    max_edits: int,
) -> Alignment | None:
    """Return the best alignment of at least ``min_words`` words through a seed, or None if none scores 0 or more.

    Alignments must start and end on matching words. The search is exhaustive up to ``max_edits`` on each side of the
    seed, so it includes alignments that chain extension misses by stopping early.
    """
    end = seed.start + seed.length
    source_end = seed.source_start + seed.length
    left_exts = _find_prefix_alignments(
        words[: seed.start][::-1], source[: seed.source_start][::-1], max_edits
    )
    right_exts = _find_prefix_alignments(words[end:], source[source_end:], max_edits)
    lengths, source_lengths, edits = (
        np.transpose(left_exts)[:, :, None] + np.transpose(right_exts)[:, None]
    )
    scores = seed.length + np.maximum(lengths, source_lengths) - edit_cost * edits
    scores[seed.length + lengths < min_words] = -1
    if scores.max() < 0:
        return None
    i, j = np.unravel_index(scores.argmax(), scores.shape)
    (left, source_left, left_edits), (right, source_right, right_edits) = (
        left_exts[i],
        right_exts[j],
    )
    source_bounds = seed.source_start - source_left, source_end + source_right
    return Alignment(
        seed.start - left, end + right, *source_bounds, left_edits + right_edits
    )


def _find_prefix_alignments(
    words: list, source: list, max_edits: int
) -> list[tuple[int, int, int]]:
    """Return the longest prefix alignment that ends on a matching word, for each diagonal and edit count."""
    alignments, prev_wavefront = [(0, 0, 0)], {}
    for edits, wavefront in enumerate(
        islice(_iter_wavefronts(words, source), max_edits + 1)
    ):
        for diagonal, furthest in wavefront.items():
            for offset in range(
                furthest, max(prev_wavefront.get(diagonal, 0), -diagonal), -1
            ):
                if words[offset - 1] == source[offset + diagonal - 1]:
                    alignments.append((offset, offset + diagonal, edits))
                    break
        prev_wavefront = wavefront
    return alignments


def _iter_extensions(
    alignment: Alignment, words: list, source: list, edit_cost: float
) -> Iterator[Alignment]:
    """Yield the alignment, followed by extensions that allow progressively more edits."""
    yield alignment
    start, end, source_start, source_end, edits = alignment
    sides = (words[:start][::-1], source[:source_start][::-1]), (
        words[end:],
        source[source_end:],
    )
    left_exts, right_exts = (
        [_find_best_extension(*side, cost) for cost in (edit_cost, _LENIENT_EDIT_COST)]
        for side in sides
    )
    for left, source_left, left_edits in left_exts:
        for right, source_right, right_edits in right_exts:
            source_bounds = source_start - source_left, source_end + source_right
            yield Alignment(
                start - left,
                end + right,
                *source_bounds,
                left_edits + edits + right_edits,
            )


def _iter_forward_anchors(
    seed: Anchor, words: list, source: list, max_gap: int
) -> Iterator[Anchor]:
    """Yield the seed and subsequent matches, each extended up to the first mismatch."""
    start, source_start, size = seed

    def iter_ngrams(tokens: list, offset: int) -> Iterator[tuple[int, tuple]]:
        return enumerate(
            zip(
                *(tokens[i : i + max_gap + 1] for i in range(offset, offset + size)),
                strict=False,
            )
        )

    while True:
        end, source_end = start + size, source_start + size
        while (
            end < len(words)
            and source_end < len(source)
            and words[end] == source[source_end]
        ):
            end, source_end = end + 1, source_end + 1
        yield Anchor(start, source_start, end - start)
        ngram_index = {}
        for gap, ngram in iter_ngrams(source, source_end):
            ngram_index.setdefault(ngram, []).append(gap)
        gaps = [
            (gap, source_gap)
            for gap, ngram in iter_ngrams(words, end)
            for source_gap in ngram_index.get(ngram, ())
        ]
        if not gaps:
            return
        gap, source_gap = min(gaps, key=lambda pair: 2 * max(pair) - min(pair))
        start = end + gap
        source_start = source_end + source_gap


def _expand_anchors(
    chain: Sequence[Anchor], words: list, source: list
) -> list[Alignment]:
    """Expand each anchor over matching words in both directions, stopping at its neighbours."""
    segments, prev_end, prev_source_end = [], 0, 0
    for (start, source_start, length), successor in zip(
        chain, [*chain[1:], (len(words), len(source))], strict=True
    ):
        end = start + length
        diagonal = source_start - start
        while (
            start > max(prev_end, prev_source_end - diagonal)
            and words[start - 1] == source[start + diagonal - 1]
        ):
            start -= 1
        while (
            end < min(successor[0], successor[1] - diagonal)
            and words[end] == source[end + diagonal]
        ):
            end += 1
        segments.append(Alignment(start, end, start + diagonal, end + diagonal, 0))
        prev_end, prev_source_end = end, end + diagonal
    return segments


def _gap_edit_distance(
    left: Alignment, right: Alignment, words: list, source: list
) -> int:
    """Return the edit distance between the text gap and the source gap. Overlapping words are assigned to ``left``."""
    overlap = max(left.end - right.start, left.source_end - right.source_start, 0)
    gap = words[left.end : right.start + overlap]
    source_gap = source[left.source_end : right.source_start + overlap]
    wavefronts = enumerate(_iter_wavefronts(gap, source_gap))
    return next(
        edits
        for edits, wavefront in wavefronts
        if wavefront.get(len(source_gap) - len(gap)) == len(gap)
    )


def _find_best_extension(
    words: list, source: list, edit_cost: float
) -> tuple[int, int, int]:
    """Return the text length, source length and edit count of the best-scoring prefix alignment."""
    best, best_score = (0, 0, 0), 0
    if set(words[: _MAX_EDITS_WITHOUT_GAIN + 1]).isdisjoint(
        source[: _MAX_EDITS_WITHOUT_GAIN + 1]
    ):
        return best
    for edits, wavefront in enumerate(_iter_wavefronts(words, source)):
        if edits > best[2] + _MAX_EDITS_WITHOUT_GAIN:
            break
        for diagonal, offset in wavefront.items():
            if (score := offset + min(diagonal, 0) - edit_cost * edits) > best_score:
                best = (offset, offset + diagonal, edits)
                best_score = score
    return best


def _iter_wavefronts(words: list, source: list) -> Iterator[dict[int, int]]:
    """Yield the wavefront for 0, 1, 2, ... edits, mapping each diagonal to the furthest offset reached in ``words``.

    A diagonal is the offset in ``source`` minus the offset in ``words``.
    """
    offsets = {0: 0}
    while True:
        front = {}
        for diagonal, offset in offsets.items():
            limit = min(len(words), len(source) - diagonal)
            while offset < limit and words[offset] == source[offset + diagonal]:
                offset += 1
            front[diagonal] = min(offset, limit)
        yield front
        diagonals = range(
            max(min(front) - 1, -len(words)), min(max(front) + 1, len(source)) + 1
        )
        offsets = {
            d: max(front.get(d, -1) + 1, front.get(d + 1, -1) + 1, front.get(d - 1, 0))
            for d in diagonals
        }
