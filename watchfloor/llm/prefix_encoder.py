"""Compute the BPE token count of every prefix of a text using dynamic programming.

The encoding of a prefix is the encoding of a shorter prefix plus one token. If ``last[i]`` is the final token of the
first ``i`` bytes of a word, then ``count[i] = count[i - size(last[i])] + 1``. That token starts as byte ``i`` and is
extended to the left as long as it merges with the preceding prefix, whose final token is already known.
"""

import json
import re
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

from watchfloor.llm.arrays import (
    lengths_to_offsets,
    unflatten_lists,
    is_run_start,
    concat_ranges,
)
from watchfloor.llm.tokenizing import SEPARATOR, SegmentCache, load_tokenizer

_NONE = -1
_CACHE_SLOTS = 1_048_573
# Prefixes up to this many bytes are vectorised across words. Longer words are rare and continue byte by byte.
_SHARED_DEPTH = 128
# A prefix that ends inside a special token or contraction, or after several spaces, is pre-tokenized differently from
# the full text, so its last two words are recounted.
_CONTRACTION = "(?i:'(?:re|ve|ll))"
_AFTER_SPACES = r"(?<=[^\0][^\S\x1c-\x1f]{2})(?=[\S\x1c-\x1f])"


class BpeMergeRules:
    """The merge rules of a BPE model, indexed to find the final token of a prefix."""

    def __init__(self, model: dict, vocab_size: int) -> None:
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._tokens = vocab_size
        self._rules = {}
        self._origins = {}
        sizes = [1] * vocab_size
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            merged = vocab[left + right]
            self._rules[vocab[left], vocab[right]] = rank, merged
            self._origins[merged] = rank, vocab[right]
            sizes[merged] = sizes[vocab[left]] + sizes[vocab[right]]
        self._sizes = np.array(sizes)
        self._marks_ends = bool(suffix)
        self._inner = np.arange(vocab_size)
        self._final = np.arange(vocab_size)
        for symbol in (
            token for token in vocab if len(token) == 1 and token + suffix in vocab
        ):
            self._inner[vocab[symbol + suffix]], self._final[vocab[symbol]] = (
                vocab[symbol],
                vocab[symbol + suffix],
            )
        self._memo = np.full(_CACHE_SLOTS, -1)

    def count_prefixes(
        self, symbols: np.ndarray, prefix_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the token count of the word prefix ending at each byte, given its 1-based position in the word."""
        last_tokens = self._inner[symbols]
        counts = np.zeros(len(symbols), np.int32)
        capped_lengths = np.minimum(prefix_lengths, _SHARED_DEPTH + 1).astype(np.uint8)
        order = np.argsort(capped_lengths, kind="stable")
        offsets = lengths_to_offsets(np.bincount(capped_lengths)[1 : _SHARED_DEPTH + 1])
        for start, stop in pairwise(offsets):
            pos = order[start:stop]
            last_tokens[pos], counts[pos] = self._grow_all(
                last_tokens[pos], pos, prefix_lengths[pos], last_tokens, counts
            )
        for pos in order[offsets[-1] :].tolist():
            last_tokens[pos], counts[pos] = self._grow(
                int(last_tokens[pos]),
                pos,
                int(prefix_lengths[pos]),
                last_tokens,
                counts,
            )
        if self._marks_ends:
            return self._grow_all(
                self._final[symbols],
                np.arange(len(symbols)),
                prefix_lengths,
                last_tokens,
                counts,
            )[1]
        return counts

    def _grow(
        self,
        token: int,
        pos: int,
        prefix_length: int,
        last_tokens: np.ndarray,
        counts: np.ndarray,
    ) -> tuple[int, int]:
        """Run one step of the recurrence, returning the final token and token count of the prefix ending at ``pos``."""
        while (size := int(self._sizes[token])) < prefix_length:
            merged = self._join(int(last_tokens[pos - size]), token)
            if merged == _NONE:
                return token, counts[pos - size] + 1
            token = merged
        return token, 1

    def _grow_all(
        self,
        tokens: np.ndarray,
        positions: np.ndarray,
        prefix_lengths: np.ndarray,
        last_tokens: np.ndarray,
        counts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Vectorised ``_grow``. All shorter prefixes must already be computed."""
        active = np.flatnonzero(prefix_lengths > 1)
        while len(active):
            active_tokens = tokens[active]
            merged = self._join_all(
                last_tokens[positions[active] - self._sizes[active_tokens]],
                active_tokens,
            )
            merged_indices = np.flatnonzero(merged != _NONE)
            active = active[merged_indices]
            merged = merged[merged_indices]
            tokens[active] = merged
            active = active[self._sizes[merged] < prefix_lengths[active]]
        sizes = self._sizes[tokens]
        return (
            tokens,
            np.where(sizes < prefix_lengths, counts[positions - sizes], 0) + 1,
        )

    def _join(self, prev_token: int, token: int) -> int:
        """Return the result of merging ``token`` with a prefix ending in ``prev_token``, or ``_NONE`` if none applies.

        As the prefix is encoded, it ends in successively longer right descendants of ``prev_token`` in the merge tree.
        ``token`` merges with the first one for which that merge ranks ahead of the merge that would consume it.
        """
        result, rank_limit = _NONE, len(self._rules)
        while prev_token != _NONE:
            rank, merged = self._rules.get((prev_token, token), (rank_limit, _NONE))
            if rank < rank_limit:
                result = merged
            rank_limit, prev_token = self._origins.get(prev_token, (0, _NONE))
        return result

    def _join_all(self, prev_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Vectorised ``_join``, backed by a fixed-size cache whose slots pack a token pair and its result."""
        pair_keys = prev_tokens * self._tokens + tokens
        result_bits = self._tokens.bit_length()
        cached = self._memo[pair_keys % _CACHE_SLOTS]
        misses = np.flatnonzero(cached >> result_bits != pair_keys)
        missing_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
        results = np.array(
            [
                self._join(*divmod(key, self._tokens)) + 1
                for key in missing_keys.tolist()
            ],
            np.int64,
        )
        self._memo[missing_keys % _CACHE_SLOTS] = entries = (
            missing_keys << result_bits | results
        )
        cached[misses] = entries[inverse]
        return (cached & ((1 << result_bits) - 1)) - 1


class PrefixEncoder:
    """Computes per-character token count deltas for a byte-level BPE tokenizer."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        model = config["model"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "ignore_merges", "continuing_subword_prefix"))
        ):
            raise ValueError(
                "Prefix counts need a BPE tokenizer that applies nothing but its merges"
            )
        # Without merges, the tokenizer only normalises, pre-tokenizes and maps bytes to token ids.
        no_merge_config = {
            **config,
            "model": {**model, "merges": []},
            "post_processor": None,
        }
        self._speller = load_tokenizer(json.dumps(no_merge_config))
        self._merges = BpeMergeRules(model, self._speller.get_vocab_size())
        special_patterns = [
            re.escape(token["content"]) for token in config["added_tokens"]
        ]
        self._unstable = re.compile(
            "|".join([_AFTER_SPACES, *special_patterns, _CONTRACTION])
        )

    def steps(self, segments: list[str]) -> pa.ListArray:
        """Return the token count deltas between consecutive prefixes of each segment, one per code point."""
        text = SEPARATOR.join(["", *segments])
        char_ends, is_word_start, cumulative_counts = self._count_bytes(text)
        counts = cumulative_counts[
            np.maximum(
                np.cumsum(np.bincount(char_ends, minlength=len(text) + 1)) - 1, 0
            )
        ]
        lengths = np.fromiter(map(len, segments), np.int64)
        starts = lengths_to_offsets(lengths + len(SEPARATOR))[1:] - lengths

        unstable_matches = self._unstable.finditer(text)
        prefix_ends = np.array(
            [
                end
                for m in unstable_matches
                for end in range(m.start() + 1, m.end()) or [m.end()]
            ],
            np.int64,
        )
        segment_indices = np.searchsorted(starts, prefix_ends) - 1
        in_segment = prefix_ends < (starts + lengths)[segment_indices]
        if in_segment.any():
            prefix_ends, segment_starts = (
                prefix_ends[in_segment],
                starts[segment_indices[in_segment]],
            )
            word_ends = char_ends[
                np.flatnonzero(np.roll(is_word_start & is_run_start(char_ends), -1))
            ]
            recount_starts = np.maximum(
                word_ends[np.maximum(np.searchsorted(word_ends, prefix_ends) - 2, 0)],
                segment_starts,
            )
            base_counts = cumulative_counts[
                np.searchsorted(char_ends, recount_starts, side="right") - 1
            ]
            counts[prefix_ends] = base_counts + self._count_whole(
                [text[a:b] for a, b in zip(recount_starts, prefix_ends, strict=True)]
            )
        return unflatten_lists(
            np.diff(counts)[concat_ranges(starts, lengths)].astype(np.int16),
            lengths_to_offsets(lengths),
        )

    def _count_bytes(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the character end offset, word-start flag and cumulative token count for each encoded byte."""
        encoding = self._speller.encode(text, add_special_tokens=False)
        char_ends = np.maximum.accumulate(
            np.fromiter(chain.from_iterable(encoding.offsets), np.int64)[1::2]
        )
        is_word_start = is_run_start(np.array(encoding.word_ids))
        word_starts = np.flatnonzero(is_word_start)
        word_ids = np.cumsum(is_word_start) - 1
        prefix_counts = self._merges.count_prefixes(
            np.array(encoding.ids), np.arange(len(word_ids)) - word_starts[word_ids] + 1
        )
        return (
            char_ends,
            is_word_start,
            lengths_to_offsets(prefix_counts[word_starts[1:] - 1])[word_ids]
            + prefix_counts,
        )

    def _count_whole(self, texts: list[str]) -> np.ndarray:
        """Return the total token count of each text in a batch of short texts."""
        char_ends, _, cumulative_counts = self._count_bytes(
            SEPARATOR.join(["", *texts, ""])
        )
        separator_ends = lengths_to_offsets(
            np.array([len(text) + len(SEPARATOR) for text in texts])
        ) + len(SEPARATOR)
        return (
            np.diff(cumulative_counts[np.searchsorted(char_ends, separator_ends)]) - 1
        )


def prefix_steps(definition: str) -> SegmentCache:
    """Return a cache that maps texts to their token count delta at each code point."""
    return SegmentCache(PrefixEncoder(definition).steps, pa.int16())
