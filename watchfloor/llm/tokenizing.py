"""BPE tokenization of a corpus, with caching so that a frequent word is encoded only once per worker process.

Supported tokenizers never produce a token that continues from other text into whitespace, or from a letter into a
period or comma. Texts can therefore be split at those boundaries, and only a batch's distinct segments need encoding.
"""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from watchfloor.llm.arrays import (
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    flatten_lists,
    split_by_bytes,
)

# Delimits segments that are encoded as one string. No segment can contain it, since texts are split before its space.
SEPARATOR = "\0 "
SLICE_BYTES = 3 << 20

_CACHED_SEGMENTS = 850_000
# In a script without spaces a segment is a whole paragraph, so an entry limit alone would not bound memory.
_MAX_CACHE_BYTES = 16 << 20
_BYTES_PER_CALL = 200_000
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
_SAMPLE_TEXT = "It's  two words,\n\n\tand 12 more: é! "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def broadcast_tokenizer_cache(
    spark: SparkSession, path: str, build: Callable[[str], "SegmentCache"]
) -> Callable[[], "SegmentCache"]:
    """Broadcast a ``tokenizers`` JSON file, and return a getter that lazily builds its cache on the executors.

    The cache is stored on the broadcast value, so it is shared by all tasks that a worker process runs for one stage.
    Per-segment encoding is first validated against a sample that contains all special tokens.
    """
    definition = Path(path).read_text(encoding="utf-8")
    sample = " ".join(
        [
            _SAMPLE_TEXT,
            *(token["content"] for token in json.loads(definition)["added_tokens"]),
            _SAMPLE_TEXT,
        ]
    )
    segmented_ids, _ = token_ids(definition).apply(pa.array([sample]))
    if (
        segmented_ids.tolist()
        != load_tokenizer(definition).encode(sample, add_special_tokens=False).ids
    ):
        raise ValueError(
            f"The tokenizer {path} does not encode the words of a text independently"
        )
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_cache() -> SegmentCache:
        if "cache" not in broadcast.value:
            broadcast.value["cache"] = build(broadcast.value["definition"])
        return broadcast.value["cache"]

    return get_cache


def load_tokenizer(definition: str) -> Tokenizer:
    """Load the tokenizer with truncation and padding disabled, and add ``SEPARATOR`` as a special token."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens([AddedToken(SEPARATOR, normalized=False)])
    return tokenizer


class SegmentCache:
    """Encodes texts as numeric arrays segment by segment, memoizing the results in a size-bounded cache."""

    def __init__(
        self, compute: Callable[[list[str]], pa.ListArray], kind: pa.DataType
    ) -> None:
        self._compute = compute
        self._segments = pa.array([], pa.string())
        self._numbers = pa.array([], pa.list_(kind))

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, and return the flattened values and the offsets of each text."""
        while (
            len(self._segments) > _CACHED_SEGMENTS
            or self._segments.nbytes > _MAX_CACHE_BYTES
        ):
            # Evict the newer half, since frequent segments tend to be cached first.
            self._segments, self._numbers = (
                cached[: len(cached) // 2] for cached in (self._segments, self._numbers)
            )
        segments, text_offsets = _segments(texts)
        num_cached = len(self._segments)
        encoded = pa.concat_arrays([self._segments, segments]).dictionary_encode()
        misses = encoded.dictionary[num_cached:]
        new_values = (
            self._compute(misses[chunk].to_pylist())
            for chunk in split_by_bytes(misses, _BYTES_PER_CALL)
        )
        self._segments, self._numbers = encoded.dictionary, pa.concat_arrays(
            [self._numbers, *new_values]
        )
        values, segment_offsets = flatten_lists(
            self._numbers.take(encoded.indices[num_cached:])
        )
        return values, segment_offsets[text_offsets]


def token_ids(definition: str) -> SegmentCache:
    """Build a cache that maps texts to token ids, without BOS or EOS tokens."""
    tokenizer = load_tokenizer(definition)
    separator_id = tokenizer.token_to_id(SEPARATOR)

    def encode(segments: list[str]) -> pa.ListArray:
        (encoded,) = tokenizer.encode_batch_fast(
            [SEPARATOR.join(["", *segments, ""])], add_special_tokens=False
        )
        ids = np.array(encoded.ids, np.int32)
        separator_indices = np.flatnonzero(ids == separator_id)
        return unflatten_lists(
            ids[ids != separator_id],
            separator_indices - np.arange(len(separator_indices)),
        )

    return SegmentCache(encode, pa.int32())


def _segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the segments of all texts and each text's offsets into them. Only ASCII characters trigger a split."""
    data, text_offsets = flatten_bytes(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    space_starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    after_unicode_space = (data[space_starts - 1] > 0x7F) & np.isin(
        data[space_starts - 2], _UNICODE_SPACE_BYTES
    )
    punct_indices = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    after_letter = (data[punct_indices - 1] | 0x20) - ord("a") < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_starts[~after_unicode_space]] = is_boundary[
        punct_indices[after_letter]
    ] = is_boundary[text_offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    return unflatten_bytes(data, segment_offsets, pa.string()), np.searchsorted(
        segment_offsets, text_offsets
    )
