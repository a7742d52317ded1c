"""Find the word n-grams that occur more than once in a corpus.

An n-gram starts at every word, so shuffling one row per n-gram is too expensive. Instead, texts are partitioned into
shards and the hash space into the same number of buckets. Each shard sends each bucket a packed list of its distinct
n-grams and receives those that another shard also sent. Only four bytes of each hash are shuffled, which can cause
false positives (a unique n-gram marked as shared) but never false negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.llm.arrays import (
    unflatten_bytes,
    unflatten_lists,
    is_run_start,
    flatten_bytes,
    flatten_lists,
    slice_batches,
)
from watchfloor.llm.shingle_weights import SHARD_BYTES
from watchfloor.llm.tables import compute_num_groups
from watchfloor.llm.words import Words

WORD_BYTES = 4

_HASHED_WORDS_SCHEMA = "doc_id long, n_words int, words binary"


def index_texts(texts: DataFrame, total_bytes: int, seed_length: int) -> DataFrame:
    """Return each text's hashed ``words`` and the positions (``places``) of its shared ``seed_length``-grams."""
    num_shards = compute_num_groups(texts.sparkSession, total_bytes, SHARD_BYTES)

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words = Words.of(batch["text"])
            columns = [
                batch["doc_id"],
                words.counts.astype(np.int32),
                _pack_hashes(words.hashes, words.bounds),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_words", "words"])

    def bucket_seed_keys(shard: pa.Table) -> pa.Table:
        words = _unpack_words(shard["words"].combine_chunks())
        seeds = np.sort(words.grams(seed_length)[words.begins_window(seed_length)])
        seeds = seeds[is_run_start(seeds)]
        buckets = ((seeds >> 32) * num_shards >> 32).astype(np.int32)
        offsets = np.append(np.flatnonzero(is_run_start(buckets)), len(buckets))
        shard_ids = pa.repeat(shard["shard"][0], len(offsets) - 1)
        return pa.table(
            {
                "shard": shard_ids,
                "bucket": buckets[offsets[:-1]],
                "keys": _pack_hashes(seeds, offsets),
            }
        )

    def find_cross_shard_keys(bucket: pa.Table) -> pa.Table:
        keys, offsets = _unpack_hashes(bucket["keys"].combine_chunks())
        shared_indices = np.flatnonzero(_is_in(keys, _find_duplicate_keys(keys)))
        packed_keys = _pack_hashes(
            keys[shared_indices], np.searchsorted(shared_indices, offsets)
        )
        return bucket.select(["shard"]).append_column("keys", packed_keys)

    def add_shared_positions(shard: pa.Table, cross_shard_keys: pa.Table) -> pa.Table:
        words = _unpack_words(shard["words"].combine_chunks())
        keys = words.grams(seed_length).astype("<u4")
        is_seed_start = words.begins_window(seed_length)
        shared_keys = np.append(
            _find_duplicate_keys(keys[is_seed_start]),
            _unpack_hashes(cross_shard_keys["keys"].combine_chunks())[0],
        )
        positions = group_positions_by_text(
            words, np.flatnonzero(is_seed_start & _is_in(keys, shared_keys))
        )
        return shard.drop_columns("shard").append_column("places", positions)

    # Both passes over the shards reuse the output of this shuffle.
    hashed = texts.mapInArrow(hash_words, _HASHED_WORDS_SCHEMA)
    sharded = hashed.withColumn(
        "shard", F.pmod(F.hash("doc_id"), F.lit(num_shards))
    ).repartition("shard")
    bucketed_keys = sharded.groupBy("shard").applyInArrow(
        bucket_seed_keys, "shard int, bucket int, keys binary"
    )
    duplicate_keys = bucketed_keys.groupBy("bucket").applyInArrow(
        find_cross_shard_keys, "shard int, keys binary"
    )
    return (
        sharded.groupBy("shard")
        .cogroup(duplicate_keys.groupBy("shard"))
        .applyInArrow(
            add_shared_positions, f"{_HASHED_WORDS_SCHEMA}, places array<int>"
        )
    )


def get_words_and_positions(indexed: pa.RecordBatch) -> tuple[Words, np.ndarray]:
    """Return an indexed batch's words (hashes only) and the batch-level positions of its shared n-grams."""
    words = _unpack_words(indexed["words"])
    return words, flatten_positions(words, indexed["places"])


def flatten_positions(words: Words, position_lists: pa.Array) -> np.ndarray:
    """Flatten per-text position lists into batch-level positions. Null lists are treated as empty."""
    positions, offsets = flatten_lists(position_lists.fill_null([]))
    return positions + np.repeat(words.bounds[:-1], np.diff(offsets))


def group_positions_by_text(words: Words, positions: np.ndarray) -> pa.ListArray:
    """Convert sorted batch-level positions into per-text lists. This is the inverse of ``flatten_positions``."""
    offsets = np.searchsorted(positions, words.bounds)
    return unflatten_lists(
        (positions - np.repeat(words.bounds[:-1], np.diff(offsets))).astype(np.int32),
        offsets,
    )


def _unpack_words(packed: pa.Array) -> Words:
    hashes, offsets = _unpack_hashes(packed)
    return Words(hashes.astype(np.uint64), offsets, *np.empty((3, 0), np.uint8))


def _pack_hashes(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return unflatten_bytes(
        hashes.astype("<u4").view(np.uint8), WORD_BYTES * offsets, pa.binary()
    )


def _unpack_hashes(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(packed)
    return data.view("<u4"), offsets // WORD_BYTES


def _find_duplicate_keys(keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys)
    return sorted_keys[~is_run_start(sorted_keys)]


def _is_in(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(keys), pa.array(value_set)).to_numpy(zero_copy_only=False)
