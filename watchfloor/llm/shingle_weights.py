"""TF-IDF vectors over word shingles, with document frequencies computed over the whole corpus.

There are about as many distinct shingles as words, far too many to broadcast or to shuffle as one row each. Instead,
documents are hash-partitioned into shards and the shingle hash space into as many buckets, all of bounded size. Each
shard sends each bucket one packed list of its distinct shingles with their local document frequencies, and receives the
global frequencies in the same order. This pre-aggregation avoids skew: a hot shingle reaches its bucket once per shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.llm.arrays import (
    lengths_to_offsets,
    unflatten_bytes,
    unflatten_lists,
    is_run_start,
    flatten_bytes,
    flatten_lists,
    slice_batches,
)
from watchfloor.llm.tables import compute_num_groups
from watchfloor.llm.words import Words

SHARD_BYTES = 6 << 20
VECTOR_SCHEMA = (
    "doc_id long, shingles array<long>, weights array<double>, holders array<long>, own_weight double, weight double, "
    "counts array<int>, own_count double, count double"
)

# A bucket holds about a million shingles, so six hash bytes are enough to distinguish them.
_KEY_BYTES = 6


def compute_shingle_weights(
    docs: DataFrame, num_docs: int, total_bytes: int, width: int, min_shared: float = 0
) -> DataFrame:
    """Compute TF-IDF vectors for ``num_docs`` documents with distinct ids and a combined size of ``total_bytes``.

    A shingle is ``width`` consecutive words, or all words of a shorter document. Its weight is its term frequency times
    ``1 + ln((1 + num_docs) / (1 + document frequency))``. A vector lists the sorted shared ``shingles`` with their
    ``weights`` and document frequencies (``holders``). Shingles unique to one document can never match, so only their
    summed ``own_weight`` is kept. ``counts``, ``own_count`` and ``count`` are the raw term frequency equivalents.
    Documents that share nothing, or less than ``min_shared`` of both their total ``weight`` and their total ``count``,
    are dropped.
    """
    num_shards = compute_num_groups(docs.sparkSession, total_bytes, SHARD_BYTES)

    def count_local_doc_freqs(shard: pa.Table) -> pa.Table:
        shingles = _build_postings(shard, width)[0]
        run_starts = np.flatnonzero(is_run_start(shingles))
        buckets = ((shingles[run_starts] >> 32) * num_shards >> 32).astype(np.int32)
        offsets = np.append(np.flatnonzero(is_run_start(buckets)), len(buckets))
        keys = (
            shingles[run_starts]
            .astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)[:, :_KEY_BYTES]
            .ravel()
        )
        return pa.table(
            {
                "shard": pa.repeat(shard["shard"][0], len(offsets) - 1),
                "bucket": buckets[offsets[:-1]],
                "keys": unflatten_bytes(keys, _KEY_BYTES * offsets, pa.binary()),
                "holders": unflatten_lists(
                    np.diff(run_starts, append=len(shingles)).astype(np.int32), offsets
                ),
            }
        )

    def sum_doc_freqs(bucket: pa.Table) -> pa.Table:
        local_freqs, offsets = flatten_lists(bucket["holders"])
        keys = np.zeros((len(local_freqs), 8), np.uint8)
        keys[:, :_KEY_BYTES] = flatten_bytes(bucket["keys"].combine_chunks())[
            0
        ].reshape(-1, _KEY_BYTES)
        shingle_indices = np.unique(keys.view("<u8").ravel(), return_inverse=True)[1]
        global_freqs = np.bincount(shingle_indices, local_freqs).astype(np.int64)[
            shingle_indices
        ]
        return bucket.select(["shard", "bucket"]).append_column(
            "holders", unflatten_lists(global_freqs, offsets)
        )

    def build_vectors(shard: pa.Table, global_freqs: pa.Table) -> pa.Table:
        shingles, doc_indices, term_freqs = _build_postings(shard, width)
        doc_freqs = flatten_lists(global_freqs.sort_by("bucket")["holders"])[0][
            np.cumsum(is_run_start(shingles)) - 1
        ]
        weights = term_freqs * (1 + np.log((1 + num_docs) / (1 + doc_freqs)))
        is_shared = doc_freqs > 1
        own_weight, shared_weight = (
            np.bincount(doc_indices, weights * mask, len(shard))
            for mask in (~is_shared, is_shared)
        )
        own_count, shared_count = (
            np.bincount(doc_indices, term_freqs * mask, len(shard))
            for mask in (~is_shared, is_shared)
        )
        is_eligible = shared_weight > min_shared * (own_weight + shared_weight)
        is_eligible |= shared_count > min_shared * (own_count + shared_count)
        posting_indices = np.flatnonzero(is_shared & is_eligible[doc_indices])
        posting_indices = posting_indices[
            np.argsort(doc_indices[posting_indices], kind="stable")
        ]
        offsets = lengths_to_offsets(
            np.bincount(doc_indices[posting_indices], minlength=len(shard))[is_eligible]
        )
        return pa.table(
            {
                "doc_id": shard["doc_id"].filter(is_eligible),
                "shingles": unflatten_lists(
                    shingles[posting_indices].view(np.int64), offsets
                ),
                "weights": unflatten_lists(weights[posting_indices], offsets),
                "holders": unflatten_lists(doc_freqs[posting_indices], offsets),
                "own_weight": own_weight[is_eligible].astype(float),
                "weight": (own_weight + shared_weight)[is_eligible].astype(float),
                "counts": unflatten_lists(
                    term_freqs[posting_indices].astype(np.int32), offsets
                ),
                "own_count": own_count[is_eligible].astype(float),
                "count": (own_count + shared_count)[is_eligible].astype(float),
            }
        )

    # Both passes over the shards reuse the output of this shuffle.
    sharded_df = docs.select(
        F.pmod(F.hash("doc_id"), F.lit(num_shards)).alias("shard"), "doc_id", "text"
    ).repartition("shard")
    local_freqs_df = sharded_df.groupBy("shard").applyInArrow(
        count_local_doc_freqs, "shard int, bucket int, keys binary, holders array<int>"
    )
    global_freqs_df = local_freqs_df.groupBy("bucket").applyInArrow(
        sum_doc_freqs, "shard int, bucket int, holders array<long>"
    )
    return (
        sharded_df.groupBy("shard")
        .cogroup(global_freqs_df.groupBy("shard"))
        .applyInArrow(build_vectors, VECTOR_SCHEMA)
    )


def _build_postings(
    shard: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, distinct (shingle, row index) pairs and their term frequencies as parallel arrays."""
    chunks = [
        _hash_shingles(Words.of(batch["text"]), width)
        for batch in slice_batches(shard.to_batches(), "text")
    ]
    shingles, counts = (np.concatenate(column) for column in zip(*chunks, strict=True))
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    doc_indices = np.repeat(np.arange(len(counts), dtype=np.int32), counts)[order]
    run_starts = np.flatnonzero(is_run_start(shingles, doc_indices))
    return (
        shingles[run_starts],
        doc_indices[run_starts],
        np.diff(run_starts, append=len(shingles)),
    )


def _hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of all documents in order, and the number of shingles per document."""
    hashes = words.grams(width)
    is_start = words.begins_window(width)
    word_counts = words.counts
    for length in np.unique(
        word_counts[(word_counts > 0) & (word_counts < width)]
    ).tolist():
        doc_starts = words.bounds[:-1][word_counts == length]
        hashes[doc_starts], is_start[doc_starts] = words.grams(length)[doc_starts], True
    return hashes[is_start], np.maximum(word_counts - width + 1, word_counts > 0)
