"""Weighted MinHash signatures and LSH banding.

The probability that two sets produce the same sample equals their weighted Jaccard similarity (Ioffe, "Improved
Consistent Sampling, Weighted Minhash and L1 Sketching", 2010).
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from watchfloor.llm.arrays import flatten_lists, splitmix64

_QUANTIZATION_LEVELS = 1 << 16
_ELEMENT_BATCH_SIZE = 256


class ConsistentSampler:
    """Draws ``count`` samples from a weighted set. All randomness comes from hashing the element and sample index."""

    def __init__(self, count: int) -> None:
        self._salts = splitmix64(np.arange(1, count + 1, dtype=np.uint64))[:, None]
        # Inverse CDF lookup table that maps 16 random bits to a Gamma(2, 1) sample.
        grid = np.geomspace(1e-4, 20, 4096)
        self._gamma = np.interp(
            (np.arange(_QUANTIZATION_LEVELS) + 0.5) / _QUANTIZATION_LEVELS,
            1 - (1 + grid) * np.exp(-grid),
            grid,
        )
        self._gamma = self._gamma.astype(np.float32)
        self._log_gamma = np.log(self._gamma)

    def sample(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sample uint64 elements with positive weights. Each sample hashes an element and its quantized log weight."""
        samples = np.zeros(len(self._salts), np.uint64)
        min_log_a = np.full(len(self._salts), np.inf)
        log_weights = np.log(weights).astype(np.float32)
        sample_indices = np.arange(len(self._salts))
        for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
            batch_slice = slice(start, start + _ELEMENT_BATCH_SIZE)
            hashes = splitmix64(self._salts ^ elements[batch_slice])
            bits = hashes.view(np.uint16).reshape(*hashes.shape, 4)
            r = self._gamma[bits[..., 0]]
            log_c = self._log_gamma[bits[..., 1]]
            beta = bits[..., 2] / np.float32(_QUANTIZATION_LEVELS)
            level = np.floor(log_weights[batch_slice] / r + beta)
            log_a = log_c - r * (level - beta + 1)
            min_indices = sample_indices, log_a.argmin(axis=1)
            is_new_min = log_a[min_indices] < min_log_a
            min_log_a[is_new_min] = log_a[min_indices][is_new_min]
            samples[is_new_min] = splitmix64(
                hashes[min_indices]
                + level[min_indices].astype(np.int64).view(np.uint64)
            )[is_new_min]
        return samples


def compute_lsh_buckets(
    vectors: DataFrame, num_bands: int, rows_per_band: int
) -> DataFrame:
    """Return ``doc_id, weight, own_weight, bucket`` for each band of each ``compute_shingle_weights`` vector."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = ConsistentSampler(num_bands * rows_per_band)
        for batch in batches:
            (shingles, offsets), (weights, _) = flatten_lists(
                batch["shingles"]
            ), flatten_lists(batch["weights"])
            # Collapse the shingles unique to a document into one placeholder element, which preserves all similarities.
            placeholders = splitmix64(batch["doc_id"].to_numpy().view(np.uint64))
            own_weight = batch["own_weight"].to_numpy()
            buckets = np.empty((len(batch), num_bands), np.uint64)
            for row, (start, stop) in enumerate(pairwise(offsets)):
                elements = np.append(
                    shingles[start:stop].view(np.uint64), placeholders[row]
                )
                doc_weights = np.append(weights[start:stop], own_weight[row])
                buckets[row] = (
                    sampler.sample(
                        elements[doc_weights > 0], doc_weights[doc_weights > 0]
                    )
                    .reshape(num_bands, rows_per_band)
                    .sum(axis=1)
                )
            repeated_docs = batch.select(["doc_id", "weight", "own_weight"]).take(
                np.repeat(np.arange(len(batch)), num_bands)
            )
            yield repeated_docs.append_column(
                "bucket", pa.array(buckets.view(np.int64).ravel())
            )

    return vectors.drop("holders").mapInArrow(
        assign_buckets, "doc_id long, weight double, own_weight double, bucket long"
    )
