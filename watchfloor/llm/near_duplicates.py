"""Cluster near-duplicate documents by the weighted Jaccard similarity of their TF-IDF shingles.

The more variants a text has, the more IDF down-weights their shared shingles relative to their edits, until no variant
would count as a duplicate. Every step therefore also runs on raw term frequencies, which do not depend on the rest of
the corpus, and a match under either weighting links two texts.

Texts that share an LSH band of consistent weighted samples (weighted MinHash) are candidates, which are verified on
their full vectors. A bucket is never expanded into all pairs: its members are compared with one pivot, so a million
variants of one text take a million comparisons.

Buckets that still contain several clusters are resolved exactly with prefix filtering. Two near duplicates must share
one of their rarest shingles (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007), so the remaining
texts are rebucketed by those shingles, and the number of pivots grows until no bucket could link two clusters.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.logic import total
from watchfloor.llm.arrays import lengths_to_offsets, flatten_lists, concat_ranges
from watchfloor.llm.copies import (
    get_distinct_texts,
    find_exact_duplicates,
    keep_cluster_representatives,
)
from watchfloor.llm.shingle_weights import compute_shingle_weights
from watchfloor.llm.tables import (
    compute_num_groups,
    store,
    materialize_with_count,
    materialize_with_metric,
)
from watchfloor.llm.weighted_minhash import compute_lsh_buckets
from watchfloor.operators.graphs import (
    compute_contractions,
    relabel_nodes,
    to_undirected,
)
from watchfloor.operators.rows import top_n_per_group

_PIVOT_GROWTH_FACTOR = 16
_SHINGLES_PER_SHARD = 500_000
_ROUNDING_TOLERANCE = 1e-9
_WEIGHTINGS = ("weights", "weight"), ("counts", "count")


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. The default LSH bands miss 1 in 20,000 pairs exactly at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    rows_per_band: int = 5


DEFAULT_SIMILARITY = SimilarityConfig()


def find_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_rows`` and ``class_id``, the smallest id in its connected component.

    Frequencies are computed over all distinct texts, and texts are compared in full. Two texts are linked if their
    similarity meets the threshold, with or without IDF weighting. Null text is treated as empty, and texts without
    words are duplicates only if identical. Rows that share an id form one document, represented by the text with the
    smallest digest. Rows with a null id cannot be identified and are excluded. Empty input yields no clusters, and
    other input columns are ignored.
    """
    exact_clusters, n_texts, total_size = find_exact_duplicates(docs)
    texts = get_distinct_texts(docs, exact_clusters)
    threshold = config.threshold - _ROUNDING_TOLERANCE
    vectors = compute_shingle_weights(
        texts, n_texts, total_size, config.shingle_words, min_shared=threshold
    )
    vectors, n_shingles = materialize_with_metric(vectors, total(F.size("shingles")))
    n_shards = compute_num_groups(docs.sparkSession, n_shingles, _SHINGLES_PER_SHARD)
    contractions = []

    def run_pivot_round(members: DataFrame, pivots_per_bucket: int) -> DataFrame | None:
        """Merge the clusters matched by each bucket's pivots, and return the members that could still link clusters."""
        most_shared_first = [F.col("weight") / F.col("max_partner"), "doc_id"]
        minority_members = members.filter("class_id <> main_class")
        pivots = store(
            top_n_per_group(
                minority_members, ["bucket"], most_shared_first, pivots_per_bucket
            )
        )
        edges, n_edges = materialize_with_count(
            to_undirected(
                _verify_candidate_pairs(
                    _generate_candidate_pairs(members, pivots),
                    vectors,
                    n_shards,
                    threshold,
                )
            )
        )
        members = members.join(pivots, ["bucket", "doc_id"], "left_anti").drop(
            "main_class"
        )
        if n_edges:
            contractions.extend(new_contractions := compute_contractions(edges))
            members = store(relabel_nodes(members, "class_id", new_contractions))
        return _filter_multi_cluster_buckets(members)

    lsh_buckets = _bucket_by_both_weightings(
        vectors, lambda df: compute_lsh_buckets(df, config.bands, config.rows_per_band)
    )
    shared_weight = F.col("weight") - F.col("own_weight")
    members = _filter_multi_cluster_buckets(
        _store_bucket_members(
            lsh_buckets.withColumn("class_id", F.col("doc_id")),
            shared_weight,
            threshold,
        )
    )
    if members is not None and (members := run_pivot_round(members, 1)) is not None:
        unresolved = vectors.join(
            members.select("doc_id", "class_id").distinct(), "doc_id"
        )
        prefix_buckets = _bucket_by_both_weightings(
            unresolved, lambda df: _build_prefix_filter_buckets(df, threshold)
        )
        members = _filter_multi_cluster_buckets(
            _store_bucket_members(prefix_buckets, F.col("rest"), threshold)
        )
    pivots_per_bucket = 1
    while members is not None:
        pivots_per_bucket = min(pivots_per_bucket * _PIVOT_GROWTH_FACTOR, 1 << 30)
        members = run_pivot_round(members, pivots_per_bucket)
    return relabel_nodes(exact_clusters, "class_id", contractions).select(
        "doc_id", "n_rows", "class_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep one row for the smallest id in each cluster, plus all rows with a null id. All columns are preserved."""
    return keep_cluster_representatives(docs, find_duplicate_clusters(docs, config))


def _bucket_by_both_weightings(
    vectors: DataFrame, bucket_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Bucket the texts by TF-IDF weights and by raw term counts, using separate buckets for each weighting."""
    tf_vectors = {
        "weights": F.col("counts").cast("array<double>"),
        "own_weight": F.col("own_count"),
    }
    tf_vectors = vectors.withColumns({**tf_vectors, "weight": F.col("count")})
    tfidf_buckets, tf_buckets = (
        bucket_fn(df.drop("counts")) for df in (vectors, tf_vectors)
    )
    return tfidf_buckets.unionByName(
        tf_buckets.withColumn("bucket", F.bitwise_not("bucket"))
    )


def _build_prefix_filter_buckets(vectors: DataFrame, threshold: float) -> DataFrame:
    """Emit a ``bucket`` for each shingle that could be the rarest one a text shares with a near duplicate.

    ``rest`` is the total weight of that shingle and all more frequent ones, an upper bound on the pair's overlap.
    """

    def emit_prefix_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, offsets = flatten_lists(batch["shingles"])
            weights, doc_freqs = (
                flatten_lists(batch["weights"])[0],
                flatten_lists(batch["holders"])[0],
            )
            row_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
            order = np.lexsort((doc_freqs, row_indices))
            suffix_weights = np.concatenate(
                [
                    np.cumsum(doc_weights[::-1])[::-1]
                    for doc_weights in np.split(weights[order], offsets[1:-1])
                ]
            )
            in_prefix = (
                suffix_weights >= threshold * batch["weight"].to_numpy()[row_indices]
            )
            result = batch.select(["doc_id", "class_id", "weight"]).take(
                row_indices[in_prefix]
            )
            result = result.append_column(
                "bucket", pa.array(shingles[order][in_prefix])
            )
            yield result.append_column("rest", pa.array(suffix_weights[in_prefix]))

    return vectors.mapInArrow(
        emit_prefix_shingles,
        "doc_id long, class_id long, weight double, bucket long, rest double",
    )


def _store_bucket_members(
    members: DataFrame, max_overlap: Column, threshold: float
) -> DataFrame:
    """Store bucket members with ``max_partner``, the maximum weight of a near duplicate given ``max_overlap``."""
    max_partner_weight = max_overlap * (1 + 1 / threshold) - F.col("weight")
    return store(
        members.select(
            "bucket",
            "doc_id",
            "class_id",
            "weight",
            max_partner_weight.alias("max_partner"),
        )
    )


def _filter_multi_cluster_buckets(members: DataFrame) -> DataFrame | None:
    """Return members that could still link two clusters, or None. ``main_class`` is their bucket's largest cluster."""
    weight_bounds = F.min("weight").alias("weight"), F.max("max_partner").alias(
        "max_partner"
    )
    clusters = members.groupBy("bucket", "class_id").agg(
        F.count("*").alias("size"), *weight_bounds
    )
    largest_cluster = F.expr(
        "max(struct(size, weight / max_partner, class_id)).class_id"
    )
    buckets = clusters.groupBy("bucket").agg(
        F.count("*"), largest_cluster, *weight_bounds
    )
    buckets = buckets.toDF("bucket", "classes", "main_class", "lightest", "most")
    buckets, count = materialize_with_count(buckets.filter("classes > 1"))
    if count:
        eligible = members.join(buckets, "bucket").filter(
            "weight <= most AND max_partner >= lightest"
        )
        minority_count = F.expr("count_if(class_id <> main_class)")
        members, count = materialize_with_metric(
            eligible.select(*members.columns, "main_class"), minority_count
        )
    return members if count else None


def _generate_candidate_pairs(members: DataFrame, pivots: DataFrame) -> DataFrame:
    """Join each ``pivot`` in cluster ``source`` to its buckets' members in other clusters, within the weight bounds."""
    pivots = pivots.selectExpr(
        "bucket",
        "doc_id AS pivot",
        "class_id AS source",
        "struct(weight, max_partner) AS own",
    )
    is_candidate = (
        "class_id <> source AND weight <= own.max_partner AND own.weight <= max_partner"
    )
    return members.join(pivots, "bucket").filter(is_candidate)


def _verify_candidate_pairs(
    pairs: DataFrame, vectors: DataFrame, n_shards: int, threshold: float
) -> DataFrame:
    """Return the ``source, target`` cluster ids of the pairs that meet the threshold under either weighting.

    Vectors are hash-partitioned into shards (``lane``) of bounded size, so a pivot's vector is shuffled once per shard
    rather than once per pair.
    """

    def verify_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        doc_ids, (shingles, offsets) = shard["doc_id"].to_numpy(), flatten_lists(
            shard["shingles"]
        )
        weightings = [
            (
                weights_col,
                total_col,
                flatten_lists(shard[weights_col])[0],
                shard[total_col].to_numpy(),
            )
            for weights_col, total_col in _WEIGHTINGS
        ]
        edges = set()
        for pivot in queries.to_struct_array() if len(queries) else ():
            candidate_ids, targets = (
                field.to_numpy() for field in pivot["partners"].values.flatten()
            )
            row_indices = np.searchsorted(doc_ids, candidate_ids)
            sizes = offsets[row_indices + 1] - offsets[row_indices]
            shingle_indices = concat_ranges(offsets[row_indices], sizes)
            positions, in_pivot = _look_up_shingles(
                shingles[shingle_indices], pivot["shingles"].values.to_numpy()
            )
            for weights_col, total_col, weights, totals in weightings:
                min_weights = (
                    np.minimum(
                        weights[shingle_indices],
                        pivot[weights_col].values.to_numpy()[positions],
                    )
                    * in_pivot
                )
                intersection = np.add.reduceat(
                    min_weights, lengths_to_offsets(sizes)[:-1]
                )
                jaccard = intersection / (
                    totals[row_indices] + pivot[total_col].as_py() - intersection
                )
                edges.update(
                    (pivot["source"].as_py(), target)
                    for target in targets[jaccard >= threshold]
                )
        return pa.table(
            list(np.array(list(edges), np.int64).reshape(-1, 2).T), ["source", "target"]
        )

    vectors = vectors.select(
        "doc_id", "shingles", "weights", "weight", "counts", "count"
    )
    shard_id = F.pmod(F.hash("doc_id"), F.lit(n_shards)).alias("lane")
    queries = pairs.groupBy(shard_id, "pivot", "source").agg(
        F.collect_set(F.struct("doc_id", "class_id")).alias("partners")
    )
    queries = queries.join(vectors.toDF("pivot", *vectors.columns[1:]), "pivot")
    shards = vectors.select(shard_id, "*")
    return (
        queries.groupBy("lane")
        .cogroup(shards.groupBy("lane"))
        .applyInArrow(verify_shard, "source long, target long")
    )


def _look_up_shingles(
    shingles: np.ndarray, sorted_shingles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search ``sorted_shingles`` for each shingle, returning its index and whether it was found."""
    positions = np.minimum(
        np.searchsorted(sorted_shingles.view(np.uint64), shingles.view(np.uint64)),
        len(sorted_shingles) - 1,
    )
    return positions, sorted_shingles[positions] == shingles
