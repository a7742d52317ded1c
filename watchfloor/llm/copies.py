"""Exact deduplication, which the similarity operators run first so that each distinct text is compared only once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.functions.logic import total
from watchfloor.llm.bloom import BlockedBloomFilter
from watchfloor.llm.columns import select_id_and_text, text_of, unique_column_name
from watchfloor.llm.tables import store, materialize_with_count, materialize_with_metric


def find_exact_duplicates(docs: DataFrame) -> tuple[DataFrame, int, int]:
    """Return each ``doc_id`` with its ``n_rows`` and its ``class_id``, the smallest id with the same text.

    Also returns the number of distinct texts and their total size in bytes. Rows that share an id count as one
    document, represented by the text with the smallest digest. Rows with a null id are dropped, and null text is
    treated as empty.
    """
    with_id = select_id_and_text(docs).dropna(subset="doc_id")
    digests = with_id.select(
        "doc_id",
        F.struct(_text_digest(), F.octet_length("text").alias("size")).alias("content"),
    )
    per_doc = store(
        digests.groupBy("doc_id").agg(
            F.min("content").alias("content"), F.count("*").alias("n_rows")
        )
    )
    clusters = per_doc.groupBy("content").agg(F.min("doc_id").alias("class_id"))
    clusters, (n_texts, n_bytes) = materialize_with_metric(
        clusters, F.array(F.count("*"), total("content.size"))
    )
    return store(per_doc.join(clusters, "content").drop("content")), n_texts, n_bytes


def get_distinct_texts(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return one ``doc_id, text`` row per cluster from ``find_exact_duplicates``, using the cluster's smallest id."""
    return keep_cluster_representatives(select_id_and_text(docs), clusters).filter(
        "doc_id IS NOT NULL"
    )


def keep_cluster_representatives(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep one row, with all its columns, per document whose id is its ``class_id``. Rows with a null id are all kept.

    ``clusters`` has the columns ``doc_id, n_rows, class_id``. Only rows of non-representative documents or of documents
    with a duplicate id are shuffled.
    """
    dupes = clusters.filter("doc_id <> class_id OR n_rows > 1")
    dupes, n_dupes = materialize_with_count(
        dupes.withColumn("doc_id", F.col("doc_id").cast(dict(docs.dtypes)["doc_id"]))
    )
    bloom = BlockedBloomFilter.of(dupes, "doc_id", n_dupes)
    with_id = docs.filter("doc_id IS NOT NULL")
    rank_col = unique_column_name(docs, "version")
    digest_rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(_text_digest())
    )
    deduped = (
        bloom.possible_hits(with_id, "doc_id")
        .withColumn(rank_col, digest_rank)
        .filter(F.col(rank_col) == 1)
    )
    representatives = deduped.drop(rank_col).join(
        dupes.filter("doc_id <> class_id"), "doc_id", "left_anti"
    )
    return (
        bloom.sure_misses(with_id, "doc_id")
        .unionByName(representatives)
        .unionByName(docs.filter("doc_id IS NULL"))
    )


def _text_digest() -> Column:
    return F.unhex(F.substring(F.sha2(text_of(), 256), 1, 32)).alias("digest")
