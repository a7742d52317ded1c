"""Report jobs over a directory of corpus tables, one for each operator that needs no additional input."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.llm.columns import select_id_and_text
from watchfloor.llm.decontamination import find_overlaps
from watchfloor.llm.near_duplicates import find_duplicate_clusters
from watchfloor.llm.packing import (
    DEFAULT_SEQUENCE_LENGTH,
    tokenize_and_split,
    pack_pieces,
)
from watchfloor.llm.page_differencing import extract_main_text
from watchfloor.llm.passages import find_passages
from watchfloor.llm.quality import evaluate_quality, learn_quality_rules
from watchfloor.llm.secret_scan import BASE_RULES, RULES, with_secrets
from watchfloor.llm.tables import read_corpus
from watchfloor.llm.text_statistics import COUNT_COLUMNS
from watchfloor.llm.token_counts import (
    max_prefix_length,
    total_tokens,
    with_prefix_tokens,
)
from watchfloor.llm.tokenizing import tokenizer_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that are exact or near duplicates of earlier text."""
    return find_passages(read_corpus(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the boilerplate it shares with the page at the nearest URL."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "neighbour_path", "n_lines", "n_shared_lines"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, and return each piece's position and token id checksum."""
    pieces = tokenize_and_split(
        read_corpus(spark, data_dir, "documents"),
        tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against fixed rules and rules learned from the labels, reporting any rejecting rule."""
    docs = read_corpus(spark, data_dir, "documents")
    rules = learn_quality_rules(docs, read_corpus(spark, data_dir, "labels"))
    return evaluate_quality(docs, rules).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "rule"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by a benchmark 10-gram and the matching benchmark items."""
    overlaps = find_overlaps(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans without exposing the values. An assignment's span starts at its keyword."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [replace(rule, whole_match=rule in BASE_RULES) for rule in RULES]
    return with_secrets(
        select_id_and_text(read_corpus(spark, data_dir, "documents")), rules
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, and flag the representative to keep."""
    clusters = find_duplicate_clusters(read_corpus(spark, data_dir, "documents"))
    return clusters.selectExpr("doc_id", "class_id", "doc_id = class_id AS kept")


def token_budgets(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens, and report how many of its characters fit in one training sequence."""
    docs = select_id_and_text(read_corpus(spark, data_dir, "documents"))
    return with_prefix_tokens(
        docs, tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        total_tokens().alias("n_tokens"),
        (total_tokens() > DEFAULT_SEQUENCE_LENGTH).alias("over_limit"),
        max_prefix_length(DEFAULT_SEQUENCE_LENGTH)
        .cast("long")
        .alias("n_chars_within_limit"),
    )
