"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns, regardless of their names. All stages
handle null, empty or very long texts and null or duplicate ids. An empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from watchfloor.llm.decontamination import drop_contaminated
from watchfloor.llm.jobs import PACKING_TOKENIZER
from watchfloor.llm.near_duplicates import drop_near_duplicates
from watchfloor.llm.packing import tokenize_and_split, pack_pieces
from watchfloor.llm.quality import drop_low_quality, learn_quality_rules
from watchfloor.llm.secret_scan import redact_secrets
from watchfloor.llm.tables import read_corpus, store
from watchfloor.llm.tokenizing import tokenizer_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the fixed or learned rules, including null and empty texts. Duplicates are treated alike."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_corpus(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of exact and near duplicates. Rows with a null id are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update ``n_chars``. No rows are dropped; other texts, including nulls, are unchanged."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with ``ids``, ``sequence_id`` and ``offset``. Null text is treated as empty."""
    return pack_pieces(tokenize_and_split(docs, tokenizer_path(PACKING_TOKENIZER)))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
