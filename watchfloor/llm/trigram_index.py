"""An inverted index from trigrams to documents, built and searched using only built-in functions.

Postings are bitmaps of 64 consecutive ids. This spreads a very frequent trigram over many small rows, and makes
intersecting postings a bitwise operation within one block of ids.
"""

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.llm.columns import text_of
from watchfloor.llm.trigram_queries import Query

_STRIDE = 1 << 14


def posting_id() -> Column:
    """Return the id under which a row is indexed. Rows that share an id are all candidates if any of them is."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(0).cast("long"))


def index_trigrams(
    docs: DataFrame, vocabulary: Collection[str] | None = None
) -> DataFrame:
    """Build the postings ``trigram, block, members`` from the byte trigrams of the lowercased texts.

    Bit ``b`` of ``members`` represents the id ``64 * block + b``. If ``vocabulary`` is given, only its trigrams are
    indexed, which is enough for one scan with known rules. Otherwise, the index can be stored and reused for any rules.
    """
    lowercased_df = docs.select(
        posting_id().alias("id"), F.lower(text_of()).cast("binary").alias("bytes")
    )
    chunks_df = lowercased_df.selectExpr(
        "*", f"explode(sequence(0, length(bytes), {_STRIDE})) AS skipped"
    )
    chunks_df = chunks_df.selectExpr(
        "id", f"substring(bytes, skipped + 1, {_STRIDE + 2}) AS bytes"
    )
    positions_df = chunks_df.selectExpr(
        "*", "explode(sequence(1, greatest(length(bytes) - 2, 1))) AS place"
    )
    trigrams_df = positions_df.selectExpr(
        "id", "string(substring(bytes, place, 3)) AS trigram"
    )
    if vocabulary is None:
        should_index = F.expr("octet_length(trigram) = 3 AND is_valid_utf8(trigram)")
    else:
        should_index = F.col("trigram").isin(sorted(vocabulary))
    by_block = trigrams_df.filter(should_index).groupBy(
        "trigram", F.expr("shiftright(id, 6) AS block")
    )
    return by_block.agg(F.expr("bit_or(shiftleft(1L, int(id & 63))) AS members"))


def search_index(index: DataFrame, queries: Mapping[int, Query]) -> DataFrame:
    """Return each ``id`` that satisfies any query, with the query ids in ``matches``. No query may be ``MATCH_ALL``."""
    trigrams = sorted(set().union(*(query.trigrams() for query in queries.values())))
    column_names = {trigram: f"posting_{i}" for i, trigram in enumerate(trigrams)}
    postings = (
        F.bit_or(
            F.when(F.col("trigram") == trigram, F.col("members")).otherwise(0)
        ).alias(name)
        for trigram, name in column_names.items()
    )
    blocks_df = (
        index.filter(F.col("trigram").isin(trigrams)).groupBy("block").agg(*postings)
    )

    def build_bitmap(term: Query | str) -> Column:
        if isinstance(term, str):
            return F.col(column_names[term])
        bitmaps = map(build_bitmap, term.terms)
        return reduce(
            lambda left, right: (
                left.bitwiseAND(right) if term.needs_all else left.bitwiseOR(right)
            ),
            bitmaps,
        )

    query_bitmaps = F.create_map(
        *(
            column
            for query_id, query in queries.items()
            for column in (F.lit(query_id), build_bitmap(query))
        )
    )
    return (
        blocks_df.select("block", F.explode(query_bitmaps).alias("number", "members"))
        .filter("members <> 0")
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("getbit(members, bit) = 1")
        .groupBy(F.expr("shiftleft(block, 6) | bit AS id"))
        .agg(F.collect_set("number").alias("matches"))
    )
