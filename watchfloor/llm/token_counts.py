"""Exact token counts for every document prefix, and column expressions that query them without a tokenizer."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from watchfloor.llm.arrays import unflatten_lists, slice_batches
from watchfloor.llm.columns import text_of, unique_column_name
from watchfloor.llm.prefix_encoder import prefix_steps
from watchfloor.llm.tokenizing import SLICE_BYTES, broadcast_tokenizer_cache

PREFIX_TOKENS = "prefix_tokens"


def with_prefix_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``prefix_tokens``, whose element ``i`` is the number of tokens in the first ``i`` code points of ``text``.

    Each count matches encoding the prefix on its own with the byte-level BPE tokenizer in ``tokenizer_file``, without
    BOS or EOS tokens. Counts can decrease as a word grows. The one exception is a character that the tokenizer composes
    from several code points: it counts in full from the first, so truncation never separates a letter from its accent.

    Rows are processed independently with no shuffle, so duplicate rows and ids have no effect. Null or empty text
    gives ``[0]``, and long text is never truncated. An existing ``prefix_tokens`` column is replaced, and all other
    columns are preserved.
    """
    get_cache = broadcast_tokenizer_cache(
        docs.sparkSession, tokenizer_file, prefix_steps
    )
    input_df = docs.drop(PREFIX_TOKENS)
    text_col = unique_column_name(input_df, "text")

    def count_prefix_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, text_col, SLICE_BYTES):
            deltas, offsets = get_cache().apply(batch[text_col])
            counts = np.cumsum(np.insert(deltas, offsets[:-1], 0), dtype=np.int32)
            offsets += np.arange(len(offsets))
            counts -= np.repeat(counts[offsets[:-1]], np.diff(offsets))
            yield batch.drop_columns(text_col).append_column(
                PREFIX_TOKENS, unflatten_lists(counts, offsets)
            )

    schema = StructType(
        [*input_df.schema, StructField(PREFIX_TOKENS, ArrayType(IntegerType()))]
    )
    return input_df.withColumn(text_col, text_of()).mapInArrow(
        count_prefix_tokens, schema
    )


def total_tokens() -> Column:
    """Return the number of tokens in the whole text."""
    return F.element_at(PREFIX_TOKENS, -1).cast("long")


def prefix_token_count(num_chars: Column | int) -> Column:
    """Return the number of tokens in the first ``num_chars`` code points, or in the whole text if it is shorter."""
    return F.col(PREFIX_TOKENS)[
        F.greatest(F.lit(0), F.least(F.lit(num_chars), F.size(PREFIX_TOKENS) - 1))
    ]


def max_prefix_length(max_tokens: Column | int) -> Column:
    """Return the length of the longest prefix that has at most ``max_tokens`` tokens."""
    valid_lengths = F.transform(
        PREFIX_TOKENS,
        lambda num_tokens, length: F.when(num_tokens <= max_tokens, length).otherwise(
            0
        ),
    )
    return F.when(total_tokens() <= max_tokens, F.size(PREFIX_TOKENS) - 1).otherwise(
        F.array_max(valid_lengths)
    )


def truncate_to_tokens(max_tokens: Column | int) -> Column:
    """Truncate the text to the longest prefix that has at most ``max_tokens`` tokens."""
    return F.left(text_of(), max_prefix_length(max_tokens))
