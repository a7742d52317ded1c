"""Counts and ratios for text quality filtering, using only built-in functions. Words are split on ASCII whitespace."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.llm.columns import let
from watchfloor.operators.rows import with_columns_evaluated_once

REPEAT_WINDOW = 5
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
# Ratios available to rules, as (numerator, denominator). Unlike the share of distinct words, none drifts with the
# length of clean prose: long documents are too rare in the training examples to learn such a dependence.
RATIO_COLUMNS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "sentence_ends_per_word": ("n_sentence_ends", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}


def with_statistics(df: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS`` and ``RATIO_COLUMNS`` for a non-null ``text``. A ratio with a zero denominator is 0.

    All statistics are computed per row, and Catalyst prunes the unused ones.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized_df = with_columns_evaluated_once(
        df,
        words=F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(
            F.size(words) > REPEAT_WINDOW,
            let(_sliding_windows(words), _count_repeated_words),
        ).otherwise(0),
        "n_lines": F.size(lines),
        "n_doubled_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_sentence_ends": F.regexp_count(text, F.lit("[.!?]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
    }
    counts_df = tokenized_df.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    ratios = (
        (F.col(numerator) / F.greatest(denominator, F.lit(1))).alias(name)
        for name, (numerator, denominator) in RATIO_COLUMNS.items()
    )
    return counts_df.select(*df.columns, *COUNT_COLUMNS, *ratios)


def _sliding_windows(words: Column) -> Column:
    def build_window(word: Column, start: Column) -> Column:
        return F.concat_ws(
            " ", word, *(words[start + offset] for offset in range(1, REPEAT_WINDOW))
        )

    return F.transform(
        F.slice(words, 1, F.size(words) - REPEAT_WINDOW + 1), build_window
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once. Sorting makes duplicate windows adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (F.get(sorted_windows, i - 1).window == entry.window) | (
                F.get(sorted_windows, i + 1).window == entry.window
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    sorted_windows = F.sort_array(
        F.transform(
            windows, lambda text, i: F.struct(text.alias("window"), i.alias("start"))
        )
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        let(let(sorted_windows, find_duplicate_starts), count_covered_words)
    )
