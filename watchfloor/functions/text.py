"""Column expressions for strings and arrays."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex character classes, without the enclosing brackets, for Unicode whitespace and word characters.
WHITESPACE_CHARS = r"\p{IsWhite_Space}"
WORD_CHARS = r"\p{L}\p{Nd}_"


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, substituting the Unicode replacement character for invalid sequences."""
    return F.make_valid_utf8(data.cast("string"))


def fill_null(value: Column | str, default: object = "") -> Column:
    """Replace nulls with the literal ``default``."""
    return F.coalesce(value, F.lit(default))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null so that counts and joins skip them."""
    return F.nullif(text, F.lit(""))


def words(text: Column) -> Column:
    """Tokenize text into lowercase words made of letters, digits and underscores."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(f"[{WORD_CHARS}]+"), 0),
        lambda word: F.lower(word),
    )


def find_substrings(text: Column, substrings: Iterable[str]) -> Column:
    """Return a sorted array of the distinct ``substrings`` found in the text."""
    matches = [
        F.when(text.contains(substring), substring)
        for substring in sorted(set(substrings))
    ]
    return F.array_compact(F.array(*matches).cast("array<string>"))


def listed(items: Column | str) -> Column:
    """Join an array into a comma-separated string."""
    return F.array_join(items, ",")


def format_pairs(entries: Column | str) -> Column:
    """Format an array of ``key, value`` structs as comma-separated ``key=value`` pairs, preserving order."""
    return listed(
        F.transform(
            entries,
            lambda entry: F.concat(entry.key, F.lit("="), entry.value.cast("string")),
        )
    )


def format_map(mapping: Column | str) -> Column:
    """Format a map as comma-separated ``key=value`` pairs sorted by key, omitting entries with null values."""
    return format_pairs(F.sort_array(F.map_entries(mapping)))
