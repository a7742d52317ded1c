"""Column helpers shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK_SIZE = 256


def text_of(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, so other input columns cannot collide with temporary ones."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop over an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Fold an array with ``merge`` and return every value of the integer accumulator, including the initial 0.

    Processes the input in blocks, because each append copies the whole array.
    """

    def append_state(acc: Column, value: Column) -> Column:
        return F.array_append(acc, merge(F.element_at(acc, -1), value))

    def scan_block(acc: Column, start: Column) -> Column:
        block_states = F.aggregate(
            F.slice(values, start, _BLOCK_SIZE), F.slice(acc, -1, 1), append_state
        )
        return F.concat(acc, F.slice(block_states, 2, _BLOCK_SIZE))

    block_starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_BLOCK_SIZE))
    return F.aggregate(block_starts, F.array(F.lit(0)).cast("array<int>"), scan_block)


def running_sums(numbers: Column) -> Column:
    """Return the prefix sums of an array, starting with 0."""
    return array_scan(numbers, lambda acc, x: acc + x)
