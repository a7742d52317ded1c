"""Extract the main text of web pages by diffing each page against the page with the nearest URL.

Pages with adjacent paths on the same host share a template. Removing the longest common subsequence of lines between a
page and such a neighbour leaves the content unique to that page.
"""

from collections.abc import Iterator, Sequence
from itertools import compress, takewhile
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchfloor.llm.arrays import slice_batches
from watchfloor.llm.columns import text_of
from watchfloor.llm.html_lines import (
    ARTICLE,
    FURNITURE,
    PROSE,
    UNMARKED,
    extract_text_lines,
)
from watchfloor.llm.tables import store
from watchfloor.llm.url_filter import extract_host, extract_path
from watchfloor.operators.ordering import with_position

# If a diff leaves less than this fraction of a page's text, the neighbour is a near-duplicate, not just a template match.
MIN_UNIQUE_RATIO = 0.05

_PAGES_PER_BLOCK = 32
_PAGES_PER_BATCH = 1000
_PARSED_FIELDS = {
    "hashes": pa.list_(pa.int64()),
    "sizes": pa.list_(pa.int32()),
    "zones": pa.binary(),
    "lines": pa.binary(),
}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` of its ``html``: retained lines joined by spaces.

    Also returns ``n_lines``, the ``neighbour_path`` the page was compared with, and ``n_shared_lines``, the number of
    lines the diff removed. A diff cannot tell that two articles quote the same sentence, or detect an advert or comment
    that varies between pages, so the markup is used to correct it: a shared line is kept if it is a paragraph of an
    ``<article>``, and a unique line is dropped if it is marked as boilerplate or lies outside the marked main content.

    Returns one row per input row, even if its id is duplicated or null. Null HTML yields empty text, and long HTML is
    not truncated. Pages on the same host with identical lines are compared once, using their smallest path. Ties
    between neighbours go to the earlier one. A page without a host or a usable neighbour is filtered by its markup
    alone. Other input columns are ignored.
    """
    url = text_of("url")
    pages_with_host = pages.select(
        "page_id", "url", extract_host(url).alias("host"), text_of("html").alias("html")
    )
    # Parsing twice is cheaper than materializing all the text on top of the one shuffle it requires.
    parsed = _parse_pages(pages_with_host).withColumn(
        "signature", F.xxhash64("hashes", "sizes")
    )
    by_signature = parsed.filter("host <> '' AND size(hashes) > 0").groupBy(
        "host", "signature"
    )
    distinct_pages = by_signature.agg(
        F.min(F.struct(extract_path(url).alias("path"), "hashes", "sizes")).alias(
            "page"
        )
    )
    diffs = store(_find_shared_lines(_with_neighbours(distinct_pages)))
    pages_with_diffs = parsed.join(diffs, ["host", "signature"], "left")
    return _assemble_main_text(
        pages_with_diffs.select(
            "page_id", "url", "neighbour_path", "shared", "zones", "lines"
        )
    )


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence, using Hirschberg's linear-space algorithm."""
    common_lines = set(left) & set(right)
    indices = [i for i, line in enumerate(left) if line in common_lines]
    left, right = [left[i] for i in indices], [
        line for line in right if line in common_lines
    ]
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    left, right = (
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )
    if len(left) < 2 or not right:
        middle = [i for i, line in enumerate(left) if line in right]
    else:
        half = len(left) // 2
        split = np.argmax(
            _lcs_lengths(left[:half], right)
            + _lcs_lengths(left[half:][::-1], right[::-1])[::-1]
        )
        middle = longest_common_subsequence(left[:half], right[:split])
        middle += [
            half + i for i in longest_common_subsequence(left[half:], right[split:])
        ]
    return (
        indices[:prefix_len]
        + [indices[prefix_len + i] for i in middle]
        + indices[len(indices) - suffix_len :]
    )


def _common_prefix_length(left: Sequence[int], right: Sequence[int]) -> int:
    return sum(
        1
        for _ in takewhile(
            lambda pair: pair[0] == pair[1], zip(left, right, strict=False)
        )
    )


def _lcs_lengths(left: Sequence[int], right: Sequence[int]) -> np.ndarray:
    """Return the length of the longest common subsequence of ``left`` and each prefix of ``right``."""
    right, lengths = np.array(right), np.zeros(len(right) + 1, np.int32)
    for line in left:
        np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == line)), out=lengths[1:]
        )
    return lengths


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Replace the HTML with its compressed ``lines`` and their ``zones``, ``hashes`` and ``sizes`` (0 for boilerplate)."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=1)
        for batch in slice_batches(batches, "html"):
            rows = [
                (
                    [xxhash.xxh3_64_intdigest(line.encode()) >> 1 for line in lines],
                    [
                        len(line) * (zone != FURNITURE)
                        for line, zone in zip(lines, zones, strict=True)
                    ],
                    bytes(zones),
                    compressor.compress(
                        "\n".join(_blank_boilerplate_lines(lines, zones)).encode()
                    ),
                )
                for html in batch["html"].cast(pa.binary()).to_pylist()
                for lines, zones in [
                    extract_text_lines(html.decode("utf-8-sig", errors="replace"))
                ]
            ]
            batch = batch.drop_columns("html")
            for (name, dtype), values in zip(
                _PARSED_FIELDS.items(), zip(*rows, strict=True), strict=True
            ):
                batch = batch.append_column(name, pa.array(values, dtype))
            yield batch

    passthrough_schema = pages.drop("html").schema.toDDL()
    return pages.mapInArrow(
        parse_batches,
        f"{passthrough_schema}, hashes array<long>, sizes array<int>, zones binary, lines binary",
    )


def _blank_boilerplate_lines(lines: list[str], zones: list[int]) -> list[str]:
    """Blank out lines that will be dropped regardless of the diff, to avoid shuffling them.

    Boilerplate is always dropped. If an article contains a paragraph, everything outside the article is dropped too,
    since the diff never removes that paragraph.
    """
    min_zone = ARTICLE if PROSE in zones else UNMARKED
    return [
        line if zone >= min_zone else ""
        for line, zone in zip(lines, zones, strict=True)
    ]


def _with_neighbours(distinct_pages: DataFrame) -> DataFrame:
    """Add each ``page``'s ``neighbours``: the previous and next pages on the same host, ordered by path.

    The sorted pages are split into small blocks that overlap by one page, so a large host is spread across many tasks.
    """
    ordered = with_position(distinct_pages, ["host", "page.path", "signature"])
    blocks = (
        F.floor((F.col("position") + offset) / _PAGES_PER_BLOCK)
        for offset in (-1, 0, 1)
    )
    prev_page_block, page_block, next_page_block = blocks
    block_window = Window.partitionBy("block", "host").orderBy("position")
    neighbours = F.array(
        F.lag("page").over(block_window), F.lead("page").over(block_window)
    )
    exploded = ordered.withColumn(
        "block", F.explode(F.array_distinct(F.array(prev_page_block, next_page_block)))
    )
    pages_with_neighbours = exploded.withColumn("neighbours", neighbours).filter(
        F.col("block") == page_block
    )
    return pages_with_neighbours.select(
        "host", "signature", "page", F.array_compact("neighbours").alias("neighbours")
    )


def _find_shared_lines(pages: DataFrame) -> DataFrame:
    """Return the indices of the lines each page shares with its nearest usable neighbour, as ``shared``."""

    def diff_page(page: dict, neighbours: list[dict]) -> tuple[str | None, list[int]]:
        for neighbour in sorted(
            neighbours,
            key=lambda other: -len(commonprefix([page["path"], other["path"]])),
        ):
            shared = longest_common_subsequence(page["hashes"], neighbour["hashes"])
            if sum(page["sizes"][i] for i in shared) <= (1 - MIN_UNIQUE_RATIO) * sum(
                page["sizes"]
            ):
                return neighbour["path"], shared
        return None, []

    def diff_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_PAGES_PER_BATCH):
                diffs = map(
                    diff_page,
                    chunk["page"].to_pylist(),
                    chunk["neighbours"].to_pylist(),
                )
                paths, shared = zip(*diffs, strict=True)
                result = chunk.select(["host", "signature"]).append_column(
                    "neighbour_path", pa.array(paths, pa.string())
                )
                yield result.append_column(
                    "shared", pa.array(shared, pa.list_(pa.int32()))
                )

    return pages.mapInArrow(
        diff_batches,
        "host string, signature long, neighbour_path string, shared array<int>",
    )


def _assemble_main_text(pages: DataFrame) -> DataFrame:
    """Remove shared lines, correct the result using the markup zones, and join the remaining lines."""

    def build_keep_mask(
        zones: bytes, shared: list[int] | None
    ) -> tuple[list[bool], int]:
        removed = {i for i in shared or () if zones[i] != PROSE}
        effective_zones = [
            FURNITURE if i in removed else zone for i, zone in enumerate(zones)
        ]
        min_zone = min(max(effective_zones, default=FURNITURE), ARTICLE)
        return [
            zone != FURNITURE and zone >= min_zone for zone in effective_zones
        ], len(removed)

    def assemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor()
        for batch in slice_batches(batches, "lines"):
            keep_masks, removed_counts = zip(
                *map(
                    build_keep_mask,
                    batch["zones"].to_pylist(),
                    batch["shared"].to_pylist(),
                ),
                strict=True,
            )
            lines = (
                decompressor.decompress(compressed).split(b"\n")
                for compressed in batch["lines"].to_pylist()
            )
            yield pa.record_batch(
                {
                    "page_id": batch["page_id"],
                    "url": batch["url"],
                    "text": pa.array(
                        list(map(b" ".join, map(compress, lines, keep_masks))),
                        pa.string(),
                    ),
                    "neighbour_path": batch["neighbour_path"],
                    "n_lines": pa.array(list(map(len, keep_masks)), pa.int64()),
                    "n_shared_lines": pa.array(removed_counts, pa.int64()),
                }
            )

    passthrough_schema = pages.select("page_id", "url").schema.toDDL()
    return pages.mapInArrow(
        assemble_batches,
        f"{passthrough_schema}, text string, neighbour_path string, n_lines long, n_shared_lines long",
    )
