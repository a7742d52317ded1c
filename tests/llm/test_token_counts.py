"""Test prefix token counts against encoding every prefix with the reference tokenizer library."""

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.made_up import (
    documents,
    generate_text,
    normalize_rows,
    with_conflicting_columns,
)
from watchfloor.llm import tokenizing
from watchfloor.llm.prefix_encoder import PrefixEncoder
from watchfloor.llm.token_counts import (
    prefix_token_count,
    total_tokens,
    truncate_to_tokens,
    with_prefix_tokens,
)
from watchfloor.llm.tokenizing import SegmentCache, token_ids, tokenizer_path

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *"aeithnrslvZ'!-.,0 \n\t\0éßİΣ世😀\u00a0\u2003\x85\x1c",
    *[
        "'re",
        "'LL",
        "  ",
        "the",
        "tion",
        "aaaa",
        "----",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
        "\0 ",
    ],
]


@cache
def loaded(name):
    tokenizer_json = Path(tokenizer_path(name)).read_text(encoding="utf-8")
    return (
        Tokenizer.from_str(tokenizer_json),
        PrefixEncoder(tokenizer_json),
        token_ids(tokenizer_json),
    )


def compute_prefix_counts(name, texts):
    deltas, offsets = SegmentCache(loaded(name)[1].steps, pa.int16()).apply(
        pa.array(texts, pa.string())
    )
    return [
        [0, *np.cumsum(text_deltas).tolist()]
        for text_deltas in np.split(deltas, offsets[1:-1])
    ]


def encoded(name, text):
    return loaded(name)[0].encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=4,
    )
)
@example([" \xa0're", "İ're", " \xa0\x1c"])
def test_prefix_counts_match_reference_tokenizer(name, texts):
    expected = [
        [len(encoded(name, text[:end])) for end in range(len(text) + 1)]
        for text in texts
    ]

    assert compute_prefix_counts(name, texts) == expected
    assert loaded(name)[2].apply(pa.array(texts))[0].tolist() == [
        i for text in texts for i in encoded(name, text)
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.text("e\u0301\u0323 <\u0338\u1100\u1161\u11a8\u0958İ"),
        min_size=1,
        max_size=4,
    )
)
def test_total_count_matches_reference_tokenizer_for_any_text(name, texts):
    assert [counts[-1] for counts in compute_prefix_counts(name, texts)] == [
        len(encoded(name, text)) for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
@pytest.mark.parametrize(
    "unit", ["a", generate_text(1, 60).replace(" ", ""), " ", "世界", "=-"]
)
def test_counts_tokens_in_very_long_words(name, unit):
    text = unit * (20_000 // len(unit)) + "x"
    (counts,) = compute_prefix_counts(name, [text])

    for end in [*range(120, 140), *range(len(text) - 4, len(text) + 1)]:
        assert counts[end] == len(encoded(name, text[:end]))


def test_combining_sequence_is_fully_counted_at_first_code_point():
    (counts,) = compute_prefix_counts(TOKENIZERS[0], ["xqe\u0301"])

    assert counts[3] == counts[4] == len(encoded(TOKENIZERS[0], "xqé"))


def test_full_cache_does_not_affect_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_SEGMENTS", 10)
    for text in (generate_text(seed % 3, 30) for seed in range(7)):
        assert loaded(TOKENIZERS[1])[2].apply(pa.array([text]))[0].tolist() == encoded(
            TOKENIZERS[1], text
        )


def test_counts_and_truncates_using_stored_prefix_counts(spark):
    name = TOKENIZERS[0]
    rows = [
        (1, None),
        (2, ""),
        (3, "The international 😀 situation"),
        (None, generate_text(1, 50_000)),
        (4, "a b"),
        (4, "a b"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumnRenamed(
        "row", "prefix_tokens"
    )

    counts_df = with_prefix_tokens(docs_df, tokenizer_path(name))
    actual = counts_df.select(
        "doc_id", "length", total_tokens(), prefix_token_count(9), truncate_to_tokens(2)
    ).collect()

    def build_expected_row(doc_id, text):
        longest_prefix = max(
            (text[:end] for end in range(40) if len(encoded(name, text[:end])) <= 2),
            key=len,
        )
        return (
            doc_id,
            "length",
            len(encoded(name, text)),
            len(encoded(name, text[:9])),
            longest_prefix,
        )

    assert normalize_rows(actual) == normalize_rows(
        [build_expected_row(doc_id, text or "") for doc_id, text in rows]
    )


def test_empty_input_returns_no_counts(spark):
    assert with_prefix_tokens(
        documents(spark, []), tokenizer_path(TOKENIZERS[0])
    ).isEmpty()


def test_cache_and_batch_sizes_stay_bounded_for_text_without_spaces():
    batch_sizes = []

    def compute_lengths(segments):
        batch_sizes.append(sum(map(len, segments)))
        return pa.array([[len(segment)] for segment in segments], pa.list_(pa.int32()))

    segment_cache = SegmentCache(compute_lengths, pa.int32())
    baseline_bytes = pa.total_allocated_bytes()
    for min_size in range(100_000, 100_600, 20):
        sizes = list(range(min_size, min_size + 20))
        assert (
            segment_cache.apply(pa.array(["x" * size for size in sizes]))[0].tolist()
            == sizes
        )

    assert sum(batch_sizes) > 60e6 and max(batch_sizes) < 1e6
    assert pa.total_allocated_bytes() - baseline_bytes < 40e6
