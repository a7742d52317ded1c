"""Test the indexed secret scan against running every pattern on every text. All credentials are fake."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    normalize_rows,
    with_conflicting_columns,
)
from watchfloor.llm.secret_scan import RULES, SecretRule, redact_secrets, with_secrets
from watchfloor.llm.trigram_index import index_trigrams, search_index
from watchfloor.llm.trigram_queries import MATCH_ALL, Query, build_trigram_query

# Fake values: each matches the format of one credential type and grants no access.
SAMPLES = [
    "Api_Key' : \"" + "a1" * 16,
    "AKIA" + "X" * 16,
    "ghp_" + "x" * 36,
    "xoxb-" + "0" * 10,
    "sk_live_" + "x" * 16,
    "AIza" + "x" * 35,
    ".".join(["eyJ" + "x" * 8] * 3),
    "Bearer " + "x" * 20,
    "db://reader:made-up@example.net",
    "\n".join(f"-----{marker} PRIVATE KEY-----" for marker in ("BEGIN", "END")),
]
PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "ab", "abc", "Bca", "[ab]", "[^a]", ".", "é", r"\b", "(?=a)"]
    ),
    lambda inner: st.builds(
        str.format,
        st.sampled_from(
            ["{}{}", "{}{}", "({}|{})", "({})?{}", "({})+{}", "({})*{}", "({}){{2}}{}"]
        ),
        inner,
        inner,
    ),
    max_leaves=6,
)


def matches_query(text, term):
    if isinstance(term, Query):
        return (all if term.needs_all else any)(
            matches_query(text, subterm) for subterm in term.terms
        )
    return term in text.lower()


def brute_force_secrets(text, rules=RULES, whole_kinds=()):
    matches = [
        (
            match.start(0 if rule.kind in whole_kinds else rule.group),
            rule_index,
            rule.kind,
            match.end(rule.group),
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def collect_secrets(scanned_df):
    return normalize_rows(
        [(row.doc_id, list(map(tuple, row.secrets))) for row in scanned_df.collect()]
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    PATTERNS,
    st.lists(st.sampled_from(["a", "b", "c", "ab", "abc", "Bca", "é"]), max_size=8).map(
        "".join
    ),
)
def test_every_regex_match_satisfies_trigram_query(pattern, text):
    assert all(
        matches_query(match[0], build_trigram_query(pattern))
        for match in re.finditer(pattern, text)
    )


def test_query_includes_all_required_trigrams():
    alternation_query = build_trigram_query(r"(?i)(token|api_?key)\s*=")

    assert build_trigram_query("AKIA[A-Z0-9]+") == Query(
        True, frozenset({"aki", "kia"})
    )
    assert [
        matches_query(text, alternation_query)
        for text in ("TOKEN", "apikey", "api_key", "api key", "toke")
    ] == [1, 1, 1, 0, 0]
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]+", "abc|x", "(abc)?", r"abc\p{L}", "abc[a-z&&[^b]]x"]
)
def test_pattern_without_required_trigrams_falls_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_index_returns_exactly_the_documents_containing_query_trigrams(spark):
    rows = [
        (-65, "a TOKEN"),
        (63, "toke oken"),
        (64, "toke"),
        (2**62, "é" * 8191 + "token"),
        (5, None),
        (6, "to"),
    ]

    matches_df = search_index(
        index_trigrams(documents(spark, rows)),
        {7: build_trigram_query("token"), 8: build_trigram_query("tok")},
    )

    assert {row.id: sorted(row.matches) for row in matches_df.collect()} == {
        -65: [7, 8],
        63: [7, 8],
        64: [8],
        2**62: [7, 8],
    }


def test_detected_secrets_match_brute_force(spark):
    rng = random.Random(1)
    near_misses = ["abcde", "f" * 23, "AKIA" + "7" * 15, "ſecret"]
    fragments = [
        *SAMPLES,
        "token",
        "PASSWD",
        "=",
        ":",
        " ",
        " ",
        "\n",
        '"',
        "😀",
        *near_misses,
    ]
    rows = [(i, "".join(rng.choices(fragments, k=i % 12))) for i in range(300)]
    rows += [(300 + i, sample) for i, sample in enumerate(SAMPLES)]
    rows += [
        (400, None),
        (None, SAMPLES[0]),
        (300, SAMPLES[0]),
        (300, SAMPLES[1]),
        (401, "token: token : abcdefg"),
    ]
    rows += [(402, generate_text(1, 30_000) + " é token=abcdef" * 3000)]

    scanned_df = with_secrets(with_conflicting_columns(documents(spark, rows)))

    assert collect_secrets(scanned_df) == normalize_rows(
        [(doc_id, brute_force_secrets(text)) for doc_id, text in rows]
    )
    assert {
        kind for sample in SAMPLES for kind, _, _ in brute_force_secrets(sample)
    } == {rule.kind for rule in RULES}


def test_prebuilt_index_supports_new_rules(spark):
    rows = [(1, "a ticket-42"), (2, "nothing")]
    rules = [SecretRule("ticket", r"ticket-(\d+)", group=1)]
    docs_df = documents(spark, rows)

    scanned_df = with_secrets(docs_df, rules, index_trigrams(docs_df))

    assert collect_secrets(scanned_df) == normalize_rows(
        [(1, [("ticket", 9, 11)]), (2, [])]
    )


def test_redaction_masks_each_span_once(spark):
    filler = "😀 " * 1500
    redaction_cases = {
        f"{filler}token={'a' * 30}Z {filler}{'b' * 24}": f"{filler}token=# {filler}#",
        f"{SAMPLES[1]}{'c' * 24}.": "#.",
        "clean": "clean",
        "": "",
        None: None,
    }
    docs_df = with_conflicting_columns(
        documents(spark, list(enumerate(redaction_cases))).selectExpr(
            "*", "-1L AS n_chars"
        )
    )

    redacted_df = redact_secrets(docs_df, mask="#")

    lengths = [
        -1 if before == after else len(after)
        for before, after in redaction_cases.items()
    ]
    expected = [
        (*row, length, *CONFLICTING_COLUMNS)
        for row, length in zip(
            enumerate(redaction_cases.values()), lengths, strict=True
        )
    ]
    assert redacted_df.dtypes == docs_df.dtypes
    assert normalize_rows(redacted_df.collect()) == normalize_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert with_secrets(documents(spark, [])).isEmpty()
