"""Detect and redact credentials using built-in functions only.

Each rule's regex is converted to a trigram query and looked up in an inverted index, so the regex only runs on its
candidate texts. A rule with no required trigrams runs on every text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.logic import record
from watchfloor.llm.bloom import bloom_left_join
from watchfloor.llm.columns import let, running_sums, text_of, unique_column_name
from watchfloor.llm.trigram_index import index_trigrams, posting_id, search_index
from watchfloor.llm.trigram_queries import MATCH_ALL, build_trigram_query

MASK = "[REDACTED]"

_CHUNK_SIZE = 1024


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that captures a secret as one ``group`` of each leftmost non-overlapping regex match.

    The pattern must not match the empty string, and the group must end where the match ends; use a lookahead for
    trailing context. Secrets shorter than ``min_length`` code points are dropped. With ``whole_match``, the span also
    includes the part of the match before the group.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# Documented formats of widely used credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,})"
    ),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("bearer", r"\bBearer\x20+([A-Za-z0-9._~+/-]{20,}=*)", group=1),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]+)(?=@)", group=1),
    SecretRule(
        "private_key",
        "-----BEGIN [A-Z ]*PRIVATE KEY-----(?:-?[^-]++)++-----END [A-Z ]*PRIVATE KEY-----",
    ),
)


def with_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    name: str = "secrets",
) -> DataFrame:
    """Add the secrets found in ``text`` as an array of ``kind, start, end`` structs, ordered by start and then by rule.

    Offsets are 0-based, end-exclusive and measured in code points. Secrets of different kinds may overlap. Pass a
    precomputed ``index_trigrams`` of the same rows as ``index`` to avoid building one.

    Each input row is returned once with the secrets from its own full text, even if its id is duplicated or null. Null
    and empty texts have no secrets. An existing column called ``name`` is replaced; all others are preserved.
    """
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    join_key = unique_column_name(docs, "posting_id")
    matches_col = unique_column_name(docs, "matches")
    if queries:
        if index is None:
            index = index_trigrams(
                docs, set().union(*(query.trigrams() for query in queries.values()))
            )
        docs = bloom_left_join(
            docs.withColumn(join_key, posting_id()),
            search_index(index, queries).toDF(join_key, matches_col),
            join_key,
        )

    def apply_rule(rule_id: int, rule: SecretRule) -> Column:
        is_candidate = (
            F.array_contains(matches_col, rule_id)
            if rule_id in queries
            else F.lit(True)
        )
        return F.when(
            is_candidate, _find_secret_spans(text_of(), rule_id, rule)
        ).otherwise(F.array())

    empty_spans = F.array().cast(
        "array<struct<start: int, number: int, end: int, kind: string>>"
    )
    spans = F.sort_array(
        F.concat(
            empty_spans,
            *(apply_rule(rule_id, rule) for rule_id, rule in enumerate(rules)),
        )
    )
    secrets = F.transform(
        spans, lambda span: record(kind=span.kind, start=span.start, end=span.end)
    )
    return docs.withColumn(name, secrets).drop(join_key, matches_col)


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = MASK
) -> DataFrame:
    """Replace each contiguous span of secrets in ``text`` with a single mask, preserving all rows and columns.

    Texts without secrets are unchanged. If ``n_chars`` is present, it is recomputed for the redacted texts.
    """
    secrets_col = unique_column_name(docs, "secrets")
    has_secrets = F.size(secrets_col) > 0
    text = F.when(
        has_secrets, _mask_secrets(text_of(), F.col(secrets_col), mask)
    ).otherwise(F.col("text"))
    redacted = with_secrets(docs, rules, name=secrets_col).withColumn("text", text)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn(
            "n_chars", F.when(has_secrets, F.length("text")).otherwise(F.col("n_chars"))
        )
    return redacted.drop(secrets_col)


def _find_secret_spans(text: Column, rule_id: int, rule: SecretRule) -> Column:
    """Return the spans of a rule's secrets. End offsets are the cumulative sum of match and gap lengths."""

    def get_lengths(parts: Column) -> Column:
        return F.transform(parts, lambda part: F.length(part))

    def to_span(hit: Column) -> Column:
        start = hit.end - (hit.match if rule.whole_match else hit.secret)
        return record(start=start, number=rule_id, end=hit.end, kind=rule.kind)

    def build_spans(match_lengths: Column) -> Column:
        gap_lengths = F.slice(
            get_lengths(F.split(text, rule.pattern)), 1, F.size(match_lengths)
        )
        end_deltas = F.zip_with(
            gap_lengths, match_lengths, lambda gap, match: gap + match
        )
        ends = F.slice(let(end_deltas, running_sums), 2, F.size(match_lengths))
        secret_lengths = (
            get_lengths(F.regexp_extract_all(text, F.lit(rule.pattern), rule.group))
            if rule.group
            else match_lengths
        )
        hits = F.arrays_zip(
            ends.alias("end"),
            match_lengths.alias("match"),
            secret_lengths.alias("secret"),
        )
        valid_hits = F.filter(hits, lambda hit: hit.secret >= rule.min_length)
        return F.when(F.size(match_lengths) > 0, F.transform(valid_hits, to_span))

    return F.coalesce(
        let(
            get_lengths(F.regexp_extract_all(text, F.lit(rule.pattern), 0)), build_spans
        ),
        F.array(),
    )


def _mask_secrets(text: Column, secrets: Column, mask: str) -> Column:
    """Concatenate the text between secrets, using the mask as the separator.

    With starts and ends sorted independently, there is a gap wherever the n-th end precedes the next start. Gaps are
    read from fixed-size chunks because seeking to a code point requires a linear scan from the start of the string.
    """
    gap_starts = F.array_prepend(F.sort_array(secrets.end), 0)
    gap_ends = F.array_append(F.sort_array(secrets.start), F.length(text))
    candidate_gaps = F.zip_with(
        gap_starts, gap_ends, lambda start, end: record(start=start, size=end - start)
    )
    gaps = F.filter(
        candidate_gaps,
        lambda gap, i: (gap.size > 0) | (i == 0) | (i == F.size(secrets)),
    )

    def extract_gap(chunks: Column, gap: Column) -> Column:
        first_chunk, num_chunks = (
            (value / _CHUNK_SIZE).cast("int") for value in (gap.start, gap.size)
        )
        return F.concat_ws("", F.slice(chunks, first_chunk + 1, num_chunks + 2)).substr(
            gap.start % _CHUNK_SIZE + 1, gap.size
        )

    chunked = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_SIZE}}}+"), 0)
    return let(
        chunked,
        lambda chunks: F.array_join(
            F.transform(gaps, lambda gap: extract_gap(chunks, gap)), mask
        ),
    )
