"""URL filtering by a small set of site rules and a blocklist of any size, using only built-in functions."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.logic import first_match, map_lookup
from watchfloor.llm.bloom import MAX_BLOCKS, bloom_left_join
from watchfloor.llm.columns import let, array_scan, text_of

ALLOW, BLOCK = "allow", "block"

# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w+|fbclid|gclid|msclkid|ref)(=|\z)"
_UNRESERVED_ESCAPE_PATTERN = "(?i)^%(2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"
_ADDED_COLUMNS = ("host", "path", "canonical_url", "listed", "rule", "verdict")


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty without ``://``."""
    return F.translate(
        F.regexp_extract(url, "://([^/?#]*)", 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Percent-encoding and the ``.`` and ``..`` segments are normalized per RFC 3986, so they cannot bypass the blocklist.
    The scheme, user info, ``www.``, ports 80 and 443, fragment, tracking parameters, repeated and trailing slashes and
    a trailing ``index.html`` are dropped, and the remaining query parameters are sorted.
    """

    def build_canonical_url(normalized_url: Column) -> Column:
        host = F.regexp_replace(
            extract_host(normalized_url), r"(?s)^(.*@)?(www\.)?|\.?(:(80|443)?)?\z", ""
        )
        path = F.regexp_replace(
            _remove_dot_segments(extract_path(normalized_url)), r"/index\.html?\z", ""
        )
        params = F.split(
            F.regexp_extract(normalized_url, r"://[^?#]*\??([^#]*)", 1), "&"
        )
        query = F.array_join(
            F.sort_array(
                F.filter(
                    params,
                    lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
                )
            ),
            "&",
        )
        return F.when(
            host != "",
            F.concat_ws("?", F.concat(host, path), F.when(query != "", query)),
        )

    return let(_normalize_percent_encoding(url), build_canonical_url)


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[SiteRule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host, path, canonical_url, listed, rule, verdict`` to rows with a ``url``.

    The longest matching rule takes precedence, with ties going to the earlier rule. If no rule matches, a URL is
    blocked when its canonical form equals that of a ``url`` in the blocklist. A blocked Bloom filter rules out nearly
    all unlisted rows without a shuffle. Only the candidates go through an exact hash join to remove false positives.

    Each input row, including duplicates, produces exactly one output row, even if the blocklist has duplicates. A null
    or empty URL, or one without ``://``, has an empty host and path, is never listed and is allowed. An empty blocklist
    blocks nothing. Existing columns with the output names are replaced, and all other columns are preserved.
    """
    url = text_of("url")
    blocked_urls_df = (
        blocklist.select(canonicalize_url(url).alias("canonical_url"))
        .dropna()
        .distinct()
    )
    url_columns = {
        "host": extract_host(url),
        "path": extract_path(url),
        "canonical_url": canonicalize_url(url),
    }
    parsed_df = pages.drop(*_ADDED_COLUMNS).withColumns(url_columns)
    joined_df = bloom_left_join(
        parsed_df,
        blocked_urls_df.withColumn("listed", F.lit(True)),
        "canonical_url",
        max_blocks,
    )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    matched_rule = first_match(
        (rule.fits(F.col("host"), F.col("path")), rule.name) for rule in sorted_rules
    ).cast("string")
    rule_verdicts = {rule.name: rule.verdict for rule in reversed(sorted_rules)}
    blocklist_verdict = F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    annotated_df = joined_df.withColumns(
        {"listed": F.col("listed").isNotNull(), "rule": matched_rule}
    )
    return annotated_df.withColumn(
        "verdict", map_lookup(F.col("rule"), rule_verdicts, blocklist_verdict)
    )


def _normalize_percent_encoding(url: Column) -> Column:
    """Decode percent-encoded unreserved characters (letters, digits and ``-._~``) and uppercase all other escapes."""

    def normalize_token(token: Column) -> Column:
        decoded = F.when(
            token.rlike(_UNRESERVED_ESCAPE_PATTERN),
            F.unhex(F.substring(token, 2, 2)).cast("string"),
        )
        return decoded.when(token.startswith("%"), F.upper(token)).otherwise(token)

    return F.array_join(
        F.transform(
            F.regexp_extract_all(url, F.lit("%[0-9A-Fa-f]{2}|%|[^%]+"), 0),
            normalize_token,
        ),
        "",
    )


def _remove_dot_segments(path: Column) -> Column:
    """Remove empty and ``.`` segments from the path, and each ``..`` together with its preceding segment, if any."""

    def update_skip_count(count: Column, segment: Column) -> Column:
        return F.when(segment == "..", count + 1).otherwise(
            F.greatest(count - 1, F.lit(0))
        )

    def resolve_parent_segments(reversed_segments: Column) -> Column:
        skip_counts = array_scan(reversed_segments, update_skip_count)
        return let(
            skip_counts,
            lambda counts: F.filter(
                reversed_segments,
                lambda segment, i: (segment != "..") & (counts[i] == 0),
            ),
        )

    segments = F.filter(F.split(path, "/"), lambda segment: ~segment.isin("", "."))
    return F.concat_ws(
        "/", F.lit(""), F.reverse(let(F.reverse(segments), resolve_parent_segments))
    )
