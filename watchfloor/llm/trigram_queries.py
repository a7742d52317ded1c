"""Compile a regular expression into a Boolean trigram query that all of its matches satisfy.

Follows Cox, "Regular Expression Matching with a Trigram Index" (2012), using the syntax tree from Python's own parser.
Only lowercase ASCII trigrams are used, so one index serves both case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

_MAX_EXACT_STRINGS = 16
_MAX_CHAR_CLASS_SIZE = 8
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
# Spark runs patterns on the JVM, which parses nested character classes, \v and octal escapes differently from Python.
_JVM_SPECIFIC_SYNTAX = re.compile(r"\[(?:[^\]\\]|\\.)*(?:\[|&&)|\\[v0]")


@dataclass(frozen=True)
class Query:
    """A Boolean combination of trigrams and subqueries: AND if ``needs_all``, otherwise OR."""

    needs_all: bool
    terms: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                term.trigrams() if isinstance(term, Query) else [term]
                for term in self.terms
            )
        )


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build the query for a pattern, or return ``MATCH_ALL`` if it requires no trigram or uses JVM-specific syntax."""
    if _JVM_SPECIFIC_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def _analyze_sequence(nodes: Iterable[tuple]) -> set[str] | Query:
    """Return the exact strings that a node sequence matches or, if there are too many, a query they all satisfy."""
    required, exact_strings = [], {""}
    for opcode, argument in nodes:
        node_match = _analyze_node(opcode, argument)
        if isinstance(node_match, Query):
            required += [_as_query(exact_strings), node_match]
            exact_strings = {""}
            continue
        if len(exact_strings) * len(node_match) > _MAX_EXACT_STRINGS:
            required.append(_as_query(exact_strings))
            suffixes = {text[-2:] for text in exact_strings}
            exact_strings = (
                suffixes
                if len(suffixes) * len(node_match) <= _MAX_EXACT_STRINGS
                else {""}
            )
        exact_strings = {
            prefix + suffix for prefix in exact_strings for suffix in node_match
        }
    return (
        _combine_queries(True, [*required, _as_query(exact_strings)])
        if required
        else exact_strings
    )


def _analyze_node(opcode: object, argument: object) -> set[str] | Query:
    if opcode is syntax.LITERAL:
        return _expand_char_class([(opcode, argument)])
    if opcode is syntax.IN:
        return _expand_char_class(argument)
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(argument[-1])
    if opcode is syntax.BRANCH:
        return _merge_alternatives(
            [_analyze_sequence(branch) for branch in argument[1]]
        )
    if opcode in _REPEAT_OPCODES:
        min_repeats, max_repeats, body = argument
        body_match = _analyze_sequence(body)
        if max_repeats == 1:
            return (
                body_match if min_repeats else _merge_alternatives([body_match, {""}])
            )
        return _as_query(body_match) if min_repeats else MATCH_ALL
    return MATCH_ALL


def _expand_char_class(members: Iterable[tuple]) -> set[str] | Query:
    """Expand a small ASCII character class into its lowercased characters, or return ``MATCH_ALL`` for any other."""
    chars = set()
    for opcode, member in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        low, high = member if opcode is syntax.RANGE else (member, member)
        if high > 0x7F:
            return MATCH_ALL
        chars |= {chr(code).lower() for code in range(low, high + 1)}
    return chars if len(chars) <= _MAX_CHAR_CLASS_SIZE else MATCH_ALL


def _merge_alternatives(branches: list[set[str] | Query]) -> set[str] | Query:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _combine_queries(False, map(_as_query, branches))


def _as_query(known: set[str] | Query) -> Query:
    if isinstance(known, Query):
        return known
    trigram_sets = (
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )
    return _combine_queries(False, (Query(True, trigrams) for trigrams in trigram_sets))


def _combine_queries(needs_all: bool, queries: Iterable[Query]) -> Query:
    """Combine queries with AND or OR, flattening redundant nesting and dropping alternatives subsumed by another."""
    terms = set()
    for query in queries:
        terms |= query.terms if query.needs_all == needs_all else {query}
    if not needs_all:
        terms = {
            term
            for term in terms
            if not any(other.terms < term.terms for other in terms)
        }
    single_term = next(iter(terms)) if len(terms) == 1 else None
    return (
        single_term
        if isinstance(single_term, Query)
        else Query(needs_all, frozenset(terms))
    )
