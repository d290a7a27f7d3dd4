"""Derive the trigrams a text must contain to match a regex, based on Cox, "Regular Expression
Matching with a Trigram Index" (2012).

A query is a trigram, or an ``AllOf`` or ``AnyOf`` of subqueries. It is always a necessary condition
on the lowercased text: unsupported constructs, such as large character classes or non-ASCII
letters, add no constraint.
"""

import re
from dataclasses import dataclass
from itertools import product

# Maximum number of exact strings that a subpattern is expanded into.
MAX_EXACT_STRINGS = 16


@dataclass(frozen=True)
class AllOf:
    parts: frozenset


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())
# Analysis result for a subpattern: the exact set of strings it can match, or else a query.
_MatchInfo = set[str] | Query


def _all_of(queries) -> Query:
    parts = frozenset(queries) - {MATCH_ALL}
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries) -> Query:
    parts = frozenset(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)


def _as_query(known: _MatchInfo) -> Query:
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, set) for branch in branches):
        if len(exact_strings := set().union(*branches)) <= MAX_EXACT_STRINGS:
            return exact_strings
    return _any_of(map(_as_query, branches))


def _analyze_sequence(nodes) -> _MatchInfo:
    conjuncts, exact_strings = [], {""}
    for node in nodes:
        match_info = _analyze_node(*node)
        if not isinstance(match_info, set):
            conjuncts, exact_strings = [*conjuncts, exact_strings, match_info], {""}
        elif len(exact_strings) * len(match_info) > MAX_EXACT_STRINGS:
            conjuncts, exact_strings = [*conjuncts, exact_strings], match_info
        else:
            exact_strings = {
                prefix + suffix for prefix, suffix in product(exact_strings, match_info)
            }
    return (
        _all_of(map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyze_node(operator, argument) -> _MatchInfo:
    match str(operator), argument:
        case "LITERAL", code if code < 128:
            return {chr(code).lower()}
        case "RANGE", (low, high) if high - low < MAX_EXACT_STRINGS:
            return _analyze_alternation(
                [_analyze_node("LITERAL", code) for code in range(low, high + 1)]
            )
        case "IN", members:
            return _analyze_alternation([_analyze_node(*member) for member in members])
        case "BRANCH", (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case "SUBPATTERN", (*_, body):
            return _analyze_sequence(body)
        case ("MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT"), (
            min_count,
            max_count,
            body,
        ):
            if (min_count, max_count) == (0, 1):
                return _analyze_alternation([{""}, _analyze_sequence(body)])
            return _as_query(_analyze_sequence(list(body) * min(min_count, 3)))
        case ("AT" | "ASSERT" | "ASSERT_NOT"), _:
            return {""}
    return MATCH_ALL


def build_trigram_query(pattern: str) -> Query:
    """Return the trigram query for a pattern, or ``MATCH_ALL`` if no trigram is required."""
    return _as_query(_analyze_sequence(re._parser.parse(pattern)))


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )
