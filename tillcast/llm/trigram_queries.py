"""Derive the trigrams that a text must contain to match a regular expression.

Trigrams are lowercase ASCII. A query is a trigram, an ``AndQuery`` or ``OrQuery`` of subqueries, or
``MATCH_ALL``, which matches every text. Unsupported regex constructs are treated as matching
anything, so a query can produce false positives but never false negatives.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

MAX_EXPANSIONS = 16


@dataclass(frozen=True)
class AndQuery:
    parts: frozenset["Query"]


@dataclass(frozen=True)
class OrQuery:
    parts: frozenset["Query"]


Query = str | AndQuery | OrQuery
MATCH_ALL = AndQuery(frozenset())

# Analysis result for a subpattern: the exact set of strings it can match, or else a query.
_MatchInfo = set[str] | Query


def build_trigram_query(pattern: str) -> Query:
    """Build the trigram query for a pattern using regex syntax common to Python and Java."""
    parsed = syntax.parse(pattern)
    if parsed.getwidth()[0] == 0:
        raise ValueError(f"{pattern!r} can match the empty string")
    return _as_query(_analyze_sequence(parsed))


def trigrams_in(query: Query) -> set[str]:
    if isinstance(query, str):
        return {query}
    return set().union(*map(trigrams_in, query.parts))


def _combine(
    query_type: type[AndQuery] | type[OrQuery], queries: Iterable[Query]
) -> Query:
    parts: set[Query] = set()
    for query in queries:
        parts |= query.parts if isinstance(query, query_type) else {query}
    if MATCH_ALL in parts:
        return MATCH_ALL
    return parts.pop() if len(parts) == 1 else query_type(frozenset(parts))


def _as_query(known: _MatchInfo) -> Query:
    if not isinstance(known, set):
        return known
    trigram_groups = ((text[i : i + 3] for i in range(len(text) - 2)) for text in known)
    return _combine(
        OrQuery, (_combine(AndQuery, trigrams) for trigrams in trigram_groups)
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    """Expand a sequence into exact strings, flushing to AND clauses past ``MAX_EXPANSIONS``."""
    clauses: list[Query] = []
    expansions = {""}
    for match_info in (_analyze_node(*node) for node in nodes):
        if not isinstance(match_info, set):
            clauses += [_as_query(expansions), match_info]
            expansions = {""}
        elif len(expansions) * len(match_info) > MAX_EXPANSIONS:
            clauses.append(_as_query(expansions))
            expansions = match_info
        else:
            expansions = {
                prefix + suffix for prefix in expansions for suffix in match_info
            }
    return (
        _combine(AndQuery, [*clauses, _as_query(expansions)]) if clauses else expansions
    )


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, set) for branch in branches):
        expansions = set().union(*branches)
        if len(expansions) <= MAX_EXPANSIONS // 2:
            return expansions
    return _combine(OrQuery, map(_as_query, branches))


def _analyze_node(opcode: object, value: object) -> _MatchInfo:
    match opcode, value:
        case syntax.LITERAL, code if code < 128:
            return {chr(code).lower()}
        case syntax.RANGE, (low, high) if high < 128:
            return {chr(code).lower() for code in range(low, high + 1)}
        case syntax.IN, members:
            return _analyze_alternation([_analyze_node(*member) for member in members])
        case syntax.BRANCH, (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case syntax.SUBPATTERN, (*_, nodes):
            return _analyze_sequence(nodes)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (0, 1, nodes):
            return _analyze_alternation([{""}, _analyze_sequence(nodes)])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (min_repeats, _, nodes):
            # Repeating more than three times adds no new trigrams.
            return _as_query(_analyze_sequence(list(nodes) * min(min_repeats, 3)))
    return MATCH_ALL
