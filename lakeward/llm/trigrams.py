"""Which three-letter strings must a text hold before a regular expression can match it?

The expression is walked once on the driver while the literal text seen so far is
carried along; every branch adds an alternative. The answer is a Boolean query: a set of
alternatives, each a set of trigrams that must all occur. Trigrams are in lower case.
"""

from __future__ import annotations

from re import _constants as op
from re import _parser as regex_parser

#: Alternatives carried along; beyond it the literal text is cut and the query gets weaker, never wrong.
MOST_ALTERNATIVES = 64

State = tuple[frozenset[str], str]  # trigrams required so far, literal text just before


def _cut(states: set[State]) -> set[State]:
    return {(need, "") for need, _ in states}


def _literal(states: set[State], char: str) -> set[State]:
    out = set()
    for need, tail in states:
        tail = (tail + char.lower())[-3:]
        out.add((need | {tail} if len(tail) == 3 else need, tail))
    return out


def _members(items) -> list[str] | None:
    """Characters of a small class, or None."""
    chars = {chr(value).lower() for kind, value in items if kind is op.LITERAL}
    return sorted(chars) if len(chars) <= 8 and all(kind is op.LITERAL for kind, _ in items) else None


def _walk(parsed, states: set[State]) -> set[State]:
    for kind, value in parsed:
        if kind is op.LITERAL:
            states = _literal(states, chr(value))
        elif kind is op.IN and (chars := _members(value)):
            states = set().union(*[_literal(states, c) for c in chars])
        elif kind is op.SUBPATTERN:
            states = _walk(value[-1], states)
        elif kind is op.BRANCH:
            states = set().union(*[_walk(branch, states) for branch in value[1]])
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
            least, most, body = value
            once = _walk(body, states)
            states = (states | once if most == 1 else _cut(states)) if least == 0 else once if most == 1 else _cut(once)
        elif kind in (op.ASSERT, op.ASSERT_NOT, op.AT):
            continue
        else:
            states = _cut(states)
        if len(states) > MOST_ALTERNATIVES:
            states = _cut(states)
    return states


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of trigrams that all must occur; an empty list if some match needs none."""
    needs = {need for need, _ in _walk(regex_parser.parse(pattern), {(frozenset(), "")})}
    if frozenset() in needs:
        return []
    return sorted((n for n in needs if not any(other < n for other in needs)), key=sorted)
