"""Derive substring predicates from regular expressions to prefilter candidate lines.

A predicate is a Boolean expression over substrings of one to three characters with A-Z lowercased,
following Cox, "Regular Expression Matching with a Trigram Index" (2012). It may produce false
positives but never false negatives. Patterns use Java syntax, as everywhere in Spark, but are
parsed with Python's parser, so any that the dialects could interpret differently get ``MATCH_ALL``.
"""

import re
import warnings
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from re import _constants as codes
from re import _parser as parser

GRAM_SIZE = 3
# A pattern position with more alternatives than this is treated as a wildcard.
MAX_CHOICES = 64
# Maximum number of conditions looked up per conjunction; the most selective are kept.
MAX_CONDITIONS = 4


@dataclass(frozen=True)
class AnySubstring:
    """Matches lines that contain at least one of the given substrings."""

    choices: frozenset[str]


@dataclass(frozen=True)
class AllOf:
    """A conjunction (AND) of predicates. An empty conjunction matches every line."""

    parts: tuple["Demand", ...] = ()


@dataclass(frozen=True)
class AnyOf:
    """A disjunction (OR) of predicates."""

    parts: tuple["Demand", ...]


Demand = AnySubstring | AllOf | AnyOf
MATCH_ALL = AllOf()

# Matches Java quoted literals, Java-only character classes, named groups, and any other escape.
_JAVA_ONLY_SYNTAX = re.compile(
    r"\\Q(?P<quoted>.*?)(?:\\E|\Z)|(?P<class>\\[pP](?:\{[^}]*\}|\w)|\\[hHvVRX])"
    r"|\(\?(?P<name><[A-Za-z]\w*>)|\\.",
    re.DOTALL,
)
# Syntax that differs between Java and Python: nested and intersected classes, octal and surrogate
# escapes, backreferences, typed word boundaries, and the comment and Unicode case flags.
_AMBIGUOUS_SYNTAX = re.compile(
    r"\[\^?\]?(?:[^\\\]]|\\.)*\[|&&|\\\d|\\u[dD][89a-fA-F]|\\b\{|\(\?[a-zA-Z-]*[xuU]",
    re.DOTALL,
)
_QUOTED_LITERAL = re.compile(r"(\\Q.*?)(?:\\E|\Z)|\\.", re.DOTALL)
_REPEAT_OPCODES = (codes.MAX_REPEAT, codes.MIN_REPEAT, codes.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPCODES = (codes.AT, codes.ASSERT, codes.ASSERT_NOT)


def demand_of(pattern: str) -> Demand:
    """Return a substring predicate that every line matching the pattern must satisfy."""
    translated = _JAVA_ONLY_SYNTAX.sub(_translate_java_syntax, pattern)
    if _AMBIGUOUS_SYNTAX.search(translated):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="ignore", category=FutureWarning):
            nodes = parser.parse(translated)
    except re.error:
        return MATCH_ALL
    return _read(nodes, {""})[0]


def restrict_to_code_point_boundaries(pattern: str) -> str:
    """Wrap the pattern so that a match cannot start inside a UTF-16 surrogate pair.

    Java tries that position after an empty match. Unterminated quotes or comments are closed first.
    """
    closed = _QUOTED_LITERAL.sub(
        lambda found: found[1] + r"\E" if found[1] else found[0], pattern
    )
    return rf"(?![\uDC00-\uDFFF])(?:{closed}(?x)" + "\n)"


def iter_leaves(predicate: Demand) -> Iterator[AnySubstring]:
    """Yield the leaf nodes of a predicate tree."""
    if isinstance(predicate, AnySubstring):
        yield predicate
    else:
        for part in predicate.parts:
            yield from iter_leaves(part)


def select_cheapest_predicate(
    predicate: Demand, line_counts: Mapping[str, int]
) -> tuple[Demand, int]:
    """Return the predicate pruned to its most selective conditions, and its maximum line count.

    ``line_counts`` gives an upper bound per substring. The predicate must not be ``MATCH_ALL``.
    """
    if isinstance(predicate, AnySubstring):
        return predicate, sum(
            line_counts.get(substring, 0) for substring in predicate.choices
        )
    ranked = sorted(
        (select_cheapest_predicate(part, line_counts) for part in predicate.parts),
        key=lambda pair: pair[1],
    )
    parts, bounds = zip(*ranked)
    if isinstance(predicate, AnyOf):
        return AnyOf(parts), sum(bounds)
    return AllOf(parts[:MAX_CONDITIONS]), bounds[0]


def _translate_java_syntax(found: re.Match) -> str:
    if found["quoted"] is not None:
        return re.escape(found["quoted"])
    if found["name"]:
        return f"(?P{found['name']}"
    return r"\w" if found["class"] else found[0]


def _read(nodes: Iterable[tuple], suffixes: set[str]) -> tuple[Demand, set[str]]:
    """Return a node sequence's predicate and possible suffixes, given the preceding ``suffixes``.

    The empty suffix represents arbitrary text.
    """
    parts = []
    for opcode, operand in nodes:
        if opcode not in _ZERO_WIDTH_OPCODES:
            predicate, suffixes = _analyze_regex_node(opcode, operand, suffixes)
            parts += predicate.parts if isinstance(predicate, AllOf) else [predicate]
    return AllOf(tuple(dict.fromkeys(parts))), suffixes


def _analyze_regex_node(
    opcode: object, operand: object, suffixes: set[str]
) -> tuple[Demand, set[str]]:
    if opcode is codes.SUBPATTERN:
        return _read(operand[-1], suffixes)
    if opcode is codes.ATOMIC_GROUP:
        return _read(operand, suffixes)
    if opcode is codes.BRANCH:
        predicates, next_suffixes = zip(
            *[_read(branch, suffixes) for branch in operand[1]]
        )
        return MATCH_ALL if MATCH_ALL in predicates else AnyOf(predicates), set().union(
            *next_suffixes
        )
    if opcode in _REPEAT_OPCODES:
        min_repeats, max_repeats, body = operand
        required = list(body) * min(min_repeats, GRAM_SIZE)
        predicate, next_suffixes = _read(required, suffixes)
        if max_repeats > min(min_repeats, GRAM_SIZE):
            next_suffixes = (
                next_suffixes
                | _read([*required, *body], suffixes if max_repeats == 1 else {""})[1]
            )
        return predicate, next_suffixes

    characters = _characters(opcode, operand)
    if not characters:
        return MATCH_ALL, {""}
    for prefix_length in reversed(range(GRAM_SIZE)):
        prefixes = {
            suffix[-prefix_length:] if prefix_length else "" for suffix in suffixes
        }
        if len(prefixes) * len(characters) <= MAX_CHOICES:
            break
    substrings = frozenset(
        prefix + character for prefix in prefixes for character in characters
    )
    return AnySubstring(substrings), {
        substring[1 - GRAM_SIZE :] for substring in substrings
    }


def _characters(opcode: object, operand: object) -> set[str]:
    """Return the characters a node matches with A-Z lowercased; empty if too many or unknown."""
    code_points = []
    for kind, value in operand if opcode is codes.IN else [(opcode, operand)]:
        if kind is codes.LITERAL:
            code_points.append(value)
        elif kind is codes.RANGE and value[1] - value[0] < MAX_CHOICES:
            code_points += range(value[0], value[1] + 1)
        else:
            return set()
    normalized = {chr(cp).lower() if cp < 128 else chr(cp) for cp in code_points}
    return normalized if len(normalized) <= MAX_CHOICES else set()
