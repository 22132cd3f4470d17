"""Extract source code and configuration assignments from arbitrary text.

The lexer finds assignment operators and scans outwards from them, so it needs no language-specific
grammar and tolerates prose around or between statements.

Values are lexed from left to right and may contain nested assignments, as in a connection string.
No character belongs to more than three values, so the run time is linear in the text length.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

_NAME_PATTERN = r"[A-Za-z_][A-Za-z0-9_.-]*"
_OPERATOR_PATTERN = re.compile(r"[=:][=:>]*")
_ASSIGNMENT_OPERATORS = {"=", ":", ":=", "=>"}
# Matched backwards from an operator: a name, optionally quoted, subscripted or type-annotated.
_TARGET_PATTERN = regex.compile(
    rf"""(?P<name>{_NAME_PATTERN})
        (?: [ \t]*+:[ \t]*+&?(?:str|[sS]tring|bytes|Final(?:\[\w+\])?|Optional\[\w+\])
          | [ \t]++string
          | \[\d*\]
          | \\?["']?\]?
        )[ \t]*+[?+]?""",
    regex.VERBOSE | regex.REVERSE,
)
# Forms with no assignment operator after the name. The value follows the match.
_DIRECTIVE_PATTERNS = (
    re.compile(rf"#[ \t]*define[ \t]+(?P<name>{_NAME_PATTERN})[ \t]"),
    re.compile(rf"""\([ \t]*["'](?P<name>{_NAME_PATTERN})["'][ \t]*,(?=[ \t]*["'])"""),
    re.compile(rf"""="(?P<name>{_NAME_PATTERN})"[ \t]+value="""),
)
# Forms whose value is captured inside the match.
_XML_ELEMENT_PATTERN = re.compile(
    rf"<(?P<name>{_NAME_PATTERN})>(?P<value>[^<>\n]+)</(?P=name)>"
)
_URL_PASSWORD_PATTERN = re.compile(r"://[^\s:/@]*:(?P<value>[^\s/@]+)@")

_WORD_PATTERN = r"""[^\s"'`,;&=()\[\]{}<>]++=*+"""
_TERM_PATTERN = re.compile(
    rf"""[ \t]*+[|>][+-]?[ \t]*+\r?\n(?P<indent>[ \t]++)
        (?P<block>[^\r\n]*+(?:\r?\n(?P=indent)[^\r\n]*+)*+)
    | [ \t]*+(?:\(\s*+|\\?\r?\n[ \t]*+)?(?:[bfruBFRU]{{1,2}}|[@$])?
        (?: (?P<fence>"{{3}}|'{{3}})(?P<long>(?s:.*?))(?P=fence)
          | "(?P<double>(?:[^"\\\n]|\\.)*+)"
          | '(?P<single>(?:[^'\\\n]|\\.)*+)'
          | `(?P<raw>[^`]*+)` )
    | [ \t]*+(?:\(\s*+|\\\r?\n[ \t]*+|\r?\n[ \t]++(?={_WORD_PATTERN}(?<!:);?[ \t]*+\r?$))?
        (?: (?P<call>[\w.:$]++)[(\[]\s*+
          | (?P<bare>\$\{{[^{{}}\s]*\}}|\{{\{{[^{{}}\n]*\}}\}}|{_WORD_PATTERN}) )""",
    re.VERBOSE | re.MULTILINE,
)
_JOIN_OPERATOR_PATTERN = re.compile(
    r"""[ \t]*+(?:\+|\.\.?|\|\||\?\?)\s*+|[ \t]++or[ \t]++|[ \t]++(?=["'])"""
)
_NEXT_ARGUMENT_PATTERN = re.compile(
    r"\s*+(?:,\s*+)?(?P<close>[)\]])|\s*+,\s*+(?:\w++[ \t]*+=(?!=))?"
)
# Except in a cast, a first argument matching this is a lookup key, prompt or path, not the value.
_LOOKUP_KEY_PATTERN = re.compile(r"[A-Z][A-Z0-9_]*|[A-Za-z_./:~ -]*")
_CAST_FUNCTIONS = {"str", "bytes", "String"}
_PLACEHOLDER_PATTERN = re.compile(
    rf"\$?\{{\{{? ?({_NAME_PATTERN}) ?\}}?\}}|\$(\w+)|%\(({_NAME_PATTERN})\)s"
)
_VARIABLE_PATTERN = re.compile(rf"[*$]?({_NAME_PATTERN})")
_NAME_CONCAT_PATTERN = re.compile(r"[A-Za-z_][\w.]*(?:\+[A-Za-z_][\w.]*)+")


class Literal(NamedTuple):
    """The span of a literal in the text, excluding its quotes."""

    start: int
    end: int
    quoted: bool


class Assignment(NamedTuple):
    """An assigned name and the literals and variable references that make up its value."""

    name: str
    parts: list[Literal | str]


class _Value(NamedTuple):
    """A parsed value: its terms, its end offset, and whether it has more than one term."""

    terms: list[Literal]
    end: int
    is_expression: bool


def find_assignments(
    text: str, is_relevant: Callable[[str], object]
) -> list[Assignment]:
    """Return the assignments in a text, in order.

    An unquoted word counts as a variable reference only if the text assigns to it. At the third
    nesting level, only names accepted by ``is_relevant`` are parsed. Anything nested deeper is
    treated as part of the enclosing value.
    """
    parsed, end_by_depth = [], [0, 0, 0]
    for start, name in sorted(_find_assignment_targets(text)):
        depth = next(
            (depth for depth, end in enumerate(end_by_depth) if end <= start), None
        )
        if depth in (0, 1) or (depth and is_relevant(name)):
            limit = end_by_depth[depth - 1] if depth else len(text)
            parsed.append((start, name, value := _parse_value(text, start, limit)))
            end_by_depth[depth] = value.end
    enclosed = [(match["name"], match) for match in _XML_ELEMENT_PATTERN.finditer(text)]
    enclosed += [
        ("url_password", match) for match in _URL_PASSWORD_PATTERN.finditer(text)
    ]
    for name, match in enclosed:
        literal = Literal(*match.span("value"), quoted=True)
        parsed.append((literal.start, name, _Value([literal], literal.end, False)))
    names = {name for _, name, _ in parsed}
    return [
        Assignment(name, _parts(text, value, names))
        for _, name, value in sorted(parsed)
    ]


def _find_assignment_targets(text: str) -> Iterator[tuple[int, str]]:
    """Yield the start offset of each value and the name it is assigned to."""
    previous_start = 0
    for operator in _OPERATOR_PATTERN.finditer(text):
        if operator[0] in _ASSIGNMENT_OPERATORS and not text.startswith(
            "//", operator.end()
        ):
            # A type annotation puts a colon between the name and its assignment operator.
            target = _TARGET_PATTERN.match(text, previous_start, operator.start())
            if target:
                yield operator.end(), target["name"]
                previous_start = target.start()
    for pattern in _DIRECTIVE_PATTERNS:
        for match in pattern.finditer(text):
            yield match.end(), match["name"]


def _parse_value(text: str, position: int, limit: int) -> _Value:
    """Parse terms while they are joined by operators or are arguments of an unclosed call."""
    terms = []
    term_count = 0
    call_depth = 0
    callee = None
    while True:
        if term := _TERM_PATTERN.match(text, position, limit):
            position, term_count = term.end(), term_count + 1
            if term.lastgroup == "call":
                call_depth, callee = call_depth + 1, term["call"]
                continue
            may_be_key = (
                callee and callee not in _CAST_FUNCTIONS and term.lastgroup != "bare"
            )
            if not (may_be_key and _LOOKUP_KEY_PATTERN.fullmatch(term[term.lastgroup])):
                terms.append(
                    Literal(*term.span(term.lastgroup), term.lastgroup != "bare")
                )
        elif not callee:
            return _Value(terms, position, term_count > 1)
        callee, sep = None, None
        while (
            call_depth
            and (sep := _NEXT_ARGUMENT_PATTERN.match(text, position))
            and sep["close"]
        ):
            position = sep.end()
            call_depth = call_depth - 1
            sep = None
        if not (sep := sep or _JOIN_OPERATOR_PATTERN.match(text, position)):
            return _Value(terms, position, term_count > 1)
        position = sep.end()


def _parts(text: str, value: _Value, names: set[str]) -> list[Literal | str]:
    parts = []
    for term in value.terms:
        unquoted = "" if term.quoted else text[term.start : term.end]
        variable = _VARIABLE_PATTERN.fullmatch(unquoted)
        if variable and variable[1] in names:
            parts.append(variable[1])
        elif _NAME_CONCAT_PATTERN.fullmatch(unquoted) and names.issuperset(
            unquoted.split("+")
        ):
            parts += unquoted.split("+")
        else:
            parts += _expand_placeholders(text, term, names)
    # Within an expression, an unknown unquoted word is a variable rather than a literal.
    return [
        part
        for part in parts
        if not value.is_expression or isinstance(part, str) or part.quoted
    ]


def _expand_placeholders(
    text: str, literal: Literal, names: set[str]
) -> list[Literal | str]:
    """Return the literal (unless empty or only a placeholder) and the names it interpolates."""
    content = text[literal.start : literal.end]
    referenced_names = [
        match[match.lastindex] for match in _PLACEHOLDER_PATTERN.finditer(content)
    ]
    literal_parts = (
        [] if not content or _PLACEHOLDER_PATTERN.fullmatch(content) else [literal]
    )
    return literal_parts + [name for name in referenced_names if name in names]
