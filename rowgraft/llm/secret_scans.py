"""Detect and redact credentials in text without a shuffle.

Three regexes match secrets by format. In addition, literals are scored by the names they are
assigned to: assignments are lexed, constants are propagated through other names, and a literal's
score is the sensitivity of the name times the plausibility of the whole value as a secret.
"""

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from rowgraft.llm.assignments import Assignment, Literal, find_assignments
from rowgraft.llm.tasks import Columns, add_columns
from rowgraft.llm.texts import sanitize_text

# Maps each kind of secret to its regex and minimum value length.
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
            r"(?P<value>[A-Za-z0-9+/_.=-]+)",
            re.IGNORECASE | re.ASCII,
        ),
        8,
    ),
    "access": (re.compile(r"(?P<value>AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"(?P<value>[0-9a-f]{32,})"), 32),
}
# A "literal" is assigned directly to a sensitive name; a "constant" reaches it via other names.
FINDING_KINDS = (*SECRET_PATTERNS, "literal", "constant")
MIN_SCORE = 0.5
MIN_SECRET_LENGTH = 6
# A multi-word value may be a passphrase but is more often a message, especially if sentence-like.
WORDS_DISCOUNT, SENTENCE_DISCOUNT = 0.6, 0.4

# Sensitivity scores, matched against the lowercased words of a name. The first match wins.
_SENSITIVE_NAME_SCORES = (
    (0.0, r"\b(?:public|example|dummy|fake)\b"),
    (
        0.0,
        r" (?:name|id|url|uri|path|file|dir|type|length|size|count|label|prompt|field|hint)$",
    ),
    (1.0, r"passw(?:or)?d|passphrase|secrets?\b|\bpwd\b"),
    (
        1.0,
        r"(?:api|private|access|signing|encryption|master|license|client|secret) ?key",
    ),
    (0.9, r"token\b|\bcredentials?\b|\bauthorization\b|\bbearer\b"),
    (0.7, r"\b(?:pass|pw|auth)\b"),
    (0.55, r"\b(?:key|salt|cookie|session)$"),
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_CHARACTER_CLASSES = tuple(
    map(re.compile, (r"[^\W\d_]", "[a-z][A-Z]", r"\d", r"[^\w\s.,]"))
)
_PLACEHOLDER = re.compile(
    r"(.)\1*|<.*>|\[.*\]|(?:your|my|insert|enter)[ _-].*|change[ _-]?me"
    r"|redacted|example|placeholder|required|optional|undefined|password|secret|string",
    re.IGNORECASE,
)
_INNER_SPACES = re.compile(r"\S ++(?=\S)")
_SENTENCE = re.compile(r"[A-Z][^\d]*")
_ATTRIBUTE_PATH = re.compile(r"[A-Za-z_]+(?:\.[A-Za-z_]+)+")
_FINDINGS_SCHEMA = (
    "secrets array<struct<"
    "kind: string, start: long, end: long, value_start: long, name: string, score: double>>"
)


class Finding(NamedTuple):
    """A span in code points, end exclusive. The secret itself begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int
    name: str | None = None
    score: float = 1.0


class _Value(NamedTuple):
    """Scoring features of a constant. Unlike its text, these stay bounded under concatenation."""

    length: int = 0
    character_kinds: frozenset = frozenset()
    quoted: bool = False
    discount: float = 0.0

    def plausibility(self) -> float:
        if self.length < MIN_SECRET_LENGTH:
            return 0.0
        complexity = (
            len(self.character_kinds) / 4 + self.length / 64 + 0.2 * self.quoted
        )
        return self.discount * min(complexity, 1.0)

    def joined(self, other: "_Value") -> "_Value":
        return _Value(
            min(self.length + other.length, 32),
            self.character_kinds | other.character_kinds,
            self.quoted or other.quoted,
            max(self.discount, other.discount),
        )


def scan_secrets(
    df: DataFrame, *, text: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Add or replace ``secrets``: each text's findings, sorted by start, then ``FINDING_KINDS``.

    Findings of different kinds may overlap. Null or empty text has no findings, and texts are
    never truncated. Each input row produces one output row, including duplicates, and other
    columns are preserved. Empty input returns no rows.
    """

    def scan(texts: pa.Array) -> Columns:
        return [[find_secrets(content, min_score) for content in texts.to_pylist()]]

    return add_columns(df, sanitize_text(text), scan, _FINDINGS_SCHEMA)


def redact_secrets(
    df: DataFrame,
    *,
    text: str = "text",
    mask: str = "[SECRET]",
    min_score: float = MIN_SCORE
) -> DataFrame:
    """Add or replace ``redacted``: the text with each secret masked, or null if it has none.

    Names and quotes are preserved, and overlapping secrets share one mask. Rows are handled as in
    :func:`scan_secrets`.
    """

    def redact(texts: pa.Array) -> Columns:
        scanned = (
            (content, find_secrets(content, min_score)) for content in texts.to_pylist()
        )
        return [
            [
                _mask_findings(content, findings, mask) if findings else None
                for content, findings in scanned
            ]
        ]

    return add_columns(df, sanitize_text(text), redact, "redacted string")


def find_secrets(text: str, min_score: float = MIN_SCORE) -> list[Finding]:
    """Return the sorted findings for a single text."""
    findings = [
        Finding(kind, *match.span(), match.start("value"))
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match["value"]) >= min_length
    ]
    findings += _find_assigned_secrets(
        text, find_assignments(text, sensitivity), min_score
    )
    return sorted(
        findings,
        key=lambda finding: (
            finding.start,
            FINDING_KINDS.index(finding.kind),
            finding.end,
        ),
    )


@lru_cache(4096)
def sensitivity(name: str) -> float:
    """Score how likely a variable with this name is to hold a secret, from 0 to 1."""
    normalized = " ".join(_NAME_WORD.findall(name)).lower()
    return next(
        (
            score
            for score, pattern in _SENSITIVE_NAME_SCORES
            if re.search(pattern, normalized)
        ),
        0.0,
    )


def _find_assigned_secrets(
    text: str, assignments: Sequence[Assignment], min_score: float
) -> Iterator[Finding]:
    """Yield the literals that flow into a sensitive name, each with its highest score."""
    parts = _resolve_names(assignments)
    values = _propagate_values(text, parts)
    scores = [
        sensitivity(assignment.name) * value.plausibility()
        for assignment, value in zip(assignments, values, strict=True)
    ]
    secret_targets = [
        target for target, score in enumerate(scores) if score and score >= min_score
    ]
    visited: set[Literal | int] = set()
    for target in sorted(secret_targets, key=lambda target: -scores[target]):
        stack = [(part, "literal") for part in parts[target]]
        while stack:
            part, kind = stack.pop()
            if part in visited:
                continue
            visited.add(part)
            if isinstance(part, int):
                stack += [(child, "constant") for child in parts[part]]
            elif _evaluate_literal(text, part).length:
                name = assignments[target].name
                yield Finding(
                    kind, part.start, part.end, part.start, name, scores[target]
                )


def _resolve_names(assignments: Sequence[Assignment]) -> list[list[Literal | int]]:
    """Resolve each name to the index of its latest preceding assignment, or else its first."""
    bindings = {
        assignment.name: index
        for index, assignment in reversed(list(enumerate(assignments)))
    }
    resolved = []
    for index, (name, parts) in enumerate(assignments):
        resolved.append(
            [bindings[part] if isinstance(part, str) else part for part in parts]
        )
        bindings[name] = index
    return resolved


def _propagate_values(
    text: str, parts: Sequence[Sequence[Literal | int]]
) -> list[_Value]:
    """Evaluate every assignment depth first. Circular references contribute nothing."""
    values, visited = [_Value()] * len(parts), set()
    stack = [(index, False) for index in range(len(parts))]
    while stack:
        index, is_ready = stack.pop()
        if is_ready:
            value = _Value()
            for part in parts[index]:
                value = value.joined(
                    values[part]
                    if isinstance(part, int)
                    else _evaluate_literal(text, part)
                )
            values[index] = value
        elif index not in visited:
            visited.add(index)
            stack.append((index, True))
            stack += [(part, False) for part in parts[index] if isinstance(part, int)]
    return values


def _evaluate_literal(text: str, literal: Literal) -> _Value:
    """Extract scoring features, ignoring placeholders and unquoted paths (``config.password``)."""
    content = text[literal.start : literal.end]
    is_path = not literal.quoted and _ATTRIBUTE_PATH.fullmatch(content)
    if is_path or _PLACEHOLDER.fullmatch(content):
        return _Value()
    char_classes = frozenset(
        pattern for pattern in _CHARACTER_CLASSES if pattern.search(content)
    )
    discount = 1.0
    if len(_INNER_SPACES.findall(content)) > 1 and "-----BEGIN" not in content:
        discount = SENTENCE_DISCOUNT if _SENTENCE.fullmatch(content) else WORDS_DISCOUNT
    return _Value(len(content), char_classes, literal.quoted, discount)


def _mask_findings(text: str, findings: Sequence[Finding], mask: str) -> str:
    segments, position = [], 0
    for start, end in sorted(
        (finding.value_start, finding.end) for finding in findings
    ):
        if start > position or not segments:
            segments += [text[position:start], mask]
        position = max(position, end)
    return "".join(segments) + text[position:]
