"""Detect license mentions and quotations in text, using only Spark built-ins and no shuffle.

Each text is tokenized into words. Only rules with a keyword among those words are evaluated, so
most texts skip rule regex matching entirely. Overlapping matches are then resolved: a match is
dropped if it is contained in another or partially overlaps a match of higher priority.
"""

import json
import operator
from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgraft.llm.license_rules import RULES, LICENSE_CATEGORIES, LicenseRule
from rowgraft.llm.texts import sanitize_text

# Matches digits, letters and non-ASCII characters. Assumes A-Z has already been lowercased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_RULES_SCHEMA = (
    "array<struct<number: int, keywords: array<string>, pattern: string, label: string, "
    "terms: int, score: double>>"
)


def scan_licenses(
    df: DataFrame, *, text: str = "text", rules: Sequence[LicenseRule] = RULES
) -> DataFrame:
    """Add or replace the license columns, preserving other columns and all rows, even duplicates.

    * ``n_words``: the word count;
    * ``matches``: each match's ``start`` and ``end`` as zero-based word offsets (end exclusive),
      the index of its ``rule`` in ``rules``, and that rule's ``label`` and ``score``;
    * ``detections``: the matches left after overlap resolution, excluding license negations. For
      identical spans, the higher score wins, with ties going to the earlier rule;
    * ``licenses``: the sorted, distinct labels of the detections;
    * ``license_score`` and ``license_terms``: the highest detection score, and the most
      restrictive terms with that score.

    Texts are never truncated. A text with no detections, such as a null or empty one, gets empty
    arrays, a score of 0 and null terms. Empty input returns no rows.
    """
    lowercased = F.translate(sanitize_text(text), ascii_uppercase, ascii_lowercase)
    words = F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)
    scan = _let(
        words,
        lambda tokens: _let(
            _find_matches(tokens, rules), lambda hits: _scan(tokens, hits)
        ),
    )
    # Wrap the scan in a generator so Spark evaluates it once instead of once per output column.
    scanned_df = df.withColumn("matches", F.explode(F.array(scan)))
    matches = F.col("matches")["matches"]
    detections = F.col("matches")["detections"]
    top_detection = F.array_max(
        F.transform(detections, lambda match: _fields(match, "score", "terms"))
    )
    return scanned_df.withColumns(
        {
            "n_words": F.col("matches")["n_words"],
            "matches": F.transform(matches, _select_output_fields),
            "detections": F.transform(detections, _select_output_fields),
            "licenses": F.sort_array(F.array_distinct(detections["label"])),
            "license_score": F.coalesce(top_detection["score"], F.lit(0.0)),
            "license_terms": F.get(
                F.lit(list(LICENSE_CATEGORIES)), top_detection["terms"]
            ),
        }
    )


def _scan(words: Column, matches: Column) -> Column:
    detections = F.filter(
        _resolve_overlaps(matches), lambda match: match.label.isNotNull()
    )
    n_words = F.size(words).cast("long").alias("n_words")
    return F.struct(n_words, matches.alias("matches"), detections.alias("detections"))


def _find_matches(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Match the rules whose keywords occur, sorting by start, then descending length and score."""
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})
    rule_records = [
        {
            "number": rule_index,
            "keywords": rule.keywords,
            "pattern": f" (?:{rule.pattern})(?= )",
            "label": rule.label,
            "terms": LICENSE_CATEGORIES.index(rule.terms) if rule.label else None,
            "score": rule.score,
        }
        for rule_index, rule in enumerate(rules)
    ]

    def match_candidate_rules(found_keywords: Column) -> Column:
        candidates = F.filter(
            _nested_literal(rule_records, _RULES_SCHEMA),
            lambda rule: F.arrays_overlap(rule.keywords, found_keywords),
        )
        padded_text = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
        per_rule = _let(
            padded_text,
            lambda text: F.transform(candidates, lambda rule: _places(text, rule)),
        )
        matches = F.when(
            F.size(found_keywords) > 0, F.flatten(F.array_compact(per_rule))
        )
        return F.sort_array(F.coalesce(matches, F.array()))

    return _let(
        F.array_intersect(words, _nested_literal(keywords, "array<string>")),
        match_candidate_rules,
    )


def _places(padded_text: Column, rule: Column) -> Column:
    """Return a rule's matches, or null. Offsets come from word counts in and between matches."""

    def build_match(end: Column, phrase: Column) -> Column:
        length = _count_spaces(phrase)
        return F.struct(
            (end - length).alias("start"),
            (-length).alias("shortness"),
            (-rule.score).alias("weakness"),
            rule.number.alias("rule"),
            end.alias("end"),
            *(rule[name].alias(name) for name in ("label", "terms", "score")),
        )

    def locate_phrases(phrases: Column) -> Column:
        gaps = F.slice(F.split(padded_text, rule.pattern), 1, F.size(phrases))
        word_counts = F.zip_with(
            gaps,
            phrases,
            lambda gap, phrase: _count_spaces(gap) + _count_spaces(phrase),
        )
        ends = _let(word_counts, lambda counts: _prefix_scan(counts, operator.add))
        return F.when(F.size(phrases) > 0, F.zip_with(ends, phrases, build_match))

    return _let(F.regexp_extract_all(padded_text, rule.pattern, 0), locate_phrases)


def _resolve_overlaps(matches: Column) -> Column:
    """Drop matches contained in an earlier match, then those overlapping a higher-scoring one."""

    def drop_contained(max_ends: Column) -> Column:
        return F.filter(
            matches, lambda match, i: (i == 0) | (F.get(max_ends, i - 1) < match.end)
        )

    def drop_lower_scoring(outer_matches: Column) -> Column:
        def has_top_score(match: Column, index: Column) -> Column:
            # Starts and ends are unique here, so only `length` neighbours per side can overlap.
            length = (match.end - match.start).cast("int")
            neighbours = F.slice(
                outer_matches, F.greatest(index - length, F.lit(0)) + 1, 2 * length + 1
            )
            overlapping = F.filter(
                neighbours,
                lambda other: (other.start < match.end) & (match.start < other.end),
            )
            return F.array_max(overlapping["score"]) <= match.score

        return F.filter(outer_matches, has_top_score)

    max_ends = _let(matches["end"], lambda ends: _prefix_scan(ends, F.greatest))
    return _let(_let(max_ends, drop_contained), drop_lower_scoring)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative values in O(log n) doubling passes."""
    passes = F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1)

    def apply_pass(acc: Column, pass_index: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), pass_index)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    return F.aggregate(passes, values, apply_pass)


def _count_spaces(fragment: Column) -> Column:
    """Count the spaces in a fragment. One space precedes each word, so this is its word count."""
    without_spaces = F.replace(fragment, F.lit(" "), F.lit(""))
    return (F.octet_length(fragment) - F.octet_length(without_spaces)).cast("long")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _nested_literal(value: list, schema: str) -> Column:
    """Build a nested literal from JSON, which Spark parses once during query planning."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _fields(match: Column, *names: str) -> Column:
    return F.struct(*(match[name].alias(name) for name in names))


def _select_output_fields(match: Column) -> Column:
    return _fields(match, "start", "end", "rule", "label", "score")
