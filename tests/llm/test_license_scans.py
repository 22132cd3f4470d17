"""Test license scans against a reference that runs every rule on every text. Notices are synthetic."""

import random
import re
import time
from functools import cache
from re import _parser as regex_parser

import pytest

from rowgraft.llm.license_rules import (
    PERMISSIVE,
    RULES,
    LICENSE_CATEGORIES,
    LicenseRule,
)
from rowgraft.llm.license_scans import scan_licenses
from rowgraft.llm.queries import license_report
from rowgraft.llm.queries_sql import BASELINE_LICENSE_PHRASES_SQL
from tests.comparing import assert_matches_sql, to_multiset, get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_key

BSD = """Copyright (c) 2031 Nobody. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met: keep this notice."""

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under the Apache License,\n# Version 2.0 (the ...)": ["apache-2"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa-4"],
    "https://creativecommons.org/licenses/by/2.5/": ["cc-by-2.5"],
    "a Creative Commons Attribution-NonCommercial-NoDerivatives License": [
        "cc-by-nc-nd"
    ],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "the GNU Lesser General Public License as published by the Free Software Foundation; either"
    " version 2.1 of the License, or (at your option) any later version": [
        "lgpl-2.1-or-later"
    ],
    "Dual: AGPLv3, or available under a commercial licence": ["agpl-3", "proprietary"],
    "This is not licensed under the MIT License but released under the MPL 2.0": [
        "mpl-2"
    ],
    "The zlib/libpng license is compatible with the GPLv3.": ["zlib"],
    "© 2031. Tous droits réservés.": ["all-rights-reserved"],
    BSD: ["all-rights-reserved", "bsd-2-clause"],
    BSD
    + " No name may be used to endorse or promote products derived from this software": [
        "all-rights-reserved",
        "bsd-3-clause",
    ],
    "Er kam mit dem Apache. An MIT license plate, a permit license, some artistic license.": [],
}


def example(parsed: list, rng: random.Random) -> str:
    """Generate a random string that matches a parsed regular expression."""
    parts = []
    for opcode, value in parsed:
        match opcode.name:
            case "LITERAL":
                parts.append(chr(value))
            case "NOT_LITERAL":
                parts.append("q")
            case "IN":
                parts.append(example([rng.choice(value)], rng))
            case "BRANCH":
                parts.append(example(rng.choice(value[1]), rng))
            case _:
                min_repeats, max_repeats, subpattern = value
                repeats = rng.randint(min_repeats, min(max_repeats, min_repeats + 2))
                parts += [example(subpattern, rng) for _ in range(repeats)]
    return "".join(parts)


@cache
def compiled(rule: LicenseRule) -> re.Pattern:
    return re.compile(f" (?:{rule.pattern})(?= )")


def reference_matches(
    text: str | None, rules: tuple[LicenseRule, ...]
) -> list[tuple[int, int, int]]:
    """Return (start, end, rule index) for every match, without keyword prefiltering."""
    lowercased = (text or "").encode().lower().decode()
    normalized = (
        f" {' '.join(re.findall(r'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+', lowercased))} "
    )
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in compiled(rule).finditer(normalized)
    ]
    return sorted(
        matches, key=lambda span: (span[0], -span[1], -rules[span[2]].score, span[2])
    )


def reference_detections(
    matches: list[tuple], rules: tuple[LicenseRule, ...]
) -> list[tuple]:
    outer_spans = [
        span
        for index, span in enumerate(matches)
        if not any(
            start <= span[0] and span[1] <= end for start, end, _ in matches[:index]
        )
    ]

    def has_higher_scoring_overlap(start: int, end: int, rule_index: int) -> bool:
        overlapping = (
            rules[other]
            for other_start, other_end, other in outer_spans
            if other_start < end and start < other_end
        )
        return any(other.score > rules[rule_index].score for other in overlapping)

    return [
        span
        for span in outer_spans
        if rules[span[2]].label and not has_higher_scoring_overlap(*span)
    ]


def to_spans(matches: list[dict]) -> list[tuple]:
    return [(match["start"], match["end"], match["rule"]) for match in matches]


def assert_scan_matches_reference(
    documents, texts: list, rules: tuple[LicenseRule, ...]
) -> dict:
    scanned = index_by_key(scan_licenses(documents(enumerate(texts)), rules=rules))
    for key, text in enumerate(texts):
        matches = reference_matches(text, rules)
        detections = reference_detections(matches, rules)
        detected_rules = [rules[rule_index] for *_, rule_index in detections]
        score, category_index = max(
            (
                (rule.score, LICENSE_CATEGORIES.index(rule.terms))
                for rule in detected_rules
            ),
            default=(0, None),
        )
        assert to_spans(scanned[key]["matches"]) == matches
        assert to_spans(scanned[key]["detections"]) == detections
        assert scanned[key]["licenses"] == sorted(
            {rule.label for rule in detected_rules}
        )
        assert scanned[key]["license_score"] == score
        assert scanned[key]["license_terms"] == (
            LICENSE_CATEGORIES[category_index] if detected_rules else None
        )
    return scanned


def test_every_rule_match_contains_a_rule_keyword():
    rng = random.Random(1)
    for rule in RULES:
        parsed = regex_parser.parse(rule.pattern)
        for text in (example(parsed, rng) for _ in range(40)):
            assert re.fullmatch("[^ ]+( [^ ]+)*", text) and set(rule.keywords) & set(
                text.split()
            )


def test_keyword_prefiltered_scan_matches_brute_force(documents):
    rng = random.Random(2)
    phrases = [example(regex_parser.parse(rule.pattern), rng) for rule in RULES]
    rng.shuffle(phrases)
    notices = (
        " ".join(phrases[start : start + 3]) for start in range(0, len(phrases), 2)
    )
    texts = [
        re.sub(" ", lambda _: rng.choice([" ", "-", ",\n * "]), notice)
        for notice in notices
    ]
    texts += [text.encode().upper().decode() for text in texts[:20]]
    scanned = assert_scan_matches_reference(
        documents, [*texts, *EDGE_CASE_TEXTS], RULES
    )
    matched_rules = {
        match["rule"] for row in scanned.values() for match in row["matches"]
    }
    assert len(matched_rules) == len(RULES) > 400


def test_resolution_of_overlapping_and_nested_spans_matches_brute_force(documents):
    rng = random.Random(3)
    phrases = [rng.choices("abc", k=rng.randint(1, 5)) for _ in range(25)]
    rules = tuple(
        LicenseRule(
            rng.choice(["x", "y", None]),
            rng.choice(LICENSE_CATEGORIES),
            score,
            (phrase[0],),
            " ".join(phrase),
        )
        for phrase, score in zip(
            phrases, rng.choices([0.2, 0.5, 0.8], k=25), strict=True
        )
    )
    texts = [
        " ".join(rng.choices("abcd", [4, 4, 4, 1], k=length)) for length in range(70)
    ]
    assert_scan_matches_reference(documents, texts, rules)


def test_common_notices_get_most_specific_label(documents):
    scanned_df = scan_licenses(documents(enumerate(NOTICES)))
    assert dict(scanned_df.select("text", "licenses").collect()) == NOTICES
    assert scanned_df.where(scanned_df.text == BSD).first().license_terms == PERMISSIVE


def test_preserves_all_rows_and_overwrites_only_output_columns(documents):
    rows = [(None, "GPLv2"), (None, "GPLv2"), (1, None)]
    scanned_df = scan_licenses(
        documents(rows).selectExpr("*", "1 AS Matches", "2 AS licenses")
    )
    assert to_multiset(
        scanned_df.select("doc_id", "n_words", "licenses", "score")
    ) == to_multiset([*[(None, 1, ["gpl-2"], "extra")] * 2, (1, 0, [], "extra")])
    assert scan_licenses(documents([])).collect() == []


@pytest.mark.parametrize("unit", ["word ", "x", "under the MIT license "])
def test_long_text_is_fully_scanned_within_time_limit(documents, unit):
    text = unit * (1_000_000 // len(unit)) + " CC0 1.0"
    start_time = time.monotonic()
    result = (
        scan_licenses(documents([(1, text)])).select("n_words", "detections").first()
    )
    assert result.detections[-1][:2] == (result.n_words - 3, result.n_words)
    assert (
        len(result.detections) == text.count("MIT") + 1
        and time.monotonic() - start_time < 60
    )


def test_job_matches_sql_without_python_udfs_or_shuffles(spark, small_extract):
    report_df = license_report(spark, small_extract)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(report_df))
    baseline_df = report_df.drop("labels", "score", "terms")
    assert_matches_sql(baseline_df, small_extract, BASELINE_LICENSE_PHRASES_SQL)
    for row in report_df.collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert (0 < row.score <= 1) == bool(row.labels)
    assert {"gpl-3", "all-rights-reserved"} <= {
        row.labels for row in report_df.collect()
    }
