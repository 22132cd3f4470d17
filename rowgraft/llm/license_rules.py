"""License detection rules used by :mod:`rowgraft.llm.license_scans`.

Each rule is a regular expression over normalized text (lowercase words separated by single spaces),
so ``Apache-2.0`` becomes ``apache 2 0``. Patterns match whole words only. Every match must contain
one of the rule's keywords as a word. Keywords act as a prefilter: the rarer they are, the fewer
texts the pattern is run on.

Labels follow lowercase SPDX identifiers, without a trailing ``.0``.
"""

from collections.abc import Iterator
from typing import NamedTuple

# License categories, ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)
PUBLIC_DOMAIN, PERMISSIVE, WEAK_COPYLEFT, COPYLEFT, RESTRICTED, PROPRIETARY = (
    LICENSE_CATEGORIES
)

# Confidence score for each type of evidence. It also sets the priority of overlapping matches.
DENIAL_CONFIDENCE = 1.0  # The text says that a license does not apply.
TAG_CONFIDENCE = 0.99  # An SPDX tag or the license's URL.
TEXT = 0.95  # An excerpt from the license text.
GRANT_SCORE = 0.9  # "Released under ..."
NAME_SCORE = 0.7  # The license is mentioned by name.
HINT_SCORE = 0.4  # A bare abbreviation, or a notice that names no license.


class LicenseRule(NamedTuple):
    """A license detection rule. Rules without a label only suppress overlapping matches."""

    label: str | None
    terms: str | None
    score: float
    keywords: tuple[str, ...]
    pattern: str


LICENSE = "licen[cs]e"
GRANT_VERB = (
    "(?:licen[cs]ed|released|distributed|available|published|provided|offered|covered)"
)
LICENSED_UNDER = f"{GRANT_VERB} (?:to you )?(?:under|by) (?:the terms (?:and conditions )?of )?(?:the |an? )?"
SPDX_PREFIX = "spdx license identifier "
OSI_URL_PREFIX = "opensource org licenses? "
# Typographic quotes stay attached to the adjacent word after normalization.
QUOTE = "[“”‘’]?"


def word_gap_pattern(max_words: int) -> str:
    """Return a regex that lazily matches up to ``max_words`` arbitrary words."""
    return f"(?:[^ ]+ ){{0,{max_words}}}?"


def version_pattern(version: str) -> str:
    """Return a regex for common version formats: ``2``, ``v2``, ``v. 2.0`` and ``version 2.0``."""
    return f"(?:version |ver |v ?)?{version.replace('.', ' ')}(?: 0)?"


def build_license_rules(
    label: str | None, category: str | None, *specs: tuple[float, str, str]
) -> list[LicenseRule]:
    """Build the rules for one license from (score, space-separated keywords, pattern) tuples."""
    return [
        LicenseRule(label, category, score, tuple(keywords.split()), pattern)
        for score, keywords, pattern in specs
    ]


# Literal patterns for the most common license notices.
BASELINE_RULES = (
    LicenseRule("mit", PERMISSIVE, GRANT_SCORE, ("mit",), "under the mit license"),
    LicenseRule(
        "apache-2", PERMISSIVE, NAME_SCORE, ("apache",), "apache license version 2"
    ),
    LicenseRule("cc-by-nc", RESTRICTED, NAME_SCORE, ("nc",), "cc by nc"),
)

_NEGATION_RULES = build_license_rules(
    None,
    None,
    (
        DENIAL_CONFIDENCE,
        "under",
        f"(?:not|never|isn t|aren t|no longer) (?:be )?{GRANT_VERB} under (?:the )?[^ ]+",
    ),
    (DENIAL_CONFIDENCE, "covered", "(?:not|no longer) covered by (?:the |an? )?[^ ]+"),
    (
        DENIAL_CONFIDENCE,
        "compatible incompatible",
        "(?:in)?compatible with (?:the )?[^ ]+",
    ),
    (
        DENIAL_CONFIDENCE,
        "compatible incompatible",
        "[al]?gpl(?:v[23])? (?:in)?compatible",
    ),
    (
        DENIAL_CONFIDENCE,
        "domain",
        "(?:not|never|no longer) (?:yet )?(?:in|part of) the public domain",
    ),
    (DENIAL_CONFIDENCE, "unlike", "unlike the [^ ]+"),
    (DENIAL_CONFIDENCE, "confused", "not to be confused with (?:the )?[^ ]+"),
    (DENIAL_CONFIDENCE, "plate plates", f"[^ ]+ {LICENSE} plates?"),
)

_PUBLIC_DOMAIN_RULES = [
    *build_license_rules(
        "cc0-1",
        PUBLIC_DOMAIN,
        (TAG_CONFIDENCE, "spdx", f"{SPDX_PREFIX}cc0 1 0"),
        (TAG_CONFIDENCE, "publicdomain", "creativecommons org publicdomain zero 1 0"),
        (
            TEXT,
            "waived",
            "(?:has|have) waived all copyright and related or neighbou?ring rights",
        ),
        (TEXT, "affirmer", "affirmer hereby overtly fully permanently irrevocably"),
        (GRANT_SCORE, "cc0", f"{LICENSED_UNDER}cc0(?: 1 0)?(?: universal)?"),
        (
            NAME_SCORE,
            "commons",
            "creative commons (?:zero|cc0)(?: v?1 0)?(?: universal)?",
        ),
        (
            NAME_SCORE,
            "cc0",
            "cc0 (?:1 0 )?(?:universal )?public domain dedication|cc0 1 0",
        ),
        (HINT_SCORE, "cc0", "cc0"),
    ),
    *build_license_rules(
        "unlicense",
        PUBLIC_DOMAIN,
        (TAG_CONFIDENCE, "unlicense", f"{SPDX_PREFIX}unlicense|unlicense org"),
        (
            TEXT,
            "unencumbered",
            "free and unencumbered software released into the public domain",
        ),
        (GRANT_SCORE, "unlicense", f"{LICENSED_UNDER}unlicense"),
        (NAME_SCORE, "unlicense", "the unlicense"),
    ),
    *build_license_rules(
        "public-domain",
        PUBLIC_DOMAIN,
        (TAG_CONFIDENCE, "publicdomain", "creativecommons org publicdomain mark 1 0"),
        (
            GRANT_SCORE,
            "domain",
            "(?:released|placed|dedicated|donated) (?:in|into|to) the public domain",
        ),
        (
            GRANT_SCORE,
            "domain",
            "this (?:work|file|code|text|book|software) is in the public domain",
        ),
        (GRANT_SCORE, "disclaims", "the author disclaims copyright to this"),
        (NAME_SCORE, "domain", "public domain (?:mark|dedication)"),
        (
            NAME_SCORE,
            "restrictions",
            "no known (?:copyright restrictions|restrictions on publication)",
        ),
        (
            NAME_SCORE,
            "government",
            "a work of the (?:united states|u s) (?:federal )?government",
        ),
        (HINT_SCORE, "reserved", "no rights reserved"),
    ),
    *build_license_rules(
        "pddl-1",
        PUBLIC_DOMAIN,
        (
            TAG_CONFIDENCE,
            "pddl",
            f"(?:{SPDX_PREFIX}|opendatacommons org licenses )pddl(?: 1 0)?",
        ),
        (NAME_SCORE, "dedication", f"public domain dedication (?:and )?{LICENSE}"),
    ),
    *build_license_rules(
        "wtfpl",
        PUBLIC_DOMAIN,
        (TAG_CONFIDENCE, "wtfpl", f"{SPDX_PREFIX}wtfpl|wtfpl net"),
        (TEXT, "want", f"do what the [^ ]+ you want to public {LICENSE}"),
        (NAME_SCORE, "wtfpl", "wtfpl"),
    ),
]

_BSD_GRANT = (
    "redistribution and use in source and binary forms with or without modification"
)
_BSD_ENDORSEMENT_CLAUSE = (
    "be used to endorse or promote products derived from this software"
)
_BSD_ADVERTISING_CLAUSE = (
    "all advertising materials mentioning features or use of this software"
)
_ISC_GRANT = (
    "permission to use copy modify and (?:or )?distribute this software for any purpose"
)
_MIT_GRANT = "permission is hereby granted free of charge to any person"

_PERMISSIVE_RULES = [
    *build_license_rules(
        "mit",
        PERMISSIVE,
        (TAG_CONFIDENCE, "spdx", f"{SPDX_PREFIX}mit"),
        (TAG_CONFIDENCE, "opensource", f"{OSI_URL_PREFIX}mit(?: license)?"),
        (TAG_CONFIDENCE, "choosealicense", "choosealicense com licenses mit"),
        (TEXT, "hereby", f"{_MIT_GRANT} obtaining a copy of this software"),
        (
            TEXT,
            "portions",
            "shall be included in all copies or substantial portions of the",
        ),
        (
            GRANT_SCORE,
            "mit",
            f"{GRANT_VERB} under (?:the terms of )?(?:the |an? )?mit(?: {LICENSE})?",
        ),
        (NAME_SCORE, "mit", f"mit (?:x11 |expat |style )?{LICENSE}d?|{LICENSE} mit"),
        (NAME_SCORE, "expat", f"expat {LICENSE}"),
    ),
    *build_license_rules(
        "mit-0",
        PERMISSIVE,
        (TAG_CONFIDENCE, "spdx", f"{SPDX_PREFIX}mit 0"),
        (
            GRANT_SCORE,
            "mit",
            f"{LICENSED_UNDER}mit (?:0|no attribution)(?: {LICENSE})?",
        ),
        (NAME_SCORE, "attribution", "mit no attribution"),
    ),
    *build_license_rules(
        "apache-2",
        PERMISSIVE,
        (TAG_CONFIDENCE, "apache", f"(?:{SPDX_PREFIX}|{OSI_URL_PREFIX})apache 2 0"),
        (TAG_CONFIDENCE, "apache", "apache org licenses license 2 0"),
        (
            TEXT,
            "asf",
            "licensed to the apache software foundation asf under one or more",
        ),
        (
            TEXT,
            "reproduction",
            "terms and conditions for use reproduction and distribution",
        ),
        (
            GRANT_SCORE,
            "apache",
            f"{LICENSED_UNDER}apache (?:software )?(?:{LICENSE} )?{version_pattern('2')}",
        ),
        (
            NAME_SCORE,
            "apache",
            f"apache (?:software |public )?{LICENSE} {version_pattern('2')}",
        ),
        (
            NAME_SCORE,
            "apache",
            f"apache {version_pattern('2')} {LICENSE}d?|{LICENSE} apache {version_pattern('2')}",
        ),
        (NAME_SCORE, "apache2 apachev2", f"apachev?2(?: 0)? {LICENSE}d?"),
        (HINT_SCORE, "asl", "asl 2 0"),
    ),
    *build_license_rules(
        "apache-1.1",
        PERMISSIVE,
        (
            TAG_CONFIDENCE,
            "apache",
            f"{SPDX_PREFIX}apache 1 1|apache org licenses license 1 1",
        ),
        (
            NAME_SCORE,
            "apache",
            f"apache (?:software )?{LICENSE} {version_pattern('1.1')}",
        ),
    ),
    *build_license_rules(
        "apache",
        PERMISSIVE,
        (NAME_SCORE, "apache", f"apache (?:software )?{LICENSE}d?"),
    ),
    *build_license_rules(
        "bsd-2-clause",
        PERMISSIVE,
        (TAG_CONFIDENCE, "bsd", f"(?:{SPDX_PREFIX}|{OSI_URL_PREFIX})bsd 2 clause"),
        (TEXT, "redistribution", _BSD_GRANT),
        (
            GRANT_SCORE,
            "bsd",
            f"{LICENSED_UNDER}(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {LICENSE})?",
        ),
        (
            NAME_SCORE,
            "bsd",
            f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {LICENSE})?",
        ),
        (NAME_SCORE, "simplified freebsd", f"(?:simplified bsd|freebsd) {LICENSE}"),
    ),
    *build_license_rules(
        "bsd-3-clause",
        PERMISSIVE,
        (TAG_CONFIDENCE, "bsd", f"(?:{SPDX_PREFIX}|{OSI_URL_PREFIX})bsd 3 clause"),
        (
            TEXT,
            "endorse",
            f"{_BSD_GRANT} {word_gap_pattern(110)}{_BSD_ENDORSEMENT_CLAUSE}",
        ),
        (
            GRANT_SCORE,
            "bsd",
            f"{LICENSED_UNDER}(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {LICENSE})?",
        ),
        (
            NAME_SCORE,
            "bsd",
            f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {LICENSE})?",
        ),
        (NAME_SCORE, "bsd", f"(?:new|modified|revised) bsd {LICENSE}"),
    ),
    *build_license_rules(
        "bsd-4-clause",
        PERMISSIVE,
        (TAG_CONFIDENCE, "spdx", f"{SPDX_PREFIX}bsd 4 clause"),
        (
            TEXT,
            "endorse",
            f"{_BSD_GRANT} {word_gap_pattern(90)}{_BSD_ADVERTISING_CLAUSE} {word_gap_pattern(70)}{_BSD_ENDORSEMENT_CLAUSE}",
        ),
        (TEXT, "advertising", _BSD_ADVERTISING_CLAUSE),
        (
            NAME_SCORE,
            "bsd",
            f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: {LICENSE})?",
        ),
        (NAME_SCORE, "bsd", f"(?:original|old) bsd {LICENSE}"),
    ),
    *build_license_rules(
        "bsd-3-clause-clear",
        PERMISSIVE,
        (TAG_CONFIDENCE, "spdx", f"{SPDX_PREFIX}bsd 3 clause clear"),
        (
            TEXT,
            "patent",
            "no express or implied licenses to any party s patent rights are granted",
        ),
        (NAME_SCORE, "bsd", f"clear bsd {LICENSE}"),
    ),
    *build_license_rules(
        "0bsd",
        PERMISSIVE,
        (TAG_CONFIDENCE, "0bsd", f"(?:{SPDX_PREFIX}|{OSI_URL_PREFIX})0bsd"),
        (
            TEXT,
            "hereby",
            f"{_ISC_GRANT} with or without fee is hereby granted the software is",
        ),
        (
            NAME_SCORE,
            "bsd 0bsd",
            f"(?:bsd (?:0|zero) clause|zero clause bsd|0bsd)(?: {LICENSE})?",
        ),
    ),
    *build_license_rules(
        "bsd",
        PERMISSIVE,
        (
            GRANT_SCORE,
            "bsd",
            f"(?:{LICENSED_UNDER}|governed by an? )bsd (?:style |like )?{LICENSE}",
        ),
        (NAME_SCORE, "bsd", f"bsd (?:style |like )?{LICENSE}d?"),
    ),
    *build_license_rules(
        "isc",
        PERMISSIVE,
        (TAG_CONFIDENCE, "isc", f"(?:{SPDX_PREFIX}|{OSI_URL_PREFIX})isc"),
        (TEXT, "hereby", f"{_ISC_GRANT} with or without fee is hereby granted"),
        (GRANT_SCORE, "isc", f"{LICENSED_UNDER}isc {LICENSE}"),
        (NAME_SCORE, "isc", f"isc {LICENSE}d?|{LICENSE} isc"),
    ),
    *build_license_rules(
        "zlib",
        PERMISSIVE,
        (TAG_CONFIDENCE, "zlib", f"(?:{SPDX_PREFIX}|{OSI_URL_PREFIX})zlib"),
        (
            TEXT,
            "misrepresented",
            "the origin of this software must not be misrepresented",
        ),
        (TEXT, "plainly", "altered source versions must be plainly marked as such"),
        (NAME_SCORE, "zlib", f"zlib (?:libpng )?{LICENSE}"),
    ),
    *build_license_rules(
        "libpng",
        PERMISSIVE,
        (TEXT, "png", f"the png reference library is supplied {QUOTE}as is{QUOTE}"),
        (NAME_SCORE, "libpng", f"libpng {LICENSE}"),
    ),
    *build_license_rules(
        "bsl-1",
        PERMISSIVE,
        (
            TAG_CONFIDENCE,
            "spdx boost",
            f"{SPDX_PREFIX}bsl 1 0|boost org license 1 0 txt",
        ),
        (
            TEXT,
            "hereby",
            f"{_MIT_GRANT} or organization obtaining a copy of the software",
        ),
        (GRANT_SCORE, "boost", f"{LICENSED_UNDER}boost (?:software )?{LICENSE}"),
        (NAME_SCORE, "boost", f"boost software {LICENSE}"),
    ),
    *build_license_rules(
        "psf-2",
        PERMISSIVE,
        (TAG_CONFIDENCE, "spdx", f"{SPDX_PREFIX}(?:psf|python) 2 0"),
        (TEXT, "psf", "psf hereby grants licensee a nonexclusive royalty free"),
        (NAME_SCORE, "python psf", f"(?:python software foundation|psf) {LICENSE}"),
    ),
    *build_license_rules(
        "postgresql",
        PERMISSIVE,
        (TAG_CONFIDENCE, "postgresql", f"(?:{SPDX_PREFIX}|{OSI_URL_PREFIX})postgresql"),
        (
            TEXT,
            "hereby",
            "without fee and without a written agreement is hereby granted",
        ),
        (NAME_SCORE, "postgresql", f"postgresql {LICENSE}"),
    ),
    *build_license_rules(
        "ncsa",
        PERMISSIVE,
        (TAG_CONFIDENCE, "ncsa", f"(?:{SPDX_PREFIX}|{OSI_URL_PREFIX})ncsa"),
        (
            TEXT,
            "hereby",
            f"{_MIT_GRANT} obtaining {word_gap_pattern(14)}to deal with the software",
        ),
        (
            NAME_SCORE,
            "ncsa illinois",
            f"(?:university of illinois|ncsa) open source {LICENSE}",
        ),
    ),
    *build_license_rules(
        "x11",
        PERMISSIVE,
        (TAG_CONFIDENCE, "spdx", f"{SPDX_PREFIX}x11"),
        (
            TEXT,
            "consortium",
            "the name of the x consortium shall not be used in advertising",
        ),
        (NAME_SCORE, "x11", f"x11 {LICENSE}"),
    ),
    *build_license_rules(
        "openssl",
        PERMISSIVE,
        (
            TEXT,
            "openssl",
            "software developed by the openssl project for use in the openssl",
        ),
        (NAME_SCORE, "openssl ssleay", f"(?:openssl|ssleay) {LICENSE}"),
    ),
    *build_license_rules(
        "php-3.01",
        PERMISSIVE,
        (TAG_CONFIDENCE, "php", f"{SPDX_PREFIX}php 3 01|php net license 3 01"),
        (GRANT_SCORE, "php", f"subject to version 3 01 of the php {LICENSE}"),
        (NAME_SCORE, "php", f"php {LICENSE} {version_pattern('3.01')}"),
    ),
    *build_license_rules(
        "ruby",
        PERMISSIVE,
        (GRANT_SCORE, "ruby", f"under the same (?:terms|{LICENSE}) as ruby"),
        (NAME_SCORE, "ruby", f"ruby (?:s )?{LICENSE}"),
    ),
    *build_license_rules(
        "artistic-2",
        PERMISSIVE,
        (TAG_CONFIDENCE, "artistic", f"(?:{SPDX_PREFIX}|{OSI_URL_PREFIX})artistic 2 0"),
        (NAME_SCORE, "artistic", f"artistic {LICENSE} {version_pattern('2')}"),
    ),
    *build_license_rules(
        "artistic-1",
        PERMISSIVE,
        (GRANT_SCORE, "perl", "under the same terms as (?:the )?perl"),
        (
            GRANT_SCORE,
            "artistic",
            f"{LICENSED_UNDER}artistic {LICENSE} {version_pattern('1')}",
        ),
    ),
    *build_license_rules(
        "afl-3",
        PERMISSIVE,
        (TAG_CONFIDENCE, "afl", f"(?:{SPDX_PREFIX}|{OSI_URL_PREFIX})afl 3 0"),
        (
            NAME_SCORE,
            "academic",
            f"academic free {LICENSE} (?:afl )?{version_pattern('3')}",
        ),
    ),
    *build_license_rules(
        "ecl-2",
        PERMISSIVE,
        (TAG_CONFIDENCE, "ecl", f"(?:{SPDX_PREFIX}|{OSI_URL_PREFIX})ecl 2 0"),
        (
            NAME_SCORE,
            "educational",
            f"educational community {LICENSE} {version_pattern('2')}",
        ),
    ),
    *build_license_rules(
        "upl-1",
        PERMISSIVE,
        (TAG_CONFIDENCE, "upl", f"{SPDX_PREFIX}upl 1 0|oss oracle com licenses upl"),
        (NAME_SCORE, "permissive", f"universal permissive {LICENSE}"),
    ),
    *build_license_rules(
        "ms-pl",
        PERMISSIVE,
        (TAG_CONFIDENCE, "pl", f"(?:{SPDX_PREFIX}|{OSI_URL_PREFIX})ms pl"),
        (NAME_SCORE, "microsoft", f"microsoft public {LICENSE}"),
    ),
    *build_license_rules(
        "zpl-2.1",
        PERMISSIVE,
        (TAG_CONFIDENCE, "zpl", f"{SPDX_PREFIX}zpl 2 1"),
        (
            NAME_SCORE,
            "zope",
            f"zope public {LICENSE} (?:zpl )?{version_pattern('2.1')}",
        ),
    ),
    *build_license_rules(
        "blueoak-1",
        PERMISSIVE,
        (
            TAG_CONFIDENCE,
            "blueoak blueoakcouncil",
            f"{SPDX_PREFIX}blueoak 1 0 0|blueoakcouncil org license 1 0 0",
        ),
        (NAME_SCORE, "oak", f"blue oak model {LICENSE}"),
    ),
    *build_license_rules(
        "mulanpsl-2",
        PERMISSIVE,
        (
            TAG_CONFIDENCE,
            "mulanpsl mulanpsl2",
            f"{SPDX_PREFIX}mulanpsl 2 0|coscl org cn mulanpsl2",
        ),
        (
            NAME_SCORE,
            "mulan",
            f"mulan (?:psl|permissive software {LICENSE}) {version_pattern('2')}",
        ),
    ),
    *build_license_rules(
        "unicode",
        PERMISSIVE,
        (
            TAG_CONFIDENCE,
            "unicode",
            f"{SPDX_PREFIX}unicode|unicode org (?:license txt|copyright html)",
        ),
        (NAME_SCORE, "unicode", f"unicode (?:inc )?{LICENSE}"),
    ),
    *build_license_rules(
        "w3c",
        PERMISSIVE,
        (
            TAG_CONFIDENCE,
            "w3",
            f"w3 org consortium legal {word_gap_pattern(1)}copyright software",
        ),
        (
            NAME_SCORE,
            "w3c",
            f"w3c (?:software|document) (?:and document )?(?:notice and )?{LICENSE}",
        ),
    ),
    *build_license_rules(
        "hpnd",
        PERMISSIVE,
        (
            TEXT,
            "hereby",
            "its documentation for any purpose and without fee is hereby granted",
        ),
        (NAME_SCORE, "disclaimer", "historical permission notice and disclaimer"),
    ),
    *build_license_rules(
        "fsfap",
        PERMISSIVE,
        (
            TEXT,
            "royalty",
            "are permitted in any medium without royalty provided the copyright",
        ),
    ),
    *build_license_rules(
        "beerware",
        PERMISSIVE,
        (TEXT, "beer", "you can buy (?:me|us) a beer in return"),
        (NAME_SCORE, "beer beerware", f"beer ?ware {LICENSE}"),
    ),
    *build_license_rules(
        "odc-by-1",
        PERMISSIVE,
        (
            TAG_CONFIDENCE,
            "odc opendatacommons",
            f"{SPDX_PREFIX}odc by 1 0|opendatacommons org licenses by",
        ),
        (NAME_SCORE, "commons", f"open data commons attribution {LICENSE}"),
        (HINT_SCORE, "odc", "odc by"),
    ),
    *build_license_rules(
        "cdla-permissive",
        PERMISSIVE,
        (
            TAG_CONFIDENCE,
            "cdla",
            f"{SPDX_PREFIX}cdla permissive|cdla (?:dev|io) permissive",
        ),
        (
            NAME_SCORE,
            "permissive",
            f"(?:cdla|community data {LICENSE} agreement) permissive",
        ),
    ),
    *build_license_rules(
        "ogl-uk",
        PERMISSIVE,
        (
            TAG_CONFIDENCE,
            "nationalarchives",
            "nationalarchives gov uk doc open government licence",
        ),
        (
            TEXT,
            "sector",
            f"contains public sector information {LICENSED_UNDER}open government licence",
        ),
        (NAME_SCORE, "government", f"open government {LICENSE}"),
    ),
    *build_license_rules(
        "ogl-canada",
        PERMISSIVE,
        (NAME_SCORE, "canada", f"open government {LICENSE} (?:[–—] )?canada"),
    ),
    *build_license_rules(
        "etalab",
        PERMISSIVE,
        (TAG_CONFIDENCE, "etalab", f"{SPDX_PREFIX}etalab 2 0"),
        (NAME_SCORE, "ouverte", "licence ouverte"),
    ),
    *build_license_rules(
        "dl-de-by-2",
        PERMISSIVE,
        (TAG_CONFIDENCE, "govdata spdx", f"(?:{SPDX_PREFIX}|govdata de )dl de by 2 0"),
        (NAME_SCORE, "datenlizenz", "datenlizenz deutschland (?:[–—] )?namensnennung"),
    ),
]

_WEAK_COPYLEFT_RULES = [
    *build_license_rules(
        "mpl-2",
        WEAK_COPYLEFT,
        (
            TAG_CONFIDENCE,
            "mpl",
            f"(?:{SPDX_PREFIX}|{OSI_URL_PREFIX}|mozilla org )mpl 2 0",
        ),
        (
            TEXT,
            "mozilla",
            "is subject to the terms of the mozilla public license v 2 0",
        ),
        (TEXT, "mpl", "if a copy of the mpl was not distributed with this file"),
        (
            GRANT_SCORE,
            "mozilla mpl",
            f"{LICENSED_UNDER}(?:mozilla public {LICENSE}|mpl) {version_pattern('2')}",
        ),
        (
            NAME_SCORE,
            "mozilla mpl",
            f"(?:mozilla public {LICENSE}|mpl) {version_pattern('2')}",
        ),
        (HINT_SCORE, "mpl2 mplv2", "mplv?2"),
    ),
    *build_license_rules(
        "mpl-1.1",
        WEAK_COPYLEFT,
        (
            TAG_CONFIDENCE,
            "mpl",
            f"(?:{SPDX_PREFIX}|{OSI_URL_PREFIX}|mozilla org )mpl 1 1",
        ),
        (
            NAME_SCORE,
            "mozilla mpl",
            f"(?:mozilla public {LICENSE}|mpl) {version_pattern('1.1')}",
        ),
    ),
    *build_license_rules(
        "mpl", WEAK_COPYLEFT, (NAME_SCORE, "mozilla", f"mozilla public {LICENSE}")
    ),
    *build_license_rules(
        "epl-2",
        WEAK_COPYLEFT,
        (
            TAG_CONFIDENCE,
            "epl",
            f"(?:{SPDX_PREFIX}|{OSI_URL_PREFIX}|eclipse org legal )epl (?:2 0|v20)",
        ),
        (
            GRANT_SCORE,
            "eclipse",
            f"{LICENSED_UNDER}eclipse public {LICENSE} {version_pattern('2')}",
        ),
        (
            NAME_SCORE,
            "eclipse epl",
            f"eclipse public {LICENSE} {version_pattern('2')}|epl v?2 0",
        ),
    ),
    *build_license_rules(
        "epl-1",
        WEAK_COPYLEFT,
        (
            TAG_CONFIDENCE,
            "epl",
            f"(?:{SPDX_PREFIX}|{OSI_URL_PREFIX}|eclipse org legal )epl (?:1 0|v10)",
        ),
        (
            GRANT_SCORE,
            "eclipse",
            f"{LICENSED_UNDER}eclipse public {LICENSE} {version_pattern('1')}",
        ),
        (
            NAME_SCORE,
            "eclipse epl",
            f"eclipse public {LICENSE} {version_pattern('1')}|epl v?1 0",
        ),
    ),
    *build_license_rules(
        "epl", WEAK_COPYLEFT, (NAME_SCORE, "eclipse", f"eclipse public {LICENSE}")
    ),
    *build_license_rules(
        "cddl",
        WEAK_COPYLEFT,
        (TAG_CONFIDENCE, "cddl", f"(?:{SPDX_PREFIX}|{OSI_URL_PREFIX})cddl 1 [01]"),
        (TEXT, "cddl", "cddl header (?:start|end)"),
        (NAME_SCORE, "distribution", f"common development and distribution {LICENSE}"),
        (NAME_SCORE, "cddl", f"cddl (?:{LICENSE}|v?1 [01])"),
    ),
    *build_license_rules(
        "cpl-1",
        WEAK_COPYLEFT,
        (TAG_CONFIDENCE, "cpl", f"(?:{SPDX_PREFIX}|{OSI_URL_PREFIX})cpl 1 0"),
        (NAME_SCORE, "common", f"common public {LICENSE}"),
    ),
    *build_license_rules(
        "ipl-1", WEAK_COPYLEFT, (NAME_SCORE, "ibm", f"ibm public {LICENSE}")
    ),
    *build_license_rules(
        "npl", WEAK_COPYLEFT, (NAME_SCORE, "netscape", f"netscape public {LICENSE}")
    ),
    *build_license_rules(
        "apsl", WEAK_COPYLEFT, (NAME_SCORE, "apple", f"apple public source {LICENSE}")
    ),
    *build_license_rules(
        "erlpl-1.1", WEAK_COPYLEFT, (NAME_SCORE, "erlang", f"erlang public {LICENSE}")
    ),
    *build_license_rules(
        "ms-rl",
        WEAK_COPYLEFT,
        (TAG_CONFIDENCE, "rl", f"(?:{SPDX_PREFIX}|{OSI_URL_PREFIX})ms rl"),
        (NAME_SCORE, "reciprocal", f"microsoft reciprocal {LICENSE}"),
    ),
    *build_license_rules(
        "ofl-1.1",
        WEAK_COPYLEFT,
        (
            TAG_CONFIDENCE,
            "ofl openfontlicense",
            f"{SPDX_PREFIX}ofl 1 1|scripts sil org ofl|openfontlicense org",
        ),
        (
            TEXT,
            "font",
            "neither the font software nor any of its individual components",
        ),
        (NAME_SCORE, "font", f"(?:sil )?open font {LICENSE}"),
    ),
    *build_license_rules(
        "lppl",
        WEAK_COPYLEFT,
        (TAG_CONFIDENCE, "lppl", f"{SPDX_PREFIX}lppl|latex project org lppl"),
        (TEXT, "lppl", "this work has the lppl maintenance status"),
        (NAME_SCORE, "latex", f"latex project public {LICENSE}"),
    ),
]

_COPYLEFT_RULES = [
    *build_license_rules(
        "gpl-3",
        COPYLEFT,
        (
            TEXT,
            "copyleft",
            "gnu general public license is a free copyleft license for software",
        ),
    ),
    *build_license_rules(
        "gpl-2",
        COPYLEFT,
        (
            TEXT,
            "contrast",
            "by contrast the gnu general public license is intended to guarantee"
            " your freedom to share and change free software",
        ),
    ),
    *build_license_rules(
        "agpl-3",
        COPYLEFT,
        (
            TEXT,
            "cooperation",
            "cooperation with the community in the case of network server",
        ),
    ),
    *build_license_rules(
        "eupl",
        COPYLEFT,
        (
            TAG_CONFIDENCE,
            "eupl",
            f"{SPDX_PREFIX}eupl 1 [012]|joinup ec europa eu {word_gap_pattern(3)}eupl",
        ),
        (GRANT_SCORE, "eupl", f"{LICENSED_UNDER}eupl"),
        (NAME_SCORE, "union", f"european union public {LICENSE}"),
        (HINT_SCORE, "eupl", "eupl"),
    ),
    *build_license_rules(
        "osl-3",
        COPYLEFT,
        (TAG_CONFIDENCE, "osl", f"(?:{SPDX_PREFIX}|{OSI_URL_PREFIX})osl 3 0"),
        (
            NAME_SCORE,
            "software",
            f"open software {LICENSE} (?:osl )?{version_pattern('3')}",
        ),
    ),
    *build_license_rules(
        "cecill",
        COPYLEFT,
        (TAG_CONFIDENCE, "cecill", f"{SPDX_PREFIX}cecill|cecill info"),
        (
            GRANT_SCORE,
            "cecill",
            f"(?:governed by the|régi par la licence) cecill(?: {LICENSE})?",
        ),
        (NAME_SCORE, "cecill", f"cecill (?:free software )?{LICENSE}"),
    ),
    *build_license_rules(
        "odbl-1",
        COPYLEFT,
        (
            TAG_CONFIDENCE,
            "odbl",
            f"(?:{SPDX_PREFIX}|opendatacommons org licenses )odbl",
        ),
        (NAME_SCORE, "database", f"open database {LICENSE}"),
        (HINT_SCORE, "odbl", "odbl"),
    ),
    *build_license_rules(
        "cdla-sharing",
        COPYLEFT,
        (NAME_SCORE, "sharing", f"(?:cdla|community data {LICENSE} agreement) sharing"),
    ),
    *build_license_rules(
        "sleepycat",
        COPYLEFT,
        (NAME_SCORE, "sleepycat", f"sleepycat (?:public )?{LICENSE}"),
    ),
    *build_license_rules(
        "rpl", COPYLEFT, (NAME_SCORE, "reciprocal", f"reciprocal public {LICENSE}")
    ),
    *build_license_rules(
        "cpal-1",
        COPYLEFT,
        (NAME_SCORE, "attribution", f"common public attribution {LICENSE}"),
    ),
    *build_license_rules(
        "lal", COPYLEFT, (NAME_SCORE, "art", f"free art {LICENSE}|licence art libre")
    ),
]

_RESTRICTED_RULES = [
    *build_license_rules(
        "busl-1.1",
        RESTRICTED,
        (TAG_CONFIDENCE, "busl bsl11", f"{SPDX_PREFIX}busl 1 1|mariadb com bsl11"),
        (TEXT, "anniversary", "effective on the change date or the fourth anniversary"),
        (NAME_SCORE, "business", f"business source {LICENSE}"),
    ),
    *build_license_rules(
        "sspl-1",
        RESTRICTED,
        (TAG_CONFIDENCE, "sspl", f"{SPDX_PREFIX}sspl 1 0"),
        (NAME_SCORE, "server", f"server side public {LICENSE}"),
        (HINT_SCORE, "sspl ssplv1", "sspl(?:v1)?"),
    ),
    *build_license_rules(
        "elastic-2",
        RESTRICTED,
        (TAG_CONFIDENCE, "elastic", f"{SPDX_PREFIX}elastic 2 0"),
        (
            TEXT,
            "hosted",
            "provide the software to third parties as a hosted or managed service",
        ),
        (NAME_SCORE, "elastic", f"elastic {LICENSE} {version_pattern('2')}"),
    ),
    *build_license_rules(
        "polyform",
        RESTRICTED,
        (TAG_CONFIDENCE, "polyformproject", "polyformproject org licenses"),
        (
            NAME_SCORE,
            "polyform",
            "polyform (?:noncommercial|small business|shield|strict|perimeter)",
        ),
    ),
    *build_license_rules(
        "commons-clause",
        RESTRICTED,
        (
            TEXT,
            "sell",
            "the license does not grant to you the right to sell the software",
        ),
        (NAME_SCORE, "condition", f"{QUOTE}commons clause{QUOTE} {LICENSE} condition"),
    ),
    *build_license_rules(
        "fsl", RESTRICTED, (NAME_SCORE, "functional", f"functional source {LICENSE}")
    ),
    *build_license_rules(
        "prosperity",
        RESTRICTED,
        (NAME_SCORE, "prosperity", f"prosperity public {LICENSE}"),
    ),
    *build_license_rules(
        "hippocratic", RESTRICTED, (NAME_SCORE, "hippocratic", f"hippocratic {LICENSE}")
    ),
    *build_license_rules(
        "json",
        RESTRICTED,
        (TEXT, "evil", "the software shall be used for good not evil"),
    ),
    *build_license_rules(
        "openrail",
        RESTRICTED,
        (
            NAME_SCORE,
            "creativeml bigscience bigcode",
            "(?:creativeml|bigscience|bigcode) open ?rail",
        ),
        (NAME_SCORE, "responsible", f"responsible ai {LICENSE}"),
        (HINT_SCORE, "openrail", "openrail"),
    ),
    *build_license_rules(
        "non-commercial",
        RESTRICTED,
        (
            NAME_SCORE,
            "commercial noncommercial",
            "for non ?commercial (?:use|purposes) only",
        ),
        (
            NAME_SCORE,
            "commercial",
            "(?:may|must|shall) not be used for (?:any )?commercial purposes?",
        ),
        (
            NAME_SCORE,
            "commercial",
            "commercial use is (?:strictly )?(?:prohibited|forbidden)",
        ),
        (
            HINT_SCORE,
            "personal research educational",
            "for (?:personal|research|educational) use only",
        ),
    ),
]

_PROPRIETARY_RULES = [
    *build_license_rules(
        "all-rights-reserved",
        PROPRIETARY,
        (
            NAME_SCORE,
            "reproduced",
            f"no part of this {word_gap_pattern(2)}may be reproduced",
        ),
        (
            NAME_SCORE,
            "rewritten",
            "may not be published broadcast rewritten or redistributed",
        ),
        (
            NAME_SCORE,
            "prohibited",
            f"unauthori[sz]ed (?:copying|reproduction) {word_gap_pattern(8)}prohibited",
        ),
        (HINT_SCORE, "reserved", "all rights (?:are )?reserved"),
        (HINT_SCORE, "vorbehalten", "alle rechte vorbehalten"),
        (HINT_SCORE, "voorbehouden", "alle rechten voorbehouden"),
        (HINT_SCORE, "droits", "tous droits r[eéÉ]serv[eéÉ]s"),
        (
            HINT_SCORE,
            "reservados",
            "todos los derechos reservados|todos os direitos reservados",
        ),
        (HINT_SCORE, "riservati", "tutti i diritti (?:sono )?riservati"),
        (HINT_SCORE, "prawa", "wszelkie prawa zastrze[zżŻ]one"),
    ),
    *build_license_rules(
        "proprietary",
        PROPRIETARY,
        (
            TAG_CONFIDENCE,
            "licenseref",
            f"{SPDX_PREFIX}licenseref {word_gap_pattern(2)}(?:proprietary|commercial)",
        ),
        (
            GRANT_SCORE,
            "proprietary commercial",
            f"{LICENSED_UNDER}(?:proprietary|commercial) {LICENSE}",
        ),
        (
            NAME_SCORE,
            "proprietary",
            "proprietary and confidential|confidential and proprietary",
        ),
        (
            NAME_SCORE,
            "proprietary",
            "unpublished proprietary (?:source code|information|work)",
        ),
        (NAME_SCORE, "secrets", "contains (?:valuable )?trade secrets"),
        (NAME_SCORE, "sold", f"is {LICENSE}d not sold"),
        (HINT_SCORE, "agreement", f"end user {LICENSE} agreement"),
    ),
    *build_license_rules(
        "no-training",
        PROPRIETARY,
        (
            NAME_SCORE,
            "train training",
            f"not be used (?:to train|for training) {word_gap_pattern(3)}(?:ai|models)",
        ),
        (
            NAME_SCORE,
            "mining",
            f"rights (?:are )?reserved including {word_gap_pattern(3)}text and data mining",
        ),
    ),
]

# GNU licenses by abbreviation: (category, full name, gnu.org URL slug, versions).
_GNU_LICENSES = {
    "gpl": (COPYLEFT, "general public", "gpl", ("1", "2", "3")),
    "lgpl": (
        WEAK_COPYLEFT,
        "(?:lesser|library) general public",
        "lgpl",
        ("2", "2.1", "3"),
    ),
    "agpl": (COPYLEFT, "affero general public", "agpl", ("1", "3")),
    "gfdl": (COPYLEFT, "free documentation", "fdl", ("1.1", "1.2", "1.3")),
}

# Creative Commons: full-name patterns for each condition, license categories, and versions.
_CC_CONDITIONS = {
    "by": "attribution",
    "nc": "non ?commercial",
    "nd": "no ?deriv(?:s|atives|ative works)",
    "sa": "share ?alike",
}
_CC_LICENSES = {
    "by": PERMISSIVE,
    "by sa": COPYLEFT,
    "by nd": RESTRICTED,
    "by nc": RESTRICTED,
    "by nc sa": RESTRICTED,
    "by nc nd": RESTRICTED,
}
_CC_VERSIONS = ("1", "2", "2.5", "3", "4")


def _build_gnu_rules() -> Iterator[LicenseRule]:
    """Yield GNU license rules of increasing specificity: unversioned, versioned and "or later"."""
    or_later = "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
    published_by_fsf = "as published by the free software foundation (?:either )?"
    for abbrev, (category, full_name, url_slug, versions) in _GNU_LICENSES.items():
        name = f"(?:gnu )?{full_name} {LICENSE}"
        keyword = full_name.split()[-1]
        yield from build_license_rules(
            abbrev,
            category,
            (
                GRANT_SCORE,
                f"{keyword} {abbrev}",
                f"{LICENSED_UNDER}(?:{name}|(?:gnu )?{abbrev})",
            ),
            (
                NAME_SCORE,
                f"{keyword} {abbrev}",
                f"{name}|gnu {abbrev}|{abbrev} {LICENSE}d?",
            ),
            (HINT_SCORE, abbrev, abbrev),
        )
        for version in versions:
            digits = version.replace(".", " ")
            keywords = f"{keyword} {abbrev} {abbrev}{version[0]} {abbrev}v{version[0]}"
            long_form = f"{name} (?:{abbrev} )?(?:{published_by_fsf})?{version_pattern(version)}"
            short_form = f"(?:gnu )?{abbrev}(?:v| v ?| version | )?{digits}(?: 0)?"
            versioned_name = f"(?:{long_form}(?: of the {LICENSE})?|{version_pattern(version)} of the {name}|{short_form})"
            url_pattern = (
                f"gnu org licenses (?:old licenses )?{url_slug} {digits}(?: 0)?"
            )
            yield from build_license_rules(
                f"{abbrev}-{version}",
                category,
                (
                    TAG_CONFIDENCE,
                    "spdx gnu",
                    f"{SPDX_PREFIX}{abbrev} {digits}(?: 0)?(?: only)?|{url_pattern}",
                ),
                (GRANT_SCORE, keywords, f"{LICENSED_UNDER}{versioned_name}"),
                (NAME_SCORE, keywords, versioned_name),
            )
            yield from build_license_rules(
                f"{abbrev}-{version}-or-later",
                category,
                (
                    TAG_CONFIDENCE,
                    "spdx",
                    f"{SPDX_PREFIX}{abbrev} {digits}(?: 0)? or later",
                ),
                (
                    GRANT_SCORE,
                    keywords,
                    f"(?:{LICENSED_UNDER})?{versioned_name} {or_later}",
                ),
            )


def _build_cc_rules() -> Iterator[LicenseRule]:
    yield from build_license_rules(
        "cc", RESTRICTED, (HINT_SCORE, "commons", f"creative commons {LICENSE}d?")
    )
    for abbrev, category in _CC_LICENSES.items():
        label = "-".join(["cc", *abbrev.split()])
        full_name = " ".join(_CC_CONDITIONS[condition] for condition in abbrev.split())
        name = (
            f"(?:cc {abbrev}|creative commons (?:{LICENSE} )?(?:{full_name}|{abbrev}))"
        )
        yield from build_license_rules(
            label,
            category,
            (GRANT_SCORE, "cc commons", f"{LICENSED_UNDER}{name}"),
            (NAME_SCORE, "cc commons", name),
        )
        for version in _CC_VERSIONS:
            tag_pattern = f"(?:{SPDX_PREFIX}cc|creativecommons org licenses) {abbrev} {version_pattern(version)}"
            yield from build_license_rules(
                f"{label}-{version}",
                category,
                (TAG_CONFIDENCE, "spdx creativecommons", tag_pattern),
                (
                    GRANT_SCORE,
                    "cc commons",
                    f"{LICENSED_UNDER}{name} {version_pattern(version)}",
                ),
                (NAME_SCORE, "cc commons", f"{name} {version_pattern(version)}"),
            )


_UNSORTED_RULES = [
    *BASELINE_RULES,
    *_NEGATION_RULES,
    *_PUBLIC_DOMAIN_RULES,
    *_PERMISSIVE_RULES,
    *_WEAK_COPYLEFT_RULES,
    *_COPYLEFT_RULES,
    *_build_gnu_rules(),
    *_build_cc_rules(),
    *_RESTRICTED_RULES,
    *_PROPRIETARY_RULES,
]
RULES = tuple(sorted(_UNSORTED_RULES, key=lambda rule: -rule.score))
