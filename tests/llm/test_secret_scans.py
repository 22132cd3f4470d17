"""Tests for secret scanning and redaction. All credentials here are fake test data."""

import random
import re
import time

import pytest

from rowgraft.llm.queries import secret_report
from rowgraft.llm.secret_scans import (
    SECRET_PATTERNS,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from tests.comparing import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_key,
    sha256_hex,
    load_sample_rows,
)

FAKE_SECRET = "madeUp#42xyz"


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in [*rules, ("hex", "[0-9a-f]+", 0, 32)]
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def lex_tokens(text: str) -> list[tuple[str, str]]:
    findings = (
        finding for finding in find_secrets(text) if finding.kind not in SECRET_PATTERNS
    )
    return [(finding.kind, text[finding.start : finding.end]) for finding in findings]


def test_pattern_findings_match_reference_regexes():
    rng = random.Random(1)
    parts = "token|Api_Key|to\u212aen|PASSWD|=|:| |\"|'|\n|🙂|AKIA|XY12ZW34|0123456789abcdef|(|+"
    for _ in range(3000):
        text = "".join(rng.choices(parts.split("|"), k=12))
        findings = find_secrets(text)
        assert [
            finding[:3] for finding in findings if finding.kind in SECRET_PATTERNS
        ] == reference_spans(text)
        assert all(
            0 <= finding.start <= finding.value_start < finding.end <= len(text)
            for finding in findings
        )


@pytest.mark.parametrize(
    "statement",
    [
        'db_pwd = "{}"',
        "const clientSecret: string = '{}';",
        "signingKey := `{}`",
        'private static final String ACCESS_KEY = "{}";',
        'char passphrase[] = "{}";',
        '#define AUTH_TOKEN "{}"',
        "export DB_PASS={}",
        "smtp:\n  user: me\n  credentials: {}\n",
        '{{"private-key": "{}", "port": "8080/tcp"}}',
        "$settings['pwd'] => '{}',",
        "<password>{}</password>",
        '<add key="ApiKey" value="{}"/>',
        'connect(host="db-17.internal", passwd=b"{}")',
        'properties.put("mail.password", "{}")',
        "pwd = '''{}'''",
        'db_pwd = os.getenv("DB_PASS2", "{}")',
        'pwd = config.get(\n    "db.password",\n    default="{}",\n)',
        'pwd = os.environ["PWD_OF_DB"] or wrap(str("{}")).strip()',
        "db:\n  pwd: |\n    {}\n  user: me",
        'pwd =\n    "{}";',
        "db:\n  pwd:\n    {}\n  user: me",
        'note: `link = "host=db;pwd={}"`',
        "see postgres://admin:{}@example.org/db for more",
    ],
)
def test_detects_literal_assigned_to_sensitive_name(statement):
    assert lex_tokens(f"It's here 🙂\n{statement.format(FAKE_SECRET)}\nand so on") == [
        ("literal", FAKE_SECRET)
    ]


@pytest.mark.parametrize(
    ("text", "literals"),
    [
        (
            f'a = "{FAKE_SECRET}"\nb = a\nc = "other#42value"\npassword = b',
            [FAKE_SECRET],
        ),
        ('x = "ab1"; y = "Cd#"; z = x + y; api_key = z+x', ["ab1", "Cd#"]),
        (f'BASE={FAKE_SECRET}\nPWD_FOR_DB="${{BASE}}"', [FAKE_SECRET]),
        (
            f'v = "older#42value"\nv = "{FAKE_SECRET}"\nsecret = f"{{v}}"\nv = "later#42value"',
            [FAKE_SECRET],
        ),
        (f"secret: ${{shared}}\nshared: {FAKE_SECRET}", [FAKE_SECRET]),
    ],
)
def test_propagates_constants_through_variables(text, literals):
    assert lex_tokens(text) == [("constant", literal) for literal in literals]


@pytest.mark.parametrize(
    "text",
    [
        f'title = "{FAKE_SECRET}"',
        f'if password == "{FAKE_SECRET}":',
        f'public_key = "{FAKE_SECRET}"; password_file = "/etc/app/pw.txt"',
        'password = os.environ["DB_PASSWORD"]; secret = settings.SECRET_VALUE',
        'password: "${VAULT_VALUE}"\ntoken: "<your token>"\npwd = "********"; secret = "changeme"',
        'password = "Please enter it again"',
        "The secret: patience. Then the key: nothing.",
        "password = a\na = password",
        'pwd = getpass("Your password: "); token = open("/etc/app/token.txt").read()',
        "credentials:\n  production_2024:\n    user: me\npassword =\nsection#2abc",
    ],
)
def test_ignores_non_secret_assignments(text):
    assert lex_tokens(text) == []


def test_long_assignment_chains_and_whitespace_scan_in_linear_time():
    chain = "".join(f"v{i + 1} = v{i} + v{i}\n" for i in range(5000))
    assert lex_tokens(f'v0 = "{FAKE_SECRET}"\n{chain}secret = v5000') == [
        ("constant", FAKE_SECRET)
    ]
    assert lex_tokens(" " * 200_000 + "=" + "1" * 200_000 + "=") == []


def test_adversarial_inputs_scan_in_linear_time():
    start_time = time.process_time()
    for unit in (
        "a=",
        'a="',
        "a:`",
        "<a>",
        "://a:",
        "a",
        '("a',
        'a="{',
        "a=b + ",
        "a: |\n ",
    ):
        assert lex_tokens(unit * 20_000) == []
    assert time.process_time() - start_time < 30


@pytest.mark.parametrize("unit", ["a:", "ab:cd:ef:", "k:v|", "pwd:", "pwd=f(x, "])
def test_fully_scans_megabyte_of_adversarial_input_within_time_limit(unit):
    start_time = time.process_time()
    findings = lex_tokens(
        f'{unit * (1_000_000 // len(unit))}\n\nsecret = "{FAKE_SECRET}"'
    )
    assert time.process_time() - start_time < 30
    assert findings[-1] == ("literal", FAKE_SECRET) and (
        len(findings) == 1 or "pwd" in unit
    )


@pytest.mark.parametrize(
    "phrase", ["made up horse staple 9!", "made up horse battery staple"]
)
def test_detects_passphrase_with_lower_score(phrase):
    (finding,) = find_secrets(f'passphrase = "{phrase}"')
    assert finding.end - finding.start == len(phrase) and 0.5 <= finding.score < 1


def test_constant_propagation_matches_execution_of_random_programs():
    rng = random.Random(2)
    for _ in range(300):
        lines, namespace, expected = [], {}, set()
        for i in range(12):
            name = rng.choice(["x", "y", "z", "title", "db_pwd"])
            terms = rng.choices(
                [*namespace, f"'{FAKE_SECRET}{i}<'"], k=rng.randint(1, 2)
            )
            expression = rng.choice(["{}", "str({})", "(\n  {})"]).format(
                " + ".join({*terms})
            )
            lines.append(f"{name} = {expression}")
            exec(lines[-1], {}, namespace)
            if name == "db_pwd":
                expected.update(re.findall("[^<]*<", namespace[name]))
        assert sorted(literal for _, literal in lex_tokens("\n".join(lines))) == sorted(
            expected
        )


def test_redaction_masks_values_and_keeps_every_row(documents):
    secret = f'🙂 token = "{"ab12" * 10}" and pwd="{FAKE_SECRET}"'
    masked = '🙂 token = "[SECRET]" and pwd="[SECRET]"'
    padding = "word " * 200_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, secret),
        (None, secret),
        (50, padding + secret),
    ]
    assert to_multiset(
        redact_secrets(documents(rows)).select("doc_id", "text", "redacted", "id")
    ) == to_multiset(
        [
            (
                key,
                text,
                text.replace(secret, masked) if secret in (text or "") else None,
                "extra",
            )
            for key, text in rows
        ]
    )
    assert find_secrets(masked) == []
    assert scan_secrets(documents(rows)).filter("size(secrets) = 4").count() == 3
    assert scan_secrets(documents([])).collect() == []


def test_scan_tolerates_invalid_utf8(spark):
    malformed_df = spark.sql("SELECT concat(string(X'FF'), ' token=made-up-1') AS text")
    assert (
        redact_secrets(malformed_df).select("redacted").first()[0]
        == "\ufffd token=[SECRET]"
    )


def test_secret_report_matches_reference_spans(spark, small_extract):
    report = index_by_key(secret_report(spark, small_extract))
    for row in load_sample_rows(small_extract, "documents"):
        spans, actual = reference_spans(row["text"]), report[row["doc_id"]]
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert actual["base_sha256"] == sha256_hex(",".join(formatted_spans))
        assert set(formatted_spans) <= set(actual["spans"].split(",")) and bool(
            actual["spans"]
        ) == bool(spans)
        assert all(
            actual[f"n_{kind}"] == [span[0] for span in spans].count(kind)
            for kind in SECRET_PATTERNS
        )
