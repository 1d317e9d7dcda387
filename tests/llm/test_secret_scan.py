"""Tests for secret detection in prose, code and configuration. All credentials are fake."""

from __future__ import annotations

import re
from random import Random

import pytest

from tallymill.llm.assignments import find_sensitive_literals
from tallymill.llm.secret_scan import SECRET_PATTERNS, redacted_text, scan_secrets
from tests.llm.support import documents
from tests.support.compare import collect_sorted_rows

SECRET_VALUE = "Zq7!vb-93kd"


def literals(text: str) -> list[tuple[str, str, str]]:
    findings = sorted(
        find_sensitive_literals(text, 0.5), key=lambda finding: finding[1]
    )
    return [(kind, text[start:end], target) for kind, start, end, target, _ in findings]


ASSIGNMENT_TEMPLATES = [
    "db_password = '%s'",
    'let apiKey: &str = "%s";',
    'self.clientSecret := r"""%s"""',
    'config["auth_token"] = ("%s")',
    "export SMTP_PASS=%s",
    '{"private-key":"%s", "user": "Zq7vb93kd"}',
    "db:\n  pwd: %s # note",
    "'passphrase' => `%s`,",
    "<Password>%s</Password>",
    '<add key="DbPassword" value="%s"/>',
    "- name: API_TOKEN\n  value: %s",
    '#define SIGNING_KEY "%s"',
    "ENV SECRET_KEY_2 %s",
    "don't run mysql --password=%s today",
    'url = "Server=db;Pwd=%s;Pooling=true"',
]


@pytest.mark.parametrize("syntax", ASSIGNMENT_TEMPLATES)
def test_detects_literal_in_each_assignment_syntax(syntax):
    assert [finding[:2] for finding in literals(syntax % SECRET_VALUE)] == [
        ("literal", SECRET_VALUE)
    ]


@pytest.mark.parametrize(
    "text",
    [
        f"password_file = '{SECRET_VALUE}'",
        f"compass = '{SECRET_VALUE}'",
        f"if password == other: greeting = '{SECRET_VALUE}'",
        "password = os.getenv('DB_PASSWORD_1')",
        "password = request.form_value",
        "password: ${DB_PASSWORD_1}",
        "token = '<your token 123>'",
        "The secret: happiness.",
        f"a = '{SECRET_VALUE}'\na = read()\npassword = a",
    ],
)
def test_ignores_benign_assignments(text):
    assert literals(text) == []


@pytest.mark.parametrize(
    "use",
    [
        "b = a\npwd = b + 'x9Lm'",
        'pwd="${a}x9Lm"',
        "pwd = f'{a}x9Lm'",
        "pwd = a\npwd += 'x9Lm'",
    ],
)
def test_propagates_constants_to_sensitive_variables(use):
    assert literals(f"a = 'Q3z'\nunused = '{SECRET_VALUE}'\n{use}") == [
        ("propagated", "Q3z", "pwd"),
        ("literal", "x9Lm", "pwd"),
    ]


def test_scans_adversarial_input_in_linear_time():
    doubling_chain = f"a = '{SECRET_VALUE}'\n" + "a = a + a\n" * 20_000 + "secret = a"
    assert literals(doubling_chain) == [("propagated", SECRET_VALUE, "secret")]
    for fragment in ("a=", "a", "a:", "key ", "a='", "<a>", "a=( "):
        assert literals(fragment * 30_000) == []


def test_pattern_findings_match_reference_regexes(spark):
    rules = [
        (
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
            12,
        ),
        (r"(AKIA[A-Z0-9]+)", 18),
        (r"([0-9a-f]+)", 16),
    ]
    fragments = [
        "toKen",
        "ſecret",
        "Api_Key",
        "passwd=",
        "AKIA",
        "0123abcd",
        "90817263",
    ]
    fragments += "=:'\" é😀\n"
    random = Random(0)
    texts = ["".join(random.choices(fragments, k=40)) for _ in range(500)]
    texts += [template % SECRET_VALUE for template in ASSIGNMENT_TEMPLATES]
    for row in scan_secrets(documents(spark, texts)).collect():
        expected = [
            (match.start(1), rule_index, match.end(1))
            for rule_index, (pattern, min_length) in enumerate(rules)
            for match in re.finditer(pattern, texts[row.doc_id])
            if len(match[1]) >= min_length
        ]
        pattern_findings = [
            finding for finding in row.findings if finding.kind in SECRET_PATTERNS
        ]
        assert [
            (f.start, list(SECRET_PATTERNS).index(f.kind), f.end)
            for f in pattern_findings
        ] == sorted(expected)
        assert len(row.findings) - len(pattern_findings) == len(
            literals(texts[row.doc_id])
        )


def test_overlapping_findings_are_redacted_once(spark):
    filler = "é " * 600_000
    overlap_text = "token=0123456789abcdef0; pwd = 'Zq7!vb'"
    texts = [
        None,
        "",
        "clean",
        overlap_text,
        overlap_text,
        filler + "AKIA" + "Z" * 16,
        "f" * 16,
    ]
    redacted_df = documents(spark, texts).select(
        "doc_id", redacted_text("#").alias("text")
    )
    assert [text for _, text in collect_sorted_rows(redacted_df)] == [
        *[None] * 3,
        *["token=#; pwd = '#'"] * 2,
        filler + "#",
        "#",
    ]
