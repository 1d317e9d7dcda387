"""Detect and redact secrets: regex matches and literals assigned to sensitive identifiers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tallymill.llm.assignments import find_sensitive_literals
from tallymill.llm.tasks import apply_text_udf

# Finding kinds that need no lexer: kind -> (regex that captures the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
FINDING_KINDS = [*SECRET_PATTERNS, "literal", "propagated"]

# Prefilter: a sensitive assignment requires both patterns, so texts missing either skip the lexer.
SENSITIVE_KEYWORD_PATTERN = r"(?i)pass|pw|secret|token|key|credential|auth|bearer|salt"
ASSIGNMENT_OPERATOR_PATTERN = r"[=:>]|#define|ENV|setenv"

FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, target: string, score: double>>"
)
_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": "string",
        "start": "int64",
        "end": "int64",
        "target": "string",
        "score": "double",
    }
)

Finding = tuple[str, int, int, str | None, float]


def scan_secrets(
    docs: DataFrame, threshold: float = 0.5, whole_matches: bool = False
) -> DataFrame:
    """Return each row's `doc_id` and `findings`, sorted by start and then `FINDING_KINDS` order.

    Each finding has a `kind`, plus `start` and exclusive `end` offsets in code points. Literal
    findings also have the `target` identifier they are assigned to and a `score` of at least
    `threshold`. Findings of different kinds may overlap. Null or empty texts have no findings. An
    `assign` finding spans only the value unless `whole_matches` is set, in which case it runs from
    the sensitive keyword to the end of the value.
    """

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            _scan_texts(texts, threshold, whole_matches), pa.list_(_FINDING_ARROW_TYPE)
        )

    return docs.select(
        "doc_id", apply_text_udf(scan, FINDINGS_SCHEMA).alias("findings")
    )


def redacted_text(marker: str = "[SECRET]", threshold: float = 0.5) -> Column:
    """Return `text` with each run of overlapping findings replaced by `marker`, or null if none."""
    return apply_text_udf(
        partial(_redact, marker=marker, threshold=threshold), "string"
    )


def _scan_texts(
    texts: pa.Array, threshold: float, whole_matches: bool = False
) -> list[list[Finding]]:
    """Return the sorted findings for each text.

    Arrow's linear-time regex engine prefilters the texts, so the slower Python code that extracts
    spans only runs on candidates.
    """

    def iter_candidates(*patterns: str) -> Iterator[tuple[list[Finding], str]]:
        rows = np.arange(len(texts))
        for pattern in patterns:
            matches = pc.match_substring_regex(texts.take(rows), pattern)
            rows = rows[matches.to_numpy(zero_copy_only=False)]
        return ((findings_by_row[row], texts[row].as_py()) for row in rows)

    findings_by_row: list[list[Finding]] = [[] for _ in range(len(texts))]
    group = 0 if whole_matches else 1
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for findings, text in iter_candidates(pattern):
            matches = re.finditer(pattern, text, re.ASCII)
            findings += [
                (kind, *m.span(group), None, 1.0)
                for m in matches
                if len(m[1]) >= min_length
            ]
    for findings, text in iter_candidates(
        ASSIGNMENT_OPERATOR_PATTERN, SENSITIVE_KEYWORD_PATTERN
    ):
        findings += find_sensitive_literals(text, threshold)
    for findings in findings_by_row:
        findings.sort(
            key=lambda finding: (
                finding[1],
                FINDING_KINDS.index(finding[0]),
                finding[2],
            )
        )
    return findings_by_row


def _redact(texts: pa.Array, marker: str, threshold: float) -> pa.Array:
    """Return the redacted texts, with null for texts that have no findings."""

    def redact_spans(text: str, findings: list[Finding]) -> str:
        segments, last_end = [], 0
        for _, start, end, *_ in findings:
            if start > last_end or not segments:
                segments.append(text[last_end:start])
            last_end = max(last_end, end)
        return marker.join([*segments, text[last_end:]])

    scan_results = zip(texts, _scan_texts(texts, threshold))
    return pa.array(
        [redact_spans(text.as_py(), f) if f else None for text, f in scan_results],
        pa.string(),
    )
