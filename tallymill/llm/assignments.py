"""Parse assignments from source code and config files, and score their literals as possible secrets.

One lexer handles the common forms: `name = value` and its variants in programming languages, shell,
INI, TOML, YAML, JSON and XML, `#define` and `ENV` lines, and entries with a `name` and a `value`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

ASSIGNMENT_LHS = re.compile(
    r"""
      \b(?:name|key)["']?\ *[:=]\ *["']?(?P<entry>[\w.-]++)["']?[\s,]++["']?value["']?\ *[:=]
    | (?:\#define|\bENV|\bsetenv)[ \t]++(?P<directive>\w++)(?=[ \t])
    | <(?P<element>[\w.-]++)>
    | (?<![\w.-])-{0,2}(?P<target>[^\W\d][\w.-]*+)(?:["']\]?)?[ \t]*+
      (?::[ \t]*+&?[\w\[\]]++[ \t]++(?==))?
      (?::=|=>|(?P<appends>\+)?=(?!=)|:(?=[ \t"']))
    """,
    re.VERBOSE,
)
OPERAND = re.compile(
    r"""
    [ \t]*+(?:\(\s*+)?
    (?: (?i:[rbfu]{0,2})(?P<fence>"{3}|'{3})(?P<block>(?s:.*?))(?P=fence)
      | (?i:[rbfu]{0,2})(?P<quote>["'`])(?P<string>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)
      | (?P<bare>(?:\$\{[\w.]++\}|[^\s"'`,;&=<>()\[\]{}])++=*+)(?![(\[])
    )
    """,
    re.VERBOSE,
)
CONCATENATION = re.compile(
    r"""[ \t]*+(?:\+|\|\||\.(?=[ \t]*+["'$]))\s*+|[ \t]++(?=["'])"""
)
INTERPOLATION = re.compile(
    r"\{\{ *([\w.]+) *\}\}|[$#]?\{([\w.]+)\}|%\((\w+)\)s|\$([A-Za-z_]\w*)"
)

# Name suffix patterns, weighted by how strongly they indicate a secret.
SENSITIVE_NAMES = (
    (
        re.compile(
            r"(password|passwd|passphrase|secret|(api|private|access|secret)_?key)s?$"
        ),
        1.0,
    ),
    (
        re.compile(
            r"(token|credential|(signing|encryption|master|license|auth)_?key)s?$"
        ),
        0.9,
    ),
    (re.compile(r"(^|_)(pass|pwd|pw|auth|authorization|bearer|salt)$"), 0.75),
    (re.compile(r"(^|_)key$"), 0.55),
)
# Suffixes that don't affect a name's sensitivity and are stripped before matching.
NEUTRAL_SUFFIX = re.compile(
    r"(_(value|val|str|string|b64|base64|hex|prod|dev)|_?\d{1,4}){1,3}$"
)
# Placeholder values used instead of real secrets in examples and templates.
PLACEHOLDER = re.compile(
    r"(?i)^(none|null|true|false|[<\[].*[>\]])$|change_?me|example|placeholder|your[ _-]|xxxx|\*{4}"
)
IDENTIFIER = re.compile(r"[^\W\d]+([.-][^\W\d]+)*[.!?:]?")

# Values are truncated to this length for scoring, so that constant folding runs in linear time.
MAX_FOLDED_LENGTH = 256


@dataclass
class Assignment:
    """An assignment's name, constant-folded value, literal spans and referenced assignments."""

    name: str
    value: str = ""
    is_quoted: bool = False
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[Assignment] = field(default_factory=list)
    score: float = 0.0
    target: str = ""

    def add_literal(self, text: str, start: int, end: int) -> None:
        if start < end:
            self.literals.append((start, end))
            self.value = (self.value + text[start:end])[:MAX_FOLDED_LENGTH]

    def add_constant(self, source: Assignment) -> None:
        self.sources.append(source)
        self.is_quoted |= source.is_quoted
        self.value = (self.value + source.value)[:MAX_FOLDED_LENGTH]


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield the assignments in `text` in order, propagating constants from earlier ones."""
    constants: dict[str, Assignment] = {}
    for lhs in ASSIGNMENT_LHS.finditer(text):
        assignment = Assignment(
            lhs["entry"] or lhs["directive"] or lhs["element"] or lhs["target"]
        )
        if lhs["appends"] and assignment.name in constants:
            assignment.add_constant(constants[assignment.name])
        prev_match = lhs
        while prev_match and (operand := OPERAND.match(text, prev_match.end())):
            _add_operand(assignment, text, operand, constants)
            prev_match = CONCATENATION.match(text, operand.end())
        constants[assignment.name] = assignment
        yield assignment


def _add_operand(
    assignment: Assignment,
    text: str,
    operand: re.Match,
    constants: dict[str, Assignment],
) -> None:
    if operand["bare"] in constants:
        assignment.add_constant(constants[operand["bare"]])
        return
    start, end = operand.span(operand.lastgroup)
    assignment.is_quoted |= operand.lastgroup != "bare"
    operand_span = (start, end)
    for reference in INTERPOLATION.finditer(text, start, end):
        source = constants.get(reference[reference.lastindex])
        # An unresolved `$word` within a literal is more likely part of a password than a variable.
        if source or "{" in reference[0] or reference.span() == operand_span:
            assignment.add_literal(text, start, reference.start())
            start = reference.end()
        if source:
            assignment.add_constant(source)
    assignment.add_literal(text, start, end)


def score_name_sensitivity(name: str) -> float:
    """Score from 0 to 1 whether `name` implies a secret: `dbPassword` does, `password_file` doesn't."""
    snake_case_name = (
        re.sub(r"(?<=[a-z0-9])(?=[A-Z])|[.-]", "_", name).lower().strip("_")
    )
    stem = NEUTRAL_SUFFIX.sub("", snake_case_name)
    return next(
        (weight for pattern, weight in SENSITIVE_NAMES if pattern.search(stem)), 0.0
    )


def score_secret_likelihood(value: str, is_quoted: bool) -> float:
    """Score from 0 to 1 how likely `value` is to be a secret, based on character diversity."""
    if (
        len(value) < 6
        or PLACEHOLDER.search(value)
        or not is_quoted
        and IDENTIFIER.fullmatch(value)
    ):
        return 0.0
    num_char_classes = sum(
        bool(re.search(pattern, value))
        for pattern in ("[a-z]", "[A-Z]", r"\d", r"[^\w\s]")
    )
    return min(0.3 + 0.1 * num_char_classes + 0.03 * len(set(value)), 1.0) / (
        1 + value.count(" ") / 3
    )


def find_sensitive_literals(
    text: str, threshold: float
) -> Iterator[tuple[str, int, int, str, float]]:
    """Yield (kind, start, end, target name, score) for each literal that flows to a sensitive name.

    The kind is `literal` if it is assigned directly to that name, and `propagated` otherwise.
    """
    for assignment in reversed(list(parse_assignments(text))):
        weight = score_name_sensitivity(assignment.name)
        if (
            weight
            and (
                direct_score := weight
                * score_secret_likelihood(assignment.value, assignment.is_quoted)
            )
            >= assignment.score
        ):
            assignment.score, assignment.target = direct_score, assignment.name
        for source in assignment.sources:
            source.score, source.target = max(
                (source.score, source.target), (assignment.score, assignment.target)
            )
        if assignment.score >= threshold:
            kind = "literal" if assignment.target == assignment.name else "propagated"
            yield from (
                (kind, *span, assignment.target, assignment.score)
                for span in assignment.literals
            )
