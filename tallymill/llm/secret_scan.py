"""Find and redact credentials in documents, in a single pass without a shuffle.

One Aho-Corasick automaton searches for the keywords of all rules at once. A rule's regex is tried
only where one of its keywords starts, and a match is reported if it passes the rule's length or
checksum validation.
"""

import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.llm.batches import map_arrow_batches
from tallymill.llm.tables import named, sanitise_text

Span = tuple[str, int, int]

PLACEHOLDER = "[REDACTED]"

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase

# Keyword search lowercases the text and maps every hex digit to 0, so a run of digits can be
# matched like any other keyword.
_BYTE_FOLD_TABLE = bytes(
    ord("0") if chr(b) in string.hexdigits else b for b in bytes(range(256)).lower()
)


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret. `group` is the capture group holding the secret.

    Every match that could be accepted, or could suppress an overlapping match, must start with one
    of the keywords.
    """

    kind: str
    keywords: Sequence[str]
    pattern: re.Pattern
    accepts: Callable[[re.Match], bool]
    group: int = 0


def _has_valid_crc32(match: re.Match) -> bool:
    """Return whether the last 6 characters are the base62-encoded CRC-32 of the preceding 30."""
    payload, checksum = match.groups()
    expected_crc = sum(
        _BASE62.index(digit) * 62**power
        for power, digit in enumerate(reversed(checksum))
    )
    return expected_crc == zlib.crc32(payload.encode())


def _passes_luhn_check(match: re.Match) -> bool:
    digits = [int(digit) for digit in reversed(match[0]) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0


# Detection rules based on published credential formats.
RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        lambda match: len(match[2]) >= 12,
        group=2,
    ),
    SecretRule(
        "access",
        ("AKIA",),
        re.compile(r"AKIA[A-Z0-9]+"),
        lambda match: len(match[0]) >= 18,
    ),
    SecretRule(
        "hex", ("0" * 16,), re.compile(r"[0-9a-f]+"), lambda match: len(match[0]) >= 16
    ),
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        re.compile(r"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})"),
        _has_valid_crc32,
    ),
    SecretRule(
        "npm",
        ("npm_",),
        re.compile(r"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})"),
        _has_valid_crc32,
    ),
    SecretRule(
        "card",
        ("0" * 16, "0000 0000 0000 0000", "0000-0000-0000-0000"),
        re.compile(r"\b[2-6]\d{3}([ -]?)\d{4}\1\d{4}\1\d{4}\b", re.ASCII),
        _passes_luhn_check,
    ),
)


def scan_secrets(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",), whole_matches: bool = False
) -> DataFrame:
    """Return the `keep` columns of every row and an array of the `secrets` found in its `text`.

    Each secret has a `kind`, a `start` and an exclusive `end`, measured in code points. For an
    assignment the span covers the value, or starts at the keyword if `whole_matches` is set.
    Secrets are sorted by start offset, then by order in `RULES`, and different kinds may overlap.

    Texts are never truncated, and null or empty texts have no secrets. Duplicate rows are scanned
    independently, an existing `secrets` column is replaced, and empty input returns an empty
    DataFrame.
    """

    def scan_batch(texts: pa.Array) -> list[list[list[Span]]]:
        return [[find_secrets(text, whole_matches) for text in texts.to_pylist()]]

    schema = "secrets array<struct<kind: string, start: int, end: int>>"
    return map_arrow_batches(docs, keep, [sanitise_text()], scan_batch, schema)


def redact_secrets(docs: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Replace each span of `text` that `scan_secrets` finds with `placeholder`, merging overlaps.

    Null text stays null, and all other columns are unchanged.
    """

    def redact_batch(texts: pa.Array, null_mask: pa.Array) -> list[list[str | None]]:
        rows = zip(texts.to_pylist(), null_mask.to_pylist(), strict=True)
        return [
            [
                None if is_null else _redact_text(text, placeholder)
                for text, is_null in rows
            ]
        ]

    inputs = [sanitise_text(), docs["text"].isNull()]
    redacted = map_arrow_batches(
        docs, docs.columns, inputs, redact_batch, "text string"
    )
    return redacted.select(*map(named, docs.columns))


def find_secrets(text: str, whole_matches: bool = False) -> list[Span]:
    """Return the secret spans in `text`, using leftmost non-overlapping matches for each rule."""
    normalised = text.encode("ascii", "replace").translate(_BYTE_FOLD_TABLE).decode()
    hits = sorted(
        (end_idx + 1 - length, rule_idx)
        for end_idx, (length, rule_indices) in _build_automaton().iter(normalised)
        for rule_idx in rule_indices
    )
    spans, next_start = [], [0] * len(RULES)
    for start, rule_idx in hits:
        rule = RULES[rule_idx]
        if start >= next_start[rule_idx] and (match := rule.pattern.match(text, start)):
            next_start[rule_idx] = match.end()
            if rule.accepts(match):
                group = 0 if whole_matches else rule.group
                spans.append((match.start(group), rule_idx, match.end(group)))
    return [
        (RULES[rule_idx].kind, start, end) for start, rule_idx, end in sorted(spans)
    ]


def _redact_text(text: str, placeholder: str) -> str:
    parts, offset = [], 0
    for _, start, end in find_secrets(text):
        if start >= offset:
            parts += [text[offset:start], placeholder]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])


@cache
def _build_automaton() -> ahocorasick.Automaton:
    rules_by_keyword = defaultdict(list)
    for rule_idx, rule in enumerate(RULES):
        for keyword in rule.keywords:
            rules_by_keyword[
                keyword.encode().translate(_BYTE_FOLD_TABLE).decode()
            ].append(rule_idx)
    automaton = ahocorasick.Automaton()
    for keyword, rule_indices in rules_by_keyword.items():
        automaton.add_word(keyword, (len(keyword), rule_indices))
    automaton.make_automaton()
    return automaton
