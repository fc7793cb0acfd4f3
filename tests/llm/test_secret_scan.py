"""Tests for the keyword-prefiltered secret scan against a full-text regex scan. All credentials are fake."""

import hashlib
import string
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymill.llm.queries import BASE_SECRETS, document_secrets
from tallymill.llm.secret_scan import RULES, find_secrets, redact_secrets, scan_secrets
from tests.llm.corpus import create_documents_df, get_executed_plan, read_table_rows

HEX = "0123456789abcdef"


def reference_scan(text, whole_matches=False):
    matches = [
        (
            match.start(0 if whole_matches else rule.group),
            rule_index,
            match.end(rule.group),
        )
        for rule_index, rule in enumerate(RULES)
        for match in rule.pattern.finditer(text)
        if rule.accepts(match)
    ]
    return [
        (RULES[rule_index].kind, start, end)
        for start, rule_index, end in sorted(matches)
    ]


def with_checksum(body):
    digits = string.digits + string.ascii_uppercase + string.ascii_lowercase
    return body + "".join(
        digits[zlib.crc32(body.encode()) // 62**n % 62] for n in range(5, -1, -1)
    )


TEXT_FRAGMENTS = "token ToKeN passwd password api_key APIKEY secret AKIA akia = : ' \" - . é 😀 ſ".split()
TEXT_FRAGMENTS += [
    " ",
    "\n",
    "abcdef01",
    "ABCDEF01",
    "4111",
    "4111 ",
    "1111 ",
    "xyzxyz",
    "ghp_",
]


@settings(deadline=None, max_examples=1500, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60))
def test_prefiltered_scan_matches_reference(fragments):
    assert find_secrets("".join(fragments)) == reference_scan("".join(fragments))


def test_enforces_minimum_lengths_and_reports_code_point_offsets():
    assert find_secrets("😀 Secret': 'twelve_chars'") == [("assign", 12, 24)]
    assert find_secrets(f"AKIA{'Z' * 14} {HEX}") == [("access", 0, 18), ("hex", 19, 35)]
    assert (
        find_secrets(f"secret=elevenchars AKIA{'Z' * 13} {HEX[1:]} {HEX.upper()}") == []
    )


def test_secrets_with_same_start_offset_follow_rule_order():
    assert find_secrets(f"token=AKIA{'Z' * 14}") == [
        ("assign", 6, 24),
        ("access", 6, 24),
    ]


def test_rejected_match_suppresses_overlapping_match():
    assert find_secrets("token=secret: long_enough_value") == []


def test_validates_checksums():
    token = with_checksum("MadeUp" * 5)
    assert find_secrets(f"ghp_{token} npm_{token}") == [
        ("github", 0, 40),
        ("npm", 41, 81),
    ]
    assert find_secrets("4111-1111-1111-1111") == [("card", 0, 19)]
    assert find_secrets(f"ghp_X{token[1:]} 4111-1111-1111-1112") == []


def test_scans_and_redacts_edge_case_rows(spark):
    padding = "word " * 300_000
    texts = [None, "", "clean", *[f"a token={HEX} b {HEX}"] * 2, padding + HEX]
    docs = create_documents_df(spark, zip([1, 2, 3, None, None, 4], texts)).withColumn(
        "secrets", F.lit(0)
    )
    scanned_df = scan_secrets(docs, keep=["doc_id", "secrets"])
    assert "Exchange" not in get_executed_plan(scanned_df)
    assert [len(row.secrets) for row in scanned_df.collect()] == [0, 0, 0, 3, 3, 1]
    redacted_df = redact_secrets(docs, "#")
    assert redacted_df.columns == docs.columns
    expected = [*texts[:3], *["a token=# b #"] * 2, padding + "#"]
    assert [row.text for row in redacted_df.collect()] == expected
    assert redact_secrets(docs.limit(0)).collect() == []


def test_query_starts_assignment_span_at_keyword(spark, tmp_path):
    cases = [
        (None, (0, 0, 0), ""),
        ("secret=elevenchars", (0, 0, 0), ""),
        ("😀 Secret': 'twelve_chars'", (1, 0, 0), "assign:2:24"),
        (f"my_token = {HEX}", (1, 0, 1), "assign:3:27,hex:11:27"),
        (f"AKIA{'Z' * 14}TOKEN=twelve_chars", (1, 1, 0), "access:0:23,assign:18:36"),
    ]
    docs = create_documents_df(spark, enumerate(text for text, _, _ in cases))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(document_secrets(spark, str(tmp_path)).collect()) == [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]


def test_query_returns_all_spans(spark, larger_sample):
    expected = []
    for doc in read_table_rows(larger_sample, "documents"):
        matches = reference_scan(doc["text"], whole_matches=True)
        spans = [":".join(map(str, span)) for span in matches]
        base_spans = ",".join(span for span in spans if span.startswith(BASE_SECRETS))
        digest = hashlib.sha256(base_spans.encode()).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                *map(base_spans.count, BASE_SECRETS),
                digest,
                ",".join(spans),
            )
        )
    assert sorted(document_secrets(spark, larger_sample).collect()) == sorted(expected)
