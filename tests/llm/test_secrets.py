"""Tests that the secret ledger scans each (content, rule) pair once. All credentials here are fake."""

import hashlib
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedmart.llm.jobs import secret_findings
from feedmart.llm.secret_ledger import SecretLedger
from feedmart.llm.secret_rules import DEFAULT_RULES, Rule
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.tables import files, create_df, rows

KEY_ID = "AKIA" + "MADEUP01" * 2
HEX = "0123abcd" * 3
HISTORY_SCHEMA = "path string, revision int, text string"


@pytest.mark.parametrize(
    "text, found",
    [
        ("""{"Api_Key" : 'abc-12'}""", [("assign", """Api_Key" : 'abc-12""")]),
        ("passwd=short token=token=abc", [("assign", "token=token=abc")]),
        ("token=token :abcdef, paſſword=abcdef, secret\n=abcdef", []),
        (f"{KEY_ID} {KEY_ID[:-1]}", [("access", KEY_ID)]),
        (f"g{HEX}g {HEX[1:]} {HEX.upper()}", [("hex", HEX)]),
        ("db://me:made-up@host/x http://host:80/a@b", [("url_password", "made-up")]),
        (
            "x eyJmade-up-1.eyJmade-up-2.made-up-3",
            [("web_token", "eyJmade-up-1.eyJmade-up-2.made-up-3")],
        ),
        ("Bearer " + "madeup" * 4, [("bearer", "madeup" * 4)]),
    ],
)
def test_default_rules_match_expected_spans(text, found):
    assert [
        (rule.kind, text[start:end])
        for rule in DEFAULT_RULES
        for start, end in rule.spans(text)
    ] == found


def test_scans_only_new_content_rule_pairs(spark, warehouse):
    def scan(history: list[tuple], *rules: Rule) -> tuple[list, list]:
        ledger = SecretLedger(spark, warehouse, rules)
        findings_df = ledger.scan(create_df(spark, history, HISTORY_SCHEMA)).select(
            "path", "revision", "findings.kind"
        )
        return rows(findings_df), [
            count for (count,) in rows(ledger.entries().select(F.size("rules")))
        ]

    pin_rule = Rule("pin", r"\d{4}")
    word_rule = Rule("word", "sesame")
    history = [
        ("a", 1, "pin 1234"),
        ("a", 2, "sesame"),
        ("b", 1, "pin 1234"),
        (None, None, None),
    ]
    expected = [("a", 1, ["pin"]), ("a", 2, []), ("b", 1, ["pin"]), (None, None, [])]
    assert scan(history, pin_rule) == (expected, [1, 1, 1])
    files_before = files(warehouse)
    assert scan(history, pin_rule)[0] == expected and files(warehouse) == files_before

    findings, rule_counts = scan(
        [*history[1:3], ("b", 2, "sesame 12345")], pin_rule, word_rule
    )
    assert findings == [
        ("a", 2, ["word"]),
        ("b", 1, ["pin"]),
        ("b", 2, ["word", "pin"]),
    ] and rule_counts == [1] * 5 + [2]
    assert scan(history[:1], Rule("pin", r"\d{5}")) == ([("a", 1, [])], [1] * 6 + [2])


def test_redaction_changes_only_secrets(spark, warehouse):
    filler = prose(1, 30_000)
    leaks = [
        (10, f"\U0001f6b2 token={HEX}, {KEY_ID}."),
        (11, f"{filler} secret: abcdef"),
        (11, f"{filler} secret: abcdef"),
    ]
    redacted = [
        (10, "\U0001f6b2 token=<secret>, <secret>."),
        *[(11, f"{filler} secret: <secret>")] * 2,
    ]
    dfs = (
        documents(spark, EDGE_CASE_TEXTS + extra_rows).drop("n_chars")
        for extra_rows in (leaks, redacted)
    )
    input_df, expected_df = map(with_clashing_columns, dfs)
    assert rows(SecretLedger(spark, warehouse).redact(input_df)) == rows(expected_df)


def test_edge_case_rows_and_empty_table_produce_no_findings(
    spark, odd_docs, no_docs, warehouse
):
    ledger = SecretLedger(spark, warehouse)
    assert rows(ledger.scan(no_docs)) == rows(ledger.redact(no_docs)) == []
    assert rows(ledger.scan(odd_docs), "blob", "findings") == [("mine", [])] * len(
        EDGE_CASE_TEXTS
    )


def test_secret_findings_matches_reference_regex_scan(spark, sample):
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    expected = []
    for doc in (
        pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, doc["text"] or "")
            if len(match[group]) >= min_length
        )
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(",".join(s[2] for s in spans).encode()).hexdigest(),
            )
        )
    assert rows(secret_findings(spark, sample).drop("spans")) == expected and any(
        row[1] for row in expected
    )


def test_assignment_span_starts_at_key_name(spark, data):
    documents(spark, [(1, f"\U0001f6b2 Token = '{HEX}' secret=short")]).write.parquet(
        f"{data}/documents.parquet"
    )
    spans = "assign:2:35,hex:11:35"
    assert rows(secret_findings(spark, data)) == [
        (1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
    ]
