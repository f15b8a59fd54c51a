"""Tests for PII detection and redaction. All addresses, numbers, handles and credentials are synthetic."""

import hashlib
import random
import re

from loadcast.llm import queries
from loadcast.llm.pii import find_pii, redact, get_spans_per_document
from tests.llm.made_up import (
    make_documents_df,
    make_edge_case_rows,
    make_text,
    assert_rows_equal,
)


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_luhn_valid(match):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(match)[::-1])
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19 and is_luhn_valid(match),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}
SAMPLE_CREDENTIALS = r'AKIA[0-9A-Z]{16}|(?i:(?<=token = ")|(?<=password=))\w+'


def listed(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_rules(spark):
    rng = random.Random(0)
    fragments = [
        *"😀é a_@@..-+ ()0",
        "12",
        "255",
        "256",
        "4111 1111 1111 1111",
        "+1 (555) 010",
        "1.2.3",
        "a@b.c",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    texts += [
        "a@b.c_d@e.f",
        "0000000000000000000001.2.3.4",
        "1 " * 50_000,
        "x@y" + ".z" * 20_000,
        "a@b.cd " * 3_000,
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[2]),
        *make_edge_case_rows(),
    ]
    documents_df = make_documents_df(spark, rows)
    actual = get_spans_per_document(documents_df, find_pii(documents_df)).collect()
    actual = [
        (row.doc_id, [tuple(span) for span in row.spans if span.kind in PII_RULES])
        for row in actual
    ]
    assert_rows_equal(
        actual, [(doc_id, find_reference_spans(text)) for doc_id, text in rows]
    )


def test_sample_summary_has_no_false_positives_or_python_udfs(spark, sample_dir):
    expected = []
    for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect():
        spans = find_reference_spans(row.text)
        credential_spans = [
            ("identifier", *match.span())
            for match in re.finditer(SAMPLE_CREDENTIALS, row.text or "")
        ]
        counts = [sum(span[0] == kind for span in spans) for kind in PII_RULES]
        digest = hashlib.sha256(listed(spans).encode()).hexdigest()
        expected.append(
            (
                row.doc_id,
                *counts,
                digest,
                listed(sorted(spans + credential_spans, key=lambda span: span[1])),
            )
        )
    result_df = queries.personal_data(spark, sample_dir)
    assert_rows_equal(result_df.collect(), expected)
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(spark):
    cases = {
        f"reach me at user{n}@example.org": "reach me at [EMAIL]" for n in range(12)
    }
    cases |= {f"reach me at handle_{n}": "reach me at [IDENTIFIER]" for n in range(6)}
    cases |= {f"my nickname: handle_{n}": "my nickname: [IDENTIFIER]" for n in range(6)}
    cases |= {
        "my nickname: zed-77x": "my nickname: [IDENTIFIER]",
        "(zed-77x)": "([IDENTIFIER])",
    }
    cases |= {f"badge no. B-100{n}": "badge no. [IDENTIFIER]" for n in range(5)}
    # Words that commonly precede any token, or that precede negative examples, must not be learned as patterns.
    cases |= {
        f"the 10.0.0.{n}" + " the end" * 9: "the [IP]" + " the end" * 9
        for n in range(8)
    }
    cases |= {f"version 1.2.3.{n}": "version [IP]" for n in range(4)}
    non_pii_lines = [
        "the 2024-01-15",
        "version 7.1-beta",
        *(f"version 1.2.3.30{n}" for n in range(4)),
    ]
    cases |= {line: line for line in non_pii_lines}
    cases |= {"😀 1.2.3.4@example.org +1 555 010 9999": "😀 [EMAIL] [PHONE]"}

    def make_rows(texts):
        return [
            (i, f"{make_text(i, 30)} {text} {make_text(i + 500, 30)}")
            for i, text in enumerate(texts)
        ] + make_edge_case_rows()

    documents_df = make_documents_df(spark, make_rows(cases))
    known_identifiers_df = spark.createDataFrame(
        [(f"B-100{n}",) for n in range(4)], "badge string"
    )
    redacted_df = redact(documents_df, find_pii(documents_df, known_identifiers_df))
    assert redacted_df.columns == documents_df.columns
    assert_rows_equal(
        redacted_df.select("doc_id", "text").collect(), make_rows(cases.values())
    )


def test_matched_credentials_seed_discovery_of_further_credentials(spark):
    cases = {f"password=made-up-{n}": "password=[IDENTIFIER]" for n in range(8)}
    cases |= {
        "DB_PASSWORD = 'example'": "DB_PASSWORD = '[IDENTIFIER]'",
        '{"api_key": "0000-test"}': '{"api_key": "[IDENTIFIER]"}',
        f"AKIA{'X' * 16}": "[IDENTIFIER]",
        "password (hunter22)": "password ([IDENTIFIER])",
    }
    non_pii_lines = [
        "an example",
        "mode = example",
        "the secret: patience",
        "betoken = 123456",
        "token == 123456",
    ]
    cases |= {line: line for line in non_pii_lines}

    def make_rows(texts):
        return [
            (i, f"{make_text(i, 30)} {text} {make_text(i + 500, 30)}")
            for i, text in enumerate(texts)
        ]

    documents_df = make_documents_df(spark, make_rows(cases))
    assert_rows_equal(
        redact(documents_df, find_pii(documents_df)).select("doc_id", "text").collect(),
        make_rows(cases.values()),
    )


def test_secrets_with_special_characters_are_fully_redacted(spark):
    cases = {
        'password = "ab!c#1$ (x)"': 'password = "[IDENTIFIER]"',
        '{"secret": "made up of words"}': '{"secret": "[IDENTIFIER]"}',
        "passwd: '$2a$10$made/up'": "passwd: '[IDENTIFIER]'",
        "(password=p@ss!w0rd#).": "(password=[IDENTIFIER]).",
        "Token: not!4real%": "Token: [IDENTIFIER]",
        'api_key="never~closed': 'api_key="[IDENTIFIER]',
        f"token={'madeUp0.' * 5_000}x==": "token=[IDENTIFIER]",
    }
    non_pii_lines = [
        'password = ""',
        "password = ...",
        'title: "ab!c#1$ (x)"',
        "the secret: patience!",
    ]
    cases |= {line: line for line in non_pii_lines}

    def make_rows(texts):
        return [
            (i, f"{make_text(i, 30)} {text} {make_text(i + 500, 30)}")
            for i, text in enumerate(texts)
        ]

    documents_df = make_documents_df(spark, make_rows(cases))
    assert_rows_equal(
        redact(documents_df, find_pii(documents_df)).select("doc_id", "text").collect(),
        make_rows(cases.values()),
    )


def test_identifiers_are_redacted_regardless_of_length(spark):
    # These tokens and keys are synthetic. The tokens differ only in their suffixes.
    token_prefix = "madeUp0." * 40
    cases = {f"Bearer {token_prefix}known{n}": "Bearer [IDENTIFIER]" for n in range(8)}
    cases |= {
        f"Bearer {token_prefix}new": "Bearer [IDENTIFIER]",
        f"({token_prefix}new)": "([IDENTIFIER])",
        f"Bearer {'madeUp.' * 5_000}0": "Bearer [IDENTIFIER]",
        f"sk_live_{'X' * 200}": "[IDENTIFIER]",
    }
    checksum = hashlib.sha256(f"{token_prefix}new".encode()).hexdigest()
    non_pii_lines = [
        f"({token_prefix}other)",
        checksum,
        f"Bearer {'word' * 50}",
        "a--" * 100_000,
        "𝐚" * 100_000,
        "𝐚." * 100_000,
    ]
    cases |= {line: line for line in non_pii_lines}

    def make_rows(texts):
        return [
            (i, f"{make_text(i, 30)} {text} {make_text(i + 500, 30)}")
            for i, text in enumerate(texts)
        ]

    documents_df = make_documents_df(spark, make_rows(cases))
    known_identifiers_df = spark.createDataFrame(
        [(f"{token_prefix}known{n}",) for n in range(8)], "token string"
    )
    assert_rows_equal(
        redact(documents_df, find_pii(documents_df, known_identifiers_df))
        .select("doc_id", "text")
        .collect(),
        make_rows(cases.values()),
    )


def test_many_overlapping_spans_are_fully_redacted(spark):
    # Each repetition has three spans, so some overlapping pairs are split across a batch boundary.
    documents_df = make_documents_df(
        spark, [(1, "é 1.2.3.4@example.org 😀 10.0.0.1; " * 20_000 + "end")]
    )
    assert (
        redact(documents_df, find_pii(documents_df)).first().text
        == "é [EMAIL] 😀 [IP]; " * 20_000 + "end"
    )


def test_empty_input_returns_no_rows(spark):
    documents_df = make_documents_df(spark, [])
    assert get_spans_per_document(documents_df, find_pii(documents_df)).collect() == []
