"""Tests for secret detection and redaction. All credentials in this module are fake."""

import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    read_rows,
)
from tripstrata.llm.queries import document_secrets
from tripstrata.llm.secret_examples import (
    generate_synthetic_findings,
    train_baseline_scanner,
)
from tripstrata.llm.secret_scan import Finding, SecretScanner

HEX_TOKEN = "9f2c47a1d03be8657c1fa94e02d7b3c8a5e61f40"
AWS_ACCESS_KEY = "AKIA" + "7QZX4MVB2KTD9WLP"
FINDINGS_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)


@pytest.fixture(scope="module")
def scanner(spark):
    return train_baseline_scanner(
        make_documents_df(spark, [generate_text(0, 3000), "abstract factory manager"])
    )


def test_redacts_secrets_and_preserves_non_secrets(spark, scanner):
    benign_texts = [
        f"fixed in commit={HEX_TOKEN} yesterday",
        "api_key = your_api_key_here",
        'password: "xxxxxxxxxxxxxxxx"',
        "call AbstractFactoryManager about 4000123412341234",
    ]
    expected_redactions = {
        f'né🙂 token = "{HEX_TOKEN}", and {AWS_ACCESS_KEY}.': 'né🙂 token = "[SECRET]", and [SECRET].',
        "see mysql://root:hT7kq2Lm9Zx4Vb1n@host now": "see mysql://root:[SECRET]@host now",
        f"secret={AWS_ACCESS_KEY}.{HEX_TOKEN}": "secret=[SECRET]",
        "no digit in AKIA" + "QZXMVBKTDWLPJGYC here": "no digit in [SECRET] here",
    }
    redacted_df = scanner.redact(
        make_documents_df(spark, [*benign_texts, *expected_redactions])
    )
    assert [row.text for row in redacted_df.collect()] == [
        *benign_texts,
        *expected_redactions.values(),
    ]
    assert scanner.redact(redacted_df).collect() == redacted_df.collect()


def test_file_path_affects_score(scanner):
    paths = ("deploy/settings.py", "tests/fixtures/users.json")
    deploy_score, fixture_score = scanner.score(
        [Finding(path, "password=", "Manager2031!", "") for path in paths]
    )
    assert deploy_score > 0.5 > fixture_score


def test_held_out_accuracy(spark):
    dictionary = generate_text(0, 2000).split()
    findings_df = generate_synthetic_findings(spark, dictionary)
    is_held_out = F.crc32("value") % 4 == 0
    test_rows = findings_df.where(is_held_out).collect()
    trained_scanner = SecretScanner.train(findings_df.where(~is_held_out), dictionary)
    scores = trained_scanner.score([Finding(*row[:4]) for row in test_rows])
    n_correct = sum(
        (score >= 0.5) == row.is_secret for score, row in zip(scores, test_rows)
    )
    assert n_correct >= 0.97 * len(test_rows)


def test_trains_on_custom_labels(spark):
    rows = [(None, "ticket=", f"{HEX_TOKEN}{n}", None, True) for n in range(20)]
    rows += [(None, "token=", f"{HEX_TOKEN}{n}", None, False) for n in range(20)]
    labeled_df = spark.createDataFrame([*rows, ("", "", "", "", None)], FINDINGS_SCHEMA)
    custom_scanner = SecretScanner.train(labeled_df, [])
    ticket_score, token_score = custom_scanner.score(
        [Finding("", prefix, f"{HEX_TOKEN}5", "") for prefix in ("ticket=", "token=")]
    )
    assert ticket_score > 0.5 > token_score
    with pytest.raises(ValueError, match="both"):
        SecretScanner.train(labeled_df.where("is_secret"), [])


def test_detects_exactly_the_known_secrets_in_sample_data(spark, medium_data):
    secret_pattern = re.compile(r'AKIA[A-Z0-9]{16}|(?<=password=)\w+|(?<=token = ")\w+')
    expected = {
        doc_id: [match.span() for match in secret_pattern.finditer(row["text"] or "")]
        for doc_id, row in read_rows(medium_data).items()
    }
    rows = document_secrets(spark, medium_data).collect()
    assert {
        row.doc_id: [secret[:2] for secret in row.secrets] for row in rows
    } == expected
    assert (
        sum(row.n_candidates for row in rows) > sum(row.n_secrets for row in rows) > 0
    )


def test_handles_edge_case_rows(scanner, odd_documents):
    with_secrets_df = odd_documents.withColumn(
        "text", F.concat("text", F.lit(f" token={HEX_TOKEN}"))
    )
    rows = scanner.with_findings(odd_documents.union(with_secrets_df)).collect()
    assert len(rows) == 2 * odd_documents.count()
    for row in rows:
        secrets = [
            row.text[finding.start : finding.end]
            for finding in row.findings
            if finding.is_secret
        ]
        assert secrets == re.findall(HEX_TOKEN, row.text or "")
    assert_conflicting_columns_preserved(rows)
    assert scanner.redact(odd_documents).collect() == odd_documents.collect()


def test_handles_empty_corpus(no_documents):
    assert train_baseline_scanner(no_documents).redact(no_documents).collect() == []
