"""Tests for secret scanning and redaction. All credentials in this file are fake."""

from __future__ import annotations

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import DOCUMENTS_SCHEMA, generate_prose
from threadmill.llm.secret_samples import generate_bootstrap_samples
from threadmill.llm.secret_scan import (
    find_secrets,
    fit_secret_model,
    redact_secrets,
    scan_secrets,
)

SAMPLES_SCHEMA = "sample string, is_secret boolean"


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(generate_bootstrap_samples(spark))


def find_pattern_matches(text):
    assign_re = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(assign_re, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    matches += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_pattern_findings_match_brute_force(table, model):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "to\u212aen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "abc",
        "AKIA",
    ]
    fragments += ["0123456789ab", "ZZZZ9999", "secret=", "token:"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    rows = scan_secrets(table(DOCUMENTS_SCHEMA, *enumerate(texts)), model).collect()
    actual = {
        row.doc_id: [
            (f.kind, f.start, f.end) for f in row.findings if f.kind != "random"
        ]
        for row in rows
    }
    assert actual == {
        doc_id: find_pattern_matches(text) for doc_id, text in enumerate(texts)
    }
    assert {kind for findings in actual.values() for kind, *_ in findings} == {
        "assign",
        "access",
        "hex",
    }


def test_distinguishes_unseen_random_strings_from_identifiers(table, model):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(200)
    ]
    identifiers = """getElementsByTagName MAX_RETRY_ATTEMPTS_ALLOWED Donaudampfschifffahrtsgesellschaft XMLHttpRequestUpload
        anticonstitutionnellement docs/2024/release-notes 4000123412341234 electroencefalografista utf8_decode_buffer
        IllegalArgumentException holiday_photos_20240131 ------------------""".split()
    rows = (
        table("text string", *zip(keys + identifiers))
        .select("text", F.size(find_secrets("text", model)))
        .collect()
    )
    flagged = {text for text, num_findings in rows if num_findings}
    assert flagged <= set(keys) and len(flagged) >= 196


def test_log_ratio_depends_on_training_samples(table):
    edge_cases = [(None, True), ("", False), ("é ü", True), ("x", None)]
    samples = table(SAMPLES_SCHEMA, ("ab" * 30, True), ("cd" * 30, False), *edge_cases)
    tokens = table("token string", ("ab" * 10,), ("cd" * 10,))
    secret_score, non_secret_score = (
        row[0]
        for row in tokens.select(
            fit_secret_model(samples).log_ratio(F.col("token"))
        ).collect()
    )
    assert secret_score > 10 and non_secret_score < -10
    assert (
        tokens.select(
            fit_secret_model(table(SAMPLES_SCHEMA)).log_ratio(F.col("token"))
        ).first()[0]
        == 0
    )


def test_redaction_preserves_non_secret_content(table, model):
    cases = {
        None: None,
        "": "",
        generate_prose(50, 1): generate_prose(50, 1),
        f'\ufeff😀 token = "{"9f" * 20}"\ufeff é': '\ufeff😀 token = "[SECRET]"\ufeff é',
        "x7Qp2LmZ9vKd4RtY8wBn3HsJ then password: hunter22": "[SECRET] then password: [SECRET]",
        "é secret=abcdef " * 30_000: "é secret=[SECRET] " * 30_000,
    }
    docs = table(
        DOCUMENTS_SCHEMA, *((None, text) for text in [*cases, *cases])
    ).withColumn("findings", F.lit("mine"))
    assert [tuple(row) for row in redact_secrets(docs, model).collect()] == 2 * [
        (None, redacted, "mine") for redacted in cases.values()
    ]


def test_empty_input_returns_no_rows(table, model):
    assert scan_secrets(table(DOCUMENTS_SCHEMA), model).collect() == []
