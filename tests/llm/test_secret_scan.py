import hashlib
import random
import re

from pyspark.sql import functions as F

from aerolake.llm.queries import secret_findings
from aerolake.llm.secret_scan import OwnershipConfig, find_secrets, redact_secrets
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_df,
    make_edge_case_documents,
)
from tests.support import assert_same_rows

# All credentials in this file are synthetic test data.
OWN_KEY = "Zq7Lm2Xv9Rt4Yw8Kp3Ns6Hj5Gd"
SHARED_KEY = "Wn4Tb8Vc2Mx7Qz5Lk9Jr3Ps6Fh"
HEX = "9f3a7c1e5b2d8046ac"
ACCESS = "AKIAZ7Q2M9X4T8W3K6"


def reference_base_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
    rules = [("assign", assignment_pattern, 2, 12), ("access", "AKIA[A-Z0-9]+", 0, 18)]
    rules.append(("hex", "[0-9a-f]+", 0, 16))
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(spans)]


def test_base_findings_match_reference_regex_scan(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "secret",
        "=",
        ": ",
        " = '",
        '"',
        " ",
        "\n",
        "🙂é",
    ]
    fragments += [
        "AKIA",
        HEX,
        HEX[:15],
        ACCESS,
        ACCESS[:17],
        "token=",
        "toKen=",
        "short",
    ]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(150)]
    texts += [None, f"token=secret: {HEX[:15]}", f"{HEX} " * 2_000]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = secret_findings(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected_spans = reference_base_spans(texts[row.doc_id])
        expected_counts = [
            sum(kind in span for span in expected_spans)
            for kind in ("assign", "access", "hex")
        ]
        assert [row.n_assign, row.n_access, row.n_hex] == expected_counts
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span and "opaque" not in span
        ] == expected_spans


def test_assignment_span_starts_at_keyword_and_redaction_starts_at_value(spark):
    # In the second text, the keyword begins inside an access key.
    corpus_df = documents(
        spark, [(1, f"🙂 token = '{HEX}'"), (2, f"{ACCESS}TOKEN={HEX}")]
    )
    expected = {
        "🙂 token = '[SECRET]'": [("assign", 2, 29), ("hex", 11, 29)],
        "[SECRET]=[SECRET]": [("access", 0, 23), ("assign", 18, 42), ("hex", 24, 42)],
    }
    rows = redact_secrets(corpus_df).collect()
    assert {
        row.text: [secret[:3] for secret in row.secrets] for row in rows
    } == expected
    findings_df = find_secrets(corpus_df).select("kind", "start", "end")
    assert_same_rows(
        findings_df, [span for spans in expected.values() for span in spans]
    )


def test_ownership_separates_examples_from_live_credentials(spark, as_if_large):
    rows = [
        *[(i, f"use {OWN_KEY} here", "ann", f"repo{i}") for i in range(12)],
        *[
            (20 + i, f"see {SHARED_KEY}", owner, "docs")
            for i, owner in enumerate("xyz")
        ],
        *[(30 + i, HEX, "xy"[i % 2], f"fork{i}") for i in range(10)],
        (40, "password = your_password_here", None, None),
    ]
    corpus_df = make_df(
        spark, rows, "doc_id long, text string, account string, project string"
    )
    ownership = OwnershipConfig("account", "project")
    findings_df = find_secrets(corpus_df, ownership).select(
        "kind", "n_repositories", "n_owners", "verdict"
    )
    assert set(map(tuple, findings_df.collect())) == {
        ("opaque", 12, 1, "live"),
        ("opaque", 3, 3, "example"),
        ("hex", 10, 2, "example"),
        ("assign", 1, 1, "inert"),
    }
    texts = {row.text for row in redact_secrets(corpus_df, ownership).collect()}
    assert texts == {
        "use [SECRET] here",
        f"see {SHARED_KEY}",
        "[SECRET]",
        "password = [SECRET]",
    }


def test_overlapping_redactions_are_merged_including_in_duplicate_rows(spark):
    text = f"🙂 token = '{HEX}.{ACCESS}' and {ACCESS}."
    rows = [(1, text), (1, text), (1, HEX), (None, text)]
    redacted = "🙂 token = '[SECRET]' and [SECRET]."
    result_df = redact_secrets(documents(spark, rows)).selectExpr(
        "doc_id", "text", "size(secrets)"
    )
    assert_same_rows(
        result_df, [(1, redacted, 4)] * 2 + [(1, "[SECRET]", 1), (None, redacted, 4)]
    )


def test_edge_case_rows_are_unchanged(spark):
    result_df = redact_secrets(make_edge_case_documents(spark)).select(
        "doc_id", "text", "secrets", "kind"
    )
    assert_same_rows(result_df, [(*row, [], "own") for row in EDGE_CASE_ROWS])


def test_empty_table(spark):
    assert redact_secrets(documents(spark, [])).collect() == []


def test_long_checksum_list_is_fully_redacted(spark):
    # The checksums are synthetic test data.
    lines = [f"東京 🙂 {number:032x} é" for number in range(50_000)]
    redacted = (
        redact_secrets(documents(spark, [(1, "\n".join(lines))])).select("text").first()
    )
    assert redacted.text.split("\n") == ["東京 🙂 [SECRET] é"] * len(lines)


def test_invalid_utf8_does_not_shift_redaction_offsets(spark):
    # The token and the malformed text around it are synthetic test data.
    invalid_utf8 = b"caf\xe9 \xf0 token=5d8e1f7a3c9b2046fe end"
    corpus_df = documents(spark, [(1, "")]).withColumn(
        "text", F.lit(invalid_utf8).cast("string")
    )
    redacted = redact_secrets(corpus_df).select("text").first()
    assert redacted.text == "caf\ufffd \ufffd token=[SECRET] end"
