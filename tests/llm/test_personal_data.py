"""Tests for PII detection. All addresses and numbers are synthetic."""

import hashlib
import random

from caremarts.llm import jobs
from caremarts.llm.corpus import read_table
from caremarts.llm.personal_data import BASE_RECOGNIZERS, detect_pii
from tests.comparison import assert_rows
from tests.llm.brute_force import find_pii_spans
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_column,
    documents,
    make_edge_case_documents,
)


def _detect_spans(spark, texts, *recognizers):
    return collect_column(detect_pii(documents(spark, texts), *recognizers), "spans")


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    parts = [
        *"@@..-- +()_%é😀\n",
        "ab",
        "x.y",
        "0",
        "1",
        "25",
        "255",
        "256",
        "0001",
        "a@b.c",
    ]
    parts += [
        "1.2.3.4",
        "4111111111111111",
        "4111 1111",
        "+1 (555) 010-9999",
        "version ",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(1500)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.2.3.4", "4111111111111111@x.yz"]
    actual = [
        [span[:3] for span in spans]
        for spans in _detect_spans(spark, texts, BASE_RECOGNIZERS)
    ]
    assert actual == [find_pii_spans(text) for text in texts]
    assert {kind for spans in actual for kind, _, _ in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_extended_recognizers_validate_checksums_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 BIC": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "😀 DE89370400440532013000.": [("iban", "DE89370400440532013000")],
        "DE88370400440532013001": [],
        "number 123-45-6789": [("ssn", "123-45-6789")],
        "order 123-45-6789": [],
        "SSN 000-45-6789": [],
        "NPI: 1234567893": [("npi", "1234567893")],
        "NPI: 1234567890": [],
        "1234567893": [],
        "123456780 is the routing number": [("routing", "123456780")],
        "routing 123456781": [],
        "call (555) 010-9999": [("local_phone", "(555) 010-9999")],
        f"call {'é' * 40} (555) 010-9999": [],
        "call +1 (555) 010-9999": [("phone", "+1 (555) 010-9999")],
    }
    for (text, expected), spans in zip(cases.items(), _detect_spans(spark, cases)):
        assert [(span.kind, text[span.start : span.end]) for span in spans] == expected


def test_context_adjusts_scores_without_dropping_base_spans(spark):
    spans = _detect_spans(spark, ["server 10.0.0.1", "at 10.0.0.1", "version 10.0.0.1"])
    assert [span.score for [span] in spans] == [0.95, 0.65, 0.5]


def test_handles_long_texts_and_many_matches_without_truncation(spark):
    texts = ["7" * 300_000, "1 " * 200_000, "a" * 300_000 + "@", "x@y" + ".z" * 100_000]
    texts.append("é a@b.cd" * 20_000)
    spans = _detect_spans(spark, texts)
    assert [len(doc_spans) for doc_spans in spans] == [0, 0, 0, 1, 20_000]
    assert spans[3][0].end == len(texts[3]) and spans[4][-1].end == len(texts[4])


def test_edge_case_rows_have_no_spans_and_preserve_other_columns(spark):
    docs = make_edge_case_documents(spark)
    result_df = detect_pii(docs)
    assert result_df.columns == docs.columns
    assert_rows(
        result_df["doc_id", "spans", "score"],
        [(row[0], [], "extra") for row in EDGE_CASE_DOCUMENTS],
    )


def test_report_counts_and_hashes_base_spans(spark, medium_dir):
    expected = []
    for doc in read_table(spark, medium_dir, "documents").collect():
        spans = find_pii_spans(doc.text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [
            sum(span[0] == recognizer.kind for span in spans)
            for recognizer in BASE_RECOGNIZERS
        ]
        expected.append(
            (
                doc.doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_rows(jobs.personal_data(spark, medium_dir), expected)
