"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
from random import Random

import pyarrow.parquet as pq

from botsieve.llm import jobs
from botsieve.llm.personal_data import personal_spans, redact
from tests.llm.documents import (
    CLASHING_COLUMNS,
    create_documents,
    make_edge_case_rows,
    sort_rows,
)
from tests.support import index_by_key

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"@.-_+ ()%\né😀a07",
    *[
        "ann@example.org",
        "x.y",
        "10.0.0.255",
        "256",
        "000000000001",
        "+1 (555) 010-0199",
    ],
    *["4111 1111 1111 1111", "4111111111111112", "+378282246310005", " ", " ", "\n"],
]


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_personal_data(spark, texts: list[str], **options) -> set[tuple[str, str]]:
    rows = personal_spans(
        create_documents(spark, enumerate(texts)), **options
    ).collect()
    spans = (
        (texts[row.doc_id], span)
        for row in rows
        for span in row.spans
        if not span.is_base
    )
    return {(span.kind, text[span.start : span.end]) for text, span in spans}


def test_base_spans_match_reference_patterns(spark):
    rng = Random(1)
    rows = [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=25))) for doc_id in range(600)
    ]
    rows += [
        (600, "a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1.1"),
        *make_edge_case_rows("😀 bob@example.org"),
    ]
    actual = personal_spans(create_documents(spark, rows)).collect()
    assert sort_rows(
        (
            row.doc_id,
            [(span.kind, span.start, span.end) for span in row.spans if span.is_base],
        )
        for row in actual
    ) == sort_rows((doc_id, find_reference_spans(text)) for doc_id, text in rows)


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(spark):
    international, local = (
        [f"{prefix}555-01{i:02d}" for i in range(20)] for prefix in ("+1 202 ", "")
    )
    texts = [f"Please call {number} soon" for number in international + local[:4]]
    texts += [f"Our fax: {number} always" for number in international[:10] + local[:5]]
    texts += [f"Paid invoice 2023-{i:04d} today" for i in range(20)] + [
        f"{local[0]}, alone"
    ]
    assert detect_personal_data(spark, texts, max_rounds=1) == {
        ("phone", number) for number in local[:4]
    }
    assert detect_personal_data(spark, texts) == {
        ("phone", number) for number in local[:5]
    }


def test_learns_new_kind_from_custom_seeds_and_ignores_duplicate_evidence(spark):
    badges = [f"EMP-{i:05d}" for i in range(12)]
    texts = [f"with badge {badge} at the gate" for badge in badges]
    texts += ["see host 10.0.0.1 now"] * 50 + ["see host 123-456 now"]
    seeds = spark.createDataFrame(
        [("badge", b) for b in badges[:-1]], "kind string, value string"
    )
    assert detect_personal_data(spark, texts, seeds=seeds) == {
        ("badge", badge) for badge in badges
    }


def test_redaction_preserves_rows_and_columns_and_handles_overlapping_spans(spark):
    text = "É +378282246310005, é a@example.org!"
    redacted = "É [PHONE], é [EMAIL]!"
    docs = create_documents(
        spark, [(1, "10.0.0.1 and 1999"), *make_edge_case_rows(text)]
    )
    result = redact(docs)
    expected = [(1, "[IP] and 1999"), *make_edge_case_rows(redacted)]
    assert result.columns == docs.columns
    assert sort_rows(result) == sort_rows((*row, *CLASHING_COLUMNS) for row in expected)


def test_adversarial_input_avoids_stack_overflow_and_quadratic_time(spark):
    size = 100_000
    adversarial = [
        "a" * size + "@",
        "1" * size,
        "1 " * size,
        "+1" + "(" * size,
        "1." * 3 + "a-" * size,
    ]
    texts = [*adversarial, "a@b" + ".c" * size, "é a@b.co " * 20_000]
    redacted = index_by_key(
        redact(create_documents(spark, enumerate(texts))), "doc_id", "text"
    )
    assert redacted == dict(enumerate([*adversarial, "[EMAIL]", "é [EMAIL] " * 20_000]))


def test_empty_input_returns_no_rows(spark):
    assert redact(create_documents(spark, [])).isEmpty()


def test_job_matches_reference_on_sample_data(spark, medium_dir):
    actual = index_by_key(jobs.personal_data(spark, medium_dir), "doc_id")
    for row in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist():
        spans = find_reference_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert actual[row["doc_id"]][1:] == (*counts, digest, serialized_spans)
