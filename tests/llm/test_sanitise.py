"""Tests for PII detection and quasi-identifier redaction. All addresses and numbers are fictitious."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cambista.llm.identifiers import PREFILTER_PATTERN, KINDS, find_identifiers
from cambista.llm.near_duplicates import drop_near_duplicates
from cambista.llm.queries import personal_data
from cambista.llm.sanitise import DisclosureThresholds, sanitise
from tests.comparison import collect_sorted_rows, read_input_table
from tests.llm.corpora import documents, generate_text

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"@.+- ()a0é🙂٣",
    "255",
    "256",
    "1.2.",
    "x.org",
    "4111111111111111",
    "+1 555 010 0199",
]


def is_valid(kind, text):
    digits = [int(digit) for digit in re.findall("[0-9]", text)][::-1]
    luhn_checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    if kind == "ip":
        return max(map(int, text.split("."))) <= 255
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_checksum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_pii_spans(text):
    matches = [
        (kind, m) for kind in PATTERNS for m in re.finditer(PATTERNS[kind], text or "")
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def sanitise_texts(spark, texts, **thresholds):
    result = sanitise(documents(spark, texts), DisclosureThresholds(**thresholds))
    return [row.text for row in result.orderBy("doc_id").select("row.text").collect()]


@settings(max_examples=2000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert [
        identifier[:3] for identifier in find_identifiers(text)
    ] == reference_pii_spans(text)
    assert re.search(PREFILTER_PATTERN, text) or not reference_pii_spans(text)


def test_long_character_runs_do_not_cause_excessive_backtracking():
    runs = [
        "a" * 300_000,
        "7" * 300_000,
        "@",
        "0" * 9000 + "1.2.3.4",
        "+1" + "(" * 300_000,
    ]
    assert [identifier.value for identifier in find_identifiers(" ; ".join(runs))] == [
        "1.2.3.4"
    ]


def test_terms_are_generalised_or_removed_by_disclosure_risk(spark, either_size):
    rng = random.Random(0)
    background_texts = [
        f"the manager wrote to {generate_text(rng, 8)}" for _ in range(60)
    ]
    target_texts = [
        f"Zyxwell, the Mandolinist, wrote to ana@example.org {generate_text(rng, 40)} zyxwell",
        "the mandolinist zyxwell quietly wrote to ANA@example.org",
        "a mandolinist whom nobody wrote to",
    ]
    first, second, *remaining = sanitise_texts(spark, target_texts + background_texts)
    assert first.startswith("[REMOVED], the Man*, wrote to [EMAIL] ")
    assert first.endswith(" [REMOVED]")
    assert second == "the man* [REMOVED] quietly wrote to [EMAIL]"
    assert remaining == target_texts[2:] + background_texts


def test_higher_threshold_keeps_lower_risk_term(spark):
    texts = ["tuba 10.0.0.1", "a tuba 10.0.0.1", "tuba"] + ["other words"] * 60
    assert sanitise_texts(spark, texts, max_share=0.85)[0] == "[REMOVED] [IP]"
    assert sanitise_texts(spark, texts, max_share=0.9)[0] == "tuba [IP]"


def test_rare_name_near_unique_email_is_removed_after_deduplication(spark):
    rng = random.Random(1)
    background_texts = [
        f"the manager wrote to {generate_text(rng, 20)}" for _ in range(200)
    ]
    target_texts = ["Zyxwell quietly wrote to ana@example.org"] * 2 + [
        "it rained quietly"
    ]
    result = sanitise(
        drop_near_duplicates(documents(spark, target_texts + background_texts))
    )
    first, *remaining = [
        row.text for row in result.orderBy("doc_id").select("row.text").collect()
    ]
    assert first == "[REMOVED] quietly wrote to [EMAIL]"
    assert remaining == target_texts[2:] + background_texts


def test_name_is_removed_regardless_of_distance_from_email(spark, either_size):
    target_texts = [f"Zyxwell {'and so on ' * n}ana@example.org" for n in (20, 30)]
    background_texts = [f"and so on {n}" for n in range(20)]
    assert (
        sanitise_texts(spark, target_texts + background_texts)[0]
        == f"[REMOVED] {'and so on ' * 20}[EMAIL]"
    )


def test_duplicate_texts_do_not_inflate_term_association(spark):
    background_texts = [f"{'tuba' if n < 3 else 'flute'} {n}" for n in range(200)]
    assert (
        sanitise_texts(spark, ["tuba ana@example.org"] * 9 + background_texts)[:9]
        == ["tuba [EMAIL]"] * 9
    )


def test_overlapping_identifiers_are_fully_redacted(spark):
    texts = [
        "é🙂 4111111111111111@example.org!",
        "+1 10.20.30.40 555@example.org",
        "v1.2 of 3",
    ]
    assert sanitise_texts(spark, texts) == ["é🙂 [EMAIL]!", "[PHONE]", "v1.2 of 3"]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
def test_pii_report_matches_reference_spans(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    report = {row.doc_id: row for row in personal_data(spark, data_dir).collect()}
    for doc_id, text in collect_sorted_rows(
        read_input_table(data_dir, "documents"), "doc_id", "text"
    ):
        spans, row = reference_pii_spans(text), report.pop(doc_id)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.startswith(KINDS)
        ] == formatted_spans
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in KINDS
        ]
    assert not report


def test_sanitise_preserves_columns_of_dirty_rows(untidy_documents):
    result = sanitise(untidy_documents).select("row.*")
    assert result.columns == untidy_documents.columns
    assert collect_sorted_rows(result, "doc_id", "text")[1:] == [
        (2, "kuku nana"),
        (3, None),
    ]
