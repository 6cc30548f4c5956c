"""Test PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from latentframe.llm import jobs
from latentframe.llm.personal_data import find_personal_data, mask_personal_data
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_table_rows

TEST_CARD_NUMBER = "4111111111111111"


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_card(match):
    luhn_terms = [
        sum(divmod(digit << idx % 2, 10))
        for idx, digit in enumerate(extract_digits(match)[::-1])
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_pii_in_texts(spark, texts):
    result_df = find_personal_data(documents(spark, enumerate(texts))).orderBy("doc_id")
    return [row.personal_data for row in result_df.collect()]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [*"..@@  -+_(é😀\n", "a", "b.c", "1", "25", "256", "0007", "1.2.3"]
    fragments += ["+1 555 010 99", TEST_CARD_NUMBER]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(3000)]
    texts += [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", "1.2.3.4.5.6.7.8"]
    texts += ["1.2.3." + "0" * 30, "1.2.3." + "9" * 30]
    for text, spans in zip(texts, detect_pii_in_texts(spark, texts)):
        assert [
            (s.kind, s.start, s.end) for s in spans if s.is_base
        ] == reference_spans(text), text


def test_additional_spans_are_validated_by_checksum_and_context(spark):
    expected = {
        "pay DE89 3704 0044 0532 0130 00 today": ["iban"],
        "pay GB82WEST12345698765432.": ["iban"],
        "pay GB82WEST12345698765433.": [],
        "Call 555-010-9999 now": ["phone"],
        "we sold 555-010-9999 units": [],
        "call about order 555-010-9999": [],
        "SSN: 219-09-9999": ["ssn"],
        "SSN: 666-09-9999": [],
        "219-09-9999": [],
        "from 2001:db8::8a2e:370:7334 at 12:30:45": ["ip"],
        f"+1 (555) 010-9999 {TEST_CARD_NUMBER}": ["phone", "card"],
        "version 1.2.3.4": ["ip"],
    }
    actual = detect_pii_in_texts(spark, expected)
    assert (
        dict(zip(expected, ([span.kind for span in spans] for spans in actual)))
        == expected
    )
    assert (
        actual[-1][0].score
        < 0.5
        < detect_pii_in_texts(spark, ["host 1.2.3.4"])[0][0].score
    )


def test_scales_to_long_inputs_and_many_matches(spark):
    many_emails = "é a@b.c " * 30_000
    texts = [
        "a" * 500_000 + "@",
        "1" * 500_000,
        "1 " * 250_000,
        "a@b" + ".c" * 200_000,
        many_emails,
    ]
    assert [len(spans) for spans in detect_pii_in_texts(spark, texts)] == [
        0,
        0,
        0,
        1,
        30_000,
    ]
    assert (
        mask_personal_data(documents(spark, [(1, many_emails)])).first().text
        == "é [EMAIL] " * 30_000
    )


def test_masking_replaces_only_pii_spans(spark):
    expected = {text: text for text in EDGE_CASE_TEXTS} | {
        f"😀 ann@example.com, {TEST_CARD_NUMBER}é": "😀 [EMAIL], [CARD]é",
        "10.0.0.1": "[IP]",
        "root@10.0.0.1 and +1 555 010 9999": "[EMAIL] and [PHONE]",
        "+1 555 010 9999@example.com!": "[PHONE]!",
    }
    docs_df = documents(spark, enumerate(expected))
    masked_df = mask_personal_data(docs_df)
    assert masked_df.dtypes == docs_df.dtypes
    assert [row.text for row in masked_df.orderBy("doc_id").collect()] == list(
        expected.values()
    )


def test_job_returns_span_counts_and_digests(spark, medium):
    rows_by_id = {
        row.doc_id: row for row in jobs.personal_data_spans(spark, medium).collect()
    }
    for doc_id, text in read_table_rows(medium, "documents", "doc_id", "text"):
        spans = reference_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert rows_by_id[doc_id][1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        )
        assert (
            rows_by_id[doc_id].base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(rows_by_id[doc_id].spans.split(","))
