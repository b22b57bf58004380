"""Tests that base PII spans match reference regexes and the classifier adds spans labellers agree on.

All names, numbers and keys in this module are synthetic.
"""

import random
import re

import pytest

from funnelspark.llm.pii import find_pii, fit_span_classifier, redact_pii
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset

REDACTIONS = {
    "Write to jo.doe@mail.example.com today.": "Write to <EMAIL> today.",
    "😀 10.1.2.3\ufeff and 4111 1111 1111 1111": "😀 <IP>\ufeff and <CARD>",
    "Call +1 (202) 555-0143 now": "Call <PHONE> now",
    "root@192.0.2.1 overlaps": "<EMAIL> overlaps",
    "phone: 202-555-0143.": "phone: <LOCAL_PHONE>.",
    "Their SSN is 123-45-6789.": "Their SSN is <NATIONAL_ID>.",
    "I was born on 1990-02-03.": "I was born on <BIRTH_DATE>.",
    "Ship to 12 Maple Grove Road, please": "Ship to <ADDRESS>, please",
    'token = "0123456789abcdef0123456789abcdef"': 'token = "<SECRET>"',
    "Dear Maria Exempel, we met Dr. Nobody there": "Dear <NAME>, we met <NAME> there",
    "and Quill Featherby said so": "and <NAME> said so",
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "It is 999.1.2.3 or 4111 1111 1111 1112 or +1 234.",
    "commit 0123456789abcdef0123456789abcdef was published 2020-01-02",
    "order 202-555-0143 went to New York",
    "Anna Anna Anna Anna",
]


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_digits = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(text)))
    ]
    return 12 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_span_classifier(
        make_documents_df(spark, enumerate([*REDACTIONS, *NON_PII_TEXTS * 200]))
    )


def test_base_spans_match_reference_regexes(spark, classifier, sample_dir):
    rng = random.Random(1)
    fragments = [
        *"@@...-+( )_%aé😀\n",
        "0",
        "1",
        "25",
        "255",
        "256",
        "00000000000007",
        "1.2.",
        "a.b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        "é a@b.c" * 5000,
    ]
    texts += [text for (text,) in read_sample_rows(sample_dir, "documents", "text")]
    rows = find_pii(make_documents_df(spark, enumerate(texts)), classifier).collect()
    base_spans = [[span[:3] for span in row.pii_spans if span.base] for row in rows]
    assert base_spans == [reference_pii_spans(row.text) for row in rows]
    assert {span[0] for spans in base_spans for span in spans} == set(
        REFERENCE_DETECTORS
    )


def test_redacts_pii_and_preserves_other_data(spark, classifier):
    expected = REDACTIONS | {
        text: text for text in [*NON_PII_TEXTS, *EDGE_CASE_TEXTS, "a" * 500_000 + "1 @"]
    }
    rows = [*enumerate(expected), (None, NON_PII_TEXTS[0]), (None, NON_PII_TEXTS[0])]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "pii_spans", "kind"
    )
    assert to_multiset(redact_pii(docs_df, classifier)) == to_multiset(
        (doc_id, expected[text], "mine", "mine") for doc_id, text in rows
    )


def test_outvoted_labeller_has_lower_estimated_accuracy(spark):
    texts = ["thanks to the Dr. Maria Exempel wrote it"] * 300
    accuracies = fit_span_classifier(
        make_documents_df(spark, enumerate(texts))
    ).accuracies["name"]
    assert accuracies["before against"] < 0.6 and accuracies["gazetteer for"] > 0.95


def test_classifier_fitted_on_empty_corpus_redacts_only_base_spans(spark):
    untrained_classifier = fit_span_classifier(make_documents_df(spark, []))
    docs_df = make_documents_df(spark, [(1, "Dr. Maria Exempel, a@b.c")])
    assert to_multiset(redact_pii(docs_df, untrained_classifier)) == to_multiset(
        [(1, "Dr. Maria Exempel, <EMAIL>")]
    )
