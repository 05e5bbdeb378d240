"""Tests for PII detection and redaction. All addresses, numbers and credentials here are synthetic."""

import random
import re

from tallyhouse.llm.pii import redact, with_pii_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, collect_sorted, prose


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(digits):
    return (
        sum(digits[-1::-2])
        + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[digit] for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def extract_pii_values(spark, texts):
    rows = collect_sorted(with_pii_spans(make_documents_df(spark, texts)))
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.pii_spans]
        for row in rows
    ]


def test_anchor_search_matches_full_regex_scan(spark):
    rng = random.Random(1)
    fragments = [
        *"@@..+- (é😀_",
        "a",
        "B.c",
        "0",
        "1",
        "1.",
        ".2",
        "25.5",
        "256",
        "0000",
        "4242",
        "+1 ",
        "007",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(4000)]
    seen_kinds = set()
    for row in with_pii_spans(make_documents_df(spark, texts)).collect():
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
            for match in re.finditer(pattern, row.text)
            if is_valid(match[0])
        ]
        likely_spans = [
            span for span in row.pii_spans if span.kind.startswith("likely_")
        ]
        confirmed_spans = [span for span in row.pii_spans if span not in likely_spans]
        assert list(map(tuple, confirmed_spans)) == sorted(
            expected, key=lambda span: span[1]
        )
        for kind, start, end in likely_spans:
            pattern, is_valid = REFERENCE_DETECTORS[kind.removeprefix("likely_")]
            assert re.fullmatch(pattern, row.text[start:end]) and is_valid(
                row.text[start:end]
            )
            enclosing_matches = [
                match[0]
                for match in re.finditer(pattern, row.text)
                if match.start() <= start and end <= match.end()
            ]
            assert list(map(is_valid, enclosing_matches)) == [False]
        seen_kinds |= {span.kind for span in confirmed_spans}
    assert seen_kinds == set(REFERENCE_DETECTORS)


def test_detects_and_validates_values_by_keyword_or_format(spark):
    cases = {
        "IBAN: GB82 WEST 1234 5698 7654 32.": [("iban", "GB82 WEST 1234 5698 7654 32")],
        "IBAN: GB83 WEST 1234 5698 7654 32.": [],
        "Social Security number is 123-45-6789": [("ssn", "123-45-6789")],
        "SSN 000-45-6789": [],
        "Account no.: 12345678": [("account", "12345678")],
        "Tel: (030) 555-0100": [("local_phone", "(030) 555-0100")],
        "Hotel: 1234567": [],
        'MY_TOKEN = "made4test.only"': [("secret", "made4test.only")],
        "a token: appreciation": [],
        "Authorization: Bearer made4test0only0made4test": [
            ("secret", "made4test0only0made4test")
        ],
        "ftp://ann:made-up@localhost/": [("credentials", "ann:made-up")],
        "http://localhost:8080/a@b": [],
        "from 2001:db8::7, not std::vector, x[1::2] or 12:30:45": [
            ("ipv6", "2001:db8::7")
        ],
    }
    assert extract_pii_values(spark, cases) == list(cases.values())


def test_detects_numbers_with_ambiguous_boundaries(spark):
    card = "4242 4242 4242 4242"
    phone = "+1 (202) 555-0100"
    cases = {
        f"{card} 12/27": [("likely_card", card)],
        f"{phone}. 192.0.2.1": [("likely_phone", phone), ("ip", "192.0.2.1")],
        f"{phone} 4242424242424242": [
            ("likely_phone", phone),
            ("likely_card", "4242424242424242"),
        ],
        f"{card} {card}": [("likely_card", card)] * 2,
        "Pay to NL91 ABNA 0417 1643 00 or BE68 5390 0754 7034 BIC X": [
            ("iban", "NL91 ABNA 0417 1643 00"),
            ("iban", "BE68 5390 0754 7034"),
        ],
        "order 4242 4242 4242 4243": [],
        " ".join(map(str, range(1900, 2100))): [],
    }
    assert extract_pii_values(spark, cases) == list(cases.values())


def test_detects_street_addresses_and_keys_without_context_keywords(spark):
    addresses = [
        "12 Made Up Street",
        "3, rue de l'Exemple",
        "Calle del Ejemplo, 7",
        "Übungs-Straße 4a",
        "Teststr. 9",
    ]
    pem = "-----BEGIN PRIVATE KEY-----\nmadeUp==\n-----END PRIVATE KEY-----"
    keys = ["AKIA" + "X" * 16, "ghp_" + "x" * 36, "eyJmade.eyJup.test", pem]
    non_pii = [
        "12 people crossed the street",
        "in 1999 the Road ended",
        "Die Straße 7",
        "AKIAX",
        "a bearer of news",
    ]
    expected = (
        [[("address", address)] for address in addresses]
        + [[("key", key)] for key in keys]
        + [[]] * len(non_pii)
    )
    assert (
        extract_pii_values(
            spark, [f"See {value}, then go." for value in addresses + keys + non_pii]
        )
        == expected
    )


def test_repeated_anchors_scan_in_linear_time_without_missing_matches(spark):
    fragments = ["@", "a", "1", "1.", ":", "+1", "://", "a@b", "token=", "0"]
    fragments += [
        "+1 ",
        "1 ",
        "AB12 ",
        "Straße",
        "Teststr. ",
        "eyJ",
        "bearer ",
        "-----BEGIN PRIVATE KEY----- ",
    ]
    texts = [f"{fragment * 100_000}, ann@example.org" for fragment in fragments]
    assert [values[-1] for values in extract_pii_values(spark, texts)] == [
        ("email", "ann@example.org")
    ] * len(fragments)


def test_redaction_replaces_only_pii(spark):
    clean_texts = [*EDGE_CASE_TEXTS, prose(random.Random(2), 500)]
    text = "é😀 ann@192.0.2.1 paid with 4242 4242 4242 4242; call +1 (202) 555-0100."
    redacted = [
        row.text
        for row in collect_sorted(
            redact(make_documents_df(spark, [text, *clean_texts]))
        )
    ]
    assert redacted == ["é😀 [EMAIL] paid with [CARD]; call [PHONE].", *clean_texts]
