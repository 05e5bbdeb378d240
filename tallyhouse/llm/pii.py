"""Detect and redact personally identifiable information (PII).

A single Aho-Corasick pass finds the anchors: at-signs, digits, URL schemes and cues such as "password". At each
anchor, a small parser for that kind of PII expands to the value's boundaries and validates it. A parser never
rescans text it has consumed, so its matches don't overlap and the running time stays linear.

Texts are never truncated. Duplicate rows get identical results, empty input produces empty output,
and an input column with the same name as an output column is overwritten.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import chunked_udf, sanitize_text, with_struct_fields
from tallyhouse.llm.spans import with_spans_replaced


@dataclass(frozen=True)
class _Parser:
    """Rules for extracting a value at an anchor.

    The value starts where the run of ``leftwards`` characters before the anchor starts. If ``is_cue`` is set,
    the anchor must start a word and the value follows it. The ``shape`` regex must match from there; its
    capture group, if it has one, is the value.

    A candidate may fail validation only because it includes adjacent text, such as a card's expiry date.
    In that case ``parts`` returns the span of each value within it, and these are reported as ``part_kind``.
    """

    kind: str
    anchors: Iterable[str]
    shape: str
    is_valid: Callable[[str], bool] = bool
    leftwards: str = ""
    is_cue: bool = False
    parts: Callable[[str], Iterable[tuple[int, int]]] | None = None
    part_kind: str = ""


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ipv4(value: str) -> bool:
    return all(
        len(octet := raw.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for raw in value.split(".")
    )


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    # Shorter forms are more often slices or scoped names in source code.
    return len(re.findall("[^:]+", value)) >= 3 and bool(_extract_digits(value))


def _is_card(value: str) -> bool:
    if len(value) < 12 or not 12 <= len(digits := _extract_digits(value)) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def _is_iban(value: str) -> bool:
    code = value.replace(" ", "")
    return (
        len(code) >= 15
        and int("".join(str(int(char, 36)) for char in code[4:] + code[:4])) % 97 == 1
    )


def _make_digit_count_validator(
    min_digits: int, max_digits: float
) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


def _make_longest_prefix_matcher(
    is_valid: Callable[[str], bool],
) -> Callable[[str], list[tuple[int, int]]]:
    def match_longest_prefix(candidate: str) -> list[tuple[int, int]]:
        ends = (
            separator.start()
            for separator in _SEPARATOR_PATTERN.finditer(
                candidate, 0, _MAX_NUMBER_LENGTH
            )
        )
        return [(0, end) for end in ends if is_valid(candidate[:end])][-1:]

    return match_longest_prefix


def _find_formatted_cards(candidate: str) -> Iterator[tuple[int, int]]:
    prev_end = 0
    for match in _FORMATTED_CARD_PATTERN.finditer(candidate):
        if match.start() >= prev_end and _is_card(match[1]):
            prev_end = match.end(1)
            yield match.span(1)


_SEPARATOR_PATTERN = re.compile(r"\b[ .(-]* ")
# Upper bound on the length of a formatted phone or account number.
_MAX_NUMBER_LENGTH = 64
# Matches card issuer prefixes and the standard digit groupings printed on cards.
_FORMATTED_CARD_PATTERN = re.compile(
    r"\b(?=[3-6]|2[2-7])(?=([0-9]{15,16}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})\b)"
)

# Street types follow the name in English, precede it in French and Spanish, and are suffixed to it in German.
_ENGLISH_STREETS = "Street|Avenue|Road|Boulevard|Lane|Ave|Rd|Blvd"
_FRENCH_STREETS = "rue|avenue|boulevard|impasse|quai"
_SPANISH_STREETS = ("calle", "avenida", "paseo")
_GERMAN_STREETS = ("straße", "strasse", "str.", "gasse", "allee")
_NAME_PATTERN = r"[A-ZÀ-ÖØ-Þ][\w'-]{0,30}+"
_ROMANCE_NAME_PATTERN = rf"(?:(?:de|del|des|du|la|las|los) |[dl]'){{0,2}}{_NAME_PATTERN}(?: {_NAME_PATTERN}){{0,2}}"

# Text allowed between a cue and its value, as in "Account no.: ".
_CUE_SUFFIX_PATTERN = r"(?i: ?(?:number|no\.?|#))?(?: is)?[ :=.]{1,4}"

_PARSERS = (
    _Parser(
        "email",
        ["@"],
        r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        leftwards=string.ascii_letters + string.digits + "._%+-",
    ),
    _Parser(
        "ip",
        [f".{digit}" for digit in string.digits],
        r"[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4,
        string.digits,
    ),
    _Parser(
        "card",
        string.digits,
        "[0-9](?:[ -]?[0-9])++",
        _is_card,
        parts=_find_formatted_cards,
        part_kind="likely_card",
    ),
    _Parser(
        "phone",
        ["+"],
        r"\+[0-9][ ().0-9-]+[0-9]",
        _make_digit_count_validator(9, 15),
        parts=_make_longest_prefix_matcher(_make_digit_count_validator(9, 15)),
        part_kind="likely_phone",
    ),
    _Parser(
        "ipv6", [":"], r"[0-9A-Za-z:]++", _is_ipv6, string.ascii_letters + string.digits
    ),
    _Parser("credentials", ["://"], r"://([^\s/:@]++:[^\s/@]++)@"),
    _Parser(
        "secret",
        [
            "password",
            "passwd",
            "secret",
            "token",
            "api_key",
            "api-key",
            "apikey",
            "access_key",
        ],
        r"""["']? {0,3}[:=] {0,3}["']?([\w!#$%&*+/=@^~-]{8,}+(?:\.[\w-]++)*+)""",
        _make_digit_count_validator(1, float("inf")),
        is_cue=True,
    ),
    _Parser(
        "secret",
        ["bearer "],
        r"[\w+/=~-]{20,}+(?:\.[\w-]++)*+",
        _make_digit_count_validator(1, float("inf")),
        is_cue=True,
    ),
    # Keys with a known issuer prefix, JSON Web Tokens, and PEM blocks.
    _Parser(
        "key",
        ["akia", "ghp_", "gho_", "xoxb-", "xoxp-", "sk_live_", "eyj", "-----begin "],
        r"(?<![\w-])(?:AKIA[A-Z0-9]{16}\b|(?:gh[po]_|xox[bp]-|sk_live_)[\w-]{20,}+|eyJ[\w-]++\.eyJ[\w-]++\.[\w-]++"
        r"|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w\s+/=\\]++-----END [A-Z ]{0,20}PRIVATE KEY-----)",
    ),
    _Parser(
        "iban",
        [
            letter + digit
            for letter in string.ascii_lowercase
            for digit in string.digits
        ],
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _is_iban,
        leftwards=string.ascii_uppercase,
        parts=_make_longest_prefix_matcher(_is_iban),
        part_kind="iban",
    ),
    _Parser(
        "ssn",
        ["ssn", "social security"],
        _CUE_SUFFIX_PATTERN
        + r"((?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4})\b",
        is_cue=True,
    ),
    _Parser(
        "account",
        ["account", "acct"],
        _CUE_SUFFIX_PATTERN + r"([0-9]{6,17})\b",
        is_cue=True,
    ),
    _Parser(
        "local_phone",
        ["tel", "telephone", "phone", "mobile", "fax"],
        _CUE_SUFFIX_PATTERN + r"(\(?[0-9][ ()/.0-9-]{5,24}[0-9])",
        _make_digit_count_validator(7, 15),
        is_cue=True,
    ),
    _Parser(
        "address",
        [digit + separator for digit in string.digits for separator in (" ", ", ")],
        rf"\b[0-9]{{1,5}},? (?:(?:{_NAME_PATTERN} ){{1,3}}(?:{_ENGLISH_STREETS})\b|(?i:{_FRENCH_STREETS}) {_ROMANCE_NAME_PATTERN})",
        leftwards=string.digits,
    ),
    _Parser(
        "address",
        [f"{street} " for street in _SPANISH_STREETS + _GERMAN_STREETS],
        rf"\b(?:(?i:{'|'.join(_SPANISH_STREETS)}) {_ROMANCE_NAME_PATTERN},?"
        rf"|[A-ZÄÖÜ][\w-]{{2,40}}(?i:{'|'.join(map(re.escape, _GERMAN_STREETS))})) [0-9]{{1,3}}[a-z]?\b",
        leftwards=string.ascii_letters + "ÄÖÜäöüß-",
    ),
)

PII_KINDS = tuple(
    dict.fromkeys(
        [p.kind for p in _PARSERS] + [p.part_kind for p in _PARSERS if p.parts]
    )
)


def with_pii_spans(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``pii_spans``: each match's ``kind``, ``start`` and ``end``, sorted by start and then ``PII_KINDS`` order.

    Within a kind, the leftmost, longest candidate is selected. A card or phone number embedded in a longer
    run of digits is a ``likely_card`` or ``likely_phone``. An ``address`` is a street with its house number.
    Spans of different kinds may overlap. A null text has no spans. No shuffle is required.
    """

    def find_spans(texts: pa.Array) -> list[list]:
        return [[spans for _, spans in _scan_texts(texts)]]

    return_schema = "pii_spans array<struct<kind:string, start:long, end:long>>"
    return with_struct_fields(
        documents,
        chunked_udf(documents.sparkSession, find_spans, return_schema)(
            sanitize_text(text)
        ),
    )


def redact(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace each PII value with its kind, such as ``[EMAIL]``, merging overlapping spans. A null text stays null."""

    def redact_texts(texts: pa.Array) -> list[str | None]:
        return [
            with_spans_replaced(
                doc_text,
                [(start, end, f"[{kind.upper()}]") for kind, start, end in spans],
            )
            for doc_text, spans in _scan_texts(texts)
        ]

    redacted = chunked_udf(documents.sparkSession, redact_texts, "string")(
        sanitize_text(text)
    )
    return with_struct_fields(
        documents, F.struct(F.coalesce(redacted, F.col(text)).alias(text))
    )


def _scan_texts(texts: pa.Array) -> Iterator[tuple[str, list[tuple[str, int, int]]]]:
    for text, lowercase_text in zip(
        texts.to_pylist(), pc.ascii_lower(texts).to_pylist(), strict=True
    ):
        yield text, _find_pii_spans(text, lowercase_text)


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for parser_index, parser in enumerate(_PARSERS):
        for anchor in parser.anchors:
            automaton.add_word(
                anchor, (parser_index, len(anchor), parser, re.compile(parser.shape))
            )
    automaton.make_automaton()
    return automaton


def _find_pii_spans(text: str, lowercase_text: str) -> list[tuple[str, int, int]]:
    spans, parser_offsets = [], [0] * len(_PARSERS)
    for last_index, (
        parser_index,
        anchor_length,
        parser,
        pattern,
    ) in _build_anchor_automaton().iter(lowercase_text):
        start, min_start = last_index + 1 - anchor_length, parser_offsets[parser_index]
        if start < min_start:
            continue
        if parser.is_cue:
            if start and text[start - 1].isalpha():
                continue
            start += anchor_length
        while start > min_start and text[start - 1] in parser.leftwards:
            start -= 1
        if match := pattern.match(text, start):
            parser_offsets[parser_index] = match.end()
            start, end = match.span(pattern.groups)
            if parser.is_valid(candidate := text[start:end]):
                spans.append((parser.kind, start, end))
            elif parser.parts:
                spans += [
                    (parser.part_kind, start + part_start, start + part_end)
                    for part_start, part_end in parser.parts(candidate)
                ]
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))
