"""Tests for parsing, cleansing and key functions. Names are fictional and many values are intentionally malformed."""

import hashlib
import itertools
import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.keys import recipient_key, surrogate_key, unknown_member_key
from tallyhouse.functions.parsing import parse_date, parse_money, parse_whole_number
from tallyhouse.functions.payments import is_deletion
from tallyhouse.functions.text import (
    LEGAL_SUFFIXES,
    blank_to_null,
    normalize_company,
    yes_no,
)
from tests.support import make_df


def apply_column_function(spark, column_fn, inputs) -> dict:
    df = make_df(spark, [(text,) for text in inputs], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


@pytest.mark.usefixtures("either_mode")
def test_parse_money_rounds_to_cents_or_returns_null(spark):
    valid = {
        "12": "12",
        " 2.345\t": "2.35",
        "-2.345": "-2.35",
        "+8.": "8",
        ".5": ".5",
        "1.25E3": "1250",
    }
    valid |= {
        "9999999999999999.99": "9999999999999999.99",
        "1e-99999": "0",
        "0e99999": "0",
    }
    invalid = [
        "",
        " ",
        ".",
        "N/A",
        "1,234.50",
        "$12",
        "1 2",
        "٣",
        "NaN",
        "1e99999999",
        "9999999999999999.995",
        None,
    ]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert apply_column_function(spark, parse_money, expected) == expected


@pytest.mark.usefixtures("either_mode")
def test_parse_whole_number_truncates_fractions(spark):
    expected = {
        "3": 3,
        " 3 ": 3,
        "3.7": 3,
        "-3.7": -3,
        "+007": 7,
        "2147483647.9": 2147483647,
    }
    expected |= dict.fromkeys(["", "FY24", "1e3", "2147483648", "٣", "--1", None])
    assert apply_column_function(spark, parse_whole_number, expected) == expected


@pytest.mark.usefixtures("either_mode")
def test_parse_date_requires_valid_mm_dd_yyyy(spark):
    expected = {
        "02/29/2024": date(2024, 2, 29),
        "12/31/9999": date(9999, 12, 31),
        "01/02/0024": date(24, 1, 2),
    }
    expected |= dict.fromkeys(["02/29/2023", "13/01/2024", "2/3/2024", "2024-02-03"])
    expected |= dict.fromkeys([" 02/03/2024", "02/03/2024\n", None])
    assert apply_column_function(spark, parse_date, expected) == expected


def test_blank_to_null_trims_only_spaces(spark):
    expected = {
        " a b ": "a b",
        "a\t": "a\t",
        "\n": "\n",
        "  ": None,
        "": None,
        None: None,
    }
    assert apply_column_function(spark, blank_to_null, expected) == expected


def test_normalize_company_strips_each_legal_suffix_once_in_order(spark):
    expected = {
        "Zorvex USA, LLC": "ZORVEX",
        " zorvéx inc. ": "ZORVÉX",
        "Zorvex-Quill U.S. LLC": "ZORVEX-QUILL",
        "Zorvex Co., Inc.": "ZORVEX",
        "Zorvex Inc Co": "ZORVEX INC",
        "Zorvex, LLC.": "ZORVEX, LLC.",
        "Zorvex and Company": "ZORVEX AND COMPANY",
        "Inc": "INC",
        " ": None,
    }
    assert apply_column_function(spark, normalize_company, expected) == expected


def test_normalize_company_matches_sequential_suffix_removal(spark):
    def strip_suffixes(name):
        for suffix in LEGAL_SUFFIXES:
            name = re.sub(rf",?\s+{suffix}\Z", "", name)
        return name.strip(" ")

    endings = [
        "",
        " LLC",
        ", INC.",
        "\tL.P",
        " CORP",
        ",  CO.",
        " LTD",
        " , USA",
        " U.S.",
        ",",
        "CO",
        " X",
    ]
    names = {"A" + "".join(parts) for parts in itertools.product(endings, repeat=3)}
    assert apply_column_function(spark, normalize_company, names) == {
        name: strip_suffixes(name) for name in names
    }


def test_yes_no_returns_boolean_or_null(spark):
    expected = {
        "Yes": True,
        " y ": True,
        "NO": False,
        "n": False,
        "maybe": None,
        "": None,
        None: None,
    }
    assert apply_column_function(spark, yes_no, expected) == expected


def test_is_deletion_ignores_case_but_not_padding(spark):
    expected = {
        "DELETE": True,
        "Delete": True,
        "DELETE ": False,
        "NEW": False,
        None: False,
    }
    assert apply_column_function(spark, is_deletion, expected) == expected


def test_recipient_keys_do_not_collide_across_recipient_types(spark):
    ids = [("7", "7", "7"), (None, "7", "7"), (None, None, "7"), (None, None, None)]
    df = make_df(spark, ids, "person string, hospital string, number string")
    keys = [row[0] for row in df.select(recipient_key(*df.columns)).collect()]
    assert keys == ["PHYS:7", "HOSP:7", "NPI:7", "UNKNOWN"]


def test_surrogate_key_is_sha256_of_concatenated_columns(spark):
    df = make_df(
        spark, [("é", None, date(2024, 2, 3))], "name string, missing string, day date"
    )
    keys = df.select(
        surrogate_key("name"), surrogate_key("missing", "day"), unknown_member_key()
    ).first()
    assert list(keys) == [
        hashlib.sha256(text.encode()).hexdigest()
        for text in ("é", "~||2024-02-03", "~")
    ]
