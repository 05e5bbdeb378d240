"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession

from tests.support import make_df

# Synthetic languages, each defined by its common words and the syllables used to generate all other words.
LANGUAGES = {
    "ka": ("ka ki tu na".split(), "ka ki ku ta ti tu pa pi na mu".split()),
    "or": ("or el de les".split(), "or el les dre sho ber gol fen ré zö".split()),
    "ру": ("да но же по".split(), "да но же по ри ск вы ля чу бе".split()),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "?!",
    "12 34",
    "a",
    "\0nul\0 \x7f",
    "İstanbul ǅ ß ﬁ K e\u0301 \u0301",
    "😀 emoji\u00a0and\u2028separators\x85",
    "日本語のテキスト",
    "same same same same same same\nsame same same same same same",
    "x" * 70_000,
]


def prose(rng: random.Random, num_words: int, language: str = "ka") -> str:
    common_words, syllables = LANGUAGES[language]

    def generate_word() -> str:
        rare_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        return (rng.choice(common_words) if rng.random() < 0.35 else rare_word) + (
            "." if rng.random() < 0.1 else ""
        )

    return " ".join(generate_word() for _ in range(num_words))


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], lang: str | None = None
) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    rows = [(doc_id, text, lang) for doc_id, text in enumerate(texts)]
    return make_df(spark, rows, "doc_id long, text string, lang string").coalesce(2)


def collect_sorted(df: DataFrame) -> list[Row]:
    """Collect the rows, sorted by the first column."""
    return sorted(df.collect(), key=lambda row: row[0])


def tokenize_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text into words on non-alphanumeric ASCII characters."""
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
