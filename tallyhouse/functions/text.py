"""Free-text normalization: whitespace, company names and yes/no flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legal entity and country suffixes, in the order they are stripped from the end of a name.
LEGAL_SUFFIXES = (
    r"LLC",
    r"INC\.?",
    r"L\.?P\.?",
    r"CORP(ORATION)?",
    r"CO\.?",
    r"LTD\.?",
    r"U\.?S\.?A?\.?",
)

# The first suffix stripped is the last in the name, so reversing the order lets one match cover them all.
_LEGAL_SUFFIX_PATTERN = (
    r"(?=[,\s])"
    + "".join(rf"(?:,?\s+{suffix})?" for suffix in reversed(LEGAL_SUFFIXES))
    + r"\z"
)


def blank_to_null(text: Column | str) -> Column:
    """Trim spaces and convert empty strings to null. Tabs and line feeds are preserved."""
    return F.nullif(F.trim(text), F.lit(""))


def fold_case(text: Column | str) -> Column:
    """Trim and uppercase a string for case-insensitive matching."""
    return F.upper(F.trim(text))


def normalize_company(name: Column | str) -> Column:
    """Uppercase a company name and strip its legal suffixes. Blank names become null.

    Each suffix is stripped at most once, in ``LEGAL_SUFFIXES`` order: ``Zorvex USA, LLC`` becomes ``ZORVEX``,
    while ``Zorvex Inc Co`` becomes ``ZORVEX INC``.
    """
    return F.trim(
        F.regexp_replace(F.upper(blank_to_null(name)), _LEGAL_SUFFIX_PATTERN, "")
    )


def yes_no(flag: Column | str) -> Column:
    """Parse Yes/Y as true and No/N as false, ignoring case. Any other value becomes null."""
    normalized = fold_case(flag)
    return F.when(normalized.isin("YES", "Y"), True).when(
        normalized.isin("NO", "N"), False
    )
