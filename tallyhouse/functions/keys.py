"""Deterministic keys derived from a row's own values, so they are stable across rebuilds and need no lookup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Recipient key prefixes, and the fallback key for payments with no recipient id.
PERSON_PREFIX = "PHYS:"
HOSPITAL_PREFIX = "HOSP:"
PROVIDER_PREFIX = "NPI:"
UNKNOWN_RECIPIENT = "UNKNOWN"

# Separator and null placeholder used when concatenating the parts of a surrogate key.
PART_SEPARATOR = "||"
NULL_PLACEHOLDER = "~"


def person_key(profile_id: Column | str) -> Column:
    """Return a person's recipient key, or null if the profile id is null."""
    return F.concat(F.lit(PERSON_PREFIX), profile_id)


def recipient_key(
    profile_id: Column | str, hospital_id: Column | str, npi: Column | str
) -> Column:
    """Return the first non-null id, prefixed with its type to avoid collisions between id types."""
    return F.coalesce(
        person_key(profile_id),
        F.concat(F.lit(HOSPITAL_PREFIX), hospital_id),
        F.concat(F.lit(PROVIDER_PREFIX), npi),
        F.lit(UNKNOWN_RECIPIENT),
    )


def surrogate_key(*parts: Column | str) -> Column:
    """Return the SHA-256 hex digest of a business key. The result is never null."""
    string_parts = [
        (F.col(part) if isinstance(part, str) else part).cast("string")
        for part in parts
    ]
    return F.sha2(
        F.array_join(F.array(*string_parts), PART_SEPARATOR, NULL_PLACEHOLDER), 256
    )


def unknown_member_key() -> Column:
    """Return the surrogate key used by fact rows with a missing dimension value."""
    return surrogate_key(F.lit(None))


def compact_key(key: Column | str) -> Column:
    """Encode a surrogate key as binary, halving its size for joins and grouping. Other strings stay distinct."""
    key = F.col(key) if isinstance(key, str) else key
    is_digest = key.rlike(r"\A[0-9a-f]{64}\z")
    return F.when(is_digest, F.concat(F.lit(b"#"), F.unhex(key))).otherwise(
        F.concat(F.lit(b":"), key.cast("binary"))
    )
