"""UUID helpers: normalize incoming ids to canonical form and generate deterministic ids from names."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from factloom.schema import Dimension

# Java matches an enumerated character class with a table lookup, which is three times as fast here as ranges.
_HEX_DIGIT = "[0123456789abcdef]"
_UUID_PATTERN = rf"\A{_HEX_DIGIT}{{8}}-{_HEX_DIGIT}{{4}}-{_HEX_DIGIT}{{4}}-{_HEX_DIGIT}{{4}}-{_HEX_DIGIT}{{12}}\z"


def canonical_id(spelling: Column) -> Column:
    """Normalize a UUID string to lowercase 8-4-4-4-12 format, or return null if it is malformed.

    Accepts uppercase digits, braces, a `urn:uuid:` prefix and any hyphenation.
    """
    stripped = F.btrim(
        F.replace(F.replace(spelling, F.lit("urn:")), F.lit("uuid:")), F.lit("{}")
    )
    digits = F.replace(stripped, F.lit("-"))
    hyphenated = F.regexp_replace(
        F.lower(digits), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
    return F.when(spelling.rlike(_UUID_PATTERN), spelling).when(
        digits.rlike(r"\A\p{XDigit}{32}\z"), hyphenated
    )


def generate_uuid(dimension: Dimension, name: Column) -> Column:
    """Return the UUIDv5 of `entity:<name>` or `attribute:<name>` in the OID namespace, or null for a null name.

    The id is deterministic, so a name gets the same id across sources, runs and task retries.
    """
    prefix = uuid.NAMESPACE_OID.bytes + f"{dimension.table}:".encode()
    # Slice the hex digest as binary to avoid decoding it for every substring.
    digits = F.sha1(F.concat(F.lit(prefix), name.cast("string").cast("binary"))).cast(
        "binary"
    )
    variant = F.translate(
        F.substring(digits, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab"
    ).cast("binary")
    hyphen = F.lit(b"-")
    return F.concat(
        F.substring(digits, 1, 8),
        hyphen,
        F.substring(digits, 9, 4),
        F.lit(b"-5"),
        F.substring(digits, 14, 3),
        hyphen,
        variant,
        F.substring(digits, 18, 3),
        hyphen,
        F.substring(digits, 21, 12),
    ).cast("string")


def uuid_for_name(dimension: Dimension, name: str) -> str:
    """Return the same id as `generate_uuid` for a single Python string."""
    return str(uuid.uuid5(uuid.NAMESPACE_OID, f"{dimension.table}:{name}"))
