"""Masking and hashing for personal data. Nulls are preserved, and lengths are in code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    encode,
    left,
    length,
    lit,
    right,
    sha2,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

# Suffix for masked emails, and the padding that replaces the middle of other masked strings.
EMAIL_MASK = "XXX@XXXX.com"
MASK_PADDING = "XXXXXXX"

# Stored hashes are the SHA-256 of the identifier in this encoding, truncated to this many input bytes.
HASH_INPUT_BYTES = 200
HASH_INPUT_ENCODING = "UTF-16LE"


def mask_email(email: str) -> Column:
    """Mask an email address, keeping its first character and appending a fixed suffix."""
    return concat(substring(email, 1, 1), lit(EMAIL_MASK))


def mask_partial(
    text: str, prefix: int = 2, padding: str = MASK_PADDING, suffix: int = 2
) -> Column:
    """Replace the middle of a string with fixed padding, or all of it if it is too short to mask."""
    masked = concat(left(text, lit(prefix)), lit(padding), right(text, lit(suffix)))
    return when(length(text) <= prefix + suffix, padding).otherwise(masked)


def identifier_hash(identifier: str) -> Column:
    """Return the 32-byte digest stored in place of a tax number or government id.

    The hash is unsalted so that equal identifiers can be matched. Short identifiers can therefore
    be brute-forced: treat the result as pseudonymized, not anonymized.
    """
    encoded = encode(identifier, HASH_INPUT_ENCODING)
    return unhex(sha2(substring(encoded, 1, HASH_INPUT_BYTES), 256))


def to_hex(digest: str) -> Column:
    """Format a digest as lowercase hex."""
    return translate(F.hex(digest), "ABCDEF", "abcdef")


def seeded_hash(key_col: str, seed: int, purpose: str) -> Column:
    """Return a uniformly distributed bigint that depends only on the key, seed and purpose."""
    return xxhash64(lit(f"{seed}:{purpose}"), key_col)
