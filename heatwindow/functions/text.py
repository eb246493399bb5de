"""Strict text and byte conversions for payloads.

A reading is a 32-bit signed decimal integer written with ASCII digits and an
optional sign. Nothing is trimmed: surrounding spaces, a trailing newline, a
decimal point, an exponent, non-ASCII digits or a byte-order mark all make the
payload malformed. ``try_cast`` alone would accept surrounding whitespace, so
the text must first match the whole pattern (``\\A`` and ``\\z`` anchor the
whole string; ``$`` would also match before a final newline).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The complete grammar of a reading: optional sign, then ASCII digits only.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def utf8_text(data: Column) -> Column:
    """Bytes decoded as UTF-8; null when null or not valid UTF-8."""
    return F.try_validate_utf8(data.cast("string"))


def utf8_bytes(text: Column) -> Column:
    """The UTF-8 bytes of a string."""
    return text.cast("binary")


def strict_int(text: Column) -> Column:
    """The integer a payload spells, or null unless it fully matches the grammar
    and fits a 32-bit signed integer."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def plain_decimal(number: Column) -> Column:
    """An integer as plain decimal text: no plus sign, no leading zeros."""
    return number.cast("string")
