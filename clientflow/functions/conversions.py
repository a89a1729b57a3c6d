"""Text-to-type conversions of the silver layer, as JVM-side column expressions.

Every conversion returns null for text that breaks its rule, so validation is a
null test and nothing throws under ANSI mode.

Numbers are parsed by ``try_cast``, which takes more than the rules do: blanks
and control characters around a number, and for money exponents and digits of
other scripts. Looking at a text's ends and for those few characters rules
them out at a fraction of what a regular expression costs on every row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_CLIENT_ID = 4294967295
MAX_PRODUCT_CHARS = 100
MAX_DIRECTION_CHARS = 3


def trim_spaces(col: Column) -> Column:
    """Remove outer space characters only (tabs and other blanks are kept)."""
    return F.trim(col)


def _between_ends(text: Column, first: str, last: str) -> Column:
    """Whether a text begins with a character from ``first`` up to 9 and ends with one from ``last`` up to 9."""
    return (text >= first) & (text < ":") & F.substring(text, -1, 1).between(last, "9")


def to_client_id(raw: Column) -> Column:
    """ASCII digits, value 0..4294967295, leading zeros allowed; else null."""
    t = trim_spaces(raw)
    value = F.when(_between_ends(t, "0", "0"), t.try_cast("bigint"))
    return F.when(value <= F.lit(MAX_CLIENT_ID), value)


def to_month(raw: Column) -> Column:
    """Optionally signed ASCII digits fitting a 32-bit int; else null."""
    t = trim_spaces(raw)
    return F.when(_between_ends(t, "+", "0"), t.try_cast("int"))


def to_boolean(raw: Column) -> Column:
    """True exactly for 'true' in any case with outer spaces; null stays null."""
    return F.lower(trim_spaces(raw)) == F.lit("true")


def normalize_amount_text(raw: Column) -> Column:
    """Drop every space and turn every comma into a dot."""
    return F.replace(F.replace(raw, F.lit(" "), F.lit("")), F.lit(","), F.lit("."))


def to_amount(raw: Column) -> Column:
    """Exact money in decimal(18,2), rounded half away from zero; null when invalid.

    Valid text is an optional sign and digits with at most one dot and at least
    one digit; exponents, currency signs and NaN are rejected.
    Values whose rounded magnitude reaches 10^16 overflow decimal(18,2) and
    become null through ``try_cast``.
    """
    t = normalize_amount_text(raw)
    ascii_only = F.octet_length(t) == F.char_length(t)
    ok = _between_ends(t, "+", ".") & ascii_only & ~t.contains("e") & ~t.contains("E")
    return F.when(ok, t.try_cast("decimal(18,2)"))


def normalize_direction(raw: Column) -> Column:
    """Trim and upper-case the direction text."""
    return F.upper(trim_spaces(raw))


def stored_product(raw: Column) -> Column:
    return trim_spaces(raw)
