"""Lenient typing of text fields.

On-time files carry every field as text, with outer spaces, decimal renderings
of integers (``-5.00``) and junk (``NA``, ``12d``). The lenient integer rule:

* trim outer spaces (only the space character; a tab is not trimmed);
* text made of an optional sign, digits, and optionally a point followed by
  digits becomes its integer part, truncated toward zero (``'-3.9'`` -> -3,
  ``'.5'`` -> 0, ``'5.'`` -> 5, ``'0630'`` -> 630);
* anything else (``'NA'``, ``'1e3'``, ``'1.2.3'``, ``''``, ``'-'``, a value
  beyond 32 bits) is NULL.

The rule is expressed with a substring and ``try_cast`` so it behaves the same
whether the session runs with ANSI mode on or off. Whole numbers, also with the
fraction ``.00``, are most of what the files hold and are cast at once; only other
text pays for a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number with at least one digit or a point: sign, digits, optional fraction.
_NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]*)\z"


def trim_text(col: Column | str) -> Column:
    """Strip outer spaces (not tabs) from a text column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c)


def _lenient_integer(col: Column | str, kind: str, trimmed: bool) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    s = c if trimmed else F.trim(c)
    # Sign and integer digits, before any point; an empty integer part reads as 0.
    head = F.substring_index(s, ".", 1)
    digits = F.when(head.isin("", "+", "-"), F.lit("0")).otherwise(head)
    number = F.when(s.rlike(_NUMBER_TEXT), digits.try_cast(kind))
    # The cast alone decides on '630' and '-5.00'. It would skip spaces and control
    # characters around the digits, so both ends are looked at first.
    fraction = F.when(s.endswith(".00"), 3).otherwise(0)
    whole = F.octet_length(head) + fraction == F.octet_length(s)
    bare = (s >= "+") & (s < ":") & F.substring(head, -1, 1).isin(*"0123456789")
    return F.when(whole & bare, head.try_cast(kind)).otherwise(number)


def lenient_int(col: Column | str, *, trimmed: bool = False) -> Column:
    """Type text as a 32-bit integer under the lenient rule (NULL when unreadable)."""
    return _lenient_integer(col, "int", trimmed)


def lenient_long(col: Column | str, *, trimmed: bool = False) -> Column:
    """As :func:`lenient_int`, for 64-bit integers."""
    return _lenient_integer(col, "bigint", trimmed)


def strict_date(col: Column | str) -> Column:
    """Read trimmed ``yyyy-MM-dd`` text as a date; anything else (or an impossible day) is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    s = F.trim(c)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(s, "yyyy-MM-dd"))
