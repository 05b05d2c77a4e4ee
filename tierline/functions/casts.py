"""Lenient casts from raw text.

Raw records arrive as text.  A conform step reads numbers and dates out of it
and turns anything malformed into NULL instead of failing the run.  The rules
are spelled out as regular expressions so the result does not depend on the
session's ANSI setting or on engine-specific leniency (such as a trailing
``f`` on a float or a missing day in a date).
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with an optional exponent, or NaN / Infinity, with optional
# surrounding spaces.
FLOAT_TEXT = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*$"

# yyyy, yyyy-M or yyyy-M-d, alone or followed by 'T' or a space and more text.
DATE_TEXT = r"^\s*[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2})?)?([T ].*)?$"
DATE_PART = r"^\s*([0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2})?)?)"

# A snapshot label: exactly yyyy-MM-dd ("$" would also accept a final line feed).
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?![\s\S])"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def lenient_float(c) -> Column:
    """Text to a 32-bit float; NULL unless the whole text is a number."""
    c = _col(c).cast("string")
    return F.when(c.rlike(FLOAT_TEXT), _strip(c).try_cast("float"))


def lenient_double(c) -> Column:
    """As :func:`lenient_float` but to a 64-bit double."""
    c = _col(c).cast("string")
    return F.when(c.rlike(FLOAT_TEXT), _strip(c).try_cast("double"))


def lenient_date(c) -> Column:
    """Text to a date: ``yyyy[-M[-d]]`` optionally followed by a time part."""
    c = _col(c).cast("string")
    return F.when(c.rlike("(?s)" + DATE_TEXT),
                  F.regexp_extract(c, DATE_PART, 1).try_cast("date"))


def iso_date(c) -> Column:
    """A ``yyyy-MM-dd`` label as a DATE, NULL when it is not a real date."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_TEXT), c.try_cast("date"))


def is_iso_date(text: str) -> bool:
    """Whether a label is a real ``yyyy-MM-dd`` date, as :func:`iso_date` reads it."""
    try:
        return bool(re.match(ISO_DATE_TEXT, text) and date.fromisoformat(text))
    except ValueError:
        return False


def cast_to(c, type_name: str) -> Column:
    """Cast raw text by a column-spec type name: string, float or date."""
    if type_name == "string":
        return _col(c).cast("string")
    if type_name == "float":
        return lenient_float(c)
    if type_name == "date":
        return lenient_date(c)
    raise ValueError(f"unknown column type {type_name!r}")


SPEC_TYPES = ("string", "float", "date")
