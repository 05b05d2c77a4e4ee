"""Text keys: canonical names, website hosts, phone digits, postal keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _norm_one(text):
    if text is None:
        return None
    out = " ".join(unicodedata.normalize("NFC", text).split()).lower()
    return out or None


@F.pandas_udf(T.StringType())
def _norm_udf(s: pd.Series) -> pd.Series:
    # Spelling variants repeat heavily, so normalise each distinct value once
    # per Arrow batch.
    uniques = s.dropna().unique()
    mapping = {v: _norm_one(v) for v in uniques}
    # A batch without any text must keep the object type to be sent back.
    return s.map(mapping, na_action="ignore").astype(object)


def norm(c) -> Column:
    """Canonical form of a name.

    Unicode NFC, white space trimmed at both ends and inner runs collapsed to
    one space, then full Unicode lower case; an empty result becomes NULL.
    Composition has no JVM built-in, so this runs as an Arrow-batched pandas
    UDF that maps each distinct value of a batch once.
    """
    from pyspark.sql import SparkSession

    from tierline.session import ship_package

    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    c = F.col(c) if isinstance(c, str) else c
    return _norm_udf(c.cast("string"))


def strip_ws(c) -> Column:
    """Text with white space (any Unicode space) removed at both ends."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def is_blank(c) -> Column:
    """NULL or only white space."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | (F.regexp_replace(c, r"(?U)\s+", "") == "")


def website_host(c) -> Column:
    """Host of a website address, lower case and without one leading ``www.``.

    The text is trimmed; the host is what follows the first ``://`` (or the
    whole text when there is none) up to the first ``/``, ``:``, ``?`` or
    ``#``.  Empty hosts give NULL.
    """
    c = F.trim(F.col(c) if isinstance(c, str) else c)
    rest = F.regexp_extract(c, r"(?s)^(?:.*?://)?(.*)$", 1)
    host = F.lower(F.regexp_extract(rest, r"^([^/:?#]*)", 1))
    host = F.regexp_replace(host, r"^www\.", "")
    return F.when(host != "", host)


def phone_digits(c) -> Column:
    """The digits of a phone number, every other character removed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"[^0-9]", "")


def postal_key(c) -> Column:
    """Postal code without any white space, upper case; NULL when empty."""
    c = F.col(c) if isinstance(c, str) else c
    key = F.upper(F.regexp_replace(c, r"(?U)\s+", ""))
    return F.when(key != "", key)
