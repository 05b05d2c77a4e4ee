"""Decoding of API response bodies with the exact text of every value.

Spark's JSON reader re-prints numbers it copies into a string column
(``45.2470760`` becomes ``45.247076``), which would change landed raw text.
This decoder keeps each number's literal text and its JSON kind, so a landed
field holds exactly what the API sent.  It is a per-body helper run inside
``mapInPandas``; grouping, joining and writing stay in Spark.
"""

from __future__ import annotations

import json


class JsonNumber(str):
    """A JSON number kept as its literal text."""

    integer = False


class JsonInteger(JsonNumber):
    integer = True


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def loads(text: str):
    """Parse strict JSON, keeping numbers as :class:`JsonNumber` text."""
    return json.loads(text, parse_float=JsonNumber, parse_int=JsonInteger,
                      parse_constant=_reject_constant)


def kind(value) -> str:
    """JSON kind of a decoded value; integers are told apart from other numbers."""
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, JsonNumber):
        return "integer" if value.integer else "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, dict):
        return "object"
    return "array"


def dumps(value) -> str:
    """Compact JSON text of a decoded value, numbers as originally written."""
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, JsonNumber):
        return str(value)
    if isinstance(value, str):
        return json.dumps(value, ensure_ascii=False)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{dumps(v)}"
                              for k, v in value.items()) + "}"
    return "[" + ",".join(dumps(v) for v in value) + "]"


def as_text(value) -> str | None:
    """Field value as landed text: strings and numbers verbatim, NULL as None."""
    if value is None:
        return None
    if isinstance(value, str):
        return str(value)
    return dumps(value)


def decode_body(body: str | None) -> tuple[str, list[dict]]:
    """Classify a body and return its records.

    ``array`` (a JSON array whose elements are all objects), ``object`` (one
    object, one record) or ``invalid`` (missing, malformed or any other
    shape, no records).
    """
    if body is None:
        return "invalid", []
    try:
        doc = loads(body)
    except ValueError:
        return "invalid", []
    if isinstance(doc, dict):
        return "object", [doc]
    if isinstance(doc, list) and all(isinstance(e, dict) for e in doc):
        return "array", doc
    return "invalid", []
