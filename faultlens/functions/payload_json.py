"""Strict inspection of a JSON request body (RFC 8259).

Spark's ``parse_json`` rejects repeated keys (the service keeps the last one)
and ignores text after the first value (the service rejects it), so the body
is parsed with Python's ``json`` module inside an Arrow-batched pandas UDF.
Only the parse runs in Python; the size check, the rule chain and the email
pattern stay JVM-side.  Numbers keep the text they were written with.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_FIELDS = ("kind", "value", "json", "falsy")

PARSED_TYPE = T.StructType(
    [T.StructField("malformed", T.BooleanType())]
    + [
        T.StructField(f"{member}_{field}", T.BooleanType() if field == "falsy" else T.StringType())
        for member in ("name", "email")
        for field in MEMBER_FIELDS
    ]
)


class _Number:
    """A JSON number kept as the text it was written with."""

    __slots__ = ("text",)

    def __init__(self, text: str):
        self.text = text


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _kind(v) -> str:
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, _Number):
        return "number"
    if v is None:
        return "null"
    if isinstance(v, list):
        return "array"
    return "object"


class _Text(str):
    """A piece of finished JSON text."""


def _compact(v) -> str:
    """Compact JSON text of a parsed value, numbers as written; any depth is fine."""
    parts, left = [], [v]
    while left:
        v = left.pop()
        if isinstance(v, _Text):
            parts.append(v)
        elif isinstance(v, _Number):
            parts.append(v.text)
        elif isinstance(v, list):
            inner = [x for item in v for x in (_Text(","), item)][1:]
            left += [_Text("]"), *reversed(inner), _Text("[")]
        elif isinstance(v, dict):
            inner = [x for k, item in v.items() for x in (_Text(","), k, _Text(":"), item)][1:]
            left += [_Text("}"), *reversed(inner), _Text("{")]
        else:
            parts.append(json.dumps(v, ensure_ascii=False))
    return "".join(parts)


def _parse(body: str):
    """The value of a JSON text.

    The fast parser gives up on deep nesting.  The one in plain Python then takes over,
    whose depth is only bounded by the recursion limit.
    """
    decoder = json.JSONDecoder(parse_int=_Number, parse_float=_Number, parse_constant=_reject_constant)
    try:
        return decoder.decode(body)
    except RecursionError:
        decoder.parse_object, decoder.parse_array = json.decoder.JSONObject, json.decoder.JSONArray
        decoder.scan_once = json.scanner.py_make_scanner(decoder)
        limit = sys.getrecursionlimit()
        sys.setrecursionlimit(limit + 4 * len(body))
        try:
            return decoder.decode(body)
        finally:
            sys.setrecursionlimit(limit)


def _valid(text: str | None) -> str | None:
    """``text`` with lone surrogates, which UTF-8 can't hold, as replacement characters."""
    return text if text is None else re.sub("[\ud800-\udfff]", "\ufffd", text)


def _member(obj, key: str) -> tuple:
    """(kind, value, compact json, falsy) of one member of a top-level value."""
    if not isinstance(obj, dict) or key not in obj:
        return ("missing", None, None, True)
    v = obj[key]
    kind = _kind(v)
    if kind == "string":
        return (kind, _valid(v), _valid(v), v == "")
    if kind == "number":
        return (kind, v.text, v.text, float(v.text) == 0.0)
    if kind == "boolean":
        text = "true" if v else "false"
        return (kind, text, text, not v)
    if kind == "null":
        return (kind, None, None, True)
    return (kind, None, _valid(_compact(v)), False)


def inspect_body(body: str | None) -> tuple:
    """Parse one body: (malformed, name fields..., email fields...)."""
    if body is None or body == "":
        value = {}
    else:
        try:
            value = _parse(body)
        except ValueError:
            return (True,) + (None,) * (2 * len(MEMBER_FIELDS))
    if not isinstance(value, (dict, list)):
        return (True,) + (None,) * (2 * len(MEMBER_FIELDS))
    return (False,) + _member(value, "name") + _member(value, "email")


@F.pandas_udf(PARSED_TYPE)
def _inspect_bodies(bodies: pd.Series) -> pd.DataFrame:
    rows = [inspect_body(b) for b in bodies]
    return pd.DataFrame(rows, columns=[f.name for f in PARSED_TYPE.fields])


def inspect_json_body(body: Column) -> Column:
    """Struct with ``malformed`` and kind/value/json/falsy of name and email."""
    return _inspect_bodies(body)
