"""A plain-Python decoder of message payloads, used as the test's brute force.

It applies the decoding rules one message at a time with the standard json
module, independently of Spark's JSON reader.
"""

from __future__ import annotations

import datetime as dt
import json
import re

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$")


def _reject_constant(name):
    raise ValueError(name)


def parse_object(raw: bytes | None):
    """The payload as a dict, or None unless it is exactly one JSON object."""
    if raw is None:
        return None
    try:
        text = bytes(raw).decode("utf-8")
        obj = json.loads(text, parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def to_timestamp(v):
    if _is_number(v) and isinstance(v, int):
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=v)
    if isinstance(v, str):
        try:
            t = dt.datetime.fromisoformat(v)
        except ValueError:
            return None
        if t.tzinfo is not None:
            t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return t
    return None


def convert(v, kind: str):
    if v is None:
        return None
    if kind == "string":
        return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
    if kind == "double":
        return float(v) if _is_number(v) else None
    if kind == "int":
        return v if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31 else None
    if kind == "timestamp":
        return to_timestamp(v)
    raise ValueError(kind)


def decode(raw, fields: list[tuple[str, str]]) -> list:
    obj = parse_object(raw)
    if obj is None:
        return [None] * len(fields)
    return [convert(obj.get(name), kind) for name, kind in fields]


def fault(raw, fields: list[tuple[str, str]]) -> str | None:
    """First fault of a payload: unparseable, missing_field, bad_type, else None."""
    obj = parse_object(raw)
    if obj is None:
        return "unparseable"
    if any(name not in obj for name, _ in fields):
        return "missing_field"
    for name, kind in fields:
        v = obj[name]
        if v is None:
            continue
        if name == "location":
            ok = isinstance(v, (str, list))
        elif kind == "string":
            ok = isinstance(v, str)
        elif kind == "double":
            ok = _is_number(v)
        elif kind == "int":
            ok = isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31
        else:
            ok = isinstance(v, str) and bool(ISO.match(v))
        if not ok:
            return "bad_type"
    return None


def unknown_field(raw, fields) -> bool:
    obj = parse_object(raw)
    return obj is not None and any(k not in {n for n, _ in fields} for k in obj)
