"""Plain-Python versions of the jobs, row by row, to check the Spark plans against.

Tables are read with pyarrow, never with Spark, and every rule is restated here from the
job's description rather than imported from the library.
"""

from __future__ import annotations

import datetime as _dt
import json
import os
import re

import pyarrow.parquet as pq

INT64_MIN, INT64_MAX = -(2**63), 2**63 - 1
MIN_EPOCH, MAX_EPOCH = -62135596800, 253402300799


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


# ---------------------------------------------------------------------------------------
# Standard JSON


class _Repeated(Exception):
    pass


def _reject(name):
    raise ValueError(name)


def strict_value(text: str | None, allow_repeated: bool = True):
    """``(ok, value)``: the one standard JSON value in ``text``, or ``(False, None)``."""
    if text is None:
        return False, None

    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)) and not allow_repeated:
            raise _Repeated()
        return dict(items) if len(keys) == len(set(keys)) else {"__repeated__": items}

    try:
        return True, json.loads(text, object_pairs_hook=pairs, parse_constant=_reject)
    except (ValueError, _Repeated, RecursionError):
        return False, None


def json_kind(text: str | None) -> str:
    if text is None:
        return "null"
    if not text.strip():
        return "empty"
    ok, value = strict_value(text)
    if not ok:
        return "malformed"
    if isinstance(value, dict):
        return "object_repeated" if "__repeated__" in value else "object"
    return "array" if isinstance(value, list) else "scalar"


def object_members(text: str | None) -> list[tuple[str, object]] | None:
    """Top-level members of a payload that is a JSON object with distinct names, else None."""
    if json_kind(text) != "object":
        return None
    return list(json.loads(text).items())


# ---------------------------------------------------------------------------------------
# Path extraction: first of repeated names wins, single quotes and raw control characters
# inside strings accepted, text after the value ignored, strings without quotes, other
# values as JSON.


_SINGLE_QUOTED = re.compile(r"'((?:[^'\\]|\\.)*)'")


def _lenient(text: str):
    def first(items):
        out = {}
        for k, v in items:
            out.setdefault(k, v)
        return out

    decoder = json.JSONDecoder(object_pairs_hook=first, parse_constant=_reject, strict=False)
    for candidate in (text, _SINGLE_QUOTED.sub(lambda m: json.dumps(m.group(1)), text)):
        try:
            value, _ = decoder.raw_decode(candidate.strip())
            return True, value
        except (ValueError, RecursionError):
            continue
    return False, None


def path_value(text: str | None, steps: list):
    """Value at ``steps`` (names and list indexes), or a marker for missing / unreadable."""
    if text is None:
        return None
    ok, value = _lenient(text)
    if not ok:
        return None
    for step in steps:
        if isinstance(step, int):
            if not isinstance(value, list) or step >= len(value):
                return None
        elif not isinstance(value, dict) or step not in value:
            return None
        value = value[step]
    return value


def json_normal(value) -> str:
    """JSON text with sorted members and every number as a float, to compare as JSON."""

    def norm(v):
        if isinstance(v, dict):
            return {k: norm(x) for k, x in v.items()}
        if isinstance(v, list):
            return [norm(x) for x in v]
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return float(v)
        return v

    return json.dumps(norm(value), sort_keys=True, separators=(",", ":"))


def comparable_text(value):
    """Normal form of an extracted value: strings as is, numbers as floats, JSON otherwise."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str):
        return value
    return json_normal(value)


def comparable_spark_text(text: str | None):
    """The same normal form for a text that Spark extracted."""
    if text is None:
        return None
    try:
        parsed = json.loads(text)
    except ValueError:
        return text
    if isinstance(parsed, (dict, list)):
        return json_normal(parsed)
    if isinstance(parsed, (int, float)) and not isinstance(parsed, bool):
        return float(parsed)
    return text


def tag(text: str | None):
    value = path_value(text, ["ab_tag"])
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return json.dumps(value, separators=(",", ":"))


# ---------------------------------------------------------------------------------------
# Dates


def utc_day(epoch: int | None, offset_hours: int = 0) -> _dt.date | None:
    if epoch is None:
        return None
    shifted = epoch + offset_hours * 3600
    if not MIN_EPOCH <= shifted <= MAX_EPOCH:
        return None
    return _dt.date(1970, 1, 1) + _dt.timedelta(days=shifted // 86400)


# ---------------------------------------------------------------------------------------
# Feed records


TEXT_FIELDS = ("event", "event_name", "ext_body", "client_time", "platform", "app_version")


def feed_record(line: str):
    """The typed record of a valid feed line, or None when the line is invalid."""
    ok, value = strict_value(line, allow_repeated=False)
    if not ok or not isinstance(value, dict):
        return None

    def is_int(v):
        return isinstance(v, int) and not isinstance(v, bool) and INT64_MIN <= v <= INT64_MAX

    if "event_id" not in value or not is_int(value["event_id"]):
        return None
    for name in ("uid", "created_at"):
        if value.get(name) is not None and not is_int(value[name]):
            return None
    for name in TEXT_FIELDS:
        if value.get(name) is not None and not isinstance(value[name], str):
            return None
    return {
        "event_id": value["event_id"],
        "uid": value.get("uid"),
        "created_at": value.get("created_at"),
        **{n: value.get(n) for n in TEXT_FIELDS},
    }


def arrival_dt(received_at: _dt.datetime) -> str:
    """Date of an arrival instant at +08:00, as ``yyyy-MM-dd``."""
    if received_at.tzinfo is not None:
        received_at = received_at.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return (received_at + _dt.timedelta(hours=8)).date().isoformat()
