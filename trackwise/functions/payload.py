"""JSON payload helpers: path extraction, strict validation and per-key expansion.

Two readings of the payload text are used, each where its semantics are the ones wanted:

* **Path extraction** (:func:`json_text`) is ``get_json_object``: it returns a string
  member's content without quotes and any other value as JSON text, null for a missing
  member, JSON null or unreadable text, takes the first of repeated members, and accepts
  single-quoted names and strings. It runs in the JVM.
* **Strict validation** (:func:`json_kind`) follows the standard JSON grammar exactly:
  one value, optional surrounding white space, no single quotes, no trailing commas, no
  raw control characters in strings, no ``NaN``. Spark's own JSON readers are lenient on
  several of these points (``try_parse_json`` accepts ``null}`` and trailing text), so the
  check is a small Arrow-batched Python function over the text column. Everything that
  follows from it (explosion, counting, typing) runs in the JVM.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Ship this module's code with the UDF itself, so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Kinds of payload text reported by json_kind.
NULL = "null"  # SQL NULL text
EMPTY = "empty"  # empty or all-white-space text
MALFORMED = "malformed"  # not one JSON value under the standard grammar
OBJECT = "object"  # a JSON object with distinct member names
OBJECT_REPEATED = "object_repeated"  # a JSON object that repeats a member name
ARRAY = "array"
SCALAR = "scalar"  # string, number, true, false or null


def _reject_constant(name: str):
    raise ValueError(f"not standard JSON: {name}")


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    return _Obj(len(keys) != len(set(keys)))


class _Obj:
    __slots__ = ("repeated",)

    def __init__(self, repeated: bool):
        self.repeated = repeated


def strict_decoder() -> json.JSONDecoder:
    """A decoder for the standard grammar that reports objects as :class:`_Obj` markers."""
    # Numbers are checked, never converted: Python refuses integers of several thousand digits.
    return json.JSONDecoder(object_pairs_hook=_pairs, parse_constant=_reject_constant, parse_int=len, parse_float=len)


# One sign, string, or other single value, with the white space before it.
_TOKEN = re.compile(
    r"""[ \t\n\r]*+(?:([\[\]{}:,])|("(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+")"""
    r"""|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)"""
)


def scan_json(text: str) -> tuple[str, list[tuple[str, str]]]:
    """Kind of a text that is not empty, and an object's top-level members with their values as
    written. Works token by token, so nesting may have any depth."""
    # What may come next: ``v`` a value, ``n`` a member's name, or the sign itself.
    expected, inside, members, at = "v", [], [], 0
    while expected:
        token = _TOKEN.match(text, at)
        if token is None:
            return MALFORMED, []
        sign, string = token.groups()
        at = token.end()
        if sign in ("[", "{") and "v" in expected:
            inside.append(sign)
            expected = "v]" if sign == "[" else "n}"
            continue
        if string and "n" in expected:
            expected = ":"
            if len(inside) == 1:
                name = string
            continue
        if sign in (":", ",") and sign in expected:
            expected = "n" if (sign, inside[-1]) == (",", "{") else "v"
            if len(inside) == 1:
                first = at
            continue
        if sign in ("]", "}") and sign in expected:
            inside.pop()
        elif sign or "v" not in expected:
            return MALFORMED, []
        # A value ends here, and with it perhaps a member of the outermost object.
        if inside == ["{"]:
            members.append((name, text[first:at].strip(" \t\n\r")))
        expected = {"[": ",]", "{": ",}"}[inside[-1]] if inside else ""
    if text[at:].strip(" \t\n\r"):
        return MALFORMED, []
    outer = text.lstrip()[0]
    # Half of a surrogate pair is no character; it stays spelled out.
    members = [(json.loads(name).encode("utf-8", "backslashreplace").decode(), value) for name, value in members]
    if outer == "{":
        return (OBJECT if len(dict(members)) == len(members) else OBJECT_REPEATED), members
    return (ARRAY if outer == "[" else SCALAR), []


def classify_json_text(text: str | None, decoder: json.JSONDecoder | None = None) -> str:
    """Kind of one payload text under the standard JSON grammar."""
    if text is None:
        return NULL
    if not text.strip():
        return EMPTY
    try:
        value = (decoder or strict_decoder()).decode(text)
    except ValueError:
        return MALFORMED
    except RecursionError:
        return scan_json(text)[0]
    if isinstance(value, _Obj):
        return OBJECT_REPEATED if value.repeated else OBJECT
    if isinstance(value, list):
        return ARRAY
    return SCALAR


def _classify_batch(texts: pd.Series) -> pd.Series:
    decoder = strict_decoder()
    return texts.map(lambda t: classify_json_text(t, decoder)).astype(object)


# Declared nondeterministic only so that the optimizer never copies the call into a
# filter pushed below it: a filter on the kind then reuses the one evaluation per row.
_json_kind = F.pandas_udf(_classify_batch, StringType()).asNondeterministic()


def json_kind(text: Column) -> Column:
    """Kind of JSON text: one of the module's kind constants (``object``, ``malformed``, ...)."""
    return _json_kind(text)


def by_kind(text: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to the kind of JSON text, which is found once however often ``use`` names it."""
    return F.get(F.transform(F.array(json_kind(text)), use), F.lit(0))


# Objects that Spark's own parser may not hold, or not exactly: very long or very deep ones,
# numbers of 38 digits and more, exponents of three digits, and halves of surrogate pairs.
_LONG, _DEEP = 20_000, 200
_NO_VARIANT = r"[0-9.]{38}|[0-9][eE][+-]?[0-9]{3}|\\u[dD][89a-fA-F]"


def _inspected(texts: pa.Array) -> pa.Array:
    decoder = strict_decoder()
    kinds = [classify_json_text(text, decoder) for text in texts.to_pandas()]
    odd = pc.or_(pc.match_substring_regex(texts, _NO_VARIANT), pc.greater(pc.binary_length(texts), _LONG))
    odd = pc.or_(odd, pc.greater(pc.count_substring_regex(texts, r"[\[{]"), _DEEP))
    written: list = [None] * len(kinds)
    for row in pc.indices_nonzero(odd.fill_null(False)).to_pylist():
        if kinds[row] == OBJECT:
            written[row] = [{"key": name, "value": value} for name, value in scan_json(texts[row].as_py())[1]]
    return pa.StructArray.from_arrays([pa.array(kinds, pa.string()), pa.array(written, _MEMBERS)], ["kind", "members"])


_MEMBERS = pa.list_(pa.struct([("key", pa.string()), ("value", pa.string())]))
_WRITTEN = ArrayType(StructType([StructField("key", StringType()), StructField("value", StringType())]))
_INSPECTED = StructType([StructField("kind", StringType()), StructField("members", _WRITTEN)])
_json_object = F.arrow_udf(_inspected, _INSPECTED).asNondeterministic()


def json_object(text: Column) -> Column:
    """``kind`` of JSON text (see :func:`json_kind`), with the ``members`` as written of objects
    that Spark's own parser cannot hold; null for all others."""
    return _json_object(text)


def is_json(text: Column) -> Column:
    """True when the text is exactly one standard JSON value; repeated member names allowed."""
    return json_kind(text).isin(OBJECT, OBJECT_REPEATED, ARRAY, SCALAR)


def json_text(text: Column, path: str = "$.ab_tag") -> Column:
    """Text at a JSON path: a string's content, other values as JSON text, else null."""
    return F.get_json_object(text, path)


def experiment_tag(ext_body: Column, path: str = "$.ab_tag") -> Column:
    """The experiment tag of a payload, as text (see :func:`json_text`)."""
    return json_text(ext_body, path)


def json_equals(text: Column, path: str, value: str) -> Column:
    """True when the text at ``path`` equals ``value`` exactly.

    Null (so the row is dropped by a filter) when the member is missing, JSON null or the
    payload unreadable: an empty string matches only a present, empty string.
    """
    return json_text(text, path) == F.lit(value)


def as_json(text: Column, strict: bool = True) -> Column:
    """Parse JSON text into a ``variant``.

    Text that is not one standard JSON value fails the query when ``strict``, and gives
    null otherwise; SQL NULL stays null. A variant holds one value per member name, so an
    object that repeats a name gives null in both modes.
    """
    message = F.concat(F.lit("not one standard JSON value: "), F.substring(text, 1, 80))

    def parsed(kind: Column) -> Column:
        value = F.when(kind.isin(OBJECT, ARRAY, SCALAR), F.try_parse_json(text))
        return F.when(kind.isin(EMPTY, MALFORMED), F.raise_error(message)).otherwise(value) if strict else value

    return by_kind(text, parsed)


class _Repeated(ValueError):
    """An object that repeats a member name."""


def _distinct_members(pairs: list) -> dict:
    members = dict(pairs)
    if len(members) != len(pairs):
        raise _Repeated
    return members


_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}


def _fields(text: str | None, decoder: json.JSONDecoder) -> list[dict] | None:
    try:
        found = decoder.decode(text or "")
    except (ValueError, RecursionError):
        return None
    if not isinstance(found, dict):
        return None
    fields, inner = set(), [("", found)]
    while inner:
        parent, members = inner.pop()
        for name, value in members.items():
            fields.add((parent + name, _TYPES.get(type(value), "number")))
            if isinstance(value, dict):
                inner.append((f"{parent}{name}.", value))
    # Half of a surrogate pair is no character; it stays spelled out.
    return [{"field": name.encode("utf-8", "backslashreplace").decode(), "type": kind} for name, kind in fields]


def _fields_batch(texts: pa.Array) -> pa.Array:
    decoder = json.JSONDecoder(object_pairs_hook=_distinct_members, parse_constant=_reject_constant, parse_int=len, parse_float=len)
    return pa.array([_fields(text, decoder) for text in texts.to_pandas()], pa.list_(pa.struct([("field", pa.string()), ("type", pa.string())])))


_payload_fields = F.arrow_udf(_fields_batch, ArrayType(StructType([StructField("field", StringType()), StructField("type", StringType())])))


def payload_fields(text: Column) -> Column:
    """``field, type`` of every member of a JSON object, members of nested objects as
    ``parent.name``; arrays are not looked into.

    Null unless the text is a JSON object in which no object repeats a name. Objects nested
    thousands of levels deep give null too.
    """
    return _payload_fields(text)
