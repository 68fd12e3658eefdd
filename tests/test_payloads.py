"""Payload jobs against row-by-row Python versions, and the JSON grammar on chosen texts."""

from __future__ import annotations

import collections
import json
import os

import pytest

import brute
from trackwise.functions.payload import classify_json_text

FOLDERS = ["sf0.01", "odd"]

# (text, is one standard JSON value); the malformed texts are made up for the test.
GRAMMAR = [
    ('{"a":1}', True),
    (' {"a":1}\n', True),
    ('{"a":1,"a":2}', True),  # repeated names are allowed by the grammar
    ("[]", True),
    ("0", True),
    ('"x"', True),
    ("null", True),
    ("-1.5e-3", True),
    ('{"a":{"b":[1,2,{"c":null}]}}', True),
    ("", False),
    ("   ", False),
    ("null}", False),  # text after the value
    ('{"a":1} x', False),
    ('{"a":1}]', False),
    ("[1],[2]", False),
    ('{"a":1,}', False),  # trailing comma
    ("[1,]", False),
    ("{'a':1}", False),  # single quotes
    ("{a:1}", False),
    ('{"a":1 "b":2}', False),
    ('{"a":', False),  # truncated
    ("{bad", False),
    ("NaN", False),
    ('{"a":NaN}', False),
    ("01", False),
    ("+1", False),
    (".5", False),
    ('"a\tb"', False),  # raw control character inside a string
    ('"\\x"', False),
    ("tru", False),
]


@pytest.mark.parametrize("text,valid", GRAMMAR)
def test_grammar(text, valid):
    assert (classify_json_text(text) not in ("null", "empty", "malformed")) == valid


def _reason(text):
    kind = brute.json_kind(text)
    return {"empty": "empty", "malformed": "malformed", "array": "not_object", "scalar": "not_object"}.get(kind)
