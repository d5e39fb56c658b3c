"""Property tests: the Spark text expressions agree with a plain Python
statement of the same rules on many generated strings."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from wxframe.functions.text import (
    WHITESPACE_CHARS,
    decimal_number,
    strict_long,
    strip_whitespace,
)

ALPHABET = "0123456789+-., xT\t\r\n 　 ﻿−٣"
texts = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=60)

_INT = re.compile(r"[+-]?[0-9]+\Z")
_DEC = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?\Z")


def py_strip(s):
    return s.strip(WHITESPACE_CHARS)


def py_long(s):
    t = py_strip(s)
    if not _INT.match(t):
        return None
    v = int(t)
    return v if -2**63 <= v < 2**63 else None


def py_decimal(s):
    t = py_strip(s)
    return float(t) if _DEC.match(t) else None


@settings(max_examples=15, deadline=None)
@given(texts)
def test_text_expressions_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", strip_whitespace("s").alias("t"), strict_long("s").alias("i"),
                     decimal_number("s").alias("d")).collect()
    for r in rows:
        assert r.t == py_strip(r.s)
        assert r.i == py_long(r.s)
        assert r.d == py_decimal(r.s)


def test_whitespace_set_is_unicode_white_space():
    # Python's str.isspace also counts the four information separators
    # (U+001C..U+001F), which are not Unicode white space.
    py_space = {chr(i) for i in range(0x110000) if chr(i).isspace()}
    assert set(WHITESPACE_CHARS) == py_space - {"\x1c", "\x1d", "\x1e", "\x1f"}
