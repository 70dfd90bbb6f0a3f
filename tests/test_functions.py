"""Golden cases for tokens, splitting, trimming, decoding and coordinates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagatlas.functions import clean_token, form_decode, parse_degrees, split_dropping_trailing, trim_control
from tagatlas.operators import text

# (line, tokens) pairs: the rules of a space split with trailing pieces dropped,
# a final comma removed with its white space, then trimming of chars <= U+0020.
TOKEN_CASES = [
    ("", [""]),
    ("   ", []),
    ("a b  ", ["a", "b"]),
    (" a", ["", "a"]),
    ("a  b", ["a", "", "b"]),
    ("a, a,, , a,b", ["a", "a,", "", "a,b"]),
    ("a\tb \tc\t", ["a\tb", "c"]),
    ("a \t", ["a", ""]),
    ("A a a.", ["A", "a", "a."]),
    ("x ,", ["x", ""]),
    ("﻿word", ["﻿word"]),
    ("café café", ["café", "café"]),
    ("end\r", ["end"]),
]


def _one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("line,expected", TOKEN_CASES)
def test_token_cases(spark, line, expected):
    assert _one(spark, text.token_array(F.col("s")), line) == expected


@pytest.mark.parametrize(
    "value,expected",
    [("", [""]), (",", []), (",,", []), ("a,,b,,", ["a", "", "b"]), (",a", ["", "a"]), ("a", ["a"]), (None, None)],
)
def test_split_dropping_trailing(spark, value, expected):
    assert _one(spark, split_dropping_trailing(F.col("s"), ","), value) == expected


def test_trim_control_removes_all_low_characters(spark):
    assert _one(spark, trim_control(F.col("s")), "\x00\t\r\n a b \x1f") == "a b"
    assert _one(spark, trim_control(F.col("s")), " a ") == " a "


def test_clean_token_strips_one_final_comma_with_white_space(spark):
    assert _one(spark, clean_token(F.col("s")), "a ,\t") == "a"
    assert _one(spark, clean_token(F.col("s")), "a,,") == "a,"
    assert _one(spark, clean_token(F.col("s")), ",") == ""


@pytest.mark.parametrize(
    "value,expected",
    [
        ("tour+eiffel", "tour eiffel"),
        ("caf%C3%A9", "café"),
        ("frites%2Cmoules", "frites,moules"),
        ("caf%E9", "caf�"),
        ("100%", None),
        ("%zz", None),
        ("%2", None),
        ("", ""),
    ],
)
def test_form_decode(spark, value, expected):
    assert _one(spark, form_decode(F.col("s")), value) == expected


@pytest.mark.parametrize(
    "value,expected",
    [(" 12.5", 12.5), ("48.8566", 48.8566), ("-0.12", -0.12), ("abc", None), ("48,8566", None), ("-", None), ("", None)],
)
def test_parse_degrees(spark, value, expected):
    assert _one(spark, parse_degrees(F.col("s")), value) == expected


def test_parse_degrees_nan(spark):
    value = _one(spark, parse_degrees(F.col("s")), "NaN")
    assert value != value


# A made-up text of eight lines, three of them blank.
SAMPLE = ["Über den", "Dächern", "", "", "sie singt", "heute über den Dächern", "", "aber nicht so laut wie gestern Dächern"]


def test_sample_word_count(spark):
    lines = spark.createDataFrame([(s,) for s in SAMPLE], "line string")
    got = {r["word"]: r["n"] for r in text.word_count(lines).collect()}
    assert got == {
        "": 3, "Über": 1, "den": 2, "Dächern": 3, "sie": 1, "singt": 1, "heute": 1, "über": 1, "aber": 1,
        "nicht": 1, "so": 1, "laut": 1, "wie": 1, "gestern": 1,
    }
    assert sum(got.values()) == 19
    assert text.blank_line_count(lines).first()["missing_lines"] == 3


def test_observed_word_count_reports_blank_lines(spark):
    lines = spark.createDataFrame([(s,) for s in SAMPLE + [" ", "\t", "\r"]], "line string")
    counts, observation = text.word_count_observed(lines)
    assert counts.count() == 14
    assert observation.get["missing_lines"] == 3


def test_utc_dates_do_not_follow_the_session_time_zone(spark):
    from tagatlas.functions.time import epoch_seconds_to_utc_date

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = [str(r[0]) for r in spark.createDataFrame([("1104537599",), ("1104537600",), ("-1",), ("x",)], "s string")
               .select(epoch_seconds_to_utc_date(F.col("s"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == ["2004-12-31", "2005-01-01", "1969-12-31", "None"]


def test_upload_times_out_of_range_are_null(spark):
    from tagatlas.functions.time import epoch_seconds_to_timestamp, epoch_seconds_to_utc_date

    texts = ["99999999999999", "9223372036854775807", "-99999999999999", "253402300799"]
    rows = spark.createDataFrame([(t,) for t in texts], "s string")
    got = rows.select(epoch_seconds_to_utc_date(F.col("s")).cast("string"), epoch_seconds_to_timestamp(F.col("s")).isNull()).collect()
    assert [tuple(r) for r in got] == [(None, True)] * 3 + [("9999-12-31", False)]


@pytest.mark.parametrize("value", ["12.5d", "1F", "0x10p0", "3.d ", "inf", "-Infinity", "+INF "])
def test_degrees_are_decimal_text(spark, value):
    assert _one(spark, parse_degrees(F.col("s")), value) is None


@pytest.mark.parametrize(("value", "expected"), [("100%+cotton", None), ("%+1", None), ("a%20b+c", "a b c"), ("%", None), ("", "")])
def test_escapes_need_two_hex_digits(spark, value, expected):
    assert _one(spark, form_decode(F.col("s")), value) == expected
