"""Id, check-digit, date and flag rules on hand-written values, including malformed ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from campaign_lens.functions import (
    check_digit,
    decode_yyyymmdd,
    given_check_digit,
    invalid_int_date,
    is_set,
    member_id_of,
    padded_body_id,
    period_last_day,
    rut_text,
)
from campaign_lens.operators.keys import _status


def _one(spark, value, expr, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_member_id_spellings(spark):
    # Ids made up for the test, including deliberately malformed spellings.
    cases = {
        "12.345.678-5": (12345678, "5"),
        " 10000013-k ": (10000013, "K"),
        "123456785": (123456785, None),
        "12345678": (12345678, None),
        "abc": (None, None),
        "1234567890": (None, None),
        "12345678-": (None, None),
        "": (None, None),
        None: (None, None),
    }
    rows = spark.createDataFrame([(k,) for k in cases], "x string").select(
        "x", member_id_of("x").alias("id"), given_check_digit("x").alias("dv")).collect()
    for r in rows:
        assert (r["id"], r["dv"]) == cases[r["x"]], r


def test_check_digit_rule(spark):
    df = spark.createDataFrame([(12345678,), (10000013,), (10000004,), (None,)], "b long")
    got = {r["b"]: r["d"] for r in df.select("b", check_digit("b").alias("d")).collect()}
    assert got == {12345678: "5", 10000013: "K", 10000004: "0", None: None}
    assert _one(spark, 12345678, rut_text("x"), "x long") == "12345678-5"


def test_audit_status(spark):
    rows = [("12.345.678-5", "valid"), ("10000013-k", "valid"), ("12345678-4", "mismatch"), ("12345678", "missing"), ("abc", "unparseable")]
    df = spark.createDataFrame(rows, "x string, want string")
    got = df.select("want", _status(member_id_of("x"), given_check_digit("x")).alias("s")).collect()
    assert all(r["want"] == r["s"] for r in got)


def test_padded_body(spark):
    assert _one(spark, "5001617        ", padded_body_id("x")) == 5001617
    assert _one(spark, " 5.001.617 ", padded_body_id("x")) == 5001617
    assert _one(spark, "50016X", padded_body_id("x")) is None


def test_int_dates(spark):
    df = spark.createDataFrame([(20240229,), (20240231,), (0,), (2024130,), (None,)], "d long")
    got = {r["d"]: (r["v"], r["bad"]) for r in df.select("d", decode_yyyymmdd("d").alias("v"), invalid_int_date("d").alias("bad")).collect()}
    assert got == {20240229: (dt.date(2024, 2, 29), False), 20240231: (None, True), 0: (None, True),
                   2024130: (None, True), None: (None, False)}
    assert _one(spark, 202402, period_last_day("x"), "x int") == dt.date(2024, 2, 29)
    assert _one(spark, 202413, period_last_day("x"), "x int") is None


def test_flags(spark):
    df = spark.createDataFrame([(None,), (0,), (1,), (2,), (250000,)], "f int")
    assert [r[0] for r in df.select(is_set("f")).collect()] == [False, False, True, True, True]
