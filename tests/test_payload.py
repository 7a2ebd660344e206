"""Strict payload decoding, exact number conversion and file names."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from snapfold.functions import names
from snapfold.functions.casts import cast_decimal_text, cast_integer_text
from snapfold.functions.decimals import exact_difference
from snapfold.functions.payload import parse_records


def _decode(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, p string")
    return [r.r for r in df.select("i", parse_records(F.col("p")).alias("r")).orderBy("i").collect()]


def test_strict_json(spark):
    got = _decode(spark, [
        "[]", "", None, '[{"a":"1"}', '[{"a":"1"}] junk', "[1,2]", '{"a":"1"}',
        '[{"a":"1"}, null]', "[{'a':'1'}]", '[{"a":NaN}]', '[{"a":01}]', '  [ {"a" : "1"} ]\n',
    ])
    assert got[0] == []
    assert got[1:11] == [None] * 10
    assert got[11] == [{"a": "1"}]


def test_text_after_the_array_or_around_it_is_refused(spark):
    # Deliberately corrupted payloads, made up for the test.
    texts = ['[{"a":"1"}][{"b":"2"}]', '[{"a":"1"}] x ]', '[{"a":"1"}]]', '[{1:"a"}]', '[{"a":"1"}],[]',
             '[[{"a":"1"}]]', '[{"a":"1"}],']
    assert _decode(spark, texts) == [None] * len(texts)
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    assert {r.r for r in df.select(parse_records(F.col("p"), "measures").alias("r")).collect()} == {None}


def test_literal_text_kept(spark):
    got = _decode(spark, [
        '[{"a":1.50,"b":169778771008858580.0000,"c":0,"d":-12,"e":1e5,'
        '"f":"x \\"q\\" 1.5: 2,","g":null,"h":"\\u00e9\\/"}]'])
    rec = got[0][0]
    assert rec["a"] == "1.50"
    assert rec["b"] == "169778771008858580.0000"
    assert rec["c"] == "0" and rec["d"] == "-12" and rec["e"] == "1e5"
    assert rec["f"] == 'x "q" 1.5: 2,'
    assert "g" in rec and rec["g"] is None
    assert rec["h"] == "é/"


def test_exact_casts(spark):
    texts = ["1", "-0042", "1.5", "655258.5", "", "abc", "9" * 40, "NaN", "1,024", None,
             "50.000", "0.123456789012345678", "0.1234567890123456789", "9" * 20 + ".5",
             "9" * 21]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(cast_integer_text(F.col("t")).alias("i"),
                     cast_integer_text(F.col("t"), "bigint").alias("b"),
                     cast_decimal_text(F.col("t"), 38, 18).alias("d")).collect()
    ints = [r.i for r in rows]
    assert ints[:4] == [Decimal(1), Decimal(-42), None, None]
    assert ints[4:10] == [None] * 6
    assert rows[6].b is None and rows[0].b == 1
    decs = [r.d for r in rows]
    assert decs[2] == Decimal("1.5") and decs[3] == Decimal("655258.5")
    assert decs[10] == Decimal("50")
    assert decs[11] == Decimal("0.123456789012345678")
    assert decs[12] is None
    assert decs[13] == Decimal("9" * 20 + ".5")
    assert decs[14] is None
    assert decs[7] is None and decs[8] is None


def test_file_names(spark):
    df = spark.createDataFrame([("api_1709274718.json",), ("a_b_0001709274718.json",),
                                ("api_1709274718.json.tmp",), ("noepoch.json",)], "f string")
    rows = df.select(names.feed_of(F.col("f")).alias("feed"),
                     names.scrape_time_of(F.col("f")).alias("t"),
                     names.format_snapshot_name(names.feed_of(F.col("f")),
                                                names.epoch_digits_of(F.col("f"))).alias("n"),
                     ).collect()
    assert rows[0].feed == "api" and rows[0].t == datetime(2024, 3, 1, 6, 31, 58)
    assert rows[1].feed == "a_b" and rows[1].n == "a_b_1709274718.json"
    assert rows[2].feed is None and rows[2].t is None and rows[3].feed is None


def test_time_zone_independent(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        r = spark.createDataFrame([("api_1709274718.json",)], "f string").select(
            names.scrape_time_of(F.col("f")).alias("t"),
            F.unix_seconds(names.ntz_as_utc(names.scrape_time_of(F.col("f")))).alias("s")).first()
        assert r.t == datetime(2024, 3, 1, 6, 31, 58) and r.s == 1709274718
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_exact_difference(spark):
    df = spark.createDataFrame([("0.000000000000000001", "-12345678901234567890.123456789012345678"),
                                ("5", "5.000"), ("-0.3", "0.2"), (None, "1")], "a string, b string")
    df = df.select(F.col("a").cast("decimal(38,18)").alias("a"), F.col("b").cast("decimal(38,18)").alias("b"))
    got = [r.d for r in df.select(exact_difference(F.col("a"), F.col("b")).alias("d")).collect()]
    assert got == [Decimal("12345678901234567890.123456789012345679"), Decimal(0),
                   Decimal("-0.5"), None]
