import math

from cellwise.functions.coordinates import coordinate_text, is_missing, parse_coordinate
from cellwise.functions.places import csv_field_count, normalized_place, place_query


def test_missing_texts(spark):
    cases = [
        (None, True), ("", True), ("   ", True), ("\t", True), ("\u2003", True), ("NA", True), ("\n\r", True),
        ("na", False), ("N/A", False), (" NA", False), ("\u00a0", False), ("1,5", False), ("95.0", False),
        ("abc", False), ("0.0", False),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string").select("t", is_missing("t").alias("m"))
    got = [(r.t, r.m) for r in df.collect()]
    assert got == cases


def test_parse_like_java(spark):
    cases = [
        (" 1.5 ", 1.5), ("1e1", 10.0), ("1.5d", 1.5), ("1.5F", 1.5), ("-2.", -2.0), (".5", 0.5), ("+3", 3.0),
        ("\t7\n", 7.0), ("95.0", 95.0), ("1,5", None), ("NA", None), ("na", None), ("N/A", None), ("", None),
        (None, None), ("\u00a01.5", None), ("1.5 x", None), ("0x1p1", None), ("1e", None), ("NaN", math.nan),
        ("-Infinity", -math.inf), ("Infinity", math.inf), ("inf", None), ("1.5dd", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string").select("t", parse_coordinate("t").alias("v"))
    for (text, want), row in zip(cases, df.collect()):
        assert row.t == text
        if want is None:
            assert row.v is None, text
        elif math.isnan(want):
            assert math.isnan(row.v), text
        else:
            assert row.v == want, text


def test_coordinate_text_is_java_style(spark):
    values = [41.27381, -96.0412, 0.0, 5e-4, 1e7, 9999999.0, 0.001, 28.9968]
    df = spark.createDataFrame([(v,) for v in values], "v double").select(coordinate_text("v").alias("s"))
    assert [r.s for r in df.collect()] == ["41.27381", "-96.0412", "0.0", "5.0E-4", "1.0E7", "9999999.0", "0.001", "28.9968"]


def test_place_query_keeps_parts_and_writes_null(spark):
    df = spark.createDataFrame(
        [("Maple Inn", "12 Oak St", "Brenvale", "US"), (" Inn, \"The\"", None, "x", "FR")],
        "Name string, Address string, City string, Country string",
    )
    got = [r.q for r in df.select(place_query().alias("q")).collect()]
    assert got == ["Maple Inn, 12 Oak St, Brenvale, US", ' Inn, "The", null, x, FR']


def test_normalized_place(spark):
    df = spark.createDataFrame([("  Maple  INN,\t12 Oak ",)], "t string")
    assert df.select(normalized_place("t").alias("n")).first().n == "maple inn, 12 oak"


def test_csv_field_count(spark):
    lines = ['a,b,c', '"a,b",c', '"say ""hi"", ok",x,y', '', 'a,,', '"open,quote']
    df = spark.createDataFrame([(x,) for x in lines], "l string").select(csv_field_count("l").alias("n"))
    assert [r.n for r in df.collect()] == [3, 2, 3, 1, 3, 1]
