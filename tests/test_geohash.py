import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellwise.functions.geohash import (
    GEOHASH_ALPHABET,
    axis_bits,
    register_geohash_function,
    with_cell_key,
)

# (lat, lng, key at precision 4): edges belong to the upper cell, limits to the last cell
VECTORS = [
    (0.0, 0.0, "s000"),
    (-1e-20, -1e-20, "7zzz"),
    (45.0, 90.0, "y000"),
    (44.99999999999999, 90.0, "wpbp"),
    (90.0, 180.0, "zzzz"),
    (-90.0, -180.0, "0000"),
    (0.0, 180.0, "xbpb"),
    (0.0, -180.0, "8000"),
    (41.2738, -96.0412, "9z7d"),
    (52.3702, 4.8951, "u173"),
    (48.1507, 11.5803, "u281"),
    (29.6871, -82.3345, "djm2"),
    (32.31599, -94.51659, "9vsz"),
    (37.15117, -88.732, "dn8g"),
    (37.13, -88.8975, "dn8g"),
    (33.234, -103.706, "9tym"),
]


def halving_key(lat: float, lng: float, precision: int) -> str:
    """Brute force: halve each axis in turn, longitude first; an edge value takes the upper half."""
    lat_lo, lat_hi, lng_lo, lng_hi = -90.0, 90.0, -180.0, 180.0
    bits = []
    for i in range(5 * precision):
        if i % 2 == 0:
            mid = (lng_lo + lng_hi) / 2
            bits.append(lng >= mid)
            lng_lo, lng_hi = (mid, lng_hi) if lng >= mid else (lng_lo, mid)
        else:
            mid = (lat_lo + lat_hi) / 2
            bits.append(lat >= mid)
            lat_lo, lat_hi = (mid, lat_hi) if lat >= mid else (lat_lo, mid)
    out = []
    for c in range(precision):
        v = 0
        for b in bits[5 * c : 5 * c + 5]:
            v = 2 * v + int(b)
        out.append(GEOHASH_ALPHABET[v])
    return "".join(out)


def test_axis_bits():
    assert axis_bits(1) == (3, 2)
    assert axis_bits(4) == (10, 10)
    assert axis_bits(12) == (30, 30)


def test_vectors_and_invalid_points(spark):
    invalid = [(None, 1.0), (1.0, None), (float("nan"), 1.0), (1.0, float("inf")), (95.0, 1.0), (1.0, -180.5)]
    rows = [(a, b) for a, b, _ in VECTORS] + invalid
    df = with_cell_key(spark.createDataFrame(rows, "lat double, lng double"))
    got = {(r.lat, r.lng): r.geohash for r in df.collect() if r.lat is not None and r.lng is not None and not math.isnan(r.lat)}
    for lat, lng, key in VECTORS:
        assert got[(lat, lng)] == key, (lat, lng)
    assert df.where(F.col("geohash").isNull()).count() == len(invalid)
    assert all(halving_key(a, b, 4) == k for a, b, k in VECTORS)


def test_sql_function_equals_column_expression(spark):
    register_geohash_function(spark, "geohash")
    spark.createDataFrame([(a, b) for a, b, _ in VECTORS], "lat double, lng double").createOrReplaceTempView("pts")
    got = {(r.lat, r.lng): r.g for r in spark.sql("SELECT lat, lng, geohash(lat, lng) AS g FROM pts").collect()}
    assert got == {(a, b): k for a, b, k in VECTORS}
    assert spark.sql("SELECT geohash(NULL, 1.0) AS g").first().g is None
    plan = spark.sql("SELECT geohash(lat, lng) FROM pts")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


coords = st.tuples(
    st.floats(min_value=-90, max_value=90, allow_nan=False),
    st.floats(min_value=-180, max_value=180, allow_nan=False),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(coords, min_size=1, max_size=40))
def test_every_precision_matches_halving_and_prefixes(spark, points):
    df = spark.createDataFrame(points, "lat double, lng double")
    for p in range(1, 13):
        df = with_cell_key(df, out=f"k{p}", precision=p)
    for row in df.collect():
        keys = [row[f"k{p}"] for p in range(1, 13)]
        for p, key in enumerate(keys, start=1):
            assert key == halving_key(row.lat, row.lng, p)
            if p > 1:
                assert key.startswith(keys[p - 2])


def test_join_key_is_not_nullable_and_not_inlined_into_filters(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 3.0)], "lat double, lng double")
    from cellwise.operators.weather import keyed_readings

    keyed = keyed_readings(df)
    assert not keyed.schema["geohash"].nullable
    other = spark.createDataFrame([("s00",)], "geohash string")
    plan = keyed.join(other, "geohash")._jdf.queryExecution().optimizedPlan().toString()
    # the inferred isnotnull(geohash) filter would repeat the floor arithmetic inside a Filter
    for line in plan.splitlines():
        if "Filter" in line:
            assert "FLOOR" not in line.upper(), line


def test_values_far_outside_the_axes_have_no_cell(spark):
    bad = [float("inf"), float("-inf"), float("nan"), 1e300, -1e300]
    rows = [(v, 10.0) for v in bad] + [(10.0, v) for v in bad] + [(10.0, 10.0)]
    got = with_cell_key(spark.createDataFrame(rows, "lat double, lng double")).collect()
    assert [r.geohash for r in got[:-1]] == [None] * 10
    assert got[-1].geohash == "s1z0"
