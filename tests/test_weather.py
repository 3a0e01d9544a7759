import random

from pyspark.sql import functions as F

from cellwise.operators.weather import cell_day_duplicates, invalid_readings, kept_readings, one_per_cell_day, top_cells
from tests.helpers import multiset

SCHEMA = (
    "avg_tmpr_c string, avg_tmpr_f string, lat double, lng double, wthr_date string, "
    "year string, month string, day string"
)


def made_up_readings(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        lat = rnd.choice([1.0, 1.01, 1.02, 40.5, None, float("nan"), 95.0])
        lng = rnd.choice([1.0, 1.01, 2.0, -73.9, None])
        day = rnd.randint(1, 3)
        c = rnd.choice([None, "10.5", "9.0", "10.5"])
        rows.append((c, None if c is None else "51.0", lat, lng, f"2016-08-0{day}", "2016", "8", str(day)))
    rows += rows[:50]  # exact repeats
    return rows


def brute_force_choice(rows):
    import math

    from tests.test_geohash import halving_key

    best = {}
    for r in rows:
        lat, lng = r[2], r[3]
        if lat is None or lng is None or math.isnan(lat) or not (-90 <= lat <= 90 and -180 <= lng <= 180):
            continue
        key = (r[5], r[6], r[7], halving_key(lat, lng, 4))
        order = tuple((v is not None, v) for v in (r[2], r[3], r[0], r[1], r[4]))
        if key not in best or order < best[key][0]:
            best[key] = (order, (*r, key[3]))
    return [v[1] for v in best.values()]


def test_one_per_cell_day_matches_brute_force(spark):
    rows = made_up_readings()
    got = kept_readings(spark.createDataFrame(rows, SCHEMA))
    assert multiset(got.collect()) == multiset(brute_force_choice(rows))


def test_choice_is_idempotent_and_independent_of_partitioning(spark):
    df = spark.createDataFrame(made_up_readings(), SCHEMA)
    once = kept_readings(df)
    twice = one_per_cell_day(once)
    shuffled = kept_readings(df.repartition(7, F.rand(3)))
    assert multiset(once.collect()) == multiset(twice.collect()) == multiset(shuffled.collect())


def test_invalid_readings_reasons(spark):
    df = spark.createDataFrame(
        [("1", "1", None, 1.0, "d", "2016", "8", "1"), ("1", "1", float("nan"), 1.0, "d", "2016", "8", "1"),
         ("1", "1", 91.0, 1.0, "d", "2016", "8", "1"), ("1", "1", 90.0, -180.0, "d", "2016", "8", "1")],
        SCHEMA,
    )
    assert [r.reason for r in invalid_readings(df).collect()] == ["missing", "not_finite", "out_of_range"]


def test_top_cells_orders_and_breaks_ties(spark):
    rows = [("1", "1", 1.0, 1.0, "d", "2016", "8", "1")] * 3 + [("1", "1", 40.5, -73.9, "d", "2016", "8", "1")] * 3
    got = top_cells(spark.createDataFrame(rows, SCHEMA), n=1).collect()
    assert len(got) == 1 and got[0].readings == 3 and got[0].position == 1
    from tests.test_geohash import halving_key

    assert got[0].geohash == min(halving_key(1.0, 1.0, 4), halving_key(40.5, -73.9, 4))


def test_readings_are_sorted_by_cell_first(spark):
    """Years and months tell no readings apart, so comparing them first only costs time."""
    readings = spark.createDataFrame([("s00t", "2016", "8", "1", 1.0)], "geohash string, year string, month string, day string, lat double")
    plan = one_per_cell_day(readings, order=("lat",))._jdf.queryExecution().executedPlan().toString()
    assert "Sort [geohash" in plan
