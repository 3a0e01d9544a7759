from collections import Counter

from cellwise.operators.cells import RESULT_COLUMNS, pair_by_cell
from tests.helpers import assert_same_rows

READING_SCHEMA = (
    "avg_tmpr_c string, avg_tmpr_f string, lat double, lng double, wthr_date string, "
    "year string, month string, day string, geohash string"
)
PLACE_SCHEMA = "Id string, Name string, Country string, City string, Address string, geohash string"

# made-up readings and hotels: a hot cell, repeated hotel rows, a NULL key and a cell without hotels
READINGS = [
    ("20.1", "68.2", 1.0, 1.0, "2016-08-01", "2016", "8", "1", "s00t"),
    ("21.0", "69.8", 1.0, 1.0, "2016-08-02", "2016", "8", "2", "s00t"),
    ("10.0", "50.0", 5.0, 5.0, "2016-08-01", "2016", "8", "1", "s0hz"),
    (None, None, 9.0, 9.0, "2016-08-01", "2016", "8", "1", "s0zz"),
]
PLACES = (
    [(f"h{i}", f"Hotel {i}", "US", "Town", f"{i} Main St", "s00t") for i in range(7)]
    + [("h0", "Hotel 0", "US", "Town", "0 Main St", "s00t")] * 5
    + [("h9", "Lone", "FR", "Ville", None, "s0hz"), ("hx", "Nowhere", "FR", "Ville", "x", None)]
)


def brute_force(readings, places, how):
    out = []
    for r in readings:
        matched = [p for p in places if p[5] is not None and p[5] == r[8]]
        for p in matched:
            out.append((*r, *p[:5]))
        if how == "left" and not matched:
            out.append((*r, None, None, None, None, None))
    return out


def test_pairs_equal_brute_force_with_and_without_salting(spark):
    readings = spark.createDataFrame(READINGS, READING_SCHEMA)
    places = spark.createDataFrame(PLACES, PLACE_SCHEMA)
    for how in ("inner", "left"):
        expected = brute_force(READINGS, PLACES, how)
        for pairs_per_task in (1, 2, 3, 1000):
            got = pair_by_cell(readings, places, how=how, pairs_per_task=pairs_per_task)
            assert_same_rows(got, expected, RESULT_COLUMNS)


def test_hot_cell_is_split_across_salts(spark):
    readings = spark.createDataFrame(READINGS, READING_SCHEMA)
    places = spark.createDataFrame(PLACES, PLACE_SCHEMA)
    got = pair_by_cell(readings, places, pairs_per_task=2)
    counts = Counter(r.Id for r in got.collect())
    # h0 appears on 6 rows and pairs with both days of its cell
    assert counts["h0"] == 12
    assert counts["h9"] == 1
    assert "hx" not in counts


def test_precollapsed_records_give_the_same_pairs(spark):
    from cellwise.operators.cells import place_records

    readings = spark.createDataFrame(READINGS, READING_SCHEMA)
    places = spark.createDataFrame(PLACES, PLACE_SCHEMA)
    records = place_records(places, out="copies")
    for how in ("inner", "left"):
        got = pair_by_cell(readings, records, how=how, pairs_per_task=2, copies="copies")
        assert_same_rows(got, brute_force(READINGS, PLACES, how), RESULT_COLUMNS)


def test_cell_with_one_hotel_and_many_days_is_split(spark):
    from cellwise.operators.cells import hot_cells, place_records

    # made-up readings: one for each of 40 days
    readings = [(str(d), None, 1.0, 1.0, f"day {d}", "2016", "8", str(d), "s00t") for d in range(40)]
    places = [("h1", "Only", "US", "Town", None, "s00t")]
    left, right = spark.createDataFrame(readings, READING_SCHEMA), spark.createDataFrame(places, PLACE_SCHEMA)
    hot = hot_cells(place_records(right), left, "geohash", pairs_per_task=10).first()
    assert (hot["_place_parts"], hot["_reading_parts"]) == (1, 4)
    got = pair_by_cell(left, right, how="left", pairs_per_task=10)
    assert_same_rows(got, brute_force(readings, places, "left"), RESULT_COLUMNS)


def test_pairs_stored_by_day_are_made_for_few_days_in_a_task(spark):
    from pyspark.sql import functions as F

    # made-up readings of 40 days
    readings = [("20.1", "68.2", 1.0, 1.0, f"day {d}", "2016", "8", str(d), "s00t") for d in range(40)] + READINGS[3:]
    left, right = spark.createDataFrame(readings, READING_SCHEMA), spark.createDataFrame(PLACES, PLACE_SCHEMA)
    for how in ("inner", "left"):
        for pairs_per_task in (5, 1000):
            got = pair_by_cell(left, right, how, pairs_per_task=pairs_per_task, stored_by=("year", "month", "day"))
            assert_same_rows(got, brute_force(readings, PLACES, how), RESULT_COLUMNS)
    dealt = pair_by_cell(left, right, pairs_per_task=5, stored_by=("year", "month", "day"))
    per_task = dealt.groupBy(F.spark_partition_id()).agg(F.count_distinct("day").alias("days"))
    assert per_task.agg(F.max("days")).first()[0] < 40


def test_number_of_tasks_follows_from_the_number_of_pairs(spark):
    left, right = spark.createDataFrame(READINGS, READING_SCHEMA), spark.createDataFrame(PLACES * 40, PLACE_SCHEMA)
    pairs = len(brute_force(READINGS, PLACES * 40, "inner"))
    assert pair_by_cell(left, right, pairs_per_task=10).rdd.getNumPartitions() >= pairs // 10
