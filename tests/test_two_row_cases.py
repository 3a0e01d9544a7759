"""A few made-up hotels and readings through the whole job, with cells worked out by hand.

At one character a cell is 45 by 45 degrees: points north of the equator and east of
Greenwich up to 45 degrees lie in cell s, those west of it in cell e.
"""

from cellwise.operators.cells import pair_by_cell
from cellwise.operators.hotels import fill_coordinates, keyed_places
from cellwise.operators.weather import kept_readings

HOTELS = "Id string, Name string, Country string, City string, Address string, Latitude string, Longitude string"
WEATHER = (
    "avg_tmpr_c string, avg_tmpr_f string, lat double, lng double, wthr_date string, "
    "year string, month string, day string"
)
ANSWERS = "place_query string, candidate_rank int, lat double, lng double"


def pairs(spark, how):
    hotels = [
        ("east", "Dune Lodge", "AA", "Oasis", "1 Sand Row", "20.0", "30.0"),
        ("asked", "Palm Court", "AA", "Oasis", None, "NA", "30.0"),
        ("unknown", "No Answer", "AA", "Oasis", None, None, None),
    ]
    answers = [("Palm Court, null, Oasis, AA", 2, -20.0, 30.0), ("Palm Court, null, Oasis, AA", 1, 21.0, 31.0)]
    readings = [
        ("30.0", "86.0", 5.0, 5.0, "2020-02-29", "2020", "2", "29"),
        ("31.0", "87.8", 6.0, 5.0, "2020-02-29", "2020", "2", "29"),  # same cell and day, further north
        ("25.0", "77.0", 5.0, -5.0, "2020-02-29", "2020", "2", "29"),
    ]
    filled = fill_coordinates(spark.createDataFrame(hotels, HOTELS), spark.createDataFrame(answers, ANSWERS))
    kept = kept_readings(spark.createDataFrame(readings, WEATHER), precision=1)
    found = pair_by_cell(kept, keyed_places(filled, precision=1), how=how).collect()
    return sorted((r.geohash, r.avg_tmpr_c, r.Id or "") for r in found)


def test_first_reading_of_a_cell_meets_placed_and_repaired_hotels(spark):
    assert pairs(spark, "inner") == [("s", "30.0", "asked"), ("s", "30.0", "east")]


def test_left_pairing_keeps_the_reading_without_hotels(spark):
    assert pairs(spark, "left") == [("e", "25.0", ""), ("s", "30.0", "asked"), ("s", "30.0", "east")]
