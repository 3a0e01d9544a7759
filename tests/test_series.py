"""Daily series, areas, summaries and regions on small cases worked by hand. All rows are made up for the tests."""

import glob

import pyarrow.parquet as pq
import pytest

from cellwise.operators.areas import nearest_area_weather
from cellwise.operators.series import daily_temperatures, fill_gaps, spells
from cellwise.operators.summaries import temperature_quantiles, write_summaries
from tests.helpers import assert_same_rows

DAILY = "geohash string, wthr_date string, tmpr_c double"


def reading(tmpr, lat, lng, date="2016-08-01"):
    year, month, day = date.split("-")
    return (tmpr, None, lat, lng, date, year, month.lstrip("0"), day.lstrip("0"))


def test_gaps_lie_on_a_line_between_readings(spark):
    rows = [("u2ed", "2016-08-31", 10.0), ("u2ed", "2016-09-03", 16.0), ("u2ed", "2016-09-04", 1.0), ("u2ee", "2016-09-01", 7.0)]
    wanted = [
        ("u2ed", "2016-08-31", 10.0, False),
        ("u2ed", "2016-09-01", 12.0, True),
        ("u2ed", "2016-09-02", 14.0, True),
        ("u2ed", "2016-09-03", 16.0, False),
        ("u2ed", "2016-09-04", 1.0, False),
        ("u2ee", "2016-09-01", 7.0, False),
    ]
    assert_same_rows(fill_gaps(spark.createDataFrame(rows, DAILY)), wanted, ["geohash", "wthr_date", "tmpr_c", "filled"])


def test_spells_need_three_days_in_a_row(spark):
    hot = [("a", f"2016-08-{d}", 25.0 + d - 30) for d in (30, 31)] + [("a", "2016-09-01", 25.5)]
    broken = [("b", f"2016-08-0{d}", 30.0) for d in (1, 2, 4, 5)]  # no reading on the third
    cold = [("b", f"2016-10-0{d}", t) for d, t in ((1, 5.0), (2, -3.0), (3, 4.0), (4, 5.1))]
    wanted = [("a", "hot", "2016-08-30", "2016-09-01", 3, 26.0), ("b", "cold", "2016-10-01", "2016-10-03", 3, -3.0)]
    assert_same_rows(spells(spark.createDataFrame(hot + broken + cold, DAILY)), wanted)


def test_the_smallest_area_with_a_reading_answers(spark):
    places = spark.createDataFrame([("1", "u2ed"), ("2", "u2ef"), ("2", "u2ef"), ("3", "zzzz"), ("4", None)], "Id string, geohash string")
    rows = [("u2ed", "2016-08-01", 10.0), ("u2ee", "2016-08-01", 20.0), ("u000", "2016-08-02", 5.0)]
    wanted = [
        ("1", "2016-08-01", 4, 1, 10.0),
        ("1", "2016-08-02", 1, 1, 5.0),
        *[("2", "2016-08-01", 3, 2, 15.0), ("2", "2016-08-02", 1, 1, 5.0)] * 2,
    ]
    assert_same_rows(nearest_area_weather(places, spark.createDataFrame(rows, DAILY)), wanted)
