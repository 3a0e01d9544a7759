"""The history of a cell's chosen reading, worked out by hand."""

from cellwise.operators.history import add_arrivals, known_on, read_history, reading_history, write_history
from tests.helpers import assert_same_rows, multiset

FEED = "received_date string, avg_tmpr_c string, avg_tmpr_f string, lat double, lng double, wthr_date string, year string, month string, day string"
DAY = ("2016-08-01", "2016", "8", "1")


def arrival(received, tmpr, lat, lng=16.3, day=DAY):
    return (received, tmpr, None, lat, lng, *day)


ROWS = [
    arrival("2016-08-01", "20.0", 48.19),
    arrival("2016-08-01", "21.0", 48.18),  # comes first of its day
    arrival("2016-08-02", "21.0", 48.18),  # the same again changes nothing
    arrival("2016-08-03", "19.0", 48.20),  # comes later in order
    arrival("2016-08-04", None, 48.18),  # no temperature sorts first
    arrival("2016-08-05", "25.0", None),  # no point
]


def test_only_better_arrivals_replace_the_choice(spark):
    got = reading_history(spark.createDataFrame(ROWS, FEED)).select("avg_tmpr_c", "lat", "known_from", "known_until")
    assert_same_rows(got, [("21.0", 48.18, "2016-08-01", "2016-08-04"), (None, 48.18, "2016-08-04", None)])


def test_the_past_stays_as_it_was_known(spark):
    history = reading_history(spark.createDataFrame(ROWS, FEED))
    assert [r.avg_tmpr_c for r in known_on(history, "2016-08-03").collect()] == ["21.0"]
    assert [r.avg_tmpr_c for r in known_on(history, "2016-08-04").collect()] == [None]
    assert known_on(history, "2016-07-31").count() == 0


def test_arrivals_can_be_added_and_added_again(spark, tmp_path):
    other_day = arrival("2016-08-02", "18.0", 48.18, day=("2016-08-02", "2016", "8", "2"))
    path = str(tmp_path / "history")
    write_history(spark.createDataFrame([*ROWS[:3], other_day], FEED), path)
    want = multiset(reading_history(spark.createDataFrame([*ROWS, other_day], FEED)).collect())
    for _ in range(2):
        add_arrivals(spark, path, spark.createDataFrame(ROWS[3:], FEED))
        assert multiset(read_history(spark, path).collect()) == want
