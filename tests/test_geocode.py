from cellwise.operators.geocode import (
    RequestFailed,
    answers_of,
    ask_geocoder,
    calling,
    first_candidates,
    rank_ties,
    recorded,
    refresh_answers,
)
from cellwise.operators.hotels import fill_coordinates, unusable_hotels
from cellwise.plans.geocoding import failed_requests, geocode_missing_places, refresh_gazetteer
from tests.helpers import assert_same_rows

GAZ = "place_query string, candidate_rank int, lat double, lng double"
HOTELS = "Id string, Name string, Country string, City string, Address string, Latitude string, Longitude string"

# made-up stored answers: ties at rank 1, NULL candidates, repeats, a near-miss text
ANSWERS = [
    ("A, 1 St, X, US", 2, 1.0, 1.0),
    ("A, 1 St, X, US", 1, 5.0, 6.0),
    ("A, 1 St, X, US", 1, 4.0, 9.0),
    ("A, 1 St, X, US", 1, 4.0, 9.0),
    ("B, null, Y, FR", 1, None, None),
    ("B, null, Y, FR", 3, 0.0005, 2.0),
    ("c, 2 st, z, us", 1, 7.0, 7.0),
]


def test_first_candidates_and_ties(spark):
    gaz = spark.createDataFrame(ANSWERS, GAZ)
    assert_same_rows(
        first_candidates(gaz, with_counts=True),
        [("A, 1 St, X, US", 4.0, 9.0, 3), ("B, null, Y, FR", 0.0005, 2.0, 1), ("c, 2 st, z, us", 7.0, 7.0, 1)],
    )
    assert_same_rows(rank_ties(gaz), [("A, 1 St, X, US", 1, 2)])


def test_fill_replaces_both_coordinates_of_incomplete_rows_only(spark):
    gaz = spark.createDataFrame(ANSWERS, GAZ)
    hotels = spark.createDataFrame(
        [
            ("1", "A", "US", "X", "1 St", None, "3.0"),
            ("2", "B", "FR", "Y", None, "NA", "NA"),
            ("3", "C", "US", "Z", "2 St", "", ""),
            ("4", "A", "US", "X", "1 St", "10.0", "11.0"),
            ("1", "A", "US", "X", "1 St", None, "3.0"),
        ],
        HOTELS,
    )
    expected = [
        ("1", "A", "US", "X", "1 St", "4.0", "9.0"),
        ("2", "B", "FR", "Y", None, "5.0E-4", "2.0"),
        ("3", "C", "US", "Z", "2 St", "", ""),
        ("4", "A", "US", "X", "1 St", "10.0", "11.0"),
        ("1", "A", "US", "X", "1 St", "4.0", "9.0"),
    ]
    assert_same_rows(fill_coordinates(hotels, gaz), expected, list(hotels.columns))
    assert_same_rows(unusable_hotels(hotels, gaz).select("Id", "reason"), [("3", "unresolved")])


def test_geocoder_is_asked_once_per_distinct_text_and_errors_are_told_from_misses(spark, tmp_path):
    places = spark.createDataFrame([("p1",), ("p1",), ("p2",), ("boom",), ("busy",), ("none",), (None,)], "place_query string")
    log = tmp_path / "asked"
    log.mkdir()

    # a made-up geocoder: records each question as a file, fails on two texts, misses another
    def make_resolver():
        import os
        import uuid

        def resolve(text):
            open(os.path.join(str(log), f"{text}-{uuid.uuid4().hex}"), "w").close()
            if text == "boom":
                raise TimeoutError("service down")
            if text == "busy":
                raise RequestFailed(429)
            if text == "none":
                return None
            return [(1.0, 2.0), (3.0, 4.0)] if text == "p1" else (5.0, 6.0)

        return resolve

    ask_geocoder(places, calling(make_resolver, parallelism=3)).write.parquet(str(tmp_path / "replies"))
    replies = spark.read.parquet(str(tmp_path / "replies"))
    assert_same_rows(
        replies.select("place_query", "status"), [("p1", 200), ("p2", 200), ("none", 200), ("boom", None), ("busy", 429)]
    )
    assert_same_rows(answers_of(replies), [("p1", 1, 1.0, 2.0), ("p1", 2, 3.0, 4.0), ("p2", 1, 5.0, 6.0)])
    asked = sorted(name.split("-")[0] for name in __import__("os").listdir(log))
    assert asked == ["boom", "busy", "none", "p1", "p2"]


# made-up hotels without coordinates and a geocoder's replies to them; nothing came back for D
WAITING = [(str(i), name, "US", "X", "1 St", "NA", None) for i, name in enumerate("AABCCD")] + [
    ("9", "E", "US", "X", "1 St", "1.0", "2.0")
]
REPLIES = [
    ("A, 1 St, X, US", 200, [(None, None), (8.0, 9.0)]),
    ("B, 1 St, X, US", 200, []),
    ("C, 1 St, X, US", 500, []),
    ("C, 1 St, X, US", 500, []),
    ("E, 1 St, X, US", 402, []),
]
REPLY = "place_query string, status int, positions array<struct<lat: double, lng: double>>"


def test_failed_requests_are_told_from_unknown_places(spark, tmp_path):
    hotels, replies = spark.createDataFrame(WAITING, HOTELS), spark.createDataFrame(REPLIES, REPLY)
    resolved = geocode_missing_places(spark, hotels, recorded(replies), str(tmp_path / "replies"))
    assert_same_rows(
        resolved,
        [
            ("A, 1 St, X, US", 8.0, 9.0, True, 200, False),
            ("B, 1 St, X, US", None, None, False, 200, False),
            ("C, 1 St, X, US", None, None, False, 500, True),
            ("D, 1 St, X, US", None, None, False, None, True),
        ],
        ["place_query", "lat", "lng", "resolved", "status", "failed"],
    )
    assert_same_rows(failed_requests(hotels, resolved), [("C, 1 St, X, US", 500, 2), ("D, 1 St, X, US", None, 1)])


def test_refresh_asks_only_for_texts_without_an_answer(spark, tmp_path):
    stored = spark.createDataFrame([("A, 1 St, X, US", 1, 4.0, 4.0), ("B, 1 St, X, US", 1, None, None)], GAZ)
    replies = spark.createDataFrame([(text, 200, [(7.0, 7.0)]) for text in ("A, 1 St, X, US", "B, 1 St, X, US")], REPLY)
    out = str(tmp_path / "answers")
    refresh_gazetteer(spark, spark.createDataFrame(WAITING, HOTELS), stored, recorded(replies), str(tmp_path / "replies"), out)
    assert_same_rows(spark.read.parquet(out), [("A, 1 St, X, US", 1, 4.0, 4.0), ("B, 1 St, X, US", 1, 7.0, 7.0)])


def test_refresh_replaces_whole_texts(spark):
    stored = spark.createDataFrame(ANSWERS, GAZ)
    fresh = spark.createDataFrame([("A, 1 St, X, US", 1, 0.5, 0.5), ("new", 1, 2.0, 2.0)], GAZ)
    got = refresh_answers(stored, fresh)
    assert_same_rows(
        got.where("place_query = 'A, 1 St, X, US' OR place_query = 'new'"),
        [("A, 1 St, X, US", 1, 0.5, 0.5), ("new", 1, 2.0, 2.0)],
    )
    assert got.count() == 5


def test_error_modes_fail_naming_the_row(spark):
    import pytest

    from cellwise.operators.hotels import keyed_places

    gaz = spark.createDataFrame(ANSWERS, GAZ)
    hotels = spark.createDataFrame([("7", "Unknown", "US", "Q", "9 Rd", "NA", "1.0")], HOTELS)
    with pytest.raises(Exception, match="no stored answer for place: Unknown, 9 Rd, Q, US"):
        fill_coordinates(hotels, gaz, on_unresolved="error").collect()
    bad = spark.createDataFrame([("8", "A", "US", "X", "1 St", "95.0", "1.0")], HOTELS)
    with pytest.raises(Exception, match="invalid point in 8"):
        keyed_places(bad, on_invalid="error").collect()
    assert keyed_places(bad).count() == 0


def test_stored_answer_path_runs_no_python(spark):
    gaz = spark.createDataFrame(ANSWERS, GAZ)
    hotels = spark.createDataFrame([("1", "A", "US", "X", "1 St", None, "3.0")], HOTELS)
    plan = fill_coordinates(hotels, gaz)._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert python_node not in plan


# made-up coordinate texts, including the kinds of dirt hotel exports carry
_TEXTS = ["1.5", "NA", "", "  ", "\t", "na", "N/A", " NA", "1,5", "95.0", "-0.0", "4e1", "7d", None]


def test_fill_keeps_row_count_and_complete_rows(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from cellwise.functions.coordinates import is_missing

    gaz = spark.createDataFrame(ANSWERS, GAZ)
    names = st.sampled_from(["A", "B", "c", "Zed"])
    row = st.tuples(names, st.sampled_from(_TEXTS), st.sampled_from(_TEXTS))

    @settings(max_examples=15, deadline=None)
    @given(st.lists(row, min_size=1, max_size=30))
    def check(rows):
        data = [(str(i), n, "US", "X", "1 St", a, b) for i, (n, a, b) in enumerate(rows)]
        hotels = spark.createDataFrame(data, HOTELS)
        filled = {r.Id: r for r in fill_coordinates(hotels, gaz).collect()}
        assert len(filled) == len(data)
        complete = hotels.where(~(is_missing("Latitude") | is_missing("Longitude"))).collect()
        for r in complete:
            assert filled[r.Id] == r

    check()
