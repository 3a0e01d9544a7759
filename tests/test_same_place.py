"""Groups of listings at one place, against measuring every pair. Names and points are made up."""

import random

import pytest

from cellwise.operators.same_place import same_place_groups


def test_no_listings(spark):
    assert same_place_groups(spark.createDataFrame([], "Id string, Name string, lat double, lng double")).count() == 0
