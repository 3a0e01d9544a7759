"""Temperatures for places whose own map cell has no reading, from the smallest larger area that has some.

A cell's key starts with the keys of the larger areas around it. Readings are averaged once for every area
and day; a place's cell then looks its areas up and keeps the smallest one of each day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwise.functions.geohash import DEFAULT_PRECISION
from cellwise.operators.cells import pair_by_cell, place_records
from cellwise.sources.intermediate import stored

AREA_DAY_COLUMNS = ("wthr_date", "readings", "tmpr_c")


def _areas(precision: int) -> Column:
    """A row for each area around a cell, itself included."""
    return F.explode(F.array(*[F.substring("geohash", 1, p) for p in range(1, precision + 1)])).alias("area")


def area_temperatures(daily: DataFrame, precision: int = DEFAULT_PRECISION) -> DataFrame:
    """(area, wthr_date, readings, tmpr_c): number and mean of the cells' daily temperatures in areas of every size."""
    return daily.select(_areas(precision), "wthr_date", "tmpr_c").groupBy("area", "wthr_date").agg(
        F.count("*").alias("readings"), F.avg("tmpr_c").alias("tmpr_c")
    )


def nearest_area_weather(places: DataFrame, daily: DataFrame, precision: int = DEFAULT_PRECISION) -> DataFrame:
    """(Id, wthr_date, precision, readings, tmpr_c) for each place row and day with a reading in any of its areas.

    ``places`` have ``Id`` and their cell in ``geohash``, ``daily`` the same kind of cells. A large area holds many
    cells and a city many hotels, so both joins cut keys that make very many pairs.
    """
    placed = stored(place_records(places.where("geohash IS NOT NULL"), place_columns=("Id",)), "place-records")
    cells = placed.select("geohash").distinct()
    around = cells.select("geohash", _areas(precision))
    found = pair_by_cell(
        stored(area_temperatures(daily, precision), "area-temperatures"),
        around.withColumn("_once", F.lit(1)),
        key="area",
        reading_columns=AREA_DAY_COLUMNS,
        place_columns=("geohash",),
        copies="_once",
    )
    smallest = F.max_by(F.struct(F.length("area").alias("precision"), "readings", "tmpr_c"), F.length("area"))
    chosen = found.groupBy("geohash", "wthr_date").agg(smallest.alias("_area")).select("geohash", "wthr_date", "_area.*")
    columns = ("wthr_date", "precision", "readings", "tmpr_c")
    chosen = stored(chosen, "cell-temperatures")
    paired = pair_by_cell(
        chosen, placed, reading_columns=columns, place_columns=("Id",), copies="_copies", stored_by=("wthr_date",)
    )
    return paired.select("Id", *columns)
