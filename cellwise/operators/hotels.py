"""Operators on place records (hotels): flag, parse, geocode-fill and key them by cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwise.functions.coordinates import coordinate_text, is_missing, parse_coordinate
from cellwise.functions.geohash import (
    DEFAULT_PRECISION,
    is_valid_point,
    keep_valid_points,
    require_valid_points,
    with_cell_key,
)
from cellwise.functions.places import place_query
from cellwise.operators.geocode import first_candidates

HOTEL_COLUMNS = ("Id", "Name", "Country", "City", "Address", "Latitude", "Longitude")
PLACE_COLUMNS = ("Id", "Name", "Country", "City", "Address")

# names of the helper columns these operators add and drop again
_LAT, _LNG = "_lat", "_lng"


def flag_missing(hotels: DataFrame, lat: str = "Latitude", lng: str = "Longitude", out: str = "missing") -> DataFrame:
    """Append ``out``: true when either coordinate text is missing (see :func:`is_missing`)."""
    return hotels.withColumn(out, is_missing(lat) | is_missing(lng))


def parse_coordinates(hotels: DataFrame, lat: str = "Latitude", lng: str = "Longitude") -> DataFrame:
    """Append ``lat`` and ``lng`` doubles parsed from the coordinate texts."""
    return hotels.withColumns({"lat": parse_coordinate(lat), "lng": parse_coordinate(lng)})


def with_place_query(hotels: DataFrame, out: str = "place_query") -> DataFrame:
    """Append the geocoder text ``Name, Address, City, Country``."""
    return hotels.withColumn(out, place_query())


def fill_coordinates(
    hotels: DataFrame,
    gazetteer: DataFrame,
    lat: str = "Latitude",
    lng: str = "Longitude",
    flag: str | None = None,
    on_unresolved: str = "keep",
) -> DataFrame:
    """Replace both coordinate texts of every row missing one with its stored answer.

    Rows that are complete are passed through untouched and never shuffled: only
    the rows that need an answer are joined to the reduced answers, then the two
    parts are put back together. Rows whose text has no answer are kept as they
    were (``on_unresolved="keep"``) or fail the job naming the place text
    (``on_unresolved="error"``). The row count is unchanged. Hotel columns beyond
    the standard seven are kept. With ``flag`` set, a boolean column of that name
    tells which rows were filled.
    """
    if on_unresolved not in ("keep", "error"):
        raise ValueError(f"on_unresolved must be 'keep' or 'error', got {on_unresolved!r}")
    missing = is_missing(lat) | is_missing(lng)
    complete = hotels.where(~missing)
    to_fill = hotels.where(missing).withColumn("_pq", place_query())
    answers = first_candidates(gazetteer).select(
        F.col("place_query").alias("_pq"), F.col("lat").alias(_LAT), F.col("lng").alias(_LNG)
    )
    resolved = F.col(_LAT).isNotNull()
    joined = to_fill.join(answers, "_pq", "left")
    if on_unresolved == "error":
        message = F.concat(F.lit("no stored answer for place: "), F.col("_pq"))
        joined = joined.where(F.when(resolved, F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
    filled = joined.withColumns(
        {
            lat: F.when(resolved, coordinate_text(_LAT)).otherwise(F.col(lat)),
            lng: F.when(resolved, coordinate_text(_LNG)).otherwise(F.col(lng)),
        }
    )
    columns = hotels.columns
    if flag:
        filled = filled.withColumn(flag, resolved)
        complete = complete.withColumn(flag, F.lit(False))
        columns = columns + [flag]
    return complete.select(*columns).unionByName(filled.select(*columns))


def with_hotel_cell(
    hotels: DataFrame,
    lat: str = "Latitude",
    lng: str = "Longitude",
    out: str = "geohash",
    precision: int = DEFAULT_PRECISION,
    on_invalid: str = "null",
) -> DataFrame:
    """Append the cell of each row's parsed coordinates.

    A row whose point is unusable gets a NULL cell (``on_invalid="null"``), is
    removed (``"drop"``) or fails the job naming its Id (``"error"``). Stored
    coordinate columns stay text.
    """
    parsed = hotels.withColumns({_LAT: parse_coordinate(lat), _LNG: parse_coordinate(lng)})
    if on_invalid == "null":
        return with_cell_key(parsed, _LAT, _LNG, out, precision).drop(_LAT, _LNG)
    return keyed_places(hotels, lat, lng, out, precision, on_invalid=on_invalid)


def keyed_places(
    hotels: DataFrame,
    lat: str = "Latitude",
    lng: str = "Longitude",
    out: str = "geohash",
    precision: int = DEFAULT_PRECISION,
    on_invalid: str = "drop",
) -> DataFrame:
    """Only the hotel rows with a usable point, with a non-nullable cell key, ready to join.

    Unusable rows can never match a cell, so they are dropped before the key is
    computed (``on_invalid="drop"``); that keeps the join key non-nullable (see
    :func:`with_cell_key`). ``on_invalid="error"`` fails the job naming the Id.
    """
    parsed = hotels.withColumns({_LAT: parse_coordinate(lat), _LNG: parse_coordinate(lng)})
    if on_invalid == "drop":
        valid = keep_valid_points(parsed, _LAT, _LNG)
    elif on_invalid == "error":
        valid = require_valid_points(parsed, _LAT, _LNG, "Id")
    else:
        raise ValueError(f"on_invalid must be 'null', 'drop' or 'error', got {on_invalid!r}")
    return with_cell_key(valid, _LAT, _LNG, out, precision, valid_only=True).drop(_LAT, _LNG)


def enrich_hotels(hotels: DataFrame, gazetteer: DataFrame, precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Fill missing coordinates from stored answers, then append each row's cell."""
    return with_hotel_cell(fill_coordinates(hotels, gazetteer), precision=precision)


def unusable_hotels(hotels: DataFrame, gazetteer: DataFrame, precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Hotel rows that still have no cell after filling, with the reason.

    ``reason`` is ``unresolved`` for a row that needed an answer and got none,
    else ``unparseable`` when a filled coordinate is not a number, else
    ``out_of_range`` (NaN, infinite, or beyond +-90 / +-180).
    """
    filled = fill_coordinates(hotels, gazetteer, flag="_filled")
    parsed = filled.withColumns(
        {
            "_needed": is_missing("Latitude") | is_missing("Longitude") | F.col("_filled"),
            _LAT: parse_coordinate("Latitude"),
            _LNG: parse_coordinate("Longitude"),
        }
    )
    reason = (
        F.when(F.col("_needed") & ~F.col("_filled"), F.lit("unresolved"))
        .when(F.col(_LAT).isNull() | F.col(_LNG).isNull(), F.lit("unparseable"))
        .otherwise(F.lit("out_of_range"))
    )
    return (
        parsed.where(~is_valid_point(_LAT, _LNG))
        .withColumn("reason", reason)
        .select(*HOTEL_COLUMNS, "reason")
    )


def duplicate_ids(hotels: DataFrame) -> DataFrame:
    """Ids on more than one row, with the row count and the number of distinct whole rows."""
    return (
        hotels.groupBy("Id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            # NULL-safe distinct count of whole rows: hash each row's columns in a struct
            F.count_distinct(F.struct(*HOTEL_COLUMNS)).alias("variants"),
        )
        .where(F.col("row_count") > 1)
    )
