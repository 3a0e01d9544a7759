"""Single steps of the job run over stored tables, one function per step.

Each function takes a session and the folder holding the tables
(``hotels.parquet``, ``weather.parquet``, ``gazetteer.parquet``,
``hotel_lines.parquet``) and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.functions.geohash import MAX_PRECISION, register_geohash_function, with_cell_key
from cellwise.operators import areas as areas_op
from cellwise.operators import cells as cells_op
from cellwise.operators import geocode as geocode_op
from cellwise.operators import history as history_op
from cellwise.operators import hotels as hotels_op
from cellwise.operators import nearest as nearest_op
from cellwise.operators import place_matches as matches_op
from cellwise.operators import same_place as same_place_op
from cellwise.operators import series as series_op
from cellwise.operators import summaries as summaries_op
from cellwise.operators import weather as weather_op
from cellwise.operators.hotels import HOTEL_COLUMNS
from cellwise.operators.weather import WEATHER_COLUMNS
from cellwise.sources.files import read_partitioned_parquet, write_partitioned
from cellwise.sources.intermediate import new_path
from cellwise.sources.regions import read_rectangle, write_by_place


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one stored table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


# -- cell keys ---------------------------------------------------------------


def geohash_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored geocoder candidate with the cell of its point (NULL when unusable)."""
    gazetteer = load(spark, data_dir, "gazetteer")
    return with_cell_key(gazetteer, "lat", "lng", "geohash")


def geohash_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hotel row with the cell of its parsed text coordinates; no repair."""
    return hotels_op.with_hotel_cell(load(spark, data_dir, "hotels")).select(*HOTEL_COLUMNS, "geohash")


def geohash_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with the cell of its point (NULL when invalid)."""
    return weather_op.with_reading_cell(load(spark, data_dir, "weather")).select(*WEATHER_COLUMNS, "geohash")


def geohash_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``geohash(lat, lng)`` for the session's SQL and call it from SQL text."""
    register_geohash_function(spark, "geohash")
    load(spark, data_dir, "weather").createOrReplaceTempView("weather_readings")
    return spark.sql("SELECT lat, lng, geohash(lat, lng) AS geohash FROM weather_readings")


def geohash_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys at every precision 1..12 of each distinct valid reading point."""
    points = (
        weather_op.keyed_readings(load(spark, data_dir, "weather"))
        .select(
            # -0.0 and 0.0 are one point
            (F.col("lat") + F.lit(0.0)).alias("lat"),
            (F.col("lng") + F.lit(0.0)).alias("lng"),
        )
        .distinct()
    )
    # a cell's key starts with the keys of the larger cells around it
    staged = with_cell_key(points, out="_key", precision=MAX_PRECISION, valid_only=True)
    entries = F.array(
        *[
            F.struct(F.lit(p).alias("precision"), F.substring("_key", 1, p).alias("geohash"))
            for p in range(1, MAX_PRECISION + 1)
        ]
    )
    return staged.select("lat", "lng", F.inline(entries))


# -- coordinates and geocoding -----------------------------------------------


def missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hotel row with a flag telling whether it needs geocoding."""
    return hotels_op.flag_missing(load(spark, data_dir, "hotels")).select(*HOTEL_COLUMNS, "missing")


def parse_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel coordinate texts next to the doubles they parse to."""
    parsed = hotels_op.parse_coordinates(load(spark, data_dir, "hotels"))
    return parsed.select("Id", "Latitude", "Longitude", "lat", "lng")


def place_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The geocoder text of every hotel row."""
    return hotels_op.with_place_query(load(spark, data_dir, "hotels")).select("Id", "place_query")


def _missing_places(spark: SparkSession, data_dir: str) -> DataFrame:
    hotels = hotels_op.flag_missing(load(spark, data_dir, "hotels"))
    return hotels_op.with_place_query(hotels.where(F.col("missing")))


def geocode_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct place text of hotels lacking coordinates, resolved through stored answers."""
    return geocode_op.resolve_places(_missing_places(spark, data_dir), load(spark, data_dir, "gazetteer"))


def fill_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel rows with both coordinates of incomplete rows replaced by the stored answer."""
    hotels = load(spark, data_dir, "hotels")
    return hotels_op.fill_coordinates(hotels, load(spark, data_dir, "gazetteer")).select(*HOTEL_COLUMNS)


def gazetteer_first_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One usable answer per stored text, with its number of distinct usable candidates."""
    return geocode_op.first_candidates(load(spark, data_dir, "gazetteer"), with_counts=True)


def gazetteer_rank_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored texts whose best rank holds several different points."""
    return geocode_op.rank_ties(load(spark, data_dir, "gazetteer"))


def hotels_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel rows after filling, each with its cell."""
    hotels = load(spark, data_dir, "hotels")
    enriched = hotels_op.enrich_hotels(hotels, load(spark, data_dir, "gazetteer"))
    return enriched.select(*HOTEL_COLUMNS, "geohash")


def hotel_same_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that probably list one hotel several times, after filling: equal names at most 200 m apart."""
    filled = hotels_op.fill_coordinates(load(spark, data_dir, "hotels"), load(spark, data_dir, "gazetteer"))
    return same_place_op.same_place_groups(hotels_op.parse_coordinates(filled))


# -- readings and pairs ------------------------------------------------------


def dedupe_cell_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole reading per cell and day, the first in the stated order."""
    return weather_op.kept_readings(load(spark, data_dir, "weather"))


def _pairs_without_repair(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    places = hotels_op.keyed_places(load(spark, data_dir, "hotels"))
    return cells_op.pair_weather(load(spark, data_dir, "weather"), places, how=how)


def cell_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept readings paired with the hotels of their cell; no geocoding, no files."""
    return _pairs_without_repair(spark, data_dir, "inner")


def cell_join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`cell_join_inner`, also keeping readings whose cell holds no hotel."""
    return _pairs_without_repair(spark, data_dir, "left")


def hotel_weather_pairs(spark: SparkSession, data_dir: str, how: str = "inner") -> DataFrame:
    """The whole job's pairs over the stored tables, without file input or output."""
    from cellwise.plans.hotel_weather import hotel_weather

    tables = [load(spark, data_dir, t) for t in ("hotels", "weather", "gazetteer")]
    return hotel_weather(*tables, how=how)


# -- beyond equal cells, texts and days ---------------------------------------


def hotel_nearest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hotel row's nearest reading of every day within 20 km, whichever cell it lies in."""
    filled = hotels_op.fill_coordinates(load(spark, data_dir, "hotels"), load(spark, data_dir, "gazetteer"))
    placed = hotels_op.parse_coordinates(filled).withColumnsRenamed({"lat": "place_lat", "lng": "place_lng"})
    return nearest_op.place_weather(placed, load(spark, data_dir, "weather"))


def place_text_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For place texts without a stored answer, the most similar stored text, up to three characters off."""
    unresolved = geocode_places(spark, data_dir).where(~F.col("resolved")).select("place_query")
    return matches_op.similar_places(unresolved, geocode_op.first_candidates(load(spark, data_dir, "gazetteer")))


def weather_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading that was ever a cell's choice for its day, with the days on which it was; saved as a table first."""
    path = new_path(spark, "reading-history")
    history_op.write_history(load(spark, data_dir, "weather_feed"), path)
    return history_op.read_history(spark, path)


# -- series, areas and regions ------------------------------------------------


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell's daily temperatures, days without a reading filled from the days around them."""
    return series_op.fill_gaps(series_op.daily_temperatures(load(spark, data_dir, "weather")))


def weather_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of three or more hot or cold days in a row in each cell."""
    found = series_op.spells(series_op.daily_temperatures(load(spark, data_dir, "weather")))
    return found.select("geohash", "kind", "first_date", "last_date", "days", "peak_c")


def hotel_weather_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hotel row's temperature of every day, from the smallest area around it with a reading; saved by day first."""
    filled = hotels_op.fill_coordinates(load(spark, data_dir, "hotels"), load(spark, data_dir, "gazetteer"))
    daily = series_op.daily_temperatures(load(spark, data_dir, "weather"))
    found = areas_op.nearest_area_weather(hotels_op.keyed_places(filled), daily)
    path = new_path(spark, "hotel-temperatures")
    write_partitioned(found, path, ("wthr_date",), rebalance=False)  # made by day already
    return read_partitioned_parquet(spark, path, ("wthr_date",), found.schema, found.columns)


def cell_temperature_quantiles(
    spark: SparkSession, data_dir: str, first_date: str = "2016-08-20", last_date: str = "2016-10-10"
) -> DataFrame:
    """Low, middle and high temperatures of each cell over a range of dates, from summaries that are saved first."""
    path = new_path(spark, "temperature-summaries")
    summaries_op.write_summaries(load(spark, data_dir, "weather"), path)
    return summaries_op.temperature_quantiles(spark, path, first_date, last_date)


def weather_region_scan(
    spark: SparkSession, data_dir: str, south: float = 46.0, north: float = 49.0, west: float = 5.0, east: float = 12.0
) -> DataFrame:
    """The readings of a map rectangle, from a store arranged by place that is written first."""
    path = new_path(spark, "weather-by-place")
    write_by_place(load(spark, data_dir, "weather"), path)
    return read_rectangle(spark, path, south, north, west, east).select(*WEATHER_COLUMNS)
