"""Data-quality and summary reports around the hotel-weather job.

Quarantine reports return the rows a step cannot use, with a reason; summaries
aggregate the job's pairs. Every function takes a session and the folder of
stored tables and returns a DataFrame. Functions ending in ``_of`` take
DataFrames instead, so they also run over a job output read back from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.functions.coordinates import is_missing, parse_coordinate
from cellwise.functions.distance import great_circle
from cellwise.functions.places import csv_field_count, without_final_cr
from cellwise.operators import cells as cells_op
from cellwise.operators import geocode as geocode_op
from cellwise.operators import hotels as hotels_op
from cellwise.operators import weather as weather_op
from cellwise.operators.weather import WEATHER_COLUMNS
from cellwise.plans import steps
from cellwise.plans.steps import load
from cellwise.sources.intermediate import stored


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return load(spark, data_dir, "hotels"), load(spark, data_dir, "weather"), load(spark, data_dir, "gazetteer")


# -- quarantine --------------------------------------------------------------


def hotels_unusable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel rows that still have no cell after filling, with the reason."""
    hotels, _, gazetteer = _tables(spark, data_dir)
    return hotels_op.unusable_hotels(hotels, gazetteer)


def weather_invalid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose point cannot be placed in a cell, with the reason."""
    return weather_op.invalid_readings(load(spark, data_dir, "weather")).select(*WEATHER_COLUMNS, "reason")


def bad_field_counts_of(lines: DataFrame, expected_fields: int = 7) -> DataFrame:
    """Lines of CSV files whose field count differs from the header's.

    The first line of each file (its header) and lines that are empty once a
    final carriage return is removed are skipped.
    """
    body = lines.where(F.col("line_no") != 1).withColumn("_text", without_final_cr("line"))
    counted = body.where(F.length("_text") > 0).withColumn("fields", csv_field_count("_text"))
    return counted.where(F.col("fields") != expected_fields).select("file_name", "line_no", "fields", "line")


def hotel_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw hotel CSV lines whose field count is not the header's seven."""
    return bad_field_counts_of(load(spark, data_dir, "hotel_lines"))


# -- profiles of the inputs --------------------------------------------------


def unresolved_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place texts of incomplete hotels that the stored answers cannot resolve.

    With the number of hotel rows and ids each affects, and whether a stored text
    differs from it only in case or spacing.
    """
    hotels, _, gazetteer = _tables(spark, data_dir)
    missing = hotels_op.with_place_query(hotels_op.flag_missing(hotels).where(F.col("missing")))
    answers = geocode_op.resolve_places(missing, gazetteer)
    unresolved = answers.where(~F.col("resolved")).select("place_query")
    counts = (
        missing.join(unresolved, "place_query", "left_semi")
        .groupBy("place_query")
        .agg(F.count(F.lit(1)).alias("hotel_rows"), F.count_distinct("Id").alias("hotel_ids"))
    )
    return geocode_op.near_miss_texts(counts, gazetteer).select("place_query", "hotel_rows", "hotel_ids", "near_miss")


def geocode_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: hotel rows that needed geocoding and how many stored answers resolved."""
    hotels, _, gazetteer = _tables(spark, data_dir)
    missing = hotels_op.with_place_query(hotels_op.flag_missing(hotels).where(F.col("missing")))
    answers = geocode_op.first_candidates(gazetteer).select("place_query", F.lit(True).alias("_resolved"))
    resolved = F.coalesce(F.col("_resolved"), F.lit(False))
    return (
        missing.join(answers, "place_query", "left")
        .groupBy("Country")
        .agg(
            F.count(F.lit(1)).alias("missing_rows"),
            F.count(F.when(resolved, 1)).alias("resolved_rows"),
            F.count(F.when(~resolved, 1)).alias("unresolved_rows"),
        )
    )


def coordinate_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many coordinate texts are missing, unparseable, out of range or usable, per column."""
    hotels = load(spark, data_dir, "hotels")
    kinds = ("missing", "unparseable", "out_of_range", "usable")

    def kind(text: str, limit: float) -> F.Column:
        value = parse_coordinate(text)
        return (
            F.when(is_missing(text), "missing")
            .when(value.isNull(), "unparseable")
            .when(~F.coalesce(value.between(-limit, limit), F.lit(False)), "out_of_range")
            .otherwise("usable")
        )

    # one partial aggregate over both columns: a count per (column, kind) pair
    aggs = [
        F.count(F.when(kind(c, limit) == k, 1)).alias(f"{c}|{k}")
        for c, limit in (("Latitude", 90.0), ("Longitude", 180.0))
        for k in kinds
    ]
    wide = hotels.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("coordinate"), F.lit(k).alias("kind"), F.col(f"`{c}|{k}`").alias("row_count"))
            for c in ("Latitude", "Longitude")
            for k in kinds
        ]
    )
    return wide.select(F.inline(entries))


def hotel_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel ids on several rows, and whether the copies agree."""
    return hotels_op.duplicate_ids(load(spark, data_dir, "hotels"))


def cell_day_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell-days with several valid readings, and how many of them are plain resends."""
    return weather_op.cell_day_duplicates(load(spark, data_dir, "weather"))


def cell_readings_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty cells with the most valid readings over all days."""
    return weather_op.top_cells(load(spark, data_dir, "weather"), 20)


def cells_per_day_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct cells with a valid reading, per date."""
    return weather_op.cells_per_day(load(spark, data_dir, "weather"))


# -- around the pairs --------------------------------------------------------
#
# A hotel has a pair for every day, so the pairs are far more than the rows they come from. What hotels share with
# others of the same cells is worked out once for all of them.


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The hotel rows and the kept readings that the job pairs, each with their cell."""
    hotels, weather, gazetteer = _tables(spark, data_dir)
    places = hotels_op.keyed_places(hotels_op.fill_coordinates(hotels, gazetteer)).select("Id", "Country", "geohash")
    places = stored(places, "places")
    near = cells_op.readings_near_places(weather_op.keyed_readings(weather), places)
    kept = weather_op.one_per_cell_day(near).join(places.select("geohash").distinct(), "geohash", "left_semi")
    return places, stored(kept.select(*WEATHER_COLUMNS, "geohash"), "cell-days")


def same_cells(places: DataFrame, *by: str) -> tuple[DataFrame, DataFrame]:
    """Groups hotel Ids, apart for each value of ``by``, that lie in exactly the same cells.

    Returned are each Id's group, named in ``cells``, and one row for each group and cell of it, with the
    number of ``ids`` in the group. Almost every hotel lies in one cell, so there are hardly more groups than cells.
    """
    ids = places.groupBy(*by, "Id").agg(F.array_join(F.array_sort(F.collect_set("geohash")), " ").alias("cells"))
    groups = ids.groupBy(*by, "cells").agg(F.count(F.lit(1)).alias("ids"))
    return ids, groups.withColumn("geohash", F.explode(F.split("cells", " ")))


def _per_day(places: DataFrame, kept: DataFrame, by: tuple[str, ...], days: tuple[str, ...]) -> DataFrame:
    """Distinct ``hotels``, ``pairs``, distinct ``cells`` and ``mean_tmpr_c`` over the pairs of each day."""
    tmpr = F.col("avg_tmpr_c").try_cast("double")
    rows = places.groupBy(*by, "geohash").agg(F.count(F.lit(1)).alias("rows"))
    paired = kept.join(rows, "geohash").groupBy(*by, *days).agg(
        F.lit(0).cast("long").alias("hotels"),
        F.sum("rows").alias("pairs"),
        F.count_distinct("geohash").alias("cells"),
        F.sum(tmpr * F.col("rows")).alias("total"),
        F.sum(F.when(tmpr.isNotNull(), F.col("rows"))).alias("measured"),
    )
    _, groups = same_cells(places, *by)
    met = kept.join(groups, "geohash").select(*by, *days, "cells", "ids").distinct()
    hotels = met.groupBy(*by, *days).agg(F.sum("ids").alias("hotels"))
    sums = ("hotels", "pairs", "cells", "total", "measured")
    both = paired.unionByName(hotels, allowMissingColumns=True).groupBy(*by, *days).agg(*[F.sum(c).alias(c) for c in sums])
    return both.withColumn("mean_tmpr_c", F.col("total") / F.col("measured"))


def readings_without_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept readings whose cell holds no usable hotel after repair."""
    hotels, weather, gazetteer = _tables(spark, data_dir)
    places = hotels_op.keyed_places(hotels_op.fill_coordinates(hotels, gazetteer)).select("geohash").distinct()
    return weather_op.kept_readings(weather).join(places, "geohash", "left_anti").select(*WEATHER_COLUMNS, "geohash")


def hotels_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel ids none of whose rows gets weather, and whether any of them has a cell."""
    hotels, weather, gazetteer = _tables(spark, data_dir)
    filled = hotels_op.fill_coordinates(hotels, gazetteer)
    # rows without a cell cannot match, and only rows that may have one carry a key into the join
    placed = hotels_op.keyed_places(filled).select("Id", "geohash")
    reading_cells = weather_op.keyed_readings(weather).select("geohash").distinct().withColumn("_hit", F.lit(True))
    per_id = (
        placed.join(reading_cells, "geohash", "left")
        .select("Id", F.coalesce("_hit", F.lit(False)).alias("_matched"), F.lit(True).alias("_placed"))
        .union(hotels.select("Id", F.lit(False), F.lit(False)))
        .groupBy("Id")
        .agg(F.max("_matched").alias("_matched"), F.max("_placed").alias("has_cell"))
    )
    return per_id.where(~F.col("_matched")).select("Id", "has_cell")


def hotel_weather_days_of(pairs: DataFrame) -> DataFrame:
    """Per hotel id: days with weather, first and last date, and distinct cells."""
    return pairs.groupBy("Id").agg(
        F.count_distinct("wthr_date").alias("days"),
        F.min("wthr_date").alias("first_date"),
        F.max("wthr_date").alias("last_date"),
        F.count_distinct("geohash").alias("cells"),
    )


def hotel_weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel: on how many days and over which dates the job found weather."""
    places, kept = _sides(spark, data_dir)
    ids, groups = same_cells(places)
    # first for each group of hotels, under its name, then for the hotels in it
    columns = ("days", "first_date", "last_date", "cells")
    found = hotel_weather_days_of(kept.join(groups.withColumnRenamed("cells", "Id"), "geohash"))
    paired = cells_op.pair_by_cell(
        stored(found.withColumnRenamed("Id", "_cells"), "group-days"),
        stored(ids.withColumnRenamed("cells", "_cells"), "hotel-groups"),
        key="_cells",
        reading_columns=columns,
        place_columns=("Id",),
    )
    return paired.select("Id", *columns)


def output_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the job's output per day."""
    days = _per_day(*_sides(spark, data_dir), (), weather_op.DAY_COLUMNS)
    return days.select(*weather_op.DAY_COLUMNS, "pairs", "cells", "hotels")


def matched_hotels_approx_of(pairs: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct hotel ids with weather, per date (HyperLogLog++)."""
    return pairs.groupBy("wthr_date").agg(
        F.approx_count_distinct("Id", rsd=relative_error).cast("double").alias("approx_hotels")
    )


def matched_hotels_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct hotels with weather on each date of the job's output."""
    places, kept = _sides(spark, data_dir)
    return matched_hotels_approx_of(
        cells_op.pair_by_cell(kept, places, reading_columns=("wthr_date",), place_columns=("Id",))
    )


def cell_hotel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel cell: hotel rows, distinct ids, days with a reading and pairs made.

    Computed from the two sides of the join without forming the pairs, so it can
    be run before the job to size it and find skewed cells.
    """
    hotels, weather, gazetteer = _tables(spark, data_dir)
    places = hotels_op.keyed_places(hotels_op.fill_coordinates(hotels, gazetteer))
    return cells_op.cell_load(places, weather_op.keyed_readings(weather))


# -- geocoder quality and daily weather per country ---------------------------

EARTH_RADIUS_KM = 6371.0088


def geocode_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the stored answers locate hotels whose own coordinates are known.

    Hotels with usable coordinates serve as held-out truth: for each such row whose
    place text has a stored answer, the answer's cell is compared with the row's own
    cell. Per country: rows checked, rows whose answer falls in the same cell, and
    the mean great-circle distance in km between answer and own point. A geocoder
    that is trusted for incomplete rows should score well here.
    """
    hotels = hotels_op.parse_coordinates(load(spark, data_dir, "hotels"))
    own = hotels_op.with_place_query(
        hotels.where(~(is_missing("Latitude") | is_missing("Longitude")))
    )
    own = weather_op.keyed_readings(own, "lat", "lng", out="own_cell")
    answers = geocode_op.first_candidates(load(spark, data_dir, "gazetteer")).select(
        "place_query", F.col("lat").alias("a_lat"), F.col("lng").alias("a_lng")
    )
    answers = answers.transform(lambda a: weather_op.with_reading_cell(a, "a_lat", "a_lng", out="answer_cell"))
    checked = own.join(answers, "place_query", "inner")
    return checked.groupBy("Country").agg(
        F.count(F.lit(1)).alias("checked_rows"),
        F.count(F.when(F.col("answer_cell") == F.col("own_cell"), 1)).alias("same_cell_rows"),
        F.avg(great_circle("lat", "lng", "a_lat", "a_lng", EARTH_RADIUS_KM)).alias("mean_km"),
    )


def misplaced_hotels_of(enriched: DataFrame, farther_than_km: float = 100.0) -> DataFrame:
    """Hotel rows far from the other hotels of their city, such as ones with swapped coordinates.

    ``enriched`` has the hotel columns and their cell. A city's centre is the median latitude and
    the median longitude of its rows. The exact median is a partial aggregate that counts
    distinct values, so a city with very many hotels is reduced before the shuffle.
    """
    placed = hotels_op.parse_coordinates(enriched.where(F.col("geohash").isNotNull()))
    placed = placed.select("Id", "Country", "City", "lat", "lng")
    centres = placed.groupBy(F.col("Country").alias("_country"), F.col("City").alias("_city")).agg(
        F.percentile("lat", 0.5).alias("_lat"), F.percentile("lng", 0.5).alias("_lng")
    )
    same_city = F.col("Country").eqNullSafe(F.col("_country")) & F.col("City").eqNullSafe(F.col("_city"))
    return (
        placed.join(centres, same_city)
        .withColumn("distance_km", great_circle("lat", "lng", "_lat", "_lng", radius=6371.0))
        .where(F.col("distance_km") > farther_than_km)
        .select("Id", "Country", "City", "lat", "lng", "distance_km")
    )


def hotels_misplaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotels whose coordinates lie over 100 km from their city's centre and so get another place's weather."""
    return misplaced_hotels_of(steps.hotels_enrich(spark, data_dir))


def country_day_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel country and day: hotels with weather, pairs, and the mean temperature
    in degrees Celsius over the pairs (readings without a temperature are left out)."""
    days = _per_day(*_sides(spark, data_dir), ("Country",), ("wthr_date",))
    return days.select("Country", "wthr_date", "hotels", "pairs", "mean_tmpr_c")


def latest_weather_of(pairs: DataFrame, by: str = "Id") -> DataFrame:
    """Per hotel Id, or other column, the pair of its most recent day with weather.

    Ties on the day go to the smaller cell key, then the smaller temperatures.
    Written as one ``min`` over a struct whose first field is the day count
    negated, so a hotel with very many rows is reduced map-side like any other.
    """
    parsed = F.try_to_timestamp("wthr_date", F.lit("yyyy-MM-dd")).cast("date")
    days = F.datediff(parsed, F.lit("1970-01-01").cast("date"))
    # a date that does not parse sorts after every real day
    newest_first = F.coalesce(-days, F.lit(2**31 - 1))
    best = F.min(F.struct(newest_first.alias("_neg_day"), "geohash", "avg_tmpr_c", "avg_tmpr_f", "wthr_date")).alias("_b")
    return pairs.groupBy(F.col(by).alias("_by")).agg(best).select(
        F.col("_by").alias(by if by != "geohash" else "_cell"),
        F.col("_b.wthr_date").alias("wthr_date"),
        F.col("_b.geohash").alias("geohash"),
        F.col("_b.avg_tmpr_c").alias("avg_tmpr_c"),
        F.col("_b.avg_tmpr_f").alias("avg_tmpr_f"),
    )


def hotel_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hotel's latest weather found by the job: a current-conditions table."""
    places, kept = _sides(spark, data_dir)
    # an Id's latest reading is the latest of one of its cells
    newest = stored(latest_weather_of(kept, by="geohash").drop("_cell"), "latest-readings")
    columns = ("wthr_date", "avg_tmpr_c", "avg_tmpr_f")
    return latest_weather_of(cells_op.pair_by_cell(newest, places, reading_columns=columns, place_columns=("Id",)))
