"""Geocoding with a live geocoder, and keeping the stored answers up to date.

A geocoder is slow, costs money per request and may fail, so it is asked once
per distinct place text, its answers are written out before anything joins to
them (a lazy plan would otherwise ask again on every action), and
from then on the stored answers serve every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.operators import geocode as geocode_op
from cellwise.operators import hotels as hotels_op
from cellwise.operators.geocode import Geocoder
from cellwise.sources.files import write_table


def places_needing_answers(hotels: DataFrame) -> DataFrame:
    """Place texts of hotel rows that lack a coordinate (one row per hotel row)."""
    return hotels_op.with_place_query(hotels_op.flag_missing(hotels).where(F.col("missing"))).select("place_query")


def geocode_missing_places(
    spark: SparkSession, hotels: DataFrame, geocoder: Geocoder, replies_path: str
) -> DataFrame:
    """Ask the geocoder for each distinct text of hotels lacking coordinates.

    The replies are written to ``replies_path`` and read back, so nothing downstream
    asks again. Returns one row per distinct text: ``place_query, lat, lng, resolved,
    status, failed``, with the first usable position as the answer. Texts with
    ``failed`` are worth sending again; others without an answer are unknown places.
    """
    places = places_needing_answers(hotels)
    write_table(geocode_op.ask_geocoder(places, geocoder), replies_path)
    replies = spark.read.schema(geocode_op.REPLY_SCHEMA).parquet(replies_path)
    resolved = geocode_op.resolve_places(places, geocode_op.answers_of(replies))
    return geocode_op.with_request_state(resolved, replies)


def failed_requests(hotels: DataFrame, resolved: DataFrame) -> DataFrame:
    """Texts whose request failed, with the status and the number of hotel rows that wait for them.

    ``resolved`` is what :func:`geocode_missing_places` returned for ``hotels``.
    """
    waiting = places_needing_answers(hotels).groupBy("place_query").agg(F.count(F.lit(1)).alias("hotel_rows"))
    failed = resolved.where("failed").select("place_query", "status")
    return failed.join(waiting, "place_query").select("place_query", "status", "hotel_rows")


def refresh_gazetteer(
    spark: SparkSession, hotels: DataFrame, gazetteer: DataFrame, geocoder: Geocoder, replies_path: str, output: str
) -> None:
    """Geocode the texts the stored answers cannot resolve and store a refreshed answer table.

    Texts of hotels lacking coordinates with no usable stored answer are sent to the
    geocoder. Its replies are written to ``replies_path``, failed requests included; the
    answers among them replace every stored candidate of the same text, and the result is
    written to ``output``, which must not be the path ``gazetteer`` was read from.
    """
    places = places_needing_answers(hotels)
    unresolved = geocode_op.resolve_places(places, gazetteer).where(~F.col("resolved")).select("place_query")
    write_table(geocode_op.ask_geocoder(unresolved, geocoder), replies_path)
    replies = spark.read.schema(geocode_op.REPLY_SCHEMA).parquet(replies_path)
    write_table(geocode_op.refresh_answers(gazetteer, geocode_op.answers_of(replies)), output)
