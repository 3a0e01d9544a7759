"""The history of each map cell's daily reading, as later arrivals changed it.

Readings have a day they are about and a day on which they arrived. For each cell and day the chosen
reading can only be replaced by one that comes before it in ``READING_ORDER``, so the history is the
list of arrivals that beat all earlier ones. Those rows are all that later arrivals must be compared
with: adding to a history is the same computation over its rows and the new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwise.operators.weather import CELL_DAY_KEY, DAY_COLUMNS, READING_ORDER, WEATHER_COLUMNS, keyed_readings
from cellwise.sources.files import read_partitioned_parquet, write_partitioned
from cellwise.sources.intermediate import stored

HISTORY_COLUMNS = (*WEATHER_COLUMNS, "geohash", "known_from", "known_until")


def _history(keyed: DataFrame) -> DataFrame:
    """The history of readings that have a cell and, in ``known_from``, their day of arrival."""
    # a cell and day has one row for each day of arrival at most, however many readings came
    best = keyed.groupBy(*CELL_DAY_KEY, "known_from").agg(F.min(F.struct(*READING_ORDER)).alias("_reading"))
    arrivals = Window.partitionBy(*CELL_DAY_KEY).orderBy("known_from")
    before = F.min("_reading").over(arrivals.rowsBetween(Window.unboundedPreceding, -1))
    chosen = best.withColumn("_before", before).where("_before IS NULL OR _reading < _before")
    found = chosen.withColumn("known_until", F.lead("known_from").over(arrivals))
    reading = [F.col(c) if c in DAY_COLUMNS else F.col(f"_reading.{c}").alias(c) for c in WEATHER_COLUMNS]
    return found.select(*reading, "geohash", "known_from", "known_until")


def reading_history(feed: DataFrame) -> DataFrame:
    """Every reading that was ever a cell's choice for its day, and from when until when it was.

    ``feed`` has the reading columns and ``received_date``. ``known_until`` is NULL for the current choice.
    """
    return _history(keyed_readings(feed).withColumnRenamed("received_date", "known_from"))


def known_on(history: DataFrame, date: str) -> DataFrame:
    """The chosen readings as they stood at the end of a day."""
    then = (F.col("known_from") <= date) & (F.col("known_until").isNull() | (F.col("known_until") > date))
    return history.where(then).select(*WEATHER_COLUMNS, "geohash")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """A stored history, its day columns as text."""
    return read_partitioned_parquet(spark, path, columns=HISTORY_COLUMNS)


def write_history(feed: DataFrame, path: str) -> None:
    """Writes the history of a feed, split by day, in place of what the path held."""
    write_partitioned(reading_history(feed), path)


def add_arrivals(spark: SparkSession, path: str, arrivals: DataFrame) -> None:
    """Adds further rows of a feed to a stored history. Only days that they are about are read and rewritten.

    Adding rows again changes nothing, so a run that stopped may be repeated.
    """
    fresh = keyed_readings(arrivals).withColumnRenamed("received_date", "known_from")
    days = F.broadcast(fresh.select(*DAY_COLUMNS).distinct())  # as many as days of weather at most
    earlier = read_history(spark, path).join(days, [*DAY_COLUMNS], "left_semi")
    columns = (*WEATHER_COLUMNS, "geohash", "known_from")
    # written apart first, as Spark can't replace files that it is reading
    updated = stored(_history(earlier.select(*columns).unionByName(fresh.select(*columns))), "reading-history")
    write_partitioned(updated, path, replace="present")
