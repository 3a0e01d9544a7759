"""Daily temperature series of map cells: days without a reading filled in, and hot or cold spells.

A series has at most one reading for each cell and day, so a cell's part of it is bounded by the calendar
however many readings its stations send.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwise.functions.coordinates import parse_coordinate
from cellwise.operators.weather import kept_readings


def with_temperature(readings: DataFrame) -> DataFrame:
    """Adds ``tmpr_c``, the Celsius text as a number, and drops readings without a finite one."""
    read = readings.withColumn("tmpr_c", parse_coordinate("avg_tmpr_c"))
    return read.where(F.abs("tmpr_c") < float("inf"))  # NaN counts as larger


def daily_temperatures(weather: DataFrame) -> DataFrame:
    """(geohash, wthr_date, tmpr_c): the temperature of each cell's chosen reading of a day, if it has one."""
    return with_temperature(kept_readings(weather)).select("geohash", "wthr_date", "tmpr_c")


def fill_gaps(daily: DataFrame) -> DataFrame:
    """The series with a row for every day between a cell's first and last reading, marked in ``filled``.

    Temperatures of missing days lie on the straight line between the readings before and after. Rows whose
    ``wthr_date`` is not a date are left out.
    """
    dated = daily.withColumn("_date", F.try_to_date("wthr_date")).where("_date IS NOT NULL")
    following = F.lead(F.struct("_date", "tmpr_c")).over(Window.partitionBy("geohash").orderBy("_date"))
    # each reading also makes the days up to the next one
    spans = dated.withColumn("_next", following).withColumn(
        "_days", F.greatest(F.coalesce(F.datediff("_next._date", "_date"), F.lit(1)), F.lit(1))
    )
    days = spans.withColumn("_day", F.explode(F.sequence(F.lit(0), F.col("_days") - 1)))
    filled = F.col("_day") > 0
    share = F.col("_day") / F.col("_days")
    return days.select(
        "geohash",
        F.date_add("_date", F.col("_day")).cast("string").alias("wthr_date"),
        F.when(filled, F.col("tmpr_c") * (1 - share) + F.col("_next.tmpr_c") * share).otherwise(F.col("tmpr_c")).alias("tmpr_c"),
        filled.alias("filled"),
    )


def spells(daily: DataFrame, hot: float = 25.0, cold: float = 5.0, min_days: int = 3) -> DataFrame:
    """The longest runs of at least ``min_days`` days in a row that are all hot or all cold in a cell.

    A day without a reading ends a run. ``peak_c`` is the highest temperature of a hot spell or the lowest of a cold one.
    """
    kind = F.when(F.col("tmpr_c") >= hot, "hot").when(F.col("tmpr_c") <= cold, "cold")
    marked = daily.select("geohash", kind.alias("kind"), F.try_to_date("wthr_date").alias("_date"), "tmpr_c")
    # within a run the date and the place in the order grow together
    place = F.row_number().over(Window.partitionBy("geohash", "kind").orderBy("_date"))
    runs = marked.where("kind IS NOT NULL AND _date IS NOT NULL").withColumn("_run", F.date_sub("_date", place))
    return (
        runs.groupBy("geohash", "kind", "_run")
        .agg(
            F.min("_date").cast("string").alias("first_date"),
            F.max("_date").cast("string").alias("last_date"),
            F.count("*").cast("int").alias("days"),
            F.when(F.col("kind") == "hot", F.max("tmpr_c")).otherwise(F.min("tmpr_c")).alias("peak_c"),
        )
        .where(F.col("days") >= min_days)
        .drop("_run")
    )
