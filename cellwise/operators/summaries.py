"""Temperature quantiles of map cells over any range of dates, from small summaries of each cell and day.

A summary is a quantile sketch, which merges with others. So a range of dates is answered without reading the
weather again, and a new day of readings only adds its own summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.operators.series import with_temperature
from cellwise.operators.weather import keyed_readings
from cellwise.sources.files import read_partitioned_parquet, write_partitioned

#: Values that a sketch keeps of its largest level. Shares are then off by about 0.004; by 0.013 at 200.
SKETCH_SIZE = 800

SHARES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def write_summaries(weather: DataFrame, path: str, replace: str = "all") -> None:
    """Summarises all readings with a valid point and a finite temperature by cell and day, in folders of days.

    ``replace="present"`` rewrites only the days that ``weather`` has readings for; these must be all readings of the day.
    """
    usable = with_temperature(keyed_readings(weather))
    summaries = usable.groupBy("geohash", "wthr_date").agg(
        F.count("*").alias("readings"), F.kll_sketch_agg_double("tmpr_c", SKETCH_SIZE).alias("sketch")
    )
    write_partitioned(summaries, path, ("wthr_date",), replace)


def temperature_quantiles(
    spark: SparkSession, path: str, first_date: str, last_date: str, shares: dict[str, float] = SHARES
) -> DataFrame:
    """Per cell, its readings from the first to the last date and the temperature at each of the named shares of them."""
    days = read_partitioned_parquet(spark, path, ("wthr_date",)).where(F.col("wthr_date").between(first_date, last_date))
    merged = days.groupBy("geohash").agg(F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch").alias("_all"))
    values = [F.kll_sketch_get_quantile_double("_all", F.lit(share)).alias(name) for name, share in shares.items()]
    return merged.select("geohash", "readings", *values)
