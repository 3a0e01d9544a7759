"""A store of readings arranged by place, so that reading one region leaves most of the others' data unread.

Rows are sorted by fine map cells. Their keys follow a curve on which near points mostly stay near, so each
file, and each page in it, covers a small patch of the map. Parquet keeps the range of latitudes and longitudes
of both, and the filter of a rectangle skips those that lie outside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.functions.geohash import with_cell_key

#: Cells of about 150 m, fine enough to order the readings of one town.
ORDER_PRECISION = 7
FILE_ROWS = 5_000_000


def write_by_place(readings: DataFrame, path: str, file_rows: int = FILE_ROWS) -> None:
    """Writes all readings in the order of their place, in place of what the path held. Rows without a valid point come first."""
    keyed = with_cell_key(readings, out="_place", precision=ORDER_PRECISION)
    # the hash divides a place with very many readings among tasks
    order = ("_place", "_spread")
    ranged = keyed.withColumn("_spread", F.xxhash64(*readings.columns)).repartitionByRange(*order)
    ranged.sortWithinPartitions(*order).drop(*order).write.mode("overwrite").option("maxRecordsPerFile", file_rows).parquet(path)


def read_rectangle(
    spark: SparkSession, path: str, south: float, north: float, west: float, east: float
) -> DataFrame:
    """The stored readings inside a rectangle, edges included. One with ``west`` > ``east`` crosses the 180th meridian."""
    lng = F.col("lng")
    inside = lng.between(west, east) if west <= east else lng.between(west, 180.0) | lng.between(-180.0, east)
    return spark.read.parquet(path).where(F.col("lat").between(south, north) & inside)
