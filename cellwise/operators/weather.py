"""Operators on point readings (weather): key by cell, quarantine, keep one per cell and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwise.functions.geohash import (
    DEFAULT_PRECISION,
    is_valid_point,
    keep_valid_points,
    require_valid_points,
    with_cell_key,
)

WEATHER_COLUMNS = ("avg_tmpr_c", "avg_tmpr_f", "lat", "lng", "wthr_date", "year", "month", "day")
DAY_COLUMNS = ("year", "month", "day")
CELL_DAY_KEY = ("year", "month", "day", "geohash")
# for sorting: map cells tell most readings apart, years hardly any
SORTED_CELL_DAY_KEY = ("geohash", "day", "month", "year")
# the order that picks the kept reading of a cell and day, ascending, NULLs first
READING_ORDER = ("lat", "lng", "avg_tmpr_c", "avg_tmpr_f", "wthr_date")


def with_reading_cell(
    readings: DataFrame, lat: str = "lat", lng: str = "lng", out: str = "geohash", precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Append every reading's cell; NULL when its point is not valid. Keeps every row."""
    return with_cell_key(readings, lat, lng, out, precision)


def keyed_readings(
    readings: DataFrame,
    lat: str = "lat",
    lng: str = "lng",
    out: str = "geohash",
    precision: int = DEFAULT_PRECISION,
    on_invalid: str = "drop",
) -> DataFrame:
    """Readings with a valid point only, with a non-nullable cell key.

    The validity filter is a plain comparison, so Spark pushes it into the Parquet
    scan; the key is computed only for rows that survive it. ``on_invalid="error"``
    fails the job on the first reading with an invalid point instead.
    """
    if on_invalid == "drop":
        valid = keep_valid_points(readings, lat, lng)
    elif on_invalid == "error":
        valid = require_valid_points(readings, lat, lng, "wthr_date")
    else:
        raise ValueError(f"on_invalid must be 'drop' or 'error', got {on_invalid!r}")
    return with_cell_key(valid, lat, lng, out, precision, valid_only=True)


def invalid_readings(readings: DataFrame, lat: str = "lat", lng: str = "lng") -> DataFrame:
    """Readings whose point cannot be placed in a cell, with ``reason``:
    ``missing`` (NULL coordinate), ``not_finite`` (NaN or infinite), else ``out_of_range``."""
    la, ln = F.col(lat), F.col(lng)
    not_finite = F.isnan(la) | F.isnan(ln) | la.isin(float("inf"), float("-inf")) | ln.isin(float("inf"), float("-inf"))
    reason = (
        F.when(la.isNull() | ln.isNull(), F.lit("missing"))
        .when(not_finite, F.lit("not_finite"))
        .otherwise(F.lit("out_of_range"))
    )
    return readings.where(~is_valid_point(lat, lng)).withColumn("reason", reason)


def one_per_cell_day(
    keyed: DataFrame, key: tuple[str, ...] = SORTED_CELL_DAY_KEY, order: tuple[str, ...] = READING_ORDER
) -> DataFrame:
    """Keep the one whole reading per ``key`` that comes first in ``order`` (ascending, NULLs first).

    Deterministic: the result does not depend on row order or partitioning, and
    only whole equal rows can tie. ``row_number() == 1`` lets Spark add a
    map-side group limit, so each task ships at most one row per key to the
    shuffle; a station that floods one cell costs one row per task and day.
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return keyed.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def kept_readings(readings: DataFrame, precision: int = DEFAULT_PRECISION, on_invalid: str = "drop") -> DataFrame:
    """Valid readings keyed by cell, one per cell and day: the weather half of the job."""
    keyed = keyed_readings(readings, precision=precision, on_invalid=on_invalid)
    return one_per_cell_day(keyed).select(*WEATHER_COLUMNS, "geohash")


def cell_day_duplicates(readings: DataFrame, precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Cell-days with more than one valid reading, with the count of distinct whole readings.

    Distinctness treats NULL as equal to NULL and NaN as equal to NaN.
    """
    # most readings are distinct, so a task that reads them would only fill its memory by grouping them first
    keyed = keyed_readings(readings, precision=precision).repartition(*CELL_DAY_KEY)
    return (
        keyed.groupBy(*CELL_DAY_KEY)
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_distinct(F.struct(*WEATHER_COLUMNS)).alias("distinct_readings"),
        )
        .where(F.col("readings") > 1)
    )


def top_cells(readings: DataFrame, n: int = 20, precision: int = DEFAULT_PRECISION) -> DataFrame:
    """The ``n`` cells with the most valid readings over all days, with ``position`` 1..n.

    Ties go to the smaller key. Counting is a partial aggregate and the top-n is a
    per-partition take followed by a merge of n rows per partition, so no step
    sees more than one partition of cell counts.
    """
    counts = keyed_readings(readings, precision=precision).groupBy("geohash").agg(F.count(F.lit(1)).alias("readings"))
    top = counts.orderBy(F.col("readings").desc(), F.col("geohash").asc()).limit(n)
    w = Window.orderBy(F.col("readings").desc(), F.col("geohash").asc())
    return top.withColumn("position", F.row_number().over(w).cast("int"))


def cells_per_day(readings: DataFrame, relative_error: float = 0.01, precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Approximate number of distinct cells with a valid reading on each date (HyperLogLog++)."""
    return (
        keyed_readings(readings, precision=precision)
        .groupBy("wthr_date")
        .agg(F.approx_count_distinct("geohash", rsd=relative_error).cast("double").alias("approx_cells"))
    )
