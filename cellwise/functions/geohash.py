"""Geohash map cells as native Spark SQL expressions.

A geohash cell key is built from two integer grid indexes, one per axis, whose
bits are interleaved (longitude first) and spelled five bits per character.
Everything here is plain SQL arithmetic, so the key is evaluated inside
whole-stage codegen with no Python worker and no per-row UDF call.

Grid index for one axis of half-range ``h`` split into ``2**n`` cells of width
``w = 2h / 2**n``::

    i = min(floor((v + h) / w), 2**n - 1)
    i = i - 1   if v < i * w - h      # v + h may round up across a cell edge

``i * w - h`` is exact in double arithmetic (a small integer times a power of
two times 45), so the correction makes the index equal to the one obtained by
repeated halving, where a value exactly on an edge takes the upper half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Geohash base-32 alphabet: character k stands for the 5-bit value k.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

DEFAULT_PRECISION = 4
MAX_PRECISION = 12

LAT_HALF_RANGE = 90
LNG_HALF_RANGE = 180


def axis_bits(precision: int) -> tuple[int, int]:
    """Number of (longitude, latitude) bits of a key of ``precision`` characters."""
    _check_precision(precision)
    total = 5 * precision
    return (total + 1) // 2, total // 2


def _check_precision(precision: int) -> None:
    if not isinstance(precision, int) or not 1 <= precision <= MAX_PRECISION:
        raise ValueError(f"precision must be an integer from 1 to {MAX_PRECISION}, got {precision!r}")


def _double(value: float) -> str:
    # repr of a double reads back to the same double; the D suffix keeps it a double in SQL
    return f"{float(value)!r}D"


def grid_index_sql(value: str, half_range: int, bits: int) -> str:
    """SQL for the grid index of ``value`` on an axis [-half_range, half_range] cut into 2**bits cells."""
    cells = 1 << bits
    width = _double(2 * half_range / cells)
    half = _double(half_range)
    raw = f"LEAST(FLOOR(({value} + {half}) / {width}), {cells - 1})"
    return f"({raw} - CASE WHEN {value} < {raw} * {width} - {half} THEN 1 ELSE 0 END)"


def key_from_indexes_sql(lng_index: str, lat_index: str, precision: int) -> str:
    """SQL spelling the interleaved bits of two grid indexes as a base-32 key."""
    lng_bits, lat_bits = axis_bits(precision)
    chars = []
    for c in range(precision):
        terms = []
        for j in range(5):
            g = 5 * c + j  # position in the interleaved bit string, longitude at even positions
            if g % 2 == 0:
                src, pos = lng_index, lng_bits - 1 - g // 2
            else:
                src, pos = lat_index, lat_bits - 1 - g // 2
            terms.append(f"(shiftright({src}, {pos}) & 1) * {1 << (4 - j)}")
        chars.append(f"substr('{GEOHASH_ALPHABET}', CAST({' + '.join(terms)} AS INT) + 1, 1)")
    return chars[0] if len(chars) == 1 else f"concat({', '.join(chars)})"


def valid_point_sql(lat: str, lng: str) -> str:
    """SQL that is true for a usable point and false (never NULL) otherwise.

    BETWEEN is false for NULL, NaN and infinite values, so one test covers them all.
    """
    return (
        f"COALESCE({lat} BETWEEN {_double(-LAT_HALF_RANGE)} AND {_double(LAT_HALF_RANGE)}"
        f" AND {lng} BETWEEN {_double(-LNG_HALF_RANGE)} AND {_double(LNG_HALF_RANGE)}, false)"
    )


def in_range_sql(lat: str, lng: str) -> str:
    """SQL that is true for a usable point and NULL or false otherwise, for filters.

    Plain range comparisons, so Spark can push them into a Parquet scan and skip
    row groups by their statistics.
    """
    return (
        f"{lat} >= {_double(-LAT_HALF_RANGE)} AND {lat} <= {_double(LAT_HALF_RANGE)}"
        f" AND {lng} >= {_double(-LNG_HALF_RANGE)} AND {lng} <= {_double(LNG_HALF_RANGE)}"
    )


def geohash_sql(lat: str, lng: str, precision: int = DEFAULT_PRECISION) -> str:
    """SQL for the key of any point: NULL when the point is not valid.

    No part of the key stands under a condition, so that Spark computes each grid
    index once however often the key's characters use it. Points beyond the grid are moved
    to its edge to keep the arithmetic in range; an added NULL then voids their key.
    """
    lng_bits, lat_bits = axis_bits(precision)

    def index(value: str, half_range: int, bits: int) -> str:
        clipped = f"GREATEST(LEAST({value}, {_double(half_range)}), {_double(-half_range)})"
        return grid_index_sql(clipped, half_range, bits)

    key = key_from_indexes_sql(index(lng, LNG_HALF_RANGE, lng_bits), index(lat, LAT_HALF_RANGE, lat_bits), precision)
    return f"concat({key}, CASE WHEN {valid_point_sql(lat, lng)} THEN '' END)"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def is_valid_point(lat: str, lng: str) -> Column:
    """Column: true when the named coordinate columns hold a usable point."""
    return F.expr(valid_point_sql(_quote(lat), _quote(lng)))


def keep_valid_points(df: DataFrame, lat: str, lng: str) -> DataFrame:
    """Only the rows whose named coordinate columns hold a usable point."""
    return df.where(F.expr(in_range_sql(_quote(lat), _quote(lng))))


def geohash(lat: str, lng: str, precision: int = DEFAULT_PRECISION) -> Column:
    """Column: geohash of the named coordinate columns, NULL for invalid points."""
    return F.expr(geohash_sql(_quote(lat), _quote(lng), precision))


def with_cell_key(
    df: DataFrame,
    lat: str = "lat",
    lng: str = "lng",
    out: str = "geohash",
    precision: int = DEFAULT_PRECISION,
    valid_only: bool = False,
) -> DataFrame:
    """Append the geohash cell of each row's point as column ``out``.

    With ``valid_only=False`` invalid points get a NULL key. With ``valid_only=True``
    the caller guarantees that every point is valid (for example by filtering on
    :func:`is_valid_point` first): the key is then declared non-nullable, which keeps
    Catalyst from inferring an ``isnotnull(key)`` join filter that would inline the
    whole encoder a second time below the join.
    """
    lng_bits, lat_bits = axis_bits(precision)
    gx, gy = f"__{out}_gx", f"__{out}_gy"
    qlat, qlng = _quote(lat), _quote(lng)
    x, y = grid_index_sql(qlng, LNG_HALF_RANGE, lng_bits), grid_index_sql(qlat, LAT_HALF_RANGE, lat_bits)
    if not valid_only:
        # values far outside the axis have no index that fits an integer
        x, y = (f"CASE WHEN {valid_point_sql(qlat, qlng)} THEN {index} END" for index in (x, y))
    # the grid indexes get their own projection so that the bit extraction reuses them
    staged = df.withColumns({gx: F.expr(x), gy: F.expr(y)})
    key = key_from_indexes_sql(_quote(gx), _quote(gy), precision)
    key_col = F.expr(key)
    if valid_only:
        # unreachable fallback: only valid points arrive here, and it makes the key non-nullable
        key_col = F.coalesce(key_col, F.lit(""))
    return staged.withColumn(out, key_col).drop(gx, gy)


def require_valid_points(df: DataFrame, lat: str, lng: str, label: str) -> DataFrame:
    """Fail the job on the first row whose point is not valid, naming ``label`` and the point.

    The check is a native ``raise_error`` inside a filter, so it runs in the tasks
    with the rest of the projection and never collects anything.
    """
    message = F.format_string("invalid point in %s: lat=%s, lng=%s", F.col(label).cast("string"), F.col(lat), F.col(lng))
    check = F.when(is_valid_point(lat, lng), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    return df.where(check)


def register_geohash_function(
    spark: SparkSession, name: str = "geohash", precision: int = DEFAULT_PRECISION
) -> None:
    """Register ``name(latitude DOUBLE, longitude DOUBLE)`` as a session SQL function.

    It is a SQL function whose body is the native expression above, so queries that
    call it are inlined by the analyzer and never start a Python worker.
    """
    if not name.replace("_", "").isalnum():
        raise ValueError(f"not a plain function name: {name!r}")
    body = geohash_sql("latitude", "longitude", precision)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(latitude DOUBLE, longitude DOUBLE) "
        f"RETURNS STRING RETURN {body}"
    )
