"""Listings that are probably one hotel: equal names a short way apart, linked into groups.

Points are laid on the sphere in space and cut into cubes so small that all points of one cube are
within reach of each other. That needs no care at the poles or the 180 degree meridian, and a
name repeated very often at one place costs one link a row, not one a pair.

Cubes of one name meet their neighbours in larger blocks. A few outermost points of each cube settle
most meetings. Only where they cannot, and nothing else connects the two cubes, are
all their points measured.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwise.functions.distance import EARTH_RADIUS_M, great_circle
from cellwise.functions.geohash import keep_valid_points
from cellwise.functions.places import normalized_place
from cellwise.operators.components import component_roots
from cellwise.sources.intermediate import stored

SAME_PLACE_M = 200
#: Cubes along the edge of a block.
BLOCK_CUBES = 8

AXES = ("_x", "_y", "_z")
CUBE = ["_name", *AXES]


def _in_space(lat: Column, lng: Column) -> tuple[Column, Column, Column]:
    """Metres from the centre of the sphere along three axes."""
    p, m = F.radians(lat), F.radians(lng)
    return tuple(F.lit(EARTH_RADIUS_M) * c for c in (F.cos(p) * F.cos(m), F.cos(p) * F.sin(m), F.sin(p)))


def _near(a: Column, b: Column, reach_m: int) -> Column:
    return F.round(great_circle(a["lat"], a["lng"], b["lat"], b["lng"])) <= reach_m


def _outermost(point: Column) -> Column:
    """The points of a group that lie farthest out along each axis."""
    along = _in_space(F.col("lat"), F.col("lng"))
    return F.array_distinct(F.array(*[pick(point, c) for c in along for pick in (F.min_by, F.max_by)]))


def _meetings(cubes: DataFrame, reach_m: int, side: float) -> DataFrame:
    """Pairs of cubes of one name that may hold points within reach of each other, each pair once."""
    steps = math.ceil((reach_m + 0.5) / side)  # distances are rounded to metres
    blocks = [f"_block{c}" for c in AXES]
    left, right = cubes, cubes.select("_name", *[F.col(c).alias(f"{c}2") for c in cubes.columns if c != "_name"])
    for axis, block in zip(AXES, blocks):
        left = left.withColumn(block, F.floor(F.col(axis) / BLOCK_CUBES))
        first, last = (F.floor((F.col(f"{axis}2") + s) / BLOCK_CUBES) for s in (-steps, steps))
        right = right.withColumn(block, F.explode(F.sequence(first, last)))
    beside = F.struct(*AXES) < F.struct(*[f"{c}2" for c in AXES])
    for axis in AXES:
        beside = beside & (F.abs(F.col(axis) - F.col(f"{axis}2")) <= steps)
    return left.join(right, ["_name", *blocks]).where(beside).drop(*blocks)


def same_place_groups(listings: DataFrame, reach_m: int = SAME_PLACE_M) -> DataFrame:
    """(Id, group_id, group_size) of each Id that shares a place with another Id.

    ``listings`` has Id, Name, ``lat`` and ``lng``. Rows are linked if they have the same Id, or equal names, whatever
    their case and spacing, at most ``reach_m`` whole metres apart. A group is all that links connect; it is named
    by its smallest Id. Rows without an Id, a name or a valid point link nothing, and repeated rows change nothing.
    """
    side = reach_m / math.sqrt(3)
    named = keep_valid_points(listings, "lat", "lng").where("Id IS NOT NULL AND Name IS NOT NULL")
    places = named.select("Id", "lat", "lng", normalized_place("Name").alias("_name"))
    for axis, metres in zip(AXES, _in_space(F.col("lat"), F.col("lng"))):
        places = places.withColumn(axis, F.floor(metres / side))
    places = stored(places.distinct(), "listings")

    points = places.groupBy(*CUBE, "lat", "lng").agg(F.min("Id").alias("_first"))
    cubes = points.groupBy(*CUBE).agg(
        F.min("_first").alias("_first"), F.count("*").alias("_points"), _outermost(F.struct("lat", "lng")).alias("_outer")
    )
    cubes = stored(cubes, "listing-cubes")
    within = places.join(cubes.select(*CUBE, "_first"), CUBE).select(F.col("Id").alias("node"), F.col("_first").alias("other"))
    reached = F.exists("_outer", lambda a: F.exists("_outer2", lambda b: _near(a, b, reach_m)))
    met = stored(_meetings(cubes, reach_m, side).withColumn("_reached", reached), "listing-cube-pairs")
    across = met.where("_reached").select(F.col("_first").alias("node"), F.col("_first2").alias("other"))
    roots = component_roots(within.union(across))

    unsettled = met.where("NOT _reached AND (_points > size(_outer) OR _points2 > size(_outer2))")
    if not unsettled.isEmpty():
        roots = component_roots(roots.withColumnRenamed("root", "other").union(_measured(unsettled, points, roots, reach_m)))
    members = roots.select(F.col("node").alias("Id"), F.col("root").alias("group_id"))
    sizes = members.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    return members.join(sizes, "group_id").select("Id", "group_id", "group_size").union(
        sizes.select(F.col("group_id").alias("Id"), "group_id", "group_size")
    )


def _measured(pairs: DataFrame, points: DataFrame, roots: DataFrame, reach_m: int) -> DataFrame:
    """Links between points of cubes that are not connected yet."""
    for first, root in (("_first", "_root"), ("_first2", "_root2")):
        known = roots.select(F.col("node").alias(first), F.col("root").alias(root))
        pairs = pairs.join(known, first, "left").withColumn(root, F.coalesce(root, first))
    apart = pairs.where("_root <> _root2").select(*CUBE, *[f"{c}2" for c in AXES], "_first", "_first2")
    point = F.struct("lat", "lng")
    left = points.select(*CUBE, point.alias("_point"))
    right = points.select("_name", *[F.col(c).alias(f"{c}2") for c in AXES], point.alias("_point2"))
    near = apart.join(left, CUBE).join(right, ["_name", *[f"{c}2" for c in AXES]])
    near = near.where(_near(F.col("_point"), F.col("_point2"), reach_m))
    return near.select(F.col("_first").alias("node"), F.col("_first2").alias("other")).distinct()
