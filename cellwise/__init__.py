"""Pair places with the daily readings of their geohash map cell, on Spark.

The main entry points:

- :func:`cellwise.plans.hotel_weather.hotel_weather` and
  :func:`cellwise.plans.hotel_weather.run_hotel_weather`: the whole job, tables to
  table or paths to files.
- :func:`cellwise.functions.geohash.with_cell_key` and
  :func:`cellwise.functions.geohash.register_geohash_function`: cell keys as native
  expressions, from the DataFrame API or SQL.
- :func:`cellwise.operators.cells.pair_by_cell`: the skew-safe cell join.
- :mod:`cellwise.streaming`: the same work over a stream of files.
"""

from cellwise.functions.geohash import register_geohash_function, with_cell_key
from cellwise.operators.cells import pair_by_cell

__all__ = [
    "pair_by_cell",
    "register_geohash_function",
    "with_cell_key",
]
