"""Similar place texts: an edit-distance join that never compares all pairs.

A stored text is cut into ``edits + 2`` pieces. That many edits can't touch them all: at least
two pieces of any text within reach stand unchanged in the other text, moved by no more than
the edits before them. Each pair of pieces is a key of its stored text, and each pair of substrings that
could be such pieces a key of the asked text. One piece alone, such as a city
and country, would be shared by very many texts; two seldom are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwise.functions.places import normalized_place

EDITS = 3


def _piece(text: str, size: Column, piece: Column, pieces: int, moved: Column | int = 0) -> Column:
    """Piece number ``piece`` of a text of ``size`` characters, read from ``text`` at a moved place; NULL before its start."""
    start, end = F.floor(piece * size / pieces), F.floor((piece + 1) * size / pieces)
    return F.when(start + moved >= 0, F.substring(text, (start + moved + 1).cast("int"), (end - start).cast("int")))


def _key(size: Column, first: Column, second: Column, *pieces: Column) -> Column:
    key = F.xxhash64(size.cast("long"), first, second, *pieces)
    return F.when(pieces[0].isNotNull() & pieces[1].isNotNull(), key)


def _each(rows: DataFrame, name: str, first: Column | int, last: int) -> DataFrame:
    """Each row with every whole number from first to last."""
    first = F.lit(first) if isinstance(first, int) else first
    return rows.withColumn(name, F.explode(F.sequence(first, F.lit(last))))


def _piece_pairs(rows: DataFrame, pieces: int) -> DataFrame:
    return _each(_each(rows, "_first", 0, pieces - 2), "_second", F.col("_first") + 1, pieces - 1)


def similar_places(asked: DataFrame, stored: DataFrame, edits: int = EDITS) -> DataFrame:
    """The most similar stored text of each asked text, if at most ``edits`` single characters differ.

    ``asked`` has distinct texts in ``place_query``; ``stored`` has ``place_query``, ``lat`` and ``lng``. Texts are
    compared lower-cased and with their spacing normalised. Returned are the asked text, ``match_query``,
    ``distance`` and the stored point; among equally similar texts the first in code point order is taken.
    """
    pieces = edits + 2
    first, second = F.col("_first"), F.col("_second")

    size = F.length("_text")
    known = stored.select("lat", "lng", F.col("place_query").alias("match_query"), normalized_place("place_query").alias("_text"))
    known = _piece_pairs(known, pieces).select(
        "match_query",
        "lat",
        "lng",
        F.col("_text").alias("_match"),
        _key(size, first, second, _piece("_text", size, first, pieces), _piece("_text", size, second, pieces)).alias("_key"),
    )

    # how much longer the asked text is and how far each piece has moved, as far as that many edits can do it
    longer, one, two = F.col("_longer"), F.col("_one"), F.col("_two")
    wanted = asked.select("place_query", normalized_place("place_query").alias("_text"))
    for name in ("_longer", "_one", "_two"):
        wanted = _each(wanted, name, -edits, edits)
    wanted = wanted.where((F.abs(one) + F.abs(two - one) + F.abs(longer - two) <= edits) & (size >= longer))
    size = size - longer
    parts = (_piece("_text", size, first, pieces, one), _piece("_text", size, second, pieces, two))
    wanted = _piece_pairs(wanted, pieces).select("place_query", "_text", _key(size, first, second, *parts).alias("_key"))

    met = wanted.distinct().join(known, "_key").select("place_query", "_text", "match_query", "_match", "lat", "lng").distinct()
    near = met.withColumn("distance", F.levenshtein("_text", "_match", edits)).where("distance >= 0")
    best = Window.partitionBy("place_query").orderBy("distance", "match_query", "lat", "lng")
    return (
        near.withColumn("_place", F.row_number().over(best))
        .where("_place = 1")
        .select("place_query", "match_query", "distance", "lat", "lng")
    )
