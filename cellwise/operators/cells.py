"""Pairing readings with places that share a map cell.

The pairing is an equi-join on the cell key. Two things make it hard at scale:

* Places cluster: one city can hold a large share of all hotels, so one cell
  key can carry a large share of the place side. A plain sort-merge join would
  send that whole cell to one task.
* Places repeat: exact copies of a record each repeat their pairs, and a group
  of copies can itself be large.

So the place side is first collapsed to distinct output records with a copy
count (a partial aggregate, so copies melt map-side). A cell's load is the pairs it
makes: place rows times readings. Cells that make more than ``pairs_per_task`` are cut
into a grid, places one way and readings the other, and each side is repeated along
the cuts of the other. The table of hot cells is broadcast: it has at most one row per
map cell (2**20 at precision 4) and only the few that exceed the load. Copies are put
back, in chunks, in the task that pairs them.

Pairs take far more room than the two tables they come from. So they are never moved: the number of
tasks follows from the number of pairs, and a result that is stored by day is paired for one group
of days after the other, so that each task writes few files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwise.functions.geohash import DEFAULT_PRECISION
from cellwise.operators.hotels import PLACE_COLUMNS
from cellwise.operators.weather import WEATHER_COLUMNS, keyed_readings, one_per_cell_day
from cellwise.sources.files import small_splits
from cellwise.sources.intermediate import stored

#: Pairs that a task makes, about. So many can be sorted in a task's memory.
PAIRS_PER_TASK = 1_000_000
#: Groups of days, at most, that pairs are made in when they are to be stored by day.
DAY_GROUPS = 8

RESULT_COLUMNS = (*WEATHER_COLUMNS, "geohash", *PLACE_COLUMNS)


def place_records(
    places: DataFrame, key: str = "geohash", place_columns: tuple[str, ...] = PLACE_COLUMNS, out: str = "_copies"
) -> DataFrame:
    """Distinct place records (key and output columns) with how many rows repeat each.

    A partial aggregate: copies collapse map-side, before any shuffle.
    """
    return places.groupBy(key, *place_columns).agg(F.count(F.lit(1)).alias(out))


def place_cells(records: DataFrame, key: str) -> DataFrame:
    """The cells that hold places, with their number of place rows, given in ``_copies`` of the records."""
    return records.groupBy(key).agg(F.sum("_copies").alias("_places"))


def readings_near_places(keyed: DataFrame, records: DataFrame, key: str = "geohash") -> DataFrame:
    """Only the readings whose map area holds a place, dropped before anything is shuffled.

    Areas are the cells of the default precision, or the larger ones that keys are cut to. There are at most
    2**20 of them, so the table of areas can be broadcast at any size of the data.
    """
    area = F.substring(key, 1, DEFAULT_PRECISION)
    areas = records.select(area.alias("_area")).distinct()
    return keyed.join(F.broadcast(areas), area == F.col("_area"), "left_semi")


def cell_pairs(records: DataFrame, readings: DataFrame, key: str) -> DataFrame:
    """Place rows, given in ``_copies`` of the records, and readings of every cell that has both."""
    return place_cells(records, key).join(readings.groupBy(key).agg(F.count("*").alias("_readings")), key)


def hot_cells(
    records: DataFrame, readings: DataFrame, key: str, pairs_per_task: int, loads: DataFrame | None = None
) -> DataFrame:
    """Cells that make more than ``pairs_per_task`` pairs, and into how many parts to cut each side.

    ``loads`` is what :func:`cell_pairs` returns, if that is known already.
    """
    if loads is None:
        loads = cell_pairs(records, readings, key)
    parts = F.ceil(F.col("_places") * F.col("_readings") / pairs_per_task)
    return (
        loads.where(F.col("_places") * F.col("_readings") > pairs_per_task)
        .withColumn("_place_parts", F.least(parts, "_places").cast("int"))
        .withColumn("_reading_parts", F.least(F.ceil(parts / F.col("_place_parts")), "_readings").cast("int"))
        .withColumn("_chunk_rows", F.greatest(F.lit(1), F.floor(F.col("_places") / F.col("_place_parts"))))
        .select(key, "_place_parts", "_reading_parts", "_chunk_rows")
    )


def pair_by_cell(
    readings: DataFrame,
    places: DataFrame,
    how: str = "inner",
    key: str = "geohash",
    reading_columns: tuple[str, ...] = WEATHER_COLUMNS,
    place_columns: tuple[str, ...] = PLACE_COLUMNS,
    pairs_per_task: int = PAIRS_PER_TASK,
    copies: str | None = None,
    stored_by: tuple[str, ...] = (),
) -> DataFrame:
    """Pair every reading with every place row of the same cell.

    ``readings`` and ``places`` must both carry a ``key`` column; rows whose key is
    NULL never match. ``how`` is ``inner`` or ``left``: a left pairing also keeps
    each reading whose cell has no place, once, with NULL place columns. Output
    columns are the reading columns, the key, then the place columns; a place row
    repeated n times repeats its pairs n times. When ``places`` already holds
    distinct records with their repeat count in column ``copies`` (see
    :func:`place_records`), the collapsing step is skipped. Name in ``stored_by`` the reading
    columns that the result will be stored by, so that each task makes the pairs of few of their values.

    Both sides are read twice, first to count the pairs; store what is costly to make.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', got {how!r}")
    places = places.where(F.col(key).isNotNull())
    readings = readings.select(*reading_columns, key)
    result_cols = [*reading_columns, key, *place_columns]

    if copies is None:
        records = place_records(places, key, place_columns)
    else:
        records = places.select(key, *place_columns, F.col(copies).cast("bigint").alias("_copies"))
    loads = stored(cell_pairs(records, readings, key), "cell-pairs")
    hot = F.broadcast(hot_cells(records, readings, key, pairs_per_task, loads))
    pairs = loads.agg(F.sum(F.col("_places") * F.col("_readings"))).first()[0] or 0
    full_tasks = max(1, -(-pairs // pairs_per_task))
    groups = min(DAY_GROUPS, full_tasks) if stored_by else 1
    tasks = -(-max(full_tasks, loads.sparkSession.sparkContext.defaultParallelism) // groups)
    dealt_by = [key, "_place_part", "_reading_part"]

    def numbers(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(parts, F.lit(1)).cast("long") - 1))

    # copies of one record are chunked, so that they can go to several parts
    chunk = F.coalesce("_chunk_rows", F.col("_copies"))
    dealt_places = (
        records.join(hot, key, "left")
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / chunk))))
        .withColumn("_n", F.least(chunk, F.col("_copies") - F.col("_chunk") * chunk))
        .withColumn("_place_part", F.pmod(F.xxhash64(*place_columns, "_chunk"), F.coalesce("_place_parts", F.lit(1))))
        .withColumn("_reading_part", numbers("_reading_parts"))
        .select(*dealt_by, "_n", *place_columns)
        .repartition(tasks, *dealt_by)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_n")))
        .drop("_n")
    )
    dealt_readings = (
        readings.join(hot, key, "left")
        .withColumn("_reading_part", F.pmod(F.xxhash64(*reading_columns), F.coalesce("_reading_parts", F.lit(1))))
        .withColumn("_place_part", numbers("_place_parts"))
    )

    def paired(some_readings: DataFrame) -> DataFrame:
        found = some_readings.repartition(tasks, *dealt_by).join(dealt_places, dealt_by, how)
        if how == "left":
            # a hot cell has places, so a reading without one there has only met an empty part
            found = found.where(F.col("_copy").isNotNull() | F.col("_place_parts").isNull())
        return found.select(*result_cols)

    if groups == 1:
        return paired(dealt_readings)
    group = F.pmod(F.xxhash64(*stored_by), F.lit(groups))
    return reduce(DataFrame.unionAll, [paired(dealt_readings.where(group == n)) for n in range(groups)])


def pair_weather(
    weather: DataFrame,
    places: DataFrame,
    how: str = "inner",
    precision: int = DEFAULT_PRECISION,
    pairs_per_task: int = PAIRS_PER_TASK,
    on_invalid: str = "drop",
    stored_by: tuple[str, ...] = (),
) -> DataFrame:
    """Keeps one reading per cell and day, and pairs it with every place row of its cell.

    ``places`` carry their cell key. An inner pairing first drops the readings of areas without
    places. Both sides are stored before they are paired; neither is larger than its input.
    """
    keyed = keyed_readings(weather, precision=precision, on_invalid=on_invalid)
    records = stored(place_records(places), "place-records")
    if how == "inner":
        keyed = readings_near_places(keyed, records)
    with small_splits(weather.sparkSession):
        kept = stored(one_per_cell_day(keyed).select(*WEATHER_COLUMNS, "geohash"), "cell-days")
    return pair_by_cell(kept, records, how, pairs_per_task=pairs_per_task, copies="_copies", stored_by=stored_by)


def cell_load(places: DataFrame, readings: DataFrame, key: str = "geohash", id_col: str = "Id") -> DataFrame:
    """Per place cell: place rows, distinct ids, days with a reading and the pairs they make.

    Both tables have a cell key in every row.
    """
    per_cell = places.groupBy(key).agg(F.count(F.lit(1)).alias("hotel_rows"), F.count_distinct(id_col).alias("hotel_ids"))
    days = readings.groupBy(key).agg(F.count_distinct("year", "month", "day").alias("reading_days"))
    return (
        per_cell.join(days, key, "left")
        .withColumn("reading_days", F.coalesce("reading_days", F.lit(0)).cast("bigint"))
        .withColumn("pairs", F.col("hotel_rows") * F.col("reading_days"))
        .select(key, "hotel_rows", "hotel_ids", "reading_days", "pairs")
    )
