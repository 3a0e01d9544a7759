"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words: its weight's share of the whole corpus,
but never more than ``MOST_COPIES`` times what it holds; what a full source cannot
take is shared among the others by weight. A document is then due an expected
number of copies. Its whole copies are certain. For the fraction left over,
documents are ranked by a random number's odds divided by the odds of being taken,
and the first ones in that order are taken until the source's words reach its
target: a sample of fixed size with unequal probabilities.

The order is cut without sorting a source: words are summed over narrow bands of the
ranking, and only the band in which the target falls is sorted. What remains is one
row per source, and applying it to a corpus is an expression of the scan.

Random numbers come from hashes of the document id and size, so runs agree. Defined
results for odd rows: a null text has no words and is taken as often as others of its
size; a null source is a source of its own, the last; rows that repeat an id and size
are taken or left together; an empty table gives an empty table. ``mix`` returns all
columns as they were, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwise.llm.storage import stored
from cellwise.llm.words import count_words

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3

#: Bands of the ranking within a source. One task adds up a source's bands, another sorts one band.
BANDS = 1 << 12

#: Share of the room that a source's preference between its documents may use.
TILT = 0.5


def target_words(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) from (source, source_size), one row per source.

    Sources fill up in order of size over weight. The level is what each unit of
    weight gets once all sources that are full by then have taken all they can.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights))
    everything = Window.partitionBy()
    filling = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before, from_here = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0))
    not_full = F.when(F.col("_level") < F.col("_full_at"), F.struct("_place", "_level"))
    return (
        sizes.withColumn("_weight", weight.cast("double"))
        .withColumn("_most", most * F.col("source_size"))
        .withColumn("_full_at", F.col("_most") / F.col("_weight"))
        .withColumn("_level", left / F.sum("_weight").over(from_here))
        .withColumn("_place", F.row_number().over(filling))
        # the first source that its level does not fill sets the level for all after it
        .withColumn("_level", F.min(not_full).over(everything)["_level"])
        .withColumn("target", F.least(F.col("_most").cast("double"), F.coalesce(F.col("_level") * F.col("_weight"), "_most")))
        .select("source", "source_size", "target")
    )


def _preference() -> Column:
    """Between 0 and 1: shorter documents are preferred, so that a few very long ones do not fill a source's share."""
    return 1 / (1 + F.col("size") / 1000)


def _with_rank(docs: DataFrame) -> DataFrame:
    """Adds ``_whole``, the certain copies, and ``_rank``, the place in the order for one more (null: none).

    Expected copies differ between the documents of a source by preference, yet stay
    within 0 and the most allowed and sum to the source's target.
    """
    expected = F.col("_mean") + F.col("_room") * (_preference() - F.col("_preference"))
    bits = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id", "size"), 11)
    uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
    odds = (uniform / (1 - uniform)) / (F.col("_part") / (1 - F.col("_part")))
    return (
        docs.withColumn("_due", F.greatest(F.lit(0.0), F.least(expected, F.lit(float(MOST_COPIES)))))
        .withColumn("_whole", F.floor("_due"))
        .withColumn("_part", F.col("_due") - F.col("_whole"))
        .withColumn("_rank", F.when(F.col("_part") > 0, odds / (1 + odds)))
    )


def mixing_plan(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """One row per source: its target, the mean copies of a document and where its order is cut.

    ``sized`` has doc_id, source and size; it is read three times, so pass a written table.
    """
    sums = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(_preference() * F.col("size")).alias("_preferred")
    )
    mean = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = stored(
        target_words(sums.select("source", "source_size"), weights)
        .withColumnRenamed("source", "_name")
        .join(sums.select("source", "_preferred"), F.col("_name").eqNullSafe(F.col("source")))
        .withColumn("_mean", mean)
        .withColumn("_room", TILT * F.least(F.col("_mean"), MOST_COPIES - F.col("_mean")))
        .withColumn("_preference", F.when(F.col("source_size") > 0, F.col("_preferred") / F.col("source_size")).otherwise(0.0))
        .select("_name", "source_size", "target", "_mean", "_room", "_preference"),
        "mix-sources",
    )
    ranked = _with_rank(_join_sources(sized, sources)).withColumn("_band", F.floor(F.col("_rank") * BANDS))
    bands = ranked.groupBy("source", "_band").agg(
        F.sum(F.col("_whole") * F.col("size")).alias("_certain"),
        F.sum(F.when(F.col("_rank").isNotNull(), F.col("size")).otherwise(0)).alias("_words"),
        F.first("target").alias("target"),
    )
    source = Window.partitionBy("source")
    upto = source.orderBy(F.col("_band").asc_nulls_first())
    cut = stored(
        bands.withColumn("_open", F.col("target") - F.sum("_certain").over(source))
        .withColumn("_before", F.sum("_words").over(upto) - F.col("_words"))
        .where(F.col("_band").isNotNull() & (F.col("_before") <= F.col("_open")))
        .groupBy(F.col("source").alias("_cut_source"))
        .agg(F.max(F.struct("_band", "_before", "_open")).alias("_cut"))
        .select("_cut_source", "_cut.*"),
        "mix-cuts",
    )
    # in the band where the target falls, a document is in if all of it fits
    in_order = Window.partitionBy("source").orderBy("_rank").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        ranked.withColumnRenamed("_band", "_own_band")
        .join(cut, F.col("source").eqNullSafe(F.col("_cut_source")) & (F.col("_own_band") == F.col("_band")))
        .withColumn("_end", F.col("_before") + F.sum("size").over(in_order))
        .groupBy(F.col("source").alias("_cut_source"))
        .agg(
            F.coalesce(
                F.max(F.when(F.col("_end") <= F.col("_open"), F.col("_rank"))),
                F.max("_band") / float(BANDS),
            ).alias("_last"),
            (F.max("_open") - F.coalesce(F.max(F.when(F.col("_end") <= F.col("_open"), F.col("_end"))), F.max("_before"))).alias("_gap"),
        )
    )
    cuts = stored(last, "mix-last")
    # the document at the cut may be long and the gap that it leaves wide: the one that fits the gap best closes it
    miss = F.abs(F.col("size") - F.col("_gap"))
    closing = (
        ranked.join(cuts, F.col("source").eqNullSafe(F.col("_cut_source")))
        .where((F.col("_rank") > F.col("_last")) & (miss < F.col("_gap")))
        .groupBy(F.col("source").alias("_closed_source"))
        .agg(F.min(F.struct(miss.alias("miss"), "_rank"))["_rank"].alias("_closing"))
    )
    return stored(
        sources.join(cuts, F.col("_name").eqNullSafe(F.col("_cut_source")), "left")
        .join(closing, F.col("_name").eqNullSafe(F.col("_closed_source")), "left")
        .drop("_cut_source", "_closed_source", "_gap"),
        "mix-plan",
    )


def _join_sources(docs: DataFrame, sources: DataFrame) -> DataFrame:
    kept = [c for c in docs.columns if c not in sources.columns]
    return docs.select(*kept).join(sources, F.col("source").eqNullSafe(F.col("_name")), "left")


def with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """``sized`` with source_size, target and the number of ``copies`` that the mix takes of each document."""
    added = ("source_size", "target", "copies")
    taken = F.coalesce(F.col("_rank") <= F.col("_last"), F.lit(False)) | F.coalesce(F.col("_rank") == F.col("_closing"), F.lit(False))
    one_more = taken.cast("long")
    ranked = _with_rank(_join_sources(sized.drop("copies"), plan)).withColumn("copies", F.col("_whole") + one_more)
    return ranked.select(*[c for c in sized.columns if c not in added], *added)


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns of ``docs``."""
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), F.struct("*").alias("_row"))
    plan = mixing_plan(stored(sized.select("doc_id", "source", "size"), "mix-sizes"))
    taken = with_copies(sized, plan).where(F.col("copies") > 0)
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("_row.*")


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, the words that the mix takes of it, with its source's size and target."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    sized = stored(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "mix-sizes")
    return with_copies(sized, mixing_plan(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
