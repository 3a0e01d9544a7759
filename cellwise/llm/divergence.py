"""Audit of how much the sources of each language differ in their words.

Every (language, source) group gets a smoothed share for each term that is common
in the language. Two reports follow. ``pair`` adds up, for any two sources of a language,
how far their shares lie apart. ``term`` lists the terms that a source uses most beyond its
language's share.

A term's excess depends on two counts only, the group's and the language's. Terms with equal
counts form a cell, so the excess is worked out and ranked once for each cell. The number
of terms in the better cells says where a cell's ranks begin, and only cells that
begin within the report are expanded into terms.

All shares are whole numbers and exact. Defined results for odd rows: null texts, languages
and sources count as empty ones; repeated rows count each time; a group without common
terms has the same share for each; an empty table gives an empty table. Columns other than text,
lang and source are not read.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwise.llm.storage import stored

#: Documents of a language that must hold a term.
LEAST_DOCUMENTS = 30
#: Added to each count, and the whole that shares are parts of.
SMOOTHING = 5
WHOLE = 1_000_000_000
#: Ranks of the report on terms.
MOST_TERMS = 50

#: Distinct terms that a task holds before it passes their counts on.
REMEMBERED = 400_000
#: Numbers in the table of shares that a task compares.
SHARES_PER_TASK = 500_000

#: ASCII letters in lower case and all bytes of other characters stay; all else ends a term.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

GROUP = ("lang", "source")


def terms_of(text: str) -> list[bytes]:
    """The runs of letters in a text, A to Z in lower case; every character beyond ASCII is a letter."""
    return text.encode().translate(_LETTERS).split()


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents): how often a term occurs in a group, and in how many documents.

    The empty term stands for the group itself; it has its number of documents.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[tuple, Counter] = defaultdict(Counter)
        documents: dict[tuple, Counter] = defaultdict(Counter)
        held = 0

        def passed_on() -> pd.DataFrame:
            found = [
                (*group, term.decode(), counts[group][term], n)
                for group, terms in documents.items()
                for term, n in terms.items()
            ]
            counts.clear()
            documents.clear()
            return pd.DataFrame(found, columns=["lang", "source", "term", "n", "documents"])

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                terms, seen = terms_of(text), documents[lang, source]
                held -= len(seen)
                counts[lang, source].update(terms)
                seen.update({b"", *terms})
                held += len(seen)
                if held > REMEMBERED:
                    yield passed_on()
                    held = 0
        yield passed_on()

    texts = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in (*GROUP, "text")])
    found = texts.mapInPandas(counted, "lang string, source string, term string, n long, documents long")
    return found.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(n: Column | str, total: str, terms: str) -> Column:
    """The smoothed share of a term found n times among ``total``, in decimals as counts may be large."""
    part = (F.col(n) if isinstance(n, str) else n).cast("decimal(20,0)") + SMOOTHING
    whole = F.col(total).cast("decimal(20,0)") + SMOOTHING * F.col(terms).cast("decimal(18,0)")
    return 1 + F.call_function("div", part * WHOLE, whole)


def group_shares(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The groups, and the terms that each holds, as far as they are common in the language.

    Groups: lang, source, terms (common ones of the language), total (their occurrences in the
    group), lang_total, and none, the share of a term that the group lacks. Terms: lang, source,
    term, n, lang_n.
    """
    in_language = Window.partitionBy("lang", "term")
    counts = stored(
        term_counts(docs)
        .withColumns({"lang_n": F.sum("n").over(in_language), "_in": F.sum("documents").over(in_language)})
        .where((F.col("_in") >= LEAST_DOCUMENTS) | (F.col("term") == "")),
        "term-counts",
    )
    terms = counts.where("term <> ''").select(*GROUP, "term", "n", "lang_n")
    sizes = terms.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang")
    sizes = sizes.agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    groups = (
        counts.groupBy(*GROUP)
        .agg(F.sum("n").alias("total"))
        .join(sizes, "lang", "left")
        .fillna(0, ["terms", "lang_total"])
        .withColumn("none", F.when(F.col("terms") > 0, share(F.lit(0), "total", "terms")))
    )
    return stored(groups, "groups"), terms


def _distances(shares: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Summed distances between all sources of a language over the terms of one block."""
    groups = groups.sort_values("source", ignore_index=True)
    names = groups["source"].to_numpy()
    term, known = pd.factorize(shares["term"])
    table = np.repeat(groups["none"].fillna(0).to_numpy(np.int64)[:, None], len(known), axis=1)
    table[np.searchsorted(names, shares["source"]), term] = shares["share"]
    apart = np.stack([np.abs(table - row).sum(axis=1) for row in table])
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame(
        {"lang": groups["lang"].iloc[0], "source": names[one], "item": names[other], "value": apart[one, other]}
    )


def source_distances(groups: DataFrame, terms: DataFrame) -> DataFrame:
    """(lang, source, item, value): how far the shares of two sources lie apart, over all common terms.

    A task takes some of a language's terms. Its memory grows with the square of
    the number of sources of a language, as the result does.
    """
    per_lang = groups.groupBy("lang").agg((F.max("terms") * F.count("*")).alias("shares"))
    blocks = 1 + (per_lang.agg(F.max("shares")).first()[0] or 0) // SHARES_PER_TASK
    shares = terms.join(groups, [*GROUP]).select(
        *GROUP, "term", share("n", "total", "terms").alias("share"), F.pmod(F.hash("term"), F.lit(blocks)).alias("block")
    )
    everywhere = groups.select(*GROUP, "none", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1).cast("int"))).alias("block"))
    return (
        shares.groupBy("lang", "block")
        .cogroup(everywhere.groupBy("lang", "block"))
        .applyInPandas(_distances, "lang string, source string, item string, value long")
        .groupBy(*GROUP, "item")
        .agg(F.sum("value").alias("value"))
    )


def leading_terms(groups: DataFrame, terms: DataFrame) -> DataFrame:
    """(lang, source, item, value, rank): the terms with the largest share beyond their language's."""
    cells = terms.groupBy(*GROUP, "n", "lang_n").agg(F.count("*").alias("held")).join(groups, [*GROUP])
    excess = share("n", "total", "terms") - share("lang_n", "lang_total", "terms")
    cells = stored(cells.select(*GROUP, "n", "lang_n", "held", excess.alias("value")).where("value > 0"), "count-cells")
    # a value has one term at least, so later values than these cannot be in the report
    best = Window.partitionBy(*GROUP).orderBy(F.desc("value"))
    values = cells.groupBy(*GROUP, "value").agg(F.sum("held").alias("held"))
    values = values.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= MOST_TERMS)
    before = F.sum("held").over(best.rowsBetween(Window.unboundedPreceding, -1))
    values = values.withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < MOST_TERMS)
    chosen = cells.join(values.select(*GROUP, "value", "before"), [*GROUP, "value"]).drop("held")
    within = Window.partitionBy(*GROUP, "before").orderBy("term")
    return (
        terms.join(chosen, [*GROUP, "n", "lang_n"])
        .withColumn("_place", F.row_number().over(within))
        .where(F.col("_place") <= MOST_TERMS)
        .select(*GROUP, F.col("term").alias("item"), "value", (F.col("before") + F.col("_place")).cast("int").alias("rank"))
        .where(F.col("rank") <= MOST_TERMS)
    )


def source_divergence(docs: DataFrame) -> DataFrame:
    """Both reports on every group: (lang, source, part, item, value, rank)."""
    groups, terms = group_shares(docs)
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    pairs = source_distances(groups, terms).withColumn("rank", F.row_number().over(order))
    columns = ("part", "item", "value", "rank")
    return (
        pairs.withColumn("part", F.lit("pair"))
        .select(*GROUP, *columns)
        .union(leading_terms(groups, terms).withColumn("part", F.lit("term")).select(*GROUP, *columns))
    )


def audit_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of all documents differ, and in which terms."""
    return source_divergence(spark.read.parquet(f"{tables}/documents.parquet"))
