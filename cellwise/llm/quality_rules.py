"""Quality rules: a table of thresholds compiled into one Spark projection.

``measure`` adds what the rules look at (counts of words, symbols, stop words,
lines and repeated passages), ``verdict`` turns a table of thresholds into one
boolean expression over those measures. Everything is built from Spark's own
expressions, so a corpus is judged in the scan that reads it, without a shuffle.

Defined results for odd rows: a null text counts as an empty one, which has no
words and fails the base rule. A document's verdict depends on its text alone, so
repeated rows get equal verdicts and an empty table gives an empty table. Measures
are added under the names in ``MEASURES``; a column of the input that already has
such a name is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.llm.words import split_words

#: Common function words of English, French, German and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "au dans de des du elle en est et la le les par pour que qui sur un une "
    "das dem den der die ein eine ist mit nicht sich und von zu "
    "con del el las los no para por se su y"
).split()

#: Words per window when looking for passages that a text repeats.
WINDOW = 5

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_stop_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class Rule:
    """Keeps texts whose ``part / whole`` lies in [low, high]; other texts of at least ``from_words`` words go."""

    part: str
    whole: str
    low: float = 0.0
    high: float = float("inf")
    from_words: int = 0


#: The base rule: too few words to judge, or mostly text that repeats itself.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

#: Thresholds of the production run. Ratios over few words scatter, so the stop-word rule starts later.
RULES = (
    Rule("word_chars", "n_words", 2.0, 15.0),
    Rule("n_symbols", "n_words", high=0.3),
    Rule("n_stop_words", "n_words", low=0.03, from_words=50),
    Rule("n_dup_lines", "n_lines", high=0.5),
)


def _window_hashes(words: Column) -> Column:
    """A 64-bit hash of each window of ``WINDOW`` words, by its position."""
    starts = F.sequence(F.lit(1), F.size(words) - WINDOW + 1)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + (k - 1)) for k in range(WINDOW)]))
    return F.when(F.size(words) > WINDOW, hashes).otherwise(F.array().cast("array<bigint>"))


def _sorted_if_repeated(hashes: Column) -> Column:
    """(hash, position) in order of hash; null where all hashes differ, which most texts' do."""
    pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.sort_array(pairs))


def _repeated_positions(ordered: Column) -> Column:
    """Positions, ascending, of the windows whose hash a neighbour in hash order shares."""

    def again(x: Column, k: Column) -> Column:
        return F.get(ordered, k + 1)["h"].eqNullSafe(x["h"]) | F.get(ordered, k - 1)["h"].eqNullSafe(x["h"])

    return F.sort_array(F.transform(F.filter(ordered, again), lambda x: x["i"]))


def _covered_words(positions: Column) -> Column:
    """How many words the windows at these positions cover; each adds those up to the next, at most its own."""
    gaps = F.transform(positions, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(positions, k + 1) - i, F.lit(WINDOW))))
    return F.coalesce(F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap), F.lit(0))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of ``MEASURES``, all long, in one pass over the texts."""
    kept = [c for c in docs.columns if c not in MEASURES]
    body = F.coalesce(F.col(text), F.lit(""))
    found = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.col("_symbols"),
        "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _covered_words(F.col("_repeated")),
    }
    return (
        docs.withColumns(
            {
                "_words": split_words(F.col(text)),
                "_lines": F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
                "_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")),
            }
        )
        .withColumn("_windows", _window_hashes(F.col("_words")))
        .withColumn("_ordered", _sorted_if_repeated(F.col("_windows")))
        .withColumn("_repeated", _repeated_positions(F.col("_ordered")))
        .select(*kept, *[found[name].cast("long").alias(name) for name in MEASURES])
    )


def base_failed() -> Column:
    """Whether the base rule rejects a measured document."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a measured document passes the base rule and every rule of the table."""

    def passes(rule: Rule) -> Column:
        part, whole = F.col(rule.part), F.col(rule.whole)
        within = part >= rule.low * whole
        if rule.high != float("inf"):
            within = within & (part <= rule.high * whole)
        return within | (F.col("n_words") < rule.from_words)

    return reduce(lambda a, b: a & b, map(passes, rules), ~base_failed())


def judge_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document of the corpus with its measures and whether the rules keep it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return measure(docs).select(
        "doc_id", *MEASURES, base_failed().alias("base_failed"), verdict().alias("kept")
    ).drop("n_lines")
