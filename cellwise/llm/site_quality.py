"""Quality classifier: a document's own evidence joined with what its site and path are like.

A logistic model scores a text's shape (word length, symbols, function words,
variety). The scores of all documents are summed by site and by path within the site.
A site's rate is shrunk toward that of the whole corpus and a path's toward that of
its site, each as if it had seen ``strength`` more documents of average quality,
where the strength comes from how much sites really differ (empirical Bayes). So a
site with two documents says little and one with thousands speaks for itself. The
posterior log odds are the document's evidence plus the log odds of its path.

The model is fitted on a bounded sample of labelled documents; rates cover all.
Defined results for odd rows: a null or empty text has no words and is judged by its
length and path alone; null sites and paths are sites and paths of their own; repeated
rows get equal verdicts; an empty table gives an empty table; labels of one class only, or
none, leave the evidence at zero and keep everything.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.llm.quality_rules import STOP_WORDS
from cellwise.llm.storage import bounded_sample, stored
from cellwise.llm.words import split_words

#: Labelled documents that the model is fitted on, at most about.
SAMPLE_ROWS = 20_000

#: Log odds above which a document is kept.
KEEP_ABOVE = 0.0

FEATURES = ("length", "word_length", "symbols", "function_words", "variety", "marked_length")


def with_features(docs: DataFrame) -> DataFrame:
    """Adds the columns of ``FEATURES``, each roughly between 0 and 1, in the scan of the texts."""
    staged = docs.withColumns(
        {
            "_words": split_words(F.col("text")),
            "_symbols": F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[#*$%&|<>!]")),
        }
    )
    words = F.greatest(F.size("_words"), F.lit(1)).cast("double")
    symbols = F.least(F.col("_symbols") / words, F.lit(1.0))
    return staged.withColumns(
        {
            "length": F.log(words) / 10,
            "word_length": F.least(F.length(F.array_join("_words", "")) / words / 10, F.lit(2.0)),
            "symbols": symbols,
            "function_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))) / words,
            # distinct words against what a text of this length usually has
            "variety": F.size(F.array_distinct("_words")) / F.pow(words, F.lit(0.8)),
            "marked_length": symbols * F.log(words) / 10,
        }
    ).drop("_words", "_symbols")


@dataclass(frozen=True)
class Model:
    """Log odds as a sum over features, free of the share of good documents in the labels."""

    weights: tuple[float, ...]
    offset: float
    base_rate: float

    def evidence(self) -> Column:
        terms = [F.col(name) * weight for name, weight in zip(FEATURES, self.weights, strict=True)]
        return reduce(lambda a, b: a + b, terms, F.lit(self.offset))

    def chance(self) -> Column:
        """Of being good, going by the text alone."""
        return 1 / (1 + F.exp(-(self.evidence() + float(np.log(self.base_rate / (1 - self.base_rate))))))


def fit(features: np.ndarray, good: np.ndarray, ridge: float = 1e-3, steps: int = 50) -> Model:
    """Ridge logistic regression by Newton steps, both classes weighing the same."""
    rate = float(good.mean()) if len(good) else 0.5
    if rate in (0.0, 1.0) or not len(good):
        return Model((0.0,) * len(FEATURES), 0.0, 0.9)
    x = np.column_stack([features, np.ones(len(features))])
    weight = np.where(good == 1, 0.5 / rate, 0.5 / (1 - rate)) / len(good)
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (p - good)) + ridge * beta
        curve = (x.T * (weight * p * (1 - p))) @ x + ridge * np.eye(len(beta))
        step = np.linalg.solve(curve, slope)
        beta -= step
        if np.abs(step).max() < 1e-8:
            break
    return Model(tuple(map(float, beta[:-1])), float(beta[-1]), rate)


def fit_labelled(scored: DataFrame, labels: DataFrame) -> Model:
    """The model of a bounded sample of labelled documents. ``scored`` has doc_id and the features."""
    known = bounded_sample(labels.where("quality IS NOT NULL").select("doc_id", "quality"), "doc_id", SAMPLE_ROWS)
    rows = scored.join(known, "doc_id").select(*FEATURES, "quality").toPandas()
    return fit(rows[list(FEATURES)].to_numpy(float), rows["quality"].to_numpy(float))


def _odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def path_rates(scored: DataFrame, model: Model, site: str, path: str) -> DataFrame:
    """One row per (site, path): the number of documents and of good ones expected there, on the whole site and everywhere."""
    paths = stored(
        scored.groupBy(F.col(site).alias("_site"), F.col(path).alias("_path")).agg(
            F.count("*").alias("_n"), F.sum(model.chance()).alias("_good")
        ),
        "quality-paths",
    )
    sites = paths.groupBy("_site").agg(F.sum("_n").alias("_site_n"), F.sum("_good").alias("_site_good"))
    rate = F.col("_site_good") / F.col("_site_n")
    everything = sites.agg(
        F.sum("_site_good") / F.sum("_site_n"),
        F.sum(F.col("_site_n") * rate * rate) / F.sum("_site_n"),
        F.sum("_site_n") / F.count("*"),
    ).first()
    mean, square, size = (float(v) if v is not None else 0.5 for v in everything)
    mean = min(max(mean, 1e-3), 1 - 1e-3)
    # what sites differ by beyond chance; the less, the stronger the pull to the mean
    between = max(square - mean**2 - mean * (1 - mean) / max(size, 1.0), 1e-6)
    strength = max(mean * (1 - mean) / between - 1, 1.0)
    joined = paths.join(sites.withColumnRenamed("_site", "_of"), F.col("_site").eqNullSafe(F.col("_of")))
    everywhere = (F.lit(mean).alias("_mean"), F.lit(strength).alias("_strength"))
    return stored(joined.select("_site", "_path", "_n", "_good", "_site_n", "_site_good", *everywhere), "quality-rates")


def _odds_of_others(chance: Column) -> Column:
    """Log odds that a document is good going by the others of its path, shrunk toward those of its site and all sites."""
    strength = F.col("_strength")
    site = (F.greatest(F.col("_site_good") - chance, F.lit(0.0)) + strength * F.col("_mean")) / (F.col("_site_n") - 1 + strength)
    return _odds((F.greatest(F.col("_good") - chance, F.lit(0.0)) + strength * site) / (F.col("_n") - 1 + strength))


def with_posterior(scored: DataFrame, model: Model, rates: DataFrame, site: str, path: str) -> DataFrame:
    """Adds ``evidence``, ``path_odds`` and ``kept`` to documents with features."""
    same = F.col(site).eqNullSafe(F.col("_site")) & F.col(path).eqNullSafe(F.col("_path"))
    return (
        scored.join(rates, same, "left")
        .withColumns({"evidence": model.evidence(), "path_odds": F.coalesce(_odds_of_others(model.chance()), F.lit(0.0))})
        .withColumn("kept", F.col("evidence") + F.col("path_odds") > KEEP_ABOVE)
        .drop(*rates.columns)
    )


def keep_good(docs: DataFrame, labels: DataFrame, site: str = "source", path: str = "lang") -> DataFrame:
    """The documents that the classifier keeps, with all their columns as they were, whatever their names."""
    scored = stored(with_features(docs.select("doc_id", site, path, "text")).drop("text"), "quality-features")
    model = fit_labelled(scored, labels)
    rates = path_rates(scored, model, site, path)
    rows = with_features(docs.select(site, path, "text", F.struct("*").alias("_row")))
    return with_posterior(rows, model, rates, site, path).where("kept").select("_row.*")


def classify_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its evidence, its path's log odds and whether it is kept."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "source", "lang", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = stored(with_features(docs).drop("text"), "quality-features")
    model = fit_labelled(scored, labels)
    judged = with_posterior(scored, model, path_rates(scored, model, "source", "lang"), "source", "lang")
    return judged.select("doc_id", "source", "lang", "evidence", "path_odds", "kept")
