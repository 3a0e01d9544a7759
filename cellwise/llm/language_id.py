"""Languages of web pages, from the text and from what its surroundings say.

Four kinds of evidence are combined by Bayes' rule: how likely each language makes the
text's letter triples, the language that the page's markup declares, the suffix of its
address's host, and what the other pages of its host are written in. How far to trust a
declaration or suffix is not assumed: grouped sums over all pages tell how often each
goes with each language. A host's languages are smoothed toward those of its domain,
and those toward all pages', so a host with few pages leans on its relatives.

The letter triples are learnt from a bounded sample of labelled documents, counted where they lie. A page
never counts among the others of its host, suffix or declaration. Without labelled documents every page's
language is ``und`` (undetermined). Defined results
for odd rows: a null or empty page has no text evidence and takes the language that
its surroundings suggest; a null or odd address has the empty host; an unknown
declaration is a value like any other; repeated rows get equal results; an empty table
gives an empty table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.llm.storage import bounded_sample, stored

#: Labelled documents that the text model is learnt from.
SAMPLE_DOCUMENTS = 3_000
BUCKETS = 1 << 14
#: Triples of a text overlap, so a long text counts as this many independent ones at most.
EVIDENCE = 60
#: Pages of its domain (or of all) that a host's (or domain's) own pages are joined by.
SMOOTHING = 5.0

#: How hidden parts begin, and what ends each; the last is any other tag.
_OPENING = re.compile(r"<(?:(script)\b|(style)\b|(!--))?", re.IGNORECASE)
_ENDS = [re.compile(end, re.IGNORECASE) for end in (r"</script\s*>", r"</style\s*>", "-->", ">")]


def visible_text(html: str | None) -> str:
    """A page's text without scripts, styles, comments and tags. A part that never ends is taken as a tag, or else as text."""
    html, parts, at, ends = html or "", [], 0, list(_ENDS)
    look = 0
    while opening := _OPENING.search(html, look):
        look = opening.end()
        for kind in dict.fromkeys(((opening.lastindex or 4) - 1, 3)):
            end = ends[kind] and ends[kind].search(html, opening.end() if kind < 3 else opening.start())
            if end:
                parts += [html[at : opening.start()], " "]
                at = look = end.end()
                break
            ends[kind] = None  # nor will there be one further on, so each end is sought in vain only once
    return unescape("".join(parts) + html[at:])


def triples(text: str) -> np.ndarray:
    """A bucket for each three letters in a row, blanks as word ends."""
    letters = " ".join(re.findall(r"[^\W\d_]+", text.lower()))
    codes = np.frombuffer(letters.encode("utf-32-le"), "<u4").astype(np.uint64)
    mixed = (codes[:-2] * 1_000_003 + codes[1:-1]) * 1_000_003 + codes[2:]
    return (mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 14)


class TextModel:
    """Log chances of letter triples in each language."""

    def __init__(self, counts: pd.DataFrame):
        """``counts``: rows of lang, bucket and n."""
        self.languages = sorted(set(counts["lang"])) or ["und"]
        table = np.full((BUCKETS, len(self.languages)), 0.1)
        np.add.at(table, (counts["bucket"].to_numpy(int), np.searchsorted(self.languages, counts["lang"].tolist())), counts["n"])
        self.chances = np.log(table / table.sum(axis=0))

    def evidence(self, text: str) -> np.ndarray:
        """Log likelihood by language, less the best one's."""
        found = self.chances[triples(text).astype(int)]
        if not len(found):
            return np.zeros(self.chances.shape[1])
        total = found.sum(axis=0) * min(1.0, EVIDENCE / len(found))
        return total - total.max()


def learn_languages(docs: DataFrame) -> TextModel:
    sample = bounded_sample(docs.where("lang IS NOT NULL AND text IS NOT NULL"), "doc_id", SAMPLE_DOCUMENTS)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for language, text in zip(rows["lang"], rows["text"]):
                buckets, n = np.unique(triples(text).astype(int), return_counts=True)
                yield pd.DataFrame({"lang": language, "bucket": buckets, "n": n})

    counted = sample.select("lang", "text").mapInPandas(count, "lang string, bucket int, n long")
    return TextModel(counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas())


def _chances(logs: list[Column]) -> list[Column]:
    """Log scores to probabilities that sum to 1."""
    top = F.greatest(*logs) if len(logs) > 1 else logs[0]
    parts = [F.exp(log - top) for log in logs]
    return [part / sum(parts[1:], parts[0]) for part in parts]


def identify(pages: DataFrame, model: TextModel) -> DataFrame:
    """(page_id, host, declared, lang, confidence) for every page."""
    size = len(model.languages)

    @F.pandas_udf("array<double>")
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for htmls in batches:
            yield pd.Series([model.evidence(visible_text(html)) for html in htmls], dtype=object)

    def columns(prefix: str) -> list[str]:
        return [f"{prefix}{i}" for i in range(size)]

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    declared = F.regexp_extract(F.coalesce("html", F.lit("")), r"""(?i)<html[^<>]*?\slang\s*=\s*["']?([A-Za-z]+)""", 1)
    read = stored(
        pages.select(
            "page_id",
            host.alias("host"),
            F.substring_index(host, ".", -2).alias("domain"),
            F.substring_index(host, ".", -1).alias("suffix"),
            F.lower(declared).alias("declared"),
            evidence("html").alias("_text"),
        ),
        "page-evidence",
    )
    text = [F.get("_text", i) for i in range(size)]
    soft = read.select("*", *[c.alias(name) for c, name in zip(_chances(text), columns("_p"))])
    sums = [F.sum(name).alias(name) for name in columns("_p")]
    everywhere = soft.agg(F.count("*").alias("n"), *sums).first()
    share = [((everywhere[name] or 0.0) + 1) / (everywhere["n"] + size) for name in columns("_p")]

    def sums_by(column: str) -> DataFrame:
        """How many pages of each language go with each value of a column."""
        found = soft.groupBy(column).agg(*sums).withColumnsRenamed({p: f"_{column}{p}" for p in columns("_p")})
        return stored(found, f"language-{column}")

    hosts = stored(soft.groupBy("domain", "host").agg(F.count("*").alias("_n"), *sums), "language-hosts")
    domains = hosts.groupBy("domain").agg(F.sum("_n").alias("_all"), *[F.sum(p).alias(f"_domain{p}") for p in columns("_p")])
    priors = hosts.withColumnsRenamed({p: f"_host{p}" for p in columns("_p")}).join(domains, "domain").drop("domain")
    joined = (
        soft.join(sums_by("declared"), "declared")
        .join(sums_by("suffix"), "suffix")
        .join(stored(priors, "language-priors"), "host")
    )

    def surroundings(p: str, part: float) -> Column:
        """Log score of a language by the other pages that share the declaration, suffix, host and domain."""

        def others(kind: str) -> Column:
            return F.greatest(F.col(f"_{kind}{p}") - F.col(p), F.lit(0.0))

        domain = (others("domain") + SMOOTHING * part) / (F.col("_all") - 1 + SMOOTHING)
        host = (others("host") + SMOOTHING * domain) / (F.col("_n") - 1 + SMOOTHING)
        pages_of_language = everywhere["n"] * part + 1
        return F.log(host) + sum(F.log((others(kind) + 0.5) / pages_of_language) for kind in ("declared", "suffix"))

    logs = [text[i] + surroundings(p, part) for i, (p, part) in enumerate(zip(columns("_p"), share))]
    scored = F.array(*[F.struct(c.alias("chance"), F.lit(name).alias("lang")) for c, name in zip(_chances(logs), model.languages)])
    best = joined.withColumn("_best", F.array_max(scored))
    return best.select("page_id", "host", "declared", "_best.lang", F.col("_best.chance").alias("confidence"))


def identify_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every page."""
    model = learn_languages(spark.read.parquet(f"{tables}/documents.parquet"))
    return identify(spark.read.parquet(f"{tables}/pages.parquet"), model)
