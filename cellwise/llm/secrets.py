"""Secrets in texts: fixed patterns, and random strings told from identifiers by Markov models.

Three patterns find assigned passwords and tokens, access keys and long hexadecimal
strings. Other strings of key characters are judged by two character Markov models,
one of random strings and one of ordinary identifiers: a string is reported when the
first explains it better by ``MIN_BITS`` bits per character.

The models learn from labelled strings. ``labelled_strings`` takes them from a
corpus: what the fixed patterns catch is random, plain long words are not.

Texts are scanned whole, in batches, and only the text column goes to Python.
Defined results for odd rows: a null text counts as empty and holds no secret;
repeated rows get equal results; an empty table gives an empty table. Without any
labelled random string (a clean corpus) the random model stays uniform.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwise.llm.storage import bounded_sample

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
#: Fewest characters of an assigned value, an access key, a hexadecimal string and a random string.
ASSIGN_LENGTH, ACCESS_LENGTH, HEX_LENGTH, RANDOM_LENGTH = 6, 20, 24, 20

#: Characters that the models know; other characters end a string.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
MIN_BITS = 1.5

#: Documents from which labelled strings are taken, and strings kept of each label.
SAMPLE_DOCUMENTS = 5_000
SAMPLE_STRINGS = 20_000

SPANS = T.ArrayType(
    T.StructType(
        [T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]
    )
)

#: Letters and digits have codes of their own, separators share the last.
_CODE = np.full(128, 62)
_CODE[[ord(c) for c in ALPHABET[:62]]] = np.arange(62)


def _pairs(value: str) -> tuple[np.ndarray, np.ndarray]:
    codes = _CODE[np.frombuffer(value.encode("ascii"), np.uint8)]
    return codes[:-1], codes[1:]


def markov_model(values: list[str]) -> np.ndarray:
    """Log2 chances of each character after each other, from pair counts that start at one."""
    counts = np.ones((63, 63))
    for value in values:
        np.add.at(counts, _pairs(value), 1)
    return np.log2(counts / counts.sum(axis=1, keepdims=True))


def labelled_strings(docs: DataFrame) -> DataFrame:
    """(value, is_random) from a bounded sample of documents; at most ``SAMPLE_STRINGS`` of each label."""
    texts = bounded_sample(docs.select("doc_id", "text"), "doc_id", SAMPLE_DOCUMENTS)

    def found(pattern: str, group: int, is_random: bool) -> DataFrame:
        values = F.array_distinct(F.regexp_extract_all("text", F.lit(pattern), F.lit(group)))
        return texts.select(F.explode(values).alias("value"), F.lit(is_random).alias("is_random"))

    secrets = found(rf"(?i){ASSIGN}", 2, True).union(found(rf"{ACCESS}|[0-9a-f]{{{HEX_LENGTH},}}", 0, True))
    secrets = secrets.where((F.length("value") >= ASSIGN_LENGTH) & F.col("value").rlike("[0-9]"))
    words = found(r"(?<![A-Za-z0-9+/_=-])[A-Za-z][a-z_-]{7,}(?![A-Za-z0-9+/_=-])", 0, False)

    def bounded(strings: DataFrame) -> DataFrame:
        usable = strings.where(F.col("value").rlike("^[A-Za-z0-9+/_=-]+$")).distinct()
        return usable.orderBy(F.xxhash64("value"), "value").limit(SAMPLE_STRINGS)

    return bounded(secrets).union(bounded(words))


class SecretFinder:
    """Finds secrets with the fixed patterns and a trained pair of models."""

    def __init__(self, labelled: list[tuple[str, bool]]):
        """``labelled``: (value, is_random) rows; a bounded sample.

        Identifiers also come in upper case, capitalised and joined by separators.
        """
        ordinary = ["_".join((value, value.upper(), value.title())) for value, is_random in labelled if not is_random]
        self.gain = markov_model([value for value, is_random in labelled if is_random]) - markov_model(ordinary)

    def is_random(self, value: str) -> bool:
        """Whether the model of random strings explains a string of ``ALPHABET`` clearly better."""
        return bool(self.gain[_pairs(value)].mean() >= MIN_BITS)

    def find(self, text: str) -> list[tuple[str, int, int]]:
        """(kind, start, end) in code points, in order of start, then of ``KINDS``."""
        plain = text.encode("latin-1", "replace")  # one byte for each code point
        spans = []
        if any(word in plain.lower() for word in _KEYWORDS):
            found = _ASSIGN.finditer(text)
            spans += [(m.start(), 0, m.end()) for m in found if m.end(2) - m.start(2) >= ASSIGN_LENGTH]
        runs = list(_long_runs(plain))
        for at, end in runs:
            found = _ACCESS.finditer(text, at, end)
            spans += [(m.start(), 1, m.end()) for m in found if m.end() - m.start() >= ACCESS_LENGTH]
            found = _HEX.finditer(text, at, end)
            spans += [(m.start(), 2, m.end()) for m in found if m.end() - m.start() >= HEX_LENGTH]
        spans.sort()
        starts = [start for start, _, _ in spans]
        reach = [0, *accumulate((end for _, _, end in spans), max)]  # how far the first spans go
        for at, end in runs:
            if reach[bisect_left(starts, end)] <= at and self.is_random(text[at:end]):
                spans.append((at, 3, end))
        return [(KINDS[kind], start, end) for start, kind, end in sorted(spans)]

    def redact(self, text: str, mark: str = "[secret]") -> str:
        """The text with every found span, or run of overlapping spans, replaced by ``mark``."""
        parts, at = [], 0
        for _, start, end in self.find(text):
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join(parts) + text[at:] if parts else text


_ASSIGN = re.compile(ASSIGN, re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(ACCESS)
_HEX = re.compile(HEX)
#: A text without any of these has no assigned secret.
_KEYWORDS = (b"passw", b"secret", b"token", b"key")
_IN_ALPHABET = bytes(ord("x") if chr(c) in ALPHABET else ord(" ") for c in range(256))


def _long_runs(plain: bytes) -> Iterator[tuple[int, int]]:
    """Where runs of at least ``RANDOM_LENGTH`` characters of ``ALPHABET`` lie; all keys and long hexadecimals do."""
    mask = plain.translate(_IN_ALPHABET) + b" "
    at = mask.find(b"x" * RANDOM_LENGTH)
    while at >= 0:
        end = mask.index(b" ", at)
        yield at, end
        at = mask.find(b"x" * RANDOM_LENGTH, end)


def trained_finder(docs: DataFrame) -> SecretFinder:
    """A finder whose models learnt from the corpus's own labelled strings."""
    return SecretFinder([tuple(row) for row in labelled_strings(docs).collect()])


def secret_spans(finder: SecretFinder, text: Column) -> Column:
    """Array of (kind, start, end) of the secrets in a text column."""

    @F.pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([finder.find(t or "") for t in texts], dtype=object)

    return spans(text)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The documents with their secrets replaced by a mark; ``n_chars`` follows the text. Nulls stay."""
    finder = trained_finder(docs)

    @F.pandas_udf("string")
    def redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([None if t is None else finder.redact(t) for t in texts], dtype=object)

    clean = docs.withColumn("text", redact("text"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))
    return clean.select(*docs.columns)


def scan_documents(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, how many secrets of each kind it holds and where."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = docs.select("doc_id", secret_spans(trained_finder(docs), F.col("text")).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = listed(F.filter("found", lambda s: s["kind"] != "random"))
    return found.select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(base, 256).alias("base_sha256"), listed(F.col("found")).alias("spans")
    )
