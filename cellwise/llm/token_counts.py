"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes is summed to one row per group and written to a folder named by the
batch. Totals are the sum over all batches. A batch that is committed again, after a
crash or a retry, replaces its own folder and changes nothing else, and no document is
counted twice. The work of a commit depends on the batch alone, not on the corpus.

A change is a row of doc_id, op, source, lang, tokenizer, tokens and old_tokens:
``insert`` adds its tokens, ``delete`` takes them away, and ``revise`` replaces
old_tokens by tokens. A document that changes its group is deleted from one and inserted
into the other. Defined results for odd rows: null counts are 0; nulls in source, lang
or tokenizer are groups of their own; repeated rows count each time; other values of op
are an error; an empty batch adds nothing.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.llm.storage import new_path, stored

GROUP = ("source", "lang", "tokenizer")
TOKENIZER = "byte_bpe_50k"
#: How the vocabulary's authors split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer runs of blanks are counted apart, as the pattern's look-ahead would exhaust the tokenizer's stack.
LONG_BLANKS = 10_000
_BLANKS = regex.compile(rf"\p{{White_Space}}{{{LONG_BLANKS},}}")
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("counting", pat_str=pattern, mergeable_ranks=merges, special_tokens={})


def count_tokens(ranks: bytes, text: str) -> int:
    """Tokens of a text under a vocabulary of ranked byte strings."""
    encoding, total, at = _encoding(ranks), 0, 0
    for run in _BLANKS.finditer(text) if len(text) >= LONG_BLANKS else ():
        # the pattern takes a run as one piece, but for its last blank, which goes with a word that follows
        end = run.end() - (run.end() < len(text))
        blanks = _encoding(ranks, r"[\s\S]+").encode_ordinary(text[run.start() : end])
        total += len(encoding.encode_ordinary(text[at : run.start()])) + len(blanks)
        at = end
    return total + len(encoding.encode_ordinary(text[at:]))


def token_count(text: Column, folder: str | None = None, tokenizer: str = TOKENIZER) -> Column:
    """Tokens of a text column; 0 for null. ``folder`` has the rank files; it defaults to TOKENIZER_DIR."""
    ranks = Path(folder or os.environ["TOKENIZER_DIR"], f"{tokenizer}.tiktoken").read_bytes()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([count_tokens(ranks, text or "") for text in texts], dtype="int64")

    return count(text)


def commit(changes: DataFrame, store: str, batch: str) -> None:
    """Writes what a batch of changes adds to each group, replacing an earlier try of the same batch."""
    op, tokens = F.col("op"), F.coalesce("tokens", F.lit(0))
    unknown = F.raise_error(F.concat(F.lit("unknown op: "), F.coalesce("op", F.lit("null")))).cast("long")

    def signed(insert: Column, delete: Column, revise: Column) -> Column:
        return F.when(op == "insert", insert).when(op == "delete", delete).when(op == "revise", revise).otherwise(unknown)

    (
        changes.groupBy(*GROUP)
        .agg(
            F.sum(signed(F.lit(1), F.lit(-1), F.lit(0))).cast("long").alias("documents"),
            F.sum(signed(tokens, -tokens, tokens - F.coalesce("old_tokens", F.lit(0)))).cast("long").alias("tokens"),
        )
        .write.mode("overwrite")
        .parquet(f"{store}/batch={batch}")
    )


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens of every group that still has documents."""
    deltas = spark.read.schema(TOTALS).parquet(store)
    sums = deltas.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents <> 0 OR tokens <> 0")


def count_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token totals of the corpus after two batches: all documents come in, then those labelled toxic go."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    toxic = spark.read.parquet(f"{tables}/labels.parquet").where("toxic = 1").select("doc_id").distinct()
    counted = stored(
        docs.select(
            "doc_id",
            "source",
            "lang",
            F.lit(TOKENIZER).alias("tokenizer"),
            token_count(F.col("text")).alias("tokens"),
            F.lit(None).cast("long").alias("old_tokens"),
        ),
        "counted-documents",
    )
    store = new_path(spark, "token-totals")
    commit(counted.withColumn("op", F.lit("insert")), store, "corpus")
    commit(counted.join(toxic, "doc_id", "left_semi").withColumn("op", F.lit("delete")), store, "takedown")
    return totals(spark, store)
