"""The corpus pipeline: from raw documents to packed token ids for training.

Each stage takes the session, the documents that the stage before it left and the folder of
tables, and returns documents again; the last one returns encoded texts. ``run``
writes every stage's result before the next one starts, so a lost executor or a
failed stage costs that stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwise.llm.bpe import encode_texts
from cellwise.llm.mixing import mix
from cellwise.llm.secrets import redact_secrets
from cellwise.llm.simhash import drop_near_duplicates
from cellwise.llm.site_quality import keep_good
from cellwise.llm.storage import stored


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their secrets replaced by a mark."""
    return redact_secrets(docs)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source gets its share of words."""
    return mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids, decoded) of every document of the mix."""
    return encode_texts(docs)


STAGES = [
    ("quality classifier", quality),
    ("near duplicates", near_duplicates),
    ("secret scan", secrets),
    ("source mix", mixture),
    ("byte-pair encoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
