"""The corpus pipeline from end to end on a small corpus. All texts are made up for the test."""

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cellwise.llm.bpe import VOCABULARY

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string"
WORDS = "the river runs past old stone mills and under a bridge where children of all ages throw bread to ducks".split()


def prose(seed):
    return " ".join(random.Random(seed).choices(WORDS, k=80))


@pytest.fixture
def tables(spark, tmp_path):
    def write(rows):
        docs = spark.createDataFrame(rows, DOCS)
        labels = spark.createDataFrame([(r[0], int("!!" not in (r[1] or ""))) for r in rows if r[0] is not None], "doc_id long, quality int")
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        labels.write.parquet(str(tmp_path / "labels.parquet"))
        return str(tmp_path)

    return write


def test_good_texts_reach_the_end_once_and_without_secrets(spark, tables):
    rows = [(i, prose(i), "en", "a", None, "x") for i in range(60)]
    rows += [(100 + i, prose(i), "en", "a", None, "x") for i in range(20)]  # copies
    rows += [(200 + i, prose(i).upper().replace(" ", "!! "), "en", "a", None, "x") for i in range(30)]
    rows += [(300, prose(300) + " password: hunter2secret", "en", "a", None, None), (301, None, None, None, None, None), (302, "", "en", "a", 0, "")]
    got = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, tables(rows)).collect()}
    # one source has its own size as target, so the mix takes every document
    assert set(range(60)) | {300} <= set(got) <= set(range(60)) | {300, 301, 302}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))

    def decoded(text):
        return tokenizer.decode(tokenizer.encode(text, add_special_tokens=False).ids, skip_special_tokens=False)

    assert all(got[i] == decoded(prose(i)) for i in range(60))
    assert got[300] == decoded(prose(300) + " [secret]")


def test_an_empty_corpus_stays_empty(spark, tables):
    assert corpus_pipeline.run(spark, tables([])).count() == 0
