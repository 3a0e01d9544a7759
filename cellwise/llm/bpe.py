"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

The most frequent words, counted over all documents, are encoded once
and compiled, with their ids, into a minimal automaton (see ``lexicon``). Its file goes to every executor, where tasks map
it into memory. A task looks words up there first and merges only unseen ones, by
the vocabulary's merge rules, so ids are exact either way.

Ids are stored as little-endian unsigned 32-bit integers, one after another, which
is how packed training data is kept. Defined results for odd rows: a null text counts as
empty and has no ids; no ids decode to an empty text; strings of the vocabulary's special
tokens become those tokens; repeated rows get equal ids; an empty table gives an
empty table.
"""

from __future__ import annotations

import io
import os
import re
import struct
import tempfile
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellwise.llm import lexicon
from cellwise.llm.storage import stored

#: Words that the automaton holds at most, the most frequent ones.
LEXICON_WORDS = 200_000
#: Encoded words that a task remembers at most.
REMEMBERED = 300_000
#: Texts that are encoded together.
TOGETHER = 128

VOCABULARY = "word_bpe_49k.json"
#: Precedes special tokens among words, which are split at it and so never hold it.
MARK = "\n"


class Vocabulary:
    """The tokens, merge rules and special tokens of a vocabulary file with word ends."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = True  # words() finds them, in upper case they are plain text
        self.special = {t.content: number for number, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.tokens = {number: token for token, number in self.tokenizer.get_vocab().items()}
        self._special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")

    def words(self, text: str) -> list[str]:
        """The text in lower case, split at blanks and line ends; special tokens stand alone after ``MARK``.

        No token reaches across a blank, so words can be encoded one by one.
        """
        if "<|" not in text:
            return self._plain_words(text)
        found, at = [], 0
        for special in self._special.finditer(text):
            found += [*self._plain_words(text[at : special.start()]), MARK + special[0]]
            at = special.end()
        return found + self._plain_words(text[at:])

    @staticmethod
    def _plain_words(text: str) -> list[str]:
        if not text.isascii():
            # lower() gives a sigma that ends a word another form; the vocabulary has one form only
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower().replace("\n", " ").split(" ")

    def merge(self, words: list[str]) -> list[bytes]:
        """The packed ids of words, by the vocabulary's merge rules."""
        packed = []
        for i in range(0, len(words), 1000):  # what the library returns for a word is far larger than its ids
            some = words[i : i + 1000]
            merged = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            packed += [
                pack([self.special[word[1:]]] if word.startswith(MARK) else found.ids)
                for word, found in zip(some, merged)
            ]
        return packed

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' strings, separated by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes texts with the automaton of frequent words, merging the others."""

    def __init__(self, vocabulary: Vocabulary, automaton: np.ndarray, outputs: np.ndarray, ends: np.ndarray):
        """``outputs`` has the ids of all words of the automaton in order; word i's end before ``ends[i]``."""
        self.vocabulary, self.automaton, self.outputs, self.ends = vocabulary, automaton, outputs, ends
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        unseen = []
        for word, number in zip(words, lexicon.find(self.automaton, [word.encode() for word in words]).tolist()):
            if number < 0:
                unseen.append(word)
            else:
                start = self.ends[number - 1] if number else 0
                self.known[word] = self.outputs[start : self.ends[number]].tobytes()
        self.known.update(zip(unseen, self.vocabulary.merge(unseen)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The packed ids of each text."""
        split = [self.vocabulary.words(text or "") for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn([word for word in set().union(*split) if word not in self.known])
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


@lru_cache(maxsize=1)
def _encoder(definition: str, name: str) -> Encoder:
    """This process's encoder over the files that Spark brought to its executor."""
    parts = (np.load(SparkFiles.get(f"{name}-{part}.npy"), mmap_mode="r") for part in ("automaton", "outputs", "ends"))
    return Encoder(_vocabulary(definition), *parts)


def frequent_words(docs: DataFrame, definition: str, most: int = LEXICON_WORDS) -> DataFrame:
    """The most frequent words of the texts, at most ``most``, in column ``word``.

    Tasks count their own words first. A few hundred classes of frequency, not a sort of
    all words, tell from which count on words are few enough.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, counts = _vocabulary(definition), Counter()

        def counted() -> pd.DataFrame:
            table = pd.DataFrame({"word": list(counts), "n": list(counts.values())})
            counts.clear()
            return table

        for batch in batches:
            for text in batch["text"]:
                counts.update(vocabulary.words(text or ""))
                if len(counts) > REMEMBERED:
                    yield counted()
        if counts:
            yield counted()

    totals = docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    totals = stored(totals.withColumn("level", F.floor(10 * F.log2("n"))), "word-counts")
    lowest, words = 0, 0
    for row in totals.groupBy("level").count().orderBy(F.desc("level")).collect():
        words += row["count"]
        if words > most:
            lowest = row.level + 1
            break
    return totals.where(F.col("level") >= lowest).select("word")


def compile_lexicon(words: list[str], vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    """The automaton of the words, the ids of all words in order, and where each word's ids end."""
    ordered = sorted({word.encode() for word in words if word and not word.startswith(MARK)})
    ids = vocabulary.merge([word.decode() for word in ordered])
    return {
        "automaton": lexicon.build(ordered),
        "outputs": np.frombuffer(b"".join(ids), "<u4"),
        "ends": np.cumsum([len(word) // 4 for word in ids], dtype=np.uint32),
    }


def publish_lexicon(words: DataFrame, definition: str) -> str:
    """Compiles a bounded table of words and sends the files to all executors, later ones too. Returns their name.

    One task compiles; Spark's driver only gets the finished files, a few megabytes.
    """

    def compiled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = compile_lexicon([word for batch in batches for word in batch["word"]], _vocabulary(definition))
        for part, values in found.items():
            file = io.BytesIO()
            np.save(file, values)
            yield pd.DataFrame({"part": [part], "content": [file.getvalue()]})

    folder = Path(tempfile.mkdtemp(prefix="lexicon-"))  # of the driver, from which executors fetch the files
    for row in words.repartition(1).mapInPandas(compiled, "part string, content binary").toLocalIterator():
        file = folder / f"{folder.name}-{row.part}.npy"
        file.write_bytes(row.content)
        words.sparkSession.sparkContext.addFile(str(file))
    return folder.name


def decoded(ids: Column, definition: str) -> Column:
    """The text of a column of packed ids, such as stored ones."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for packed in batches:
            vocabulary = _vocabulary(definition)
            yield pd.Series([vocabulary.decode(np.frombuffer(ids or b"", "<u4")) for ids in packed], dtype=object)

    return decode(ids)


def encode_texts(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """(doc_id, ids, decoded) for every document.

    ``folder`` holds the vocabulary file; it defaults to the environment's TOKENIZER_DIR.
    """
    definition = Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY).read_text()
    name = publish_lexicon(frequent_words(docs, definition), definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition, name)
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                some = batch.slice(at, TOGETHER)
                ids = encoder.encode(some.column(1).to_pylist())
                back = [encoder.vocabulary.decode(np.frombuffer(packed, "<u4")) for packed in ids]
                columns = [some.column(0), pa.array(ids, pa.binary()), pa.array(back, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, decoded string")


def with_digests(texts: DataFrame) -> DataFrame:
    """Token counts and digests of ids and decoded texts, to compare encodings without moving them."""
    return texts.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's token count and the digests of its ids and of the text they decode to."""
    return with_digests(encode_texts(spark.read.parquet(f"{tables}/documents.parquet")))
