"""Spelling variants of a corpus's words, found with numbered trie nodes.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Every word is then a beginning and an end around a letter that is skipped, or around a gap
where a letter may go in. Beginnings are nodes of a trie of all words, ends are
nodes of a trie of the reversed words, so both are single numbers. Words that meet in a pair of
numbers are near, and no word is compared with another letter by letter. At most one word
for each letter of the alphabet can meet there, so groups stay small at any corpus size.

A trie never exists as a whole: words are sorted, and a word's path differs from the path
of the word before it only behind their common beginning. Nodes close to the
root, which tasks would have to share, are numbered by their own letters.

Defined results for odd rows: a null or empty text has no words; repeated rows count
each time; a word of any length takes time in proportion to it; an empty table, or one without a
frequent word, gives an empty table. Other columns than ``text`` are not read.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from itertools import count

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwise.llm.storage import stored

#: Words with fewer letters, or found less often in the corpus, are left out.
LEAST_LETTERS = 5
LEAST_COUNT = 3
#: A near word must be this many times as frequent to be taken for the right form.
TIMES = 2

#: Distinct words that a task holds before it passes their counts on.
REMEMBERED = 150_000
#: Letters of a node's path that fit into its number, one byte each.
PACKED = 7

#: Latin-1 letters stay, A to Z in lower case; all else ends a word.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))

#: How a word meets a pair of nodes: at a gap, by skipping the first of equal letters in a row, or a later one.
GAP, FIRST, LATER = 0, 1, 2


def letter_runs(text: str | None) -> list[bytes]:
    """The words of a text in Latin-1: its longest runs of the letters A to Z, in lower case, and U+00C0 to U+00FF."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) of all words that are long and frequent enough."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()

        def passed_on() -> pd.DataFrame:
            found = [(word.decode("latin-1"), n) for word, n in counts.items() if len(word) >= LEAST_LETTERS]
            counts.clear()
            return pd.DataFrame(found, columns=["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                counts.update(letter_runs(text))
                if len(counts) > REMEMBERED:
                    yield passed_on()
        yield passed_on()

    found = docs.select("text").mapInPandas(counted, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


class TriePaths:
    """Numbers the trie nodes of words that come in ascending order, without keeping a trie.

    Nodes deeper than ``PACKED`` are numbered from ``first`` on as they turn up.
    """

    def __init__(self, first: int):
        self.numbers, self.last, self.path = count(first), b"", []

    def of(self, word: bytes) -> list[int]:
        """The numbers of the nodes on a word's path, the root's first."""
        shared = len(os.path.commonprefix((self.last, word)))
        self.path = [
            *(int.from_bytes(word[:depth]) for depth in range(min(len(word), PACKED) + 1)),
            *self.path[PACKED + 1 : shared + 1],
            *(next(self.numbers) for _ in range(max(shared, PACKED), len(word))),
        ]
        self.last = word
        return self.path


def _numbered(words: DataFrame, backwards: bool, into, schema: str) -> DataFrame:
    """Applies ``into`` to (batch, paths of its words), the words spelt backwards if asked."""
    spelt = F.reverse("word") if backwards else F.col("word")

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = TriePaths(first=1 << 62 | TaskContext.get().partitionId() << 40)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                some = batch.iloc[start : start + 1000]
                yield into(some, [trie.of(word.encode("latin-1")) for word in some["spelt"]])

    # words that share a node without a number of its own meet in one task, one after another
    sorted_words = (
        words.withColumn("spelt", spelt).repartition(F.substring("spelt", 1, PACKED)).sortWithinPartitions("spelt")
    )
    return sorted_words.mapInPandas(number, schema)


def _with_beginnings(batch: pd.DataFrame, paths: list[list[int]]) -> pd.DataFrame:
    return pd.DataFrame({"word": batch["word"].to_numpy(), "n": batch["n"].to_numpy(), "beginnings": paths})


def _meetings(batch: pd.DataFrame, paths: list[list[int]]) -> pd.DataFrame:
    """Each word's pairs of nodes, around each of its letters and each gap between them."""
    rows = []
    for word, n, beginnings, ends in zip(batch["word"], batch["n"], batch["beginnings"], paths):
        size = len(word)
        for at in range(size):
            how = LATER if at and word[at] == word[at - 1] else FIRST
            rows.append((beginnings[at], ends[size - at - 1], how, word, n))
        rows += [(beginnings[at], ends[size - at], GAP, word, n) for at in range(size + 1)]
    return pd.DataFrame(rows, columns=["beginning", "ending", "how", "word", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best): how many words are near each word that has any, and the most frequent one as (-n, word).

    ``words`` has distinct words and their counts ``n``.
    """
    ahead = stored(
        _numbered(words, False, _with_beginnings, "word string, n long, beginnings array<long>"), "trie-beginnings"
    )
    meetings = _numbered(ahead, True, _meetings, "beginning long, ending long, how int, word string, n long")
    groups = (
        meetings.groupBy("beginning", "ending")
        .agg(F.collect_list(F.struct("how", "word", (-F.col("n")).alias("rank"))).alias("met"))
        .where(F.size("met") > 1)
    )

    def is_near(one: Column, other: Column) -> Column:
        # taking out either of two equal letters in a row gives the same word, which must count once
        replaced = (one["how"] != GAP) & (other["how"] != GAP) & (one["word"] != other["word"])
        return replaced | ((one["how"] == GAP) & (other["how"] == FIRST)) | ((one["how"] == FIRST) & (other["how"] == GAP))

    def found(one: Column) -> Column:
        near = F.filter("met", lambda other: is_near(one, other))
        ranked = F.transform(near, lambda other: F.struct(other["rank"].alias("rank"), other["word"].alias("word")))
        return F.struct(one["word"].alias("word"), F.size(near).alias("n_near"), F.array_min(ranked).alias("best"))

    each = groups.select(F.inline(F.transform("met", found))).where("n_near > 0")
    return each.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for every row of (word, form): where following the forms ends.

    Each round doubles the steps taken. Counts at least double from a word to its form, so
    a handful of rounds will do.
    """
    reached = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "forms")
    while not reached.where("moved").isEmpty():
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        reached = stored(
            reached.join(further, "root", "left").select(
                "word", F.coalesce("_further", "root").alias("root"), F.col("_further").isNotNull().alias("moved")
            ),
            "forms",
        )
    return reached.select("word", "root")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every frequent word with its likely right form.

    The form is the near word of largest count (the first in code point order among
    equals) if it is at least ``TIMES`` times as frequent as the word itself, else
    null. ``root`` is where the forms lead in the end.
    """
    words = stored(word_counts(docs), "words")
    is_form = -F.col("best.rank") >= TIMES * F.col("n")
    judged = stored(
        words.join(near_words(words), "word", "left").select(
            "word",
            F.when(is_form, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.rank")).alias("form_n"),
        ),
        "judged-words",
    )
    roots = last_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
