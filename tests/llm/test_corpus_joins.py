"""Spelling variants, similar texts and source divergence against brute force. All texts are made up for the tests."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from cellwise.llm import divergence, spelling

DOCS = "doc_id long, text string, lang string, source string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


# -- spelling ------------------------------------------------------------------


def variants(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    alphabet = sorted(set("".join(words)))

    def edits(w):
        for i in range(len(w) + 1):
            yield w[:i] + w[i + 1 :]
            for c in alphabet:
                yield w[:i] + c + w[i:]
                yield w[:i] + c + w[i + 1 :]

    near = {w: ({v for v in edits(w) if v in words} - {w}) for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 2 * words[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return sorted(((w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()), key=repr)


def test_spelling_variants(spark):
    counts = {
        "letter": 40, "leter": 9, "lettter": 12, "leterr": 4, "better": 7, "latter": 20, "lettre": 3, "aaaaa": 3, "aaaaaa": 6,
        "aaaaaaa": 12, "größe": 8, "grösse": 3, "gröse": 4, "internationally": 30, "internationaly": 3, "nternationally": 5,
        "tiny": 50, "seldom": 2, "x" * 3000: 3, "x" * 2999: 9,
    }
    texts = [None, "", "  .,1"] + [" ".join([w.upper() if w.isascii() and i % 2 else w]) + "!" for w, n in counts.items() for i in range(n)]
    df = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    assert rows(spelling.spelling_variants(df)) == variants(counts)


def test_spelling_of_an_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], DOCS)).collect() == []


def test_trie_nodes_are_shared_by_equal_beginnings_only():
    words = sorted({"".join(random.Random(i).choices("ab", k=3 + i % 9)).encode() for i in range(300)})
    trie, numbers = spelling.TriePaths(first=1 << 62), {}
    for word in words:
        for depth, number in enumerate(trie.of(word)):
            assert numbers.setdefault(word[:depth], number) == number
    assert len(set(numbers.values())) == len(numbers)


# -- similar texts ---------------------------------------------------------------


def components(sets):
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in sets}


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def made_up_texts():
    draw = random.Random(5)
    passage = " ".join(draw.choices("abcdefghij", k=60))
    texts = [None, "", " \n", "one", "ONE", "one two", "one two three"]
    for _ in range(12):
        base = [str(draw.randrange(10**6)) for _ in range(draw.randrange(20, 150))]
        for _ in range(draw.randrange(1, 6)):
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy) + (" " + passage if draw.random() < 0.3 else ""))
    return texts + texts[10:14]


# -- divergence ------------------------------------------------------------------


def divergence_of(docs, least):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in docs:
        terms = "".join(c if c.isalpha() else " " for c in text or "").lower().split()
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    found = []
    for lang, in_documents in held.items():
        terms = sorted(t for t, n in in_documents.items() if n >= least)
        of = {s: n for (at, s), n in counts.items() if at == lang}
        everywhere = sum(of.values(), Counter())

        def share(n, term):
            return 1 + 10**9 * (n[term] + 5) // (sum(n[t] for t in terms) + 5 * len(terms))

        for source, n in of.items():
            apart = [(-sum(abs(share(n, t) - share(m, t)) for t in terms), o) for o, m in of.items() if o != source]
            more = [(share(everywhere, t) - share(n, t), t) for t in terms if n[t] and share(n, t) > share(everywhere, t)]
            for part, items in (("pair", sorted(apart)), ("term", sorted(more)[:50])):
                found += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(found, key=repr)


def test_source_divergence(spark, monkeypatch):
    monkeypatch.setattr(divergence, "LEAST_DOCUMENTS", 3)
    draw = random.Random(2)
    words = ["w" + "".join(draw.choices("abcdé", k=2)) for _ in range(150)]
    docs = [
        (i, " ".join(draw.choices(words, k=30)) + " 1,5 Tie TIE", draw.choice(["en", "fr", None]), draw.choice(["s1", "s2", "", None]))
        for i in range(80)
    ]
    docs += [(80, None, "en", "empty"), (81, "", "xx", "s1"), (82, "rare", "xx", "s2"), *docs[:3]]
    assert rows(divergence.source_divergence(spark.createDataFrame(docs, DOCS))) == divergence_of(docs, 3)


def test_source_divergence_of_an_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], DOCS)).collect() == []
