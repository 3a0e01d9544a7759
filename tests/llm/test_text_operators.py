"""Operators on texts against plain Python versions of the same rules. All texts are made up for the tests."""

import hashlib
import os
import random
import re
import struct
from collections import Counter

import numpy as np
import pytest
import regex
from tokenizers import Tokenizer

from cellwise.llm import bpe, quality_rules, secrets, site_quality, token_counts
from cellwise.llm.language_id import identify, learn_languages, visible_text
from cellwise.llm.secrets import KINDS, SecretFinder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, kept string"
WORDS = "the river runs past old stone mills and under a bridge where children of all ages throw bread to ducks".split()


def prose(seed, words=60):
    return " ".join(random.Random(seed).choices(WORDS, k=words)) + "."


# odd rows: null, empty and blank texts, repeated rows and ids, null keys, a very long text, clashing column names
TEXTS = [None, "", " \n\t ", "one", "la la la la la la la la la la la la", prose(1), prose(1), prose(2, 20_000), "é ü\nİΣ\né ü"]
ROWS = [(i, t, "en", "a", None, "s", "k") for i, t in enumerate(TEXTS)] + [
    (None, prose(3), None, None, 5, None, None),
    (5, TEXTS[5], "en", "a", None, "s", "k"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_measures_equal_brute_force(docs):
    def expected(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)

    got = quality_rules.measure(docs).collect()
    assert len(got) == len(ROWS)
    for row in got:
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == expected(row.text)


def test_each_rule_alone_rejects_a_text(spark):
    words = [f"qz{i:02d}" for i in range(60)]
    texts = [
        " ".join(w * 5 for w in words[:12]),  # long words
        " ".join("#" + w for w in words[:12]),
        " ".join(words),  # no function words
        " ".join(words[:12]) + "\nab" * 4,
    ]
    rules = quality_rules.RULES
    judged = quality_rules.measure(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).select(
        "doc_id", quality_rules.verdict().alias("all"),
        *[quality_rules.verdict(rules[:i] + rules[i + 1 :]).alias(f"without{i}") for i in range(len(rules))],
    )
    for row in judged.collect():
        assert list(row[1:]) == [False, *(i == row.doc_id for i in range(len(rules)))]
    assert judged.limit(0).count() == 0


def test_rules_keep_prose_only(spark):
    table = [(0, "buy $$$ now !!! ### " * 5 + prose(1)), (1, " ".join(prose(i, 12) for i in range(9))), (2, "too short")]
    judged = quality_rules.measure(spark.createDataFrame(table, "doc_id long, text string"))
    assert {r.doc_id: r.v for r in judged.select("doc_id", quality_rules.verdict().alias("v")).collect()}[2] is False


def test_secret_patterns_equal_brute_force_and_models_find_random_strings():
    generator = random.Random(4)
    parts = "account address buffer cache client config connection content context count current default device error " \
        "event field file format frame group handler height index input instance label layout length level limit list " \
        "manager message method model module name node number object offset option order output parent path point " \
        "process property provider queue range record region request resource response result return schema scope " \
        "section server service session setting source state status stream string system table target task template " \
        "thread token type update user value version view width window worker".split()
    ordinary = ["_".join(generator.choices(parts, k=3)) for _ in range(3000)]
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    made_up = ["".join(generator.choices(letters, k=32)) for _ in range(200)]
    finder = SecretFinder([(v, True) for v in made_up[:100]] + [(v, False) for v in ordinary])
    assert np.mean([finder.is_random(v) for v in made_up[100:]]) > 0.95
    assert not any(map(finder.is_random, ["parent_window_message", "DEFAULT_SESSION_LIMIT", "resourceProviderHandler"]))

    pieces = ["password = ", "Token:", "api_key='", "abc123", "AKIA", "ABCDEFGH01234567", "0123456789abcdef" * 2, " ", "é", "=", "x"]
    for seed in range(500):
        text = "".join(random.Random(seed).choices(pieces, k=8))
        wanted = [(m.start(), 0, m.end()) for m in re.finditer(secrets.ASSIGN, text, re.I | re.A) if len(m[2]) >= 6]
        wanted += [(m.start(), 1, m.end()) for m in re.finditer(secrets.ACCESS, text) if len(m[0]) >= 20]
        wanted += [(m.start(), 2, m.end()) for m in re.finditer(secrets.HEX, text) if len(m[0]) >= 24]
        found = [span for span in finder.find(text) if span[0] != "random"]
        assert found == [(KINDS[kind], start, end) for start, kind, end in sorted(wanted)]


def test_redaction_takes_secrets_out_and_keeps_everything_else(spark, docs):
    hidden = spark.createDataFrame([(90, "my password: hunter2secret, fine", "en", "a", 32, "s", "k")], SCHEMA)
    clean = {(r.doc_id, r.text) for r in secrets.redact_secrets(docs.union(hidden)).collect()}
    assert (90, "my [secret], fine") in clean
    assert {(r[0], r[1]) for r in ROWS} <= clean


def test_encoding_equals_the_tokenizer_library(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    special = docs.sparkSession.createDataFrame([(91, "A<|endoftext|>b <|ENDOFTEXT|> '<|'", "en", "a", 1, "", "")], SCHEMA)
    texts = docs.union(special)
    wanted = []
    for row in texts.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        back = tokenizer.decode(ids, skip_special_tokens=False)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        wanted.append((str(row.doc_id), len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(back.encode()).hexdigest()))
    got = [(str(r[0]), *r[1:]) for r in bpe.with_digests(bpe.encode_texts(texts)).collect()]
    assert sorted(got) == sorted(wanted)
    assert bpe.encode_texts(docs.limit(0)).count() == 0


def test_quality_classifier_on_held_out_documents(spark):
    good = [(i, prose(i, 80), "en", f"site{i % 3}") for i in range(200)]
    bad = [(1000 + i, " ".join(w.upper() + "!!" for w in prose(i).split()), "en", f"site{i % 3}") for i in range(100)]
    table = spark.createDataFrame(good + bad + [(None, None, None, None)], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(r[0], int(r[0] < 1000)) for r in good[:100] + bad[:50]], "doc_id long, quality int")
    kept = site_quality.keep_good(table, labels)
    assert kept.columns == table.columns
    ids = {r.doc_id for r in kept.collect()} - {None}
    assert ids == {r[0] for r in good}


def test_surroundings_decide_the_language_of_a_page_without_text(spark):
    texts = [(1, "en", "the house and the river"), (2, "de", "das haus und der fluss"), (3, None, "x"), (4, "en", None)]
    learnt = spark.createDataFrame(texts, "doc_id long, lang string, text string")
    both = learn_languages(learnt)
    german = [(i, f"https://x{i % 2}.example.de/a", "<html lang=de><p>das haus und der fluss") for i in range(20)]
    english = [(50 + i, "http://y.example.com", "<html lang='en'>the house and the river") for i in range(20)]
    odd = [(98, "https://x0.example.de/b", "<html lang=de>"), (99, None, None)]
    pages = spark.createDataFrame(german + english + odd, "page_id long, url string, html string")
    found = {r.page_id: r.lang for r in identify(pages, both).collect()}
    assert [found[i] for i in (0, 50, 98)] == ["de", "en", "de"] and len(found) == 42
    assert identify(pages.limit(0), both).count() == 0
    assert {r.lang for r in identify(pages, learn_languages(learnt.limit(0))).collect()} == {"und"}


def test_a_page_is_no_evidence_for_itself(spark):
    labelled = spark.createDataFrame([(1, "en", "the house and the river"), (2, "de", "das haus und der fluss")], "doc_id long, lang string, text string")
    pages = [(i, f"https://h{i}.site{i}.org", t) for i, t in enumerate(["the house and the river", "das haus und der fluss"] * 10)]
    model = learn_languages(labelled)
    got = identify(spark.createDataFrame(pages, "page_id long, url string, html string"), model).collect()
    rates = {}
    for _, _, text in pages[:2]:  # each host and domain has one page, and all share the suffix and lack a declaration
        logs = model.evidence(text)
        rates[text] = np.exp(logs) / np.exp(logs).sum()
    total = sum(rates[t] for _, _, t in pages)
    share = (total + 1) / (len(pages) + 2)
    for row in got:
        text = pages[row.page_id][2]
        others = (total - rates[text] + 0.5) / (len(pages) * share + 1)
        score = np.exp(model.evidence(text)) * share * others * others
        assert row.confidence == pytest.approx((score / score.sum()).max())


def test_visible_text_equals_a_pattern_and_takes_broken_pages_in_its_stride():
    hidden = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.I | re.S)
    pieces = ["<script>", "</SCRIPT >", "<style a>", "</style>", "<!--", "-->", "<", ">", "<scripts>", "<p>", "text ", "\n"]
    for seed in range(3000):
        html = "".join(random.Random(seed).choices(pieces, k=10))
        assert visible_text(html) == hidden.sub(" ", html)
    for broken in ("<!--", "<script ", "<"):
        assert visible_text(broken * 200_000) == broken * 200_000


def test_long_runs_of_blanks_count_as_in_the_library(monkeypatch):
    ranks = open(os.path.join(os.environ["TOKENIZER_DIR"], f"{token_counts.TOKENIZER}.tiktoken"), "rb").read()
    assert token_counts.count_tokens(ranks, "a" + " " * 2_000_000 + "b") > 0
    texts = ["".join(random.Random(seed).choices([" ", " ", "\n", "\t", "\u00a0", "\x1c", "a", "1", "!"], k=40)) for seed in range(2000)]
    wanted = [token_counts.count_tokens(ranks, text) for text in texts]
    monkeypatch.setattr(token_counts, "LONG_BLANKS", 3)
    monkeypatch.setattr(token_counts, "_BLANKS", regex.compile(r"\p{White_Space}{3,}"))
    assert [token_counts.count_tokens(ranks, text) for text in texts] == wanted


def test_a_text_may_hold_very_many_secrets():
    finder = SecretFinder([])
    assert len(finder.find(("0123456789abcdef" * 2 + " ") * 50_000)) == 50_000


def test_a_document_is_no_evidence_for_itself(spark):
    rows = [(i, prose(i), "en", f"site{i}") for i in range(20)] + [(50, "$$$ !!! " * 20, "en", "alone")]
    scored = site_quality.with_features(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    model = site_quality.Model((0.0, 0.0, -9.0, 9.0, 0.0, 0.0), 0.0, 0.8)
    judged = site_quality.with_posterior(scored, model, site_quality.path_rates(scored, model, "source", "lang"), "source", "lang")
    odds = [r.path_odds for r in judged.collect()]  # no site has a second document, so all expect the same
    assert max(odds) - min(odds) < 1e-6


def test_token_totals_take_each_batch_once(spark, tmp_path):
    schema = "doc_id long, op string, source string, lang string, tokenizer string, tokens long, old_tokens long"
    store = str(tmp_path / "totals")
    first = [(1, "insert", "a", "en", "v1", 10, None), (2, "insert", "a", "en", "v1", 5, None), (3, "insert", None, None, "v1", 7, None)]
    second = [(1, "delete", "a", "en", "v1", 10, None), (2, "revise", "a", "en", "v1", 8, 5), (3, "delete", None, None, "v1", 7, None)]
    for batch, changes in (("1", first), ("2", second), ("2", second), ("1", first)):
        token_counts.commit(spark.createDataFrame(changes, schema), store, batch)
    assert [tuple(r) for r in token_counts.totals(spark, store).collect()] == [("a", "en", "v1", 1, 8)]


def test_lexicon_numbers_its_words_and_no_others():
    from cellwise.llm import lexicon

    words = sorted({"".join(random.Random(i).choices("abc", k=1 + i % 6)).encode() for i in range(400)})
    automaton = lexicon.build(words)
    assert lexicon.find(automaton, words).tolist() == list(range(len(words)))
    others = [b"", b"abcabca", b"d", "é".encode(), *(w + b"d" for w in words)]
    assert set(lexicon.find(automaton, others).tolist()) == {-1}
    assert len(automaton) < sum(map(len, words)) / 2


def test_frequent_words_are_counted_over_all_documents(spark, monkeypatch):
    from cellwise.llm import bpe

    read = []

    def counting(docs, definition):
        read.append(docs.count())
        return docs.sparkSession.createDataFrame([("word",)], "word string")

    monkeypatch.setattr(bpe, "frequent_words", counting)
    docs = spark.range(30_000).selectExpr("id AS doc_id", "'a word' AS text")
    assert bpe.encode_texts(docs).where("decoded IS NOT NULL").count() == 30_000
    assert read == [30_000]
