"""Phrases, source distances and the quality classifier against brute force and held-out labels.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from contrail.llm import divergence, phrases, queries, rolling, trusted

SCHEMA = "doc_id long, text string, lang string, source string, n int, rank string, hash string"


def table(spark, rows):
    """Documents with further columns whose names clash with those that operators add."""
    return spark.createDataFrame([(i, *r, 1, "x", "y") for i, r in enumerate(rows)], SCHEMA)


def made_up(seed, n, langs=("en", "de", None), sources=("a", "b", None, ""), vocabulary=12):
    """Texts of few words, so that phrases repeat, with odd characters and separators."""
    pick = random.Random(seed)
    words = ["a", "B", "é", "İx", "no", "New", "york", "C3PO", "x\x00", "#", "ÿ\xa0z", "𝒳y"][:vocabulary]
    rows = []
    for _ in range(n):
        parts = []
        for _ in range(pick.randint(0, 60)):
            parts += [pick.choice(["new york city", pick.choice(words)]), pick.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "\x0b"])]
        rows.append(("".join(parts), pick.choice(langs), pick.choice(sources)))
    return rows


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


ODD = [(None, "en", "a"), ("", None, None), (" \t", "en", "b"), (".,;", "fr", "c"), ("New York " * 30_000, "en", "a")]


def test_words_and_their_hashes(spark):
    texts = [r[0] or "" for r in made_up(1, 50) + ODD]
    column = pa.array([t.encode() for t in texts], pa.binary())
    seen, hashes = defaultdict(list), {}
    for words in rolling.split_words(column[3:], phrases.TABLE):
        for i, h in enumerate(words.hashes().tolist()):
            seen[int(words.text[i]) + 3].append(words.word(i).decode())
            assert hashes.setdefault(h, words.word(i)) == words.word(i)
    for i, text in enumerate(texts[3:], 3):
        assert seen[i] == re.findall(r"[^\x20\x09.,;:!?\x0A-\x0D]+", text)


def plain_collocations(rows):
    """The definition, word by word."""
    found, total = defaultdict(Counter), Counter()
    for text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                found[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, f in found.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= 30}
        ranked = []
        for p, a in candidates.items():
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            inside = any(100 * b >= 80 * a for q, b in candidates.items() if len(q) > len(p)
                         and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)))
            if not inside:
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:2000], 1):
            result.append((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return sorted(result)


def test_collocations_equal_a_plain_count(spark):
    rows = made_up(2, 400) + ODD
    got = sorted(map(tuple, phrases.collocations(table(spark, rows).repartition(5)).collect()))
    assert len(got) > 50 and got == plain_collocations(rows)


def test_equal_hashes_do_not_join_phrases(spark, monkeypatch):
    column = pa.array([b"red fox red fox blue fox"], pa.binary())
    [words] = rolling.split_words(column, phrases.TABLE)
    same = np.zeros(6, dtype=np.uint64)
    numbers = phrases._exact_numbers(words, same)
    assert numbers.tolist() == [0, 1, 0, 1, 2, 1]
    at, n = phrases._occurrences(np.arange(5), same[:5], numbers, np.zeros(5, int), 2)
    assert {(words.word(i), words.word(i + 1)): int(c) for i, c in zip(at, n, strict=True)} == {
        (b"red", b"fox"): 2, (b"fox", b"red"): 1, (b"fox", b"blue"): 1, (b"blue", b"fox"): 1}


def test_no_collocations_without_texts(spark):
    assert phrases.collocations(table(spark, ODD[:1]).limit(0)).collect() == []
    assert phrases.collocations(table(spark, ODD[:4])).collect() == []


def plain_divergence(rows):
    """The definition, term by term."""
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text or ""))
        groups[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    kept = {lang: [t for t, n in c.items() if n >= 10] for lang, c in documents.items()}
    whole = defaultdict(Counter)
    for (lang, _), c in groups.items():
        whole[lang].update(c)

    def shares(counts, terms):
        n = sum(counts[t] for t in terms)
        return {t: 1 + 1_000_000_000 * (counts[t] + 2) // (n + 2 * len(terms)) for t in terms}

    f = lambda p, q: (p - q) ** 2 // (p + q)
    share = {g: shares(c, kept[g[0]]) for g, c in groups.items()}
    result = []
    for (lang, source), p in share.items():
        q = shares(whole[lang], kept[lang])
        pairs = [(-sum(f(p[t], o[t]) for t in p), s.encode()) for (other, s), o in share.items() if other == lang and s != source]
        terms = [(-f(p[t], q[t]), t.encode()) for t in p if groups[lang, source][t] and p[t] > q[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
            result += [(lang, source, part, item.decode(), -v, i) for i, (v, item) in enumerate(found, 1)]
    return sorted(result)


def test_divergence_equals_a_plain_count(spark, monkeypatch):
    rows = made_up(3, 300, sources=("a", "b", None, "", "ß", "c")) + ODD + [("unlike", "it", "a"), ("others", "it", "b")]
    documents = table(spark, rows).repartition(4)
    assert sorted(map(tuple, divergence.source_divergence(documents).collect())) == plain_divergence(rows)
    monkeypatch.setattr(divergence, "BLOCK", 5)  # many runs
    monkeypatch.setattr(divergence, "STEP", 3)
    assert sorted(map(tuple, divergence.source_divergence(documents).collect())) == plain_divergence(rows)


def test_shares_beyond_64_bits(spark):
    n, total = 30_000_000_000, 70_000_000_001
    row = spark.createDataFrame([(n, total, 3)], "n long, words long, terms long").select(divergence._share("n", "words"))
    assert row.first()[0] == 1 + 1_000_000_000 * (n + 2) // (total + 6)


def test_no_divergence_without_documents(spark):
    assert divergence.source_divergence(table(spark, ODD).limit(0)).collect() == []


def test_quality_of_held_out_documents(spark, tables):
    folder = tables["sf0.1"]
    rows = queries.quality_scores(spark, folder).collect()
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.3) for r in rows)
    tested = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    for label in (0, 1):
        right = [p == y for p, y in tested if y == label]
        assert len(right) > 50 and np.mean(right) > 0.95


def test_prior_of_a_known_mixture():
    pick = np.random.default_rng(1)
    for prior in (0.3, 0.8):
        good = np.arange(4000) < 2000
        high = good | (pick.random(4000) < prior)
        measures = np.column_stack([np.where(high, 1.0, 0.0) + pick.normal(0, 0.2, 4000), *np.zeros((trusted.MEASURES - 1, 4000))])
        none = np.empty(0, dtype=np.int64)
        examples = trusted.Examples(none, none, np.empty(0), measures, good).some(pick.permutation(4000) >= 0)
        assert abs(trusted.estimated_prior(examples) - prior) < 0.06


@pytest.mark.parametrize("n", [0, 5])
def test_scores_without_known_good_documents(spark, n):
    documents = table(spark, ODD).limit(n)
    got = trusted.scored(documents, documents.select("doc_id").limit(0), documents["doc_id"] >= 0).collect()
    assert sorted(r.doc_id for r in got) == list(range(n)) and all(r.score == 0.5 for r in got)


def test_scores_of_odd_documents(spark):
    good = [("some plain words about " + " ".join(random.Random(i).choices(["rain", "sun", "wind", "snow"], k=9)), "en", "a") for i in range(40)]
    bad = [("BUY $$$ NOW!! " * 5, "en", "a") for _ in range(20)]
    documents = table(spark, good + bad + ODD)
    got = {r.doc_id: r.score for r in trusted.scored(documents, documents.where("doc_id < 20").select("doc_id"), documents["doc_id"] >= 20).collect()}
    assert len(got) == 65 and all(0 <= s <= 1 for s in got.values())
    assert min(got[i] for i in range(40)) > max(got[i] for i in range(40, 60))


def test_words_are_hashed_in_little_memory():
    text = pa.array([b" ".join(b"word%d" % i for i in range(10_000))] * 40, pa.binary())
    rolling._powers.cache_clear()
    tracemalloc.start()
    for words in rolling.split_words(text, phrases.TABLE):
        phrases._exact_numbers(words, words.hashes())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 95_000_000
