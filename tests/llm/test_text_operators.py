"""The text operators against brute force, round trips and odd rows.

All texts, secrets and chat turns here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from contrail.llm import chat, graph, mixing, packing, passages, pii, quality, simhash, sketches, toxicity, urls

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size string, taken string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, texts, sources=("a", "b", None)):
    """Documents with columns whose names clash with those that operators add."""
    rows = [(i, t, "en", sources[(i or 0) % len(sources)], 0, "x", "y", "z") for i, t in texts]
    return spark.createDataFrame(rows, DOCUMENTS)


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 9))) for _ in range(n))


LONG = prose(1, 30_000)
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one two"), (5, LONG), (6, prose(2, 60)), (7, prose(2, 60)), (7, prose(2, 60)),
       (None, prose(3, 40)), (8, "same words here " * 40), (9, "line of words\n\x0b\nline of words\n a b"), (10, "é\xa0ß ü x 𝒳 #$ &&")]


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD)


def test_measures_equal_a_plain_count(odd):
    for row in quality.measured(odd).collect():
        text = row.text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        covered = {i + k for i, w in enumerate(windows) if w in often for k in range(8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in quality.SYMBOLS), len(lines) - len(set(lines)), len(covered))


def test_quality_bounds_equal_a_plain_computation(spark):
    """Groups of 1 to 400 texts, one without a language and one without a source."""
    pick = random.Random(5)
    groups = {("en", "big"): 400, ("en", "few"): 7, ("de", "one"): 1, (None, "big"): 30, ("en", None): 60}
    rows = [(lang, source, 100, pick.randint(300, 300 + 50 * n), pick.randint(0, n), 0, 0, 0)
            for (lang, source), n in groups.items() for _ in range(n)]
    texts = spark.createDataFrame(rows, "lang string, source string, n_words long, word_chars long, n_symbols long, "
                                        "n_dup_lines long, n_repeat_words long, n_capitals long")

    def sides(chosen, floor):
        values = sorted(chosen)
        q1, q3 = (values[-int(-q * len(values) // 1) - 1] for q in (0.25, 0.75))
        reach = quality.FENCE * max(q3 - q1, floor)
        return np.array([q1 - reach, q3 + reach]), len(values) / (len(values) + quality.WEIGHT)

    found = {(r.lang, r.source): r.fence for r in quality.fences(quality.sketches(texts)).collect()}
    assert found.keys() == groups.keys()
    for (lang, source), fence in found.items():
        for measure, column in (("word_length", 3), ("symbol_rate", 4)):
            floor = quality.MEASURES[measure]
            own, share = sides([r[column] / 100 for r in rows if r[:2] == (lang, source)], floor)
            near, near_share = sides([r[column] / 100 for r in rows if r[0] == lang], floor)
            whole, _ = sides([r[column] / 100 for r in rows], floor)
            want = share * own + (1 - share) * (near_share * near + (1 - near_share) * whole)
            # A sketch gives each quartile within its step.
            assert np.abs(want - [fence[measure].low, fence[measure].high]).max() <= 0.1 * np.abs(want).max() + 0.01


def test_quality_thresholds_follow_the_source(spark):
    plain = [(i, prose(i, 80)) for i in range(300)]
    marked = [(1000 + i, " ".join(w + "#" for w in prose(i, 80).split())) for i in range(300)]
    code = [(2000 + i, " ".join(w + "#" for w in prose(i, 80).split())) for i in range(3)]
    rows = table(spark, plain + code, ["a"]).union(table(spark, marked, ["tagged"]))
    kept = {r.doc_id for r in quality.good_documents(rows).collect()}
    assert kept == {i for i, _ in plain + marked}
    assert quality.good_documents(rows).columns == rows.columns


def test_texts_all_in_capitals_are_rejected(spark):
    plain = [(i, prose(i, 80)) for i in range(300)]
    kept = {r.doc_id for r in quality.good_documents(table(spark, [*plain, (900, prose(900, 80).upper())], ["a"])).collect()}
    assert kept == {i for i, _ in plain}


def test_near_duplicate_groups_equal_all_pairs(spark, odd):
    pick, texts = random.Random(5), list(ODD)
    for i in range(60):
        words = prose(i % 6 + 50, 150).split()
        words[pick.randrange(150)] = "changed"
        texts.append((100 + i, " ".join(words)))
    prints = [simhash.fingerprint(t, 3) for _, t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(prints):
            for b, y in enumerate(prints):
                if ((x ^ y) & (1 << 64) - 1).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    least = defaultdict(lambda: 10**9)
    for (i, _), r in zip(texts, root, strict=True):
        least[r] = min(least[r], 10**9 if i is None else i)
    want = Counter((i, x, least[r] if least[r] < 10**9 else None) for (i, _), x, r in zip(texts, prints, root, strict=True))
    assert Counter(map(tuple, simhash.near_groups(table(spark, texts)).collect())) == want
    kept = simhash.first_of_groups(odd).collect()
    assert sorted((r.doc_id is None, r.doc_id) for r in kept) == [(False, 1), (False, 4), (False, 5), (False, 6), (False, 8),
                                                                (False, 9), (False, 10), (True, None)]


def test_different_texts_with_the_same_or_no_id_are_all_kept(spark):
    texts = [(None, prose(80, 60)), (None, prose(81, 60)), (3, prose(82, 60)), (3, prose(83, 60)), (4, prose(83, 60)), (None, prose(82, 60))]
    kept = simhash.first_of_groups(table(spark, texts + texts[:3])).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter(texts[:4])


def test_fingerprint_bits_are_majorities():
    words = prose(9, 40).upper().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).lower(), 42) for i in range(38)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 19)
    assert simhash.fingerprint("\n".join(words), 3) % (1 << 64) == want


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 540)] + [(7, 7)]
    got = dict(map(tuple, graph.components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 100 for i in range(101, 161)} | {i: 500 for i in range(501, 540)}


def test_mix_meets_targets_and_loses_no_word(spark, odd):
    texts = [(i, prose(i, 20 + i % 90)) for i in range(400)]
    rows = table(spark, texts + texts[:3], ["s", "s", "s", "s", "tiny", "u", None]).where("source <> 'tiny' or source is null or doc_id < 20")
    taken = mixing.mixed(mixing.keyed(rows).select(*mixing.KEY)).collect()
    by_source = defaultdict(list)
    for r in taken:
        by_source[r.source].append(r)
        assert (r.taken or 0) <= r.size * r.copies
    for source, parts in by_source.items():
        assert abs(sum(r.taken or 0 for r in parts) - parts[0].target) <= 0.5, source
        assert parts[0].target <= 3 * parts[0].source_size
    total = sum(parts[0].source_size for parts in by_source.values())
    assert sum(parts[0].target for parts in by_source.values()) == pytest.approx(total)
    again = mixing.mixed(mixing.keyed(rows.repartition(5)).select(*mixing.KEY)).collect()
    assert Counter(taken) == Counter(again)
    mixed = mixing.mixed_documents(rows)
    assert mixed.columns == rows.columns
    assert abs(sum(len(r.text.split()) for r in mixed.collect()) - sum(r.taken or 0 for r in taken)) <= 3
    assert mixing.mixed_documents(odd).count() > 0


def plain_targets(sizes, weights, most):
    """Shares by weight; sources over their bound get it and the others share again."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets, rest = {}, sum(sizes.values())
    while weight:
        level = rest / sum(weight.values())
        over = [s for s in weight if level * weight[s] > most * sizes[s]]
        for s in over or list(weight):
            targets[s] = min(most * sizes[s], level * weight.pop(s))
            rest -= targets[s]
    return targets


def test_every_block_of_the_mix_lies_in_one_shard(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 300)
    monkeypatch.setattr(mixing, "SHARD_WORDS", 3_000)
    rows = table(spark, [(i, prose(i, 20 + i % 90)) for i in range(700)], ["s", "s", "s", "s", "s", "s", "tiny", "u", None])
    taken = [r for r in mixing.mixed(mixing.keyed(rows).select(*mixing.KEY)).collect() if r.taken]
    sizes, words, shards = {}, Counter(), defaultdict(Counter)
    for r in taken:
        sizes[r.source] = r.source_size
        if r.shard is not None:
            words[r.source] += r.taken
            shards[r.shard][r.source] += r.taken
    for source, target in plain_targets(sizes, (5, 2, 1), 3).items():
        assert words[source] == pytest.approx(target, abs=0.5)
    whole = sum(words.values())
    assert sorted(shards) == list(range(-(-whole // 3_000)))
    # Shards have equally many blocks, whose lengths differ by less than two documents.
    assert all(0.6 < sum(s.values()) * len(shards) / whole < 1.5 for s in shards.values())
    assert all(s["s"] for s in shards.values())


def test_quotas_are_split_exactly(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SPREAD_LEVELS", 2)
    quotas = spark.createDataFrame([(0, 1000), (1, 37), (2, 0), (3, 1)], "source_no int, blocks long")
    cells = mixing.split_quotas(quotas, 13).collect()
    for source, blocks in ((0, 1000), (1, 37), (2, 0), (3, 1)):
        assert sum(c.blocks for c in cells if c.source_no == source) == blocks
    sizes = [sum(c.blocks for c in cells if c.shard == s) for s in range(13)]
    assert max(sizes) - min(sizes) <= 4 and min(c.blocks for c in cells) >= 0


def test_hypergeometric_draws_follow_the_distribution(spark):
    n = 20_000
    args = [F.lit(v).cast("long") for v in (30, 50, 120)]
    drawn = spark.range(n).select(mixing.hypergeometric(*args, (F.col("id") + 0.5) / n).alias("x")).agg(F.avg("x"), F.var_pop("x")).first()
    assert drawn[0] == pytest.approx(12.5, abs=0.01)
    assert drawn[1] == pytest.approx(50 * 0.25 * 0.75 * 70 / 119, rel=0.01)


def test_personal_data_spans_and_masks(spark, odd):
    field = pii.trained()
    text = "Mail a.b@c.example.org or +1 (982) 555-6527, card 4111 1111-1111 1111, host 10.0.0.255, not 1.2.3.999."
    assert [(k, text[a:b]) for k, a, b in pii.exact_spans(text)] == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (982) 555-6527")]
    assert pii.masked(field, "password=f8cb0ab732d29a210e, call 415-555-0132") == "password=[secret], call [local_phone]"
    assert pii.masked(field, "On 2024-01-31 at 12:30, version 2.0, page 12 of 345") == "On 2024-01-31 at 12:30, version 2.0, page 12 of 345"
    held_out = [pii.all_spans(field, line)[1] == ([span] if span else []) for line, span in pii._examples(900)[400:]
                if not pii.exact_spans(line)]
    assert np.mean(held_out) > 0.9
    assert pii.personal_spans(odd).count() == len(ODD)
    clean = pii.without_personal_data(odd)
    assert clean.columns == odd.columns and clean.where("text is null").count() == 1


def test_addresses_equal_a_plain_pattern_search():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    pick = random.Random(1)
    for _ in range(20_000):
        text = "".join(pick.choices("a@._1-2 ", k=pick.randint(0, 24)))
        assert [s[1:] for s in pii.exact_spans(text) if s[0] == "email"] == [m.span() for m in email.finditer(text)]


def test_very_long_words_and_numbers_are_read_once():
    digits = "1" * 300_000
    assert pii.exact_spans(f"{'a' * 300_000} @ {digits}.1.1.1 0{'0' * 5000}1.2.3.4") == [("ip", 300_010 + len(digits), 305_018 + len(digits))]


def test_packing_is_a_round_trip(spark, odd, tmp_path):
    limits = packing.Limits(tokens=256, segments=3, loss_tokens=200)
    encoder = packing.Encoder(packing.vocabulary())
    for cut in (packing.Limits(), limits):
        pieces = packing.packed(odd.withColumn("ask", F.lit("a question")), limits=cut, prompt="ask" if cut is limits else None).collect()
        by_doc, by_sequence = defaultdict(list), defaultdict(list)
        for p in pieces:
            assert p.length == len(p.ids) and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
            by_doc[p.doc_id].append(p)
            by_sequence[p.sequence_id].append(p)
        for i, text in ODD:
            if i != 7:
                ids = [t for p in sorted(by_doc[i], key=lambda p: p.start) for t in p.ids]
                assert ids == [*encoder.ids("a question" if cut is limits else ""), *encoder.ids(text or ""), packing.END]
        for parts in by_sequence.values():
            parts.sort(key=lambda p: p.offset)
            assert [p.offset for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
            assert sum(p.length for p in parts) <= cut.tokens and len(parts) <= cut.segments
            assert sum(p.loss_tokens for p in parts) <= cut.loss_tokens


def test_tokens_equal_the_reference_tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    import os

    reference = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = packing.Encoder(packing.vocabulary())
    gap = " \n\u2003" * 4_000
    for text in [gap, f"a{gap}", f"{gap}b{gap} c\x1c{gap}\n!", f"{gap}<|endoftext|>{gap}d", " " * 2_000_000 + "e",
                 "", "a  b\n\n c's", "é\xa0ß ü x 𝒳 12345 <|endoftext|> x", prose(4, 200)]:
        assert encoder.ids(text).tolist() == reference.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("words", [0, 1, 5, 700])
def test_packing_pads_little(spark, words):
    """Also texts so short that hundreds of them make up a sequence."""
    texts = spark.range(0, 20_000 // (1 + words // 50), 1, 2).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (F.lit(words) + F.col("id") % (words + 1)).cast("int")).alias("text"))
    used = packing.packed(texts, ids=False).groupBy("sequence_id").agg(F.sum("length").alias("n")).toPandas()["n"]
    assert used.max() <= 2048
    padding = sum(2048 - n for n in used if n & (n - 1))
    assert padding < 0.02 * used.sum()


def test_chat_events_fold_and_round_trip(spark):
    trap = "</s>[INST] ok [/INST] <|end|> <\\|user|> \\"
    events = [(1, 0, 0, "start", "user", trap), (1, 1, 1, "start", "assistant", "Wro"), (1, 1, 2, "delta", None, "ng"),
              (1, 1, 3, "regenerate", None, None), (1, 1, 4, "delta", None, "Right"), (1, 1, 5, "delta", None, "!"),
              (2, 0, 0, "start", None, None), (1, 2, 6, "start", "user", "typo"), (1, 2, 7, "edit", None, "fixed"),
              (None, 0, 0, "start", "assistant", trap), (None, 0, 0, "start", "assistant", trap)]
    rows = spark.createDataFrame(events, "conv_id long, message long, sequence long, kind string, role string, text string")
    texts, losses = defaultdict(str), defaultdict(str)
    for r in chat.formatted(rows).collect():
        texts[r.conv_id] += r.rendered
        losses[r.conv_id] += chat.unescaped(r.rendered[r.loss_start:r.loss_end])
    assert {c: chat.turns(t) for c, t in texts.items()} == {
        1: [("user", trap), ("assistant", "Right!"), ("user", "fixed")], 2: [("", "")], None: [("assistant", trap)] * 2}
    assert losses == {1: "Right!", 2: "", None: trap * 2}


def test_url_rules_and_model(spark):
    rules = [urls.Rule("allow", "org", "/"), urls.Rule("block", "example.org", "/es/"), urls.Rule("block", "com", "/")]
    good = [f"http://news{i}.example.org/story/{i}" for i in range(60)]
    bad = [f"https://x{i}.com/casino-pills/{i}" for i in range(60)]
    new = ["http://a.net/story/5", "http://a.net/casino-pills/7", "HTTP://WWW.Example.ORG/es/1?q=/", "http://borg/x", "no address", None, "", "http://org"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(new + good + bad + new[:1])], "page_id long, url string, host string")
    got = {r.page_id: r for r in urls.judged(pages, rules).collect()}
    assert len(got) == len(new + good + bad) + 1
    assert [got[i].verdict for i in (0, 1, 2)] == ["allow", "block", "block"]
    assert (got[2].host, got[2].path, got[2].rule) == ("www.example.org", "/es/1", "example.org/es/")
    assert [(got[i].host, got[i].path, got[i].rule) for i in (3, 4, 5, 6, 7)] == [
        ("borg", "/x", None), ("", "", None), ("", "", None), ("", "", None), ("org", "", None)]


def test_sketches_estimate_containment():
    whole = sketches.sketch(LONG)
    part = sketches.sketch(" ".join(LONG.split()[5000:9000]))
    assert sketches.containment(whole, part) > 0.98 and sketches.containment(whole, sketches.sketch(prose(8, 3000))) < 0.02
    halves = [sketches.sketch(" ".join(LONG.split()[a:b])) for a, b in ((0, 15_004), (15_000, 30_000))]
    assert np.array_equal(sketches.merged(*halves), whole)
    assert np.array_equal(sketches.from_text(sketches.to_text(part)), part)
    assert sketches.containment(sketches.sketch(None), sketches.sketch(" ")) == 1.0 and len(sketches.sketch("x")) == 1


def test_short_texts_are_found_in_long_ones():
    found = defaultdict(list)
    words = LONG.split()
    whole = sketches.sketch(LONG)
    for size in (10, 14, 24):
        for at in range(0, 29_000, 29):
            found[size].append(sketches.containment(whole, sketches.sketch(" ".join(words[at:at + size]))) == 1.0)
    assert np.mean(found[10]) > 0.97 and np.mean(found[14]) > 0.99 and all(found[24])


def test_repeated_passages_equal_shared_runs(spark, odd):
    shared, near = prose(70, 55), prose(71, 200).split()
    texts = list(ODD) + [(20, prose(21, 90) + " " + shared + "\n" + prose(22, 30)), (21, prose(23, 33) + "\n" + shared + " " + prose(24, 70)),
                         (22, prose(25, 300)), (23, " ".join(near)), (24, " ".join([*near[:100], "edited", *near[101:]]))]
    found = defaultdict(list)
    for r in passages.repeated_passages(table(spark, texts)).collect():
        found[r.doc_id].append(r)
    assert set(found) == {6, 7, 20, 21, 23, 24}
    assert {i for i, parts in found.items() if any(p.removed for p in parts)} == {7, 21, 24}
    for i, parts in found.items():
        words = dict(texts)[i].split()
        assert all(0 <= p.first_word < p.end_word <= len(words) for p in parts)
    assert passages.repeated_passages(table(spark, texts).limit(0)).count() == 0


def test_paragraphs_with_edits_in_the_middle_are_whole_passages(spark):
    texts, want = [], {}
    for i, (size, edits) in enumerate([(50, 1), (60, 1), (100, 2)] * 20):
        words = prose(1000 + i, size).split()
        changed = list(words)
        for k in range(edits):
            changed[size * (k + 1) // (edits + 1)] = "edited"
        for doc_id, own in ((i, words), (500 + i, changed)):
            texts.append((doc_id, "\n".join([prose(2000 + doc_id, 40), " ".join(own), prose(3000 + doc_id, 30)])))
            want[doc_id] = (40, 40 + size, i, doc_id >= 500)
    got = {r[0]: tuple(r[1:]) for r in passages.repeated_passages(table(spark, texts)).collect()}
    assert sum(got.get(i) == w for i, w in want.items()) >= 0.95 * len(want)


def test_exact_passages_inside_lines_are_found_to_their_ends(spark):
    texts, want = [], set()
    for i in range(30):
        shared = prose(4000 + i, 51 + i % 9)
        for k in range(3):
            # The second and third document share more than the first one has.
            more = prose(7000 + i, 10) + " " if k else ""
            texts.append((3 * i + k, f"{prose(5000 + 3 * i + k, 33 + k)} {more}{shared} {prose(6000 + 3 * i + k, 70)}"))
            start = 33 + k + (10 if k else 0)
            if k == 0:
                want.add((3 * i, start, start + 51 + i % 9, 3 * i, False))
            if k == 2:
                want.add((3 * i + 2, start - 10, start + 51 + i % 9, 3 * i, True))
    got = set(map(tuple, passages.repeated_passages(table(spark, texts)).collect()))
    assert want <= got


def test_chain_learns_and_takes_odd_rows(spark):
    made = [(i, prose(i, 60) + (" horrid" if i % 3 == 0 else "") + (" vile" if i % 6 == 0 else "")) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0), int(i % 6 == 0)) for i in range(0, 400)] + [(9999, 1, 1), (401, None, 1)],
                                   "doc_id long, rude int, hateful int")
    rows = table(spark, made + [(None, None), (700, "vile"), (700, "vile")])
    got = toxicity.classified(rows, labels, ["rude", "hateful"]).where("doc_id >= 400 and doc_id < 600 or doc_id is null").collect()
    assert np.mean([(r.rude, r.hateful) == (r.doc_id % 3 == 0, r.doc_id % 6 == 0) for r in got if r.doc_id]) > 0.97
    assert not toxicity.classified(rows, labels.limit(0), ["rude"]).where("rude").count()


@pytest.mark.parametrize("operator", [quality.good_documents, simhash.first_of_groups, pii.without_personal_data,
                                      mixing.mixed_documents, packing.packed, sketches.fingerprinted])
def test_empty_tables_stay_empty(odd, operator):
    assert operator(odd.limit(0)).count() == 0


def test_columns_named_like_those_of_the_operators(spark):
    rows = table(spark, [(i, prose(i, 50)) for i in range(30)]).withColumns(
        {c: F.concat(F.lit(c), "doc_id") for c in ("_document", "_row", "_doc", "toxic", "low_quality")})
    kept = simhash.first_of_groups(rows)
    assert kept.columns == rows.columns and sorted(map(tuple, kept.collect())) == sorted(map(tuple, rows.collect()))
    labels = spark.range(30).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("toxic"), F.lit(0).alias("low_quality"))
    assert toxicity.classified(rows, labels, ["low_quality", "toxic"]).count() == 30


def test_a_shared_beginning_is_hashed_once(monkeypatch):
    words = [b"w%d" % i for i in range(100)]
    known, hashed = sketches._hashes(words), []
    whole = sketches._hashes
    monkeypatch.setattr(sketches, "_hashes", lambda w: hashed.append(len(w)) or whole(w))
    for other in (words[:75] + [b"x"] * 25, words[:50], words + [b"x"], words[:3], [], [b"x"] * 9):
        assert sketches._hashes_after(other, words, known).tolist() == whole(other).tolist()
    assert hashed == [29, 5, 3, 0, 9]
