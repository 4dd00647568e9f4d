"""Corpus operators against brute-force versions and on odd rows.  All texts
and personal data here are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import (
    chain_crf, chat, decontaminate, html_text, language, personal_data, repeats, sentencepiece, simhash, url_filter, vector_search)
from tidemark.llm.components import components

TEXT = "doc_id long, text string, lang string"
WORDS = "river stone quiet morning window paper garden letter winter market bridge candle".split()


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n))


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], TEXT)


def clashing(df):
    """The same rows with further columns that have the names of results."""
    return df.withColumns({c: F.lit("mine") for c in (
        "fingerprint", "component_id", "score", "lang_pred", "leaks", "piece_ids", "decoded", "pii_email", "id", "doc", "start")})


ODD = [None, "", " \n ", "…", "word", "word", prose(1, 3000), "ŻÓŁW 😀 tail"]


# Token ids ----------------------------------------------------------------

@pytest.fixture(scope="module")
def model():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        return file.read()


def test_ids_equal_the_library(model):
    import sentencepiece as library

    known, own = library.SentencePieceProcessor(model_proto=model), sentencepiece.Vocabulary(model)
    rng = random.Random(3)
    texts = [t for t in ODD if t] + ["a\tb\r\n", "    indented  text ", "x" * 700, "日本語𠜎", "aaaa aaaaa", "\0"]
    texts += ["".join(rng.choice("abe nrst\n.é😀0") for _ in range(rng.randrange(60))) for _ in range(300)]
    for text in texts:
        assert list(own.encode(text)) == known.encode(text), text
        assert own.decode(own.encode(text)) == text


def test_unigram_ids_equal_the_library(model):
    """With the scores read as those of a unigram model, the best path is the library's."""
    import sentencepiece as library
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    for i, piece in enumerate(proto.pieces):
        piece.score = -5.0 - (i % 977) / 50
    known, own = library.SentencePieceProcessor(model_proto=proto.SerializeToString()), sentencepiece.Vocabulary(proto.SerializeToString())
    for text in (prose(5, 40), "unknown 𠜎 letters", "nospaces" * 60):
        assert known.decode(list(own.encode(text))) == text
        cost = lambda ids: sum(proto.pieces[i].score for i in ids)
        assert cost(own.encode(text)) == pytest.approx(cost(known.encode(text)))


def test_ids_of_odd_rows(spark):
    got = {r.doc_id: r for r in sentencepiece.encode(clashing(docs(spark, ODD))).collect()}
    assert got[0].piece_ids is None and got[0].decoded is None and got[1].piece_ids == []
    assert [got[i].decoded for i in range(len(ODD))] == ODD
    assert sentencepiece.encode(docs(spark, ODD).limit(0)).count() == 0


# Vectors ------------------------------------------------------------------

def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=12).round(2).tolist()) for i in range(120)]
    rows += [(200, rows[3][1]), (201, rows[3][1]), (202, None), (203, [1.0, None]), (204, [float("nan")] * 12), (205, [float("inf")] * 12), (206, [0.5] * 4)]
    frame = spark.createDataFrame(rows + [rows[5]], "vec_id long, embedding array<double>").withColumn("score", F.lit("mine"))
    vectors = vector_search.quantized(frame)
    got = [tuple(r) for r in vector_search.nearest(vectors, vectors.where("vec_id % 10 = 0"), 5).orderBy("query_id", "rank").collect()]
    whole = {i: np.pad(np.floor(np.array(v) * 256).astype(int), (0, 12 - len(v))) for i, v in rows if i < 202 or i == 206}
    want = []
    for q in sorted(i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ whole[c]), c) for c in whole if c != q)[:5]
        want += [(q, n + 1, c, -s) for n, (s, c) in enumerate(best)]
    assert got == want
    assert vector_search.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


# Chats --------------------------------------------------------------------

def test_only_whole_conversations_are_rendered(spark):
    talk = [("user", "Hi"), ("assistant", "Hello"), ("user", "Bye <|im_end|>"), (None, None)]
    rows = [(c, t, *talk[t]) for c, n in ((1, 2), (2, 3), (3, 4), (4, 4)) for t in range(n)]
    rows += [(5, 0, "user", "Hi there"), (5, 0, "user", "Hi there"), (None, 0, "user", "Hi"), (6, None, "user", None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("place", F.lit(0))
    got = {r.conv_id: r for r in chat.format_chats(frame).collect()}
    assert {c: (r.n_turns, r.n_copies) for c, r in got.items()} == {3: (4, 2), 5: (1, 1), 6: (1, 1)}
    assert got[3].text.split("\n") == ["<|im_start|>user", "Hi<|im_end|>", "<|im_start|>assistant", "Hello<|im_end|>", "<|im_start|>user",
                                       "Bye < |im_end|><|im_end|>", "<|im_start|>unknown", "<|im_end|>"]
    assert chat.format_chats(frame.limit(0)).count() == 0


# Repeats ------------------------------------------------------------------

def test_repeats_equal_brute_force(spark):
    size = 40
    texts = [*ODD, prose(2, 60) + prose(3, 20), prose(4, 9) + prose(3, 20) + "x", "ab" * 90, "é" * 19, "é" * 20, "é" * 21, prose(1, 3000)]
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i: i + size] for b in raw for i in range(len(b) - size + 1))
    got = {r.doc_id: r for r in repeats.remove_repeats(clashing(docs(spark, texts)), size).collect()}
    for i, b in enumerate(raw):
        gone = np.zeros(len(b), bool)
        for j in range(len(b) - size + 1):
            if seen[b[j: j + size]] > 1:
                gone[j: j + size] = True
        kept = bytes(np.frombuffer(b, np.uint8)[~gone])
        runs = len(re.findall(r"1+", "".join("01"[int(g)] for g in gone)))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == (
            len(b), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    assert repeats.remove_repeats(docs(spark, texts).limit(0)).count() == 0


# Pages --------------------------------------------------------------------

@pytest.fixture(scope="module")
def pages():
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=/>Home</a></nav><div class=ad>Buy {1}.</div>"
            "<article><h1>{0}</h1><p>{0} and\n more of {1} &amp; so on.</p><p>End.</article><footer>&copy; Paper</footer>")
    return html_text.fit([page.format(prose(i, 9), prose(i + 99, 12)) for i in range(60)])


def test_article_of_a_page(spark, pages):
    rows = ["<nav><a href=/>Home</a></nav><article><h1>Big  &lt;news&gt;</h1><p><b>All of it</b> happened\n today, they say.<br>Nobody was hurt.</article><footer>&copy; Us</footer>",
            "<div class=menu><a href=/>Home</a></div><div id=content><h1>A walk</h1><p>We went out early and came home late, tired and happy.</p></div>"
            "<div class=comments><p>I liked this walk a lot, thank you for writing about it.</p></div>", None, "", "<<<", "<article><p>cut <a hre"]
    frame = spark.createDataFrame(list(enumerate(rows)), "page_id long, html string").withColumn("text", F.lit("mine"))
    got = {r.page_id: r.text for r in html_text.extract_text(frame, pages).collect()}
    assert got[0] == "Big <news> All of it happened today, they say. Nobody was hurt."
    assert got[1] == "A walk We went out early and came home late, tired and happy."
    assert got[2] == got[3] == "" and got[5] == "cut"


def test_head_without_end_tag():
    found = lambda page: [b.text for b in html_text.blocks(page)]
    assert found("<html><head><meta charset=utf-8><title>T</title>\n<style>p {}</style><h1>News</h1><p>All of it.") == ["News", "All of it."]
    assert found("<head><title>T</title> Plain text<p>More") == ["Plain text", "More"]
    assert found("<head><title>T</title><noscript><p>No</p></noscript></head><body><p>Yes</body>") == ["Yes"]


def test_best_labels_and_marginals_equal_enumeration():
    from itertools import product

    rng = np.random.default_rng(4)
    scores, moves = rng.normal(size=(6, 3)), rng.normal(size=(3, 3))
    starts = np.array([True, False, False, True, False, False])
    total, weight = np.zeros((6, 3)), {}
    for path in product(range(3), repeat=6):
        value = sum(scores[t, y] for t, y in enumerate(path)) + sum(moves[path[t - 1], path[t]] for t in range(1, 6) if not starts[t])
        weight[path] = np.exp(value)
        total[np.arange(6), path] += weight[path]
    assert np.allclose(chain_crf.marginals(scores, starts, moves), total / sum(weight.values()))
    one = max(product(range(3), repeat=3), key=lambda p: sum(scores[t, y] for t, y in enumerate(p)) + moves[p[0], p[1]] + moves[p[1], p[2]])
    assert tuple(chain_crf.best_labels(scores[:3].tolist(), moves.tolist())) == one


# Personal data ------------------------------------------------------------

def spans(spark, texts):
    found = personal_data.find_personal_data(clashing(docs(spark, texts)).drop("pii_email"))
    return {r.doc_id: r.s for r in found.select("doc_id", personal_data.span_list(personal_data.BASE + personal_data.FURTHER).alias("s")).collect()}


def test_personal_data(spark):
    many = " ".join(f"u{i}@b.org" for i in range(700))
    texts = ["😀 a.b@c.org, x@y", "1.2.3.4.5 and 300.1.1.1 and 010.0.0.255", "4111 1111 1111 1111 4111-1111-1111-1112", "+1 (555) 010-9999 +12 3",
             "GB82 WEST 1234 5698 7654 32 and GB83 WEST 1234 5698 7654 32", "my phone 555 0100 123", "item 555 0100 123", None, "", many, "a" * 30000]
    got = spans(spark, texts)
    assert got[0] == "email:2:11" and got[1] == "ip:0:7,ip:28:39"
    assert got[2] == "" and got[3] == "phone:0:17"  # one run of 32 digits, tried once
    assert got[4] == "iban:0:27" and got[5] == "local_phone:9:21" and got[6] == got[7] == got[8] == got[10] == ""
    assert got[9].split(",") == [f"email:{m.start()}:{m.end()}" for m in re.finditer(r"\S+", many)]


def test_personal_data_among_other_words(spark):
    # Made-up numbers; the accounts are the registry's examples.
    texts = ["phone 555 0100 123 or 555 0100 124", "call 030 1234 5678.", "call 030 1234 5678.9", "BE68 5390 0754 7034 BIC", "to NO93 8601 1117 947 NOW",
             "FR14 2004 1010 0505 0001 3M02 606 BIC", "phone 555 0100 123" + " far away" * 5 + " 555 0100 124", "BE68539007547034",
             "tel 555 0100 121, 555 0100 122, 555 0100 123"]
    got = spans(spark, texts)
    assert got[0] == "local_phone:6:18,local_phone:22:34" and got[1] == "local_phone:5:18" and got[2] == ""
    assert got[3] == "iban:0:19" and got[4] == "iban:3:21" and got[5] == "iban:0:33" and got[7] == "iban:0:16"
    assert got[6] == "local_phone:6:18" and got[8] == "local_phone:4:16,local_phone:18:30,local_phone:32:44"


def test_masked_text(spark):
    texts = ["to a.b@c.org or +1 (555) 010-9999!", None, "clean"]
    got = [r.text for r in personal_data.mask_personal_data(docs(spark, texts)).orderBy("doc_id").collect()]
    assert got == ["to [EMAIL] or [PHONE]!", None, "clean"]


# Leaks --------------------------------------------------------------------

def test_leaks_with_edits(spark):
    item = prose(7, 40)
    edited = item.replace(item.split()[5], "other", 1).upper().replace(" ", ",  ")
    texts = [prose(8, 200) + " " + item + " " + prose(9, 50), edited, prose(10, 400), None, "", item[: len(item) // 2], "what is up"]
    bench = spark.createDataFrame([(1, item), (1, item), (2, None), (None, prose(8, 20)), (3, "!?"), (4, "Is up")], "item_id long, text string")
    rows = decontaminate.with_leaks(clashing(docs(spark, texts)), bench).select("doc_id", F.inline("leaks")).collect()
    assert sorted((r.doc_id, r.item_id, r.edits > 0) for r in rows) == [(0, 1, False), (1, 1, True), (6, 4, False)]
    first = next(r for r in rows if r.doc_id == 0)
    assert texts[0][first.start: first.end] == item
    assert decontaminate.with_leaks(docs(spark, texts), bench.limit(0)).where("size(leaks) > 0").count() == 0


def test_short_items_are_whole_words(spark):
    texts = ["this upon", "eyes, yesterday", "eyes? Yes!", "so it is, up", "他说你好吗", "_yes_"]
    bench = spark.createDataFrame([(1, "Is up"), (2, "yes"), (3, "你好吗")], "item_id long, text string")
    rows = decontaminate.with_leaks(docs(spark, texts), bench).select("doc_id", F.inline("leaks")).collect()
    assert sorted((r.doc_id, r.item_id, texts[r.doc_id][r.start: r.end]) for r in rows) == [
        (2, 2, "Yes"), (3, 1, "is, up"), (4, 3, "你好吗"), (5, 2, "yes")]


def test_parts_of_long_items(spark):
    item = prose(12, 120)
    words = item.split()
    half, most, middle = " ".join(words[:60]), " ".join(words[:-20]), " ".join(words[37:80])
    edited = middle.replace(words[50], "other", 1)
    texts = [f"{prose(13, 80)} ¶ {part} ¶ {prose(14, 80)}" for part in (half, most, middle, edited, item, " ".join(words[:8]))]
    bench = spark.createDataFrame([(1, item), (2, prose(15, 70))], "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.with_leaks(docs(spark, texts), bench).select("doc_id", F.inline("leaks")).collect()}
    assert {d: r.item_id for d, r in got.items()} == dict.fromkeys(range(5), 1)
    for d, part in enumerate((half, most, middle, edited, item)):  # with edits allowed, a part's ends are not sharp
        start = texts[d].index(part)
        assert abs(got[d].start - start) <= 12 and abs(got[d].end - start - len(part)) <= 12
    assert got[4].edits == 0 and texts[4][got[4].start: got[4].end] == item


# Near duplicates ----------------------------------------------------------

def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {95: 90, 100: 90}


def test_near_duplicates_equal_brute_force(spark):
    base = prose(11, 400)
    texts = [*ODD, base, base + " end", base.replace("river", "lake", 1), *[prose(i, 30) for i in range(20, 60)]]
    got = {r.doc_id: r for r in simhash.near_duplicates(clashing(docs(spark, texts)), 3, 3).collect()}
    prints = [simhash.fingerprint(t, 3) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert simhash.near_duplicates(docs(spark, texts).limit(0)).count() == 0


def test_every_link_between_tiles_is_kept():
    rng = np.random.default_rng(6)
    start = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    near = np.unique(np.concatenate([start, *[start ^ (np.uint64(1) << np.uint64(b)) for b in (3, 20, 41)]]))
    left, right = near[::2], near[1::2]
    i, j = simhash.linked(left, right, 3, block=8)
    a, b = simhash.spanning_links(i, j)
    low = dict(zip(a.tolist(), b.tolist()))
    root = lambda n: low.get(n, n)
    for x, p in enumerate(left):
        for y, q in enumerate(right):
            if 0 < int(p ^ q).bit_count() <= 3:
                assert root(x) == root(y + len(left))


# Languages ----------------------------------------------------------------

def test_languages_of_held_out_and_mixed_texts(spark):
    one, two = "river stone quiet morning window paper", "fleuve pierre calme matinée fenêtre papier"
    text = lambda words, i, n=60: " ".join(random.Random(i).choice(words.split()) for _ in range(n))
    known = [(i, text((one, two)[i % 2], i), ("en", "fr")[i % 2]) for i in range(60)] + [(99, None, "en"), (98, text(one, 98), None)]
    model = language.train(spark.createDataFrame(known, TEXT))
    texts = [text(one, 1000), text(two, 1001), text(one, 1002, 90) + " " + text(two, 1003, 30), None, "", "123 …", "123 …"]
    got = language.identify(clashing(docs(spark, texts)), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["en", "fr", "en", "und", "und", "und", "und"]
    assert got[0].score > 0.95 and 0.6 < got[2].score < 0.9 and got[3].score == 0
    found = language.word_features(pa.array([texts[2]]))
    labels = model.words(found).argmax(1)
    assert (labels[:85] == 0).all() and (labels[95:] == 1).all()
    untrained = language.train(spark.createDataFrame([], TEXT))
    assert {r.lang_pred for r in language.identify(docs(spark, texts), untrained).collect()} == {"und"}


def test_clean_mixed_texts_stay(spark):
    words = {"en": "river stone quiet morning window paper", "fr": "fleuve pierre calme matinée fenêtre papier", "de": "fluss stein ruhig morgen fenster blatt"}
    text = lambda lang, i, n=60: " ".join(random.Random(i).choice(words[lang].split()) for _ in range(n))
    known = [(i, text(lang, i), lang) for i in range(90) for lang in [list(words)[i % 3]]]
    mixed = " ".join([text("en", 1000, 40), text("fr", 1001, 30), text("de", 1002, 30)])
    frame = spark.createDataFrame([*known, (100, mixed, "en"), (101, "12 …", "en"), (102, None, "en")], TEXT)
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, frame, "").collect()}
    assert kept == {*range(90), 100}


# URLs ---------------------------------------------------------------------

def test_url_rules_and_parts(spark):
    rules = [url_filter.Rule("org", "", "allow"), url_filter.Rule("site.org", "x/", "block")]
    urls = ["HTTP://A.Site.ORG/x/1?q=/y#z", "http://site.org/X/", "http://org", "https://site.org?x=http://o.org/", "mailto:a", None, "http://notsite.org/x/", ""]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("mine"))
    model = url_filter.train(url_filter.label_by_words(url_filter.with_parts(frame.drop("host"))))
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(frame, rules, model).orderBy("page_id").collect()]
    assert got == [("a.site.org", "/x/1", "site.org/x/", "block"), ("site.org", "/X/", "org/", "allow"), ("org", "", None, "allow"),
                   ("site.org", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("notsite.org", "/x/", "org/", "allow"), ("", "", None, "allow")]


def test_url_model_on_unseen_hosts(spark):
    rng = random.Random(8)
    name = lambda: "".join(rng.choice("aeiourstln") for _ in range(8))
    rows = [(i, f"http://{rng.choice(['casino', 'poker'])}-{name()}-{i}99.example.com/a/b?x=1&y=2" if i % 2 else f"https://{name()}.example.org/{name()}") for i in range(400)]
    urls = url_filter.label_by_words(url_filter.with_parts(spark.createDataFrame(rows, "page_id long, url string")))
    model = url_filter.train(urls.where("page_id < 300"))
    got = model.judge(urls.where("page_id >= 300")).select(F.avg(((F.col("judged") == "block").cast("int") == F.col("label")).cast("int"))).first()[0]
    assert got > 0.95


def test_url_model_learns_rare_labels(spark):
    rows = [(i, f"http://casino-{i}-99.example.com/a/b?x=1&y=2" if i % 1000 == 7 else f"https://quiet.example.org/{i}") for i in range(4000)]
    urls = url_filter.label_by_words(url_filter.with_parts(spark.createDataFrame(rows, "page_id long, url string")))
    judged = url_filter.train(urls, sample=100).judge(urls).where("judged = 'block'")
    assert {r.page_id for r in judged.collect()} == {7, 1007, 2007, 3007}
