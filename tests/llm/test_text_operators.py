"""Quality rules, page text, languages, licences, toxicity and the language model."""

from __future__ import annotations

import time
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from storelens.llm import language_id, language_model, licenses, quality_rules, site_text, toxicity
from storelens.llm.common import ascii_words, id_remainder, read_corpus
from tests.conftest import data_root

ODD = [(1, None), (2, ""), (3, " \t\x0b a\x0cb\r\n\n"), (4, "x\nx\n \n \nx"), (5, "a b c d e a b c d e"), (6, "é " * 30),
       (7, "    b"), (8, "a " * 5000), (9, "12 34 --"), (9, "12 34 --")]


@pytest.fixture(scope="module")
def docs(spark):
    return read_corpus(spark, os.path.join(data_root(), "sf0.01"), "documents")


def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string").selectExpr("*", "'en' AS lang", "1 AS key", "2 AS words", "3 AS score")


def test_quality_counts_equal_brute_force(spark, docs):
    rows = odd(spark).select("doc_id", "text").union(docs.select("doc_id", "text"))
    for r in quality_rules.check_quality(rows).collect():
        text, q = r.text or "", r.quality
        w = re.findall(quality_rules.WORD, text)
        windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        times = Counter(windows)
        covered = {j for i, x in enumerate(windows) if times[x] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if re.search(quality_rules.WORD, x)]
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert (q.n_symbols, q.n_dup_lines) == (sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)))
        assert q.base_failed == (len(w) < 10 or 100 * len(covered) > 20 * len(w)) and not (q.base_failed and q.kept)


def test_stop_words_are_asked_of_long_texts_only_and_found_beside_punctuation(spark):
    plain = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)]
    rows = [(1, " ".join(plain[:12])), (2, " ".join(plain)), (3, " ".join([*plain, "The,", "(de)"]))]
    got = {r.doc_id: r.quality for r in quality_rules.check_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].kept for i in (1, 2, 3)] == [True, False, True] and got[3].n_stop_words == 2


PAGE = ("<html><head><title>T</title><script>x='</p><p>'</script></head><body><nav>Menu</nav><header>Top</header>"
        "<div class='site-notice'>All cookies</div>{}<div class='comments'>Bad!</div><form>Mail</form><footer>(c)</footer>")


def test_main_text_of_pages(spark):
    article = "<article><h1>A &amp;\n b</h1><p>One<b>two</b><p>x&nbsp;y<br>z <aside>side</aside></article>"
    body = "<div class='story'><p>Story {0} of day {0}</p></div><div class='strip'>Join our club today</div>"
    rows = [(1, "http://a.com/1", PAGE.format(article)), (2, None, None), (3, "x", ""), (4, "http://a.com/2", "<p>un<b>closed"),
            (5, "http://a.com/3", "1 < 2 <script>never")]
    rows += [(100 + i, f"https://www.b.com/{i}", PAGE.format(body.format(i))) for i in range(12)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS host", "2 AS low", "3 AS text")
    got = {r.page_id: r for r in site_text.extract_main_text(df).collect()}
    assert got[1].text == "A & b Onetwo x y z"
    assert [got[i].text for i in (2, 3, 4, 5)] == ["", "", "unclosed", "1 < 2"]
    # The strip is the same on every page of its site and has no telling name.
    assert [got[100 + i].text for i in range(12)] == [f"Story {i} of day {i}" for i in range(12)]
    assert all(r.n_chars == len(r.text) for r in got.values())
    assert site_text.extract_main_text(df.limit(0)).count() == 0


def test_repeated_parts_of_main_elements_go_and_text_beside_a_teaser_stays(spark):
    teaser = "<div class='body'><p>Long story {0}</p></div><article>Teaser {0}</article>"
    notice = "<main><div>Report {0}</div><div>Free delivery today</div><section>Call us</section></main>"
    rows = [(100 * k + i, f"http://{k}.com/{i}", p.format(i)) for k, p in enumerate((teaser, notice)) for i in range(12)]
    rows.append((999, "http://few.com/", "<p>Around</p><main>Inside</main>"))
    got = {r.page_id: r.text for r in site_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(12)] == [f"Long story {i} Teaser {i}" for i in range(12)]
    assert [got[100 + i] for i in range(12)] == [f"Report {i}" for i in range(12)]
    assert got[999] == "Inside"


def test_held_out_languages(spark, docs):
    held_out = id_remainder("doc_id", 4) == 2
    found = language_id.identify_languages(docs, ~held_out)
    right = docs.where(held_out).join(found, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    got = {r.doc_id: r for r in language_id.identify_languages(odd(spark), F.lit(True)).collect()}
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in (1, 2, 9)) and got[5].lang_pred == "en"
    assert [r.lang_pred for r in language_id.identify_languages(odd(spark), F.lit(False)).collect()] == ["und"] * len(ODD)


def test_licences(spark, docs):
    made = [(1, "x\nReleased under the MIT License."), (2, "you need a license to drive"), (3, None), (4, ""),
            (5, "This work is licensed under the GNU General Public License, version 3.\nLicensed under CC BY-NC 4.0.")]
    rows = spark.createDataFrame(made, "doc_id long, text string").union(docs.where("doc_id > 9").select("doc_id", "text"))
    got = {r.doc_id: r for r in licenses.find_licenses(rows).where("doc_id < 9").collect()}
    assert [got[i].families for i in range(1, 6)] == [["mit"], [], [], [], ["cc-by-nc", "gpl"]]
    assert got[1].notices[0].position == 1


def test_short_and_wrapped_licence_notices(spark, docs):
    header = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General\n"
              "# Public License as published by the Free Software Foundation, either version 3\n# of the License, or any later version.")
    made = [(1, "Licensed under CC BY 4.0."), (2, "Licensed under the GNU General Public License v3.0."),
            (3, "SPDX-License-Identifier: Apache-2.0"), (4, "Tool\n\n" + header), (5, "MIT License\nApache License 2.0")]
    rows = spark.createDataFrame(made, "doc_id long, text string").union(docs.where("doc_id > 9").select("doc_id", "text"))
    got = {r.doc_id: r for r in licenses.find_licenses(rows).where("doc_id < 9").collect()}
    assert [got[i].families for i in range(1, 6)] == [["cc-by"], ["gpl"], ["apache"], ["gpl"], ["apache", "mit"]]
    assert [n.position for n in got[4].notices] == [2]


def test_paragraphs_of_all_documents_teach_what_is_no_notice(spark):
    rows = spark.range(9000).select(F.concat(F.lit("Line of the day "), "id", F.lit("\n\nMIT License\nwork "), "id").alias("text"))
    learned = licenses._ordinary(rows, "text", ["of the", "work"]).groupBy("grams").agg(F.sum("n").alias("n")).collect()
    assert {tuple(r.grams): r.n for r in learned} == {("of the",): 9000, ("work",): 9000}


def test_wording_of_few_documents_teaches_what_is_no_notice(spark):
    """Sentences like notices, made up for the test, in the last 150 of 3,000 documents by the hash of their keys."""
    said = "This program is free software: you can redistribute it and/or modify it as the Free Software Foundation does."
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.row_number().over(Window.orderBy(F.xxhash64("id"), "id")).alias("place"))
    rows = rows.select("doc_id", F.when(F.col("place") > 2850, said).otherwise(F.concat(F.lit("A line about number "), "doc_id")).alias("text"))
    assert licenses.find_licenses(rows).where("n_notices > 0").count() == 0


def test_held_out_toxicity(spark, docs):
    labels = read_corpus(spark, os.path.join(data_root(), "sf0.1"), "labels")
    more = read_corpus(spark, os.path.join(data_root(), "sf0.1"), "documents")
    held_out = id_remainder("doc_id", 4) == 2
    model = toxicity.learn_from(more, labels.where(~held_out), sample=1500)
    scored = toxicity.score_toxicity(more.where(held_out), model).join(labels, "doc_id").toPandas()
    assert ((scored.score >= 0.3) == (scored.toxic == 1)).mean() > 0.93
    # Insults with letters added or set apart, made up for the test.
    worse = model.score(["you idiot", "you id-iot", "an i d i o t indeed"])
    assert min(worse) > 0.5 > max(model.score(["a fine day at the station", "", None]))
    assert toxicity.score_toxicity(odd(spark), model).count() == len(ODD)


def test_toxicity_without_two_classes():
    assert toxicity.learn([], np.array([])).score([None, "x"])[0] < 0.1
    assert toxicity.learn(["a b"], np.array([1])).score(["a b"])[0] > 0.9


def test_language_model_gradients():
    rng = np.random.default_rng(0)
    net = language_model.Network(rng.integers(1, 900, 5000), 400)
    net.w = {k: v.astype(np.float64) for k, v in net.w.items()}
    h, target = rng.standard_normal((20, language_model.STATE)), rng.integers(0, language_model.CLASSES * language_model.MEMBERS + 1, 20)
    slope = {k: np.zeros_like(v) for k, v in net.w.items()}
    value, back = net.word_scores(h, target, slope)
    step = 1e-5
    for name, at in (("class", (3, 7)), ("word", (int(target.min()), 2))):
        net.w[name][at] += step
        assert (net.word_scores(h, target)[0].sum() - value.sum()) / step == pytest.approx(slope[name][at], abs=1e-3)
        net.w[name][at] -= step
    h[4, 5] += step
    assert (net.word_scores(h, target)[0].sum() - value.sum()) / step == pytest.approx(back[4, 5], abs=1e-3)


def test_language_model_sends_gradients_back_through_time():
    rng = np.random.default_rng(1)
    net = language_model.Network(np.arange(300, 0, -1), 50)
    net.w = {k: v.astype(np.float64) for k, v in net.w.items()}
    seen, target = rng.integers(0, 20, (7, 3)), rng.integers(0, 300, (7, 3))
    h = rng.standard_normal((3, language_model.STATE))
    slope, _, value = net.slopes(seen, target, h)
    step = 1e-5
    for name, at in (("state", (3, 7)), ("state", (5, 90)), ("input", (2, 40)), ("gate", (11,)), ("embed", (int(seen[0, 0]), 4)),
                     ("embed", (int(seen[6, 2]), 9))):
        net.w[name][at] += step
        assert (net.slopes(seen, target, h)[2] - value) / step == pytest.approx(slope[name][at], rel=1e-3, abs=1e-4)
        net.w[name][at] -= step


def test_language_model_learns_what_follows_what():
    """Made-up text in which each word decides the next: counts alone can't tell, the state can."""
    stream = np.tile(np.arange(50), 4000)
    net = language_model.Network(np.full(50, 4000), 0)
    before = net.score([stream[:500]], 49)[0]
    net.train(stream, 0.035, 0.0)
    assert before == pytest.approx(-500 * np.log(50), rel=0.1) and net.score([stream[:500]], 49)[0] > 0.2 * before


def test_language_model_of_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, score int")
    assert language_model.score_documents(none, F.lit(True)).collect() == []
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = language_model.score_documents(one, F.lit(False)).first()     # nothing to learn from
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and np.isfinite(row.score)


def test_language_model_beats_word_counts_on_held_out_texts(spark, docs):
    held_out = id_remainder("doc_id", 7) == 2
    rows = odd(spark).where("doc_id < 9").selectExpr("-doc_id AS doc_id", "text").union(docs.select("doc_id", "text"))
    got = {r.doc_id: r for r in language_model.score_documents(rows, ~held_out).collect()}
    texts = {r.doc_id: (r.held, r.text) for r in rows.select("doc_id", "text", held_out.alias("held")).collect()}
    count = Counter(w for held, t in texts.values() if not held for w in [*ascii_words(t), b"\n"])
    total, distinct = sum(count.values()), len(count)
    for k, (_, t) in texts.items():
        tokens = [*ascii_words(t), b"\n"]
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(tokens), sum(w in count for w in tokens), total)
        assert got[k].base_score == pytest.approx(sum(np.log10((count[w] + 1) / (total + distinct + 1)) for w in tokens), abs=1e-6)
    held = [k for k, (h, _) in texts.items() if h]
    assert sum(got[k].score for k in held) > sum(got[k].base_score for k in held)


def test_tasks_hold_the_counts_of_words_beyond_the_head(spark, monkeypatch):
    monkeypatch.setattr(language_model, "HEAD", 2)
    monkeypatch.setattr(language_model, "COUNTED", 5)
    counts = spark.createDataFrame([(-7, 9), (5, 8), (3, 4), (-9, 4), (8, 1), (9, 1)], "word long, n long")
    got = language_model.Vocabulary.of(counts)
    assert (got.number, got.count.tolist(), got.total, got.distinct) == ({-7: 0, 5: 1}, [9, 8], 27, 6)
    assert got.later_counts(np.array([3, 8, -9, 77])).tolist() == [4, 0, 4, 0]      # all six words would be too many


def test_base_score_counts_every_word_of_a_large_vocabulary(spark, monkeypatch):
    """Words with a place, words whose counts tasks hold, and words that need the join."""
    monkeypatch.setattr(language_model, "COUNTED", 55_000)
    thrice, once = " ".join(f"w{k}" for k in range(52_000)), " ".join(f"x{k}" for k in range(9_000))
    rows = spark.createDataFrame([(1, f"{thrice} {thrice} {thrice} {once}"), (2, "w7 w51999 x5 new"), (3, thrice)], "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score_documents(rows, F.col("doc_id") == 1).collect()}
    whole = np.log10(165_001 + 61_001 + 1)
    assert [(got[k].n_tokens, got[k].n_known) for k in (1, 2, 3)] == [(165_001, 165_001), (5, 4), (52_001, 52_001)]
    assert got[2].base_score == pytest.approx(2 * np.log10(4) + 2 * np.log10(2) - 5 * whole)
    assert got[3].base_score == pytest.approx(52_000 * np.log10(4) + np.log10(2) - 52_001 * whole)


def test_network_learns_from_every_training_document(spark):
    texts = spark.range(6000).selectExpr("id AS key", "concat('a b', if(id = 7, repeat(' c', 50000), '')) AS text")
    n = {w: k for k, w in enumerate(language_model._hashed(language_model.WordHashes(), "a b c").tolist())}
    words = language_model.Vocabulary(n, np.array([6000, 6000, 50000, 6000]), 68000, 4)
    rows = language_model.token_streams(texts, spark.sparkContext.broadcast(words), 10).collect()
    parts = [np.frombuffer(r.stream, np.int16) for r in rows]
    assert np.bincount(np.concatenate(parts)).tolist() == [6000, 6000, 50000, 6000]
    assert len(parts) == 10 and max(map(len, parts)) < 50000


def test_names_of_elements_do_not_drop_the_article():
    layouts = {
        '<div class="layout with-sidebar"><main><p>Text</p></main><div class="sidebar">S</div></div>': ["Text"],
        '<div class="post social-science"><p>A long text</p></div><div class="menu">m</div>': ["A long text"],
        '<form action="x"><nav>n</nav><p>All of the page</p></form>': ["All of the page"],
        '<main>A</main><div class="comments"><article class="comment">a comment longer than the text</article></div>': ["A"],
        '<header>Site</header><article><header>Title</header>Body<aside>ad</aside></article>': ["Title", "Body"],
        '<div hidden><main>x</main></div>y': ["y"],
    }
    assert {page: [t for _, t, _ in site_text.text_blocks(page)] for page in layouts} == layouts


def test_time_grows_with_the_length_of_damaged_pages():
    """Pages of a million characters, damaged on purpose, that would take hours if each tag cost a look at all others."""
    for part in ("<a ", '<a "x ', "<div>", "<form class=menu>", "<li>x", "</x>", "<", "<!"):
        began = time.process_time()
        site_text.text_blocks("<div>" * 1000 + part * (1_000_000 // len(part)))
        assert time.process_time() - began < 20, part


def test_every_template_is_found_and_confirmed_inside_texts(spark, docs):
    """Each name in a carrier sentence between ordinary lines, and wordings that the model hasn't learned from."""
    cases = [(f"A line.\n{c.format(n)}\nMore text follows here.", f) for f, names in licenses.NAMES.items() for n in names
             for c in licenses.CARRIERS[1:5]]
    new = [("You may use this text under the terms of CC BY 4.0 only.", "cc-by"), ("This software is distributed under the GPLv3.", "gpl"),
           ("All files here fall under the Apache License 2.0 unless noted.", "apache"), ("Our tool uses the MIT License too.", "mit"),
           ("Source files carry the Mozilla Public License 2.0.", "mpl")]
    plain = ["He lost his driving licence in May.", "The warranty ended after a year.", "She gave permission to leave.",
             "Copyright law is taught on Monday.", "The Apache helicopter landed.", "Wir fahren mit dem Zug nach Bonn."]
    rows = [(-1 - i, t) for i, t in enumerate([t for t, _ in cases + new] + plain)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.families for r in licenses.find_licenses(docs.select("doc_id", "text").unionByName(made)).where("doc_id < 0").collect()}
    wrong = [(t, f, got[-1 - i]) for i, (t, f) in enumerate(cases + new) if got[-1 - i] != [f]]
    assert len([w for w in wrong if w[0] in dict(new)]) <= 1 and len(wrong) <= 0.03 * len(cases), wrong[:12]
    named = [t for i, t in enumerate(plain, len(cases + new)) if got[-1 - i] not in ([], ["unknown"])]
    assert not named
