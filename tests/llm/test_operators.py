"""Operators for training text on small made-up tables, each against a plain Python version."""

from __future__ import annotations

import hashlib
import os
import re
import textwrap
import time
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from postflow.llm import bpe, chat_format, decontaminate, exact_dedup, language, licenses, main_text, near_duplicates, quality, samples, stages, toxicity

TEXT = "doc_id long, text string, lang string"
WORDS = "alpha bravo cedar delta ember frost grain haven inlet joker karst lemon mango noble ocean pearl quilt raven solar tulip".split()


def sentence(start: int, n: int, step: int = 7) -> str:
    return " ".join(WORDS[(start + i * step + i * i) % len(WORDS)] + str((start * i) % 5) for i in range(n))


def low(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    base = sentence(1, 60)
    # made up for the test: copies in other case, near copies, odd rows without id, text or words, a long word
    rows = [(1, base), (2, base.upper()), (3, base + " extra"), (4, None), (5, ""), (6, " \n "), (7, "x" * 200_000), (8, "ÀB c"), (9, "Àb C"), (None, "lost id"), (None, "lost id"), (10, "two words")]
    rows += [(20 + i, sentence(i + 3, 40, i + 2)) for i in range(12)] + [(11, "same row"), (11, "same row")]
    return spark.createDataFrame([(i, t, "en") for i, t in rows], TEXT)


@pytest.mark.parametrize("heavy", [1, 100])
def test_exact_duplicates_keep_one_row_of_each_text(docs, heavy):
    found = exact_dedup.exact_duplicates(docs, heavy=heavy, keep=("text",)).collect()
    assert len(found) == docs.count()
    groups: dict[str, list] = {}
    for row in found:
        groups.setdefault(low(row["text"]), []).append(row)
    for text, rows in groups.items():
        assert sum(r["kept"] for r in rows) == 1
        assert {r["group_size"] for r in rows} == {len(rows)}
        assert {r["keep_id"] for r in rows} == {max((r["doc_id"] for r in rows if r["doc_id"] is not None), default=None)}
        assert {bytes(r["digest"]) for r in rows} == {hashlib.sha256(text.encode()).digest()}


@pytest.mark.parametrize("block_rows", [4096, 2])
def test_near_duplicates_equal_all_pairs(docs, block_rows):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", low(text))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    rows = [(r["doc_id"], shingles(r["text"])) for r in docs.where("doc_id is not null").collect()]
    component = {i: i for i, _ in rows}
    for _ in rows:
        for (a, x), (b, y) in combinations(rows, 2):
            if 100 * len(x & y) >= 80 * len(x | y) > 0:
                component[a] = component[b] = min(component[a], component[b])
    found = near_duplicates.near_duplicates(docs, block_rows=block_rows).where("doc_id is not null").collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == sorted((i, len(s), component[i]) for i, s in rows)


def test_contamination_finds_every_shared_window(spark, docs):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(text))

    items = [(1, " ".join(sentence(1, 60).split()[20:35])), (2, "Two, WORDS!"), (3, None), (4, ""), (None, "lost id"), (5, sentence(2, 9))]
    windows = {tuple(w[i : i + 10]): str(n) if n else None for n, t in items if (w := words(t)) for i in range(max(1, len(w) - 9))}
    expected = []
    for row in docs.collect():
        w, hit, found = words(row["text"]), set(), set()
        for i in range(len(w)):
            for n in range(1, 11):
                if i + n <= len(w) and tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(windows[tuple(w[i : i + n])])
        expected.append((row["doc_id"] or -1, len(w), len(hit), sorted(found - {None}), bool(hit)))
    found = decontaminate.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"] or -1, r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in found) == sorted(expected)
    assert sum(row[-1] for row in expected) == 6


def test_tokens_round_trip(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, shared = Tokenizer.from_file(path), bpe.read_tokenizer(path)
    odd = ["a  b", "x\n\n y \t z  ", "it's we'LL 'sabc", "a <|endoftext|>b  <|endoftext|>", "x 　 y\u0085z", "٣४ 12½ x²", "日本 🎉👩‍👧", "\x1c a\x00"]
    texts = docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    encoded = bpe.encode(texts, shared).withColumn("back", bpe.decode("ids", shared)).collect()
    found = sorted((r["doc_id"] or -1, r["ids"], r["back"]) for r in encoded)
    assert found == sorted((r["doc_id"] or -1, plain.encode(r["text"] or "", add_special_tokens=False).ids, r["text"] or "") for r in texts.collect())


@pytest.fixture(scope="module")
def labelled(spark):
    # made up for the test: good prose, shouted noise, and prose with invented insults
    rows = []
    for i in range(240):
        text, good, toxic = sentence(i, 30 + i % 17, 1 + i % 9), int(i % 4 != 0), int(i % 3 == 0)
        text = text if good else re.sub(" ", "!! ", text.upper())
        text = text + " grumblehead you" * 2 if toxic else text
        rows.append((i, text, "en" if i % 2 else "xx", good, toxic))
    rows = [(i, t if lang == "en" else t.translate(str.maketrans("aeiouAEIOU", "öüäyæÖÜÄYÆ")), lang, g, x) for i, t, lang, g, x in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int")


def test_quality_on_held_out_rows(labelled, docs):
    held_out = samples.fold("doc_id", 5) == 0
    rows = quality.with_statistics(labelled)
    model = quality.train(rows.where(~held_out))
    right = rows.where(held_out).where((quality.quality(model, "statistics") >= quality.GOOD).cast("int") == F.col("quality")).count()
    assert right >= 0.95 * rows.where(held_out).count()
    scores = [r[0] for r in quality.with_statistics(docs).select(quality.quality(model, "statistics")).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)


def test_toxicity_on_held_out_rows(labelled, docs):
    held_out = samples.fold("doc_id", 4) == 2
    model = toxicity.fit(labelled, labelled.where(~held_out).select("doc_id", "toxic"))
    scored = toxicity.toxicity(labelled.where(held_out), model)
    assert scored.where((F.col("toxicity") >= 0.3).cast("int") == F.col("toxic")).count() >= 0.95 * scored.count()
    assert toxicity.toxicity(docs, model).where("toxicity between 0 and 1").count() == docs.count()


def test_language_on_held_out_rows(labelled, docs):
    held_out = samples.fold("doc_id", 4) == 2
    model = language.fit(labelled.where(~held_out))
    found = language.identify(labelled.where(held_out), model)
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count()
    unknown = {r["doc_id"] for r in language.identify(docs, model).where("lang_pred = 'und'").collect()}
    assert unknown == {4, 5, 6}


def test_main_text_keeps_the_article_only():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/a>Home</a></ul></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>Title</h1><p>One &amp; two<br>three<div class=ad>Buy</div><p>x</p></article>
    <div id="comments"><p>first!</p></div><footer>&copy; me</footer><script>var t = "<p>no</p>";</script></body></html>"""  # made up for the test
    assert main_text.main_text(page) == "Title\nOne & two three\nx"
    assert [main_text.main_text(p) for p in (None, "", "<p>", "just text", "<article><p>cut")] == ["", "", "", "just text", "cut"]


# Pages made up for the test: wrappers whose class names a part that they only have or lack.
@pytest.mark.parametrize(
    "page",
    [
        '<div class="site has-sidebar"><article><p>{0}</p></article><div class="sidebar"><p>{1}</p></div></div>',
        '<div class="site has-sidebar"><div><p>{0}</p></div><div class="sidebar"><p>short</p></div></div>',
        '<section class="post no-comments"><article><p>{0}</p></article></section><div id="comments"><p>{1}{1}{1}</p></div>',
        '<div class="with-ads"><main><p>{0}</p></main></div><footer>Copyright</footer>',
        '<form id="page"><div><p>{0}</p></div></form>',
        '<div><p>{0}</p></div><div id="comments"><p>{1}{1}{1}</p></div>',
    ],
)
def test_main_text_keeps_wrappers_of_the_article(page):
    assert main_text.main_text(page.format(sentence(1, 30), sentence(2, 20))) == sentence(1, 30)


def test_main_text_ends_parts_without_end_tag():
    # made up for the test
    assert main_text.main_text("<div><p class=ad>Buy<p>One<p>two</div>") == "One\ntwo"
    assert main_text.main_text("<article><ul><li class=share>Tell<li>one</ul><p>two</article>") == "one\ntwo"
    assert main_text.main_text("<article><div><p class=ad>Buy</div>one<dl><dt class=ad>x<dd>two</dl></article>") == "one\ntwo"
    assert main_text.main_text("<article><table><tr class=ad><td>x<tr><td>one</table><p>two</article>") == "one\ntwo"


def test_main_text_goes_on_after_an_advert():
    # made up for the test
    advert = "<div class=ad><p>Buy<p>this<p>now<p>!</div>"
    links = "<ul>" + "<li><a href=/>more</a>" * 4 + "</ul>"
    for between in (advert, links):
        page = f"<div id=top><div>Site</div>{links}</div><div><h1>Title</h1><p>One two three</p>{between}<p>four</p>{between}<blockquote><p>five</p></blockquote></div>{links}<div>Other</div>"
        assert main_text.main_text(page) == "Title\nOne two three\nfour\nfive"
        assert main_text.main_text(f"<div><section><p>One two</p></section>{between}<section><p>three</p></section></div>") == "One two\nthree"


def test_main_text_loses_nothing_to_unusual_markup():
    # made up for the test; the long sentence is a paragraph, so that parts in elements of their own belong to the article
    long = sentence(3, 20)
    links = "<ul>" + "<li><a href=/>more</a>" * 4 + "</ul>"
    pages = {
        f"<html><head><title>T</title><meta charset=utf-8><body><article><p>{long}</article>": long,  # head without an end tag
        f"<article><p>One <svg class=icon/>two<p>{long}</article>": f"One two\n{long}",
        f"<article><p><svg-icon name=x></svg-icon>One<p>{long}</article>": f"One\n{long}",
        f"<article><p>so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x{{=}}2</annotation></math> holds<p>{long}</article>": f"so x=2 holds\n{long}",
        f"<article><svg><path d=M0><p>{long}</article>": long,  # never closed
        f"<article><p>a<!-- no -->b &lt; c<p>{long}</article>": f"ab < c\n{long}",
        f"<div><p>{long}</p><p>{long}</p></div>{links}<div><p>{long}</p></div>": "\n".join([long] * 3),
        f"<article><p>{long}</article><a href='cut": long,
    }
    for name in ("disqus_thread", "commentlist", "respond"):
        pages[f"<div><p>{long}</p></div><div id={name}><p>{long}</p></div>"] = long
    assert {page: main_text.main_text(page) for page in pages} == pages


@pytest.mark.parametrize("part", ["<a b ", "<svg>", "<!-", "<a b='", "<!--", "</", "<script ", "<noscript>x"])
def test_main_text_takes_long_broken_pages(part):
    start = time.process_time()
    main_text.main_text("<p>text</p>" + part * (1_000_000 // len(part)))
    assert time.process_time() - start < 2


def test_snapshots_collapse_to_the_longest_conversation(spark):
    # made-up turns: 1 begins 2; 3 equals 2; 4 differs in its last turn; 5 has odd rows
    a, b, c = ("user", "hi"), ("assistant", "hello"), ("user", "bye")
    talks = {1: [a, b], 2: [a, b, c], 3: [a, b, c], 4: [a, b, a], 5: [(None, None)]}
    rows = [(i, n, *turn) for i, turns in talks.items() for n, turn in enumerate(turns)] + [(2, 1, *b)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    kept = chat_format.maximal_conversations(turns)
    texts = {(r["conv_id"], r["part"]): r["text"] for r in chat_format.render(kept, part_turns=2).collect()}
    assert set(texts) == {(2, 0), (2, 1), (4, 0), (4, 1), (5, 0)}
    assert texts[2, 0] == "<|user|>\nhi\n<|end|>\n<|assistant|>\nhello\n<|end|>\n"


def test_licenses_by_sentence_rules(spark):
    bsd = " ".join(licenses.RULES[6][1])
    # made up for the test: a line among prose, a notice over several lines, one cut short
    rows = [(1, "some prose\nReleased under the MIT License.\nmore"), (2, re.sub("(?<= the) ", "\n", bsd)), (3, bsd[:150]), (4, None), (5, "")]
    found = licenses.licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["licenses"] for r in found} == {1: ["MIT"], 2: ["BSD-3-Clause"]}


@pytest.mark.parametrize("first, mark, last", [("/*", " * ", " */"), ("", "-- ", ""), ("", "# ", ""), ("", "// ", "")])
def test_licenses_in_wrapped_comments(spark, first, mark, last):
    # source headers made up for the test
    def header(notice, width=60):
        lines = ["Copyright (c) 2020 A. Nobody"] + [line for part in notice for line in [*textwrap.wrap(part, width), ""]]
        return "\n".join([first, *((mark + line).rstrip() for line in lines), last, "int x = 1;"])

    notices = {i: rule for i, rule in enumerate(licenses.RULES) if len(rule[1][0]) > 100}
    rows = [(i, header(notice)) for i, (_, notice) in notices.items()] + [(1000 + i, header(notice, 31)) for i, (_, notice) in notices.items()]
    found = licenses.licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["licenses"] for r in found} == {i + more: [name] for i, (name, _) in notices.items() for more in (0, 1000)}


def test_licenses_by_short_statements_and_tags(spark):
    gnu = "Foo is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; {} of the License{}."
    later = ", or (at your option) any later version"
    # made up for the test
    expected = {
        "This project is licensed under the MIT License.": ["MIT"],
        "## Licence\n\nThis project is licensed under the MIT Licence - see the [LICENSE](LICENSE) file for details": ["MIT"],
        "Foo is dual licensed under the [MIT](LICENSE-MIT) and Apache 2.0 licenses.": ["Apache-2.0", "MIT"],
        "/* SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR BSD-3-Clause */": ["BSD-3-Clause", "GPL-2.0-or-later"],
        "# License\n\nISC © Nobody": ["ISC"],
        "Released under GPLv3.": ["GPL-3.0-only"],
        "It is distributed under the terms of the GNU Affero General Public License, version 3 or later.": ["AGPL-3.0-or-later"],
        "Distributed under the GPL.\nLicense: GPL v2": ["GPL-2.0-only"],
        "Distributed under the GNU General Public License.": ["LicenseRef-GPL"],
        "Text is available under the Creative Commons Attribution-ShareAlike 3.0 Unported License.": ["CC-BY-SA-3.0"],
        "This file is made available under the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
        "To the extent possible under law, A. Nobody has waived all copyright and related or neighboring rights to this work.": ["CC0-1.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        gnu.format("Lesser General Public License", "either version 2.1", later): ["LGPL-2.1-or-later"],
        gnu.format("Affero General Public License", "either version 3", later): ["AGPL-3.0-or-later"],
        gnu.format("General Public License", "version 2", ""): ["GPL-2.0-only"],
        "This software is not licensed under the MIT License.": None,
        "The report was published by MIT. Apache is a software foundation.": None,
    }
    found = licenses.licenses(spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string"))
    found = {r["doc_id"]: r["licenses"] for r in found.collect()}
    assert {text: found.get(i) for i, text in enumerate(expected)} == expected
    assert all(len({name for name, other in licenses.known_sentences()[1] if other == rule}) == 1 for _, rule in licenses.known_sentences()[1])


def test_operators_take_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert decontaminate.contamination(docs, items).where("contaminated").count() == 0
    assert language.identify(docs, language.fit(none)).where("lang_pred = 'und'").count() == docs.count()
    assert licenses.licenses(none).count() == 0


def test_stages_pass_on_all_columns_and_keep_one_copy(spark, docs, tmp_path):
    odd = docs.withColumns({"text_": F.lit(1), "node": F.lit("x"), "id": F.lit(2)})
    kept = stages.without_exact_copies(spark, odd, str(tmp_path))
    assert kept.columns == odd.columns
    assert kept.count() == len({low(r["text"]) for r in docs.collect()})
    near = stages.without_near_copies(spark, odd, str(tmp_path))
    assert near.where("doc_id in (1, 2, 3)").count() == 1


def test_samples_take_repeated_ids_once(spark):
    # made up for the test: one id on 300 rows, and labels that repeat it too
    rows = [(1, f"text {i}", "en") for i in range(300)] + [(i, "other", "en") for i in range(2, 40)]
    texts = spark.createDataFrame(rows, TEXT)
    labels = texts.select("doc_id", F.lit(1).alias("toxic"))
    sample = samples.bounded_sample(labels, "toxic", "doc_id", 20)
    assert sample.count() == sample.distinct().count() == 20
    every = samples.bounded_sample(labels, "toxic", "doc_id", 100)
    found = samples.sampled_texts(texts.select("doc_id", "text"), every, "toxic", "doc_id", "text")
    assert sorted(r["text"] for r in found.collect()) == ["other"] * 38 + ["text 0"]


def test_columns_of_the_input_stay(spark, labelled):
    odd = labelled.limit(30).withColumns({c: F.lit("mine") for c in ("w", "_windows", "_found", "_row_number")})
    model = toxicity.fit(labelled, labelled.select("doc_id", "toxic"))
    for found in (toxicity.toxicity(odd, model), language.identify(odd, language.fit(labelled)), stages.without_exact_copies(spark, odd, "")):
        assert found.where("w = 'mine' and _windows = 'mine' and _found = 'mine' and _row_number = 'mine'").count() == 30


def test_a_passage_in_many_items_and_documents(spark):
    shared = sentence(5, 12)
    items = spark.createDataFrame([(i, f"{shared}" if i % 2 else f"item {i} {shared}") for i in range(30)], "item_id long, text string")
    texts = spark.createDataFrame([(i, f"start {100 + i} {shared} end", "en") for i in range(30)], TEXT)
    found = decontaminate.contamination(texts, items).collect()
    assert [(len(r["items"]), r["n_hit"]) for r in found] == [(30, 12)] * 30


def test_pipeline_stages_drop_what_they_should(spark, labelled, tmp_path):
    passage = sentence(9, 15)
    labelled.select("doc_id", "quality").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    source = labelled.select("doc_id", "text", "lang")
    good = stages.good_documents(spark, source, str(tmp_path))
    assert good.columns == source.columns
    assert abs(good.count() - labelled.where("quality = 1").count()) <= 5
    mixed = source.limit(5).union(spark.createDataFrame([(1000, f"so {passage} it is", "en")], source.schema))
    assert mixed.count() - 1 == stages.without_benchmark_passages(spark, mixed, str(tmp_path)).where("doc_id < 1000").count()
    assert {r["doc_id"]: len(r["ids"]) > 0 for r in stages.token_ids(spark, mixed, "").collect()} == {r["doc_id"]: True for r in mixed.collect()}
