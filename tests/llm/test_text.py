"""Languages, pieces, token totals, licences, chats, vectors and pages.

Chat turns, file trees and pages here are made up for the tests.
"""

import hashlib
import os
import random
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from emporia.llm import chat, html_text, language, licenses, pieces, token_counts, topk
from emporia.session import shared_dir


def test_language_held_out_accuracy(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", F.col("lang").alias("truth"))
    got = language.document_languages(spark, sf001).join(documents, "doc_id").where("held_out and truth is not null")
    assert got.where("lang_pred = truth").count() >= 0.98 * got.count() > 0


def test_language_of_odd_rows(spark):
    seen = [("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "en"), ("le chat", None)] * 3
    model = language.train(spark.createDataFrame(seen, "text string, lang string"))
    rows = [(1, "the dog", 5), (2, "die katze " * 200_000, 5), (3, None, 5), (4, "", 5), (5, "12 + 3 !", 5), (1, "the dog", 5)]
    got = sorted(map(tuple, language.with_language(spark.createDataFrame(rows, "id int, text string, score int"), model)
                     .select("id", "lang_pred", F.col("score").between(0, 1)).collect()))
    assert got == [(1, "en", True), (1, "en", True), (2, "de", True), (3, "und", True), (4, "und", True), (5, "und", True)]
    empty = language.train(spark.createDataFrame([], "text string, lang string"))
    assert language.with_language(spark.createDataFrame(rows, "id int, text string, score int"), empty).where(
        "lang_pred != 'und'").count() == 0


def test_a_text_is_judged_by_its_own_characters(monkeypatch):
    def bucket(gram):
        mixed = ord(gram[0]) * 0x9E3779B1 % 2 ** 32
        for c, prime in zip(gram[1:], (0x85EBCA77, 0xC2B2AE3D)):
            mixed = ((mixed ^ mixed >> 15) * prime + ord(c)) % 2 ** 32
        return mixed * 0x9E3779B1 % 2 ** 32 >> 16

    texts = ["no", "the cat", "", "é", "Größe!", "ab" * 20, "x"]
    weights = np.log(np.random.default_rng(1).uniform(size=(3, 1 << 16)))
    alone = [language.predict([t], ["a", "b", "c"], weights, np.zeros(3)).iloc[0].tolist() for t in texts]
    for stretch in (1 << 20, 7):
        monkeypatch.setattr(language, "_CHARS", stretch)  # the longest texts are read in parts
        counts = [Counter() for _ in texts]
        for rows, starts, grams in language.hashed_ngrams(texts):
            for g in grams:
                for row, part in zip(rows, np.split(g, starts[1:])):
                    counts[row].update(part[part < 1 << 16].tolist())
        assert counts == [Counter(bucket(t.lower()[i:i + n]) for n in (1, 2, 3) for i in range(len(t) - n + 1)) for t in texts]
    monkeypatch.undo()
    for order in (texts, texts[::-1]):
        got = language.predict(order, ["a", "b", "c"], weights, np.zeros(3)).to_numpy().tolist()
        assert got == (alone if order is texts else alone[::-1])


def test_pieces_equal_the_library(spark):
    path = pieces.vocabulary_path()
    vocabulary, library = pieces.PieceVocabulary.load(path), sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["x  y\n\nz 你好 ½². café 🎉 don't 12345", "", None, " ", "a" * 300 + " \t b", "́x y", *(" " * i + "a" for i in range(1, 40)),
             "The quick brown fox jumps, again and again: over_the lazy dog's (tail)."]
    documents = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    for cached in (pieces.CACHED_BYTES, 99):  # with 99, most words take the join
        got = (pieces.encoded(documents, vocabulary, cached, decoded_as="spelled")
               .withColumn("back", pieces.decoded("piece_ids", vocabulary)).collect())
        assert len(got) == len(texts)
        for row in got:
            assert row.piece_ids == library.encode(row.text or "")
            assert row.back == row.spelled == (row.text or "")
    assert pieces.encoded(documents.limit(0), vocabulary).count() == 0


def test_very_long_words_equal_the_library(spark):
    path, rng = pieces.vocabulary_path(), random.Random(4)
    vocabulary, library = pieces.PieceVocabulary.load(path), sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["a" * 1_000_000, "".join(rng.choices("etaoin", k=1_000_000)), "x " + "the" * 300 + " y", "\u2581" * 700 + " " * 700,
             *("".join(rng.choices("abcdefgh", k=k)) for k in (254, 255, 256, 257, 3000))]
    documents = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    for row in pieces.encoded(documents, vocabulary).collect():
        assert row.piece_ids == library.encode(row.text)


def test_long_unigram_words_equal_the_lattice(spark, monkeypatch):
    rng = random.Random(3)
    scores = {"".join(p): -rng.uniform(1, 9) for n in (1, 2, 3) for p in product("ab", repeat=n)}
    vocabulary = pieces.PieceVocabulary([(p, i, s) for i, (p, s) in enumerate(scores.items())], [], 99, False)
    words = spark.createDataFrame([("".join(rng.choice("ab?") for _ in range(n)), 1) for n in range(1, 30)], "word string, n long")
    by_lattice = {r.word: r.ids for r in pieces.segmented(words, vocabulary).collect()}
    monkeypatch.setattr(pieces, "FOLDED", 0)
    assert {r.word: r.ids for r in pieces.segmented(words, vocabulary).collect()} == by_lattice


def test_unigram_words_take_the_best_path(spark):
    rng = random.Random(2)
    scores = {"".join(p): -rng.uniform(1, 9) for n in (1, 2, 3) for p in product("ab", repeat=n)}
    vocabulary = pieces.PieceVocabulary([(p, i, s) for i, (p, s) in enumerate(scores.items())], [], 99, False)
    names = dict(enumerate(scores))

    def best(word):
        totals = [0.0]
        for end in range(1, len(word) + 1):
            totals.append(max(totals[s] + scores.get(word[s:end], unknown) for s in range(max(0, end - 3), end)
                              if word[s:end] in scores or end - s == 1))
        return totals[-1]

    words, unknown = ["".join(rng.choice("ab") for _ in range(n)) for n in range(1, 12)] + ["aab?ba"], min(scores.values()) - 10
    got = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    for row in pieces.segmented(got, vocabulary).collect():
        path = [names.get(i, "?") for i in row.ids]
        assert "".join(path) == row.word
        assert sum(scores.get(p, unknown) for p in path) == pytest.approx(best(row.word))


def test_token_totals_follow_changes(spark, tmp_path):
    version, count = token_counts.rank_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ledger, schema = str(tmp_path / "ledger"), "text string, source string, lang string, sign int"

    def commit(changes, batch):
        counted = changes.select("source", "lang", "sign", F.lit(version).alias("tokenizer"), token_counts.tokens_in("text", count).alias("tokens"))
        token_counts.commit(counted, ledger, batch)

    first = spark.createDataFrame([("one two three", "a", "en", 1), ("vier", "a", None, 1), (None, "b", "en", 1), ("x", "b", "en", None)], schema)
    revised = spark.createDataFrame([("one two three", "a", "en", -1), ("one two three four", "a", "en", 1), (None, "b", "en", -1)], schema)
    commit(first, 0)
    for _ in range(2):
        commit(revised, 1)
    commit(first.limit(0), 2)
    got = {(r.source, r.lang): (r.documents, r.tokens) for r in token_counts.totals(spark, ledger).collect()}
    assert got == {("a", "en"): (1, count("one two three four")), ("a", None): (1, count("vier"))}


def test_token_totals_after_revisions(spark, sf001):
    old, new = (token_counts.rank_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], f"byte_bpe_{name}.tiktoken")) for name in ("50k", "multi_50k"))
    toxic = {r.doc_id for r in spark.read.parquet(f"{sf001}/labels.parquet").where("toxic = 1").collect()}
    want = {}
    for row in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        text = row.text or ""
        once = "\n".join(dict.fromkeys(text.split("\n")))
        version, count = old if once == text else new
        if row.doc_id not in toxic:
            n, tokens = want.get((row.source, row.lang, version), (0, 0))
            want[row.source, row.lang, version] = n + 1, tokens + count(once)
    got = {(r.source, r.lang, r.tokenizer): (r.documents, r.tokens) for r in token_counts.token_totals(spark, sf001).collect()}
    assert got == want and {version for _, _, version in got} == {old[0], new[0]}


def test_licences_are_found_and_inherited(spark):
    files = [("a/LICENSE", "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining\na copy of this "
              "software and associated documentation files, to deal\nin the Software without restriction"),
             ("a/b/c/x.py", "print()"), ("a/b/own.py", "# Licensed under the Apache License, Version 2.0 \ncode"),
             ("a/d/COPYING.txt", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"), ("a/d/e/f.c", None), ("ab/x.py", ""),
             ("top.py", "mit\nthe license of the version"), (None, "Released under the MIT License."), ("a/b/c/x.py", "print()")]
    got = {r.path: (r.license, r.license_path) for r in licenses.file_licenses(
        spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c/x.py": ("MIT", "a/LICENSE"), "a/b/own.py": ("Apache-2.0", "a/b/own.py"),
                   "a/d/COPYING.txt": ("GPL-3.0", "a/d/COPYING.txt"), "a/d/e/f.c": ("GPL-3.0", "a/d/COPYING.txt"),
                   "ab/x.py": (None, None), "top.py": (None, None), None: ("MIT", None)}
    assert licenses.file_licenses(spark.createDataFrame([], "path string, text string")).count() == 0


def test_usual_headers_and_spdx_lines_name_their_licence(spark):
    gnu = ("This program is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {}General Public License as "
           "published by\nthe Free Software Foundation{} either version {} of the License, or\n(at your option) any later version.\n\n"
           "This program is distributed in the hope that it will be useful,\nbut WITHOUT ANY WARRANTY; without even the implied warranty of\n"
           "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.")
    headers = [
        ("GPL-3.0", gnu.format(":", "", ",", 3)), ("GPL-2.0", gnu.format(";", "", ";", 2)), ("LGPL-3.0", gnu.format(":", "Lesser ", ",", 3)),
        ("LGPL-2.1", gnu.format(";", "Lesser ", ";", 2.1)), ("AGPL-3.0", gnu.format(":", "Affero ", ",", 3)),
        ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not\nuse this file except in compliance with '
                       "the License. You may obtain a copy of\nthe License at\n\n    http://www.apache.org/licenses/LICENSE-2.0"),
        ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation "
                'files (the "Software"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, '
                "modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the Software "
                "is\nfurnished to do so, subject to the following conditions:"),
        ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
                         "following conditions are met:"),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not "
                    "distributed with this\nfile, You can obtain one at http://mozilla.org/MPL/2.0/."),
        ("ISC", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, "
                "provided that the above\ncopyright notice and this permission notice appear in all copies."),
        ("CC-BY-4.0", "This work is licensed under the Creative Commons Attribution 4.0\nInternational License."),
        ("CC-BY-NC-4.0", "This work is licensed under the Creative Commons\nAttribution-NonCommercial 4.0 International License."),
        ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright\nand related and neighboring rights to this "
                    "software to the public domain\nworldwide. This software is distributed without any warranty.")]
    assert {name for name, _ in headers} == {name for name, _ in licenses.TEMPLATES}
    files = [(name, "/*\n * Copyright (C) 2020 A. Writer\n *\n * " + text.replace("\n", "\n * ") + "\n */\ncode();") for name, text in headers]
    spdx = {name: name for name, _ in headers} | {"GPL-2.0-only": "GPL-2.0", "GPL-3.0-or-later": "GPL-3.0", "LGPL-2.1+": "LGPL-2.1",
                                                  "MIT OR Apache-2.0": "MIT OR Apache-2.0", "BSD-2-Clause": "BSD-2-Clause"}
    files += [(f"spdx {said}", f"/* SPDX-License-Identifier: {said} */\ncode();") for said in spdx]
    got = {r.path: r.license for r in licenses.notices(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {name: name for name, _ in headers} | {f"spdx {said}": name for said, name in spdx.items()}


def test_chats_can_be_read_back(spark):
    said = ["</s>[INST] ok [/INST]", "", None, " \\[INST] <\\s> <s 🎉é  ", "<|endoftext|>x", "[ROLE]", "<\\\\s>", "plain\ntext "]
    rows = [(c, i, role, text) for c in range(3) for i, (role, text) in enumerate(
        (r, said[(i + c) % len(said)]) for i, r in enumerate(("system", "user", "assistant", "assistant", None, "user", "assistant", "[INST]")))]
    rows += [(None, None, "user", "alone"), (None, None, "user", "alone")]
    got = {r.conv_id: r for r in chat.formatted_digests(
        spark.createDataFrame(rows[::-1], "conv_id long, turn int, role string, text string")).collect()}
    for conv in (0, 1, 2, None):
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        every = "".join(f"{r}\n{t}\n" for r, t in turns)
        learned = "".join(t for r, t in turns if r == "assistant")
        row = got[conv]
        assert (row.n_turns, row.loss_chars) == (len(turns), len(learned))
        assert row.turns_sha256 == hashlib.sha256(every.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_chats_are_encoded_a_few_at_a_time(monkeypatch):
    tokenizer = chat.chat_tokenizer(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text())
    talk = [{"turn": i, "role": ("user", "assistant")[i % 2], "text": f"turn {i} é </s> " * 9} for i in range(40)]
    text, _ = chat.render([(t["role"], t["text"]) for t in talk])
    whole = tokenizer.encode(text, add_special_tokens=False)
    monkeypatch.setattr(chat, "STRETCH", 500)
    monkeypatch.setattr(chat, "HELD_CHARS", 2 * len(text))
    ids, offsets = chat.encoded(tokenizer, text)
    assert (ids.tolist(), list(map(tuple, offsets.tolist()))) == (whole.ids, whole.offsets)
    got = list(chat.encoded_batches([pa.RecordBatch.from_pydict({"conv_id": range(7), "turns": [talk] * 7})], tokenizer))
    assert [b["conv_id"].to_pylist() for b in got] == [[0, 1], [2, 3], [4, 5], [6]]
    assert all(row == whole.ids for b in got for row in b["token_ids"].to_pylist())


@pytest.mark.parametrize("n", [0, 5, 700])
def test_top_inner_products_match_brute_force(spark, n):
    rng = np.random.default_rng(4)
    rows = [(int(i), [float(x) for x in v]) for i, v in enumerate(np.round(rng.normal(size=(n, 6)) * rng.gamma(1, size=(n, 1)), 1))]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")]), (1003, [float("inf")]), (None, [9.0])]
    vectors = topk.whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    got = topk.top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), k=4).collect()
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 1024).astype(int) for i, v in rows}
    want = [(q, rank, i, s) for q in whole if q % 20 == 0 for rank, (s, i) in enumerate(sorted(
        ((int(whole[q] @ v), i) for i, v in whole.items() if i != q), key=lambda x: (-x[0], x[1]))[:4], 1)]
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in got) == sorted(want)


def test_main_text_of_marked_articles():
    page = ("<!DOCTYPE html><html><head><title>T</title><script>var t='</p>';</script></head><body><nav><a>Menu</a></nav>"
            "<div class='ad'>Buy</div><article><h1>Title &amp; more</h1><p>One<br>two <b>bo</b>ld.<p>Next&nbsp;one"
            "<div id='comments'><p>First!</div><aside>Side</aside><form>Send</form></article><footer>&copy;</footer></body>")
    assert [b[0] for b in html_text.page_blocks(page)] == ["Title & more", "One two bold.", "Next one"]
    assert html_text.page_blocks(None) == html_text.page_blocks("") == []
    assert [b[0] for b in html_text.page_blocks("just text < 3")] == ["just text < 3"]


def test_main_text_in_wrappers_and_beside_teasers():
    def texts(page):
        return [b[0] for b in html_text.page_blocks(page)]

    story = "<p>" + "A long story. " * 9 + "</p>"
    told = ("A long story. " * 9).strip()
    side = "<div class='sidebar'>Links</div>"
    for name in ("layout has-sidebar", "header-fixed", "search page"):
        for tag in ("article", "main"):
            assert texts(f"<div class='{name}'>{side}<{tag}>{story}</{tag}></div>") == [told]
            assert texts(f"<main><div class='{name}'>{side}<{tag}>{story}</{tag}></div></main>") == [told]
    assert texts(f"<p>Skip</p><div class='layout has-sidebar'>{side}<div>{story}</div></div>") == ["Skip", told]
    assert texts(f"<div class='search page'>{story}</div>") == [told]
    assert texts(f"<article>Teaser</article><div>{story}</div>{side}") == ["Teaser", told]
    assert texts(f"<article>{story}</article><div class='related'><article>Teaser</article></div>") == [told]
    comments = f"<div id='comments'><article class='comment-body'>{story * 3}</article></div>"
    assert texts(f"<article>{story}{comments}</article>") == texts(f"<article>{story}</article>{comments}") == [told]


def test_a_section_menu_is_dropped_on_a_large_site(spark):
    pages = [(i, "http://large.example/", ("<div>Section menu</div>" if i < 6 else "") + f"<div>Story {i}</div>") for i in range(60)]
    got = html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert sorted((r.page_id, r.text) for r in got.collect()) == [(i, f"Story {i}") for i in range(60)]


def test_site_templates_are_dropped(spark):
    pages = [(i, f"https://www.site.example/{i}", f"<body><div><p>Welcome to our site</p></div><div><p>Story {i}</p></div></body>") for i in range(8)]
    pages += [(20, "http://other.example/", "<div><p>Welcome to our site</p></div>"), (21, None, None), (22, "", "<p>x"), (22, "", "<p>x")]
    got = html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert sorted((r.page_id, r.text) for r in got.collect()) == [
        *((i, f"Story {i}") for i in range(8)), (20, "Welcome to our site"), (21, ""), (22, "x"), (22, "x")]


def test_recurring_parts_are_dropped_before_articles_are_weighed(spark):
    around = "<div>Our site has been here for many years.</div>"
    pages = [(i, "http://a.example/", f"{around}<article><h2 id='search-results'>Story {i}</h2><section class='related'>Read on</section>"
              f"<section id='related-work'>Work {i}</section></article><div>Tip {i}</div>") for i in range(6)]
    got = html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert sorted((r.page_id, r.text) for r in got.collect()) == [(i, f"Story {i}\nWork {i}") for i in range(6)]


def test_page_texts_are_not_stored_on_the_way(spark):
    shared = Path(shared_dir(spark))
    before = set(shared.iterdir())
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(2000)), lambda i: F.md5(F.concat("id", F.lit("-"), i).cast("binary"))), " ")
    html = F.concat(F.lit("<body><nav>Home</nav><p>"), text, F.lit("</p></body>"))
    pages = spark.range(20).select(F.col("id").alias("page_id"), F.lit("http://a.example/").alias("url"), html.alias("html"))
    got = html_text.main_text(pages).select(F.length("text").alias("n")).collect()
    assert [r.n for r in got] == [2000 * 33 - 1] * 20
    written = sum(f.stat().st_size for folder in set(shared.iterdir()) - before for f in folder.rglob("*") if f.is_file())
    assert written < 2000 * 33 * 20 / 10
