"""Quality counts, license places, URL parts, languages and neighbours on made-up rows."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from newslens.llm import language_id, licenses, neighbours, quality, url_filter


def test_text_statistics_match_plain_python(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "a", "a b", "a a a a a", "x y z\nx y z\n\nx y z # $", "é\x0bü & <b>\r\n"]
    texts += [" ".join(rng.choices("abcd", k=rng.randint(3, 60))) + "\n" for _ in range(40)]
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    for r in quality.text_statistics(docs).collect():
        text = texts[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(r)[3:8] == expected, text


def test_small_sources_are_judged_by_their_language(spark):
    # Made-up prose of many small sources and a rare language; every fortieth text has some symbols strewn in.
    rng = random.Random(6)
    words = "the house and that river with some old trees near our town where people often met".split()

    def text(i):
        return " ".join(rng.choice(words) + (" #" if i % 40 == 0 and rng.random() < 0.4 else "") for _ in range(rng.randint(150, 400)))

    rows = [(i, text(i), "fr" if i % 20 == 0 and i < 400 else "en", f"s{i % 97}" if i < 800 else "large") for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    judged = quality.judge(docs).collect()
    assert len(judged) == 1200 and all(r["distance"] is not None for r in judged)
    assert {r["doc_id"] for r in judged if not r["kept"]} == {i for i in range(1200) if i % 40 == 0}


def test_license_places(spark):
    texts = [None, "", "Under the MIT-License. under the mit license", "x CC BY NC cc by nc 4.0", "licensed under the Apache License, Version 2.0", "mit licenses"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    starts = {i: [d["start"] for d in r["detections"] or [] if d["base"]] for i, r in found.items()}
    assert starts == {0: [], 1: [], 2: [0, 4], 3: [1, 4], 4: [3], 5: []}
    assert [found[i]["n_words"] for i in range(6)] == [0, 0, 8, 9, 8, 2]


def test_standard_license_notices(spark):
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
        1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
        2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution."""
    fee = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    notices = [
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "cc-by-sa"),
        ("Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License", "cc-by-nc-nd"),
        ("See https://creativecommons.org/licenses/by-sa/3.0/ for terms under which it is shared", "cc-by-sa"),
        (gnu.format("General Public License", "3"), "gpl-3"),
        (gnu.format("General Public License", "2"), "gpl-2"),
        (gnu.format("Lesser General Public License", "2.1"), "lgpl-2.1"),
        (gnu.format("Affero General Public License", "3"), "agpl-3"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "mit"),
        (bsd, "bsd-2-clause"),
        (bsd + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products", "bsd-3-clause"),
        (fee + ", provided that the above copyright notice and this permission notice appear in all copies.", "isc"),
        (fee + ". THE SOFTWARE IS PROVIDED AS IS", "0bsd"),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2"),
        ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance', "apache-2"),
        ("made available under the terms of the Eclipse Public License 2.0 which is available at", "epl-2"),
        ("This is free and unencumbered software released into the public domain.", "unlicense"),
        ("Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.", "bsd"),
        ("This program is licensed under GPLv3", "gpl-3"),
        ("licensed under the GPLv2+ by its authors", "gpl-2"),
        ("The library is released under LGPLv3.", "lgpl-3"),
        ("Use is governed by the MPL 2.0", "mpl-2"),
        ("See http://creativecommons.org/publicdomain/zero/1.0/", "cc0"),
        ("Dual licensed under MIT or Apache-2.0, as you like", "mit apache-2"),
        ("licensed under the Apache License, Version 2.0 or the MIT license", "apache-2 mit"),
        ("They were granted a permission to build under the old bridge, subject to a fee.", None),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(notices)], "doc_id long, text string")
    found = {notices[r["doc_id"]][0]: r["outer"]["labels"] if r["outer"] else [] for r in licenses.scan_licenses(docs).collect()}
    assert found == {text: label.split() if label else [] for text, label in notices}


def test_license_columns_match_plain_python(spark, tmp_path):
    rng = random.Random(11)
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    parts = ["under", "the", "MIT", "License", "apache", "VERSION", "2", "cc", "by", "nc", "é", "x_y", "under the MIT license", "Apache-License, version 2", "CC BY-NC"]
    texts = [None, "", "..."] + [rng.choice([" ", ", ", "-", "\n"]).join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(200)]
    texts.append("cc by nc " * 5000 + "word " * 50000)
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(5, texts[5], None), (None, "cc by nc", None)]
    spark.createDataFrame(rows, "doc_id long, text string, words string").write.parquet(f"{tmp_path}/documents.parquet")
    got = licenses.document_licenses(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for r in got:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), "cc by nc" if r["doc_id"] is None else texts[r["doc_id"]] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        starts, labels = [i for i, _ in places], {label for _, label in places}
        assert (r["n_words"], r["n_base"]) == (len(words), len(places))
        assert (r["first_word"], r["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert r["base_labels"] == ",".join(sorted(labels)) and labels <= set(r["labels"].split(","))
        assert r["labels"] == ",".join(sorted(set(r["labels"].split(",")))) and 0 <= r["score"] <= 1
    documents = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert licenses.scan_licenses(documents.limit(0)).count() == 0


def test_url_rules(spark):
    cases = {
        None: ("", "", None), "no scheme/en/": ("", "", None), "http://Example.COM/en/1?q": ("example.com", "/en/1", "example.com/en/"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/"), "http://a.com": ("a.com", "", None),
        "x://b.net/fr/#t": ("b.net", "/fr/", "net/fr/"), "http://xcom/": ("xcom", "/", None), "http://a.com?u=http://b.net/es/": ("a.com", "", None),
    }
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    got = url_filter.url_parts(rows).withColumn("rule", url_filter.fitting_rule(url_filter.RULES)).collect()
    assert {r["url"]: (r["host"], r["path"], r["rule"]) for r in got} == cases


def test_url_model_judges_hosts_without_a_rule(spark):
    # Made-up URLs: the rules block section en of example.com and allow its section de.
    rng = random.Random(8)
    urls = [f"http://h{rng.randint(1, 99)}.example.{end}/{part}/{rng.randint(1, 9999)}" for end in ("com", "org") for part in ("en", "de") for _ in range(300)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = url_filter.judge_urls(pages).where("rule is null").collect()
    right = sum((r["verdict"] == "block") == r["path"].startswith("/en/") for r in judged)
    assert len(judged) == 600 and right >= 570


def test_url_model_without_examples(spark):
    pages = spark.createDataFrame([(1, None), (2, "http://a.org/x"), (2, "http://a.org/x")], "page_id long, url string")
    assert [r["verdict"] for r in url_filter.judge_urls(pages).collect()] == ["allow"] * 3
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((300, 8)) * rng.uniform(0.2, 5, (300, 1))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (920, [0.0] * 8), (940, [float("nan")] * 8)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(docs, F.col("vec_id") % 20 == 0, k=5).collect()
    hits = 0
    for r in got:
        scores = vectors @ vectors[r["query_id"]]
        best = sorted((i for i in range(300) if i != r["query_id"]), key=lambda i: (-round(scores[i], 9), i))[:5]
        hits += best[r["rank"] - 1] == r["vec_id"]
        assert abs(r["score"] - scores[r["vec_id"]]) < 1e-9
    assert len(got) == 75 and hits >= 68


def test_neighbours_of_repeated_rows_and_crowded_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 7)
    rng = np.random.default_rng(5)
    vectors = np.float32(rng.standard_normal(6) + 0.01 * rng.standard_normal((90, 6)))
    # Columns with names that the search uses itself, and every row twice.
    rows = [(i, v.tolist(), "x", 1.5, 3) for i, v in enumerate(vectors)] * 2
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector string, score double, cell int")
    got = neighbours.nearest(docs, F.col("vec_id") % 3 == 0, k=4, probes=100).collect()
    exact = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    expected = {(i, rank + 1, int(j)) for i in range(0, 90, 3) for rank, j in enumerate(np.argsort(-exact[i])[:4])}
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in got} == expected and len(got) == 120
    assert neighbours.nearest(docs.limit(0), F.col("vec_id") % 3 == 0).count() == 0


def test_neighbours_are_found_among_many_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 2)  # as many cuts as millions of vectors have
    rng = np.random.default_rng(7)
    vectors = rng.standard_normal((2000, 24))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = neighbours.nearest(docs, F.col("vec_id") % 20 == 0, k=20).collect()
    scores = vectors @ vectors.T
    best = {i: set(np.argsort(-scores[i])[1:21].tolist()) for i in range(0, 2000, 20)}
    assert len(got) == 2000
    assert sum(r["vec_id"] in best[r["query_id"]] for r in got) >= 0.9 * 2000


def test_language_without_examples(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(1, "abc"), (2, None)], "doc_id long, text string")
    assert {r["lang_pred"] for r in language_id.identify(docs, language_id.fit(none)).collect()} == {"und"}


def test_probabilities_are_those_of_kneser_ney():
    # Plain interpolation for one made-up text, character by character.
    text = " the cat and the hat sat then "
    grams = Counter(text[i : i + 3] for i in range(len(text) - 2))
    pairs, singles = Counter(g[1:] for g in grams), Counter(g[1:] for g in {g[1:] for g in grams})
    levels = {1: singles, 2: pairs, 3: grams}

    def probability(gram):
        if not gram:
            return 1 / (len(singles) + 1)
        level = {g: n for g, n in levels[len(gram)].items() if g[:-1] == gram[:-1]}
        if not level:
            return probability(gram[1:])
        total = sum(level.values())
        return max(level.get(gram, 0) - 0.75, 0) / total + 0.75 * len(level) / total * probability(gram[1:])

    models = language_id.CharacterModels({"en": dict(grams)})
    for new in ("the hats", "xat the", "cat", "q"):
        codes = language_id.letters(new)
        chars = "".join(map(chr, codes.tolist()))
        expected = [np.log(probability(chars[i : i + 3])) for i in range(len(chars) - 2)]
        assert np.allclose(models.log_probabilities(codes)[:, 0], expected, atol=1e-5)


def test_left_out_languages_are_rejected(spark, monkeypatch):
    monkeypatch.setattr(language_id, "CHUNK_CHARS", 50)
    rng = random.Random(9)
    syllables = {"a": "tha the ing ion and her ere ent", "b": "sch ein und der ich gen ber ung", "c": "que les ait ent eux ous our ell"}
    rows = []
    for i in range(600):
        lang = "abc"[i % 3]
        parts = syllables[lang].split()
        rows.append((i, " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(rng.randint(60, 150))), lang, "x"))
    rows += rows[:5] + [(1000, rows[0][1] * 300, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    for left in "abc":
        found = language_id.identify(docs, language_id.fit(docs.where(F.col("lang") != left))).collect()
        assert len(found) == len(rows)
        lang = {r[0]: r[2] for r in rows}
        rejected = [r["rejected"] for r in found if lang[r["doc_id"]] == left]
        kept = [not r["rejected"] for r in found if lang[r["doc_id"]] != left]
        assert np.mean(rejected) > 0.95 and np.mean(kept) > 0.98


def test_languages_reject_what_none_of_them_reads_like(spark):
    # Made-up sentences of two languages, then random letters and a script that no model has seen.
    rng = random.Random(5)
    words = {"en": "the house and that river with some old trees near our town".split(), "de": "das haus und der fluss mit einigen alten bäumen nahe unserer stadt".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=80)), lang) for i, lang in enumerate(["en", "de"] * 100)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    letters = " ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=7)) for _ in range(80))
    strange = spark.createDataFrame([(900, letters, "en"), (901, "съешь ещё этих мягких булок " * 20, "en")], known.schema)
    models = language_id.fit(known)
    assert {r["doc_id"] for r in language_id.accepted(known.union(strange), models).collect()} == set(range(200))
    assert all(r["lang_pred"] == rows[r["doc_id"]][2] for r in language_id.identify(known, models).collect())
