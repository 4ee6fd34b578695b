"""Known credentials against their plain patterns; random strings against ordinary ones. All of them are made up."""

import hashlib
import random
import re
import string

import numpy as np
from pyspark.sql import functions as F

from newslens.llm import secret_scan

WORDS = "the river bridge was closed after heavy rain and many people walked home along the Old Mill road 25 minutes in 2024".split()


def plain_spans(text):
    assign = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kept = lambda m, kind: len(m[2]) >= 6 if kind == "assign" else len(m[0]) >= {"access": 20, "hex": 24}[kind]
    patterns = {"assign": assign, "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
    spans = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, text) if kept(m, kind)]
    return ",".join(s for _, _, s in sorted(spans))


def test_known_forms_match_plain_patterns(spark, tmp_path):
    rng = random.Random(2)
    parts = ["password", "ToKeN", "api_key", "APIKEY", "secret", "ſecret", "toKen", '"', "'", " ", ":", "=", "é", "\n", "AKIA", "AKIAAKIA", "Z9Q1" * 4, "ab12", "0f" * 9, "x.y-z", "日本", "/", "_"]
    texts = [None, "", "token: ab password=secret=abcdef", "password: token: abcdefgh"] + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(400)]
    texts.append("ab12" * 20000 + " word" * 20000)
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "secret=abcdef", None), (2, texts[2], "x")]
    spark.createDataFrame(rows, "doc_id long, text string, known string").write.parquet(f"{tmp_path}/documents.parquet")
    got = secret_scan.document_secrets(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for r in got:
        expected = plain_spans("secret=abcdef" if r["doc_id"] is None else texts[r["doc_id"]] or "")
        assert r["base_sha256"] == hashlib.sha256(expected.encode()).hexdigest()
        assert (r["n_assign"], r["n_access"], r["n_hex"]) == tuple(expected.count(k) for k in ("assign:", "access:", "hex:"))
        assert set(filter(None, expected.split(","))) <= set(r["spans"].split(","))


def test_random_strings_are_told_from_ordinary_ones(spark):
    rng = random.Random(3)
    alphabets = [string.ascii_letters + string.digits, string.ascii_uppercase + "234567", "0123456789ABCDEF", string.ascii_lowercase + string.digits]
    names = ["ArchiveOfTheOldRiverBridge2024", "people-walked-home-along-the-road-25", "closedAfterHeavyRain12minutes", "MANYPEOPLEWALKEDHOME25", "riverbridge2024closedagain", "1234567890123456"]
    rows = []
    for i in range(400):
        words = rng.choices(WORDS, k=300)
        if i % 4 == 0:
            words[50] = "".join(rng.choices(alphabets[i // 4 % 4], k=rng.randint(24, 60)))
        words[150] = rng.choice(names)
        rows.append((i, " ".join(words)))
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).where(F.size("random") > 0).collect()
    secrets = {i for i in range(400) if i % 4 == 0}
    hit = {r["doc_id"] for r in found}
    assert len(hit & secrets) >= 90 and len(hit - secrets) <= 0.1 * len(hit)
    for r in found:
        for s in r["random"]:
            if r["doc_id"] in secrets:
                assert " " not in rows[r["doc_id"]][1][s["start"] : s["end"]]


def test_battery_separates_random_symbols_from_skewed_ones():
    rng = np.random.default_rng(1)
    even, skewed = rng.integers(0, 16, (500, 40)), np.minimum(rng.geometric(0.3, (500, 40)), 15)
    rising = np.sort(rng.integers(0, 16, (500, 40)), axis=1)
    median = lambda values: np.median(secret_scan.strangeness(values, "hex"))
    assert median(even) < 4 < 20 < min(median(skewed), median(rising))


def test_false_finds_are_limited_per_length():
    code = lambda length, step: secret_scan._code(3, length, step)
    ordinary = {code(0, 2): 50, code(0, 40): 950, code(3, 60): 1000}
    strings = {code(0, 2): 30, code(0, 40): 70, code(3, 2): 5, code(3, 60): 95}
    # A twentieth of ordinary short strings looks as random as 30 of 100 do; among long ones none does.
    assert secret_scan.random_limits(strings, ordinary, 0.05) == {(3, 3): 2}
    assert secret_scan.random_limits(strings, ordinary, 0.2) == {(3, 0): 2, (3, 3): 2}
    assert secret_scan.random_limits(strings, {}, 0.05) == {}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert secret_scan.find_secrets(docs).count() == 0


def test_all_ordinary_text_is_compared():
    # Made-up prose of 8,000 letters in two texts; a stretch never runs from one text into the next.
    texts = ["some words " * 700, "more word " * 125]
    letters = [sum(c.isalpha() for c in text) for text in texts]
    counts = secret_scan.ordinary_text(texts)
    for length, n in enumerate(secret_scan.LENGTHS):
        first = secret_scan._code(secret_scan.KINDS.index("random-base64"), length, 0)
        assert counts[first : first + secret_scan.TOP + 1].sum() == sum(k // n for k in letters)
