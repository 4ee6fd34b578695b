"""The stages keep clean documents, drop junk and leave one of each group of copies."""

import random

from corpus_pipeline import STAGES, run


def test_stages_on_made_up_documents(spark, tmp_path):
    rng = random.Random(2)
    words = {"en": "the of and house river with from stone bread".split(), "de": "der die und haus fluss mit von stein brot".split()}
    words = {lang: [a + b for a in own for b in own] for lang, own in words.items()}
    rows = []
    for i in range(240):
        lang = ("en", "de")[i % 2]
        rows.append((i, " ".join(rng.choices(words[lang], k=rng.randint(60, 200))), lang, "s", 1.5))
    clean = len(rows)
    rows += [(1000 + i, rows[0][1], "en", None, 1.5) for i in range(5)] + [rows[3]] * 2
    rows += [(2000, None, "en", "s", None), (2001, "", None, "s", None), (2002, "12 34 ### " * 80, "en", "s", None), (None, rows[1][1], "de", "s", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    left = docs
    for name, stage in STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns
        assert set(range(clean)) - {r["doc_id"] for r in left.collect()} == set(), name
    assert sorted(r["doc_id"] for r in left.collect()) == list(range(clean))
    pieces = run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in pieces} == set(range(clean))
    assert all(len(r["ids"]) == 4 * r["length"] for r in pieces)


def test_documents_without_language_labels(spark, tmp_path):
    rng = random.Random(4)
    words = "the of and house river with from stone bread old trees near our town people".split()
    texts = [" ".join(rng.choices([a + b for a in words for b in words], k=rng.randint(60, 300))) for _ in range(60)]
    rows = [(i, t, None, "s", 1.0) for i, t in enumerate([*texts, texts[5] * 400, "12 34 " * 80, None])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, length double").write.parquet(f"{tmp_path}/documents.parquet")
    assert set(range(60)) <= {r["doc_id"] for r in run(spark, str(tmp_path)).collect()} <= set(range(61))


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert run(spark, str(tmp_path)).count() == 0
