"""Column functions: the year rule, instant parsing and headline cleaning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from newslens.functions.dates import parse_instant, utc_date, utc_hour, year_as_written
from newslens.functions.text import clean_tokens, normalize_label, strip_characters, tokenize


def test_year_as_written(spark):
    cases = [
        ("2022-09-23", 2022),
        ("2012-01-28T10:11:12", 2012),
        ("2019-05-01 08:00", 2019),
        ("2021-02-30", None),
        ("2019-13-01", None),
        ("23/09/2022", None),
        ("n/a", None),
        ("", None),
        (None, None),
        ("2020-02-29", 2020),
        ("2020-01-01x", None),
        ("2023-12-31T23:30:00-05:00", 2023),
    ]
    df = spark.createDataFrame(cases, "d string, want int")
    got = df.select("want", year_as_written("d").alias("y")).collect()
    assert [(r.want, r.y) for r in got] == [(w, w) for _, w in cases]


def test_parse_instant(spark):
    df = spark.createDataFrame(
        [
            ("2024-01-01T03:55:40Z",),
            ("2024-01-01T03:55:40.1234567Z",),
            ("2024-01-01T10:00:00-05:00",),
            ("2024-01-01T10:00:00+00:00",),
            ("2024-01-01 10:00:00Z",),
            ("2024-01-01T10:00:00",),
            ("Invalid Date",),
            ("2024-01-01T24:00:00Z",),
            (None,),
        ],
        "s string",
    )
    got = [r[0] for r in df.select(F.unix_micros(parse_instant("s"))).collect()]
    base = int(dt.datetime(2024, 1, 1, 3, 55, 40, tzinfo=dt.timezone.utc).timestamp()) * 10**6
    ten = int(dt.datetime(2024, 1, 1, 10, 0, 0, tzinfo=dt.timezone.utc).timestamp()) * 10**6
    assert got[0] == base
    assert got[1] == base + 123456
    assert got[2] == ten + 5 * 3600 * 10**6
    assert got[3] == ten
    assert got[4:] == [None] * 5


def test_utc_date_and_hour_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-01-01T02:30:00Z",)], "s string")
        row = df.select(utc_date(parse_instant("s")), utc_hour(parse_instant("s"))).first()
        assert row[0] == dt.date(2024, 1, 1) and row[1] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_strip_and_tokenize(spark):
    df = spark.createDataFrame(
        [
            ("The U.S. Vote: What's Next?",),
            ("10 Best Trips of 2021",),
            ("COVID-19 Cases - It's Over!",),
            ("",),
            ("   ",),
            (" lead  inner trailing  ",),
            ("no break",),
            (None,),
        ],
        "t string",
    )
    got = [r[0] for r in df.select(tokenize(strip_characters("t"))).collect()]
    assert got[0] == ["the", "us", "vote", "whats", "next"]
    assert got[1] == ["", "best", "trips", "of"]
    assert got[2] == ["covid", "cases", "", "its", "over!"]
    assert got[3] == [""]
    assert got[4] == []
    assert got[5] == ["", "lead", "", "inner", "trailing"]
    assert got[6] == ["no break"]
    assert got[7] is None
    cleaned = [r[0] for r in df.select(clean_tokens("t")).collect()]
    assert cleaned[0] == ["us", "vote", "whats", "next"]
    assert cleaned[1] == ["", "best", "trips"]
    assert cleaned[2] == ["covid", "cases", "", "over!"]


def test_cleaning_matches_spark_ml(spark, sf001):
    from pyspark.ml.feature import StopWordsRemover, Tokenizer

    archive = spark.read.parquet(f"{sf001}/news_archive.parquet")
    titles = archive.select(strip_characters("headline").alias("title")).where("title IS NOT NULL")
    extra = spark.createDataFrame(
        [("",), ("   ",), (" a  b  ",), (" x\ty\n",), ("It's WE'RE don't",)], "title string"
    ).select(strip_characters("title").alias("title"))
    rows = titles.unionByName(extra)
    ml = StopWordsRemover(inputCol="tk", outputCol="ml").transform(
        Tokenizer(inputCol="title", outputCol="tk").transform(rows)
    )
    mismatches = ml.where(~(F.col("ml") == clean_tokens("title"))).count()
    assert mismatches == 0


def test_normalize_label(spark):
    df = spark.createDataFrame([(" Politics ",), ("POLITICS",), ("food & drink ",)], "c string")
    assert [r[0] for r in df.select(normalize_label("c")).collect()] == [
        "POLITICS",
        "POLITICS",
        "FOOD & DRINK",
    ]


def test_stop_words_are_spark_defaults(spark):
    from pyspark.ml.feature import StopWordsRemover

    from newslens.functions.text import ENGLISH_STOP_WORDS

    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
