"""Feed-history jobs checked against pandas readings of the feed."""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import functions as F

from newslens.operators.feed import latest_articles
from newslens.plans import agencies, feed
from newslens.sinks.article_table import merge_feed_into
from newslens.sources.tables import read_feed
from tests.conftest import bag

INSTANT = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")


def _instant(s):
    if not isinstance(s, str) or not INSTANT.match(s) or s.endswith("\n"):
        return None
    head, frac_zone = s[:19], s[19:]
    frac = ""
    if frac_zone.startswith("."):
        digits = re.match(r"\.(\d+)", frac_zone).group(1)
        frac, frac_zone = "." + digits[:6].ljust(6, "0"), frac_zone[1 + len(digits):]
    zone = "+00:00" if frac_zone == "Z" else frac_zone
    try:
        return pd.Timestamp(head + frac + zone).tz_convert("UTC")
    except ValueError:
        return None


def _feed(folder):
    return pd.read_parquet(f"{folder}/feed_articles.parquet")


def test_incremental_merge_equals_all_at_once(spark, sf001, tmp_path):
    rows = read_feed(spark, sf001)
    fetches = sorted(r[0] for r in rows.select(F.unix_micros("fetched_at")).distinct().collect())
    store = str(tmp_path / "articles")
    merge_feed_into(rows, store, upto_micros=fetches[len(fetches) // 3])
    first_files = set(spark.read.parquet(store).inputFiles())
    merge_feed_into(rows, store, upto_micros=fetches[2 * len(fetches) // 3])
    merge_feed_into(rows, store)
    again = merge_feed_into(rows, store)  # rerun: nothing new to apply
    want = latest_articles(rows)
    assert bag(again.collect()) == bag(want.collect())
    # Later merges rewrite only the partitions they touch: older ones keep their files.
    assert first_files & set(spark.read.parquet(store).inputFiles())
    # A merge that stopped before it was noted down is run again.
    spark.createDataFrame([(f,) for f in fetches[:5]], "fetch BIGINT").write.mode("overwrite").parquet(f"{store}-fetches")
    assert bag(merge_feed_into(rows, store).collect()) == bag(want.collect())


def test_late_fetches_are_merged_by_their_time(spark, sf001, tmp_path):
    rows = read_feed(spark, sf001)
    fetches = sorted(r[0] for r in rows.select(F.unix_micros("fetched_at")).distinct().collect())
    day = F.unix_micros("fetched_at")
    store = str(tmp_path / "articles")
    merge_feed_into(rows.where(day.isin(fetches[1::2])), store)  # every other fetch arrives first
    merge_feed_into(rows.where(day.isin(fetches[::4])), store)
    late = merge_feed_into(rows, store)
    assert bag(late.collect()) == bag(latest_articles(rows).collect())


def test_latest_articles_take_one_shuffle(spark, sf001):
    plan = latest_articles(read_feed(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_latest_versions_and_counts(spark, sf001):
    f = _feed(sf001)
    f = f[f.url.notna()]
    got = {r.url: r for r in feed.latest_feed_articles_all_at_once(spark, sf001).collect()}
    assert len(got) == f.url.nunique()
    for url, g in f.groupby("url"):
        r = got[url]
        assert r.fetch_count == g.fetched_at.nunique()
        newest = g[g.fetched_at == g.fetched_at.max()]
        if len(newest.drop_duplicates()) == 1:
            assert r.title == newest.title.iloc[0] or (r.title is None and pd.isna(newest.title.iloc[0]))


def test_snapshot_diff(spark, sf001):
    f = _feed(sf001)
    snaps = {}
    for ts, g in f.groupby("fetched_at"):
        snaps[ts] = set(g.url.dropna())
    want, prev = [], set()
    for ts in sorted(snaps):
        cur = snaps[ts]
        want.append((ts.tz_convert("UTC").tz_localize(None).to_pydatetime(), len(cur), len(cur - prev), len(cur & prev), len(prev - cur)))
        prev = cur
    assert bag(feed.feed_snapshot_diff(spark, sf001).collect()) == bag(want)


def test_late_articles_and_latency(spark):
    for folder in _odd_and_small():
        _check_late_and_latency(spark, folder)


def _check_late_and_latency(spark, sf001):
    f = _feed(sf001)
    f = f[f.url.notna()]
    firsts = {}
    for url, g in f.groupby("url"):
        first = g[g.fetched_at == g.fetched_at.min()]
        # Ties: greatest publishedAt, then greatest source_id, nulls lowest.
        row = first.sort_values(["publishedAt", "source_id"], na_position="first").iloc[-1]
        firsts[url] = (row.source_id, _instant(row.publishedAt), g.fetched_at.min())
    late = {u for u, (_, p, ff) in firsts.items() if p is not None and (ff - p).total_seconds() > 48 * 3600}
    assert {r.url for r in feed.late_articles(spark, sf001).collect()} == late
    groups = {}
    for _, (sid, p, ff) in firsts.items():
        if p is not None:
            groups.setdefault(sid, []).append(math.floor((ff - p).total_seconds()))
    want = []
    for sid, ds in groups.items():
        ds.sort()
        n = len(ds)
        want.append((sid, n, ds[math.ceil(0.5 * n) - 1], ds[math.ceil(0.9 * n) - 1], ds[-1]))
    assert bag(feed.publish_to_fetch_latency(spark, sf001).collect()) == bag(want)


def test_rolling_average_fills_gaps(spark, sf001):
    rows = feed.publisher_rolling_7day(spark, sf001)
    daily = feed.articles_per_publisher_day(spark, sf001).where("source_id IS NOT NULL")
    assert rows.agg(F.sum("articles")).first()[0] == daily.agg(F.sum("articles")).first()[0]
    spans = rows.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("n"), F.datediff(F.max("pub_date"), F.min("pub_date")).alias("d")
    )
    assert spans.where("n != d + 1").count() == 0


def _sources(folder):
    return pd.read_parquet(f"{folder}/news_sources.parquet")


def _ts(v):
    return v.tz_convert("UTC").tz_localize(None).to_pydatetime()


def _odd_and_small():
    import os

    return [os.path.join(os.environ["TEST_DATA_DIR"], s) for s in ("sf0.01", "odd")]


def test_publisher_day_and_hour(spark):
    for folder in _odd_and_small():
        days, hours = {}, {}
        for row in _feed(folder).itertuples(index=False):
            ts = _instant(row.publishedAt)
            if row.url is None or ts is None:
                continue
            days.setdefault((row.source_id, ts.date()), set()).add(row.url)
            hours.setdefault((row.source_id, ts.hour), set()).add(row.url)
        want_day = [(k[0], k[1], len(v)) for k, v in days.items()]
        want_hour = [(k[0], k[1], len(v)) for k, v in hours.items()]
        assert bag(feed.articles_per_publisher_day(spark, folder).collect()) == bag(want_day)
        assert bag(feed.publisher_hour_of_day(spark, folder).collect()) == bag(want_hour)


def test_feed_validation(spark):
    from newslens.plans import archive

    for folder in _odd_and_small():
        f = _feed(folder)
        known = set(_sources(folder).id)
        want = []
        for row in f.itertuples(index=False):
            ts = _instant(row.publishedAt)
            checks = [
                ("null_url", row.url is None),
                ("removed", row.title == "[Removed]"),
                ("bad_published_at", ts is None),
                ("future_published_at", ts is not None and ts > row.fetched_at),
                ("unknown_source", row.source_id is not None and row.source_id not in known),
            ]
            want += [(row.url, _ts(row.fetched_at), row.source_id, name) for name, bad in checks if bad]
        assert bag(archive.feed_validation(spark, folder).collect()) == bag(want)


def test_history_country_and_names(spark):
    from tests.conftest import duck

    for folder in _odd_and_small():
        con = duck(folder)
        latest = """
          WITH ranked AS (
            SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC,
                title DESC NULLS LAST, content DESC NULLS LAST, description DESC NULLS LAST,
                author DESC NULLS LAST, source_name DESC NULLS LAST, source_id DESC NULLS LAST,
                publishedAt DESC NULLS LAST, urlToImage DESC NULLS LAST) AS rn
            FROM feed_articles WHERE url IS NOT NULL)
          SELECT * FROM ranked WHERE rn = 1"""
        year = "CAST(year(try_strptime(nullif(regexp_extract({c}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})(T| |$)', 1), ''), '%Y-%m-%d')) AS INTEGER)"
        history = f"""
          WITH l AS ({latest}),
          a AS (SELECT max(date) AS date FROM news_archive WHERE link IS NOT NULL GROUP BY link
                UNION ALL SELECT date FROM news_archive WHERE link IS NULL),
          u AS (SELECT source_name, {year.format(c='publishedAt')} AS y FROM l
                UNION ALL SELECT 'HuffPost', {year.format(c='date')} FROM a)
          SELECT source_name, y, COUNT(*) FROM u GROUP BY ALL"""
        assert bag(agencies.agency_report_history(spark, folder).collect()) == bag(con.execute(history).fetchall())
        country = f"""
          WITH l AS ({latest})
          SELECT s.country, s.category, COUNT(*) FROM l LEFT JOIN news_sources s ON l.source_id = s.id
          GROUP BY ALL"""
        assert bag(feed.articles_by_source_country(spark, folder).collect()) == bag(con.execute(country).fetchall())
        names = """
          WITH p AS (SELECT source_id, source_name, COUNT(*) AS rows FROM feed_articles
                     WHERE source_id IS NOT NULL GROUP BY ALL),
          d AS (SELECT p.*, s.name AS directory_name FROM p LEFT JOIN news_sources s ON p.source_id = s.id),
          f AS (SELECT source_id, COUNT(*) AS n,
                       bool_or(directory_name IS NULL OR source_name IS DISTINCT FROM directory_name) AS differs
                FROM d GROUP BY source_id)
          SELECT d.source_id, d.source_name, d.directory_name, d.rows FROM d JOIN f USING (source_id)
          WHERE f.n >= 2 OR f.differs"""
        assert bag(feed.source_name_variants(spark, folder).collect()) == bag(con.execute(names).fetchall())


def test_title_edits(spark):
    for folder in _odd_and_small():
        f = _feed(folder)
        f = f[f.url.notna()]
        want = []
        for url, g in f.groupby("url"):
            titles = {}
            for ts, t in zip(g.fetched_at, g.title):
                if t is not None and not (isinstance(t, float)):
                    titles[ts] = max(titles.get(ts) or t, t)
                else:
                    titles.setdefault(ts, None)
            prev = None
            for i, ts in enumerate(sorted(titles)):
                if i and titles[ts] != prev:
                    want.append((url, _ts(ts), prev, titles[ts]))
                prev = titles[ts]
        assert bag(feed.feed_title_edits(spark, folder).collect()) == bag(want)
