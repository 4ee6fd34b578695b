"""Ingest-run queries checked against plain-Python readings of the recorded responses."""

from __future__ import annotations

import json
import math
import os

import pandas as pd
import pytest

from newslens.plans import ingest
from newslens.sinks.snapshot import read_snapshot
from newslens.sources.newsapi import fetch_pages
from tests.conftest import bag


def _responses(folder):
    return pd.read_parquet(f"{folder}/api_responses.parquet")


def _listing(body):
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return None
    sources = doc.get("sources") if isinstance(doc, dict) else None
    return [s.get("id") if isinstance(s, dict) else None for s in sources] if isinstance(sources, list) else None


def _expected_status(r: pd.DataFrame):
    out = []
    for run, g in r.groupby("run_id"):
        ids = None
        for _, row in g[g.endpoint == "sources"].iterrows():
            if row.status == 200 and _listing(row.body) is not None:
                ids = _listing(row.body)
        if ids is None:
            out.append((int(run), 500, 0, 0, []))
            continue
        ok, failed = 0, []
        for b in range(0, len(ids), 20):
            joined = ",".join("" if x is None else x for x in ids[b : b + 20])
            ev = g[(g.endpoint == "everything") & (g.batch_id == b // 20)]
            if len(ev) == 0 or any(pd.isna(s) or s != 200 for s in ev.status):
                failed.append(joined)
            else:
                ok += 1
        code = 500 if ok == 0 else (201 if failed else 200)
        out.append((int(run), code, ok, len(failed), failed if code == 201 else []))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_ingest_status(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = ingest.ingest_status(spark, folder).collect()
    assert bag(got) == bag(_expected_status(_responses(folder)))


def test_pages_and_gaps(spark, sf001):
    r = _responses(sf001)
    pages, gaps = [], []
    for (run, batch), g in r[r.endpoint == "everything"].groupby(["run_id", "batch_id"]):
        run, batch = int(run), int(batch)
        total, ok, received = None, 0, 0
        for _, row in g.iterrows():
            if row.status == 200:
                ok += 1
                doc = json.loads(row.body)
                received += len(doc.get("articles") or [])
                if row.page == 1 and isinstance(doc.get("totalResults"), int):
                    total = doc["totalResults"]
                    last = min(math.ceil(total / 100), 5)
                    pages += [(run, batch, p) for p in range(2, last + 1)]
        gaps.append((run, batch, total, ok, received, None if total is None else total - received))
    assert bag(ingest.pages_to_fetch(spark, sf001).collect()) == bag(pages)
    assert bag(ingest.pagination_gap(spark, sf001).collect()) == bag(gaps)


def test_flatten_and_snapshot(spark, sf001):
    r = _responses(sf001)
    rows = []
    for _, row in r[(r.endpoint == "everything") & (r.status == 200)].iterrows():
        for pos, a in enumerate(json.loads(row.body).get("articles") or []):
            src = a.get("source") or {}
            rows.append(
                (int(row.response_id), int(row.run_id), pos, src.get("id"), src.get("name"))
                + tuple(a.get(k) for k in ("author", "title", "description", "url", "urlToImage", "publishedAt", "content"))
            )
    assert bag(ingest.flatten_responses(spark, sf001).collect()) == bag(rows)
    status = {int(run): code for run, code, *_ in _expected_status(r)}
    listed = r[r.endpoint == "sources"].groupby("run_id").requested_at.max()
    usable = [int(run) for run in listed.sort_values().index if status[int(run)] in (200, 201)]
    chosen = usable[-1]
    want = [t[3:] for t in rows if t[1] == chosen]
    got = ingest.feed_snapshot_from_responses(spark, sf001).collect()
    assert bag(got) == bag(want)


def test_fetch_with_injected_transport(spark):
    # Made-up transport for the test: batch "bad" fails in transport, the rest answer 200.
    def transport(sources, page):
        if sources == "bad":
            return None, None, "ETIMEDOUT"
        return 200, json.dumps({"status": "ok", "totalResults": 1, "articles": []}), None

    requests = spark.createDataFrame(
        [(1, 0, "a,b", 1), (1, 1, "bad", 1), (1, 2, "c", 2)], "run_id long, batch_id int, sources string, page int"
    )
    got = {r.sources: (r.status, r.error) for r in fetch_pages(requests, transport, concurrency=2).collect()}
    assert got == {"a,b": (200, None), "bad": (None, "ETIMEDOUT"), "c": (200, None)}


def test_live_ingest_with_injected_transports(spark, tmp_path):
    from newslens.plans.ingest import run_ingest
    from newslens.sinks.snapshot import read_snapshot

    ids = [f"pub-{i:02d}" for i in range(45)]  # made-up publisher ids: three batches

    def listing(country):
        return 200, json.dumps({"status": "ok", "sources": [{"id": i, "name": i.upper()} for i in ids]}), None

    def articles(sources, page):
        if sources.startswith("pub-20"):
            return 429, '{"status": "error", "code": "rateLimited"}', None
        first = sources.split(",")[0]
        docs = [
            {"source": {"id": first, "name": None}, "title": f"{first} p{page} n{n}", "url": f"u/{first}/{page}/{n}"}
            for n in range(2)
        ]
        return 200, json.dumps({"status": "ok", "totalResults": 150, "articles": docs}), None

    record = str(tmp_path / "record")
    store = str(tmp_path / "snapshot")
    status = run_ingest(spark, 7, listing, articles, record, store, max_pages=5).first()
    assert (status.status_code, status.ok_batches, status.failed_batches) == (201, 2, 1)
    assert status.failed_sources == [",".join(ids[20:40])]
    snap = read_snapshot(spark, store)
    # batches 0 and 2 succeed on page 1 and page 2 (150 results, 100 per page): 2 pages x 2 articles each
    assert snap.count() == 8
    assert {r.publishedAt for r in snap.collect()} == {None}
    # a rerun of the recorded run repeats no request
    def refuse(*_):
        raise AssertionError("request repeated")

    again = run_ingest(spark, 7, refuse, refuse, record, store, max_pages=5).first()
    assert again.status_code == 201


def test_live_ingest_resumes_after_a_stop(spark, tmp_path):
    import pytest

    from newslens.plans.ingest import run_ingest
    from newslens.sinks.snapshot import read_snapshot

    # Made-up publisher ids and API answers for the test: two batches.
    ids = [f"pub-{i:02d}" for i in range(25)]

    def listing(country):
        return 200, json.dumps({"status": "ok", "sources": [{"id": i} for i in ids]}), None

    def articles(sources, page):
        docs = [{"source": {"id": sources[:6]}, "title": f"p{page}", "url": f"u/{sources[:6]}/{page}"}]
        return 200, json.dumps({"status": "ok", "totalResults": 250, "articles": docs}), None

    def stop_after_first_pages(sources, page):
        if page > 1:
            raise RuntimeError("stopped")  # the process dies after recording page one
        return articles(sources, page)

    def later_pages_only(sources, page):
        assert page > 1, "page one requested twice"
        return articles(sources, page)

    record, store = str(tmp_path / "record"), str(tmp_path / "snapshot")
    with pytest.raises(Exception):
        run_ingest(spark, 3, listing, stop_after_first_pages, record, store, max_pages=5)
    status = run_ingest(spark, 3, listing, later_pages_only, record, store, max_pages=5).first()
    assert (status.status_code, status.ok_batches, status.failed_batches) == (200, 2, 0)
    # 250 results at 100 per page: pages 1 to 3 for each of the two batches
    assert read_snapshot(spark, store).count() == 6


def test_failed_listing_keeps_snapshot(spark, tmp_path):
    from newslens.plans.ingest import run_ingest
    from newslens.sinks.snapshot import read_snapshot

    # Made-up API answers for the test: one publisher, one article.
    def ok_listing(country):
        return 200, json.dumps({"status": "ok", "sources": [{"id": "a"}]}), None

    def articles(sources, page):
        return 200, json.dumps({"status": "ok", "totalResults": 1, "articles": [{"source": {"id": "a"}, "title": "t", "url": "u"}]}), None

    record, store = str(tmp_path / "record"), str(tmp_path / "snapshot")
    run_ingest(spark, 1, ok_listing, articles, record, store)
    failed = run_ingest(spark, 2, lambda c: (None, None, "ECONNRESET"), articles, record, store).first()
    assert failed.status_code == 500
    assert [r.url for r in read_snapshot(spark, store).collect()] == ["u"]


def test_old_run_never_replaces_a_newer_snapshot(spark, tmp_path):
    from newslens.plans.ingest import run_ingest
    from newslens.sinks.snapshot import read_snapshot

    # Made-up API answers for the test: each run delivers its own article.
    def listing(country):
        return 200, json.dumps({"status": "ok", "sources": [{"id": "a"}]}), None

    def article(url):
        body = {"status": "ok", "totalResults": 1, "articles": [{"source": {"id": "a"}, "title": "t", "url": url}]}
        return lambda sources, page: (200, json.dumps(body), None)

    record, store = str(tmp_path / "record"), str(tmp_path / "snapshot")
    for run, url in ((7, "old"), (8, "new"), (7, "old")):
        run_ingest(spark, run, listing, article(url), record, store)
    assert [r.url for r in read_snapshot(spark, store).collect()] == ["new"]


def test_failed_requests_are_sent_again_within_the_quota(spark, tmp_path):
    # Made-up publishers and answers for the test: five batches, of which two fail at first.
    ids = [f"pub-{i:02d}" for i in range(100)]
    record, store = str(tmp_path / "record"), str(tmp_path / "snapshot")

    def listing(country):
        return 200, json.dumps({"status": "ok", "sources": [{"id": i} for i in ids]}), None

    def answer(failing):
        def articles(sources, page):
            first = sources[:6]
            if first in failing:
                return 500, "<html>", None
            body = {"status": "ok", "totalResults": 1, "articles": [{"source": {"id": first}, "title": "t", "url": first}]}
            return 200, json.dumps(body), None

        return articles

    def sent():
        return ingest.IngestRecord(spark, record).responses().count()

    # The listing and three of five batches are all that the quota allows.
    status = ingest.run_ingest(spark, 5, listing, answer({"pub-20", "pub-40"}), record, store, quota=4).first()
    assert (status.status_code, status.ok_batches, status.failed_batches) == (201, 1, 4) and sent() == 4
    with pytest.raises(RuntimeError):
        ingest.run_ingest(spark, 6, listing, answer(()), record, store, quota=4)
    assert ingest.resend_open_requests(spark, answer(()), record, store, quota=4).count() == 0 and sent() == 4

    plan = ingest.resend_open_requests(spark, answer({"pub-40"}), record, store, quota=7).collect()
    assert sorted((r.batch_id, r.reason) for r in plan) == [(1, "failed"), (2, "failed"), (3, "missing")] and sent() == 7
    ingest.resend_open_requests(spark, answer(()), record, store)
    assert sent() == 9
    assert ingest.run_ingest(spark, 5, None, None, record, store).first().status_code == 200
    assert sorted(r.url for r in read_snapshot(spark, store).collect()) == ["pub-00", "pub-20", "pub-40", "pub-60", "pub-80"]
    rows = ingest.IngestRecord(spark, record).responses().collect()
    assert len({r.response_id for r in rows}) == len(rows) == 9


def _batches(r: pd.DataFrame):
    out = {}
    for run, g in r[r.endpoint == "sources"].groupby("run_id"):
        for _, row in g.iterrows():
            ids = _listing(row.body) if row.status == 200 else None
            if ids is not None:
                out[int(run)] = (row.requested_at, ids)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_batches_failures_and_directory_changes(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    r = _responses(folder)
    listings = _batches(r)
    batches, failed = [], []
    for run, (_, ids) in listings.items():
        for b in range(0, len(ids), 20):
            joined = ",".join("" if x is None else x for x in ids[b : b + 20])
            batches.append((run, b // 20, joined))
            ev = r[(r.run_id == run) & (r.endpoint == "everything") & (r.batch_id == b // 20)]
            bad = ev[ev.status.isna() | (ev.status != 200)]
            if len(ev) == 0:
                failed.append((run, b // 20, joined, None, None))
            elif len(bad):
                first = bad.sort_values(["page", "status"], na_position="first").iloc[0]
                status = None if pd.isna(first.status) else int(first.status)
                failed.append((run, b // 20, joined, int(first.page), status))
    assert bag(ingest.source_batches(spark, folder).collect()) == bag(batches)
    assert bag(ingest.failed_batches(spark, folder).collect()) == bag(failed)
    ordered = sorted(listings.items(), key=lambda kv: (kv[1][0], kv[0]))
    changes = []
    for (_, (_, prev)), (run, (_, cur)) in zip(ordered, ordered[1:]):
        p, c = {x for x in prev if x is not None}, {x for x in cur if x is not None}
        changes += [(run, x, "added") for x in c - p] + [(run, x, "removed") for x in p - c]
    assert bag(ingest.source_directory_changes(spark, folder).collect()) == bag(changes)


def test_every_archive_line_is_a_row_or_quarantined(spark, tmp_path):
    from newslens.sources.json_files import read_archive_json

    # Made-up lines: two records, and junk that starts like one.
    good = ['{"link":"a"}', '{"link":"b","headline":"x"}']
    junk = ["{}{}", '{"link":"a"} tail', '{"link":"a"}}', "not json", "[1]"]
    (tmp_path / "archive.json").write_text("\n".join(good + junk))
    rows = read_archive_json(spark, str(tmp_path / "archive.json"), str(tmp_path / "bad")).collect()
    assert sorted(r["link"] for r in rows) == ["a", "b"]
    assert sorted(r["line"] for r in spark.read.json(str(tmp_path / "bad")).collect()) == sorted(junk)


def test_snapshot_is_empty_without_a_usable_run(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    good = ingest.feed_snapshot_from_responses(spark, sf001, store)
    assert good.count() > 0
    failed = spark.read.parquet(f"{sf001}/api_responses.parquet").where("endpoint = 'sources'").selectExpr(
        "response_id", "run_id", "requested_at", "endpoint", "batch_id", "page", "500 status", "body", "error"
    )
    failed.write.parquet(str(tmp_path / "in" / "api_responses.parquet"))
    after = ingest.feed_snapshot_from_responses(spark, str(tmp_path / "in"), store)
    assert after.count() == 0 and after.columns == good.columns


def test_requests_are_answered_from_the_record(spark, sf001):
    r = _responses(sf001)
    first = {(int(run), b): ids[20 * b : 20 * b + 20] for run, (_, ids) in _batches(r).items() for b in range(-(-len(ids) // 20))}
    pages = {(int(p.run_id), int(p.batch_id), int(p.page)) for p in ingest.pages_to_fetch(spark, sf001).collect()}
    recorded = {(int(x.run_id), int(x.batch_id), int(x.page)): x for x in r[r.endpoint == "everything"].itertuples()}
    got = ingest.fetch_article_batches(spark, sf001).collect()
    assert {(x.run_id, x.batch_id, x.page) for x in got} == {(*key, 1) for key in first} | pages and len(got) == len(first) + len(pages)
    for x in got:
        known = recorded.get((x.run_id, x.batch_id, x.page))
        assert x.sources == ",".join(i or "" for i in first[x.run_id, x.batch_id])
        if known is None:
            assert (x.status, x.body, x.error) == (None, None, "no recorded response")
        else:
            assert (x.status, x.body) == (None if pd.isna(known.status) else int(known.status), known.body)
