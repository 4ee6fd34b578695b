"""Articles with the most similar headlines, by cosine similarity of rare shared words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.session import broadcast_if_small, materialize

#: About how many archive articles are compared with the new ones in one go.
BLOCK_LINKS = 20_000
#: Up to this many pairs of articles are scored at once.
PAIRS_AT_ONCE = 4_000_000


def best_matches(links: pa.Table, articles: pa.Table, n: int) -> pa.Table:
    """(url, id, score): for each of ``articles`` the ``n`` best of ``links``, ties to smaller ids.

    ``links`` holds (id, link_length, words) and ``articles`` (url, url_length, words); ``words`` are
    structs of a word's number and its squared weight.
    """
    ids, link_lengths = links["id"].to_numpy(), links["link_length"].to_numpy()
    url_lengths = articles["url_length"].to_numpy()

    def occurrences(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lists = table["words"].combine_chunks()
        flat = lists.flatten()
        return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), flat.field("word_id").to_numpy(), flat.field("square").to_numpy()

    url, url_words, _ = occurrences(articles)
    order = np.argsort(url_words, kind="stable")
    url, url_words = url[order], url_words[order]
    link, link_words, squares = occurrences(links)
    first = np.searchsorted(url_words, link_words)
    shared = np.searchsorted(url_words, link_words, side="right") - first

    best = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]  # url, id, score
    step = max(1, PAIRS_AT_ONCE // max(1, len(url_lengths)))
    for start in range(0, len(ids), step):
        a, b = np.searchsorted(link, [start, start + step])
        times = shared[a:b]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        pair = np.repeat(link[a:b] - start, times) * len(url_lengths) + url[np.repeat(first[a:b], times) + nth]
        sums = np.bincount(pair, np.repeat(squares[a:b], times))
        found = np.flatnonzero(sums)
        at, of = found // max(1, len(url_lengths)) + start, found % max(1, len(url_lengths))
        scores = np.round(sums[found] / (url_lengths[of] * link_lengths[at]), 6)
        of, number, scores = (np.concatenate(both) for both in zip(best, (of, ids[at], scores)))
        order = np.lexsort((number, -scores, of))
        of, number, scores = of[order], number[order], scores[order]
        place = np.arange(len(of)) - np.searchsorted(of, of)
        kept = (place < n) & (scores > 0)
        best = [of[kept], number[kept], scores[kept]]
    return pa.table({"url": articles["url"].combine_chunks().take(pa.array(best[0])), "id": best[1], "score": best[2]})


def related_articles(new: DataFrame, archive: DataFrame, n: int = 5) -> DataFrame:
    """(url, rank, link, score): for each new article the ``n`` archive articles most like it.

    ``new`` holds (url, tokens) and ``archive`` (link, tokens), several rows per
    article allowed. A word weighs ln((N + 1) / (df + 1)) for N links of which df
    have it. Articles without a shared word of positive weight give no row.

    The new articles are expected to be few. The archive is dealt out in blocks, and each
    block meets all new articles. Only the best ``n`` of a block leave it, so the many pairs that
    share a common word are never stored.
    """
    tokens = F.array_distinct(F.flatten(F.collect_set("tokens"))).alias("tokens")
    # Numbers follow the order of the links, so they settle ties.
    links = archive.where(F.col("link").isNotNull()).groupBy("link").agg(tokens).orderBy("link")
    links = materialize(links.withColumn("id", F.monotonically_increasing_id()))
    total = links.count()
    words = links.select("id", F.explode("tokens").alias("word"))
    square = F.pow(F.log(F.lit(total + 1.0) / (F.coalesce("df", F.lit(0)) + 1)), F.lit(2)).alias("square")
    frequency = words.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    frequency = materialize(frequency.withColumn("word_id", F.monotonically_increasing_id()))

    asked = new.where(F.col("url").isNotNull()).select("url", F.explode("tokens").alias("word")).distinct()
    weighed = materialize(asked.join(broadcast_if_small(frequency), "word", "left").select("url", "word", "word_id", square))
    known = frequency.join(weighed.select("word", F.lit(True).alias("asked")).distinct(), "word", "left")
    known = broadcast_if_small(materialize(known.select("word", "word_id", square, "asked")))

    listed = lambda wanted: F.collect_list(F.when(wanted & (F.col("square") > 0), F.struct("word_id", "square"))).alias("words")
    articles = weighed.groupBy("url").agg(F.sqrt(F.sum("square")).alias("url_length"), listed(F.col("word_id").isNotNull()))
    sets = words.join(known, "word").groupBy("id").agg(F.sqrt(F.sum("square")).alias("link_length"), listed(F.col("asked")))

    blocks = F.lit(max(1, -(-total // BLOCK_LINKS)))
    dealt = sets.where(F.size("words") > 0).withColumn("block", F.pmod(F.xxhash64("id"), blocks))
    everywhere = articles.where(F.size("words") > 0).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks.cast("long") - 1)))
    matches = dealt.groupBy("block").cogroup(everywhere.groupBy("block")).applyInArrow(
        lambda some, articles: best_matches(some, articles, n), "url string, id long, score double"
    )
    best = Window.partitionBy("url").orderBy(F.desc("score"), "id")
    ranked = matches.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return ranked.join(links.select("id", "link"), "id").select("url", "rank", "link", "score")
