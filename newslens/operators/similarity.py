"""Near-duplicate headlines: exact Jaccard similarity joins and connected components.

Candidate pairs come from prefix filtering, which is exact for a Jaccard
threshold ``t``: order every token set by (document frequency, token), keep
the first ``|s| - ceil(t * |s|) + 1`` tokens; any two sets with Jaccard at
least ``t`` share a token in those prefixes. Common vocabulary still fills posting lists
as headlines grow in number, so sets are joined on several prefix tokens at once (see
:func:`candidate_pairs`), which keeps the join exact. A length filter in the join
drops pairs whose sizes alone rule the threshold out, and every candidate is
verified exactly. Links whose token sets are identical are collapsed to one
node first (they are trivially joined), so copies never produce pairs.

Components are found by iterative minimum-label propagation with label
jumping over the verified edges, checkpointing each round to cut the lineage.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.session import broadcast_if_small, materialize, store


#: Over how many places the nodes with one label are spread.
LABEL_SLICES = 32
#: Up to this many tokens a set has few enough keys of three tokens (35 at a threshold of 0.8).
SHORT_SET = 24


def _ratio(threshold: float) -> tuple[int, int]:
    frac = Fraction(threshold).limit_denominator(10_000)
    return frac.numerator, frac.denominator


def prefix_length(size: F.Column, threshold: float) -> F.Column:
    """|s| - ceil(t * |s|) + 1, in integer arithmetic."""
    num, den = _ratio(threshold)
    return size - F.floor((size * num + (den - 1)) / den) + 1


def _extended(level: DataFrame, more: int) -> DataFrame:
    """Adds to each key one later token of its set's prefix made ``more`` tokens longer."""
    end = F.least(F.col("p1") + more, "n")
    later = level.where(F.col("last") < end).withColumn("next", F.explode(F.sequence(F.col("last") + 1, end)))
    key = F.xxhash64("key", F.element_at("o", F.col("next")))
    return later.select("node", "n", "p1", "o", key.alias("key"), F.col("next").alias("last"))


def candidate_pairs(
    sets: DataFrame, threshold: float, hot_postings: int = 5000, max_key_tokens: int = 3, short: int = SHORT_SET
) -> DataFrame:
    """Pairs (a, b), a < b, of node ids among which are all those with Jaccard >= ``threshold``.

    ``sets`` holds (node, tokens) with distinct tokens per node. No pair is missed
    when any two similar sets share at least ``max_key_tokens`` tokens;
    :func:`near_duplicate_groups` derives that bound from its smallest set size.

    Candidates share a key: the hash of a few tokens taken in the global order.
    If two sets share at least k tokens, their first k common tokens all lie in
    both prefixes extended by k - 1 tokens, so two similar sets always meet on the
    key made of their first common tokens.

    Sets of at most ``short`` tokens have few such keys and use ``max_key_tokens``
    tokens in each: a vocabulary grows much more slowly than the number of
    headlines, so sets that share only one or two rare words become ever more.
    Longer sets would have too many keys. Theirs start with one token, and only
    keys held by more than ``hot_postings`` prefixes are extended, token by token. Sets
    that may be similar to a longer one have keys of both sorts.
    """
    return _candidates(rarest_first(sets), threshold, hot_postings, max_key_tokens, short)


def rarest_first(sets: DataFrame) -> DataFrame:
    """(node, o): every token of (node, tokens) as a number, the rarest first.

    Numbers take far less room than words wherever the sets are stored or sent, and their order is the global one.
    """
    exploded = sets.select("node", F.explode("tokens").alias("token"))
    by_rarity = exploded.groupBy("token").count().orderBy("count", "token")
    numbers = store(by_rarity.select("token", F.monotonically_increasing_id().alias("number")))
    numbered = exploded.join(broadcast_if_small(numbers), "token").groupBy("node").agg(F.array_sort(F.collect_list("number")).alias("o"))
    return store(numbered)


def _candidates(ordered: DataFrame, threshold: float, hot_postings: int, max_key_tokens: int, short: int = SHORT_SET) -> DataFrame:
    num, den = _ratio(threshold)
    first = prefix_length(F.size("o"), threshold).cast("int")
    prefixes = ordered.select(
        "node", F.size("o").alias("n"), first.alias("p1"), F.slice("o", F.lit(1), first + max_key_tokens - 1).alias("o")
    )
    start = prefixes.withColumns({"key": F.lit(0).cast("long"), "last": F.lit(0)})

    keys = start.where(F.col("n") <= short)
    for more in range(max_key_tokens):
        keys = _extended(keys, more)
    keys = keys.select("node", "n", "key")

    level = _extended(start.where(F.col("n") * den > short * num), 0)
    for more in range(1, max_key_tokens):
        postings = level.groupBy("key").agg(F.count(F.lit(1)).alias("c"))
        hot_keys = materialize(postings.where(F.col("c") > hot_postings).select("key"))
        if hot_keys.isEmpty():
            break
        hot = broadcast_if_small(hot_keys.withColumn("hot", F.lit(True)))
        tagged = materialize(level.join(hot, "key", "left"))
        keys = keys.unionByName(tagged.where(F.col("hot").isNull()).select("node", "n", "key"))
        level = _extended(tagged.where("hot"), more)
    keys = keys.unionByName(level.select("node", "n", "key"))

    left = keys.alias("l")
    right = keys.alias("r")
    # Length filter: Jaccard(a, b) <= min(|a|, |b|) / max(|a|, |b|), so sets
    # of very different sizes sharing a key are never paired.
    sizes_fit = F.least("l.n", "r.n") * den >= F.greatest("l.n", "r.n") * num
    return (
        left.join(
            right,
            (F.col("l.key") == F.col("r.key")) & (F.col("l.node") < F.col("r.node")) & sizes_fit,
        )
        .select(F.col("l.node").alias("a"), F.col("r.node").alias("b"))
        .distinct()
    )


def similar_set_pairs(sets: DataFrame, threshold: float, hot_postings: int = 5000, max_key_tokens: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of node ids whose token sets have Jaccard >= ``threshold``; see :func:`candidate_pairs`."""
    return _similar(rarest_first(sets), threshold, hot_postings, max_key_tokens)


def _similar(ordered: DataFrame, threshold: float, hot_postings: int, max_key_tokens: int) -> DataFrame:
    num, den = _ratio(threshold)
    candidates = _candidates(ordered, threshold, hot_postings, max_key_tokens)
    sa = ordered.select(F.col("node").alias("a"), F.col("o").alias("ta"))
    sb = ordered.select(F.col("node").alias("b"), F.col("o").alias("tb"))
    verified = candidates.join(sa, "a").join(sb, "b")
    inter = F.size(F.array_intersect("ta", "tb"))
    union = F.size("ta") + F.size("tb") - inter
    return verified.where(inter * den >= union * num).select("a", "b")


def connected_components(edges: DataFrame, nodes: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component) where component is the smallest node id reachable.

    Each round every node takes the smallest label among itself and its
    neighbours, then jumps: it takes its label's own label when that is
    smaller. Labels always name a node of the same component, so the result
    is exact; the jump roughly halves the distance a small label still has
    to travel, so long chains settle in about log2(length) rounds instead
    of one round per link. Every round is checkpointed to cut the lineage,
    and it stops when no label changes.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialize(both)
    # Nodes without an edge keep their own label and stay out of the rounds.
    linked = both.select(F.col("a").alias("node")).distinct().join(nodes, "node", "left_semi")
    labels = materialize(linked.select("node", F.col("node").alias("label")))
    for _ in range(max_rounds):
        offers = both.join(labels.withColumnRenamed("node", "b"), "b").select(
            F.col("a").alias("node"), F.col("label").alias("offer")
        )
        best = offers.groupBy("node").agg(F.min("offer").alias("offer"))
        stepped = labels.join(best, "node", "left").select(
            "node",
            F.least("label", F.coalesce("offer", "label")).alias("label"),
            F.col("label").alias("before"),
        )
        # A label that many nodes share is met in several places.
        sliced = stepped.withColumn("slice", F.pmod(F.xxhash64("node"), F.lit(LABEL_SLICES)).cast("int"))
        heads = stepped.where("label < node").select(F.col("node").alias("label"), F.col("label").alias("hop"))
        hop = sliced.select("label", "slice").distinct().join(heads, "label")
        updated = materialize(
            sliced.join(hop, ["label", "slice"], "left").select(
                "node",
                F.least("label", F.coalesce("hop", "label")).alias("label"),
                (F.least("label", F.coalesce("hop", "label")) < F.col("before")).alias("changed"),
            )
        )
        if updated.where("changed").limit(1).count() == 0:
            settled = nodes.join(updated.select("node", "label"), "node", "left")
            return settled.select("node", F.coalesce("label", "node").alias("component"))
        labels = updated.select("node", "label")
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")


def near_duplicate_groups(
    link_tokens: DataFrame, threshold: float = 0.8, min_tokens: int = 3, hot_postings: int = 5000
) -> DataFrame:
    """(link, group_id, group_size) for links in groups of two or more.

    ``link_tokens`` holds (link, tokens) with one row per distinct link.
    """
    kept = store(
        link_tokens.where(F.size("tokens") >= min_tokens)
        .select("link", F.array_distinct("tokens").alias("tokens"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    ordered = rarest_first(kept)
    # Identical sets collapse into one node, that of their smallest number.
    nodes = store(ordered.groupBy("o").agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("copies")))
    # Similar sets of at least min_tokens tokens share at least ceil(t * min_tokens).
    num, den = _ratio(threshold)
    overlap = -((-min_tokens * num) // den)
    edges = _similar(nodes, threshold, hot_postings, max(1, min(3, overlap)))
    comps = store(nodes.join(connected_components(edges, nodes.select("node")), "node"))
    sizes = comps.groupBy("component").agg(F.sum("copies").alias("group_size")).where(F.col("group_size") >= 2)
    # Only sets in groups are looked up again, and only their links are sent on.
    grouped = store(comps.join(sizes, "component").select("o", "component", "group_size"))
    members = store(ordered.join(broadcast_if_small(grouped), "o").select("node", "component", "group_size"))
    labelled = store(kept.select("link", "node").join(broadcast_if_small(members), "node").drop("node"))
    names = labelled.groupBy("component").agg(F.min("link").alias("group_id"))
    return labelled.join(names, "component").select("link", "group_id", "group_size")
