"""SimHash groups against all pairs of brute force, on texts made up for the test."""

import random

import xxhash

from newslens.llm import simhash


def plain_fingerprint(text, n=3):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(blank, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints, distance):
    label = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= distance and label[b] < label[a]:
                    label[a] = label[b]
                    changed = True
    return label


def test_covering_masks_miss_no_close_pair():
    rng = random.Random(1)
    for distance in (1, 2, 3):
        masks = simhash.covering_masks(distance)
        for _ in range(300):
            bits = rng.sample(range(64), distance)
            changed = sum(1 << b for b in bits)
            assert any((m % 2**64) & changed == 0 for m in masks)


def test_groups_match_brute_force(spark):
    rng = random.Random(7)
    words = ["Alpha", "beta", "gamma", "deltaé", "EPS", "zeta", "eta", "theta"]
    base = [" ".join(rng.choices(words, k=400)) for _ in range(3)]
    texts = [None, "", " \t\n", "one", "one two", "ONE two", "one two", base[0] * 20]
    for text in base:
        for _ in range(12):
            copy = text.split(" ")
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts += [" ".join(copy)] * rng.choice([1, 1, 2])
    rows = [(i * 3 + 1, t, "x", 9) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:2], "doc_id long, text string, fingerprint string, component int")
    for distance in (2, 3):
        got = simhash.near_duplicates(docs, 3, distance).collect()
        assert len(got) == len(rows) + 2
        prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
        label = plain_components(set(prints.values()), distance)
        smallest = {}
        for i, p in prints.items():
            smallest[label[p]] = min(i, smallest.get(label[p], i))
        for r in got:
            assert r["fingerprint"] % 2**64 == prints[r["doc_id"]]
            assert r["component_id"] == smallest[label[prints[r["doc_id"]]]]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
