"""Packing: every token once, no gaps, no overfull sequence, close to the fewest possible."""

import os
import random
import sys
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from newslens.llm import packing
from newslens.llm.tokens import WordTokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_places(rows, capacity):
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


def best_fit_decreasing(counts, capacity):
    rooms = []
    for length in sorted(counts.elements(), reverse=True):
        at = bisect_left(rooms, length)
        room = rooms.pop(at) if at < len(rooms) else capacity
        insort(rooms, room - length)
    return len(rooms)


@pytest.mark.parametrize("seed", range(6))
def test_plan_covers_all_pieces(seed):
    rng = random.Random(seed)
    capacity = [100, 4096, 4096, 512, 4096, 7][seed]
    top = capacity if seed % 2 else max(1, capacity // 3)
    counts = Counter(min(capacity, int(rng.expovariate(3 / top)) + 1) for _ in range(5000))
    counts[rng.randint(1, capacity)] += 3000
    runs, n = packing.plan_packing(dict(counts), capacity)
    rows, ranks = [], defaultdict(list)
    for run in runs:
        ranks[run.length].append(run)
    for length, of_length in ranks.items():
        ends = [r.first_rank for r in of_length[1:]] + [counts[length]]
        for run, end in zip(of_length, ends):
            for t in range(end - run.first_rank):
                rows.append(
                    {
                        "sequence_id": run.sequence + t // run.per_sequence,
                        "offset": run.offset + t % run.per_sequence * length,
                        "length": length,
                    }
                )
    assert Counter(r["length"] for r in rows) == counts
    assert check_places(rows, capacity) == n
    assert n <= 1.01 * best_fit_decreasing(counts, capacity) + 1


def test_ids_are_those_of_the_whole_text():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokens = WordTokens(VOCABULARY)
    for text in [
        "", "  ", "Hello, World!! it's we'LL ok", "<|endoftext|>. <|ENDOFTEXT|>, a<|startoftext|>b",
        "Étude Étude, é. ́x 12,5 a1. ΟΣ. İI; \x1c\x85 x\x00y", "café... (a) ?! 你好, \U0001f600.",
    ]:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(tokens.ids(text.encode()), "<u4").tolist() == expected, text


def test_marks_after_every_letter():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokens = WordTokens(VOCABULARY)
    words = [chr(c) + mark for c in range(sys.maxunicode + 1) if chr(c).isalpha() for mark in (",", ".?")]
    for word, expected in zip(words, tokenizer.encode_batch(words, add_special_tokens=False)):
        assert np.frombuffer(tokens.ids(word.encode()), "<u4").tolist() == expected.ids, word


def test_documents_round_trip(spark):
    rng = random.Random(3)
    texts = [None, "", "word", "long text, " * 3000] + [" ".join(["pack", "it"] * rng.randint(1, 60)) for _ in range(200)]
    rows = [(i, t, 5, "s") for i, t in enumerate(texts)] + [(2, "word", 5, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int, rank string")
    got = packing.pack_documents(docs, VOCABULARY, capacity=256, keep_ids=True).collect()
    check_places(got, 256)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    ids = defaultdict(bytes)
    for r in sorted(got, key=lambda r: r["piece"]):
        assert len(r["ids"]) == 4 * r["length"] and r["ids_crc32"] == zlib.crc32(r["ids"])
        assert r["start"] == 256 * r["piece"]
        if r["doc_id"] != 2:
            ids[r["doc_id"]] += r["ids"]
    assert sum(r["doc_id"] == 2 for r in got) == 2
    for i, text in enumerate(texts):
        if i != 2:
            expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
            assert np.frombuffer(ids[i], "<u4").tolist() == expected


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_token_ids_stay_out_of_the_placing_step(spark, capsys):
    pieces = spark.createDataFrame([(1, 0, 0, 3, 7, b"abc"), (2, 0, 0, 2, 8, b"de")], "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")
    placed = packing.pack_pieces(pieces, 5)
    assert {(r["doc_id"], bytes(r["ids"]), r["sequence_id"]) for r in placed.collect()} == {(1, b"abc", 0), (2, b"de", 0)}
    capsys.readouterr()
    placed.explain()
    assert "MapInArrow" not in capsys.readouterr().out
