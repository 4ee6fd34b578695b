"""Secrets in documents: known forms of credentials, and strings that look too random to be text.

Known forms are found by patterns. Any other long string that mixes letters and
digits is put through a battery of tests as what its characters suggest it is (hexadecimal,
base 32, 36 or 64): are all symbols equally frequent (chi-squared), do letters
and digits alternate as often as by chance (runs), does one tell about the next (serial correlation)?

Short strings pass such tests easily. How easily is measured on the corpus itself:
stretches of ordinary text, written in the same symbols and as long, go through
the same battery. The share that looks at least as random is a string's p-value, and
for each length the Benjamini-Hochberg procedure keeps the share of false finds below a limit.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.session import materialize
from newslens.sources.tables import read_dataset

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGNED_WORDS = ("passw", "secret", "token", "apikey", "api_key")
ASSIGNED_LEAST = 6
#: Unbroken strings in which the other known forms and random strings are looked for.
UNBROKEN = re.compile(r"[A-Za-z0-9+/_-]{16,}")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Symbols in the order of their values; base 64 has two spellings of its last two.
ENCODINGS = {
    "hex": "0123456789abcdef",
    "base32": string.ascii_lowercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
}
#: Values of the symbols that ordinary text keeps together: letters, in base 64 small ones.
TOGETHER = {"hex": (10, 16), "base32": (0, 26), "base36": (10, 36), "base64": (26, 52)}
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, *(f"random-{name}" for name in ENCODINGS))

#: Least lengths of the classes in which strings are compared with ordinary text.
LENGTHS = (16, 20, 24, 32, 48, 64)
#: So many symbols of ordinary text are tested at once.
SYMBOLS_AT_ONCE = 1 << 18
STEPS, TOP = 4, 999  # strangeness is counted in quarters up to this one


def _values(name: str) -> np.ndarray:
    table = np.zeros(256, dtype=np.int64)
    for value, symbol in enumerate(ENCODINGS[name]):
        table[ord(symbol)] = value
        if name != "base64":
            table[ord(symbol.upper())] = value
    table[ord("-")], table[ord("_")] = 62, 63
    return table


VALUES = {name: _values(name) for name in ENCODINGS}
FOREIGN = {name: bytes(b for b in range(256) if chr(b) not in symbols and (name == "base64" or chr(b).lower() not in symbols)) for name, symbols in ENCODINGS.items()}


def encoding_of(text: str) -> str | None:
    """What a string without blanks may be encoded in; None for words, numbers and names."""
    lower, upper, digits = (any(a <= c <= z for c in text) for a, z in ("az", "AZ", "09"))
    if lower and upper:
        return "base64" if digits or "+" in text else None
    if not digits or not (lower or upper) or not text.isalnum():
        return None
    symbols = set(text.lower())
    return next(name for name in ("hex", "base32", "base36") if symbols <= set(ENCODINGS[name]) and (upper or name != "base32"))


def strangeness(values: np.ndarray, encoding: str) -> np.ndarray:
    """How far each row of symbol values is from random: squared deviations of three tests, summed.

    Only deviations towards what text is like count: uneven symbols, few runs, any correlation.
    """
    (rows, n), symbols = values.shape, len(ENCODINGS[encoding])
    counts = np.bincount((np.arange(rows)[:, None] * symbols + values).reshape(-1), minlength=rows * symbols).reshape(rows, symbols)
    chi = (counts.astype(float) ** 2).sum(axis=1) * symbols / n - n
    uneven = (chi - (symbols - 1)) / np.sqrt(2 * (symbols - 1))

    first, end = TOGETHER[encoding]
    letters = (values >= first) & (values < end)
    inside = letters.sum(axis=1)
    usual = 1 + 2 * inside * (n - inside) / n
    spread = np.sqrt(np.maximum((usual - 1) * (usual - 2) / (n - 1), 0))
    runs = 1 + (letters[:, 1:] != letters[:, :-1]).sum(axis=1)
    few = np.where(spread > 0, (usual - runs) / np.where(spread > 0, spread, 1), np.sqrt(n))

    apart = values - values.mean(axis=1, keepdims=True)
    power = (apart**2).sum(axis=1)
    serial = (apart[:, 1:] * apart[:, :-1]).sum(axis=1) / np.where(power > 0, power, 1)
    related = np.where(power > 0, np.abs(serial + 1 / n) * np.sqrt(n), np.sqrt(n))
    return sum(np.maximum(z, 0) ** 2 for z in (uneven, few, related))


def _step(strange: np.ndarray) -> np.ndarray:
    return np.minimum(strange * STEPS, TOP).astype(np.int64)


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all credentials of a known form."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGNED_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_LEAST]
    for run in UNBROKEN.finditer(text):
        for kind, form in ((1, ACCESS), (2, HEX)):
            found += [(run.start() + m.start(), kind, run.start() + m.end()) for m in form.finditer(run[0])]
    return sorted(found)


def unknown_strings(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """(start, kind number, end, length class, step) of other strings that may be encoded data."""
    found = []
    for run in UNBROKEN.finditer(text):
        name = encoding_of(run[0])
        if name and not any(start < run.end() and end > run.start() for start, _, end in known):
            values = VALUES[name][np.frombuffer(run[0].encode(), np.uint8)][None, :]
            step = int(_step(strangeness(values, name))[0])
            length = sum(len(run[0]) >= least for least in LENGTHS) - 1
            found.append((run.start(), KINDS.index(f"random-{name}"), run.end(), length, step))
    return found


def _code(kind: int, length: int, step: np.ndarray | int) -> np.ndarray | int:
    return (kind * len(LENGTHS) + length) * (TOP + 1) + step


def ordinary_text(texts: list[str]) -> np.ndarray:
    """How many stretches of the texts have each code of kind, length class and step, unbroken strings left out.

    For every kind and length the texts are cut into stretches from end to end.
    """
    counts = np.zeros(_code(len(KINDS), 0, 0), dtype=np.int64)
    raw = [UNBROKEN.sub("", text).encode("utf-8", "replace").title() for text in texts]  # as names made of words are written
    for name, foreign in FOREIGN.items():
        symbols = [text.translate(None, foreign) for text in raw]
        for length, n in enumerate(LENGTHS):
            whole = np.frombuffer(b"".join(text[: len(text) // n * n] for text in symbols), np.uint8).reshape(-1, n)
            first = _code(KINDS.index(f"random-{name}"), length, 0)
            for at in range(0, len(whole), SYMBOLS_AT_ONCE // n):
                steps = _step(strangeness(VALUES[name][whole[at : at + SYMBOLS_AT_ONCE // n]], name))
                counts[first : first + TOP + 1] += np.bincount(steps, minlength=TOP + 1)
    return counts


SPAN = "start: int, kind: int, end: int"
FOUND = f"doc_id long, known array<struct<{SPAN}>>, unknown array<struct<{SPAN}, length: int, step: int>>, ordinary array<struct<code: long, count: long>>"


def _scan(docs: DataFrame) -> DataFrame:
    """A row per document with what its whole text holds; ``ordinary`` stands on one row for many texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = [("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]
        kinds = [pa.struct(span), pa.struct([*span, ("length", pa.int32()), ("step", pa.int32())])]
        names = [[name for name, _ in span], [name for name, _ in span] + ["length", "step"]]
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = [text or "" for text in batch["text"].to_pylist()]
            known = [known_forms(text) for text in texts]
            unknown = [unknown_strings(text, k) for text, k in zip(texts, known)]
            columns = [
                pa.array([[dict(zip(name, span)) for span in spans] for spans in found], pa.list_(kind))
                for found, kind, name in zip((known, unknown), kinds, names)
            ]
            counts = ordinary_text(texts)
            examples = [{"code": code, "count": counts[code]} for code in np.flatnonzero(counts)]
            ordinary = pa.array([examples, *[[]] * (len(texts) - 1)], pa.list_(pa.struct([("code", pa.int64()), ("count", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns, ordinary], ["doc_id", "known", "unknown", "ordinary"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, FOUND)


def random_limits(unknown: dict[int, int], ordinary: dict[int, int], false_share: float) -> dict[tuple[int, int], int]:
    """For each kind and length class the largest step that still counts as random.

    Both arguments count strings by their code. Within a length class, strings of all
    kinds are judged together, by p-value.
    """
    split = lambda counts: {k: {c % (TOP + 1): n for c, n in counts.items() if c // (TOP + 1) == k} for k in {c // (TOP + 1) for c in counts}}
    examples, strings = split(ordinary), split(unknown)
    judged = defaultdict(list)
    for key, steps in strings.items():
        same = examples.get(key, {})
        total = sum(same.values())
        for step, n in steps.items():
            as_random = sum(m for s, m in same.items() if s <= step)
            judged[key % len(LENGTHS)].append(((1 + as_random) / (1 + total), n, key // len(LENGTHS), step))
    limits: dict[tuple[int, int], int] = {}
    for length, of_length in judged.items():
        number, before = sum(n for _, n, _, _ in of_length), 0
        reached = 0.0
        for p, n, _, _ in sorted(of_length):
            before += n
            if p * number <= false_share * before:
                reached = p
        for p, _, kind, step in of_length:
            if p <= reached:
                limits[kind, length] = max(limits.get((kind, length), 0), step)
    return limits


def find_secrets(docs: DataFrame, false_share: float = 0.05) -> DataFrame:
    """(doc_id, known, random) for every row of ``docs``: spans (start, kind, end) in code points.

    ``known`` are credentials of a known form, ``random`` further strings that look random, of which about
    ``false_share`` are ordinary ones. Kinds are numbers of ``KINDS``. A null text is empty; repeated rows stay
    repeated. Without enough ordinary text to compare with, nothing counts as random.
    """
    found = materialize(_scan(docs))
    coded = F.explode(F.transform("unknown", lambda s: _code(s["kind"], s["length"], s["step"]).cast("long"))).alias("code")
    count = lambda codes: {r["code"]: r["n"] for r in codes.groupBy("code").agg(F.sum("count").alias("n")).collect()}
    limits = random_limits(count(found.select(coded, F.lit(1).alias("count"))), count(found.select(F.inline("ordinary"))), false_share)

    def looks_random(s: Column) -> Column:
        within = [(s["kind"] == kind) & (s["length"] == length) & (s["step"] <= step) for (kind, length), step in limits.items()]
        return F.exists(F.array(F.lit(False), *within), lambda w: w)

    random = F.transform(F.filter("unknown", looks_random), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return found.select("doc_id", "known", random.alias("random"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms and the places of all finds."""
    found = find_secrets(read_dataset(spark, data_dir, "documents"))
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    written = lambda spans: F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")
    counts = [F.size(F.filter("known", lambda s: s["kind"] == i)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(BASE_KINDS)]
    return found.select("doc_id", *counts, F.sha2(written(F.col("known")), 256).alias("base_sha256"), written(F.concat("known", "random")).alias("spans"))
