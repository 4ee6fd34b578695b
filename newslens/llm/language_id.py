"""Language identification with interpolated Kneser-Ney character models.

One model per language predicts each character from the ones before it. A
document gets the language whose model finds it least surprising per character,
and is marked as rejected when even that model is far more surprised than it is
by known text of its language.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.session import materialize
from newslens.sources.tables import read_dataset

UNKNOWN = "und"
ORDER = 3
DISCOUNT = 0.75
MIX = np.uint64(0x9E3779B97F4A7C15)
CHUNK_CHARS = 1_000_000


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """For every code point its lower-case letter, or a blank if it is none."""
    codes = np.full(sys.maxunicode + 1, 32, dtype=np.uint32)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isalpha():
            codes[code] = ord(char.lower()[0])
    return codes


def letters(text: str) -> np.ndarray:
    """Code points of a text's words in lower case, one blank before, between and after them."""
    codes = _letter_codes()[np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")]
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint64)
    return codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]


def _hashes(codes: np.ndarray, order: int) -> np.ndarray:
    """Hash of the ``order`` characters that end at each position from ``order - 1`` on."""
    out = np.zeros(max(0, len(codes) - order + 1), dtype=np.uint64)
    for i in range(order):
        out = (out + codes[i : i + len(out)] + np.uint64(1)) * MIX
        out ^= out >> np.uint64(29)
    return out


class CharacterModels:
    """Kneser-Ney models of several languages over one set of sorted hash arrays.

    For each length up to ORDER: the hashes of all n-grams seen in any language,
    their log probabilities and their weights as a context, a column per language.
    """

    def __init__(self, counts: dict[str, dict[str, int]]) -> None:
        self.languages = sorted(counts)
        self.limits = np.full(len(self.languages), np.inf)
        if not counts:
            return
        levels = [self._levels(counts[lang]) for lang in self.languages]
        alphabet = {g for level in levels for g in level[1]} or {" "}
        self.floor = -np.log(len(alphabet) + 1)
        self.tables = {}
        below: dict[str, np.ndarray] = {"": np.full(len(levels), self.floor)}
        weights = self._weights(levels, 1)
        for order in range(1, ORDER + 1):
            grams = sorted({g for level in levels for g in level[order]})
            logs = {}
            for gram in grams:
                context = weights.get(gram[:-1])
                lower = np.exp(below[gram[1:]])
                seen = np.array([level[order].get(gram, 0) for level in levels])
                total, free = context if context else (np.zeros(len(levels)), np.ones(len(levels)))
                own = np.divide(np.maximum(seen - DISCOUNT, 0), total, out=np.zeros(len(levels)), where=total > 0)
                logs[gram] = np.log(own + free * lower)
            weights = self._weights(levels, order + 1) if order < ORDER else {}
            hashes = np.array([_hashes(np.array([*map(ord, g)], dtype=np.uint64), order)[0] for g in grams], dtype=np.uint64)
            by_hash = np.argsort(hashes)
            one = np.ones(len(levels))
            self.tables[order] = (
                hashes[by_hash],
                np.array([logs[g] for g in grams]).reshape(-1, len(levels))[by_hash].astype(np.float32),
                np.log([weights[g][1] if g in weights else one for g in grams]).reshape(-1, len(levels))[by_hash].astype(np.float32),
            )
            below = logs

    @staticmethod
    def _levels(counts: dict[str, int]) -> dict[int, dict[str, int]]:
        """Counts of the longest n-grams; of shorter ones, before how many characters they were seen."""
        levels = {ORDER: counts}
        for order in range(ORDER - 1, 0, -1):
            levels[order] = Counter(gram[1:] for gram in levels[order + 1])
        return levels

    @staticmethod
    def _weights(levels: list[dict], order: int) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Per context of an n-gram length: its total count, and the share left to shorter contexts."""
        total = defaultdict(lambda: np.zeros(len(levels)))
        kinds = defaultdict(lambda: np.zeros(len(levels)))
        for i, level in enumerate(levels):
            for gram, n in level[order].items():
                total[gram[:-1]][i] += n
                kinds[gram[:-1]][i] += 1
        return {c: (total[c], np.where(total[c] > 0, DISCOUNT * kinds[c] / np.maximum(total[c], 1), 1.0)) for c in total}

    def log_probabilities(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """A row per n-gram of ``codes``, a column per language."""
        return self._look_up({k: _hashes(codes, k) for k in range(1, order + 1)}, order, None)

    def _look_up(self, hashes: dict[int, np.ndarray], order: int, at: np.ndarray | None) -> np.ndarray:
        # ``at`` numbers the n-grams of length ORDER; shorter ones that end there start later.
        longest = max(hashes)
        wanted = hashes[order] if at is None else hashes[order][at + longest - order]
        keys, logs, _ = self.tables[order]
        found = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        out = logs[found]
        missing = np.flatnonzero(keys[found] != wanted)
        if len(missing):
            places = missing if at is None else at[missing]
            if order == 1:
                out[missing] = self.floor
            else:
                out[missing] = self._look_up(hashes, order - 1, places)
                contexts = hashes[order - 1][places + longest - order]
                keys, _, weights = self.tables[order - 1]
                found = np.minimum(np.searchsorted(keys, contexts), len(keys) - 1)
                out[missing] += np.where((keys[found] == contexts)[:, None], weights[found], 0)
        return out

    def cross_entropies(self, text: str) -> tuple[np.ndarray, int]:
        """Nats per character under each language's model, and the number of characters judged."""
        codes = letters(text)
        sums, n = np.zeros(len(self.languages)), len(codes) - ORDER + 1
        for start in range(0, max(n, 0), CHUNK_CHARS):
            part = codes[start : start + CHUNK_CHARS + ORDER - 1]
            sums += self.log_probabilities(part).sum(axis=0, dtype=np.float64)
        return -sums / max(n, 1), max(n, 0)

    def judge(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence from 0 to 1, and whether the document is rejected."""
        if not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        if not self.languages:
            return UNKNOWN, 0.0, False  # nothing to compare with
        surprise, n = self.cross_entropies(text)
        best = int(np.argmin(surprise))
        odds = np.exp(-(surprise - surprise[best]) * min(n, 50))
        return self.languages[best], float(1 / odds.sum()), bool(surprise[best] > self.limits[best] + SHORT_TEXT_SLACK / n)


#: Texts with fewer letters and blanks don't calibrate the limits.
CALIBRATING_CHARS = 200
#: Short texts vary more, so their limit is higher by this many nats over their length.
SHORT_TEXT_SLACK = 60.0


def _sampled(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` rows of each language, chosen by a hash of id and text."""
    sizes = labelled.groupBy("lang").count()
    share = F.pmod(F.xxhash64("doc_id", "text", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    return labelled.join(F.broadcast(sizes), "lang").where(share * F.col("count") < per_language).drop("count")


def rejection_limits(known: dict[str, float], strange: dict[str, float], margin: float) -> dict[str, float]:
    """For each language the surprise per character above which a text is rejected.

    ``known`` says what hardly any text of a language exceeds, ``strange`` what hardly any text of a
    left-out language taken for it stays below. The limit lies halfway (as a ratio);
    where no other text comes close, languages share the lowest ratio found, or ``margin``.
    """
    ratios = {lang: max(strange[lang] / high, 1.0) ** 0.5 for lang, high in known.items() if lang in strange}
    usual = min([margin, *ratios.values()])
    return {lang: high * ratios.get(lang, usual) for lang, high in known.items()}


def fit(labelled: DataFrame, per_language: int = 2000, margin: float = 2.0) -> CharacterModels:
    """Models learned from (doc_id, text, lang), using about ``per_language`` texts of each language.

    Four fifths of them are counted. The others calibrate the rejection: each is judged by its own
    language's model, and by the other models as if its own language had been left out.
    """
    usable = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sample = materialize(_sampled(usable, per_language).withColumn("part", F.pmod(F.xxhash64("text"), F.lit(5))))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                chars = "".join(map(chr, letters(text.as_py()).tolist()))
                counts[lang].update(map("".join, zip(*(chars[i:] for i in range(ORDER)))))
        rows = [(lang, gram, n) for lang, c in counts.items() for gram, n in c.items()]
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64())],
            ["lang", "gram", "n"],
        )

    counted = sample.where("part > 0").select("lang", "text").mapInArrow(grams, "lang string, gram string, n long")
    counts: dict[str, dict[str, int]] = defaultdict(dict)
    for row in counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).collect():
        counts[row["lang"]][row["gram"]] = row["n"]
    models = CharacterModels(counts)

    def surprises(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                surprise, n = models.cross_entropies(text.as_py())
                if lang not in models.languages or n < CALIBRATING_CHARS:
                    continue
                own = models.languages.index(lang)
                rows.append((lang, True, float(surprise[own])))
                if len(surprise) > 1:
                    others = np.where(np.arange(len(surprise)) == own, np.inf, surprise)
                    rows.append((models.languages[int(np.argmin(others))], False, float(others.min())))
            columns = list(zip(*rows)) or [(), (), ()]
            kinds = [pa.string(), pa.bool_(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "own", "surprise"])

    held_back = sample.where("part = 0").select("lang", "text").mapInArrow(surprises, "lang string, own boolean, surprise double")
    ends = F.percentile_approx("surprise", [0.02, 0.99]).alias("ends")
    found = {(r["lang"], r["own"]): r["ends"] for r in held_back.groupBy("lang", "own").agg(ends).collect()}
    known = {lang: high for (lang, own), (_, high) in found.items() if own}
    strange = {lang: low for (lang, own), (low, _) in found.items() if not own}
    for lang, limit in rejection_limits(known, strange, margin).items():
        models.limits[models.languages.index(lang)] = limit
    return models


def identify(docs: DataFrame, models: CharacterModels) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) for every row of ``docs``, from its whole text.

    A null text or one without letters is ``und``, score 0 and rejected.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [models.judge(text.as_py()) for text in batch["text"]]
            langs, scores, rejected = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return source.mapInArrow(run, "doc_id long, lang_pred string, score double, rejected boolean")


def accepted(docs: DataFrame, models: CharacterModels) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text the models don't reject."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([not models.judge(text.as_py())[2] for text in batch["text"]], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out_third(doc_id: str = "doc_id") -> F.Column:
    """True for the documents no language model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, by models learned from two thirds of them."""
    docs = read_dataset(spark, data_dir, "documents")
    found = identify(docs, fit(docs.where(~held_out_third())))
    return found.select("doc_id", held_out_third().alias("held_out"), "lang_pred", "score", "rejected")
