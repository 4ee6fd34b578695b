"""Topic model of short texts: latent Dirichlet allocation, fitted by variational Bayes.

Every pass infers the topics of all texts under the present word weights and sums,
per word, how often it stood for each topic; the sums then move the weights. Texts
stay in their partitions. Only the word weights travel, whose size is fixed by the
number of word numbers and topics. Within a task, texts of one length are handled together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A text's topics are settled once its topic counts move by less than this on average.
TOLERANCE = 1e-3
# A pass moves the model by (DELAY + pass) ** -DECAY of the way to what it found.
DELAY, DECAY = 1024, 0.51


class TopicModel(NamedTuple):
    words: np.ndarray  # weight of each word number (row) in each topic (column)
    topics: np.ndarray  # prior count of each topic in a text

    def chances(self) -> np.ndarray:
        """Each word's chance in the topics, relative to the topic where it is likeliest."""
        chances = exp_digamma(self.words) / exp_digamma(self.words.sum(0))
        return chances / chances.max(1)[:, None]


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """The exponential of the digamma function, to six digits or more.

    It is ``exp(-1 / x)`` times that of ``x + 1``, to which a quotient of two polynomials is fitted for all ``x`` from 0.
    """
    above, below = x + 3.82860085, x + 3.3286019
    for c in (5.6115108, 3.67172341, 0.89908475):
        above *= x
        above += c
    for c in (3.90551675, 1.60133503):
        below *= x
        below += c
    above /= below
    above *= np.exp(-1 / x)
    return above


def trigamma(x: np.ndarray) -> np.ndarray:
    z = x + 6
    r = 1 / (z * z)
    return sum(1 / (x + i) ** 2 for i in range(6)) + 1 / z + r / 2 + r / z * (1 / 6 - r * (1 / 30 - r / 42))


def _by_length(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, word numbers) of texts of one length, one column of word numbers per text; up to a million words at once."""
    sizes = texts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    words = texts.flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes, dtype="int64") - sizes
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        for some in np.array_split(rows, len(rows) * int(size) // 1_000_000 + 1):
            yield some, words[starts[some] + np.arange(size)[:, None]]


def _chances_of(words: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """The words' chances by position, topic and text; short texts do with single precision."""
    return chances[words].transpose(0, 2, 1).astype("float32" if len(words) < 100 else "float64", order="C")


def topic_counts(chances: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Expected count of each topic (row) in each text (column), prior included.

    ``chances`` holds, by word position, topic and text, the word's chance in the topic.
    Texts take five steps at a time, about two thousand together, until they are settled.
    """
    size, k, n = chances.shape
    prior = prior[:, None].astype(chances.dtype)
    counts = np.repeat(prior + chances.dtype.type(size / k), n, axis=1)
    left = np.arange(n)
    while len(left):
        moving = []
        for some in np.array_split(left, len(left) // 2000 + 1):
            # Numpy copies faster if it needn't check the positions first.
            now, near = counts[:, some], chances.take(some, axis=2, mode="clip")
            for _ in range(5):
                old, share = now, exp_digamma(now)
                per_word = 1 / np.einsum("kn,lkn->ln", share, near)
                now = np.einsum("ln,lkn->kn", per_word, near)
                now *= share
                now += prior
            counts[:, some] = now
            moving.append(some[np.abs(now - old).mean(0) >= TOLERANCE])
        left = np.concatenate(moving)
    return counts


def fit_topics(texts: DataFrame, column: str, size: int, k: int, passes: int, seed: int) -> TopicModel:
    """Fits ``k`` topics on the arrays of word numbers below ``size`` in ``column``; all rows enter every pass."""
    # Without a pass, the estimator returns the random weights that it starts from.
    blank = texts.sparkSession.createDataFrame([(Vectors.sparse(size, [0], [1.0]),)], ["features"])
    start = LDA(k=k, maxIter=0, seed=seed, optimizer="online").fit(blank)
    model = TopicModel(start.topicsMatrix().toArray(), np.full(k, 1 / k))
    names = [f"t{i}" for i in range(k)]
    for step in range(1, passes + 1):
        found = texts.select(column).mapInArrow(_pass_over(model), f"word int, {', '.join(f'{c} double' for c in names)}")
        sums = found.groupBy("word").agg(*[F.sum(c).alias(c) for c in names]).toPandas()
        stood = np.zeros((size + 2, k))
        stood[sums["word"]] = sums[names]
        if not stood[size + 1, 0]:
            return model
        rate = (DELAY + step) ** -DECAY
        words = (1 - rate) * model.words + rate * (stood[:size] + 1 / k)
        model = TopicModel(words, _moved_prior(model.topics, stood[size] / stood[size + 1], rate))
    return model


def _pass_over(model: TopicModel):
    """Sums, per word, how often it stood for each topic.

    Two more rows follow the words: the summed logarithms of the texts' topic shares, and the number of texts.
    """
    chances, prior = model.chances(), model.topics
    size, k = chances.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stood = np.zeros((k, size + 2))
        for some in batched(batches, 10):
            for rows, words in _by_length(pa.concat_arrays([b.column(0) for b in some])):
                if not len(words):
                    continue
                each = _chances_of(words, chances)
                counts = topic_counts(each, prior)
                share = exp_digamma(counts)
                each *= share
                each /= each.sum(1)[:, None]
                for i in range(k):
                    stood[i, :size] += np.bincount(words.ravel(), each[:, i].ravel(), size)
                stood[:, size] += np.log(share / exp_digamma(counts.sum(0))).sum(1, dtype="float64")
                stood[:, size + 1] += len(rows)
        seen = np.flatnonzero(stood.any(0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen.astype("int32")), *map(pa.array, stood[:, seen])], ["word", *(f"t{i}" for i in range(k))]
        )

    return run


def _moved_prior(prior: np.ndarray, logs: np.ndarray, rate: float) -> np.ndarray:
    """A damped Newton step of the topics' prior counts towards the mean logarithms of the texts' topic shares."""
    slope = logs - np.log(exp_digamma(prior) / exp_digamma(prior.sum()))
    bend = trigamma(prior)
    shared = (slope / bend).sum() / ((1 / bend).sum() - 1 / trigamma(prior.sum()))
    moved = prior + rate * (slope - shared) / bend
    return moved if (moved > 0).all() else prior


def topic_weights(model: TopicModel, words: Column) -> Column:
    """The share of each topic in a text, given as an array of word numbers."""
    chances, prior = model.chances(), model.topics

    @F.arrow_udf("array<double>")
    def weights(texts: pa.Array) -> pa.Array:
        shares = np.empty((len(texts), len(prior)))
        for rows, numbers in _by_length(texts):
            counts = topic_counts(_chances_of(numbers, chances), prior)
            shares[rows] = (counts / counts.sum(0)).T
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype="int32") * len(prior), shares.ravel())

    return weights(words)
