"""Changes in series of counts: bursts of a word, and lasting shifts of a level.

A series has one entry per month or day, so it is bounded by the calendar. Spark deals
the series out; within a task they are solved by dynamic programming.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.session import materialize

#: Costs closer than this share count as equal.
TIE = 1e-10


def bursting_periods(hits: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``hits``, which periods belong to bursts, and what each saves by that.

    In a period a word is in its usual share of the ``totals`` or in twice that, whichever
    explains the hits at the least cost; each start of a burst costs the logarithm of the number of periods.
    """
    periods = len(totals)
    usual = (hits.sum(axis=1) / totals.sum())[:, None]
    cost = lambda p: -(hits * np.log(p) + (totals - hits) * np.log1p(-p))
    gain = cost(usual) - cost(2 * usual)
    start = np.log(periods)
    # Least costs beyond the calm ones, and bursting periods on the way there, for ending calm and bursting.
    calm, burst = np.zeros(len(hits)), np.full(len(hits), 1e18)
    calm_length, burst_length = np.zeros(len(hits), int), np.zeros(len(hits), int)
    from_burst = np.zeros((2, periods, len(hits)), dtype=bool)

    def better(a: np.ndarray, a_length: np.ndarray, b: np.ndarray, b_length: np.ndarray) -> np.ndarray:
        near = TIE * (1 + np.abs(b))
        return (a < b - near) | ((a <= b + near) & (a_length < b_length))

    for t in range(periods):
        ends = better(burst, burst_length, calm, calm_length)
        goes_on = ~better(calm + start, calm_length, burst, burst_length)
        from_burst[0, t], from_burst[1, t] = ends, goes_on
        calm, calm_length, burst, burst_length = (
            np.where(ends, burst, calm), np.where(ends, burst_length, calm_length),
            np.where(goes_on, burst, calm + start) - gain[:, t], np.where(goes_on, burst_length, calm_length) + 1,
        )
    state = better(burst, burst_length, calm, calm_length)
    found = np.zeros(hits.shape, dtype=bool)
    for t in reversed(range(periods)):
        found[:, t] = state
        state = np.where(state, from_burst[1, t], from_burst[0, t])
    return found, gain


def word_bursts(word_months: DataFrame, months: list, totals: list[int]) -> DataFrame:
    """(word, start_month, end_month, headlines, weight) of every burst.

    ``word_months`` holds (word, month, hits), the month as its place in ``months``; ``totals``
    are all headlines of each month. Words that usually stand in half of all headlines are left out.
    """
    all_headlines = np.array(totals)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = batch["word"], batch["counts"].to_pylist()
            hits = np.zeros((len(words), len(months)), dtype=np.int64)
            for row, found in enumerate(counts):
                for entry in found:
                    hits[row, entry["month"]] = entry["hits"]
            bursting, gain = bursting_periods(hits, all_headlines)
            edges = np.diff(np.pad(bursting, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            (rows, starts), ends = np.nonzero(edges == 1), np.nonzero(edges == -1)[1]
            runs = list(zip(rows, starts, ends))
            yield pa.RecordBatch.from_arrays(
                [
                    words.take(pa.array(rows)),
                    pa.array([months[s] for s in starts], pa.date32()),
                    pa.array([months[e - 1] for e in ends], pa.date32()),
                    pa.array([int(hits[r, s:e].sum()) for r, s, e in runs], pa.int64()),
                    pa.array([float(gain[r, s:e].sum()) for r, s, e in runs], pa.float64()),
                ],
                ["word", "start_month", "end_month", "headlines", "weight"],
            )

    # At most one entry per month and word.
    per_word = word_months.groupBy("word").agg(F.collect_list(F.struct("month", "hits")).alias("counts"), F.sum("hits").alias("all"))
    rare = per_word.where(2 * F.col("all") < sum(totals)).select("word", "counts")
    return rare.mapInArrow(run, "word string, start_month date, end_month date, headlines long, weight double")


def level_shifts(values: np.ndarray, least: int) -> list[int]:
    """Where to cut a series into levels of at least ``least`` entries.

    The cuts minimise the squared differences from the levels' means plus, for each cut, twice the
    logarithm of the length times the variance between neighbours. Of equal solutions the one with the
    fewest cuts is taken, then the earliest cuts.
    """
    n = len(values)
    if n < 2 * least:
        return []
    y = values - values.mean()
    first, second = np.concatenate([[0], np.cumsum(y)]), np.concatenate([[0], np.cumsum(y * y)])
    penalty = 2 * np.log(n) * float(np.mean(np.diff(values.astype(float)) ** 2)) / 2
    best, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    best[n] = -penalty
    for i in range(n - least, -1, -1):
        ends = np.arange(i + least, n + 1)
        spread = second[ends] - second[i] - (first[ends] - first[i]) ** 2 / (ends - i)
        total = np.maximum(spread, 0) + best[ends] + penalty
        equal = np.flatnonzero(total <= total.min() + TIE * (1 + second[n]))
        # The end of the series is no cut.
        number = cuts[ends[equal]] + (ends[equal] < n)
        chosen = equal[np.flatnonzero(number == number.min())[0]]
        best[i], cuts[i], following[i] = total[chosen], number.min(), ends[chosen]
    found, at = [], int(following[0])
    while at < n:
        found.append(at)
        at = int(following[at])
    return found


def lasting_shifts(daily: DataFrame, least_days: int = 28) -> DataFrame:
    """(source_id, shift_date, mean_before, mean_after) of every lasting change of a publisher's daily articles.

    ``daily`` holds (source_id, pub_date, articles) without gaps.
    """

    def shifts(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pub_date")
        values, days = pdf["articles"].to_numpy(), pdf["pub_date"].to_numpy()
        cuts = level_shifts(values, least_days)
        means = [float(part.mean()) for part in np.split(values, cuts)]
        found = {"source_id": pdf["source_id"].iloc[0], "shift_date": [days[c] for c in cuts], "mean_before": means[:-1], "mean_after": means[1:]}
        return pd.DataFrame(found, index=range(len(cuts)), dtype=object)

    return daily.groupBy("source_id").applyInPandas(shifts, "source_id string, shift_date date, mean_before double, mean_after double")


def _mean(values: F.Column, last: F.Column, n: int) -> F.Column:
    """The mean of up to ``n`` entries that end at place ``last`` (from 1), 0 without any."""
    part = F.slice(values, F.greatest(last - n + 1, F.lit(1)), F.least(F.greatest(last, F.lit(0)), F.lit(n)))
    return F.coalesce(F.aggregate(part, F.lit(0.0), lambda a, b: a + b) / F.nullif(F.size(part), F.lit(0)), F.lit(0.0))


def _monthly_guesses(counts: F.Column, known: F.Column, ahead: F.Column) -> dict[str, F.Column]:
    """Simple forecasts for ``ahead`` (1 to 12) months after the first ``known`` ones."""
    same_month = F.coalesce(F.try_element_at(counts, F.nullif(F.greatest(known + ahead - 12, F.lit(0)), F.lit(0))), F.lit(0)).cast("double")
    year, two_years = _mean(counts, known, 12), _mean(counts, known, 24)
    return {
        "same month": same_month, "last year": year, "last two years": two_years,
        "same month and last year": (same_month + year) / 2, "falling": F.greatest(F.lit(0.0), 2 * year - two_years),
    }


def monthly_forecast(counts: DataFrame, months: int) -> tuple[DataFrame, DataFrame]:
    """Forecasts for the last twelve months and the next twelve, and how good each way of forecasting was.

    ``counts`` holds (category, counts array<long>) with one entry for each of ``months`` months.
    Forecasts for a year use earlier months only, in the way that had the least squared error over
    all categories the year before. Returns (category, place, forecast, actual), places from 1, and
    (first_place, way, squared_error).
    """
    years = [months - 24, months - 12, months]
    cases = counts.withColumn("known", F.explode(F.array(*map(F.lit, years)))).withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(12))))
    ways = _monthly_guesses(F.col("counts"), F.col("known"), F.col("ahead"))
    place = F.col("known") + F.col("ahead")
    actual = F.when((place >= 1) & (place <= months), F.try_element_at("counts", F.greatest(place, F.lit(1))))
    guessed = materialize(cases.select("category", "known", place.alias("place"), actual.alias("actual"), *[g.alias(w) for w, g in ways.items()]))
    errors = guessed.groupBy("known").agg(*[F.sum((F.col(w) - F.col("actual")) ** 2).alias(w) for w in ways]).collect()
    error = {r["known"]: {w: r[w] for w in ways if r[w] is not None} for r in errors}

    def best(known: int) -> str:
        of_year = error.get(known)
        return min(of_year, key=of_year.get) if of_year else "last year"

    chosen = F.when(F.col("known") == months, F.col(best(months - 12))).otherwise(F.col(best(months - 24)))
    forecasts = guessed.where(F.col("known") >= months - 12).select("category", "place", chosen.alias("forecast"), "actual")
    report = [(known + 1, w, float(e)) for known, of_year in error.items() for w, e in of_year.items()]
    return forecasts, counts.sparkSession.createDataFrame(report, "first_place int, way string, squared_error double")
