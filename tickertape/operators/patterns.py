"""Patterns within the history of one stock: periods of equal risk, and stretches that recur.

A stock has one bar per trading day, some thirteen thousand in fifty years, so its series fits into a
row. The searches compare all parts of a series with each other in numpy, many series side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_series(rows: DataFrame, value: str) -> DataFrame:
    """One row per symbol with its dates and values, both in date order."""
    series = F.array_sort(F.collect_list(F.struct("date", value)))
    return rows.groupBy("symbol").agg(series.alias("s")).select(
        "symbol", F.col("s.date").alias("dates"), F.col(f"s.{value}").alias("values"))


def best_division(changes: np.ndarray, least: int, floor: float = 1e-8) -> list[int]:
    """The bounds of periods of at least `least` changes for which the total cost is smallest.

    A period of m changes with mean square v costs m * ln(v) + 3 * ln(n). Every last period is tried for
    every end, so the division is the best of all.
    """
    n = len(changes)
    squares = np.concatenate([[0], np.cumsum(changes**2)])
    cost, begins = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    cost[0] = 0
    for end in range(least, n + 1):
        start = np.arange(end - least + 1)
        length = end - start
        total = cost[: len(start)] + length * np.log(np.maximum((squares[end] - squares[start]) / length, floor))
        begins[end] = total.argmin()
        cost[end] = total[begins[end]] + 3 * np.log(n)
    bounds = [n]
    while bounds[-1]:
        bounds.append(int(begins[bounds[-1]]))
    return bounds[::-1]


def price_regimes(changes: DataFrame, least: int = 20) -> DataFrame:
    """Calm and stormy periods of each symbol in `changes` (symbol, date, change).

    Stormy are periods whose mean square is above that of the whole series. Symbols with fewer than
    `least` changes have none.
    """

    def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for symbol, dates, values in batch.itertuples(index=False):
                bounds = best_division(values, least)
                for a, b in zip(bounds, bounds[1:]):
                    square = max(np.mean(values[a:b] ** 2), 1e-8)
                    stormy = len(bounds) > 2 and square > max(np.mean(values**2), 1e-8)
                    rows.append((symbol, dates[a], dates[b - 1], b - a, np.sqrt(square), "stormy" if stormy else "calm"))
            yield pd.DataFrame(rows, columns=["symbol", "start_date", "end_date", "n_changes", "volatility", "state"])

    series = as_series(changes, "change").where(F.size("values") >= least)
    return series.mapInPandas(divide, "symbol string, start_date date, end_date date, n_changes bigint, "
                                      "volatility double, state string")


def most_similar_before(values: np.ndarray, first: int, last: int, length: int) -> Iterator[tuple[int, int, float]]:
    """For the stretches that start at `first` up to `last`: start, start of the best earlier one, correlation."""
    stretches = np.lib.stride_tricks.sliding_window_view(values, length)[:last]
    centred = stretches - stretches.mean(axis=1, keepdims=True)
    varied = np.ptp(stretches, axis=1) > 0
    unit = centred / np.where(varied, np.linalg.norm(centred, axis=1), 1)[:, None]
    for at in range(first, last, 256):
        block = np.arange(at, min(last, at + 256))
        earlier = max(0, block[-1] - length + 1)
        if not earlier:
            continue
        similar = unit[block] @ unit[:earlier].T
        similar[:, ~varied[:earlier]] = -np.inf
        similar[np.arange(earlier) > block[:, None] - length] = -np.inf
        best = similar.argmax(axis=1)
        for start, match, correlation in zip(block, best, similar[np.arange(len(block)), best]):
            if varied[start] and correlation > -np.inf:
                yield int(start), int(match), float(np.clip(correlation, -1, 1))


def recurring_shapes(prices: DataFrame, length: int = 60, piece: int = 2_000) -> DataFrame:
    """For every stretch of `length` bars, the most similar earlier one that shares no bar with it.

    `prices` has symbol, date and adj_close. Stretches without any change are left out. A long history
    is searched in pieces of as many stretches, each with all bars before it.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for symbol, dates, values, first in batch.itertuples(index=False):
                last = min(first + piece, len(values) - length + 1)
                rows = [(symbol, dates[start], dates[match], similarity)
                        for start, match, similarity in most_similar_before(values, first, last, length)]
                yield pd.DataFrame(rows, columns=["symbol", "start_date", "match_date", "similarity"])

    starts = F.sequence(F.lit(0), F.size("values") - length, F.lit(piece))
    pieces = as_series(prices, "adj_close").where(F.size("values") >= 2 * length).select("*", F.explode(starts).alias("first"))
    return pieces.repartition("symbol", "first").mapInPandas(
        search, "symbol string, start_date date, match_date date, similarity double")
