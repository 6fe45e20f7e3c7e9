"""Stocks that move together: correlated pairs, and sets that jump on the same days."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertape.sources.sinks import staged


def _by_day(days: pd.Series, changes: pd.Series) -> np.ndarray:
    """One row per series, one column per day of the year, NaN where a day is missing."""
    table = np.full((len(days), 367), np.nan)
    for row, (day, change) in enumerate(zip(days, changes)):
        table[row, day] = change
    return table


def co_moving(changes: DataFrame, least_dates: int = 200, least_correlation: float = 0.8, bands: int = 150,
              bits: int = 12, seed: int = 1) -> DataFrame:
    """Pairs of symbols whose daily changes (symbol, date, change) are strongly correlated within a year.

    The more two series are correlated, the more often they lie on the same side of a random plane. Only
    pairs that do so for all planes of one of the `bands` are compared, which misses fewer than one in a
    hundred of those at the limit. Their dates and correlation are exact.
    """
    day = F.array_sort(F.collect_list(F.struct(F.dayofyear("date").alias("day"), "change")))
    series = changes.groupBy(F.year("date").alias("year"), "symbol").agg(day.alias("s"))
    series = series.where(F.size("s") >= least_dates).select(
        "year", "symbol", F.col("s.day").alias("days"), F.col("s.change").alias("changes"))
    series = series.where(F.array_max("changes") > F.array_min("changes"))
    series = staged(series, "yearly-changes")

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes = np.random.default_rng(seed).normal(size=(367, bands * bits))
        for batch in batches:
            table = _by_day(batch["days"], batch["changes"])
            table -= np.nanmean(table, axis=1, keepdims=True) if len(table) else 0
            sides = (np.nan_to_num(table) @ planes > 0).reshape(len(table), bands, bits)
            yield batch[["year", "symbol"]].assign(sides=list(sides @ (1 << np.arange(bits))))

    def correlate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = (_by_day(batch[f"days_{s}"], batch[f"changes_{s}"]) for s in "ab")
            both = ~np.isnan(a) & ~np.isnan(b)
            n = both.sum(axis=1)
            varied = np.ones(len(n), bool)
            centred = []
            for values in (a, b):
                varied &= np.where(both, values, -np.inf).max(axis=1) > np.where(both, values, np.inf).min(axis=1)
                mean = np.where(both, values, 0).sum(axis=1) / np.maximum(n, 1)
                centred.append(np.where(both, values - mean[:, None], 0))
            x, y = centred
            size = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
            found = (x * y).sum(axis=1) / np.where(size > 0, size, 1)
            rows = batch[["year", "symbol_a", "symbol_b"]].assign(n_dates=n, correlation=np.clip(found, -1, 1))
            yield rows[varied & (n >= least_dates) & (found >= least_correlation)]

    near = series.mapInPandas(sketch, "year int, symbol string, sides array<long>").select(
        "year", "symbol", F.posexplode("sides").alias("band", "side"))
    a, b = (near.withColumnRenamed("symbol", f"symbol_{s}") for s in "ab")
    pairs = a.join(b, ["year", "band", "side"]).where("symbol_a < symbol_b").select("year", "symbol_a", "symbol_b").distinct()
    for s in "ab":
        pairs = pairs.join(series.toDF("year", f"symbol_{s}", f"days_{s}", f"changes_{s}"), ["year", f"symbol_{s}"])
    return pairs.mapInPandas(correlate, "year int, symbol_a string, symbol_b string, n_dates bigint, correlation double")


def largest_sets(symbol: str, days: dict[str, frozenset], least: int, share: float) -> Iterator[tuple[list[str], int]]:
    """The qualifying sets that hold `symbol` as their least member and can't be extended.

    `days` holds the jump days of the symbol and of all that are linked with it. A set qualifies with
    `least` common days that are at least `share` of each member's.
    """
    need = {s: max(least, share * len(d)) for s, d in days.items()}

    def grow(members: list[str], common: frozenset, limit: float, open_: list[str]) -> Iterator[tuple[list[str], int]]:
        more = [s for s in open_ if len(common & days[s]) >= max(limit, need[s])]
        # All that are left may qualify together; otherwise, each is tried with those after it.
        whole = frozenset.intersection(common, *(days[s] for s in more))
        if len(whole) >= max([limit, *(need[s] for s in more)]):
            members, common = members + more, whole
            limit = max(need[s] for s in members)
            extended = any(len(common & days[s]) >= max(limit, need[s]) for s in days.keys() - set(members))
            if len(members) > 1 and not extended:
                yield sorted(members), len(common)
            return
        for at, s in enumerate(more):
            yield from grow([*members, s], common & days[s], max(limit, need[s]), more[at + 1 :])
        # A set that ends here could be extended by any of `more`.

    yield from grow([symbol], days[symbol], need[symbol], sorted(s for s in days if s > symbol))


def rising_together(steps: DataFrame, rise: float = 1.05, least: int = 10, share: float = 0.5) -> DataFrame:
    """The largest sets of symbols that jump on the same days.

    `steps` has symbol, date, adj_close and the previous adj_close. Members of a set share `least` jump
    days or more, and at least `share` of each member's. Two symbols that do so share one of their rarest
    jump days, so pairs are looked for on those alone, and not on days when the whole market jumps.
    """
    jumps = steps.where(F.col("adj_close") / F.col("previous") >= rise).select("symbol", "date")
    common = jumps.groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    ranked = jumps.join(common, "date").groupBy("symbol").agg(F.array_sort(F.collect_list(F.struct("n", "date"))).alias("d"))
    need = F.greatest(F.lit(least), F.ceil(F.size("days") * share)).cast("int")
    sets = ranked.select("symbol", F.col("d.date").alias("days")).where(F.size("days") >= least).withColumn("need", need)
    sets = staged(sets, "jump-days")
    rare = sets.select("symbol", F.explode(F.slice("days", F.lit(1), F.size("days") - F.col("need") + 1)).alias("day"))
    pairs = rare.join(rare.toDF("other", "day"), "day").where("symbol != other").select("symbol", "other").distinct()
    linked = pairs.join(sets, "symbol").join(sets.toDF("other", "other_days", "other_need"), "other").where(
        F.size(F.array_intersect("days", "other_days")) >= F.greatest("need", "other_need"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        symbol = group["symbol"].iloc[0]
        days = dict(zip(group["other"], map(frozenset, group["other_days"]))) | {symbol: frozenset(group["days"].iloc[0])}
        return pd.DataFrame(list(largest_sets(symbol, days, least, share)), columns=["symbols", "n_dates"])

    return linked.select("symbol", "days", "other", "other_days").groupBy("symbol").applyInPandas(
        search, "symbols array<string>, n_dates bigint")
