"""Halving and doubling: prefixes by position and seeded noise laws."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import data_root
from helpers import bar, lines, quotes, rows_of
from tickertape.operators.cleaning import clean_quotes
from tickertape.operators.resize import (
    HALVE_ORDER, double_rows, double_with_noise, halve_lines, halve_quotes, take_prefix,
)
from tickertape.sources.tables import read_quotes


def test_first_half_of_lines_across_files(spark):
    rows = [(f"f{f}.csv", n, f"line {f}-{n}") for f in range(4) for n in range(1, 7 + f)]
    df = lines(spark, rows).repartition(3)
    data = sorted((f, n, t) for f, n, t in rows if n != 1)
    got = sorted(tuple(r) for r in halve_lines(df).collect())
    assert got == data[: len(data) // 2]


def test_half_of_five_is_two_and_of_one_is_none(spark):
    five = quotes(spark, [bar("A", 10.0 + i, "2001-01-02") for i in range(5)])
    assert [r.close for r in halve_quotes(five).orderBy("received_at").collect()] == [10.0, 11.0]
    assert halve_quotes(quotes(spark, [bar("A", 1.0, "2001-01-02")])).count() == 0


def test_half_of_cleaned_feed_is_the_arrival_prefix(spark):
    cleaned = clean_quotes(read_quotes(spark, os.path.join(data_root(), "sf0.001")))
    ordered = cleaned.orderBy(*HALVE_ORDER).collect()
    assert rows_of(halve_quotes(cleaned)) == rows_of(
        spark.createDataFrame(ordered[: len(ordered) // 2], cleaned.schema))


def test_prefix_with_hour_blocks_and_ties(spark):
    t = dt.datetime(2020, 1, 1)
    rows = [bar("T", float(i % 4), "2001-01-02", t + dt.timedelta(minutes=7 * (i // 3)))
            for i in range(40)]
    df = quotes(spark, rows).repartition(5)
    for k in (0, 1, 13, 39, 40):
        got = take_prefix(df, F.date_trunc("hour", "received_at"), HALVE_ORDER, k)
        want = sorted(rows, key=lambda r: (r[8], r[0], r[7], r[1], r[2]))[:k]
        assert rows_of(got) == rows_of(quotes(spark, want))


def test_doubling_laws(spark):
    base = quotes(spark, [bar("A", 10.0 + i, "2001-01-02", low=9.0, high=30.0, volume=100 + i)
                          for i in range(20)])
    out = double_with_noise(base, seed=5)
    again = double_with_noise(base.repartition(7), seed=5)
    assert out.count() == 40
    assert rows_of(out) == rows_of(again)
    assert rows_of(out) != rows_of(double_with_noise(base, seed=6))
    joined = out.alias("o").join(base.alias("b"), ["ticker", "date", "received_at"])
    for c in ("open", "close", "adj_close", "low", "high", "volume"):
        assert joined.where((F.col(f"o.{c}") < 0) | (F.col(f"o.{c}") >= F.col(f"b.{c}"))).count() == 0
    assert dict(out.dtypes)["volume"] == "double"
    keys = out.groupBy("ticker", "date", "received_at").count().where("count <> 2").count()
    assert keys == 0


def test_double_rows_repeats_each_row_twice(spark):
    df = spark.createDataFrame([("A", "x"), ("B", None)], "ticker string, name string")
    got = sorted(tuple(r) for r in double_rows(df).collect())
    assert got == [("A", "x"), ("A", "x"), ("B", None), ("B", None)]
