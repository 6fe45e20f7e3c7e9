"""Jobs on feeds and deliveries that arrive late, in parts, odd, or after a stop."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import bar, companies, lines, quotes, rows_of
from tickertape.operators import skew
from tickertape.operators.deliveries import (
    classify_lines, lenient_bars, parse_lines, reject_lines, split_fields,
)
from tickertape.operators.ingest import ingest_deliveries, load_log, loaded_table, read_quarantine
from tickertape.operators.latest import merge_latest, read_latest
from tickertape.operators.quality import per_ticker_outliers
from tickertape.operators.resize import take_prefix
from tickertape.operators.trends import connected_components
from tickertape.operators.yearly import year_to_date_change, yearly_rollup, yearly_stats
from tickertape.plans import streams
from tickertape.session import work_dir
from tickertape.sources.tables import QUOTE_COLUMNS, read_companies, read_quotes
from tickertape.streaming.feed import upsert_by_key

YEARLY = ("ticker string, company_name string, year int, pct_change double, "
          "min_price double, max_price double, avg_volume double")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_components_of_a_chain_of_150_groups(spark):
    names = [f"N{i:03d}" for i in range(151)]
    nodes = spark.createDataFrame([(n,) for n in names], "name string")
    pairs = [*zip(names, names[1:]), *zip(names[1:], names)]
    found = connected_components(nodes, spark.createDataFrame(pairs, "src string, dst string"))
    assert {(r.component, r.component_size) for r in found.collect()} == {("N000", 151)}


# --- streams

@pytest.fixture()
def feed(spark, scratch):
    """A folder whose quotes.parquet is a folder of part files, with a writer that adds one."""
    folder = os.path.join(scratch, "feed")
    companies(spark, [("AAA", "X", "Alpha"), ("BBB", "X", "Beta")]).write.parquet(f"{folder}/companies.parquet")

    def land(*rows):
        quotes(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/quotes.parquet")
    return folder, land


def test_rows_that_arrive_late_are_kept_once(spark, scratch, feed):
    folder, land = feed
    first = bar("AAA", 10, "2001-01-05", dt.datetime(2001, 1, 5, 22))
    land(first, bar("AAA", 11, "2001-03-01", dt.datetime(2001, 3, 1, 22)))
    root = os.path.join(scratch, "out")
    assert streams.stream_clean_quotes(spark, folder, root).count() == 2
    # A file ten days behind the newest row, with a copy of a stored row.
    land(first, bar("AAA", 12, "2001-02-19", dt.datetime(2001, 2, 19, 22)))
    for _ in range(2):
        assert rows_of(streams.stream_clean_quotes(spark, folder, root)) == rows_of(read_quotes(spark, folder).distinct())


def test_a_replayed_batch_adds_nothing_twice(spark, scratch, feed):
    folder, land = feed
    land(bar("AAA", 10, "2001-01-05"), bar("BBB", 20, "2001-01-05"))
    root = os.path.join(scratch, "out")
    streams.stream_clean_quotes(spark, folder, root)
    # As after a stop between the write and the record of progress: the same table, progress lost.
    os.rename(f"{root}/stream_clean_quotes/checkpoint", f"{root}/stream_clean_quotes/lost")
    assert streams.stream_clean_quotes(spark, folder, root).count() == 2


def test_streams_of_old_and_punctual_rows(spark, scratch, feed):
    folder, land = feed
    land(*[bar("AAA", 10 + i, f"199{i}-06-01", dt.datetime(1990 + i, 6, 1, 22)) for i in range(3)])
    root = os.path.join(scratch, "out")
    assert streams.stream_trend_groups(spark, folder, root).count() == 0
    assert streams.stream_late_rows(spark, folder, root).count() == 0
    assert streams.stream_yearly_stats(spark, folder, root).count() == 3


def test_streams_go_on_after_a_stop_in_their_first_write(spark, scratch, feed):
    folder, land = feed
    land(bar("AAA", 10, "2001-01-05"), bar("AAA", 11, "2001-02-05"))
    root = os.path.join(scratch, "out")
    for table in ("stream_clean_quotes/table", "stream_latest_quotes/table", "stream_yearly_stats/table",
                  "stream_trend_groups/yearly", "stream_trend_groups/groups", "stream_late_rows/corrections"):
        os.makedirs(f"{root}/{table}/_temporary/0")
    assert streams.stream_latest_quotes(spark, folder, root).count() == 2
    assert streams.stream_yearly_stats(spark, folder, root).collect()[0].pct_change == 10.0
    assert streams.stream_trend_groups(spark, folder, root).count() == 0
    assert streams.stream_late_rows(spark, folder, root).count() == 2


def test_upserts_read_only_touched_partitions(spark, scratch, monkeypatch):
    table = f"{scratch}/latest"
    merge_latest(spark, quotes(spark, [bar("AAA", 10 + y, f"{y}-01-05") for y in range(1990, 2010)]), table)
    kept = os.stat(next(e for e in os.scandir(table) if e.name == "period=1990-01-01")).st_mtime_ns
    plans = []
    from tickertape.operators import latest
    whole = latest.replace_partitions
    monkeypatch.setattr(latest, "replace_partitions", lambda spark, df, *a: (plans.append(plan_of(df)), whole(spark, df, *a)))
    merge_latest(spark, quotes(spark, [bar("AAA", 5, "2005-01-05", dt.datetime(2030, 1, 1))]), table)
    assert any("PartitionFilters: [isnotnull(period" in p or "PartitionFilters: [(period" in p for p in plans)
    assert kept == os.stat(f"{table}/period=1990-01-01").st_mtime_ns
    assert read_latest(spark, table).where("year(date) = 2005").first().close == 5 and read_latest(spark, table).count() == 20

    stats = spark.createDataFrame([("A", y, 1.0) for y in range(2000, 2005)], "ticker string, year int, x double")
    for factor in (1.0, 2.0):
        upsert_by_key(spark, stats.where("year = 2001").withColumn("x", F.lit(factor)), f"{scratch}/stats", ["ticker", "year"])
        upsert_by_key(spark, stats.where("year = 2004"), f"{scratch}/stats", ["ticker", "year"])
    assert sorted((r.year, r.x) for r in spark.read.parquet(f"{scratch}/stats").collect()) == [(2001, 2.0), (2004, 1.0)]


# --- deliveries

def test_odd_quoting_and_numbers(spark):
    # Made-up lines: a stray quote, very many doubled quotes, a number beyond the range of a double.
    long = '"' + '""' * 50_000 + '"'
    df = lines(spark, [("f", 1, 'AAA,1,2,3,4,5,6,2001-01-05,5" pipe'), ("f", 2, f"AAA,1,2,3,4,5,6,2001-01-05,{long}"),
                       ("f", 3, "AAA,1e999,2,3,4,5,6,2001-01-05"), ("f", 4, "AAA,1,2,3,4,1e999,6,2001-01-05")])
    assert sorted(r.line_no for r in parse_lines(df).collect()) == [1, 2]
    assert sorted((r.line_no, r.reason) for r in reject_lines(df).collect()) == [(3, "number"), (4, "number")]
    assert sorted(r.line_no for r in lenient_bars(df).collect()) == [1, 2, 3]
    fields = df.where("line_no = 2").select(split_fields(F.col("line")).alias("f")).first().f
    assert len(fields) == 9 and fields[8] == '"' * 50_000


def test_a_line_is_split_once(spark):
    df = lines(spark, [("f", 1, "AAA,1,2,3,4,5,6,2001-01-05")])
    for job in (parse_lines, reject_lines, lenient_bars, classify_lines):
        assert plan_of(job(df)).count("regexp_extract_all") == 1


def test_a_delivery_of_bad_lines_and_a_stop_in_the_first_write(spark, scratch):
    target = f"{scratch}/ingest"
    for table in (load_log(target), loaded_table(target)):
        os.makedirs(f"{table}/_temporary/0")
    bad = lines(spark, [("a", 1, "junk"), ("a", 2, "AAA,x,2,3,4,5,6,2001-01-05")])
    assert ingest_deliveries(spark, bad, target).count() == 0
    assert read_quarantine(spark, target).count() == 2
    good = bad.union(lines(spark, [("b", 1, "AAA,1,2,3,4,5,6,2001-01-05")]))
    for _ in range(2):
        assert ingest_deliveries(spark, good, target).count() == 1


# --- statistics

def test_mean_of_very_large_volumes(spark):
    rows = quotes(spark, [bar("AAA", 1, "2001-01-05", volume=9 * 10**18), bar("AAA", 1, "2001-01-06", volume=9 * 10**18)])
    assert yearly_rollup(rows).first().mean_volume == 9e18


def test_one_name_per_ticker(spark):
    rows = quotes(spark, [bar("AAA", 10, "2001-01-05"), bar("BBB", 10, "2001-01-05")])
    names = companies(spark, [("AAA", "X", "TWO"), ("AAA", "X", "ONE")])
    found = yearly_stats(rows, names, join="lookup").collect()
    assert sorted((r.ticker, r.company_name) for r in found) == [("AAA", "ONE"), ("BBB", "Unknown")]


def test_lookup_join_beyond_the_broadcast_bound(spark, monkeypatch):
    rows = quotes(spark, [bar("HOT", 10 + (i == 0) * 900, f"2001-01-{1 + i % 28:02d}") for i in range(200)]
                  + [bar(f"T{i}", 5, "2001-02-01") for i in range(20)])
    expected = rows_of(year_to_date_change(rows)), rows_of(per_ticker_outliers(rows))
    assert len(expected[0]) == 220 and len(expected[1]) == 1
    monkeypatch.setattr(skew.join_lookup, "__defaults__", (3, 8))
    assert (rows_of(year_to_date_change(rows)), rows_of(per_ticker_outliers(rows))) == expected


def test_a_prefix_is_cut_without_a_join(spark):
    rows = spark.range(1_000).select(F.col("id"), (F.col("id") % 97).alias("x")).repartition(7)
    for wanted in (0, 1, 499, 1_000, 2_000):
        kept = take_prefix(rows, F.floor(F.col("id") / 300), ["id"], wanted)
        assert sorted(r.id for r in kept.collect()) == list(range(min(wanted, 1_000)))
        assert "Join" not in plan_of(kept)


# --- inputs and outputs

def test_csv_tables_give_the_same_statistics(spark, scratch, feed):
    folder, land = feed
    land(bar("AAA", 10.0625, "2001-01-05"), bar("AAA", 11, "2001-02-05"), bar("BBB", 3, "2001-02-05"))
    for name, table in (("quotes", read_quotes(spark, folder)), ("companies", read_companies(spark, folder))):
        (table.coalesce(1).write.option("header", True).option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
         .csv(f"{scratch}/csv/{name}.csv"))
    assert rows_of(read_quotes(spark, f"{scratch}/csv")) == rows_of(read_quotes(spark, folder).select(*QUOTE_COLUMNS))
    stats = [rows_of(yearly_stats(read_quotes(spark, d), read_companies(spark, d))) for d in (folder, f"{scratch}/csv")]
    assert stats[0] == stats[1] and len(stats[0]) == 2


def test_outputs_stay_in_one_folder(spark):
    assert work_dir(spark, "a") == work_dir(spark, "a")
    assert work_dir(spark).startswith(spark.sparkContext.getConf().get("spark.checkpoint.dir"))
