"""Sources and sinks: CSV round trips, raw CSV tokens and text files as lines."""

from __future__ import annotations

import glob
import os

from pyspark.sql import types as T

from helpers import rows_of
from tickertape.operators.deliveries import HEADER, parse_lines
from tickertape.sources.csv import read_csv, read_raw_csv, read_text_lines, register_views
from tickertape.sources.sinks import (
    refuse_overwrite_of_input, write_csv_report, write_text_report, write_tsv_report,
)

SCHEMA = T.StructType([T.StructField("ticker", T.StringType()),
                       T.StructField("name", T.StringType()),
                       T.StructField("value", T.DoubleType())])


def test_csv_report_round_trip_with_quotes_and_commas(spark, scratch):
    rows = [("AAA", 'BETA "B", CORP', 1.5), ("BBB", "  spaced  ", 12345678.25), ("CCC", None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    write_csv_report(df, f"{scratch}/out", order_by=["ticker"])
    assert len(glob.glob(f"{scratch}/out/part-*")) == 1
    assert rows_of(read_csv(spark, f"{scratch}/out", SCHEMA)) == rows_of(df)


def test_tsv_and_text_reports(spark, scratch):
    df = spark.createDataFrame([("A", "x", 1.0), ("B", "y", 2.0)], SCHEMA)
    write_tsv_report(df, f"{scratch}/tsv")
    (part,) = glob.glob(f"{scratch}/tsv/part-*")
    assert sorted(open(part).read().splitlines()) == ["A\tx\t1.0", "B\ty\t2.0"]
    write_text_report(df.selectExpr("concat(ticker, ':', name) AS line", "ticker"), "line",
                      f"{scratch}/txt", order_by=["ticker"])
    (part,) = glob.glob(f"{scratch}/txt/part-*")
    assert open(part).read().splitlines() == ["A:x", "B:y"]


def test_raw_csv_tokens_become_null(spark, scratch):
    path = os.path.join(scratch, "raw.csv")
    with open(path, "w") as f:
        f.write("ticker,name,value\nAAA,NA,1.5\nN/A,x,abc\nBBB,#N/A,nan\n")
    got = sorted((tuple(r) for r in read_raw_csv(spark, path, SCHEMA).collect()), key=str)
    assert got == sorted([(None, "x", None), ("AAA", None, 1.5), ("BBB", None, None)], key=str)


def test_text_files_become_numbered_lines(spark, scratch):
    folder = os.path.join(scratch, "deliveries")
    os.makedirs(folder)
    # Invented delivery files.
    for k in range(2):
        with open(os.path.join(folder, f"batch-{k}.csv"), "w") as f:
            f.write(HEADER + "\n")
            for i in range(300):
                f.write(f"T{k},1,{i + 1},1,1,{i + 2},10,2001-01-{i % 28 + 1}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        lines = read_text_lines(spark, folder)
        assert lines.count() == 602
        parsed = parse_lines(lines)
        got = parsed.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 600
    for r in got:
        assert r.close == r.line_no - 1
    register_views(spark, delivered=parse_lines(read_text_lines(spark, folder)))
    assert spark.sql("SELECT count(*) AS n FROM delivered").first().n == 600


def test_refuses_to_write_over_input():
    try:
        refuse_overwrite_of_input("/data/x/", "/data/x")
    except ValueError:
        return
    raise AssertionError("expected a refusal")
