"""Delivery-file jobs: parse, quarantine, audit, ingest, reconcile, halve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.operators import deliveries as ops
from tickertape.operators.ingest import ingest_deliveries
from tickertape.operators.latest import latest_per_day
from tickertape.operators.resize import halve_lines
from tickertape.operators.yearly import one_name_per_ticker
from tickertape.functions.numeric import exact_sum, pct_change, round_half_even
from tickertape.operators.cleaning import basic_valid_quotes, close_stats
from tickertape.operators.yearly import yearly_stats
from tickertape.plans.common import cleaned_companies, cleaned_quotes
from tickertape.plans.cleaning import CLOSE_MOMENTS_SQL
from tickertape.plans.yearly import CLEANED_CTES, YEARLY_STATS_BODY
from tickertape.session import job_dir
from tickertape.sources.csv import read_text_lines
from tickertape.sources.sinks import (
    materialize, refuse_overwrite_of_input, write_csv_report, write_table, write_tsv_report,
)
from tickertape.sources.tables import read_quote_lines, read_quotes, table_path


_TOKENS = ("'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', "
           "'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', "
           "'1.#QNAN', '-1.#QNAN'")
_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_BAD_NUMBER = " OR ".join(f"(NOT miss[{i}] AND NOT regexp_full_match(f[{i}], '{_DEC}'))"
                          for i in range(2, 7))

# Every delivery line split into fields and classified: 'skipped', 'accepted',
# or the reason it is rejected.
CLASSIFIED_LINES_CTES = f"""
l AS (SELECT file_name, line_no, line,
             CASE WHEN ends_with(line, chr(13)) THEN line[1:-2] ELSE line END AS t
      FROM quote_lines),
sp AS (SELECT *, list_transform(regexp_extract_all(',' || t, ',("(?:[^"]|"")*"|[^,]*)', 1),
                  lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                            THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
       FROM l),
ms AS (SELECT *, list_transform(f, lambda x: x IN ({_TOKENS})) AS miss FROM sp),
cl AS (SELECT file_name, line_no, line, f, miss,
         CASE WHEN t = '{ops.HEADER}' OR t = '' THEN 'skipped'
              WHEN len(f) < 8 THEN 'fields'
              WHEN miss[1] THEN 'ticker'
              WHEN {_BAD_NUMBER} THEN 'number'
              WHEN NOT miss[7] AND NOT (regexp_full_match(f[7], '[+-]?[0-9]+')
                                        AND TRY_CAST(f[7] AS BIGINT) IS NOT NULL) THEN 'volume'
              WHEN NOT (regexp_full_match(f[8], '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                        AND TRY_CAST(f[8] AS DATE) IS NOT NULL) THEN 'date'
              ELSE 'accepted' END AS status
       FROM ms)
"""

_PARSED_SELECT = """
SELECT file_name, line_no, f[1] AS ticker,
       CASE WHEN miss[2] THEN NULL ELSE f[2]::DOUBLE END AS open,
       CASE WHEN miss[3] THEN NULL ELSE f[3]::DOUBLE END AS close,
       CASE WHEN miss[4] THEN NULL ELSE f[4]::DOUBLE END AS adj_close,
       CASE WHEN miss[5] THEN NULL ELSE f[5]::DOUBLE END AS low,
       CASE WHEN miss[6] THEN NULL ELSE f[6]::DOUBLE END AS high,
       CASE WHEN miss[7] THEN NULL ELSE f[7]::BIGINT END AS volume,
       f[8]::DATE AS date
FROM cl WHERE status = 'accepted'
"""

PARSE_QUOTE_LINES_SQL = f"WITH {CLASSIFIED_LINES_CTES} {_PARSED_SELECT}"

# Delivered bars whose close is null or differs from the feed's current bar.
RECONCILE_DELIVERIES_SQL = f"""
WITH {CLEANED_CTES}, {CLASSIFIED_LINES_CTES},
p AS ({_PARSED_SELECT}),
lt AS (SELECT ticker, date, close, received_at FROM (
         SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY received_at DESC,
                close DESC, volume DESC, open DESC, adj_close DESC, low DESC, high DESC) AS rn
         FROM cq) t WHERE rn = 1)
SELECT p.file_name, p.line_no, p.ticker, p.date, p.close AS line_close, lt.close AS feed_close,
       lt.received_at AS feed_received_at
FROM p JOIN lt ON p.ticker = lt.ticker AND p.date = lt.date
WHERE p.close IS NULL OR p.close <> lt.close
"""

# Yearly statistics from the lines whose close, low, high, volume and date read.
YEARLY_STATS_FROM_LINES_SQL = f"""
WITH {CLEANED_CTES}, {CLASSIFIED_LINES_CTES},
b AS (SELECT file_name, line_no, f[1] AS ticker, TRY_CAST(f[3] AS DOUBLE) AS close,
             TRY_CAST(f[5] AS DOUBLE) AS low, TRY_CAST(f[6] AS DOUBLE) AS high,
             TRY_CAST(f[7] AS BIGINT) AS volume, TRY_CAST(f[8] AS DATE) AS date
      FROM sp WHERE len(f) >= 8
        AND regexp_full_match(f[3], '{_DEC}') AND regexp_full_match(f[5], '{_DEC}')
        AND regexp_full_match(f[6], '{_DEC}')
        AND regexp_full_match(f[7], '[+-]?[0-9]+') AND TRY_CAST(f[7] AS BIGINT) IS NOT NULL
        AND regexp_full_match(f[8], '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
        AND TRY_CAST(f[8] AS DATE) IS NOT NULL),
y AS (SELECT ticker, year(date)::INTEGER AS year,
             first(close ORDER BY date, file_name DESC, line_no DESC) AS fc,
             first(close ORDER BY date DESC, file_name DESC, line_no DESC) AS lc,
             min(low) AS lo, max(high) AS hi, avg(volume) AS av
      FROM b GROUP BY ticker, year(date)),
nm AS (SELECT ticker, min(name) AS name FROM cc GROUP BY ticker)
SELECT y.ticker, coalesce(nm.name, 'Unknown') AS company_name, y.year,
       CASE WHEN fc = 0 THEN NULL ELSE printf('%.2f', (lc - fc) / fc * 100)::DOUBLE + 0.0 END
           AS pct_change,
       lo AS min_price, hi AS max_price, printf('%.2f', av)::DOUBLE + 0.0 AS avg_volume
FROM y LEFT JOIN nm ON y.ticker = nm.ticker
"""

# Parsed bars with the row rules of the price cleaning but the outlier rule.
_USABLE = """open IS NOT NULL AND close > 0 AND adj_close IS NOT NULL AND low IS NOT NULL
  AND high IS NOT NULL AND volume > 0"""
_IN_RANGE = "date BETWEEN DATE '1970-01-01' AND DATE '2018-12-31'"

CSV_ANALYSIS_RUN_SQL = f"""
WITH {CLEANED_CTES}, {CLASSIFIED_LINES_CTES},
v AS (SELECT * EXCLUDE (file_name, line_no) FROM ({_PARSED_SELECT}) p WHERE {_USABLE}),
s AS (SELECT avg(close) AS m, stddev_pop(close) AS sd FROM v),
b AS (SELECT DISTINCT v.* FROM v, s WHERE sd > 0 AND abs((close - m) / sd) < 3 AND {_IN_RANGE}),
r AS (SELECT ticker, year(date)::INTEGER AS year, first(close ORDER BY date, close) AS fc,
             last(close ORDER BY date, close) AS lc, min(low) AS lo, max(high) AS hi, avg(volume) AS av
      FROM b GROUP BY ticker, year(date)),
nm AS (SELECT DISTINCT ticker, name FROM cc)
{YEARLY_STATS_BODY}
"""

# Delivered bars that pass the price cleaning with the feed's moments of close (`s`).
DELIVERED_BARS_SQL = f"""SELECT p.* FROM ({_PARSED_SELECT}) p, s
      WHERE {_USABLE} AND sd_close > 0 AND abs((close - mean_close) / sd_close) < 3 AND {_IN_RANGE}"""

BACKFILL_QUOTES_SQL = f"""
WITH {CLEANED_CTES}, {CLASSIFIED_LINES_CTES}, s AS ({CLOSE_MOMENTS_SQL}),
v AS ({DELIVERED_BARS_SQL} AND NOT EXISTS (SELECT 1 FROM cq WHERE cq.ticker = p.ticker AND cq.date = p.date))
SELECT ticker, date, open, close, adj_close, low, high, volume, file_name, line_no FROM v
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY file_name DESC, line_no DESC) = 1
"""

REJECT_QUOTE_LINES_SQL = f"""
WITH {CLASSIFIED_LINES_CTES}
SELECT file_name, line_no, line, status AS reason FROM cl
WHERE status NOT IN ('accepted', 'skipped')
"""

DELIVERY_FILE_SUMMARY_SQL = f"""
WITH {CLASSIFIED_LINES_CTES}
SELECT file_name, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE status = 'accepted')::BIGINT AS n_accepted,
       count(*) FILTER (WHERE status NOT IN ('accepted', 'skipped'))::BIGINT AS n_rejected,
       count(*) FILTER (WHERE status = 'skipped')::BIGINT AS n_skipped,
       min(CASE WHEN status = 'accepted' THEN f[8]::DATE END) AS first_date,
       max(CASE WHEN status = 'accepted' THEN f[8]::DATE END) AS last_date
FROM cl GROUP BY file_name
"""


def parse_quote_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed bars from the accepted delivery lines; the rejects go to quarantine.

    One pass classifies every line and is stored; the parsed table and the
    quarantine are both written from it.
    """
    classified = materialize(spark, ops.classify_lines(read_quote_lines(spark, base_dir)),
                             job_dir(spark, base_dir, "parse_quote_lines", "classified"))
    rejected = (classified.where(F.col("status") == "rejected")
                .select("file_name", "line_no", "line", "reason"))
    write_table(rejected, job_dir(spark, base_dir, "parse_quote_lines", "quarantine"))
    parsed = classified.where(F.col("status") == "accepted").select(*ops.PARSED_COLUMNS)
    return materialize(spark, parsed, job_dir(spark, base_dir, "parse_quote_lines", "parsed"))


def reject_quote_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine: delivery lines that cannot be read, with the reason."""
    return ops.reject_lines(read_quote_lines(spark, base_dir))


def delivery_file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivery file: lines, accepted, rejected, skipped, and dates covered."""
    return ops.file_summary(read_quote_lines(spark, base_dir))


def reconcile_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered bars whose close disagrees with the feed's current bar."""
    parsed = ops.parse_lines(read_quote_lines(spark, base_dir))
    latest = latest_per_day(cleaned_quotes(spark, base_dir))
    return ops.reconcile(parsed, latest)


def halve_quote_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """First half of the delivered data lines in file order, written after a header line."""
    kept = halve_lines(read_quote_lines(spark, base_dir))
    out = job_dir(spark, base_dir, "halve_quote_lines")
    refuse_overwrite_of_input(out, table_path(base_dir, "quote_lines"))
    stored = materialize(spark, kept, f"{out}/table")
    header = spark.createDataFrame([(ops.HEADER,)], "line string").select(
        F.lit(None).cast("string").alias("file_name"), F.lit(0).cast("bigint").alias("line_no"),
        "line")
    text = header.unionByName(stored).orderBy(F.col("file_name").asc_nulls_first(), "line_no")
    text.select("line").write.mode("overwrite").text(f"{out}/text")
    return stored


def yearly_stats_from_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly statistics read straight from delivery lines, skipping unparsable ones.

    On a group's first and last date the line with the greatest
    (file_name, line_no) gives the close. Lines are folded per ticker and day
    where they are read, then per ticker and year.
    """
    bars = ops.lenient_bars(read_quote_lines(spark, base_dir))
    days = bars.groupBy("ticker", "date").agg(
        F.max_by("close", F.struct("file_name", "line_no")).alias("close"),
        F.min("low").alias("low"), F.max("high").alias("high"),
        exact_sum("volume").alias("vol"), F.count(F.lit(1)).alias("n"))
    years = days.groupBy("ticker", F.year("date").alias("year")).agg(
        F.min_by("close", "date").alias("first_close"), F.max_by("close", "date").alias("last_close"),
        F.min("low").alias("min_price"), F.max("high").alias("max_price"),
        (exact_sum("vol").cast("double") / F.sum("n")).alias("mean_volume"))
    names = one_name_per_ticker(cleaned_companies(spark, base_dir))
    named = years.join(names, "ticker", "left")
    result = named.select(
        "ticker", F.coalesce("company_name", F.lit("Unknown")).alias("company_name"),
        F.col("year").cast("int"),
        round_half_even(pct_change("first_close", "last_close")).alias("pct_change"),
        "min_price", "max_price", round_half_even("mean_volume").alias("avg_volume"))
    table = materialize(spark, result, job_dir(spark, base_dir, "yearly_stats_from_lines", "table"))
    write_tsv_report(table, job_dir(spark, base_dir, "yearly_stats_from_lines", "report"))
    return table


def ingest_delivery_files(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Load every delivery not loaded yet; return the loaded table."""
    return ingest_deliveries(spark, read_quote_lines(spark, base_dir),
                             target or job_dir(spark, base_dir, "ingest_delivery_files"))


def csv_analysis_run(spark: SparkSession, base_dir: str, delivery_files: str | None = None) -> DataFrame:
    """The run from raw delivery lines to the yearly statistics, with every stage stored.

    ``delivery_files`` names CSV files on disk to read instead of the table of
    lines. Bars carry no time of arrival: on a year's first date the lowest
    close counts, on its last the highest.
    """
    lines = read_text_lines(spark, delivery_files) if delivery_files else read_quote_lines(spark, base_dir)
    out = job_dir(spark, base_dir, "csv_analysis_run")
    classified = materialize(spark, ops.classify_lines(lines), f"{out}/classified")
    write_table(classified.where("status = 'rejected'").select("file_name", "line_no", "line", "reason"),
                f"{out}/quarantine")
    parsed = classified.where("status = 'accepted'").select(*ops.FIELD_NAMES)
    bars = materialize(spark, ops.usable_bars(parsed).distinct(), f"{out}/bars")
    stats = yearly_stats(bars.withColumn("received_at", F.lit(None).cast("timestamp")),
                         cleaned_companies(spark, base_dir))
    table = materialize(spark, stats, f"{out}/yearly_stats/table")
    write_csv_report(table, f"{out}/yearly_stats/report")
    return table


def backfill_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered bars for days that the feed lacks; the price history stores both together."""
    out = job_dir(spark, base_dir, "backfill_quotes")
    latest = materialize(spark, latest_per_day(cleaned_quotes(spark, base_dir)), f"{out}/latest")
    stats = close_stats(basic_valid_quotes(read_quotes(spark, base_dir)))
    added = materialize(spark, ops.missing_days(ops.parse_lines(read_quote_lines(spark, base_dir)), latest, stats),
                        f"{out}/added")
    write_table(latest.unionByName(added, allowMissingColumns=True), f"{out}/history")
    return added


def profile_delivery_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """The column types of each delivery file, and the values that spoil them."""
    return ops.column_types(read_quote_lines(spark, base_dir))
