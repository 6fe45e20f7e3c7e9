"""Parsing of raw CSV delivery lines into typed daily bars.

Each line is split with Spark's own regular expressions, so parsing stays in
the JVM and runs line by line in parallel: commas split fields unless they
sit inside double quotes, a doubled quote inside a quoted field is one quote,
and a final carriage return is ignored. A line is then accepted, rejected
with the first failing check as its reason, or skipped (header text or an
empty line).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertape.functions.text import (
    is_decimal_text, is_finite_decimal, is_integer_text, is_missing, missing_to_null, parse_date_text,
)
from tickertape.operators.cleaning import (
    CloseStats, close_stats, complete_row, in_date_range, positive, within_z,
)

# The header line of a delivery file.
HEADER = "ticker,open,close,adj_close,low,high,volume,date"
FIELD_NAMES = ["ticker", "open", "close", "adj_close", "low", "high", "volume", "date"]
NUMBER_FIELDS = ["open", "close", "adj_close", "low", "high"]

# A field after its comma: a quoted text that ends before a comma or the end
# of the line, or anything up to the next comma. No part is tried twice, so
# the time grows with the length of the line only.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'

PARSED_COLUMNS = ["file_name", "line_no", *FIELD_NAMES]
_TYPED = ("ticker string, open double, close double, adj_close double, low double, high double, "
          "volume bigint, date date")
PARSED_SCHEMA = f"file_name string, line_no bigint, {_TYPED}"
CLASSIFIED_SCHEMA = f"file_name string, line_no bigint, line string, status string, reason string, {_TYPED}"


def strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(line: Column) -> Column:
    """The CSV fields of a line as an array of strings."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1), unquote)


def _fields(df: DataFrame) -> DataFrame:
    """The lines with their text and fields, split once per line.

    The fields come out of ``explode``, which the optimizer never repeats; a
    plain column would be split again in every filter and field above it.
    """
    text = strip_carriage_return(F.col("line"))
    return df.select("file_name", "line_no", "line", text.alias("_text")).select(
        "*", F.explode(F.array(split_fields(F.col("_text")))).alias("_f"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its status ('accepted', 'rejected', 'skipped'), reason and typed fields."""
    df = _fields(lines)
    f = [F.get(F.col("_f"), i) for i in range(8)]
    n = F.size("_f")
    skipped = (F.col("_text") == F.lit(HEADER)) | (F.col("_text") == F.lit(""))
    bad_number = F.lit(False)
    for i in range(1, 6):
        bad_number = bad_number | (~is_missing(f[i]) & ~is_finite_decimal(f[i]))
    volume_ok = is_missing(f[6]) | (is_integer_text(f[6]) & f[6].try_cast("bigint").isNotNull())
    reason = (F.when(skipped, None)
              .when(n < 8, "fields")
              .when(is_missing(f[0]), "ticker")
              .when(bad_number, "number")
              .when(~volume_ok, "volume")
              .when(parse_date_text(f[7]).isNull(), "date"))
    status = (F.when(skipped, "skipped").when(reason.isNull(), "accepted").otherwise("rejected"))
    typed = [f[0].alias("ticker")]
    typed += [missing_to_null(f[i]).try_cast("double").alias(FIELD_NAMES[i]) for i in range(1, 6)]
    typed += [missing_to_null(f[6]).try_cast("bigint").alias("volume"),
              parse_date_text(f[7]).alias("date")]
    return df.select("file_name", "line_no", "line", status.alias("status"),
                     reason.alias("reason"), *typed)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines as typed daily bars."""
    return classify_lines(lines).where(F.col("status") == "accepted").select(*PARSED_COLUMNS)


def reject_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither skipped nor accepted, with the reason."""
    return (classify_lines(lines).where(F.col("status") == "rejected")
            .select("file_name", "line_no", "line", "reason"))


def file_summary(lines: DataFrame) -> DataFrame:
    """Per delivery file: lines read, accepted, rejected, skipped, and dates covered."""
    c = classify_lines(lines)

    def count_of(status: str) -> Column:
        return F.sum(F.when(F.col("status") == status, 1).otherwise(0)).cast("bigint")

    accepted_date = F.when(F.col("status") == "accepted", F.col("date"))
    return c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), count_of("accepted").alias("n_accepted"),
        count_of("rejected").alias("n_rejected"), count_of("skipped").alias("n_skipped"),
        F.min(accepted_date).alias("first_date"), F.max(accepted_date).alias("last_date"))


def lenient_bars(lines: DataFrame) -> DataFrame:
    """Lines usable by the yearly statistics read straight from text.

    Only the fields the statistics read are checked: close, low and high are
    decimal numbers, volume an integer, date a real date; the ticker is taken
    as it is. Other lines, headers included, are skipped without failing.
    """
    df = _fields(lines)
    f = [F.get(F.col("_f"), i) for i in range(8)]
    usable = ((F.size("_f") >= 8) & is_finite_decimal(f[2]) & is_finite_decimal(f[4])
              & is_finite_decimal(f[5]) & is_integer_text(f[6])
              & f[6].try_cast("bigint").isNotNull() & parse_date_text(f[7]).isNotNull())
    return df.where(usable).select(
        "file_name", "line_no", f[0].alias("ticker"), f[2].try_cast("double").alias("close"),
        f[4].try_cast("double").alias("low"), f[5].try_cast("double").alias("high"),
        f[6].try_cast("bigint").alias("volume"), parse_date_text(f[7]).alias("date"))


def usable_bars(parsed: DataFrame, stats: CloseStats | None = None) -> DataFrame:
    """Parsed bars that pass the row rules of the price cleaning.

    The outlier rule takes the moments given, or those of the bars themselves.
    """
    valid = parsed.where(complete_row(FIELD_NAMES) & positive("close") & positive("volume"))
    return valid.where(within_z(F.col("close"), stats or close_stats(valid)) & in_date_range("date"))


def missing_days(parsed: DataFrame, latest: DataFrame, stats: CloseStats) -> DataFrame:
    """One usable delivered bar per ticker and day that the feed lacks: the last one delivered."""
    spare = usable_bars(parsed, stats).join(latest.select("ticker", "date"), ["ticker", "date"], "left_anti")
    columns = ["open", "close", "adj_close", "low", "high", "volume", "file_name", "line_no"]
    last = F.max_by(F.struct(*columns), F.struct("file_name", "line_no"))
    return spare.groupBy("ticker", "date").agg(last.alias("r")).select("ticker", "date", *[f"r.{c}" for c in columns])


def column_types(lines: DataFrame) -> DataFrame:
    """Per delivery file and column: how many values are of each kind, and the type that fits all."""
    df = _fields(lines)
    counted = (F.col("_text") != HEADER) & (F.col("_text") != "")
    values = df.select("file_name", counted.alias("counted"), F.posexplode(F.array(*[
        F.get(F.col("_f"), i) for i in range(len(FIELD_NAMES))])).alias("column_no", "value"))
    value = F.col("value")
    kind = (F.when(is_missing(value), "missing")
            .when(is_integer_text(value) & value.try_cast("bigint").isNotNull(), "integer")
            .when(is_decimal_text(value), "decimal")
            .when(parse_date_text(value).isNotNull(), "date").otherwise("text"))
    kinds = ["missing", "integer", "decimal", "date", "text"]
    found = values.select("file_name", "column_no", F.when(F.col("counted"), kind).alias("kind")).groupBy(
        "file_name", "column_no").agg(*[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in kinds])
    n = {k: F.col(f"n_{k}") for k in kinds}
    numbers, others = n["integer"] + n["decimal"], n["date"] + n["text"]
    fits = (F.when((numbers > 0) & (others == 0), F.when(n["decimal"] == 0, "bigint").otherwise("double"))
            .when((n["date"] > 0) & (numbers + n["text"] == 0), "date").otherwise("string"))
    names = F.array(*[F.lit(name) for name in FIELD_NAMES])
    return found.select("file_name", "column_no", F.get(names, F.col("column_no")).alias("column_name"),
                        *[f"n_{k}" for k in kinds], fits.alias("inferred_type"))


def reconcile(parsed: DataFrame, latest: DataFrame) -> DataFrame:
    """Delivered bars whose close is null or differs from the feed's current bar."""
    feed = latest.select("ticker", "date", F.col("close").alias("feed_close"),
                         F.col("received_at").alias("feed_received_at"))
    joined = parsed.select("file_name", "line_no", "ticker", "date",
                           F.col("close").alias("line_close")).join(feed, ["ticker", "date"])
    differs = F.col("line_close").isNull() | (F.col("line_close") != F.col("feed_close"))
    return joined.where(differs).select("file_name", "line_no", "ticker", "date", "line_close",
                                        "feed_close", "feed_received_at")
