"""Flat trend search (Task 3) and its relatives.

A yearly change is the whole-number first-to-last close change of a ticker's
year. A *flat run* is a stretch of years whose changes are all equal; runs
are found with ``lag`` over each series' yearly rows, which are already
aggregated (one row per series and year), so the window sorts small data.
Runs with the same years and change are then grouped across companies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertape.functions.numeric import pct_change, round_whole_even, round_whole_half_up
from tickertape.operators.yearly import (
    UNKNOWN, attach_names, company_names, one_name_per_ticker, with_year, yearly_rollup,
)
from tickertape.sources.sinks import staged

def since(prices: DataFrame, first_date: str) -> DataFrame:
    """Rows dated on or after ``first_date``; compared on the date column so
    the predicate reaches the scan."""
    return prices.where(F.col("date") >= F.lit(first_date).cast("date"))


def yearly_changes(prices: DataFrame, keys: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """Unrounded change per key and year, endpoints by date, received_at, close."""
    rolled = yearly_rollup(prices, keys=keys)
    return rolled.select(*keys, F.col("year").cast("int").alias("year"),
                         pct_change("first_close", "last_close").alias("change"))


def flat_sequences(changes: DataFrame, series: list[str], length: int = 3,
                   adjacent: bool = True, value: str = "pct_change",
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """Every window of ``length`` successive years of a series with one value.

    ``adjacent`` requires calendar-consecutive years; otherwise successive
    observed years count, gaps allowed. Windows overlap and never merge.
    Returns the series keys, the ``carry`` columns, ``year1`` ..
    ``year{length}`` and the value.
    """
    w = Window.partitionBy(*series).orderBy("year")
    cond = F.col(value).isNotNull()
    years = {}
    for i in range(1, length):
        prev_year = F.lag("year", i).over(w)
        prev_value = F.lag(value, i).over(w)
        cond = cond & (prev_value == F.col(value))
        if adjacent:
            cond = cond & (prev_year == F.col("year") - i)
        years[length - i] = prev_year
    tagged = changes.select(*series, *carry, "year", value,
                            *[years[j].alias(f"year{j}") for j in range(1, length)],
                            cond.alias("_flat"))
    out = tagged.where(F.coalesce(F.col("_flat"), F.lit(False)))
    return out.select(*series, *carry, *[F.col(f"year{j}").cast("int").alias(f"year{j}")
                                 for j in range(1, length)],
                      F.col("year").cast("int").alias(f"year{length}"), value)


def named_whole_changes(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Per ticker, company name and year: the whole-number change (ties to even).

    Built on the yearly rollup joined to every distinct cleaned name, like
    the yearly statistics; a null name is its own series.
    """
    changes = yearly_changes(prices)
    named = attach_names(changes, companies)
    return named.select("ticker", "company_name", "year",
                        round_whole_even("change").alias("pct_change"))


def flat_runs(prices: DataFrame, companies: DataFrame, length: int = 3) -> DataFrame:
    """Every run of ``length`` calendar-consecutive years with equal change."""
    seq = flat_sequences(named_whole_changes(prices, companies),
                         ["ticker", "company_name"], length=length)
    return seq.select("ticker", "company_name", "year1", "pct_change")


def longest_flat_streak(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Per series, the longest stretch of consecutive years with one change.

    Gaps and islands: a new streak starts where the year is not the previous
    year plus one or the change differs; a running sum of those starts
    numbers the streaks.
    """
    series = ["ticker", "company_name"]
    ch = named_whole_changes(prices, companies)
    w = Window.partitionBy(*series).orderBy("year")
    starts = ch.withColumn(
        "_new", F.when((F.lag("year").over(w) == F.col("year") - 1)
                       & F.lag("pct_change").over(w).eqNullSafe(F.col("pct_change")), 0)
        .otherwise(1))
    numbered = starts.withColumn(
        "_streak", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    streaks = numbered.groupBy(*series, "_streak").agg(
        F.min("year").alias("start_year"), F.max("year").alias("end_year"),
        F.first("pct_change").alias("pct_change"))
    streaks = streaks.withColumn("n_years", (F.col("end_year") - F.col("start_year") + 1).cast("int"))
    best = streaks.groupBy(*series).agg(
        F.min_by(F.struct("start_year", "end_year", "n_years", "pct_change"),
                 F.struct(-F.col("n_years"), F.col("start_year"))).alias("b"))
    return best.select(*series, F.col("b.start_year").cast("int").alias("start_year"),
                       F.col("b.end_year").cast("int").alias("end_year"),
                       F.col("b.n_years").cast("int").alias("n_years"),
                       F.col("b.pct_change").alias("pct_change")).where(F.col("n_years") >= 2)


def group_runs(runs: DataFrame, keys: list[str], name: str = "company_name",
               min_size: int = 2) -> DataFrame:
    """Group runs across companies; names sorted by code point, repeats kept."""
    grouped = runs.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.coalesce(F.col(name), F.lit(UNKNOWN)))).alias("companies"),
        F.count(F.lit(1)).alias("n_companies"))
    return grouped.where(F.col("n_companies") >= min_size)


def calendar_runs(prices: DataFrame, companies: DataFrame, first_date: str = "2000-01-01") -> DataFrame:
    """Runs of three calendar years with equal change, one name per ticker.

    A ticker with two or more distinct cleaned names has no runs; a ticker
    with none runs under 'Unknown'.
    """
    return calendar_runs_of_changes(yearly_changes(since(prices, first_date)), companies)


def calendar_runs_of_changes(changes: DataFrame, companies: DataFrame) -> DataFrame:
    """Calendar runs from unrounded yearly changes (ticker, year, change)."""
    names = company_names(companies)
    per_ticker = names.groupBy("ticker").agg(F.count(F.lit(1)).alias("_k"),
                                             F.first("company_name").alias("company_name"))
    named = (changes.join(per_ticker, "ticker", "left")
             .where(F.coalesce(F.col("_k"), F.lit(1)) == 1)
             .select("ticker", F.coalesce("company_name", F.lit(UNKNOWN)).alias("company_name"),
                     "year", round_whole_even("change").alias("pct_change")))
    return flat_sequences(named, ["ticker"], length=3, carry=("company_name",))


def trend_groups(prices: DataFrame, companies: DataFrame, first_date: str = "2000-01-01",
                 min_size: int = 2) -> DataFrame:
    """Task 3: groups of companies sharing a flat three-calendar-year run."""
    return group_calendar_runs(calendar_runs(prices, companies, first_date), min_size)


def group_calendar_runs(runs: DataFrame, min_size: int = 2) -> DataFrame:
    """Trend groups from calendar runs: one row per (year1, change) with enough runs."""
    grouped = group_runs(runs, ["year1", "pct_change"], min_size=min_size)
    return grouped.select(F.col("year1").cast("int").alias("year1"),
                          (F.col("year1") + 1).cast("int").alias("year2"),
                          (F.col("year1") + 2).cast("int").alias("year3"),
                          F.col("pct_change").cast("bigint").alias("pct_change"), "companies")


def sector_groups(runs: DataFrame, sectors: DataFrame, min_size: int = 2) -> DataFrame:
    """Trend groups within each sector, from calendar runs and (ticker, sector) pairs."""
    grouped = group_runs(runs.join(sectors, "ticker"), ["sector", "year1", "pct_change"], min_size=min_size)
    return grouped.select("sector", "year1", (F.col("year1") + 1).alias("year2"), (F.col("year1") + 2).alias("year3"),
                          "pct_change", "companies")


def trend_label(df: DataFrame) -> Column:
    """'2001:5, 2002:5, 2003:5' from year1..year3 and pct_change."""
    parts = [F.concat(F.col(f"year{i}").cast("string"), F.lit(":"),
                      F.col("pct_change").cast("string")) for i in (1, 2, 3)]
    return F.concat_ws(", ", *parts)


def observed_year_groups(prices: DataFrame, companies: DataFrame, min_size: int = 2) -> DataFrame:
    """Task 3 over successive observed years, gaps allowed, all years.

    Each ticker takes one name (the least cleaned one, else 'Unknown'). On
    both the first and the last date of a year, the latest received row gives
    the close, the higher close on a tie.
    """
    # On both ends the latest arrival of the day wins, then the higher close.
    micros = F.unix_micros("received_at")
    rolled = (with_year(prices).groupBy("ticker", "year").agg(
        F.min_by("close", F.struct(F.col("date"), -micros, -F.col("close"))).alias("first_close"),
        F.max_by("close", F.struct("date", "received_at", "close")).alias("last_close")))
    names = one_name_per_ticker(companies)
    changes = (rolled.join(names, "ticker", "left")
               .select("ticker", F.coalesce("company_name", F.lit(UNKNOWN)).alias("company_name"),
                       F.col("year").cast("int").alias("year"),
                       round_whole_even(pct_change("first_close", "last_close")).alias("pct_change")))
    runs = flat_sequences(changes, ["ticker"], length=3, adjacent=False, carry=("company_name",))
    grouped = group_runs(runs, ["year1", "year2", "year3", "pct_change"], min_size=min_size)
    return grouped.select("year1", "year2", "year3", F.col("pct_change").cast("bigint"),
                          "companies", F.col("n_companies").cast("bigint"))


def observed_report_line() -> Column:
    """'2001,2002,2003: 5%: A, B'."""
    return F.format_string("%d,%d,%d: %d%%: %s", F.col("year1"), F.col("year2"), F.col("year3"),
                           F.col("pct_change"), F.array_join("companies", ", "))


def run_end_groups(prices: DataFrame, companies: DataFrame, first_date: str = "2001-01-01") -> DataFrame:
    """Task 3 as run-end years: every group reported, labels as text.

    Each (ticker, name, year) carries a half-up whole-number label such as
    '5%'. Ordered by year, then name, within the ticker, a row ends a run
    when its label equals the two before it; year2 and year3 are the years
    of the next two run ends of the ticker.
    """
    changes = yearly_changes(since(prices, first_date))
    named = attach_names(changes, companies, how="inner").select(
        "ticker", "company_name", "year",
        F.concat(round_whole_half_up("change").cast("string"), F.lit("%")).alias("label"))
    w = Window.partitionBy("ticker").orderBy("year", "company_name")
    ends = named.withColumn(
        "_end", F.coalesce((F.lag("label", 1).over(w) == F.col("label"))
                           & (F.lag("label", 2).over(w) == F.col("label")), F.lit(False))
    ).where("_end")
    ahead = ends.select("ticker", "company_name", "year", "label",
                        F.lead("year", 1).over(w).alias("year2"),
                        F.lead("year", 2).over(w).alias("year3"))
    ahead = ahead.where(F.col("year3").isNotNull())
    grouped = ahead.groupBy("year", "year2", "year3", "label").agg(
        F.array_join(F.array_sort(F.collect_list("company_name")), ", ").alias("company_names"))
    return grouped.select(F.col("year").cast("int").alias("year1"),
                          F.col("year2").cast("int"), F.col("year3").cast("int"),
                          F.col("label").alias("pct_change"), "company_names")


def gap_years(prices: DataFrame) -> DataFrame:
    """Calendar years strictly inside a ticker's span that hold none of its rows."""
    present = with_year(prices).select("ticker", F.col("year").cast("int").alias("year")).distinct()
    spans = present.groupBy("ticker").agg(F.min("year").alias("y0"), F.max("year").alias("y1"))
    inside = (spans.where(F.col("y1") - F.col("y0") >= 2)
              .select("ticker", F.explode(F.sequence(F.col("y0") + 1, F.col("y1") - 1)).alias("year")))
    return inside.join(present, ["ticker", "year"], "left_anti").select(
        "ticker", F.col("year").cast("int").alias("year"))


def component_edges(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes and undirected edges of the name graph of trend groups.

    Each group links every member to its least member (a star), which has
    the same connected components as linking all pairs but grows linearly
    with the group.
    """
    members = groups.select(F.col("companies")[0].alias("hub"),
                            F.explode("companies").alias("name"))
    nodes = members.select("name").distinct()
    star = members.where(F.col("hub") != F.col("name"))
    edges = (star.select(F.col("hub").alias("src"), F.col("name").alias("dst"))
             .unionByName(star.select(F.col("name").alias("src"), F.col("hub").alias("dst")))
             .distinct())
    return nodes, edges


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Least-label propagation until no label changes.

    Each round every node takes the least label among itself and its
    neighbours, and then that label's own label, so labels travel ever
    longer steps along a chain. Labels are stored every round to keep
    the plan short.
    """
    labels = staged(nodes.select("name", F.col("name").alias("component")), "labels")
    settled = False
    while not settled:
        offered = (edges.join(labels, edges.src == labels.name)
                   .select(F.col("dst").alias("name"), "component"))
        nearer = (labels.unionByName(offered).groupBy("name")
                  .agg(F.min("component").alias("near")))
        updated = staged(nearer.join(labels.toDF("near", "component"), "near")
                         .select("name", "component"), "labels")
        settled = (updated.alias("u").join(labels.alias("l"), "name")
                   .where(F.col("u.component") != F.col("l.component")).isEmpty())
        labels = updated
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("name", "component",
                                                  F.col("component_size").cast("bigint"))


TREND_FORMS = ("calendar", "observed", "run_ends")


def find_trend_groups(prices: DataFrame, companies: DataFrame, form: str = "calendar") -> DataFrame:
    """Trend groups in one of three forms.

    ``calendar``: three calendar-consecutive years since 2000, groups of two
    or more (``trend_groups``). ``observed``: three successive observed years,
    gaps allowed, all years, one name per ticker (``observed_year_groups``).
    ``run_ends``: run-end years after 2000 with half-up text labels, every
    group (``run_end_groups``).
    """
    if form == "calendar":
        return trend_groups(prices, companies)
    if form == "observed":
        return observed_year_groups(prices, companies)
    if form == "run_ends":
        return run_end_groups(prices, companies)
    raise ValueError(f"unknown trend form {form!r}; expected one of {TREND_FORMS}")
