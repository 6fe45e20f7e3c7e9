"""Text expressions: missing-value tokens, number and date recognition."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that a CSV reader takes as a missing value (the default NA tokens of
# pandas' read_csv), compared exactly.
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND",
    "1.#QNAN", "-1.#QNAN",
]

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. No NaN, no infinity, no spaces.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integer written without a decimal point.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# year-month-day with optional zero padding of month and day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# Tickers made only of the letters A to Z.
TICKER_PATTERN = r"^[A-Z]+$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """Null, or exactly one of the missing-value tokens."""
    return col(c).isNull() | col(c).isin(MISSING_TOKENS)


def missing_to_null(c: Column | str) -> Column:
    return F.when(~is_missing(c), col(c))


def is_decimal_text(c: Column | str) -> Column:
    return F.coalesce(col(c).rlike(DECIMAL_PATTERN), F.lit(False))


def is_finite_decimal(c: Column | str) -> Column:
    """A decimal number that a double can hold: '1e999' is out of range."""
    return is_decimal_text(c) & F.coalesce(F.abs(col(c).try_cast("double")) < float("inf"), F.lit(False))


def is_integer_text(c: Column | str) -> Column:
    return F.coalesce(col(c).rlike(INTEGER_PATTERN), F.lit(False))


def parse_date_text(c: Column | str) -> Column:
    """A real calendar date from 'y-M-d' text, null for anything else."""
    return F.when(col(c).rlike(DATE_PATTERN),
                  F.try_to_date(col(c), "y-M-d"))


def only_letters(c: Column | str) -> Column:
    """The whole text is letters A to Z (a trailing newline does not pass)."""
    return F.coalesce(col(c).rlike(TICKER_PATTERN) & ~col(c).contains("\n"),
                      F.lit(False))
