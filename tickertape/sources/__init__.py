"""Scans and sinks: typed table readers, CSV readers and report writers."""

from tickertape.sources.tables import (
    COMPANIES_SCHEMA, QUOTE_LINES_SCHEMA, QUOTES_SCHEMA, QUOTE_COLUMNS,
    read_companies, read_quote_lines, read_quotes, read_table, table_path,
)
