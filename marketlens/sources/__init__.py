"""Source tables and reports: declared schemas, typed reading with copy removal, the
load job writing clean typed tables, and CSV report writing and reading."""

from marketlens.sources.reports import read_report, write_report
from marketlens.sources.tables import Sources, load_tables

__all__ = ["Sources", "load_tables", "read_report", "write_report"]
