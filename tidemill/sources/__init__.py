"""Where loads read from: JDBC database tables, tables Spark reads natively, and text dumps."""

from tidemill.sources.base import DatabaseSource, TableSource, as_source
from tidemill.sources.dumps import DumpSource, read_dump, write_dump
from tidemill.sources.jdbc import (
    JdbcTable,
    jdbc_auto_range_scan,
    jdbc_balanced_ranges,
    jdbc_balanced_scan,
    jdbc_bounds,
    jdbc_predicate_scan,
    jdbc_range_scan,
    jdbc_scan,
)

__all__ = [
    "DatabaseSource", "DumpSource", "TableSource", "as_source", "read_dump", "write_dump", "JdbcTable", "jdbc_auto_range_scan", "jdbc_balanced_ranges",
    "jdbc_balanced_scan", "jdbc_bounds", "jdbc_predicate_scan", "jdbc_range_scan", "jdbc_scan",
]
