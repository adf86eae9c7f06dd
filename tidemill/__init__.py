"""tidemill: load relational tables into a Parquet warehouse with Spark, and audit what landed.

Subpackages: ``functions`` (column expressions), ``sources`` (JDBC and native
tables), ``operators`` (filters, shaping, audits, planning), ``sinks``
(catalog tables), ``plans`` (loads), ``streaming`` (ingest as streams) and
``jobs`` (ready-made jobs over a folder of tables).  The names below are the
usual entry points.
"""

from tidemill.functions.times import TimeColumn
from tidemill.plans.loads import LoadReport, full_load, incremental_extract, incremental_load, run_pipeline
from tidemill.sources import DatabaseSource, JdbcTable, TableSource

__version__ = "0.1.0"

__all__ = [
    "TimeColumn", "LoadReport", "full_load", "incremental_extract", "incremental_load", "run_pipeline",
    "DatabaseSource", "JdbcTable", "TableSource",
]
