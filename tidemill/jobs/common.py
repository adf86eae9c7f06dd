"""Shared pieces of the ready-made jobs over a folder of tables.

The jobs read the monitored-file tables from a folder holding one Parquet
file or folder per table (``<data_dir>/<name>.parquet``).  Jobs that write
create their target tables, as described by the ``target_columns`` catalog, in
a fresh database under the shared working folder, so runs never collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemill.functions.times import TimeColumn
from tidemill.session import new_run_id, work_path
from tidemill.sinks.tables import create_table, table_spec
from tidemill.sources.base import TableSource

# The source table's time columns, in the order a load lists them: the creation
# hour as text, then the last update as an epoch number (ms, or s if 10 digits).
CREATE_TIME = TimeColumn("create_time", "yyyy-MM-dd-HH")
UPDATE_TIME = TimeColumn("update_time", None, "auto")
FILE_TIME_COLUMNS = (CREATE_TIME, UPDATE_TIME)

# Other text time columns of the source table and their patterns.
FILE_DAY = TimeColumn("file_day", "yyyyMMdd")
ACK_TIME = TimeColumn("ack_time", "yyyyMMddHHmmss")

LANDING_TABLE = "ods_monitored_files"
SNAPSHOT_TABLE = "snap_monitored_files"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def source(data_dir: str, name: str) -> TableSource:
    return TableSource(path=table_path(data_dir, name))


def new_database(spark: SparkSession, prefix: str = "tidemill") -> str:
    """Create an empty database in the shared working folder and return its name."""
    run = new_run_id()
    name = f"{prefix}_{run}"
    location = work_path(spark, "warehouse", run)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def make_target(spark: SparkSession, data_dir: str, database: str, table: str) -> str:
    """Create ``database.table`` as the column catalog describes it; returns its name."""
    spec = table_spec(read_table(spark, data_dir, "target_columns"), table)
    location = work_path(spark, "warehouse", database, table)
    return create_table(spark, f"{database}.{table}", spec, location)


def landing_with_history(spark: SparkSession, data_dir: str, database: str) -> str:
    """A landing table holding what earlier loads left (``landed_files``)."""
    from tidemill.sinks.tables import overwrite_partitions

    target = make_target(spark, data_dir, database, LANDING_TABLE)
    overwrite_partitions(read_table(spark, data_dir, "landed_files"), target, rebalance=False)
    return target
