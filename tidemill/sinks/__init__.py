"""Where loads write to: Parquet catalog tables, whole or by day partition."""

from tidemill.sinks.tables import (
    MergeRun,
    TableSpec,
    commit_merge,
    counted_write,
    create_table,
    merge_partitions,
    merge_run,
    overwrite_partitions,
    overwrite_table,
    partition_columns,
    replace_keys,
    table_schema,
    table_spec,
)

__all__ = [
    "MergeRun", "TableSpec", "commit_merge", "counted_write", "create_table", "merge_partitions", "merge_run",
    "overwrite_partitions", "overwrite_table", "partition_columns", "replace_keys", "table_schema", "table_spec",
]
