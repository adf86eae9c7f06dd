"""Sources a load can read from.

A load needs four things from its source: the whole table, the key's bounds,
the table split into key ranges, and the table split into condition slices.
:class:`DatabaseSource` answers them over JDBC; :class:`TableSource` answers
them for any table Spark reads natively (a Parquet folder, a catalog table).

For a file table Spark already splits the scan into byte ranges read in
parallel, so a key-range read is the plain scan: splitting by key would only
add a shuffle to a copy.  Condition slices become one scan whose rows are
repeated once per satisfied condition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemill.operators.text_ranges import KeyRange
from tidemill.operators.windows import WindowPredicate, union_slices
from tidemill.sources.jdbc import (
    JdbcTable,
    jdbc_auto_range_scan,
    jdbc_balanced_scan,
    jdbc_bounds,
    jdbc_predicate_scan,
    jdbc_range_scan,
    jdbc_scan,
)


@dataclass(frozen=True)
class TableSource:
    """A table Spark reads natively: a path in ``format`` or a catalog ``table``."""

    path: str | None = None
    table: str | None = None
    format: str = "parquet"
    schema: T.StructType | None = None

    def scan(self, spark: SparkSession) -> DataFrame:
        if self.table:
            return spark.table(self.table)
        reader = spark.read.format(self.format)
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.load(self.path)

    def bounds(self, spark: SparkSession, column: str) -> DataFrame:
        c = F.col(column)
        return self.scan(spark).agg(F.min(c).cast("bigint").alias("lo"), F.max(c).cast("bigint").alias("hi"),
                                    F.count(F.lit(1)).alias("n_rows"))

    def range_scan(self, spark: SparkSession, column: str, lower, upper, n: int) -> DataFrame:
        if n is None or int(n) < 1:
            raise ValueError("the number of range slices must be a positive integer")
        return self.scan(spark)

    def auto_range_scan(self, spark: SparkSession, column: str, n: int, lower=None, upper=None) -> DataFrame:
        return self.range_scan(spark, column, lower, upper, n)

    def slices(self, spark: SparkSession, conditions) -> DataFrame:
        conds = [c.column() if isinstance(c, (KeyRange, WindowPredicate)) else c for c in conditions]
        return union_slices(self.scan(spark), conds)

    def slice_count(self, conditions) -> int:
        return len(list(conditions))

    def where_split(self, spark: SparkSession, predicate: WindowPredicate, column: str, n: int) -> DataFrame:
        """Rows matching ``predicate``; file splits already parallelise the read."""
        return self.scan(spark).where(predicate.column())

    def balanced_scan(self, spark: SparkSession, column: str, n: int) -> DataFrame:
        """The whole table; file splits are already balanced by size."""
        return self.scan(spark)


@dataclass(frozen=True)
class DatabaseSource:
    """A database table read over JDBC (see :mod:`tidemill.sources.jdbc`)."""

    src: JdbcTable

    def scan(self, spark: SparkSession) -> DataFrame:
        return jdbc_scan(spark, self.src)

    def bounds(self, spark: SparkSession, column: str) -> DataFrame:
        return jdbc_bounds(spark, self.src, column)

    def range_scan(self, spark: SparkSession, column: str, lower, upper, n: int) -> DataFrame:
        return jdbc_range_scan(spark, self.src, column, lower, upper, n)

    def auto_range_scan(self, spark: SparkSession, column: str, n: int, lower=None, upper=None) -> DataFrame:
        return jdbc_auto_range_scan(spark, self.src, column, n, lower, upper)

    def balanced_scan(self, spark: SparkSession, column: str, n: int) -> DataFrame:
        return jdbc_balanced_scan(spark, self.src, column, n)

    def slices(self, spark: SparkSession, conditions) -> DataFrame:
        sql = [c.sql(self.src.quote) if isinstance(c, (KeyRange, WindowPredicate)) else c for c in conditions]
        return jdbc_predicate_scan(spark, self.src, sql)

    def where_split(self, spark: SparkSession, predicate: WindowPredicate, column: str, n: int) -> DataFrame:
        """Rows matching ``predicate`` read as ``n`` key ranges between the matching rows' bounds.

        The bounds come from one aggregate query in the database restricted to
        the predicate; every slice's query carries the predicate as well.
        """
        row = jdbc_bounds(spark, self.src, column, predicate.sql(self.src.quote)).first()
        scan = (self.scan(spark) if row is None or row["lo"] is None
                else jdbc_range_scan(spark, self.src, column, row["lo"], row["hi"], n))
        return scan.where(predicate.column())

    def slice_count(self, conditions) -> int:
        return len(list(conditions))


def as_source(source) -> TableSource | DatabaseSource:
    """Accept a source object, a :class:`JdbcTable`, or a Parquet path."""
    if isinstance(source, (TableSource, DatabaseSource)):
        return source
    if isinstance(source, JdbcTable):
        return DatabaseSource(source)
    if isinstance(source, str):
        return TableSource(path=source)
    raise TypeError(f"cannot read from {source!r}")
