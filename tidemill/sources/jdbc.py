"""Relational database tables read over JDBC.

Every read is planned by Spark's JDBC data source:

* :func:`jdbc_scan` reads the table over one connection;
* :func:`jdbc_range_scan` splits the read into ``n`` parallel ranges of an
  integer key.  The bounds only place the split points: the first range is
  open below (and takes NULL keys), the last open above, so no row is lost
  whatever bounds are given;
* :func:`jdbc_auto_range_scan` first asks the database for the key's true
  minimum and maximum (an aggregate that runs in the database, not in Spark)
  and keeps any bound the caller gave;
* :func:`jdbc_predicate_scan` reads one slice per SQL condition, evaluated by
  the database.  A row matching k conditions is read k times;
* :func:`jdbc_balanced_scan` reads slices of about equal row counts even when
  the keys are skewed, with ranges chosen from key histograms the database
  computes (only over-full ranges are refined).

Filters applied to the returned DataFrame with ``where`` on bare columns are
pushed into the database's ``WHERE`` clause by Catalyst.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcTable:
    """A database table: connection URL, table name and JDBC options.

    Credentials belong in ``options`` (``user``, ``password``) and are kept out
    of ``repr``.  ``fetchsize`` defaults to 10 000 rows per round trip; MySQL
    also needs ``useCursorFetch=true`` in the URL for it to take effect.
    """

    url: str
    table: str
    options: dict = field(default_factory=dict, repr=False)

    def reader_options(self) -> dict:
        opts = {"url": self.url, "fetchsize": "10000"}
        opts.update({k: str(v) for k, v in self.options.items()})
        return opts

    def quote(self, name: str) -> str:
        """Quote an identifier the way the database expects."""
        if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:")):
            return "`" + name.replace("`", "``") + "`"
        return '"' + name.replace('"', '""') + '"'


def jdbc_scan(spark: SparkSession, src: JdbcTable) -> DataFrame:
    """The whole table over one connection, with the schema the database reports."""
    return spark.read.format("jdbc").options(**src.reader_options()).option("dbtable", src.table).load()


def jdbc_range_scan(spark: SparkSession, src: JdbcTable, column: str, lower: int, upper: int,
                    n: int) -> DataFrame:
    """The whole table as ``n`` parallel ranges of an integer column."""
    if n is None or int(n) < 1:
        raise ValueError("the number of range slices must be a positive integer")
    lower, upper = int(lower), int(upper)
    if lower > upper:
        raise ValueError(f"lower bound {lower} is above upper bound {upper}")
    return (spark.read.format("jdbc").options(**src.reader_options())
            .option("dbtable", src.table)
            .option("partitionColumn", column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(int(n)))
            .load())


def jdbc_bounds(spark: SparkSession, src: JdbcTable, column: str, where: str | None = None) -> DataFrame:
    """One row ``lo, hi, n_rows``: the key's true bounds and the row count, computed in the database.

    ``where`` (trusted SQL) restricts the rows, e.g. to the window of a batch.
    """
    q = src.quote(column)
    condition = f" WHERE {where}" if where else ""
    query = (f"SELECT MIN({q}) AS lo, MAX({q}) AS hi, COUNT(*) AS n_rows FROM {src.table}{condition}")
    df = spark.read.format("jdbc").options(**src.reader_options()).option("query", query).load()
    cols = df.columns
    return df.selectExpr(f"CAST(`{cols[0]}` AS BIGINT) AS lo", f"CAST(`{cols[1]}` AS BIGINT) AS hi",
                         f"CAST(`{cols[2]}` AS BIGINT) AS n_rows")


def jdbc_auto_range_scan(spark: SparkSession, src: JdbcTable, column: str, n: int,
                         lower: int | None = None, upper: int | None = None) -> DataFrame:
    """Range scan with missing bounds taken from the table's true minimum and maximum.

    A bound the caller gave is kept.  An empty table, or one whose key is
    entirely NULL, is read with a plain scan.
    """
    if lower is None or upper is None:
        row = jdbc_bounds(spark, src, column).first()
        if row is None or row["lo"] is None:
            return jdbc_scan(spark, src)
        lower = row["lo"] if lower is None else lower
        upper = row["hi"] if upper is None else upper
        if lower > upper:
            lower, upper = min(lower, upper), max(lower, upper)
    return jdbc_range_scan(spark, src, column, lower, upper, n)


def _key_histogram(spark: SparkSession, src: JdbcTable, column: str, lo: int, hi: int,
                   width: int) -> list[tuple[int, int, int]]:
    """Rows per key bucket ``[lo + k*width, lo + (k+1)*width)`` inside ``[lo, hi)``, counted in the database."""
    q = src.quote(column)
    query = (f"SELECT b, COUNT(*) AS n FROM (SELECT FLOOR(({q} - {lo}) / {width}) AS b FROM {src.table} "
             f"WHERE {q} >= {lo} AND {q} < {hi}) buckets GROUP BY b")
    rows = spark.read.format("jdbc").options(**src.reader_options()).option("query", query).load().collect()
    out = []
    for r in rows:
        k = int(r[0])
        out.append((lo + k * width, min(lo + (k + 1) * width, hi), int(r[1])))
    return out


def jdbc_balanced_ranges(spark: SparkSession, src: JdbcTable, column: str, n: int,
                         fanout: int = 1024) -> list[tuple[int, int]]:
    """Half-open key ranges covering the key's span with roughly equal row counts.

    Only ranges holding more than ``1/n`` of the rows are refined, each with
    one ``GROUP BY`` query in the database over ``fanout`` equal key buckets;
    a few rounds reach single keys even for spans of 10**18.  The buckets are
    then packed in key order into at most about ``n`` ranges.  Only counts
    travel to Spark's driver, never keys.
    """
    if n is None or int(n) < 1:
        raise ValueError("the number of slices must be a positive integer")
    b = jdbc_bounds(spark, src, column).first()
    if b is None or b["lo"] is None:
        return []
    q = src.quote(column)
    counted = (spark.read.format("jdbc").options(**src.reader_options())
               .option("query", f"SELECT COUNT({q}) AS n FROM {src.table}").load().first()[0])
    return balanced_ranges(int(b["lo"]), int(b["hi"]), int(counted), int(n),
                           lambda lo, hi, width: _key_histogram(spark, src, column, lo, hi, width), fanout)


def balanced_ranges(lo: int, hi: int, total: int, n: int, histogram, fanout: int = 1024) -> list[tuple[int, int]]:
    """Key ranges over ``[lo, hi]`` with about ``total / n`` keys each.

    ``histogram(lo, hi, width)`` returns ``(bucket_lo, bucket_hi, count)`` for
    the non-empty buckets of ``[lo, hi)``; only ranges with more than the
    target are refined.  The buckets are packed in key order into ranges that
    touch and cover ``[lo, hi + 1)``.
    """
    target = max(1, -(-int(total) // int(n)))
    cells = [(lo, hi + 1, int(total))]
    while True:
        heavy = [c for c in cells if c[2] > target and c[1] - c[0] > 1]
        if not heavy:
            break
        keep = [c for c in cells if not (c[2] > target and c[1] - c[0] > 1)]
        for a, b, _ in heavy:
            width = max(1, -(-(b - a) // fanout))
            keep.extend(histogram(a, b, width))
        cells = keep
    cells.sort()
    ranges, start, acc = [], lo, 0
    for _, b, cnt in cells:
        acc += cnt
        if acc >= target:
            ranges.append((start, b))
            start, acc = b, 0
    end = hi + 1
    if start < end:
        if ranges and acc == 0:
            ranges[-1] = (ranges[-1][0], end)
        else:
            ranges.append((start, end))
    return ranges


def jdbc_balanced_scan(spark: SparkSession, src: JdbcTable, column: str, n: int) -> DataFrame:
    """The whole table in slices of roughly equal row counts, even for skewed keys.

    One slice per balanced key range, plus one for NULL keys; every row is
    read once.  An empty table is read with a plain scan.
    """
    ranges = jdbc_balanced_ranges(spark, src, column, n)
    if not ranges:
        return jdbc_scan(spark, src)
    q = src.quote(column)
    predicates = [f"{q} >= {lo} AND {q} < {hi}" for lo, hi in ranges] + [f"{q} IS NULL"]
    return jdbc_predicate_scan(spark, src, predicates)


def jdbc_predicate_scan(spark: SparkSession, src: JdbcTable, predicates) -> DataFrame:
    """One read slice per SQL condition; rows matching several conditions repeat."""
    predicates = [p for p in predicates]
    if not predicates:
        raise ValueError("at least one condition is needed")
    props = {k: v for k, v in src.reader_options().items() if k != "url"}
    return spark.read.jdbc(src.url, src.table, predicates=predicates, properties=props)
