"""A landing table kept up to date from change events: hand-made cases, repeats and untouched files."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from conftest import read_counter
from tidemill.functions.times import TimeColumn, epoch_ms
from tidemill.plans.updates import apply_changes, reload_silent_changes
from tidemill.sinks.tables import TableSpec, create_table, overwrite_partitions

TIMES = (TimeColumn("create_time", "yyyy-MM-dd-HH"), TimeColumn("update_time", None, "auto"))
COLUMNS = "id string, task_id string, status string, file_size string, create_time string, update_time string, dt int"
DAY = 86_400_000
MAY_10 = 1715299200000          # 2024-05-10 00:00 UTC


def landing(spark, tmp_path, rows):
    name = f"default.l_{uuid.uuid4().hex[:8]}"
    spec = TableSpec(tuple(tuple(c.split()) for c in COLUMNS.split(", ")), ("dt",))
    create_table(spark, name, spec, str(tmp_path / name))
    overwrite_partitions(spark.createDataFrame(rows, COLUMNS), name)
    return name


def events(spark, rows):
    """Rows (log_seq, op, id, event_ms, status, update_time), each received once."""
    at = dt.datetime(2024, 5, 20)
    full = [(seq, op, ms, i, 7, status, None, update, at) for seq, op, i, ms, status, update in rows]
    return spark.createDataFrame(full, "log_seq long, op string, event_ms long, id long, task_id long, status string, "
                                       "file_size long, update_time long, received_at timestamp")


def test_changes_move_replace_and_remove_rows(spark, tmp_path):
    old = str(MAY_10 + 5)
    table = landing(spark, tmp_path, [
        ("1", "7", "NEW", "10", "2024-05-10-00", old, 20240510), ("1", "7", "NEW", "10", "2024-05-10-00", old, 20240509),
        ("2", "7", "NEW", "10", "2024-05-10-00", old, 20240510), ("3", "7", "NEW", "10", "bad", None, 20240510),
        ("04", "7", "NEW", "1", None, old, 20240510), ("5", "7", "DONE", None, None, str(MAY_10 + 9 * DAY), 20240519), (None, "7", "NEW", None, None, None, 20240510)])
    changes = events(spark, [
        (1, "UPDATE", 1, MAY_10 + 1 * DAY, "SENDING", MAY_10 + DAY), (2, "UPDATE", 1, MAY_10 + 2 * DAY, "DONE", MAY_10 + 2 * DAY),
        (3, "DELETE", 2, MAY_10 + DAY, None, None), (4, "UPDATE", 3, 5 * DAY, "DONE", None), (5, "INSERT", 4, MAY_10 + DAY, "NEW", 1715385600),
        (6, "DELETE", 5, MAY_10 + DAY, None, None), (7, "DELETE", 99, MAY_10, None, None)])
    want = {("1", "7", "DONE", None, "2024-05-10-00", str(MAY_10 + 2 * DAY), 20240512),       # both landed rows gave way
            ("3", "7", "DONE", None, "bad", None, 19700106),                                  # only the event tells a day
            ("4", "7", "NEW", None, None, "1715385600", 20240511), ("04", "7", "NEW", "1", None, old, 20240510),
            ("5", "7", "DONE", None, None, str(MAY_10 + 9 * DAY), 20240519),                  # landed later than the event
            (None, "7", "NEW", None, None, None, 20240510)}
    first = apply_changes(spark, table, changes, TIMES)
    assert first.removed and first.added and {tuple(r) for r in spark.table(table).collect()} == want
    again = apply_changes(spark, table, changes, TIMES)
    assert not again.removed and not again.added and {tuple(r) for r in spark.table(table).collect()} == want


def test_silent_changes_are_reloaded_from_one_read(spark, tmp_path):
    old, new = MAY_10 + 5, MAY_10 + DAY
    table = landing(spark, tmp_path, [
        ("1", "7", "NEW", "10", None, str(old), 20240510), ("1", "7", "NEW", "10", None, str(old), 20240509),
        ("2", "7", "NEW", None, None, str(old), 20240510), ("3", "7", "NEW", None, "2024-05-10-00", str(old), 20240510),
        ("4", "7", "NEW", None, None, str(old), 20240510), ("5", "7", "NEW", None, None, str(old), 20240510), (None, "7", "NEW", None, None, None, 20240510)])
    source, read = read_counter(spark.createDataFrame([
        (1, 7, "DONE", 10, None, old), (2, 7, "NEW", None, None, old), (3, 7, "NEW", None, "bad", None),
        (4, 7, "DONE", None, None, old), (4, 7, "SENT", None, None, new), (5, 7, "DONE", None, None, new), (6, 7, "NEW", None, None, None)],
        "id long, task_id long, status string, file_size long, create_time string, update_time long"))
    found = reload_silent_changes(spark, table, source, epoch_ms(F.col("update_time")), TIMES, str(tmp_path / "quarantine"))
    assert read.value <= 4 * 7                  # its bounds, sums, silent changes, and the rows to reload
    assert {(r["id"], *r["changed_columns"]) for r in found.collect()} == {("1", "status"), ("3", "create_time", "update_time"), ("4", "status")}
    assert [r["id"] for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()] == [3]
    assert sorted(map(tuple, spark.table(table).collect()), key=repr) == sorted([
        ("1", "7", "DONE", "10", None, str(old), 20240510), ("2", "7", "NEW", None, None, str(old), 20240510),
        ("3", "7", "NEW", None, "2024-05-10-00", str(old), 20240510), ("4", "7", "DONE", None, None, str(old), 20240510),
        ("4", "7", "SENT", None, None, str(new), 20240511), ("5", "7", "NEW", None, None, str(old), 20240510),
        (None, "7", "NEW", None, None, None, 20240510)], key=repr)
