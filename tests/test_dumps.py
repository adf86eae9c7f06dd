"""Text dumps read back equal, wherever they are cut; the texts are made up to be hard to cut."""

from __future__ import annotations

import random

import pytest

from tidemill.session import session_conf
from tidemill.sources import read_dump, write_dump

TEXTS = [None, "", "NULL", '"', '""', ",", "\n", "\r\n", "\n\n\n", '",\n"', "plain", "a\\", "\\\"", "é,日本\n", ' "x" ', "\t", '"\n' * 40, "long " * 300]


def rows(n: int) -> list:
    rng = random.Random(n)
    return [(i if i % 7 else None, rng.choice(TEXTS), "".join(rng.choice(TEXTS) or "" for _ in range(rng.randrange(4)))) for i in range(n)]


@pytest.mark.parametrize("piece", [50, 701, 4096, 1 << 27])
def test_dump_reads_back_equal_at_every_piece_size(spark, tmp_path, piece):
    want = rows(400)
    write_dump(spark.createDataFrame(want, "id long, a string, b string").coalesce(2), str(tmp_path / "dump"))
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": str(piece), "spark.sql.files.openCostInBytes": "1"}):
        got = [(r["id"] and int(r["id"]), r["a"], r["b"]) for r in read_dump(spark, str(tmp_path / "dump"), ["id", "a", "b"]).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_records_of_another_width_stop_the_read(spark, tmp_path):
    write_dump(spark.createDataFrame(rows(5), "id long, a string, b string"), str(tmp_path / "dump"))
    with pytest.raises(Exception, match="3 values instead of 2"):
        read_dump(spark, str(tmp_path / "dump"), ["id", "a"]).collect()
    write_dump(spark.createDataFrame([], "id long, a string"), str(tmp_path / "empty"))
    assert read_dump(spark, str(tmp_path / "empty"), ["id", "a"]).collect() == []


def test_text_is_read_again_only_for_records_cut_by_a_border(spark, tmp_path):
    scans = lambda df: df._jdf.queryExecution().executedPlan().toString().count("FileScan text")
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "4096", "spark.sql.files.openCostInBytes": "1"}):
        for name, text, most in (("plain", "one line", 1), ("broken", "two\nlines" * 9, 2)):
            want = [(str(i), text) for i in range(2000)]
            write_dump(spark.createDataFrame(want, "id string, a string").coalesce(1), str(tmp_path / name))
            df = read_dump(spark, str(tmp_path / name), ["id", "a"])
            assert scans(df) == most
            assert sorted(map(tuple, df.collect())) == sorted(want)


def test_a_dump_that_ends_within_a_record_stops_the_read(spark, tmp_path):
    (tmp_path / "short").write_text('1,"a"\n2,"b')                 # cut off on purpose
    with pytest.raises(Exception):
        read_dump(spark, str(tmp_path / "short"), ["id", "a"]).collect()
