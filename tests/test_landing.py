"""Landing delivered files exactly once across redeliveries and restarts.

The deliveries are made up for the test: one file delivered twice, one
delivery split over two input files, and a restart between arrivals.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tillroll.schemas import LINE_DROPS
from tillroll.session import new_run_dir
from tillroll.streaming import landing
from tillroll.streaming.landing import land_batch, read_landed, start_landing


def _rows(file, at, n, start=1):
    return [(file, at, i, f"TX_{file}_{i}", "2025-12-30 10:00:00", "S1", "P1", "1", "1.00",
             "1.00", "card") for i in range(start, start + n)]


def stop():
    raise RuntimeError("stopped")


def test_a_batch_adds_first_deliveries_and_skips_landed_rows(spark, monkeypatch):
    t1, t2 = dt.datetime(2025, 12, 31, 1), dt.datetime(2025, 12, 31, 5)
    batch = spark.createDataFrame(_rows("a.csv", t1, 3) + _rows("a.csv", t2, 3)
                                  + _rows("b.csv", t2, 2), LINE_DROPS)
    landed = spark.createDataFrame(_rows("b.csv", t2, 1), LINE_DROPS)
    path = f"{new_run_dir(spark, 'landing')}/landed"

    def stored() -> list:
        return sorted((r.drop_file, r.arrived_at, r.row_no) for r in read_landed(spark, path).collect())

    land_batch(landed, path)
    assert stored() == [("b.csv", t2, 1)]
    append = landing._append
    with monkeypatch.context() as patch:  # the ledger is written, the rows are not
        patch.setattr(landing, "_append", lambda df, to: append(df, to) if to.endswith("-ledger") else stop())
        with pytest.raises(RuntimeError):
            land_batch(batch, path)
    assert stored() == [("b.csv", t2, 1)]
    for _ in range(2):
        land_batch(batch, path)
        assert stored() == [("a.csv", t1, 1), ("a.csv", t1, 2), ("a.csv", t1, 3), ("b.csv", t2, 1), ("b.csv", t2, 2)]


def test_stream_lands_each_file_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    t1, t2, t3 = (dt.datetime(2025, 12, 31, h) for h in (1, 3, 5))
    arrivals = [
        _rows("a.csv", t1, 3),
        _rows("b.csv", t2, 2),
        _rows("a.csv", t3, 4),             # a.csv delivered again: ignored
        _rows("c.csv", t3, 2),             # c.csv split over two input files
        _rows("c.csv", t3, 2, start=3),
    ]

    def run(upto):
        for i in range(upto):
            path = f"{root}/incoming/arrival-{i:03d}"
            if not _exists(path):
                spark.createDataFrame(arrivals[i], LINE_DROPS).coalesce(1).write.parquet(path)
        q = start_landing(spark, f"{root}/incoming/*", f"{root}/landed", f"{root}/ckpt",
                          files_per_trigger=1)
        q.awaitTermination()
        assert q.exception() is None

    def _exists(path):
        import os
        return os.path.exists(path)

    run(2)
    run(5)   # restart from the checkpoint with three more arrivals
    run(5)   # nothing new: adds nothing
    landed = read_landed(spark, f"{root}/landed")
    got = sorted((r.drop_file, r.row_no) for r in landed.collect())
    assert got == [("a.csv", 1), ("a.csv", 2), ("a.csv", 3), ("b.csv", 1), ("b.csv", 2),
                   ("c.csv", 1), ("c.csv", 2), ("c.csv", 3), ("c.csv", 4)]
