"""Streaming jobs resume after a stop without losing or repeating a file."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfwise.plans.cleaning import books_clean, users_clean
from shelfwise.plans.reports import rating_distribution
from shelfwise.sources.schemas import RATINGS
from shelfwise.streaming import ingest
from tests import fixtures


def _land(spark, landing, rows, name):
    spark.createDataFrame(rows, RATINGS).coalesce(1).write.mode("append").parquet(f"{landing}/{name}")


def _two_drops():
    first = fixtures.RATING_ROWS[:8]
    # A second, later drop that re-rates a pair and repeats a line; made up for the test.
    later = dt.datetime(2026, 1, 3, 6, 0)
    second = [(r[0], r[1], r[2], "ratings/2026-01-02/r.csv", r[4], later) for r in fixtures.RATING_ROWS[8:]]
    second.append((2, "0000000011", "1", "ratings/2026-01-02/r.csv", 40, later))
    return first, second


def test_upsert_keeps_latest_per_pair(spark, scratch):
    first, second = _two_drops()
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/latest", f"{scratch}/ckpt"
    _land(spark, landing, first, "d1")
    ingest.latest_rating_upsert(spark, landing, table, ckpt)
    _land(spark, landing, second, "d2")
    out = ingest.latest_rating_upsert(spark, landing, table, ckpt)
    again = ingest.latest_rating_upsert(spark, landing, table, ckpt)
    got = {(r["user_id"], r["isbn"]): r["rating"] for r in out.collect()}
    assert got == {(r["user_id"], r["isbn"]): r["rating"] for r in again.collect()}
    assert got[(2, "0000000011")] == 1
    assert (None, "0000000011") not in got and (11, "0000000011") not in got
    assert len(got) == out.count()


def _by_pair(table):
    return {(r["user_id"], r["isbn"]): r["rating"] for r in table.collect()}


@pytest.mark.parametrize("written", [False, True])
def test_upsert_killed_around_its_write_loses_no_row(spark, scratch, monkeypatch, written):
    first, second = _two_drops()
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/latest", f"{scratch}/ckpt"
    _land(spark, landing, first, "d1")
    ingest.latest_rating_upsert(spark, landing, table, ckpt)
    _land(spark, landing, second, "d2")
    append = ingest.append_latest

    def die(*args):
        if written:
            append(*args)
        raise RuntimeError("killed")

    monkeypatch.setattr(ingest, "append_latest", die)
    with pytest.raises(Exception, match="killed"):
        ingest.latest_rating_upsert(spark, landing, table, ckpt)
    monkeypatch.undo()
    got = _by_pair(ingest.latest_rating_upsert(spark, landing, table, ckpt))
    _land(spark, f"{scratch}/all", first + second, "d")
    assert got == _by_pair(ingest.latest_rating_upsert(spark, f"{scratch}/all", f"{scratch}/once", f"{scratch}/c2"))
    assert got[(2, "0000000011")] == 1


def test_upsert_goes_on_after_compaction(spark, scratch):
    first, second = _two_drops()
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    _land(spark, landing, first, "d1")
    before = _by_pair(ingest.latest_rating_upsert(spark, landing, f"{scratch}/old", ckpt))
    ingest.compact_latest(spark, f"{scratch}/old", f"{scratch}/new")
    assert _by_pair(ingest.current_ratings(spark, f"{scratch}/new")) == before
    _land(spark, landing, second, "d2")
    after = _by_pair(ingest.latest_rating_upsert(spark, landing, f"{scratch}/new", ckpt))
    assert set(before) <= set(after) and after[(2, "0000000011")] == 1
