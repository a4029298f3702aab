"""Streaming jobs on made-up landing files: results equal the batch
answers, and re-running a micro-batch after a crash changes nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from spindle.sources.schemas import COUNT_LINES, LANDING_LINES, RATINGS
from spindle.streaming.common import read_landing
from spindle.streaming.feeds import read_routed, start_feed_routing
from spindle.streaming.pageviews import (
    read_hourly_views,
    read_late_lines,
    read_views_by_key,
    read_views_quarantine,
    start_hourly_views,
    start_views_by_key,
)
from spindle.streaming.ratings import read_high_ratings_per_book, start_high_ratings_per_book

UTC = dt.timezone.utc


def _t(day, hour, minute=0):
    return dt.datetime(2016, 1, day, hour, minute, tzinfo=UTC)


def _land(spark, folder, schema, batches):
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _wait(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def _forget_last_commit(checkpoint):
    """Make the last micro-batch look unfinished, as after a crash before its commit."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


# Made-up hourly count lines in three arrival batches.
VIEW_BATCHES = [
    [("views-20160101-000000", "en A 3 1", _t(1, 1, 5)), ("views-20160101-000000", "en.d B 4 1", _t(1, 1, 10)),
     ("views-20160101-000000", "bad line", _t(1, 1, 20))],
    [("views-20160101-010000", "en A 5 1", _t(1, 2, 5)), ("views-20160101-000000", "en A 7 1", _t(1, 2, 50)),
     ("views-20160101-010000", "de C 1 1", _t(1, 2, 55))],
    [("views-20160101-000000", "en A 100 1", _t(1, 3, 30)),   # more than 2 h after its hour ended: late
     ("views-20160101-020000", "en A 2 1", _t(1, 3, 40)), ("views-20160101-020000", "en A 2 1", _t(1, 3, 40))],
]


def test_views_by_key_survives_a_rerun_batch(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / x) for x in ("landing", "out", "ckpt"))
    _land(spark, landing, COUNT_LINES, VIEW_BATCHES[:2])
    stream = read_landing(spark, landing, COUNT_LINES, max_files_per_trigger=1)
    _wait(start_views_by_key(stream, out, ckpt))
    _forget_last_commit(f"{ckpt}/totals")
    _land(spark, landing, COUNT_LINES, VIEW_BATCHES[2:])
    _wait(start_views_by_key(read_landing(spark, landing, COUNT_LINES, 1), out, ckpt))
    totals = {r.project: r.total_views for r in read_views_by_key(spark, out).collect()}
    assert totals == {"en": 3 + 5 + 7 + 100 + 2 + 2, "en.d": 4, "de": 1}
    assert [r.line for r in read_views_quarantine(spark, out).collect()] == ["bad line"]


def test_hourly_views_emit_final_rows_once(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / x) for x in ("landing", "out", "ckpt"))
    # An empty line that only moves the clock.
    _land(spark, landing, COUNT_LINES, VIEW_BATCHES + [[("", "", _t(2, 12))]])
    _wait(start_hourly_views(read_landing(spark, landing, COUNT_LINES, 1), out, ckpt))
    got = {(r.hour.hour, r.prefix): (r.total_views, r.n_lines) for r in read_hourly_views(spark, out).collect()}
    assert got == {(0, "en"): (3 + 4 + 7, 3), (1, "en"): (5, 1), (1, "de"): (1, 1), (2, "en"): (4, 2)}
    late = {r.hour.hour: r.n_late for r in read_late_lines(spark, out).collect()}
    assert late == {0: 1}
    parts = spark.read.parquet(f"{out}/hourly")
    assert parts.groupBy("hour", "prefix").count().where("count > 1").count() == 0


def test_lines_delivered_out_of_order_are_counted_or_reported(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / x) for x in ("landing", "out", "ckpt"))
    # Made-up lines: the last batch holds one that arrived in time, two batches after the clock passed its hour.
    batches = [
        [("views-20160101-010000", "en A 10 1", _t(1, 2, 0))],
        [("views-20160101-050000", "en A 1 1", _t(1, 7, 0))],
        [("views-20160101-060000", "en A 1 1", _t(1, 7, 30))],
        [("views-20160101-010000", "en B 50 1", _t(1, 3, 0)), ("views-20160101-050000", "en B 2 1", _t(1, 6, 0))],
        [("", "", _t(3, 0))],
    ]
    _land(spark, landing, COUNT_LINES, batches)
    _wait(start_hourly_views(read_landing(spark, landing, COUNT_LINES, 1), out, ckpt))
    # The last batch runs again, as after a failure before its commit.
    _forget_last_commit(f"{ckpt}/hourly")
    _wait(start_hourly_views(read_landing(spark, landing, COUNT_LINES, 1), out, ckpt))
    got = {r.hour.hour: (r.total_views, r.n_lines) for r in read_hourly_views(spark, out).collect()}
    assert got == {1: (10, 1), 5: (3, 2), 6: (1, 1)}
    assert {r.hour.hour: r.n_late for r in read_late_lines(spark, out).collect()} == {1: 1}


def test_hourly_views_hold_open_hours_until_the_clock_passes(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / x) for x in ("landing", "out", "ckpt"))
    _land(spark, landing, COUNT_LINES, VIEW_BATCHES[:1])
    _wait(start_hourly_views(read_landing(spark, landing, COUNT_LINES, 1), out, ckpt))
    assert read_hourly_views(spark, out).count() == 0
    _land(spark, landing, COUNT_LINES, VIEW_BATCHES[1:] + [[("", "", _t(2, 12))]])
    _wait(start_hourly_views(read_landing(spark, landing, COUNT_LINES, 1), out, ckpt))
    assert read_hourly_views(spark, out).count() == 4


def test_high_ratings_counts_each_row_once(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / x) for x in ("landing", "out", "ckpt"))
    batches = [[(1, 10, 5), (2, 10, 4), (3, 11, 3)], [(1, 10, 5), (4, 11, None), (5, 12, 4)], [(6, 12, 5)]]
    _land(spark, landing, RATINGS, batches)
    _wait(start_high_ratings_per_book(read_landing(spark, landing, RATINGS, 1), out, ckpt))
    _forget_last_commit(ckpt)
    _wait(start_high_ratings_per_book(read_landing(spark, landing, RATINGS, 1), out, ckpt))
    got = {r.bookid: r.n_high for r in read_high_ratings_per_book(spark, out).collect()}
    assert got == {10: 3, 12: 2}


def test_compacted_totals_read_the_same(spark, tmp_path):
    from spindle.streaming.common import compact_latest
    from spindle.streaming.ratings import HIGH_RATINGS_SCHEMA

    landing, out, ckpt = (str(tmp_path / x) for x in ("landing", "out", "ckpt"))
    _land(spark, landing, RATINGS, [[(1, 10, 5), (2, 11, 4)], [(3, 10, 4)]])
    _wait(start_high_ratings_per_book(read_landing(spark, landing, RATINGS, 1), out, ckpt))
    assert compact_latest(spark, out, HIGH_RATINGS_SCHEMA, ["bookid"]) == 1
    assert compact_latest(spark, out, HIGH_RATINGS_SCHEMA, ["bookid"]) == 1
    assert {r.bookid: r.n_high for r in read_high_ratings_per_book(spark, out).collect()} == {10: 2, 11: 1}
    _land(spark, landing, RATINGS, [[(4, 11, 5), (5, 12, 5)]])
    _wait(start_high_ratings_per_book(read_landing(spark, landing, RATINGS, 1), out, ckpt))
    want = {10: 2, 11: 2, 12: 1}
    assert {r.bookid: r.n_high for r in read_high_ratings_per_book(spark, out).collect()} == want
    assert compact_latest(spark, out, HIGH_RATINGS_SCHEMA, ["bookid"]) == 2
    assert {r.bookid: r.n_high for r in read_high_ratings_per_book(spark, out).collect()} == want


def test_feed_routing_is_exactly_once(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / x) for x in ("landing", "out", "ckpt"))
    # Made-up feed lines of three sources.
    batches = [
        [("mixed", "1233,5,4,20160103", _t(1, 1)), ("mixed", "userid,movieid,rating,timestamp", _t(1, 1)),
         ("stations", "1,2009,01,5,75", _t(1, 1))],
        [("mixed", "22,Film,Drama,", _t(2, 1)), ("mixed", "1224,7,3,20160104", _t(2, 2)), ("roster", "a,etu,3", _t(2, 3))],
    ]
    _land(spark, landing, LANDING_LINES, batches)
    _wait(start_feed_routing(read_landing(spark, landing, LANDING_LINES, 1), out, ckpt))
    _forget_last_commit(ckpt)
    _wait(start_feed_routing(read_landing(spark, landing, LANDING_LINES, 1), out, ckpt))
    ratings = sorted(tuple(r) for r in read_routed(spark, out, "ratings").collect())
    assert ratings == [(1224, "7", 3, 20160104), (1233, "5", 4, 20160103)]
    assert [tuple(r) for r in read_routed(spark, out, "films").collect()] == [(22, "Film", "Drama")]
    assert [r.line for r in read_routed(spark, out, "quarantine").collect()] == ["userid,movieid,rating,timestamp"]


@pytest.mark.parametrize("kind", ["ratings", "films", "quarantine"])
def test_reading_an_empty_sink(spark, tmp_path, kind):
    assert read_routed(spark, str(tmp_path / "nothing"), kind).count() == 0
