"""Incremental merge and streaming jobs: stops, restarts and replays leave exact results.

All rows here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F
from tillwise.session import list_names, shared_root
from tillwise.sources.incremental import merge_batches, merge_files
from tillwise.streaming.ingest import ingest_batch, run_stream_ingest
from tillwise.streaming.spend import current_country_month_spend, invoice_day_sums, run_country_month_spend, run_daily_sales

SCHEMA = (
    "invoice string, stock_code string, description string, quantity bigint, invoice_date string, "
    "price double, customer_id bigint, country string, loaded_at timestamp"
)


def utc(*parts):
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


ROWS = [
    ("1001", "A1", "RED HEART", 2, "01/12/2010 09:00", 1.25, 7, "UK", utc(2010, 12, 1, 9, 30)),
    ("1001", "A1", "RED HEART", 2, "01/12/2010 09:00", 1.25, 7, "UK", utc(2010, 12, 1, 9, 30)),  # exact repeat
    ("1001", "A2", None, 1, "01/12/2010 09:00", 0.5, 7, "UK", utc(2010, 12, 1, 23, 59)),
    ("C1002", "A1", "RED HEART", -1, "2/12/2010 10:00", 1.25, None, "FR", utc(2010, 12, 2, 0, 1)),
    ("1003", "A3", "CAFÉ SIGN", 4, "15/9/2010 8:00", 2.0, 9, "DE", utc(2010, 12, 3, 12, 0)),  # arrives 79 days late
    ("1004", "A3", "CAFÉ SIGN", 1, "31/02/2011 08:00", 2.0, 9, "DE", utc(2011, 3, 1, 8, 0)),  # impossible date
    ("1005", "A4", "JUMBO BAG", 3, "01/03/2011 08:00", 3.1, 11, "UK", utc(2011, 3, 1, 8, 5)),
]


def fresh(spark, name):
    return f"{shared_root(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_merge_resumes_and_reruns_without_change(spark):
    target = fresh(spark, "merge")
    lines = frame(spark, ROWS)
    partial = merge_batches(spark, lines, target, days=[dt.date(2010, 12, 1)])
    assert partial.count() == 2
    full = merge_batches(spark, lines, target, days_per_commit=1)
    again = merge_batches(spark, lines, target)
    expect = sorted(set(ROWS))
    got = sorted(tuple(r[:9]) for r in full.collect())
    assert len(got) == len(expect) == 6
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in full.collect())
    days = {r["invoice"]: r["first_batch"] for r in full.collect()}
    assert days["1003"] == dt.date(2010, 12, 3)


def test_merge_picks_up_lines_added_to_a_committed_day(spark):
    target = fresh(spark, "merge-late")
    merge_batches(spark, frame(spark, ROWS[:1]), target)
    assert merge_batches(spark, frame(spark, ROWS[:3]), target).count() == 2
    # A feed that brings only the new line of a committed day keeps the lines already there.
    new = ("1009", *ROWS[0][1:])
    assert merge_batches(spark, frame(spark, [new]), target).count() == 3
    assert merge_batches(spark, frame(spark, ROWS[:3]), target).count() == 3


def test_unchanged_files_are_not_read_again(spark, tmp_path):
    source, target = tmp_path / "lines [1].parquet", fresh(spark, "merge-files")
    write = lambda rows, name: frame(spark, rows).coalesce(1).write.parquet(str(source / name))
    write(ROWS[:3], "a")
    assert merge_files(spark, str(source).replace("[", "\\[").replace("]", "\\]"), target).count() == 2
    # A file that can't be read any more, but looks unchanged, is left alone.
    [old] = (source / "a").glob("*.parquet")
    stat = old.stat()
    old.write_bytes(b"x" * stat.st_size)
    os.utime(old, ns=(stat.st_atime_ns, stat.st_mtime_ns))
    write(ROWS[1:], "b")
    merged = merge_files(spark, str(source).replace("[", "\\[").replace("]", "\\]"), target).collect()
    assert len(merged) == 6 and {tuple(r[:9]) for r in merged} == {tuple(r) for r in frame(spark, ROWS).collect()}


def write_feed(spark, landing, rows, _name):
    frame(spark, rows).coalesce(1).write.mode("append").parquet(landing)


def test_stream_ingest_resumes_and_drops_late_copies(spark):
    base = fresh(spark, "stream-ingest")
    landing, out, ck = f"{base}/landing", f"{base}/out", f"{base}/checkpoint"
    write_feed(spark, landing, ROWS[:3], "a")
    first = run_stream_ingest(spark, landing, out, ck).count()
    assert first == 2
    # Later files: new lines, plus a copy of an early line re-delivered months later.
    write_feed(spark, landing, ROWS[3:] + [ROWS[0]], "b")
    result = run_stream_ingest(spark, landing, out, ck)
    rows = result.collect()
    assert len(rows) == 5
    assert {r["invoice"] for r in rows} == {"1001", "C1002", "1003", "1005"}
    quarantine = spark.read.parquet(f"{out}/quarantine").collect()
    assert [r["invoice"] for r in quarantine] == ["1004"]
    # A replay of the whole feed with a new checkpoint adds nothing.
    assert run_stream_ingest(spark, landing, out, f"{base}/checkpoint2").count() == 5


def test_stream_aggregates_resume_and_match_batch_totals(spark):
    base = fresh(spark, "stream-spend")
    landing = f"{base}/landing"
    write_feed(spark, landing, ROWS[:4], "a")
    run_country_month_spend(spark, landing, f"{base}/cm", f"{base}/ck-cm")
    run_daily_sales(spark, landing, f"{base}/ds", f"{base}/ck-ds")
    write_feed(spark, landing, ROWS[4:], "b")
    spend = {(r["country"], r["month"]): (r["lines"], r["total_value"]) for r in run_country_month_spend(spark, landing, f"{base}/cm", f"{base}/ck-cm").collect()}
    # Complete lines only: the line without a description and the one without a customer are left out;
    # the impossible date keeps its line in a group without a month, as the batch summaries do.
    assert spend == {
        ("UK", "12/2010"): (2, 5.0),
        ("DE", "09/2010"): (1, 8.0),
        ("DE", None): (1, 2.0),
        ("UK", "03/2011"): (1, 9.3),
    }
    versions = list_names(spark, f"{base}/cm")
    assert len(versions) == 2
    # A version that a stop left unfinished is not read.
    spark.read.parquet(f"{base}/cm/{versions[0]}").limit(0).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{base}/cm/version=999999999999")
    assert current_country_month_spend(spark, f"{base}/cm").count() == 4
    daily = {r["day"]: r for r in run_daily_sales(spark, landing, f"{base}/ds", f"{base}/ck-ds").collect()}
    assert set(daily) == {dt.date(2010, 12, 1), dt.date(2010, 12, 2), dt.date(2010, 9, 15), dt.date(2011, 3, 1)}
    d1 = daily[dt.date(2010, 12, 1)]
    assert (d1["lines"], d1["invoices"], d1["customers"], d1["cancelled_lines"], d1["net_value"]) == (3, 1, 1, 0, 5.5)
    d2 = daily[dt.date(2010, 12, 2)]
    assert (d2["lines"], d2["customers"], d2["cancelled_lines"], d2["net_value"]) == (1, 0, 1, -1.25)


def test_stream_ingest_compares_a_batch_in_one_shuffle_and_keeps_nothing_cached(spark, monkeypatch):
    target, cached = fresh(spark, "ingest-batch"), []
    lines = frame(spark, ROWS)
    monkeypatch.setattr(type(lines), "cache", lambda self: cached.append(self) or self)
    monkeypatch.setattr(type(lines), "join", None)
    for _ in range(2):
        ingest_batch(spark, lines, target)
    assert not cached
    assert spark.read.parquet(f"{target}/lines").count() == 5
    assert spark.read.parquet(f"{target}/quarantine").count() == 1


def test_daily_sales_start_from_a_row_per_invoice(spark):
    sums = {(r["day"], r["invoice"]): (r["customer_id"], r["lines"], r["cancelled_lines"], r["net_units"]) for r in invoice_day_sums(frame(spark, ROWS)).collect()}
    assert len(sums) == 4
    assert sums[dt.date(2010, 12, 1), "1001"] == (7, 3, 0, 55_000)
    assert sums[dt.date(2010, 12, 2), "C1002"] == (None, 1, 1, -12_500)
