"""Streaming jobs give the batch answer across a stop and restart.

Each test lands small arrival files (one Parquet file per arrival, made up
for the test, timestamped in arrival order), runs a job to the end, lands
more files and runs it again from the same checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd

from orderlens import schemas
from orderlens.operators.cleaning import clean_orders
from orderlens.operators.companies import crate_distribution
from orderlens.operators.commissions import commission_lines, sales_commissions
from orderlens.operators.invoices import flatten_invoices
from orderlens.operators.versions import first_arrivals
from orderlens.streaming import jobs
from orderlens.streaming.sources import invoice_doc_stream, order_line_stream
from tests.builders import invoice_body, quoted

T0 = dt.datetime(2024, 1, 1, 8, 0)


def _order_arrivals():
    arrivals = []
    for a in range(6):
        rows = []
        for i in range(5):
            oid = f"o{(a * 3 + i) % 9}"
            rows.append(
                {
                    "order_id": oid,
                    "date": f"{1 + (a * 7 + i) % 28:02d}.{1 + a % 12:02d}.24" if i != 4 else "31.02.24",
                    "company_id": f"c{i % 2}",
                    "company_name": ["Acme", "acme", None][i % 3],
                    "crate_type": ["Plastic", "Wood", "Metal", "plastic", None][i % 5],
                    "contact_data": [quoted('[{"city":"A"},{"city":"B"}]'), None, "[]", quoted('{"city":"X"}'), "[oops]"][
                        (a + i) % 5
                    ],
                    "salesowners": ["A, B", "B, C, A", None, "D", "A, A"][i % 5],
                    "received_at": T0 + dt.timedelta(days=9 * a),
                    "source_file": f"orders_{a}.csv",
                }
            )
        arrivals.append(pd.DataFrame(rows))
    return arrivals


def _land(folder, frames, start):
    os.makedirs(folder, exist_ok=True)
    for i, pdf in enumerate(frames, start=start):
        path = os.path.join(folder, f"arrival_{i:04d}.parquet")
        pdf.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _all_orders(spark, frames):
    return spark.createDataFrame(pd.concat(frames, ignore_index=True), schemas.CRATE_ORDERS)


def _run_in_two_phases(spark, scratch_dir, start, files_per_trigger=1):
    frames = _order_arrivals()
    landing, out, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "out", "ckpt"))
    for lo, hi in ((0, 3), (3, 6)):
        _land(landing, frames[lo:hi], lo)
        jobs.run_to_end(start(order_line_stream(spark, landing, files_per_trigger), out, ckpt))
    return frames, out


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_clean_orders_stream(spark, scratch_dir):
    frames, out = _run_in_two_phases(spark, scratch_dir, jobs.clean_orders_stream, 2)
    got = spark.read.parquet(out).select(*schemas.CLEAN_ORDER_COLUMNS)
    assert _same(got, clean_orders(_all_orders(spark, frames)))


def test_first_arrivals_stream(spark, scratch_dir):
    frames, out = _run_in_two_phases(spark, scratch_dir, jobs.first_arrivals_stream, 2)
    got = jobs.read_first_arrivals(spark, out)
    assert _same(got, first_arrivals(_all_orders(spark, frames)))


def test_crate_counts_stream(spark, scratch_dir):
    frames, out = _run_in_two_phases(spark, scratch_dir, jobs.crate_counts_stream, 1)
    got = jobs.read_crate_counts(spark, out)
    assert _same(got, crate_distribution(clean_orders(_all_orders(spark, frames))))


def test_weekly_counts_drop_late_lines(spark, scratch_dir):
    landing, out, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "out", "ckpt"))
    days = [["2024-03-01"], ["2024-01-31", "2024-01-30", "2024-02-15"], ["2024-04-10"], ["2024-03-11", "2024-03-10"]]
    frames = []
    for a, ds in enumerate(days):
        frames.append(
            pd.DataFrame(
                {
                    "order_id": [f"o{a}{i}" for i in range(len(ds))],
                    "date": [dt.date.fromisoformat(d).strftime("%d.%m.%y") for d in ds],
                    "crate_type": ["Plastic"] * len(ds),
                    "received_at": [T0 + dt.timedelta(days=a)] * len(ds),
                    "source_file": [f"f{a}"] * len(ds),
                }
            ).reindex(columns=[f.name for f in schemas.CRATE_ORDERS.fields])
        )
    for lo, hi in ((0, 2), (2, 4)):
        _land(landing, frames[lo:hi], lo)
        jobs.run_to_end(jobs.weekly_counts_stream(order_line_stream(spark, landing, 1), out, ckpt))
    got = {(r.week, r.crate_type): r.order_count for r in jobs.read_weekly_counts(spark, out).collect()}
    # Watermarks: none, then 2024-01-31 (01-30 dropped, 01-31 kept), then
    # 2024-01-31 again, then 2024-03-11 (03-10 dropped, 03-11 kept).
    assert got == {
        (dt.date(2024, 2, 26), "Plastic"): 1,
        (dt.date(2024, 1, 29), "Plastic"): 1,
        (dt.date(2024, 2, 12), "Plastic"): 1,
        (dt.date(2024, 4, 8), "Plastic"): 1,
        (dt.date(2024, 3, 11), "Plastic"): 1,
    }


def test_invoices_and_commissions_streams(spark, scratch_dir):
    frames = _order_arrivals()
    bodies = []
    for a in range(4):
        invs = [{"id": f"i{a}{k}", "orderId": f"o{(a + k) % 9}", "grossValue": str(1000 + 37 * k)} for k in range(4)]
        bodies.append(invoice_body(invs))
    bodies.append('{"data": {"invoices": [{"id": "x"')
    docs = [
        pd.DataFrame({"doc_id": [i], "file_name": [f"inv_{i}.json"], "received_at": [T0 + dt.timedelta(days=11 * i)], "body": [b]})
        for i, b in enumerate(bodies)
    ]
    d = {n: os.path.join(scratch_dir, n) for n in ("ol", "dl", "inv_out", "inv_ck", "com_out", "com_ck")}
    for (olo, ohi), (dlo, dhi) in (((0, 2), (0, 3)), ((2, 6), (3, 5))):
        _land(d["ol"], frames[olo:ohi], olo)
        _land(d["dl"], docs[dlo:dhi], dlo)
        jobs.run_to_end(jobs.invoices_stream(invoice_doc_stream(spark, d["dl"], 2), d["inv_out"], d["inv_ck"]))
        lines = order_line_stream(spark, d["ol"], 2)
        jobs.run_to_end(jobs.commissions_stream(lines, invoice_doc_stream(spark, d["dl"], 2), d["com_out"], d["com_ck"]))
    all_docs = spark.createDataFrame(pd.concat(docs, ignore_index=True), schemas.INVOICE_DOCS)
    assert _same(jobs.read_stream_invoices(spark, d["inv_out"]), flatten_invoices(all_docs))
    assert spark.read.parquet(os.path.join(d["inv_out"], "unreadable")).count() == 1
    expected = sales_commissions(commission_lines(clean_orders(_all_orders(spark, frames)), flatten_invoices(all_docs)))
    assert _same(jobs.read_commission_totals(spark, d["com_out"]), expected)


def _dated_lines(arrivals):
    """One table of made-up plastic crate lines: per arrival, a day later each, the order days given."""
    rows = [
        {"order_id": f"o{a}{i}", "date": dt.date.fromisoformat(d).strftime("%d.%m.%y"), "crate_type": "Plastic",
         "received_at": T0 + dt.timedelta(days=a), "source_file": f"f{a}"}
        for a, days in enumerate(arrivals) for i, d in enumerate(days)
    ]
    return pd.DataFrame(rows).reindex(columns=[f.name for f in schemas.CRATE_ORDERS.fields], fill_value="")


def test_weekly_counts_judge_each_arrival_of_a_batch(spark, scratch_dir):
    landing, out, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "out", "ckpt"))
    lines = _dated_lines([["2024-03-01"], ["2024-01-31", "2024-01-30"], ["2024-04-10", "2024-01-31"], ["2024-03-11", "2024-03-10"]])
    # The first file ends within the third arrival.
    for i, part in enumerate((lines[:4], lines[4:])):
        _land(landing, [part], i)
        jobs.run_to_end(jobs.weekly_counts_stream(order_line_stream(spark, landing), out, ckpt))
    got = {(r.week, r.order_count) for r in jobs.read_weekly_counts(spark, out).collect()}
    # Watermarks: none, 2024-01-31, 2024-01-31 again (also for the rest of that arrival), 2024-03-11.
    assert got == {(dt.date(2024, 2, 26), 1), (dt.date(2024, 1, 29), 2), (dt.date(2024, 4, 8), 1), (dt.date(2024, 3, 11), 1)}


def test_crate_counts_are_published_for_each_arrival_of_a_batch(spark, scratch_dir):
    landing, out, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "out", "ckpt"))
    lines = _dated_lines([["2024-03-01"] * 2, ["2024-03-01"], ["2024-03-01"] * 3])
    # The first file ends within the third arrival.
    for i, part in enumerate((lines[:4], lines[4:])):
        _land(landing, [part], i)
        jobs.run_to_end(jobs.crate_counts_stream(order_line_stream(spark, landing), out, ckpt))
    published = [(r.batch_id, r.received_at, r.order_count) for r in spark.read.parquet(out).collect()]
    days = [T0 + dt.timedelta(days=a) for a in range(3)]
    assert sorted(published) == [(0, days[0], 2), (0, days[1], 3), (0, days[2], 4), (1, days[2], 6)]
