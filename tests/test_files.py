"""File sources and sinks: order files, invoice document folders, reports, exports."""

from __future__ import annotations

import datetime as dt
import os


from orderlens.operators.cleaning import clean_orders
from orderlens.operators.invoices import flatten_invoices
from orderlens.operators.upsert import merge_order_files, recorded_runs
from orderlens.operators.versions import latest_versions
from orderlens.plans.file_jobs import export_clean_orders, reports_from_folders, run_standard_reports, write_reports
from orderlens.sources.invoice_files import invoices_from_files, read_invoice_files, scan_invoice_files
from orderlens.sources.order_files import read_order_files
from orderlens.sources.sinks import CSV_OPTIONS
from orderlens.sources.tables import read_crate_orders, read_invoice_docs
from tests.builders import invoice_body, invoice_docs, orders, quoted

HEADER = "order_id;date;company_id;company_name;crate_type;contact_data;salesowners"


def test_order_file_round_trip(spark, scratch_dir):
    # Field values are made up for the test.
    text = "\n".join(
        [
            HEADER,
            '1;01.02.23;c1;"A;B";Plastic;"[{""city"":""x;y""}]";Ann, Bob',
            '2;;c2;"two\nlines";Wood;;',
            '3;x;c3;"say ""hi""";Metal;[oops];',
            '4;01.02.23;c4;Trailing ;Plastic ;NULL;Ann,Bob',
        ]
    )
    with open(os.path.join(scratch_dir, "orders_1.csv"), "w", encoding="utf-8") as fh:
        fh.write(text + "\n")
    rows = {r.order_id: r for r in read_order_files(spark, scratch_dir, with_file_name=True).collect()}
    assert set(rows) == {"1", "2", "3", "4"}
    assert rows["1"].company_name == "A;B" and rows["1"].contact_data == '[{"city":"x;y"}]'
    assert rows["2"].date is None and rows["2"].company_name == "two\nlines" and rows["2"].salesowners is None
    assert rows["3"].company_name == 'say "hi"' and rows["3"].contact_data == "[oops]"
    assert rows["4"].company_name == "Trailing " and rows["4"].crate_type == "Plastic "
    assert rows["4"].source_file == "orders_1.csv"


def test_invoice_folder_scan(spark, scratch_dir):
    files = {
        "a.json": invoice_body([{"id": "1", "orderId": "o1", "grossValue": "100"}, {"id": "2"}]),
        "b.json": "",
        "c.json": '{"data": {"invoices": [{"id": "3"',
        "d.json": '{\n  "data": null\n}\n',
        "e.json": '{"data": {"invoices": []}}',
    }
    for name, body in files.items():
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as fh:
            fh.write(body)
    got = {r.file_name: (r.readable, r.invoice_count) for r in scan_invoice_files(spark, scratch_dir).collect()}
    assert got == {"a.json": (True, 2), "b.json": (False, None), "c.json": (False, None), "d.json": (True, 0), "e.json": (True, 0)}
    assert invoices_from_files(spark, scratch_dir).count() == 2


def _feeds(spark):
    lines = orders(
        spark,
        [
            {"order_id": "1", "contact_data": quoted('[{"contact_name":"A","contact_surname":"B"}]'), "salesowners": "X, Y"},
            {"order_id": "2", "date": "31.02.23", "company_name": 'Q"uote;d', "salesowners": "Y"},
            {"order_id": "3", "date": "01.04.23", "contact_data": "[]"},
        ],
    )
    docs = invoice_docs(spark, [invoice_body([{"id": "i1", "orderId": "1", "grossValue": "10000"}])])
    return lines, docs


def test_report_run_writes_csv_folders(spark, scratch_dir):
    lines, docs = _feeds(spark)
    out = os.path.join(scratch_dir, "reports")
    first = {r.report: r.row_count for r in run_standard_reports(spark, lines, docs, out).collect()}
    assert first == {
        "crate_distribution": 2,
        "contact_full_name": 2,
        "contact_address": 2,
        "sales_commissions": 2,
        "company_owners": 2,
        "owner_plastic_counts": 2,
    }
    back = spark.read.option("header", "true").option("escape", '"').csv(os.path.join(out, "sales_commissions"))
    assert sorted(tuple(r) for r in back.collect()) == [("X", "6.0"), ("Y", "2.5")]
    names = {r.company_name for r in spark.read.option("header", "true").option("escape", '"').csv(os.path.join(out, "company_owners")).collect()}
    assert names == {"Acme", 'Q"uote;d'}
    again = {r.report: r.row_count for r in run_standard_reports(spark, lines, docs, out).collect()}
    assert again == first


def test_partitioned_export_replaces_only_written_months(spark, scratch_dir):
    lines, _ = _feeds(spark)
    out = os.path.join(scratch_dir, "export")
    got = {r.order_month: r.row_count for r in export_clean_orders(spark, lines, out).collect()}
    assert got == {dt.date(2023, 3, 1): 1, None: 1}
    march_only = orders(spark, [{"order_id": "9", "date": "05.03.23"}, {"order_id": "8", "date": "06.03.23"}])
    got = {r.order_month: r.row_count for r in export_clean_orders(spark, march_only, out).collect()}
    assert got == {dt.date(2023, 3, 1): 2}
    assert spark.read.parquet(out).count() == 3


def test_file_merge_resumes_and_matches_latest(spark, scratch_dir):
    t = dt.datetime(2023, 1, 1)
    rows = []
    for f in range(6):
        for o in range(4):
            rows.append(
                {
                    "order_id": f"o{(o + f) % 5}",
                    "crate_type": ["Plastic", "Wood", "Metal"][f % 3],
                    "received_at": t + dt.timedelta(days=40 * f),
                    "source_file": f"orders_{f}.csv",
                }
            )
    df = orders(spark, rows)
    state = os.path.join(scratch_dir, "state")
    merge_order_files(df.where("source_file < 'orders_2.csv'"), state)
    current = merge_order_files(df, state)
    again = merge_order_files(df, state)
    expected = latest_versions(df)
    assert current.exceptAll(expected).count() == 0 and expected.exceptAll(current).count() == 0
    assert again.exceptAll(expected).count() == 0 and again.count() == 5


def test_file_merge_takes_late_files_of_a_merged_month(spark, scratch_dir):
    first = [{"order_id": "o1", "crate_type": "Wood", "source_file": "f1", "received_at": dt.datetime(2023, 1, 5)}]
    late = [{"order_id": o, "crate_type": "Metal", "source_file": "f2", "received_at": dt.datetime(2023, 1, 9)} for o in ("o1", "o2")]
    early = [{"order_id": "o1", "crate_type": "Plastic", "source_file": "f0", "received_at": dt.datetime(2023, 1, 1)}]
    merge_order_files(orders(spark, first), scratch_dir)
    merge_order_files(orders(spark, first + late), scratch_dir)
    current = merge_order_files(orders(spark, first + late + early), scratch_dir)
    assert sorted((r.order_id, r.crate_type) for r in current.collect()) == [("o1", "Metal"), ("o2", "Metal")]


def test_unfinished_merge_is_done_again(spark, scratch_dir):
    df = orders(spark, [{"order_id": "o1", "source_file": "f1"}])
    # A run that stopped after writing its table but before recording its files.
    df.write.parquet(os.path.join(scratch_dir, "current", "00000001-stopped"))
    assert merge_order_files(df, scratch_dir).count() == 1 and recorded_runs(spark, scratch_dir) != ["00000001-stopped"]


def test_reports_from_delivered_files(spark, scratch_dir):
    places = {n: os.path.join(scratch_dir, n) for n in ("orders", "invoices", "out")}
    os.mkdir(places["orders"]), os.mkdir(places["invoices"])
    # Made-up deliveries: a contact with an empty string, names with outer white space, and a file that is not UTF-8.
    lines = [HEADER, '1;01.02.23;c1; Lindau ;Wood;"[{""contact_name"":""Eva"",""contact_surname"":""Roth"",""cp"":""""}]";Tom ']
    with open(os.path.join(places["orders"], "o.csv"), "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")
    bodies = {"good.json": invoice_body([{"id": "i", "orderId": "1", "grossValue": "5000"}]).encode(), "bad.json": b"{\xff}"}
    for name, body in bodies.items():
        with open(os.path.join(places["invoices"], name), "wb") as out:
            out.write(body)
    rows = {tuple(r) for r in reports_from_folders(spark, *places.values()).collect()}
    assert rows == {
        ("crate_distribution", " Lindau ", "Wood", "1"),
        ("contact_full_name", "1", None, "Eva Roth"),
        ("contact_address", "1", None, "Unknown "),
        ("sales_commissions", "Tom ", None, "3.00"),
        ("company_owners", " Lindau ", "c1", "Tom "),
    }
    bad = spark.read.options(**CSV_OPTIONS).csv(os.path.join(places["out"], "unreadable_invoice_files")).collect()
    assert [r.file_name for r in bad] == ["bad.json"]


def test_report_folders_keep_white_space(spark, sf001, scratch_dir):
    clean = clean_orders(read_crate_orders(spark, sf001))
    for name, report in write_reports(clean, flatten_invoices(read_invoice_docs(spark, sf001)), scratch_dir).items():
        back = spark.read.schema(report.schema).options(**CSV_OPTIONS).csv(os.path.join(scratch_dir, name))
        report = report.replace("", None)  # a CSV reader takes an empty value for a missing one
        assert back.exceptAll(report).count() == 0 and report.exceptAll(back).count() == 0, name


def test_loading_and_quarantine_jobs_write_their_tables(spark, sf0001, scratch_dir):
    from orderlens.plans import loading, quality_reports
    from orderlens.sources.tables import read_crate_orders, read_invoice_docs

    out = os.path.join(scratch_dir, "orders_q")
    quarantined = quality_reports.orders_quarantine(spark, sf0001, out)
    passed = spark.read.parquet(os.path.join(out, "passed"))
    raw = read_crate_orders(spark, sf0001)
    failing_lines = quarantined.select("order_id", "source_file", "received_at").distinct().count()
    assert passed.count() + raw.join(
        quarantined.select("order_id", "source_file", "received_at").distinct(), ["order_id", "source_file", "received_at"], "left_semi"
    ).count() == raw.count()
    assert failing_lines > 0

    inv_out = os.path.join(scratch_dir, "inv")
    invoices = loading.invoices_load(spark, sf0001, inv_out)
    unreadable = spark.read.parquet(os.path.join(inv_out, "unreadable_documents"))
    assert unreadable.columns == ["doc_id", "file_name"]
    docs = read_invoice_docs(spark, sf0001)
    assert invoices.count() > 0 and unreadable.count() < docs.count()

    clean_out = os.path.join(scratch_dir, "clean")
    clean = loading.orders_clean(spark, sf0001, clean_out)
    assert clean.count() == loading.load_clean_orders(spark, sf0001).count()


def test_invoice_files_are_not_asked_for_one_by_one(spark, scratch_dir, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    send, calls = client.send_command, []
    monkeypatch.setattr(client, "send_command", lambda *a, **k: calls.append(a) or send(*a, **k))
    needed = {}
    for n in (10, 210):
        folder = os.path.join(scratch_dir, str(n))
        os.makedirs(folder)
        for i in range(n):
            with open(os.path.join(folder, f"made up + {i}.json"), "w") as fh:
                fh.write("" if i < 2 else "{}")
        calls.clear()
        docs = read_invoice_files(spark, folder)
        needed[n] = len(calls)
        assert {r.file_name for r in docs.where("body = ''").collect()} == {"made up + 0.json", "made up + 1.json"}
        assert docs.count() == n
    # Only the name of a file comes to the driver, in one call.
    assert needed[210] - needed[10] <= 200 * 2
