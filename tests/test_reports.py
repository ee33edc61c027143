"""Report operators on small hand-built inputs (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderlens.functions.dates import parse_order_date
from orderlens.operators import commissions, companies, owners
from orderlens.operators.cleaning import clean_orders
from orderlens.operators.invoices import flatten_invoices, invoice_counts
from tests.builders import invoice_body, invoice_docs, orders, quoted


def test_crate_distribution_counts_and_order(spark):
    # A depot that orders one crate type often, one without a name, and two spellings that stay apart.
    lines = [("Nordhof", "Wood")] * 3 + [("Nordhof", "Metal"), (None, "Wood"), (None, None), ("nordhof", "Wood"), ("Nordhof ", "Wood")]
    rows = [tuple(r) for r in companies.crate_distribution(spark.createDataFrame(lines, "company_name string, crate_type string")).collect()]
    assert rows == [
        (None, None, 1),
        (None, "Wood", 1),
        ("Nordhof", "Metal", 1),
        ("Nordhof", "Wood", 3),
        ("Nordhof ", "Wood", 1),
        ("nordhof", "Wood", 1),
    ]


def _commissions(spark, order_rows, invoices):
    clean = spark.createDataFrame(order_rows, "order_id long, salesowners string")
    inv = spark.createDataFrame(invoices, "orderId long, id string, grossValue string")
    return commissions.sales_commissions(commissions.commission_lines(clean, inv))


def test_commission_tiers(spark):
    # One invoice of 840 euros pays four listed owners; a credit of 40 euros takes back from the first.
    rows = _commissions(spark, [(71, "Mia, Noah, Lea, Tom"), (72, "Mia")], [(71, "r1", "84000"), (72, "r2", "-4000")]).collect()
    assert [(r.salesowner, r.total_commission) for r in rows] == [("Mia", 48.0), ("Noah", 21.0), ("Lea", 7.98), ("Tom", 0.0)]


def test_commission_edge_cases(spark):
    got = {
        r.salesowner: r.total_commission
        for r in _commissions(
            spark,
            [(1, "A, B, C, D"), (2, "P, Q, P"), (3, "R"), (4, "S,T"), (5, None), (6, "U")],
            [
                (1, "i1", "10000"),
                (2, "i2", "10000"),
                (3, "i3", "25"),
                (3, "i4", "25"),
                (4, "i5", " 10000 "),
                (5, "i6", "10000"),
                (7, "i7", "10000"),
                (6, "i8", "n/a"),
            ],
        ).collect()
    }
    # Rank 4 earns 0; a repeated name is paid twice at its first rank; rounding
    # is per line (2 x 0.015 -> 0.04, not 0.03); 'S,T' is one name; an order
    # without invoice, an invoice without order and NULL owners pay nothing;
    # an unreadable amount gives a NULL total.
    assert got == {"A": 6.0, "B": 2.5, "C": 0.95, "D": 0.0, "P": 12.0, "Q": 2.5, "R": 0.04, "S,T": 6.0, "U": None}


def test_commission_half_cent_rounds_away_from_zero(spark):
    got = {
        r.salesowner: r.total_commission
        for r in _commissions(spark, [(1, "A"), (2, "B")], [(1, "i1", "25"), (2, "i2", "-25")]).collect()
    }
    assert got == {"A": 0.02, "B": -0.02}


def test_doubling_invoices_doubles_commissions(spark):
    base = [(1, "A, B"), (2, "B, C, A")]
    inv = [(1, "i1", "12345"), (2, "i2", "999")]
    once = {r.salesowner: r.total_commission for r in _commissions(spark, base, inv).collect()}
    twice = {r.salesowner: r.total_commission for r in _commissions(spark, base, inv + inv).collect()}
    assert twice == {k: round(2 * v, 2) for k, v in once.items()}


def test_company_owners_merge_ids_and_owners(spark):
    # A company that changed its id and its team, and one owner written with a trailing space.
    lines = [(90, "Gut Lindau", "Tom, Mia"), (44, "Gut Lindau", "Mia"), (90, "Gut Lindau", "Lea"), (7, "Hafenmarkt", "Tom , Tom")]
    got = sorted(tuple(r) for r in companies.company_owners(spark.createDataFrame(lines, "company_id long, company_name string, salesowners string")).collect())
    assert got == [(7, "Hafenmarkt", "Tom, Tom "), (44, "Gut Lindau", "Lea, Mia, Tom")]


def test_company_owners_nulls(spark):
    df = spark.createDataFrame(
        [
            ("1", "X", None),
            ("2", "X", "b, Z"),
            (None, "W", "A"),
            ("2", "W", "B"),
            ("7", "V", None),
        ],
        "company_id string, company_name string, salesowners string",
    )
    got = sorted((tuple(r) for r in companies.company_owners(df).collect()), key=str)
    assert got == sorted([("1", "X", "Z, b"), (None, "W", "A, B")], key=str)


def test_canonical_id_null_wins(spark):
    df = spark.createDataFrame(
        [("b", "X"), ("a", "X"), (None, "Y"), ("c", "Y"), ("d", None)], "company_id string, company_name string"
    )
    got = {(r.company_name, r.company_id): r.normalized_company_id for r in companies.company_canonical_id(df).collect()}
    assert got == {("X", "b"): "a", ("X", "a"): "a", ("Y", None): None, ("Y", "c"): None, (None, "d"): "d"}


def _dated_orders(spark):
    return clean_orders(
        orders(
            spark,
            [
                {"order_id": "1", "date": "01.03.23", "salesowners": "A"},
                {"order_id": "2", "date": "01.03.22", "salesowners": "A"},
                {"order_id": "3", "date": "28.02.22", "salesowners": "A"},
                {"order_id": "4", "date": "31.02.22", "salesowners": "A"},
                {"order_id": "5", "date": "01.01.23", "salesowners": "B", "crate_type": "Wood"},
                {"order_id": "6", "date": "02.01.23", "salesowners": "C, A, C", "crate_type": "Plastic"},
            ],
        )
    )


def test_plastic_counts_all_time_and_trailing_year(spark):
    clean = _dated_orders(spark)
    all_time = {r.salesowner: r.plastic_order_count for r in owners.plastic_counts(clean).collect()}
    assert all_time == {"A": 4, "C": 2}
    year = {r.salesowner: r.plastic_order_count for r in owners.plastic_counts_trailing(clean).collect()}
    assert year == {"A": 3, "C": 2}
    fixed = {r.salesowner: r.plastic_order_count for r in owners.plastic_counts_trailing(clean, as_of="2022-12-31").collect()}
    assert fixed == {"A": 2}


def test_training_candidates_include_zero(spark):
    rows = [tuple(r) for r in owners.training_candidates(_dated_orders(spark), n=2).collect()]
    assert rows == [("B", 0), ("C", 2)]


def test_top_owners_by_month_ranks_without_ties(spark):
    clean = clean_orders(
        orders(
            spark,
            [
                {"order_id": "1", "date": "05.01.23", "salesowners": "B, A"},
                {"order_id": "2", "date": "06.01.23", "salesowners": "C"},
                {"order_id": "3", "date": "07.01.23", "salesowners": "C"},
                {"order_id": "4", "date": "07.02.23", "salesowners": "A"},
            ],
        )
    )
    got = sorted(tuple(r) for r in owners.top_owners_by_month(clean, k=2).collect())
    assert got == [
        (dt.date(2023, 1, 1), "A", 1, 2),
        (dt.date(2023, 1, 1), "C", 2, 1),
        (dt.date(2023, 2, 1), "A", 1, 1),
    ]


def test_owner_pairs_count_each_order_once(spark):
    df = orders(spark, [{"order_id": "1", "salesowners": "B, A, B"}, {"order_id": "2", "salesowners": "A, B, C"}])
    got = sorted(tuple(r) for r in owners.owner_pairs(df).collect())
    assert got == [("A", "B", 2), ("A", "C", 1), ("B", "C", 1)]


def test_invoices_flatten_and_unreadable(spark):
    docs = invoice_docs(
        spark,
        [
            invoice_body([{"id": "1", "orderId": "o1", "grossValue": 100, "vat": 19, "currency": "EUR"}, {"id": " 2 "}]),
            '{"data": {"invoices": [{"id": "3"',
            "",
            '{"data": null}',
            '{"data": {}}',
            '{"data": {"invoices": []}}',
            '{"data": {"invoices": [{"id": "9"}]}} trailing text',
        ],
    )
    rows = [tuple(r) for r in flatten_invoices(docs).collect()]
    assert sorted(rows, key=str) == sorted([("1", "o1", None, "100", "19"), (" 2 ", None, None, None, None)], key=str)


def test_owner_name_variants(spark):
    # Names are made up for the test: one composed and one decomposed accent,
    # one with a trailing space, and a different case that must stay apart.
    df = orders(
        spark,
        [
            {"salesowners": "Jos\u00e9 Ruiz, Ann"},
            {"salesowners": "Jose\u0301 Ruiz"},
            {"salesowners": "Ann , ann"},
        ],
    )
    got = {r.canonical_name: (r.variant_count, r.variants) for r in owners.owner_name_variants(df).collect()}
    assert got == {
        "Jos\u00e9 Ruiz": (2, "Jose\u0301 Ruiz | Jos\u00e9 Ruiz"),
        "Ann": (2, "Ann | Ann "),
    }


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from orderlens.plans.loading import load_clean_orders, load_invoices

    clean = load_clean_orders(spark, sf001)
    invoices = load_invoices(spark, sf001)
    base = commissions.sales_commissions(commissions.commission_lines(clean, invoices))
    shuffled = commissions.sales_commissions(
        commissions.commission_lines(clean.repartition(13, "company_name"), invoices.repartition(3))
    )
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0
    dist = companies.crate_distribution(clean)
    dist2 = companies.crate_distribution(clean.repartition(17))
    assert dist.collect() == dist2.collect()


def test_crate_counts_sum_to_clean_rows(spark, sf001):
    from orderlens.plans.loading import load_clean_orders

    clean = load_clean_orders(spark, sf001)
    total = companies.crate_distribution(clean).groupBy().sum("order_count").first()[0]
    assert total == clean.count()
    pivot = companies.crate_mix_pivot(clean).groupBy().sum("plastic_count", "wood_count", "metal_count", "other_count").first()
    assert sum(pivot) == total


def test_commission_by_company_and_share(spark):
    lines = spark.createDataFrame(
        [("c1", "Mia", "03.05.24", 30.0), ("c1", "Tom", "09.05.24", 10.0), ("c2", "Mia", "01.06.24", 5.0), (None, "Tom", "31.06.24", None)],
        "company_id string, salesowner string, date string, commission double",
    ).withColumn("commission", F.col("commission").cast("decimal(20,2)"))
    may, june = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    by_company = {tuple(r) for r in commissions.commissions_by_company(lines).collect()}
    assert by_company == {("c1", may, 40.0), ("c2", june, 5.0), (None, None, None)}
    share = {tuple(r) for r in commissions.owner_commission_share(commissions.commissions_by_month(lines)).collect()}
    assert share == {(may, "Mia", 30.0, 0.75), (may, "Tom", 10.0, 0.25), (june, "Mia", 5.0, 1.0), (None, "Tom", None, None)}


def test_odd_invoice_documents_lose_only_what_is_odd(spark):
    bodies = [
        '{"data": []}',
        '{"data": {"invoices": [{"id": "1", "grossValue": 12345678.90}, 7, {"id": "2"}]}}',
        '{"data": {"invoices": [{"id": "3"}]}} {"data": null}',
    ]
    docs = invoice_docs(spark, bodies)
    assert {r.doc_id: (r.readable, r.invoice_count) for r in invoice_counts(docs).collect()} == {1: (True, 0), 2: (True, 3), 3: (False, None)}
    assert {(r.id, r.grossValue) for r in flatten_invoices(docs).collect()} == {("1", "12345678.90"), (None, None), ("2", None)}


def test_contacts_are_read_strictly_and_literally(spark):
    texts = {"a": '[{"city":"A"}] junk', "b": '[{"cp":12.50}]', "c": '[{"city":"","cp":"7"}]', "d": '[{"city":"B"}][]'}
    clean = clean_orders(orders(spark, [{"order_id": k, "contact_data": quoted(v)} for k, v in texts.items()])).collect()
    assert {r.order_id: r.cp for r in clean} == {"b": "12.50", "c": "7"}
    plain = orders(spark, [{"order_id": k, "contact_data": v} for k, v in texts.items()])
    assert {r.order_id: (r.city, r.cp) for r in clean_orders(plain, quoted=False).collect()} == {"b": ("Unknown", "12.50"), "c": ("", "7")}


def test_dates_accept_no_line_break(spark):
    df = spark.createDataFrame([("01.02.24",), ("01.02.24\n",)], "d string")
    assert [r.x for r in df.select(parse_order_date("d").alias("x")).collect()] == [dt.date(2024, 2, 1), None]
