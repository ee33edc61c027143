"""Physical plans: pruned scans, no Python in the core reports, no shuffle where none is needed."""

from __future__ import annotations

from orderlens.plans import loading, owner_reports, standard, version_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_reports_stay_in_the_jvm(spark, sf0001):
    for fn in (standard.crate_distribution, standard.sales_commissions, standard.company_owners, standard.owner_plastic_counts):
        plan = _plan(fn(spark, sf0001))
        assert "Python" not in plan, fn.__name__


def test_projections_need_no_keyed_shuffle(spark, sf0001):
    for fn in (loading.load_clean_orders, standard.contact_full_name, standard.contact_address, standard.contact_format_flags):
        plan = _plan(fn(spark, sf0001))
        assert "hashpartitioning" not in plan and "rangepartitioning" not in plan, fn.__name__


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(standard.crate_distribution(spark, sf0001))
    assert "ReadSchema: struct<company_name:string,crate_type:string,contact_data:string>" in plan or (
        "salesowners" not in plan.split("ReadSchema")[1].split("\n")[0]
    )


def test_reports_on_current_orders_do_not_read_contacts(spark, sf0001):
    for fn in (owner_reports.owner_activity, owner_reports.owner_coselling_pairs, version_reports.company_monthly_orders):
        assert "contact_data" not in _plan(fn(spark, sf0001)), fn.__name__
