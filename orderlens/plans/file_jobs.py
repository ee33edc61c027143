"""Jobs that write files: the standard report run, the partitioned export, the file merge.

Each job writes under a folder given by the caller, or else under a fresh
folder in the cluster's shared checkpoint folder, and returns a small
DataFrame describing what it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions.dates import month_start, parse_order_date
from orderlens.operators import cleaning, commissions, companies, owners
from orderlens.operators.cleaning import clean_orders
from orderlens.operators.invoices import flatten_invoices
from orderlens.operators.upsert import merge_order_files
from orderlens.session import new_work_dir, stored
from orderlens.sources.invoice_files import invoices_from_files, scan_invoice_files
from orderlens.sources.order_files import read_order_files
from orderlens.sources.sinks import CSV_OPTIONS, write_csv_report, write_partitioned_parquet
from orderlens.sources.tables import read_crate_orders, read_invoice_docs

STANDARD_REPORTS = (
    "crate_distribution",
    "contact_full_name",
    "contact_address",
    "sales_commissions",
    "company_owners",
    "owner_plastic_counts",
)


def standard_reports(clean: DataFrame, invoices: DataFrame) -> dict[str, DataFrame]:
    """The six standard reports over one clean order table and one invoice table."""
    return {
        "crate_distribution": companies.crate_distribution(clean),
        "contact_full_name": cleaning.contact_full_names(clean),
        "contact_address": cleaning.contact_addresses(clean),
        "sales_commissions": commissions.sales_commissions(commissions.commission_lines(clean, invoices)),
        "company_owners": companies.company_owners(clean),
        "owner_plastic_counts": owners.plastic_counts(clean),
    }


def write_reports(clean: DataFrame, invoices: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write each standard report as CSV under ``out_dir/<report>``, from one load of each feed; returns the reports."""
    reports = standard_reports(stored(clean, "clean-orders"), stored(invoices, "invoices"))
    for name, report in reports.items():
        write_csv_report(report, os.path.join(out_dir, name))
    return reports


def run_standard_reports(spark: SparkSession, orders: DataFrame, docs: DataFrame, out_dir: str) -> DataFrame:
    """Write the standard reports and return the number of rows found in each written folder."""
    reports = write_reports(clean_orders(orders), flatten_invoices(docs), out_dir)
    counts = [(name, spark.read.options(**CSV_OPTIONS).csv(os.path.join(out_dir, name)).count()) for name in reports]
    return spark.createDataFrame(counts, "report string, row_count bigint")


# Of each report: the columns that name its subject, a detail of it, and the value reported.
REPORT_COLUMNS = {
    "crate_distribution": ("company_name", "crate_type", "order_count"),
    "contact_full_name": ("order_id", None, "contact_full_name"),
    "contact_address": ("order_id", None, "contact_address"),
    "sales_commissions": ("salesowner", None, "total_commission"),
    "company_owners": ("company_name", "company_id", "list_salesowners"),
    "owner_plastic_counts": ("salesowner", None, "plastic_order_count"),
}


def reports_from_folders(spark: SparkSession, orders_dir: str, invoices_dir: str, out_dir: str) -> DataFrame:
    """Build the standard reports from a folder of order files and one of invoice files.

    Each report is written as a CSV folder under ``out_dir``; invoice files that are not one valid JSON object are listed in
    ``out_dir/unreadable_invoice_files``. Returns every report row as text: ``report``, ``subject``, ``detail``, ``value``.
    """
    clean = clean_orders(read_order_files(spark, orders_dir), quoted=False)
    unreadable = scan_invoice_files(spark, invoices_dir).where(~F.col("readable")).select("file_name")
    write_csv_report(unreadable, os.path.join(out_dir, "unreadable_invoice_files"))
    rows = None
    for name, report in write_reports(clean, invoices_from_files(spark, invoices_dir), out_dir).items():
        subject, detail, value = REPORT_COLUMNS[name]
        shown = F.format_string("%.2f", value) if value == "total_commission" else F.col(value).cast("string")
        part = report.select(
            F.lit(name).alias("report"),
            F.col(subject).alias("subject"),
            (F.col(detail) if detail else F.lit(None)).cast("string").alias("detail"),
            F.when(F.col(value).isNotNull(), shown).alias("value"),
        )
        rows = part if rows is None else rows.unionByName(part)
    return rows


def reports_batch_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the six standard reports from both feeds and write each as a CSV folder."""
    out_dir = out_dir or new_work_dir(spark, "reports")
    return run_standard_reports(spark, read_crate_orders(spark, data_dir), read_invoice_docs(spark, data_dir), out_dir)


def export_clean_orders(spark: SparkSession, orders: DataFrame, out_dir: str) -> DataFrame:
    """Write clean orders as Parquet partitioned by order month; rows written per month.

    Rows with an invalid date go to the NULL partition. A rerun replaces
    only the months it writes.
    """
    clean = clean_orders(orders).withColumn("order_month", month_start(parse_order_date("date")))
    # Range partitioning on (month, order id) keeps each task on one or two
    # months while splitting a large month over many tasks and files.
    write_partitioned_parquet(clean.repartitionByRange("order_month", "order_id"), out_dir, ["order_month"])
    months = clean.select("order_month").distinct().withColumnRenamed("order_month", "month")
    written = spark.read.schema(clean.schema).parquet(out_dir)
    written = written.join(months, F.col("order_month").eqNullSafe(F.col("month")), "left_semi")
    return written.groupBy("order_month").agg(F.count(F.lit(1)).alias("row_count"))


def orders_partitioned_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the clean orders to a Parquet folder partitioned by order month."""
    out_dir = out_dir or new_work_dir(spark, "clean-orders")
    return export_clean_orders(spark, read_crate_orders(spark, data_dir), out_dir)


def orders_upsert_by_file(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge delivered order files in arrival order into the current-orders table."""
    state_dir = state_dir or new_work_dir(spark, "current-orders")
    current = merge_order_files(read_crate_orders(spark, data_dir), state_dir)
    return current.select(*[f.name for f in schemas.CRATE_ORDERS.fields])


def _sql():
    from orderlens.plans import standard
    from orderlens.plans.sql_common import CLEAN_ORDERS_CTE, order_date_sql
    from orderlens.plans.version_reports import ORDERS_LATEST_VERSION_SQL

    export = f"""
WITH {CLEAN_ORDERS_CTE}
SELECT CAST(date_trunc('month', {order_date_sql('date')}) AS DATE) AS order_month, count(*) AS row_count
FROM clean_orders GROUP BY 1
"""
    parts = {
        "crate_distribution": standard.CRATE_DISTRIBUTION_SQL,
        "contact_full_name": standard.CONTACT_FULL_NAME_SQL,
        "contact_address": standard.CONTACT_ADDRESS_SQL,
        "sales_commissions": standard.SALES_COMMISSIONS_SQL,
        "company_owners": standard.COMPANY_OWNERS_SQL,
        "owner_plastic_counts": standard.OWNER_PLASTIC_COUNTS_SQL,
    }
    runs = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report, (SELECT count(*) FROM ({sql.strip()})) AS row_count" for name, sql in parts.items()
    )
    return ORDERS_LATEST_VERSION_SQL, export, runs


# SQL of the same results: the merged table equals the latest version of every order;
# the export writes every clean row once into its order month; the report
# run writes each standard report whole.
ORDERS_UPSERT_BY_FILE_SQL, ORDERS_PARTITIONED_EXPORT_SQL, REPORTS_BATCH_RUN_SQL = _sql()
