"""Hold back commission that rests on doubtful invoices.

An invoice is doubtful if it names another company than its order, or if its amount is many times the company's usual one, as when
cents were entered as euros. Medians are exact: amounts are numbered in order, in parts, so that no company's amounts meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import COMMISSION_TYPE, amount_cents, commission_euros
from orderlens.functions.owners import owner_rank, split_owners
from orderlens.operators.ordered import number_within_groups

# An amount of so many times the usual one is doubtful.
UNUSUAL = 100
# A company with fewer amounts is held against all companies.
ENOUGH_AMOUNTS = 10


def medians(amounts: DataFrame, group: str) -> DataFrame:
    """``group``, ``amount_count`` and ``median`` of the positive ``size`` of each group; the mean of the middle two if even.

    Sizes are first counted in parts; only those of the parts that hold the middle are put in order.
    """
    # Sizes of one part are within an eighth of a power of e.
    rows = amounts.select(group, "size", F.floor(F.ln(F.col("size").cast("double")) * 8).alias("part"))
    of_group = Window.partitionBy(group)
    up_to = F.sum("count").over(of_group.orderBy("part"))
    parts = rows.groupBy(group, "part").count()
    parts = parts.select(group, "part", "count", up_to.alias("up_to"), F.sum("count").over(of_group).alias("amount_count"))
    low, high = F.floor((F.col("amount_count") + 1) / 2), F.ceil((F.col("amount_count") + 1) / 2)
    parts = parts.where((F.col("up_to") >= low) & (F.col("up_to") - F.col("count") < high))
    parts = parts.select(group, "part", "amount_count", F.min(F.col("up_to") - F.col("count")).over(of_group).alias("smaller"))

    numbered = number_within_groups(rows.join(parts, [group, "part"]), [group], ["size"], F.col("part"), "place")
    middle = (F.col("smaller") + F.col("place")).between(low, high)
    return numbered.where(middle).groupBy(group, "amount_count").agg(F.avg("size").alias("median"))


def doubtful_invoices(invoices: DataFrame, latest: DataFrame, unusual: int = UNUSUAL) -> DataFrame:
    """Each invoice of a known order with its current owners (``salesowners``), ``amount``, ``usual_amount`` and ``reasons``, which is empty for a sound one.

    ``invoices`` has every invoice once, ``latest`` the current line of every order.
    """
    read = invoices.select("id", "orderId", "companyId", "doc_id", amount_cents("grossValue").alias("amount"))
    sizes = read.where(F.col("amount") != 0).select("companyId", F.abs("amount").alias("size"))
    of_company = medians(sizes.where(F.col("companyId").isNotNull()), "companyId").where(F.col("amount_count") >= ENOUGH_AMOUNTS)
    of_all = medians(sizes.withColumn("everyone", F.lit(0)), "everyone").select("median").scalar()

    orders = latest.select("order_id", "company_id", "salesowners")
    paired = read.join(orders, F.col("orderId") == F.col("order_id")).join(of_company.select("companyId", "median"), "companyId", "left")
    usual = paired.withColumn("usual_amount", F.coalesce("median", of_all))
    reasons = F.array(
        F.when(F.col("companyId") != F.col("company_id"), F.lit("other_company")),
        F.when(F.abs("amount") >= F.col("usual_amount") * unusual, F.lit("unusual_amount")),
    )
    return usual.select(
        "id", "order_id", "doc_id", "companyId", "company_id", "salesowners", "amount", "usual_amount",
        F.array_join(F.array_compact(reasons), ",").alias("reasons"),
    )


def commission_holds(judged: DataFrame) -> DataFrame:
    """``payable_commission`` and ``held_commission`` of every owner for whom either is not 0."""
    listed = judged.withColumn("owners", split_owners("salesowners")).withColumn("salesowner", F.explode("owners"))
    euros = commission_euros("amount", owner_rank("owners", "salesowner"))
    held = F.col("reasons") != ""
    sums = [
        F.coalesce(F.sum(F.when(which, euros)), F.lit(0)).cast(COMMISSION_TYPE).alias(name)
        for name, which in (("payable_commission", ~held), ("held_commission", held))
    ]
    return listed.groupBy("salesowner").agg(*sums).where((F.col("payable_commission") != 0) | (F.col("held_commission") != 0))
