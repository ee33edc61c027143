"""How likely each customer is to order again soon, learned from how customers went on after earlier days.

A customer is described by what was known on a day: time since the last order, orders in the last quarter and year and in all, and
the usual gap between them. A logistic model learns from earlier days, whose outcome was known by then, how these go with an order in the
following weeks. It is tried on the last such period and then applied to the latest day.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import parse_order_date
from orderlens.session import stored

DAYS = 90
# Earlier days that the model learns from, each DAYS before the next.
PERIODS = 3


def _features() -> Column:
    idle, gap = F.col("idle") + 1, F.col("tenure") / F.col("orders") + 1
    values = [F.log(idle), F.log(gap), F.log(idle / gap), F.log("orders"), F.log1p("last_quarter"), F.log1p("last_year")]
    return array_to_vector(F.array(*[v.cast("double") for v in values]))


def known_on(daily: DataFrame, days: list[date], ahead: int = DAYS) -> DataFrame:
    """One row per day of ``days`` and company that had ordered by then: ``features``, and whether it ``ordered`` in the ``ahead`` days after."""
    rows = daily.withColumn("as_of", F.explode(F.array(*[F.lit(d) for d in days])))
    ago = F.datediff("as_of", "order_date")

    def orders(since: int) -> Column:
        return F.coalesce(F.sum(F.when(ago.between(0, since), F.col("orders"))), F.lit(0))

    past = F.when(ago >= 0, F.col("order_date"))
    summed = rows.where(ago >= -ahead).groupBy("as_of", "company_id").agg(
        F.max(past).alias("last_order_date"),
        F.datediff("as_of", F.min(past)).alias("tenure"),
        orders(1 << 30).alias("orders"),
        orders(DAYS).alias("last_quarter"),
        orders(365).alias("last_year"),
        F.max(ago < 0).alias("ordered"),
    )
    known = summed.where(F.col("last_order_date").isNotNull()).withColumn("idle", F.datediff("as_of", "last_order_date"))
    return known.select("as_of", "company_id", "last_order_date", "ordered", _features().alias("features"))


def with_probability(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    """``rows`` with ``order_probability``, by a model of the ``earlier`` ones; their plain share if all went the same way."""
    earlier = stored(earlier.select(F.col("ordered").cast("double").alias("label"), "features"), "earlier-orders")
    n, again = earlier.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < again < n:
        return rows.withColumn("order_probability", F.lit((again + 1) / (n + 2))).drop("features")
    model = LogisticRegression(regParam=1e-4, maxIter=100).fit(earlier)
    judged = model.transform(rows).withColumn("order_probability", vector_to_array("probability")[1])
    return judged.drop("features", "rawPrediction", "probability", "prediction")


def next_orders(latest: DataFrame, days: int = DAYS) -> DataFrame:
    """``as_of``, ``company_id``, ``last_order_date``, ``ordered`` and ``order_probability`` for every company with a dated order.

    ``latest`` holds the current line of every order. ``as_of`` is its latest date, for which ``ordered`` is not known yet, and the day
    ``days`` before it. Each probability rests on orders up to its ``as_of`` alone. Orders without company or valid date are left out.
    """
    dated = latest.select("company_id", parse_order_date("date").alias("order_date")).dropna()
    daily = stored(dated.groupBy("company_id", "order_date").agg(F.count(F.lit(1)).alias("orders")), "company-days")
    last = daily.agg(F.max("order_date")).first()[0]
    result = None
    for as_of in [last - timedelta(days=days), last] if last else [date(2000, 1, 1)]:
        earlier = [as_of - timedelta(days=days * i) for i in range(1, PERIODS + 1)]
        by_then = daily.where(F.col("order_date") <= F.lit(as_of))
        rows = with_probability(known_on(daily, [as_of], days), known_on(by_then, earlier, days))
        if as_of == last:
            rows = rows.withColumn("ordered", F.lit(None).cast("boolean"))
        rows = rows.select("as_of", "company_id", "last_order_date", "ordered", "order_probability")
        result = rows if result is None else result.unionByName(rows)
    return result
