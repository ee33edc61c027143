"""Customer retention and crate demand, over monthly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CRATE_TYPES = ("Plastic", "Metal", "Wood")
# Months forecast after the latest one, and months before it on which the forecast is tried.
HORIZON = 6
# Months of demand from which the trend is read.
TREND_MONTHS = 24


def retention_cohorts(monthly: DataFrame) -> DataFrame:
    """Of the companies whose first month is ``cohort_month``, how many order ``months_since`` months later.

    ``monthly`` has one row per ``company_id`` and ``month`` with orders; rows without a company are left out.
    """
    first = F.min("month").over(Window.partitionBy("company_id"))
    active = monthly.where(F.col("company_id").isNotNull()).select("month", first.alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = active.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_companies"))
    # Every company of a cohort is active in its first month, and never are more.
    size = F.max("active_companies").over(Window.partitionBy("cohort_month"))
    sized = counts.withColumn("cohort_size", size)
    retention = F.col("active_companies") / F.col("cohort_size")
    return sized.select("cohort_month", "months_since", "cohort_size", "active_companies", retention.alias("retention"))


def demand_forecast(counts: DataFrame, horizon: int = HORIZON, trend_months: int = TREND_MONTHS) -> DataFrame:
    """Orders per month and crate type, forecast for the last ``horizon`` months and for as many to come.

    ``counts`` has ``month``, ``crate_type`` and ``orders``. Orders per day follow a straight line through the last
    ``trend_months`` months known: those up to the latest month for the months to come, those before all tried months for these.
    """
    span = counts.agg(F.min("month").alias("first"), F.max("month").alias("last")).where(F.col("last").isNotNull())
    start = F.least("first", F.add_months("last", 1 - horizon))
    months = F.sequence(start, F.add_months("last", horizon), F.expr("interval 1 month"))
    grid = span.select("last", F.explode(months).alias("month"))
    grid = grid.select("*", F.explode(F.array(*[F.lit(c) for c in CRATE_TYPES])).alias("crate_type"))
    known = F.when(F.col("month") <= F.col("last"), F.coalesce("orders", F.lit(0)))
    demand = grid.join(counts, ["month", "crate_type"], "left").select(
        "month",
        "crate_type",
        known.cast("long").alias("actual_orders"),
        F.months_between("month", "last").cast("int").alias("place"),
        F.dayofmonth(F.last_day("month")).alias("days"),
    )

    by_type = Window.partitionBy("crate_type")
    place, per_day = F.col("place"), F.col("actual_orders") / F.col("days")

    def forecast(last: int):
        seen = F.when((place <= last) & (place > last - trend_months), per_day)
        line = F.regr_intercept(seen, place).over(by_type) + F.regr_slope(seen, place).over(by_type) * place
        # A single month has no slope; before the first month nothing is known.
        return F.greatest(F.coalesce(line, F.avg(seen).over(by_type), F.lit(0.0)) * F.col("days"), F.lit(0.0))

    shown = demand.withColumn("forecast_orders", F.when(place > 0, forecast(0)).otherwise(forecast(-horizon)))
    return shown.where(F.col("place") > -horizon).select("month", "crate_type", "actual_orders", "forecast_orders")
