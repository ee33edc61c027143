"""Find the months in which a customer's orders moved to a new level.

A company's monthly orders are cut into periods of a steady level. The cut with the greatest likelihood counts, less a charge for
each change, so that chance ups and downs start no new period. Dynamic programming finds it for every company on its own; a
company has one number per month, however many orders it has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALIKE = 1e-9
LEVELS = T.ArrayType(T.StructType().add("start", T.IntegerType()).add("old_level", T.DoubleType()).add("new_level", T.DoubleType()))


def level_changes(counts: np.ndarray) -> list[tuple[int, float, float]]:
    """Start of each new period in ``counts``, with the mean before and after.

    A period of m months with S orders adds S * ln(S / m) to the score; each change costs 2 * ln(months). Of equal
    scores, fewer changes and then earlier ones count.
    """
    n = len(counts)
    sums = np.r_[0, np.cumsum(counts, dtype=np.float64)]
    score, changes, following = np.zeros(n + 1), np.full(n + 1, -1), np.full(n + 1, n)
    charge = np.r_[np.full(n, 2 * np.log(n)), 0]
    for i in range(n - 1, -1, -1):  # the best cut of the months from i on
        ends = np.arange(i + 1, n + 1)
        orders = sums[ends] - sums[i]
        fit = orders * np.log(np.where(orders > 0, orders, 1) / (ends - i))
        total = np.where(orders > 0, fit, 0) + score[ends] - charge[ends]
        near = np.flatnonzero(total >= total.max() - ALIKE)
        chosen = near[np.argmin(changes[ends[near]])]
        score[i], changes[i], following[i] = total[chosen], changes[ends[chosen]] + 1, ends[chosen]
    found, start, at = [], 0, following[0]
    while at < n:
        end = following[at]
        found.append((int(at), (sums[at] - sums[start]) / (at - start), (sums[end] - sums[at]) / (end - at)))
        start, at = at, end
    return found


@F.pandas_udf(LEVELS)
def _changes(months: pd.Series, orders: pd.Series, span: pd.Series) -> pd.Series:
    out = []
    for m, o, n in zip(months, orders, span):
        counts = np.zeros(n, np.int64)
        counts[m] = o
        out.append([dict(zip(("start", "old_level", "new_level"), c)) for c in level_changes(counts)])
    return pd.Series(out)


def demand_changes(monthly: DataFrame) -> DataFrame:
    """``company_id``, ``month``, ``old_level`` and ``new_level`` of every change, in orders per month.

    ``monthly`` has ``company_id``, ``month`` and ``order_count``. A series runs from the company's first month to the latest month of any
    company; months without orders count 0. Rows without a company are left out.
    """
    known = monthly.where(F.col("company_id").isNotNull())
    latest = known.agg(F.max("month")).scalar()
    series = known.groupBy("company_id").agg(F.min("month").alias("first"), F.collect_list(F.struct("month", "order_count")).alias("counts"))
    since = F.transform("counts", lambda c: F.months_between(c["month"], F.col("first")).cast("int"))
    span = (F.months_between(latest, "first") + 1).cast("int")
    cut = series.select("company_id", "first", F.explode(_changes(since, F.col("counts.order_count"), span)).alias("change"))
    return cut.select("company_id", F.add_months("first", F.col("change.start")).alias("month"), "change.old_level", "change.new_level")
