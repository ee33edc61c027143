"""Which sales owners sell few plastic crates for their number of orders.

A plain share misleads: an owner with two orders and no plastic crate is no proof of a weakness. Each owner's plastic orders are
therefore taken as draws with a true share of their own, and the true shares as spread by a beta distribution. The distribution
that makes all counts together most likely pulls the shares of owners with few orders towards the common one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import parse_order_date
from orderlens.functions.owners import split_owners
from orderlens.operators.owners import PLASTIC
from orderlens.session import stored

# Terms that are summed one by one before the series for large arguments is exact.
NEAR_TERMS = 16
# Sums a + b that are tried; beyond them the distribution is as good as its limits.
SUMS = np.exp(np.arange(-14, 26, 0.25))
ALIKE = 1e-9


def _far(x: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of log(x + j) and of 1 / (x + j) for j below ``steps``, for x of at least NEAR_TERMS."""
    y = x + steps
    logs = steps * np.log(y) + (x - 0.5) * np.log1p(steps / x) - steps + (1 / y - 1 / x) / 12 - (1 / y**3 - 1 / x**3) / 360 + (1 / y**5 - 1 / x**5) / 1260
    parts = np.log1p(steps / x) - (1 / y - 1 / x) / 2 - (1 / y**2 - 1 / x**2) / 12 + (1 / y**4 - 1 / x**4) / 120 - (1 / y**6 - 1 / x**6) / 252
    return logs, parts


def rising(x: float, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of log(x + j) and of 1 / (x + j) for j from 0 to ``steps`` - 1, without loss of digits for large x."""
    near = x + np.arange(NEAR_TERMS)
    first = np.minimum(steps, NEAR_TERMS).astype(int)
    logs, parts = (np.r_[0, np.cumsum(v)][first] for v in (np.log(near), 1 / near))
    more = _far(np.full(len(steps), x + NEAR_TERMS), np.maximum(steps - NEAR_TERMS, 0.0))
    return logs + more[0], parts + more[1]


def fit_beta(orders: np.ndarray, plastic: np.ndarray, owners: np.ndarray) -> tuple[float, float]:
    """Mean a / (a + b) and sum a + b of the likeliest beta distribution; the sum is 0 or infinite if only that limit is likeliest.

    ``owners`` owners each have ``plastic`` plastic ones among ``orders`` orders. Of equally likely sums the greatest counts.
    """
    mean = float(owners @ plastic / (owners @ orders))
    if mean in (0.0, 1.0):
        return mean, np.inf
    other = orders - plastic

    def likelihood(total: float) -> tuple[float, float, float]:
        """Log-likelihood at the best mean for the sum, its slope along the sum, and that mean."""
        low, high = 0.0, 1.0
        for _ in range(60):
            m = (low + high) / 2
            slope = owners @ (rising(m * total, plastic)[1] - rising((1 - m) * total, other)[1])
            low, high = (m, high) if slope > 0 else (low, m)
        of_plastic, of_other, of_all = rising(m * total, plastic), rising((1 - m) * total, other), rising(total, orders)
        value = owners @ (of_plastic[0] + of_other[0] - of_all[0])
        return value, owners @ (m * of_plastic[1] + (1 - m) * of_other[1] - of_all[1]), m

    tried = [likelihood(s) for s in SUMS]
    limits = [(owners @ (plastic * np.log(mean) + other * np.log1p(-mean)), np.inf, mean)]
    if not (plastic * other).any():  # each owner sells plastic crates always or never
        always = float(owners @ (plastic > 0) / owners.sum())
        limits.append((owners @ np.where(plastic > 0, np.log(always), np.log1p(-always)), 0.0, always))
    best = int(np.argmax([v for v, _, _ in tried]))
    low, high = np.log(SUMS[max(best - 1, 0)]), np.log(SUMS[min(best + 1, len(SUMS) - 1)])
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if likelihood(np.exp(middle))[1] > 0 else (low, middle)
    value, _, m = likelihood(np.exp(low))
    found = [*limits, (value, float(np.exp(low)), m)]
    # Differences below the rounding of the sums do not count.
    near = max(v for v, _, _ in found) - ALIKE - 1e-12 * abs(value)
    _, total, m = max((f for f in found if f[0] >= near), key=lambda f: f[1])
    return m, total


def training_priority(latest: DataFrame, as_of=None, days: int = 365) -> DataFrame:
    """``salesowner``, ``order_count``, ``plastic_count`` and ``expected_share`` over current orders in [as_of - days, as_of].

    The lowest expected share needs training first. ``as_of`` defaults to the latest valid order date. An owner listed twice in
    an order counts once. Only pairs of counts come to the driver, at most one per owner.
    """
    dated = latest.withColumn("order_date", parse_order_date("date")).where(F.col("order_date").isNotNull())
    listed = dated.select("order_date", "crate_type", F.explode_outer(F.array_distinct(split_owners("salesowners"))).alias("salesowner"))
    plastic = F.count_if(F.col("crate_type") == PLASTIC).alias("plastic")
    daily = stored(listed.groupBy("order_date", "salesowner").agg(F.count(F.lit(1)).alias("orders"), plastic), "daily-owner-orders")
    last = F.lit(daily.agg(F.max("order_date")).first()[0] if as_of is None else as_of).cast("date")
    window = daily.where(F.col("order_date").between(F.date_sub(last, days), last) & F.col("salesowner").isNotNull())
    counts = window.groupBy("salesowner").agg(F.sum("orders").alias("order_count"), F.sum("plastic").alias("plastic_count"))
    pairs = np.array(counts.groupBy("order_count", "plastic_count").count().collect(), np.float64).reshape(-1, 3)
    mean, total = fit_beta(*pairs.T) if len(pairs) else (0.0, np.inf)
    if total == np.inf:
        expected = F.lit(mean)
    else:
        expected = (F.col("plastic_count") + F.lit(mean * total)) / (F.col("order_count") + F.lit(total))
    return counts.withColumn("expected_share", expected)
