"""Patterns in price histories: trends within a symbol, and symbols that move together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def best_split(values: np.ndarray, cost: float, least: int) -> list[tuple[int, int, float | None]]:
    """(start, end, slope) of the stretches with the least total cost.

    A stretch of at least ``least`` values costs ``cost`` and the squared distances
    from its own straight line.  Running sums give that for all starts of an end at
    once; the best split up to each end extends the best one up to a start.
    """
    n = len(values)
    x, y = np.arange(n) - (n - 1) / 2, values - values.mean()
    sums = [np.concatenate([[0.0], np.cumsum(v)]) for v in (x, y, x * x, x * y, y * y)]
    total, begins = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    total[0] = 0

    def line(a, b: int):
        """Squared distances and slope of the lines from each start in ``a`` to ``b``."""
        sx, sy, sxx, sxy, syy = (s[b] - s[a] for s in sums)
        count = b - a
        wide = np.maximum(sxx - sx * sx / count, 1e-300)
        joint = sxy - sx * sy / count
        return np.maximum(syy - sy * sy / count - joint * joint / wide, 0), joint / wide

    for b in range(min(least, n), n + 1):
        a = np.arange(0, b - least + 1) if b >= least else np.zeros(1, int)
        costs = total[a] + line(a, b)[0]
        begins[b] = a[costs.argmin()]
        total[b] = costs.min() + cost
    out, b = [], n
    while b:
        a = int(begins[b])
        out.append((a, b, float(line(a, b)[1]) if b - a > 1 else None))
        b = a
    return out[::-1]


def trend_breaks(history: DataFrame, cost: float, least_bars: int) -> DataFrame:
    """Each symbol's trends: stretches of bars whose logarithmic close lies near one straight line.

    Bars without a positive close are bridged.  A history has one bar a month, so a
    symbol is small work however many there are.
    """
    if cost <= 0 or least_bars < 2:
        raise ValueError("cost is above 0 and least_bars at least 2")

    def split(key: tuple, bars: pd.DataFrame) -> pd.DataFrame:
        bars = bars.sort_values("date_from")
        dates = bars["date_from"].tolist()
        rows = [(key[0], dates[a], dates[b - 1], b - a, slope) for a, b, slope in best_split(np.log(bars["close"].to_numpy()), cost, least_bars)]
        return pd.DataFrame(rows, columns=["symbol", "first_date", "last_date", "n_bars", "trend"])

    bars = history.where("close > 0").select("symbol", "date_from", "close")
    return bars.groupBy("symbol").applyInPandas(split, "symbol string, first_date date, last_date date, n_bars long, trend double")


def correlations(a: np.ndarray, b: np.ndarray, least_months: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of every row of ``a`` with every row of ``b`` over the months both have, and their number.

    NaN marks a missing month.  Pairs with too few months or a constant side get NaN.
    """
    has_a, has_b = (~np.isnan(m) for m in (a, b))
    x, y = np.where(has_a, a, 0), np.where(has_b, b, 0)
    ma, mb = has_a.astype(float), has_b.astype(float)
    n = ma @ mb.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sx, sy = x @ mb.T, ma @ y.T
        sxx, syy = (x * x) @ mb.T, ma @ (y * y).T
        vx, vy = sxx - sx * sx / n, syy - sy * sy / n
        out = (x @ y.T - sx * sy / n) / np.sqrt(vx * vy)
        out[n < least_months] = np.nan
        # sums can't tell a small spread from none
        for i, j in zip(*np.nonzero((n >= least_months) & ((vx <= 1e-6 * sxx) | (vy <= 1e-6 * syy)))):
            both = has_a[i] & has_b[j]
            u, v = a[i, both], b[j, both]
            u, v = u - u.mean() if np.ptp(u) else u * 0, v - v.mean() if np.ptp(v) else v * 0
            out[i, j] = (u @ v) / np.sqrt((u @ u) * (v @ v))
    return out, n


def comoving_symbols(history: DataFrame, k: int, least_months: int, block: int = 512) -> DataFrame:
    """For each symbol, the ``k`` others whose monthly changes correlate most with its own, with ties.

    Symbols are dealt to blocks.  Each pair of blocks is one task: a matrix product
    that keeps only the best of each symbol, so neither a task nor the output grows with
    the number of pairs.
    """
    if k < 1 or least_months < 3:
        raise ValueError("k is at least 1 and least_months at least 3")
    months = history.groupBy("symbol", F.trunc("date_from", "month").alias("month")).agg(F.max_by("monthly_variation", "date_from").alias("change"))
    number = (F.year("month") * 12 + F.month("month")).cast("int")
    rows = months.where("change IS NOT NULL").groupBy("symbol").agg(
        F.collect_list(number).alias("months"), F.collect_list("change").alias("changes")).where(F.size("months") >= least_months)
    count = rows.count()
    blocks = max(1, -(-count // block))
    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda other: F.struct(F.least("own", other).alias("low"), F.greatest("own", other).alias("high")))
    dealt = rows.withColumn("own", own).select("*", F.explode(pairs).alias("pair"))

    def compare(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        first = min(m.min() for m in part["months"])
        matrix = np.full((len(part), max(m.max() for m in part["months"]) - first + 1), np.nan)
        for row, at, changes in zip(matrix, part["months"], part["changes"]):
            row[at - first] = changes
        symbols, side = part["symbol"].to_numpy(), part["own"].to_numpy()
        low, high = np.flatnonzero(side == key[0]), np.flatnonzero(side == key[1])
        found, n = correlations(matrix[low], matrix[high], least_months)
        out = []
        for rows_, others, r, m in ((low, high, found, n), (high, low, found.T, n.T))[: 1 if key[0] == key[1] else 2]:
            for at, values, counts in zip(rows_, r, m):
                good = np.flatnonzero(~np.isnan(values) & (others != at))
                if len(good) > k:
                    good = good[values[good] > np.partition(values[good], -k)[-k] - 2e-9]
                out += [(symbols[at], symbols[others[j]], int(counts[j]), float(values[j])) for j in good]
        return pd.DataFrame(out, columns=["symbol", "partner", "n_months", "correlation"])

    best = dealt.groupBy("pair.low", "pair.high").applyInPandas(compare, "symbol string, partner string, n_months long, correlation double")
    by_size = Window.partitionBy("symbol").orderBy(F.desc("correlation"))
    ranked = best.withColumn("place", F.row_number().over(by_size))
    kth = F.min(F.when(F.col("place") <= k, F.col("correlation"))).over(Window.partitionBy("symbol"))
    return ranked.withColumn("kth", kth).where("correlation > kth - 1e-9").select("symbol", "partner", "n_months", "correlation")
