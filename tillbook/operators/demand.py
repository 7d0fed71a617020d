"""Lasting shifts in the daily sales of product categories, told apart from single busy days."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def periods(units: np.ndarray, least: int) -> list[int]:
    """The first days of the periods of steady level that a daily series falls into, each of ``least`` days or more.

    The cut makes the squared differences from the periods' means, plus a price for each period, smallest. The price
    is three times the day-to-day variance times the logarithm of the number of days. Of equally good cuts the one
    with fewer periods counts, then the one whose periods start earlier.
    """
    size = len(units)
    if size < 2 * least:
        return [0]
    price = 1.5 * np.mean(np.diff(units) ** 2) * np.log(size)
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (units, units**2))
    cost, count, following = np.full(size + 1, np.inf), np.zeros(size + 1, int), np.zeros(size + 1, int)
    cost[size] = 0
    for start in range(size - least, -1, -1):
        end = np.append(np.arange(start + least, size - least + 1), size)
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = np.maximum(spread, 0) + price + cost[end]
        # Rounding must not decide between equal cuts.
        good = np.flatnonzero(total <= total.min() + 1e-9 * (1 + squares[size]))
        best = good[np.argmin(count[end[good]])]
        cost[start], count[start], following[start] = total[best], 1 + count[end[best]], end[best]
    starts = [0]
    while following[starts[-1]] < size:
        starts.append(int(following[starts[-1]]))
    return starts


def _shifts(daily: pd.DataFrame, least: int) -> pd.DataFrame:
    """The periods of one category from its days with sales; ``first`` and ``last`` bound the series."""
    first, last = daily["first"].iloc[0], daily["last"].iloc[0]
    units = np.zeros((last - first).days + 1)
    units[[(day - first).days for day in daily["day"]]] = daily["units"]
    starts = periods(units, least)
    ends = [*starts[1:], len(units)]
    means = [float(units[a:b].mean()) for a, b in zip(starts, ends, strict=True)]
    days = [[first + pd.Timedelta(days=n) for n in own] for own in (starts, [e - 1 for e in ends])]
    change = [None, *np.diff(means)]
    return pd.DataFrame({"category": daily["category"].iloc[0], "start_date": days[0], "end_date": days[1], "mean_units": means, "change": change})


def category_demand_shifts(fact_orders: DataFrame, fact_items: DataFrame, products: DataFrame, least_days: int = 28) -> DataFrame:
    """(category, start_date, end_date, mean_units, change): periods in which a category sold at a steady level.

    Units are those of lines paired with dated orders. Every series runs from the first to the last order day of the
    shop, with 0 where nothing sold, and periods have ``least_days`` days or more. ``change`` is the step from the
    period before, NULL for the first. Categories count as stored; one without dated sales is absent.
    """
    kinds = products.select(F.col("product_id").cast("bigint").alias("product_id"), "category")
    lines = fact_items.where("order_id IS NOT NULL").join(kinds, "product_id").groupBy("order_id", "category").agg(F.sum("quantity").alias("quantity"))
    dated = fact_orders.select("order_id", F.col("order_date").cast("date").alias("day")).where("day IS NOT NULL")
    rows = dated.groupBy("order_id", "day").agg(F.count(F.lit(1)).alias("times"))
    daily = lines.join(rows, "order_id").groupBy("category", "day").agg(F.sum(F.col("quantity") * F.col("times")).cast("double").alias("units"))
    bounds = dated.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    # A group holds one row per day at most, however much was sold.
    series = daily.crossJoin(F.broadcast(bounds)).groupBy("category")
    return series.applyInPandas(partial(_shifts, least=least_days), "category string, start_date date, end_date date, mean_units double, change double")
