"""Risk of stock returns: regimes of one stock, common factors and the calmest mix of an exchange's stocks.

A stock has one return per trading day and an exchange a few thousand stocks, so a stock's series and an
exchange's table of covariances each fit one task.  Covariances are summed up per year in parallel first.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exchflow.plans.bars import daily_returns
from exchflow.session import read_table, stage

LEAST_VARIANCE = 1e-8  # below which a calmer regime is no better
COST_PER_CHANGE = 3  # times the logarithm of the number of returns
TIE = 1e-9
COVERAGE = 0.8
FACTORS = 5
LEAST_EXPLAINED = 1e-6
REGIME_SCHEMA = "stock_id long, regime_no int, start_date date, end_date date, days long, mean_log_ret double, volatility double"


def regime_starts(returns: np.ndarray, min_days: int) -> list[int]:
    """Where the regimes of a series start: the split with the least total cost.

    Found from the end: the best split of the rows from each place on is the best first regime followed
    by the best split of what is left.  Equal costs go to fewer regimes, then to the earlier change.
    """
    n = len(returns)
    if n < 2 * min_days:
        return [0]
    centred = returns - returns.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    best, regimes, ends = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.full(n + 1, n)
    best[n] = -COST_PER_CHANGE * math.log(n)  # the first regime costs nothing extra
    for start in range(n - min_days, -1, -1):
        end = np.arange(start + min_days, n + 1)
        days = end - start
        variance = (squares[end] - squares[start]) / days - ((sums[end] - sums[start]) / days) ** 2
        cost = days * np.log(np.maximum(variance, LEAST_VARIANCE)) + COST_PER_CHANGE * math.log(n) + best[end]
        tied = np.flatnonzero(cost <= cost.min() + TIE)
        chosen = tied[np.argmin(regimes[end[tied]])]
        best[start], regimes[start], ends[start] = cost[chosen], regimes[end[chosen]] + 1, end[chosen]
    starts = [0]
    while ends[starts[-1]] < n:
        starts.append(int(ends[starts[-1]]))
    return starts


def regimes(returns: DataFrame, min_days: int = 20) -> DataFrame:
    """Split each stock's ``log_ret`` series into stretches of steady mean and volatility, at least ``min_days`` long."""

    def split(table: pa.Table) -> pa.Table:
        table = table.sort_by("date")
        values, dates, rows = table["log_ret"].to_numpy(), table["date"].to_pylist(), []
        starts = regime_starts(values, min_days)
        for number, (start, end) in enumerate(zip(starts, [*starts[1:], len(values)], strict=True), 1):
            part = values[start:end]
            rows.append((table["stock_id"][0].as_py(), number, dates[start], dates[end - 1], end - start, float(part.mean()), float(part.std())))
        types = (pa.int64(), pa.int32(), pa.date32(), pa.date32(), pa.int64(), pa.float64(), pa.float64())
        names = ["stock_id", "regime_no", "start_date", "end_date", "days", "mean_log_ret", "volatility"]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return returns.where("log_ret IS NOT NULL").select("stock_id", "date", "log_ret").groupBy("stock_id").applyInArrow(split, REGIME_SCHEMA)


def price_regime_changes(spark: SparkSession, root: str, min_days: int = 20) -> DataFrame:
    """The regimes of every stock's history, cut where its trend or volatility changed for good."""
    return regimes(daily_returns(spark, root), min_days)


def _solved(returns: DataFrame, stocks: DataFrame, coverage: float, solve: Callable[[np.ndarray], list[tuple]], result: str) -> DataFrame:
    """What ``solve`` finds in each exchange's covariance matrix: rows of a stock's place and ``result`` values.

    A stock takes part if it has a return on a share of at least ``coverage`` of its exchange's days and
    the return varies.  Days without a return count as its mean.
    """
    listed = stocks.select("stock_id", "exchange_code")
    dated = stage(returns.where("ret IS NOT NULL").select("stock_id", "date", "ret").join(listed, "stock_id"), "returns")
    days = dated.groupBy("exchange_code").agg(F.count_distinct("date").alias("days"))
    taking_part = stage(
        dated.groupBy("exchange_code", "stock_id")
        .agg(F.count("*").alias("n"), F.avg("ret").alias("mean"), (F.min("ret") < F.max("ret")).alias("varies"))
        .join(days, "exchange_code").where((F.col("n") >= coverage * F.col("days")) & F.col("varies"))
        .withColumn("place", F.row_number().over(Window.partitionBy("exchange_code").orderBy("stock_id")) - 1), "taking-part",
    )
    deviations = dated.join(taking_part.drop("exchange_code"), "stock_id").select(
        "exchange_code", F.year("date").alias("year"), "date", "place", ((F.col("ret") - F.col("mean")) / F.sqrt("days")).alias("deviation")
    )

    def multiply(table: pa.Table) -> pa.Table:
        _, row = np.unique(table["date"].to_numpy(), return_inverse=True)
        places, column = np.unique(table["place"].to_numpy(), return_inverse=True)
        values = np.zeros((row.max() + 1, len(places)))
        values[row, column] = table["deviation"].to_numpy()
        a, b = np.triu_indices(len(places))
        exchange = pa.array([table["exchange_code"][0].as_py()]).take(pa.array(np.zeros(len(a), dtype=np.int64)))
        return pa.table([exchange, pa.array(places[a]), pa.array(places[b]), pa.array((values.T @ values)[a, b])], ["exchange_code", "a", "b", "value"])

    yearly = deviations.groupBy("exchange_code", "year").applyInArrow(multiply, "exchange_code string, a int, b int, value double")
    covariances = yearly.groupBy("exchange_code", "a", "b").agg(F.sum("value").alias("value"))
    names = ["place", *(field.split()[0] for field in result.split(", "))]

    def find(table: pa.Table) -> pa.Table:
        a, b, values = (table[c].to_numpy() for c in ("a", "b", "value"))
        matrix = np.zeros((b.max() + 1, b.max() + 1))
        matrix[a, b] = matrix[b, a] = values
        columns = [pa.array(c) for c in zip(*solve(matrix), strict=True)]
        return pa.table([pa.array([table["exchange_code"][0].as_py()] * len(columns[0])), *columns], ["exchange_code", *names])

    found = covariances.groupBy("exchange_code").applyInArrow(find, f"exchange_code string, place long, {result}")
    return found.join(taking_part.select("exchange_code", "place", "stock_id"), ["exchange_code", "place"])


def principal_factors(covariances: np.ndarray, factors: int) -> list[tuple[int, int, float, float]]:
    """Place, factor number, loading and explained share for the strongest factors of standardised returns."""
    scale = np.sqrt(np.diag(covariances))
    strengths, loadings = np.linalg.eigh(covariances / np.outer(scale, scale))
    rows = []
    for number in range(min(factors, len(scale))):
        loading, explained = loadings[:, -1 - number], strengths[-1 - number] / len(scale)
        if explained >= LEAST_EXPLAINED:
            loading = loading * np.sign(loading[np.abs(loading).argmax()])
            rows += [(place, number + 1, float(x), float(explained)) for place, x in enumerate(loading)]
    return rows


def return_factors(spark: SparkSession, root: str, factors: int = FACTORS, coverage: float = COVERAGE) -> DataFrame:
    """The strongest common factors behind the returns of each exchange, with every stock's loading."""
    return _solved(
        daily_returns(spark, root), read_table(spark, root, "listed_stocks"), coverage,
        lambda matrix: principal_factors(matrix, factors), "factor_no long, loading double, explained double",
    ).select("exchange_code", F.col("factor_no").cast("int").alias("factor_no"), "stock_id", "loading", "explained")


def calmest_weights(covariances: np.ndarray) -> np.ndarray:
    """Weights of at least 0 that add up to 1 and have the least variance.

    They are the x >= 0 with the least x'Cx / 2 - sum(x), scaled.  Stocks join one at a time where that
    lowers the value most, and leave when their share would fall below 0.
    """
    matrix = covariances + np.eye(len(covariances)) * covariances.diagonal().mean() * 1e-10
    x, used = np.zeros(len(matrix)), np.zeros(len(matrix), dtype=bool)
    for _ in range(20 * len(matrix)):
        gain = np.where(used, -np.inf, 1 - matrix @ x)
        if gain.max() <= 1e-7:
            break
        used[gain.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[used] = np.linalg.solve(matrix[np.ix_(used, used)], np.ones(used.sum()))
            falling = used & (best <= 0)
            if not falling.any():
                break
            x += (x[falling] / (x[falling] - best[falling])).min() * (best - x)
            used &= x > 1e-14 * x.max()
            x[~used] = 0
        x = best
    return x / x.sum()


def _portfolio(covariances: np.ndarray) -> list[tuple[int, float, float]]:
    weights = calmest_weights(covariances)
    volatility = math.sqrt(max(0.0, weights @ covariances @ weights))
    return [(place, float(weight), volatility) for place, weight in enumerate(weights)]


def lowest_risk_portfolio(spark: SparkSession, root: str, coverage: float = COVERAGE) -> DataFrame:
    """The mix of each exchange's stocks whose value would have fluctuated least."""
    return _solved(
        daily_returns(spark, root), read_table(spark, root, "listed_stocks"), coverage, _portfolio, "weight double, volatility double"
    ).select("exchange_code", "stock_id", "weight", "volatility")
