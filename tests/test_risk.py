"""Regimes, factors and portfolios against exhaustive searches and plain matrix algebra on made-up returns."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import defaultdict

import numpy as np
import pytest

from exchflow.plans import risk
from exchflow.plans.bars import daily_returns
from exchflow.session import read_table
from tests.conftest import sf_dir

ROOT = sf_dir("0.01")


def split_cost(values, starts):
    total = 3 * math.log(len(values)) * (len(starts) - 1)
    return total + sum((e - s) * math.log(max(values[s:e].var(), 1e-8)) for s, e in itertools.pairwise([*starts, len(values)]))


def test_regimes_are_the_cheapest_split():
    rng = np.random.default_rng(4)
    for _ in range(40):
        n = int(rng.integers(1, 16))
        values = np.concatenate([rng.normal(m, s, n) for m, s in ((0, 0.01), (rng.choice([0, 0.05]), rng.choice([0.01, 0.2])))])[: rng.integers(1, 17)]
        splits = [[0]] + [
            [0, *cuts] for k in (1, 2, 3, 4) for cuts in itertools.combinations(range(3, len(values) - 2), k)
            if all(b - a >= 3 for a, b in itertools.pairwise([0, *cuts, len(values)]))
        ]
        assert risk.regime_starts(values, 3) == min(splits, key=lambda starts: (split_cost(values, starts), len(starts), starts))
    assert risk.regime_starts(np.zeros(50), 5) == [0]


def test_regimes_cover_every_return(spark):
    returns = daily_returns(spark, ROOT).where("log_ret IS NOT NULL")
    found = risk.price_regime_changes(spark, ROOT).collect()
    days, last = defaultdict(int), {}
    for r in sorted(found, key=lambda r: (r["stock_id"], r["regime_no"])):
        assert r["start_date"] > last.get(r["stock_id"], dt.date.min) and r["end_date"] >= r["start_date"]
        last[r["stock_id"]] = r["end_date"]
        days[r["stock_id"]] += r["days"]
    assert days == {r["stock_id"]: r["count"] for r in returns.groupBy("stock_id").count().collect()}


@pytest.fixture(scope="module")
def exchanges(spark):
    """Deviations from the mean return per exchange: stock ids and a matrix of days by stocks."""
    codes = {r["stock_id"]: r["exchange_code"] for r in read_table(spark, ROOT, "listed_stocks").collect()}
    held = defaultdict(lambda: defaultdict(dict))
    for r in daily_returns(spark, ROOT).where("ret IS NOT NULL").collect():
        held[codes[r["stock_id"]]][r["stock_id"]][r["date"]] = r["ret"]
    out = {}
    for code, stocks in held.items():
        days = sorted({d for series in stocks.values() for d in series})
        chosen = {s: v for s, v in sorted(stocks.items()) if len(v) >= 0.8 * len(days) and len(set(v.values())) > 1}
        out[code] = list(chosen), np.array([[v.get(d, np.mean(list(v.values()))) - np.mean(list(v.values())) for v in chosen.values()] for d in days])
    return {code: x for code, x in out.items() if x[0]}


def test_factors_equal_a_singular_value_decomposition(spark, exchanges):
    found = defaultdict(dict)
    for r in risk.return_factors(spark, ROOT).collect():
        found[r["exchange_code"], r["factor_no"]][r["stock_id"]] = r["loading"], r["explained"]
    assert {code for code, _ in found} == set(exchanges)
    for code, (ids, deviations) in exchanges.items():
        scaled = deviations / np.sqrt((deviations**2).mean(axis=0))
        _, sizes, loadings = np.linalg.svd(scaled / math.sqrt(len(scaled)), full_matrices=False)
        for number in range(min(5, len(ids))):
            got = np.array([found[code, number + 1][s] for s in ids])
            assert got[:, 1] == pytest.approx(sizes[number] ** 2 / len(ids))
            assert abs(got[:, 0] @ loadings[number]) == pytest.approx(1, abs=1e-6)
            assert got[np.abs(got[:, 0]).argmax(), 0] > 0


def test_no_other_mix_is_calmer(spark, exchanges):
    found = defaultdict(dict)
    for r in risk.lowest_risk_portfolio(spark, ROOT).collect():
        found[r["exchange_code"]][r["stock_id"]] = r["weight"], r["volatility"]
    assert set(found) == set(exchanges)
    for code, (ids, deviations) in exchanges.items():
        weights, volatility = np.array([found[code][s] for s in ids]).T
        values = deviations @ weights
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
        variance = (values**2).mean()
        assert volatility[0] ** 2 == pytest.approx(variance)
        # The variance is convex, so this slope bounds what any other mix could still save.
        slopes = deviations.T @ values / len(values)
        assert variance - slopes.min() <= 5e-4 * variance
