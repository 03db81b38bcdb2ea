"""Trading circles, flow versions, drill-down totals and company names: reference SQL and hand-made rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from exchflow.operators import graph
from exchflow.operators.graph import strong_components
from exchflow.plans import company_names, flow_history, surveillance
from tests.conftest import assert_same_rows, sf_dir

ROOT = sf_dir("0.01")
JOBS = [
    (surveillance.circular_trading_groups, surveillance.CIRCULAR_TRADING_GROUPS_SQL),
    (surveillance.member_influence, surveillance.MEMBER_INFLUENCE_SQL),
    (flow_history.flow_revision_history, flow_history.FLOW_REVISION_HISTORY_SQL),
    (flow_history.flow_totals_all_levels, flow_history.FLOW_TOTALS_ALL_LEVELS_SQL),
    (company_names.match_company_names, company_names.MATCH_COMPANY_NAMES_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
@pytest.mark.parametrize("root", [ROOT, ROOT.replace("sf0.01", "odd")], ids=["sf0.01", "odd"])
def test_jobs_match_reference_sql(spark, job, sql, root):
    assert_same_rows(job(spark, root), sql, root)


def test_strong_components_equal_mutual_reach(spark):
    rng = random.Random(1)
    edges = {(scope, rng.randrange(14), rng.randrange(14)) for scope in "ab" for _ in range(19)} | {("c", k, k + 1) for k in range(9)} | {("c", 9, 4)}
    reach = set(edges)
    while more := {(s, a, d) for s, a, b in reach for t, c, d in edges if s == t and b == c} - reach:
        reach |= more
    groups = {}
    for scope, a, b in reach:
        if (scope, b, a) in reach and a != b:
            groups[scope, a] = min(groups.get((scope, a), a), b)
    found = strong_components(spark.createDataFrame(sorted(edges), "scope string, src long, dst long"), ["scope"]).collect()
    assert {(r["scope"], r["node"]): r["label"] for r in found} == groups and len(found) == len(groups)


def test_strong_components_send_no_labels_through_the_driver(spark, monkeypatch):
    plans, stage = [], graph.stage

    def noted(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(df, label)

    monkeypatch.setattr(graph, "stage", noted)
    found = strong_components(spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4)], "src long, dst long"))
    assert {(r["node"], r["label"]) for r in found.collect()} == {(1, 1), (2, 1), (3, 1)}
    assert len(plans) > 3 and not any("Broadcast" in plan for plan in plans)


def test_only_the_version_known_at_a_time(spark):
    rows = [(f"X/{v}.csv", n, "X", "fipi", dt.date(2021, 3, 5)) for v in "ab" for n in (1, 2)]
    flows = spark.createDataFrame(rows, "path string, line_no int, exchange_code string, kind string, date date")
    landed = spark.createDataFrame([("X/a.csv", dt.datetime(2021, 3, 6)), ("X/b.csv", dt.datetime(2021, 3, 9))], "path string, landed_at timestamp_ntz")
    for day, path in ((5, None), (6, "X/a.csv"), (8, "X/a.csv"), (9, "X/b.csv")):
        found = flow_history.with_known_times(flows, landed, dt.datetime(2021, 3, day)).collect()
        assert {r["path"] for r in found} == ({path} if path else set())


def test_misspelt_and_cut_names(spark):
    stocks = spark.createDataFrame(
        [(1, "X", "Northern Cement Limited"), (2, "X", "Northern  CEMENT limited"), (3, "X", "Southern Sugar Mills"), (4, "X", "Southern Sugar"),
         (5, "X", "East Bank One"), (6, "X", "East Bank Two"), (7, "Y", "Abc"), (8, "Y", None)],
        "stock_id long, exchange_code string, company_name string",
    )
    printed = {  # made-up misspellings
        "northern cement": (1, 2, 0), "Nortern  Cement Limitd": (1, 2, 2), "Southern Sugar": (1, 4, 0), "Sothern Sugar Mills": (1, 3, 1),
        "East Bank": (2, None, None), "Nothing Alike Here": (0, None, None), "": (0, None, None), "Eastern": (0, None, None),
    }
    meetings = spark.createDataFrame([("X", name) for name in printed] + [("Y", "ab"), ("Y", None)], "exchange_code string, company string")
    found = {r["company"]: (r["candidates"], r["stock_id"], r["edits"]) for r in company_names.match_names(meetings, stocks).collect()}
    assert found == printed | {"ab": (1, 7, 0)}


def test_members_of_a_circle(spark):
    deals = [  # made-up deals: seller, buyer, symbol, year, value
        ("1", "2", "A", 2020, 10), ("2", "3", "A", 2020, 20), ("3", "1", "A", 2020, None), ("3", "4", "A", 2020, 40), ("1", "2", "A", 2020, 5),
        ("1", "1", "A", 2020, 7), ("1", "2", "B", 2020, 1), ("2", "1", "B", 2021, 1), ("8", "9", "B", 2021, 3), ("9", "8", "B", 2021, 4),
    ]
    broker = spark.createDataFrame(
        [("X", dt.date(year, 2, 1), seller, buyer, symbol, value) for seller, buyer, symbol, year, value in deals] + [("X", None, "2", "1", "B", 1)],
        "exchange_code string, trade_date date, seller string, buyer string, symbol_code string, trade_value long",
    )
    assert sorted(tuple(r)[1:] for r in surveillance.trading_circles(broker).collect()) == [
        (2020, "A", "1", "1", 3, 15, 0), (2020, "A", "2", "1", 3, 20, 15), (2020, "A", "3", "1", 3, 0, 20),
        (2021, "B", "8", "8", 2, 3, 4), (2021, "B", "9", "8", 2, 4, 3),
    ]


def test_influence_solves_its_equations(spark):
    deals = [  # made-up deals: seller, buyer, value
        ("1", "2", 30), ("1", "3", 10), ("2", "3", 5), ("3", "1", 8), ("3", "4", 8), ("3", "3", 99), ("5", "6", None), ("7", "7", 1), ("2", None, 4),
    ]
    broker = spark.createDataFrame([("X", *deal) for deal in deals], "exchange_code string, seller string, buyer string, trade_value long")
    found = {r["member_code"]: r for r in surveillance.influence(broker).collect()}
    names = [str(n) for n in range(1, 8)]
    passed = np.zeros((7, 7))
    for seller, buyer, value in deals:
        if buyer and value and seller != buyer:
            passed[int(buyer) - 1, int(seller) - 1] = value
    passed /= np.maximum(passed.sum(axis=0), 1)
    weights = np.linalg.solve(np.eye(7) - 0.85 * passed, np.ones(7))
    assert sorted(found) == names
    assert [found[n]["influence"] for n in names] == pytest.approx(list(weights / weights.sum()), abs=1e-9)
    assert (found["3"]["sold_value"], found["3"]["bought_value"]) == (115, 114)
    assert surveillance.influence(broker.limit(0)).count() == 0
