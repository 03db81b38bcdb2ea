"""Flow warehouse: lookups, seeded keys, client keys, fact load and replace-by-date."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from exchflow.plans import warehouse
from exchflow.plans.flows import clean_flows, clean_investor_flows
from tests.conftest import assert_same_rows, sf_dir

ROOT = sf_dir("0.01")

CASES = [
    (warehouse.flow_dimension_keys, warehouse.FLOW_DIMENSION_KEYS_SQL),
    (warehouse.flow_lookup_rejects, warehouse.FLOW_LOOKUP_REJECTS_SQL),
    (warehouse.seed_market_types, warehouse.SEED_MARKET_TYPES_SQL),
    (warehouse.assign_client_keys, warehouse.ASSIGN_CLIENT_KEYS_SQL),
    (warehouse.load_flow_facts, warehouse.LOAD_FLOW_FACTS_SQL),
    (warehouse.replace_flow_dates, warehouse.REPLACE_FLOW_DATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql):
    assert_same_rows(job(spark, ROOT), sql, ROOT)


def test_second_load_adds_nothing(spark, scratch_dir):
    wh = f"{scratch_dir}/wh"
    warehouse.start_warehouse(spark, ROOT, wh)
    flows = clean_investor_flows(spark, ROOT)
    first = warehouse.load_flow_facts_into(spark, flows, wh, "lipi", dt.date(2025, 1, 2))
    assert first["market_types"] >= 1
    second = warehouse.load_flow_facts_into(spark, flows, wh, "lipi", dt.date(2025, 1, 3))
    assert second == {"market_types": 0, "clients": 0}
    facts = spark.read.parquet(f"{wh}/flow_facts")
    assert facts.where(F.col("added_by") != 1000).count() == 0
    expected = warehouse.load_flow_facts(spark, ROOT, "lipi").count()
    assert facts.count() == expected
    rejects = spark.read.parquet(f"{wh}/flow_rejects")
    lipi = flows.where(F.col("kind") == "lipi").count()
    assert rejects.count() == lipi - expected


def test_replace_keeps_other_dates_of_rewritten_years(spark, scratch_dir):
    table = f"{scratch_dir}/investor_flows"
    flows = clean_investor_flows(spark, ROOT)
    flows.write.partitionBy("year").parquet(table)
    one_day = flows.select("exchange_code", "kind", "date").orderBy("date").limit(1)
    batch = flows.join(one_day, ["exchange_code", "kind", "date"], "left_semi").withColumn(
        "net_value", F.lit(1.0)
    )
    warehouse.replace_dates(table, spark, batch)
    warehouse.replace_dates(table, spark, batch)
    after = spark.read.parquet(table)
    assert after.count() == flows.count()
    assert after.join(one_day, ["exchange_code", "kind", "date"], "left_semi").where(
        F.col("net_value") != 1.0
    ).count() == 0


def test_refresh_replaces_report_days(spark):
    """Every fact of the second load, and those of the first whose exchange and date the second lacks."""
    until, since = dt.datetime(2024, 1, 1), dt.datetime(2023, 7, 1)
    got = warehouse.refresh_flow_facts(spark, ROOT).cache()
    assert got.select("path", "line_no").distinct().count() == got.count()

    rows = spark.read.parquet(f"{ROOT}/flow_report_rows.parquet")
    all_facts = warehouse.load_flow_facts(spark, ROOT).select("path", "line_no")
    first, second = (clean_flows(rows.where(c)).where("kind = 'lipi'") for c in (F.col("landed_at") < until, F.col("landed_at") >= since))
    kept = first.join(second.select("exchange_code", "date").distinct(), ["exchange_code", "date"], "left_anti")
    want = kept.select("path", "line_no").union(second.select("path", "line_no")).distinct().join(all_facts, ["path", "line_no"])
    assert got.select("path", "line_no").exceptAll(want).count() == 0
    assert want.count() == got.count()


def test_year_without_rows_left_is_emptied(spark, scratch_dir):
    """A corrected report whose rows are all rejected takes the old facts away."""
    table, schema = f"{scratch_dir}/facts", "exchange_code string, kind string, date date, value int, year int"
    day = [("X", "lipi", dt.date(2023, 5, 2), 1, 2023), ("X", "lipi", dt.date(2024, 5, 2), 2, 2024)]
    stored = spark.createDataFrame(day, schema)
    days = stored.drop("value")
    warehouse.replace_report_days(table, stored, days)
    warehouse.replace_report_days(table, stored.limit(0), days.where("year = 2023"))
    assert [r.value for r in spark.read.schema(schema).parquet(table).collect()] == [2]
