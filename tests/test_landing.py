"""Landing catalog, entity loads and cross-feed checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from exchflow.plans import crosscheck, entities, landing, quotation, summary
from tests.conftest import assert_same_rows, sf_dir

ROOT = sf_dir("0.01")
ODD = ROOT.replace("sf0.01", "odd")

CASES = [
    (landing.route_landed_files, landing.ROUTE_LANDED_FILES_SQL),
    (landing.files_by_extension, landing.FILES_BY_EXTENSION_SQL),
    (landing.feed_completeness, landing.FEED_COMPLETENESS_SQL),
    (landing.late_arrivals, landing.LATE_ARRIVALS_SQL),
    (landing.feed_manifest, landing.FEED_MANIFEST_SQL),
    (landing.pending_feeds, landing.PENDING_FEEDS_SQL),
    (landing.duplicate_deliveries, landing.DUPLICATE_DELIVERIES_SQL),
    (landing.undecodable_files, landing.UNDECODABLE_FILES_SQL),
    (entities.load_stock_entities, entities.LOAD_STOCK_ENTITIES_SQL),
    (entities.orphan_stocks, entities.ORPHAN_STOCKS_SQL),
    (crosscheck.flows_vs_breadth, crosscheck.FLOWS_VS_BREADTH_SQL),
    (crosscheck.macro_breadth_check, crosscheck.MACRO_BREADTH_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("root", [ROOT, ODD], ids=["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, root):
    assert_same_rows(job(spark, root), sql, root)


def test_route_examples(spark):
    files = spark.createDataFrame(
        [
            ("XAA/daily/2024-03-05/fut_opn_int2024-03-05.xls",),
            ("XAA/daily/2024-03-05/indhist05-Mar-2024.xls",),
            ("XAA/daily/2024-03-05/quote2024-03-05.pdf.tmp",),
            ("XAA/daily/2024-03-05/Thumbs.db",),
            ("XAA/daily/bad/mkt_summary2024-03-05.Z",),
            ("XAA/daily/2024-03-05/README",),
        ],
        "path string",
    )
    got = {r["name"]: (r["ext"], r["stem"], r["feed"], r["file_date"]) for r in landing.route(files).collect()}
    assert got["fut_opn_int2024-03-05.xls"] == ("xls", "fut_opn_int", "open_interest", dt.date(2024, 3, 5))
    assert got["indhist05-Mar-2024.xls"][2] == "index_composition"
    assert got["quote2024-03-05.pdf.tmp"][2] is None
    assert got["Thumbs.db"][2] is None
    assert got["mkt_summary2024-03-05.Z"] == ("z", "mkt_summary", "market_summary", None)
    assert got["README"] == ("", "README", None, dt.date(2024, 3, 5))


def test_macro_breadth_check_uses_main_board_and_summary_breadth(spark):
    got = crosscheck.macro_breadth_check(spark, ROOT)
    macro = quotation.macro_view(spark, ROOT).where(F.col("market") == "Main Board")
    docs = macro.where(F.col("metric").isin("Advancers", "Decliners")).groupBy("doc_id").agg(
        F.countDistinct("metric").alias("m")
    ).where("m = 2")
    assert got.count() == docs.count()
    breadth = {(r["exchange_code"], r["date"]): r for r in summary.market_breadth(spark, ROOT).collect()}
    for r in got.collect():
        b = breadth.get((r["exchange_code"], r["date"]))
        if b is None:
            assert r["computed_advancers"] is None and r["matches"] is False
        else:
            assert r["computed_advancers"] == b["advancers"]
            assert r["matches"] == (r["printed_advancers"] == b["advancers"] and r["printed_decliners"] == b["decliners"])


def test_reference_entities_load_parents_first(spark):
    tally = {r["entity"]: r for r in entities.load_reference_entities(spark, ROOT).collect()}
    order = [tally[n]["load_order"] for n in ("country", "city", "exchange", "exchange_sector", "stock", "stock_info")]
    assert order == sorted(order)
    assert tally["stock"]["loaded_rows"] == entities.load_stock_entities(spark, ROOT).count()
    assert tally["stock"]["orphan_rows"] == entities.orphan_stocks(spark, ROOT).count()


def test_a_second_entity_load_changes_no_count(spark, scratch_dir):
    first, second = (
        sorted(map(tuple, entities.write_entities(spark, ROOT, f"{scratch_dir}/entities", dt.date(2025, 1, day)).collect())) for day in (1, 2)
    )
    assert first == second


def test_written_entities_have_their_parents(spark, scratch_dir):
    warehouse = f"{scratch_dir}/entities"
    entities.write_entities(spark, ROOT, warehouse, dt.date(2025, 1, 1)).collect()
    t = {n: spark.read.parquet(f"{warehouse}/{n}") for n in
         ("country", "city", "exchange", "exchange_sector", "stock", "stock_info", "macro_view", "event")}
    checks = [
        ("city", "country", ["country_name"]),
        ("exchange", "country", ["country_name"]),
        ("exchange_sector", "exchange", ["exchange_code"]),
        ("stock", "exchange_sector", ["exchange_code", "sector_code"]),
        ("stock_info", "stock", ["stock_id"]),
        ("macro_view", "exchange", ["exchange_code"]),
        ("event", "stock", ["stock_id"]),
        ("event", "city", ["city_name"]),
    ]
    for child, parent, keys in checks:
        orphans = t[child].join(t[parent].select(*keys).distinct(), keys, "left_anti").count()
        assert orphans == 0, (child, parent)
    assert t["event"].count() > 0 and t["macro_view"].count() > 0
