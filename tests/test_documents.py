"""Workbook and quotation extractors."""

from __future__ import annotations

import datetime as dt

import pytest

from exchflow.plans import quotation, workbooks
from tests.conftest import assert_same_rows, sf_dir

ROOT = sf_dir("0.01")
ODD = ROOT.replace("sf0.01", "odd")

CASES = [
    (workbooks.index_composition, workbooks.INDEX_COMPOSITION_SQL),
    (workbooks.open_interest, workbooks.OPEN_INTEREST_SQL),
    (workbooks.index_weight_check, workbooks.INDEX_WEIGHT_CHECK_SQL),
    (workbooks.index_weight_changes, workbooks.INDEX_WEIGHT_CHANGES_SQL),
    (workbooks.open_interest_changes, workbooks.OPEN_INTEREST_CHANGES_SQL),
    (quotation.locate_sections, quotation.LOCATE_SECTIONS_SQL),
    (quotation.section_page_range, quotation.SECTION_PAGE_RANGE_SQL),
    (quotation.macro_view, quotation.MACRO_VIEW_SQL),
    (quotation.board_meetings, quotation.BOARD_MEETINGS_SQL),
    (quotation.sector_report, quotation.SECTOR_REPORT_SQL),
    (quotation.six_month_summary, quotation.SIX_MONTH_SUMMARY_SQL),
    (quotation.meetings_by_month, quotation.MEETINGS_BY_MONTH_SQL),
    (quotation.sector_index_history, quotation.SECTOR_INDEX_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("root", [ROOT, ODD], ids=["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, root):
    assert_same_rows(job(spark, root), sql, root)


PAGES = "doc_id string, page_no int, text string, created string"
GRID = "doc_id string, sheet_or_page int, table_no int, is_main boolean, row_no int, cells array<string>"
DOC = "XAA/daily/2024-03-05/quote2024-03-05.pdf"
STAMP = "D:20240305181500+05'00'"


def _pages(spark, texts):
    return spark.createDataFrame([(DOC, i + 1, t, STAMP) for i, t in enumerate(texts)], PAGES)


def test_locate_lists_every_matching_page_but_the_contents(spark):
    t5 = quotation.SECTION_TITLES[5]
    pages = _pages(spark, [f"CONTENTS {t5}", "other", "x", f"{t5} a", f"{t5} (continued)"])
    got = {r["section"]: r["pages"] for r in quotation.locate(pages).collect()}
    assert got == {1: [], 5: [4, 5], 12: [], 13: []}


def test_macro_view_pivots_boards_and_stops_at_debt_securities(spark):
    pages = _pages(spark, ["contents", quotation.SECTION_TITLES[1]])
    rows = [
        ["MACRO VIEW"],
        ["Market", "Main Board", "Details", "GEM Board"],
        ["Advancers", "1,204", "Advancers", "7"],
        ["Neutral", None, "31", "Neutral", "2"],
        ["Advancers", "9", "Advancers", "9"],
        ["PUBLICLY ISSUED DEBT SECURITIES", None, None, None],
        ["Sukuk", "12", "Sukuk", "0"],
    ]
    grid = spark.createDataFrame([(DOC, 2, 0, True, i, c) for i, c in enumerate(rows)], GRID)
    got = {(r["market"], r["metric"]): r["value"] for r in quotation.macro_view_rows(pages, grid).collect()}
    assert got == {
        ("Main Board", "Advancers"): 1204.0, ("GEM Board", "Advancers"): 7.0,
        ("Main Board", "Neutral"): 31.0, ("GEM Board", "Neutral"): 2.0,
    }
    one = quotation.macro_view_rows(pages, grid).first()
    assert one["date"] == dt.date(2024, 3, 5) and one["c_ex_id"] == "1"


def test_board_meetings_span_pages_and_parse_datetime(spark):
    title = quotation.SECTION_TITLES[5]
    pages = _pages(spark, ["contents", title, title + " (contd)"])
    header = ["S.No", "Company", "City", "Date", "Time", "Subject"]
    grid = spark.createDataFrame(
        [
            (DOC, 2, 0, True, 0, header),
            (DOC, 2, 0, True, 1, ["1", "Abc Mills", "Lahore", "06-Mar-2024", "11:30", "Dividend"]),
            (DOC, 2, 0, True, 2, ["2", "Xyz Bank", None, "07-Mar-2024", "10:00", "Bonus"]),
            (DOC, 3, 0, True, 0, header),
            (DOC, 3, 0, True, 1, ["3", "Qrs Ltd", "Karachi", "31-Feb-2024", "09:00", "Right"]),
        ],
        GRID,
    )
    got = {r["row_no"] if r["page_no"] == 2 else 10 + r["row_no"]: r for r in
           quotation.board_meetings_rows(pages, grid).collect()}
    assert set(got) == {1, 11}
    assert got[1]["company"] == "Abc Mills" and got[1]["meeting_at"] == dt.datetime(2024, 3, 6, 11, 30)
    assert got[11]["meeting_at"] is None and got[11]["city"] == "Karachi"


def test_sector_report_reads_all_tables_until_section_13(spark):
    pages = _pages(spark, ["contents", quotation.SECTION_TITLES[12]])
    grid = spark.createDataFrame(
        [
            (DOC, 2, 0, True, 0, ["ALL SHARES INDEX REPORT"]),
            (DOC, 2, 0, True, 1, ["S.No", "Sector\nName", "Index", "Change"]),
            (DOC, 2, 0, True, 2, ["1", "Oxbel\nCement", "12,640.27", " 50.38 "]),
            (DOC, 2, 1, False, 0, ["2", "Bank", None, "1,000", "-2"]),
            (DOC, 2, 1, False, 1, [quotation.SECTION_TITLES[13], None, None, None]),
            (DOC, 2, 1, False, 2, ["9", "After", "1", "1"]),
        ],
        GRID,
    )
    got = {(r["sector_name"], r["metric"]): r["value"] for r in quotation.sector_report_rows(pages, grid).collect()}
    assert got == {
        ("Oxbel Cement", "Index"): 12640.27, ("Oxbel Cement", "Change"): 50.38,
        ("Bank", "Index"): 1000.0, ("Bank", "Change"): -2.0,
    }


def test_six_month_summary_starts_at_title_and_stops_after_section_14(spark):
    title = quotation.SECTION_TITLES[13]
    pages = _pages(spark, ["contents", title])
    header = ["Month", "Listed Capital (m)", "Market Cap (m)", "Ready", "Future", "Index A", "Index B"]
    grid = spark.createDataFrame(
        [
            (DOC, 2, 0, True, 0, ["Jan  2000", "1", "2", "3", "4", "5", "6"]),
            (DOC, 2, 0, True, 1, [title, None]),
            (DOC, 2, 0, True, 2, header),
            (DOC, 2, 0, True, 3, ["Feb  2024", "453,996.82", None, "1", "2", "3", "4", "5"]),
            (DOC, 2, 0, True, 4, ["SECTION  14: DEFAULTER SEGMENT", None]),
            (DOC, 2, 0, True, 5, ["Mar 2024", "1", "2", "3", "4", "5", "6"]),
        ],
        GRID,
    )
    got = quotation.six_month_rows(pages, grid).collect()
    assert [(r["row_no"], r["month"], r["listed_capital_m"], r["all_share_index"]) for r in got] == [
        (3, "Feb 2024", 453996.82, 5.0)
    ]


def test_macro_view_pivots_to_warehouse_columns(spark):
    wide = quotation.macro_view_wide(quotation.macro_view(spark, ROOT))
    long = quotation.macro_view(spark, ROOT)
    assert wide.count() == long.select("doc_id", "market").distinct().count()
    row = wide.where("market = 'Main Board'").orderBy("doc_id").first()
    adv = long.where(f"doc_id = '{row['doc_id']}' AND market = 'Main Board' AND metric = 'Advancers'").first()
    assert row["advancers"] == adv["value"]
