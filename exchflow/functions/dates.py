"""Date parsing for file names, report fields and document stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_day_month_year(text: Column) -> Column:
    """``d-M-yyyy`` with one- or two-digit day and month and a four-digit year.

    Impossible dates (``31-02-2024``) and any other text give null.
    """
    return F.when(
        text.rlike(r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"), F.try_to_date(text, "d-M-yyyy")
    )


def parse_iso_date(text: Column) -> Column:
    """``yyyy-MM-dd``; anything else is null."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def parse_long_month_date(text: Column) -> Column:
    """``dd-MMM-yyyy`` with an English month abbreviation (``06-Jan-2020``)."""
    return F.when(
        text.rlike(r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}$"), F.try_to_date(text, "dd-MMM-yyyy")
    )


def parse_short_year_date(text: Column) -> Column:
    """``dd-MMM-yy``, read as year 2000 + yy (``05-Mar-21``)."""
    return F.when(
        text.rlike(r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{2}$"), F.try_to_date(text, "dd-MMM-yy")
    )


def parse_trade_date(text: Column) -> Column:
    """Price-history dates: ``dd-MMM-yyyy``, ``dd-MMM-yy`` or ``yyyy-MM-dd``."""
    return F.coalesce(parse_long_month_date(text), parse_short_year_date(text), parse_iso_date(text))


def flow_date_from_name(name: Column, kind: Column) -> Column:
    """Report date of an investor-flow file from its name.

    The name is lower-cased and the text before the first occurrence of the
    kind (``fipi`` or ``lipi``) is parsed as day-month-year.
    """
    lowered = F.lower(name)
    found = F.call_function("instr", lowered, kind) > 0
    before = F.when(found, F.call_function("substring_index", lowered, kind, F.lit(1)))
    return parse_day_month_year(before)


def document_date(created: Column) -> Column:
    """Date from a PDF creation stamp ``D:yyyyMMddHHmmss...`` (characters 3-10)."""
    digits = F.substring(created, 3, 8)
    return F.when(digits.rlike(r"^[0-9]{8}$"), F.try_to_date(digits, "yyyyMMdd"))


def calendar_parts(date: Column, weekday_name: str = "day") -> dict[str, Column]:
    """Year, month, quarter and weekday (Monday = 0) of a date, keyed by output name."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        weekday_name: F.weekday(date),
        "quarter": F.quarter(date),
    }
