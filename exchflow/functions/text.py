"""Text helpers: path parts, delimited fields, market-type normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Contract month abbreviations and their month numbers, January to December.
MONTH_NUMBERS = {
    "JAN": 1, "FEB": 2, "MAR": 3, "APR": 4, "MAY": 5, "JUN": 6,
    "JUL": 7, "AUG": 8, "SEP": 9, "OCT": 10, "NOV": 11, "DEC": 12,
}

FUTURE_CONTRACT = "FUTURE CONTRACT"


def path_part(path: Column, index: int) -> Column:
    """The ``index``-th (1-based) ``/``-part of a path; null when absent."""
    return F.get(F.split(path, "/"), index - 1)


def path_parts_count(path: Column) -> Column:
    return F.size(F.split(path, "/"))


def file_name(path: Column) -> Column:
    """Last ``/``-part of a path."""
    return F.element_at(F.split(path, "/"), -1)


def file_extension(name: Column) -> Column:
    """Lower-cased text after the last ``.`` of a name, ``''`` when there is none."""
    return F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))


def feed_stem(name: Column) -> Column:
    """Name before its last ``.``, reduced to letters and underscores."""
    base = F.regexp_replace(name, r"[.][^.]*$", "")
    return F.regexp_replace(base, r"[^A-Za-z_]", "")


def split_field(line: Column, separator_regex: str, index: int) -> Column:
    """The ``index``-th (1-based) field of a delimited line; empty or missing is null."""
    return F.nullif(F.get(F.split(line, separator_regex), index - 1), F.lit(""))


def market_type_name(market_type: Column) -> Column:
    """``FUTURE CONTRACT-MAR`` and other values starting ``FUTURE CONTRACT`` become ``FUTURE CONTRACT``."""
    return F.when(market_type.startswith(FUTURE_CONTRACT), F.lit(FUTURE_CONTRACT)).otherwise(market_type)


def contract_month(market_type: Column) -> Column:
    """Month 1..12 from the word after ``FUTURE CONTRACT-`` (upper-cased); 0 otherwise."""
    word = F.upper(F.regexp_extract(market_type, r"FUTURE CONTRACT-(\w+)", 1))
    months = F.create_map(*[x for k, v in MONTH_NUMBERS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(months, word), F.lit(0)).cast("int")


def buyer_seller(member: Column) -> tuple[Column, Column]:
    """Buyer and seller codes of a broker deal's member field ``(+) 042 (-) 096``."""
    tokens = F.split(member, " ")
    return F.get(tokens, 1), F.get(tokens, 3)
