"""Column-level helpers: pure ``Column -> Column`` expressions, all JVM-side."""

from exchflow.functions.numbers import accounting_number, decimal_text, integer_text
from exchflow.functions.dates import (
    calendar_parts,
    document_date,
    flow_date_from_name,
    parse_day_month_year,
    parse_iso_date,
    parse_short_year_date,
    parse_trade_date,
)
from exchflow.functions.text import (
    buyer_seller,
    contract_month,
    feed_stem,
    file_extension,
    file_name,
    market_type_name,
    path_part,
    path_parts_count,
    split_field,
)

__all__ = [
    "accounting_number",
    "decimal_text",
    "integer_text",
    "calendar_parts",
    "document_date",
    "flow_date_from_name",
    "parse_day_month_year",
    "parse_iso_date",
    "parse_short_year_date",
    "parse_trade_date",
    "buyer_seller",
    "contract_month",
    "feed_stem",
    "file_extension",
    "file_name",
    "market_type_name",
    "path_part",
    "path_parts_count",
    "split_field",
]
