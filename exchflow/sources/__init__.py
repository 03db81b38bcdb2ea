"""Readers that turn raw landed files into the landing tables the plans consume."""

from exchflow.sources.files import (
    catalog_landing,
    decode_documents,
    read_flow_reports,
    read_off_market_reports,
    read_price_histories,
    read_summary_archives,
)
from exchflow.sources.warehouse import read_dimension

__all__ = [
    "catalog_landing",
    "decode_documents",
    "read_dimension",
    "read_flow_reports",
    "read_off_market_reports",
    "read_price_histories",
    "read_summary_archives",
]
