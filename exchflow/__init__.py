"""exchflow: stock-exchange feed processing on Apache Spark.

Raw landing tables (investor-flow report rows, price-history downloads,
market-summary archive lines, off-market deal reports, decoded workbook and
PDF grids, the landing catalog and the listed-stock register) are turned into
analysis-ready tables with the DataFrame API.  Every job is a lazy plan; the
caller decides when to act and where to write.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
