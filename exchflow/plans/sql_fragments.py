"""DuckDB expressions shared by the reference SQL statements of the plans.

The statements restate each job's result as plain SQL over the landing
tables (registered as views under their names); the tests compare the
Spark jobs with them.
"""

from __future__ import annotations


def accounting_number_sql(x: str) -> str:
    kept = (
        f"regexp_replace(regexp_replace({x}, '\\(([^)]*)\\)', '-\\1', 'g'), '[^0-9.\\-]', '', 'g')"
    )
    return (
        f"CASE WHEN regexp_full_match({kept}, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
        f"THEN CAST({kept} AS DOUBLE) END"
    )


def decimal_sql(x: str, strip_commas: bool = False) -> str:
    v = f"replace({x}, ',', '')" if strip_commas else x
    return (
        f"CASE WHEN regexp_full_match({v}, '\\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\\s*') "
        f"THEN CAST(trim({v}) AS DOUBLE) END"
    )


def integer_sql(x: str, strip_commas: bool = False) -> str:
    v = f"replace({x}, ',', '')" if strip_commas else x
    return f"CASE WHEN regexp_full_match({v}, '\\s*[+-]?[0-9]+\\s*') THEN CAST(trim({v}) AS BIGINT) END"


def part_sql(path: str, i: int) -> str:
    return f"string_split({path}, '/')[{i}]"


def name_sql(path: str) -> str:
    return f"string_split({path}, '/')[-1]"


def dmy_sql(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') "
        f"THEN CAST(try_strptime({x}, '%d-%m-%Y') AS DATE) END"
    )


def iso_sql(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END"
    )


def long_month_sql(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{4}}') "
        f"THEN CAST(try_strptime({x}, '%d-%b-%Y') AS DATE) END"
    )


def short_year_sql(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({x}, '%d-%b-%y') AS DATE) END"
    )


def trade_date_sql(x: str) -> str:
    return f"coalesce({long_month_sql(x)}, {short_year_sql(x)}, {iso_sql(x)})"


def flow_date_sql(name: str, kind: str) -> str:
    before = f"substr(lower({name}), 1, strpos(lower({name}), {kind}) - 1)"
    return f"CASE WHEN strpos(lower({name}), {kind}) > 0 THEN {dmy_sql(before)} END"


MEASURES = ["buy_volume", "buy_value", "sell_volume", "sell_value", "net_volume", "net_value", "usd"]

FLOW_FILES_CTE = f"""
flow_files AS (
  SELECT path, line_no, client_type, sec_code, sector_name, market_type,
         {", ".join(MEASURES)},
         {part_sql("path", 1)} AS exchange_code,
         {part_sql("path", 2)} AS kind,
         len(string_split(path, '/')) = 4 AND {part_sql("path", 2)} IN ('fipi', 'lipi')
           AND ends_with({name_sql("path")}, '.csv') AS in_layout,
         {flow_date_sql(name_sql("path"), part_sql("path", 2))} AS report_date
  FROM (SELECT DISTINCT ON (path, line_no) * FROM flow_report_rows)
)"""

CLEAN_FLOWS_CTE = f"""{FLOW_FILES_CTE},
clean AS (
  SELECT path, line_no, exchange_code, kind, report_date AS date, client_type, sec_code,
         sector_name, market_type,
         {", ".join(f"{accounting_number_sql(m)} AS {m}" for m in MEASURES)},
         CASE WHEN starts_with(market_type, 'FUTURE CONTRACT') THEN 'FUTURE CONTRACT'
              ELSE market_type END AS market_type_name,
         CAST(coalesce(CASE upper(regexp_extract(market_type, 'FUTURE CONTRACT-(\\w+)', 1))
              WHEN 'JAN' THEN 1 WHEN 'FEB' THEN 2 WHEN 'MAR' THEN 3 WHEN 'APR' THEN 4
              WHEN 'MAY' THEN 5 WHEN 'JUN' THEN 6 WHEN 'JUL' THEN 7 WHEN 'AUG' THEN 8
              WHEN 'SEP' THEN 9 WHEN 'OCT' THEN 10 WHEN 'NOV' THEN 11 WHEN 'DEC' THEN 12 END, 0)
              AS INTEGER) AS future_contract_month,
         CAST(year(report_date) AS INTEGER) AS year,
         CAST(month(report_date) AS INTEGER) AS month
  FROM flow_files
  WHERE in_layout AND report_date IS NOT NULL
    AND sec_code IS NOT NULL AND sector_name IS NOT NULL
    AND (client_type IS NULL OR client_type <> ' ')
)"""
