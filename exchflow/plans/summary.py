"""Daily market-summary archives: typed ready-market and futures bars, and reports.

Each archive holds ``closing11.lis``: pipe-delimited lines of trade date,
symbol, sector code, name, open, high, low, close, volume and previous close.
Sector codes 40 and 41 are futures; everything else, including a missing
code, is the ready (spot) market.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exchflow.functions import decimal_text, integer_text, path_part
from exchflow.functions.dates import parse_long_month_date
from exchflow.operators import distinct_copies, latest_per_key
from exchflow.plans.bars import BARS_CTE, load_daily_bars
from exchflow.plans.sql_fragments import decimal_sql, integer_sql, long_month_sql, part_sql
from exchflow.session import read_table, stage
from exchflow.sinks import partitioned_writer

SUMMARY_MEMBER = "closing11.lis"
FUTURES_SECTORS = (40, 41)
# Each sketch keeps 2^14 registers: estimates are within 1 % two times out of three.
SKETCH_BITS = 14
SUMMARY_COLUMNS = [
    "archive", "line_no", "exchange_code", "board", "date", "symbol", "sector_code", "name",
    "open", "high", "low", "close", "volume", "ldcp",
]


def parse_summary_lines(lines: DataFrame) -> DataFrame:
    """Typed bars of ``closing11.lis`` lines; stored copies count once, empty lines go."""
    members = lines.where((F.col("member") == SUMMARY_MEMBER) & (F.col("line") != ""))
    members = distinct_copies(members, ["archive", "member", "line_no"])
    # Split each line once; fields are then plain array lookups.
    split = members.select("archive", "line_no", F.split("line", r"\|").alias("f"))

    def field(i: int) -> F.Column:
        return F.nullif(F.get(F.col("f"), i - 1), F.lit(""))

    sector = integer_text(field(3)).try_cast("int")
    return split.select(
        "archive",
        "line_no",
        path_part(F.col("archive"), 1).alias("exchange_code"),
        F.when(F.coalesce(sector.isin(*FUTURES_SECTORS), F.lit(False)), F.lit("future"))
        .otherwise(F.lit("ready"))
        .alias("board"),
        parse_long_month_date(field(1)).alias("date"),
        field(2).alias("symbol"),
        sector.alias("sector_code"),
        field(4).alias("name"),
        decimal_text(field(5)).alias("open"),
        decimal_text(field(6)).alias("high"),
        decimal_text(field(7)).alias("low"),
        decimal_text(field(8)).alias("close"),
        integer_text(field(9)).alias("volume"),
        decimal_text(field(10)).alias("ldcp"),
    )


def market_summary(spark: SparkSession, root: str) -> DataFrame:
    """Ready and futures bars of every readable archive."""
    return parse_summary_lines(read_table(spark, root, "summary_lines"))


def split_boards(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ready_market, future_market)."""
    return bars.where(F.col("board") == "ready"), bars.where(F.col("board") == "future")


def write_market_tables(bars: DataFrame, folder: str, mode: str = "append") -> None:
    """Write ``ready_market`` and ``future_market``, each partitioned by exchange."""
    ready, future = split_boards(bars)
    partitioned_writer(ready, ["exchange_code"], mode).parquet(f"{folder}/ready_market")
    partitioned_writer(future, ["exchange_code"], mode).parquet(f"{folder}/future_market")


def ready_only(bars: DataFrame) -> DataFrame:
    """Ready-market bars with a trade date."""
    return bars.where((F.col("board") == "ready") & F.col("date").isNotNull())


def ready_rows(spark: SparkSession, root: str) -> DataFrame:
    return ready_only(market_summary(spark, root))


def latest_ready(bars: DataFrame) -> DataFrame:
    """One ready close per exchange, date and symbol: the greatest archive, then line."""
    ready = ready_only(bars).where(F.col("symbol").isNotNull())
    return latest_per_key(
        ready.select("exchange_code", "date", "symbol", "archive", "line_no", "close"),
        ["exchange_code", "date", "symbol"],
        ["archive", "line_no"],
    )


def latest_ready_close(spark: SparkSession, root: str) -> DataFrame:
    return latest_ready(market_summary(spark, root))


def history_mismatch(bars: DataFrame, daily: DataFrame, stocks: DataFrame) -> DataFrame:
    """Summary closes that disagree with the history close of the same symbol and day."""
    ready = ready_only(bars).where(F.col("symbol").isNotNull() & F.col("close").isNotNull())
    summary = latest_per_key(
        ready.select("symbol", "date", "archive", "line_no", "close"), ["symbol", "date"], ["archive", "line_no"]
    ).select("symbol", "date", F.col("close").alias("summary_close"))
    history = daily.join(stocks.select("stock_id", "symbol"), "stock_id").select(
        "symbol", "date", F.col("close").alias("history_close")
    )
    pairs = summary.join(history, ["symbol", "date"])
    diff = F.col("summary_close") - F.col("history_close")
    return pairs.where(F.col("history_close").isNull() | (F.abs(diff) > 0.005)).select(
        "symbol", "date", "summary_close", "history_close", diff.alias("diff")
    )


def summary_history_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return history_mismatch(
        market_summary(spark, root), load_daily_bars(spark, root), read_table(spark, root, "listed_stocks")
    )


def sector_turnover(ready: DataFrame) -> DataFrame:
    """Lines, volume, traded value and direction counts per exchange, day and sector."""
    return ready.groupBy("exchange_code", "date", "sector_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("volume").alias("volume"),
        F.coalesce(F.sum(F.col("close") * F.col("volume")), F.lit(0.0)).alias("traded_value"),
        F.count(F.when(F.col("close") > F.col("ldcp"), 1)).alias("advancers"),
        F.count(F.when(F.col("close") < F.col("ldcp"), 1)).alias("decliners"),
    )


def sector_daily_turnover(spark: SparkSession, root: str) -> DataFrame:
    return sector_turnover(ready_rows(spark, root))


def breadth(ready: DataFrame) -> DataFrame:
    """Advancing, declining, unchanged and no-data instruments per exchange and day."""
    counts = ready.groupBy("exchange_code", "date").agg(
        F.count(F.when(F.col("close") > F.col("ldcp"), 1)).alias("advancers"),
        F.count(F.when(F.col("close") < F.col("ldcp"), 1)).alias("decliners"),
        F.count(F.when(F.col("close") == F.col("ldcp"), 1)).alias("unchanged"),
        F.count(F.when(F.col("close").isNull() | F.col("ldcp").isNull(), 1)).alias("no_data"),
        F.count(F.lit(1)).alias("total"),
    )
    return counts.withColumn(
        "adv_dec_ratio",
        F.when(F.col("decliners") != 0, F.col("advancers") / F.col("decliners")),
    )


def market_breadth(spark: SparkSession, root: str) -> DataFrame:
    return breadth(ready_rows(spark, root))


def basis(bars: DataFrame) -> DataFrame:
    """Futures close minus the underlying's ready close, per exchange, day and contract."""
    fut = bars.where(
        (F.col("board") == "future") & F.col("date").isNotNull() & F.col("symbol").contains("-")
    )
    fut = latest_per_key(
        fut.select("exchange_code", "date", "symbol", "archive", "line_no", "sector_code", "close"),
        ["exchange_code", "date", "symbol"],
        ["archive", "line_no"],
    ).select(
        "exchange_code", "date", "symbol", "sector_code",
        F.regexp_extract("symbol", r"^(.*)-[^-]*$", 1).alias("underlying"),
        F.substring_index("symbol", "-", -1).alias("contract"),
        F.col("close").alias("future_close"),
    )
    ready = latest_ready(bars).select(
        "exchange_code", "date", F.col("symbol").alias("underlying"), F.col("close").alias("ready_close")
    )
    joined = fut.join(ready, ["exchange_code", "date", "underlying"])
    diff = F.col("future_close") - F.col("ready_close")
    return joined.select(
        "exchange_code", "date", "symbol", "underlying", "contract", "sector_code",
        "future_close", "ready_close", diff.alias("basis"),
        F.when(F.col("ready_close") != 0, diff / F.col("ready_close")).alias("basis_pct"),
    )


def futures_basis(spark: SparkSession, root: str) -> DataFrame:
    return basis(market_summary(spark, root))


def distinct_symbols(bars: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct symbols per exchange, board and month."""
    dated = bars.where(F.col("date").isNotNull() & F.col("symbol").isNotNull())
    return dated.groupBy(
        "exchange_code", "board", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(F.approx_count_distinct("symbol", rsd).cast("double").alias("symbols"))


def approx_distinct_symbols(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    return distinct_symbols(market_summary(spark, root), rsd)


def daily_symbol_sketches(bars: DataFrame) -> DataFrame:
    """One small sketch of the traded symbols per exchange, board and day, to be stored and merged later."""
    dated = bars.where(F.col("date").isNotNull() & F.col("symbol").isNotNull())
    return dated.groupBy("exchange_code", "board", "date").agg(F.hll_sketch_agg("symbol", SKETCH_BITS).alias("sketch"))


def symbols_between(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated distinct symbols per exchange and board from ``first`` to ``last``, both included, from stored sketches."""
    return (
        sketches.where(F.col("date").between(F.lit(first), F.lit(last)))
        .groupBy("exchange_code", "board").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("symbols"))
    )


def trailing_symbols(sketches: DataFrame, spans: Sequence[int] = (1, 3, 12)) -> DataFrame:
    """Estimated distinct symbols in the ``spans`` months up to the end of every month, from stored sketches.

    ``month`` is the first day of the last month of a span.  Months after an exchange's or board's last
    sketch are left out; a month without trading in between still has its longer spans.
    """
    scope = ["exchange_code", "board"]
    monthly = sketches.groupBy(*scope, F.trunc("date", "month").alias("month")).agg(F.hll_union_agg("sketch").alias("sketch"))
    ends = monthly.groupBy(*scope).agg(F.max("month").alias("last_month"))
    spread = monthly.withColumn("months", F.explode(F.array(*map(F.lit, spans)))).withColumn(
        "month", F.explode(F.expr("transform(sequence(0, months - 1), i -> CAST(add_months(month, i) AS DATE))"))
    )
    return (
        spread.join(ends, scope).where("month <= last_month").groupBy(*scope, "month", "months")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("symbols"))
    )


def distinct_symbols_any_range(spark: SparkSession, root: str) -> DataFrame:
    """Distinct instruments of the last 1, 3 and 12 months at every month's end, from daily sketches that are stored once."""
    return trailing_symbols(stage(daily_symbol_sketches(market_summary(spark, root)), "symbol-sketches"))


def value_quantiles(bars: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th/90th/99th percentile of per-line traded value per exchange and sector."""
    ready = bars.where(
        (F.col("board") == "ready") & F.col("close").isNotNull() & F.col("volume").isNotNull()
    )
    tv = F.col("close") * F.col("volume")
    q = ready.groupBy("exchange_code", "sector_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(tv, [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.max(tv).alias("max_value"),
    )
    return q.select(
        "exchange_code", "sector_code", "n",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
        "max_value",
    )


def turnover_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    return value_quantiles(market_summary(spark, root), accuracy)


def _field_sql(i: int) -> str:
    return f"nullif(string_split(line, '|')[{i}], '')"


SUMMARY_CTE = f"""
lines AS (
  SELECT DISTINCT ON (archive, member, line_no) archive, member, line_no, line FROM summary_lines
  WHERE member = 'closing11.lis' AND line <> ''
),
typed AS (
  SELECT archive, line_no, {part_sql("archive", 1)} AS exchange_code,
         {long_month_sql(_field_sql(1))} AS date, {_field_sql(2)} AS symbol,
         TRY_CAST({integer_sql(_field_sql(3))} AS INTEGER) AS sector_code, {_field_sql(4)} AS name,
         {decimal_sql(_field_sql(5))} AS open, {decimal_sql(_field_sql(6))} AS high,
         {decimal_sql(_field_sql(7))} AS low, {decimal_sql(_field_sql(8))} AS close,
         {integer_sql(_field_sql(9))} AS volume, {decimal_sql(_field_sql(10))} AS ldcp
  FROM lines
),
summary AS (
  SELECT archive, line_no, exchange_code,
         CASE WHEN sector_code IN (40, 41) THEN 'future' ELSE 'ready' END AS board,
         date, symbol, sector_code, name, open, high, low, close, volume, ldcp
  FROM typed
)"""

MARKET_SUMMARY_SQL = f"WITH {SUMMARY_CTE} SELECT * FROM summary"

MARKET_BREADTH_SQL = f"""WITH {SUMMARY_CTE}
SELECT exchange_code, date,
       count(*) FILTER (WHERE close > ldcp) AS advancers,
       count(*) FILTER (WHERE close < ldcp) AS decliners,
       count(*) FILTER (WHERE close = ldcp) AS unchanged,
       count(*) FILTER (WHERE close IS NULL OR ldcp IS NULL) AS no_data,
       count(*) AS total,
       CASE WHEN count(*) FILTER (WHERE close < ldcp) <> 0
            THEN count(*) FILTER (WHERE close > ldcp) / count(*) FILTER (WHERE close < ldcp) END
         AS adv_dec_ratio
FROM summary WHERE board = 'ready' AND date IS NOT NULL GROUP BY ALL
"""

SECTOR_DAILY_TURNOVER_SQL = f"""WITH {SUMMARY_CTE}
SELECT exchange_code, date, sector_code, count(*) AS lines, sum(volume) AS volume,
       coalesce(sum(close * volume), 0) AS traded_value,
       count(*) FILTER (WHERE close > ldcp) AS advancers,
       count(*) FILTER (WHERE close < ldcp) AS decliners
FROM summary WHERE board = 'ready' AND date IS NOT NULL GROUP BY ALL
"""

FUTURES_BASIS_SQL = f"""WITH {SUMMARY_CTE},
fut AS (
  SELECT exchange_code, date, symbol, arg_max(sector_code, (archive, line_no)) AS sector_code,
         arg_max(close, (archive, line_no)) AS future_close
  FROM summary WHERE board = 'future' AND date IS NOT NULL AND contains(symbol, '-')
  GROUP BY ALL
),
rdy AS (
  SELECT exchange_code, date, symbol, arg_max(close, (archive, line_no)) AS ready_close
  FROM summary WHERE board = 'ready' AND date IS NOT NULL AND symbol IS NOT NULL GROUP BY ALL
)
SELECT f.exchange_code, f.date, f.symbol, regexp_extract(f.symbol, '^(.*)-[^-]*$', 1) AS underlying,
       string_split(f.symbol, '-')[-1] AS contract, f.sector_code, f.future_close, r.ready_close,
       f.future_close - r.ready_close AS basis,
       CASE WHEN r.ready_close <> 0 THEN (f.future_close - r.ready_close) / r.ready_close END AS basis_pct
FROM fut f JOIN rdy r ON r.exchange_code = f.exchange_code AND r.date = f.date
  AND r.symbol = regexp_extract(f.symbol, '^(.*)-[^-]*$', 1)
"""

SUMMARY_HISTORY_MISMATCH_SQL = f"""WITH {SUMMARY_CTE}, {BARS_CTE},
sm AS (
  SELECT symbol, date, arg_max(close, (archive, line_no)) AS summary_close
  FROM summary WHERE board = 'ready' AND date IS NOT NULL AND symbol IS NOT NULL AND close IS NOT NULL
  GROUP BY ALL
),
hist AS (SELECT s.symbol, b.date, b.close AS history_close FROM bars b JOIN listed_stocks s USING (stock_id))
SELECT sm.symbol, sm.date, sm.summary_close, h.history_close, sm.summary_close - h.history_close AS diff
FROM sm JOIN hist h USING (symbol, date)
WHERE h.history_close IS NULL OR abs(sm.summary_close - h.history_close) > 0.005
"""
