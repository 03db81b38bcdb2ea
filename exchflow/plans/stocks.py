"""Per-stock products that join several feeds.

* ``complete_daily_bars``: downloaded histories with their gaps filled from the daily summaries.
* ``stock_factsheet``: one current record per listed stock.
* ``meeting_price_reaction``: price moves around announced board meetings.
* ``index_move_contributions``: which constituents moved an exchange's index.
* ``return_correlations``: how alike the daily returns of two stocks are.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exchflow.functions import calendar_parts
from exchflow.operators import latest_per_key
from exchflow.plans.bars import BAR_COLUMNS, BARS_CTE, daily_returns, load_daily_bars, symbol_ids, unknown_symbol_rows
from exchflow.plans.entities import pct_free_float
from exchflow.plans.quotation import BOARD_MEETINGS_SQL, board_meetings
from exchflow.plans.summary import SUMMARY_CTE, latest_ready_close, ready_rows
from exchflow.plans.workbooks import INDEX_WEIGHT_CHANGES_SQL, index_weight_changes
from exchflow.session import read_table, work_folder
from exchflow.sinks import partitioned_writer, with_audit

PRICES = ["open", "high", "low", "close", "volume"]
YEAR_DAYS = 364  # with the last day itself, 52 whole weeks
RUN_UP_BARS, DRIFT_BARS = 5, 5
MIN_COMMON_DAYS = 20
BLOCK_STOCKS = 512  # stocks whose returns a task compares with those of as many others
DAYS_AT_ONCE = 1024
LEAST_SPREAD = 1e-4  # share of a sum of squares from which their spread is exact enough


def filled_bars(history: DataFrame, ready: DataFrame, stocks: DataFrame) -> DataFrame:
    """One bar per stock and day: the history's, or else the summary's.

    ``ready`` has ready-market summary rows; the greatest archive, then line, counts.  A history bar is
    kept whole, nulls included.  ``ldcp`` is the close of the stock's previous bar of either source.
    """
    known = ready.join(symbol_ids(stocks), "symbol")
    daily = latest_per_key(
        known.select("stock_id", "date", "archive", "line_no", *PRICES), ["stock_id", "date"], ["archive", "line_no"]
    )
    both = history.select("stock_id", "date", *PRICES, F.lit("history").alias("source")).unionByName(
        daily.select("stock_id", "date", *PRICES, F.lit("summary").alias("source"))
    )
    # "history" sorts before "summary".
    picked = both.groupBy("stock_id", "date").agg(F.min_by(F.struct(*PRICES, "source"), "source").alias("bar"))
    w = Window.partitionBy("stock_id").orderBy("date")
    return (
        picked.select("stock_id", "date", "bar.*").withColumn("ldcp", F.lag("close").over(w))
        .withColumns(calendar_parts(F.col("date"))).select(*BAR_COLUMNS, "source")
    )


def write_complete_bars(spark: SparkSession, root: str, warehouse: str, as_of: dt.date) -> DataFrame:
    """Store the completed bars in ``stock_daily_data``, by year, and summary rows of unknown symbols beside them; return the stored table.

    Years present in the feeds are replaced as a whole, so a rerun adds no bars.
    """
    stocks = read_table(spark, root, "listed_stocks")
    ready = ready_rows(spark, root).where(F.col("symbol").isNotNull())
    bars = with_audit(filled_bars(load_daily_bars(spark, root), ready, stocks), as_of)
    partitioned_writer(bars, ["year"], "overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        f"{warehouse}/stock_daily_data"
    )
    rejects = unknown_symbol_rows(ready, symbol_ids(stocks)).withColumn("reason", F.lit("unknown_symbol"))
    rejects.write.mode("overwrite").parquet(f"{warehouse}/summary_rejects")
    return spark.read.schema(bars.schema).parquet(f"{warehouse}/stock_daily_data").select(*bars.columns)


def complete_daily_bars(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Bars of the histories and, where they have none, of the summaries, as stored with audit columns."""
    return write_complete_bars(spark, root, work_folder(spark, "complete-bars"), as_of or dt.date.today())


def factsheet(stocks: DataFrame, bars: DataFrame, weights: DataFrame) -> DataFrame:
    """Registration data, latest price, yearly range, market value and index weight per row of ``stocks``.

    Of listed rows that share a symbol, the one with the greatest id has the prices and the weight.
    """
    dated = bars.withColumn("last_date", F.max("date").over(Window.partitionBy("stock_id")))
    prices = dated.where(F.col("date") >= F.date_sub("last_date", YEAR_DAYS)).groupBy("stock_id").agg(
        F.max("date").alias("last_date"), F.max_by("close", "date").alias("last_close"),
        F.max("high").alias("year_high"), F.min("low").alias("year_low"),
    )
    latest = weights.groupBy("exchange_code").agg(F.max("date").alias("date"))
    current = weights.join(latest, ["exchange_code", "date"]).select(
        "exchange_code", "symbol", F.col("idx_wt_pct").alias("index_weight")
    )
    weighted = stocks.join(symbol_ids(stocks), ["symbol", "stock_id"], "left_semi").join(
        current, ["exchange_code", "symbol"]
    ).select("stock_id", "index_weight")
    return stocks.join(prices, "stock_id", "left").join(weighted, "stock_id", "left").select(
        "stock_id", "symbol", "company_name", "exchange_code", "status", F.col("listed_on").alias("registered_date"),
        "face_value", "lot_size", "shares_outstanding", "free_float_shares", pct_free_float().alias("pct_free_float"),
        "shareholders", "last_date", "last_close", "year_high", "year_low",
        (F.col("last_close") * F.col("shares_outstanding")).alias("market_cap"), "index_weight",
    )


def stock_factsheet(spark: SparkSession, root: str) -> DataFrame:
    """One current record per listed stock."""
    return factsheet(
        read_table(spark, root, "listed_stocks"), load_daily_bars(spark, root), index_weight_changes(spark, root)
    )


def contributions(weights: DataFrame, closes: DataFrame) -> DataFrame:
    """Weight times return of every constituent between an exchange's consecutive index dates.

    ``weights`` has (exchange_code, date, symbol, idx_wt_pct), ``closes`` (exchange_code, date, symbol,
    close).  Constituents that left the index since are kept.
    """
    by_date = Window.partitionBy("exchange_code").orderBy("date")
    steps = weights.select("exchange_code", "date").distinct().select(
        "exchange_code", F.col("date").alias("prev_date"), F.lead("date").over(by_date).alias("date")
    ).where(F.col("date").isNotNull())
    held = weights.select(
        "exchange_code", F.col("date").alias("prev_date"), "symbol", F.col("idx_wt_pct").alias("prev_weight")
    ).join(steps, ["exchange_code", "prev_date"])
    now = closes.select("exchange_code", "date", "symbol", "close")
    before = now.withColumnsRenamed({"date": "prev_date", "close": "prev_close"})
    priced = held.join(now, ["exchange_code", "date", "symbol"], "left").join(
        before, ["exchange_code", "prev_date", "symbol"], "left"
    )
    moved = priced.withColumn("ret", F.when(F.col("prev_close") != 0, F.col("close") / F.col("prev_close") - 1))
    return moved.withColumn("contribution", F.col("prev_weight") * F.col("ret")).select(
        "exchange_code", "date", "symbol", "prev_date", "prev_weight", "ret", "contribution",
        F.sum("contribution").over(Window.partitionBy("exchange_code", "date")).alias("index_move"),
    )


def index_move_contributions(spark: SparkSession, root: str) -> DataFrame:
    """What each constituent added to its index between consecutive composition dates."""
    return contributions(index_weight_changes(spark, root), latest_ready_close(spark, root))


def reaction(meetings: DataFrame, stocks: DataFrame, returns: DataFrame) -> DataFrame:
    """Returns before, on and after each stock's board meetings; one row per stock, day and subject.

    Bars and meetings of a stock are walked once from the latest day back, so every meeting meets the
    first bar on or after its day without a range join.  The windows hold one stock's bars, or one
    exchange's stocks of a day.
    """
    companies = stocks.groupBy("exchange_code", F.col("company_name").alias("company")).agg(F.max("stock_id").alias("stock_id"))
    held = meetings.where(F.col("company").isNotNull() & F.col("meeting_at").isNotNull()).join(
        companies, ["exchange_code", "company"]
    ).select("stock_id", F.to_date("meeting_at").alias("date"), "subject").distinct()

    w = Window.partitionBy("stock_id").orderBy("date")

    def change(later, earlier):
        return F.when(earlier != 0, later / earlier - 1)

    bars = (
        returns.join(stocks.select("stock_id", "exchange_code"), "stock_id")
        .withColumn("market_ret", F.avg("ret").over(Window.partitionBy("exchange_code", "date")))
        .withColumn("run_up", change(F.lag("close").over(w), F.lag("close", 1 + RUN_UP_BARS).over(w)))
        .withColumn("drift", change(F.lead("close", DRIFT_BARS).over(w), F.col("close")))
        .select("stock_id", "date", F.struct(F.col("date").alias("event_date"), "ret", "market_ret", "run_up", "drift").alias("bar"))
    )
    walked = bars.withColumn("is_meeting", F.lit(False)).unionByName(
        held.withColumn("is_meeting", F.lit(True)), allowMissingColumns=True
    )
    back = Window.partitionBy("stock_id").orderBy(F.desc("date"), "is_meeting").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return walked.withColumn("event", F.last("bar", ignorenulls=True).over(back)).where("is_meeting").select(
        "stock_id", F.col("date").alias("meeting_date"), "subject", "event.event_date", "event.ret", "event.market_ret",
        (F.col("event.ret") - F.col("event.market_ret")).alias("abnormal_ret"), "event.run_up", "event.drift",
    )


def meeting_price_reaction(spark: SparkSession, root: str) -> DataFrame:
    """How each stock's price moved around its announced board meetings, compared with its exchange."""
    return reaction(board_meetings(spark, root), read_table(spark, root, "listed_stocks"), daily_returns(spark, root))


def _correlation(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Correlation over the common days of two series (days, returns); NaN where one of them doesn't vary."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    x, y = a[1][i], b[1][j]
    if (x == x[0]).all() or (y == y[0]).all():
        return np.nan
    x, y = x - x.mean(), y - y.mean()
    return float(x @ y / np.sqrt((x @ x) * (y @ y)))


def _block_correlations(table: pa.Table, min_days: int) -> pa.Table:
    """Correlations between the stocks of two blocks, or within one; a row of ``table`` is a stock's ``days`` and ``rets``.

    Matrix products over stretches of days give the sums for all pairs at once.  Where a pair's own spread is so small
    that rounding could matter, its common days are compared directly.
    """
    table = table.take(pa.array(np.argsort(table["stock_id"].to_numpy())))
    ids, blocks = table["stock_id"].to_numpy(), table["block"].to_numpy()
    series = [(days.values.to_numpy(), rets.values.to_numpy()) for days, rets in zip(table["days"], table["rets"], strict=True)]
    finite = np.array([np.isfinite(rets).all() for _, rets in series])
    middles = [np.median(rets) if known else 0.0 for (_, rets), known in zip(series, finite, strict=True)]  # returns near 0 keep the sums small
    low, high = (table[column][0].as_py() for column in ("low", "high"))
    cut = int((blocks == low).sum())
    left, right = slice(0, cut), slice(0 if low == high else cut, len(ids))
    n, x, y, xx, yy, xy = np.zeros((6, cut, right.stop - right.start))
    for start in range(min(int(days[0]) for days, _ in series), max(int(days[-1]) for days, _ in series) + 1, DAYS_AT_ONCE):
        held, values = np.zeros((2, len(ids), DAYS_AT_ONCE))
        for k, (days, rets) in enumerate(series):
            part = slice(*np.searchsorted(days, [start, start + DAYS_AT_ONCE]))
            held[k, days[part] - start] = 1.0
            values[k, days[part] - start] = rets[part] - middles[k] if finite[k] else 0.0
        squares = values**2
        n += held[left] @ held[right].T
        x += values[left] @ held[right].T
        y += held[left] @ values[right].T
        xx += squares[left] @ held[right].T
        yy += held[left] @ squares[right].T
        xy += values[left] @ values[right].T
    i, j = np.nonzero((n >= max(1, min_days)) & (np.arange(cut)[:, None] < np.arange(right.start, right.stop)))
    n, x, y, xx, yy, xy = (sums[i, j] for sums in (n, x, y, xx, yy, xy))
    j = j + right.start
    spread_x, spread_y = xx - x * x / n, yy - y * y / n
    with np.errstate(divide="ignore", invalid="ignore"):
        found = np.clip((xy - x * y / n) / np.sqrt(spread_x * spread_y), -1.0, 1.0)
    known = finite[i] & finite[j]
    steady = known & ((xx == 0) | (yy == 0))
    found[steady] = np.nan
    for k in np.flatnonzero(~steady & (~known | (spread_x <= LEAST_SPREAD * xx) | (spread_y <= LEAST_SPREAD * yy))):
        found[k] = np.clip(_correlation(series[i[k]], series[j[k]]), -1.0, 1.0)
    exchange = pa.array([table["exchange_code"][0].as_py()]).take(pa.array(np.zeros(len(i), dtype=np.int64)))
    columns = [exchange, pa.array(ids[i]), pa.array(ids[j]), pa.array(n.astype(np.int64)), pa.array(found, mask=np.isnan(found))]
    return pa.table(columns, ["exchange_code", "stock_a", "stock_b", "days", "correlation"])


def correlations(returns: DataFrame, stocks: DataFrame, min_days: int = MIN_COMMON_DAYS, block_stocks: int = BLOCK_STOCKS) -> DataFrame:
    """Pearson correlation of every two stocks of an exchange with ``min_days`` common days or more.

    The result itself has a row per pair.  An exchange's stocks are cut into blocks of ``block_stocks``, and a task
    compares two blocks over all days, so no row per pair and day is ever made, and a pair's sums never leave its task.
    """
    exchange = Window.partitionBy("exchange_code")
    listed = stocks.where("exchange_code IS NOT NULL").select("stock_id", "exchange_code").distinct().select(
        "stock_id", "exchange_code", F.floor((F.row_number().over(exchange.orderBy("stock_id")) - 1) / block_stocks).alias("block"),
        F.floor((F.count("*").over(exchange) - 1) / block_stocks).alias("last"),
    )
    series = returns.where("ret IS NOT NULL AND date IS NOT NULL").groupBy("stock_id").agg(
        F.array_sort(F.collect_list(F.struct(F.unix_date("date").alias("day"), "ret"))).alias("bars")
    )
    dealt = series.join(listed, "stock_id").select(
        "exchange_code", "stock_id", "block", F.col("bars.day").alias("days"), F.col("bars.ret").alias("rets"),
        F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("other"),
    )
    pairs = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    return pairs.groupBy("exchange_code", "low", "high").applyInArrow(
        lambda table: _block_correlations(table, min_days),
        "exchange_code string, stock_a long, stock_b long, days long, correlation double",
    )


def return_correlations(spark: SparkSession, root: str, min_days: int = MIN_COMMON_DAYS) -> DataFrame:
    """Correlation of the daily returns of every two stocks of an exchange."""
    return correlations(daily_returns(spark, root), read_table(spark, root, "listed_stocks"), min_days)


COMPLETE_DAILY_BARS_SQL = f"""WITH {BARS_CTE}, {SUMMARY_CTE},
daily AS (
  SELECT l.stock_id, s.date, s.open, s.high, s.low, s.close, s.volume
  FROM summary s JOIN lookup l USING (symbol) WHERE s.board = 'ready' AND s.date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY l.stock_id, s.date ORDER BY s.archive DESC, s.line_no DESC) = 1
),
filled AS (
  SELECT stock_id, date, open, high, low, close, volume, 'history' AS source FROM bars
  UNION ALL
  SELECT *, 'summary' FROM daily d WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.stock_id = d.stock_id AND b.date = d.date)
)
SELECT stock_id, date, open, high, low, close, volume, lag(close) OVER (PARTITION BY stock_id ORDER BY date) AS ldcp,
       year(date) AS year, month(date) AS month, isodow(date) - 1 AS day, quarter(date) AS quarter, source,
       current_date AS added_date, 1000 AS added_by, current_date AS modified_date, 1000 AS modified_by
FROM filled
"""

STOCK_FACTSHEET_SQL = f"""WITH {BARS_CTE}, weights AS ({INDEX_WEIGHT_CHANGES_SQL}),
latest AS (SELECT stock_id, max(date) AS last_date, arg_max(coalesce(close, 'nan'), date) AS last_close FROM bars GROUP BY stock_id),
prices AS (
  SELECT stock_id, l.last_date, CASE WHEN NOT isnan(l.last_close) THEN l.last_close END AS last_close,
         max(b.high) AS year_high, min(b.low) AS year_low
  FROM latest l JOIN bars b USING (stock_id) WHERE b.date >= l.last_date - 364 GROUP BY ALL
)
SELECT s.stock_id, s.symbol, s.company_name, s.exchange_code, s.status, s.listed_on AS registered_date, s.face_value, s.lot_size,
       s.shares_outstanding, s.free_float_shares,
       CASE WHEN s.shares_outstanding <> 0 THEN s.free_float_shares / s.shares_outstanding * 100 END AS pct_free_float,
       s.shareholders, p.last_date, p.last_close, p.year_high, p.year_low,
       p.last_close * s.shares_outstanding AS market_cap, w.idx_wt_pct AS index_weight
FROM listed_stocks s LEFT JOIN prices p USING (stock_id)
LEFT JOIN weights w ON w.exchange_code = s.exchange_code AND w.symbol = s.symbol
  AND w.date = (SELECT max(date) FROM weights x WHERE x.exchange_code = s.exchange_code)
  AND s.stock_id = (SELECT max(stock_id) FROM listed_stocks y WHERE y.symbol = s.symbol)
"""

INDEX_MOVE_CONTRIBUTIONS_SQL = f"""WITH {SUMMARY_CTE}, weights AS ({INDEX_WEIGHT_CHANGES_SQL}),
closes AS (
  SELECT exchange_code, date, symbol, close FROM summary WHERE board = 'ready' AND date IS NOT NULL AND symbol IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY exchange_code, date, symbol ORDER BY archive DESC, line_no DESC) = 1
),
steps AS (
  SELECT exchange_code, date, lag(date) OVER (PARTITION BY exchange_code ORDER BY date) AS prev_date
  FROM (SELECT DISTINCT exchange_code, date FROM weights)
),
moves AS (
  SELECT s.exchange_code, s.date, w.symbol, s.prev_date, w.idx_wt_pct AS prev_weight,
         CASE WHEN b.close <> 0 THEN n.close / b.close - 1 END AS ret
  FROM steps s JOIN weights w ON w.exchange_code = s.exchange_code AND w.date = s.prev_date
  LEFT JOIN closes n ON n.exchange_code = s.exchange_code AND n.date = s.date AND n.symbol = w.symbol
  LEFT JOIN closes b ON b.exchange_code = s.exchange_code AND b.date = s.prev_date AND b.symbol = w.symbol
)
SELECT *, prev_weight * ret AS contribution, sum(prev_weight * ret) OVER (PARTITION BY exchange_code, date) AS index_move
FROM moves
"""

MEETING_PRICE_REACTION_SQL = f"""WITH {BARS_CTE}, announced AS ({BOARD_MEETINGS_SQL}),
meetings AS (
  SELECT DISTINCT s.stock_id, s.exchange_code, CAST(a.meeting_at AS DATE) AS meeting_date, a.subject
  FROM announced a
  JOIN (SELECT exchange_code, company_name, max(stock_id) AS stock_id FROM listed_stocks GROUP BY ALL) s
    ON s.exchange_code = a.exchange_code AND s.company_name = a.company
  WHERE a.meeting_at IS NOT NULL
),
numbered AS (
  SELECT b.stock_id, s.exchange_code, b.date, b.close, CASE WHEN b.ldcp <> 0 THEN b.close / b.ldcp - 1 END AS ret,
         row_number() OVER (PARTITION BY b.stock_id ORDER BY b.date) AS n
  FROM bars b JOIN listed_stocks s USING (stock_id)
),
market AS (SELECT exchange_code, date, avg(ret) AS market_ret FROM numbered GROUP BY ALL),
found AS (
  SELECT m.*, (SELECT min(date) FROM numbered x WHERE x.stock_id = m.stock_id AND x.date >= m.meeting_date) AS event_date
  FROM meetings m
)
SELECT f.stock_id, f.meeting_date, f.subject, f.event_date, e.ret, k.market_ret, e.ret - k.market_ret AS abnormal_ret,
       CASE WHEN p6.close <> 0 THEN p1.close / p6.close - 1 END AS run_up,
       CASE WHEN e.close <> 0 THEN n5.close / e.close - 1 END AS drift
FROM found f LEFT JOIN numbered e ON e.stock_id = f.stock_id AND e.date = f.event_date
LEFT JOIN market k ON k.exchange_code = f.exchange_code AND k.date = f.event_date
LEFT JOIN numbered p1 ON p1.stock_id = f.stock_id AND p1.n = e.n - 1
LEFT JOIN numbered p6 ON p6.stock_id = f.stock_id AND p6.n = e.n - 6
LEFT JOIN numbered n5 ON n5.stock_id = f.stock_id AND n5.n = e.n + 5
"""

RETURN_CORRELATIONS_SQL = f"""WITH {BARS_CTE},
r AS (
  SELECT b.stock_id, s.exchange_code, b.date, b.close / b.ldcp - 1 AS ret
  FROM bars b JOIN listed_stocks s USING (stock_id) WHERE b.ldcp <> 0 AND b.close IS NOT NULL
)
SELECT a.exchange_code, a.stock_id AS stock_a, b.stock_id AS stock_b, count(*) AS days,
       CASE WHEN min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret) THEN corr(a.ret, b.ret) END AS correlation
FROM r a JOIN r b ON a.exchange_code = b.exchange_code AND a.date = b.date AND a.stock_id < b.stock_id
GROUP BY ALL HAVING count(*) >= 20
"""
