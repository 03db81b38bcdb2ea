"""Off-market (negotiated) deal reports: broker-to-broker and client-to-client sections.

A report is one CSV per exchange and day, stored line by line.  Lines 1-4 are
titles, line 5 the header; then broker deals, a separator line, a repeated
header and client deals.  Section boundaries are found per report with an
aggregate (the separator's line number) joined back to the lines, so a very
large report never has to sit in one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exchflow.functions import buyer_seller, decimal_text, integer_text, path_part
from exchflow.functions.dates import parse_short_year_date
from exchflow.operators.graph import connected_components
from exchflow.plans.sql_fragments import decimal_sql, integer_sql, part_sql, short_year_sql
from exchflow.plans.summary import SUMMARY_CTE, latest_ready_close
from exchflow.session import read_table

HEADER_LINE = 5
FIELD_NAMES = ["f_date", "f_settle", "f_member", "f_symbol", "f_company", "f_turnover", "f_rate", "f_value"]


def report_body(lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header, split into their eight raw fields."""
    body = lines.where((F.col("line_no") > HEADER_LINE) & (F.col("line") != ""))
    # Split each line once; fields are then plain array lookups.
    split = body.select("path", "line_no", F.split("line", ",").alias("f"))
    fields = {n: F.nullif(F.get(F.col("f"), i), F.lit("")) for i, n in enumerate(FIELD_NAMES)}
    has_null = F.greatest(*[F.col(n).isNull() for n in fields])
    return split.select("path", "line_no", *[c.alias(n) for n, c in fields.items()]).withColumn(
        "is_separator", has_null & parse_short_year_date(F.col("f_date")).isNull()
    )


def section_marks(body: DataFrame) -> DataFrame:
    """Per report: the separator line and the repeated-header line after it (if any)."""
    seps = body.where("is_separator").groupBy("path").agg(F.min("line_no").alias("separator"))
    headers = (
        body.select("path", "line_no")
        .join(seps, "path")
        .where(F.col("line_no") > F.col("separator"))
        .groupBy("path")
        .agg(F.min("line_no").alias("client_header"))
    )
    return seps.join(headers, "path", "left")


DEAL_COLUMNS = [
    "path", "line_no", "section", "exchange_code", "trade_date", "settlement_date", "buyer", "seller",
    "member_code", "symbol_code", "company", "turnover", "rate", "trade_value",
]
BROKER_COLUMNS = [c for c in DEAL_COLUMNS if c not in ("section", "member_code")]
CLIENT_COLUMNS = [c for c in DEAL_COLUMNS if c not in ("section", "buyer", "seller")]


def all_trades(lines: DataFrame) -> DataFrame:
    """Both sections in one pass: every deal line labelled ``broker`` or ``client``.

    Broker deals are the lines before the separator (all lines when there is
    none); client deals are the lines after the repeated header that follows
    it.  Buyer and seller are filled for broker deals, member_code for client
    deals.
    """
    body = report_body(lines)
    rows = body.join(section_marks(body), "path", "left")
    section = F.when(
        F.col("separator").isNull() | (F.col("line_no") < F.col("separator")), F.lit("broker")
    ).when(F.col("client_header").isNotNull() & (F.col("line_no") > F.col("client_header")), F.lit("client"))
    rows = rows.withColumn("section", section).where(F.col("section").isNotNull())
    buyer, seller = buyer_seller(F.col("f_member"))
    is_broker = F.col("section") == "broker"
    return rows.select(
        "path",
        "line_no",
        "section",
        path_part(F.col("path"), 1).alias("exchange_code"),
        parse_short_year_date(F.col("f_date")).alias("trade_date"),
        parse_short_year_date(F.col("f_settle")).alias("settlement_date"),
        F.when(is_broker, buyer).alias("buyer"),
        F.when(is_broker, seller).alias("seller"),
        F.when(~is_broker, F.col("f_member")).alias("member_code"),
        F.col("f_symbol").alias("symbol_code"),
        F.col("f_company").alias("company"),
        integer_text(F.col("f_turnover")).alias("turnover"),
        decimal_text(F.col("f_rate")).alias("rate"),
        integer_text(F.col("f_value")).alias("trade_value"),
    )


def split_sections(deals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(broker deals, client deals) of ``all_trades``, each with its own columns."""
    return (
        deals.where(F.col("section") == "broker").select(*BROKER_COLUMNS),
        deals.where(F.col("section") == "client").select(*CLIENT_COLUMNS),
    )


def broker_trades(lines: DataFrame) -> DataFrame:
    """Typed broker-to-broker deals with buyer and seller member codes."""
    return split_sections(all_trades(lines))[0]


def client_trades(lines: DataFrame) -> DataFrame:
    """Typed client-to-client deals with the reporting member's code."""
    return split_sections(all_trades(lines))[1]


def off_market_broker_trades(spark: SparkSession, root: str) -> DataFrame:
    return broker_trades(read_table(spark, root, "off_market_lines"))


def off_market_client_trades(spark: SparkSession, root: str) -> DataFrame:
    return client_trades(read_table(spark, root, "off_market_lines"))


def top_symbols(deals: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` symbols by deal value per exchange and month (a ranked report).

    The ranking window runs over one row per symbol and month.
    """
    dated = deals.where(F.col("trade_date").isNotNull() & F.col("symbol_code").isNotNull())
    per_symbol = dated.groupBy(
        "exchange_code", F.year("trade_date").alias("year"), F.month("trade_date").alias("month"), "symbol_code"
    ).agg(
        F.coalesce(F.sum("trade_value"), F.lit(0)).cast("bigint").alias("total_value"),
        F.count(F.lit(1)).alias("deals"),
    )
    w = Window.partitionBy("exchange_code", "year", "month").orderBy(F.desc("total_value"), "symbol_code")
    return (
        per_symbol.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("exchange_code", "year", "month", "rank", "symbol_code", "total_value", "deals")
    )


def top_off_market_symbols(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    return top_symbols(all_trades(read_table(spark, root, "off_market_lines")), top)


def member_activity(deals: DataFrame) -> DataFrame:
    """Deals and value per member firm as buyer, seller and client-deal reporter (``deals`` as from ``all_trades``)."""
    roles = deals.select(
        "exchange_code",
        "trade_value",
        F.explode(
            F.array(
                F.struct(F.col("buyer").alias("member_code"), F.lit("bought").alias("role")),
                F.struct(F.col("seller").alias("member_code"), F.lit("sold").alias("role")),
                F.struct(F.col("member_code").alias("member_code"), F.lit("client").alias("role")),
            )
        ).alias("r"),
    ).select("exchange_code", "trade_value", "r.member_code", "r.role").where(F.col("member_code").isNotNull())
    aggs = []
    for role in ("bought", "sold", "client"):
        is_role = F.col("role") == role
        aggs.append(F.count(F.when(is_role, 1)).alias(f"{role}_deals"))
        aggs.append(F.coalesce(F.sum(F.when(is_role, F.col("trade_value"))), F.lit(0)).cast("bigint").alias(f"{role}_value"))
    return roles.groupBy("exchange_code", "member_code").agg(*aggs)


def member_off_market_activity(spark: SparkSession, root: str) -> DataFrame:
    return member_activity(all_trades(read_table(spark, root, "off_market_lines")))


def price_deviation(deals: DataFrame, closes: DataFrame) -> DataFrame:
    """Each deal's rate against the same day's ready close of its symbol (``closes`` as from ``latest_ready``)."""
    priced = deals.where(
        F.col("trade_date").isNotNull() & F.col("symbol_code").isNotNull() & F.col("rate").isNotNull()
    )
    ready = closes.select(
        "exchange_code", F.col("date").alias("trade_date"), F.col("symbol").alias("symbol_code"), "close"
    )
    matched = priced.join(ready, ["exchange_code", "trade_date", "symbol_code"]).where(
        F.col("close").isNotNull() & (F.col("close") != 0)
    )
    return matched.select(
        "path", "line_no", "section", "exchange_code", "trade_date", "symbol_code", "rate", "close",
        (F.col("rate") / F.col("close") - 1).alias("premium"),
    )


def off_market_price_deviation(spark: SparkSession, root: str) -> DataFrame:
    return price_deviation(all_trades(read_table(spark, root, "off_market_lines")), latest_ready_close(spark, root))


def counterparties(broker: DataFrame) -> DataFrame:
    """Connected networks of member firms linked by broker-to-broker deals, per exchange."""
    nodes = broker.select("exchange_code", F.col("buyer").alias("node")).unionByName(
        broker.select("exchange_code", F.col("seller").alias("node"))
    ).where(F.col("node").isNotNull())
    edges = broker.where(F.col("buyer").isNotNull() & F.col("seller").isNotNull()).select(
        "exchange_code", F.col("buyer").alias("src"), F.col("seller").alias("dst")
    )
    labels = connected_components(edges, nodes, ["exchange_code"])
    sizes = labels.groupBy("exchange_code", "label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, ["exchange_code", "label"]).select(
        "exchange_code", F.col("node").alias("member_code"), F.col("label").alias("group_id"), "group_size"
    )


def counterparty_groups(spark: SparkSession, root: str) -> DataFrame:
    return counterparties(off_market_broker_trades(spark, root))


def counterparty_concentration(broker: DataFrame) -> DataFrame:
    """Per member and month, how much of its deal value was done with its largest counterparty.

    A deal counts for its buyer and for its seller.  Equal values go to the smallest code; a deal
    without a value counts as 0.
    """
    sides = broker.where(
        F.col("trade_date").isNotNull() & F.col("buyer").isNotNull() & F.col("seller").isNotNull()
    ).select(
        "exchange_code", F.year("trade_date").alias("year"), F.month("trade_date").alias("month"), "trade_value",
        F.explode(F.array(
            F.struct(F.col("buyer").alias("member_code"), F.col("seller").alias("other")),
            F.struct(F.col("seller").alias("member_code"), F.col("buyer").alias("other")),
        )).alias("side"),
    )
    member = ["exchange_code", "member_code", "year", "month"]
    per_pair = sides.select("*", "side.*").groupBy(*member, "other").agg(
        F.coalesce(F.sum("trade_value"), F.lit(0)).cast("bigint").alias("value")
    )
    out = per_pair.groupBy(*member).agg(
        F.sum("value").alias("total_value"), F.count("*").alias("counterparties"),
        F.min(F.struct((-F.col("value")).alias("minus"), "other", "value")).alias("top"),
    )
    return out.select(
        *member, "total_value", "counterparties", F.col("top.other").alias("top_counterparty"),
        F.col("top.value").alias("top_value"),
        F.when(F.col("total_value") != 0, F.col("top.value") / F.col("total_value")).alias("top_share"),
    )


def member_counterparty_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Share of each member's monthly broker-to-broker value done with its largest counterparty."""
    return counterparty_concentration(off_market_broker_trades(spark, root))


def open_deals(broker: DataFrame) -> DataFrame:
    """What each member firm has to pay and to receive for unsettled deals at the end of every day.

    A deal is open from its trade date up to the day before it settles, weekends included.  Deals that
    lack a date, a side or a value are left out.  A member on both sides of a deal is no counterparty.
    """
    deals = broker.dropna(subset=["trade_date", "settlement_date", "buyer", "seller", "trade_value"])
    deals = deals.where(F.col("settlement_date") > F.col("trade_date"))
    nothing = F.lit(0).cast("bigint")

    def side(member: str, other: str, to_pay: F.Column, to_receive: F.Column) -> F.Column:
        return F.struct(
            F.col(member).alias("member_code"), F.col(other).alias("other"), to_pay.alias("to_pay"), to_receive.alias("to_receive")
        )

    value = F.col("trade_value")
    sides = deals.select(
        "exchange_code", F.sequence("trade_date", F.date_sub("settlement_date", 1)).alias("days"),
        F.inline(F.array(side("buyer", "seller", value, nothing), side("seller", "buyer", nothing, value))),
    )
    totals = sides.withColumn("date", F.explode("days")).groupBy("exchange_code", "member_code", "date").agg(
        F.sum("to_pay").alias("to_pay"), F.sum("to_receive").alias("to_receive"),
        F.count_distinct(F.when(F.col("other") != F.col("member_code"), F.col("other"))).alias("counterparties"),
    )
    return totals.select(
        "exchange_code", "member_code", "date", "to_pay", "to_receive",
        (F.col("to_receive") - F.col("to_pay")).alias("net"), "counterparties",
    )


def settlement_exposure(spark: SparkSession, root: str) -> DataFrame:
    return open_deals(off_market_broker_trades(spark, root))


def _f(i: int) -> str:
    return f"nullif(string_split(line, ',')[{i}], '')"


OFF_MARKET_CTE = f"""
body AS (
  SELECT path, line_no, {", ".join(f"{_f(i + 1)} AS {n}" for i, n in enumerate(FIELD_NAMES))}
  FROM off_market_lines WHERE line_no > 5 AND line <> ''
),
flagged AS (
  SELECT *, ({" OR ".join(f"{n} IS NULL" for n in FIELD_NAMES)}) AND {short_year_sql("f_date")} IS NULL AS is_separator
  FROM body
),
marks AS (
  SELECT p.path, p.separator,
         (SELECT min(b.line_no) FROM body b WHERE b.path = p.path AND b.line_no > p.separator) AS client_header
  FROM (SELECT path, min(line_no) AS separator FROM flagged WHERE is_separator GROUP BY path) p
),
deal_fields AS (
  SELECT f.path, f.line_no, {part_sql("f.path", 1)} AS exchange_code,
         {short_year_sql("f.f_date")} AS trade_date, {short_year_sql("f.f_settle")} AS settlement_date,
         f.f_member, f.f_symbol AS symbol_code, f.f_company AS company,
         {integer_sql("f.f_turnover")} AS turnover, {decimal_sql("f.f_rate")} AS rate,
         {integer_sql("f.f_value")} AS trade_value, m.separator, m.client_header
  FROM flagged f LEFT JOIN marks m USING (path)
),
broker AS (
  SELECT path, line_no, exchange_code, trade_date, settlement_date,
         string_split(f_member, ' ')[2] AS buyer, string_split(f_member, ' ')[4] AS seller,
         symbol_code, company, turnover, rate, trade_value
  FROM deal_fields WHERE separator IS NULL OR line_no < separator
),
client AS (
  SELECT path, line_no, exchange_code, trade_date, settlement_date, f_member AS member_code,
         symbol_code, company, turnover, rate, trade_value
  FROM deal_fields WHERE client_header IS NOT NULL AND line_no > client_header
)"""

OFF_MARKET_BROKER_TRADES_SQL = f"WITH {OFF_MARKET_CTE} SELECT * FROM broker"
OFF_MARKET_CLIENT_TRADES_SQL = f"WITH {OFF_MARKET_CTE} SELECT * FROM client"

TOP_OFF_MARKET_SYMBOLS_SQL = f"""WITH {OFF_MARKET_CTE},
deals AS (
  SELECT exchange_code, trade_date, symbol_code, trade_value FROM broker
  UNION ALL SELECT exchange_code, trade_date, symbol_code, trade_value FROM client
),
per AS (
  SELECT exchange_code, CAST(year(trade_date) AS INTEGER) AS year, CAST(month(trade_date) AS INTEGER) AS month,
         symbol_code, CAST(coalesce(sum(trade_value), 0) AS BIGINT) AS total_value, count(*) AS deals
  FROM deals WHERE trade_date IS NOT NULL AND symbol_code IS NOT NULL GROUP BY ALL
)
SELECT * FROM (
  SELECT exchange_code, year, month,
         CAST(row_number() OVER (PARTITION BY exchange_code, year, month
                                 ORDER BY total_value DESC, symbol_code) AS INTEGER) AS rank,
         symbol_code, total_value, deals
  FROM per
) WHERE rank <= 10
"""

MEMBER_OFF_MARKET_ACTIVITY_SQL = f"""WITH {OFF_MARKET_CTE},
roles AS (
  SELECT exchange_code, buyer AS member_code, 'bought' AS role, trade_value FROM broker
  UNION ALL SELECT exchange_code, seller, 'sold', trade_value FROM broker
  UNION ALL SELECT exchange_code, member_code, 'client', trade_value FROM client
)
SELECT exchange_code, member_code,
       count(*) FILTER (WHERE role = 'bought') AS bought_deals,
       CAST(coalesce(sum(trade_value) FILTER (WHERE role = 'bought'), 0) AS BIGINT) AS bought_value,
       count(*) FILTER (WHERE role = 'sold') AS sold_deals,
       CAST(coalesce(sum(trade_value) FILTER (WHERE role = 'sold'), 0) AS BIGINT) AS sold_value,
       count(*) FILTER (WHERE role = 'client') AS client_deals,
       CAST(coalesce(sum(trade_value) FILTER (WHERE role = 'client'), 0) AS BIGINT) AS client_value
FROM roles WHERE member_code IS NOT NULL GROUP BY ALL
"""

OFF_MARKET_PRICE_DEVIATION_SQL = f"""WITH {OFF_MARKET_CTE}, {SUMMARY_CTE},
deals AS (
  SELECT path, line_no, 'broker' AS section, exchange_code, trade_date, symbol_code, rate FROM broker
  UNION ALL SELECT path, line_no, 'client', exchange_code, trade_date, symbol_code, rate FROM client
),
closes AS (
  SELECT exchange_code, date, symbol, arg_max(close, (archive, line_no)) AS close
  FROM summary WHERE board = 'ready' AND date IS NOT NULL AND symbol IS NOT NULL GROUP BY ALL
)
SELECT d.path, d.line_no, d.section, d.exchange_code, d.trade_date, d.symbol_code, d.rate, c.close,
       d.rate / c.close - 1 AS premium
FROM deals d JOIN closes c ON c.exchange_code = d.exchange_code AND c.date = d.trade_date
  AND c.symbol = d.symbol_code
WHERE d.rate IS NOT NULL AND c.close IS NOT NULL AND c.close <> 0
"""

COUNTERPARTY_GROUPS_SQL = f"""WITH RECURSIVE {OFF_MARKET_CTE},
nodes AS (
  SELECT DISTINCT exchange_code, buyer AS node FROM broker WHERE buyer IS NOT NULL
  UNION SELECT DISTINCT exchange_code, seller FROM broker WHERE seller IS NOT NULL
),
links AS (
  SELECT DISTINCT exchange_code, buyer AS a, seller AS b FROM broker WHERE buyer IS NOT NULL AND seller IS NOT NULL
  UNION SELECT DISTINCT exchange_code, seller, buyer FROM broker WHERE buyer IS NOT NULL AND seller IS NOT NULL
),
reach(exchange_code, node, other) AS (
  SELECT exchange_code, node, node FROM nodes
  UNION
  SELECT r.exchange_code, r.node, l.b FROM reach r JOIN links l ON l.exchange_code = r.exchange_code AND l.a = r.other
)
SELECT exchange_code, node AS member_code, min(other) AS group_id, count(DISTINCT other) AS group_size
FROM reach GROUP BY exchange_code, node
"""

MEMBER_COUNTERPARTY_CONCENTRATION_SQL = f"""WITH {OFF_MARKET_CTE},
dated AS (SELECT * FROM broker WHERE trade_date IS NOT NULL AND buyer IS NOT NULL AND seller IS NOT NULL),
sides AS (
  SELECT exchange_code, trade_date, buyer AS member_code, seller AS other, trade_value FROM dated
  UNION ALL SELECT exchange_code, trade_date, seller, buyer, trade_value FROM dated
),
pairs AS (
  SELECT exchange_code, member_code, year(trade_date) AS year, month(trade_date) AS month, other,
         coalesce(sum(trade_value), 0) AS value
  FROM sides GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY exchange_code, member_code, year, month ORDER BY value DESC, other) AS place
  FROM pairs
)
SELECT exchange_code, member_code, year, month, sum(value) AS total_value, count(*) AS counterparties,
       max(other) FILTER (WHERE place = 1) AS top_counterparty, max(value) FILTER (WHERE place = 1) AS top_value,
       CASE WHEN sum(value) <> 0 THEN max(value) FILTER (WHERE place = 1) / sum(value) END AS top_share
FROM ranked GROUP BY exchange_code, member_code, year, month
"""

SETTLEMENT_EXPOSURE_SQL = f"""WITH {OFF_MARKET_CTE},
sides AS (
  SELECT exchange_code, buyer AS member_code, seller AS other, trade_date, settlement_date, trade_value AS to_pay, 0 AS to_receive
  FROM broker WHERE buyer IS NOT NULL AND seller IS NOT NULL AND trade_value IS NOT NULL AND settlement_date > trade_date
  UNION ALL
  SELECT exchange_code, seller, buyer, trade_date, settlement_date, 0, trade_value
  FROM broker WHERE buyer IS NOT NULL AND seller IS NOT NULL AND trade_value IS NOT NULL AND settlement_date > trade_date
),
days AS (
  SELECT *, CAST(unnest(generate_series(trade_date, settlement_date - 1, INTERVAL 1 DAY)) AS DATE) AS date FROM sides
)
SELECT exchange_code, member_code, date, CAST(sum(to_pay) AS BIGINT) AS to_pay, CAST(sum(to_receive) AS BIGINT) AS to_receive,
       CAST(sum(to_receive) - sum(to_pay) AS BIGINT) AS net, count(DISTINCT other) FILTER (WHERE other <> member_code) AS counterparties
FROM days GROUP BY exchange_code, member_code, date
"""
