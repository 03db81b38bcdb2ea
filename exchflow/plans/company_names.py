"""Listed stocks behind company names as printed in notices, also when misspelt or cut short."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exchflow.plans.quotation import BOARD_MEETINGS_SQL, board_meetings
from exchflow.session import read_table

CHARS_PER_EDIT = 10
GRAM = 5  # a name of n characters and n / 10 edits has a stretch of at least so many that no edit touches


def plain_name(name: Column) -> Column:
    """Lower-case text with single spaces and none outside."""
    return F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))


def candidate_pairs(printed: DataFrame, listed: DataFrame) -> DataFrame:
    """Pairs of a ``printed`` (exchange_code, name) and a ``listed`` name that may be within the allowed edits.

    A printed name with ``k`` edits is cut into ``k + 1`` stretches; one of them has no edit, so its first
    characters occur in the listed name at most ``k`` places away.
    """
    stretches = printed.withColumn("k", F.expr(f"length(name) div {CHARS_PER_EDIT}")).select(
        "exchange_code", "name", "k", F.explode(F.expr("transform(sequence(0, k), i -> i * length(name) div (k + 1))")).alias("at")
    )
    stretches = stretches.withColumn("gram", F.expr(f"substring(name, CAST(at AS INT) + 1, {GRAM})"))
    grams = listed.select("exchange_code", F.col("name").alias("listed_name"), F.posexplode(F.expr(
        f"transform(sequence(1, greatest(1, length(name) - {GRAM - 1})), i -> substring(name, i, {GRAM}))"
    )).alias("place", "gram"))
    short = listed.select("exchange_code", F.col("name").alias("listed_name"), F.lit(0).alias("place"), F.explode(F.expr(
        f"transform(sequence(1, {GRAM - 1}), i -> substring(name, 1, i))"
    )).alias("gram"))
    return (
        stretches.join(grams.unionByName(short).distinct(), ["exchange_code", "gram"]).where("abs(place - at) <= k")
        .select("exchange_code", "name", "k", "listed_name").distinct()
    )


def match_names(meetings: DataFrame, stocks: DataFrame) -> DataFrame:
    """The stock behind every company named in ``meetings`` (exchange_code, company), if exactly one name fits.

    Names are compared in lower case with single spaces.  An equal name fits best; otherwise the fewest
    edits that turn the company into a listed name or its beginning, at most one per ten characters.
    """
    named = meetings.where("company IS NOT NULL").groupBy("exchange_code", "company").agg(F.count("*").alias("meetings"))
    named = named.withColumn("name", plain_name(F.col("company")))
    listed = stocks.withColumn("name", plain_name(F.col("company_name"))).where("name != ''").groupBy("exchange_code", "name").agg(
        F.max("stock_id").alias("stock_id"), F.max_by("company_name", "stock_id").alias("company_name")
    )
    beginnings = "transform(sequence(greatest(0, length(name) - k), least(length(listed_name), length(name) + k)), n -> levenshtein(name, left(listed_name, CAST(n AS INT))))"
    printed = named.select("exchange_code", "name").where("name != ''").distinct()
    fits = (
        candidate_pairs(printed, listed).where("length(listed_name) >= length(name) - k")
        .withColumn("edits", F.array_min(F.expr(beginnings))).where("edits <= k")
        # An equal name goes before one that only begins alike.
        .withColumn("rank", F.expr("if(name = listed_name, -1, edits)"))
    )
    best = fits.groupBy("exchange_code", "name").agg(F.min("rank").alias("rank"))
    matches = fits.join(best, ["exchange_code", "name", "rank"]).groupBy("exchange_code", "name").agg(
        F.count("*").alias("candidates"), F.min("listed_name").alias("listed_name"), F.min("edits").alias("edits")
    )
    found = matches.join(listed.withColumnRenamed("name", "listed_name"), ["exchange_code", "listed_name"]).drop("listed_name")
    single = F.col("candidates") == 1
    return named.join(found, ["exchange_code", "name"], "left").select(
        "exchange_code", "company", "meetings", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        *(F.when(single, F.col(c)).alias(c) for c in ("stock_id", "company_name", "edits")),
    )


def match_company_names(spark: SparkSession, root: str) -> DataFrame:
    """The listed stock behind each company name of the board-meeting notices."""
    return match_names(board_meetings(spark, root), read_table(spark, root, "listed_stocks"))


MATCH_COMPANY_NAMES_SQL = f"""
WITH named AS (
  SELECT exchange_code, company, count(*) AS meetings, trim(regexp_replace(lower(company), '\\s+', ' ', 'g')) AS name
  FROM ({BOARD_MEETINGS_SQL}) WHERE company IS NOT NULL GROUP BY exchange_code, company
),
listed AS (
  SELECT exchange_code, trim(regexp_replace(lower(company_name), '\\s+', ' ', 'g')) AS listed_name,
         max(stock_id) AS stock_id, arg_max(company_name, stock_id) AS company_name
  FROM listed_stocks GROUP BY 1, 2
),
pairs AS (
  SELECT n.exchange_code, n.name, l.listed_name, l.stock_id, l.company_name, length(n.name) // 10 AS k,
         list_min([levenshtein(n.name, left(l.listed_name, i)) for i in range(length(l.listed_name) + 1)]) AS edits
  FROM (SELECT DISTINCT exchange_code, name FROM named WHERE name <> '') n JOIN listed l USING (exchange_code)
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY exchange_code, name ORDER BY CASE WHEN name = listed_name THEN -1 ELSE edits END) AS place
  FROM pairs WHERE edits <= k
),
matches AS (
  SELECT exchange_code, name, count(*) AS candidates, any_value(stock_id) AS stock_id,
         any_value(company_name) AS company_name, any_value(edits) AS edits
  FROM ranked WHERE place = 1 GROUP BY exchange_code, name
)
SELECT exchange_code, company, meetings, coalesce(candidates, 0) AS candidates,
       CASE WHEN candidates = 1 THEN stock_id END AS stock_id,
       CASE WHEN candidates = 1 THEN company_name END AS company_name,
       CAST(CASE WHEN candidates = 1 THEN edits END AS INTEGER) AS edits
FROM named LEFT JOIN matches USING (exchange_code, name)
"""
