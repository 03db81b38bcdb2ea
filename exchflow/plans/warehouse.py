"""Investor-flow star schema: dimension lookups, surrogate keys and the fact load.

The stored dimensions (``flow_dimensions``: client types, sectors, market
types, industries; ``flow_clients``: one id per client-type/market-type/sector
triple) are small and fixed, so lookups broadcast them after a size check.
Only distinct key triples are shuffled; fact rows never are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exchflow.functions import market_type_name
from exchflow.operators import number_new_keys
from exchflow.plans.flows import CLEAN_COLUMNS, MEASURES, clean_flows, clean_investor_flows
from exchflow.plans.sql_fragments import CLEAN_FLOWS_CTE
from exchflow.session import ensure_checkpoint_dir, path_exists, read_table, stage, work_folder
from exchflow.sinks import AUDIT_USER, partitioned_writer, with_audit

REPORT_DAY = ["exchange_code", "kind", "date"]
FACT_SCHEMA = ", ".join([
    "path string, line_no int, exchange_code string, client_id long, date date", *(f"{m} double" for m in MEASURES),
    "contract_month int, month int, year int",
])

# Dimension name in flow_dimensions for each looked-up flow column.
LOOKUPS = {
    "client_type": ("client_type", "client_type_id", "missing_client_type"),
    "sec_code": ("sector", "sector_id", "missing_sector"),
    "market_type_name": ("market_type", "market_type_id", "missing_market_type"),
}

# The column of flow_clients that holds each dimension's id.
CLIENT_IDS = {dim: column for dim, column, _ in LOOKUPS.values()}


def dimension_keys(dimensions: DataFrame) -> DataFrame:
    """One id per (dim, natural_key), the greatest, so lookups cannot fan out."""
    return dimensions.groupBy("dim", "natural_key").agg(F.max("id").alias("id"))


def flow_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    """The stored flow dimensions as a natural-key lookup."""
    return dimension_keys(read_table(spark, root, "flow_dimensions"))


def _lookup(keys: DataFrame, dim: str, column: str, id_col: str) -> DataFrame:
    return keys.where(F.col("dim") == dim).select(
        F.col("natural_key").alias(column), F.col("id").alias(id_col)
    )


def resolve_dimensions(flows: DataFrame, keys: DataFrame) -> DataFrame:
    """Add client_type_id, sector_id and market_type_id by exact natural-key match.

    A null value never matches; id 0 is a valid match.
    """
    out = flows
    for column, (dim, id_col, _) in LOOKUPS.items():
        out = out.join(_lookup(keys, dim, column, id_col), on=column, how="left")
    return out


def flow_lookup_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows (both kinds) that fail at least one dimension lookup, with flags."""
    keys = flow_dimension_keys(spark, root)
    resolved = resolve_dimensions(clean_investor_flows(spark, root), keys)
    flags = {flag: F.col(id_col).isNull() for _, (_, id_col, flag) in LOOKUPS.items()}
    return (
        resolved.withColumns(flags)
        .where(F.col("missing_client_type") | F.col("missing_sector") | F.col("missing_market_type"))
        .select("path", "line_no", "exchange_code", "kind", "date", "client_type", "sec_code",
                "market_type_name", *flags.keys())
    )


def new_market_types(flows: DataFrame, dimensions: DataFrame, kind: str) -> DataFrame:
    """Market-type rows for normalised names the dimension lacks (``seed_market_types``)."""
    stored = dimensions.where(F.col("dim") == "market_type")
    names = flows.select(F.col("market_type_name").alias("natural_key"))
    numbered = number_new_keys(names, stored.select("natural_key", "id"), ["natural_key"], "id")
    return numbered.select(
        "natural_key",
        "id",
        F.concat(F.col("natural_key"), F.lit(f"_{kind}")).alias("description"),
        F.lit(1).alias("status"),
    )


def seed_market_types(spark: SparkSession, root: str, kind: str = "lipi") -> DataFrame:
    """New market-type dimension rows for the cleaned flows of ``kind``."""
    flows = clean_investor_flows(spark, root).where(F.col("kind") == kind)
    return new_market_types(flows, read_table(spark, root, "flow_dimensions"), kind)


def with_seeded_market_types(dimensions: DataFrame, seeded: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The dimension table with seeded market-type rows appended."""
    added = seeded.select(
        F.lit("market_type").alias("dim"),
        "id",
        "natural_key",
        "description",
        F.lit(as_of).cast("timestamp").alias("added_at"),
    )
    return dimensions.select("dim", "id", "natural_key", "description", "added_at").unionByName(added)


def client_dimension(resolved: DataFrame, clients: DataFrame) -> DataFrame:
    """Stored client triples (greatest id) plus new triples numbered after the stored maximum."""
    triple = ["client_type_id", "market_type_id", "sector_id"]
    stored = clients.groupBy(*triple).agg(F.max("client_id").alias("client_id"))
    new = number_new_keys(resolved.select(*triple), stored, triple, "client_id")
    return stored.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))


def _resolved_kind(spark: SparkSession, root: str, kind: str) -> tuple[DataFrame, DataFrame]:
    """Cleaned flows of ``kind`` with dimension ids, market types seeded first.

    The lookup table (stored keys plus seeded market types) is small but
    depends on a pass over the flows; it is checkpointed once so the size
    checks and the three lookups do not repeat that pass.
    """
    ensure_checkpoint_dir(spark)
    flows = clean_investor_flows(spark, root).where(F.col("kind") == kind)
    dims = read_table(spark, root, "flow_dimensions")
    seeded = new_market_types(flows, dims, kind)
    keys = dimension_keys(with_seeded_market_types(dims, seeded)).checkpoint()
    return flows, resolve_dimensions(flows, keys)


def assign_client_keys(spark: SparkSession, root: str, kind: str = "lipi") -> DataFrame:
    """The client dimension after resolving the cleaned flows of ``kind``."""
    _, resolved = _resolved_kind(spark, root, kind)
    complete = resolved.dropna(subset=["client_type_id", "market_type_id", "sector_id"])
    return client_dimension(complete, read_table(spark, root, "flow_clients"))


def fact_rows(resolved: DataFrame, clients: DataFrame, keep_source: bool = False) -> DataFrame:
    """Fact rows of resolved flows, keyed by client id (greatest per triple), with exchange and kind if ``keep_source``."""
    triple = ["client_type_id", "market_type_id", "sector_id"]
    client_ids = clients.groupBy(*triple).agg(F.max("client_id").alias("client_id"))
    accepted = resolved.dropna(subset=triple)
    return accepted.join(client_ids, on=triple, how="inner").select(
        *[c for c in ("exchange_code", "kind") if keep_source], "path", "line_no", "client_id", "date", *MEASURES,
        F.col("future_contract_month").alias("contract_month"), "month", "year",
    )


def load_flow_facts(spark: SparkSession, root: str, kind: str = "lipi") -> DataFrame:
    """Fact rows of one kind after seeding market types and creating missing client keys."""
    _, resolved = _resolved_kind(spark, root, kind)
    complete = resolved.dropna(subset=["client_type_id", "market_type_id", "sector_id"])
    # Small, and read by the join's size checks as well.
    clients = client_dimension(complete, read_table(spark, root, "flow_clients")).checkpoint()
    return fact_rows(resolved, clients)


def load_flow_facts_into(
    spark: SparkSession,
    flows: DataFrame,
    warehouse: str,
    kind: str,
    as_of: dt.date,
    user_id: int = AUDIT_USER,
) -> dict[str, int]:
    """Run the fact load against a Parquet warehouse folder.

    Order matters: new market types are appended to ``flow_dimensions``
    first, new client triples to ``flow_clients`` next, then the facts (with
    audit columns) and the rejected rows with their missing dimensions.  Each
    new-key set is checkpointed before it is appended to the table it was
    computed from.  Facts and rejects replace those of the same exchange, kind
    and report date, so a repeated or corrected report is never stored twice.
    """
    ensure_checkpoint_dir(spark)
    flows = flows.where(F.col("kind") == kind)
    dims_path, clients_path = f"{warehouse}/flow_dimensions", f"{warehouse}/flow_clients"

    dims = spark.read.parquet(dims_path)
    seeded = new_market_types(flows, dims, kind).checkpoint()
    seeded.select(
        F.lit("market_type").alias("dim"), "id", "natural_key", "description",
        F.lit(dt.datetime.combine(as_of, dt.time())).alias("added_at"),
    ).write.mode("append").parquet(dims_path)

    keys = dimension_keys(spark.read.parquet(dims_path))
    resolved = resolve_dimensions(flows, keys)
    triple = ["client_type_id", "market_type_id", "sector_id"]
    clients = spark.read.parquet(clients_path)
    new_clients = number_new_keys(
        resolved.dropna(subset=triple).select(*triple), clients.select(*triple, "client_id"),
        triple, "client_id",
    ).checkpoint()
    new_clients.withColumn(
        "added_at", F.lit(dt.datetime.combine(as_of, dt.time()))
    ).write.mode("append").parquet(clients_path)

    days = flows.select(*REPORT_DAY, "year").distinct().checkpoint()
    facts = with_audit(fact_rows(resolved, spark.read.parquet(clients_path), keep_source=True), as_of, user_id)
    replace_report_days(f"{warehouse}/flow_facts", facts, days)
    rejects = resolved.where(
        F.col("client_type_id").isNull() | F.col("sector_id").isNull() | F.col("market_type_id").isNull()
    ).select(
        *REPORT_DAY, "year", "path", "line_no", "client_type", "sec_code", "market_type_name",
        F.col("client_type_id").isNull().alias("missing_client_type"),
        F.col("sector_id").isNull().alias("missing_sector"),
        F.col("market_type_id").isNull().alias("missing_market_type"),
    )
    replace_report_days(f"{warehouse}/flow_rejects", rejects, days)
    return {"market_types": seeded.count(), "clients": new_clients.count()}


def start_warehouse(spark: SparkSession, root: str, warehouse: str) -> None:
    """Copy the stored flow dimensions into a new warehouse folder."""
    read_table(spark, root, "flow_dimensions").write.mode("errorifexists").parquet(f"{warehouse}/flow_dimensions")
    read_table(spark, root, "flow_clients").write.mode("errorifexists").parquet(f"{warehouse}/flow_clients")


def replace_report_days(table_path: str, rows: DataFrame, days: DataFrame) -> None:
    """Put ``rows`` in place of all stored rows of the report ``days`` (exchange_code, kind, date, year).

    The table is partitioned by year and made if it is missing.  Only the
    years of ``days`` are rewritten (dynamic partition overwrite); inside
    them every other report day is read back and kept.  The new content is
    checkpointed before the overwrite because it is read from the same folder.
    """
    spark = rows.sparkSession
    writer = partitioned_writer(rows.limit(0), ["year"])
    writer.parquet(table_path)  # adds no row; makes the folder of a new table
    years = days.select("year").distinct()
    stored = spark.read.schema(rows.schema).parquet(table_path).join(years, "year", "left_semi")
    kept = stored.join(days, REPORT_DAY, "left_anti")
    merged = kept.select(*rows.columns).unionByName(rows).checkpoint()
    partitioned_writer(merged, ["year"], "overwrite").option("partitionOverwriteMode", "dynamic").parquet(table_path)
    # A dynamic overwrite leaves a year alone that has no rows any more.
    for row in years.join(merged, "year", "left_anti").collect():
        merged.drop("year").limit(0).write.mode("overwrite").parquet(f"{table_path}/year={row.year}")


def replace_dates(table_path: str, spark: SparkSession, batch: DataFrame) -> None:
    """Replace whole (exchange, kind, date) report days of a year-partitioned table of cleaned flows."""
    replace_report_days(table_path, batch.select(*CLEAN_COLUMNS), batch.select(*REPORT_DAY, "year").distinct())


def refresh_flow_facts(
    spark: SparkSession,
    root: str,
    kind: str = "lipi",
    until: dt.datetime = dt.datetime(2024, 1, 1),
    since: dt.datetime = dt.datetime(2023, 7, 1),
    as_of: dt.date | None = None,
) -> DataFrame:
    """Facts after loading the reports landed before ``until`` and then those landed from ``since`` on.

    Reports landed in between are loaded twice.  The second load replaces the report days that it
    holds and keeps the keys that the first one gave.
    """
    warehouse = work_folder(spark, "flow-warehouse")
    start_warehouse(spark, root, warehouse)
    rows = read_table(spark, root, "flow_report_rows")
    for landed in (F.col("landed_at") < F.lit(until), F.col("landed_at") >= F.lit(since)):
        load_flow_facts_into(spark, clean_flows(rows.where(landed)), warehouse, kind, as_of or dt.date.today())
    return spark.read.schema(FACT_SCHEMA).parquet(f"{warehouse}/flow_facts")


def replace_flow_dates(
    spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2024, 1, 1)
) -> DataFrame:
    """Store the flows landed before ``cutoff``, apply later reports by date, read the table back."""
    rows = read_table(spark, root, "flow_report_rows")
    stored = clean_flows(rows.where(F.col("landed_at") < F.lit(cutoff)))
    batch = clean_flows(rows.where(F.col("landed_at") >= F.lit(cutoff)))
    table = f"{work_folder(spark, 'investor_flows')}/investor_flows"
    partitioned_writer(stored, ["year"], "overwrite").parquet(table)
    replace_dates(table, spark, batch)
    return spark.read.schema(stored.schema).parquet(table).select(*CLEAN_COLUMNS)


def kept_dimension_ids(dimensions: DataFrame) -> DataFrame:
    """``kept_id`` of every (dim, id) that clients refer to: the greatest id with the same natural key.

    Market types count as the same when their normalised names are equal.
    """
    same_key = Window.partitionBy("dim", "natural_key")
    ids = _normalised(dimensions).where(F.col("dim").isin(*CLIENT_IDS)).withColumn("kept_id", F.max("id").over(same_key))
    return ids.groupBy("dim", "id").agg(F.max("kept_id").alias("kept_id"))


def _normalised(dimensions: DataFrame) -> DataFrame:
    name = F.when(F.col("dim") == "market_type", market_type_name(F.col("natural_key"))).otherwise(F.col("natural_key"))
    return dimensions.withColumn("natural_key", name)


def kept_clients(dimensions: DataFrame, clients: DataFrame) -> DataFrame:
    """Each client with its repaired dimension ids and the client that stays for it.

    Ids that a dimension lacks are kept.  Of clients with the same three ids the greatest stays.
    """
    kept, out = kept_dimension_ids(dimensions), clients
    for dim, column in CLIENT_IDS.items():
        ids = kept.where(F.col("dim") == dim).select(F.col("id").alias(column), F.col("kept_id").alias("__kept"))
        out = out.join(ids, column, "left").withColumn(column, F.coalesce("__kept", column)).drop("__kept")
    same_ids = Window.partitionBy(*CLIENT_IDS.values())
    return out.select("client_id", F.max("client_id").over(same_ids).alias("kept_client_id"), *CLIENT_IDS.values())


def repair_keys_into(spark: SparkSession, warehouse: str, repaired: str) -> DataFrame:
    """Write a copy of ``warehouse`` in which every client has one key to the new folder ``repaired``.

    The dimensions lose their duplicates, market types are normalised, only the clients that stay are
    written, and stored facts point to them.  The old folder stays as it is, so a run that breaks off
    leaves no half-repaired warehouse.  Returns what became of every client.
    """
    dimensions, clients = (spark.read.parquet(f"{warehouse}/{name}") for name in ("flow_dimensions", "flow_clients"))
    found = stage(kept_clients(dimensions, clients), "kept-clients")
    # Nothing that is repaired here refers to the other dimensions, so these keep all their entries.
    replaced = kept_dimension_ids(dimensions).where(F.col("id") != F.col("kept_id"))
    _normalised(dimensions).join(replaced, ["dim", "id"], "left_anti").select(*dimensions.columns).write.parquet(f"{repaired}/flow_dimensions")
    stays = found.where(F.col("client_id") == F.col("kept_client_id")).drop("kept_client_id")
    others = [c for c in clients.columns if c not in stays.columns]
    stays.join(clients.select("client_id", *others), "client_id").select(*clients.columns).write.parquet(f"{repaired}/flow_clients")
    if path_exists(spark, f"{warehouse}/flow_facts"):
        facts = spark.read.parquet(f"{warehouse}/flow_facts")
        moved = found.where(F.col("client_id") != F.col("kept_client_id")).select("client_id", "kept_client_id")
        pointed = facts.join(moved, "client_id", "left").withColumn("client_id", F.coalesce("kept_client_id", "client_id"))
        partitioned_writer(pointed.select(*facts.columns), ["year"], "errorifexists").parquet(f"{repaired}/flow_facts")
    return found


def repair_flow_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repair the stored flow dimensions and clients, and report which client stays for each one."""
    warehouse = work_folder(spark, "flow-warehouse")
    start_warehouse(spark, root, warehouse)
    return repair_keys_into(spark, warehouse, work_folder(spark, "repaired-warehouse"))


FLOW_DIMENSION_KEYS_SQL = "SELECT dim, natural_key, max(id) AS id FROM flow_dimensions GROUP BY ALL"

_KEYS_CTE = "keys AS (SELECT dim, natural_key, max(id) AS id FROM flow_dimensions GROUP BY ALL)"

FLOW_LOOKUP_REJECTS_SQL = f"""
WITH {CLEAN_FLOWS_CTE}, {_KEYS_CTE}
SELECT c.path, c.line_no, c.exchange_code, c.kind, c.date, c.client_type, c.sec_code,
       c.market_type_name,
       ct.id IS NULL AS missing_client_type, s.id IS NULL AS missing_sector,
       m.id IS NULL AS missing_market_type
FROM clean c
LEFT JOIN keys ct ON ct.dim = 'client_type' AND ct.natural_key = c.client_type
LEFT JOIN keys s ON s.dim = 'sector' AND s.natural_key = c.sec_code
LEFT JOIN keys m ON m.dim = 'market_type' AND m.natural_key = c.market_type_name
WHERE ct.id IS NULL OR s.id IS NULL OR m.id IS NULL
"""

SEED_MARKET_TYPES_SQL = f"""
WITH {CLEAN_FLOWS_CTE},
names AS (
  SELECT DISTINCT market_type_name AS natural_key FROM clean
  WHERE kind = 'lipi' AND market_type_name IS NOT NULL
    AND market_type_name NOT IN (SELECT natural_key FROM flow_dimensions WHERE dim = 'market_type')
)
SELECT natural_key,
       (SELECT coalesce(max(id), 0) FROM flow_dimensions WHERE dim = 'market_type')
         + row_number() OVER (ORDER BY natural_key) AS id,
       natural_key || '_lipi' AS description, 1 AS status
FROM names
"""

_RESOLVED_LIPI_CTE = f"""{CLEAN_FLOWS_CTE},
seeded AS (
  SELECT 'market_type' AS dim, natural_key,
         (SELECT coalesce(max(id), 0) FROM flow_dimensions WHERE dim = 'market_type')
           + row_number() OVER (ORDER BY natural_key) AS id
  FROM (SELECT DISTINCT market_type_name AS natural_key FROM clean
        WHERE kind = 'lipi' AND market_type_name IS NOT NULL
          AND market_type_name NOT IN (SELECT natural_key FROM flow_dimensions WHERE dim = 'market_type'))
),
keys AS (
  SELECT dim, natural_key, max(id) AS id
  FROM (SELECT dim, natural_key, id FROM flow_dimensions UNION ALL SELECT dim, natural_key, id FROM seeded)
  GROUP BY ALL
),
resolved AS (
  SELECT c.*, ct.id AS client_type_id, m.id AS market_type_id, s.id AS sector_id
  FROM clean c
  LEFT JOIN keys ct ON ct.dim = 'client_type' AND ct.natural_key = c.client_type
  LEFT JOIN keys s ON s.dim = 'sector' AND s.natural_key = c.sec_code
  LEFT JOIN keys m ON m.dim = 'market_type' AND m.natural_key = c.market_type_name
  WHERE c.kind = 'lipi'
),
stored AS (
  SELECT client_type_id, market_type_id, sector_id, max(client_id) AS client_id
  FROM flow_clients GROUP BY ALL
),
new_triples AS (
  SELECT client_type_id, market_type_id, sector_id,
         (SELECT coalesce(max(client_id), 0) FROM flow_clients)
           + row_number() OVER (ORDER BY client_type_id, market_type_id, sector_id) AS client_id
  FROM (SELECT DISTINCT client_type_id, market_type_id, sector_id FROM resolved
        WHERE client_type_id IS NOT NULL AND market_type_id IS NOT NULL AND sector_id IS NOT NULL
        EXCEPT SELECT client_type_id, market_type_id, sector_id FROM stored)
),
clients AS (
  SELECT *, false AS is_new FROM stored UNION ALL SELECT *, true AS is_new FROM new_triples
)"""

ASSIGN_CLIENT_KEYS_SQL = f"WITH {_RESOLVED_LIPI_CTE} SELECT * FROM clients"

LOAD_FLOW_FACTS_SQL = f"""
WITH {_RESOLVED_LIPI_CTE}
SELECT r.path, r.line_no, k.client_id, r.date, r.buy_volume, r.buy_value, r.sell_volume,
       r.sell_value, r.net_volume, r.net_value, r.usd, r.future_contract_month AS contract_month,
       r.month, r.year
FROM resolved r JOIN clients k USING (client_type_id, market_type_id, sector_id)
"""

REPLACE_FLOW_DATES_SQL = (
    "WITH "
    + CLEAN_FLOWS_CTE.replace(
        "FROM (SELECT DISTINCT ON (path, line_no) * FROM flow_report_rows)",
        "FROM (SELECT DISTINCT ON (path, line_no) * FROM flow_report_rows "
        "WHERE landed_at < TIMESTAMP '2024-01-01 00:00:00')",
    )
    .replace("clean AS (", "stored AS (")
    .replace("flow_files AS (", "stored_files AS (")
    .replace("FROM flow_files", "FROM stored_files")
    + ", "
    + CLEAN_FLOWS_CTE.replace(
        "FROM (SELECT DISTINCT ON (path, line_no) * FROM flow_report_rows)",
        "FROM (SELECT DISTINCT ON (path, line_no) * FROM flow_report_rows "
        "WHERE landed_at >= TIMESTAMP '2024-01-01 00:00:00')",
    )
    .replace("clean AS (", "batch AS (")
    .replace("flow_files AS (", "batch_files AS (")
    .replace("FROM flow_files", "FROM batch_files")
    + """
SELECT * FROM batch
UNION ALL
SELECT * FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM batch b
                  WHERE b.exchange_code = s.exchange_code AND b.kind = s.kind AND b.date = s.date)
"""
)

REPAIR_FLOW_KEYS_SQL = """
WITH named AS (
  SELECT dim, id, CASE WHEN dim = 'market_type' AND starts_with(natural_key, 'FUTURE CONTRACT') THEN 'FUTURE CONTRACT'
                       ELSE natural_key END AS natural_key
  FROM flow_dimensions
),
kept AS (SELECT DISTINCT dim, id, max(id) OVER (PARTITION BY dim, natural_key) AS kept_id FROM named),
moved AS (
  SELECT c.client_id, coalesce(t.kept_id, c.client_type_id) AS client_type_id,
         coalesce(m.kept_id, c.market_type_id) AS market_type_id, coalesce(s.kept_id, c.sector_id) AS sector_id
  FROM flow_clients c
  LEFT JOIN kept t ON t.dim = 'client_type' AND t.id = c.client_type_id
  LEFT JOIN kept m ON m.dim = 'market_type' AND m.id = c.market_type_id
  LEFT JOIN kept s ON s.dim = 'sector' AND s.id = c.sector_id
)
SELECT client_id, max(client_id) OVER (PARTITION BY client_type_id, market_type_id, sector_id) AS kept_client_id,
       client_type_id, market_type_id, sector_id
FROM moved
"""
