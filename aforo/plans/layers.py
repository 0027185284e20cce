"""The bronze -> silver -> gold build.

* bronze: feeds, registry and gap lists landed unchanged;
* silver ``flow_monthly``: one row per gauge and month from the four feeds,
  with the fill rules applied in load order;
* gold ``flow_monthly_anomalies``: the standardized anomaly of every valued
  silver row against its gauge's calendar-month statistics.

Both silver and gold are stored in long form (station_id, year, month, ...):
with thousands of gauges a column per gauge is not workable. Publishing a
wide table for a short list of gauges is :func:`publish_wide`.

Load order. Feeds write the monthly table in ``load_order``. A month row
exists once any feed has written it, even with an empty value. A listed
patch can only fill a cell of a month row that exists when the patch runs,
i.e. one written by a feed whose load order is not later than the patched
gauge's own; feeds with equal load order all write before their patches run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.operators.anomaly import seasonal_zscore
from aforo.operators.constraints import check_primary_key, require_empty, row_violations
from aforo.operators.gapfill import patch_listed_gaps
from aforo.plans.climate import raw_daily_filled
from aforo.plans.feeds import export_feed, fielded_daily_monthly, monthly_lines_feed
from aforo.plans.quality import daily_line_problems
from aforo.sources.landing import landing_rows
from aforo.sources.storage import Warehouse, cut_lineage, new_work_dir
from aforo.sources.tables import (
    ALL_TABLES,
    FILL_BLANK_MONTHS,
    FILL_PATCH_LISTED,
    LAYOUT_DAILY_FIELDED,
    LAYOUT_DAILY_RAW,
    LAYOUT_EXPORT,
    LAYOUT_MONTHLY_RAW,
    LandedTables,
)
from aforo.sources.versions import VersionedTable

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
LAYERS = (BRONZE, SILVER, GOLD)
SILVER_TABLE = "flow_monthly"
GOLD_TABLE = "flow_monthly_anomalies"
WIDE_TABLE = "published_gauges"
KEY = ["station_id", "year", "month"]

# Fill rules whose listed 'patch' months are patched after the gauge's feed is written.
PATCHING_RULES = (FILL_BLANK_MONTHS, FILL_PATCH_LISTED)


def _warehouse(spark: SparkSession, warehouse: str | None) -> Warehouse:
    return Warehouse(spark, warehouse or new_work_dir(spark, "warehouse"))


def create_layers(spark: SparkSession, warehouse: Warehouse, names=LAYERS) -> list[str]:
    """Create the layer namespaces in the session catalog; safe to repeat."""
    for name in names:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION '{warehouse.root}/{name}'")
    return [r[0] for r in spark.sql("SHOW NAMESPACES").collect()]


def register_table(spark: SparkSession, warehouse: Warehouse, layer: str, table: str) -> None:
    """Expose a stored table to SQL as ``layer.table``."""
    spark.sql(f"DROP TABLE IF EXISTS {layer}.{table}")
    spark.sql(f"CREATE TABLE {layer}.{table} USING parquet LOCATION '{warehouse.path(layer, table)}'")


# ---------------------------------------------------------------- bronze


def land_bronze(t: LandedTables, warehouse: Warehouse) -> DataFrame:
    """Land both raw line feeds; each table is replaced in full, in order, and
    the first failure stops the load before later feeds are touched."""
    daily = t.daily_lines.select(F.lit("daily").alias("feed"), "source_file", "line_no", "raw_line")
    monthly = t.monthly_lines.select(F.lit("monthly").alias("feed"), "source_file", "line_no", "raw_line")
    warehouse.write(daily, BRONZE, "daily_lines")
    warehouse.write(monthly, BRONZE, "monthly_lines")
    return landing_rows(warehouse.read(BRONZE, "daily_lines"), warehouse.read(BRONZE, "monthly_lines"))


class StoredTables(LandedTables):
    """The input tables as stored in the bronze layer, so that later layers need nothing else."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, f"{warehouse.root}/{BRONZE}")
        self.warehouse = warehouse

    def read(self, name: str) -> DataFrame:
        return self.warehouse.read(BRONZE, name)


def land_all(t: LandedTables, warehouse: Warehouse) -> StoredTables:
    """Store every feed, the registry and the gap lists as delivered, in order, each replaced in full."""
    for name in ALL_TABLES:
        warehouse.write(t.read(name), BRONZE, name)
    return StoredTables(warehouse)


def bronze_landing_load(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Land the raw daily and monthly line files unchanged, replacing earlier loads."""
    return land_bronze(LandedTables(spark, folder), _warehouse(spark, warehouse))


# ---------------------------------------------------------------- silver


def feed_rows(t: LandedTables) -> DataFrame:
    """Every feed's monthly rows of registered gauges, before listed patches.

    Columns: station_id, year, month, monthly_value (NULL allowed for monthly
    files), imputed, load_order. Each gauge is read from the feed its layout
    names; the export appends listed months and raw daily blank-months gauges
    fill their all-blank months.
    """
    reg = t.gauge_stations
    orders = reg.select("station_id", "load_order")
    export = export_feed(
        t.hydro_export, reg.filter(F.col("layout") == LAYOUT_EXPORT), t.gap_periods, check_collisions=False
    )
    raw_codes = reg.filter(F.col("layout") == LAYOUT_DAILY_RAW).select("station_id", "station_code")
    raw = raw_daily_filled(t).join(raw_codes, "station_code", "inner").drop("station_code")
    fielded_codes = reg.filter(F.col("layout") == LAYOUT_DAILY_FIELDED).select("station_id", "station_code")
    fielded = (
        fielded_daily_monthly(t.daily_readings)
        .join(fielded_codes, "station_code", "inner")
        .select("station_id", "year", "month", "monthly_value", F.lit(False).alias("imputed"))
    )
    monthly = monthly_lines_feed(
        t.monthly_lines, reg.filter(F.col("layout") == LAYOUT_MONTHLY_RAW), check_key=False
    ).withColumn(
        "imputed", F.lit(False)
    )
    cols = ["station_id", "year", "month", "monthly_value", "imputed"]
    rows = export.select(*cols).unionByName(raw.select(*cols)).unionByName(fielded.select(*cols)).unionByName(
        monthly.select(*cols)
    )
    return rows.join(orders, "station_id", "inner")


def apply_listed_patches(
    rows: DataFrame, registry: DataFrame, gaps: DataFrame, rules: Sequence[str] | None = PATCHING_RULES
) -> DataFrame:
    """Patch listed empty cells of gauges with a fill rule of ``rules`` (any gauge, if None), in load order.

    A period exists for gauge g when some feed row of that month has a load
    order not later than g's. The set of periods is bounded by the calendar
    (at most twelve per year of record), whatever the number of gauges, so it
    is broadcast to the patch step.
    """
    patching = F.lit(True) if rules is None else F.col("fill_rule").isin(*rules)
    patchers = registry.filter(patching).select("station_id", "load_order")
    listed = gaps.filter(F.col("action") == "patch").select("station_id", "year", "month").join(
        patchers.select("station_id"), "station_id", "left_semi"
    )
    first_write = rows.groupBy("year", "month").agg(F.min("load_order").alias("_first_order"))
    existing = (
        listed.join(patchers, "station_id", "inner")
        .join(F.broadcast(first_write), ["year", "month"], "inner")
        .filter(F.col("_first_order") <= F.col("load_order"))
        .select("station_id", "year", "month")
    )
    own = rows.join(patchers.select("station_id"), "station_id", "left_semi").select(
        "station_id", "year", "month", "monthly_value", "imputed"
    )
    patched = patch_listed_gaps(own, listed, ["station_id"], existing)
    others = rows.join(patchers.select("station_id"), "station_id", "left_anti").select(
        "station_id", "year", "month", "monthly_value", "imputed"
    )
    return others.unionByName(patched)


def build_silver(t: LandedTables, rules: Sequence[str] | None = PATCHING_RULES) -> DataFrame:
    """The monthly table in long form: station_id, year, month, monthly_value, imputed.

    The feeds are read, parsed and averaged once; their monthly rows (one per
    gauge and month, small next to the readings) are checkpointed in few even parts, and the key
    check, the patches and the row checks run on that copy. One key check on
    the union catches both listed appends of observed months and repeated
    monthly-file lines. Raises when a gauge-month is written twice (a listed append that was also
    observed, two monthly-file lines in one month) or a row breaks the
    NOT NULL / month-range checks.
    """
    rows = cut_lineage(feed_rows(t).hint("rebalance", "station_id"))
    check_primary_key(rows, KEY, "monthly table")
    silver = cut_lineage(apply_listed_patches(rows, t.gauge_stations, t.gap_periods, rules).hint("rebalance", "station_id"))
    require_empty(row_violations(silver, not_null=KEY), "monthly table row checks")
    return silver


def store_silver(t: LandedTables, warehouse: Warehouse, rules: Sequence[str] | None = PATCHING_RULES) -> DataFrame:
    silver = build_silver(t, rules)
    return warehouse.write(silver, SILVER, SILVER_TABLE)


def silver_monthly_build(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Build and store the monthly table of all gauges; returns the stored table."""
    return store_silver(LandedTables(spark, folder), _warehouse(spark, warehouse))


def listed_gap_patch(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rows of blank-months gauges after filling their listed empty cells
    with the gauge's calendar-month climatology where the month row exists."""
    t = LandedTables(spark, folder)
    rows = feed_rows(t)
    reg = t.gauge_stations.filter(F.col("fill_rule") == FILL_BLANK_MONTHS)
    return apply_listed_patches(rows, reg, t.gap_periods).join(reg.select("station_id"), "station_id", "left_semi")


def single_gap_patch(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rows of fielded-feed gauges with the patch-listed rule after filling
    their listed months with the mean of that calendar month, where the month
    row exists (a patch list of one month is the single-gap case).

    The monthly table is stored without patches first; the patched months are then
    written to it by key, which touches only their years."""
    t = LandedTables(spark, folder)
    rows = cut_lineage(feed_rows(t))
    reg = t.gauge_stations.filter((F.col("fill_rule") == FILL_PATCH_LISTED) & (F.col("layout") == LAYOUT_DAILY_FIELDED))
    table = VersionedTable(spark, f"{new_work_dir(spark, SILVER)}/{SILVER_TABLE}", KEY, ["year"])
    stored = table.replace(rows.drop("load_order"))
    patched = apply_listed_patches(rows, reg, t.gap_periods).join(reg.select("station_id"), "station_id", "left_semi")
    changed = cut_lineage(patched.filter("imputed").join(stored.filter("imputed").select(*KEY), KEY, "left_anti"))
    return table.upsert(changed, ["monthly_value", "imputed"]).join(reg.select("station_id"), "station_id", "left_semi")


# ---------------------------------------------------------------- gold


def build_gold(silver: DataFrame) -> DataFrame:
    """Anomalies of every valued silver row: station_id, year, month,
    monthly_value, imputed, anomaly. Filled values count in the statistics."""
    valued = silver.filter(F.col("monthly_value").isNotNull())
    return seasonal_zscore(valued, ["station_id"], out="anomaly").select(
        "station_id", "year", "month", "monthly_value", "imputed", "anomaly"
    )


def store_gold(warehouse: Warehouse) -> DataFrame:
    gold = build_gold(warehouse.read(SILVER, SILVER_TABLE))
    check_primary_key(gold, KEY, "anomaly table")
    require_empty(row_violations(gold, not_null=KEY), "anomaly table row checks")
    return warehouse.write(gold, GOLD, GOLD_TABLE)


def gold_anomaly_build(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Build silver, then store the anomaly table from the stored silver table."""
    wh = _warehouse(spark, warehouse)
    store_silver(LandedTables(spark, folder), wh)
    return store_gold(wh)


def run_all_layers(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Create layers, land all feeds, build and store silver and gold from what was landed.

    Keys are checked before each write; every table is replaced in full, so
    running it again over the same input gives the same tables. Malformed daily
    lines stop the build before anything is written, so earlier loads stay.
    """
    wh = _warehouse(spark, warehouse)
    t = LandedTables(spark, folder)
    require_empty(daily_line_problems(t.daily_lines), "malformed raw daily lines")
    create_layers(spark, wh)
    store_silver(land_all(t, wh), wh)
    gold = store_gold(wh)
    for layer, table in (*((BRONZE, name) for name in ALL_TABLES), (SILVER, SILVER_TABLE), (GOLD, GOLD_TABLE)):
        register_table(spark, wh, layer, table)
    return gold


def warehouse_from_landing(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Land all tables, then build every gauge's monthly values and anomalies from stored tables alone.

    Unlike :func:`run_all_layers`, listed patches apply to every gauge, whatever its fill rule. Returns station_id, year,
    month, monthly_value, imputed and zscore; empty monthly values stay, without a score.
    """
    wh = _warehouse(spark, warehouse)
    silver = store_silver(land_all(LandedTables(spark, folder), wh), wh, rules=None)
    scores = store_gold(wh).select(*KEY, F.col("anomaly").alias("zscore"))
    return silver.join(scores, KEY, "left").select(*KEY, "monthly_value", "imputed", "zscore")


# ---------------------------------------------------------------- wide publication

# Codes of the gauges that are published side by side by default: one of each feed.
PUBLISHED_GAUGES = ("15017010", "15023040", "15031120", "21000004")


def publish_wide(gold: DataFrame, silver: DataFrame, registry: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Monthly values and anomalies of a named list of gauges side by side.

    Returns year, month and, for the gauge at place N of ``codes``, gN_value and gN_anomaly. There is a row for each
    month in which any of them has a value. A code that isn't registered keeps its columns, all null.
    """
    names = {code: f"g{place}" for place, code in enumerate(codes, 1)}
    listed = registry.filter(F.col("station_code").isin(*codes)).select("station_id", "station_code")
    cells = silver.filter("monthly_value IS NOT NULL").join(F.broadcast(listed), "station_id")
    cells = cells.select(*KEY, "station_code", "monthly_value").join(gold.select(*KEY, "anomaly"), KEY, "left")
    wide = cells.groupBy("year", "month").pivot("station_code", list(codes))
    wide = wide.agg(F.max("monthly_value").alias("value"), F.max("anomaly").alias("anomaly"))
    return wide.select(
        "year", "month", *[F.col(f"{code}_{kind}").alias(f"{name}_{kind}") for code, name in names.items() for kind in ("value", "anomaly")]
    )


def gold_wide_publication(
    spark: SparkSession, folder: str, warehouse: str | None = None, codes: Sequence[str] = PUBLISHED_GAUGES
) -> DataFrame:
    """Build the layers and store monthly values and anomalies of the listed gauges side by side, one row per month."""
    wh, t = _warehouse(spark, warehouse), LandedTables(spark, folder)
    silver = store_silver(t, wh, rules=None)
    wide = cut_lineage(publish_wide(store_gold(wh), silver, t.gauge_stations, codes))
    return VersionedTable(spark, wh.path(GOLD, WIDE_TABLE), ["year", "month"]).replace(wide)
