"""Table maintenance, inspection, sampling and graph jobs over a folder of portal tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.functions.columns import day_start_ms
from gatelog.functions.sql_functions import PORTAL_HELPERS_QUERY, register_functions
from gatelog.operators import funnels, graph, tables_ops, visits
from gatelog.session import scratch_path
from gatelog.sources.tables import read_avro, read_day_range, read_table, table_path, write_avro
from gatelog.sources.writers import publish_snapshot, read_snapshot, replace_where, store_partitions


def scan_day_range(spark: SparkSession, data_dir: str, start: str = "20251001", end: str = "20251031") -> DataFrame:
    """Funnel rows of landing days start..end (inclusive), selected by ``dat`` only."""
    return read_day_range(spark, table_path(data_dir, "login_flow"), start, end)


def _extract(spark, data_dir, name, columns, day, table_root):
    begin = day_start_ms(day)
    rows = tables_ops.extract_range(read_table(spark, data_dir, name), columns, begin, begin + 86_400_000)
    return store_partitions(rows, table_root, f"{name}-landing", "dat").where(F.col("dat") == day.replace("-", ""))


def extract_login_flow_day(spark: SparkSession, data_dir: str, day: str = "20251015",
                           table_root: str | None = None) -> DataFrame:
    """Extract one local day of the funnel source into its ``dat`` partition; other partitions stay."""
    return _extract(spark, data_dir, "login_flow", tables_ops.LOGIN_FLOW_COLUMNS, day, table_root)


def extract_auth_flow_day(spark: SparkSession, data_dir: str, day: str = "20251015",
                          table_root: str | None = None) -> DataFrame:
    return _extract(spark, data_dir, "auth_flow", tables_ops.AUTH_FLOW_COLUMNS, day, table_root)


def replace_day_slice(spark: SparkSession, data_dir: str, day: str = "20251031", before: str = "20251101",
                      table_root: str | None = None) -> DataFrame:
    """Recompute one day of the daily funnel report and swap it into the stored table.

    The report (days before ``before``) is published as a snapshot, the day's
    slice replaces its rows, and the result is published as the next
    version with one rename.
    """
    flow = read_table(spark, data_dir, "login_flow")
    root = table_root or scratch_path(spark, "daily-funnel-report")
    if read_snapshot(spark, root) is None:
        publish_snapshot(funnels.daily_login_funnel(flow.where(F.col("dat") < before)), root)
    target = read_snapshot(spark, root)
    slice_ = funnels.daily_login_funnel(flow.where(F.col("dat") == day))
    publish_snapshot(replace_where(target, slice_, F.col("dat") == day), root)
    return read_snapshot(spark, root)


def cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gateway directory rows -> versioned cells -> rows again, the newest cell of each column winning."""
    gw = read_table(spark, data_dir, "gateways").withColumn("__version", F.monotonically_increasing_id())
    quals = ["hospital_id", "supplier_id", "gw_is_work"]
    cells = tables_ops.rows_to_cells(gw, "gw_id", quals, "__version")
    return tables_ops.cells_to_rows(cells, "gw_id", quals)


def avro_round_trip(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the funnel log as Avro and read it back through a narrower reader schema."""
    path = out_path or scratch_path(spark, "login-flow-avro")
    write_avro(read_table(spark, data_dir, "login_flow"), path)
    reader_schema = """{"type": "record", "name": "topLevelRecord", "fields": [
      {"name": "logtype", "type": ["string", "null"]}, {"name": "hosid", "type": ["string", "null"]},
      {"name": "usermac", "type": ["string", "null"]}, {"name": "logtime", "type": ["long", "null"]},
      {"name": "dat", "type": ["string", "null"]}]}"""
    return read_avro(spark, path, reader_schema)


def sample_login_rows(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    rows = read_table(spark, data_dir, "login_flow").select("logtype", "hosid", "usermac", "logtime", "dat")
    return tables_ops.sample_rows(rows, fraction, seed)


def stratified_sample_by_site(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    rows = read_table(spark, data_dir, "login_flow")
    sampled = tables_ops.stratified_sample(rows, "hosid", {"121": 0.5}, 0.1, seed)
    return tables_ops.sample_shares(rows, sampled, "hosid")


def stratified_sample_with_replacement(spark: SparkSession, data_dir: str, rate: float = 0.1, seed: int = 7) -> DataFrame:
    """What a sample with replacement of the funnel log draws from each site."""
    return tables_ops.drawn_shares(read_table(spark, data_dir, "login_flow"), "hosid", rate, seed)


def site_day_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables_ops.site_day_overview(read_table(spark, data_dir, "login_flow"),
                                        read_table(spark, data_dir, "auth_flow"),
                                        read_table(spark, data_dir, "ad_loads"))


def random_table(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """As many N(0,1) draws as the funnel log has rows."""
    n = read_table(spark, data_dir, "login_flow").count()
    return tables_ops.random_table(spark, n, seed)


def portal_sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the portal helpers and run a SQL query over both login tables with them."""
    register_functions(spark)
    read_table(spark, data_dir, "login_flow").createOrReplaceTempView("login_flow")
    read_table(spark, data_dir, "login_log").createOrReplaceTempView("login_log")
    return spark.sql(PORTAL_HELPERS_QUERY)


def page_rank(spark: SparkSession, data_dir: str, iterations: int = 10) -> DataFrame:
    from gatelog.operators.clickstream import page_links
    return graph.page_rank(page_links(read_table(spark, data_dir, "portal_messages")), iterations)


def transitive_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.transitive_closure(visits.gateway_moves(read_table(spark, data_dir, "login_flow")))
