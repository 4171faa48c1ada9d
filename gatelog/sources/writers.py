"""Writers: Parquet and text sinks, day-partitioned tables and report tables.

Nothing here deletes data.  Plain writers fail if their target exists.  Tables
that are replaced over time are written to a folder of their own first and
then renamed into place, so readers never see a half-written table:

* Report tables (funnels, user status) are a folder of numbered versions;
  readers take the highest.
* Day tables have Spark's usual ``dat=20251015`` folders.  A replacement counts
  as soon as all of its partitions are written, which one rename of their folder
  states.  Then they take their places one by one.  ``read_partitions`` reads
  those that are still on their way where they are, so a run that is stopped at
  any point leaves every day readable, and the next run goes on with it.
  Readers that list the folder themselves miss a day between two renames.  A
  replaced partition is kept below ``_replaced``, which Spark does not read.
  One run at a time may write to a table.

Pruning old versions is left to the table's owner.  The renames are atomic on
HDFS and local disks.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatelog.session import scratch_path
from gatelog.sources.tables import read_delimited, read_text_lines, split_literal


# --------------------------------------------------------------------------
# plain sinks
# --------------------------------------------------------------------------

def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    """Write files of about the session's advisory partition size; a hot partition value gets several."""
    writer = df.hint("rebalance", *partition_by).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def delimited_value(df: DataFrame, sep: str = "\t", columns: Sequence[str] | None = None) -> Column:
    """One text line per row: the columns as text joined by ``sep``, NULL written as ''."""
    cols = columns or df.columns
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def _escapes(sep: str) -> list[tuple[str, str]]:
    return [("\n", "\\n"), ("\r", "\\r"), (sep, "\\t")]


def write_delimited(df: DataFrame, path: str, sep: str = "\t", mode: str = "errorifexists") -> None:
    """Headerless delimited text (tab by default), one line for each row.

    NULL is ``\\N``.  Line breaks, separators and backslashes in a value are
    written as ``\\n``, ``\\r``, ``\\t`` and ``\\\\``.
    """
    fields = []
    for name in df.columns:
        field = F.col(name).cast("string")
        for plain, mark in [("\\", "\\\\"), *_escapes(sep)]:
            field = F.replace(field, F.lit(plain), F.lit(mark))
        fields.append(F.coalesce(field, F.lit("\\N")))
    df.select(F.concat_ws(sep, *fields).alias("value")).hint("rebalance").write.mode(mode).text(path)


def read_written_text(spark: SparkSession, path: str, schema: StructType, sep: str = "\t") -> DataFrame:
    """The rows of text that ``write_delimited`` wrote, with the types of ``schema``."""
    def plain(part: Column) -> Column:
        for char, mark in _escapes(sep):
            part = F.replace(part, F.lit(mark), F.lit(char))
        return part

    rows = read_delimited(read_text_lines(spark, path), schema.names, sep)
    return rows.select(*[
        F.when(F.col(f.name) != "\\N", F.array_join(F.transform(split_literal(f.name, "\\\\"), plain), "\\"))
        .cast(f.dataType).alias(f.name) for f in schema])


# --------------------------------------------------------------------------
# report-table semantics as DataFrame operations
# --------------------------------------------------------------------------

def replace_where(target: DataFrame, replacement: DataFrame, predicate: Column) -> DataFrame:
    """Rows of ``target`` where ``predicate`` is not true, plus ``replacement``.

    An empty replacement leaves the target unchanged (the slice is only
    removed when there is something to put in its place), matching a
    delete-then-insert that is skipped for an empty day.
    """
    has_rows = replacement.limit(1).count() > 0
    if not has_rows:
        return target
    kept = target.where(~F.coalesce(predicate, F.lit(False)))
    return kept.unionByName(replacement.select(*target.columns))


def replace_days(target: DataFrame, fresh: DataFrame, key: str = "dat") -> DataFrame:
    """Replace every ``key`` value present in ``fresh``; other values of ``target`` stay.

    A left-anti join against the distinct keys of ``fresh`` keeps the work
    distributed; an empty ``fresh`` leaves the target as it is.
    """
    kept = target.join(fresh.select(key).distinct(), key, "left_anti")
    return kept.unionByName(fresh.select(*target.columns))


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str],
           columns: Sequence[str] | None = None) -> DataFrame:
    """Insert new keys and update only ``columns`` (default: all non-key columns of ``updates``).

    Target columns absent from ``updates`` keep their value for existing keys
    and are NULL for inserted keys.  Keys are compared null-safely.
    """
    keys = list(keys)
    upd_cols = list(columns) if columns is not None else [c for c in updates.columns if c not in keys]
    t = target.withColumn("__in_target", F.lit(True)).alias("t")
    u = updates.select(*keys, *upd_cols).withColumn("__in_update", F.lit(True)).alias("u")
    cond = [F.col(f"t.{k}").eqNullSafe(F.col(f"u.{k}")) for k in keys]
    joined = t.join(u, cond, "full_outer")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.when(F.col("t.__in_target"), F.col(f"t.{c}")).otherwise(F.col(f"u.{c}")).alias(c))
        elif c in upd_cols:
            out.append(F.when(F.col("u.__in_update"), F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(*out)


# --------------------------------------------------------------------------
# tables that are replaced over time
# --------------------------------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a name that is free."""
    fs, jtarget = _fs(spark, target)
    fs.mkdirs(jtarget.getParent())
    if fs.exists(jtarget) or not fs.rename(_fs(spark, source)[1], jtarget):
        raise OSError(f"cannot move {source} to {target}")


def _folders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(jroot) if status.isDirectory()]
    return sorted(name for name in names if name.startswith(prefix))


def current_snapshot(spark: SparkSession, table_root: str) -> str | None:
    """Folder of the newest version of a report table, or None."""
    versions = _folders(spark, table_root, "version-")
    return f"{table_root.rstrip('/')}/{versions[-1]}" if versions else None


def read_snapshot(spark: SparkSession, table_root: str) -> DataFrame | None:
    folder = current_snapshot(spark, table_root)
    return None if folder is None else spark.read.parquet(folder)


def _publish(spark: SparkSession, table_root: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder, then make it the table's newest version."""
    root, mark = table_root.rstrip("/"), uuid.uuid4().hex
    write(f"{root}/_unfinished-{mark}")
    newest = current_snapshot(spark, root)
    number = int(newest.rsplit("/", 1)[1].split("-")[1]) + 1 if newest else 1
    folder = f"{root}/version-{number:012d}-{mark}"
    _rename(spark, f"{root}/_unfinished-{mark}", folder)
    return folder


def publish_snapshot(df: DataFrame, table_root: str) -> str:
    """Replace a report table by ``df``, which may be computed from the version before."""
    return _publish(df.sparkSession, table_root, lambda folder: write_parquet(df, folder))


def _ready(spark: SparkSession, root: str) -> list[str]:
    """Folders with complete partitions that are not all in their places."""
    return [f"{root}/{name}" for name in _folders(spark, root, "_ready-")]


def _settle(spark: SparkSession, root: str, prefix: str) -> None:
    """Move partitions that are ready to their places; a run that was stopped here can be repeated."""
    for folder in _ready(spark, root):
        replaced = f"{root}/_replaced/{folder.rsplit('-', 1)[1]}"
        for name in _folders(spark, folder, prefix):
            fs, current = _fs(spark, f"{root}/{name}")
            if fs.exists(current):
                _rename(spark, f"{root}/{name}", f"{replaced}/{name}")
            _rename(spark, f"{folder}/{name}", f"{root}/{name}")
        _rename(spark, folder, f"{replaced}/_settled")


def publish_partitions(df: DataFrame, table_root: str, partition_col: str = "dat") -> list[str]:
    """Replace the partitions that ``df`` has rows for; the others stay as they are.

    An empty ``df`` changes nothing, and a rerun gives the same partitions.
    Returns the values whose partitions were replaced.
    """
    spark, root, mark, prefix = df.sparkSession, table_root.rstrip("/"), uuid.uuid4().hex, f"{partition_col}="
    write_parquet(df, f"{root}/_unfinished-{mark}", partition_by=[partition_col])
    touched = _folders(spark, f"{root}/_unfinished-{mark}", prefix)
    _settle(spark, root, prefix)
    if touched:
        _rename(spark, f"{root}/_unfinished-{mark}", f"{root}/_ready-{mark}")
        _settle(spark, root, prefix)
    return [name[len(prefix):] for name in touched]


def read_partitions(spark: SparkSession, table_root: str, partition_col: str = "dat",
                    schema: StructType | None = None) -> DataFrame | None:
    """A day table, or None while it has no partition; ``schema`` sets the order and types of its columns."""
    root, prefix = table_root.rstrip("/"), f"{partition_col}="
    folders = {name: root for name in _folders(spark, root, prefix)}
    for ready in _ready(spark, root):
        folders |= dict.fromkeys(_folders(spark, ready, prefix), ready)
    reader = spark.read if schema is None else spark.read.schema(schema)
    parts = [reader.option("basePath", base).parquet(*[f"{base}/{name}" for name in folders if folders[name] == base])
             for base in sorted(set(folders.values()))]
    if not parts:
        return None
    table = reduce(DataFrame.unionByName, parts)
    return table if schema is None else table.select(*schema.names)


# Each of these stores the result of a job and returns the table as it then is.
# Without a path the table is a new one in the session's scratch folder.

def store_table(df: DataFrame, table_root: str | None, name: str) -> DataFrame:
    """Replace the whole table."""
    return df.sparkSession.read.parquet(publish_snapshot(df, table_root or scratch_path(df.sparkSession, name)))


def store_text(df: DataFrame, table_root: str | None, name: str) -> DataFrame:
    """Replace the whole table, kept as tab-separated text without header."""
    spark = df.sparkSession
    folder = _publish(spark, table_root or scratch_path(spark, name), lambda path: write_delimited(df, path))
    return read_written_text(spark, folder, df.schema)


def store_partitions(df: DataFrame, table_root: str | None, name: str, partition_col: str) -> DataFrame:
    """Replace the partitions that ``df`` has rows for."""
    spark = df.sparkSession
    root = table_root or scratch_path(spark, name)
    publish_partitions(df, root, partition_col)
    stored = read_partitions(spark, root, partition_col, df.schema)
    return spark.createDataFrame([], df.schema) if stored is None else stored


def store_upserts(df: DataFrame, table_root: str | None, name: str, keys: Sequence[str]) -> DataFrame:
    """Insert new keys and update the columns of existing ones."""
    root = table_root or scratch_path(df.sparkSession, name)
    current = read_snapshot(df.sparkSession, root)
    return store_table(df if current is None else upsert(current, df, keys), root, name)


def store_days(df: DataFrame, table_root: str | None, name: str, key: str = "dat") -> DataFrame:
    """Replace the rows of the days in ``df``."""
    root = table_root or scratch_path(df.sparkSession, name)
    current = read_snapshot(df.sparkSession, root)
    return store_table(df if current is None else replace_days(current, df, key), root, name)


# --------------------------------------------------------------------------
# JDBC report tables
# --------------------------------------------------------------------------

def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None,
               truncate: bool = True, batch_size: int = 10_000, partitions: int | None = None) -> None:
    """Bulk-write a DataFrame into a database table.

    ``overwrite`` truncates and reloads the table (keeping its definition)
    unless ``truncate`` is False.  Each task writes its partition through its
    own connection in batches; ``partitions`` caps the number of concurrent
    connections.
    """
    out = df.coalesce(partitions) if partitions else df
    writer = (out.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).option("truncate", str(truncate).lower()))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def merge_statement(table: str, staging: str, keys: Sequence[str], columns: Sequence[str],
                    dialect: str = "ansi") -> str:
    """SQL that merges ``staging`` into ``table``: update ``columns`` of matching keys, insert the rest."""
    def q(c):
        return f'"{c}"'
    if dialect == "mysql":
        cols = list(keys) + list(columns)
        updates = ", ".join(f"`{c}` = VALUES(`{c}`)" for c in columns)
        return (f"INSERT INTO {table} ({', '.join(f'`{c}`' for c in cols)}) "
                f"SELECT {', '.join(f'`{c}`' for c in cols)} FROM {staging} ON DUPLICATE KEY UPDATE {updates}")
    on = " AND ".join(f"t.{q(k)} = s.{q(k)}" for k in keys)
    sets = ", ".join(f"{q(c)} = s.{q(c)}" for c in columns)
    cols = list(keys) + list(columns)
    return (f"MERGE INTO {table} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(q(c) for c in cols)}) "
            f"VALUES ({', '.join('s.' + q(c) for c in cols)})")


def upsert_jdbc(df: DataFrame, url: str, table: str, keys: Sequence[str], properties: dict | None = None,
                dialect: str = "ansi") -> None:
    """Insert new keys and update only the DataFrame's non-key columns of existing rows, in the database.

    The rows are bulk-loaded in parallel into a staging table; one MERGE then
    runs inside the database in a single transaction, so the data never
    passes through the driver.
    """
    spark = df.sparkSession
    staging = f"{table}_staging_{uuid.uuid4().hex[:8]}"
    write_jdbc(df, url, staging, mode="errorifexists", properties=properties)
    columns = [c for c in df.columns if c not in keys]
    props = spark._jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, str(v))
    conn = spark._jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(merge_statement(table, staging, keys, columns, dialect))
        stmt.executeUpdate(f"DROP TABLE {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
