"""Readers for the portal's landed data.

* Parquet tables, optionally selected by landing day (``dat``).
* Delimited text lines split positionally, keeping lines with the declared
  field count.
* JSON lines with an inferred schema, Avro with an optional reader schema,
  and JDBC queries.

All readers return lazy DataFrames, so column pruning and the day filter reach
the Parquet scan.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One named Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_day_range(spark: SparkSession, path: str, start: str, end: str,
                   day_col: str = "dat") -> DataFrame:
    """Rows of a day-partitioned Parquet table with start <= day <= end (yyyyMMdd, inclusive).

    The filter is on the partition column only; with ``dat=`` folders Spark
    prunes whole partitions, and with a ``dat`` column it is pushed to the
    Parquet row-group statistics.
    """
    return spark.read.parquet(path).where(F.col(day_col).between(F.lit(start), F.lit(end)))


# --------------------------------------------------------------------------
# delimited text
# --------------------------------------------------------------------------

def split_literal(c: Column | str, sep: str) -> Column:
    """Split on a literal separator, keeping empty (also trailing) fields."""
    column = F.col(c) if isinstance(c, str) else c
    return F.split(column, "\\Q" + sep + "\\E", -1)


def with_fields(lines: DataFrame, line_col: str = "line", sep: str = "\t",
                fields_col: str = "fields", count_col: str = "n_fields") -> DataFrame:
    """Add the split field array and its size to a table of text lines."""
    return (lines.withColumn(fields_col, split_literal(line_col, sep))
            .withColumn(count_col, F.size(F.col(fields_col))))


def project_fields(fields: Column | str, names: Sequence[str]) -> list[Column]:
    """Positional field projection: field i becomes column names[i]."""
    arr = F.col(fields) if isinstance(fields, str) else fields
    return [arr.getItem(i).alias(n) for i, n in enumerate(names)]


def read_delimited(lines: DataFrame, names: Sequence[str], sep: str = "\t",
                   line_col: str = "line") -> DataFrame:
    """Lines with exactly len(names) fields, projected to string columns."""
    split = with_fields(lines, line_col, sep)
    return (split.where(F.col("n_fields") == len(names))
            .select(*project_fields("fields", names)))


def read_text_lines(spark: SparkSession, paths) -> DataFrame:
    """Text files (globs or a list of paths) as a single ``line`` column."""
    return spark.read.text(paths).withColumnRenamed("value", "line")


# --------------------------------------------------------------------------
# JSON, Avro, JDBC
# --------------------------------------------------------------------------

def read_json_lines(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """JSON documents, one per line, with an inferred (or given) schema; malformed lines are dropped."""
    reader = spark.read.option("mode", "DROPMALFORMED")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_avro(spark: SparkSession, path: str, reader_schema: str | None = None) -> DataFrame:
    """Avro files, optionally projected through an Avro reader schema (JSON text)."""
    reader = spark.read.format(AVRO_FORMAT)
    if reader_schema is not None:
        reader = reader.option("avroSchema", reader_schema)
    return reader.load(path)


def write_avro(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).format(AVRO_FORMAT).save(path)


def read_jdbc(spark: SparkSession, url: str, query: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Any SQL query of a database as a table.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries in parallel instead of one single-connection scan.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) q")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", num_partitions or 8))
    return reader.load()


# --------------------------------------------------------------------------
# labelled feature files
# --------------------------------------------------------------------------

FEATURE_LAYOUTS = ("libsvm", "space", "tab_comma", "comma_tab")


def read_features(spark: SparkSession, path: str, layout: str = "libsvm", num_features: int | None = None) -> DataFrame:
    """(label, features) from labelled vector files; a label of -1 becomes 0.

    Layouts: ``libsvm`` (index:value pairs), ``space`` (label then values,
    space separated), ``tab_comma`` (``label<TAB>v1,v2,...``) and
    ``comma_tab`` (``label,v1<TAB>v2<TAB>...``).  Malformed numbers give NULL
    entries and such rows are dropped.
    """
    from pyspark.ml.functions import array_to_vector
    if layout == "libsvm":
        reader = spark.read.format("libsvm")
        if num_features:
            reader = reader.option("numFeatures", num_features)
        raw = reader.load(path)
        label = F.col("label")
        return raw.select(F.when(label == -1, F.lit(0.0)).otherwise(label).alias("label"), "features")
    lines = spark.read.text(path).select(F.trim("value").alias("v")).where(F.col("v") != "")
    if layout == "space":
        parts = F.split("v", " +")
        label, values = parts.getItem(0), F.slice(parts, 2, F.size(parts))
    elif layout == "tab_comma":
        label = F.substring_index("v", "\t", 1)
        values = split_literal(F.substring_index("v", "\t", -1), ",")
    elif layout == "comma_tab":
        label = F.substring_index("v", ",", 1)
        values = split_literal(F.expr("substr(v, instr(v, ',') + 1)"), "\t")
    else:
        raise ValueError(f"unknown layout {layout!r}; expected one of {FEATURE_LAYOUTS}")
    nums = F.transform(values, lambda x: F.trim(x).try_cast("double"))
    lab = F.trim(label).try_cast("double")
    rows = lines.select(F.when(lab == -1, F.lit(0.0)).otherwise(lab).alias("label"), nums.alias("__x"))
    rows = rows.where(F.col("label").isNotNull() & ~F.exists("__x", lambda x: x.isNull()))
    return rows.select("label", array_to_vector("__x").alias("features"))


def union_sources(frames: Sequence[DataFrame], mappings: Sequence[dict]) -> DataFrame:
    """Align differently shaped exports to one layout and concatenate them, keeping duplicates.

    Each mapping is {output column: source column name or Column}; columns a
    mapping leaves out are NULL.
    """
    out = None
    for frame, mapping in zip(frames, mappings):
        cols = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()]
        part = frame.select(*cols)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out
