"""File snapshots and landing zones: headed CSV per run date, Parquet per run date, JSON Lines
per day, and a profile of landed files."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import checkpoint_root


def csv_snapshot(df: DataFrame, root: str, partition: str = "run_date") -> None:
    """Write headed CSV, one folder per value of ``partition``; reruns replace only those folders."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .partitionBy(partition)
        .csv(root)
    )


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read headed CSV with a declared schema (no inference)."""
    return spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)


def parquet_snapshot(df: DataFrame, root: str, run_date: dt.date) -> str:
    """Write ``df`` as Parquet under ``<root>/run_date=<run_date>``, replacing that run only."""
    path = f"{root.rstrip('/')}/run_date={run_date.isoformat()}"
    df.write.mode("overwrite").parquet(path)
    return path


# Timestamps in landed JSON keep microseconds and the UTC offset.
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def json_landing(df: DataFrame, root: str, partitions: list[str]) -> None:
    """Write JSON Lines partitioned by ``partitions``, replacing only the partitions present."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("timestampFormat", JSON_TIMESTAMP)
        .partitionBy(*partitions)
        .json(root)
    )


def file_profile(spark: SparkSession, path: str, fmt: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Size, row count and column count of every data file under ``path``.

    Rows are counted by a grouped count over the file metadata column, so each file is read
    by the tasks that scan it and nothing is listed on the driver.
    """
    reader = spark.read.format(fmt).option("recursiveFileLookup", True)  # folder names are no columns
    if fmt == "csv":
        reader = reader.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    data_columns = [c for c in df.columns]
    return (
        df.select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size"))
        .groupBy("file_path", "file_size")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "file_path",
            F.lit(fmt).alias("format"),
            F.col("file_size").cast("bigint").alias("file_size"),
            "rows",
            F.lit(len(data_columns)).alias("columns"),
        )
    )


def json_scan(spark: SparkSession, path: str, schema: T.StructType | str, multi_line: bool = False) -> DataFrame:
    """Read JSON with a declared schema; malformed records land in ``_corrupt_record``.

    JSON Lines by default; ``multi_line`` reads files that each hold one document, such as an
    indented array.
    """
    return (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("multiLine", multi_line)
        .option("timestampFormat", JSON_TIMESTAMP)
        .json(path)
    )


def json_to_parquet(spark: SparkSession, source: str, target: str, multi_line: bool = False) -> DataFrame:
    """Convert JSON to Parquet with an inferred schema, replacing ``target``."""
    df = spark.read.option("multiLine", multi_line).json(source)
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def table_scan(spark: SparkSession, table: str, columns: list[str], jdbc: dict[str, str] | None = None) -> DataFrame:
    """Chosen columns of a catalog table, or of a database table over JDBC when ``jdbc`` holds
    the connection options (url, user, password, and partitionColumn/lowerBound/upperBound/
    numPartitions for a parallel read)."""
    if jdbc is None:
        return spark.table(table).select(*columns)
    return spark.read.format("jdbc").options(dbtable=table, **jdbc).load().select(*columns)


def table_append(df: DataFrame, table: str, path: str | None = None, batch_rows: int = 50_000,
                 jdbc: dict[str, str] | None = None) -> None:
    """Append to a catalog table, which the first call creates (over the Parquet files under ``path``,
    if given), or, with ``jdbc`` options, to a database table in batches of ``batch_rows``. No key
    check is made."""
    if jdbc is not None:
        df.write.format("jdbc").mode("append").options(dbtable=table, batchsize=str(batch_rows), **jdbc).save()
        return
    catalog = df.sparkSession.catalog
    if path is not None and not catalog.tableExists(table):
        catalog.createTable(table, path=path, source="parquet", schema=df.schema)
    df.write.mode("append").format("parquet").saveAsTable(table)


def record_run(df: DataFrame, table: str) -> DataFrame:
    """Append ``df`` to a stored table as one run and return the rows of this run, as stored.

    The table lies in the session's shared folder and keeps the rows of all runs, also those of
    earlier sessions; ``run_id`` tells them apart.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex
    table_append(df.withColumn("run_id", F.lit(run)), table, f"{checkpoint_root(spark)}/tidemark/tables/{table}")
    return table_scan(spark, table, [*df.columns, "run_id"]).where(F.col("run_id") == run).select(*df.columns)
