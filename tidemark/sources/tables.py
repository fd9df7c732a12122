"""The raw input tables and their declared schemas.

Each raw table is one Parquet dataset ``<root>/<name>.parquet``. ``read_table`` reads it with
the declared column types and only the columns asked for, so the scan prunes columns and
receives pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARTICLE = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("publishedAt", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("source", T.StructType([T.StructField("name", T.StringType())])),
    ]
)

SCHEMAS: dict[str, str] = {
    # price-tick topic dump, one row per delivered record
    "tick_messages": "msg_offset bigint, topic string, msg_partition int, msg_key string, value string, msg_time timestamp",
    # four-hour asset bars as landed in daily snapshots
    "bar_snapshots": "run_date date, raw_date string, source_name string, ticker_symbol string, "
    "open_price double, close_price double, volume bigint, ingestion_timestamp string",
    # hourly stock-index bars
    "index_bars": "index_symbol string, run_date date, date string, index_price double, index_volume bigint",
    # monthly policy rates, per snapshot
    "policy_rates": "run_date date, rate_code string, rate_month date, rate double",
    # vendor daily and minute bars
    "daily_bars": "symbol string, bar_date timestamp_ntz, open double, high double, low double, close double, volume double",
    "minute_bars": "symbol string, bar_time timestamp_ntz, open double, high double, low double, close double, volume double",
    # news search responses and the news topic dump
    "news_pages": "response_id bigint, fetched_at timestamp, query string, language string, page int, status string, "
    "total_results int, articles array<struct<title:string,description:string,content:string,publishedAt:string,"
    "url:string,source:struct<name:string>>>",
    "news_messages": "msg_offset bigint, msg_time timestamp, value string",
    # captured language-model replies
    "model_replies": "reply_id bigint, article_url string, requested_at timestamp, http_status int, body string",
    # forecaster run registry
    "model_runs": "run_id string, experiment_id string, series_key string, model_kind string, rmse double, "
    "accuracy double, window_size int, target_shift int, fine_tune_month string, created_at timestamp, model_path string",
    # lines of job logs
    "job_logs": "log string, line_no bigint, line string",
}


def schema_of(name: str) -> T.StructType:
    return T.StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read raw table ``name`` under ``root`` with its declared types.

    Fails when a declared column is missing. Columns whose stored type differs from the
    declared one are cast, so downstream code sees one schema whatever wrote the file.
    """
    schema = schema_of(name)
    df = spark.read.parquet(table_path(root, name))
    stored = {f.name: f.dataType for f in df.schema.fields}
    wanted = columns or schema.fieldNames()
    missing = [c for c in wanted if c not in stored]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    out = []
    for c in wanted:
        dtype = schema[c].dataType
        out.append(F.col(c) if stored[c] == dtype else F.col(c).cast(dtype).alias(c))
    return df.select(*out)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the file system that holds ``path``."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder in its file system."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(location) and files.getFileStatus(location).isDirectory()
