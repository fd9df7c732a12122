"""The news topic consumer: parse envelopes, quarantine bad ones and keep the latest version of
each article by (published_at, title) in a versioned store.

Each micro-batch is handled in ``foreachBatch``: its bad records go to a quarantine folder and its
envelopes to a run of the store, both named after the batch id, so a batch replayed after a restart
replaces itself. The store finds the latest version per key on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.json import json_value
from tidemark.plans.news import LANDED_SCHEMA, published_ts
from tidemark.session import work_dir
from tidemark.sources.store import KeyedStore
from tidemark.sources.tables import table_path
from tidemark.streaming.lake import file_stream

KEY = ["published_at", "title"]
STORE_COLUMNS = ["published_at", "title", "message_id", "source", "description", "url", "ingested_at", "msg_offset"]


def parse_envelopes(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split topic records into valid envelopes (typed) and quarantined raw records."""
    t = F.ltrim(F.col("value"))
    one = F.from_json("value", LANDED_SCHEMA)
    many = F.from_json("value", T.ArrayType(LANDED_SCHEMA))
    env = F.when(t.startswith("{"), one).when(t.startswith("[") & (F.size(many) == 1), many[0])
    env = F.when(json_value("value").isNotNull(), env)
    staged = messages.withColumn("_e", env)
    has_text = F.col("_e.title").isNotNull() | F.col("_e.description").isNotNull()
    ts = published_ts(F.col("_e.published_at"))
    ok = F.col("_e").isNotNull() & has_text & ts.isNotNull()
    reason = (
        F.when(F.col("_e").isNull(), F.lit("not_an_envelope"))
        .when(~has_text, F.lit("no_text"))
        .otherwise(F.lit("bad_published_at"))
    )
    good = staged.where(ok).select(
        ts.alias("published_at"),
        F.col("_e.title").alias("title"),
        F.col("_e.id").alias("message_id"),
        F.col("_e.source").alias("source"),
        F.col("_e.description").alias("description"),
        F.col("_e.url").alias("url"),
        F.trim(F.col("_e.ingestion_time")).try_cast("timestamp_ntz").alias("ingested_at"),
        "msg_offset",
        "msg_time",
    )
    bad = staged.where(~ok).select("msg_offset", "msg_time", "value", reason.alias("reason"))
    return good, bad


def start_news_consumer(spark: SparkSession, messages: DataFrame, store_root: str, quarantine_root: str,
                        checkpoint: str, available_now: bool = False):
    """Start the consumer; returns the running query and the store it writes."""
    store = KeyedStore(spark, store_root, KEY, ["msg_offset"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = parse_envelopes(batch)
        bad.write.mode("overwrite").parquet(f"{quarantine_root.rstrip('/')}/batch={batch_id}")
        store.append(good, f"batch-{batch_id}")

    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), store


def stream_news_messages(spark: SparkSession, root: str) -> DataFrame:
    """The article store after consuming the whole news topic."""
    base = work_dir(spark, "news-stream")
    messages = file_stream(spark, table_path(root, "news_messages"), "news_messages")
    query, store = start_news_consumer(spark, messages, f"{base}/store", f"{base}/quarantine", f"{base}/checkpoint",
                                       available_now=True)
    query.awaitTermination()
    return store.table().select(*STORE_COLUMNS)
