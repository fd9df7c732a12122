"""Archive the raw news of both feeds: landed JSON of any shape into one Parquet table.

The feeds name and type their fields differently, and a field may hold text in one record and an
object in the next. The archive therefore stores every field as text: text as it is, anything else as
JSON. The known fields get columns, and all others stay in a map, so no value is lost and no file's
schema has to agree with another's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json import json_value
from tidemark.functions.time import utc_wall_clock
from tidemark.session import work_dir
from tidemark.sources.tables import read_table

FIELDS = ["id", "title", "description", "content", "url", "source", "publishedAt", "published_at", "ingestion_time"]
LANDED = "record_id bigint, position int, raw string, feed string, day date"


def raw_pages(pages: DataFrame) -> DataFrame:
    """The articles of successful search pages as the service's JSON objects."""
    ok = pages.where(F.col("status") == "ok").select("response_id", "fetched_at", F.posexplode("articles").alias("position", "article"))
    return ok.where(F.col("article").isNotNull()).select(
        F.col("response_id").alias("record_id"), F.col("position").cast("int").alias("position"), F.to_json("article").alias("raw"),
        F.lit("pages").alias("feed"), utc_wall_clock("fetched_at").cast("date").alias("day"),
    )


def raw_topic(messages: DataFrame) -> DataFrame:
    """The values of the news topic, unread."""
    return messages.select(
        F.col("msg_offset").alias("record_id"), F.lit(None).cast("int").alias("position"), F.col("value").alias("raw"),
        F.lit("topic").alias("feed"), utc_wall_clock("msg_time").cast("date").alias("day"),
    )


def land_raw(records: DataFrame, landing: str) -> None:
    """Write raw records as JSON Lines by feed and day, replacing the days they belong to."""
    writer = records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("feed", "day").json(landing)


def field_texts(record: Column) -> Column:
    """All fields of a JSON object as text: text unchanged, a JSON null as null, the rest as JSON."""
    fields = F.try_variant_get(record, "$", "map<string,variant>")

    def text(_name: Column, value: Column) -> Column:
        kind = F.schema_of_variant(value)
        return F.when(kind == "STRING", F.try_variant_get(value, "$", "string")).when(kind != "VOID", F.to_json(value))

    return F.transform_values(fields, text)


def convert(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Landed records as archive rows, and apart from them the raw text of corrupt ones.

    An object is one record and an array holds one for each object in it.
    """
    value = json_value("raw")
    kind = F.schema_of_variant(value)
    many = F.when(kind.startswith("ARRAY"), F.try_variant_get(value, "$", "array<variant>")).when(kind.startswith("OBJECT"), F.array(value))
    staged = landed.withColumn("_records", many)
    records = staged.select("feed", "record_id", F.col("position").alias("_given"), "day", F.posexplode("_records").alias("_at", "_record"))
    records = records.where(F.schema_of_variant("_record").startswith("OBJECT")).withColumn("_fields", field_texts(F.col("_record")))
    rows = records.select(
        "feed", "record_id", F.coalesce("_given", "_at").alias("position"), "day", *[F.try_element_at("_fields", F.lit(f)).alias(f) for f in FIELDS],
        F.map_filter("_fields", lambda name, _: ~name.isin(FIELDS)).alias("other_fields"),
    )
    return rows, staged.where(F.col("_records").isNull()).drop("_records", "position")


def archive_days(spark: SparkSession, landing: str, archive: str, corrupt: str) -> DataFrame:
    """Convert the landed days; an earlier conversion of a day is replaced. Returns the archive."""
    rows, bad = convert(spark.read.schema(LANDED).json(landing))
    for df, path in ((rows, archive), (bad, corrupt)):
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("feed", "day").parquet(path)
    return spark.read.schema(rows.schema).parquet(archive)


# ------------------------------------------------------------------ jobs over the raw tables


def archive_raw_news(spark: SparkSession, root: str) -> DataFrame:
    """Land the raw news of both feeds by day and convert it into one Parquet table."""
    base = work_dir(spark, "news-archive")
    land_raw(raw_pages(read_table(spark, root, "news_pages")), f"{base}/raw")
    land_raw(raw_topic(read_table(spark, root, "news_messages")), f"{base}/raw")
    archive = archive_days(spark, f"{base}/raw", f"{base}/archive", f"{base}/corrupt")
    return archive.select("feed", "record_id", "position", "day", *FIELDS)
