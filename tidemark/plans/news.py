"""News: flattening search pages, landing raw articles, model-written impact sentences, the
keyed article store and its reports, and publishing envelopes to the news topic.

The impact sentence comes from a language-model client that the caller injects. Captured
replies of earlier calls are kept in a replies table; enrichment replays them by joining on
the article URL, and calls the client only for articles that have no usable reply.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.json import json_value
from tidemark.functions.text import contains_any, first_non_empty, html_escape, squash_whitespace
from tidemark.functions.time import minute_text, utc_wall_clock
from tidemark.operators.joins import latest_per_key
from tidemark.session import materialize, ship_package, work_dir
from tidemark.sources.files import JSON_TIMESTAMP, json_landing
from tidemark.sources.store import KeyedStore
from tidemark.sources.tables import read_table

TERMS = ["bullion", "central bank", "spot metal"]
LANGUAGE = "en"
PLACEHOLDER = "No content available"
PROMPT_TEMPLATE = (
    "Read the following market news and state, in one concise sentence, its likely impact on "
    "the gold market.\n\nNews: %s"
)
ANSWER_PATH = "$.candidates[0].content.parts[0].text"
STORE_KEY = ["published_at", "title"]
ARTICLE_FIELDS = ["title", "description", "content", "published_at", "source", "url"]
LANDED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["id", "title", "description", "content", "published_at", "source", "url",
                                                "ingestion_time"]]
)
REPLY_SCHEMA = "article_url string, requested_at timestamp, http_status int, body string"


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per article of each page with status 'ok'; null description or content -> ''."""
    ok = pages.where(F.col("status") == "ok")
    items = ok.select("response_id", "fetched_at", "language", F.posexplode("articles").alias("position", "a"))
    return items.select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        "fetched_at",
        "language",
        F.col("a.title").alias("title"),
        F.coalesce(F.col("a.description"), F.lit("")).alias("description"),
        F.coalesce(F.col("a.content"), F.lit("")).alias("content"),
        F.col("a.publishedAt").alias("published_at"),
        F.col("a.source.name").alias("source"),
        F.col("a.url").alias("url"),
    )


def keyword_filter(articles: DataFrame, terms: list[str], language: str) -> DataFrame:
    """Articles of ``language`` whose title, description or content contains a term (any case)."""
    return articles.where(
        (F.col("language") == language) & contains_any(["title", "description", "content"], terms)
    )


def decode_article_lines(lines: DataFrame, text: str = "value") -> tuple[DataFrame, DataFrame]:
    """Read JSON article lines: an object gives one record, an array one for each object in it.

    Returns ``(records, corrupt)``; ``corrupt`` keeps the raw text of lines that are neither.
    """
    line = json_value(text)
    kind = F.schema_of_variant(line)
    values = F.when(kind.startswith("ARRAY"), F.try_variant_get(line, "$", "array<variant>")).when(kind.startswith("OBJECT"), F.array(line))
    staged = lines.withColumn("_values", values)
    corrupt = staged.where(F.col("_values").isNull()).drop("_values")
    others = [c for c in lines.columns if c != text]
    good = staged.select(*others, F.explode("_values").alias("_v")).where(F.schema_of_variant("_v").startswith("OBJECT"))
    good = good.select(*others, *[F.try_variant_get("_v", f"$.{c}", "string").alias(c) for c in LANDED_SCHEMA.names])
    return good, corrupt


def with_text(records: DataFrame) -> DataFrame:
    """Records carrying a title, description or content ("" counts as present)."""
    return records.where(F.col("title").isNotNull() | F.col("description").isNotNull() | F.col("content").isNotNull())


def prompt_for(articles: DataFrame) -> DataFrame:
    """The text to analyse (content, else description, else title) and the impact question."""
    text = first_non_empty("content", "description", "title", default=PLACEHOLDER)
    return articles.withColumns({"analysed_text": text, "prompt": F.format_string(PROMPT_TEMPLATE, text)})


def parse_replies(replies: DataFrame) -> DataFrame:
    """Impact sentence of each reply, or why there is none (http_<status>, bad_json, no_answer)."""
    ok = F.col("http_status") == 200
    parses = json_value("body").isNotNull()
    answer = squash_whitespace(F.get_json_object("body", ANSWER_PATH))
    impact = F.when(ok & parses & (answer != ""), answer)
    error = (
        F.when(impact.isNotNull(), F.lit(None).cast("string"))
        .when(~ok, F.concat(F.lit("http_"), F.col("http_status").cast("string")))
        .when(~parses, F.lit("bad_json"))
        .otherwise(F.lit("no_answer"))
    )
    return replies.withColumns({"impact": impact, "error_class": error})


def choose_impact(articles: DataFrame, parsed_replies: DataFrame) -> DataFrame:
    """Attach to each article the impact of its latest successful reply, else the error class of
    its latest reply, else 'not_requested'. Replies are reduced to one row per URL first."""
    order = F.struct("requested_at", "reply_id")
    per_url = parsed_replies.groupBy("article_url").agg(
        F.max(F.when(F.col("impact").isNotNull(), F.struct(order.alias("o"), F.col("impact").alias("v")))).alias("_ok"),
        F.max(F.struct(order.alias("o"), F.col("error_class").alias("v"))).alias("_last"),
    )
    joined = articles.join(per_url, articles["url"] == per_url["article_url"], "left")
    return joined.withColumns(
        {
            "impact": F.col("_ok.v"),
            "error_class": F.when(F.col("_ok").isNotNull(), F.lit(None).cast("string"))
            .when(F.col("_last").isNull(), F.lit("not_requested"))
            .otherwise(F.col("_last.v")),
        }
    ).drop("_ok", "_last", "article_url")


def call_client(
    articles: DataFrame,
    client_factory: Callable[[], Callable[[str], tuple[int, str]]],
    calls_per_second: float,
) -> DataFrame:
    """Ask the model client about each article's prompt, at most ``calls_per_second`` per task.

    ``client_factory`` builds one client per partition; a client maps a prompt to
    ``(http_status, body)``. A failing call becomes a status-0 reply and never stops the job.
    Returns reply rows in the shape of the replies table.
    """
    ship_package(articles.sparkSession)
    pause = 1.0 / calls_per_second if calls_per_second > 0 else 0.0

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for pdf in batches:
            rows = []
            for url, prompt in zip(pdf["url"], pdf["prompt"]):
                started = time.monotonic()
                try:
                    status, body = client(prompt)
                except Exception as exc:  # a failed call is recorded, not raised
                    status, body = 0, type(exc).__name__
                rows.append((url, pd.Timestamp.now(tz="UTC"), int(status), body))
                wait = pause - (time.monotonic() - started)
                if wait > 0:
                    time.sleep(wait)
            yield pd.DataFrame(rows, columns=["article_url", "requested_at", "http_status", "body"])

    return articles.select("url", "prompt").mapInPandas(run, REPLY_SCHEMA)


def enrich(articles: DataFrame, replies: DataFrame, client_factory=None, calls_per_second: float = 0.2,
           callers: int = 1) -> DataFrame:
    """Impact per article from captured replies; with a client, each distinct URL without a
    usable reply is asked once, its replies are written under the checkpoint folder, and they
    are joined in too. ``callers`` tasks ask at a time, each at ``calls_per_second``."""
    parsed = parse_replies(replies)
    if client_factory is not None:
        answered = parsed.where(F.col("impact").isNotNull()).select(F.col("article_url").alias("url")).distinct()
        pending = prompt_for(articles.where(F.col("url").isNotNull()).join(answered, "url", "left_anti"))
        pending = pending.dropDuplicates(["url"]).repartition(callers)
        # The calls run once, here: their replies are written before anything reads them, so
        # later actions on the result never ask the model again.
        fresh = materialize(
            call_client(pending, client_factory, calls_per_second).withColumn("reply_id", F.lit(None).cast("bigint")),
            "model-replies",
        )
        parsed = parsed.unionByName(parse_replies(fresh), allowMissingColumns=True)
    return choose_impact(articles, parsed)


def published_ts(text: Column | str) -> Column:
    """'yyyy-MM-ddTHH:mm:ssZ' or 'yyyy-MM-dd HH:mm:ss' as a UTC wall-clock timestamp."""
    c = F.col(text) if isinstance(text, str) else text
    known = c.rlike(r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}Z| \d{2}:\d{2}:\d{2})$")
    return F.when(known, F.translate(c, "TZ", " ").try_cast("timestamp_ntz"))


class ArticleStore(KeyedStore):
    """Enriched articles by publication time and title. The last write of a key wins: later runs
    first, then later fetches, responses and positions within a run."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, STORE_KEY, ["run", "fetched_at", "response_id", "position"])

    def upsert(self, enriched: DataFrame) -> int:
        """Write one run of enriched articles, whose ``published_at`` is text."""
        run = (self.version() or 0) + 1
        kept = ["description", "content", "source", "url", "impact", "error_class", "fetched_at", "response_id", "position"]
        self.append(enriched.select(published_ts("published_at").alias("published_at"), "title", F.lit(run).alias("run"), *kept), f"run-{run}")
        return run


def landing_rows(flat: DataFrame) -> DataFrame:
    """Articles with their UTC fetch day as partition columns."""
    day = utc_wall_clock("fetched_at")
    return flat.withColumns({"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day)})


def land(flat: DataFrame, landing_root: str) -> None:
    """Write raw articles as JSON Lines per fetch day, replacing only the days in the batch."""
    json_landing(landing_rows(flat).drop("language"), landing_root, ["year", "month", "day"])


def read_landed(spark: SparkSession, landing_root: str) -> tuple[DataFrame, DataFrame]:
    """Read landed JSON with a fixed schema; returns (articles with text, corrupt lines)."""
    schema = T.StructType(
        [
            T.StructField("response_id", T.LongType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("fetched_at", T.TimestampType()),
            *[T.StructField(c, T.StringType()) for c in ARTICLE_FIELDS],
            T.StructField("_corrupt_record", T.StringType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("month", T.IntegerType()),
            T.StructField("day", T.IntegerType()),
        ]
    )
    # Written once: the corrupt-record column may only be queried on a materialized parse.
    raw = materialize(
        spark.read.schema(schema).option("mode", "PERMISSIVE").option("timestampFormat", JSON_TIMESTAMP)
        .json(landing_root),
        "landed-articles",
    )
    corrupt = raw.where(F.col("_corrupt_record").isNotNull()).select("_corrupt_record", "year", "month", "day")
    good = with_text(raw.where(F.col("_corrupt_record").isNull()).drop("_corrupt_record"))
    return good, corrupt


def envelopes(flat: DataFrame, published: Column | None = None) -> DataFrame:
    """One JSON envelope per (published_at text, title): the latest fetched row, with an id
    derived from the key alone, so republishing gives the same id."""
    keep = ["source", "description", "url"]
    latest = latest_per_key(flat, ["published_at", "title"], ["fetched_at", "response_id", "position"], keep)
    key_id = F.sha2(F.to_json(F.array("published_at", "title")), 256)
    now = published if published is not None else F.date_format(utc_wall_clock(F.current_timestamp()), "yyyy-MM-dd'T'HH:mm:ss")
    body = F.struct(
        key_id.alias("id"), "title", "source", "published_at", "description", "url", now.alias("ingestion_time")
    )
    return latest.select(
        key_id.alias("message_key"), F.to_json(body, {"ignoreNullFields": "false"}).alias("value"), "title", "published_at"
    )


def publish(messages: DataFrame, fmt: str, options: dict[str, str], path: str | None = None) -> None:
    """Write envelopes to the news topic (``fmt='kafka'`` with its options) or a text sink."""
    writer = messages.select(F.col("message_key").alias("key"), "value").write.format(fmt).options(**options)
    if fmt == "text":
        messages.select("value").write.mode("append").text(path)
    else:
        writer.save()


# ------------------------------------------------------------------ jobs over the raw tables


def _flat(spark: SparkSession, root: str) -> DataFrame:
    return flatten_pages(read_table(spark, root, "news_pages"))


def flatten_news_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per article of each successful search page."""
    return _flat(spark, root)


def keyword_filter_articles(spark: SparkSession, root: str) -> DataFrame:
    """English articles mentioning bullion, central bank or spot metal."""
    return keyword_filter(_flat(spark, root), TERMS, LANGUAGE).select(
        "response_id", "position", "title", "description", "content", "published_at", "source", "url"
    )


def land_news_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Land the fetched articles per fetch day and read the landed rows back."""
    path = work_dir(spark, "news-landing")
    land(_flat(spark, root), path)
    landed, _corrupt = read_landed(spark, path)
    return landed.select("year", "month", "day", *ARTICLE_FIELDS).distinct()


def read_landed_articles(spark: SparkSession, root: str) -> DataFrame:
    """Articles of the news topic lines that carry some text; corrupt lines set aside."""
    articles = read_landed_job(spark, root, work_dir(spark, "corrupt-articles"))
    return articles.select("msg_offset", "id", "title", "description", "content", "published_at",
                           "source", "url", "ingestion_time")


def read_landed_job(spark: SparkSession, root: str, corrupt_path: str) -> DataFrame:
    """Articles that carry some text. Corrupt lines are written to ``corrupt_path``, and the job
    fails when no valid record remains."""
    lines = read_table(spark, root, "news_messages", ["msg_offset", "value"])
    records, corrupt = decode_article_lines(lines)
    corrupt.write.mode("overwrite").parquet(corrupt_path)
    valid = with_text(records)
    if valid.limit(1).count() == 0:
        raise ValueError("no valid article record")
    return valid


def build_impact_prompts(spark: SparkSession, root: str) -> DataFrame:
    """The text to analyse and the impact question for each article."""
    return prompt_for(_flat(spark, root)).select("response_id", "position", "analysed_text", "prompt")


def parse_model_replies(spark: SparkSession, root: str) -> DataFrame:
    """Impact sentence or error class of each captured model reply."""
    return parse_replies(read_table(spark, root, "model_replies")).select(
        "reply_id", "article_url", "requested_at", "impact", "error_class"
    )


def enrich_news_impact(spark: SparkSession, root: str) -> DataFrame:
    """Each article with the impact sentence from its replayed model replies."""
    out = enrich(_flat(spark, root), read_table(spark, root, "model_replies"))
    return out.select("response_id", "position", "title", "published_at", "url", "impact", "error_class")


def run_news_job(spark: SparkSession, root: str, lake_root: str, client_factory=None,
                 calls_per_second: float = 0.2, callers: int = 1) -> ArticleStore:
    """Flatten fetched pages, land them per day, read them back (corrupt lines aside), enrich
    them and upsert the keyed store. With a model client, ``callers`` tasks ask it at a time."""
    lake_root = lake_root.rstrip("/")
    land(_flat(spark, root), f"{lake_root}/landing")
    landed, corrupt = read_landed(spark, f"{lake_root}/landing")
    corrupt.write.mode("overwrite").parquet(f"{lake_root}/corrupt")
    if landed.limit(1).count() == 0:
        raise ValueError("no valid article landed")
    enriched = enrich(landed, read_table(spark, root, "model_replies"), client_factory, calls_per_second, callers)
    store = ArticleStore(spark, f"{lake_root}/store")
    store.upsert(enriched)
    return store


def news_impact_job(spark: SparkSession, root: str) -> DataFrame:
    """The article store after the whole news job."""
    store = run_news_job(spark, root, work_dir(spark, "news"))
    return store.table().select(*STORE_KEY, "description", "content", "source", "url", "impact", "error_class")


def report_rows(store: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest articles with display date, escaped link and impact, ranked."""
    top = store.orderBy(F.col("published_at").desc_nulls_last(), F.col("title").asc_nulls_last()).limit(k)
    link = F.when(F.col("url").isNull(), F.lit("")).otherwise(
        F.concat(F.lit('<a href="'), html_escape("url"), F.lit('" target="_blank">Read the article</a>'))
    )
    rank = F.row_number().over(Window.orderBy(F.col("published_at").desc_nulls_last(), F.col("title").asc_nulls_last()))
    return top.select(
        rank.cast("int").alias("rank"),
        "published_at",
        minute_text("published_at").alias("date_text"),
        "title",
        "source",
        link.alias("link"),
        "impact",
    )


def latest_news_report(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The newest stored articles for the news page."""
    return report_rows(news_impact_job(spark, root), k)


def news_source_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored articles per non-null source, most first."""
    store = news_impact_job(spark, root)
    return (
        store.where(F.col("source").isNotNull())
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("articles"))
        .orderBy(F.col("articles").desc(), "source")
    )


def publish_news_messages(spark: SparkSession, root: str) -> DataFrame:
    """Publish one envelope per distinct article to a text sink and return the messages."""
    messages = materialize(envelopes(_flat(spark, root)), "news-envelopes")
    publish(messages, "text", {}, work_dir(spark, "news-topic"))
    return messages
