"""One article store for both news feeds: search pages and the news topic.

An article can come from either feed, several times and in any order. The store keeps the latest
write of each feed per article; an article's fields come from the later of the two, and its content
from the search pages, which alone carry it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.news import STORE_KEY, enrich, flatten_pages, published_ts
from tidemark.session import work_dir
from tidemark.sources.store import KeyedStore
from tidemark.sources.tables import read_table
from tidemark.streaming.news_stream import parse_envelopes

ORDER = ["written_at", "seq", "position"]
FIELDS = ["description", "source", "url"]


def page_writes(flat: DataFrame) -> DataFrame:
    """Articles of search pages as writes to the store."""
    return flat.select(
        published_ts("published_at").alias("published_at"), "title", F.lit("pages").alias("feed"), F.col("fetched_at").alias("written_at"),
        F.col("response_id").alias("seq"), "position", *FIELDS, "content",
    )


def topic_writes(envelopes: DataFrame) -> DataFrame:
    """Valid envelopes of the news topic as writes to the store."""
    return envelopes.select(
        "published_at", "title", F.lit("topic").alias("feed"), F.col("msg_time").alias("written_at"),
        F.col("msg_offset").alias("seq"), F.lit(0).alias("position"), *FIELDS, F.lit(None).cast("string").alias("content"),
    )


def article_store(spark: SparkSession, root: str) -> KeyedStore:
    return KeyedStore(spark, root, [*STORE_KEY, "feed"], ORDER)


def write_feed(store: KeyedStore, writes: DataFrame, run: str, aside: str) -> None:
    """Write one run of one feed; writes without a title or a readable time go to ``aside``."""
    keyed = F.col("published_at").isNotNull() & F.col("title").isNotNull()
    writes.where(~keyed).write.mode("append").parquet(aside)
    store.append(writes.where(keyed), run)


def merged_articles(store: KeyedStore) -> DataFrame:
    """One row per article. At equal times the topic beats the pages."""
    topic_last = [F.col("written_at"), F.col("feed") == "topic", F.col("seq"), F.col("position")]
    latest = F.max(F.struct(*[c.alias(f"o{i}") for i, c in enumerate(topic_last)], *FIELDS)).alias("latest")
    content = F.max_by("content", F.when(F.col("feed") == "pages", F.struct(*ORDER))).alias("content")
    rows = store.table().groupBy(*STORE_KEY).agg(latest, content)
    return rows.select(*STORE_KEY, *[F.col(f"latest.{c}") for c in FIELDS], "content")


def unify_news_store(spark: SparkSession, root: str) -> DataFrame:
    """The store after both feeds were written to it, each article with its impact sentence.

    Corrupt topic values and writes without a key are set aside next to the store.
    """
    base = work_dir(spark, "unified-news")
    store = article_store(spark, f"{base}/store")
    envelopes, corrupt = parse_envelopes(read_table(spark, root, "news_messages"))
    corrupt.write.parquet(f"{base}/corrupt")
    write_feed(store, topic_writes(envelopes), "topic-1", f"{base}/without_key")
    write_feed(store, page_writes(flatten_pages(read_table(spark, root, "news_pages"))), "pages-1", f"{base}/without_key")
    articles = enrich(merged_articles(store), read_table(spark, root, "model_replies"))
    return articles.select(*STORE_KEY, "description", "content", "source", "url", "impact", "error_class")
