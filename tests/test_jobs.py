"""Whole jobs against the tables they read and the files they write."""

import glob
import json

from tidemark.plans import news, report
from tidemark.session import checkpoint_root
from tidemark.sources.tables import read_table


def test_published_messages_keep_their_ids_and_name_each_article_once(spark, odd):
    first, again = (news.publish_news_messages(spark, odd).collect() for _ in range(2))
    assert first and {r.message_key for r in first} == {r.message_key for r in again}
    assert len({(r.published_at, r.title) for r in first}) == len({r.message_key for r in first}) == len(first)
    for row in first:
        body = json.loads(row.value)
        assert (body["id"], body["title"], body["published_at"]) == (row.message_key, row.title, row.published_at)
    topics = glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/tidemark/news-topic-*")
    assert any(sorted(r.value for r in spark.read.text(t).collect()) == sorted(r.value for r in first) for t in topics)


def test_file_profile_counts_every_landed_row(spark, odd):
    found = report.profile_snapshot_files(spark, odd).collect()
    raw = read_table(spark, odd, "bar_snapshots")
    parquet = [r for r in found if r.format == "parquet"]
    assert sum(r.rows for r in parquet) == raw.count()
    assert {r.columns for r in parquet} == {len(raw.columns)}
    landed = [r for r in found if r.format == "csv"]
    assert landed and all(r.rows > 0 and r.file_size > 0 for r in landed)
