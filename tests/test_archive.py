"""The raw news archive keeps every value of records whose fields and types differ."""

import json
import os
import tempfile

import duckdb

from pyspark.sql import functions as F

from tidemark.plans import archive

# Made-up records: fields of other types, unknown fields, arrays, and corrupt text.
RECORDS = [
    '{"id": "a", "title": " T\\u00e9 ", "source": {"name": "x", "n": [1, 2.5]}, "rank": 7}',
    '[{"id": 5, "title": null}, "no object", {"id": true, "url": ""}]',
    '{"id": "cut',
    '{"id": "b"} trailing',
    "[]",
    "17",
]


def test_every_value_is_kept(spark):
    base = tempfile.mkdtemp(prefix="archive-")
    rows = [(i, None, raw, "topic", f"2025-01-0{1 + i % 2}") for i, raw in enumerate(RECORDS)]
    frame = spark.createDataFrame(rows, "record_id long, position int, raw string, feed string, day string").withColumn("day", F.col("day").cast("date"))
    archive.land_raw(frame, f"{base}/raw")
    for _ in range(2):  # converting again replaces what is there
        found = archive.archive_days(spark, f"{base}/raw", f"{base}/archive", f"{base}/corrupt")
    got = {(r.record_id, r.position): r for r in found.collect()}
    assert sorted(got) == [(0, 0), (1, 0), (1, 2)]
    first = got[0, 0]
    assert (first.id, first.title, first.url, first.other_fields) == ("a", " Té ", None, {"rank": "7"})
    assert json.loads(first.source) == {"name": "x", "n": [1, 2.5]}
    assert [(got[1, i].id, got[1, i].title, got[1, i].url) for i in (0, 2)] == [("5", None, None), ("true", None, "")]
    assert sorted(r.raw for r in spark.read.parquet(f"{base}/corrupt").collect()) == sorted([RECORDS[2], RECORDS[3], RECORDS[5]])


def test_given_feeds_keep_all_records(spark, odd):
    found = [r.asDict() for r in archive.archive_raw_news(spark, odd).collect()]
    expected = {}
    for response, articles in duckdb.sql(f"SELECT response_id, articles FROM '{os.path.join(odd, 'news_pages.parquet')}' WHERE status = 'ok'").fetchall():
        for i, a in enumerate(articles or []):
            if a is not None:
                expected["pages", response, i] = {k: v for k, v in a.items() if v is not None}
    for offset, value in duckdb.sql(f"SELECT msg_offset, value FROM '{os.path.join(odd, 'news_messages.parquet')}'").fetchall():
        try:
            parsed = json.loads(value)
        except ValueError:
            continue
        for i, record in enumerate(parsed if isinstance(parsed, list) else [parsed]):
            if isinstance(record, dict):
                expected["topic", offset, i] = {k: v for k, v in record.items() if v is not None}
    assert len(found) == len(expected)
    for row in found:
        record = expected[row["feed"], row["record_id"], row["position"]]
        for field in archive.FIELDS:
            value = record.get(field)
            if isinstance(value, dict):
                assert json.loads(row[field]) == {k: v for k, v in value.items() if v is not None}
            else:
                assert row[field] == value
