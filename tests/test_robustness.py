"""Late and unordered input, odd payloads, and session settings that must not change a result."""

import os
import shutil
import tempfile

import pytest
from tidemark.plans import market, news, report, ticks


@pytest.mark.parametrize(
    "payload",
    [
        '{"timestamp": 99999999999999999, "price": 1.5}',
        '{"timestamp": 1700000000000, "price": "NaN"}',
        '{"timestamp": 1700000000000, "price": 1.5} and more',
        '{"timestamp": 1700000000000, "price": 1.5}}',
        '{"timestamp": 1700000000000, "price": 1.5}] [1',
        '{"timestamp": 1700000000000, "price": 1.5}, {"price": 2}',
        '[{"timestamp": 1700000000000, "price": 1.5}]',
        '{"timestamp": "1700000000000", "price": 1.5}',
        '{"timestamp": 1700000000000',
        "",
    ],
)
def test_odd_payloads_are_invalid_and_fail_no_job(spark, payload):
    columns = "msg_offset long, msg_key string, value string"
    decoded = ticks.decode_ticks(spark.createDataFrame([(1, "A", payload)], columns)).first()
    assert not decoded.valid and decoded.price is None and decoded.tick_ts is None


@pytest.mark.parametrize(
    "payload",
    [
        '{"timestamp": 1700000000000, "price": 1.5, "note": "a } in ] text", "more": {"x": 1}}',
        '{"timestamp": 1700000000000, "price": 1.5, "more": {"x": [{"y": {"z": [[]]}}]}}',
        ' {"timestamp": 1700000000000.0, "price": 1.5}\n',
        '{"timestamp": 1.7e12, "price": 1.5}',
        '{"timestamp": 1700000000000, "price": 1.5, "Datetime": 1700000000000}',
    ],
)
def test_unusual_payloads_are_valid(spark, payload):
    rows = spark.createDataFrame([(1, "A", payload)], "msg_offset long, msg_key string, value string")
    tick = ticks.decode_ticks(rows).first()
    assert tick.valid and tick.price == 1.5 and str(tick.tick_ts) == "2023-11-14 22:13:20"


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    found = []
    moment = "SELECT timestamp_ntz'2025-03-09 02:30:00' AS published_at, 't' AS title, 's' AS source, 'u' AS url, 'i' AS impact"
    try:
        for zone in ("UTC", "America/New_York", "Europe/Paris"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            fact = market.build_fact_prices(spark, sf001)
            found.append((
                sorted(map(str, fact.collect())),
                sorted(map(str, report.period_filter(fact).collect())),
                news.report_rows(spark.sql(moment)).first().date_text,
            ))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0][0] and found[0] == found[1] == found[2]
    assert found[0][2] == "09/03/2025 02:30"
