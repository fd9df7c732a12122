"""Vendor feed conforming: select and rename vendor columns, type the time column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import wall_clock

# Column names of the vendor bar payloads (daily and by minute) and their names here.
VENDOR_BARS = {"1. open": "open", "2. high": "high", "3. low": "low", "4. close": "close", "5. volume": "volume"}
# Column names of the landed index and rate snapshots and their names here.


def conform_feed(df: DataFrame, mapping: dict[str, str], time_column: str | None = None,
                 time_name: str = "bar_ts") -> DataFrame:
    """Keep the mapped columns under their new names; parse ``time_column`` as wall-clock time.

    Names holding dots are quoted, so vendor names such as ``1. open`` work.
    """
    cols = [F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()]
    if time_column:
        cols.insert(0, wall_clock(F.col(f"`{time_column}`").cast("string")).alias(time_name))
    return df.select(*cols)
