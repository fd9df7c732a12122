"""Price ticks: decoding the tick topic and the analytics built on valid ticks.

The topic carries two payload shapes: ``{"Datetime": "...", "Price", "Close", "High", "Low",
"Open"}`` and the older ``{"timestamp": <epoch ms>, "price"}``. Records may be redelivered (the
same topic, partition and offset twice); a redelivery is the same record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.json import bracketed, closes_alone, json_value
from tidemark.functions.time import epoch_millis, floor_hours, utc_wall_clock
from tidemark.operators.series import chunked_window, sequence_index, trailing_mean
from tidemark.operators.stats import describe
from tidemark.sources.tables import read_table

RECORD_KEY = ["topic", "msg_partition", "msg_offset"]
TICK_COLUMNS = ["tick_ts", "price", "close", "high", "low", "open"]

# Both payload shapes in one parse; field names are matched case-sensitively, and a field
# whose JSON value has another type (such as a quoted number) comes back null.
PAYLOAD = T.StructType(
    [
        T.StructField("Datetime", T.StringType()),
        T.StructField("Price", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("timestamp", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
    ]
)
# The same struct with distinct names, so that 'Price' and 'price' never clash.
_PAYLOAD_FIELDS = "struct<dt:string,p:double,c:double,h:double,l:double,o:double,ms:double,old_p:double>"

# 'yyyy-MM-dd HH:mm:ss', optionally followed by a UTC offset.
DATETIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:Z|[+-]\d{2}(?::?\d{2})?)?$"


def finite(number: Column) -> Column:
    """The number, or null where it is not a finite one (quoted ``"NaN"`` parses as a number)."""
    return F.when(F.abs(number) < float("inf"), number)


def payload(value: Column) -> Column:
    """The payload fields of a text that is one JSON object and nothing else, else null."""
    one = F.when(closes_alone(value), bracketed(value))
    # the lambda makes sure that each payload is parsed once
    parsed = F.transform(F.array(F.from_json(one, T.ArrayType(PAYLOAD))), lambda v: F.when(F.size(v) == 1, v[0]))
    return parsed[0].cast(_PAYLOAD_FIELDS)


def new_shape_time(j: Column) -> Column:
    """The tick time of the newer payload shape; null where ``Datetime`` is not such a text."""
    text = j.getField("dt")
    return F.when(text.rlike(DATETIME_TEXT), F.substring(text, 1, 19).try_cast("timestamp_ntz"))


def decode_ticks(records: DataFrame) -> DataFrame:
    """Typed ticks from topic records (``msg_key``, ``value`` and record metadata).

    Adds ``symbol`` (the record key), the six tick columns and ``valid``. A record is valid when
    it yields both a time and a price; otherwise all six tick columns are null.
    """
    # Parse once, inside a generator: filters on the decoded columns are pushed down only as far
    # as the generator, so they read its output instead of parsing the payload again.
    parsed = records.select("*", F.explode(F.array(payload(F.col("value")))).alias("_j"))
    j = F.col("_j")
    new_ts = new_shape_time(j)
    is_new = new_ts.isNotNull()
    tick_ts = F.coalesce(new_ts, epoch_millis(j.getField("ms")))
    price = F.when(is_new, j.getField("p")).otherwise(j.getField("old_p"))
    parts = {
        "tick_ts": tick_ts,
        "price": price,
        "close": F.when(is_new, j.getField("c")),
        "high": F.when(is_new, j.getField("h")),
        "low": F.when(is_new, j.getField("l")),
        "open": F.when(is_new, j.getField("o")),
    }
    parts |= {k: finite(v) for k, v in parts.items() if k != "tick_ts"}
    staged = parsed.withColumn("_t", F.struct(*[v.alias(k) for k, v in parts.items()])).drop("_j")
    valid = F.col("_t.tick_ts").isNotNull() & F.col("_t.price").isNotNull()
    return staged.select(
        *[c for c in records.columns if c not in ("msg_key",)],
        F.col("msg_key").alias("symbol"),
        *[F.when(valid, F.col(f"_t.{c}")).alias(c) for c in TICK_COLUMNS],
        valid.alias("valid"),
    ).drop("_t")


def distinct_records(decoded: DataFrame) -> DataFrame:
    """Collapse redelivered records. A redelivery repeats the whole row, so after decoding on the
    map side a hash ``distinct`` over the typed columns equals de-duplication by (topic,
    partition, offset), and the shuffle carries typed columns instead of the JSON payloads."""
    return decoded.distinct()


PARSED_COLUMNS = ["topic", "msg_partition", "msg_offset", "symbol", "msg_time", *TICK_COLUMNS, "valid"]


def parse_records(raw: DataFrame) -> DataFrame:
    """One typed row per distinct record (redeliveries collapse)."""
    return distinct_records(decode_ticks(raw).select(*PARSED_COLUMNS))


def bad_records(records: DataFrame) -> DataFrame:
    """The raw records that do not decode to a valid tick, each with a short label of why."""
    bad = decode_ticks(records.withColumn("_raw_key", F.col("msg_key"))).where(~F.col("valid"))
    value, j = F.col("value"), payload(F.col("value"))
    has_time = F.coalesce(new_shape_time(j), epoch_millis(j.getField("ms"))).isNotNull()
    has_price = F.coalesce(j.getField("p"), j.getField("old_p")).isNotNull()
    reason = (
        F.when(value.isNull() | (F.trim(value) == ""), F.lit("empty"))
        .when(json_value(value).isNull(), F.lit("malformed_json"))
        .when(j.isNull(), F.lit("not_an_object"))
        .when(~has_time & ~has_price, F.lit("no_time_or_price"))
        .when(~has_time, F.lit("bad_time"))
        .otherwise(F.lit("bad_price"))
    )
    return bad.select(*RECORD_KEY, F.col("_raw_key").alias("msg_key"), "msg_time", "value", reason.alias("reason"))


def _ticks(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "tick_messages", columns)


def valid_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Valid ticks with a symbol, one per distinct record (filtered before the de-duplication
    shuffle)."""
    decoded = decode_ticks(_ticks(spark, root)).where(F.col("valid") & F.col("symbol").isNotNull())
    return distinct_records(decoded.select(*PARSED_COLUMNS))


def tick_order_buckets() -> list[Column]:
    """Buckets that never decrease in tick order: the minute of the tick, whatever its offset."""
    day = F.datediff(F.col("tick_ts").cast("date"), F.lit("1970-01-01").cast("date"))
    return [day * 1440 + F.hour("tick_ts") * 60 + F.minute("tick_ts")]


TICK_ORDER = ["tick_ts", "msg_offset", "msg_partition", "topic"]


# ---------------------------------------------------------------- jobs over the raw table


def parse_tick_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decode every distinct tick record into typed columns with a validity flag."""
    return parse_records(_ticks(spark, root))


def describe_tick_prices(spark: SparkSession, root: str) -> DataFrame:
    """Exact count, mean, sample deviation, min, quartiles and max of tick prices per symbol."""
    return describe(valid_ticks(spark, root), ["symbol"], "price")


def approx_tick_quartiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per symbol from mergeable sketches (rank error about 1/accuracy)."""
    ticks = valid_ticks(spark, root)
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (
        ticks.groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n"), F.min("price").alias("min"), q.alias("_q"), F.max("price").alias("max"))
        .select("symbol", "n", "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                F.col("_q")[2].alias("q75"), "max")
    )


def tick_bars_4h(spark: SparkSession, root: str) -> DataFrame:
    """Four-hour OHLC bars per symbol with mean price and tick count."""
    ticks = valid_ticks(spark, root).withColumn("slot_ts", floor_hours("tick_ts", 4))
    order = F.struct("tick_ts", "msg_offset", "msg_partition")
    return ticks.groupBy("symbol", "slot_ts").agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.avg("price").alias("mean_price"),
        F.count(F.lit(1)).alias("ticks"),
    )


def latest_price_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    """The most recent valid tick of each symbol (redeliveries cannot change a maximum, so no
    de-duplication shuffle is needed)."""
    ticks = decode_ticks(_ticks(spark, root)).where(F.col("valid") & F.col("symbol").isNotNull())
    best = F.max_by(F.struct("tick_ts", "msg_offset", "price", "msg_time"), F.struct("tick_ts", "msg_offset"))
    return ticks.groupBy("symbol").agg(best.alias("b")).select(
        "symbol", "b.tick_ts", "b.price", "b.msg_offset", "b.msg_time"
    )


def tick_moving_averages(spark: SparkSession, root: str, chunk_rows: int | None = None) -> DataFrame:
    """Trailing 7-tick and 30-tick mean prices over each symbol's whole history."""
    ticks = valid_ticks(spark, root).select("symbol", "tick_ts", "msg_offset", "msg_partition", "topic", "price")
    numbered = sequence_index(ticks, ["symbol"], TICK_ORDER, tick_order_buckets(), name="pos")

    def means(frame: DataFrame, w: Window) -> DataFrame:
        return frame.withColumns({"ma_7": trailing_mean("price", w, 7), "ma_30": trailing_mean("price", w, 30)})

    kwargs = {"chunk_rows": chunk_rows} if chunk_rows else {}
    out = chunked_window(numbered, ["symbol"], "pos", 29, 0, means, **kwargs)
    return out.select("symbol", "tick_ts", "msg_offset", "price", "ma_7", "ma_30")


def _month_bounds(year: int, month: int) -> tuple[Column, Column]:
    start = F.make_timestamp_ntz(F.lit(year), F.lit(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return start, F.timestamp_add("MONTH", F.lit(1), start)


def validate_refit_inputs(spark: SparkSession, root: str, year: int = 2025, month: int = 5,
                          minimum: int = 61) -> DataFrame:
    """Pass or fail per symbol: enough valid ticks in the month for a refit?"""
    start, end = _month_bounds(year, month)
    parsed = parse_records(_ticks(spark, root)).where(F.col("symbol").isNotNull())
    when_ts = F.when(F.col("valid"), F.col("tick_ts")).otherwise(utc_wall_clock("msg_time"))
    in_month = parsed.where((when_ts >= start) & (when_ts < end))
    return (
        in_month.groupBy("symbol")
        .agg(F.count_if("valid").alias("valid_ticks"), F.count_if(~F.col("valid")).alias("invalid"))
        .withColumn("passed", F.col("valid_ticks") >= minimum)
    )


def month_ticks(ticks: DataFrame, year: int, month: int) -> DataFrame:
    start, end = _month_bounds(year, month)
    return ticks.where((F.col("tick_ts") >= start) & (F.col("tick_ts") < end))


def lag_matrix(ticks: DataFrame, lags: int = 30, horizon: int = 30, chunk_rows: int | None = None,
               keep_position: bool = False, need_target: bool = True, order: list[str] = TICK_ORDER) -> DataFrame:
    """Per symbol, the ``lags`` previous prices (lag 1 first) and the price ``horizon`` ticks
    ahead of every tick; ticks lacking any of them are dropped. Without ``need_target``, ticks
    whose price ahead has not come yet stay, with a null. ``order`` begins with ``tick_ts``; its
    first two columns are returned."""
    cols = ticks.select("symbol", *order, "price")
    numbered = sequence_index(cols, ["symbol"], order, tick_order_buckets(), name="pos", count_name="n")

    def shifted(frame: DataFrame, w: Window) -> DataFrame:
        return frame.withColumns(
            {
                "lags": F.array(*[F.lag("price", i).over(w) for i in range(1, lags + 1)]),
                "target": F.lead("price", horizon).over(w),
            }
        )

    kwargs = {"chunk_rows": chunk_rows} if chunk_rows else {}
    out = chunked_window(numbered, ["symbol"], "pos", lags, horizon, shifted, **kwargs)
    complete = F.col("pos") >= lags
    if need_target:
        complete &= F.col("pos") + horizon <= F.col("n") - 1
    extra = ["pos"] if keep_position else []
    return out.where(complete).select("symbol", *order[:2], "lags", "target", *extra)


def lag_features(spark: SparkSession, root: str, year: int = 2025, month: int = 5, lags: int = 30,
                 horizon: int = 30) -> DataFrame:
    """Thirty lagged prices and the price thirty ticks ahead, per symbol, for one month."""
    return lag_matrix(month_ticks(valid_ticks(spark, root), year, month), lags, horizon)


LATE_AFTER_SECONDS = 3600


def tick_arrival_lateness(spark: SparkSession, root: str, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """How late valid ticks reach the topic, per symbol and tick day.

    Lateness is the broker time (UTC) minus the tick time, in seconds. A day's lake partition
    keeps receiving late ticks for up to ``max_lateness_s``, which tells when a month is complete
    enough to compact and refit.
    """
    ticks = valid_ticks(spark, root).withColumn(
        "_late_s", F.timestamp_diff("SECOND", F.col("tick_ts"), utc_wall_clock("msg_time"))
    )
    return ticks.groupBy("symbol", F.col("tick_ts").cast("date").alias("tick_day")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(F.col("_late_s") > late_after).alias("late_ticks"),
        F.max("_late_s").alias("max_lateness_s"),
    )
