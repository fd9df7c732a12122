"""Pack sequences into batches by length, with as little padding as possible.

The lengths of all sequences are counted. Dynamic programming over that histogram finds the
bucket limits with the least padding. Inside each bucket, sequences fill batches up to a budget
of padded tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import quoted
from tidemark.llm.mixing import word_count
from tidemark.session import materialize
from tidemark.sources.tables import table_path

_BLOCK = 20_000


def bucket_limits(counts: np.ndarray, buckets: int) -> list[int]:
    """The limits of at most ``buckets`` buckets with the least padding.

    ``counts[n]`` is the number of sequences of length ``n``. A sequence is padded to the least
    limit that is not below its length.
    """
    lengths = np.flatnonzero(counts)
    if not len(lengths):
        return []
    number = np.concatenate([[0], np.cumsum(counts[lengths], dtype=np.float64)])
    total = np.concatenate([[0], np.cumsum(counts[lengths] * lengths, dtype=np.float64)])
    n = len(lengths)
    # cost[i, j]: padding when a bucket holds the i-th length up to the j-th
    cost = lengths[None, :] * (number[None, 1:] - number[:-1, None]) - (total[None, 1:] - total[:-1, None])
    cost[np.tril_indices(n, -1)] = np.inf
    best, choices = cost[0], []
    for _ in range(min(buckets, n) - 1):
        options = np.concatenate([[0.0], best[:-1]])[:, None] + cost
        first = options.argmin(0)
        choices.append(first)
        best = options[first, np.arange(n)]
    limits, at = [], n - 1
    for first in reversed(choices):
        limits.append(int(lengths[at]))
        at = first[at] - 1
        if at < 0:
            return limits[::-1]
    return [int(lengths[at]), *limits[::-1]]


def pack_batches(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    tokens: Column | None = None,
    longest: int = 2048,
    buckets: int = 12,
    budget: int = 32_768,
) -> DataFrame:
    """Batches of sequences: ``batch``, ``padded_length``, ``n_tokens``, ``padding`` and ``sequences``.

    A document of over ``longest`` tokens becomes several sequences, so each has its ``key``, first
    token and number of tokens, and every token is in exactly one batch. Tokens are words unless
    ``tokens`` counts them. Null and empty texts have no tokens and are in no batch. Repeated rows
    are packed as often as they come, other columns don't matter, and an empty table gives no rows.
    """
    size = word_count(text) if tokens is None else tokens
    sized = docs.select(F.col(quoted(key)).alias("key"), size.cast("long").alias("_size")).where("_size > 0")
    starts = F.explode(F.expr(f"sequence(0L, _size - 1, {longest}L)")).alias("first_token")
    pieces = sized.select("key", "_size", starts)
    pieces = pieces.select("key", "first_token", F.least(F.lit(longest), F.col("_size") - F.col("first_token")).alias("n_tokens"))
    pieces = materialize(pieces, "sequences")
    counts = np.zeros(longest + 1)
    for row in pieces.groupBy("n_tokens").count().collect():  # at most one row for each length
        counts[row[0]] = row[1]
    limits = bucket_limits(counts, buckets)
    if not limits:
        limits = [longest]
    limit, blocks = F.lit(None).cast("int"), F.lit(1)
    for low, high in reversed(list(zip([0, *limits], limits))):
        limit = F.when(F.col("n_tokens") <= high, high).otherwise(limit)
        blocks = F.when(F.col("n_tokens") <= high, int(counts[low + 1 : high + 1].sum() // _BLOCK) + 1).otherwise(blocks)
    place = F.xxhash64("key", "first_token")
    dealt = pieces.withColumn("padded_length", limit).withColumn("_block", F.pmod(place, blocks)).withColumn("_place", place)
    order = Window.partitionBy("padded_length", "_block").orderBy("_place", "first_token")
    room = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.col("padded_length")))
    dealt = dealt.withColumn("_batch", F.floor((F.row_number().over(order) - 1) / room))
    return (
        dealt.groupBy("padded_length", "_block", "_batch")
        .agg(F.collect_list(F.struct(F.col("key").alias(key), "first_token", "n_tokens")).alias("sequences"), F.sum("n_tokens").alias("n_tokens"))
        .select(
            F.concat_ws("-", "padded_length", "_block", "_batch").alias("batch"),
            "padded_length",
            "n_tokens",
            (F.col("padded_length") * F.size("sequences") - F.col("n_tokens")).alias("padding"),
            "sequences",
        )
    )


def packing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into batches of 32,768 padded words."""
    return pack_batches(spark.read.parquet(table_path(sf_dir, "documents")))
