"""Remove long passages that occur more than once, by sorting suffixes bucket by bucket.

Sorting the suffix of every byte needs far more room than the texts. As in difference-cover
sorting, only a sample of the suffixes is ranked, and the others are compared through it. The
sample must meet any two equal passages at the same offset. Here the contents choose it: of each
passage of ``length`` bytes, the places where the hash of the next 64 bytes is least. That takes
two bytes in a hundred, where a periodic cover takes over ten.

Sampled suffixes with equal first 64 bytes are one bucket. Buckets without a second member hold no
repeated passage and are dropped. The others are sorted one after another, and the ranks and common
prefixes of the sampled suffixes tell which passages around them are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import emit_rows, quoted
from tidemark.llm.hashing import mix
from tidemark.session import materialize
from tidemark.sources.tables import table_path

LENGTH = 200
_HEAD = 64
_REACH = LENGTH - _HEAD  # how far before a sampled place a passage with it may start
_SEGMENT = 1 << 16
_BLOCK = 40_000
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def _slide(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - width + size], values[width - size :]) if width > size else values


def sampled(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """For each segment of a text, its sampled places: hash of the head, hash of all passages
    around the place, the place, and the first and last of these passages."""
    for begin in range(0, len(text) - LENGTH + 1, _SEGMENT):
        data = np.frombuffer(text, np.uint8, min(_SEGMENT + LENGTH - 1, len(text) - begin), begin)
        sums, size = data.astype(np.uint64) + np.uint64(1), 1
        while size < 2 * _HEAD:
            if size == _HEAD:
                heads = mix(sums)
            sums = sums[:-size] * _MULTIPLIER + sums[size:]
            sums ^= sums >> np.uint64(32)
            size *= 2
        least = _slide(heads, _REACH + 1)
        padded = np.concatenate([np.zeros(_REACH, np.uint64), least, np.zeros(_REACH, np.uint64)])
        highest = ~_slide(~padded, _REACH + 1)  # of the passages around each place
        places = np.flatnonzero(highest == heads)
        around = np.lib.stride_tricks.sliding_window_view(padded, _REACH + 1)[places] == heads[places, None]
        first = places - _REACH + around.argmax(1)
        last = places - around[:, ::-1].argmax(1)
        rest = LENGTH - 2 * _HEAD
        whole = [mix(sums[at]) + sums[at + rest] for at in (first, last)]
        spans = mix(mix(whole[0]) + whole[1] + ((places - first) * LENGTH + last - first).astype(np.uint64))
        yield heads[places].view(np.int64), spans.view(np.int64), places + begin, first + begin, last + begin


def _common(order: np.ndarray, bucket: np.ndarray, texts: list[bytes], width: int) -> np.ndarray:
    """The common prefix of each text with the one before it in ``order``; -1 between buckets."""
    padded = np.frombuffer(b"".join(t.ljust(width, b"\0") for t in texts), np.uint8).reshape(len(texts), width)[order]
    sizes = np.array([len(t) for t in texts])[order]
    same = np.concatenate([padded[1:] == padded[:-1], np.zeros((len(texts) - 1, 1), bool)], axis=1).argmin(1)
    same = np.minimum(same, np.minimum(sizes[1:], sizes[:-1]))
    return np.concatenate([[-1], np.where(bucket[order][1:] == bucket[order][:-1], same, -1)])


def equal_passages(bucket: np.ndarray, before: list[bytes], after: list[bytes], nearest: np.ndarray, farthest: np.ndarray) -> np.ndarray:
    """For every sampled suffix (row) and start before it (column), whether the passage is repeated.

    ``before`` holds the text before each place, backwards, and ``after`` the suffix itself. The
    passages of a suffix start ``nearest`` to ``farthest`` bytes before it.
    """
    count = len(bucket)
    forward = np.array(sorted(range(count), key=lambda i: (bucket[i], after[i])))
    backward = np.array(sorted(range(count), key=lambda i: (bucket[i], before[i])))
    ahead, behind = _common(forward, bucket, after, LENGTH), _common(backward, bucket, before, _REACH)
    found = np.zeros((count, _REACH + 1), bool)
    right, left = np.empty(count, np.int64), np.empty(count, np.int64)
    for start in range(int(nearest.min()), int(farthest.max()) + 1):
        rows = np.flatnonzero((nearest <= start) & (start <= farthest))
        right[forward] = np.cumsum(ahead < LENGTH - start)
        left[backward] = np.cumsum(behind < start)
        names = left[rows] * (count + 1) + right[rows]
        _, name, times = np.unique(names, return_inverse=True, return_counts=True)
        found[rows, start] = times[name] > 1
    return found


def _runs(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last column of every run of true values."""
    edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    rows, first = np.nonzero(edges == 1)
    return rows, first, np.nonzero(edges == -1)[1] - 1


def _samples(texts: DataFrame) -> DataFrame:
    def produce(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for place, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for head, span, at, first, last in sampled(text or b""):
                    yield [head, span, np.full(len(at), place), at, first, last]

    schema = "head long, span long, row long, at long, `first` long, `last` long"
    return emit_rows(texts, ["_place", F.col("_text").cast("binary")], schema, produce)


def _with_text(texts: DataFrame, suffixes: DataFrame) -> DataFrame:
    """The sampled suffixes with the text before and after their places."""
    fields = ("head", "at", "first", "last")
    lists = suffixes.groupBy("row").agg(*[F.collect_list(F.col(c)).alias(c) for c in fields])

    def produce(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for row, text, *columns in zip(*(c.to_pylist() for c in batch.columns)):
                head, at, first, last = columns
                before = [text[f:a][::-1] for f, a in zip(first, at)]
                yield [head, [row] * len(at), at, first, last, before, [text[a : e + LENGTH] for a, e in zip(at, last)]]

    joined = texts.join(lists.hint("shuffle_hash"), F.col("_place") == F.col("row"))
    schema = "head long, row long, at long, `first` long, `last` long, before binary, after binary"
    return emit_rows(joined, ["row", F.col("_text").cast("binary"), *fields], schema, produce)


def _sort_buckets(suffixes: DataFrame) -> DataFrame:
    """The repeated passages in each bucket, as ranges of bytes (``row``, ``start``, ``end``)."""

    def solve(table: pa.Table) -> list:
        bucket, at, first, last = (table.column(c).to_numpy() for c in ("head", "at", "first", "last"))
        found = equal_passages(bucket, table.column("before").to_pylist(), table.column("after").to_pylist(), at - last, at - first)
        rows, near, far = _runs(found)
        return [table.column("row").to_numpy()[rows], at[rows] - far, at[rows] - near + LENGTH]

    def produce(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= _BLOCK:
                table = pa.Table.from_batches(waiting)
                heads = table.column("head").to_numpy()
                whole = int(np.searchsorted(heads, heads[-1]))  # the last bucket may go on
                if whole:
                    yield solve(table.slice(0, whole))
                    waiting = table.slice(whole).to_batches()
        if waiting and sum(b.num_rows for b in waiting):
            yield solve(pa.Table.from_batches(waiting))

    placed = suffixes.repartition("head").sortWithinPartitions("head")
    return emit_rows(placed, placed.columns, "row long, start long, `end` long", produce)


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """Ranges of bytes of each row (``_place``, ``_text``) that repeated passages cover."""
    samples = materialize(_samples(texts), "suffix-samples")
    shared = samples.groupBy("head").count().where("count > 1").select("head")
    samples = materialize(samples.join(shared, "head"), "shared-suffixes")
    # equal surroundings repeat every passage in them, and one of them stands for all in its bucket
    one = F.min(F.struct("row", "at", "first", "last")).alias("one")
    spans = materialize(samples.groupBy("head", "span").agg(F.count("*").alias("times"), one), "suffix-spans")
    whole = samples.join(spans.where("times > 1").select("head", "span"), ["head", "span"])
    whole = whole.select("row", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end"))
    mixed = spans.groupBy("head").count().where("count > 1").select("head")
    suffixes = spans.join(mixed, "head").select("head", "one.*")
    return whole.unionByName(_sort_buckets(_with_text(texts, suffixes)))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the bytes of passages of 200 bytes that also start somewhere else.

    Returns ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``left``, the bytes
    that remain. A passage may recur in the same text, and copies overlap freely. Every row gives
    one row. Null and short texts lose nothing, repeated rows lose all from 200 bytes on, other
    columns don't matter, and an empty table gives no rows.
    """
    rows = docs.select(F.col(quoted(key)).alias("_key"), F.col(quoted(text)).alias("_text"))
    rows = rows.withColumn("_place", F.xxhash64("_key", "_text"))
    ranges = materialize(repeated_ranges(rows), "repeated-ranges")
    lists = ranges.groupBy("row").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    joined = rows.join(lists.hint("shuffle_hash"), F.col("_place") == F.col("row"), "left")
    keys = joined.schema["_key"].dataType.simpleString()

    def produce(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            texts, starts, ends = (c.to_pylist() for c in batch.columns[1:])
            done = [cut(t or b"", s or [], e or []) for t, s, e in zip(texts, starts, ends)]
            yield [batch.column(0), *map(list, zip(*done))] if done else [batch.column(0), [], [], [], []]

    schema = f"`{key}` {keys}, n_bytes long, n_removed long, n_spans long, left binary"
    return emit_rows(joined, ["_key", F.col("_text").cast("binary"), "starts", "ends"], schema, produce)


def cut(text: bytes, starts: list[int], ends: list[int]) -> tuple[int, int, int, bytes]:
    """Bytes, removed bytes, removed runs and what is left of a text without the given ranges."""
    left, done, runs = [], 0, 0
    for start, end in sorted(zip(starts, ends)):
        if start > done or not runs:
            left.append(text[done:start])
            runs += 1
        done = max(done, end)
    rest = b"".join([*left, text[done:]])
    return len(text), len(text) - len(rest), runs, rest


def repeats_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document."""
    cleaned = remove_repeats(spark.read.parquet(table_path(sf_dir, "documents")))
    return cleaned.withColumn("kept_sha256", F.sha2("left", 256)).drop("left")
