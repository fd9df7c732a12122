"""Find benchmark passages in documents with a prefix-filtered set join.

A benchmark item is cut into windows of ten words, and a window is a set of shingles of three words.
A document that holds the window holds all of its shingles, so it is enough to look for one, and the
rarest finds the fewest false candidates. Hence:

1. count the benchmark's shingles over all documents; a window with a shingle that never occurs is
   dropped, and of every other one the rarest shingle is kept with its place in the window;
2. join these shingles with the places in documents where they occur;
3. drop places from where the window would begin before the document or end after it, and compare
   the words of the others with those of the window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import Texts, add_columns, emit_rows, quoted
from tidemark.llm.bitfilter import bit_filter, passing
from tidemark.llm.hashing import mix, word_hashes
from tidemark.session import materialize
from tidemark.sources.tables import table_path

WINDOW = 10
_SHINGLE = 3
_CHUNK_BYTES = 1 << 20
# Words are made of digits, letters in lower case and everything outside ASCII.
_PLAIN = bytes(b if b >= 128 or 48 <= b < 58 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32 for b in range(256))
_BREAK = b"_"  # no word: it parts the texts of a chunk


def _shingles(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for every ``width`` neighbouring words."""
    out = words[: max(0, len(words) - width + 1)] + np.uint64(width)
    for i in range(1, width):
        out = mix(out) + words[i : i + len(out)]
    return mix(out)


def _chunks(texts: Texts) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Plain texts, some MB at a time, with the hashes of their words and a break after each text."""
    chunk, size = [], 0
    for i, text in enumerate(texts):
        chunk.append((text or b"").translate(_PLAIN))
        size += len(chunk[-1])
        if size > _CHUNK_BYTES or i == len(texts) - 1:
            yield chunk, word_hashes(b" _ ".join(chunk) + b" _")
            chunk, size = [], 0


def benchmark_windows(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """The windows of every item: their words, and the hashes of their shingles in order. An item
    shorter than a window is one window, and one shorter than a shingle is one shingle."""

    def produce(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for name, value in zip(*(c.to_pylist() for c in batch.columns)):
                words = (value or b"").translate(_PLAIN).split()
                if not words:
                    continue
                size = min(WINDOW, len(words))
                hashes = _shingles(word_hashes(b" ".join(words)), min(_SHINGLE, size)).view(np.int64)
                count = len(words) - size + 1
                tokens = np.lib.stride_tricks.sliding_window_view(hashes, len(hashes) - count + 1)
                yield [[name] * count, [b" ".join(words[i : i + size]) for i in range(count)], [size] * count, list(tokens)]

    columns = [F.col(quoted(item)).cast("string"), F.col(quoted(text)).cast("binary")]
    return emit_rows(benchmark, columns, "item string, window string, size int, tokens array<long>", produce)


def _count_shingles(docs: DataFrame, text: str, wanted: np.ndarray, widths: list[int]) -> DataFrame:
    """How often each wanted shingle occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def produce(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for _, words in _chunks(batch.column(0).to_pylist()):
                for width in widths:
                    hashes = _shingles(words, width)
                    tokens, times = np.unique(hashes[passing(shared.value, hashes)], return_counts=True)
                    yield [tokens.view(np.int64), times]

    counted = emit_rows(docs, [F.col(quoted(text)).cast("binary")], "token long, times long", produce)
    return counted.groupBy("token").agg(F.sum("times").alias("times"))


def rarest_shingles(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """Of each distinct window whose shingles all occur in documents, the rarest shingle."""
    distinct = windows.select("window", "size", "tokens").distinct()
    tokens = distinct.select("window", "size", F.size("tokens").alias("parts"), F.posexplode("tokens").alias("offset", "token"))
    best = F.min(F.struct("times", "token", "offset")).alias("best")
    found = tokens.join(counts, "token").groupBy("window", "size", "parts").agg(best, F.count("*").alias("present"))
    return found.where("present = parts").select("window", "size", "best.token", "best.offset")


def _add_candidates(docs: DataFrame, text: str, wanted: np.ndarray, widths: list[int], keep: list[str] | None) -> DataFrame:
    """Documents with ``n_words`` and the places of wanted shingles, each with the words around it."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)
    mark, reach = word_hashes(_BREAK)[0], WINDOW - 1

    def compute(texts: Texts) -> list:
        sizes, places = [], []
        for plain, words in _chunks(texts):
            ends = np.flatnonzero(words == mark)
            starts = np.concatenate([[0], ends[:-1] + 1])
            sizes += (ends - starts).tolist()
            found = [[] for _ in plain]
            for width in widths:
                hashes = _shingles(words, width)
                hits = np.flatnonzero(passing(shared.value, hashes))
                rows = np.searchsorted(ends, hits)
                for row, place, token in zip(rows.tolist(), (hits - starts[rows]).tolist(), hashes[hits].view(np.int64).tolist()):
                    found[row].append((token, place))
            for row, hits in enumerate(found):
                split = plain[row].split() if hits else []
                places.append([(t, p, max(0, p - reach), b" ".join(split[max(0, p - reach) : p + WINDOW])) for t, p in hits])
        return [sizes, places]

    added = "n_words long, _places array<struct<token:long,place:int,first:int,around:string>>"
    return add_columns(docs, added, compute, text, keep)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                            item_text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Every document with ``n_words``, ``n_hit`` (words inside benchmark windows) and ``items`` (the
    sorted ids, as text, of the items that have a window in it).

    Words are runs of digits, letters and non-ASCII characters, compared in lower case. A window is
    ten words in a row of an item; a shorter item is one window. Null and empty texts have no words
    and match nothing, on both sides. Repeated documents each get their row, repeated items count
    once, an item without id marks words but isn't listed, and empty tables match nothing. Input
    columns named like the three new ones are replaced.
    """
    windows = materialize(benchmark_windows(benchmark, item, item_text), "benchmark-windows")
    widths = sorted(r[0] for r in windows.select(F.least("size", F.lit(_SHINGLE))).distinct().collect())
    tokens = windows.select(F.explode("tokens").alias("token"))
    counts = _count_shingles(docs, text, bit_filter(tokens, "token"), widths)
    rarest = materialize(rarest_shingles(windows, counts), "rarest-shingles")

    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("n_words", "n_hit", "items")]
    staged = _add_candidates(docs, text, bit_filter(rarest, "token"), widths, keep)
    staged = materialize(staged.withColumn("_row", F.monotonically_increasing_id()), "shingle-places")
    begin = F.col("place") - F.col("offset")
    inside = (begin >= F.col("first")) & (begin + F.col("size") <= F.col("n_words"))
    same = F.slice(F.split("around", " "), begin - F.col("first") + 1, F.col("size")) == F.split("window", " ")
    places = staged.select("_row", "n_words", F.inline("_places")).join(rarest, "token")
    hits = materialize(places.where(inside).where(same).select("_row", begin.alias("begin"), "size", "window"), "benchmark-hits")

    spans = hits.groupBy("_row").agg(F.sort_array(F.collect_set(F.struct("begin", (F.col("begin") + F.col("size")).alias("end")))).alias("spans"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words")),
        lambda done, s: F.struct(
            F.greatest(done["end"], s["end"]).alias("end"),
            (done["words"] + F.greatest(F.lit(0), s["end"] - F.greatest(done["end"], s["begin"]))).alias("words"),
        ),
    )
    listed = hits.select("_row", "window").distinct().join(windows.select("window", "item").distinct(), "window")
    listed = listed.select("_row", "item").distinct().groupBy("_row").agg(F.sort_array(F.collect_list("item")).alias("items"))
    out = staged.drop("_places").join(spans.select("_row", covered["words"].alias("n_hit")), "_row", "left").join(listed, "_row", "left")
    return out.select(*[F.col(quoted(c)) for c in keep], "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                      F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is made of benchmark passages, and a digest of the items."""
    docs, benchmark = (spark.read.parquet(table_path(sf_dir, name)) for name in ("documents", "benchmark"))
    found = find_benchmark_passages(docs, benchmark, keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
