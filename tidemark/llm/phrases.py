"""Mine collocations: phrases that occur often, and far more often than their parts suggest.

Counting every phrase of up to five words in full would move most of the corpus. The documents are
therefore partitioned into a few shards. A phrase with ``support`` occurrences in all has at least
``support / shards`` of them in some shard, so each shard is mined completely at that lower support,
on hashes alone. The union of the phrases frequent in some shard misses none; only these are then
counted as text over all documents, exactly.

A shard is spread over many tasks, and its size grows with the corpus, not the number of shards: with
more shards than ``support``, every phrase would be frequent in some shard.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import emit_rows, quoted
from tidemark.llm.bitfilter import bit_filter, passing
from tidemark.llm.hashing import mix, word_hashes
from tidemark.session import materialize
from tidemark.sources.tables import table_path

LONGEST = 5
_BLOCK_BYTES = 1 << 22
_HELD_PHRASES = 500_000  # counted in a task before they are passed on
_SPREAD = 64
_ENDS = b".,;:!?\n\x0b\x0c\r"
# Lower case, and a full stop for whatever ends a piece of text.
_PLAIN = bytes(46 if b in _ENDS else b + 32 if 65 <= b < 91 else b for b in range(256))
_BREAK = b" . "


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Some MB of plain texts of one language at a time, with a lone full stop between pieces."""
    waiting, size = {}, 0
    for batch in batches:
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            plain = (text or b"").translate(_PLAIN).replace(b".", _BREAK) + _BREAK
            waiting.setdefault(lang, []).append(plain)
            size += len(plain)
            if size >= _BLOCK_BYTES:
                yield from waiting.items()
                waiting, size = {}, 0
    yield from waiting.items()


def _phrases(lang: str, texts: list[bytes], longest: int, pairs: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every number of words, the places of phrases and a hash of language, number and words.

    With ``pairs``, longer phrases count only where all pairs of neighbours in them pass that filter.
    """
    words = np.concatenate([word_hashes(text) for text in texts])
    fits = words != word_hashes(_BREAK)[0]
    yield 0, np.flatnonzero(fits), words
    seed = np.uint64(zlib.crc32(lang.encode()))
    running, linked = mix(words + seed), fits
    for size in range(1, min(longest, len(words)) + 1):
        if size > 1:
            running = mix(running[:-1]) + words[size - 1 :]
        hashes = mix(running + np.uint64(size))
        if size == 2:
            near = fits[:-1] & fits[1:]
            if pairs is not None:
                near &= passing(pairs, hashes)
        if size > 1:
            linked = linked[:-1] & near[size - 2 :]
        places = np.flatnonzero(linked)
        yield size, places, hashes[places]


def _frequent_in_a_shard(docs: DataFrame, sizes: range, support: int, shards: int, pairs: np.ndarray | None = None) -> DataFrame:
    """Hashes of the phrases that reach their share of ``support`` in at least one shard."""
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    def produce(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for lang, texts in _blocks(batches):
            for size, _, hashes in _phrases(lang, texts, sizes[-1], shared.value):
                if size in sizes:
                    phrase, times = np.unique(hashes, return_counts=True)
                    yield [phrase.view(np.int64), times]

    counted = emit_rows(docs, docs.columns, "phrase long, times long", produce)
    shard = (F.spark_partition_id() % shards).alias("shard")
    local = counted.groupBy(shard, "phrase").agg(F.sum("times").alias("times"))
    return local.where(F.col("times") >= -(-support // shards)).select("phrase")


def _count_exactly(docs: DataFrame, candidates: np.ndarray, support: int) -> DataFrame:
    """Occurrences of candidate phrases in all documents of a language; the empty phrase counts all words."""
    shared = docs.sparkSession.sparkContext.broadcast(candidates)

    def produce(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        held: Counter[tuple] = Counter()
        for lang, texts in _blocks(batches):
            words = b"".join(texts).split()
            for size, places, hashes in _phrases(lang, texts, LONGEST):
                if not size:
                    held[lang, 0, b""] += len(places)
                    continue
                wanted = passing(shared.value, hashes)
                _, first, times = np.unique(hashes[wanted], return_index=True, return_counts=True)
                for i, n in zip(places[wanted][first].tolist(), times.tolist()):
                    held[lang, size, b" ".join(words[i : i + size])] += n
            if len(held) > _HELD_PHRASES:
                yield [*zip(*held), list(held.values())]
                held.clear()
        if held:
            yield [*zip(*held), list(held.values())]

    counted = emit_rows(docs, docs.columns, "lang string, size int, phrase string, times long", produce)
    total = counted.groupBy("lang", "size", "phrase").agg(F.sum("times").alias("times"))
    return total.where((F.col("times") >= support) | (F.col("size") == 0))


def _part(first: Column, size: Column) -> Column:
    """``size`` words of a phrase from the ``first`` one on."""
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def _weakest_cuts(counts: DataFrame) -> DataFrame:
    """Phrases of two words or more with the cut into two parts that scores least. ``part`` splits the
    phrases of a language evenly."""
    totals = counts.where("size = 0").select("lang", F.col("times").alias("n"), F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))).alias("part"))
    part = F.pmod(F.xxhash64("phrase"), F.lit(_SPREAD)).cast("int").alias("part")
    longer = counts.where("size > 1").select("lang", part, "size", "phrase", F.col("times").alias("a"))
    cuts = longer.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
    cuts = cuts.withColumn("left", _part(F.lit(1), F.col("k"))).withColumn("right", _part(F.col("k") + 1, F.col("size")))
    parts = counts.where("size > 0")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("times").alias(name)), ["lang", side])
    whole = {name: F.col(name).cast("decimal(19,0)") for name in ("a", "n", "l", "r")}
    scored = cuts.join(totals, ["lang", "part"]).withColumns({"_top": whole["a"] * whole["n"] * F.lit(1000).cast("decimal(4,0)"), "_under": whole["l"] * whole["r"]})
    least = F.min(F.struct(F.expr("_top div _under").alias("score"), "k", "l", "r", "n")).alias("cut")
    return scored.groupBy("lang", "part", "phrase", "a").agg(least).select("lang", "part", "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score")


def mine_phrases(docs: DataFrame, support: int = 100, top: int = 2000, shards: int = 4, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` collocations of two to five words in every language.

    Texts are read in lower case and split into pieces at ``.,;:!?`` and line ends; words lie between
    blanks and tabs, and phrases never leave their piece. A phrase needs ``support`` occurrences
    (``a``) and is scored by its weakest cut into two parts: ``1000 * a * n / (l * r)``, rounded down,
    with the counts ``l`` and ``r`` of the parts and ``n`` of all words. Phrases that occur only
    inside one longer phrase are left out. Ties go to the more frequent, then to the first by text.

    A null language counts as ``und``; null and empty texts have no words; repeated rows count each
    time; other columns don't matter; an empty table gives no rows.
    """
    rows = docs.select(F.coalesce(F.col(quoted(lang)), F.lit("und")).alias("lang"), F.col(quoted(text)).cast("binary").alias("text"))
    short = materialize(_frequent_in_a_shard(rows, range(1, 3), support, shards), "frequent-pairs")
    long = _frequent_in_a_shard(rows, range(3, LONGEST + 1), support, shards, bit_filter(short, "phrase"))
    candidates = bit_filter(short.unionByName(long), "phrase")
    counts = materialize(_count_exactly(rows, candidates, support), "phrase-counts")

    longer = counts.where("size > 2")
    covered = longer.select("lang", F.col("times").alias("a"), F.explode(F.array(_part(F.lit(1), F.col("size") - 1), _part(F.lit(2), F.col("size")))).alias("phrase"))
    kept = _weakest_cuts(counts).join(covered, ["lang", "phrase", "a"], "left_anti")
    # Each language is ranked in parts first, so that no task sorts all of its phrases.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rank = F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))
    finalists = kept.withColumn("rank", rank).where(F.col("rank") <= top)
    ranked = finalists.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language in ``documents``."""
    return mine_phrases(spark.read.parquet(table_path(sf_dir, "documents")))
