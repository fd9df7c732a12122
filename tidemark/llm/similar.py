"""Near-duplicate documents: an exact Jaccard join of word shingles by partition signatures.

Sets of similar size form a band, in which similar sets differ in at most ``k`` shingles. The
shingles are dealt over partitions by their hash, and these over parts. ``k`` differences leave a
partition with so few of them that some choice of its parts is untouched, so similar sets share
the signature of that choice. Sets that share one are candidates, and their whole sets decide.

Large sets would need a signature for each of their hundreds of partitions. About a third of these
stay untouched even at the limit, so 64 of them miss a similar pair once in over ten billion.
"""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import Texts, add_columns, quoted
from tidemark.llm.components import connected_components
from tidemark.llm.hashing import mix, shingles
from tidemark.session import materialize
from tidemark.sources.tables import table_path

_BAND_RATIO = 1.4
_MANY = 64
_LEADERS = 3
_BLOCK = 100_000  # shingles in a block of sets, each set counting as 100 more
_COLUMNS = 4_096


@lru_cache(maxsize=None)
def band_plan(band: int, percent: int) -> tuple[int, int, np.ndarray]:
    """Partitions of a band, parts of each, and the choices of parts to sign, one in each column."""
    largest = math.ceil(_BAND_RATIO ** (band + 1)) - 1
    k = 2 * largest * (100 - percent) // (100 + percent)
    spoiled, parts = (2, 5) if k <= 20 else (1, 3) if k < _MANY else (0, 1)
    partitions = -(-(k + 1) // (spoiled + 1))
    chosen = list(combinations(range(parts), parts - spoiled))
    choices = np.zeros((parts, len(chosen)), np.uint64)
    for i, members in enumerate(chosen):
        choices[list(members), i] = 1
    return partitions, parts, choices


def signatures(hashes: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of a set of shingle hashes, for its own band and the next one that it can reach."""
    size = len(hashes)
    if size * 100 // percent == size:  # similar sets are equal
        return np.empty(0, np.int64)
    low, high = (int(math.log(n) / math.log(_BAND_RATIO) + 1e-9) for n in (size, size * 100 // percent))
    found = []
    for band in range(low, high + 1):
        partitions, parts, choices = band_plan(band, percent)
        place = ((mix(hashes + np.uint64(band)) >> np.uint64(32)) * np.uint64(partitions * parts)) >> np.uint64(32)
        place = place.astype(np.int64)
        if partitions > _MANY:
            inside = place < _MANY
            place, members, partitions = place[inside], hashes[inside], _MANY
        else:
            members = hashes
        sums = np.zeros(partitions * parts, np.uint64)
        np.add.at(sums, place, mix(members))
        counts = np.bincount(place, minlength=len(sums))
        signed = sums.reshape(partitions, parts) @ choices
        numbers = np.arange(signed.size, dtype=np.uint64) + np.uint64(band << 32)
        signed = mix(signed.ravel() ^ mix(numbers))
        if parts == 1:  # of many partitions, those with few shingles tell little
            signed = signed[counts > 2]
        found.append(signed)
    return np.concatenate(found).view(np.int64)


def fingerprint(hashes: np.ndarray) -> int:
    return int(np.bitwise_xor.reduce(mix(hashes + np.uint64(len(hashes)))).view(np.int64)) if len(hashes) else 0


def shingle_sets(docs: DataFrame, text: str, keep: list[str], width: int, percent: int) -> DataFrame:
    """Size, fingerprint and signatures of every text's set of shingles."""

    def compute(texts: Texts) -> list:
        sets = [shingles(t, width) for t in texts]
        return [[len(s) for s in sets], [fingerprint(s) for s in sets], [signatures(s, percent) if len(s) else [] for s in sets]]

    return add_columns(docs, "_n long, _set long, _signatures array<long>", compute, text, keep)


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough."""
    left = sets.select(F.col("_set").alias("a"), F.col("_n").alias("n"), F.col("hashes").alias("left"))
    right = sets.select(F.col("_set").alias("b"), F.col("_n").alias("m"), F.col("hashes").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    similar = 100 * both >= percent * (F.col("n") + F.col("m") - both)
    return pairs.join(left, "a").join(right, "b").where(similar).select("a", "b")


def leaders_of(left: DataFrame, number: int) -> DataFrame:
    """The sets of each group that are in most groups; every task passes on no more than ``number`` of a group.

    Copies of a text share many groups. Led by the same few of them, they are compared with those
    alone, and not with another one for each group.
    """
    often = left.groupBy("v").agg(F.count("*").alias("often"))
    left = left.join(often, "v")
    place = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("often"), "v"))
    return left.withColumn("place", place).where(F.col("place") <= number).select("group", "v", "n", "component")


def candidates(left: DataFrame, leaders: DataFrame, percent: int) -> DataFrame:
    """The sets ``a`` and leaders ``b`` of their groups that may be similar and aren't connected yet."""
    close = F.least("n", "m") * 100 >= percent * F.greatest("n", "m")
    pairs = left.join(leaders.toDF("group", "w", "m", "other"), "group").where("v != w AND component != other").where(close)
    return pairs.select(F.col("v").alias("a"), F.col("w").alias("b"))


def chains(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one that a chain of similar sets reaches from it."""
    sizes = np.array([len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = counts[column] > 1
    row, column = np.repeat(np.arange(len(sets)), sizes)[several], np.unique(column[several], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + _COLUMNS]))
        rows, place = np.unique(row[part], return_inverse=True)
        has = np.zeros((len(rows), _COLUMNS), np.float32)
        has[place, column[part] - start] = 1
        both[np.ix_(rows, rows)] += has @ has.T
    similar = (100 + percent) * both.astype(np.int64) >= percent * (sizes[:, None] + sizes)
    np.fill_diagonal(similar, True)
    first = np.arange(len(sets))
    while True:
        least = np.where(similar, first, len(sets)).min(axis=1)
        if (least == first).all():
            return first
        first = least


def linked_in_blocks(left: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar sets of each group, without making a row for each pair.

    Groups with the same leader, the set that is in most groups, are taken together, so that two sets
    are compared once and not in each group. Every task compares two blocks of bounded size and
    returns one link for a set at most.
    """
    often = left.groupBy("v").agg(F.count("*").alias("often"))
    leaders = left.join(often, "v").groupBy("group").agg(F.max(F.struct("often", "v")).alias("first"))
    led = left.join(leaders, "group").select(F.col("first.v").alias("leader"), "v", "n").distinct()
    led = materialize(led, "similar-blocks")
    blocks = led.groupBy("leader").agg(F.ceil(F.sum(F.col("n") + 100) / _BLOCK).cast("int").alias("blocks"))
    rows = led.join(blocks, "leader").withColumn("block", F.pmod(F.xxhash64("v"), "blocks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.join(sets.select(F.col("_set").alias("v"), "hashes"), "v")
    rows = rows.select("leader", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "v", "hashes")

    def compare(table: pa.Table) -> pa.Table:
        v, hashes = table["v"].to_numpy(), table["hashes"].combine_chunks()
        values, ends = hashes.values.to_numpy(), hashes.offsets.to_numpy()
        first = chains([values[i:j] for i, j in zip(ends[:-1], ends[1:], strict=True)], percent)
        linked = first != np.arange(len(v))
        return pa.table({"a": v[linked], "b": v[first[linked]]})

    return rows.groupBy("leader", "x", "y").applyInArrow(compare, "a long, b long")


def without(left: DataFrame, leaders: DataFrame) -> DataFrame:
    """The sets of each group but its leaders."""
    return left.select("group", "v", "n").join(leaders.select("group", "v"), ["group", "v"], "left_anti")


def similar_sets(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of all sets that are similar to another one.

    ``groups`` has the sets (``v``, of size ``n``) with a common signature. First every set is
    compared with one other, the leader with which it shares most groups; that connects nearly all
    copies of a text. From then on only sets in different components are compared: those of each
    ``group`` with its first few, which then leave, and what is still apart in blocks.
    """

    def joined(links: DataFrame, known: DataFrame) -> DataFrame:
        """The components after ``links`` are added to the known ones."""
        links = materialize(links, "similar-links")
        return known if links.isEmpty() else materialize(connected_components(links.unionByName(known.toDF("a", "b"))), "similar-components")

    def apart(rows: DataFrame) -> DataFrame:
        """The groups whose sets are in several components, with these."""
        rows = rows.join(components.withColumnRenamed("node", "v"), "v", "left")
        rows = rows.select("group", "v", "n", F.coalesce("component", "v").alias("component"))
        several = rows.groupBy("group").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
        return materialize(rows.join(several, "group", "left_semi"), "similar-rest")

    alone = groups.select("group", "v", "n", F.col("v").alias("component"))
    shared = candidates(alone, leaders_of(alone, 1), percent).groupBy("a", "b").count()
    first = materialize(shared.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b")), "similar-candidates")
    components = materialize(connected_components(linked(first, sets, percent)), "similar-components")
    left = apart(groups)
    if left.isEmpty():
        return components
    leaders = materialize(leaders_of(left, _LEADERS), "similar-leaders")
    pairs = candidates(left, leaders, percent).distinct().join(first, ["a", "b"], "left_anti")
    components = joined(linked(materialize(pairs, "similar-candidates"), sets, percent), components)
    left = apart(left.select("group", "v", "n"))  # most groups are whole by now
    left = left if left.isEmpty() else apart(without(left, leaders))
    return components if left.isEmpty() else joined(linked_in_blocks(left, sets, percent), components)


def link_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component`` of every document.

    Texts are similar when their sets of ``width``-word shingles share at least ``percent`` percent
    of all shingles in either. ``component`` is the least key that a chain of similar texts reaches.
    Every row gives one row. Null and blank texts have no shingles and are alone, repeated rows are
    in one component, other columns don't matter, and an empty table gives no rows.
    """
    rows = docs.select(F.col(quoted(key)).alias("_key"), F.col(quoted(text)).alias("_text"))
    rows = rows.withColumn("_place", F.xxhash64("_key", "_text"))
    measured = materialize(shingle_sets(rows, "_text", ["_key", "_place"], width, percent), "shingle-sets")
    same = measured.where("_n > 0").groupBy("_set", "_n")
    classes = same.agg(F.min("_key").alias("least"), F.min("_place").alias("_place"), F.first("_signatures").alias("signed"))
    classes = materialize(classes, "shingle-classes")

    signed = classes.select(F.col("_set").alias("v"), F.col("_n").alias("n"), F.explode("signed").alias("group"))
    groups = signed.groupBy("group").agg(F.count("*").alias("size"), F.bit_xor("v").alias("members")).where("size > 1")
    groups = groups.groupBy("size", "members").agg(F.min("group").alias("group")).select("group")  # one of those with equal members
    groups = materialize(signed.join(groups, "group"), "signature-groups")

    wanted = classes.join(groups.select(F.col("v").alias("_set")).distinct(), "_set", "left_semi").select("_place")
    texts = rows.join(wanted, "_place", "left_semi")

    def compute(texts: Texts) -> list:
        sets = [shingles(t, width) for t in texts]
        return [[fingerprint(s) for s in sets], [len(s) for s in sets], [s.view(np.int64) for s in sets]]

    sets = materialize(add_columns(texts, "_set long, _n long, hashes array<long>", compute, "_text", []), "shingle-hashes")
    components = similar_sets(groups, sets, percent)
    reached = classes.select(F.col("_set").alias("node"), "least").join(components, "node", "left")
    reached = reached.withColumn("component", F.coalesce("component", "node"))
    least = reached.groupBy("component").agg(F.min("least").alias("least"))
    labels = reached.select("node", "component").join(least, "component").select(F.col("node").alias("_set"), "least")
    return measured.join(labels, "_set", "left").select(
        F.col("_key").alias(key), F.col("_n").alias("n_shingles"), F.when(F.col("_n") > 0, F.col("least")).otherwise(F.col("_key")).alias("component")
    )


def similarity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents with their component of texts that share 85 % of their four-word shingles."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return link_similar(docs, width=4, percent=85).withColumnRenamed("component", "component_id")


def drop_similar(docs: DataFrame) -> DataFrame:
    """One document of each component of similar texts: that with the least ``doc_id``."""
    others = link_similar(docs).where("component != doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti")
