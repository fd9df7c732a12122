"""Keyed stores on plain Parquet folders: the star schema by month, and a log of runs.

Both write every load into folders of its own and list the folders in force in a commit list, so a
load that dies half-way leaves no partial merge behind and no reader ever sees one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.joins import latest_per_key, merge_upsert
from tidemark.sources.commits import Commits

FACT_KEY = ["ticker_symbol", "date_id"]
_MONTH = "date_month"


def _month() -> Column:
    return F.substring(F.col("date_id").cast("string"), 1, 7)


class StarStore:
    """The fact and its date and market dimensions, each cut into months.

    A load reads and writes only the months it has rows for; all others keep their files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.commits = Commits(spark, self.root)

    def version(self) -> int | None:
        """The number of loads so far, or None for a store that was never written."""
        return self.commits.latest()[0] or None

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/{folder}" for folder in folders])

    def table(self, name: str) -> DataFrame | None:
        folders = [folder for part, folder in self.commits.latest()[1].items() if part.startswith(f"{name}/")]
        return self._read(folders) if folders else None

    def _merge(self, in_force: dict[str, str], name: str, run: DataFrame,
               merge: Callable[[DataFrame, DataFrame], DataFrame]) -> dict[str, str]:
        """Write the months of ``run``, merged with what they hold, and return their new folders."""
        months = sorted(r[0] for r in run.select(_month()).distinct().collect())
        stored = [in_force[f"{name}/{m}"] for m in months if f"{name}/{m}" in in_force]
        target = self._read(stored) if stored else self.spark.createDataFrame([], run.schema)
        folder = f"{name}/load={uuid.uuid4().hex}"
        merge(target, run).withColumn(_MONTH, _month()).write.partitionBy(_MONTH).parquet(f"{self.root}/{folder}")
        return {f"{name}/{m}": f"{folder}/{_MONTH}={m}" for m in months}

    def upsert(self, fact: DataFrame, dim_date: DataFrame, dim_market: DataFrame) -> int:
        """Merge one run's fact and dimensions by key and commit all three at once."""
        if not fact.groupBy(*FACT_KEY).count().where("count > 1").isEmpty():
            raise ValueError("the run holds a fact key twice")
        number, in_force = self.commits.latest()
        market = self.table("dim_market")
        top = 0 if market is None else market.agg(F.max("market_id")).first()[0]
        written = self._merge(in_force, "fact", fact, lambda old, new: merge_upsert(old, new, FACT_KEY))
        written |= self._merge(in_force, "dim_date", dim_date, lambda old, new: merge_upsert(old, new, ["date_id"]))
        written |= self._merge(in_force, "dim_market", dim_market, lambda old, new: merge_market(old, new, top))
        self.commits.record(number + 1, in_force | written)
        return number + 1


def merge_market(target: DataFrame, source: DataFrame, top: int | None = None) -> DataFrame:
    """Merge the market dimension on date_id: matched dates keep their market_id and take the
    new index volume; new dates are numbered in date order after ``top``, the target's maximum by
    default.

    The numbering window has no partition key; it runs over the new dates of one run only.
    """
    if top is None:
        top = target.agg(F.coalesce(F.max("market_id"), F.lit(0))).first()[0]
    matched = target.select("date_id", "market_id").join(source.select("date_id", "index_volume"), "date_id")
    fresh = source.join(target.select("date_id"), "date_id", "left_anti")
    fresh = fresh.select(
        (F.lit(top) + F.row_number().over(Window.orderBy("date_id"))).cast("int").alias("market_id"),
        "date_id",
        "index_volume",
    )
    untouched = target.join(source.select("date_id"), "date_id", "left_anti")
    return untouched.select("market_id", "date_id", "index_volume").unionByName(
        matched.select("market_id", "date_id", "index_volume")
    ).unionByName(fresh)


class KeyedStore:
    """The latest row of every key, kept as a snapshot and the runs written since.

    A run writes only its own rows. Reading takes, per key, the row with the greatest ``order`` over
    the snapshot and the later runs, an aggregation combined on the map side. Once ``fold_after`` runs
    have gathered, they and the snapshot are folded into a new snapshot, so reads stay short however
    old the store is. A run repeated under its name replaces itself.
    """

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str], order: Sequence[str], fold_after: int = 50):
        self.spark, self.root = spark, root.rstrip("/")
        self.key, self.order, self.fold_after = list(key), list(order), fold_after
        self.commits = Commits(spark, self.root)

    def version(self) -> int | None:
        return self.commits.latest()[0] or None

    def runs(self) -> list[str]:
        """What the store is read from: the snapshot, if there is one, and the names of later runs."""
        return sorted(self.commits.latest()[1])

    def _latest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.key, self.order, [c for c in rows.columns if c not in self.key])

    def _write(self, rows: DataFrame) -> str:
        folder = f"rows-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.root}/{folder}")
        return folder

    def table(self) -> DataFrame | None:
        """The current row of every key, or None for a store that was never written."""
        folders = self.commits.latest()[1].values()
        return self._latest(self.spark.read.parquet(*[f"{self.root}/{f}" for f in folders])) if folders else None

    def append(self, rows: DataFrame, run: str) -> None:
        """Write the latest row per key of one run."""
        number, in_force = self.commits.latest()
        self.commits.record(number + 1, in_force | {run: self._write(self._latest(rows))})
        if len(in_force) >= self.fold_after:
            self.fold()

    def fold(self) -> None:
        """Replace the snapshot and all runs by a new snapshot."""
        number, _ = self.commits.latest()
        self.commits.record(number + 1, {"snapshot": self._write(self.table())})
