"""Mix sources to target weights by hierarchical budgets.

The leaves of a tree, such as domain, language and source, share a budget of tokens. Every node
passes its budget to its children by weight. A child that can't use its share, even with all the
epochs it may have, leaves the rest to its siblings; only what a whole subtree can't use reaches
the siblings of its parent. A leaf then takes whole epochs and, of the last one, the first
documents in an order drawn from the seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import quoted
from tidemark.session import materialize
from tidemark.sources.tables import table_path

_BINS_SHIFT = 52  # 4,096 ranges of the hash


def word_count(text: str = "text") -> Column:
    """The number of words between blanks, 0 for null."""
    return F.coalesce(F.regexp_count(F.col(quoted(text)), F.lit(r"\S+")), F.lit(0)).cast("long")


def leaf_budgets(leaves: DataFrame, levels: list[str], alpha: float, max_epochs: int, budget: float | None) -> DataFrame:
    """Give every leaf (``levels`` and its ``tokens``) its ``budget`` of tokens.

    A node weighs its tokens to the power ``alpha``. Without a total ``budget``, the total is the
    least at which every leaf gets a whole epoch.
    """
    nodes = leaves.withColumn("share", F.lit(1.0))
    for depth in range(len(levels)):
        node, parent = Window.partitionBy(*levels[: depth + 1]), Window.partitionBy(*levels[:depth], F.lit(0))
        weight = F.pow(F.sum("tokens").over(node), F.lit(alpha))
        # a node's weight is dealt over its leaves, so that they sum to it
        nodes = nodes.withColumn("_w", weight / F.count("*").over(node))
        nodes = nodes.withColumn(f"_weight{depth}", weight).withColumn("share", F.col("share") * weight / F.sum("_w").over(parent))
    if budget is None:
        total = nodes.agg(F.max(F.col("tokens") / F.col("share"))).first()[0] or 0.0
    else:
        total = budget
    given = nodes.withColumn("budget", F.lit(float(total)))
    for depth in range(len(levels)):
        path, above = levels[: depth + 1], levels[:depth]
        children = given.groupBy(*path).agg(
            F.first("budget").alias("_budget"),
            F.first(f"_weight{depth}").alias("_weight"),
            (F.sum("tokens") * max_epochs).alias("_most"),
        )
        order = Window.partitionBy(*above, F.lit(0)).orderBy(F.col("_most") / F.col("_weight"), *path)
        before = F.coalesce(F.sum("_most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        after = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        filled = children.withColumn("_level", (F.col("_budget") - before) / after)
        level = F.max("_level").over(Window.partitionBy(*above, F.lit(0)))
        filled = filled.select(*path, F.least(F.col("_most"), level * F.col("_weight")).alias("_new"))
        given = given.join(filled, path).withColumn("budget", F.col("_new")).drop("_new")
    return given.select(*levels, "tokens", "budget")


def mix_sources(
    docs: DataFrame,
    levels: dict[str, Column],
    tokens: Column | None = None,
    text: str = "text",
    alpha: float = 0.7,
    max_epochs: int = 4,
    budget: float | None = None,
    budget_share: float | None = None,
    seed: int = 17,
) -> DataFrame:
    """The chosen rows of ``docs``, each once for every epoch in which it is chosen, as ``epoch``.

    ``levels`` names the tree's levels from the top and gives each as a column; null counts as the
    empty name. The total is ``budget`` tokens, or ``budget_share`` times the tokens of ``docs``, or
    the least that leaves no row out. A leaf exceeds its budget by less than one document. Rows
    without tokens come with each whole epoch. Equal rows are chosen together, a column named
    ``epoch`` is replaced, and an empty table gives no rows.
    """
    names = list(levels)
    leaf = [F.coalesce(c.cast("string"), F.lit("")).alias(f"_{n}") for n, c in levels.items()]
    columns = [c for c in docs.columns if c != "epoch"]
    rows = docs.select(F.struct(*[F.col(quoted(c)) for c in columns]).alias("_row"), *leaf, F.col(quoted(text)).alias("_text"),
                       (word_count(text) if tokens is None else tokens).alias("_tokens"))
    paths = [f"_{n}" for n in names]
    key = F.xxhash64("_row")
    sizes = materialize(rows.select(*paths, key.alias("_key"), F.col("_tokens").alias("tokens")), "mixing-sizes")
    leaves = materialize(sizes.groupBy(*paths).agg(F.sum("tokens").alias("tokens")).where("tokens > 0"), "mixing-leaves")
    if budget_share is not None:
        budget = (leaves.agg(F.sum("tokens")).first()[0] or 0) * budget_share
    plan = leaf_budgets(leaves, paths, alpha, max_epochs, budget).withColumn("_full", F.floor(F.col("budget") / F.col("tokens")))
    plan = plan.withColumn("_rest", F.col("budget") - F.col("_full") * F.col("tokens")).drop("tokens", "budget")
    plan = materialize(plan, "mixing-budgets")
    # written, so that Spark knows the size of this table of leaves and sends it to the rows while it is small
    cuts = materialize(plan.join(last_places(sizes, plan, paths, seed), paths, "left").drop("_rest"), "mixing-cuts")
    chosen = rows.join(cuts, paths, "left")
    chosen = chosen.withColumn("_full", F.coalesce("_full", F.lit(1)))  # leaves without tokens have no budget
    place = F.xxhash64(F.lit(seed), F.col("_full"), key)
    copies = F.col("_full") + F.when(place <= F.col("_last"), 1).otherwise(0)
    epochs = F.when(copies > 0, F.sequence(F.lit(1), copies.cast("int"))).otherwise(F.array().cast("array<int>"))
    return chosen.select("_row", F.explode(epochs).alias("epoch")).select("_row.*", "epoch")


def last_places(sizes: DataFrame, plan: DataFrame, paths: list[str], seed: int) -> DataFrame:
    """For each leaf, the last place (``_last``) in its unfinished epoch that its budget reaches.

    Places are hashes. The sums of 4,096 ranges tell in which one the budget ends, and only that
    one is put in order, so that no task holds a whole leaf.
    """
    placed = sizes.join(plan.where("_rest > 0"), paths).withColumn("_place", F.xxhash64(F.lit(seed), F.col("_full"), F.col("_key")))
    placed = placed.withColumn("_bin", F.shiftright("_place", _BINS_SHIFT))
    before = Window.partitionBy(*paths).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = placed.groupBy(*paths, "_bin", "_rest").agg(F.sum("tokens").alias("_sum"))
    bins = bins.withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0))).where("_before < _rest")
    ends = bins.groupBy(*paths).agg(F.max("_bin").alias("_bin"), F.max("_before").alias("_before"))
    inside = Window.partitionBy(*paths, "_bin").orderBy("_place").rangeBetween(Window.unboundedPreceding, -1)
    ended = placed.join(ends, [*paths, "_bin"])
    ended = ended.withColumn("_so_far", F.col("_before") + F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
    return ended.where("_so_far < _rest").groupBy(*paths).agg(F.max("_place").alias("_last"))


def corpus_levels() -> dict[str, Column]:
    """Domain (tables or prose, by the text), language and source."""
    domain = F.when(F.col("text").contains(" | "), "tables").otherwise("prose")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def mixture_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of a training mix as large as the corpus, with the epochs that each appears in."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return mix_sources(docs, corpus_levels(), budget_share=1.0).select("doc_id", "lang", "source", "epoch")
