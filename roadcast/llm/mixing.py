"""Mixing sources to target weights along a tree of groups.

A token budget flows from the root to the leaves. At each node it is shared
among the children by weight; a child that has fewer tokens than its share gives
the rest to its siblings, and only what a whole family cannot use has already
gone to the family's own siblings one level up. Each leaf then takes whole
seeded epochs of its documents and, from the next epoch, the shortest prefix
that reaches its budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcast.llm.storage import stored

#: Slices of an epoch's order; only the slice in which a leaf's budget ends is ordered document by document.
SLICES = 4096


def default_tokens(text_col: str = "text") -> Column:
    """Four bytes a token, rounded up: close enough for budgets, and free of any tokenizer."""
    return F.ceil(F.coalesce(F.octet_length(text_col), F.lit(0)) / 4).cast("bigint")


def share_budget(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Add ``budget`` to siblings: their parent's ``available`` budget by ``weight``, none above its ``capacity``.

    Siblings are taken in the order in which growing shares would fill them.
    The first ones are full as long as sharing the rest by weight would still
    give them more than they hold.
    """
    order = Window.partitionBy(*parent).orderBy("fills_at", "capacity", "node")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = F.greatest((F.col("available") - F.coalesce(F.sum("capacity").over(before), F.lit(0))) / F.sum("weight").over(onward), F.lit(0.0))
    return (
        nodes.withColumn("fills_at", F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(F.lit(float("inf"))))
        .withColumn("level", F.when(F.sum("weight").over(onward) > 0, level).otherwise(0.0))
        .withColumn("full", F.col("fills_at") <= F.col("level"))
        # the level of the first sibling that is not full holds for all behind it
        .withColumn("level", F.min(F.when(~F.col("full"), F.struct("fills_at", "capacity", "node", "level"))).over(Window.partitionBy(*parent))["level"])
        .withColumn("budget", F.when(F.col("full"), F.col("capacity").cast("double")).otherwise(F.col("level") * F.col("weight")))
        .drop("fills_at", "level", "full", "available", "weight", "capacity", "node")
    )


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total: Column, max_epochs: int) -> DataFrame:
    """The token budget of each leaf; ``leaves`` has the level columns and ``tokens``.

    ``weights[level]`` gives weights by value; values it lacks weigh 1. A
    level that has no weights is shared in proportion to the tokens it holds.
    """
    leaves = leaves.withColumn("_root", F.lit(0))
    budgets = leaves.groupBy("_root").agg(F.sum("tokens").alias("all_tokens")).select("_root", total.cast("double").alias("budget"))
    for depth, level in enumerate(levels):
        parent = ["_root", *levels[:depth]]
        nodes = leaves.groupBy(*parent, level).agg((F.sum("tokens") * max_epochs).alias("capacity"))
        given = weights.get(level)
        weight = F.col("capacity").cast("double")
        if given is not None:
            weight = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in given.items() for x in pair]), F.col(level)), F.lit(1.0)) if given else F.lit(1.0)
        nodes = nodes.withColumn("weight", weight.cast("double")).withColumn("node", F.col(level))
        budgets = share_budget(nodes.join(budgets.withColumnRenamed("budget", "available"), parent), parent)
    return budgets.drop("_root")


def mix_sources(
    docs: DataFrame, levels: dict[str, str], weights: dict[str, dict[str, float]], budget_share: float = 1.0,
    max_epochs: int = 4, seed: int = 0, tokens: Column | None = None, id_col: str = "doc_id",
) -> DataFrame:
    """``docs`` with ``n_copies``, how many epochs take the document, and ``n_tokens``; rows that none takes are left out.

    ``levels`` names the tree's levels from the top, each with an SQL expression; null
    values form a group "unknown". ``budget_share`` sets the budget as a share of all tokens;
    no document is taken more than ``max_epochs`` times. The order within an
    epoch follows from ``seed``, the epoch and the id, so repeated ids stand
    together. Documents without text have no tokens and come with the epochs that are taken whole.
    """
    names = [f"_level_{i}" for i in range(len(levels))]
    columns = {name: F.coalesce(F.expr(column).cast("string"), F.lit("unknown")) for name, column in zip(names, levels.values())}
    weights = {name: weights[level] for name, level in zip(names, levels) if level in weights}
    n_tokens = default_tokens() if tokens is None else tokens
    marked = docs.withColumns({**columns, "n_tokens": n_tokens})

    leaves = marked.groupBy(*names).agg(F.sum("n_tokens").alias("tokens"))
    leaves = stored(leaves, "mix-leaves")
    budgets = leaf_budgets(leaves, names, weights, F.col("all_tokens") * budget_share, max_epochs)
    plan = leaves.join(budgets, names).select(
        *names,
        F.least(F.floor(F.col("budget") / F.greatest("tokens", F.lit(1)) + 1e-9), F.lit(max_epochs)).cast("int").alias("epochs"),
        F.col("budget"), F.col("tokens").alias("leaf_tokens"),
    ).withColumn("rest", F.col("budget") - F.col("epochs") * F.col("leaf_tokens"))
    plan = stored(plan, "mix-plan")  # small, and its size is known to the optimizer

    place = F.xxhash64(F.lit(seed), "epochs", F.col(id_col))  # in the epoch of which the leaf takes a prefix
    placed = marked.join(plan, names).withColumn("place", place).withColumn("slice", F.shiftrightunsigned("place", 52))
    placed = placed.withColumn("slice", (F.col("slice") + SLICES // 2) % SLICES)  # in the order of the signed number
    slices = placed.where("rest >= 1").groupBy(*names, "slice", "rest", "epochs").agg(F.sum("n_tokens").alias("in_slice"))
    upto = Window.partitionBy(*names).orderBy("slice")
    last = (
        slices.withColumn("upto", F.sum("in_slice").over(upto))
        .where("upto >= rest and upto - in_slice < rest")
        .select(*names, "slice", (F.col("rest") - F.col("upto") + F.col("in_slice")).alias("missing"))
    )
    within = Window.partitionBy(*names).orderBy("place")
    cuts = (
        placed.select(*names, "slice", "place", "n_tokens").join(last, [*names, "slice"])
        .withColumn("upto", F.sum("n_tokens").over(within.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
        .where("upto >= missing").groupBy(*names).agg(F.min("place").alias("cut"))
    )
    cuts = stored(cuts, "mix-cuts")
    copies = F.col("epochs") + F.coalesce(F.col("place") <= F.col("cut"), F.lit(False)).cast("int")
    return (
        placed.join(cuts, names, "left").withColumn("n_copies", copies).where("n_copies > 0")
        .select(*[c for c in docs.columns if c not in ("n_tokens", "n_copies")], "n_tokens", "n_copies")
    )
