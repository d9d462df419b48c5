"""Mixing sources to target weights with hierarchical budgets.

Documents hang in a tree of levels, such as domain, language and source. A token
budget flows down from the root: each node shares its budget among its children by
their weights. A child gets no more than all its documents hold times the number of
epochs allowed; what it can't take goes to its siblings by weight, and only what
the whole group can't take was already given to the parent's siblings.

Each leaf then takes the beginning of a sequence of epochs. Every epoch is a seeded
shuffle of the leaf's documents: whole epochs as often as the budget allows, and of
the last one the documents from its start on whose tokens fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import work_root

SLOTS = 4096
# Up to so many leaves (a few megabytes), their plan is sent to the scans instead of shuffling texts to it.
BROADCAST_LEAVES = 20_000


def shared_budget(children: DataFrame, parent: list[str], budget: Column) -> DataFrame:
    """Add ``budget``: the parent's budget shared by ``weight``, none above ``capacity``.

    Sorted by capacity per weight, the children up to some point are full, and the
    others share what is left in proportion to their weights.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), "node")
    full_before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    fair = F.greatest((budget - full_before) / weight_left, F.lit(0.0))
    return (children.withColumn("level", fair)
            # Once a child isn't full, the same level holds for all after it.
            .withColumn("level", F.coalesce(
                F.first(F.when(F.col("capacity") > F.col("level") * F.col("weight"), F.col("level")), ignorenulls=True)
                .over(order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(float("inf"))))
            .withColumn("budget", F.least(F.col("capacity"), F.col("level") * F.col("weight"))).drop("level"))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total: float,
                 epochs: int) -> DataFrame:
    """The token ``budget`` of every leaf. ``leaves`` has the levels and their ``tokens``.

    ``weights`` gives each level's weights by value, above 0; a value without one weighs 1.
    """
    above = None
    for depth, level in enumerate(levels):
        path = levels[:depth + 1]
        given = F.lit(1.0)
        for value, weight in weights.get(level, {}).items():
            given = F.when(F.col(level) == value, float(weight)).otherwise(given)
        nodes = (leaves.groupBy(*path).agg((F.sum("tokens") * epochs).cast("double").alias("capacity"))
                 .withColumn("weight", given).withColumn("node", F.col(level)))
        nodes = nodes.join(above, path[:-1]) if depth else nodes.withColumn("parent_budget", F.lit(float(total)))
        above = shared_budget(nodes, path[:-1], F.col("parent_budget")).select(
            *path, F.col("budget").alias("parent_budget"))
    return above.withColumnRenamed("parent_budget", "budget")


def select_mix(documents: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]],
               share: float = 0.5, epochs: int = 4, seed: int = 11) -> DataFrame:
    """The documents of the mix, with all their columns and ``copies``, how often each is taken.

    ``levels`` names the tree's levels from the top with an expression for each; null
    values form a node of their own. The budget is ``share`` of the tokens (words) of
    all documents. Texts without words cost nothing and are taken with their leaf's
    first epoch. Rows that repeat an id have the same place in the shuffle and are
    taken together. An existing column ``copies`` is replaced.
    """
    work_root(documents.sparkSession)
    names = [f"__level_{name}" for name in levels]
    text = F.coalesce("text", F.lit(""))
    marked = documents.withColumns({
        **{name: F.coalesce(value.cast("string"), F.lit("\0")) for name, value in zip(names, levels.values())},
        "__tokens": F.size(F.filter(F.split(text, r"[ \t\n\x0B\f\r]+"), lambda w: w != "")).cast("bigint")})
    # The written counts keep the texts from being split again for every step below.
    light = marked.select(*names, "__tokens", "doc_id").checkpoint()
    leaves = light.groupBy(*names).agg(F.sum("__tokens").alias("tokens"))
    named = {f"__level_{name}": row for name, row in weights.items()}
    total = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    budgets = leaf_budgets(leaves, names, named, total * share, epochs).join(leaves, names)
    plan = budgets.withColumn("__whole", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9))
                              .otherwise(1)).withColumn("__rest", F.col("budget") - F.col("__whole") * F.col("tokens"))
    plan = plan.select(*names, "__whole", "__rest").checkpoint()
    few = plan.count() <= BROADCAST_LEAVES
    send = F.broadcast if few else (lambda small: small)

    # The last epoch has its own shuffle. Slots of it are summed first, so that only the
    # documents of one slot per leaf are put in exact order.
    last = light.join(send(plan), names).withColumn("__spot", F.xxhash64(F.lit(seed), "__whole", F.col("doc_id").cast("string")))
    slots = last.withColumn("slot", F.pmod(F.shiftrightunsigned("__spot", 40), F.lit(SLOTS)))
    sums = slots.groupBy(*names, "slot", "__rest").agg(F.sum("__tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.partitionBy(*names).orderBy("slot")) - F.col("tokens")
    cut = (sums.withColumn("before", before).where("before <= __rest and before + tokens > __rest")
           .select(*names, F.col("slot").alias("__cut_slot"), "before"))
    inside = slots.join(send(cut), names).where("slot = __cut_slot")
    running = F.sum("__tokens").over(Window.partitionBy(*names).orderBy("__spot"))
    ends = (inside.withColumn("upto", F.col("before") + running).where("upto <= __rest")
            .groupBy(*names).agg(F.max("__spot").alias("__cut_spot")))
    limits = plan.join(cut.drop("before"), names, "left").join(ends, names, "left")

    placed = (marked.join(send(limits), names)
              .withColumn("__spot", F.xxhash64(F.lit(seed), "__whole", F.col("doc_id").cast("string"))))
    slot = F.pmod(F.shiftrightunsigned("__spot", 40), F.lit(SLOTS))
    extra = F.coalesce((slot < F.col("__cut_slot")) | ((slot == F.col("__cut_slot")) & (F.col("__spot") <= F.col("__cut_spot"))),
                       F.col("__cut_slot").isNull() & (F.col("__rest") > 0), F.lit(False))
    return (placed.withColumn("copies", (F.col("__whole") + extra.cast("int")).cast("int")).where("copies > 0")
            .select(*[F.col(c) for c in documents.columns if c != "copies"], "copies"))
