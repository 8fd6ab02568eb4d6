"""Mix sources to target weights within a token budget.

Sources form a tree, say domain, language, source. The budget flows down it in
proportion to the weights. No node can take more tokens than its leaves hold
over the allowed number of epochs; what a short node leaves over goes to its
siblings, and only what the siblings cannot take either reaches the siblings of
their parent. Each leaf then yields whole epochs and, of one more, the prefix
of its documents in a seeded order that fits the rest of its budget.

The prefix is found without sorting a leaf: token sums over slices of the hash
range tell which slice the cut falls into, and only that slice is ordered.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.session import broadcast_if_small, stored

#: Slices of the hash range per leaf, as a power of two.
SLICE_BITS = 12


def count_words(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    given = weights.get(level, {})
    out = F.lit(1.0)
    for value, weight in given.items():
        out = F.when(F.col(level) == value, F.lit(float(weight))).otherwise(out)
    return out


def _fill(nodes: DataFrame, parents: Sequence[str], level: str, weights) -> DataFrame:
    """Divide each parent's ``budget`` among its children of (.., capacity, budget)."""
    siblings = Window.partitionBy(*[F.col(c) for c in parents] or [F.lit(0)])
    by_need = siblings.orderBy("need", *parents, level)
    return (
        nodes.withColumn("weight", _weight(level, weights))
        .withColumn("need", F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight"))
                    .otherwise(F.lit(float("inf"))))
        .withColumn("before", F.coalesce(
            F.sum("capacity").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("full", (F.col("weight") > 0)
                    & (F.col("need") * F.col("open") <= F.col("budget") - F.col("before")))
        .withColumn("taken", F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(siblings))
        .withColumn("open", F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(siblings))
        .withColumn("budget", F.when(F.col("full"), F.col("capacity")).when(
            F.col("weight") > 0,
            F.col("weight") * (F.col("budget") - F.col("taken")) / F.col("open")).otherwise(0.0))
        .select(*parents, level, "budget")
    )


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
    total_tokens: float, max_epochs: int,
) -> DataFrame:
    """Budget in tokens of every leaf of (levels.., tokens).

    ``weights`` maps a level to the weights of its values; others weigh 1.
    """
    plan = None
    for depth, level in enumerate(levels):
        parents = list(levels[:depth])
        nodes = leaves.groupBy(*parents, level).agg(
            (F.sum("tokens") * F.lit(float(max_epochs))).alias("capacity"))
        if plan is None:
            nodes = nodes.withColumn("budget", F.lit(float(total_tokens)))
        else:
            same = [F.col(f"n.{c}").eqNullSafe(F.col(f"p.{c}")) for c in parents]
            nodes = nodes.alias("n").join(plan.alias("p"), same).select("n.*", "p.budget")
        plan = _fill(nodes, parents, level, weights)
    return plan


def mix_sources(
    documents: DataFrame,
    levels: Sequence[str],
    weights: Mapping[str, Mapping[str, float]],
    share: float = 0.5,
    max_epochs: int = 2,
    seed: int = 1,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """The rows of ``documents`` that the mix takes, once per epoch, with column ``epoch``.

    The budget is ``share`` of the corpus in words. Null is a value of a level
    like any other. Rows with equal keys share their place in the order and
    are taken or left together. A prefix never exceeds its leaf's budget, so a
    leaf whose next document is too long stays below it. Texts without words
    cost nothing. An empty table gives an empty mix. All columns are kept; one
    named ``epoch`` is replaced.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    leaf = [F.col(level).cast("string").alias(name) for level, name in zip(levels, names, strict=True)]
    weights = {n: weights.get(level, {}) for level, n in zip(levels, names, strict=True)}
    sizes = stored(documents.select(*leaf, F.col(key).alias("_key"), count_words(F.col(text)).alias("tokens")),
                   "mixing-sizes")
    leaves = sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(leaves, names, weights, share * total, max_epochs)

    def same(left: str, right: str) -> list[Column]:
        return [F.col(f"{left}.{n}").eqNullSafe(F.col(f"{right}.{n}")) for n in names]

    plan = leaves.alias("l").join(budgets.alias("b"), same("l", "b")).select(
        *[f"l.{n}" for n in names],
        F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9))
        .otherwise(0).cast("int").alias("epochs"),
        F.col("budget"), F.col("tokens").alias("held"),
    ).withColumn("rest", F.when(F.col("epochs") >= max_epochs, -1.0).otherwise(
        F.col("budget") - F.col("epochs") * F.col("held") + 1e-6))
    plan = broadcast_if_small(stored(plan.drop("budget", "held"), "mixing-budgets"), 1_000_000)

    def order(of: Column) -> Column:
        return F.xxhash64(F.lit(seed), F.col("epochs"), of)

    def slice_of(hashed: Column) -> Column:
        return F.shiftrightunsigned(hashed, 64 - SLICE_BITS)

    placed = sizes.alias("s").join(plan.alias("p"), same("s", "p")).select(
        *[f"s.{n}" for n in names], "tokens", "rest", order(F.col("_key")).alias("place")
    ).withColumn("slice", slice_of(F.col("place")))
    so_far = Window.partitionBy(*names).orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (
        placed.groupBy(*names, "slice").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
        .withColumn("upto", F.sum("tokens").over(so_far))
        .where("upto > rest").groupBy(*names)
        .agg(F.min(F.struct("slice", (F.col("rest") - F.col("upto") + F.col("tokens")).alias("room"))).alias("cut"))
        .select(*names, "cut.slice", "cut.room")
    )
    cuts = broadcast_if_small(stored(cuts, "mixing-cuts"), 1_000_000)
    within = Window.partitionBy(*names).orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    last = (
        placed.alias("s").join(cuts.alias("p"), [*same("s", "p"), F.col("s.slice") == F.col("p.slice")])
        .select(*[f"s.{n}" for n in names], "place", "tokens", "room")
        .withColumn("upto", F.sum("tokens").over(within))
        .where("upto <= room").groupBy(*names).agg(F.max("place").alias("last"))
    )
    limits = plan.alias("s").join(cuts.alias("p"), same("s", "p"), "left").select("s.*", "p.slice")
    limits = limits.alias("s").join(last.alias("p"), same("s", "p"), "left").select("s.*", "p.last")
    limits = broadcast_if_small(stored(limits, "mixing-limits"), 1_000_000)

    place = order(F.col(f"d.{key}"))
    taken = F.col("epochs") + F.when(
        F.col("slice").isNull() | (slice_of(place) < F.col("slice"))
        | ((slice_of(place) == F.col("slice")) & F.coalesce(place <= F.col("last"), F.lit(False))), 1
    ).otherwise(0)
    at_leaf = [F.col(f"d.{level}").cast("string").eqNullSafe(F.col(f"m.{n}"))
               for level, n in zip(levels, names, strict=True)]
    kept = [F.col(f"d.{c}") for c in documents.columns if c != "epoch"]
    return (
        documents.alias("d").join(limits.alias("m"), at_leaf)
        .select(*kept, taken.alias("epoch"))
        .where("epoch > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("epoch") - 1)))
    )
