"""Mix sources to target weights by budgeting tokens down a tree.

The tree's levels are domain, language and source.  Each node splits its budget
among its children by weight; what a child cannot fill goes to its siblings, and
only what a whole subtree cannot fill goes to the siblings of its parent.  A
source fills its budget with seeded epochs: each reads its documents in another
random order, and the last one stops where the budget ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.operators.lookups import small_lookup

LEVELS = ("domain", "lang", "source")
#: Documents that one step of the search for an epoch's end looks at, on average.
SLICE_DOCS = 5000
#: Sources and languages up to this number are looked up without a shuffle of the documents.
SMALL_ROWS = 500_000
#: Hashes are compared as numbers from 0 to this.
TOP = 1 << 62


def word_count(text: Column) -> Column:
    """Words of a text, which stand for its tokens; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def place(doc_id: Column, epoch: Column, seed: int) -> Column:
    """Place of a document in the random order of an epoch: 0 to ``TOP`` - 1."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, epoch, F.lit(seed)), 2)


def split_budget(children: DataFrame, parents: DataFrame, group: list[str], name: str) -> DataFrame:
    """Budget of each child: its weight times one level per parent, but at most its supply.

    ``children`` has the columns ``group`` and ``name``, weight and supply, ``parents``
    has ``group`` and budget.  The level is where the children's budgets add up to the
    parent's.  Sorted by supply per weight, the children that run dry come first.
    """
    order = Window.partitionBy(*group).orderBy(F.col("supply") / F.col("weight"), name)
    dry = F.coalesce(F.sum("supply").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = children.join(parents, group).withColumn("level", (F.col("budget") - dry) / open_weight)
    # Past the first child that is not dry the levels only fall, so the highest is the right one.
    level = F.max(F.when(F.col("level") * F.col("weight") < F.col("supply"), F.col("level"))).over(
        Window.partitionBy(*group))
    return levels.select(*group, name, F.coalesce(level * F.col("weight"), "supply").alias("share"),
                         "supply").select(*group, name, F.least("share", "supply").alias("budget"))


def leaf_budgets(leaves: DataFrame, weights: DataFrame, tokens: int) -> DataFrame:
    """Budget in tokens of each leaf (domain, lang, source, supply) of the tree.

    ``weights`` (domain, lang, source, weight) names nodes, with nulls below a
    node's level; nodes that it does not name weigh 1, and weights must be above 0.
    """
    tree = leaves.withColumn("root", F.lit(0))
    budgets = leaves.sparkSession.range(1).select(
        F.lit(0).alias("root"), F.lit(float(tokens)).alias("budget"))
    for depth, name in enumerate(LEVELS):
        group, below = ["root", *LEVELS[:depth]], LEVELS[depth + 1:]
        own = weights.where(F.col(name).isNotNull())
        for lower in below:
            own = own.where(F.col(lower).isNull())
        nodes = tree.groupBy(*group, name).agg(F.sum("supply").alias("supply"))
        weighed = nodes.join(own.select(*LEVELS[:depth + 1], "weight"), list(LEVELS[:depth + 1]), "left")
        budgets = split_budget(weighed.fillna(1.0, "weight"), budgets, group, name)
    return budgets.drop("root")


def epoch_ends(sizes: DataFrame, leaves: DataFrame, seed: int) -> DataFrame:
    """Where each leaf's last epoch ends: lang, source, epochs read whole, and the last place.

    ``sizes`` has a row per document with lang, source, doc_id and tokens; ``leaves``
    has docs, tokens and budget.  Each leaf is cut into slices of about
    ``SLICE_DOCS`` documents in the order of its last epoch.  Sums per slice tell
    in which one the budget ends, and only that slice is sorted.
    """
    plan = leaves.withColumn("whole", F.floor(F.col("budget") / F.col("tokens"))).withColumn(
        "rest", F.col("budget") - F.col("whole") * F.col("tokens")).withColumn(
        "slices", F.ceil(F.col("docs") / SLICE_DOCS))
    at = place(F.col("doc_id"), F.col("whole"), seed)
    wanted = small_lookup(plan.select("lang", "source", "whole", "rest", "slices"), SMALL_ROWS)
    placed = sizes.join(wanted, ["lang", "source"]).withColumn("at", at).withColumn(
        "slice", F.floor(F.col("at") / TOP * F.col("slices")))
    leaf = Window.partitionBy("lang", "source").orderBy("slice")
    sums = placed.groupBy("lang", "source", "slice", "rest").agg(F.sum("tokens").alias("held")).withColumn(
        "before", F.sum("held").over(leaf) - F.col("held"))
    last = sums.where("before <= rest and before + held > rest").select("lang", "source", "slice", "before")
    within = Window.partitionBy("lang", "source").orderBy("at")
    ends = placed.join(small_lookup(last, SMALL_ROWS), ["lang", "source", "slice"]).withColumn(
        "read", F.col("before") + F.sum("tokens").over(within)).groupBy("lang", "source").agg(
        # The first document that goes beyond the budget is the first one left out.
        F.min(F.when(F.col("read") > F.col("rest"), F.col("at"))).alias("end"))
    return plan.select("lang", "source", "domain", "whole").join(ends, ["lang", "source"], "left").fillna(0, "end")


def mix(docs: DataFrame, domains: DataFrame, weights: DataFrame, tokens: int | None = None,
        max_epochs: int = 4, seed: int = 11) -> DataFrame:
    """Rows of ``docs`` chosen to the target weights, each with the epoch that reads it.

    ``docs`` has doc_id, text, lang and source, ``domains`` the domain of each
    source (source, domain); see ``leaf_budgets`` for ``weights``.  The mix has up
    to ``tokens`` words, by default as many as ``docs``.  A short source is read
    up to ``max_epochs`` times; its documents then appear once per epoch.

    A null lang or source counts as the empty name, a source without domain
    belongs to the domain ``other``.  Texts without words have no cost and come
    with every whole epoch.  Rows that share a doc_id are read together.  A
    column ``epoch`` or ``domain`` of the input is replaced.
    """
    keys = {name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source")}
    sizes = docs.select("doc_id", *keys.values(), word_count(F.col("text")).alias("tokens")).checkpoint()
    leaves = (sizes.groupBy("lang", "source").agg(F.count("*").alias("docs"), F.sum("tokens").alias("tokens"))
              .where("tokens > 0").join(domains.select("source", "domain").dropDuplicates(["source"]), "source", "left")
              .fillna("other", "domain").withColumn("supply", F.col("tokens") * max_epochs).checkpoint())
    if tokens is None:
        tokens = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(leaves, weights, tokens)
    ends = epoch_ends(sizes, leaves.join(budgets, list(LEVELS)), seed).select(
        F.struct("lang", "source").alias("_leaf"), F.col("domain").alias("_domain"), "whole", "end").select(
        "_leaf", F.struct("_domain", "whole", "end").alias("_plan")).checkpoint()
    rows = docs.drop("epoch", "domain").withColumn("_leaf", F.struct(*keys.values())).join(
        small_lookup(ends, SMALL_ROWS), "_leaf")
    epochs = F.filter(F.sequence(F.lit(0).cast("long"), F.col("_plan.whole")), lambda epoch: (
        epoch < F.col("_plan.whole")) | (place(F.col("doc_id"), epoch, seed) < F.col("_plan.end")))
    return rows.withColumn("domain", F.col("_plan._domain")).withColumn(
        "epoch", F.explode(epochs)).drop("_leaf", "_plan")
