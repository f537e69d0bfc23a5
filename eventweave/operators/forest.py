"""Roots, depths and descendant counts of a forest given by parent links.

Every step doubles the distance that is known: after ``k`` steps each node knows
its ancestor ``2**k`` levels up, and what lies between. A chain of a million
nodes takes twenty steps, and no step forms pairs of ancestors and descendants.
Both sides of every join grow with the forest, and the stored ones are far larger in
memory than on disk, so they are merged and never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweave.session import new_folder


def _kept(rows: DataFrame) -> DataFrame:
    """A stored copy, so that later steps do not repeat earlier ones."""
    path = new_folder(rows.sparkSession, "forest")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def forest_facts(nodes: DataFrame) -> DataFrame:
    """``node, parent, root, depth, descendants`` for each row of ``node, parent``.

    Nodes are unique and not NULL, a root's parent is NULL, every other parent is
    a node, and links form no circle.
    """
    state = _kept(nodes.select("node", "parent", F.col("parent").alias("up"), F.col("node").alias("root"), F.lit(0).alias("depth"), F.lit(1).cast("bigint").alias("below")))
    step = 1
    while not state.where(F.col("up").isNotNull()).isEmpty():
        far = state.select(F.col("node").alias("up"), F.col("up").alias("far_up"), F.col("root").alias("far_root"), F.col("depth").alias("far_depth"))
        gained = state.where(F.col("up").isNotNull()).groupBy(F.col("up").alias("node")).agg(F.sum("below").alias("gained"))
        known = F.col("far_root").isNotNull()
        state = _kept(
            state.join(far.hint("merge"), "up", "left").join(gained.hint("merge"), "node", "left").select(
                "node", "parent", F.col("far_up").alias("up"),
                F.coalesce("far_root", "root").alias("root"),
                F.when(known, F.lit(step) + F.col("far_depth")).otherwise(F.col("depth")).alias("depth"),
                (F.col("below") + F.coalesce("gained", F.lit(0))).alias("below"),
            )
        )
        step *= 2
    return state.select("node", "parent", "root", "depth", (F.col("below") - F.lit(1)).alias("descendants"))
