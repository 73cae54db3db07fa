"""What changed between two stored graph snapshots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.operators import bitsets
from faultline.operators.graph import read_shape
from faultline.session import materialize


def incident_changes(before: DataFrame, now: DataFrame, depth: int) -> DataFrame:
    """Incidents that opened, cleared or go on, and how their reach changed.

    Only the two snapshots are read. What an incident reaches within `depth` arcs is a
    set of bits in each, over one numbering of the nodes of both. Incidents that share
    what lies behind hubs in both snapshots share its comparison too: only the blocks in
    which an incident has members of its own are compared for it alone."""
    states = []
    arcs = []
    for name, snapshot in (("before", before), ("now", now)):
        failed = read_shape(snapshot, "NODES").where("is_failed")
        states.append(failed.select("id", F.struct("name", "last_failed_time").alias(name)))
        arcs.append(read_shape(snapshot, "EDGES").select(F.col("source_id").alias("src"), F.col("target_id").alias("dst")))
    both = arcs[0].unionByName(arcs[1])
    numbers = bitsets.numbered(both.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), both)
    slots = numbers.select(F.col("slot").alias("id"), "slot")
    zero = F.lit(0).cast("long")

    own, of, shared = [], [], []
    for side, arc, open_ in zip(("old", "new"), arcs, states):
        roots = materialize(open_.join(numbers, "id").select(F.col("slot").alias("node")))
        sets, groups, behind = bitsets.reach_by_hubs(bitsets.by_slot(arc, numbers), slots, depth)
        own.append(sets.join(roots, "node", "left_semi").withColumnRenamed("bits", side))
        own.append(bitsets.own_bits(roots.select(F.col("node").alias("id"), F.col("node").alias("slot")))
                   .withColumnRenamed("bits", "itself"))
        of.append(roots.join(groups, "node", "left").select("node", F.coalesce("as", F.lit(-1)).alias(f"as_{side}")))
        shared.append(bitsets.shared_sets(behind).toDF(f"as_{side}", "block", f"all_{side}"))
    of = materialize(of[0].join(of[1], "node", "full").select(
        "node", *[F.coalesce(c, F.lit(-1)).alias(c) for c in ("as_old", "as_new")]))
    key = ["as_old", "as_new"]
    groups = of.select(*key).distinct()
    common = materialize(groups.join(shared[0], "as_old").join(groups.join(shared[1], "as_new"), [*key, "block"], "full")
                         .select(*key, "block", *[F.coalesce(c, zero).alias(c) for c in ("all_old", "all_new")]))

    def amounts(old: Column, new: Column) -> dict[str, Column]:
        sets = {"reach_before": old, "reach_now": new, "newly_affected": new.bitwiseAND(F.bitwise_not(old)),
                "no_longer_affected": old.bitwiseAND(F.bitwise_not(new))}
        return {name: F.bit_count(bits).cast("long") for name, bits in sets.items()}

    all_old, all_new = (F.coalesce(c, zero) for c in ("all_old", "all_new"))
    old, new = ((F.coalesce(side, zero).bitwiseOR(all_)).bitwiseAND(F.bitwise_not(F.coalesce("itself", zero)))
                for side, all_ in (("old", all_old), ("new", all_new)))
    alone, together = amounts(old, new), amounts(all_old, all_new)
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), own)
    rows = (rows.groupBy("node", "block").agg(*[F.bit_or(c).alias(c) for c in ("old", "new", "itself")])
            .join(of, "node").join(common, [*key, "block"], "left"))
    totals = common.groupBy(*key).agg(*[F.sum(c).alias(name) for name, c in together.items()])
    reach = (rows.select("node", *[(alone[name] - together[name]).alias(name) for name in alone])
             .unionByName(of.join(totals, key).select("node", *alone))
             .groupBy("node").agg(*[F.sum(name).alias(name) for name in alone])
             .join(numbers.withColumnRenamed("slot", "node"), "node").drop("node"))
    was, is_ = F.col("before").isNotNull(), F.col("now").isNotNull()
    latest = F.coalesce("now", "before")
    return (states[0].join(states[1], "id", "full").join(reach, "id", "left")
            .select("id", latest["name"].alias("name"),
                    F.when(was & is_, "ONGOING").when(is_, "OPENED").otherwise("CLEARED").alias("change"),
                    latest["last_failed_time"].alias("last_failed_time"),
                    *[F.coalesce(c, zero).alias(c) for c in alone]))
