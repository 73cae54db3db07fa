"""Sets of graph nodes as bits, for reach questions about many nodes at once.

Every target node has a number. A node's set is one row per block of 64 numbers with
the members as bits of a long, so sets are united by `bit_or`, which combines before
the shuffle. A level costs arcs times blocks, where (root, node) rows would cost arcs
times nodes reached.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.operators.hubs import hubs
from faultline.operators.rank import global_rank
from faultline.operators.traverse import hops
from faultline.session import materialize

BLOCK = 64


def numbered(ids: DataFrame, arc: DataFrame | None = None) -> DataFrame:
    """(id, slot) with slots from 0 on. With `arc`, nodes that read from the same
    producer get neighbouring slots, so that sets take fewer blocks."""
    order = [F.col("id").asc()]
    if arc is not None:
        ids = ids.select("id").join(arc.groupBy(F.col("dst").alias("id")).agg(F.min("src").alias("_by")), "id", "left")
        order = [F.col("_by").asc(), *order]
    ranked = global_rank(ids.select("id", *[c for c in ids.columns if c == "_by"]), order, "slot", rank_type="long")
    return materialize(ranked.select("id", (F.col("slot") - 1).alias("slot")))


def _bit(slot: str = "slot") -> list[Column]:
    one = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col(slot) % BLOCK).cast("int"))
    return [F.floor(F.col(slot) / BLOCK).alias("block"), one.alias("bits")]


def own_bits(targets: DataFrame) -> DataFrame:
    """(node, block, bits) with every target as the only member of its own set."""
    return targets.select(*[c for c in targets.columns if c not in ("id", "slot")], F.col("id").alias("node"), *_bit())


def union(sets: DataFrame, key: list[str]) -> DataFrame:
    """United sets of equal `key`."""
    return sets.groupBy(*key, "block").agg(F.bit_or("bits").alias("bits"))


def reach(arc: DataFrame, targets: DataFrame, depth: int | None, within: list[str] | None = None) -> DataFrame:
    """(node, block, bits): the targets that every node reaches by 1..depth arcs.

    `arc` has (src, dst), `targets` (id, slot). Without a depth, levels are added until
    no set grows. Graphs are kept apart by the columns `within`. A node on a cycle is in
    its own set."""
    within = within or []
    arc = arc.select(*within, "src", "dst")
    key = [*within, "node"]

    def behind(sets: DataFrame) -> DataFrame:
        return (arc.join(sets.withColumnRenamed("node", "dst"), [*within, "dst"])
                .select(*within, F.col("src").alias("node"), "block", "bits"))

    first = found = materialize(union(behind(own_bits(targets)), key))
    size = None
    for _ in count() if depth is None else range(1, depth):
        found = materialize(union(first.unionByName(behind(found)), key))
        if depth is None:
            before, size = size, found.agg(F.sum(F.bit_count("bits"))).first()[0]
            if size == before:
                break
    return found


def without(sets: DataFrame, left_out: DataFrame, key: list[str]) -> DataFrame:
    """Take the bits of `left_out` away from the sets of equal `key`."""
    away = left_out.select(*key, "block", F.col("bits").alias("_away"))
    return sets.join(away, [*key, "block"], "left").withColumn(
        "bits", F.col("bits").bitwiseAND(F.bitwise_not(F.coalesce("_away", F.lit(0).cast("long"))))).drop("_away")


def without_member(slot: str) -> Column:
    """The bits of a set's block without the member at the column `slot`, if it has one."""
    block, bit = _bit(slot)
    bits = F.col("bits")
    return F.when(block == F.col("block"), bits.bitwiseAND(F.bitwise_not(bit))).otherwise(bits).alias("bits")


def sizes(sets: DataFrame, key: list[str], name: str) -> DataFrame:
    """Number of members per `key`."""
    return sets.groupBy(*key).agg(F.sum(F.bit_count("bits")).cast("long").alias(name))


def _holds(bits: Column, at: Column) -> Column:
    return F.call_function("shiftright", bits, at).bitwiseAND(F.lit(1).cast("long")) == 1


def weighed(sets: DataFrame, targets: DataFrame, key: list[str], weight: str) -> DataFrame:
    """Number and total `weight` (a long column of `targets`) of the members per `key`.

    The weights of a block are one short array, so no row per member is made."""
    blocks = targets.groupBy(F.floor(F.col("slot") / BLOCK).alias("block")).agg(F.collect_list(
        F.struct((F.col("slot") % BLOCK).cast("int").alias("at"), F.col(weight).cast("long").alias("w"))).alias("_w"))
    total = F.aggregate("_w", F.lit(0).cast("long"),
                        lambda sum_, x: sum_ + F.when(_holds(F.col("bits"), x["at"]), x["w"]).otherwise(0))
    return (sets.join(blocks, "block").groupBy(*key)
            .agg(F.sum(F.bit_count("bits")).cast("long").alias("members"), F.sum(total).alias(weight)))


def members(sets: DataFrame, targets: DataFrame, key: list[str]) -> DataFrame:
    """(key, id) for every member."""
    at = F.filter(F.sequence(F.lit(0), F.lit(BLOCK - 1)), lambda k: _holds(F.col("bits"), k))
    return (sets.select(*key, (F.col("block") * BLOCK).alias("_base"), F.explode(at).alias("_at"))
            .select(*key, (F.col("_base") + F.col("_at")).alias("slot")).join(targets.select("id", "slot"), "slot")
            .select(*key, "id"))


def by_slot(arc: DataFrame, numbers: DataFrame) -> DataFrame:
    """Distinct arcs (src, dst) between nodes of `numbers` (id, slot), by their slots."""
    return materialize(arc.select("src", "dst").distinct().join(numbers.toDF("src", "s"), "src")
                       .join(numbers.toDF("dst", "d"), "dst").select(F.col("s").alias("src"), F.col("d").alias("dst")))


def reach_by_hubs(slots: DataFrame, targets: DataFrame, depth: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What every node reaches within `depth` arcs (see `by_slot`), in two parts.

    Its own set (node, block, bits) holds the `targets` (id, slot) that it reaches without
    going through a hub. What lies behind hubs is one set (as, id) for all nodes (node, as)
    with equal distances to the same hubs. Both may hold the node itself."""
    hub = hubs(slots)
    before = slots.join(hub.withColumnRenamed("hub", "src"), "src", "left_anti")
    roots = hub.withColumnRenamed("hub", "root")
    near = hops(roots, before, depth - 1, reverse=True).unionByName(
        roots.select("root", F.col("root").alias("node"), F.lit(0).alias("hop")))
    way = F.struct(F.col("root").alias("hub"), (depth - F.col("hop")).alias("left"))
    ways = materialize(near.groupBy("node").agg(F.array_sort(F.collect_list(way)).alias("ways")))
    shared = ways.groupBy("ways").agg(F.min("node").alias("as"))
    of = materialize(ways.join(shared, "ways").select("node", "as"))
    far = hops(roots, slots, depth).withColumnRenamed("root", "hub")
    behind = (shared.select("as", F.explode("ways").alias("w")).select("as", "w.*").join(far, "hub")
              .where(F.col("hop") <= F.col("left")).select("as", F.col("node").alias("id")).distinct())
    return reach(before, targets, depth), of, behind


def shared_sets(behind: DataFrame) -> DataFrame:
    """Sets (as, id) of slots as bits (as, block, bits)."""
    return materialize(union(own_bits(behind.select("as", "id", F.col("id").alias("slot"))), ["as"]))


def reach_counts(arc: DataFrame, numbers: DataFrame, depth: int, weights: DataFrame | None = None) -> DataFrame:
    """(id, downstream_reach): other nodes that each node of `numbers` (id, slot) reaches
    within `depth` arcs. Nodes go by their slots, so rows stay short. With `weights` (id and
    a long column) only its nodes count, and their total weight is added."""
    weight = [] if weights is None else [c for c in weights.columns if c != "id"]
    counted = numbers if weights is None else materialize(numbers.join(weights, "id"))
    counted = counted.select(F.col("slot").alias("id"), "slot", *weight)
    targets = counted.select("id", "slot")
    own, of, behind = reach_by_hubs(by_slot(arc, numbers), targets, depth)
    behind = materialize(behind if weights is None else behind.join(counted.drop("slot"), "id"))

    own = without(own, own_bits(targets), ["node"]).join(of, "node", "left")
    own = without(own, shared_sets(behind), ["as"])
    own = weighed(own, counted, ["node"], *weight) if weight else sizes(own, ["node"], "members")
    one = {"members": F.lit(1), **{c: F.col(c) for c in weight}}
    size = behind.groupBy("as").agg(*[F.sum(c).alias(f"all_{name}") for name, c in one.items()])
    itself = behind.select("as", F.col("id").alias("node"), *[c.alias(f"its_{name}") for name, c in one.items()])
    size = of.join(size, "as").join(itself, ["as", "node"], "left").drop("as")
    zero = F.lit(0).cast("long")
    total = {name: F.coalesce(name, zero) + F.coalesce(f"all_{name}", zero) - F.coalesce(f"its_{name}", zero) for name in one}
    return (numbers.join(own.withColumnRenamed("node", "slot"), "slot", "left")
            .join(size.withColumnRenamed("node", "slot"), "slot", "left")
            .select("id", *[c.cast("long").alias(name) for name, c in total.items()])
            .withColumnRenamed("members", "downstream_reach"))
