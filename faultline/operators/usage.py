"""How much dependencies and consumers are used, over lineage of any age."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.config import PRODUCER_KINDS, Config
from faultline.functions.entities import entity_key, entity_kind
from faultline.operators.bitsets import BLOCK
from faultline.operators.edges import PAIR
from faultline.operators.lineage import lineage_direct_window


def _day_bits() -> Column:
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("_day", F.lit(BLOCK)).cast("int")))


def _resolved(lineage: DataFrame, cfg: Config) -> DataFrame:
    return (lineage.select(entity_kind().alias("entity_kind"), entity_key().alias("entity_key"), "event_time",
                           F.unix_date("event_date").alias("_day"), "source_table_full_name", "target_table_full_name")
            .where(F.col("entity_kind").isin(*cfg.allowed_kinds)))


def active_days(lineage: DataFrame, cfg: Config) -> DataFrame:
    """Number of different days on which every entity shows in the scoped lineage."""
    rows = _resolved(lineage_direct_window(lineage, cfg), cfg)
    days = rows.groupBy("entity_kind", "entity_key", F.floor(F.col("_day") / BLOCK).alias("block")).agg(_day_bits().alias("bits"))
    return days.groupBy("entity_kind", "entity_key").agg(F.sum(F.bit_count("bits")).cast("long").alias("days"))


def dependency_history(lineage: DataFrame, shared: DataFrame, current: DataFrame, cfg: Config) -> DataFrame:
    """First, last and number of days of use for every writer and reader of a common table.

    All dates count; tables in `shared` do not. The days on which an entity read a table
    are bits of one long per 64 days, so the days of several tables unite without going
    back to lineage rows. `current` has the pairs that are edges today."""
    rows = _resolved(lineage.where((F.col("workspace_id") == cfg.workspace_id) & F.col("direct_access")), cfg)
    # one scan: each row is a read, a write, or both
    sides = F.array(F.struct(F.lit("R").alias("role"), F.col("source_table_full_name").alias("t")),
                    F.struct(F.lit("W").alias("role"), F.col("target_table_full_name").alias("t")))
    use = (rows.select("entity_kind", "entity_key", "event_time", "_day", F.explode(sides).alias("s"))
           .where("s.t is not null")
           .groupBy("entity_kind", "entity_key", F.col("s.role").alias("role"), F.col("s.t").alias("table_full_name"),
                    F.floor(F.col("_day") / BLOCK).alias("block"))
           .agg(_day_bits().alias("days"), F.min("event_time").alias("first"), F.max("event_time").alias("last"))
           .join(shared.select("table_full_name"), "table_full_name", "left_anti"))
    writes = (use.where((F.col("role") == "W") & F.col("entity_kind").isin(*PRODUCER_KINDS))
              .groupBy(F.col("entity_kind").alias("producer_kind"), F.col("entity_key").alias("producer_key"),
                       "table_full_name").agg(F.max("last").alias("written")))
    reads = use.where("role = 'R'").select(F.col("entity_kind").alias("consumer_kind"),
                                           F.col("entity_key").alias("consumer_key"), "table_full_name", "block", "days",
                                           "first", "last")
    per_block = (writes.join(reads, "table_full_name")
                 .where("producer_kind <> consumer_kind or producer_key <> consumer_key")
                 .groupBy(*PAIR, "block")
                 .agg(F.bit_or("days").alias("days"), F.min("first").alias("first"), F.max("last").alias("last"),
                      F.max("written").alias("written"), F.collect_set("table_full_name").alias("tables")))
    found = per_block.groupBy(*PAIR).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("tables")))).alias("edge_tables"),
        F.min("first").alias("first_read"), F.max("last").alias("last_read"),
        F.sum(F.bit_count("days")).cast("long").alias("read_days"), F.max("written").alias("last_write"))
    return (found.join(current.select(*PAIR, F.lit(True).alias("is_current")), PAIR, "left")
            .withColumn("is_current", F.coalesce("is_current", F.lit(False))))
