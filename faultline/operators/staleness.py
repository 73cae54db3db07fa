"""Tables that are out of date: who read them during outages, and which are overdue.

A busy table may have a third of all events, so its events are worked on day by day
(UTC) and the days are joined by their first and last event.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.config import PRODUCER_KINDS, Config
from faultline.functions.entities import entity_key, entity_kind
from faultline.operators.lineage import lineage_direct_window

DAY = 86_400_000_000
ENTITY = ["entity_kind", "entity_key"]


def _day(micros: Column) -> Column:
    return F.floor(micros / DAY)


def table_events(lineage: DataFrame, cfg: Config) -> DataFrame:
    """Distinct (entity_kind, entity_key, role, table_full_name, at, day) of the scoped lineage.

    role is R for a read and W for a write; `at` is the event time in microseconds."""
    sides = F.array(F.struct(F.lit("R").alias("role"), F.col("source_table_full_name").alias("t")),
                    F.struct(F.lit("W").alias("role"), F.col("target_table_full_name").alias("t")))
    rows = (lineage_direct_window(lineage, cfg)
            .select(entity_kind().alias("entity_kind"), entity_key().alias("entity_key"),
                    F.unix_micros("event_time").alias("at"), F.explode(sides).alias("s"))
            .where(F.col("entity_kind").isin(*cfg.allowed_kinds) & F.col("s.t").isNotNull()))
    return (rows.select(*ENTITY, F.col("s.role").alias("role"), F.col("s.t").alias("table_full_name"), "at").distinct()
            .withColumn("day", _day(F.col("at"))))


def producer_writes(events: DataFrame) -> DataFrame:
    """Distinct (table_full_name, at, day) of the writes by jobs and pipelines."""
    return (events.where((F.col("role") == "W") & F.col("entity_kind").isin(*PRODUCER_KINDS))
            .select("table_full_name", "at", "day").distinct())


def overdue_tables(events: DataFrame, shared: DataFrame, failed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Age of every written table against the longest time it ever went without a write.

    `failed` has the failing entities. Rows that are overdue without a failing writer are
    silent failures: nothing reported an error, yet the table stands still."""
    inside = Window.partitionBy("table_full_name", "day").orderBy("at")
    days = (producer_writes(events).withColumn("gap", F.col("at") - F.lag("at").over(inside))
            .groupBy("table_full_name", "day").agg(F.max("gap").alias("gap"), F.min("at").alias("first"), F.max("at").alias("last")))
    before = F.lag("last").over(Window.partitionBy("table_full_name").orderBy("day"))
    age = F.greatest(F.lit(0), F.unix_micros(F.lit(as_of)) - F.col("last"))
    tables = (days.withColumn("gap", F.greatest("gap", F.col("first") - before))
              .groupBy("table_full_name").agg(F.max("last").alias("last"), F.max("gap").alias("gap"))
              .join(shared.select("table_full_name"), "table_full_name", "left_anti"))
    # an entity that also writes the table has W as its greatest role
    use = events.groupBy(*ENTITY, "table_full_name").agg(F.max("role").alias("role"))
    users = (use.join(failed.select(*ENTITY, F.lit(True).alias("failing")), ENTITY, "left")
             .groupBy("table_full_name").agg(F.count_if(F.col("role") == "R").alias("readers"),
                                             F.count_if((F.col("role") == "W") & F.col("failing")).alias("failing")))
    minute = 60_000_000
    return tables.join(users, "table_full_name").select(
        "table_full_name", F.timestamp_micros("last").alias("last_write"),
        F.floor(F.col("gap") / minute).alias("longest_gap_minutes"), F.floor(age / minute).alias("age_minutes"),
        F.coalesce(age > F.col("gap"), F.lit(False)).alias("is_overdue"),
        (F.col("failing") > 0).alias("has_failing_writer"), "readers")


def stale_tables(outages: DataFrame, events: DataFrame, shared: DataFrame, as_of: dt.datetime) -> DataFrame:
    """(entity, outage_no, table_full_name, began, over): when an outage left a table out of date.

    That is from the first failure until the outage or the observed time ends, or until
    any job or pipeline writes the table again."""
    written = (events.where((F.col("role") == "W") & F.col("entity_kind").isin(*PRODUCER_KINDS))
               .select(*ENTITY, "table_full_name").distinct().join(shared.select("table_full_name"), "table_full_name", "left_anti"))
    end = F.lit(as_of)
    hit = (outages.select(*ENTITY, "outage_no", F.unix_micros("started_at").alias("at"),
                          F.unix_micros(F.least(F.coalesce("ended_at", end), end)).alias("over"))
           .join(written, ENTITY).withColumn("day", _day(F.col("at"))))
    rows = hit.unionByName(producer_writes(events).withColumn("write", F.col("at")), allowMissingColumns=True)
    later = Window.partitionBy("table_full_name", "day").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, 0)
    days = (rows.groupBy("table_full_name", "day").agg(F.min("write").alias("first"))
            .select("table_full_name", "day", F.min("first").over(
                Window.partitionBy("table_full_name").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1))
                .alias("next_day")))
    return (rows.withColumn("today", F.min("write").over(later)).where("outage_no is not null")
            .join(days, ["table_full_name", "day"])
            .select(*ENTITY, "outage_no", "table_full_name", F.col("at").alias("began"),
                    F.least("over", F.coalesce("today", "next_day")).alias("over"))
            .where("over > began"))


def stale_reads(stale: DataFrame, events: DataFrame) -> DataFrame:
    """Who else read the tables in `stale` while they were out of date, how often and when."""
    spans = (stale.withColumnsRenamed({"entity_kind": "producer_kind", "entity_key": "producer_key"})
             .withColumn("day", F.explode(F.sequence(_day(F.col("began")), _day(F.col("over") - 1)))))
    reads = events.where("role = 'R'").select(F.col("entity_kind").alias("reader_kind"), F.col("entity_key").alias("reader_key"),
                                              "table_full_name", "at", "day")
    return (spans.join(reads, ["table_full_name", "day"]).where("at >= began and at < over")
            .where("producer_kind <> reader_kind or producer_key <> reader_key")
            .groupBy("producer_kind", "producer_key", "outage_no", "table_full_name", "reader_kind", "reader_key")
            .agg(F.count(F.lit(1)).alias("reads"), F.timestamp_micros(F.min("at")).alias("first_read"),
                 F.timestamp_micros(F.max("at")).alias("last_read")))
