"""Outages and failure totals.

An outage is an unbroken series of failed runs, from the first failure to the next
run that ends otherwise.

One job may hold a third of all runs, so a long series is cut into stretches of time
that are worked on by themselves. Each stretch then takes over how the stretch before it
ended and how many outages had begun by then. Other series are one stretch each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.config import JOB_FAILED_STATES, PIPELINE_FAILED_STATES, PRODUCER_KINDS
from faultline.functions.entities import canonical_id, notify_owner
from faultline.operators.edges import PAIR
from faultline.session import materialize

STRETCH_DAYS = 1
# A series is long if it has more than one in so many of all runs.
LONG_SERIES = 1000
ENTITY = ["entity_kind", "entity_key"]


def finished_runs(runs: DataFrame, updates: DataFrame) -> DataFrame:
    """Runs and updates with a result as (entity_kind, entity_key, time, run, result_state, failed)."""
    jobs = runs.select(F.lit("JOB").alias("entity_kind"), F.col("job_id").alias("entity_key"),
                       F.col("run_time").alias("time"), F.col("run_id").alias("run"), "result_state",
                       F.col("result_state").isin(*JOB_FAILED_STATES).alias("failed"))
    pipelines = updates.select(F.lit("PIPELINE").alias("entity_kind"), F.col("pipeline_id").alias("entity_key"),
                               F.col("update_time").alias("time"), F.col("update_id").alias("run"), "result_state",
                               F.col("result_state").isin(*PIPELINE_FAILED_STATES).alias("failed"))
    return jobs.unionByName(pipelines).where("result_state is not null")


def incident_history(finished: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per outage: its number within the entity, its bounds, and what ended it.

    `finished` is read more than once. Runs without an entity or a time belong to no outage."""
    finished = finished.dropna(subset=[*ENTITY, "time"])
    order = ["time", "run"]
    # at most LONG_SERIES entities can have more than their share of the runs
    long = (finished.groupBy(*ENTITY).agg(F.count(F.lit(1)).alias("_runs"))
            .where(F.col("_runs") > finished.count() / LONG_SERIES).select(*ENTITY, F.lit(True).alias("_long")))
    stretch = F.floor(F.unix_date(F.to_date("time")) / STRETCH_DAYS)
    inside = Window.partitionBy(*ENTITY, "_part").orderBy(*order)
    before = F.coalesce(F.lag("failed").over(inside), F.lit(False))
    failed = F.col("failed")
    # each stretch is reduced to its outages before anything else; runs before its first failure have number 0
    pieces = materialize(
        finished.join(F.broadcast(long), ENTITY, "left")
        .withColumn("_part", F.when(F.col("_long"), stretch).otherwise(0)).drop("_long")
        .withColumn("_begins", failed & ~before)
        .withColumn("_no", F.sum(F.col("_begins").cast("int")).over(inside))
        .groupBy(*ENTITY, "_part", "_no")
        .agg(F.min(F.when(failed, F.col("time"))).alias("started_at"),
             F.max(F.when(failed, F.col("time"))).alias("last_failed_time"),
             F.count_if(failed).alias("failed_runs"),
             F.min(F.when(~failed, F.struct(*order, "result_state"))).alias("end")))
    earlier = Window.partitionBy(*ENTITY).orderBy("_part")
    parts = pieces.groupBy(*ENTITY, "_part").agg(
        F.max("_no").alias("_n"), (F.min("_no") > 0).alias("_head"), F.max_by(F.col("end").isNull(), "_no").alias("_last"))
    # a stretch that begins with a failure goes on with the outage in which the last stretch ended
    parts = parts.withColumn("_goes_on", (F.col("_head") & F.coalesce(F.lag("_last").over(earlier), F.lit(False))).cast("int"))
    begun = F.col("_n") - F.col("_goes_on")
    parts = parts.select(*ENTITY, "_part", (F.sum(begun).over(earlier) - F.col("_n")).alias("_before"))
    outages = (pieces.join(parts, [*ENTITY, "_part"])
               .withColumn("outage_no", (F.col("_before") + F.col("_no")).cast("int")).where("outage_no > 0")
               .groupBy(*ENTITY, "outage_no")
               .agg(F.min("started_at").alias("started_at"), F.max("last_failed_time").alias("last_failed_time"),
                    F.sum("failed_runs").alias("failed_runs"), F.min("end").alias("end")))
    micros = F.unix_micros(F.coalesce("end.time", F.lit(as_of))) - F.unix_micros("started_at")
    return outages.select(*ENTITY, "outage_no", "started_at", "last_failed_time", "failed_runs",
                          F.col("end.time").alias("ended_at"), F.col("end.result_state").alias("ended_by"),
                          F.greatest(F.lit(0), F.floor(micros / 60_000_000)).cast("long").alias("minutes"))


def shared_downtime(edges: DataFrame, outages: DataFrame, as_of: dt.datetime) -> DataFrame:
    """How often and how long both ends of every edge were down together.

    Outages are cut at midnight (UTC), so the ends of an edge meet only day by day and
    never as all pairs of their outages. A pair that meets on several days counts on the
    first one."""
    day = 86_400_000_000
    down = outages.select(*ENTITY, F.unix_micros("started_at").alias("began"),
                          F.unix_micros(F.coalesce("ended_at", F.lit(as_of))).alias("over")).where("over > began")
    days = F.sequence(F.floor(F.col("began") / day), F.floor((F.col("over") - 1) / day))
    down = down.withColumn("day", F.explode(days))
    sides = {side: down.toDF(f"{side}_kind", f"{side}_key", f"{side}_began", f"{side}_over", "day")
             for side in ("producer", "consumer")}
    pair = edges.where(F.col("consumer_kind").isin(*PRODUCER_KINDS)).select(*PAIR)
    start = F.greatest("producer_began", "consumer_began")
    end = F.least("producer_over", "consumer_over")
    first = F.floor(start / day) == F.col("day")
    today = F.least(end, (F.col("day") + 1) * day) - F.greatest(start, F.col("day") * day)
    together = (pair.join(sides["producer"], PAIR[:2]).join(sides["consumer"], [*PAIR[2:], "day"]).where(end > start)
                .groupBy(*PAIR).agg(
                    F.count_if(first).alias("shared_outages"),
                    F.count_if(first & (F.col("consumer_began") >= F.col("producer_began"))).alias("followed"),
                    F.floor(F.sum(F.greatest(today, F.lit(0))) / 60_000_000).alias("shared_minutes")))
    return pair.join(together, PAIR, "left").select(*PAIR, *[
        F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("shared_outages", "followed", "shared_minutes")])


def failure_breakdown(finished: DataFrame, nodes: DataFrame) -> DataFrame:
    """Finished and failed runs by day, type and owner, with all subtotals.

    An entity has one type and one owner. So once its runs are added up, for each day
    and for all days, entities can be counted plainly at every level above."""
    owners = nodes.select("id", notify_owner(F.col("run_as_email"), F.col("creator_email")).alias("owner"))
    entity = ["id", "type", "owner"]
    runs = (finished.select(canonical_id("entity_kind", "entity_key").alias("id"), F.lower("entity_kind").alias("type"),
                            F.date_from_unix_date(F.floor(F.unix_micros("time") / 86_400_000_000).cast("int")).alias("day"),
                            "failed")
            .groupBy("id", "type", "day").agg(F.count(F.lit(1)).alias("finished"), F.count_if("failed").alias("failed"))
            .join(owners, "id", "left").withColumn("owner", F.coalesce("owner", F.lit("Unresolved"))))
    key = [F.col(c) for c in (*entity, "day")]
    per_entity = runs.groupingSets([key, key[:3]], *key).agg(
        F.grouping("day").alias("all_days"), F.sum("finished").alias("finished"), F.sum("failed").alias("failed"))
    span, kind, owner = [F.col("all_days"), F.col("day")], F.col("type"), F.col("owner")
    totals = per_entity.groupingSets([[*span, kind, owner], [*span, kind], [*span, owner], span], *span, kind, owner).agg(
        F.grouping("type").alias("all_types"), F.grouping("owner").alias("all_owners"),
        F.sum("finished").alias("finished"), F.sum("failed").alias("failed"), F.count(F.lit(1)).alias("entities"),
        F.count_if(F.col("failed") > 0).alias("failed_entities"))
    names = [F.when(F.col(flag) == 0, name) for flag, name in (("all_days", "day"), ("all_types", "type"),
                                                               ("all_owners", "owner"))]
    return totals.select(F.concat_ws("+", *names).alias("grouped_by"), "day", "type", "owner", "finished", "failed",
                         "entities", "failed_entities")
