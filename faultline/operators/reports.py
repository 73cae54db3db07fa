"""Header totals, coverage, top-k lists, freshness, captions and read-time coercion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.config import STALE_AFTER_MINUTES, TERMINAL_TYPES
from faultline.operators.rank import global_rank


def snapshot_stats(nodes: DataFrame, merged: DataFrame, shared: DataFrame, as_of) -> DataFrame:
    """Header totals in one aggregation over the three sources tagged by origin."""
    n = nodes.select(F.lit("n").alias("src"), "is_failed", "type", "run_as_email", "creator_email")
    e = merged.select(F.lit("e").alias("src"))
    s = shared.select(F.lit("s").alias("src"))
    rows = n.unionByName(e, allowMissingColumns=True).unionByName(s, allowMissingColumns=True)
    is_n = F.col("src") == "n"
    return rows.agg(
        F.count_if(is_n).alias("total_nodes"),
        F.count_if(F.col("src") == "e").alias("total_edges"),
        F.count_if(F.col("src") == "s").alias("shared_tables"),
        F.count_if(is_n & F.coalesce("is_failed", F.lit(False))).alias("failed_nodes"),
        F.count_if(is_n & F.col("type").isin(*TERMINAL_TYPES)).alias("terminal_consumers"),
        F.count_if(is_n & F.col("run_as_email").isNull() & F.col("creator_email").isNull())
        .alias("owners_unresolved"),
    ).withColumn("freshness", F.lit(as_of))


def coverage_by_type(nodes: DataFrame) -> DataFrame:
    return (nodes.groupBy("type", F.coalesce("subtype", F.lit("-")).alias("subtype"))
            .agg(F.count(F.lit(1)).alias("entities"), F.count_if(F.col("is_failed")).alias("failed")))


def top_critical(metrics: DataFrame, n: int = 50) -> DataFrame:
    return (metrics.filter(F.col("criticality_rank") <= n)
            .select("id", "name", "type", "criticality_rank", "downstream_reach", "in_degree", "out_degree",
                    "is_failed"))


def top_hubs(metrics: DataFrame, n: int = 10) -> DataFrame:
    return metrics.filter(F.col("hub_rank") <= n).select("id", "name", "type", "hub_rank", "downstream_reach",
                                                         "out_degree")


def top_authorities(metrics: DataFrame, n: int = 10) -> DataFrame:
    return metrics.filter(F.col("authority_rank") <= n).select("id", "name", "type", "authority_rank", "in_degree",
                                                               "downstream_reach")


def position_map(top: DataFrame) -> DataFrame:
    return top.select("id", "type", F.col("in_degree").alias("x"), F.col("downstream_reach").alias("y"),
                      F.col("out_degree").alias("size"))


def shared_tables_ranked(shared: DataFrame) -> DataFrame:
    order = [F.col("writer_count").desc(), F.col("table_full_name").asc()]
    return global_rank(shared.select("table_full_name", "writer_count"), order, "position")


def snapshot_freshness_of(snapshot: DataFrame, check_time) -> DataFrame:
    """Freshness computed from a stored snapshot table (its greatest snapshot_time)."""
    latest = snapshot.agg(F.max("snapshot_time").alias("snapshot_time"))
    age = F.floor((F.unix_micros(F.lit(check_time)) - F.unix_micros("snapshot_time")) / F.lit(60_000_000))
    age = F.when(F.col("snapshot_time").isNotNull(), F.greatest(age, F.lit(0))).cast("bigint")
    return latest.select("snapshot_time", age.alias("age_minutes"),
                         F.coalesce(age > F.lit(STALE_AFTER_MINUTES), F.lit(True)).alias("is_stale"))


def edge_captions(edge_shape: DataFrame) -> DataFrame:
    first = F.split(F.col("connecting_tables"), ", ")[0]
    base = F.when(F.coalesce(F.col("connecting_tables"), F.lit("")) == "", F.lit("dependency")).otherwise(first)
    more = F.when(F.col("edge_table_count") > 1,
                  F.concat(F.lit(" (+"), (F.col("edge_table_count") - 1).cast("string"), F.lit(")"))).otherwise(F.lit(""))
    return edge_shape.select("id", F.when(F.col("type") == "trigger", F.lit("triggers"))
                             .otherwise(F.concat(base, more)).alias("caption"))


NODE_TIME_COLUMNS = ("last_failed_time", "first_failed_time", "last_activity_time", "created_time", "snapshot_time")
NODE_COUNT_COLUMNS = ("failure_count", "in_degree", "out_degree", "downstream_reach", "criticality_rank",
                      "hub_rank", "authority_rank")


def _to_utc_timestamp(c: str, dtype) -> F.Column:
    if isinstance(dtype, T.TimestampType):
        return F.col(c)
    # dates and times without a zone are UTC wall-clock time, whatever the session's zone; a zone in a text counts
    text = F.trim(F.col(c).cast("string"))
    zoned = text.rlike(r"(Z|UTC|[+-][0-9]{2}:?[0-9]{2})$") & text.contains(":")
    return F.try_to_timestamp(F.when(zoned, text).otherwise(F.concat(text, F.when(
        text.contains(":"), F.lit("Z")).otherwise(F.lit(" 00:00:00Z")))))


def _to_count(c: str, dtype) -> F.Column:
    if isinstance(dtype, T.StringType):
        raw = F.trim(F.col(c)).try_cast("decimal(38,6)")
    else:
        raw = F.col(c).try_cast("decimal(38,6)")
    return F.coalesce(raw.try_cast("bigint"), F.lit(0)).cast("bigint")


def coerce_nodes(df: DataFrame) -> DataFrame:
    """Normalise stored node rows: ids as text, failed flag defaulted, bad values replaced."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name in df.columns:
        if name == "id":
            cols.append(F.col(name).cast("string").alias(name))
        elif name == "is_failed":
            cols.append(F.coalesce(F.col(name).cast("string").try_cast("boolean"), F.lit(False)).alias(name))
        elif name in NODE_TIME_COLUMNS:
            cols.append(_to_utc_timestamp(name, types[name]).alias(name))
        elif name in NODE_COUNT_COLUMNS:
            cols.append(_to_count(name, types[name]).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


EDGE_SHAPE = [("id", "string"), ("type", "string"), ("source_id", "string"), ("target_id", "string"),
              ("connecting_tables", "string"), ("edge_table_count", "bigint"), ("edge_kinds", "array<string>")]


def coerce_edges(df: DataFrame) -> DataFrame:
    """Normalise stored edge rows: endpoint ids as text, table count as integer."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name, dtype in EDGE_SHAPE:
        if name not in types:
            cols.append(F.lit(None).cast(dtype).alias(name))
        elif name in ("source_id", "target_id"):
            cols.append(F.col(name).cast("string").alias(name))
        elif name == "edge_table_count":
            cols.append(_to_count(name, types[name]).alias(name))
        else:
            cols.append(F.col(name))
    extra = [F.col(c) for c in df.columns if c not in dict(EDGE_SHAPE)]
    return df.select(*cols, *extra)
