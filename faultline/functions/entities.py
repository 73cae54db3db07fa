"""Entity identity, display names and owner expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Metadata fields that identify the workload behind a lineage row, in
# precedence order: the first non-null one decides the kind. Alerts also carry
# the id of a hidden job, so ALERT must win over JOB.
ENTITY_PRECEDENCE = (
    ("ALERT", "entity_metadata.alert_id"),
    ("GENIE", "entity_metadata.genie_space_id"),
    ("DASHBOARD", "entity_metadata.dashboard_id"),
    ("JOB", "entity_metadata.job_info.job_id"),
    ("PIPELINE", "entity_metadata.dlt_pipeline_info.dlt_pipeline_id"),
    ("QUERY", "entity_metadata.sql_query_id"),
)


def entity_kind() -> Column:
    expr = None
    for kind, path in ENTITY_PRECEDENCE:
        cond = F.col(path).isNotNull()
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr


def entity_key() -> Column:
    return F.coalesce(*[F.col(path) for _, path in ENTITY_PRECEDENCE])


def canonical_id(kind: Column | str, key: Column | str) -> Column:
    """`KIND:key`, so a job and a pipeline sharing a raw id never merge."""
    kind = F.col(kind) if isinstance(kind, str) else kind
    key = F.col(key) if isinstance(key, str) else key
    return F.concat(kind, F.lit(":"), key)


def kind_label(kind: Column) -> Column:
    """'JOB' -> 'Job', 'GENIE' -> 'Genie'."""
    return F.initcap(F.lower(kind))


def fallback_name(kind: Column, key: Column) -> Column:
    """Display name of an entity without a usable metadata row (full key)."""
    return F.concat(kind_label(kind), F.lit(" "), key)


def short_fallback_name(kind: Column, key: Column) -> Column:
    """Display name of a leaf consumer: kind plus the first 8 key characters."""
    return F.concat(kind_label(kind), F.lit(" "), F.substring(key, 1, 8))


def deleted_suffix(name: Column, delete_time: Column) -> Column:
    """`name [DELETED]` for deleted definitions; null name stays null."""
    return F.concat(name, F.when(delete_time.isNotNull(), F.lit(" [DELETED]")).otherwise(F.lit("")))


def notify_owner(run_as: Column, creator: Column) -> Column:
    """Owner to notify: run-as identity first, creator next; blanks skipped."""
    return F.coalesce(F.nullif(run_as, F.lit("")), F.nullif(creator, F.lit("")))
