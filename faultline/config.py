"""Run parameters shared by every operator.

`as_of` replaces the wall clock: all look-back windows are computed from it,
so two runs over the same inputs with the same parameters give the same rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

UTC = dt.timezone.utc

# Workload kinds that only ever consume tables (leaves of the graph).
DEFAULT_CONSUMER_KINDS = ("DASHBOARD", "QUERY", "GENIE", "ALERT")
# Kinds that write tables and can therefore break something downstream.
PRODUCER_KINDS = ("JOB", "PIPELINE")
# Node types that count as business surfaces in incident grading.
TERMINAL_TYPES = ("dashboard", "genie", "query", "alert")
# Tag key that marks managed-monitoring jobs and pipelines, which are ignored.
MONITORING_TAG = "LakehouseMonitoringAnomalyDetection"
# Result states that count as a failed job run / pipeline update.
JOB_FAILED_STATES = ("FAILED", "ERROR", "TIMED_OUT")
PIPELINE_FAILED_STATES = ("FAILED",)
# Pipeline update types that can open or close a pipeline incident.
REFRESH_UPDATE_TYPES = ("REFRESH", "FULL_REFRESH")
# Reach metrics never look further than this many hops.
MAX_REACH_DEPTH = 5
# A graph snapshot older than this many minutes is reported stale.
STALE_AFTER_MINUTES = 45


def _as_utc(ts: dt.datetime) -> dt.datetime:
    if ts.tzinfo is None:
        return ts.replace(tzinfo=UTC)
    return ts.astimezone(UTC)


@dataclass(frozen=True)
class Config:
    """Parameters of one snapshot build.

    workspace_id      workspace whose metadata is analysed (compared as text)
    as_of             snapshot time; every window ends here
    lineage_days      look-back of lineage and trigger evidence
    failure_days      look-back of run/update history for failure state
    max_table_fanout  tables written by more producers than this are shared
                      sinks and produce no dependency edges
    consumer_kinds    leaf kinds kept besides JOB and PIPELINE
    impact_depth      hop limit of the impact table
    incident_depth    hop limit of the interactive incident views
    window_hours      an incident is open if it last failed this recently
    """

    workspace_id: str
    as_of: dt.datetime
    lineage_days: int = 30
    failure_days: int = 7
    max_table_fanout: int = 20
    consumer_kinds: tuple[str, ...] = DEFAULT_CONSUMER_KINDS
    impact_depth: int = 5
    incident_depth: int = 3
    window_hours: int = 24

    def __post_init__(self) -> None:
        if not self.workspace_id or not str(self.workspace_id).strip():
            raise ValueError("workspace_id is required")
        object.__setattr__(self, "workspace_id", str(self.workspace_id))
        object.__setattr__(self, "as_of", _as_utc(self.as_of))
        for name in ("lineage_days", "failure_days", "max_table_fanout",
                     "impact_depth", "incident_depth", "window_hours"):
            value = getattr(self, name)
            if not isinstance(value, int) or value < 1:
                raise ValueError(f"{name} must be a positive integer, got {value!r}")
        kinds = parse_kinds(self.consumer_kinds)
        object.__setattr__(self, "consumer_kinds", kinds)

    # -- derived bounds (Python literals so Parquet pushdown sees constants) --
    @property
    def lineage_since_date(self) -> dt.date:
        return self.as_of.date() - dt.timedelta(days=self.lineage_days)

    @property
    def lineage_since_ts(self) -> dt.datetime:
        return self.as_of - dt.timedelta(days=self.lineage_days)

    @property
    def failure_since_ts(self) -> dt.datetime:
        return self.as_of - dt.timedelta(days=self.failure_days)

    @property
    def allowed_kinds(self) -> tuple[str, ...]:
        out = list(PRODUCER_KINDS)
        for k in self.consumer_kinds:
            if k not in out:
                out.append(k)
        return tuple(out)

    def window_start(self, hours: int | None = None) -> dt.datetime:
        h = self.window_hours if hours is None else hours
        if not isinstance(h, int) or h < 1:
            raise ValueError("window_hours must be a whole number of hours >= 1")
        return self.as_of - dt.timedelta(hours=h)

    def with_(self, **kw) -> "Config":
        return replace(self, **kw)


def parse_kinds(kinds) -> tuple[str, ...]:
    """Accept 'A,b , c' or an iterable; trim, upper-case, drop blanks, dedupe."""
    if isinstance(kinds, str):
        parts = kinds.split(",")
    else:
        parts = list(kinds)
    out: list[str] = []
    for p in parts:
        k = str(p).strip().upper()
        if k and k not in out:
            out.append(k)
    return tuple(out)


def reach_depth(depth: int) -> int:
    """Depth actually used by reach metrics: least(depth, 5), at least 1."""
    return max(1, min(int(depth), MAX_REACH_DEPTH))
