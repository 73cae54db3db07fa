"""faultline: incident blast-radius analytics on Spark.

Builds a producer-to-consumer dependency graph from table lineage, decides
which jobs and pipelines are currently failing, walks downstream from each
failure and reports exposure, causal paths, owners and triage signals. Every
operator takes DataFrames and returns DataFrames; nothing is collected to the
driver except bounded bookkeeping (counts, partition offsets).
"""

from faultline.config import Config

__all__ = ["Config"]
